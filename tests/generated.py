"""Small, randomly generated test tables with far more data quality issues than real data.

The low cardinality of reels, channels and dates makes duplicates, ties, channel moves and re-added reels common.
"""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from reeltally import schemas
from reeltally.functions.urls import SHORTS_PREFIX, WATCH_PREFIX
from tests.support import create_arrow_table
from tests.workbook_builder import build_export_workbook, workbook

TABLES = (
    schemas.CHANNELS,
    schemas.VOCABULARY,
    schemas.REELS,
    schemas.CHANNEL_REELS,
    schemas.REEL_STATS,
    schemas.MANIFEST_LINES,
    schemas.EXPORT_ROWS,
    schemas.DOWNLOADS,
    schemas.MANIFEST_FILES,
    schemas.WORKBOOK_FILES,
    schemas.CHANNEL_LIST_FILES,
    schemas.VOCABULARY_FILES,
)

RULES = [
    ("red widget", "Red Widget", "any"),
    ("widget", "Widget", None),
    ("cold", "Cold", "any"),
    ("old", "Old ", "any"),
    ("gizmo", "Studio", " КАНАЛ 1\t"),
    ("gear", "Gears", "any"),
    ("gizmo", "Gears", "any"),
    ("", "Nothing", "any"),
    ("hot-rod", "Hot Rod", "any"),
    ("Anvil", "Anvil", "any"),
    (" bolt", "Bolt", "Any"),
    ("ёжики", "Ёжики", ""),
    ("widget box", "Box", "any"),
    ("never seen", "Unseen", "any"),
]
TITLE_WORDS = [
    "Red Widget",
    "widget box",
    "COLD",
    "golden",
    "gecoldar",
    "gizmo",
    "gizmos",
    "gismo",
    "gizo",
    "widgett",
    "hot-rod",
    "Anvil",
    "bolt",
    "ЁЖИКИ",
    "ежики",
    "sprocket",
    "Sprocket Show",
    "οδος",
    "𐐀𐐁",
    "½",
    "🐾",
    "a\xa0b",
]
PUBLISHED = [
    "2024-01-03 10:00:00",
    "2024-02-29 23:59:59",
    "2023-02-29 10:00:00",
    "2024-01-03 24:00:00",
    "2024-1-3 10:00:00",
    "2024-01-03 10:00:00\n",
    "2024-01-03T10:00:00",
    "2024-01-03",
    "вчера",
    "",
    None,
]
CHANNEL_LIST_TEXT = "Имя ;;u/A ;songs\t;more\r\n\r\n;;u/C;\nshort;line\nx;y;u/?;z\nИмя ;;u/A ;songs\t;more"
DRAFT_VOCABULARY_LINES = [
    "key;project;channel",
    '" cold";"A; ""B""";',
    "",
    ";X;any",
    "gear;;any",
    "lonely",
    "old ; Old;ch",
    "#gizmo;Hash",
    'ёжики;Ёжики;"";extra',
    " ;Space;any",
    "gear;Gears;any",
    'a\\b;5" disk;any',
    "",
]
DOWNLOAD_OUTCOMES = [
    *[("OK", "./x.xlsx")] * 4,
    ("OK", "none"),
    ("ok", "./x.xlsx"),
    *[("failed", "none")] * 3,
]
CHANNEL_IDS = ["A", "B", "C", "a", "Ж", "E", "F"]
REEL_IDS = [f"r{number}" for number in range(45)] + [
    "R1",
    "r1&t=5",
    f"{SHORTS_PREFIX}r2?x",
    "#only",
    "ролик",
]
STORED_DATES = [
    date(2024, 1, 8) + timedelta(days)
    for days in (0, 1, 4, 7, 14, 15, 22, 24, 29, 36, 37, 50, 53)
]
DATE_WITHOUT_IDS = date(2024, 3, 2)
PENDING_DATES = [date(2024, 3, day) for day in (4, 5, 10, 11, 25, 31)]


class Dataset:
    """``rows`` maps table names to rows. ``sheets`` maps workbook paths to source rows, or to None if corrupt."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows: dict[str, list[tuple]] = defaultdict(list)
        self.sheets: dict[str, list[tuple] | None] = {}
        self._registry()
        self._stored_tables()
        self._waiting_runs()
        self._landing_folders()
        self._text_files()
        self._hidden_files()

    def write(
        self, output_dir: Path, leave_empty: tuple[schemas.Table, ...] = ()
    ) -> str:
        for table in TABLES:
            rows = [] if table in leave_empty else self.rows[table.name]
            shuffled = random.Random(0).sample(rows, len(rows))
            pq.write_table(
                create_arrow_table(table, shuffled),
                output_dir / f"{table.name}.parquet",
            )
        return str(output_dir)

    def _pick(self, *options: object):
        return self.random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _add(self, table: schemas.Table, *values: object, repeats: float = 0) -> None:
        self.rows[table.name] += [values] * (3 if self._chance(repeats) else 1)

    def _title(self) -> str:
        return self._pick(" ", ": ", "").join(
            self.random.sample(TITLE_WORDS, self._pick(1, 1, 2, 3))
        )

    def _readings(self, age: int) -> tuple:
        views = self._pick(
            None, -1, 0, 2**40, *[100 * age + self.random.randrange(150)] * 12
        )
        return (
            views,
            self._pick(None, 0, age, age + 3),
            self._pick(None, 0, 7),
            self._pick(None, 0.0, 0.25),
        )

    def _sheet_row(self, reel_id: str, age: int) -> tuple:
        padded_url = f"\x1f{WATCH_PREFIX * 2}{reel_id}\xa0"
        url = self._pick(
            None, " ", WATCH_PREFIX, padded_url, *[WATCH_PREFIX + reel_id] * 20
        )
        title = self._pick(self._title(), f"{reel_id} gear")
        text = self._pick(
            None, "", "]", title, f"★[{title}", *[f"[{title}] one\r\ntwo & three"] * 6
        )
        return url, *self._readings(age), text, self._pick(*PUBLISHED)

    def _registry(self) -> None:
        names = ["Канал 1 ", "a;b\n🐾", "any", " ", None, "Шесть�"]
        urls = ["u/A\t", "u/A", "u/C", None, "u/Ж", "u/E"]
        for channel_id, name, url in zip(CHANNEL_IDS, names, urls):
            channel_type = self._pick("songs", "songs\xa0", "none", "*", "", None)
            self._add(
                schemas.CHANNELS,
                channel_id,
                name,
                url,
                channel_type,
                None,
                self._pick(0, 0, 0, 0, 1, None),
            )
        for index, rule in enumerate(RULES):
            self._add(schemas.VOCABULARY, 3 * index - 5, *rule)
        for attempt in self.random.sample(range(100), 12):
            outcome = self._chance(0.5), self._pick(None, f".\\data\\{attempt}.xlsx")
            url = self._pick("u/A", "u/A\t", "u/C", "u/Ж", "u/?")
            self._add(
                schemas.DOWNLOADS, attempt, url, 1, datetime(2024, 6, 8), *outcome
            )

    def _stored_tables(self) -> None:
        for reel_id in self.random.sample(REEL_IDS, 38):
            if self._chance(0.9):
                title = self._pick(
                    None, "", "Sprocket Show!", "sprocket, SHOW", *[self._title()] * 6
                )
                labels = self._pick(
                    *[("none", "none")] * 4,
                    ("Gears", "none"),
                    ("Old ", "none"),
                    ("Widget", "none"),
                    ("сборник", "Gears|Cold"),
                    ("сборник", "Widget|Cold||Gears|Cold"),
                    ("сборник", ""),
                )
                published_date = self._pick(
                    None, *[date(2024, 1, day) for day in (1, 1, 2, 8, 11, 20)]
                )
                text = self._pick(None, f"[{title}] text")
                self._add(
                    schemas.REELS,
                    reel_id,
                    published_date,
                    title,
                    *labels,
                    reel_id,
                    text,
                    repeats=0.2,
                )
            for channel_id in self.random.sample(
                CHANNEL_IDS, self._pick(0, 1, 1, 1, 2, 4)
            ):
                removed_date = self._pick(
                    None, None, self._pick(*STORED_DATES, PENDING_DATES[0])
                )
                self._add(
                    schemas.CHANNEL_REELS,
                    reel_id,
                    channel_id,
                    self._pick(*STORED_DATES),
                    removed_date,
                    repeats=0.2,
                )
            start_index = self._pick(0, 0, 0, 3, 9, 13)
            for age, day in enumerate(STORED_DATES[start_index:]):
                for _ in range(self._pick(0, 1, 1, 1, 1, 1, 2)):
                    deltas = self._pick(None, -2, 1), self._pick(
                        None, -40, 0, *range(5, 12), 900
                    )
                    days = age and self._pick(0, 1, 1, 3, 3, 7)
                    values = *self._readings(age), *deltas, days, int(self._chance(0.1))
                    self._add(schemas.REEL_STATS, reel_id, day, *values, repeats=0.1)

    def _waiting_runs(self) -> None:
        reels_by_channel = {
            channel_id: self.random.sample(REEL_IDS, 12) for channel_id in CHANNEL_IDS
        }
        # File sequence numbers are not monotonic in the date.
        file_seqs = iter(self.random.sample(range(-50, 1000), 300))
        late_dates = [STORED_DATES[2], date(2024, 2, 20), STORED_DATES[-1]]
        for age, day in enumerate([*late_dates, DATE_WITHOUT_IDS, *PENDING_DATES]):
            for channel_id in [
                channel
                for channel in CHANNEL_IDS
                for _ in range(self._pick(0, 1, 1, 1, 2, 3))
            ]:
                file_seq = next(file_seqs)
                logged_at = datetime.combine(day, time(self._pick(2, 11, 12, 23), 0))
                status, path = self._pick(*DOWNLOAD_OUTCOMES)
                name = self._pick("Имя; 🐾 ", None)
                channel_type = self._pick("songs\r", None)
                channel_fields = (
                    name,
                    channel_type,
                    channel_id + self._pick("", "", "\N{EM SPACE}"),
                )
                self._add(
                    schemas.MANIFEST_LINES,
                    file_seq,
                    day,
                    logged_at,
                    f"u/{channel_id} ",
                    status,
                    path,
                    *channel_fields,
                )
                delay = timedelta(
                    seconds=self._pick(-1, 0, 1.5, 3599, 86400, 86400.5, 900_000)
                )
                reel_ids = self.random.choices(
                    reels_by_channel[channel_id], k=self._pick(0, 1, 3, 14, 25, 25)
                )
                for row_no, reel_id in enumerate(reel_ids):
                    url, *cells = self._sheet_row(reel_id, 13 + age)
                    url = None if day == DATE_WITHOUT_IDS else url
                    row_metadata = (
                        file_seq,
                        2 * row_no,
                        day,
                        channel_id,
                        logged_at + delay,
                    )
                    self._add(
                        schemas.EXPORT_ROWS,
                        *row_metadata,
                        None,
                        url,
                        *cells,
                        repeats=0.1,
                    )

    def _landing_folders(self) -> None:
        for landing_dir in ("desk [1]", "стол+2%20/inner"):
            lines = self._pick([], ["u/A;OK;./data/early.xlsx;;;A;"])
            for day in (27, 29, 29, 30):
                lines.append("+++;+;+;+;")
                for channel_id in CHANNEL_IDS:
                    name = f"data/export ({len(self.sheets) % 31}).xlsx"
                    self._workbook(
                        f"{landing_dir}/{name}",
                        datetime(2024, 5, day) + timedelta(minutes=self._pick(-20, 20)),
                    )
                    status = self._pick(*["OK"] * 8, "failed", "")
                    path = self._pick(
                        *[f"./{name}"] * 8,
                        name.replace("/", "\\"),
                        "none",
                        "",
                        "./data/export (3).xlsx",
                    )
                    raw_channel_id = self._pick(
                        *[channel_id] * 6, f" {channel_id}", " "
                    )
                    entry = f'u/{channel_id};{status};{path};"Имя;;{raw_channel_id};'
                    lines += self._pick(
                        *[[entry]] * 10, [entry, "", entry], [entry[:9]], [f"{entry};"]
                    )
            content = self._pick("\n", "\r\n").join(lines).encode("cp1251")
            self._add(
                schemas.MANIFEST_FILES,
                f"{landing_dir}/manifest.csv",
                datetime(2024, 6, 5),
                content,
            )
        self._workbook("desk [1]/data/notes.txt", datetime(2024, 5, 1))

    def _hidden_files(self) -> None:
        """Add paths that Spark's built-in file sources skip, and a cp1251 file that starts with a UTF-8 BOM."""
        for landing_dir in ("_old", ".desk"):
            self._workbook(f"{landing_dir}/data/_a.xlsx", datetime(2024, 5, 28))
            self._workbook(f"{landing_dir}/.b.xlsx", datetime(2024, 5, 28))
            content = b"\xef\xbb\xbf+++;+;+;+;\nu/A;OK;./data/_a.xlsx;;;A;\n+++\nu/B;OK;.b.xlsx;;;B;\n"
            self._add(
                schemas.MANIFEST_FILES,
                f"{landing_dir}/manifest.csv",
                datetime(2024, 6, 5),
                content,
            )
        for path in ("lists/_retry.csv", ".lists/retry.csv"):
            self._add(
                schemas.CHANNEL_LIST_FILES,
                path,
                datetime(2024, 6, 7),
                b"name;;u/C;songs",
            )
        for path in ("rules/.draft.csv", "spare/_draft-2.csv"):
            self._add(
                schemas.VOCABULARY_FILES,
                path,
                datetime(2024, 6, 7),
                "\n".join(DRAFT_VOCABULARY_LINES).encode(),
            )

    def _workbook(self, path: str, modified_at: datetime) -> None:
        reel_ids = self.random.choices(REEL_IDS[:9], k=self._pick(0, 4, 6, 8))
        rows = [self._sheet_row(reel_id, modified_at.day) for reel_id in reel_ids]
        # XML does not allow control characters.
        rows = [(url and url.replace("\x1f", "\t"), *cells) for url, *cells in rows]
        content = build_export_workbook(
            rows, shared=self._chance(0.5), sheet=self._pick("sheet1", "sheet2")
        )
        if self._chance(0.15):
            rows, content = None, self._pick(
                b"", b"<html>sign in</html>", content[:200], workbook([["Views"], [1]])
            )
        self.sheets[path] = rows
        self._add(schemas.WORKBOOK_FILES, path, modified_at, content)

    def _text_files(self) -> None:
        channel_lists = {
            "lists/one.csv": CHANNEL_LIST_TEXT.encode("cp1251"),
            "lists/two (2).csv": b"\x98\r;;u/\xc6;t\n",
            "lists/empty.csv": b"",
        }
        vocabulary_drafts = {
            "rules/a.csv": b"key;project;channel\n",
            "rules/b.csv": "\r\n".join(DRAFT_VOCABULARY_LINES).encode("utf-8-sig"),
        }
        for table, files in (
            (schemas.CHANNEL_LIST_FILES, channel_lists),
            (schemas.VOCABULARY_FILES, vocabulary_drafts),
        ):
            for path, content in files.items():
                self._add(table, path, datetime(2024, 6, 7), content)
