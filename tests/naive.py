"""The loader's rules in plain Python, one file at a time, to check the set-based jobs against."""

import unicodedata
from collections import namedtuple
from datetime import date, datetime
from itertools import groupby

from reeltally.functions.urls import WATCH_PREFIX
from reeltally.schemas import CHANNEL_REELS, LOAD_INPUT, REEL_STATS, REELS
from tests.generated import Dataset

ExportRow = namedtuple("ExportRow", LOAD_INPUT.columns)
Stat = namedtuple("Stat", REEL_STATS.columns)


def reel_id(url: str | None) -> str:
    return (url or "").replace(WATCH_PREFIX, "").strip()


def survives_cleaning(char: str) -> bool:
    if char.isspace():
        return char != "\n"
    return unicodedata.category(char)[0] in "LN" or char in '[]":.,/'


def subtract_nullable(new: int | None, old: int | None) -> int | None:
    return None if new is None or old is None else new - old


def match_projects(title: str | None, rules: list[tuple[str, str]]) -> list[str]:
    rest, found = (title or "").lower(), set()
    for keyword, project in rules:
        shorter = rest.replace(keyword, "")
        if shorter != rest:
            rest, found = shorter, found | {project}
    return sorted(found)


def nulls_lowest(values: tuple) -> list:
    return [(value is not None, value) for value in values]


class NaiveStore:
    def __init__(
        self,
        rules: list[tuple[str, str]],
        repair: bool = False,
        reels=(),
        memberships=(),
        stats=(),
    ):
        self.rules = rules
        self.repair = repair
        self.reels = list(reels)
        self.memberships = [list(row) for row in set(memberships)]
        self.stats = [Stat(*row) for row in stats]

    def load(self, export_rows: list[ExportRow]) -> "NaiveStore":
        rows = sorted(
            (row for row in export_rows if reel_id(row.url)),
            key=lambda row: (row.run_date, *row[:2]),
        )
        for day, run in groupby(rows, key=lambda row: row.run_date):
            if all(stat.data_date < day for stat in self.stats):
                first_rows = {}
                for (_, channel_id), file in groupby(
                    run, key=lambda row: (row.file_seq, row.channel_id)
                ):
                    listed = {reel_id(row.url): row for row in reversed(list(file))}
                    self._merge_file(day, channel_id, set(listed))
                    first_rows = listed | first_rows
                known = {reel[0] for reel in self.reels}
                self.reels += [
                    self._describe(reel, row)
                    for reel, row in first_rows.items()
                    if reel not in known
                ]
                self._append_statistics(day, first_rows)
        return self

    def _describe(self, reel: str, row: ExportRow) -> tuple:
        text = row.text and "".join(filter(survives_cleaning, row.text))
        title = text and text.partition("]")[0][1:]
        try:
            parsed = datetime.fromisoformat(row.published)
        except (TypeError, ValueError):
            parsed = None
        projects = match_projects(title, self.rules)
        labels = (
            ("сборник", "|".join(projects))
            if projects[1:]
            else ((projects or ["none"])[0], "none")
        )
        return (
            reel,
            parsed.date() if parsed and str(parsed) == row.published else None,
            title,
            *labels,
            row.url,
            text,
        )

    def _merge_file(self, day: date, channel_id: str, listed: set[str]) -> None:
        own = [
            row
            for row in self.memberships
            if row[1] == channel_id and not (self.repair and row[3])
        ]
        had = {row[0] for row in own}
        for row in own if self.repair else self.memberships:
            if row[0] in had - listed and not row[3]:
                row[3] = day
        self.memberships += [[reel, channel_id, day, None] for reel in listed - had]

    def _append_statistics(self, day: date, first_rows: dict[str, ExportRow]) -> None:
        last = {stat.reel_id: stat for stat in sorted(self.stats, key=nulls_lowest)}
        latest = max((stat.data_date for stat in self.stats), default=None)
        for reel in {*last, *first_rows}:
            old, row = last.get(reel), first_rows.get(reel)
            if row is None:
                values = *old[2:6], 0, 0, (day - old.data_date).days, 1
            elif old is None or old.data_date != latest:
                values = (
                    row.views,
                    row.likes,
                    row.comments,
                    row.er,
                    row.likes,
                    row.views,
                    0,
                    0,
                )
            else:
                deltas = (
                    subtract_nullable(row.likes, old.likes),
                    subtract_nullable(row.views, old.views),
                    (day - latest).days,
                )
                values = (
                    row.views,
                    row.likes,
                    row.comments,
                    row.er,
                    *deltas,
                    0 if self.repair else old.removed,
                )
            self.stats.append(Stat(reel, day, *values))


def naive_load(dataset: Dataset, repair: bool = False) -> NaiveStore:
    """A dataset's stored tables after all of its waiting runs."""
    rules = [
        (keyword, project)
        for _, keyword, project, _ in sorted(dataset.rows["vocabulary"])
    ]
    stored = [dataset.rows[name] for name in ("reels", "channel_reels", "reel_stats")]
    export_rows = [ExportRow(*row[:4], *row[6:]) for row in dataset.rows["export_rows"]]
    return NaiveStore(rules, repair, *stored).load(export_rows)


def expected_sheet_rows(dataset: Dataset, path: str) -> list[tuple]:
    """The numbered rows that a workbook was built from, with empty text as null."""
    rows = enumerate(dataset.sheets.get(path) or [], 1)
    numbered = [
        (number, *[None if cell == "" else cell for cell in row])
        for number, row in rows
    ]
    return [row for row in numbered if any(cell is not None for cell in row[1:])]
