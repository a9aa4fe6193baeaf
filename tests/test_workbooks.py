"""Tests for workbook parsing. The corrupt files are synthetic."""

import io
import tracemalloc
from zipfile import ZipFile

import pyarrow as pa
import pytest

from reeltally.queries import files as file_queries
from reeltally.queries import streams
from reeltally.sources.task_io import read_batches
from reeltally.sources.xlsx import export_rows, parse_batches
from tests.naive import expected_sheet_rows
from tests.support import sort_rows, collect_sorted
from tests.workbook_builder import HEADER, RawCell, build_export_workbook, workbook

ROW = ("u", 10, 2, 1, 0.5, " [a]\r\nb ", "2024-03-01 10:00:00")


def values(content):
    return [tuple(row.values()) for row in export_rows(content)]


@pytest.mark.parametrize(
    "options", [{}, {"shared": True}, {"sheet": "sheet2"}, {"addressed": False}]
)
def test_all_sheet_storage_variants_parse_to_same_rows(options):
    assert values(build_export_workbook([ROW, ROW], **options)) == [
        (1, *ROW),
        (2, *ROW),
    ]


def test_columns_are_resolved_by_name_using_first_duplicate():
    header = [
        "Date",
        "Text",
        "Views",
        None,
        "ER",
        "Comments",
        "Likes",
        "Views",
        "Url",
        "Text",
    ]
    row = ["d", "t", 1, 0, 0.5, 3, 2, 9, "u", "other"]
    assert values(workbook([header, row])) == [(1, "u", 1, 2, 3, 0.5, "t", "d")]


def test_blank_rows_are_skipped_without_renumbering():
    rows = [HEADER, [], ["VX", "", None, None, None, 7], ["VX", None, "н/д"]]
    assert values(workbook(rows)) == [(3, *[None] * 7)]


def test_rich_text_is_concatenated_without_phonetic_hints():
    rich_text = RawCell(
        "inlineStr",
        "<is><r><t>[Ёжик</t></r><r><rPr/><t>и]</t></r><rPh><t>hint</t></rPh></is>",
    )
    formula = RawCell("str", "<f>A1</f><v>u</v>")
    assert values(build_export_workbook([(formula, *ROW[1:5], rich_text, None)])) == [
        (1, "u", *ROW[1:5], "[Ёжики]", None)
    ]


@pytest.mark.parametrize(
    "cell, counter",
    [
        (12.9, 12),
        (-1.9, -1),
        (2**63 - 1, 2**63 - 1),
        (2**63, None),
        (RawCell("n", "<v>1.5E3</v>"), 1500),
        ("12", None),
        (RawCell("b", "<v>1</v>"), None),
        (RawCell("e", "<v>#N/A</v>"), None),
        (float("nan"), None),
    ],
)
def test_counters_are_parsed_only_from_numeric_cells(cell, counter):
    assert (
        export_rows(build_export_workbook([("u", cell, *ROW[2:])]))[0]["views"]
        == counter
    )


@pytest.mark.parametrize(
    "cell, published",
    [
        (45352.5, "2024-03-01 12:00:00"),
        (45352.9999999, "2024-03-02 00:00:00"),
        (1e20, None),
        ("вчера", "вчера"),
    ],
)
def test_serial_dates_are_formatted_to_nearest_second(cell, published):
    assert (
        export_rows(build_export_workbook([(*ROW[:6], cell)]))[0]["published"]
        == published
    )


@pytest.mark.parametrize(
    "rows", [[], [[], HEADER], [["x", *HEADER]], [[name.lower() for name in HEADER]]]
)
def test_header_must_be_in_first_nine_columns_of_first_row(rows):
    with pytest.raises(ValueError, match="the header lacks"):
        export_rows(workbook(rows))


def test_workbook_folder_round_trips(spark, dirty, dirty_folder, caplog):
    expected = [
        (path, *row)
        for path in dirty.sheets
        for row in expected_sheet_rows(dirty, path)
    ]
    assert collect_sorted(file_queries.read_exports(spark, dirty_folder)) == sort_rows(
        expected
    )
    assert (
        f"unreadable workbooks: {list(dirty.sheets.values()).count(None)},"
        in caplog.text
    )


def test_stream_stages_each_workbook_once(spark, dirty, dirty_folder):
    expected = []
    for path, modified_at, _ in dirty.rows["workbook_files"]:
        rows = expected_sheet_rows(dirty, path)
        status = (
            "unreadable"
            if dirty.sheets[path] is None
            else "staged" if rows else "empty"
        )
        expected.append(
            (
                path,
                modified_at.date(),
                status,
                len(rows),
                sum(row[2] or 0 for row in rows),
            )
        )
    assert collect_sorted(
        streams.stream_landed_workbooks(spark, dirty_folder, deliveries=20)
    ) == sort_rows(expected)


def parse_contents(*contents):
    return parse_batches(
        [
            pa.record_batch(
                {
                    "path": list(map(str, range(len(contents)))),
                    "content": list(contents),
                }
            )
        ]
    )


def test_files_are_read_in_size_bounded_batches(tmp_path):
    (tmp_path / "export.xlsx").write_bytes(bytes(100_000))
    batches = list(
        read_batches(
            [pa.record_batch({"path": [f"file:{tmp_path}/export.xlsx"] * 100})]
        )
    )
    assert (
        sum(map(len, batches)) == 100
        and max(batch.nbytes for batch in batches) < 2_000_000
    )


def test_large_sheet_is_parsed_with_bounded_python_memory():
    content = build_export_workbook([ROW] * 12_000)
    list(parse_contents(build_export_workbook([ROW])))
    tracemalloc.start()
    try:
        assert sum(map(len, parse_contents(content))) == 12_000
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_parse_error_at_end_of_large_sheet_discards_only_that_sheets_rows():
    valid_content = build_export_workbook([ROW] * 2000)
    corrupt_buffer = io.BytesIO()
    with ZipFile(io.BytesIO(valid_content)) as source, ZipFile(
        corrupt_buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(b"</sheetData>", b"</cut>"))
    parsed = pa.Table.from_batches(
        parse_contents(
            build_export_workbook([ROW]),
            corrupt_buffer.getvalue(),
            valid_content,
            build_export_workbook([]),
        )
    )
    assert [
        (row["path"], row["row_no"], bool(row["error"])) for row in parsed.to_pylist()
    ] == [
        ("0", 1, False),
        ("1", None, True),
        *(("2", row_no, False) for row_no in range(1, 2001)),
        ("3", None, False),
    ]
