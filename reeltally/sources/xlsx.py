"""Parse the seven export columns of an XLSX workbook inside a Spark task.

This module is shipped to the executors with the job, so it must not import anything else from the package.
"""

import io
import math
import posixpath
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

# Required column headers. They may appear in any order within the first nine columns of the export.
HEADERS = ("Url", "Views", "Likes", "Comments", "ER", "Text", "Date")
SEARCHED_COLUMNS = "ABCDEFGHI"

SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "row_no": pa.int64(),
        "url": pa.string(),
        "views": pa.int64(),
        "likes": pa.int64(),
        "comments": pa.int64(),
        "er": pa.float64(),
        "text": pa.string(),
        "published": pa.string(),
        "error": pa.string(),
    }
)

_SERIAL_EPOCH = datetime(1899, 12, 30)
_ROWS_PER_BATCH = 1_000
_COLUMN_INDEX = {letter: index for index, letter in enumerate(SEARCHED_COLUMNS)}

Cell = str | Decimal | None


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``path`` and ``content`` into ``SCHEMA`` rows, appending any other input columns."""
    for batch in batches:
        buffered_rows = []
        schema = pa.schema([*SCHEMA, *batch.drop_columns(["path", "content"]).schema])
        for file_metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            full_batches, remaining_rows = _parse_workbook(
                content.as_py(), file_metadata, schema
            )
            if buffered_rows and (
                full_batches
                or len(buffered_rows) + len(remaining_rows) > _ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows = []
            yield from full_batches
            buffered_rows += remaining_rows
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def export_rows(content: bytes) -> list[dict]:
    """Return the non-empty rows below the header of the first sheet."""
    return list(_iter_typed_rows(content))


def _parse_workbook(
    content: bytes, file_metadata: dict, schema: pa.Schema
) -> tuple[list[pa.RecordBatch], list[dict]]:
    """Parse a workbook into full record batches and a list of remaining rows.

    A parse error invalidates the whole file, so rows are buffered as compact Arrow batches until parsing finishes.
    """
    full_batches = []
    rows = (row | file_metadata for row in _iter_typed_rows(content))
    try:
        while len(chunk := list(islice(rows, _ROWS_PER_BATCH))) == _ROWS_PER_BATCH:
            full_batches.append(pa.RecordBatch.from_pylist(chunk, schema))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise many exception types, and one bad file must not block the others.
        return [], [{"error": f"{type(error).__name__}: {error}"} | file_metadata]
    return full_batches, chunk if full_batches or chunk else [file_metadata]


def _iter_typed_rows(content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as workbook:
        rows = _iter_sheet_rows(workbook)
        row_no, header = next(rows, (1, {}))
        column_indexes = {
            name: index
            for index, name in sorted(header.items(), reverse=True)
            if row_no == 1
        }
        if missing_headers := [name for name in HEADERS if name not in column_indexes]:
            raise ValueError(f"the header lacks {', '.join(missing_headers)}")
        projected = (
            (row_no, [cells.get(column_indexes[name]) for name in HEADERS])
            for row_no, cells in rows
        )
        yield from (
            _convert_row(row_no - 1, *cells)
            for row_no, cells in projected
            if any(cell is not None for cell in cells)
        )


def _convert_row(
    row_no: int,
    url: Cell,
    views: Cell,
    likes: Cell,
    comments: Cell,
    er: Cell,
    text: Cell,
    date: Cell,
) -> dict:
    return {
        "row_no": row_no,
        "url": None if url is None else str(url),
        "views": _parse_counter(views),
        "likes": _parse_counter(likes),
        "comments": _parse_counter(comments),
        "er": float(er) if isinstance(er, Decimal) else None,
        "text": None if text is None else str(text),
        "published": (
            _format_serial_datetime(date) if isinstance(date, Decimal) else date
        ),
    }


def _parse_counter(cell: Cell) -> int | None:
    return int(cell) if isinstance(cell, Decimal) and -(2**63) <= cell < 2**63 else None


def _format_serial_datetime(days: Decimal) -> str | None:
    try:
        return (_SERIAL_EPOCH + timedelta(seconds=round(days * 86400))).isoformat(" ")
    except OverflowError:
        return None


def _iter_sheet_rows(workbook: ZipFile) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row of the first sheet as its row number and its cells keyed by column index."""
    rels = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
        for rel in rels
    }
    first_sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (sheet_rel_id,) = (
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    shared_strings = [
        _extract_text(item)
        for rel in rels
        if rel.get("Type").endswith("/sharedStrings")
        for item in _iter_elements(workbook, part_paths[rel.get("Id")], "si")
    ]
    row_no = 0
    for row in _iter_elements(workbook, part_paths[sheet_rel_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, index = {}, -1
        for cell in row:
            column_letters = cell.get("r", "").rstrip("0123456789")
            index = (
                _COLUMN_INDEX.get(column_letters, len(SEARCHED_COLUMNS))
                if column_letters
                else index + 1
            )
            if index < len(SEARCHED_COLUMNS):
                cells[index] = _parse_cell_value(cell, shared_strings)
        yield row_no, cells


def _iter_elements(
    workbook: ZipFile, part_path: str, name: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _get_local_name(element) == name:
                yield element
                element.clear()


def _parse_cell_value(cell: ElementTree.Element, shared: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _extract_text(cell) or None
    raw_value = next(
        (child.text for child in cell if _get_local_name(child) == "v"), None
    )
    if not raw_value:
        return None
    if cell_type == "s":
        return shared[int(raw_value)] or None
    try:
        return (
            Decimal(raw_value)
            if cell_type == "n" and math.isfinite(float(raw_value))
            else raw_value
        )
    except (ValueError, InvalidOperation):
        return raw_value


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate an element's plain text and rich-text runs, skipping phonetic hints."""
    if _get_local_name(element) == "t":
        return element.text or ""
    return "".join(
        [_extract_text(child) for child in element if _get_local_name(child) != "rPh"]
    )


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
