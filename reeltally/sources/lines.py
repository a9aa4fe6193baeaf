"""Read and write text files in any supported encoding, preserving line order.

Each line is a row of ``path``, ``block``, ``position`` and ``line``. ``block`` and ``position`` order the
lines within a file and allow a large file to be numbered in parallel. Lines end in LF or CRLF.
"""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, regexp_replace, split

from reeltally.functions.charsets import decode_bytes, encode_text
from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.session import force_evaluation
from reeltally.sources import task_io
from reeltally.sources.files import list_files
from reeltally.toolkit.filesystem import Folder
from reeltally.toolkit.keyed import repartition_across_cores
from reeltally.toolkit.ordering import with_running_totals
from reeltally.toolkit.scratch import make_scratch_path

_LINES_PER_BLOCK = 100_000
_BLOCK_BYTES = 16 << 20


def read_lines(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    """Read lines from the given files and from all files under the given folders, regardless of file name."""
    return read_listing_lines(list_files(spark, paths), encoding)


def read_archive_lines(archive_df: DataFrame, encoding: str) -> DataFrame:
    """Read lines from an archive that has one row per file."""
    exploded_lines = posexplode(split(decode_bytes(col("content"), encoding), "\n"))
    return archive_df.select("path", exploded_lines.alias("position", "line")).select(
        "path",
        expr(f"position div {_LINES_PER_BLOCK} as block"),
        "position",
        _strip_trailing_cr(col("line")).alias("line"),
    )


def read_listing_lines(
    listing_df: DataFrame, encoding: str, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Read lines from the listed files, splitting each file into byte ranges that are read in parallel."""
    offsets_expr = f"explode(sequence(0L, size_bytes - 1, {block_bytes})) as block"
    blocks_df = repartition_across_cores(
        listing_df.filter("size_bytes > 0").selectExpr("path", offsets_expr),
        "path",
        "block",
    )
    read_blocks = partial(task_io.line_batches, block_bytes=block_bytes)
    lines_df = blocks_df.mapInArrow(
        read_blocks, "path string, block long, position int, line binary"
    )
    return lines_df.withColumn(
        "line", _strip_trailing_cr(decode_bytes(col("line"), encoding))
    )


def number_lines(lines_df: DataFrame, **marks: Column) -> DataFrame:
    """Add a 1-based ``line_no`` per file, and a running count of matching lines for each condition in ``marks``."""
    counters = {"line_no": lit(1)} | {
        name: condition.cast("int") for name, condition in marks.items()
    }
    return with_running_totals(
        lines_df, "path", col("block"), "position", **counters
    ).drop("block", "position")


def write_lines(
    lines_df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    encoding: str,
    append_to: Sequence[str] = (),
    always: Sequence[str] = (),
) -> None:
    """Write each row's ``line`` to the file ``name`` in a folder, sorted by ``order_by``.

    Existing files are replaced atomically. Files named in ``append_to`` keep their existing content
    before the new lines. Files named in ``always`` are written even if they have no lines.

    Sorting and encoding are distributed. Only the final concatenation of a file's part files runs in
    a single task, as a streaming byte copy.
    """
    spark = lines_df.sparkSession
    staging = Folder(spark, make_scratch_path(spark, "lines"))
    (
        lines_df.repartitionByRange("name", *order_by)
        .sortWithinPartitions("name", *order_by)
        .select("name", encode_text(col("line"), encoding).cast("string"))
        .write.partitionBy("name")
        .text(f"{staging.uri}/parts", compression="none")
    )
    part_folders = dict.fromkeys(always)
    part_folders |= {
        unquote(entry.removeprefix("name=")): f"{staging.uri}/parts/{entry}"
        for entry in staging.names("parts")
    }
    target = Folder(spark, folder)
    target.make()
    if part_folders:
        _concatenate_parts(spark, part_folders, target.uri, append_to)


def _concatenate_parts(
    spark: SparkSession,
    part_folders: dict[str, str | None],
    target_uri: str,
    append_to: Sequence[str],
) -> None:
    """Concatenate each file's parts into a temp file. The driver renames it, so a task retry cannot append twice."""
    temp_paths = {name: task_io.make_temp_path(target_uri) for name in part_folders}
    concat_plan = pa.table(
        {
            "path": list(temp_paths.values()),
            "head": pa.array(
                [
                    f"{target_uri}/{name}" if name in append_to else None
                    for name in part_folders
                ],
                pa.string(),
            ),
            "parts": pa.array(part_folders.values(), pa.string()),
        }
    )
    force_evaluation(
        spark.createDataFrame(concat_plan).mapInArrow(
            task_io.concatenate_batches, "path string"
        )
    )
    resolver = task_io.FileSystemResolver()
    for name, temp_path in temp_paths.items():
        resolver.move(temp_path, f"{target_uri}/{name}")


def _strip_trailing_cr(line: Column) -> Column:
    return with_optimizer_barrier(regexp_replace(line, r"\r\z", ""))
