from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reeltally.schemas import VOCABULARY, WORKBOOK_FILES
from reeltally.sources.files import (
    list_files,
    list_archive_files,
    read_files,
    extract_archive,
)
from reeltally.sources.lines import (
    read_listing_lines,
    number_lines,
    read_lines,
    write_lines,
)
from reeltally.sources.task_io import FileSystemResolver
from reeltally.sources.vocabulary import (
    read_vocabulary_files,
    get_complete_rules,
    write_vocabulary,
)
from tests.support import create_df, collect_sorted, clone_session


def test_extracted_files_with_special_names_are_listed_and_read(spark, tmp_path):
    contents = {
        "top.xlsx": b"1",
        "a b/[1]+%20#?/ё.gz": b"\x00\xff",
        "a b/_hidden": b"22",
        "c/empty.xlsx": b"",
    }
    archive_df = create_df(
        spark,
        WORKBOOK_FILES,
        [(path, datetime(2024, 3, 1), contents[path]) for path in contents],
    )
    extract_archive(archive_df, str(tmp_path))
    listing_df = list_files(spark, [str(tmp_path)])
    archive_listing_df = list_archive_files(archive_df, str(tmp_path))
    assert collect_sorted(listing_df, "path", "size_bytes") == collect_sorted(
        archive_listing_df, "path", "size_bytes"
    )
    assert dict(read_files(listing_df).collect()) == {
        f"file:{tmp_path}/{path}": contents[path] for path in contents
    }


@pytest.mark.parametrize("path", ["../outside", "a/../../outside", "/absolute"])
def test_extract_archive_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="leaves its folder"):
        extract_archive(
            create_df(spark, WORKBOOK_FILES, [(path, datetime(2024, 3, 1), b"x")]),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside").exists()


def test_interrupted_write_leaves_only_original_file(spark, tmp_path):
    target_path = tmp_path / "list.csv"
    target_path.write_bytes(b"earlier")
    with pytest.raises(KeyboardInterrupt), FileSystemResolver().create(
        f"file:{target_path}"
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert collect_sorted(read_files(list_files(spark, [str(tmp_path)]))) == [
        (f"file:{target_path}", b"earlier")
    ]


def test_parallel_read_preserves_line_numbers(spark, tmp_path):
    lines = [
        "#" if line_no % 97 == 0 else "" if line_no % 5 == 0 else f"строка\r{line_no}"
        for line_no in range(1, 3001)
    ]
    (tmp_path / "long {1}.csv").write_bytes("\r\n".join([*lines, ""]).encode("cp1251"))
    lines_df = read_listing_lines(
        list_files(spark, [str(tmp_path / "long {1}.csv")]), "cp1251", block_bytes=2000
    )
    assert lines_df.select("block").distinct().count() > 10
    numbered_df = number_lines(lines_df, marks=col("line") == "#")
    assert collect_sorted(numbered_df, "line_no", "marks", "line") == [
        (n, n // 97, line) for n, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("block_bytes", [1, 5, 1000])
def test_lines_are_read_consistently_across_file_and_block_sizes(
    spark, tmp_path, block_bytes
):
    lines_by_file = {
        "small.csv": ["один"],
        "large.csv": ["один", "", "три"],
        "_mark.csv": ["п»їone"],
        ".blank": ["", "", "x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), "cp1251")
    numbered_df = number_lines(
        read_listing_lines(list_files(spark, [str(tmp_path)]), "cp1251", block_bytes)
    )
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], 1)
    ]
    assert collect_sorted(numbered_df, "path", "line_no", "line") == sorted(expected)


def test_number_lines_does_not_broadcast(spark, tmp_path, capsys):
    (tmp_path / "list.csv").write_text("one\ntwo\n")
    numbered_df = number_lines(read_lines(spark, [str(tmp_path)], "cp1251"))
    assert sorted((row.line_no, row.line) for row in numbered_df.collect()) == [
        (1, "one"),
        (2, "two"),
    ]
    numbered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_read_lines_fails_for_missing_file(spark, tmp_path):
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        read_lines(spark, [str(tmp_path / "typo.csv")], "cp1251").collect()


def test_parallel_write_preserves_line_order(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbers_df = session.range(3000).repartition(5)
    lines_df = numbers_df.selectExpr(
        "'ж = 1.csv' as name", "-id as place", "'строка ' || id as line"
    )
    write_lines(lines_df, str(tmp_path), ["place"], "cp1251")
    assert [path.name for path in tmp_path.iterdir()] == ["ж = 1.csv"]
    expected = "".join(f"строка {i}\n" for i in reversed(range(3000)))
    assert (tmp_path / "ж = 1.csv").read_bytes() == expected.encode("cp1251")


def test_vocabulary_round_trips_exactly(spark, tmp_path):
    rules = [
        (1, " ёжик ", 'A; "B"', None),
        (2, '"', "#", "any"),
        (3, " ;", "Ёжики ", " канал"),
    ]
    write_vocabulary(
        create_df(spark, VOCABULARY, reversed(rules)), str(tmp_path), "rules.csv"
    )
    assert (
        collect_sorted(
            get_complete_rules(read_vocabulary_files(spark, str(tmp_path))).drop("path")
        )
        == rules
    )
