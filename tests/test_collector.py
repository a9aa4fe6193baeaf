from reeltally.plans.collector import record_collection, rewrite_retry_list
from reeltally.schemas import CHANNELS, DOWNLOADS, MANIFEST_LINES
from reeltally.sources.tables import read_table
from tests.support import create_df, collect_sorted

REGISTRY = [
    ("B", "Песни; 🐾 ", "u/b\t", None, 1, 0),
    ("A", "Ёжики", "u/a", "сказки", 1, 0),
    ("C", "closed", "u/c", "x", 1, 1),
    ("D", "unknown state", "u/d", "x", 1, None),
]


def test_retry_list_can_be_reprocessed_until_empty(spark, tmp_path):
    channels_df = create_df(spark, CHANNELS, REGISTRY)
    manifest_path = tmp_path / "manifest.csv"
    retry_path = tmp_path / "retry.csv"

    downloads_df = create_df(
        spark,
        DOWNLOADS,
        [(1, "u/a", 1, None, True, "./data\\a.xlsx"), (2, "u/b", 1, None, False)],
    )
    first_run = record_collection(channels_df, downloads_df, str(tmp_path))
    first_section = "+++;+;+;+;\nu/a;OK;./data/a.xlsx;Ёжики;сказки;A;\nu/b;failed;none;Песни? ? ;;B;\n"
    assert (first_run.failed, first_run.total) == (1, 2)
    assert manifest_path.read_bytes() == first_section.encode("cp1251")
    assert retry_path.read_bytes() == "Песни? ?;u/b;u/b;;\n".encode("cp1251")

    downloads_df = create_df(
        spark, DOWNLOADS, [(3, "u/b", 1, None, True, "./data/b.xlsx")]
    )
    second_run = record_collection(
        channels_df, downloads_df, str(tmp_path), channel_lists=[str(retry_path)]
    )
    assert (second_run.failed, second_run.total) == (0, 1)
    assert (
        manifest_path.read_text("cp1251")
        == first_section + "+++;+;+;+;\nu/b;OK;./data/b.xlsx;Песни? ?;;B;\n"
    )
    assert retry_path.read_bytes() == b""


def test_each_channel_list_gets_manifest_section_and_short_lines_are_quarantined(
    spark, tmp_path
):
    channel_lists = {
        "1.csv": "z;;u/?;t\ncut;short\n\ny;;u/c;t\n",
        "2.csv": "only;short\n",
        "3.csv": "x;;u/a;t\n",
    }
    for name, text in channel_lists.items():
        (tmp_path / name).write_text(text)
    landing_dir = tmp_path / "landing"
    downloads_df = create_df(
        spark,
        DOWNLOADS,
        [(1, "u/?", 1, None, True, "p"), (2, "u/c", 1, None, True, None)],
    )
    list_paths = [str(tmp_path / name) for name in channel_lists]
    record_collection(
        create_df(spark, CHANNELS, REGISTRY), downloads_df, str(landing_dir), list_paths
    )
    sections = (landing_dir / "manifest.csv").read_text().split("+++;+;+;+;\n")
    assert sections == [
        "",
        "u/?;failed;none;z;t;;\nu/c;OK;none;y;t;C;\n",
        "",
        "u/a;failed;none;x;t;A;\n",
    ]
    quarantined_df = spark.read.parquet(f"{landing_dir}/quarantine/*")
    assert collect_sorted(quarantined_df, "line_no", "line") == [
        (1, "only;short"),
        (2, "cut;short"),
    ]


def test_empty_collection_appends_separator_after_truncated_line(spark, tmp_path):
    (tmp_path / "manifest.csv").write_text("u/a;OK;./da")
    record_collection(CHANNELS.empty(spark), DOWNLOADS.empty(spark), str(tmp_path))
    assert (tmp_path / "manifest.csv").read_text() == "u/a;OK;./da\n+++;+;+;+;\n"


def test_rewrite_retry_list_overwrites_existing_file(spark, sample_data, tmp_path):
    (tmp_path / "retry.csv").write_text("earlier;u;u;t;\n" * 100)
    lines_df = rewrite_retry_list(
        read_table(spark, str(sample_data / "sf0.01"), MANIFEST_LINES), str(tmp_path)
    )
    expected = "".join(
        f"{line}\n" for _, line in collect_sorted(lines_df, "line_no", "line")
    )
    assert expected and (tmp_path / "retry.csv").read_bytes() == expected.encode(
        "cp1251"
    )
