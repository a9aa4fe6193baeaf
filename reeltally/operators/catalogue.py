"""The reel catalogue: one row per reel, built from its first sighting and never updated by later ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from reeltally.functions.dates import publish_date_of
from reeltally.functions.labels import NO_LABEL, parse_project_collection
from reeltally.functions.text import clean_text, title_of
from reeltally.operators.sightings import LOAD_ORDER, get_first_sightings
from reeltally.operators.tagging import with_labels
from reeltally.schemas import REELS
from reeltally.toolkit.keyed import build_bloom_filter, skew_join
from reeltally.toolkit.scratch import materialize


def find_new_reels(
    sightings: DataFrame, reels: DataFrame, sighting_keys: DataFrame | None = None
) -> DataFrame:
    """Return the first sighting of every reel that is not in the catalogue.

    Text makes up most of an export's size, and few reels are new. So the positions of those sightings are
    computed from the ids alone, and only the matching rows are then fetched. ``sighting_keys`` may provide the
    same sightings without their text, if that is cheaper to read.
    """
    positions = get_first_sightings(
        sightings if sighting_keys is None else sighting_keys, ["reel_id"], []
    )
    positions = positions.join(select_distinct_reels(reels), "reel_id", "left_anti")
    positions = materialize(positions.select("file_seq", "row_no"), "first-sightings")
    candidates = sightings.filter(build_bloom_filter(positions, positions.columns))
    candidates = candidates.select(
        "reel_id", *LOAD_ORDER, "channel_id", "url", "text", "published"
    )
    return skew_join(candidates, positions, positions.columns, "left_semi").distinct()


def build_catalogue_rows(
    first_sightings: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Clean, date and label first sightings. ``first_seen`` and ``first_channel_id`` record their origin."""
    cleaned = first_sightings.withColumns(
        {
            "publish_date": publish_date_of("published"),
            "reel_name": title_of("text"),
            "text": clean_text("text"),
        }
    )
    return with_labels(cleaned, vocabulary).selectExpr(
        *REELS.columns, "run_date as first_seen", "channel_id as first_channel_id"
    )


def build_new_catalogue_rows(
    sightings: DataFrame, reels: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build the rows to append to the catalogue. Cleaning and tagging run only on new reels."""
    return build_catalogue_rows(find_new_reels(sightings, reels), vocabulary)


def relabel(reels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Relabel every catalogue row with the given vocabulary, adding its old labels and a ``relabelled`` flag.

    A collection that lists the same projects in a different order counts as unchanged and keeps its stored value.
    """
    with_old_labels = reels.withColumns(
        {"old_cartoon": col("cartoon"), "old_collection": col("cartoon_collection")}
    )
    is_relabelled = (col("cartoon") != col("old_cartoon")) | (
        parse_project_collection("cartoon_collection")
        != parse_project_collection("old_collection")
    )
    return (
        with_labels(with_old_labels, vocabulary)
        .withColumn("relabelled", is_relabelled)
        .withColumn(
            "cartoon_collection",
            expr("if(relabelled, cartoon_collection, old_collection)"),
        )
    )


def select_distinct_reels(reels: DataFrame, *columns: str) -> DataFrame:
    """Select ``reel_id`` and ``columns``, dropping the exact duplicates that repeated loads left in older tables."""
    return reels.select("reel_id", *columns).distinct()


def with_label(df: DataFrame, reels: DataFrame, *columns: str) -> DataFrame:
    """Add each reel's ``cartoon``, which is ``none`` for uncatalogued reels, and other catalogue columns."""
    labelled = df.join(
        select_distinct_reels(reels, "cartoon", *columns), "reel_id", "left"
    )
    return labelled.withColumn("cartoon", coalesce("cartoon", lit(NO_LABEL)))
