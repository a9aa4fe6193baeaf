"""Match words within edit distance 1 using an equi-join instead of an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_edit_patterns(df: DataFrame, word_column: str) -> DataFrame:
    """Explode each word into one row per wildcard ``pattern``, with ``*`` replacing a letter or inserted at any position.

    Two words share a pattern if and only if they differ by at most one insertion, deletion or substitution.
    """
    pattern_expr = f"left({word_column}, _slot div 2) || '*' || substr({word_column}, (_slot + 1) div 2 + 1)"
    exploded_df = df.withColumn(
        "_slot", expr(f"explode(sequence(0, 2 * length({word_column})))")
    )
    return exploded_df.withColumn("pattern", expr(pattern_expr)).drop("_slot")
