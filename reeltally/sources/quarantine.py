"""Quarantine invalid input so that a job can continue and the records can be inspected later."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reeltally.sources.tables import write_table

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, path: str, description: str) -> int:
    """Write the rows to a new table, log a warning if there are any, and return the row count."""
    observation = Observation()
    write_table(df.observe(observation, F.count("*").alias("rows")), path)
    count = observation.get["rows"]
    if count:
        log.warning("%s: %d, set aside in %s", description, count, path)
    return count
