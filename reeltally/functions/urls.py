"""Extract reel ids from video URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, substr, when

from reeltally.functions.text import strip

WATCH_PREFIX = "https://video.example/watch?v="
SHORTS_PREFIX = "https://video.example/shorts/"


def reel_id_of(url: Column | str, prefix: str = WATCH_PREFIX) -> Column:
    """Extract the reel id from a URL by removing the watch prefix and surrounding whitespace.

    Extra query parameters and other URL formats remain part of the id, to match the stored history.
    """
    return strip(replace(url, lit(prefix)))


def remove_prefix(text: Column, prefix: str) -> Column:
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def base_id_of(reel_id: Column, shorts_prefix: str = SHORTS_PREFIX) -> Column:
    """Extract the base video id from a reel id by removing the shorts prefix, query parameters and fragment."""
    return regexp_extract(remove_prefix(reel_id, shorts_prefix), "^[^&?#]*", 0)
