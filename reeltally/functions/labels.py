"""Convert between project lists and the catalogue's two label columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    get,
    size,
    sort_array,
    split,
    when,
)

# Sentinel labels stored for a reel with no project and for one with multiple projects ("compilation").
NO_LABEL = "none"
COMPILATION = "сборник"


def project_label(projects: Column) -> Column:
    """Derive ``cartoon`` from distinct projects: the project if there is exactly one, otherwise a sentinel label."""
    count = size(projects)
    return (
        when(count > 1, COMPILATION)
        .when(count == 1, get(projects, 0))
        .otherwise(NO_LABEL)
    )


def format_project_collection(projects: Column) -> Column:
    """Derive ``cartoon_collection``: a compilation's sorted projects joined by ``|``, otherwise ``NO_LABEL``."""
    return when(size(projects) > 1, array_join(projects, "|")).otherwise(NO_LABEL)


def parse_project_collection(collection: Column | str) -> Column:
    """Split a stored collection into distinct project names, sorted because older rows store them in any order."""
    return sort_array(array_distinct(split(collection, r"\|")))


def is_single_project(label: Column) -> Column:
    """Check whether a label is a project name rather than ``NO_LABEL`` or ``COMPILATION``."""
    return ~label.isin(NO_LABEL, COMPILATION)
