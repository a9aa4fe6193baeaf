"""Readers and writers for tables, raw files, the store and SQL databases."""

from pyspark import cloudpickle

from reeltally.sources import task_io, xlsx

# Only these modules run on executors. Pickle them by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(task_io)
cloudpickle.register_pickle_by_value(xlsx)
