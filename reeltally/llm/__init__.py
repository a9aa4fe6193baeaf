"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, a *word* is a run of characters other than ASCII whitespace, and null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

from reeltally import session

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(session)
