"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a documents table (``doc_id``, ``text``,
``source``, ...): quality rules, near-duplicates, benchmark decontamination,
secret, license and toxicity scans, language identification, tokenization, token
storage, sharding, web archives, phrases and manifests. ``jobs`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package are sent to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
