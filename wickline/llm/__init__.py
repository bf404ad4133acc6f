"""Operators that turn a web crawl into a training corpus for language models.

Each module implements one operator. Documents have ``doc_id`` and ``text`` columns; pages have
``page_id``, ``url`` and ``html``. Operators select their required columns first to avoid name
collisions with other input columns. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
