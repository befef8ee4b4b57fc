"""Preparing text for language-model training: cleaning, deduplicating, encoding and searching a corpus.

Each module holds one operator that takes DataFrames and returns DataFrames.
``jobs`` applies them to the tables of a corpus folder.  Functions that run in
Python tasks travel with the task, so executors need not have the package.
"""

import sys

from cardrisk.session import ship_by_value

ship_by_value(sys.modules[__name__])
