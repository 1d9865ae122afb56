"""Operators that prepare text corpora for training language models.

Each module holds one operator: near-duplicate grouping, URL filtering, chat
formatting, toxicity scoring, benchmark decontamination, token counting,
repeated-passage removal, language-model scoring, source mixing and quality
rules. All take and return DataFrames; ``jobs`` runs them over a folder of
corpus tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
