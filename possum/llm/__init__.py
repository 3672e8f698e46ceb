"""Preparing text corpora for language-model training: quality scores and rules, URL
filters, near-duplicate and benchmark removal, language identification, chat
formatting, source mixing, token counts and token files."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Spark's Python workers with each job, so the
# workers need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
