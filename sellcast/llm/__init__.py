"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors;
:mod:`sellcast.llm.jobs` applies them to the tables of a data folder.

Operators take the names of the columns they read and select only those, so
further columns of any name do no harm.  They return new result tables keyed
by the id column instead of widening the input.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with their code, so executors need
# no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
