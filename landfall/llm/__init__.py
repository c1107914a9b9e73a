"""Preparation of language-model training text: filtering, near duplicates, benchmark
decontamination, source mixing, token files and sharding.

Every operator takes and returns DataFrames. ``landfall.llm.queries`` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Ship the functions that tasks run with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
