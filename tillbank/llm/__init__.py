"""Preparing language-model training text: archives, extraction, filters, near-duplicates, packing.

Tasks get this package's code together with their functions, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
