"""Operators that prepare a text corpus for language model training. ``jobs`` combines them into runnable jobs.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and the tokenizer libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
