"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output columns:

- an output column replaces an input column of the same name, and no other column name can cause a conflict;
- null text is treated as empty, and texts are never truncated;
- duplicate rows get identical results, and a null id is a valid id that sorts first;
- empty input yields an empty DataFrame with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
