"""Prepare a training corpus for language models: extraction, filtering, deduplication, mixing and packing.

Every operator in this package follows two rules. Rows with a null id are dropped, because results cannot reference
them. Extra input columns never affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
