"""Text corpus preparation for language model training. See README.md in this folder for the operators.

Task code is pickled by value, so the library doesn't need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
