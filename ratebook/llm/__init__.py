"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with the columns `doc_id` (an integer) and `text`. They read no
other columns unless documented, so extra columns may have any name. Null text is treated as an
empty string. Texts are never truncated.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
