"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
