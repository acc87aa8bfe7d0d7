"""Operators that turn a web crawl into training data for language models.

Every operator takes DataFrames and returns DataFrames. Nothing else in the library imports this
package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
