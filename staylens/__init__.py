"""staylens: Spark-native analytics for short-stay rental markets.

The library reads rental listings, listing details, guest reviews, district
lists and district boundaries, cleans and profiles them, measures supply,
demand and occupancy, ranks districts and listings, counts words, builds map
grids and recommends districts to guests with matrix factorization.

Every operator is a function from DataFrames to a DataFrame, so the same code
runs on a laptop session or on a cluster.  ``staylens.plans`` holds the named
jobs that read a folder of tables and return one result each.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few steps that run Python on executors (frequent-word summaries, exact
# quantile running counts, district scoring) are shipped by value, so the
# executors' Python workers need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
