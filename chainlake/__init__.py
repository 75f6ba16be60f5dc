"""chainlake: chain-data lakehouse operators on Apache Spark.

The library turns an indexer's raw Ethereum feeds (header, uncle, transaction,
receipt, log and state-diff deliveries, plus a content-addressed blob store)
into keyed index tables, and answers the questions an indexer asks of them:
which height ranges must be fetched again, which header wins a fork, what a
miner earned, whether a trie path was removed, which blobs are corrupt.

Everything is a DataFrame-in, DataFrame-out function; only ``sources``,
``plans`` and ``streaming`` touch storage.
"""

__all__ = ["session", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined here are shipped to executors by value, so workers run
# them whether or not the package is installed on their machines.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
