"""streamkeel: keyed event analytics on Spark.

Operators are plain functions from DataFrame to DataFrame.  They cover filters and
routing, enrichment, grouped and running statistics, time and count windows,
watermarks and late data, timer alerts, sequence patterns and delivery to topics
and tables.  Every one of them is written with Spark's DataFrame API so that
Catalyst plans it and the work is spread over the cluster; per-key ordered scans
are cut into time slices so that one busy key never lands whole in one task.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package travel to Python workers by value, so workers run them
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
