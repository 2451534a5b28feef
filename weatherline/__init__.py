"""Weather-station telemetry on Spark: decode, enrich, store and report.

The few pandas UDFs and stateful functions of this package run on executors,
which need not have the package installed: registering it with PySpark's
cloudpickle makes those functions travel by value with each job.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
