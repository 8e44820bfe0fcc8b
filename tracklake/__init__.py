"""tracklake: a Spark-native music-track data lake.

Stages source CSV, profiles candidate partition keys, publishes keyed track
messages, delivers them with Structured Streaming into a year/month raw table,
diverts malformed records, and builds the daily top-10 and monthly duration
marts, all as DataFrame jobs that Catalyst plans and a cluster runs.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (Arrow-batched UDFs) travel
# with the task by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
