"""Group composition and coverage maps on Spark.

Given dated memberships of practices in networks (PCNs) and a log of each practice's IT supplier,
the jobs in this package compute each network's supplier mix, join it to its parent area and
geometry, and publish reports and map layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python helpers used inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
