"""Spark session settings tuned for these jobs. They affect performance only."""

from pyspark.sql import SparkSession

# The jobs consist of many short stages, so per-stage overhead is significant.
SETTINGS = {
    # Cache generated code across streaming micro-batches and graph search iterations.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # AQE regenerates the plan description after every stage; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Do not record the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def session_builder(app_name: str = "groupmix") -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS`` applied.

    The master, resource sizing and shared folder come from the cluster configuration.
    """
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
