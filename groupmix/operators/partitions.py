"""Repartitioning helpers for work that is expensive relative to its input size.

Spark sizes partitions by bytes, so it would otherwise process a few megabytes of archives, pages or
shapes in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_TASK = 16 << 20

# A narrow row takes tens of times more space in a hash table than in Parquet.
GROUPED_BYTES_PER_TASK = 4 << 20

# Typical Parquet row group size. A scan cannot be split more finely than its row groups.
_ROW_GROUP_BYTES = 128 << 20

# Spark's default size estimate for a table without statistics.
_UNKNOWN_SIZE_BYTES = (1 << 63) - 1


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores, or up to all shuffle partitions for large inputs."""
    spark = df.sparkSession
    n_by_size = min(
        _estimate_input_bytes(df) // _BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return df.repartition(max(n_by_size, spark.sparkContext.defaultParallelism), *keys)


def repartition_if_small(scan: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small scan across all cores. A large one has enough splits and is not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_input_bytes(scan) < cores * _ROW_GROUP_BYTES
    return scan.repartition(cores, id_column) if is_small else scan


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the tasks needed to use every core with at most ``bytes_per_task`` of input each."""
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    n_by_size = (
        -(-input_bytes // bytes_per_task)
        if input_bytes < _UNKNOWN_SIZE_BYTES
        else get_shuffle_partitions(spark)
    )
    return max(n_by_size, spark.sparkContext.defaultParallelism)


def estimate_aggregation_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed for a high-cardinality aggregation, with nearly one group per row."""
    return estimate_task_count(df, GROUPED_BYTES_PER_TASK)


def repartition_into_buckets(
    df: DataFrame, id_column: str, n_buckets: int
) -> DataFrame:
    """Hash rows by id into one partition per bucket, storing the bucket number in ``lot``.

    Grouping by ``lot`` and other keys then needs no further shuffle. This pre-aggregates skewed keys
    as map-side aggregation would, but with hash tables of a known size.
    """
    bucket = F.pmod(F.xxhash64(id_column), F.lit(n_buckets)).cast("int")
    return df.withColumn("lot", bucket).repartitionById(n_buckets, "lot")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` fit within the broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, or a very large value if unknown."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
