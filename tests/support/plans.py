"""Helpers for inspecting Spark query plans and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark SQL configs. Keys omit the ``spark.sql.`` prefix."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file a local session currently has on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes


@dataclass
class ShuffleMetrics:
    """Shuffle write totals for a group of jobs, and the maximum task count of any reduce stage."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_reducers: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics for the jobs run in the block. Metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.shuffleReadRecords():
            metrics.most_reducers = max(metrics.most_reducers, stage.numTasks())
