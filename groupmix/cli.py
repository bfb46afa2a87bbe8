"""Command-line interface: ``python -m groupmix <job> <data_dir> <output_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from groupmix.catalog import BATCH_JOBS, FOLDER_JOBS, MERGES, STREAMS
from groupmix.session import session_builder
from groupmix.sources.store import Store
from groupmix.sources.tables import STREAM_SCHEMAS, read_table, stream_table

# A batch job accepts an option only if its signature has a parameter of the same name.
_OPTIONS = {
    "strict": {
        "action": "store_true",
        "help": "stop if a practice has several current rows",
    },
    "run_id": {
        "help": "the run to start or resume; by default derived from the inputs"
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rebuild only these days",
    },
    "cut_off": {
        "type": date.fromisoformat,
        "help": "learn from records dated before this day",
    },
    "pixels": {"type": int, "help": "the side of the picture"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    name = options.pop("job")
    runner = options.pop("run")
    runner(session_builder(f"groupmix {name}").getOrCreate(), name, **options)


def _run_batch(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, **options
) -> None:
    job = (BATCH_JOBS | FOLDER_JOBS)[name]
    store = Store(spark, output_dir)
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, output_dir, **options)
    else:
        store.publish(result=job(spark, data_dir, **options))
    print((store.current() or store).folder)


def _run_merge(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    merge_fn, table = MERGES[name]
    merge_fn(read_table(spark, data_dir, table), Store(spark, output_dir))


def _run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    stream_fn, *tables = STREAMS[name]
    inputs = [
        (
            stream_table(spark, f"{data_dir}/{table}.parquet", table, files_per_batch)
            if table in STREAM_SCHEMAS
            else read_table(spark, data_dir, table)
        )
        for table in tables
    ]
    stream_fn(*inputs, Store(spark, output_dir), every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groupmix")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)

    def add_command(
        name: str, job: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "output_dir", help="the folder that keeps this job's output"
        )
        command.set_defaults(run=runner)
        return command

    for name, job in (BATCH_JOBS | FOLDER_JOBS).items():
        command = add_command(name, job, _run_batch)
        for option in _OPTIONS.keys() & inspect.signature(job).parameters.keys():
            flag = "--" + option.replace("_", "-")
            command.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    for name, (merge_fn, _) in MERGES.items():
        add_command(name, merge_fn, _run_merge)
    for name, (stream_fn, *_) in STREAMS.items():
        command = add_command(name, stream_fn, _run_stream)
        command.add_argument(
            "--every", help='keep running, with a batch every e.g. "10 minutes"'
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
    return parser
