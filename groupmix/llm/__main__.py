"""Command-line interface: ``python -m groupmix.llm <job> <data_dir> <output_dir>``."""

import argparse
import inspect
from collections.abc import Sequence

from groupmix.llm import queries
from groupmix.session import session_builder
from groupmix.sources.store import Store

JOBS = (
    queries.duplicate_groups,
    queries.deduplicated_lines,
    queries.shared_passages,
    queries.document_languages,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.stored_token_ids,
    queries.packed_pieces,
    queries.document_shards,
    queries.benchmark_leaks,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its ``result`` table and any ``files``, and print the output directory."""
    parser = argparse.ArgumentParser(prog="groupmix.llm")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "output_dir", help="the folder that keeps this job's output"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = session_builder(f"groupmix {options.job.__name__}").getOrCreate()
    with Store(spark, options.output_dir).new_version() as version:
        writes_files = "folder" in inspect.signature(options.job).parameters
        job_kwargs = {"folder": version.path("files")} if writes_files else {}
        version.write("result", options.job(spark, options.data_dir, **job_kwargs))
    print(version.folder)


if __name__ == "__main__":
    main()
