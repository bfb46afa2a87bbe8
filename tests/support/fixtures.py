"""Pytest fixtures for the Spark session and the input datasets that every job is tested on.

Set TEST_TABLES to a comma-separated list of datasets to override the default. Each dataset is a
union of sources separated by ``+``. A source is a directory under TEST_DATA_DIR, ``empty``, or
``awkward`` (generated edge cases) with an optional seed, as in ``awkward7``.
"""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from groupmix.session import session_builder
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import SCHEMAS, InputTables, write_tables


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = os.environ.get("TEST_TABLES", "sf0.01+awkward").split(",")
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC so that jobs that depend on the session time zone fail.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Lower the threshold so that hot keys are split into slices even in small test tables.
    with patch("groupmix.operators.ordered.MIN_SLICE_ROWS", 24):
        yield session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> InputTables:
    rows_by_table = {name: [] for name in SCHEMAS}
    for source in request.param.split("+"):
        if source.startswith("awkward"):
            source_tables = generate_edge_case_tables(
                seed=int(source.removeprefix("awkward") or 0)
            )
        elif source == "empty":
            source_tables = {}
        else:
            sample = InputTables(Path(os.environ["TEST_DATA_DIR"]) / source)
            source_tables = {name: sample.rows(name) for name in SCHEMAS}
        for name in source_tables:
            rows_by_table[name] += source_tables[name]
    return write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
