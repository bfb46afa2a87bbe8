"""Test that high-cardinality aggregations (about one group per row) scale tasks with input size."""

from datetime import date

import pytest

from groupmix.operators.partitions import estimate_task_count
from groupmix.plans.models.forecast import forecast_shares
from groupmix.plans.quality.records import profile_extracts
from tests.support.plans import work_done
from tests.support.tables import assert_same_rows, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
N_TASKS = 24


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    """Return records for 200 EMIS practices, 50 of which later also report TPP. Each row appears twice."""
    entries = [(month, n, "EMIS") for month in (JANUARY, FEBRUARY) for n in range(200)]
    entries += [(FEBRUARY, n, "TPP") for n in range(50)]
    rows = [
        {
            "src_order": order,
            "extract_date": month,
            "practice_code": f"P{n}",
            "supplier_name": name,
        }
        for order, (month, n, name) in enumerate(entries)
    ]
    records = write_tables(tmp_path, supplier_records=rows * 2).frame(
        spark, "supplier_records"
    )
    bytes_per_task = estimate_task_count(records, 1) // N_TASKS
    monkeypatch.setattr(
        "groupmix.operators.partitions.GROUPED_BYTES_PER_TASK", bytes_per_task
    )
    return records


def test_extract_profiling_uses_bounded_task_sizes(spark, log):
    expected = [(JANUARY, 400, 200, 200, 0, 0, 200, 0, 0)]
    expected += [(FEBRUARY, 500, 250, 200, 0, 0, 250, 50, 50)]
    with work_done(spark) as metrics:
        assert_same_rows(profile_extracts(log), expected)
    assert metrics.most_reducers >= N_TASKS
    assert metrics.shuffled_rows <= 900 + 450 + 2 * metrics.most_reducers


def test_monthly_deduplication_uses_bounded_task_sizes(spark, log):
    with work_done(spark) as metrics:
        shares = forecast_shares(log, months_ahead=1).filter("supplier_group = 'EMIS'")
        assert_same_rows(shares, [(0, "EMIS", 0.75), (1, "EMIS", 0.5625)])
    assert metrics.most_reducers >= N_TASKS
