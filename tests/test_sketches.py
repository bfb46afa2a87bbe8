"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from groupmix.plain_sql import load_sql
from groupmix.plans.history import sketches
from tests.support.tables import to_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = tables.sql("""
        SELECT supplier_name, period, count(DISTINCT practice_code), count(DISTINCT pcn_code)
        FROM supplier_records, unnest([
            strftime(extract_date, '%Y-%m'), strftime(extract_date, '%Y'), 'all']) periods (period)
        WHERE supplier_name IS NOT NULL AND extract_date IS NOT NULL
        GROUP BY ALL""")
    estimates = sketches.approx_supplier_reach(spark, tables.dir)
    for actual, expected in zip(
        sorted(to_tuples(estimates)), sorted(to_tuples(exact)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(0.05 * b, 2) for a, b in zip(actual[2:], expected[2:])
        )


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    exact = tables.sql(f"""
        SELECT month_start, supplier, list(list_size ORDER BY list_size)
        FROM ({load_sql("monthly_records")}) WHERE list_size > 0 GROUP BY ALL""")
    estimates = sketches.approx_list_size_quantiles(spark, tables.dir)
    for actual, (*key, sizes) in zip(
        sorted(to_tuples(estimates)), sorted(to_tuples(exact)), strict=True
    ):
        assert actual[:3] == (*key, len(sizes))
        for q, value in zip((0.1, 0.5, 0.9, 0.99), actual[3:], strict=True):
            assert value in sizes
            assert bisect_left(sizes, value) / len(sizes) <= q + 0.01
            assert bisect_right(sizes, value) / len(sizes) >= q - 0.01


def test_heavy_hitters_include_all_frequent_codes_and_no_rare_codes(spark, tables):
    records = tables.rows("supplier_records")
    columns = ("practice_code", "pcn_code", "sub_icb")
    exact = Counter(
        (name, r[name]) for r in records for name in columns if r[name] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in to_tuples(sketches.approx_flooding_codes(spark, tables.dir))
    }
    assert {code for code, n in exact.items() if n >= 0.01 * len(records)} <= set(
        estimates
    )
    for code, n in estimates.items():
        assert exact[code] >= 0.005 * len(records) >= abs(n - exact[code])
