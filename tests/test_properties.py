"""Property-based tests for the main report."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from groupmix.plans.members import member_suppliers, count_by_network_and_supplier
from tests.support.tables import assert_same_rows

CODES = st.sampled_from([*"ABCDEFa", "", None])
NETWORKS = st.sampled_from(["N1", "N2", None])
SUPPLIERS = st.sampled_from(["EMIS", "TPP", "emis", None])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    current=st.lists(st.tuples(CODES, NETWORKS), min_size=4),
    ended=st.lists(st.tuples(CODES, NETWORKS, st.sampled_from([" ", "29990101"]))),
    log=st.lists(st.tuples(CODES, SUPPLIERS), min_size=8),
    n_partitions=st.integers(1, 5),
)
def test_counts_are_invariant_to_history_duplicates_and_partitioning(
    spark, current, ended, log, n_partitions
):
    n_rows = Counter(code for code, _ in current)
    latest_supplier = dict(log) | {None: None}
    group_keys = [
        (network, latest_supplier.get(code))
        for code, network in current
        if n_rows[code] == 1
    ]
    expected = [(*key, n) for key, n in Counter(group_keys).items() if None not in key]

    membership_rows = enumerate([*ended, *[(*row, None) for row in current]])
    memberships = spark.createDataFrame(
        [(order, "A1", *row) for order, row in membership_rows],
        "src_order long, sub_icb string, practice_code string, pcn_code string, end_date string",
    )
    superseded = [(code, "Older") for code, _ in log]
    records = spark.createDataFrame(
        [(order, *row) for order, row in enumerate(superseded + log)] * 2,
        "src_order long, practice_code string, supplier_name string",
    )
    inputs = [df.repartition(n_partitions) for df in (memberships, records)]
    assert_same_rows(count_by_network_and_supplier(member_suppliers(*inputs)), expected)
