"""Business rules shared by all reports: valid memberships and each practice's supplier.

``scope`` lists columns, such as ``bundle_id``, that split the inputs into independent datasets.
Strings are always compared exactly, so ``emis`` and ``EMIS`` are different suppliers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate, last_per_key, filter_unique_keys
from groupmix.sources.tables import read_tables

# The two suppliers that the map compares.
MAIN_SUPPLIERS = ("EMIS", "TPP")

# Areas are assigned per practice, so a network spanning several uses its first member's area.
PARENT_AREA_AGG = "min_by(sub_icb, src_order) AS sub_icb"


def filter_current_memberships(memberships: DataFrame) -> DataFrame:
    """Keep rows with a null end date. Future and unparseable end dates also count as ended."""
    return memberships.filter("end_date IS NULL")


def get_valid_members(memberships: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the current membership of each practice that has exactly one.

    All null practice codes are grouped as one practice.
    """
    keys = [*scope, "practice_code"]
    current = filter_current_memberships(memberships).select(
        *keys, "src_order", "pcn_code", "sub_icb"
    )
    return filter_unique_keys(current, keys)


def get_latest_records(
    records: DataFrame, scope: Sequence[str] = (), steady: Sequence[str] = ("supplier",)
) -> DataFrame:
    """Return each practice's latest record by log position, even if its ``supplier`` is null.

    ``steady`` only affects performance; see :func:`last_per_key`.
    """
    renamed = records.withColumnRenamed("supplier_name", "supplier")
    valid_records = renamed.filter("practice_code IS NOT NULL")
    return last_per_key(valid_records, [*scope, "practice_code"], ["src_order"], steady)


def member_suppliers(
    memberships: DataFrame,
    records: DataFrame,
    scope: Sequence[str] = (),
    steady: Sequence[str] = ("supplier",),
) -> DataFrame:
    """Left-join members to their latest record, taking network and area from the membership only."""
    latest = get_latest_records(records, scope, steady).drop(
        "src_order", "pcn_code", "sub_icb"
    )
    # Both sides are already partitioned and sorted by practice, so a sort-merge join is cheaper
    # than a broadcast join regardless of their estimated sizes.
    return get_valid_members(memberships, scope).join(
        latest.hint("merge"), [*scope, "practice_code"], "left"
    )


def filter_countable_members(practices: DataFrame) -> DataFrame:
    """Keep the members counted in network reports: those with both a network and a supplier."""
    return practices.filter("pcn_code IS NOT NULL AND supplier IS NOT NULL")


def count_by_network_and_supplier(
    practices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_practices`` for each observed combination of network and supplier."""
    group_keys = [*scope, "pcn_code", "supplier"]
    return aggregate(
        filter_countable_members(practices), group_keys, "count(*) AS n_practices"
    )


def parent_areas(practices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each network's ``sub_icb`` from its first member, even if that has no supplier."""
    return aggregate(
        practices.filter("pcn_code IS NOT NULL"), [*scope, "pcn_code"], PARENT_AREA_AGG
    )


def compute_supplier_mix(practices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the counts by supplier and the parent area of each network with a countable member."""
    return aggregate(
        practices.filter("pcn_code IS NOT NULL"),
        [*scope, "pcn_code"],
        "count(supplier) AS n_practices",
        "count_if(supplier = 'EMIS') AS n_emis",
        "count_if(supplier = 'TPP') AS n_tpp",
        "count_if(supplier = 'Unknown') AS n_unknown",
        "count_if(supplier NOT IN ('EMIS', 'TPP', 'Unknown')) AS n_other",
        PARENT_AREA_AGG,
    ).filter("n_practices > 0")


def read_member_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from ``data_dir`` and apply :func:`member_suppliers`."""
    return member_suppliers(
        *read_tables(spark, data_dir, "memberships", "supplier_records")
    )
