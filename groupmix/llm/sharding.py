"""Stable sharding by weighted rendezvous hashing, using only native Spark expressions.

Each key goes to the shard with the highest pseudo-random score (Thaler and Ravishankar, 1998;
weighting from Schindelhauer and Schomaker, 2005). A score depends only on the key, the shard number
and its weight. Adding a shard or raising its weight therefore only moves records into that shard,
and setting a weight to zero only moves that shard's records out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import get_shuffle_partitions
from groupmix.sources.staging import stage

# Approximate maximum number of rows in one ``row_number`` window partition.
SLICE_ROWS = 1 << 18


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """Return the shard for column ``key``. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, so widening their type does not change their shard. Null is treated
    as a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        key_hash = F.shiftrightunsigned(
            F.xxhash64(F.col(key).cast("string"), shard), 12
        )
        return F.struct(
            (-weight / F.log((key_hash + 0.5) / 2**52)).alias("bid"),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Slots are ordered by a hash of the key, which shuffles each shard reproducibly. All rows are
    kept: rows with a null or duplicate key share a shard and get distinct slots in unspecified
    order. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.

    No single task numbers an entire shard. Shards are split into slices by hash, slices skewed by a
    hot key are salted, and only the slice row counts are combined to compute offsets.
    """
    sharded = stage(
        records.select(
            F.struct("*").alias("record"),
            rendezvous_shard(key, weights).alias("shard"),
            F.xxhash64(F.col(key).cast("string")).alias("draw"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    n_slices = max(
        2 * sharded.count() / slice_rows,
        4 * get_shuffle_partitions(records.sparkSession),
    )
    slice_bits = math.ceil(n_slices * max(weights) / sum(weights)).bit_length()
    sliced = sharded.withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    salt_counts = aggregate(
        sliced, ["shard", "slice"], f"ceil(count(*) / {slice_rows}) AS n_salts"
    )
    salted = skew_join(
        sliced, stage(salt_counts.filter("n_salts > 1")), ["shard", "slice"], "left"
    )
    salted = salted.withColumn(
        "salt", F.expr("pmod(xxhash64(row_id), coalesce(n_salts, 1))")
    )

    partition_keys = ["shard", "slice", "salt"]
    offset_expr = "sum(count(*)) OVER (PARTITION BY shard ORDER BY slice, salt) - count(*) AS base"
    index_expr = "row_number() OVER (PARTITION BY shard, slice, salt ORDER BY draw, row_id) - 1 AS place"
    numbered = skew_join(
        salted.selectExpr("*", index_expr),
        stage(aggregate(salted, partition_keys, offset_expr)),
        partition_keys,
    )
    record = F.col("record").withField("shard", F.col("shard"))
    record = record.withField("slot", F.expr("base + place"))
    return numbered.select(record.alias("record")).select("record.*")
