"""Skew-tolerant joins and global aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupmix.operators.partitions import fits_broadcast

_SIEVE_WORDS = 1 << 21

# Each broadcast row has several words of overhead, so store a page of filter words per row.
_BLOOM_PAGE_WORDS = 8


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Neither holds in the common case of joining rows to an
    aggregate on the same key. Adding the keys' hash as a join key gives the join its own shuffles.
    Spark still decides whether a side is small enough to broadcast.
    """
    key_hash = _hash_join_keys(left_df, right_df, keys)
    left_hashed, right_hashed = (
        df.withColumn("_key_hash", key_hash) for df in (left_df, right_df)
    )
    return left_hashed.join(right_hashed, ["_key_hash", *keys], how).drop("_key_hash")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows of ``df`` whose key is not in ``keys_df``, without shuffling ``df``.

    Use it before a join that would shuffle large rows only to discard them. The Bloom filter has
    at most ``_SIEVE_WORDS`` 64-bit words, so the broadcast size is bounded regardless of
    ``keys_df``. There are no false negatives. The false positive rate is about 1% at ten million
    keys and rises beyond that. This reads ``keys_df``, so stage it first if it is expensive.
    """
    return (
        _with_bloom_match(df, keys_df, keys, "inner").filter("_passes").drop("_passes")
    )


def bloom_split(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that :func:`bloom_prefilter` keeps and those it drops.

    The dropped rows cannot match, so an outer join does not need to shuffle them.
    """
    flagged = _with_bloom_match(df, keys_df, keys, "left")
    return bloom_prefilter(df, keys_df, keys), flagged.filter(
        "_passes IS NOT TRUE"
    ).drop("_passes")


def bloom_prefilter_if_large(
    scan: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter`, unless the scan is cheaper to broadcast than to filter."""
    return scan if fits_broadcast(scan) else bloom_prefilter(scan, keys_df, keys)


def with_global_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
    """Add table-wide SQL aggregates to every row, without moving the table to a single partition.

    ``df`` is read twice, so stage it first if it is expensive.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in aggregates.items()
    )
    global_aggregates = df.selectExpr(f"struct({fields})").scalar()
    return df.withColumn("_overall", global_aggregates).select(
        *df.columns, "_overall.*"
    )


def _with_bloom_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each row to its Bloom filter page and add the membership test result as ``_passes``."""
    page_sql = f"pmod(_key_hash >> 24, {_SIEVE_WORDS // _BLOOM_PAGE_WORDS}) AS _page"
    word_index_sql = f"int(pmod(_key_hash >> 18, {_BLOOM_PAGE_WORDS}))"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((_key_hash >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    key_hash = _hash_join_keys(df, keys_df, keys).alias("_key_hash")
    page_words_sql = ", ".join(
        f"bit_or(IF(word = {n}, bits, 0))" for n in range(_BLOOM_PAGE_WORDS)
    )
    key_bits = keys_df.select(key_hash).selectExpr(
        page_sql, f"{word_index_sql} AS word", f"{bitmask_sql} AS bits"
    )
    pages = key_bits.groupBy("_page").agg(F.expr(f"array({page_words_sql}) AS _words"))
    hashed = df.select("*", key_hash).selectExpr("*", page_sql)
    might_contain_sql = f"(({bitmask_sql}) & ~_words[{word_index_sql}]) = 0 AS _passes"
    flagged = hashed.join(F.broadcast(pages), "_page", how).selectExpr(
        "*", might_contain_sql
    )
    return flagged.drop("_key_hash", "_page", "_words")


def _hash_join_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Hash the join keys so that equal keys match even if their types differ between the sides."""
    if all(
        left_df.schema[key].dataType == right_df.schema[key].dataType for key in keys
    ):
        return F.xxhash64(*keys)
    common_schema = left_df.select(*keys).union(right_df.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
