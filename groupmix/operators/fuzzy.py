"""An exact similarity join on edit distance up to two, avoiding all-pairs comparison in large blocks."""

from itertools import combinations, product

from pyspark.sql import DataFrame

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate

MAX_EDITS = 2

# Up to this many candidates per block, direct comparison is cheaper than building signatures.
MAX_DIRECT_COMPARISONS = 128

_N_PIECES = 8


def find_similar_names(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(block, name, candidate, distance)`` for all same-block pairs within two edits.

    Both inputs have distinct, non-null ``(block, name)``; ``candidates`` is read more than once.

    In a large block, each candidate is split into eight segments. Two edits affect at most two of
    them, so a match shares the other six exactly, offset by any insertions or deletions. Joining on
    a hash of those six finds every match with few false positives.
    """
    block_sizes = aggregate(
        candidates, ["block"], f"count(*) > {MAX_DIRECT_COMPARISONS} AS is_large"
    )
    large_blocks = block_sizes.filter("is_large")
    segment_pairs = list(combinations(range(_N_PIECES), 2))
    no_edits = [(i, j, 0, 0) for i, j in segment_pairs]
    one_edit_each = [
        (i, j, di, dj)
        for i, j in segment_pairs
        for di, dj in product((-1, 0, 1), repeat=2)
    ]
    two_edits_in_one = [(i, i + 1, d, 0) for i in range(_N_PIECES - 1) for d in (-2, 2)]
    two_edits_in_last = [(0, _N_PIECES - 1, 0, d) for d in (-2, 2)]

    left = _build_signatures(
        probes, large_blocks, one_edit_each + two_edits_in_one + two_edits_in_last
    )
    right = _build_signatures(candidates, large_blocks, no_edits).withColumnRenamed(
        "name", "candidate"
    )
    distance_sql = f"levenshtein(name, candidate, {MAX_EDITS}) AS distance"
    # Signatures multiply the rows beyond the planner's estimate, so prevent a broadcast join.
    candidate_pairs = left.join(right.hint("merge"), ["signature", "block"]).selectExpr(
        "block", "name", "candidate", distance_sql
    )
    return candidate_pairs.filter("distance >= 0").distinct()


def _build_signatures(
    names: DataFrame, large_blocks: DataFrame, edits: list[tuple[int, ...]]
) -> DataFrame:
    """Generate each name's join signatures; all names in a small block share a single signature.

    An edit ``(i, j, di, dj)`` assumes that the name is a candidate whose segments ``i`` and ``j``
    have changed in length by ``di`` and ``dj`` characters.
    """

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV {_N_PIECES})"

    edits_sql = ", ".join(f"struct{edit}" for edit in edits)
    exploded = skew_join(names, large_blocks, ["block"], "left").selectExpr(
        "block",
        "name",
        f"inline_outer(IF(is_large, array({edits_sql}), NULL)) AS (i, j, di, dj)",
    )
    signature_sql = f"""
        IF(i IS NULL, xxhash64(block), xxhash64(
            size, i, j,
            left(name, {offset_sql("i")}),
            substring(name, {offset_sql("i + 1")} + di + 1, {offset_sql("j")} - {offset_sql("i + 1")}),
            right(name, size - {offset_sql("j + 1")})
        )) AS signature"""
    with_size = exploded.selectExpr("*", "length(name) - di - dj AS size")
    return with_size.selectExpr("block", "name", signature_sql)
