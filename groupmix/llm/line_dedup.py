"""Corpus-wide deduplication of lines, both exact and within a small edit distance.

If a line is split into t + 1 segments, t edits leave at least one of them intact. So each line is
indexed by its length and segments, and probes the index with the few substrings that could be a
segment of a line of equal or slightly shorter length (Li, Deng, Wang and Feng, *Pass-Join*, 2011).

When a segment is a hot key, as with templated lines, its lines are not compared pairwise. Two lines
within t edits remain so once the shared segment is removed, so the remainders are split and indexed
again until the groups are small. No matching pair is missed.

If the edit budget is uncapped, this handles the short lines and ``long_lines`` matches the rest.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.functions.sql import pushdown_barrier
from groupmix.llm.arrays import to_code_points, offsets, run_indices
from groupmix.llm.corpus import (
    map_slices,
    deduplicate_by_id,
    map_text_column,
    clean_text_column,
    select_texts,
)
from groupmix.llm.long_lines import find_long_line_links, find_similar_long_lines
from groupmix.llm.segment_index import EditBudget, find_candidate_lines
from groupmix.operators.joins import skew_join, bloom_prefilter, bloom_split
from groupmix.operators.keyed import aggregate
from groupmix.sources.staging import freeing_shuffles, stage

# Groups with more than this many distinct lines sharing a segment are split further.
GROUP_LINES = 1024

# Lines that are allowed more edits than this count as long lines.
_MAX_PROBE_EDITS = 2

_LINE_KEYS = ["doc_id", "line_no"]
_SKETCH_COLUMNS = ("a", "b", "c", "d")


def dedup_lines(
    docs: DataFrame,
    budget: EditBudget = EditBudget(),
    report_as: str = "removed",
    group_lines: int = GROUP_LINES,
) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and list them in ``report_as``.

    Lines are split on line feeds and ordered by ``doc_id``, then by zero-based ``line_no``. Each
    report entry has the ``line_no``; the first identical line, or else the first matching one, as
    ``source_doc_id`` and ``source_line_no``; the ``edits`` between the two; and ``n_links``, the
    number of distinct earlier lines that match. Exact duplicates have an ``n_links`` of 0, as their
    links are counted on the first occurrence.

    Blank lines are always kept, and null and empty texts are unchanged. Rows without a ``doc_id``
    are dropped, and of rows that share one, the row with the greatest text is kept. Other columns
    are passed through, except that an existing ``report_as`` column is overwritten. Empty input
    gives empty output.
    """
    docs = deduplicate_by_id(docs)
    entry_sql = "struct(line_no, source_doc_id, source_line_no, edits, n_links)"
    with freeing_shuffles(docs.sparkSession):
        duplicates = _find_repeated_lines(select_texts(docs), budget, group_lines)
        report_sql = f"sort_array(collect_list({entry_sql})) AS removed"
        removals = stage(aggregate(duplicates, ["doc_id"], report_sql))

    # Bind the lines to a lambda variable so the text is split once, not once per retained range.
    deduped_text_sql = """
        transform(array(split(whole, '\\n')), lines -> array_join(flatten(zip_with(
            array_prepend(removed.line_no, -1),
            array_append(removed.line_no, size(lines)),
            (before, after) -> slice(lines, before + 2, after - before - 1)
        )), '\\n'))[0]"""
    wrapped = docs.select("doc_id", F.struct("*").alias("doc"))
    maybe_affected, unaffected = bloom_split(wrapped, removals, ["doc_id"])
    joined = maybe_affected.join(removals, "doc_id", "left").union(
        unaffected.selectExpr("*", "NULL")
    )
    joined = joined.select("doc", "doc.text", "removed")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.expr(deduped_text_sql)
    )
    doc = F.col("doc").withField("text", text)
    doc = doc.withField(report_as, F.coalesce("removed", F.array()))
    return (
        joined.withColumn("whole", clean_text_column())
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def find_similar_lines(
    lines: DataFrame, budget: EditBudget = EditBudget(), group_lines: int = GROUP_LINES
) -> DataFrame:
    """Return all matching pairs of distinct ``(doc_id, line_no, text)`` rows.

    The earlier line of each pair is the source.
    """
    pairs = _find_pairs_by_probing(lines, budget, group_lines)
    if budget.max_edits:
        return pairs
    long_lines = _filter_long_lines(
        lines.selectExpr(*_LINE_KEYS, "length(text) AS length", "text"), budget
    )
    return pairs.union(find_similar_long_lines(long_lines, budget.chars_per_edit))


def _probe_budget(budget: EditBudget) -> EditBudget:
    """Return the capped budget that is searched by enumerating probes."""
    return EditBudget(budget.max_edits or _MAX_PROBE_EDITS, budget.chars_per_edit)


def _min_long_line_length(budget: EditBudget) -> int:
    """Return the minimum length at which a line is allowed more edits than the probes cover."""
    return (_MAX_PROBE_EDITS + 1) * budget.chars_per_edit


def _filter_long_lines(df: DataFrame, budget: EditBudget) -> DataFrame:
    return df.filter(F.col("length") >= _min_long_line_length(budget))


def _find_pairs_by_probing(
    lines: DataFrame, budget: EditBudget, group_lines: int
) -> DataFrame:
    """Return the matching pairs, excluding pairs of two long lines if the budget is uncapped."""
    sketch = map_text_column(
        _sketches, ", ".join(f"{name} bigint" for name in _SKETCH_COLUMNS)
    )
    sketched = stage(lines.select(*_LINE_KEYS, "text", sketch.alias("sketch")))
    entries = _expand_candidate_lengths(sketched, _probe_budget(budget))
    pair_dfs = []
    if not budget.max_edits:
        entries = entries.filter(
            f"length(text) - surplus < {_min_long_line_length(budget)}"
        )
    while True:
        entries = _extract_segment_keys(entries, _probe_budget(budget))
        group_sizes = aggregate(
            entries, ["key"], "count(*) AS size", "bool_or(is_indexed) AS is_live"
        )
        group_sizes = stage(group_sizes.filter("is_live AND size > 1"))
        needs_split = F.expr(
            f"size > {group_lines} AND length(rest) - surplus > allowed"
        )
        candidates = skew_join(
            bloom_prefilter(entries, group_sizes, ["key"]), group_sizes, ["key"]
        )
        candidates = candidates.withColumn("rest", F.when(needs_split, F.col("rest")))
        candidates = stage(candidates.select(*entries.columns))
        pair_dfs.append(_find_verified_pairs(candidates.filter("rest IS NULL")))
        entries = candidates.filter("rest IS NOT NULL")
        if entries.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = entries.distinct()


def _find_repeated_lines(
    texts: DataFrame, budget: EditBudget, group_lines: int
) -> DataFrame:
    """Return one row for each line in ``(doc_id, text)`` that matches an earlier line."""
    lines = texts.selectExpr(
        "doc_id", "posexplode_outer(split(text, '\\n')) AS (line_no, text)"
    )
    lines = lines.filter(F.col("text").rlike(r"\S")).withColumn(
        "length", pushdown_barrier(F.length("text"))
    )
    hash_exprs = "xxhash64(text) AS low", "xxhash64(1, text) AS high"
    line_hashes = short_line_hashes = stage(
        lines.selectExpr(*_LINE_KEYS, *hash_exprs, "length")
    )
    exact_dups = stage(_find_exact_duplicates(line_hashes))
    if not budget.max_edits:
        # Blank lines too long to match a short one instead of dropping them, to keep line numbers.
        limit = _min_long_line_length(budget) + _MAX_PROBE_EDITS
        short_lines_sql = f"transform(split(text, '\\n'), line -> IF(length(line) < {limit}, line, ''))"
        texts = stage(
            texts.selectExpr("doc_id", f"array_join({short_lines_sql}, '\\n') AS text")
        )
        short_line_hashes = line_hashes.filter(f"length < {limit}")
    candidates = find_candidate_lines(
        texts, short_line_hashes.count(), _probe_budget(budget)
    )
    pairs = _find_pairs_by_probing(
        _fetch_line_texts(candidates.join(exact_dups, _LINE_KEYS, "left_anti"), texts),
        budget,
        group_lines,
    )
    links = pairs.selectExpr("*", "1L AS n_links")
    if not budget.max_edits:
        long_line_dfs = (
            _filter_long_lines(df, budget)
            for df in (lines, line_hashes, exact_dups.select(*_LINE_KEYS, "length"))
        )
        links = links.union(find_long_line_links(*long_line_dfs, budget.chars_per_edit))
    first_matches = aggregate(
        links,
        _LINE_KEYS,
        "min(struct(source_doc_id, source_line_no, edits)) AS source",
        "sum(n_links) AS n_links",
    )
    near_dups = first_matches.select(*_LINE_KEYS, "source.*", "n_links")
    return near_dups.unionByName(
        exact_dups.selectExpr("* EXCEPT (length)", "0 AS edits", "0L AS n_links")
    )


def _find_exact_duplicates(line_hashes: DataFrame) -> DataFrame:
    """Return lines whose 128-bit hash equals an earlier line's, with their first occurrence."""
    hash_cols = ["low", "high"]
    first_occurrences = aggregate(
        line_hashes, hash_cols, "min(struct(doc_id, line_no)) AS first", "count(*) AS n"
    )
    first_occurrences = stage(first_occurrences.filter("n > 1"))
    source_exprs = "first.doc_id AS source_doc_id", "first.line_no AS source_line_no"
    return (
        skew_join(
            bloom_prefilter(line_hashes, first_occurrences, hash_cols),
            first_occurrences,
            hash_cols,
        )
        .filter("struct(doc_id, line_no) != first")
        .selectExpr(*_LINE_KEYS, "length", *source_exprs)
    )


def _fetch_line_texts(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``text`` of each distinct ``(doc_id, line_no)`` in ``line_keys``."""
    line_nos_by_doc = stage(
        aggregate(line_keys, ["doc_id"], "collect_set(line_no) AS line_nos")
    )
    extract_lines_sql = """
        inline(transform(array(split(text, '\\n')), lines ->
            transform(line_nos, line_no -> struct(line_no, lines[line_no] AS text))
        )[0])"""
    return (
        bloom_prefilter(texts, line_nos_by_doc, ["doc_id"])
        .join(line_nos_by_doc, "doc_id")
        .selectExpr("doc_id", extract_lines_sql)
    )


def _expand_candidate_lengths(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Explode each line into one row per length it may match, ``surplus`` characters shorter."""
    exploded = lines.selectExpr(
        "*", f"explode(sequence(0, {budget.max_edits})) AS surplus"
    )
    entries = exploded.selectExpr(
        "*",
        f"{budget.sql('length(text) - surplus')} AS allowed",
        "bigint(length(text) - surplus) AS key",
        "surplus = 0 AS is_indexed",
        "text AS rest",
    )
    return entries.filter("allowed >= greatest(surplus, 1)")


def _extract_segment_keys(entries: DataFrame, budget: EditBudget) -> DataFrame:
    """Emit one row per substring of ``rest`` that may be a segment of a matching line.

    The substring is hashed into ``key`` and removed from ``rest``. Only a line's own segments,
    those that were never shifted, are indexed.
    """
    probes_sql = ", ".join(f"struct{probe}" for probe in budget.probes())
    segments = (
        entries.selectExpr("*", "bigint(length(rest) - surplus) AS span")
        .selectExpr(
            "*",
            f"inline(array({probes_sql})) AS (if_allowed, if_surplus, segment, shift)",
        )
        .filter("allowed = if_allowed AND surplus = if_surplus")
        .selectExpr("*", "int(span * segment DIV (allowed + 1)) AS start")
        .selectExpr("*", "int(span * (segment + 1) DIV (allowed + 1)) - start AS width")
    )
    updated_cols = {
        "key": F.expr(
            "xxhash64(key, segment, substring(rest, start + shift + 1, width))"
        ),
        "rest": F.expr("overlay(rest, '', start + shift + 1, width)"),
        "is_indexed": F.expr("is_indexed AND shift = 0"),
    }
    return segments.withColumns(updated_cols).select(*entries.columns)


def _find_verified_pairs(entries: DataFrame) -> DataFrame:
    """Probe the index, prefilter the pairs by sketch, and verify them by edit distance."""

    def compute_distances(batch: pa.RecordBatch) -> dict:
        probe_chars, index_chars = (
            to_code_points(batch[name]) for name in ("text", "other_text")
        )
        lines = (
            np.split(codes, offsets(lengths)[1:-1])
            for codes, lengths in (probe_chars, index_chars)
        )
        edits = map(banded_distance, *lines, batch["allowed"].to_pylist())
        passthrough_cols = {
            name: batch[name] for name in ("later", "earlier", "allowed")
        }
        return passthrough_cols | {"edits": pa.array(edits, pa.int32())}

    probes = entries.withColumn("place", F.struct(*_LINE_KEYS))
    index = probes.filter("is_indexed").selectExpr(
        "key", "place AS other_place", "text AS other_text", "sketch AS other_sketch"
    )
    hamming_sql = " + ".join(
        f"bit_count(sketch.{name} ^ other_sketch.{name})" for name in _SKETCH_COLUMNS
    )
    candidates = skew_join(probes, index, ["key"]).filter(
        f"{hamming_sql} <= 4 * allowed AND (surplus > 0 OR other_place < place)"
    )
    pairs = candidates.selectExpr(
        "greatest(place, other_place) AS later",
        "least(place, other_place) AS earlier",
        "allowed",
        "text",
        "other_text",
    )
    key_type = "struct<doc_id: bigint, line_no: int>"
    distances = map_slices(
        pairs,
        compute_distances,
        f"later {key_type}, earlier {key_type}, allowed int, edits int",
    )
    return distances.filter("edits <= allowed").selectExpr(
        "later.*",
        "earlier.doc_id AS source_doc_id",
        "earlier.line_no AS source_line_no",
        "edits",
    )


def _sketches(lines: pa.Array) -> pa.StructArray:
    """Return a 256-bit sketch per line: the parity of its hashed character bigram counts.

    An edit removes at most two bigrams and adds at most two, so it flips at most four bits.
    """
    codes, lengths = to_code_points(lines)
    line_ids = run_indices(lengths)
    buckets = (codes[:-1] * np.uint32(0x85EBCA6B) + codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> 24
    flat_indices = (line_ids[1:] * 256 + buckets)[line_ids[1:] == line_ids[:-1]]
    is_odd = np.bincount(flat_indices, minlength=256 * len(lengths)) % 2 == 1
    words = np.packbits(is_odd).view(np.int64).reshape(len(lengths), -1)
    return pa.StructArray.from_arrays(list(words.T), _SKETCH_COLUMNS)


def banded_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Return the edit distance between two arrays of code points, capped at ``limit + 1``.

    Each column of the band of 2 * limit + 1 diagonals is stored as bit vectors of its positive and
    negative vertical deltas (Hyyrö, *A bit-vector algorithm for computing Levenshtein and Damerau
    edit distances*, 2003).
    """
    distance = abs(len(a) - len(b))
    if distance > limit:
        return limit + 1
    for _ in ("start", "end"):
        min_length = min(len(a), len(b))
        prefix_length = np.append(a[:min_length] != b[:min_length], True).argmax()
        a, b = a[prefix_length:][::-1], b[prefix_length:][::-1]

    padded = np.full(len(a) + 3 * limit, -1)
    padded[limit : limit + len(a)] = a
    match_masks = sum(
        (padded[shift : shift + len(b)] == b) << shift for shift in range(2 * limit + 1)
    )
    band_mask = (1 << 2 * limit + 1) - 1
    target_bit = 1 << limit + len(a) - len(b)
    v_neg = (1 << limit) - 1
    v_pos = band_mask ^ v_neg
    for match_mask in match_masks.tolist():
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        if not diag_zero & target_bit and (distance := distance + 1) > limit:
            break
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return distance
