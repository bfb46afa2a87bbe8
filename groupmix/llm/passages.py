"""Detect exact and approximate repeated passages across documents using seed-chain-align.

Seeds are short word n-grams selected by winnowing (Schleimer, Wilkerson and Aiken, 2003). Each seed
is joined only to its first occurrence in the corpus, so a passage in n documents produces n - 1
matches rather than all pairs. Matches between two documents are chained, and only the words around
a chain are fetched and aligned. An edited passage may retain only one seed, so a single seed also
counts as a chain. Most such chains are spurious and are pruned using 4-bit fingerprints of the
surrounding words (the ``marks`` column).

A seed's first occurrence may be in a text that lacks the rest of the passage. A second pass
therefore uses every n-gram of the minimum passage length as a seed, around the seeds that the first
pass left uncovered. Together, the two passes cover every seed of every exact repeat.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from groupmix.llm.arrays import (
    to_binary_array,
    hash_ngrams,
    offsets,
    run_indices,
    concat_ranges,
    hash_words,
)
from groupmix.llm.chaining import (
    Match,
    Passage,
    align_chains,
    build_chains,
    minimal_span_cover,
)
from groupmix.llm.corpus import map_slices, deduplicate_by_id, select_texts
from groupmix.llm.seeds import SEED_DTYPE, map_shared_seeds
from groupmix.operators.joins import (
    skew_join,
    bloom_prefilter,
    bloom_prefilter_if_large,
)
from groupmix.operators.keyed import aggregate
from groupmix.sources.staging import stage

_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_CHAINS_PER_CHUNK = 256


@dataclass(frozen=True)
class PassageRule:
    """Match settings: a passage has at least ``min_words`` and at most ``edit_rate`` edits per word.

    Words are split on ASCII whitespace, with A-Z lowercased. One seed is selected from every
    ``window`` consecutive n-grams of length ``seed_words``, and a chain skips at most ``max_gap``
    words between matches.
    """

    min_words: int = 50
    edit_rate: float = 0.2
    seed_words: int = 5
    window: int = 4
    max_gap: int = 48

    def __post_init__(self):
        if not 0 <= self.edit_rate < 1 or min(self.seed_words, self.window) < 1:
            raise ValueError(f"{self} is out of range")
        if (
            self.seed_words + self.window > self.min_words + 1
            or self.max_gap < self.window
        ):
            raise ValueError(
                "With so wide a window, a passage need not hold a chain of seeds"
            )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per passage that a document shares with a document of smaller ``doc_id``.

    ``doc_id``, ``start`` and ``end`` locate the passage as a zero-based, half-open word range.
    ``source_doc_id``, ``source_start`` and ``source_end`` locate the earlier copy, and ``edits`` is
    the edit count of the alignment found. Passages may overlap, but each includes words that no
    other covers. Repeats within a single document are not reported.

    Null, empty and short texts have no passages, and empty input returns no rows. Rows with a null
    ``doc_id`` are dropped, and duplicate IDs resolve to the greatest text. Other columns are
    ignored.
    """
    texts = select_texts(deduplicate_by_id(docs))
    seeded_docs = stage(_build_seed_chains(texts, rule))
    chains = stage(_prefilter_chains(seeded_docs, rule))
    candidate_ids = chains.selectExpr("explode(array(doc_id, source_doc_id)) AS doc_id")
    candidate_ids = candidate_ids.union(
        seeded_docs.filter("size(dense.position) > 0").select("doc_id")
    )
    words = stage(_to_word_hashes(bloom_prefilter(texts, candidate_ids, ["doc_id"])))
    first_pass = _verified(chains, words, rule)

    seed_expr = "xxhash64(source_doc_id, source_position) AS seed"
    dense_seeds = seeded_docs.selectExpr("doc_id", "inline(dense)").selectExpr(
        "*", seed_expr
    )
    uncovered = stage(
        _find_uncovered_anchors(
            dense_seeds.filter("doc_id != source_doc_id"), first_pass, rule.seed_words
        )
    )
    exact_seeds = _attach_first_occurrence(
        stage(_build_exact_match_seeds(uncovered, dense_seeds, words, rule))
    )
    exact_anchors = exact_seeds.filter("is_wanted AND doc_id != source_doc_id")
    # Each of these matches is already a full passage, so chaining is disabled.
    second_pass = _verified(
        _chain_anchors(exact_anchors, rule.min_words, max_gap=-1), words, rule
    )
    return _drop_redundant_passages(first_pass.union(second_pass))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in ``passages``, and their trailing whitespace, from ``text``.

    Rows are deduplicated as in :func:`find_repeated_passages`. Other columns are passed through.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = texts.to_pylist()
        for row in np.flatnonzero(spans.is_valid()):
            words = _WORD_AND_SPACE.findall(cleaned[row])
            keep_mask = np.ones(len(words), bool)
            for start, end in spans[row].as_py():
                keep_mask[start:end] = False
            indent = cleaned[row][: len(cleaned[row]) - len(cleaned[row].lstrip())]
            cleaned[row] = indent + b"".join(compress(words, keep_mask))
        return pa.array(cleaned, pa.binary())

    spans = aggregate(passages, ["doc_id"], "collect_list(array(start, end)) AS spans")
    wrapped = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("doc"))
    text = F.arrow_udf(remove_spans, "binary")(
        F.col("doc.text").cast("binary"), "spans"
    ).cast("string")
    joined = wrapped.join(spans, "doc_id", "left")
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _build_seed_chains(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Compute each document's ``marks``, ``chains`` and seeds in long shared runs (``dense``)."""

    def add_chain_columns(documents: pa.Table, shared_seeds: np.ndarray) -> pa.Table:
        def get_doc_offsets(anchors: np.ndarray) -> np.ndarray:
            starts = np.searchsorted(anchors["doc_id"], documents["doc_id"].to_numpy())
            return np.append(starts, len(anchors)).astype(np.int32)

        repeats = shared_seeds.compress(
            shared_seeds["doc_id"] != shared_seeds["source_doc_id"]
        )
        diagonals = repeats["source_position"] - repeats["position"]
        fields = repeats["source_doc_id"], diagonals, repeats["position"]
        anchors = pa.StructArray.from_arrays(
            fields, ["source_doc_id", "diagonal", "position"]
        )
        anchor_lists = pa.ListArray.from_arrays(get_doc_offsets(repeats), anchors)
        with_chains = documents.append_column(
            "chains", _chain_anchor_batch(anchor_lists, rule.seed_words, rule.max_gap)
        )
        dense_seeds = _filter_long_run_seeds(shared_seeds, rule)
        names = shared_seeds.dtype.names[1:]
        seeds = pa.StructArray.from_arrays([dense_seeds[name] for name in names], names)
        return with_chains.append_column(
            "dense", pa.ListArray.from_arrays(get_doc_offsets(dense_seeds), seeds)
        )

    seed_ddl = "struct<position: int, source_doc_id: bigint, source_position: int>"
    schema = (
        f"doc_id bigint, marks binary, chains {_chains_ddl()}, dense array<{seed_ddl}>"
    )
    return map_shared_seeds(
        texts, lambda batch: _winnow(batch, rule), add_chain_columns, schema
    )


def _winnow(batch: pa.RecordBatch, rule: PassageRule) -> tuple[np.ndarray, pa.Array]:
    """Return a batch's winnowed seeds and its 4-bit word fingerprints, packed two per byte."""
    words, n_words = hash_words(batch["text"])
    ngrams, n_ngrams = hash_ngrams(words, n_words, rule.seed_words)
    ngram_offsets = offsets(n_ngrams)[:-1]
    n_windows = np.where(n_words >= rule.min_words, n_ngrams - rule.window + 1, 0)
    starts = concat_ranges(ngram_offsets, n_windows)
    window_argmin = sliding_window_view(
        np.pad(ngrams, (0, rule.window)), rule.window
    ).argmin(axis=1)
    selected = starts + window_argmin[starts]
    is_new = np.diff(selected, prepend=-1) > 0
    selected = selected[is_new]
    row = run_indices(n_windows)[is_new]
    seeds = np.zeros(len(selected), SEED_DTYPE)
    seeds["seed"], seeds["position"] = ngrams[selected], selected - ngram_offsets[row]
    seeds["doc_id"] = batch["doc_id"].to_numpy()[row]
    fingerprints = np.insert(
        words.astype(np.uint8) & 15, offsets(n_words)[1:][n_words % 2 == 1], 0
    )
    return seeds, to_binary_array(
        fingerprints[::2] << 4 | fingerprints[1::2], (n_words + 1) // 2
    )


def _prefilter_chains(seeded_docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the chains, dropping short ones whose surrounding fingerprints rule out a passage."""
    margin = rule.min_words + rule.max_gap

    def span_exprs(prefix: str) -> tuple[str, str]:
        last_match = "element_at(chain, -1)"
        return (
            f"chain[0].{prefix}start",
            f"{last_match}.{prefix}start + {last_match}.length",
        )

    def context_expr(prefix: str) -> str:
        start, end = span_exprs(prefix)
        first_byte = f"(greatest({start} - {margin}, 0) >> 1)"
        return f"substring(marks, {first_byte} + 1, (({end} + {margin} + 1) >> 1) - {first_byte})"

    def may_align(target: pa.Array, source: pa.Array) -> pa.Array:
        chunks = [
            slice(i, i + _CHAINS_PER_CHUNK)
            for i in range(0, len(target), _CHAINS_PER_CHUNK)
        ]
        return pa.array(
            np.concatenate(
                [_may_align(target[chunk], source[chunk], rule) for chunk in chunks]
            )
        )

    columns = "doc_id", "source_doc_id", "chain", "waits"
    chains = seeded_docs.selectExpr("doc_id", "marks", "inline(chains)")
    span_lengths = ", ".join(
        f"{end} - {start}" for start, end in map(span_exprs, ("", "source_"))
    )
    is_short = F.expr(f"greatest({span_lengths}) < {rule.min_words}")
    short_chains = chains.filter(is_short).selectExpr(
        *columns, f"{context_expr('')} AS own"
    )
    joined = skew_join(
        short_chains,
        seeded_docs.selectExpr("doc_id AS source_doc_id", "marks"),
        ["source_doc_id"],
    )
    candidates = joined.filter(
        F.arrow_udf(may_align, "boolean")("own", F.expr(context_expr("source_")))
    )
    return candidates.select(*columns).union(chains.filter(~is_short).select(*columns))


def _may_align(target: pa.Array, source: pa.Array, rule: PassageRule) -> np.ndarray:
    """Check whether each pair of fingerprint rows may contain a passage, with no false negatives.

    This is a q-gram filter. One edit changes at most three word trigrams, so at most three of a
    passage's trigrams per allowed edit can be missing from the source.
    """

    def extract_trigrams(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's trigrams as indices into one lookup table, plus a padding mask."""
        packed = fingerprints.to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, packed), np.int32, len(packed))
        width = max(int(sizes.max()), rule.min_words // 2) + 2
        packed = (
            packed.astype(f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
            .astype(np.uint16)
        )
        fourgrams = packed[:, :-1] << 8 | packed[:, 1:]
        trigrams = np.stack([fourgrams >> 4, fourgrams & 4095], axis=2).reshape(
            len(sizes), -1
        )
        is_padding = (
            np.arange(trigrams.shape[1], dtype=np.int32) >= 2 * sizes[:, None] - 2
        )
        return trigrams + (np.arange(len(sizes))[:, None] << 12), is_padding

    def find_missing(query: tuple, reference: tuple) -> np.ndarray:
        is_absent = np.ones(len(target) << 12, bool)
        is_absent[reference[0][~reference[1]]] = False
        return is_absent.take(query[0]) | query[1]

    sides = extract_trigrams(target), extract_trigrams(source)
    is_missing = find_missing(*sides)
    # Trigrams align one-to-one, so take the smaller count to avoid overcounting periodic text.
    n_matched = np.minimum(
        (~is_missing).sum(axis=1), (~find_missing(*sides[::-1])).sum(axis=1)
    )
    budget_per_word = 3 * rule.edit_rate + 1e-9
    min_trigrams = max(rule.min_words - 2, 0)
    is_candidate = n_matched >= min_trigrams - budget_per_word * (min_trigrams + 2)
    slack = np.pad(
        np.cumsum(budget_per_word - is_missing[is_candidate], axis=1), ((0, 0), (1, 0))
    )
    running_min = np.minimum.accumulate(
        slack[:, : slack.shape[1] - min_trigrams], axis=1
    )
    is_candidate[is_candidate] = (slack[:, min_trigrams:] - running_min).max(
        axis=1
    ) + 2 * budget_per_word >= 0
    return is_candidate


def _attach_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Keep seeds shared by multiple documents and add the location of their first occurrence."""
    first_seen = aggregate(
        seeds.filter("is_first"),
        ["seed"],
        "min(doc_id) AS source_doc_id",
        "min_by(position, doc_id) AS source_position",
        "count(*) AS n_docs",
    )
    first_seen = stage(first_seen.filter("n_docs > 1").drop("n_docs"))
    return skew_join(
        bloom_prefilter(seeds.drop("is_first"), first_seen, ["seed"]),
        first_seen,
        ["seed"],
    )


def _filter_long_run_seeds(shared_seeds: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Keep shared seeds that may belong to an exact repeat, which has a seed in every window."""
    if not len(shared_seeds):
        return shared_seeds
    doc_ids = shared_seeds["doc_id"]
    positions = shared_seeds["position"]
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(positions) > rule.window)
    starts = np.flatnonzero(np.append(True, is_boundary))
    sizes = np.diff(starts, append=len(shared_seeds))
    # An exact repeat's first and last seeds are less than one window from its ends.
    min_span = rule.min_words - rule.seed_words - 2 * (rule.window - 1)
    is_long = positions[starts + sizes - 1] - positions[starts] >= min_span
    return shared_seeds.compress(np.repeat(is_long, sizes))


def _to_word_hashes(texts: DataFrame) -> DataFrame:
    """Convert each text to an array of 32-bit word hashes so that Spark can slice excerpts."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        hashes, counts = hash_words(batch["text"])
        words = pa.ListArray.from_arrays(
            offsets(counts).astype(np.int32), hashes.astype(np.int32)
        )
        return {"doc_id": batch["doc_id"], "words": words}

    return map_slices(texts, hash_batch, "doc_id bigint, words array<int>")


def _find_uncovered_anchors(
    anchors: DataFrame, passages: DataFrame, seed_words: int
) -> DataFrame:
    """Return ``(doc_id, position, seed)`` for anchors not contained in any passage."""
    events = anchors.select("doc_id", "position", "seed").unionByName(
        passages.selectExpr("doc_id", "start AS position", "end"),
        allowMissingColumns=True,
    )
    with_max_end = events.selectExpr(
        "*", "max(end) OVER (PARTITION BY doc_id ORDER BY position) AS reach"
    )
    is_uncovered = f"seed IS NOT NULL AND coalesce(reach, 0) < position + {seed_words}"
    return with_max_end.filter(is_uncovered).select("doc_id", "position", "seed")


def _build_exact_match_seeds(
    uncovered: DataFrame, shared_seeds: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build seeds from all ``min_words``-grams around every occurrence of an uncovered seed.

    ``is_wanted`` flags the n-grams around the uncovered occurrences themselves.
    """
    seeds = uncovered.select("seed").distinct()
    occurrences = skew_join(
        bloom_prefilter(shared_seeds, uncovered, ["seed"]), seeds, ["seed"]
    )
    positions = stage(
        occurrences.selectExpr("doc_id", "position", "false AS is_wanted").union(
            uncovered.selectExpr("doc_id", "position", "true AS is_wanted")
        )
    )
    lookback = rule.min_words - rule.seed_words
    starts_expr = (
        f"explode(sequence(greatest(position - {lookback}, 0), position)) AS position"
    )
    starts = positions.repartition("doc_id").selectExpr(
        "doc_id", "is_wanted", starts_expr
    )
    starts = aggregate(
        starts, ["doc_id", "position"], "bool_or(is_wanted) AS is_wanted"
    )
    ngrams = (
        starts.join(bloom_prefilter(words, positions, ["doc_id"]), "doc_id")
        .filter(f"position + {rule.min_words} <= size(words)")
        .withColumn(
            "seed", F.expr(f"xxhash64(slice(words, position + 1, {rule.min_words}))")
        )
        .drop("words")
    )
    is_first = "position = min(position) OVER (PARTITION BY doc_id, seed) AS is_first"
    return ngrams.selectExpr("*", is_first)


def _verified(chains: DataFrame, words: DataFrame, rule: PassageRule) -> DataFrame:
    """Align chains into passages, skipping deferred (``waits``) chains that are already covered."""
    passages = stage(_aligned(chains.filter("NOT waits"), words, rule))
    spans = aggregate(passages, ["doc_id"], "collect_list(struct(start, end)) AS spans")
    is_covered = "forall(chain, m -> exists(spans, s -> m.start BETWEEN s.start AND s.end - m.length))"
    deferred = skew_join(chains.filter("waits"), spans, ["doc_id"], "left")
    remaining = stage(
        deferred.filter(f"spans IS NULL OR NOT {is_covered}").drop("spans")
    )
    return (
        passages
        if remaining.isEmpty()
        else passages.union(stage(_aligned(remaining, words, rule)))
    )


def _aligned(chains: DataFrame, words: DataFrame, rule: PassageRule) -> DataFrame:
    """Align excerpts of the two texts along each chain and return the resulting passages."""
    margin = rule.min_words + rule.max_gap

    def attach_excerpt(df: DataFrame, prefix: str) -> DataFrame:
        start = f"greatest(chain[0].{prefix}start - {margin}, 0)"
        end = f"element_at(chain, -1).{prefix}start + element_at(chain, -1).length + {margin}"
        join_keys = [f"{prefix}doc_id"]
        filtered_words = bloom_prefilter_if_large(
            words.toDF(*join_keys, "words"), chains, join_keys
        )
        return skew_join(df, filtered_words, join_keys).selectExpr(
            *df.columns,
            f"{start} AS {prefix}base",
            f"slice(words, {start} + 1, {end} - {start}) AS {prefix}excerpt",
        )

    def align_batch(chain: pa.Array, target: pa.Array, source: pa.Array) -> pa.Array:
        matches = np.column_stack(
            [field.to_numpy() for field in chain.flatten().flatten()]
        )
        values = matches, target.flatten().to_numpy(), source.flatten().to_numpy()
        counts = (lists.value_lengths().to_numpy() for lists in (chain, target, source))
        rows, alignments = align_chains(
            *zip(values, counts), rule.edit_rate, rule.min_words
        )
        is_long = alignments[1] - alignments[0] >= rule.min_words
        fields = [field[is_long].astype(np.int32) for field in alignments]
        list_offsets = offsets(np.bincount(rows[is_long], minlength=len(chain))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, Passage._fields)
        )

    with_excerpts = attach_excerpt(attach_excerpt(chains, ""), "source_")
    relative_chain = "transform(chain, m -> struct(m.start - base, m.source_start - source_base, m.length))"
    align_udf = F.arrow_udf(align_batch, f"array<{_int_struct_ddl(Passage._fields)}>")
    passages = F.inline(align_udf(F.expr(relative_chain), "excerpt", "source_excerpt"))
    return with_excerpts.select(
        "doc_id", "base", "source_doc_id", "source_base", passages
    ).selectExpr(
        "doc_id",
        "base + start AS start",
        "base + end AS end",
        "source_doc_id",
        "source_base + source_start AS source_start",
        "source_base + source_end AS source_end",
        "edits",
    )


def _chain_anchors(anchors: DataFrame, seed_words: int, max_gap: int) -> DataFrame:
    """Group anchors by document and chain them into ``(doc_id, source_doc_id, chain, waits)``."""
    anchor_expr = (
        "struct(source_doc_id, source_position - position AS diagonal, position)"
    )
    anchors_by_doc = aggregate(
        anchors, ["doc_id"], f"collect_list({anchor_expr}) AS anchors"
    )
    chain_udf = F.arrow_udf(
        lambda lists: _chain_anchor_batch(lists, seed_words, max_gap), _chains_ddl()
    )
    return stage(anchors_by_doc.select("doc_id", F.inline(chain_udf("anchors"))))


def _chain_anchor_batch(
    anchor_lists: pa.ListArray, seed_words: int, max_gap: int
) -> pa.Array:
    """Build each document's chains from its ``(source_doc_id, diagonal, position)`` anchors."""
    chain_type = pa.list_(_int_struct_type(Match._fields))
    result_type = pa.list_(
        pa.struct(
            {"source_doc_id": pa.int64(), "chain": chain_type, "waits": pa.bool_()}
        )
    )
    return pa.array(
        [
            _build_document_chains(anchors, seed_words, max_gap)
            for anchors in _iter_tuple_lists(anchor_lists)
        ],
        result_type,
    )


def _chains_ddl() -> str:
    match_ddl = _int_struct_ddl(Match._fields)
    return f"array<struct<source_doc_id: bigint, chain: array<{match_ddl}>, waits: boolean>>"


def _build_document_chains(
    anchors: list[tuple[int, int, int]], seed_words: int, max_gap: int
) -> list[tuple[int, list[Match], bool]]:
    """Return a document's chains against each source, flagging those to defer during alignment."""
    chains_by_source_span = defaultdict(list)
    for source, group in groupby(sorted(anchors), key=itemgetter(0)):
        runs: list[list[int]] = []
        for _, diagonal, position in group:
            if runs and runs[-1][0] == diagonal and position <= runs[-1][2]:
                runs[-1][2] = position + seed_words
            else:
                runs.append([diagonal, position, position + seed_words])
        matches = sorted(
            Match(start, start + shift, end - start) for shift, start, end in runs
        )
        for chain in build_chains(matches, max_gap) if len(matches) > 1 else [matches]:
            start, end = chain[0].start, chain[-1].start + chain[-1].length
            source_span = source, chain[0].source_start, end - start
            chains_by_source_span[source_span].append(
                (start, end + 2 * max_gap, source, chain)
            )

    # Periodic text matches the same source span repeatedly. Alignment extends each match past the
    # next few, so chains outside a minimal cover are deferred.
    result = []
    for repeats in chains_by_source_span.values():
        cover_starts = {
            start
            for start, *_ in (
                minimal_span_cover(repeats) if len(repeats) > 1 else repeats
            )
        }
        result += [
            (source, chain, start not in cover_starts)
            for start, _, source, chain in repeats
        ]
    return result


def _drop_redundant_passages(passages: DataFrame) -> DataFrame:
    """Drop passages fully covered by other passages. Periodic text produces many of these."""
    span_cols = passages.columns[1:]
    span_schema = passages.select(*span_cols).schema

    def select_cover(lists: pa.Array) -> pa.Array:
        return pa.array(
            [minimal_span_cover(sorted(spans)) for spans in _iter_tuple_lists(lists)],
            lists.type,
        )

    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct(*span_cols)).alias("passages")
    )
    return passages_by_doc.select(
        "doc_id",
        F.inline(F.arrow_udf(select_cover, ArrayType(span_schema))("passages")),
    )


def _iter_tuple_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of integer structs as a list of tuples."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    for start, end in pairwise(offsets(lists.value_lengths().to_numpy())):
        yield list(zip(*(field[start:end].tolist() for field in fields)))


def _int_struct_type(names: tuple[str, ...]) -> pa.StructType:
    return pa.struct(dict.fromkeys(names, pa.int32()))


def _int_struct_ddl(names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{name}: int' for name in names)}>"
