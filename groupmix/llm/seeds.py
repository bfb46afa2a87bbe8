"""Join every seed in a corpus to its first occurrence.

There is one seed for every few words, and most occur only once. Seeds are therefore shuffled in
serialized form, one row per batch group of documents and seed range, and only shared seeds are
shuffled back. Each batch group deduplicates its lookups, so a common passage cannot skew a range.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groupmix.llm.corpus import iter_task_slices

# Approximate bytes of text per batch group and per seed range.
BATCH_GROUP_BYTES = 1 << 23
RANGE_BYTES = 1 << 23

# ``is_shared`` marks a seed that is already known to occur in multiple documents.
SEED_DTYPE = np.dtype(
    [("seed", "<u8"), ("doc_id", "<i8"), ("position", "<i4"), ("is_shared", "?")]
)
ANCHOR_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_doc_id", "<i8"),
        ("source_position", "<i4"),
    ]
)

# ``lot`` is the batch group id. Each group has one document row, which holds its ``documents`` and,
# in ``packed``, the repeated seeds that need no lookup.
_SHUFFLE_SCHEMA = (
    "lot bigint, packed binary, documents array<struct<doc_id: bigint, marks: binary>>"
)
_DOCUMENTS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "marks": pa.binary()}))


def map_shared_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], tuple[np.ndarray, pa.Array]],
    process_group: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_group`` to each batch group's documents and the anchors of its shared seeds.

    A seed is shared if it occurs in multiple documents. ``extract_seeds`` returns the ``SEED_DTYPE``
    entries for a batch of texts, plus an arbitrary binary payload (``marks``) per text.
    ``process_group`` receives ``(doc_id, marks)`` and ``ANCHOR_DTYPE`` entries, sorted by id and
    position. A retried task must receive its texts in the same order, as it does from file sources.
    """
    (n_bytes,) = texts.selectExpr("sum(octet_length(text))").first()
    n_ranges = (n_bytes or 0) // RANGE_BYTES + 1
    group_bytes = BATCH_GROUP_BYTES

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, documents, size = [], [], 0
        for batch in iter_task_slices(batches):
            batch_seeds, marks = extract_seeds(batch)
            seeds.append(batch_seeds)
            documents.append(
                pa.table({"doc_id": np.array(batch["doc_id"]), "marks": marks})
            )
            if (size := size + batch.nbytes) >= group_bytes:
                yield _build_seed_lookups(
                    np.concatenate(seeds), pa.concat_tables(documents), n_ranges
                )
                seeds, documents, size = [], [], 0
        if seeds:
            yield _build_seed_lookups(
                np.concatenate(seeds), pa.concat_tables(documents), n_ranges
            )

    def finalize_group(rows: pa.Table) -> pa.Table:
        doc_rows, results = _split_document_rows(rows)
        documents = pa.Table.from_struct_array(doc_rows["documents"][0].values).sort_by(
            "doc_id"
        )
        anchors = (
            _deserialize_entries(table["packed"], ANCHOR_DTYPE)[0]
            for table in (results, doc_rows)
        )
        return process_group(
            documents, _expand_repeated_seeds(*anchors, documents["doc_id"].to_numpy())
        )

    n_tasks = max(n_ranges // 2, texts.sparkSession.sparkContext.defaultParallelism)
    lookups = texts.mapInArrow(emit_lookups, f"{_SHUFFLE_SCHEMA}, seed_range bigint")
    by_range = lookups.repartition(n_tasks, "seed_range").groupBy("seed_range")
    by_group = (
        by_range.applyInArrow(_resolve_seed_lookups, _SHUFFLE_SCHEMA)
        .repartition(n_tasks, "lot")
        .groupBy("lot")
    )
    return by_group.applyInArrow(finalize_group, schema)


def _build_seed_lookups(
    seeds: np.ndarray, documents: pa.Table, n_ranges: int
) -> pa.RecordBatch:
    """Build a batch group's lookup rows: the first occurrence of each seed, partitioned by range.

    An additional document row links each repeated seed to its first occurrence in the group.
    """
    seeds = seeds.take(np.argsort(seeds["doc_id"], kind="stable"))
    first_idx, _ = _first_indices_and_counts(seeds["seed"])
    is_first = first_idx == np.arange(len(seeds))
    seeds["is_shared"][first_idx[seeds["doc_id"][first_idx] != seeds["doc_id"]]] = True
    repeats = _build_anchors(
        seeds.compress(~is_first), seeds.take(first_idx[~is_first])
    )
    lookups = seeds.compress(is_first)
    range_ids, packed = _serialize_by_key(
        (lookups["seed"] % np.uint64(n_ranges)).astype(np.int64), lookups
    )
    group_id = documents["doc_id"][0].as_py()
    structs = documents.to_struct_array().combine_chunks()
    document_list = pa.ListArray.from_arrays([0, len(structs)], structs)
    return pa.record_batch(
        {
            "lot": np.full(len(packed) + 1, group_id, np.int64),
            "packed": pa.array([*packed, _serialize_entries(repeats)], pa.binary()),
            "documents": pa.concat_arrays(
                [pa.nulls(len(packed), _DOCUMENTS_TYPE), document_list]
            ),
            "seed_range": np.append(range_ids, hash((group_id,)) % n_ranges),
        }
    )


def _resolve_seed_lookups(rows: pa.Table) -> pa.Table:
    """Return the first occurrences of each batch group's shared seeds within one seed range."""
    doc_rows, lookups = _split_document_rows(rows)
    seeds, counts = _deserialize_entries(lookups["packed"], SEED_DTYPE)
    order = np.argsort(seeds["doc_id"], kind="stable")
    seeds = seeds.take(order)
    lookup_idx = np.repeat(np.arange(len(counts)), counts)[order]
    first_idx, n_groups = _first_indices_and_counts(seeds["seed"])
    shared_idx = np.flatnonzero((n_groups > 1) | seeds["is_shared"])
    row_idx, packed = _serialize_by_key(
        lookup_idx[shared_idx],
        _build_anchors(seeds.take(shared_idx), seeds.take(first_idx[shared_idx])),
    )
    results = {
        "lot": lookups["lot"].take(row_idx),
        "packed": pa.array(packed, pa.binary()),
    }
    tables = [doc_rows.drop_columns("seed_range"), pa.table(results)]
    return pa.concat_tables(tables, promote_options="default")


def _expand_repeated_seeds(
    resolved: np.ndarray, repeats: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a batch group's sorted anchors. Repeats inherit their first occurrence's source."""

    def location_keys(anchors: np.ndarray, prefix: str = "") -> np.ndarray:
        return (
            np.searchsorted(doc_ids, anchors[f"{prefix}doc_id"]) << 32
            | anchors[f"{prefix}position"]
        )

    resolved = resolved.take(np.argsort(location_keys(resolved)))
    resolved_keys = location_keys(resolved)
    source_keys = location_keys(repeats, "source_")
    match_idx = np.searchsorted(resolved_keys, source_keys)
    is_shared = np.append(resolved_keys, -1)[match_idx] == source_keys
    repeat_anchors = _build_anchors(
        repeats.compress(is_shared), resolved.take(match_idx[is_shared]), "source_"
    )
    anchors = np.concatenate([resolved, repeat_anchors])
    return anchors.take(np.argsort(location_keys(anchors), kind="stable"))


def _first_indices_and_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first occurrence and the occurrence count for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(starts, append=len(keys))
    group_idx = np.empty_like(order)
    group_idx[order] = np.repeat(np.arange(len(starts)), sizes)
    return np.minimum.reduceat(order, starts)[group_idx], sizes[group_idx]


def _build_anchors(
    locations: np.ndarray, sources: np.ndarray, prefix: str = ""
) -> np.ndarray:
    anchors = np.empty(len(locations), ANCHOR_DTYPE)
    for name in ("doc_id", "position"):
        anchors[name], anchors[f"source_{name}"] = (
            locations[name],
            sources[prefix + name],
        )
    return anchors


def _split_document_rows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a table into its document rows and its lookup or result rows."""
    return rows.filter(rows["documents"].is_valid()), rows.filter(
        rows["documents"].is_null()
    )


def _serialize_by_key(
    keys: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys, entries = keys[order], entries.take(order)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], [
        _serialize_entries(entries[start:end])
        for start, end in pairwise([*starts, len(keys)])
    ]


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Serialize entries as byte planes (all first bytes, then all second, ...) to compress well."""
    return entries.view(np.uint8).reshape(-1, entries.itemsize).T.tobytes()


def _deserialize_entries(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all rows and the entry count per row."""
    planes = [
        np.frombuffer(row, np.uint8).reshape(dtype.itemsize, -1)
        for row in column.to_pylist()
    ]
    counts = np.array([plane.shape[1] for plane in planes], np.int64)
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), dtype), counts
