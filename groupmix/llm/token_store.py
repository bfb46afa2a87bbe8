"""Store token ids in flat binary files, with constant-time document lookup by ``doc_id``.

A store is a folder of little-endian files:

``shard-N.ids``
    Raw token ids, with documents in ascending ``doc_id`` order across shards. Each id takes two
    bytes if the vocabulary fits, otherwise four.
``shard-N.keys``
    The shard's ``doc_id`` values, as 64-bit integers.
``index-N.mph``
    The index for keys whose fingerprint is N modulo the number of index files: the size of a
    minimal perfect hash function, the function itself, and one ``_RECORD_DTYPE`` record per slot.
``store.json``
    The token id dtype and the number of index files. Written last, as the commit marker.

A key's fingerprint is its XXH64 hash. The hash is bijective on 64-bit keys, so lookups have no
false positives.
"""

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.llm.arrays import to_binary_array, offsets
from groupmix.llm.corpus import deduplicate_by_id, select_texts
from groupmix.llm.perfect_hash import PerfectHash
from groupmix.llm.tokens import TASK_BYTES, Encoder
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_running_aggregates
from groupmix.operators.partitions import get_shuffle_partitions, estimate_task_count
from groupmix.sources.files import (
    resolve_executor_filesystem,
    read_files,
    whole_file,
    write_files,
)
from groupmix.sources.folders import list_folder, make_folder
from groupmix.sources.staging import stage

KEYS_PER_INDEX = 1 << 16

# ``offset`` is a document's token offset within its shard; ``start`` is its offset in the store.
_RECORD_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "shard", "offset", "start", "n_tokens")]
)
_LOCATION_SCHEMA = (
    "doc_id bigint, shard bigint, offset bigint, start bigint, n_tokens bigint"
)

# The seed used by Spark's ``xxhash64``.
_FINGERPRINT_SEED = 42

# Requested documents that start in the same page of a shard are fetched in a single read.
_IDS_PER_PAGE = 1 << 18


class TokenStore:
    """Reader for a token store. Use ``get`` from a data loader or ``fetch`` from Spark."""

    def __init__(self, folder: str):
        self.folder = folder
        with self._open("store.json") as file:
            metadata = json.loads(file.read())
        self._id_type = np.dtype(metadata["id_type"])
        self._n_indexes = metadata["n_indexes"]
        self._functions: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored.

        Takes two small reads once the index's hash function is cached.
        """
        digest = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _FINGERPRINT_SEED
        )
        _, records = self._locate(np.array([digest], np.uint64).view(np.int64))
        return self._read_ids(records) if len(records) else None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return every stored ``doc_id``."""

        def decode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for content in (
                content for batch in batches for content in batch["content"]
            ):
                yield pa.record_batch({"doc_id": np.frombuffer(content.as_py(), "<i8")})

        return read_files(spark, self.folder, "*.keys").mapInArrow(
            decode_keys, "doc_id bigint"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for each request whose ``doc_id`` is stored.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """

        def locate_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys in _split_on_key_change(batches, "index"):
                found_idx, records = self._locate(keys["fingerprint"].to_numpy())
                locations = {name: records[name] for name in _RECORD_DTYPE.names[1:]}
                yield pa.record_batch(
                    {"doc_id": keys["doc_id"].take(found_idx), **locations}
                )

        def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in _split_on_key_change(batches, "shard", "page"):
                ids = to_binary_array(self._read_ids(page), page["n_tokens"].to_numpy())
                yield page.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )

        keys = _add_index_columns(
            requests.selectExpr("bigint(doc_id) AS doc_id").dropna(), self._n_indexes
        )
        by_index = keys.hint("rebalance", "index").sortWithinPartitions("index")
        locations = by_index.mapInArrow(locate_documents, _LOCATION_SCHEMA)
        return (
            locations.withColumn("page", F.expr(f"offset DIV {_IDS_PER_PAGE}"))
            .repartition(get_shuffle_partitions(requests.sparkSession), "shard", "page")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_pages, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
            )
        )

    def _locate(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in one index file; return the indices of hits and their records."""
        index = int(fingerprints[0]) % self._n_indexes
        with self._open(f"index-{index}.mph") as file:
            if index not in self._functions:
                size = int.from_bytes(file.read_at(8, 0), "little")
                self._functions[index] = PerfectHash(
                    np.frombuffer(file.read_at(size, 8), "<u8")
                )
            perfect_hash = self._functions[index]
            slots = perfect_hash.slots(fingerprints)
            candidates = np.flatnonzero(slots >= 0)
            if not len(candidates):
                return candidates, np.empty(0, _RECORD_DTYPE)
            low = int(slots[candidates].min())
            high = int(slots.max()) + 1
            first_byte = 8 + perfect_hash.words.nbytes + low * _RECORD_DTYPE.itemsize
            buffer = file.read_at((high - low) * _RECORD_DTYPE.itemsize, first_byte)
        records = np.frombuffer(buffer, _RECORD_DTYPE)[slots[candidates] - low]
        is_stored = records["fingerprint"] == fingerprints[candidates]
        return candidates[is_stored], records[is_stored]

    def _read_ids(self, locations: pa.RecordBatch | np.ndarray) -> np.ndarray:
        """Read the concatenated token ids of nearby documents in one shard, given in offset order."""
        shards, starts, counts = (
            np.array(locations[c]) for c in ("shard", "offset", "n_tokens")
        )
        low = int(starts[0])
        high = int(starts[-1] + counts[-1])
        itemsize = self._id_type.itemsize
        with self._open(f"shard-{shards[0]:07}.ids") as file:
            ids = np.frombuffer(
                file.read_at((high - low) * itemsize, low * itemsize), self._id_type
            )
        documents = [
            ids[start : start + count] for start, count in zip(starts - low, counts)
        ]
        return np.concatenate(documents, dtype="<u4")

    def _open(self, name: str) -> pa.NativeFile:
        file_system, root = resolve_executor_filesystem(self.folder)
        return file_system.open_input_file(f"{root}/{name}")


def write_token_store(
    docs: DataFrame, encoder: Encoder, folder: str, keys_per_index: int = KEYS_PER_INDEX
) -> TokenStore:
    """Tokenize full texts and write them to a new store in ``folder``, which must be empty or absent.

    A null or empty text is stored as just the end-of-document id. Rows with a null ``doc_id`` are
    dropped, and duplicate ids keep the lexicographically greatest text. Other columns are ignored.
    Empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = make_folder(spark, folder)
    id_type = "<u2" if encoder.greatest_id() < 1 << 16 else "<u4"

    locations = stage(
        _write_shards(select_texts(deduplicate_by_id(docs)), encoder, id_type, uri)
    )
    shard_sizes = aggregate(
        locations, ["shard"], "sum(n_tokens) AS shard_tokens", "0 AS store"
    )
    shard_ends = with_running_aggregates(
        shard_sizes, ["store"], ["shard"], sums={"shard_end": "shard_tokens"}
    )
    records = skew_join(locations, shard_ends, ["shard"]).selectExpr(
        "doc_id",
        "shard",
        "offset",
        "shard_end - shard_tokens + offset AS start",
        "n_tokens",
    )

    n_indexes = locations.count() // keys_per_index + 1
    index_ids = spark.range(n_indexes).selectExpr("id AS index").groupBy("index")
    indexes = index_ids.cogroup(_add_index_columns(records, n_indexes).groupBy("index"))
    write_files(
        indexes.applyInArrow(_build_index_file, "file_name string, content binary"), uri
    )
    with whole_file(*resolve_executor_filesystem(uri), "store.json") as file:
        file.write(json.dumps({"id_type": id_type, "n_indexes": n_indexes}).encode())
    return TokenStore(uri)


def _write_shards(
    texts: DataFrame, encoder: Encoder, id_type: str, uri: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        file_system, root = resolve_executor_filesystem(uri)
        with (
            whole_file(file_system, root, f"shard-{shard:07}.ids") as ids_file,
            whole_file(file_system, root, f"shard-{shard:07}.keys") as keys_file,
        ):
            for doc_ids, ids, counts in encoder.encode(batches):
                ids_file.write(ids.astype(id_type))
                keys_file.write(doc_ids.astype("<i8"))
                starts = n_written + offsets(counts)[:-1]
                n_written += len(ids)
                columns = [doc_ids, np.full(len(counts), shard), starts, counts]
                yield pa.record_batch(
                    columns, names=["doc_id", "shard", "offset", "n_tokens"]
                )

    partitioned = texts.repartitionByRange(
        estimate_task_count(texts, TASK_BYTES), "doc_id"
    )
    return partitioned.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
    )


def _add_index_columns(rows: DataFrame, n_indexes: int) -> DataFrame:
    fingerprint = "xxhash64(doc_id)"
    return rows.selectExpr(
        "*",
        f"{fingerprint} AS fingerprint",
        f"pmod({fingerprint}, {n_indexes}) AS index",
    )


def _build_index_file(number: pa.Table, rows: pa.Table) -> pa.Table:
    fingerprints = rows["fingerprint"].to_numpy()
    perfect_hash = PerfectHash.build(fingerprints)
    records = np.empty(len(rows), _RECORD_DTYPE)
    slots = perfect_hash.slots(fingerprints)
    for name in _RECORD_DTYPE.names:
        records[name][slots] = rows[name].to_numpy()
    size_header = perfect_hash.words.nbytes.to_bytes(8, "little")
    content = size_header + perfect_hash.words.tobytes() + records.tobytes()
    return pa.table(
        {"file_name": [f"index-{number['index'][0]}.mph"], "content": [content]}
    )


def _split_on_key_change(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of any integer column in ``keys`` changes."""
    for batch in batches:
        changes = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)
