"""Small test corpora and brute-force reference helpers. All texts defined here are synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Column names the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """
    score predicted lang_pred kept component_id n_shingles key line_no removed start end edits
    source_doc_id position seed words ids piece length offset sequence_id shard slot doc record
    row window item_id toxic fold _key_hash _word""".split()


class TextGenerator(random.Random):
    """Random generator of synthetic words and texts."""

    def words(self, n: int, letters: str = "abcdefghijklmnopqrstuvwxyzéß") -> list[str]:
        return ["".join(self.choices(letters, k=self.randint(2, 7))) for _ in range(n)]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(
        self, items: Sequence[str], n_edits: int, vocabulary: Sequence[str]
    ) -> list[str]:
        """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions."""
        items = list(items)
        for _ in range(n_edits):
            position = self.randrange(len(items) + 1)
            n_deleted, n_inserted = self.choice([(0, 1), (1, 0), (1, 1)])
            items[position : position + n_deleted] = self.choices(
                vocabulary, k=n_inserted
            )
        return items


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate rows and ids, and boundary ids."""
    generator = TextGenerator(99)
    long_text = generator.text(30_000)
    duplicate_text = generator.text(70)
    return [
        (None, generator.text(60)),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, None),
        (9001, " \t\n\x0b\x0c\r "),
        (9002, long_text),
        (9003, f"x{long_text[1:-1]}x"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, "a lesser text"),
        (9005, "the greater text"),
        (9005, None),
        (9006, "ÉCOLE İstanbul 東京 🙂 a b c \x00 <|endoftext|>"),
        (9007, "z" * 5000),
    ]


def frame(spark, rows: list[tuple], clashing: bool = True) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS`` by default."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS if clashing}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def deduplicate_documents(rows: list[tuple]) -> dict[int, str]:
    """Return the maximum text for each non-null id, sorted by id. Null texts are treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def edit_distance(a: Sequence, b: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``a`` to ``b``, or to its closest substring if ``anywhere``."""
    b_items = np.array(list(b), dtype=str)
    offsets = np.arange(len(b) + 1)
    row = offsets * (not anywhere)
    for item in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_items != item))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min() if anywhere else row[-1])


def reference_token_ids(
    texts: dict[int, str], file_name: str, eos_id: int
) -> dict[int, list[int]]:
    """Tokenize each text without chunking and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def get_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{get_sample_dir()}/{table}.parquet")
    return list(zip(*(rows[column].to_pylist() for column in columns)))
