"""Round-trip tests for encoding, the token store and packing, against whole-text tokenization."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from groupmix.llm.__main__ import main
from groupmix.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from groupmix.llm.perfect_hash import PerfectHash
from groupmix.llm.queries import packed_pieces
from groupmix.llm.token_store import TokenStore, write_token_store
from groupmix.llm.tokens import Encoder
from tests.llm.support import (
    TextGenerator,
    token_ids_to_bytes,
    deduplicate_documents,
    frame,
    edge_case_rows,
    reference_token_ids,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.tables import assert_same_rows, to_tuples

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def make_document_rows() -> list[tuple]:
    text_gen = TextGenerator(12)
    return [
        (n * 7 - 300, text_gen.text(text_gen.randrange(40))) for n in range(300)
    ] + edge_case_rows()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(500)
    encoded_batches = (
        np.split(ids, counts.cumsum()[:-1])
        for _, ids, counts in encoder.encode(batches)
    )
    return [ids.tolist() for batch in encoded_batches for ids in batch]


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count.

    Each placement is a ``(sequence_id, offset, length)`` tuple.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert (
            offset == sequence_lengths[sequence_id] and 0 < length <= capacity - offset
        )
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("file_name", [BYTES, WORDS])
def test_fragment_encoding_matches_whole_text_encoding(file_name, monkeypatch):
    monkeypatch.setattr("groupmix.llm.tokens._REMEMBERED_FRAGMENTS", 300)
    # Synthetic fuzz inputs, built from characters and substrings that tokenizers special-case.
    alphabet = [*"   \n\n\t\r.,;:!?'aBs1éΣİ東🙂̸́\u0085  　\x00\x1c\x7f", "'ll", "the"]
    text_gen = TextGenerator(13)
    texts = [
        "".join(text_gen.choices(alphabet, k=text_gen.randrange(14)))
        for _ in range(8000)
    ]
    texts.append("a <|endoftext|>. b")
    expected = reference_token_ids(dict(enumerate(texts)), file_name, 7)
    assert encode_texts(Encoder.load(file_name, 7), texts) == list(expected.values())


def test_split_sensitive_tokenizer_falls_back_to_whole_texts():
    tokenizer = Tokenizer.from_str(Encoder.load(BYTES, 0).definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    assert encode_texts(Encoder(tokenizer.to_str(), 0), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


@pytest.mark.parametrize("n", [0, 1, 64, 50_000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.arange(n) * 3 - 70
    perfect_hash = PerfectHash(PerfectHash.build(keys).words)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert 8 * perfect_hash.words.nbytes < 3.5 * n + 1000


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_token_store_returns_exactly_the_stored_documents(
    spark, tmp_path, end_id, id_type
):
    rows = make_document_rows()
    encoder = Encoder.load(WORDS, end_id)
    ids_by_doc = reference_token_ids(deduplicate_documents(rows), WORDS, end_id)
    write_token_store(frame(spark, rows), encoder, str(tmp_path), keys_per_index=50)
    payload = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.ids")))
    assert np.frombuffer(payload, id_type).tolist() == sum(ids_by_doc.values(), [])

    store = TokenStore(str(tmp_path))
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in ids_by_doc.items())
    assert all(
        store.get(doc_id) is None for doc_id in range(2000) if doc_id not in ids_by_doc
    )
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (d, start, len(ids), token_ids_to_bytes(ids))
        for (d, ids), start in zip(ids_by_doc.items(), starts)
    ]
    missing_keys_df = spark.createDataFrame([(None,), (5000,)], "doc_id bigint")
    assert_same_rows(store.fetch(store.keys(spark).union(missing_keys_df)), expected)
    with pytest.raises(FileExistsError):
        write_token_store(frame(spark, rows), encoder, str(tmp_path))


def test_cli_writes_token_store_for_sample_corpus(spark, tmp_path, capsys):
    ids_by_doc = reference_token_ids(
        deduplicate_documents(read_sample_rows("documents", "doc_id", "text")), WORDS, 1
    )
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    main(["stored_token_ids", get_sample_dir(), str(tmp_path)])
    output_dir = capsys.readouterr().out.strip()
    assert_same_rows(spark.read.parquet(f"{output_dir}/result"), expected)
    assert TokenStore(f"{output_dir}/files").get(7).tolist() == ids_by_doc[7]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps, sequence_id, length):
        gap_counts = Counter(
            gap - length * (n == sequence_id) for n, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidate_costs = [
            sum_of_squares(gaps, n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidate_costs:
            assert sum_of_squares(gaps, sequence_id, length) == min(candidate_costs)
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id] <= 12 - length
        gaps[sequence_id] -= length


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rows = make_document_rows()
    pieces_df = tokenize_into_pieces(frame(spark, rows), Encoder.load(BYTES, 2), 64)
    sequences = to_tuples(
        assemble_sequences(pack_pieces(pieces_df, 64, pool_pieces=900))
    )
    pieces_by_doc, placements = defaultdict(dict), []
    for sequence_id, n_tokens, entries, ids in sequences:
        assert len(ids) == 4 * n_tokens
        for offset, length, doc_id, piece in (entry.values() for entry in entries):
            pieces_by_doc[doc_id][piece] = ids[4 * offset : 4 * (offset + length)]
            placements.append((sequence_id, offset, length))
            assert piece == 0 or length == 64
    assert_contiguous_packing(placements, 64)
    reassembled = {
        doc_id: b"".join(pieces[n] for n in range(len(pieces)))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        d: token_ids_to_bytes(ids)
        for d, ids in reference_token_ids(deduplicate_documents(rows), BYTES, 2).items()
    }


def test_sample_corpus_packing_overhead_is_under_one_percent(spark):
    ids_by_doc = reference_token_ids(
        deduplicate_documents(read_sample_rows("documents", "doc_id", "text")), BYTES, 2
    )
    expected = []
    for doc_id, ids in ids_by_doc.items():
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            chunk = ids[max(end - 1024, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(token_ids_to_bytes(chunk)),
                )
            )
    rows = to_tuples(packed_pieces(spark, get_sample_dir()))
    assert_same_rows([row[:5] for row in rows], expected)
    n_sequences = assert_contiguous_packing([(*row[5:], row[3]) for row in rows], 1024)
    assert n_sequences < 1.01 * sum(map(len, ids_by_doc.values())) / 1024
