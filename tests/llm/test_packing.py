"""Tests for multiway differencing and the round trip between documents and packed sequences."""

import zlib
from array import array
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from scrubwell.llm.packing import difference, pack_windows, pack_documents
from scrubwell.llm.pre_tokens import get_tokenizer_path
from scrubwell.llm.queries import BYTE_TOKENIZER, packed_pieces
from scrubwell.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_prose,
)
from tests.llm.test_tokens import library_encoder
from tests.support import to_multiset


def packed_ids(text):
    return array("I", [*library_encoder(BYTE_TOKENIZER)(text or ""), 0]).tobytes()


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_adds_windows_instead_of_splitting_when_padding_is_allowed():
    assert len(pack_windows([6] * 10, 10, max_padding=1)) == 10
    assert (
        len(pack_windows([600] * 1000, 1024, max_padding=0.005))
        <= 600 * 1000 / 1024 * 1.005
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 50), max_size=40), st.sampled_from([0, 0.05, 1]))
def test_every_token_is_packed_once_within_capacity(lengths, max_padding):
    windows = pack_windows(lengths, 50, max_padding)
    assert all(0 < sum(part.length for part in window) <= 50 for window in windows)
    parts = [part for window in windows for part in window]
    packed_positions = [
        (part.piece, part.skip + i) for part in parts for i in range(part.length)
    ]
    assert sorted(packed_positions) == [
        (piece, i) for piece, n in enumerate(lengths) for i in range(n)
    ]


def test_documents_round_trip_through_densely_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        *(generate_prose(n % 200, n % 200 * 3) for n in range(300)),
    ]
    docs = make_documents_df(spark, texts)
    pieces = pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER)).collect()

    reconstructed = defaultdict(bytearray)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(reconstructed[piece.doc_id]) / 4,
            len(piece.ids) / 4,
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == dict(enumerate(map(packed_ids, texts)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(reconstructed[piece.doc_id]) / 4
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
    assert to_multiset(
        pack_documents(docs.repartition(5), get_tokenizer_path(BYTE_TOKENIZER))
    ) == to_multiset(pieces)


def test_query_returns_checksum_of_each_piece(spark, small_dir):
    docs = collect_by_id(read_dataset(spark, small_dir, "documents"))
    ids_by_doc = {doc_id: packed_ids(doc.text) for doc_id, doc in docs.items()}
    for piece in packed_pieces(spark, small_dir).collect():
        expected = ids_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected)
