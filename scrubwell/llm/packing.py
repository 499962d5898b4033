"""Sequence packing of tokenized documents using multiway number partitioning.

Documents are split into full-length pieces and a remainder. The pieces are hash-partitioned into
groups of bounded size, and each group balances its remainders across windows (bins) with the
Karmarkar-Karp largest differencing method.
"""

import heapq
import math
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from scrubwell.llm.arrays import unflatten_bytes, counts_to_offsets, expand_runs
from scrubwell.llm.pre_tokens import BoundedCache, PreTokens, TokenizerFile
from scrubwell.llm.steps import count_blocks
from scrubwell.llm.tasks import Columns, map_slices

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


class PieceSlice(NamedTuple):
    """A slice of ``length`` token ids, starting at offset ``skip`` in the piece at index ``piece``."""

    piece: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.005,
    group_bytes: int = 2**21,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ``sequence_id`` and ``offset``.

    Each document has ``doc_tokens`` token ids: its encoded text followed by ``end_id``. A piece
    stores ``length`` of them, beginning at ``start``, as little-endian 32-bit integers in ``ids``.
    Sequences are filled contiguously from offset 0 with at most ``capacity`` tokens; sequence ids
    are unique but not consecutive. Remainders are split further only if a group's padding ratio
    would otherwise exceed ``max_padding``.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows
    with a null id. The result is independent of input order and partitioning.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(col("doc_id").cast("long"), "text")

    @BoundedCache
    def encode_pre_tokens(pre_tokens: list[str]) -> list[bytes]:
        return [
            array("i", ids).tobytes()
            for ids in tokenizer_file.load().encode_each(pre_tokens)
        ]

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        pre_tokens = PreTokens(batch["text"], tokenizer_file.load())
        ids, offsets = pre_tokens.join_ids(encode_pre_tokens(pre_tokens.distinct))
        doc_tokens = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_runs(-(-doc_tokens // capacity))
        length = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_idx * capacity,
            "length": length,
            "ids": unflatten_bytes(
                np.insert(ids, offsets[1:], end_id),
                counts_to_offsets(length) * _ID_BYTES,
            ),
            "doc_tokens": doc_tokens[doc_idx],
        }

    def pack_group(pieces: pa.Table) -> pa.Table:
        return _pack_pieces(pieces, capacity, max_padding)

    _, num_groups = count_blocks(texts_df, group_bytes)
    return (
        map_slices(texts_df, tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", pmod(xxhash64("doc_id", "start", "ids"), lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def difference(lengths: list[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_windows`` balanced windows, as (load, item indices) pairs.

    Uses Karmarkar-Karp differencing. Each item starts as its own partial partition. The two with
    the largest load spread are merged, pairing the heaviest windows of one with the lightest of
    the other, until one remains. Each partition is a min-heap of its non-empty windows.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_break, first_max_load, first = heapq.heappop(partitions)
        _, _, second_max_load, second = heapq.heappop(partitions)
        smaller, merged = (
            (first, second) if len(first) < len(second) else (second, first)
        )
        max_load = max(first_max_load, second_max_load)
        lightest = [(0, [])] * min(num_windows - len(merged), len(smaller))
        while len(lightest) < len(smaller):
            lightest.append(heapq.heappop(merged))
        for (load, items), (other_load, other_items) in zip(
            sorted(smaller, reverse=True), lightest
        ):
            heapq.heappush(merged, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tie_break, max_load, merged))
    return partitions[0][3] if partitions else []


def pack_windows(
    lengths: list[int], capacity: int, max_padding: float
) -> list[list[PieceSlice]]:
    """Bin-pack pieces into windows of size ``capacity``. No piece may be longer than ``capacity``.

    The window count starts at its lower bound and grows whenever a window overflows. If padding
    would exceed ``max_padding``, the remainders are split at a finer granularity and the count resets.
    """
    full_windows = [
        [PieceSlice(piece, 0, length)]
        for piece, length in enumerate(lengths)
        if length == capacity
    ]
    slices = [
        PieceSlice(piece, 0, length)
        for piece, length in enumerate(lengths)
        if length < capacity
    ]
    min_windows = math.ceil(
        sum(piece_slice.length for piece_slice in slices) / capacity
    )
    max_windows = sum(lengths) * (1 + max_padding) / capacity - len(full_windows)
    num_windows, granularity = min_windows, capacity
    while True:
        windows = difference(
            [piece_slice.length for piece_slice in slices], num_windows
        )
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if overflow == 0:
            return full_windows + [
                [slices[item] for item in sorted(items)] for _, items in windows
            ]
        num_windows += math.ceil(overflow / capacity)
        if num_windows > max_windows and granularity > 1:
            num_windows, granularity = min_windows, granularity // 2
            slices = [
                part
                for piece_slice in slices
                for part in _split_slice(piece_slice, granularity)
                if part.length
            ]


def _split_slice(part: PieceSlice, granularity: int) -> tuple[PieceSlice, PieceSlice]:
    split_at = part.length - part.length % granularity
    return PieceSlice(part.piece, part.skip, split_at), PieceSlice(
        part.piece, part.skip + split_at, part.length - split_at
    )


def _pack_pieces(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    windows = pack_windows(pieces["length"].to_pylist(), capacity, max_padding)
    slices = [piece_slice for window in windows for piece_slice in window]
    piece_idx, skip, length = np.array(slices).T
    window_idx, position = expand_runs(np.fromiter(map(len, windows), np.int64))
    token_offsets = counts_to_offsets(length)[:-1]
    ids = pieces["ids"].to_pylist()
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "start": pieces["start"].to_numpy()[piece_idx] + skip,
            "length": length,
            "ids": [
                ids[s.piece][s.skip * _ID_BYTES :][: s.length * _ID_BYTES]
                for s in slices
            ],
            "doc_tokens": pieces["doc_tokens"].take(piece_idx),
            "sequence_id": (pieces["group"][0].as_py() << 32) + window_idx,
            "offset": token_offsets - token_offsets[np.arange(len(slices)) - position],
        }
    )
