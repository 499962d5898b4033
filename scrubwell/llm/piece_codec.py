"""SentencePiece encoding and decoding, using a Viterbi search shared across common word prefixes.

A unigram model allows any transition between pieces and selects the highest total score. BPE
scores only rank the merges, but the same search applies: a segmentation matches the BPE result if
and only if running BPE on each adjacent pair of pieces in isolation reproduces that pair.
Forbidding all other transitions leaves exactly one valid path.
"""

import functools
import itertools
import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scrubwell.llm.arrays import (
    unflatten_bytes,
    counts_to_offsets,
    flatten_bytes,
    flatten_lists,
)
from scrubwell.llm.pre_tokens import (
    WORD_BOUNDARY_MARKER,
    BoundedCache,
    PieceTokenizer,
    PreTokens,
    TokenizerFile,
)
from scrubwell.llm.tasks import Columns, add_columns

_UNKNOWN_PENALTY = 10
_TRANSITION_CACHE_SIZE = 300_000


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add the token ``ids`` of each full text and a ``lossless`` flag for whether it round-trips.

    No BOS or EOS id is added. Out-of-vocabulary characters fall back to byte pieces, or to the
    unknown id if the model has none. The model's normalization can be lossy, and a literal word
    boundary marker decodes as a space. Returns one row per input row; null text is treated as
    empty and has no ids.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> Columns:
        pre_tokens = PreTokens(texts, tokenizer_file.load())
        flat_ids, offsets = pre_tokens.join_ids(
            _get_codec(tokenizer_file.load()).packed_ids(pre_tokens.distinct)
        )
        ids = pa.ListArray.from_arrays(offsets, flat_ids)
        decoded = _get_codec(tokenizer_file.load()).decode(ids)
        return {"ids": ids, "lossless": pc.equal(decoded, texts.fill_null(""))}

    return add_columns(docs, encode, "ids array<int>, lossless boolean")


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. A null array decodes to an empty string.

    Control ids are skipped, null or out-of-range ids are treated as the unknown id, and byte
    pieces that are not valid UTF-8 become U+FFFD.
    """
    tokenizer_file = TokenizerFile(df.sparkSession, model_path)

    def decode(ids: pa.Array) -> Columns:
        return {"text": _get_codec(tokenizer_file.load()).decode(ids)}

    return add_columns(df, decode, "text string", source="ids")


class PrefixViterbi:
    """Segments words into the pieces in ``scores``. Unknown characters become single pieces."""

    def __init__(self, scores: dict[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Index every piece suffix so the backward scan can stop as soon as no piece can match.
        suffixes = (piece[start:] for piece in scores for start in range(len(piece)))
        self._endings = dict.fromkeys(suffixes, -math.inf) | scores
        self._descend = (
            self._descend_by_merges if by_merges else self._descend_by_scores
        )
        # Transition cache: previous piece -> next piece -> whether the transition is allowed.
        self._transitions: dict[str, dict[str, bool]] = defaultdict(dict)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each distinct word with its pieces.

        Visiting words in sorted order is a depth-first traversal of their trie. ``path`` holds the
        best score and last piece at each node from the root down, so each word only computes the
        nodes beyond its common prefix with the previous word.
        """
        if sum(map(len, self._transitions.values())) > _TRANSITION_CACHE_SIZE:
            self._transitions.clear()
        path, prev_word = [(0.0, "")], ""
        for word in sorted(set(words)):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            self._descend(path, word)
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            yield word, pieces[::-1]
            prev_word = word

    def _descend_by_merges(self, path: list[tuple[float, str]], word: str) -> None:
        """Extend ``path`` for BPE. Only one valid piece ends at each node, so stop at the first."""
        transitions = self._transitions
        for end in range(len(path), len(word) + 1):
            start, is_allowed = end, False
            while not is_allowed:
                start -= 1
                path_score, prev_piece = path[start]
                is_allowed = transitions[prev_piece].get(piece := word[start:end])
                if is_allowed is None and (len(piece) == 1 or piece in self._scores):
                    is_allowed = transitions[prev_piece][piece] = self._stays_apart(
                        prev_piece, piece
                    )
            path.append((path_score, piece))

    def _descend_by_scores(self, path: list[tuple[float, str]], word: str) -> None:
        get_score = self._endings.get
        for end in range(len(path), len(word) + 1):
            best_score = -math.inf
            best_piece = ""
            start = end - 1
            piece = word[start]
            score = self._scores.get(piece, self._unknown_score)
            while score is not None:
                if (path_score := path[start][0] + score) > best_score:
                    best_score, best_piece = path_score, piece
                start -= 1
                score = get_score(piece := word[start:end]) if start >= 0 else None
            path.append((best_score, best_piece))

    def _stays_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE on the concatenation reproduces both pieces. ``prev_piece`` may be empty."""
        symbols = list(prev_piece + piece)
        while True:
            pairs = enumerate(map("".join, itertools.pairwise(symbols)))
            merges = [
                (-self._scores[pair], idx)
                for idx, pair in pairs
                if pair in self._scores
            ]
            if not merges:
                return symbols == ([prev_piece, piece] if prev_piece else [piece])
            _, idx = min(merges)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


class _Codec:
    def __init__(self, tokenizer: PieceTokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        scores = {piece: self._model.get_score(i) for piece, i in tokenizer.ids.items()}
        # A BPE model scores its pieces by rank, a unigram model by log probability.
        self._search = PrefixViterbi(
            scores, by_merges=all(map(float.is_integer, scores.values()))
        )
        self._packed = {
            piece: array("i", [i]).tobytes() for piece, i in tokenizer.ids.items()
        }
        self._surfaces = pa.array(
            map(self._surface, range(len(self._model))), pa.large_binary()
        )
        # The search is expensive, so cache its results across tasks.
        self.packed_ids = BoundedCache(self.encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, counts = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        texts = unflatten_bytes(data, offsets[counts_to_offsets(counts)]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts]
        )

    def encode_words(self, pre_tokens: list[str]) -> Iterable[bytes]:
        """Return the token ids of each pre-token, packed as 32-bit integers."""
        normalized = [self._model.normalize(text[1:]) for text in pre_tokens]
        ids_by_word = {
            word: self._pack(pieces)
            for word, pieces in self._search.segment(normalized)
        }
        return map(ids_by_word.get, normalized)

    def _pack(self, pieces: list[str]) -> bytes:
        return b"".join(
            [self._packed.get(piece) or self._fallback(piece) for piece in pieces]
        )

    def _fallback(self, character: str) -> bytes:
        ids = [
            self._model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]
        unk_id = self._model.unk_id()
        return array("i", [unk_id] if unk_id in ids else ids).tobytes()

    def _surface(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        is_text = piece in self._tokenizer.ids
        return (
            piece.replace(WORD_BOUNDARY_MARKER, " ")
            if is_text
            else self._model.decode([token_id])
        ).encode()


@functools.lru_cache(maxsize=1)
def _get_codec(tokenizer: PieceTokenizer) -> _Codec:
    return _Codec(tokenizer)
