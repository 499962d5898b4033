"""Tokenizer loading and pre-tokenization into units that can be encoded independently.

A pre-token is a word with its leading space. The supported tokenizers never produce a token that
crosses a pre-token boundary, so a task can encode each distinct pre-token once and still get the
same ids as encoding the full text.
"""

import functools
import json
import os
import re
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from scrubwell.llm.arrays import unflatten_bytes, flatten_bytes
from scrubwell.sources.folders import Location

WORD_BOUNDARY_MARKER = "\u2581"

_REMEMBERED = 400_000
# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_trailing_whitespace_table() -> np.ndarray:
    """Build a lookup table of final byte pairs that may end in whitespace or a word boundary marker."""
    table = np.zeros((256, 256), bool)
    for char in [WORD_BOUNDARY_MARKER, *filter(str.isspace, map(chr, range(0x3001)))]:
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_TRAILING_WHITESPACE_TABLE = _build_trailing_whitespace_table()


class PieceTokenizer:
    """Wraps a SentencePiece ``.model`` that marks the start of every word, including the first."""

    prefix = " "

    def __init__(self, content: bytes) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self.ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        )
        if spans_words or not model.normalize("a").startswith(WORD_BOUNDARY_MARKER):
            raise ValueError(
                "the model must mark every word and keep its pieces within words"
            )

    def vocabulary(self) -> list[str]:
        """Return the text of each token that could be a complete pre-token."""
        return [
            piece.replace(WORD_BOUNDARY_MARKER, " ")
            for piece in self.ids
            if piece[0] == WORD_BOUNDARY_MARKER
        ]

    def encode_each(self, pre_tokens: list[str]) -> Iterable[list[int]]:
        return self.model.encode([text[1:] for text in pre_tokens], num_threads=1)


class ByteLevelTokenizer:
    """Wraps a byte-level BPE ``.json`` from the ``tokenizers`` library and matches its output.

    ``tiktoken`` applies the same merges several times faster, so it is used wherever the results
    are guaranteed to match: the ids must be merge ranks, and the text must contain no added tokens
    and only long-established characters on which both libraries' Unicode tables agree.
    """

    prefix = ""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves text unchanged"
            )
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_unusual = re.compile(
            "|".join([r"[^\x00-\u04ff]", *map(re.escape, added_tokens)])
        ).search
        self._ranked = self._by_ranks(config["model"], added_tokens)

    def vocabulary(self) -> list[str]:
        """Return the decoded text of each token."""
        return [
            self.model.decode([i], False) for i in range(self.model.get_vocab_size())
        ]

    def encode_each(self, pre_tokens: list[str]) -> Iterable[list[int]]:
        for text in pre_tokens:
            if self._ranked is None or self._is_unusual(text):
                yield self.model.encode(text, add_special_tokens=False).ids
            else:
                yield self._ranked.encode_ordinary(text)

    def _by_ranks(
        self, bpe_config: dict, added_tokens: list[str]
    ) -> tiktoken.Encoding | None:
        vocab = {
            token: i
            for token, i in bpe_config["vocab"].items()
            if token not in added_tokens
        }
        merge_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in bpe_config["merges"]
        ]
        tokenize = self.model.model.tokenize
        if merge_ids != sorted(set(merge_ids)) or any(
            len(tokenize(token)) > 1 for token in vocab
        ):
            return None
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = {0x100 + idx: byte for idx, byte in enumerate(remapped_bytes)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): i
            for token, i in vocab.items()
        }
        return tiktoken.Encoding(
            "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


Tokenizer = PieceTokenizer | ByteLevelTokenizer


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


class TokenizerFile:
    """A ``.model`` or ``.json`` file, local or in shared storage, broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        path = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
        self._kind = PieceTokenizer if path.endswith(".model") else ByteLevelTokenizer
        self._content = spark.sparkContext.broadcast(
            Location.of(spark, path).read_bytes()
        )

    def load(self) -> Tokenizer:
        """Return the tokenizer, which is built once and cached per process."""
        return _load_tokenizer(self._kind, self._content.value)


@functools.lru_cache(maxsize=2)
def _load_tokenizer(kind: type[Tokenizer], content: bytes) -> Tokenizer:
    return kind(content)


class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts. A null text has no pre-tokens.

    Text ``i`` consists of the ``distinct`` entries at ``indices[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, tokenizer: Tokenizer) -> None:
        if tokenizer.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, tokenizer.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[2:] == 0x20) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~_TRAILING_WHITESPACE_TABLE[
            data[spaces - 2], data[spaces - 1]
        ]
        # Keep a trailing space with its word: alone, it would be empty once the prefix is stripped.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = unflatten_bytes(data, boundaries).dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.indices = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(boundaries, text_offsets)

    def join_ids(self, packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Expand the 32-bit ids of each distinct pre-token into flat ids and per-text offsets."""
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(self.indices)
        )
        return data.view("<i4"), offsets[self.bounds] // 4


class BoundedCache:
    """Memoizes the result of ``compute_fn`` for each text, up to a fixed number of entries.

    A cache serialized with a task starts empty and lasts only for that task. When full, it evicts
    the newest entries (LIFO), since frequent words tend to be seen first.
    """

    def __init__(self, compute_fn: Callable[[list[str]], Iterable[Any]]) -> None:
        self._compute = compute_fn
        self._known: dict[str, Any] = {}

    def __call__(self, distinct_texts: pa.Array) -> list[Any]:
        texts = distinct_texts.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, texts))
        if miss_indices := [
            idx for idx, result in enumerate(results) if result is None
        ]:
            for idx, result in zip(
                miss_indices, self._compute([texts[idx] for idx in miss_indices])
            ):
                self._known[texts[idx]] = results[idx] = result
        for _ in range(len(self._known) - _REMEMBERED):
            self._known.popitem()
        return results
