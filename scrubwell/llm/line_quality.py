"""Document quality filtering with a linear-chain CRF that labels lines as content or boilerplate."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    split,
    transform,
    xxhash64,
)

from scrubwell.llm.arrays import count_per_segment, hash_spans, mix64
from scrubwell.llm.crf import ChainCrf
from scrubwell.llm.steps import staged
from scrubwell.llm.tasks import Columns, add_columns, map_slices
from scrubwell.llm.words import Words
from scrubwell.sources.scratch import materialize

CONTENT, BOILERPLATE = 0, 1

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_MIN_RECURRENCE = 5
_MAX_HEADER_FOOTER_LENGTH = 25
_TRAINING_SEQUENCE_LINES = 16
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, boilerplate_lines array<int>"""


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, line classifications and a ``kept`` flag to each document.

    * ``n_words`` and ``word_chars``: the word count and the total characters in those words;
    * ``n_symbols``: the number of characters from ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words in a trigram that occurs more than once in the text;
    * ``boilerplate_lines``: zero-based numbers of the lines ``model`` classifies as boilerplate;
    * ``content_share``: the fraction of words in content lines;
    * ``base_failed``: whether the text has too few words or too many repeated words.

    A document is kept if it passes the base checks and meets ``min_content_share``. Returns one row
    per input row; null or blank text has zero counts and is not kept. Ties are labelled as content.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        lines = _Lines(texts)
        words = lines.words
        is_boilerplate = model.decode(lines.features(), lines.counts) == BOILERPLATE
        content_word_counts = np.bincount(
            lines.text_of, lines.sizes * ~is_boilerplate, len(texts)
        )
        boilerplate_offsets = np.searchsorted(
            np.flatnonzero(is_boilerplate), lines.bounds
        )
        word_bytes = np.bincount(words.text_of, words.ends - words.starts, len(texts))
        return {
            "n_words": words.counts,
            "word_chars": word_bytes
            - count_per_segment(words.data & 0xC0 == 0x80, words.byte_bounds),
            "n_symbols": count_per_segment(lines.is_symbol, words.byte_bounds),
            "n_dup_lines": count_per_segment(lines.is_copy, lines.bounds),
            "n_repeat_words": count_per_segment(lines.word_repeats, words.bounds),
            "content_share": content_word_counts / np.maximum(words.counts, 1),
            "boilerplate_lines": pa.ListArray.from_arrays(
                boilerplate_offsets, lines.number[is_boilerplate]
            ),
        }

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (n_words > 0) & (col("content_share") >= min_content_share)
    return add_columns(docs, compute_metrics, _RESULT_SCHEMA).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


@staged
def weakly_labelled_lines(
    docs: DataFrame,
    ratings: DataFrame,
    sample_documents: int = 2000,
    sample_lines: int = 15_000,
    recurring_share: float = 0.005,
) -> DataFrame:
    """Derive weakly labelled training lines from document-level ratings (``quality`` 0 or 1).

    Samples up to ``sample_lines`` lines, in order, from up to ``sample_documents`` rated documents.
    A line is labelled ``is_boilerplate`` if its document has any rating of 0, if it duplicates an
    earlier line in that document, or if it occurs in at least five documents and in at least the
    fraction ``recurring_share`` of all documents.
    """
    ratings_df = (
        ratings.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_documents)
    )

    def extract_line_features(batch: pa.RecordBatch) -> Columns:
        lines = _Lines(batch["text"])
        return {
            name: batch[name].take(lines.text_of) for name in ("doc_id", "is_poor")
        } | {
            "line": lines.number,
            "features": pa.array(list(lines.features()), pa.list_(pa.float64())),
            "is_copy": lines.is_copy,
            "spelling": pa.array(lines.spellings(), pa.binary()),
        }

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    line_schema = "doc_id long, line int, features array<double>, is_poor boolean, is_copy boolean"
    rated_docs_df = texts_df.join(broadcast(ratings_df), "doc_id").distinct()
    sample_df = materialize(
        map_slices(
            rated_docs_df, extract_line_features, f"{line_schema}, spelling binary"
        )
        .withColumn("spelling", xxhash64("spelling"))
        .orderBy(xxhash64("doc_id"), "line", "spelling")
        .limit(sample_lines)
    )
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    frequent_lines_df = (
        texts_df.select(explode(array_distinct(line_hashes)).alias("spelling"))
        .join(broadcast(sample_df.select("spelling")), "spelling", "left_semi")
        .groupBy("spelling")
        .count()
        .filter(
            col("count") >= max(_MIN_RECURRENCE, recurring_share * texts_df.count())
        )
    )
    is_boilerplate = col("is_poor") | col("is_copy") | isnotnull("count")
    joined_df = sample_df.join(broadcast(frequent_lines_df), "spelling", "left")
    return joined_df.select(
        "doc_id", "line", "features", is_boilerplate.alias("is_boilerplate")
    )


def fit_line_model(docs: DataFrame, ratings: DataFrame, **sampling_options) -> ChainCrf:
    """Train the line classifier on ``weakly_labelled_lines``.

    Without training data, the model labels every line as content. Each line is used twice, once in
    document order and once shuffled. Document-level ratings never show a transition from content
    to boilerplate, so without shuffling the model would learn to forbid it.
    """
    lines = weakly_labelled_lines(docs, ratings, **sampling_options).toArrow()
    lines = lines.sort_by([("doc_id", "ascending"), ("line", "ascending")])
    num_features = _Lines(pa.array([""])).features().shape[1]
    features = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    labels = lines["is_boilerplate"].to_numpy().astype(np.int64)
    train_indices = np.concatenate(
        [np.arange(len(lines)), np.random.default_rng(0).permutation(len(lines))]
    )
    sequence_lengths = np.bincount(
        np.arange(len(train_indices)) // _TRAINING_SEQUENCE_LINES
    )
    return ChainCrf.fit(
        features[train_indices], labels[train_indices], sequence_lengths
    )


class _Lines:
    """The non-blank lines of a batch of texts, indexed consecutively across it like ``Words``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        self.is_symbol = _isin(words.data, _SYMBOLS)
        newlines = np.flatnonzero(words.data == ord("\n"))
        starts = np.sort(np.concatenate([words.byte_bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([words.byte_bounds[1:], newlines]))
        first_word = np.searchsorted(words.starts, starts)
        has_word = first_word < np.searchsorted(words.starts, ends)

        self.starts = starts[has_word]
        self.ends = ends[has_word]
        self.word_bounds = np.append(first_word[has_word], len(words))
        self.sizes = np.diff(self.word_bounds)
        self.text_of = words.text_of[self.word_bounds[:-1]]
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.counts = np.diff(self.bounds)
        newlines_before_text = np.searchsorted(newlines, words.byte_bounds)[
            self.text_of
        ]
        self.number = np.searchsorted(newlines, self.starts) - newlines_before_text

    def spellings(self) -> list[bytes]:
        return [
            self.words.data[start:end].tobytes()
            for start, end in zip(self.starts, self.ends)
        ]

    @cached_property
    def is_copy(self) -> np.ndarray:
        """Boolean mask of lines that duplicate an earlier line in the same text."""
        hashes = hash_spans(self.words.data, self.starts, self.ends) + mix64(
            self.text_of
        )
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[np.unique(hashes, return_index=True)[1]] = False
        return is_duplicate

    @cached_property
    def word_repeats(self) -> np.ndarray:
        """Boolean mask of words in an n-gram that occurs more than once in the same text."""
        ngram_starts = self.words.window_starts(_REPEAT_WINDOW)
        hashes = self.words.hash_windows(ngram_starts, _REPEAT_WINDOW) + mix64(
            self.words.text_of[ngram_starts]
        )
        order = np.argsort(hashes)
        match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        repeat_starts = ngram_starts[
            order[np.concatenate([match_indices, match_indices + 1])]
        ]
        is_repeated = np.zeros(len(self.words), bool)
        is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
        return is_repeated

    def features(self) -> np.ndarray:
        """Return one row of language-independent features per line, scaled to roughly [0, 1]."""
        words, data = self.words, self.words.data
        line_indices = np.arange(len(self.starts))
        maybe_header_footer = (self.sizes <= _MAX_HEADER_FOOTER_LENGTH) & (
            self.counts[self.text_of] > 1
        )
        word_length = words.ends - words.starts
        is_uppercase = (data >= ord("A")) & (data <= ord("Z"))

        def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
            counts = count_per_segment(byte_mask, np.append(self.starts, len(data)))
            return np.minimum(counts / self.sizes, 1)

        def word_fraction(word_mask: np.ndarray) -> np.ndarray:
            return count_per_segment(word_mask, self.word_bounds) / self.sizes

        return np.column_stack(
            [
                np.ones(len(line_indices)),
                np.log(np.minimum(self.sizes, 100)) / np.log(100),
                *(self.sizes <= limit for limit in (3, 8, 16)),
                maybe_header_footer & (line_indices == self.bounds[self.text_of]),
                maybe_header_footer
                & (line_indices == self.bounds[self.text_of + 1] - 1),
                is_uppercase[words.starts[self.word_bounds[:-1]]],
                _isin(data[words.ends[self.word_bounds[1:] - 1] - 1], b'.?"'),
                count_per_word(is_uppercase),
                count_per_word((data >= ord("0")) & (data <= ord("9"))),
                count_per_word(self.is_symbol),
                count_per_word(_isin(data, b"!=_{}[]/")),
                word_fraction(word_length == 1),
                word_fraction((word_length == 2) | (word_length == 3)),
                word_fraction(word_length > 20),
                word_fraction(self.word_repeats),
                self.is_copy,
            ]
        )


def _isin(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])
