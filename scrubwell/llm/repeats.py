"""Detect passages that occur earlier in the corpus using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of words an anchor: its
n-gram with the minimum hash. Identical windows have identical anchors, so no repeat is missed.

1. Seed: join each occurrence of an anchor to its first occurrence only, avoiding an all-pairs join.
2. Extend: compare the two occurrences word by word to the left and to the right.
3. Windows that differ from the first occurrence may still be duplicates of each other, so compare
   those few remaining windows among themselves.
4. Merge the matches that reach the length threshold into maximal repeats.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    min_by,
    struct,
    when,
)

from scrubwell.llm.arrays import (
    unflatten_bytes,
    counts_to_offsets,
    spans_to_mask,
    flatten_lists,
    expand_runs,
)
from scrubwell.llm.steps import merge_spans, staged, with_spans
from scrubwell.llm.tasks import Columns, add_columns, map_slices
from scrubwell.llm.words import Words
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.sources.scratch import materialize

_LOW_32_BITS = np.uint64(2**32 - 1)


@staged
def find_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return the maximal repeats as ``doc_id`` and the word range [``start``, ``end``).

    A word is part of a repeat if it lies in ``min_words`` consecutive words that also start at an
    earlier position, in a document with a smaller id or in the same document. Words are compared
    by 64-bit fingerprint without normalization. ``anchor_words`` only affects performance.

    Null and short texts have no repeats. Rows with a null id are ignored. Rows that share an id
    are treated as one document, which does not count as a repeat of itself.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    winnow_args = {"window": min_words, "anchor_words": anchor_words}
    texts = docs.filter(isnotnull("doc_id")).select(col("doc_id").cast("long"), "text")

    base_schema = "anchor long, doc_id long, position int"
    anchors = map_slices(
        texts,
        functools.partial(_extract_anchors, **winnow_args),
        f"{base_schema}, times int",
    )
    seeds = materialize(
        map_slices(
            texts.join(materialize(_find_first_occurrences(anchors)), "doc_id", "left"),
            functools.partial(_extract_seeds, **winnow_args),
            f"{base_schema}, is_first boolean, lead int, context binary",
        )
    )
    source_lookup = Lookup(
        seeds.filter("is_first")
        .groupBy(col("anchor").alias(KEY))
        .agg(F.min(struct("lead", "context")).alias("source"))
    )
    extended = materialize(
        map_slices(
            source_lookup.attach(
                seeds.filter("NOT is_first").drop("is_first"), col("anchor"), "inner"
            ),
            functools.partial(_extend_seeds, window=min_words),
            "doc_id long, start int, end int, unmatched long",
            by="context",
        )
    )
    matches = extended.filter("unmatched IS NULL").union(
        _find_duplicate_windows(extended.dropna())
    )
    return merge_spans(matches, "doc_id")


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping only first occurrences.

    All rows are returned, with the original word count in ``n_words`` and the removed word count
    in ``n_removed``. Whitespace following a repeat is removed with it. Everything else is
    unchanged, and null text stays null.
    """
    docs_with_spans = with_spans(
        docs, col("doc_id").cast("long"), find_repeats(docs, **options), "doc_id"
    )
    marked = docs_with_spans.select("row", struct("row.text", "spans").alias("marked"))
    deduplicated = add_columns(
        marked,
        _remove_spans,
        "text string, n_words long, n_removed long",
        source="marked",
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


class _WinnowedAnchors:
    """The anchors of a batch of texts, each with the ``first`` and ``last`` word of its windows."""

    def __init__(self, texts: pa.Array, window: int, anchor_words: int) -> None:
        self.words = words = Words(texts)
        ngram_starts = np.arange(len(words) - anchor_words + 1)
        hashes = words.hash_windows(ngram_starts, anchor_words)
        # Pack the index into the low 32 bits so the min also gives the argmin; the leftmost wins ties.
        rolling_min = hashes & ~_LOW_32_BITS | ngram_starts.astype(np.uint64)
        width = 1
        ngrams_per_window = window - anchor_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = words.window_starts(window)
        anchor_idx = (rolling_min[window_starts] & _LOW_32_BITS).astype(np.int64)
        is_new_anchor = np.diff(anchor_idx, prepend=-1) != 0
        self.place = anchor_idx[is_new_anchor]
        self.first = window_starts[is_new_anchor]
        self.last = window_starts[np.roll(is_new_anchor, -1)] + window - 1
        self.anchor = hashes[self.place].view(np.int64)
        self.text = words.text_of[self.place]
        self.position = self.place - words.bounds[self.text]

    def is_among(self, positions: pa.Array) -> np.ndarray:
        """Return a mask of the anchors whose position is listed in ``positions`` for their text."""
        flat_positions, counts = flatten_lists(positions)
        text_idx = expand_runs(counts)[0]
        position = flat_positions.to_numpy()
        return np.isin(self.text << 32 | self.position, text_idx << 32 | position)


def _extract_anchors(docs: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return each document's distinct anchors with their first position and occurrence count."""
    anchors = _WinnowedAnchors(docs["text"], window, anchor_words)
    _, first_idx, counts = np.unique(
        anchors.anchor + anchors.text, return_index=True, return_counts=True
    )
    return {
        "anchor": anchors.anchor[first_idx],
        "doc_id": docs["doc_id"].take(anchors.text[first_idx]),
        "position": anchors.position[first_idx],
        "times": counts,
    }


def _find_first_occurrences(anchors: DataFrame) -> DataFrame:
    """Collect each document's positions of unique anchors (``once``) and first occurrences (``first``).

    All other anchors must be later occurrences, so they are identified without joining on hot keys.
    """
    first_occurrences = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("position", "doc_id").alias("position"),
        (F.sum("times") > 1).alias("recurs"),
    )
    return (
        first_occurrences.drop("anchor")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list(when(~col("recurs"), col("position"))).alias("once"),
            collect_list(when(col("recurs"), col("position"))).alias("first"),
        )
    )


def _extract_seeds(docs: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return each recurring anchor with its windows' text (``context``) and word offset in it (``lead``)."""
    anchors = _WinnowedAnchors(docs["text"], window, anchor_words)
    is_seed = ~anchors.is_among(docs["once"])
    text_bytes = anchors.words.data.tobytes()
    context_spans = zip(
        anchors.words.starts[anchors.first[is_seed]],
        anchors.words.ends[anchors.last[is_seed]],
    )
    return {
        "anchor": anchors.anchor[is_seed],
        "doc_id": docs["doc_id"].take(anchors.text[is_seed]),
        "position": anchors.position[is_seed],
        "is_first": anchors.is_among(docs["first"])[is_seed],
        "lead": (anchors.place - anchors.first)[is_seed],
        "context": pa.array(
            [text_bytes[start:end] for start, end in context_spans], pa.binary()
        ),
    }


def _extend_seeds(seeds: pa.RecordBatch, window: int) -> Columns:
    """Return each seed's extended match, if long enough, and its other windows as ``unmatched`` hashes."""
    seed_words = Words(seeds["context"])
    source_words = Words(seeds["source"].field("context"))
    lead = seeds["lead"].to_numpy()
    source_lead = seeds["source"].field("lead").to_numpy()
    seed_anchor = seed_words.bounds[:-1] + lead
    source_anchor = source_words.bounds[:-1] + source_lead

    def count_matching_words(
        offset: int, direction: int, max_length: np.ndarray
    ) -> np.ndarray:
        length = np.zeros(len(seeds), np.int64)
        active = np.arange(len(seeds))
        while len(active := active[length[active] < max_length[active]]):
            seed_pos = seed_anchor[active] + offset
            source_pos = source_anchor[active] + offset
            active = active[
                seed_words.hashes[seed_pos] == source_words.hashes[source_pos]
            ]
            length[active] += 1
            offset += direction
        return length

    max_forward = np.minimum(
        seed_words.counts - lead, source_words.counts - source_lead
    )
    start = lead - count_matching_words(-1, -1, np.minimum(lead, source_lead))
    end = lead + count_matching_words(0, 1, max_forward)
    matched_idx = np.flatnonzero(end - start >= window)

    seed_idx, window_start = expand_runs(seed_words.counts - window + 1)
    is_unmatched = (window_start < start[seed_idx]) | (
        window_start + window > end[seed_idx]
    )
    seed_idx = seed_idx[is_unmatched]
    window_start = window_start[is_unmatched]
    hashes = seed_words.hash_windows(
        seed_words.bounds[seed_idx] + window_start, window
    ).view(np.int64)

    row_idx = np.concatenate([matched_idx, seed_idx])
    context_start = (seeds["position"].to_numpy() - lead)[row_idx]
    return {
        "doc_id": seeds["doc_id"].take(row_idx),
        "start": context_start + np.concatenate([start[matched_idx], window_start]),
        "end": context_start
        + np.concatenate([end[matched_idx], window_start + window]),
        "unmatched": pa.concat_arrays(
            [pa.nulls(len(matched_idx), pa.int64()), pa.array(hashes)]
        ),
    }


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the unmatched windows that duplicate an earlier unmatched window."""
    location = struct("doc_id", "start")
    duplicate_hashes = (
        windows.groupBy(col("unmatched").alias(KEY))
        .agg(F.min(location).alias("earliest"), count("*").alias("times"))
        .filter("times > 1")
    )
    joined = Lookup(duplicate_hashes).attach(windows, col("unmatched"), "inner")
    return joined.filter(location > col("earliest")).select(*windows.columns)


def _remove_spans(marked: pa.StructArray) -> Columns:
    texts = marked.field("text")
    words = Words(texts)
    spans, counts = flatten_lists(marked.field("spans"))
    text_idx = expand_runs(counts)[0]
    word_starts = words.bounds[text_idx] + spans.field("start").to_numpy()
    word_ends = words.bounds[text_idx] + spans.field("end").to_numpy()
    in_bounds = word_ends <= words.bounds[text_idx + 1]
    text_idx = text_idx[in_bounds]
    word_starts = word_starts[in_bounds]
    word_ends = word_ends[in_bounds]

    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.byte_bounds[text_idx + 1],
    )
    removed_bytes = np.bincount(text_idx, byte_ends - byte_starts, len(texts))
    remaining_texts = unflatten_bytes(
        words.data[~spans_to_mask(len(words.data), byte_starts, byte_ends)],
        words.byte_bounds - counts_to_offsets(removed_bytes),
    )
    return {
        "text": pc.if_else(texts.is_null(), None, remaining_texts),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, word_ends - word_starts, len(texts)),
    }
