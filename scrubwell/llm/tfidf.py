"""TF-IDF vectors over word shingles, with document frequencies computed over the whole corpus.

A corpus has about as many distinct shingles as words, too many to join row by row. Instead,
documents are hash-partitioned into blocks. Each block sends its distinct shingles and their
pre-aggregated counts as one packed row per aggregation bucket, and receives the corpus-wide counts
in the same order. A shingle that appears in every document therefore needs only one entry per block.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from scrubwell.llm.arrays import unflatten_bytes, counts_to_offsets, flatten_bytes
from scrubwell.llm.steps import count_blocks
from scrubwell.llm.words import Words
from scrubwell.sources.shipping import distribute_library

_BLOCK_BYTES = 2**21
_BLOCKS_PER_BUCKET = 4
# A bucket holds about a million shingles, so the low six fingerprint bytes suffice to distinguish them.
_SHUFFLED_HASH_BYTES = 6
# A shingle is down-weighted as boilerplate once it appears in more than 1 in this many documents.
_RARE_SHINGLE_SAMPLE_INTERVAL = 100


def build_shingle_vectors(
    docs: DataFrame,
    shingle_words: int = 5,
    idf_power: float = 0.5,
    min_shared: float = 0.0,
) -> DataFrame:
    """Build a case-insensitive TF-IDF vector for each document with an id and at least one word.

    A shingle's weight is ``(1 + ln tf) * ln(1 + num_docs / df) ** idf_power``. A text shorter than
    ``shingle_words`` forms a single shingle. ``features`` holds packed 64-bit fingerprints and
    ``weights`` packed 32-bit floats. Shingles unique to a document are collapsed into one feature,
    which preserves weighted Jaccard similarity. ``total`` is the sum of all weights and ``shared``
    the sum for non-unique shingles. Documents with ``shared / total < min_shared`` are dropped.

    ``df`` has a lower bound of 1% of the documents. Otherwise text shared by many near-duplicates
    would weigh less than their edits, increasingly so as the cluster and the corpus grow.
    """
    distribute_library(docs.sparkSession)
    texts = docs.filter(isnotnull("doc_id")).select(col("doc_id").cast("long"), "text")
    num_docs, num_blocks = count_blocks(texts, _BLOCK_BYTES)
    buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    texts_with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    )
    by_block = texts_with_block.groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _ShingleBlock(block, shingle_words).questions(buckets)

    def build_vectors(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        doc_freqs = flatten_bytes(
            bucket_counts.sort_by("bucket")["counts"].combine_chunks()
        )[0]
        return _ShingleBlock(block, shingle_words).vectors(
            doc_freqs.view(np.float32), num_docs, idf_power, min_shared
        )

    global_counts = (
        by_block.applyInArrow(
            count_shingles, "block long, bucket long, counts binary, shingles binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _sum_document_frequencies, "block long, bucket long, counts binary"
        )
    )
    return by_block.cogroup(global_counts.groupBy("block")).applyInArrow(
        build_vectors,
        "doc_id long, total double, shared double, features binary, weights binary",
    )


class _ShingleBlock:
    """The sorted distinct shingles of a block of documents, with per-document term counts."""

    def __init__(self, docs: pa.Table, shingle_words: int) -> None:
        self.docs = docs
        words = Words(pc.utf8_lower(docs["text"].combine_chunks()))
        is_short = (words.counts > 0) & (words.counts < shingle_words)
        starts = np.concatenate(
            [words.window_starts(shingle_words), words.bounds[:-1][is_short]]
        )
        doc_idx = words.text_of[starts]
        hashes = words.hash_windows(
            starts, np.minimum(words.counts, shingle_words)[doc_idx]
        )
        self.shingles, shingle_idx = np.unique(hashes, return_inverse=True)
        pairs, self.term_counts = np.unique(
            doc_idx << 32 | shingle_idx, return_counts=True
        )
        self.owner = pairs >> 32
        self.shingle = pairs & 0xFFFFFFFF

    def questions(self, buckets: int) -> pa.Table:
        shingle_buckets = (self.shingles >> 32) * np.uint64(buckets) >> 32
        bucket_ids, sizes = np.unique(
            shingle_buckets.astype(np.int64), return_counts=True
        )
        truncated_hashes = self.shingles.view(np.uint8).reshape(-1, 8)[
            :, :_SHUFFLED_HASH_BYTES
        ]
        return pa.table(
            {
                "block": pa.repeat(self.docs["block"][0], len(bucket_ids)),
                "bucket": bucket_ids,
                "counts": _packed(np.bincount(self.shingle).astype(np.float32), sizes),
                "shingles": _packed(
                    truncated_hashes.ravel(), sizes * _SHUFFLED_HASH_BYTES
                ),
            }
        )

    def vectors(
        self, doc_freqs: np.ndarray, num_docs: int, idf_power: float, min_shared: float
    ) -> pa.Table:
        sum_by_doc = functools.partial(np.bincount, minlength=len(self.docs))
        doc_freq = doc_freqs[self.shingle].astype(np.float64)
        idf = np.log1p(
            num_docs / np.maximum(doc_freq, num_docs // _RARE_SHINGLE_SAMPLE_INTERVAL)
        )
        weight = (1 + np.log(self.term_counts)) * idf**idf_power
        is_unique = doc_freq == 1
        shared_weight = sum_by_doc(self.owner, weight * ~is_unique).astype(np.float64)
        unique_weight = sum_by_doc(self.owner, weight * is_unique)
        total_weight = shared_weight + unique_weight
        doc_mask = (total_weight > 0) & (shared_weight >= min_shared * total_weight)

        unique_idx = np.flatnonzero(is_unique)
        collapsed_idx = unique_idx[np.diff(self.owner[unique_idx], prepend=-1) > 0]
        weight[collapsed_idx] = unique_weight[self.owner[collapsed_idx]]
        is_unique[collapsed_idx] = False
        feature_mask = ~is_unique & doc_mask[self.owner]
        sizes = sum_by_doc(self.owner[feature_mask])[doc_mask]
        return pa.table(
            {
                "doc_id": self.docs["doc_id"].filter(doc_mask),
                "total": total_weight[doc_mask],
                "shared": shared_weight[doc_mask],
                "features": _packed(self.shingles[self.shingle[feature_mask]], sizes),
                "weights": _packed(weight[feature_mask].astype(np.float32), sizes),
            }
        )


def _sum_document_frequencies(questions: pa.Table) -> pa.Table:
    """Replace each block's counts with the totals over all blocks, using floats to avoid overflow."""
    hash_bytes, offsets = flatten_bytes(questions["shingles"].combine_chunks())
    padded = np.pad(
        hash_bytes.reshape(-1, _SHUFFLED_HASH_BYTES),
        ((0, 0), (0, 8 - _SHUFFLED_HASH_BYTES)),
    )
    _, shingle_idx = np.unique(padded.view(np.uint64).ravel(), return_inverse=True)
    counts = flatten_bytes(questions["counts"].combine_chunks())[0].view(np.float32)
    totals = np.bincount(shingle_idx, counts).astype(np.float32)[shingle_idx]
    packed_totals = _packed(totals, np.diff(offsets) // _SHUFFLED_HASH_BYTES)
    return questions.select(["block", "bucket"]).append_column("counts", packed_totals)


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return unflatten_bytes(values, counts_to_offsets(sizes) * values.itemsize).cast(
        pa.binary()
    )
