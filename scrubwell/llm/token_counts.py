"""Count tokens, skipping BPE merges for the many words that encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scrubwell.llm.arrays import counts_to_offsets
from scrubwell.llm.pre_tokens import BoundedCache, PreTokens, Tokenizer, TokenizerFile
from scrubwell.llm.tasks import Columns, add_columns


def find_whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary entries that encode as exactly one token in isolation.

    Vocabulary membership is not enough, because an entry may be unreachable by the merge rules.
    """
    vocab = tokenizer.vocabulary()
    return [
        text for text, ids in zip(vocab, tokenizer.encode_each(vocab)) if len(ids) == 1
    ]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text as encoded by the tokenizer's own library.

    No BOS or EOS token is added. ``n_whole`` is the number of tokens counted by direct lookup in
    the result of ``find_whole_tokens``; only the remaining pre-tokens go through BPE merges. Each
    input row is returned exactly once, and null or empty text has zero tokens.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)
    whole_tokens = pa.array(find_whole_tokens(tokenizer_file.load()), pa.string())
    whole_tokens_broadcast = docs.sparkSession.sparkContext.broadcast(whole_tokens)

    @BoundedCache
    def get_encoded_lengths(pre_tokens: list[str]) -> list[int]:
        return [len(ids) for ids in tokenizer_file.load().encode_each(pre_tokens)]

    def count_batch_tokens(texts: pa.Array) -> Columns:
        pre_tokens = PreTokens(texts, tokenizer_file.load())
        is_whole = pc.is_in(pre_tokens.distinct, whole_tokens_broadcast.value).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(is_whole), np.int64)
        lengths[~is_whole] = get_encoded_lengths(pre_tokens.distinct.filter(~is_whole))
        return {
            name: np.diff(
                counts_to_offsets(counts[pre_tokens.indices])[pre_tokens.bounds]
            )
            for name, counts in (("n_tokens", lengths), ("n_whole", is_whole))
        }

    return add_columns(docs, count_batch_tokens, "n_tokens long, n_whole long")
