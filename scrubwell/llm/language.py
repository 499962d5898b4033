"""Document language identification using a CNN over byte windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from scrubwell.llm.arrays import flatten_bytes, expand_runs
from scrubwell.llm.byte_cnn import PADDING, ByteCnn
from scrubwell.llm.tasks import Columns, add_columns

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``languages``, in class index order."""

    languages: tuple[str, ...]
    network: ByteCnn


def fit_language_model(
    docs: DataFrame, sample_size: int = 12_000, steps: int = 400
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of labelled documents that contain at least one letter.

    Training uses at most ``sample_size`` windows, roughly balanced across languages and one per
    distinct text. Both the documents and the window offsets are sampled by hash. If no document
    qualifies, the model has no languages and classifies every text as undetermined.
    """
    labelled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    model = LanguageModel(tuple(sorted(lang_counts)), ByteCnn(len(lang_counts)))
    if lang_counts and (
        sample := _sample_excerpts(labelled, lang_counts, sample_size).collect()
    ):
        windows, text_idx, _ = _split_into_windows(
            pa.array([row.excerpt for row in sample])
        )
        labels = np.array([model.languages.index(row.lang) for row in sample])
        is_first_window = np.diff(text_idx, prepend=-1) > 0
        model.network.fit(
            windows[is_first_window], labels[text_idx[is_first_window]], steps
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most probable language as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the length-weighted mean probability over all windows of the text, so it is low
    for mixed-language texts. Ties go to the language that sorts first. Texts that are null or
    contain no letters get ``und`` with score 0. Each input row is returned exactly once, and the
    prediction depends only on its text.
    """
    languages = np.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> Columns:
        scores = np.zeros((len(texts), len(languages)))
        if model.languages:
            windows, text_idx, weights = _split_into_windows(texts)
            np.add.at(
                scores[:, 1:],
                text_idx,
                model.network.predict(windows) * weights[:, None],
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores[~has_letter.to_numpy(zero_copy_only=False)] = 0
        return {
            "lang_pred": languages[scores.argmax(axis=1)],
            "score": scores.max(axis=1).clip(0, 1),
        }

    return add_columns(docs, predict_batch, "lang_pred string, score double")


def _sample_excerpts(
    labelled: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    lang_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    text_hash = xxhash64("text")
    rank = pmod(text_hash, lit(2**40)) / 2**40 * lang_count
    start = pmod(
        shiftright(text_hash, 40), greatest(length("text") - _WINDOW_BYTES, lit(1))
    )
    excerpt = substring("text", start.cast("int") + 1, _WINDOW_BYTES)
    return (
        labelled.filter(rank < sample_size / len(counts))
        .select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(sample_size)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and split them into padded byte windows.

    Return the windows, the index of each window's text and the fraction of that text it covers.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    text_lengths = np.diff(offsets)
    text_idx, window_idx = expand_runs(-(-text_lengths // _WINDOW_BYTES))
    window_lengths = np.minimum(
        text_lengths[text_idx] - window_idx * _WINDOW_BYTES, _WINDOW_BYTES
    )
    windows = np.full((len(text_idx), _WINDOW_BYTES), PADDING, np.uint8)
    windows[np.arange(_WINDOW_BYTES) < window_lengths[:, None]] = data
    return windows, text_idx, window_lengths / text_lengths[text_idx]
