"""Tests for word splitting and for word and window hashes."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubwell.llm.words import Words
from tests.llm.corpus import words_of

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \n\t\x1c ", max_size=60), max_size=6
)


@settings(max_examples=200)
@given(TEXT_LISTS_STRATEGY)
def test_words_and_windows_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    for size in (1, 3):
        window_starts = words.window_starts(size)
        assert len(window_starts) == sum(
            max(count - size + 1, 0) for count in words.counts
        )
        windows = [
            tuple(decoded_words[start : start + size]) for start in window_starts
        ]
        hashes = words.hash_windows(window_starts, size).tolist()
        assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    distinct_words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    distinct_words += [
        "x" * 8 + "y" * 8 + "z" * 8,
        "x" * 8 + "z" * 8 + "y" * 8,
        "a",
        "a\x00",
    ]
    assert len(set(Words(pa.array(distinct_words)).hashes)) == len(distinct_words)
