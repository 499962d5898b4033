"""Synthetic documents for testing the corpus operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "su", "ne", "ho", "yu"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "ü", "ach", "en"],
    "cc": ["пра", "во", "ст", "ни", "ко", "ть", "ла", "де"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "x ",
    " two  spaces,\ttab and end  ",
    "no break   wide　 space \x85 next \x1c sep",
    "\n\nsame line\n\nsame line\r\nsame line\n",
    "😀 emoji 𝒳 漢字 é İ ß ﬁ \x00 nul",
    "it's <s> 12345 </s> <unk> <0x41> a<|endoftext|>b  <|endoftext|> 'll",
    "mark ▁ in▁side ▁▁ x",
    "12 34 -- !!",
    "y" * 3000,
    "echo " * 300,
]


def generate_prose(seed, words, language="aa"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = []
    for i in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        is_sentence_end = i % 11 == 10 or i == words - 1
        tokens.append(
            (word.capitalize() if i % 11 == 0 else word) + "." * is_sentence_end
        )
    return " ".join(tokens)


def generate_paragraphs(seed, count=4, words=45, language="aa"):
    return "\n".join(
        generate_prose(f"{seed}/{i}", words, language) for i in range(count)
    )


# Longer than the chunks in which tasks process text.
VERY_LONG_TEXT = generate_paragraphs("long", count=4000, words=100)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(3)


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
