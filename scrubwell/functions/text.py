"""String expressions implemented with built-in Spark functions only."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    greatest,
    left,
    length,
    like,
    lit,
    log2,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sequence,
    transform,
    translate,
    trim,
    when,
)

# Marks treated as accents: combining diacritics, Hebrew points, Arabic vowel marks and kana
# voicing marks. Indic and Thai vowel signs are preserved because they distinguish words.
_DIACRITICS_PATTERN = "[̀-֑ͯ-ׇֽֿׁׂً-ٰٟ" "᪰-᫿᷀-᷿⃐-⃿゙゚︠-︯]"


def _build_unaccent_map() -> dict[str, str]:
    """Map each precomposed lowercase letter, from Latin through kana, to its unaccented form."""
    unaccent_map = {"ς": "σ"}
    for letter in map(chr, range(0x80, 0x3100)):
        base = re.sub(_DIACRITICS_PATTERN, "", unicodedata.normalize("NFD", letter))
        if len(base) == 1 and base != letter == letter.lower():
            unaccent_map[letter] = base
    return unaccent_map


_COMPOSED, _PLAIN = map("".join, zip(*_build_unaccent_map().items()))


def fold(text: Column) -> Column:
    """Lowercase and strip precomposed or combining accents, keeping whitespace and punctuation.

    Pure ASCII values, usually the vast majority, skip accent removal.
    """
    lowered = lower(text)
    unaccented = regexp_replace(
        translate(lowered, _COMPOSED, _PLAIN), _DIACRITICS_PATTERN, ""
    )
    return when(octet_length(text) == length(text), lowered).otherwise(unaccented)


def plain_name(text: Column) -> Column:
    """Fold and trim ``text``, returning null if the result is empty."""
    return nullif(trim(fold(text)), lit(""))


def core(text: Column) -> Column:
    """Fold ``text`` and keep only letters and digits, so ``Web-Shops`` matches ``web shops``."""
    return regexp_replace(fold(text), r"[^\p{L}\p{Nd}]+", "")


def words(text: Column) -> Column:
    """Split ``text`` into folded alphanumeric tokens, preserving their order."""
    return regexp_extract_all(fold(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def is_abbreviation(short: Column, full: Column) -> Column:
    """Check whether ``short`` is the initials of ``full``, or its word prefixes with a period."""
    initials = array_join(transform(words(full), lambda word: left(word, lit(1))), "")
    prefix_pattern = concat(array_join(words(short), "% "), lit("%"))
    is_prefix_match = short.contains(".") & like(
        array_join(words(full), " "), prefix_pattern
    )
    return (core(short) == initials) | is_prefix_match


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text under three characters."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(\P{Cs}..))"), 1))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether at most one character inserted, deleted or replaced turns ``a`` into ``b``.

    ``levenshtein`` takes quadratic time on long texts even with a threshold. This finds the first
    difference by bisection and compares what follows it.
    """
    max_len = greatest(length(a), length(b))

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        next_len = prefix_len + F.pow(lit(2), bit).cast("int")
        return when(left(a, next_len) == left(b, next_len), next_len).otherwise(
            prefix_len
        )

    def suffixes_match(prefix_len: Column) -> Column:
        suffix_len = max_len - prefix_len - 1
        return (F.abs(length(a) - length(b)) <= 1) & (
            right(a, suffix_len) == right(b, suffix_len)
        )

    bits = sequence(log2(max_len + 1).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), extend_prefix, suffixes_match)


def shape(text: Column) -> Column:
    """Return a format mask: each digit becomes ``9`` and each run of ASCII letters ``a``."""
    return regexp_replace(regexp_replace(text, "[0-9]", "9"), "[A-Za-z]+", "a")


def without_trailing(text: Column, character: str) -> Column:
    """Remove the whole trailing run of one character."""
    if len(character) != 1:
        raise ValueError(f"expected exactly one character, got {character!r}")
    return rtrim(text, lit(character))


def is_missing(text: Column) -> Column:
    """Return true for null or empty strings, otherwise false. A single space is not missing."""
    return text.isNull() | (text == "")
