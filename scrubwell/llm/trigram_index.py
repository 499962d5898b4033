"""An inverted trigram index for prefiltering the texts that a regular expression can match.

A pattern is reduced to a Boolean query that every matching text satisfies (Cox, 2012).
Trigrams are three lowercase ASCII characters, so one index serves patterns in any case.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    size,
    substring,
    when,
)

# Above these sizes a query costs more than it saves, so the subpattern is treated as a wildcard.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_SET_SIZE = 32


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset[Query | str]

    @property
    def trigrams(self) -> set[str]:
        trigram_sets = (
            term.trigrams if isinstance(term, Query) else {term} for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate for whether the ``doc_trigrams`` array satisfies the query."""
        predicates = [
            (
                term.holds(doc_trigrams)
                if isinstance(term, Query)
                else array_contains(doc_trigrams, term)
            )
            for term in self.terms
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return functools.reduce(combine, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every match of ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def build_postings(
    texts: DataFrame, key_col: str, trigrams: Iterable[str]
) -> DataFrame:
    """Build the index, with one row per requested ``trigram`` and key whose text contains it.

    Each text is scanned once, regardless of the number of trigrams. Only the requested trigrams
    are indexed, since postings for all trigrams would be larger than the corpus.
    """
    # Cast to binary because bytes, unlike characters, can be indexed in constant time.
    lowercased = texts.select(key_col, lower("text").cast("binary").alias("bytes"))
    positions = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    return (
        lowercased.select(key_col, "bytes", explode(positions).alias("place"))
        .select(
            substring("bytes", col("place"), 3).cast("string").alias("trigram"), key_col
        )
        .filter(col("trigram").isin(sorted(trigrams)))
        .distinct()
    )


def find_candidate_keys(
    index: DataFrame, key_col: str, queries: dict[str, Query]
) -> DataFrame:
    """Return each key whose postings satisfy any query, with those query names in ``satisfied``."""
    doc_trigrams = col("present")
    matched_names = [
        when(query.holds(doc_trigrams), name) for name, query in queries.items()
    ]
    return (
        index.groupBy(key_col)
        .agg(collect_list("trigram").alias("present"))
        .select(
            key_col,
            array_compact(array(*matched_names).cast("array<string>")).alias(
                "satisfied"
            ),
        )
        .filter(size("satisfied") > 0)
    )


# The result of analyzing a subpattern: the exact set of strings it can match, or a trigram query.
_RegexInfo = set[str] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    exact_set, required = {""}, []
    for node in nodes:
        info = _analyze_node(*node)
        if isinstance(info, Query):
            required += [_as_query(exact_set), info]
            exact_set = {""}
        elif len(exact_set) * len(info) > _MAX_EXACT_SET_SIZE:
            required.append(_as_query(exact_set))
            exact_set = info
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in info}
    return _all_of([*required, _as_query(exact_set)]) if required else exact_set


def _analyze_node(opcode: int, operand) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if operand < 128:
            return {chr(operand).lower()}
        case syntax.RANGE if operand[1] < 128:
            return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
        case syntax.IN:
            info = _analyze_alternation([_analyze_node(*member) for member in operand])
            return (
                info
                if isinstance(info, set) and len(info) <= _MAX_CHAR_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if min_count == 0:
                return (
                    _analyze_alternation([{""}, _analyze_sequence(body)])
                    if max_count == 1
                    else MATCH_ALL
                )
            info = _analyze_sequence(list(body) * min(min_count, 3))
            return info if min_count == max_count <= 3 else _as_query(info)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)
