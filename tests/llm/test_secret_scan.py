"""Tests for trigram queries and secret scanning against a brute-force regex scan.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubwell.llm.queries import document_secrets
from scrubwell.llm.secret_scan import DEFAULT_RULES, Rule, find_secrets, redact_secrets
from scrubwell.llm.trigram_index import (
    MATCH_ALL,
    find_candidate_keys,
    build_postings,
    build_trigram_query,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
)
from tests.support import to_multiset, get_query_plan

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = [*"=: \"'😀\n", "token", "PassWD", "api_key", "İ", "abc"]
FRAGMENTS += ["AKIA", HEX[:13], ACCESS[4:]]
TEXTS = [
    f'😀é token = "{HEX}" and {ACCESS}, not {ACCESS[:-1]} or {HEX[:23]}',
    "token:token:abcdefgh APIKEY='abcdef' secret=short",
    f"-----BEGIN RSA PRIVATE KEY-----\n{'madeUP' * 9}\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 24} AIza{'x' * 35}",
    f"Authorization: Bearer eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 16} at ftp://me:pw@host.test/",
    f"{VERY_LONG_TEXT} password=at-the-end",
    f"{HEX} " * 2000,
    *EDGE_CASE_TEXTS,
    *("".join(random.Random(n).choices(FRAGMENTS, k=60)) for n in range(300)),
]


def reference_find_secrets(text, rules=DEFAULT_RULES):
    return [
        (rule.kind, *match.span(rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in DEFAULT_RULES]
    + ["ab(cd|e)?fg+h", "(abc)*x|yz[0-2]{2,5}w", "a[^b]cde.fé{3}"]
    + ["(?:ab){2}c(d|)ef", "xy[ab^]{4}z"],
)
@settings(max_examples=25)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(text, build_trigram_query(pattern))


def test_only_rules_without_required_trigram_need_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert build_trigram_query("abc|x") == MATCH_ALL


def test_postings_are_intersected_without_python_udfs(spark):
    queries = {
        "word": build_trigram_query("abcd"),
        "either": build_trigram_query("abcd|xyz"),
    }
    docs = make_documents_df(spark, ["éABCD", "abc bcd", "abc", "xyz", None, "ab"])
    candidates_df = find_candidate_keys(
        build_postings(docs, "doc_id", queries["either"].trigrams), "doc_id", queries
    )
    assert dict(candidates_df.collect()) == {
        0: ["word", "either"],
        1: ["word", "either"],
        3: ["either"],
    }
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(candidates_df).split("\n\n")[0]
    )


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, DEFAULT_RULES[:1], DEFAULT_RULES[2:3]]
)
def test_indexed_scan_matches_brute_force(spark, no_broadcast, rules):
    expected = [
        (n, *secret)
        for n, text in enumerate(TEXTS)
        for secret in reference_find_secrets(text, rules)
    ]
    secrets_df = find_secrets(make_documents_df(spark, TEXTS), rules)
    assert {row[1] for row in expected} == {rule.kind for rule in rules}
    assert to_multiset(
        secrets_df.select("document.doc_id", "kind", "start", "end")
    ) == to_multiset(expected)


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    redacted = collect_by_id(
        redact_secrets(
            make_documents_df(spark, [TEXTS[0], HEX, *EDGE_CASE_TEXTS]), mask="#"
        )
    )
    assert redacted[0].text == f'😀é token = "#" and #, not {ACCESS[:-1]} or {HEX[:23]}'
    assert [redacted[doc_id].text for doc_id in range(1, len(redacted))] == [
        "#",
        *EDGE_CASE_TEXTS,
    ]


def test_query_sorts_spans_by_start_then_kind(spark, tmp_path):
    texts = [f"ghp_{'x' * 36} {ACCESS} token={HEX}", None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "access:41:61,assign:62:100,hex:68:100"
    assert to_multiset(document_secrets(spark, str(tmp_path))) == to_multiset(
        [
            (
                0,
                1,
                1,
                1,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"github_token:0:40,{base_spans}",
            ),
            (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )


def test_assignment_span_covers_full_match(spark, tmp_path):
    texts = ["😀 Api_Key' = 'abcdef' token=short secret:ghijkl"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:2:20,assign:34:47"
    assert to_multiset(document_secrets(spark, str(tmp_path))) == to_multiset(
        [(0, 2, 0, 0, hashlib.sha256(base_spans.encode()).hexdigest(), base_spans)]
    )


def test_rejects_rule_that_matches_empty_string():
    with pytest.raises(ValueError, match="empty"):
        Rule("anything", "a*")
