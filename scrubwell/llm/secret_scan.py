"""Detect and redact credentials using a trigram index and only built-in Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scrubwell.llm.steps import merge_spans, staged, with_spans
from scrubwell.llm.trigram_index import (
    MATCH_ALL,
    find_candidate_keys,
    build_postings,
    build_trigram_query,
)
from scrubwell.operators.lookup import KEY, Lookup

_MATCH_SCHEMA = "kind: string, number: int, advance: int, matched: int, length: int, counts: boolean"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    ``pattern`` must behave the same in Java and Python and must not match the empty string. The
    secret is the full match, or a capture ``group`` that ends where the match does. Non-overlapping
    matches are found left to right, then dropped if the secret is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern for {self.kind} matches empty text")


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]{32,})",
        1,
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("bearer", r"(?i)authorization: bearer ([A-Za-z0-9+/_.=~-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and the text hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


@staged
def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return one row per secret with ``document`` (its ``document_key``), ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points and ``end`` is exclusive. ``match_start`` is the start of the
    full match, which may include, for example, the name a value is assigned to. Secrets of different
    kinds may overlap. Each rule runs only on its candidates from the index, or on every text if it
    has no required trigram. Null and empty texts have no secrets; duplicate rows count once.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    texts = docs.select(document_key().alias("document"), "text")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query != MATCH_ALL}

    index = build_postings(
        texts,
        "document",
        {trigram for query in queries.values() for trigram in query.trigrams},
    )
    candidates = find_candidate_keys(index, "document", queries).withColumnRenamed(
        "document", KEY
    )
    indexed_matches = _find_matches(
        Lookup(candidates, selective=True).attach(texts, col("document"), "inner"),
        {
            rule: array_contains("satisfied", rule.kind)
            for rule in rules
            if rule.kind in queries
        },
    )
    unindexed_rules = [rule for rule in rules if rule.kind not in queries]
    full_scan_matches = _find_matches(
        texts, {rule: col("text").rlike(rule.pattern) for rule in unindexed_rules}
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    return (
        indexed_matches.union(full_scan_matches)
        .distinct()
        .withColumn("end", end_offset.cast("int"))
        .filter("counts")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("matched"))
        .select("document", "kind", "start", "end", "match_start")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all rows of ``docs``, replacing each contiguous span of secrets in ``text`` with ``mask``."""
    spans = merge_spans(find_secrets(docs, rules), "document")
    text = col("row.text")
    secret_spans = col("spans")
    clean_segments = zip_with(
        array_prepend(secret_spans["end"], 0),
        array_append(secret_spans["start"], length(text)),
        lambda start, end: substring(text, start + 1, end - start),
    )
    redacted = when(secret_spans.isNull(), text).otherwise(
        array_join(clean_segments, mask)
    )
    docs_with_spans = with_spans(docs, document_key(), spans, "document")
    return docs_with_spans.select(
        col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _find_matches(texts: DataFrame, conditions: dict[Rule, Column]) -> DataFrame:
    """Return each rule's matches in the texts that satisfy its condition."""
    match_arrays = [
        when(condition, _matches_with_offsets(rule))
        for rule, condition in conditions.items()
    ]
    rule_matches = explode(
        array(*match_arrays).cast(f"array<array<struct<{_MATCH_SCHEMA}>>>")
    ).alias("matches")
    return texts.select("document", rule_matches).select("document", inline("matches"))


def _matches_with_offsets(rule: Rule) -> Column:
    """Extract matches with each end offset relative to the previous one, as Spark gives no positions."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    return transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, match_idx: struct(
            lit(rule.kind).alias("kind"),
            match_idx.alias("number"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("matched"),
            length(part["secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
