"""Suggest new label rules from spellings, company co-occurrence and the existing rules.

Spellings with the same letters and digits are grouped into one label. A label is then linked to
a more frequent label that it abbreviates or that its companies also use, and a company name to a
much more frequent name that it misspells. Each type of evidence yields only a few candidates per
label, so the cost is linear.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bool_or,
    bround,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nth_value,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    try_divide,
    when,
)

from scrubwell.functions.text import (
    core,
    fold,
    plain_name,
    trigrams,
    within_one_edit,
    words,
)
from scrubwell.operators.graph import resolve_chains
from scrubwell.operators.groups import GROUP_COLUMNS, repartition_by_key
from scrubwell.operators.labels import match_rules
from scrubwell.operators.lookup import KEY, Lookup, Touched
from scrubwell.operators.ordering import with_preceding_sum
from scrubwell.operators.profile import most_frequent, value_counts
from scrubwell.operators.similarity import one_edit_pairs
from scrubwell.schema import LABEL_COLUMNS
from scrubwell.session import run_concurrently
from scrubwell.sources.scratch import materialize

_NORMALIZED_MATCH_CONFIDENCE = 0.99
_ABBREVIATION_CONFIDENCE = 0.9
_DOTTED_WORD_PATTERN = r"(?<![^ .])(\p{L}++)\."
# Two labels are similar if they share at least this fraction of the shorter label's trigrams.
_MIN_SIMILARITY = 0.4
# Smoothing pseudo-counts of companies against a link: low for similar spellings, otherwise high.
_DOUBT_IF_ALIKE, _DOUBT_OTHERWISE = 1, 10
# Frequency ratio at which the rarer of two similar names has a 50% chance of being a typo.
_ROWS_PER_TYPO = 10


def suggest_rules(
    reports: DataFrame,
    rules: DataFrame,
    columns: Sequence[str] = LABEL_COLUMNS,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Suggest rules that can be appended directly to ``rules``, ranked by rows affected.

    Each row has the five rule columns plus the affected ``row_count``, a ``confidence`` and the
    ``evidence``. Spellings that an existing rule matches or produces are skipped. If a rule
    rewrites a target, that rule's label is used instead, because replacements do not chain.
    """
    spellings, cooccurrences = run_concurrently(
        reports.sparkSession,
        lambda: materialize(_aggregate_spellings(reports, rules, columns)),
        lambda: materialize(_find_cooccurring_labels(reports, columns)),
    )
    labels = _build_label_lookup(spellings)
    links = (
        _find_abbreviation_links(labels.entries)
        .unionByName(_find_cooccurrence_links(cooccurrences, labels))
        .unionByName(_find_typo_links(labels.entries, min_confidence))
        .filter(col("confidence") >= min_confidence)
        .groupBy("node")
        .agg(F.max(struct("confidence", "evidence", "successor")).alias("link"))
        .select("node", "link.*", col("link.successor").alias("label"))
    )
    proposals = _propose_rules(spellings, labels, resolve_chains(links))
    sort_order = [desc("row_count"), col("column_name"), col("spelling")]
    max_rule_id = rules.agg(F.max("rule_id")).first()[0] or 0
    return with_preceding_sum(proposals, "_before", sort_order, lit(1)).select(
        (col("_before") + max_rule_id + 1).alias("rule_id"), *proposals.columns
    )


def _label_key(value: Column) -> Column:
    return concat("column_name", lit(" "), nullif(core(value), lit("")))


def _aggregate_spellings(
    reports: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Group values that the same rule would match, including values produced by rules.

    ``is_approved`` flags rule outputs, and ``ruled`` holds the label assigned by a matching rule.
    """
    approved = rules.filter(col("column_name").isin(*columns)).select(
        "column_name", col("new_label").alias("value"), lit(0).alias("row_count")
    )
    is_approved = col("row_count") == 0
    values = materialize(
        value_counts(reports, columns)
        .unionByName(approved)
        .groupBy("column_name", fold(col("value")))
        .agg(
            coalesce(
                F.min(when(is_approved, col("value"))),
                most_frequent("value", "row_count"),
            ).alias("value"),
            F.sum("row_count").alias("row_count"),
            bool_or(is_approved).alias("is_approved"),
        )
        .select("column_name", "value", "row_count", "is_approved")
        .withColumn("label_key", _label_key(col("value")))
    ).dropna(subset="label_key")
    rule_matches = match_rules(values, rules, columns).select(
        "column_name", "value", struct(col("new_label").alias("label")).alias("ruled")
    )
    return values.join(rule_matches, ["column_name", "value"], "left")


def _build_label_lookup(spellings: DataFrame) -> Lookup:
    """Build a lookup of each label's row count and canonical (``best``) spelling.

    Spellings produced by a rule take priority, followed by the most frequent.
    """
    priority = struct(~col("is_approved"), -col("row_count"), "value", "ruled")
    return Lookup(
        spellings.groupBy(col("label_key").alias(KEY), "column_name").agg(
            F.min(priority).alias("best"),
            F.sum("row_count").alias("label_rows"),
            bool_or("is_approved").alias("is_approved"),
        )
    )


def _propose_rules(
    spellings: DataFrame, labels: Lookup, chains: DataFrame
) -> DataFrame:
    """Map each unmatched spelling to the canonical spelling of its label or its chain's end."""
    chain_ends = Lookup(chains.drop("hops").withColumnRenamed("node", KEY))
    unmatched = spellings.filter(~col("is_approved") & col("ruled").isNull())
    rule_match = col("target.ruled")
    new_label = when(rule_match.isNull(), col("target.value")).otherwise(
        rule_match["label"]
    )
    return (
        labels.select(target="best")
        .attach(
            chain_ends.attach(unmatched, col("label_key")),
            coalesce("label", "label_key"),
        )
        .filter(~fold(col("value")).eqNullSafe(fold(new_label)))
        .select(
            "column_name",
            lit("equals").alias("match_kind"),
            col("value").alias("spelling"),
            new_label.alias("new_label"),
            "row_count",
            coalesce("confidence", lit(_NORMALIZED_MATCH_CONFIDENCE)).alias(
                "confidence"
            ),
            coalesce("evidence", lit("same_letters")).alias("evidence"),
        )
    )


def _find_abbreviation_links(labels: DataFrame) -> DataFrame:
    """Link ``U.K.``, ``N. Zealand`` or ``Czech Rep.`` to its most frequent expansion.

    A label's candidate abbreviations are its initials and the label with its first or last word
    truncated. The truncation lengths are those of the words observed before a period.
    """
    text = col("best.value")
    dotted_word = explode(regexp_extract_all(text, lit(_DOTTED_WORD_PATTERN))).alias(
        "word"
    )
    lengths = labels.select(dotted_word).agg(collect_set(F.length("word"))).first()[0]
    patterns = [r"(\S)\S*"] + [
        pattern
        for length in lengths
        for pattern in (rf"\A(\S{{{length}}})\S*", rf"( \S{{{length}}})\S*+\z")
    ]
    short_forms = [
        replace(regexp_replace("words", p, "$1"), lit(" ")) for p in patterns
    ]
    is_abbrev = text.rlike(_DOTTED_WORD_PATTERN + r"|\A\p{Lu}{2,}\z") & ~col(
        "is_approved"
    )
    abbreviations = materialize(labels.filter(is_abbrev).select(col(KEY).alias("node")))
    candidates = (
        labels.withColumn("words", array_join(words(text), " "))
        .withColumn("short", explode(array_distinct(array(*short_forms))))
        .withColumn("node", concat_ws(" ", "column_name", "short"))
        .filter((F.length("short") > 1) & (col("node") != col(KEY)))
    )
    expansions = (
        Touched(abbreviations, col("node"))
        .inside(candidates)
        .groupBy("node")
        .agg(most_frequent(KEY, "label_rows").alias("successor"))
    )
    return (
        abbreviations.join(expansions, "node")
        .withColumn("confidence", lit(_ABBREVIATION_CONFIDENCE))
        .withColumn("evidence", lit("abbreviation"))
    )


def _find_typo_links(labels: DataFrame, min_confidence: float) -> DataFrame:
    """Link a company name to every more frequent name that is one edit away.

    A name is skipped as a target if even a single-row typo would score below ``min_confidence``.
    """
    unrounded_threshold = min(max(min_confidence - 0.001, 0), 0.999)
    min_rows = int(_ROWS_PER_TYPO * unrounded_threshold / (1 - unrounded_threshold))
    name = substring_index(KEY, " ", -1)
    names = labels.filter("column_name = 'company' AND label_rows > 0").select(
        name, "label_rows"
    )
    pair = [expr(f"struct(rows_{side} AS rows, name_{side} AS name)") for side in "ab"]
    rare, common = least(*pair), greatest(*pair)
    confidence = try_divide(
        common["rows"], common["rows"] + _ROWS_PER_TYPO * rare["rows"]
    )
    return one_edit_pairs(names.toDF("name", "row_count"), min_rows).select(
        concat(lit("company "), rare["name"]).alias("node"),
        concat(lit("company "), common["name"]).alias("successor"),
        bround(confidence, 3).alias("confidence"),
        lit("typing_slip").alias("evidence"),
    )


def _find_cooccurring_labels(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each label, find the alternative label that most of its companies use most often.

    ``voters`` counts the companies that use the label and at least one other. ``votes`` counts
    those whose most frequent alternative is the selected one.
    """
    company_key = plain_name(col("company"))
    variants = reports.groupBy(*dict.fromkeys(["company", *columns])).count()
    cells = [
        struct(lit(c).alias("column_name"), col(c).alias("value")) for c in columns
    ]
    # Unlike unpivot, inline lets Spark see that the rows are still partitioned by company.
    label_counts = (
        repartition_by_key(variants, company_key, reports.count())
        .select(*GROUP_COLUMNS, "count", inline(array(*cells)))
        .groupBy(*GROUP_COLUMNS, "column_name", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*GROUP_COLUMNS, "column_name", _label_key(col("value")).alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    frequency_window = (
        Window.partitionBy(*GROUP_COLUMNS, "column_name")
        .orderBy(isnull("value"), desc("count"), "value")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top_label, second_label = (
        nth_value("value", rank).over(frequency_window) for rank in (1, 2)
    )
    alternative = when(top_label != col("value"), top_label).otherwise(second_label)
    successor = when(isnotnull(KEY), alternative)
    return (
        label_counts.select(col("value").alias("node"), successor.alias("successor"))
        .dropna()
        .groupBy("node", "successor")
        .count()
        .groupBy("node")
        .agg(
            most_frequent("successor", "count").alias("successor"),
            F.max("count").alias("votes"),
            F.sum("count").alias("voters"),
        )
    )


def _find_cooccurrence_links(cooccurrences: DataFrame, labels: Lookup) -> DataFrame:
    """Link a label to a more frequent co-occurring one, scored by chance-corrected vote share."""
    totals = labels.entries.groupBy("column_name").agg(F.sum("label_rows")).collect()
    column_totals = create_map(*[lit(field) for row in totals for field in row])
    sources = labels.select(
        own_rows="label_rows", is_approved="is_approved", column="column_name"
    )
    pairs = labels.select(target_rows="label_rows").attach(
        sources.attach(cooccurrences, col("node"), "inner"), col("successor"), "inner"
    )
    source_text, target_text = (
        substring_index(c, " ", -1) for c in ("node", "successor")
    )
    source_trigrams = trigrams(source_text)
    target_trigrams = trigrams(target_text)
    min_size = greatest(least(size(source_trigrams), size(target_trigrams)), lit(1))
    similarity = size(array_intersect(source_trigrams, target_trigrams)) / min_size
    is_similar = (similarity >= _MIN_SIMILARITY) | within_one_edit(
        source_text, target_text
    )
    smoothing = when(is_similar, _DOUBT_IF_ALIKE).otherwise(_DOUBT_OTHERWISE)
    prior = (
        col("target_rows") / column_totals.cast("map<string, bigint>")[col("column")]
    )
    confidence = try_divide(
        col("votes") / (col("voters") + smoothing) - prior, 1 - prior
    )
    return pairs.filter(
        ~col("is_approved") & (col("target_rows") > col("own_rows"))
    ).select(
        "node",
        "successor",
        bround(confidence, 3).alias("confidence"),
        when(is_similar, "spelling_and_companies")
        .otherwise("shared_companies")
        .alias("evidence"),
    )
