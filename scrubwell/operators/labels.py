"""Label standardization driven by a maintained rules table.

A rule has a ``rule_id``, a target ``column_name``, a ``match_kind`` ("equals" or "prefix"), the
``spelling`` to match and a nullable ``new_label``. Matching is case- and accent-insensitive.
The matching rule with the lowest ID takes precedence, and replacements do not chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    left,
    lit,
    min_by,
    struct,
    when,
)

from scrubwell.functions.text import fold
from scrubwell.operators.lookup import KEY, Lookup


def apply_label_rules(
    df: DataFrame, rules: DataFrame, columns: Sequence[str], inline_limit: int = 200
) -> DataFrame:
    """Apply ``rules`` to ``columns``, ignoring rules for other columns.

    Up to ``inline_limit`` rules are inlined into a single projection, with no join. Larger rule
    sets are joined to the distinct values instead.
    """
    collected_rules = (
        _get_applicable_rules(rules, columns).limit(inline_limit + 1).collect()
    )
    if len(collected_rules) <= inline_limit:
        return _apply_inline(df, sorted(collected_rules, key=lambda rule: rule.rule_id))

    values = df.unpivot([], list(columns), "column_name", "value").distinct()
    label_lookup = Lookup(
        match_rules(values, rules, columns).select(
            struct("column_name", "value").alias(KEY),
            struct("new_label").alias("_rule"),
        )
    )
    for name in columns:
        key = struct(lit(name).alias("column_name"), col(name).alias("value"))
        label = when(col("_rule").isNull(), col(name)).otherwise(col("_rule.new_label"))
        df = label_lookup.attach(df, key).withColumn(name, label).drop("_rule")
    return df


def match_rules(
    values: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the lowest matching ``rule_id`` and its ``new_label`` per column name and value.

    Unmatched values are omitted. Each value is exploded into its prefixes, only at the lengths
    that occur in the rules, which turns prefix matching into an equi-join.
    """
    lookup = Lookup(
        _get_applicable_rules(rules, columns).select(
            struct("column_name", "spelling").alias(KEY),
            "match_kind",
            "rule_id",
            "new_label",
        ),
        lengths=collect_set(F.length(f"{KEY}.spelling")),
    )
    length = col("_length")
    candidates = (
        values.select("column_name", "value", fold(col("value")).alias("_folded"))
        .withColumn(
            "_length", explode(lit(list(lookup.figures["lengths"])).cast("array<int>"))
        )
        .filter(length <= F.length("_folded"))
    )
    key = struct("column_name", left("_folded", length).alias("spelling"))
    return (
        lookup.attach(candidates, key, "inner")
        .filter((col("match_kind") == "prefix") | (length == F.length("_folded")))
        .groupBy("column_name", "value")
        .agg(
            F.min("rule_id").alias("rule_id"),
            min_by("new_label", "rule_id").alias("new_label"),
        )
    )


def _get_applicable_rules(rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rules.filter(
        col("column_name").isin(*columns)
        & col("match_kind").isin("equals", "prefix")
        & col("spelling").isNotNull()
    ).withColumn("spelling", fold(col("spelling")))


def _apply_inline(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    cases = {}
    for rule in rules:
        folded = col(f"_folded_{rule.column_name}")
        is_prefix = rule.match_kind == "prefix"
        matches = (
            folded.startswith(rule.spelling) if is_prefix else folded == rule.spelling
        )
        cases[rule.column_name] = cases.get(rule.column_name, F).when(
            matches, rule.new_label
        )
    return (
        df.withColumns({f"_folded_{name}": fold(col(name)) for name in cases})
        .withColumns({name: case.otherwise(col(name)) for name, case in cases.items()})
        .select(*df.columns)
    )
