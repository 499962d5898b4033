"""Predict a company's industry from its name and the attributes of its reports.

The model is a decision list: each feature, such as a name token or a country, votes for the most
frequent label among companies with that feature, and the highest-confidence vote wins. The model
is just a table of counts, so neither features nor labels have to fit in memory. Each company's
own contribution is subtracted from the counts before it is scored, which yields exact
leave-one-out predictions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from scrubwell.functions.text import core, fold, plain_name, words
from scrubwell.learning.scorecard import Predictions, Scorecard, reported
from scrubwell.operators.groups import (
    GROUP_COLUMNS,
    repartition_by_key,
    repartition_excluding_hot_keys,
)
from scrubwell.operators.lookup import KEY
from scrubwell.operators.profile import top_two_values
from scrubwell.sources.scratch import materialize, store

# Pseudo-count of counterexamples per feature, so that rare features are not overconfident.
_CONFIDENCE_SMOOTHING = 2
# Length of the character n-grams extracted from names, which let related words share features.
_NGRAM_LENGTH = 6
_FEATURE_COLUMNS = ("location", "stage", "country")


def predict_industries(reports_df: DataFrame) -> Predictions:
    """Return each company's ``known_label``, ``predicted_label`` and prediction ``confidence``."""
    known_label = col("known_label")
    companies_df = materialize(
        _aggregate_companies(reports_df).withColumn("id", monotonically_increasing_id())
    )

    def score_candidate(candidate: Column) -> Column:
        support = candidate["count"] - candidate["value"].eqNullSafe(known_label).cast(
            "int"
        )
        other_count = col("total") - known_label.isNotNull().cast("int")
        uncertainty = 1 - support / (other_count + _CONFIDENCE_SMOOTHING)
        return when(
            support > 0,
            struct(uncertainty.alias("doubt"), candidate["value"].alias("label")),
        )

    best_candidate = F.min(
        least(score_candidate(col("first")), score_candidate(col("second")))
    )
    best_labels_df = (
        _with_top_labels(materialize(_extract_features(reports_df, companies_df)))
        .groupBy("id")
        .agg(
            best_candidate["label"].alias("predicted_label"),
            (1 - best_candidate["doubt"]).alias("confidence"),
        )
    )
    predictions = store(
        companies_df.drop(*_FEATURE_COLUMNS).join(best_labels_df, "id").drop("id"),
        cases=count(known_label),
        right=count_if(known_label == col("predicted_label")),
    )
    labeled_count, correct_count = predictions.figures.values()
    mode_count = (
        companies_df.groupBy(known_label)
        .agg(count(known_label).alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    accuracy, baseline = (
        (correct_count / labeled_count, mode_count / labeled_count)
        if labeled_count
        else (None, None)
    )
    scorecard = Scorecard(
        "accuracy", labeled_count, accuracy, "commonest label", baseline
    )
    return reported("industries", predictions.rows, scorecard)


def _get_feature_columns(reports_df: DataFrame) -> list[str]:
    return [
        name for name in _FEATURE_COLUMNS if name in map(str.lower, reports_df.columns)
    ]


def _aggregate_companies(reports_df: DataFrame) -> DataFrame:
    """Return each company's minimum name variant, most frequent label and per-column feature sets."""
    name = col("company")
    label = col("label")
    min_name = F.min("company").alias("company")
    sort_key = when(label.isNotNull(), struct(-col("rows"), label))
    feature_columns = _get_feature_columns(reports_df)
    features = {c: concat_ws(" ", lit(c), core(col(c))) for c in feature_columns}
    feature_sets = [collect_set(feature).alias(c) for c, feature in features.items()]
    merged_sets = [
        array_distinct(flatten(collect_list(c))).alias(c) for c in feature_columns
    ]
    variants_df = (
        reports_df.filter(name.isNotNull())
        .groupBy(name, "industry", *feature_columns)
        .count()
    )
    return (
        repartition_by_key(variants_df, fold(name), reports_df.count())
        .groupBy(*GROUP_COLUMNS, plain_name(col("industry")).alias("label"))
        .agg(min_name, F.sum("count").alias("rows"), *feature_sets)
        .groupBy(*GROUP_COLUMNS)
        .agg(min_name, F.min(sort_key)["label"].alias("known_label"), *merged_sets)
        .drop(*GROUP_COLUMNS)
    )


def _extract_features(reports_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return one row per company and distinct feature, from its name and report attributes.

    All variants of a company's name yield the same features, so name features need no shuffle.
    """

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{prefix} "), value))

    name = col("company")
    ngrams = regexp_extract_all(
        fold(name), lit(rf"(?=(\p{{L}}{{{_NGRAM_LENGTH}}}))"), 1
    )
    features = concat(
        array(lit("any company")),
        add_prefix("word", words(name)),
        add_prefix("part", ngrams),
        *_get_feature_columns(reports_df),
    )
    return companies_df.select(
        "id", "known_label", explode(array_distinct(features)).alias("clue")
    )


def _with_top_labels(features_df: DataFrame) -> DataFrame:
    """Add each feature's labeled company count (``total``) and top labels (``first``, ``second``).

    Most features are rare and are counted with window functions. Hot keys, shared by a large
    fraction of companies, are aggregated separately and joined back to avoid skew.
    """
    feature = col("clue")
    known_label = col("known_label")
    sort_key = col("place")
    partitioned_df, hot_df = repartition_excluding_hot_keys(
        features_df, feature, features_df.count()
    )
    feature_window = Window.partitionBy(*GROUP_COLUMNS)
    label_window = Window.partitionBy(*GROUP_COLUMNS, known_label)
    frequency_order = struct(
        (-count("*").over(label_window)).alias("order"), known_label.alias("value")
    )

    def to_value_count(name: str) -> Column:
        return struct(f"{name}.value", (-col(f"{name}.order")).alias("count")).alias(
            name
        )

    rare_df = (
        partitioned_df.withColumn(
            "place", when(known_label.isNotNull(), frequency_order)
        )
        .withColumn("first", F.min(sort_key).over(feature_window))
        .withColumn("total", count(known_label).over(feature_window))
        .withColumn(
            "second",
            F.min(when(known_label != col("first.value"), sort_key)).over(
                feature_window
            ),
        )
        .select(
            *features_df.columns,
            to_value_count("first"),
            to_value_count("second"),
            "total",
        )
    )
    if hot_df is None:
        return rare_df
    counts_df = (
        hot_df.filter(known_label.isNotNull())
        .groupBy(feature.alias(KEY), known_label.alias("value"))
        .count()
    )
    return rare_df.unionByName(top_two_values(counts_df).attach(hot_df, feature))
