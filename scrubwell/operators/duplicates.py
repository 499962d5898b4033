"""Find, number, profile and remove duplicate rows.

All operators treat null as equal to null but not to ``''``. Ties between duplicates are broken by
their values in bytewise order, so results never depend on partitioning. Large groups are reduced
before the shuffle, so heavily duplicated rows do not cause data skew.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    first,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from scrubwell.functions.compare import (
    Comparison,
    is_hash_compatible,
    is_string_column,
    row_key,
    sortable_columns,
)
from scrubwell.functions.text import fold
from scrubwell.operators.lookup import KEY, Lookup, Touched, detect_hot_keys
from scrubwell.operators.ordering import expand_range, with_preceding_sum
from scrubwell.session import run_concurrently
from scrubwell.sources.scratch import materialize

_GROUP_COLUMNS = ("_hash", "_match")
# Groups of about 10,000 rows or more are worth splitting, and a 1% sample is enough to detect them.
_PROBED_SHARE, _LEAST_PROBED_ROWS = 0.01, 100


def _with_group_key(
    df: DataFrame, keys: Sequence[str], compare: Comparison
) -> DataFrame:
    """Add ``_GROUP_COLUMNS``. The hash sorts first, so most comparisons are between integers."""
    keyed = df.withColumn("_match", row_key(df, keys, compare))
    key_hash = xxhash64("_match") if is_hash_compatible(keyed, "_match") else lit(0)
    return keyed.withColumn("_hash", key_hash)


def _split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], compare: Comparison
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into known-unique rows and duplicate candidates with ``_GROUP_COLUMNS`` added.

    For whole-row keys, only the hashes are shuffled. A hash collision is harmless, as it just
    sends the row on to the exact comparison. Partial keys are expected to repeat, so with those
    every row is a candidate.
    """
    if set(keys) != set(df.columns) or not all(
        is_hash_compatible(df, name) for name in keys
    ):
        return df.limit(0), _with_group_key(df, keys, compare)
    keyed = _with_group_key(df, keys, compare)
    is_hashable = is_hash_compatible(keyed, "_match")
    hashed = keyed if is_hashable else _with_collated_hash(df, compare)
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    hash_filter = Touched(duplicate_hashes, col("_hash"), wide=True)
    candidates_df = hash_filter.inside(hashed)
    if not is_hashable:
        candidates_df = candidates_df.withColumn("_match", row_key(df, keys, compare))
    return hash_filter.outside(hashed).select(*df.columns), candidates_df


def _with_collated_hash(df: DataFrame, compare: Comparison) -> DataFrame:
    """Materialize ``df`` with a ``_hash`` that is the same for rows equal under a collation.

    Each string is hashed as its most frequent equivalent spelling, so the expensive comparison
    runs on a column's distinct values rather than on every row.
    """

    def build_canonical_lookup(name: str) -> Lookup:
        window = Window.partitionBy(compare(col(KEY))).orderBy(desc("count"), KEY)
        counts = df.groupBy(col(name).alias(KEY)).count()
        mapping = counts.select(KEY, first(KEY).over(window).alias("_usual"))
        return Lookup(mapping.filter(col(KEY) != col("_usual")), selective=True)

    string_columns = [name for name in df.columns if is_string_column(df, name)]
    lookups = run_concurrently(
        df.sparkSession,
        *[partial(build_canonical_lookup, name) for name in string_columns],
    )
    hashed = df.withColumn("_hash", xxhash64(lit(0), *df.drop(*string_columns).columns))
    for name, lookup in sorted(
        zip(string_columns, lookups), key=lambda pair: not pair[1].is_small
    ):
        combined_hash = xxhash64("_hash", coalesce("_usual", name))
        hashed = (
            lookup.attach(hashed, col(name))
            .withColumn("_hash", combined_hash)
            .drop("_usual")
        )
        if not lookup.is_small:
            hashed = materialize(hashed)
    return materialize(hashed) if all(lookup.is_small for lookup in lookups) else hashed


def _deterministic_order(df: DataFrame, order_by: Sequence[Column]) -> list[Column]:
    return [*order_by, *[col(name).asc_nulls_first() for name in sortable_columns(df)]]


def remove_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] = (),
    keep: int = 1,
    compare: Comparison = fold,
) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), keeping the first ``keep`` rows per group.

    Spark also applies the limit map-side, so each task shuffles at most ``keep`` rows per group.
    When deduplicating on all columns, unique rows are neither sorted nor shuffled. They are
    identified in an eager first pass, so ``df`` must return the same rows each time it is read.
    """
    keys = keys or df.columns
    if keep < 1:
        raise ValueError("keep must be at least 1")
    within_limit = col("_number") <= keep
    if keep > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            number_rows(df, keys, order_by, "_number", compare)
            .filter(within_limit)
            .drop("_number")
        )
    unique_df, candidates_df = _split_duplicate_candidates(df, keys, compare)
    window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(
        *_deterministic_order(df, order_by)
    )
    numbered = candidates_df.withColumn("_number", F.row_number().over(window))
    return unique_df.union(numbered.filter(within_limit).select(*df.columns))


def number_rows(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] = (),
    name: str = "row_num",
    compare: Comparison = fold,
    skip: int = 0,
) -> DataFrame:
    """Number the rows in each group from 1, omitting the first ``skip`` rows of each group.

    Whole-row keys need one shuffle on the key hash and one window. Only hot keys, which would
    skew a task, are pre-aggregated. They are estimated from a sample, which affects performance
    but not the result.
    """
    keys = keys or df.columns
    order = _deterministic_order(df, order_by)
    match_key = row_key(df, keys, compare)
    if set(keys) != set(df.columns) or not is_hash_compatible(
        df.withColumn("_match", match_key), "_match"
    ):
        return _number_by_counting(df, keys, order, name, compare, skip)

    hashed = df.withColumn("_hash", xxhash64(match_key))
    sample_df = df.sample(_PROBED_SHARE, seed=0).withColumn(
        "_hash", xxhash64(match_key)
    )
    is_hot = detect_hot_keys(sample_df, "_hash", _LEAST_PROBED_ROWS)
    row_number = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order)
    )
    numbered = (
        (hashed if is_hot is None else hashed.filter(~is_hot))
        .repartition("_hash")
        .withColumn("_match", match_key)
        .select(*df.columns, row_number.cast("long").alias(name))
        .filter(col(name) > skip)
    )
    if is_hot is None:
        return numbered
    hot_df = hashed.filter(is_hot).select(*df.columns)
    return numbered.union(_number_by_counting(hot_df, keys, order, name, compare, skip))


def _number_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    compare: Comparison,
    skip: int,
) -> DataFrame:
    """Pre-aggregate identical rows to avoid shuffling them, then expand counts to row numbers."""
    copies = col("_copies")
    counted = _with_group_key(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), keys, compare
    )
    if set(keys) == set(df.columns):
        # After aggregation, a group contains only the spelling variants of a single row.
        window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order)
        running_total = F.sum(copies).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = counted.withColumn("_before", running_total - copies)
    else:
        with_offsets = with_preceding_sum(
            counted, "_before", order, copies, within=col("_match")
        )
    start = greatest("_before", lit(skip)) + 1
    numbered = expand_range(
        with_offsets.drop(*_GROUP_COLUMNS), start, col("_before") + copies, name
    )
    return numbered.select(*df.columns, name)


def find_row_duplicates(df: DataFrame, compare: Comparison = fold) -> DataFrame:
    """Return the rows that ``remove_duplicates`` would drop, with ``row_num`` starting at 2."""
    return number_rows(df, compare=compare, skip=1)


def find_key_duplicates(
    df: DataFrame, keys: Sequence[str], compare: Comparison = fold
) -> DataFrame:
    """Return the ``keys`` and ``row_num`` of every row after the first in its key group."""
    return find_row_duplicates(df.select(*keys), compare)


def count_copies(df: DataFrame, compare: Comparison = fold) -> DataFrame:
    """Return the minimum row of each group of equal rows, with the group size in ``copies``."""
    unique_df, candidates_df = _split_duplicate_candidates(df, df.columns, compare)
    return (
        candidates_df.groupBy(*_GROUP_COLUMNS)
        .agg(F.min(struct(*df.columns)).alias("least"), count("*").alias("copies"))
        .select("least.*", "copies")
        .union(unique_df.select("*", lit(1)))
    )


def count_duplicates(df: DataFrame, compare: Comparison = fold) -> DataFrame:
    """Count the rows that deduplication would remove, as a single-value DataFrame."""
    _, candidates_df = _split_duplicate_candidates(df, df.columns, compare)
    duplicate_count = coalesce(F.sum(col("count") - 1), lit(0))
    return materialize(
        candidates_df.groupBy("_match").count().agg(duplicate_count.alias("duplicates"))
    )


def summarize_duplicate_groups(
    df: DataFrame, keys: Sequence[str], compare: Comparison = fold
) -> DataFrame:
    """Summarize each group of two or more rows sharing ``keys``, showing which columns differ.

    Returns the minimum value of each key column, ``row_count``, ``distinct_rows`` and the
    comma-separated ``differing_columns``.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    min_keys = [F.min(name).alias(name) for name in keys]
    differing_columns = [
        when(F.min(name) != F.max(name), name) for name in non_key_columns
    ]
    variants = (
        _with_group_key(df, keys, compare)
        .withColumns({name: row_key(df, [name], compare) for name in non_key_columns})
        .groupBy(*_GROUP_COLUMNS, *non_key_columns)
        .agg(*min_keys, count("*").alias("_copies"))
    )
    return (
        variants.groupBy(*_GROUP_COLUMNS)
        .agg(
            *min_keys,
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("row_count") > 1)
        .select(*keys, "row_count", "distinct_rows", "differing_columns")
    )


def profile_keys(
    df: DataFrame,
    candidate_keys: Mapping[str, Sequence[str]],
    compare: Comparison = fold,
) -> DataFrame:
    """Report the effect of deduplicating on each candidate key and on the ``whole_row``.

    ``surplus_rows`` counts the rows that would be removed, and ``lost_reports`` counts those that
    are not duplicates of a retained row. All candidate keys share one scan and one large shuffle.
    """
    candidate_keys = {**candidate_keys, "whole_row": df.columns}
    keys = [row_key(df, columns, compare) for columns in candidate_keys.values()]
    keyed = df.select(*[key.alias(f"key_{index}") for index, key in enumerate(keys)])
    size = col("size")
    groups = keyed.groupingSets([[name] for name in keyed.columns], *keyed.columns).agg(
        count("*").alias("size")
    )
    summaries = []
    for name, key in zip(candidate_keys, keyed.columns):
        in_grouping_set = col(key).isNotNull()
        summaries.append(
            struct(
                lit(name).alias("key_name"),
                count(key).alias("group_count"),
                count_if(in_grouping_set & (size > 1)).alias("repeated_groups"),
                coalesce(F.sum(when(in_grouping_set, size - 1)), lit(0)).alias(
                    "surplus_rows"
                ),
                coalesce(F.max(when(in_grouping_set, size)), lit(0)).alias(
                    "largest_group"
                ),
                (count(keyed.columns[-1]) - count(key)).alias("lost_reports"),
            )
        )
    return groups.agg(array(*summaries).alias("keys")).select(inline("keys"))
