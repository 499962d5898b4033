"""Skew-tolerant joins between a large table and a lookup table of any size."""

from __future__ import annotations

import copy
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from scrubwell.functions.compare import all_of, is_hash_compatible, sortable_columns
from scrubwell.session import get_broadcast_threshold, get_shuffle_partitions
from scrubwell.sources.scratch import materialize, store

KEY = "_key"

_JOINS_DROPPING_UNMATCHED = ("inner", "left_semi")
# Each split of a hot key is a quarter the size of an average task, so splits that happen to
# land in the same task do not cause skew.
_SPLITS_PER_TASK = 4
# Rows are counted per slot (a hash bucket of the key) to keep the aggregation small. With many
# slots per split, few other keys collide with a hot key and get replicated along with it.
_SLOTS_PER_SPLIT = 16
# A bitmap of this many buckets takes at most 2 ** 20 rows of two integers, or five if it is wide.
_NUM_BUCKETS = 2**26
# Offsets into a key's hash that select which bits it sets within one row of the bitmap.
_BIT_OFFSETS = (0, 40, 46, 52)


class Lookup:
    """A lookup table keyed by ``KEY``, materialized once and reusable across joins.

    Its in-memory size is estimated during the write. If it fits the session's broadcast
    threshold, the other side is not shuffled. Above the threshold both sides are shuffled:
    rows with hot keys are salted across several tasks, and only the entries they need are
    replicated. Null keys never match.

    Set ``selective`` when few rows are expected to match. A lookup that is too large to broadcast
    but has at most millions of keys then broadcasts a Bloom filter of them, so most rows of the
    other side still skip the shuffle. ``metrics`` are additional aggregates computed during the
    write and exposed as ``figures``.
    """

    def __init__(
        self, entries: DataFrame, selective: bool = False, **metrics: Column
    ) -> None:
        size_bytes = zeroifnull(F.sum(_estimate_row_bytes(entries.schema)))
        self._stored = store(entries, _rows=count("*"), _bytes=size_bytes, **metrics)
        self.entries = self._stored.rows
        self.figures = self._stored.figures
        self.is_empty = self.figures["_rows"] == 0
        self.is_small = self.figures["_bytes"] <= get_broadcast_threshold(
            entries.sparkSession
        )
        self._touched = None
        fits_bitmap = self.figures["_rows"] <= _NUM_BUCKETS / 4 and is_hash_compatible(
            entries, KEY
        )
        if selective and fits_bitmap and not self.is_small:
            self._touched = Touched(
                self.entries.withColumnRenamed(KEY, "_probe"), col("_probe")
            )

    def select(self, **columns: str) -> Lookup:
        """Return a lookup on the same files, projected to columns given as ``alias="column"``."""
        projected = copy.copy(self)
        renamed = [col(column).alias(name) for name, column in columns.items()]
        projected.entries = self.entries.select(KEY, *renamed)
        return projected

    def attach(
        self,
        rows: DataFrame,
        key: Column,
        how: str = "left",
        only: Column | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``rows`` on ``key``; ``how`` is "left" or "inner".

        Rows for which ``only`` is not true match nothing and are never shuffled.
        """
        value_columns = [name for name in self.entries.columns if name != KEY]
        return self._join(rows, key, how, only).select(*rows.columns, *value_columns)

    def matching(
        self, rows: DataFrame, key: Column, only: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the lookup, without duplicating them (left semi join)."""
        return self._join(rows, key, "left_semi", only).select(*rows.columns)

    def not_matching(
        self, rows: DataFrame, key: Column, only: Column | None = None
    ) -> DataFrame:
        """Return the rows that ``matching`` excludes (left anti join)."""
        return self._join(rows, key, "left_anti", only).select(*rows.columns)

    def discard(self) -> None:
        """Delete the stored entries. Call only when nothing will read them again."""
        self._stored.folder.remove()

    def _join(
        self, rows: DataFrame, key: Column, how: str, only: Column | None
    ) -> DataFrame:
        if only is not None:
            if how in _JOINS_DROPPING_UNMATCHED:
                return self._join(rows.filter(only), key, how, None)
            if self.is_small:
                return self._join(rows, when(only, key), how, None)
            skipped = rows.filter(~only.eqNullSafe(True))
            joined = self._join(rows.filter(only), key, how, None)
            return joined.unionByName(skipped, allowMissingColumns=True)
        keyed = rows.withColumn("_probe", key)
        entries = self.entries.withColumnRenamed(KEY, "_probe")
        if self.is_small:
            return keyed.join(broadcast(entries), "_probe", how)
        if self._touched is None:
            return salted_join(keyed, entries, "_probe", how)
        joined = salted_join(
            materialize(self._touched.inside(keyed)), entries, "_probe", how
        )
        if how in _JOINS_DROPPING_UNMATCHED:
            return joined
        return joined.unionByName(
            self._touched.outside(keyed), allowMissingColumns=True
        )


class Touched:
    """A Bloom filter that splits a table into possible key matches and the rest, with no shuffle.

    Each key of ``build_df`` is hashed into four of ``buckets`` (a power of two), so the bitmap can
    always be broadcast. Other keys whose four buckets are all set are false positives.

    A ``wide`` bitmap has separate buckets for each of the four hashes. It holds four times as many
    keys in the same number of rows.
    """

    def __init__(
        self,
        build_df: DataFrame,
        key: Column,
        buckets: int = _NUM_BUCKETS,
        wide: bool = False,
    ) -> None:
        bits = [
            f"(1L << int((_code >> {offset}) & {min(buckets, 64) - 1}))"
            for offset in _BIT_OFFSETS
        ]
        masks = bits if wide else [" | ".join(bits)]
        self._code = xxhash64(key)
        self._word = expr(f"(_code & {buckets - 1}) >> 6")
        self._masks = {f"_bits_{index}": expr(mask) for index, mask in enumerate(masks)}
        self._bitmap = materialize(
            build_df.select(self._code.alias("_code"))
            .groupBy(self._word.alias("_word"))
            .agg(*[bit_or(mask).alias(name) for name, mask in self._masks.items()])
            .repartition(1)
        )

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, plus all rows of any false-positive key."""
        return self._select(rows, touched=True)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``inside`` excludes."""
        return self._select(rows, touched=False)

    def _select(self, rows: DataFrame, touched: bool) -> DataFrame:
        masks = self._masks.items()
        is_set = all_of(
            [col(name).bitwiseAND(mask).eqNullSafe(mask) for name, mask in masks]
        )
        # In a semi or anti join, Spark would re-evaluate the key for each use of its hash.
        return (
            rows.withColumn("_code", self._code)
            .join(broadcast(self._bitmap), col("_word") == self._word, "left")
            .filter(is_set if touched else ~is_set)
            .drop("_code", "_word", *self._masks)
        )


def salted_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``left``.

    Detecting them takes one extra scan of the join key of ``left``. A row's salt is derived from
    its values and its input partition, never from randomness or row order, so a task retried
    after executor loss sends every row to the same partition.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salt_strategy = _salts_by_slot if is_hash_compatible(left, on) else _salts_by_key
    add_salt_count = salt_strategy(left, on, num_partitions * _SPLITS_PER_TASK)

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Replicated rows compress so well that AQE would coalesce their partitions by byte size.
        return (
            add_salt_count(df)
            .select(*df.columns, salt.alias("_salt"))
            .repartition(num_partitions, on, "_salt")
        )

    salt_count = col("_salts")
    row_salt = pmod(xxhash64(spark_partition_id(), *sortable_columns(left)), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    # Without the hint, Spark might still choose a broadcast join based on the compressed size.
    replicated = apply_salt(right, all_salts).hint("merge")
    return apply_salt(left, row_salt).join(replicated, [on, "_salt"], how).drop("_salt")


def detect_hot_keys(
    rows: DataFrame, on: str, min_rows: int, num_partitions: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    A hot key fills a large share of a partition and has more than ``min_rows`` rows. A few other
    keys also match because of hash collisions.
    """
    num_splits = (
        num_partitions or get_shuffle_partitions(rows.sparkSession)
    ) * _SPLITS_PER_TASK
    slot, hot_slots = _find_hot_slots(rows, on, num_splits, min_rows)
    return slot.isin([row.slot for row in hot_slots]) if hot_slots else None


def _find_hot_slots(
    rows: DataFrame, on: str, pieces: int, min_split_size: int = 1
) -> tuple[Column, list[Row]]:
    """Return the slot expression and each hot ``slot`` with its number of splits, ``salts``.

    ``pieces`` is the target number of splits for the table. A slot is hot if it needs more than
    one, so fewer than ``pieces`` rows are collected to the driver.
    """
    slot = pmod(xxhash64(on), lit(pieces * _SLOTS_PER_SPLIT))
    split_size = greatest(col("rows") / pieces, lit(min_split_size))
    return slot, (
        rows.groupBy(slot.alias("slot"))
        .count()
        .agg(
            F.sum("count").alias("rows"),
            collect_list(struct("slot", "count")).alias("slots"),
        )
        .select(split_size.alias("piece"), inline("slots"))
        .select(ceil(col("count") / col("piece")).alias("salts"), "slot")
        .filter("salts > 1")
        .collect()
    )


def _salts_by_slot(
    rows: DataFrame, on: str, pieces: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_salts``, the split count of the key's slot in ``rows``."""
    slot, hot_slots = _find_hot_slots(rows, on, pieces)
    slots_sql = ", ".join(f"{row.slot}L" for row in hot_slots)
    map_entries_sql = ", ".join(
        f"{row.slot}L, {row.salts}" for row in sorted(hot_slots, reverse=True)
    )
    salt_count = expr(
        f"if(_slot IN ({slots_sql}), map({map_entries_sql})[_slot], 1)"
        if hot_slots
        else "1"
    )
    return lambda df: df.withColumn("_slot", slot).withColumn(
        "_salts", salt_count.cast("long")
    )


def _salts_by_key(
    rows: DataFrame, on: str, pieces: int
) -> Callable[[DataFrame], DataFrame]:
    """Like ``_salts_by_slot``, but for collated keys, where equal values can hash differently."""
    key_counts = store(rows.groupBy(col(on).alias("_hot")).count(), rows=F.sum("count"))
    split_size = max((key_counts.figures["rows"] or 0) / pieces, 1)
    entry = struct(array("_hot"), ceil(col("count") / split_size))
    hot_keys = key_counts.rows.filter(col("count") > split_size).agg(
        map_from_entries(collect_list(entry))
    )
    # Avoid a join here: on collated keys Spark sorts both sides, even if one is broadcast.
    salt_count = coalesce(try_element_at(hot_keys.scalar(), array(on)), lit(1))
    return lambda df: df.withColumn("_salts", salt_count)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return a conservatively high estimate of a row's bytes in a broadcast hash table."""
    terms = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (StructType, ArrayType, MapType)):
            terms.append(f"4L * coalesce(octet_length(string(`{field.name}`)), 0)")
    return expr(" + ".join(terms))
