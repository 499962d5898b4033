"""DataFrame transformations shared by several corpus operators."""

import contextvars
import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    octet_length,
    sort_array,
    struct,
)

from scrubwell.operators.graph import connected_components
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.sources.scratch import eager_shuffle_cleanup, materialize, scratch_scope

_EMPTY_TEXT_BYTES = 256


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a multi-step operator eagerly, materializing its result and discarding intermediate data.

    Once a step is materialized to shared storage its shuffle files are never read again, so Spark
    is told to clean them up immediately. Peak disk usage is then that of the largest step rather
    than the sum of all steps.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = contextvars.copy_context()
        with scratch_scope(df.sparkSession), eager_shuffle_cleanup(df.sparkSession):
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper


def count_blocks(docs: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the document count and the number of blocks of about ``block_bytes`` the texts need."""
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return num_docs, max(
        math.ceil(((total_bytes or 0) + num_docs * _EMPTY_TEXT_BYTES) / block_bytes), 1
    )


def merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) spans within each ``key_col`` group."""
    window = Window.partitionBy(key_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(key_col, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def with_spans(
    docs: DataFrame, doc_key: Column, spans: DataFrame, span_key_col: str
) -> DataFrame:
    """Return each document as a ``row`` struct with its sorted ``spans``, or null if it has none.

    Most documents without spans are not shuffled.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    span_lookup = Lookup(
        spans.groupBy(col(span_key_col).alias(KEY)).agg(sorted_spans), selective=True
    )
    keyed_docs = docs.select(struct("*").alias("row"), doc_key.alias("owner"))
    return span_lookup.attach(keyed_docs, col("owner")).drop("owner")


def min_reachable_node(edges: DataFrame) -> DataFrame:
    """Map each node (``KEY``) of a two-column edge list to its component's minimum node (``least``)."""
    components = materialize(connected_components(edges))
    min_nodes = components.groupBy(col("component").alias(KEY)).agg(
        F.min("node").alias("least")
    )
    labelled = Lookup(min_nodes).attach(components, col("component"), "inner")
    return labelled.select(col("node").alias(KEY), "least")
