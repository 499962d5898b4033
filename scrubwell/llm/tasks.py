"""Run NumPy and Arrow code in Spark tasks on size-bounded slices of each batch."""

import itertools
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scrubwell.sources.shipping import distribute_library

Columns = dict[str, Any]

# Intermediate arrays take tens of times as much memory as the slice itself.
_SLICE_SIZE = 2**21
_EMPTY_ROW_SIZE = 128


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, producing any number of rows with schema ``schema_ddl``.

    Slice size is measured on the ``by`` column; a row is never split.
    """
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch[by]):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to slices of the ``source`` column.

    Only ``source`` is sent from the JVM to the Python workers.
    """
    distribute_library(df.sparkSession)
    result_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in _iter_slices(values):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    temp_col = "_result"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and run it twice.
    result_df = df.withColumn(temp_col, compute_columns.asNondeterministic()(source))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield similarly sized slices of an array of strings, lists, or structs whose first field is either."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_list(values.type)
    sizes = values.value_lengths() if is_list else pc.binary_length(values)
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy() + _EMPTY_ROW_SIZE, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // _SLICE_SIZE, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(values)]):
        yield slice(start, end)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
