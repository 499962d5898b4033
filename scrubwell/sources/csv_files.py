"""CSV ingestion with an explicit schema and line-level reconciliation.

Spark's CSV reader silently drops blank lines and accepts unterminated quotes in truncated
lines, so its rows cannot be reconciled with the source files. This module reads the files as
text, assigns each line an ``outcome``, and parses the well-formed lines with ``from_csv``.

CSV dialect: one record per line after a header line; double-quoted fields may contain commas
and doubled quotes; an unquoted empty field and the literal ``NULL`` are null, while ``""`` is
an empty string; whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    from_csv,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from scrubwell.functions.compare import all_of
from scrubwell.functions.numbers import read_integer
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.operators.validation import require_valid
from scrubwell.sources.scratch import materialize

SKIPPED, BAD_SHAPE, BAD_INTEGER, LOADED = OUTCOMES = (
    "skipped",
    "bad_shape",
    "bad_integer",
    "loaded",
)

# Possessive quantifiers match lines of any length without backtracking or deep recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # The default makes the parser drop NUL characters. A line feed is safe, as no line contains one.
    "charToEscapeQuoteEscaping": "\n",
    "nullValue": "NULL",
    "emptyValue": "",
}


def read_lines(
    spark: SparkSession,
    input_dir: str,
    line_sep: str | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read each ``line`` under ``input_dir`` with its source ``file``, as input for ``parse_files``.

    By default, LF, CR and CRLF are all line separators. Large files are split across tasks.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(input_dir, lineSep=line_sep, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line"),
    )


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a line into a struct of strings; null if the field count is wrong or a quote is unclosed."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    string_schema_ddl = StructType(
        [StructField(name, StringType()) for name in schema.names]
    ).toDDL()
    return when(is_well_formed, from_csv(line, string_schema_ddl, _CSV_OPTIONS))


def parse_lines(
    lines_df: DataFrame, schema: StructType, is_header: Column | None = None
) -> DataFrame:
    """Add an ``outcome`` for each ``line`` and a typed ``record``, which is null unless loaded."""
    if unsupported_columns := [
        f.name for f in schema if not isinstance(f.dataType, (StringType, IntegralType))
    ]:
        raise ValueError(
            f"raw columns are text or integers; type the others afterwards: {unsupported_columns}"
        )
    line = col("line")
    fields = col("_fields")
    record = col("record")
    integer_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, IntegralType)
    }
    typed_fields = {name: fields[name] for name in schema.names}
    typed_fields |= {
        name: read_integer(fields[name], data_type)
        for name, data_type in integer_types.items()
    }
    has_valid_integers = all_of(
        [fields[name].isNull() | record[name].isNotNull() for name in integer_types]
    )
    outcome = (
        when(trim(line) == "", SKIPPED)
        .when(fields.isNull(), BAD_SHAPE)
        .when(~has_valid_integers, BAD_INTEGER)
        .otherwise(LOADED)
    )
    parsed_df = (
        lines_df.withColumn("_fields", split_fields(line, schema))
        .withColumn(
            "record",
            struct(*[value.alias(name) for name, value in typed_fields.items()]),
        )
        .withColumn("outcome", outcome)
        .drop("_fields")
    )
    return _mark_skipped(parsed_df, lit(False) if is_header is None else is_header)


def parse_files(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``parse_lines`` to a batch from ``read_lines``, skipping each file's header.

    Lines are parsed once, in file order, and materialized for reuse by downstream consumers.
    The header is the first line of a file's first split, so it is found without shuffling the lines.
    """
    indexed_df = lines_df.withColumn("_position", monotonically_increasing_id())
    parsed_df = materialize(parse_lines(indexed_df, schema))
    header_positions_df = (
        parsed_df.filter("in_first_split")
        .groupBy("file")
        .agg(F.min("_position").alias(KEY))
    )
    header_lookup = Lookup(
        header_positions_df.select(KEY, lit(True).alias("_is_header"))
    )
    marked_df = _mark_skipped(
        header_lookup.attach(parsed_df, col("_position")), col("_is_header")
    )
    return marked_df.select("file", "line", "outcome", "record")


def _mark_skipped(parsed_df: DataFrame, condition: Column) -> DataFrame:
    marked_df = parsed_df.withColumn(
        "outcome", when(condition, SKIPPED).otherwise(col("outcome"))
    )
    return marked_df.withColumn("record", when(col("outcome") == LOADED, col("record")))


def get_loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records as rows of the declared schema."""
    return parsed_df.filter(col("outcome") == LOADED).select("record.*")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines verbatim, with their source file and rejection reason."""
    rejected_df = parsed_df.filter(col("outcome").isin(BAD_SHAPE, BAD_INTEGER))
    return rejected_df.select("file", "line", col("outcome").alias("reason"))


def build_load_report(parsed_df: DataFrame, by: str = "file") -> DataFrame:
    """Return the total ``line_count`` and the count per outcome, grouped by the ``by`` column."""
    outcome_counts = [
        count_if(col("outcome") == name).alias(f"{name}_lines") for name in OUTCOMES
    ]
    return parsed_df.groupBy(by).agg(count("*").alias("line_count"), *outcome_counts)


def load_raw(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read CSV or any other Spark format with an explicit schema, failing on malformed input.

    To quarantine malformed CSV lines instead, use ``parse_files`` and ``get_rejected_lines``.
    """
    if file_format == "csv":
        parsed_df = parse_files(read_lines(spark, path), schema)
        checks = {
            reason: col("outcome") == reason for reason in (BAD_SHAPE, BAD_INTEGER)
        }
        require_valid(parsed_df, checks, path)
        return get_loaded_records(parsed_df)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


def restore_files(
    archive_df: DataFrame,
    output_dir: str,
    schema: StructType,
    subdir_column: str | None = None,
    lines_per_file: int = 100_000,
) -> None:
    """Write an archive of ``file_id``, ``line_no`` and ``line_text`` back out as CSV files.

    Files longer than ``lines_per_file`` are split into chunks written in parallel, each with a
    header built from ``schema``. If given, ``subdir_column`` is the top-level partition column.
    """
    partition_columns = [
        *([subdir_column] if subdir_column else []),
        "file_id",
        "piece",
    ]
    lines_df = archive_df.filter(col("line_no") != 1).withColumn(
        "piece", floor(col("line_no") / lines_per_file)
    )
    headers_df = (
        lines_df.select(*partition_columns)
        .distinct()
        .withColumn("line_text", lit(",".join(schema.names)))
    )
    (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, col("line_no").asc_nulls_first())
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(output_dir, lineSep="\n")
    )
