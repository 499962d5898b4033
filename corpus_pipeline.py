"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, and any stage that modifies ``text`` also
updates ``n_chars``. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from scrubwell.llm.language import fit_language_model, identify_languages
from scrubwell.llm.packing import pack_documents
from scrubwell.llm.pre_tokens import get_tokenizer_path
from scrubwell.llm.queries import BYTE_TOKENIZER
from scrubwell.llm.repeats import remove_repeats
from scrubwell.llm.secret_scan import redact_secrets
from scrubwell.llm.weighted_minhash import drop_near_duplicates
from scrubwell.sources.datasets import read_dataset
from scrubwell.sources.scratch import store

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not mostly in one known language.

    Documents are classified by their text, regardless of their own ``lang`` label. If no
    document has a ``lang``, all are dropped.
    """
    scored_df = identify_languages(_packed(docs), fit_language_model(docs))
    return _unpack_rows(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus rows with no id or no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words and drop documents that lose every word."""
    deduped_df = remove_repeats(_packed(docs))
    return _update_char_counts(
        _unpack_rows(deduped_df.filter("n_removed = 0 OR n_removed < n_words"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped."""
    return _update_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their ids, into 1,024-token sequences."""
    return pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        if previous_result:
            previous_result.folder.remove()
        docs, previous_result = result.rows, result
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the row in ``rest`` so output columns cannot overwrite it."""
    row_struct = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row_struct.alias("rest"))


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
