"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels`` (ratings for a subset of documents) and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from scrubwell.llm.embedding_dedup import link_embeddings
from scrubwell.llm.language import fit_language_model, identify_languages
from scrubwell.llm.line_quality import fit_line_model, evaluate_quality
from scrubwell.llm.packing import pack_documents
from scrubwell.llm.piece_codec import encode_pieces
from scrubwell.llm.pre_tokens import get_tokenizer_path
from scrubwell.llm.repeats import remove_repeats
from scrubwell.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    document_key,
    find_secrets,
)
from scrubwell.llm.token_counts import count_tokens
from scrubwell.llm.weighted_minhash import near_duplicate_classes
from scrubwell.sources.datasets import read_dataset

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, with a checksum for each piece."""
    packed_df = pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and return a digest of each remaining text."""
    deduplicated_df = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
judged AS (
    SELECT doc_id, word, place, len(passage) = 20
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS starts_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep, based on count heuristics and their fraction of content."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    quality_df = evaluate_quality(
        docs, fit_line_model(docs, read_dataset(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "content_share", "boilerplate_lines"
    return quality_df.select("doc_id", *count_cols, *result_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of base rule matches.

    A base rule's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = _read_documents(spark, data_dir)
    rule_position = array_position(
        lit([rule.kind for rule in DEFAULT_RULES]), col("kind")
    )
    is_base_rule = rule_position <= len(BASE_RULES)
    span = struct(
        "start", rule_position, concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["label"], ",")

    count_exprs = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind) for rule in BASE_RULES
    }
    secrets_df = (
        find_secrets(docs)
        .withColumn(
            "start", when(is_base_rule, col("match_start")).otherwise(col("start"))
        )
        .groupBy("document")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            concat_span_labels(when(is_base_rule, span)).alias("base"),
            concat_span_labels(span).alias("spans"),
        )
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(secrets_df, "document", "left")
        .fillna(dict.fromkeys(count_exprs, 0) | {"base": "", "spans": ""})
        .select("doc_id", *count_exprs, sha2("base", 256).alias("base_sha256"), "spans")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    token_counts_df = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(PIECE_TOKENIZER)
    )
    return token_counts_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole",
    )


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the round trip is lossless."""
    docs = _read_documents(spark, data_dir)
    encoded_df = encode_pieces(docs, get_tokenizer_path(PIECE_TOKENIZER))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings by cosine similarity and keep one per connected component."""
    return link_embeddings(read_dataset(spark, data_dir, "embeddings"))
