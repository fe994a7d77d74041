"""Queries that run each operator on the full ``documents`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog.llm import bpe, merge_queue, token_counts
from vigilog.llm.decontamination import find_benchmark_leaks
from vigilog.llm.jaccard_join import link_similar_documents
from vigilog.llm.language_id import fit_language_model, identify_language
from vigilog.llm.paragraph_dedup import remove_repeated_paragraphs
from vigilog.llm.pretokens import get_vocabulary_path
from vigilog.llm.quality import classify_quality
from vigilog.llm.removal import removal_summary_columns
from vigilog.llm.sampling import sample_labelled_docs
from vigilog.llm.suffix_dedup import remove_repeated_strings
from vigilog.llm.toxicity import MAX_TRAINING_ROWS, fit_toxicity_model, score_toxicity
from vigilog.sources.tables import read_table, table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables from a data directory."""
    return read_table(
        spark, table_path(data_dir, table_name), StructType.fromDDL(TABLES[table_name])
    )


def classify_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run :func:`classify_quality` by ``lang``, trusting documents labelled as high quality."""
    return classify_quality(docs, labels.where(F.col("quality") == 1), F.col("lang"))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of ids and decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path(RANK_FILE, tokenizer_dir))
    token_ids = F.col("token_ids")
    return bpe.encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, returning removal statistics and spans per document."""
    deduplicated = remove_repeated_paragraphs(_texts(spark, data_dir))
    return deduplicated.select("doc_id", *removal_summary_columns(), "removed_spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the match."""
    benchmark = load(spark, data_dir, "benchmark")
    return find_benchmark_leaks(_texts(spark, data_dir), benchmark).drop("text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return link_similar_documents(_texts(spark, data_dir)).drop("text", "is_first")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = load(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = fit_language_model(
        docs.where(~held_out).select("text", F.col("lang").alias("label"))
    )
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Return each document's token count and how many characters fit within ``limit`` tokens."""
    vocabulary = token_counts.Vocabulary.read(
        get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    prefix_counts = F.col("prefix_tokens")
    return token_counts.count_prefix_tokens(_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > limit).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_counts, limit).alias(
            "n_chars_within_limit"
        ),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by previously seen 100-byte substrings."""
    return remove_repeated_strings(_texts(spark, data_dir)).select(
        "doc_id", *removal_summary_columns()
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes decoded from them."""
    return encode_and_decode(_texts(spark, data_dir), tokenizer_dir).drop("token_ids")


def merge_queue_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents with a tokenizer file and return digests of the ids and decoded text."""
    merge_table = merge_queue.MergeTable.read(
        get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return merge_queue.encode_and_decode_texts(
        _texts(spark, data_dir), merge_table
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold, and whether to keep it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return classify_quality_from_labels(docs, load(spark, data_dir, "labels")).drop(
        "text"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _fold_id(5) == 0
    labels = load(spark, data_dir, "labels").where(~held_out)
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("label"))
    training_df, label_counts = sample_labelled_docs(docs, labels, MAX_TRAINING_ROWS)
    return score_toxicity(
        docs, fit_toxicity_model(training_df, frequencies=label_counts)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
