"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last return exactly the ``documents``
columns. Empty input produces empty output, texts are never truncated, duplicate rows are treated as
separate documents, and nulls in columns other than ``text`` pass through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm.decontamination import find_benchmark_leaks
from vigilog.llm.jaccard_join import link_similar_documents
from vigilog.llm.queries import encode_and_decode, classify_quality_from_labels, load
from vigilog.llm.suffix_dedup import remove_repeated_strings
from vigilog.relational.lookup import LookupTable
from vigilog.session import build_session
from vigilog.sources import files
from vigilog.sources.tables import save
from vigilog.workspace import new_scratch_path, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, or with perplexity above their language's threshold.

    Languages without trusted text fall back to the global threshold. If there is no held-out
    trusted text at all, no threshold is applied.
    """
    classified_df = classify_quality_from_labels(
        docs.select(COLUMNS), load(spark, sf_dir, "labels")
    )
    return classified_df.where("keep").select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts with no words are always kept."""
    return (
        link_similar_documents(docs.select(COLUMNS)).where("is_first").select(COLUMNS)
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings after their first occurrence and drop documents left empty.

    ``n_chars`` is recomputed for modified texts. Null and empty input texts pass through unchanged.
    """
    has_removed_spans = F.size("removed_spans") > 0
    n_chars = F.when(has_removed_spans, F.length("kept_text")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_repeated_strings(docs.select(COLUMNS))
        .where(~has_removed_spans | (F.col("kept_text") != ""))
        .withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
        .select(COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or contained one before deduplication.

    Substring deduplication removes an item from all but its first document, but leaves surrounding
    context such as the answer. If a document is shorter than its stored original (matched on ID,
    language and source), both texts are therefore checked. Null and empty texts count as clean.
    """
    docs = docs.select(COLUMNS)
    join_key = F.xxhash64("doc_id", "lang", "source")
    raw_df = load(spark, sf_dir, "documents")
    current_lengths_df = docs.groupBy(join_key.alias("key")).agg(
        F.min("n_chars").alias("now")
    )
    raw_lengths_df = raw_df.groupBy(join_key.alias("key")).agg(
        F.max("n_chars").alias("before")
    )
    shortened_lookup = LookupTable.stored(
        current_lengths_df.join(raw_lengths_df.hint("merge"), "key").where(
            "now < before"
        )
    )
    originals_df = shortened_lookup.attach(
        raw_df, {"key": join_key}, "left_semi", spread_by=["text"]
    )

    combined_df = docs.withColumn("is_original", F.lit(False)).union(
        originals_df.select("*", F.lit(True))
    )
    checked_df = find_benchmark_leaks(combined_df, load(spark, sf_dir, "benchmark"))
    leaked_keys_df = checked_df.where("is_original AND contaminated").select(
        join_key.alias("key")
    )
    clean_df = checked_df.where("NOT is_original AND NOT contaminated").select(COLUMNS)
    return LookupTable.stored(leaked_keys_df).attach(
        clean_df, {"key": join_key}, "left_anti", spread_by=["text"]
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text.

    Null text is treated as an empty string.
    """
    return encode_and_decode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, with each reading the previous stage's saved output.

    Outputs are saved by stage name under ``output_dir``, which defaults to a new scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), files.join_path(output_dir, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session(args.local)
    print(f"{run(spark, args.data, args.output).count()} documents were encoded")


if __name__ == "__main__":
    main()
