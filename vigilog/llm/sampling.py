"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values
from vigilog.relational.ranking import top_k_per_group
from vigilog.workspace import materialize

MAX_LABELS = 1000

_SAMPLE_PARTITIONS = 12
_HASH_BUCKETS = 2**40


def sample_per_label(
    labelled_df: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Return up to ``max_rows`` distinct (``text``, ``label``) rows and the input's label counts.

    The sample is stratified with an equal quota per label. Rows are selected by text hash, so the
    result does not depend on row order or partitioning, and duplicates are sampled at most once.
    Rows with a null text or label are dropped.
    """
    df = labelled_df.select(F.make_valid_utf8("text").alias("text"), "label").dropna()
    df = df.withColumn("lot", F.pmod(F.xxhash64("text"), F.lit(_HASH_BUCKETS)))
    label_stats = df.groupBy("label").agg(F.count("*"), F.approx_count_distinct("lot"))
    label_stats = sorted(label_stats.head(MAX_LABELS + 1))
    if len(label_stats) > min(MAX_LABELS, max_rows):
        raise ValueError(f"there are more than {min(MAX_LABELS, max_rows)} labels")
    label_counts = {label: n_rows for label, n_rows, _ in label_stats}
    quota = max_rows // max(1, len(label_counts))

    # Pre-filter to about twice the quota of distinct texts to keep the shuffle small.
    fractions = {label: 2 * quota / n_texts for label, _, n_texts in label_stats}
    candidates = df.where(
        F.col("lot") / _HASH_BUCKETS < map_values(F.col("label"), fractions)
    ).distinct()
    sample = top_k_per_group(candidates, ["label"], ["lot", "text"], quota, "rank")
    return materialize(sample.drop("lot").repartition(_SAMPLE_PARTITIONS)), label_counts


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Return ``text`` and ``label`` for up to ``max_rows`` ids, and the pre-sampling label counts.

    ``labels`` has ``doc_id`` and ``label``; an id with multiple labels gets the maximum. Ids are
    sampled first and broadcast, so texts are never shuffled regardless of the size of ``labels``.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    ids_as_text = doc_labels.select(
        F.col("doc_id").cast("string").alias("text"), "label"
    )
    sample, label_counts = sample_per_label(ids_as_text, max_rows)
    sampled_ids = sample.select(F.col("text").cast("long").alias("doc_id"), "label")
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return materialize(sampled_docs.drop("doc_id")), label_counts
