"""Queries that train, evaluate and apply models in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.models import attack_type
from vigilog.operators import features
from vigilog.plans import learning
from vigilog.sources.tables import load
from vigilog.workspace import new_scratch_path, repartition_for_parallelism


def attack_type_classifier(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Train an attack type classifier on the encoded features and score every record."""
    log = load(spark, data_dir, "attack_log")
    return learning.classify_attack_types(
        log, tables or new_scratch_path(spark, "attack-type-model")
    )


def attack_type_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear, random forest and majority-class models, with folds split by day."""
    encoded = features.encode(load(spark, data_dir, "attack_log"))
    return attack_type.cross_validate(attack_type.build_examples(encoded))


def payload_language_model(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Train a Latin classifier on the labelled samples, then score the samples and all payloads."""
    samples = load(spark, data_dir, "language_samples")
    log = repartition_for_parallelism(load(spark, data_dir, "attack_log"), "row_id")
    output_dir = tables or new_scratch_path(spark, "language-model")
    return learning.classify_payload_language(samples, log, output_dir).drop("label")
