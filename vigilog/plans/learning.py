"""Jobs that train and save a model, then reload it for scoring."""

from __future__ import annotations

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.models import attack_type, forecast, language
from vigilog.operators import features
from vigilog.operators.series import DailySeries
from vigilog.sources.files import join_path
from vigilog.sources.tables import save

logger = logging.getLogger(__name__)


def _save_and_reload_model(model: Model | None, output_dir: str) -> Model | None:
    if model is None:
        logger.warning("there is nothing to train on; scoring without a model")
        return None
    path = join_path(output_dir, "model")
    model.write().overwrite().save(path)
    return type(model).load(path)


def log_test_accuracy(scores: DataFrame, label_col: str) -> float | None:
    """Log the ``test`` subset's confusion matrix and accuracy. Return accuracy, or None if empty."""
    test_df = scores.where(F.col("subset") == "test")
    confusion = (
        test_df.groupBy(label_col, "predicted").count().collect()
    )  # One row per class pair
    for actual, predicted, n in sorted(confusion):
        logger.info("%s taken for %s: %d", actual, predicted, n)
    n_test = sum(n for _, _, n in confusion)
    n_correct = sum(n for actual, predicted, n in confusion if actual == predicted)
    accuracy = n_correct / n_test if n_test else None
    logger.info("accuracy on %d test rows: %s", n_test, accuracy)
    return accuracy


def classify_attack_types(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Train the attack type classifier, test on held-out days and save per-record ``scores``."""
    examples = attack_type.with_train_test_split(
        attack_type.build_examples(features.encode(log_df))
    )
    model = _save_and_reload_model(attack_type.train(examples), output_dir)
    scores = save(attack_type.score(examples, model), join_path(output_dir, "scores"))
    log_test_accuracy(scores, "attack_type")
    return scores


def classify_payload_language(
    samples: DataFrame, log_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train the Latin classifier on ``samples`` and save ``scores`` for samples and payloads."""
    texts = language.build_scoring_input(samples, log_df)
    model = _save_and_reload_model(language.train(texts), output_dir)
    scores = save(language.score(texts, model), join_path(output_dir, "scores"))
    log_test_accuracy(scores, "label")
    return scores


def backtest_forecast(
    log_df: DataFrame, output_dir: str, horizon: int = 28
) -> DataFrame:
    """Save each attack type's forecast backtest, and log its model's orders and coefficients."""
    result = save(
        forecast.backtest(DailySeries.of_attack_types(log_df), horizon), output_dir
    )
    for name, model in result.select("attack_type", "model").distinct().collect():
        logger.info("model of %s: %s", name, model.asDict())
    return result
