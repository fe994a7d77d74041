"""Attack type classification on the encoded log."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import equals_flag
from vigilog.functions.times import to_calendar_date
from vigilog.models.classes import class_label, with_prediction, with_probabilities
from vigilog.relational.columns import explode_variants, union_by_name
from vigilog.schemas import ATTACK_TYPES, SEVERITY_CODES
from vigilog.workspace import cached, materialize, run_concurrently

FLAG_INPUTS = (
    "source_port_ephemeral",
    "destination_port_ephemeral",
    "protocol_udp",
    "protocol_tcp",
    "packet_type_control",
    "traffic_type_dns",
    "traffic_type_http",
    "malware_indicators",
    "alert_trigger",
    "attack_signature_a",
    "action_taken_logged",
    "action_taken_blocked",
    "network_segment_a",
    "network_segment_b",
    "firewall_logs",
    "ids_alerts",
    "log_source_firewall",
)
BASELINE = "majority"


def linear_model() -> Estimator:
    """Create a multinomial logistic regression estimator."""
    return LogisticRegression(family="multinomial", regParam=1e-2, maxIter=10, tol=1e-3)


def tree_model() -> Estimator:
    """Create a small random forest estimator."""
    return RandomForestClassifier(
        numTrees=5,
        maxDepth=5,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=7,
    )


CANDIDATE_MODELS: Mapping[str, Callable[[], Estimator]] = {
    "linear": linear_model,
    "trees": tree_model,
}


def _scale_numeric_feature(col_name: str, max_value: float) -> list[Column]:
    """Return the feature scaled and clipped to [0, 1] to limit outliers, and a null indicator."""
    scaled = F.least(F.greatest(F.col(col_name) / max_value, F.lit(0.0)), F.lit(1.0))
    return [scaled, F.col(col_name).isNull().cast("int")]


def build_examples(encoded_df: DataFrame) -> DataFrame:
    """Build each record's ``features`` vector, ``label`` (null for unknown types) and day of month.

    The encoding is fixed rather than fitted, so there is no data leakage between records, and
    null or unseen values need no special handling.
    """
    features = F.array(
        *FLAG_INPUTS,
        *(equals_flag(F.col("severity"), code) for code in SEVERITY_CODES.values()),
        *_scale_numeric_feature("anomaly_score", 100.0),
        *_scale_numeric_feature("packet_length", 1500.0),
    )
    return encoded_df.select(
        "row_id",
        "attack_type",
        F.dayofmonth(to_calendar_date(F.col("event_time"))).alias("day"),
        class_label("attack_type", ATTACK_TYPES, "label"),
        array_to_vector(features.cast("array<double>")).alias("features"),
    )


def with_train_test_split(df: DataFrame) -> DataFrame:
    """Add ``subset`` to :func:`build_examples` output, splitting by day to keep bursts together."""
    split = F.when(F.col("day") % 5 == 0, "test").otherwise("train")
    return df.withColumn(
        "subset", F.when(F.col("label").isNull(), "unlabelled").otherwise(split)
    )


def train(df: DataFrame) -> Model | None:
    """Fit the linear model on the ``train`` subset, or return None if it is empty."""
    with cached(
        df.where(F.col("subset") == "train").select("label", "features")
    ) as train_df:
        return None if train_df.isEmpty() else linear_model().fit(train_df)


def score(df: DataFrame, model: Model | None) -> DataFrame:
    """Predict the attack type and class probabilities, which are uniform if ``model`` is None."""
    if model is None:
        probabilities = F.array_repeat(F.lit(1 / len(ATTACK_TYPES)), len(ATTACK_TYPES))
    else:
        df = with_probabilities(df, model)
        probabilities = F.col("probabilities")
    argmax = F.array_position("chances", F.array_max("chances")).cast("int")
    return df.withColumn("chances", probabilities).select(
        "row_id",
        "subset",
        "attack_type",
        F.element_at(F.lit(list(ATTACK_TYPES)), argmax).alias("predicted"),
        *(
            F.col("chances")[i].alias(f"p_{name.lower()}")
            for i, name in enumerate(ATTACK_TYPES)
        ),
    )


def cross_validate(
    df: DataFrame,
    n_folds: int = 3,
    candidates: Mapping[str, Callable[[], Estimator]] = CANDIDATE_MODELS,
) -> DataFrame:
    """Compute the accuracy of each candidate and the majority baseline per day-of-month fold."""
    fold = F.col("fold")
    labelled_df = df.dropna(subset=["day", "label"]).withColumn(
        "fold", F.col("day") % n_folds
    )
    with cached(
        labelled_df.select("fold", "attack_type", "label", "features")
    ) as folds_df:
        training_counts = _count_training_labels(folds_df)
        fit_tasks = {
            (name, test_fold): partial(
                make_estimator().fit, folds_df.where(fold != test_fold)
            )
            for name, make_estimator in candidates.items()
            for test_fold, counts in training_counts.items()
            if counts
        }
        models = run_concurrently(df.sparkSession, fit_tasks)
        fold_results = (
            _evaluate_fold(
                folds_df.where(fold == test_fold),
                {name: models.get((name, test_fold)) for name in candidates},
                training_counts.get(test_fold, Counter()),
            )
            for test_fold in range(n_folds)
        )
        results = materialize(union_by_name(fold_results))

    mean_accuracies = results.groupBy("model").agg(F.avg("accuracy").alias("mean"))
    best = [
        row.model for row in mean_accuracies.orderBy(F.desc("mean"), "model").head(1)
    ]
    return results.withColumn("is_best", F.col("model").isin(best))


def _count_training_labels(folds_df: DataFrame) -> dict[int, Counter]:
    """For each non-empty fold, count the records per attack type in all other folds."""
    counts_by_fold = defaultdict(Counter)
    for fold, attack_type, n in (
        folds_df.groupBy("fold", "attack_type").count().collect()
    ):
        counts_by_fold[fold][attack_type] = n
    total_counts = sum(counts_by_fold.values(), Counter())
    return {
        fold: total_counts - fold_counts for fold, fold_counts in counts_by_fold.items()
    }


def _evaluate_fold(
    test_df: DataFrame, models: Mapping[str, Model | None], train_counts: Counter
) -> DataFrame:
    """Evaluate a held-out fold in one pass. Return a row per model, or no rows if it is empty."""
    n_train = train_counts.total()
    majority_label = ATTACK_TYPES.index(
        min(ATTACK_TYPES, key=lambda name: (-train_counts[name], name))
    )
    null_prediction = F.lit(None).cast("double")
    test_df = test_df.withColumn(
        BASELINE, F.lit(majority_label) if n_train else null_prediction
    )
    for name, model in models.items():
        if model is None:
            test_df = test_df.withColumn(name, null_prediction)
        else:
            test_df = with_prediction(test_df, model, name)

    names = [BASELINE, *models]
    accuracies = (
        F.avg((F.col(name) == F.col("label")).cast("int")).alias(name) for name in names
    )
    return (
        test_df.groupBy("fold")
        .agg(F.count("*").alias("n_test"), *accuracies)
        .select(
            "*",
            explode_variants(
                {"model": name, "accuracy": F.col(name)} for name in names
            ),
        )
        .select(
            "model",
            "fold",
            F.lit(n_train).cast("long").alias("n_train"),
            "n_test",
            F.col(BASELINE).alias("baseline_accuracy"),
            "accuracy",
        )
    )
