"""Tests for the ML models, evaluated on held-out rows."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.helpers import (
    make_df,
    make_attack_log,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)
from vigilog.models import attack_type
from vigilog.operators import features
from vigilog.plans import learning
from vigilog.queries import predictions, traffic_sql
from vigilog.schemas import ATTACK_TYPES, LANGUAGE_SAMPLES


def _query_types_and_days(data_dir):
    sql = f"SELECT row_id, attack_type, day(event_time) FROM ({traffic_sql.FEATURE_TABLE})"
    return run_sql(sql, data_dir)[1]


def _assert_valid_scores(rows):
    for row in rows:
        probs = dict(zip(ATTACK_TYPES, (row.p_malware, row.p_intrusion, row.p_ddos)))
        assert min(probs.values()) >= 0 and sum(probs.values()) == pytest.approx(1)
        assert probs[row.predicted] == max(probs.values())


def test_every_record_is_scored(spark, any_dir):
    def get_subset(label, day):
        if label not in ATTACK_TYPES:
            return "unlabelled"
        return "test" if day is not None and day % 5 == 0 else "train"

    rows = predictions.attack_type_classifier(spark, any_dir).collect()
    expected = [
        (row_id, get_subset(label, day), label)
        for row_id, label, day in _query_types_and_days(any_dir)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    _assert_valid_scores(rows)


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir"])
def test_classifier_beats_majority_baseline_on_test_set(spark, request, folder):
    rows = predictions.attack_type_classifier(
        spark, request.getfixturevalue(folder)
    ).collect()
    [(majority_class, _)] = Counter(
        r.attack_type for r in rows if r.subset == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.subset == "test"]
    baseline = mean(row.attack_type == majority_class for row in test_rows)
    assert mean(row.attack_type == row.predicted for row in test_rows) >= baseline + 0.2


@pytest.mark.parametrize(
    "trained_on", [[], ["Malware"], ["DDoS"], ["Malware", "Intrusion"]]
)
def test_model_is_fitted_on_training_rows_only(spark, tmp_path, trained_on):
    train_records = [
        {"attack_type": label, "anomaly_score": 1e308 * i}
        for i, label in enumerate(trained_on)
    ]
    test_records = [{"ts": "2023-01-05 00:00:00", "attack_type": "Intrusion"}] * 20
    rows = learning.classify_attack_types(
        make_attack_log(spark, train_records + test_records), str(tmp_path)
    ).collect()
    _assert_valid_scores(rows)
    assert {row.predicted for row in rows} <= set(trained_on or ["Malware"])
    assert (tmp_path / "model").exists() == bool(trained_on)


def test_fold_sizes_and_baseline_accuracy_match_reference(spark, any_dir):
    fold_labels = [
        (day % 3, label)
        for _, label, day in _query_types_and_days(any_dir)
        if day and label in ATTACK_TYPES
    ]
    rows = predictions.attack_type_model_selection(spark, any_dir).collect()
    models = ("linear", "majority", "trees")
    assert sorted(row[:2] for row in rows) == sorted(
        {(m, f) for m in models for f, _ in fold_labels}
    )
    for row in rows:
        train_counts = Counter(label for fold, label in fold_labels if fold != row.fold)
        test_labels = [label for fold, label in fold_labels if fold == row.fold]
        majority_class = min(
            train_counts, key=lambda label: (-train_counts[label], label)
        )
        assert (row.n_train, row.n_test) == (train_counts.total(), len(test_labels))
        assert row.baseline_accuracy == pytest.approx(
            test_labels.count(majority_class) / len(test_labels)
        )


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir"])
def test_both_model_families_beat_the_baseline(spark, request, folder):
    rows = predictions.attack_type_model_selection(
        spark, request.getfixturevalue(folder)
    ).collect()
    mean_accuracy = {
        row.model: mean(r.accuracy for r in rows if r.model == row.model)
        for row in rows
    }
    assert (
        min(mean_accuracy["linear"], mean_accuracy["trees"])
        >= mean_accuracy["majority"] + 0.2
    )
    assert [row.model for row in rows if row.is_best] == [
        max(mean_accuracy, key=mean_accuracy.get)
    ] * 3


def test_single_fold_has_no_training_rows_and_null_accuracy(spark):
    log_df = make_attack_log(
        spark, [{"ts": "2023-01-04 00:00:00", "attack_type": "DDoS"}] * 2
    )
    results_df = attack_type.cross_validate(
        attack_type.build_examples(features.encode(log_df))
    )
    assert (
        to_sorted_tuples(results_df.drop("model", "is_best"))
        == [(1, 0, 2, None, None)] * 3
    )


def test_equal_texts_get_equal_language_scores(spark, any_dir):
    texts = {
        ("log", r["row_id"]): (r["payload"], "score")
        for r in read_table_rows(any_dir, "attack_log")
    }
    for sample_id, text, label in (
        r.values() for r in read_table_rows(any_dir, "language_samples")
    ):
        split = "test" if sample_id % 5 == 0 else "train"
        texts["sample", sample_id] = (
            text,
            split if label in ("latin", "not_latin") else "score",
        )

    rows = predictions.payload_language_model(spark, any_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(texts)
    scores_by_text = defaultdict(set)
    for row in rows:
        text, subset = texts[row[:2]]
        assert row.subset == subset and 0 <= row.p_latin <= (1 if text else 0)
        assert (row.predicted == "latin") == (row.p_latin > 0.5)
        scores_by_text[(text or "").encode().lower()].add(row.p_latin)
    assert all(len(scores) == 1 for scores in scores_by_text.values())


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_language_model_is_accurate_on_test_set(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = {
        row["sample_id"]: row["label"]
        for row in read_table_rows(data_dir, "language_samples")
    }
    test_rows = (
        predictions.payload_language_model(spark, data_dir)
        .where("subset = 'test'")
        .collect()
    )
    assert mean(row.predicted == labels[row.item_id] for row in test_rows) >= 0.88


def test_language_model_handles_single_class_training_set(spark, tmp_path):
    samples_df = make_df(
        spark, LANGUAGE_SAMPLES, [(1, "zzz qqq", "not_latin"), (5, "rosa", "latin")]
    )
    scores_df = learning.classify_payload_language(
        samples_df, make_attack_log(spark, [{"payload": "1"}]), str(tmp_path)
    )
    assert to_sorted_tuples(scores_df, "predicted") == [("not_latin",)] * 3
