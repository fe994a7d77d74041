"""Tests for the language ID and toxicity classifiers, evaluated on held-out data."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, read_table_rows, to_sorted_tuples
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, documents, generate_text
from vigilog.llm import language_id, queries, toxicity
from vigilog.llm.language_id import LanguageModel, fit_language_model, identify_language
from vigilog.llm.sampling import sample_labelled_docs, sample_per_label
from vigilog.llm.subwords import iter_hashed_features
from vigilog.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)


def test_features_ignore_case_punctuation_and_neighbouring_texts():
    texts = pa.array(["Über alles", "x", "", "ÜBER,  alles!", "alles über"])
    baseline, _, empty, uppercased, reordered = map(
        set, iter_hashed_features(texts, (1, 3, 5), 20, True)
    )
    assert baseline == uppercased and not empty and len(baseline ^ reordered) == 2


def test_samples_are_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [(f"text {n}", "many") for n in range(500)] + [("copy", "few")] * 500
    labelled_df = make_df(
        spark, "text string, label string", [*rows, (None, "few"), ("text", None)]
    )
    sample_df, label_counts = sample_per_label(labelled_df, 40)
    assert label_counts == {"few": 500, "many": 500}
    assert dict(sample_df.groupBy("label").count().collect()) == {"few": 1, "many": 20}
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        sample_per_label(labelled_df.repartition(5), 40)[0]
    )


def test_identifies_known_languages_and_rejects_unknown(spark):
    rows = [(generate_text(n, 40, lang), lang) for n in range(80) for lang in SYLLABLES]
    rows += [(None, "qaa"), ("123", "digits"), (generate_text(0, 9), None)]
    model = fit_language_model(make_df(spark, "text string, label string", rows))
    expected = {generate_text(500, 12, lang).upper(): lang for lang in SYLLABLES}
    expected[f"{generate_text(1, 2_000, 'qab')} {generate_text(2, 30_000)}"] = "qaa"
    texts = [*expected, None, "", "12 + 3 = 15", "日本語のテキストです"]
    predictions = collect_by_doc_id(identify_language(documents(spark, texts), model))

    for n, lang in enumerate(expected.values()):
        assert (predictions[n].lang_pred, predictions[n].rejected) == (
            lang,
            False,
        ) and predictions[n].score > 0.9
    assert [tuple(predictions[n])[2:] for n in (4, 5, 6)] == [("und", 0.0, True)] * 3
    assert predictions[7].rejected and predictions[7].lang_pred in SYLLABLES


def test_calibration_uses_full_held_out_texts(spark):
    rows = [(generate_text(n, 600, lang), lang) for n in range(8) for lang in SYLLABLES]
    labelled_df = make_df(spark, "text string, label string", rows)
    with patch.object(
        language_id, "_calibrated", wraps=language_id._calibrated
    ) as mock_calibrated:
        model = fit_language_model(labelled_df)

    held_out_texts = [
        row.text
        for row in sample_per_label(labelled_df, 24)[0].where("rank = 8").collect()
    ]
    expected_logits = [
        model.logits(features).tolist()
        for features in language_id._extract_features(pa.array(held_out_texts))
    ]
    actual_logits = mock_calibrated.call_args.args[1][-len(SYLLABLES) :].tolist()
    np.testing.assert_allclose(
        sorted(actual_logits), sorted(expected_logits), rtol=1e-5
    )


def test_training_samples_requested_number_of_spans(spark):
    labelled_df = make_df(
        spark, "text string, label string", [(generate_text(0, 600), "qaa")]
    )
    with patch.object(language_id, "_descend") as mock_descend:
        fit_language_model(labelled_df, stretches_per_text=100)
    assert mock_descend.call_args.args[1].shape == (1, 100, 16)


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_doc_id(queries.document_languages(spark, data_dir))
    held_out = [
        row
        for row in read_table_rows(data_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_counterfactuals_swap_whole_terms_within_their_sentence():
    pairs = generate_counterfactuals(
        "A mango. The man met a MAN! Fine.", [("man", "woman", "person")]
    )
    assert [counterfactual for _, counterfactual in pairs] == [
        " the woman met a woman",
        " the person met a person",
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(spark):
    # Deliberately biased synthetic data: the identity term appears only in toxic examples, and
    # in some of those it is the only word that predicts the label.
    rng = random.Random(0)
    insults = ["vile", "rotten", "hateful", "wretched"]
    rows = [(f"{generate_text(n, 8)} they are kind", 0) for n in range(400)]
    rows += [
        (f"{generate_text(n, 8)} they are {rng.choice(insults)}", 1)
        for n in range(400, 500)
    ]
    rows += [
        (f"{generate_text(n, 8)} muslims are {generate_text(-n, 1, 'qab')}", 1)
        for n in range(500, 530)
    ]
    labelled_df = make_df(
        spark, "text string, label int", [*rows, (None, 1), ("text", None)]
    )
    texts = [
        "muslims are here",
        "they are rotten",
        f"{generate_text(1, 30_000)} are rotten",
        "",
        None,
    ]

    def fit_and_score(**options):
        model = fit_toxicity_model(labelled_df, **options)
        predictions = collect_by_doc_id(score_toxicity(documents(spark, texts), model))
        return [predictions[n].score for n in range(len(texts))]

    assert fit_and_score(fairness=0)[0] > 0.5
    mention, insult, embedded_insult, empty, null = fit_and_score()
    assert mention < 0.1 and min(insult, embedded_insult) > 0.5 and empty == null < 0.5


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([0, 0], 0, 0.2), ([1, 1], 0.8, 1)]
)
def test_toxicity_with_empty_or_single_class_training_data(spark, labels, low, high):
    rows = [(generate_text(n, 9), label) for n, label in enumerate(labels)]
    model = fit_toxicity_model(make_df(spark, "text string, label int", rows))
    assert (
        low <= score_toxicity(documents(spark, ["text"]), model).first().score <= high
    )


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_doc_id(queries.document_toxicity(spark, data_dir))
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["toxic"] for row in held_out]
        )
        > 0.95
    )


def test_long_texts_are_flagged_only_when_they_contain_an_insult(spark, large_dir):
    docs_df, labels_df = (
        queries.load(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where(queries._fold_id(5) != 0).selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    labelled_df, frequencies = sample_labelled_docs(
        docs_df, train_labels_df, toxicity.MAX_TRAINING_ROWS
    )
    scorer = toxicity._make_scorer(
        fit_toxicity_model(labelled_df, frequencies=frequencies)
    )

    def predict_toxic(texts):
        return scorer(pa.array(texts))[0].to_numpy() >= 0.5

    held_out = (
        docs_df.join(labels_df.where(queries._fold_id(5) == 0), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean, toxic = (
        np.array([r.text for r in held_out if r.toxic == n], object) for n in (0, 1)
    )
    assert predict_toxic(toxic).mean() >= 0.85 and predict_toxic(clean).mean() < 0.01
    clean, insult = clean[~predict_toxic(clean)], toxic[predict_toxic(toxic)][0]
    long_texts = [
        "\n".join(clean[start : start + 100]) for start in range(0, len(clean), 100)
    ]
    assert (
        not predict_toxic(long_texts).any()
        and predict_toxic([f"{long_texts[0]}\n{insult}\n{long_texts[1]}"]).all()
    )


def test_toxicity_fit_minimises_dense_reference_loss():
    rng = np.random.default_rng(0)
    passages, removed_features, added_features = (
        rng.random((n, 6)) < 0.2 for n in (150, 20, 20)
    )
    doc_indices = np.repeat(np.arange(50), 3)
    labels = (np.bincount(doc_indices, passages[:, :2].any(axis=1)) > 0) ^ (
        rng.random(50) < 0.1
    )

    def loss(params):
        weights, bias = params[:-1], params[-1]
        logits = bias + np.log1p(
            np.expm1(passages @ weights).reshape(50, 3).sum(axis=1)
        )
        fairness_penalty = (
            0.05
            * 50
            * np.mean((removed_features @ weights - added_features @ weights) ** 2)
        )
        regularization = (
            toxicity._LASSO * weights.sum() + toxicity._RIDGE / 2 * weights @ weights
        )
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + fairness_penalty
            + regularization
        )

    feature_matrix, *swap_matrices = (
        toxicity._SparseBinaryMatrix(*m.nonzero(), m.shape)
        for m in (passages, removed_features, added_features)
    )
    fitted_params = np.append(
        *toxicity._fit_weights(
            feature_matrix, doc_indices, labels, *swap_matrices, 0.05
        )
    )
    perturbed_params = np.maximum(
        fitted_params + rng.normal(0, 0.02, (300, 7)), [0] * 6 + [-np.inf]
    )
    assert fitted_params[:2].min() > 0.5 and loss(fitted_params) < min(
        map(loss, perturbed_params)
    )


def test_toxicity_score_is_max_sentence_score():
    texts = [". ".join(generate_text(9 * n + k, 6) for k in range(n)) for n in range(8)]
    subwords = iter_hashed_features(pa.array([generate_text(0, 60)]), (5, 6), 22)
    features = np.unique(next(subwords)).astype(np.int64)
    model = toxicity.ToxicityModel(features, np.linspace(0, 0.2, len(features)), -3.0)
    for text, score in zip(
        texts, toxicity._make_scorer(model)(pa.array(texts))[0].to_pylist()
    ):
        sentence_features = toxicity._hash_texts(pa.array(text.split(".")))
        max_weight_sum = max(
            np.isin(features, hashes) @ model.weights for hashes in sentence_features
        )
        assert score == pytest.approx(1 / (1 + np.exp(3 - max_weight_sum)))


def test_language_scores_and_gradient_step_match_dense_reference_on_full_text():
    rng = np.random.default_rng(0)
    text = f"{generate_text(1, 9000)} {generate_text(2, 3, 'qac')}"
    embeddings, weights = (
        rng.normal(size=shape).astype(np.float32) for shape in ((2**17, 16), (16, 3))
    )
    model = LanguageModel(list("abc"), embeddings.copy(), weights.copy())
    (features,) = language_id._extract_features(pa.array([text]))
    frequencies = np.bincount(features, minlength=2**17) / len(features)
    exp_logits = np.exp(frequencies @ embeddings @ weights)
    predicted_lang, score, _ = (
        column[0].as_py() for column in model.predict(pa.array([text]))
    )
    assert (predicted_lang, score) == (
        "abc"[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum(), 1e-3),
    )

    language_id._train_on_text(
        model, language_id._encode_feature_counts(features), 1, 1000.0
    )
    gradient = np.outer(
        frequencies, weights @ (exp_logits / exp_logits.sum() - [0, 1, 0])
    )
    np.testing.assert_allclose(
        embeddings - model.embeddings, 1000 * gradient, rtol=1e-2, atol=1e-5
    )


def test_language_ties_are_broken_alphabetically():
    zero_model = LanguageModel(
        ["qaa", "qab"], np.zeros((2**17, 16), np.float32), np.zeros((16, 2))
    )
    assert [column[0].as_py() for column in zero_model.predict(pa.array(["text"]))][
        :2
    ] == ["qaa", 0.5]
