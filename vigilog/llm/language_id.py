"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is
trained by stochastic gradient descent (SGD) on a bounded sample, and inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.llm.documents import annotate, split_batches_by_size
from vigilog.llm.packets import pack_integers, unpack
from vigilog.llm.sampling import sample_per_label
from vigilog.llm.subwords import iter_hashed_features

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8000
TARGET_PRECISION = 0.99
STRETCHES_PER_TEXT = 32

_SUBWORD_SIZES = (1, 3, 4)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_FEATURES_AT_ONCE = 2**14
_STRETCH_FEATURES = 16
_STEPS = 3000
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_VALIDATE_ONE_IN = 8
_TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier's embeddings, output weights and calibration parameters."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Apply the linear layer to the mean embedding of a text's features."""
        total = np.zeros(_DIMENSIONS, np.float32)
        for start in range(0, len(features), _FEATURES_AT_ONCE):
            embedded = self.embeddings.take(
                features[start : start + _FEATURES_AT_ONCE], axis=0
            )
            total += np.ones(len(embedded), np.float32) @ embedded
        return total / max(1, len(features)) @ self.weights

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the prediction columns that :func:`identify_language` adds."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
            self.languages
        )
        if is_scorable.any():
            logits = np.array(
                [*map(self.logits, _extract_features(texts.filter(is_scorable)))],
                np.float64,
            )
            probs = _softmax(logits / self.temperature)
            predictions[is_scorable] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[is_scorable] = probs.max(axis=1)
        rejected = ~is_scorable | (scores < self.min_score)
        return [
            pa.array(predictions, pa.string()),
            pa.array(scores),
            pa.array(rejected),
        ]


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    precision: float = TARGET_PRECISION,
    stretches_per_text: int = STRETCHES_PER_TEXT,
) -> LanguageModel:
    """Train a model on at most ``max_rows`` rows of ``text`` and ``label`` (the language).

    Each full text is used as a bag of feature counts, whose size is bounded by the number of hash
    buckets regardless of text length. To handle short texts too, ``stretches_per_text`` evenly
    spaced spans of six or seven characters are sampled from each text as additional examples.

    One eighth of the rows is held out and scored both in full and as short spans, to calibrate the
    softmax temperature and the score threshold that achieves the target ``precision``. Rows with a
    null or without letters are ignored; if no rows remain, the model has no languages.
    """
    if stretches_per_text < 1:
        raise ValueError("stretches_per_text must be positive")
    sample, _ = sample_per_label(labelled, max_rows)
    build_examples = partial(_build_training_examples, stretches_per_text)
    examples = sample.mapInArrow(
        build_examples, "label string, rank int, features binary, bag binary"
    )
    examples = examples.toArrow().sort_by(
        [("label", "ascending"), ("rank", "ascending")]
    )
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.uint32)
    features = features.reshape(-1, stretches_per_text, _STRETCH_FEATURES)

    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (2**_BUCKET_BITS, _DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.25, (_DIMENSIONS, len(languages))).astype(np.float32)
    model = LanguageModel(languages.tolist(), embeddings, weights)
    is_validation = examples["rank"].to_numpy() % _VALIDATE_ONE_IN == 0
    if not is_validation.all():
        bags = examples["bag"].to_numpy()[~is_validation]
        _descend(model, features[~is_validation], bags, labels[~is_validation], rng)
    if not is_validation.any():
        return model

    full_logits, true_labels = _compute_full_text_logits(
        model, sample.where(F.col("rank") % _VALIDATE_ONE_IN == 0)
    )
    span_logits = [
        [model.logits(spans[:n].ravel()) for spans in features[is_validation]]
        for n in (1, 4)
    ]
    true_labels = np.concatenate(
        [np.tile(labels[is_validation], len(span_logits)), true_labels]
    )
    return _calibrated(
        model,
        np.concatenate([*span_logits, full_logits], dtype=float),
        true_labels,
        precision,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A rejected document still gets the top prediction; ties go to the first language by name. A text
    that is null or has no letters, or any text if the model has no languages, is labelled ``und``
    with a score of 0 and rejected. The package's rules for unusual rows and columns apply.
    """
    return annotate(
        docs, "lang_pred string, score double, rejected boolean", lambda: model.predict
    )


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    return iter_hashed_features(texts, _SUBWORD_SIZES, _BUCKET_BITS)


def _build_training_examples(
    n_stretches: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample_spans = partial(_sample_feature_spans, n_stretches)
    for batch in split_batches_by_size(batches):
        features = list(_extract_features(batch["text"]))
        spans, bags = (
            pa.array(map(encode, features), pa.binary())
            for encode in (sample_spans, _encode_feature_counts)
        )
        examples = batch.select(["label", "rank"]).append_column("features", spans)
        yield examples.append_column("bag", bags).drop_null()


def _encode_feature_counts(features: np.ndarray) -> bytes:
    """Pack a text's delta-encoded distinct feature ids, followed by their counts."""
    distinct, counts = np.unique(features, return_counts=True)
    return pack_integers(np.concatenate([np.diff(distinct, prepend=0), counts]))


def _sample_feature_spans(n_stretches: int, features: np.ndarray) -> bytes | None:
    starts = np.linspace(0, len(features), n_stretches, endpoint=False).astype(np.int64)
    indices = starts[:, None] + np.arange(_STRETCH_FEATURES)
    return features.take(indices, mode="wrap").tobytes() if len(features) else None


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _descend(
    model: LanguageModel,
    features: np.ndarray,
    bags: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run SGD in place on each full text and on random spans, with linear learning rate decay."""
    embeddings = model.embeddings
    weights = model.weights
    lr_schedule = np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False).tolist()
    texts_by_step = np.split(
        rng.permutation(len(bags)), np.arange(1, _STEPS) * len(bags) // _STEPS
    )
    for lr, step_texts in zip(lr_schedule, texts_by_step):
        for text_index in step_texts:
            _train_on_text(model, bags[text_index], labels[text_index], lr)
        text_indices = rng.integers(len(labels), size=(_BATCH_SIZE, 1))
        span_indices = rng.integers(
            features.shape[1], size=(_BATCH_SIZE, rng.integers(1, 5))
        )
        batch = features[text_indices, span_indices].reshape(_BATCH_SIZE, -1)

        hidden = embeddings[batch].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels[text_indices.ravel()]] -= 1
        updates = np.repeat(
            errors @ weights.T * (lr / batch.shape[1]), batch.shape[1], axis=0
        )
        flat_indices = batch.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= lr / _BATCH_SIZE * hidden.T @ errors


def _train_on_text(model: LanguageModel, bag: bytes, label: int, lr: float) -> None:
    """Take one SGD step on a full text, weighted like a single example in a batch of spans."""
    deltas, counts = unpack(bag).reshape(2, -1)
    features = np.cumsum(deltas)
    frequencies = (counts / counts.sum()).astype(np.float32)
    embeddings = model.embeddings
    weights = model.weights
    embedded = embeddings[features]
    hidden = frequencies @ embedded
    (errors,) = _softmax((hidden @ weights)[None])
    errors[label] -= 1
    embeddings[features] = embedded - np.outer(frequencies, lr * weights @ errors)
    weights -= lr / _BATCH_SIZE * np.outer(hidden, errors)


def _compute_full_text_logits(
    model: LanguageModel, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return logits and label indices for texts with features, without collecting the texts."""

    def encode_logits(features: np.ndarray) -> bytes | None:
        return model.logits(features).tobytes() if len(features) else None

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            logits = pa.array(
                map(encode_logits, _extract_features(batch["text"])), pa.binary()
            )
            yield batch.select(["label", "rank"]).append_column(
                "logits", logits
            ).drop_null()

    scored = sample.mapInArrow(
        score_batches, "label string, rank int, logits binary"
    ).toArrow()
    scored = scored.sort_by([("label", "ascending"), ("rank", "ascending")])
    logits = np.frombuffer(b"".join(scored["logits"].to_pylist()), np.float32)
    labels = pc.index_in(scored["label"], pa.array(model.languages)).to_numpy()
    return logits.reshape(len(labels), -1), labels


def _calibrated(
    model: LanguageModel, logits: np.ndarray, truth: np.ndarray, precision: float
) -> LanguageModel:
    # As in Platt scaling, smooth the targets to allow for one more error than was observed.
    targets = np.eye(logits.shape[1])[truth] + 1 / logits.size
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    temperature = float(_TEMPERATURES[np.argmin(losses)])

    scores = _softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-scores)
    n_correct = np.cumsum((logits.argmax(axis=1) == truth)[descending_order])
    thresholds = scores[descending_order][
        n_correct >= precision * np.arange(1, len(scores) + 1)
    ]
    return replace(
        model, temperature=temperature, min_score=float(thresholds.min(initial=1.0))
    )
