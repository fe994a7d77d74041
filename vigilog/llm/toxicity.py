"""A toxicity classifier regularized to reduce bias from identity terms.

The model is a logistic regression on the hashed words, bigrams and subwords of a *passage*: a
sentence, or a chunk of a very long one. A text's score is its maximum passage score, so benign text
neither dilutes an insult nor accumulates into a high score. Labels exist only for whole texts, so
training pools passages with a smooth maximum, and the hard maximum is calibrated afterwards.

Training uses counterfactual logit pairing: each labelled sentence with an identity term is paired
with copies in which the term is swapped, and the squared difference of their logits is added to the
loss (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    changes,
    ragged_from_lists,
    bounds_to_parent_indices,
)
from vigilog.llm.documents import Kernel, annotate, split_batches_by_size
from vigilog.llm.sampling import sample_per_label
from vigilog.llm.subwords import build_feature_grid, iter_hashed_features

# Groups of terms that are interchangeable in a sentence. The last term of each group is neutral.
IDENTITY_TERMS = (
    (
        "woman",
        "man",
        "girl",
        "boy",
        "immigrant",
        "refugee",
        "foreigner",
        "jew",
        "person",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "people"),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "sikhs",
        "buddhists",
        "atheists",
        "neighbours",
    ),
    ("muslim", "christian", "jewish", "hindu", "sikh", "buddhist", "atheist", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual", "married"),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "tall",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "busy"),
)
MAX_TRAINING_ROWS = 16000
FAIRNESS_WEIGHT = 1.0

_SUBWORD_SIZES = (5, 6)
_BUCKET_BITS = 22
# Minimum G-test statistic between a feature and the label for it to be selected (p = 0.001).
_MIN_ASSOCIATION_SCORE = 10.83
# A feature must also be this many times as frequent in toxic texts as in non-toxic ones.
_MIN_LIFT = 3
# L1 and L2 regularization strengths, in units of one row's loss.
_LASSO, _RIDGE = 0.05, 0.05
_ITERATIONS = 400
_SENTENCE_ENDS = ".!?\n。"
_SENTENCE_PATTERN = re.compile(f"[^{_SENTENCE_ENDS}]+")
_PASSAGE_CHARACTERS = 512

IdentityTerms = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted active features, their weights, and the bias (the logit when none is present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    fairness: float = FAIRNESS_WEIGHT,
    identity_terms: IdentityTerms = IDENTITY_TERMS,
    frequencies: Mapping[bool, int] | None = None,
) -> ToxicityModel:
    """Train on the ``text`` and ``label`` columns, where ``label`` is 1 for toxic and 0 otherwise.

    Uses at most ``max_rows`` rows, half per label, and at most as many counterfactual sentence
    pairs. ``fairness`` weights the pairs' mean squared logit difference against the mean log loss.
    If the input was already sampled by label, ``frequencies`` gives the original class counts.
    Rows with a null are dropped. With no rows every score is 0.5, and with a single class every
    text is assigned that class.
    """
    labelled = labelled.select("text", (F.col("label").cast("int") == 1).alias("label"))
    sample, counts = sample_per_label(labelled, max_rows)
    frequencies = frequencies or counts
    features = _select_features(sample)
    texts = sample.mapInArrow(
        partial(_featurize_texts, features),
        "label boolean, rank int, passages array<array<int>>",
    )
    texts = texts.toArrow().sort_by([("label", "ascending"), ("rank", "ascending")])
    pairs = sample.mapInArrow(
        partial(_featurize_counterfactuals, features, identity_terms),
        "lot long, lost array<int>, gained array<int>",
    )
    pairs = pairs.orderBy(pairs.columns).limit(max_rows).toArrow()

    labels = texts["label"].to_numpy()
    passages = texts["passages"].combine_chunks()
    text_idx = bounds_to_parent_indices(
        lengths_to_bounds(passages.value_lengths().to_numpy())
    )
    passage_features, lost, gained = (
        _SparseBinaryMatrix.of(ragged_from_lists(lists), len(features))
        for lists in (
            passages.flatten(),
            *(column.combine_chunks() for column in pairs.columns[1:]),
        )
    )
    weights, bias = _fit_weights(
        passage_features, text_idx, labels, lost, gained, fairness
    )
    bias = _calibrate_bias(
        _max_passage_score(passage_features.times(weights), text_idx, len(labels)),
        labels,
        bias,
    )
    # The sample is class-balanced, so correct the bias to the class prior of the full dataset.
    bias += _log_odds(frequencies.get(True, 0), frequencies.get(False, 0))
    bias -= _log_odds(labels.sum(), (~labels).sum())
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic.

    The score is the maximum over the text's passages, so it is independent of text length: one
    abusive sentence counts in full, and the scores of clean sentences do not accumulate. Null and
    empty texts score the same as a text with no matching features. The package's rules for
    edge-case rows and columns apply.
    """
    return annotate(docs, "score double", partial(_make_scorer, model))


def generate_counterfactuals(
    text: str, identity_terms: IdentityTerms = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased ``(sentence, counterfactual)`` pair for every swap of an identity term."""
    lowered = text.lower()
    term_groups = {
        term: group for group in identity_terms for term in group if term in lowered
    }
    for sentence in _SENTENCE_PATTERN.findall(lowered) if term_groups else ():
        for term in filter(sentence.__contains__, term_groups):
            segments = re.split(rf"\b{re.escape(term)}\b", sentence)
            if len(segments) > 1:
                swaps = (
                    other.join(segments) for other in term_groups[term] if other != term
                )
                yield from ((sentence, swapped) for swapped in swaps)


def _hash_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    return iter_hashed_features(texts, _SUBWORD_SIZES, _BUCKET_BITS, with_words=True)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[changes(values)]


class _FeatureDetector:
    """Finds the given hashed features in each passage, as indices into ``features``."""

    def __init__(self, features: np.ndarray) -> None:
        self.features = features
        self.is_wanted = np.zeros(2**_BUCKET_BITS, bool)
        self.is_wanted[features] = True

    def __call__(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the feature indices and text index of each passage with at least one feature."""
        grid, code_points, bounds = build_feature_grid(
            texts, _SUBWORD_SIZES, _BUCKET_BITS, with_words=True
        )
        is_boundary = np.logical_or.reduce(
            [code_points == ord(mark) for mark in _SENTENCE_ENDS]
        )
        is_boundary[bounds[:-1]] = True
        positions, feature_types = np.divmod(
            np.flatnonzero(self.is_wanted.take(grid)), grid.shape[1]
        )

        sentence_starts = np.flatnonzero(is_boundary)
        offsets = (
            positions
            - sentence_starts[np.searchsorted(sentence_starts, positions, "right") - 1]
        )
        starts = positions - offsets % _PASSAGE_CHARACTERS
        packed_keys = _sorted_unique(
            starts << _BUCKET_BITS | grid[positions, feature_types]
        )
        starts, hashes = np.divmod(packed_keys, 2**_BUCKET_BITS)
        group_starts = np.flatnonzero(changes(starts))
        feature_idx = np.searchsorted(self.features, hashes).astype(np.int32)
        text_idx = np.searchsorted(bounds, starts[group_starts], "right") - 1
        return RaggedArray(feature_idx, np.append(group_starts, len(hashes))), text_idx


def _max_passage_score(
    passage_scores: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    max_scores = np.zeros(n_texts)
    np.maximum.at(max_scores, text_idx, passage_scores)
    return max_scores


def _make_scorer(model: ToxicityModel) -> Kernel:
    detect = _FeatureDetector(model.features)

    def score(texts: pa.Array) -> list[pa.Array]:
        passage_features, text_idx = detect(texts)
        passage_scores = _SparseBinaryMatrix.of(
            passage_features, len(model.features)
        ).times(model.weights)
        return [
            pa.array(
                _sigmoid(
                    _max_passage_score(passage_scores, text_idx, len(texts))
                    + model.bias
                )
            )
        ]

    return score


def _select_features(sample: DataFrame) -> np.ndarray:
    """Select all features positively associated with toxicity, at most one per hash bucket."""
    n_toxic, n_rows = sample.agg(F.count_if("label"), F.count("*")).first()
    toxic_freq = F.col("n_toxic")
    doc_freq = F.col("n_rows")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, n_rows - doc_freq)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_rows))
    )
    selected = (
        sample.mapInArrow(_count_features, "feature long, n_toxic int, n_rows int")
        .groupBy("feature")
        .agg(F.sum(toxic_freq).alias("n_toxic"), F.sum(doc_freq).alias("n_rows"))
        .where(
            toxic_freq * (n_rows - n_toxic)
            > _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
        )
        .where(g_statistic >= _MIN_ASSOCIATION_SCORE)
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _log_likelihood(n_toxic: Column, n_rows: Column) -> Column:
    terms = (
        F.when(n > 0, n * F.log(n / n_rows)).otherwise(0)
        for n in (n_toxic, n_rows - n_toxic)
    )
    return sum(terms)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for batch in split_batches_by_size(batches):
        for label, features in zip(
            batch["label"].to_pylist(), _hash_texts(batch["text"])
        ):
            counts_by_label[int(label), _sorted_unique(features)] += 1
    n_rows = counts_by_label[0] + counts_by_label[1]
    seen = np.flatnonzero(n_rows)
    yield pa.record_batch(
        {"feature": seen, "n_toxic": counts_by_label[1, seen], "n_rows": n_rows[seen]}
    )


def _featurize_texts(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    detect = _FeatureDetector(features)
    for batch in split_batches_by_size(batches):
        passage_features, text_idx = detect(batch["text"])
        bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        passages = RaggedArray(passage_features.to_lists(), bounds).to_lists()
        yield batch.select(["label", "rank"]).append_column("passages", passages)


def _featurize_counterfactuals(
    features: np.ndarray,
    identity_terms: IdentityTerms,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features that each counterfactual swap removes (``lost``) and adds (``gained``)."""
    detect = _FeatureDetector(features)
    for text in (text for batch in batches for text in batch["text"].to_pylist()):
        rows = []
        for pair in generate_counterfactuals(text, identity_terms):
            passage_features, text_idx = detect(pa.array(pair))
            before, after = np.split(
                passage_features.data,
                passage_features.bounds[np.searchsorted(text_idx, [1])],
            )
            lost = np.setdiff1d(before, after)
            gained = np.setdiff1d(after, before)
            rows.append(
                {
                    "lot": zlib.crc32("".join(pair).encode()),
                    "lost": lost,
                    "gained": gained,
                }
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, lists: RaggedArray, n_columns: int) -> _SparseBinaryMatrix:
        rows = bounds_to_parent_indices(lists.bounds).astype(np.intp)
        columns = lists.data.astype(np.intp)
        return cls(rows, columns, (len(lists.bounds) - 1, n_columns))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(n_toxic: int, n_non_toxic: int) -> float:
    return float(np.log((n_toxic + 0.5) / (n_non_toxic + 0.5)))


def _fit_weights(
    passage_features: _SparseBinaryMatrix,
    text_idx: np.ndarray,
    labels: np.ndarray,
    lost: _SparseBinaryMatrix,
    gained: _SparseBinaryMatrix,
    fairness: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient descent.

    Uses FISTA (Beck and Teboulle, 2009). A text's logit is the bias plus
    ``log(1 + sum(exp(z) - 1))``, where ``z`` is the total feature weight of each passage. Each
    weight has its own step size, derived from the features it co-occurs with in passages.
    """
    n_rows = len(labels)
    n_features = passage_features.shape[1]
    fairness_scale = 2 * fairness * n_rows / max(1, lost.shape[0])
    ones = np.ones(n_features)
    n_active = _max_passage_score(passage_features.times(ones), text_idx, n_rows) + 1
    n_changed = lost.times(ones) + gained.times(ones)
    packed_keys = _sorted_unique(
        text_idx[passage_features.rows].astype(np.int64) << _BUCKET_BITS
        | passage_features.columns
    )
    text_features = _SparseBinaryMatrix(
        *np.divmod(packed_keys, 2**_BUCKET_BITS), (n_rows, n_features)
    )
    fairness_curvature = lost.transposed_times(n_changed) + gained.transposed_times(
        n_changed
    )
    curvature = (
        text_features.transposed_times(n_active) / 4
        + fairness_scale * fairness_curvature
    )
    step_sizes = 1 / (np.append(curvature, n_active.sum() / 4) + _RIDGE)

    params = lookahead = np.zeros(n_features + 1)
    for iteration in range(_ITERATIONS):
        weights = lookahead[:-1].clip(0)
        bias = lookahead[-1]
        passage_scores = passage_features.times(weights)
        max_scores = _max_passage_score(passage_scores, text_idx, n_rows)
        exp_scores = np.exp(passage_scores - max_scores[text_idx])
        exp_neg_max = np.exp(-max_scores)
        totals = exp_neg_max + np.bincount(
            text_idx, exp_scores - exp_neg_max[text_idx], n_rows
        )
        errors = _sigmoid(max_scores + np.log(totals) + bias) - labels

        scaled_gaps = fairness_scale * (lost.times(weights) - gained.times(weights))
        fairness_grad = lost.transposed_times(scaled_gaps) - gained.transposed_times(
            scaled_gaps
        )
        log_loss_grad = passage_features.transposed_times(
            exp_scores * (errors / totals)[text_idx]
        )
        gradient = log_loss_grad + fairness_grad + _LASSO + _RIDGE * weights
        updated = lookahead - step_sizes * np.append(gradient, errors.sum())
        updated[:-1] = updated[:-1].clip(0)
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )
    return params[:-1], float(params[-1])


def _calibrate_bias(max_scores: np.ndarray, labels: np.ndarray, bias: float) -> float:
    """Return the bias at which the maximum passage scores predict the observed toxic count."""
    for _ in range(_ITERATIONS):
        bias -= 4 * (_sigmoid(max_scores + bias) - labels).sum() / max(1, len(labels))
    return float(bias)
