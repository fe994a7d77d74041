"""A binary Latin language classifier trained on labelled payload texts.

Features are the relative frequencies of word suffixes. Latin is inflected, so a few suffixes cover
most of its words, including those missing from the samples and lexicon.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.models.classes import class_label, with_probabilities
from vigilog.operators.payloads import LATIN, NOT_LATIN
from vigilog.workspace import cached

_WORD_SUFFIX_PATTERN = r"\p{L}{1,2}(?!\p{L})"
_N_FEATURES = 2**12
_CLASSES = (NOT_LATIN, LATIN)


def build_scoring_input(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Union samples and payloads as ``origin``, ``item_id``, ``subset``, ``label``, ``text``.

    Every fifth labelled sample is held out as ``test``; unlabelled texts are only scored.
    """
    split = F.when(F.col("sample_id") % 5 == 0, "test").otherwise("train")
    subset = F.when(F.col("label").isin(LATIN, NOT_LATIN), split).otherwise("score")
    sample_texts = samples.select(F.lit("sample"), "sample_id", subset, "label", "text")
    payload_texts = log.select(
        F.lit("log"), "row_id", F.lit("score"), F.lit(None), "payload"
    )
    return sample_texts.union(payload_texts).toDF(
        "origin", "item_id", "subset", "label", "text"
    )


def _with_features(df: DataFrame) -> DataFrame:
    suffixes = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_SUFFIX_PATTERN), 0
    )
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, inputCol="endings", outputCol="counts"
    )
    counts_df = hashing_tf.transform(df.withColumn("endings", suffixes))
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(
        counts_df
    )


def train(df: DataFrame) -> Model | None:
    """Fit the classifier on the non-empty ``train`` texts, or return None if there are none."""
    valid_df = df.where((F.col("subset") == "train") & (F.col("text") != ""))
    target = class_label("label", _CLASSES, "target")
    # The binomial family would treat any single-class training set as Latin.
    estimator = LogisticRegression(
        family="multinomial",
        labelCol="target",
        regParam=1e-4,
        standardization=False,
        maxIter=15,
        tol=1e-4,
    )
    with cached(_with_features(valid_df).select(target, "features")) as train_df:
        return None if train_df.isEmpty() else estimator.fit(train_df)


def score(df: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``text`` with ``p_latin`` and ``predicted``. Null and empty texts score 0."""
    scored_df, p_latin = df, F.lit(0.0)
    if model is not None:
        scored_df = with_probabilities(_with_features(df), model)
        probability = F.col("probabilities")[_CLASSES.index(LATIN)]
        p_latin = F.when(F.col("text") != "", probability).otherwise(0.0)
    predicted = F.when(F.col("p_latin") > 0.5, LATIN).otherwise(NOT_LATIN)
    keep_cols = [name for name in df.columns if name != "text"]
    return scored_df.select(*keep_cols, p_latin.alias("p_latin")).withColumn(
        "predicted", predicted
    )
