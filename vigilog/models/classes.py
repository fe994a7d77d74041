"""Label encoding and prediction helpers for MLlib classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values


def class_label(input_col: str, classes: Sequence[str], output_col: str) -> Column:
    """Encode ``input_col`` as its index in ``classes`` (null if absent), named ``output_col``.

    The column metadata lists every class, so the model includes those missing from training data.
    """
    class_indices = {value: float(index) for index, value in enumerate(classes)}
    metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    return map_values(F.col(input_col), class_indices).alias(
        output_col, metadata=metadata
    )


def with_probabilities(df: DataFrame, model: Model) -> DataFrame:
    """Add a ``probabilities`` array column, ordered by class index."""
    scored_df = model.transform(
        df, {model.rawPredictionCol: "", model.predictionCol: ""}
    )
    return scored_df.withColumn("probabilities", vector_to_array(F.col("probability")))


def with_prediction(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add the predicted class index as ``output_col``."""
    params = {
        model.rawPredictionCol: "",
        model.probabilityCol: "",
        model.predictionCol: output_col,
    }
    return model.transform(df, params)
