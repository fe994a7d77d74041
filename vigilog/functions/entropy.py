"""Character-level Shannon entropy for string columns.

Spark has no per-row histogram function. Exploding the characters would shuffle dozens of rows per
record, and Spark's array functions are interpreted, so counting uses NumPy on Arrow batches.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_POINT_BITS = 21


def character_entropy(text: Column) -> Column:
    """Return a struct of ``n_symbols`` (the distinct code point count) and ``entropy`` in bits.

    Both fields are zero for an empty string and null for null input.
    """
    return F.arrow_udf(_entropy_of_batch, "n_symbols int, entropy double")(text)


def _entropy_of_batch(texts: pa.Array) -> pa.Array:
    filled_texts = texts.fill_null("")
    lengths = pc.utf8_length(filled_texts).to_numpy()
    code_points = np.frombuffer(
        "".join(filled_texts.to_pylist()).encode("utf-32-le"), dtype="<u4"
    )

    # Pack (row, code point) into one key so a single sort computes every histogram in the batch.
    row_keys = np.arange(len(texts), dtype=np.int64) << _CODE_POINT_BITS
    unique_keys, counts = np.unique(
        np.repeat(row_keys, lengths) | code_points, return_counts=True
    )
    row_indices = unique_keys >> _CODE_POINT_BITS
    probs = counts / lengths[row_indices]

    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    n_symbols = np.bincount(row_indices, minlength=len(texts))
    entropy = np.bincount(
        row_indices, weights=-probs * np.log2(probs), minlength=len(texts)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(n_symbols, pa.int32(), null_mask),
            pa.array(entropy, pa.float64(), null_mask),
        ],
        names=["n_symbols", "entropy"],
    )
