"""Helpers for adding result columns to a document DataFrame while preserving its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog.llm.arrays import iter_runs

Kernel = Callable[[pa.Array], Sequence[pa.Array]]

_ROW_OVERHEAD_BYTES = 32
_SLICE_BYTES = 2**20


def make_working_copy(docs: DataFrame, **inputs: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``inputs``, giving all other columns positional aliases."""
    df = docs.select("*", *inputs.values()).toDF(
        *_get_working_column_names(docs), *inputs
    )
    void_casts = {
        name: F.col(name).cast("string") for name, dtype in df.dtypes if dtype == "void"
    }
    return df.withColumns(
        {**void_casts, "text": F.make_valid_utf8(F.col("text").cast("string"))}
    )


def with_result_columns(
    docs: DataFrame, working_df: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    """Restore the columns of ``docs`` from its working copy and append ``result_cols``."""
    passthrough_cols = [
        F.col(working_name).alias(name)
        for working_name, name in zip(_get_working_column_names(docs), docs.columns)
        if name.lower() not in result_cols
    ]
    return working_df.select(*passthrough_cols, *result_cols)


def _get_working_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"passed_{position}"
        for position, name in enumerate(docs.columns)
    ]


def annotate(
    docs: DataFrame, result_ddl: str, kernel_factory: Callable[[], Kernel]
) -> DataFrame:
    """Add the columns declared in ``result_ddl`` by applying a kernel to the ``text`` column.

    Each task creates one kernel and calls it on batches of about 1 MiB of text. Nulls are passed
    as empty strings.
    """
    working_df = make_working_copy(docs)
    result_schema = StructType.fromDDL(result_ddl)
    output_cols = [*working_df.columns, *result_schema.names]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in split_batches_by_size(batches):
            result_arrays = kernel(batch["text"].fill_null(""))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *result_arrays], output_cols
            )

    return with_result_columns(
        docs,
        working_df.mapInArrow(
            apply_kernel, StructType([*working_df.schema, *result_schema])
        ),
        result_schema.names,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size so that per-character processing fits in memory."""
    for batch in batches:
        for _, row_slice in iter_runs(
            np.cumsum(estimate_row_bytes(batch)) // _SLICE_BYTES
        ):
            yield batch[row_slice]


def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's text size in bytes, plus a fixed overhead to account for empty rows."""
    lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    return lengths.astype(np.int64) + _ROW_OVERHEAD_BYTES
