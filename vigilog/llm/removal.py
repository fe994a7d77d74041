"""Remove byte ranges from the texts in a block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilog.llm.arrays import merge_ranges, iter_runs
from vigilog.llm.blocks import Block, Columns

REMOVAL_RESULT_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"


def remove_ranges(block: Block, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Remove byte ranges from a block and return the ``REMOVAL_RESULT_SCHEMA`` columns.

    Ranges may overlap but must not cross text boundaries.
    """
    # Leave a one-position gap between texts so adjacent ranges in different texts are not merged.
    text_offsets = block.texts.bounds + np.arange(len(block.texts.bounds))
    doc_indices = np.searchsorted(block.texts.bounds, starts, "right") - 1
    starts, ends = merge_ranges(starts + doc_indices, ends + doc_indices)
    span_bounds = np.searchsorted(starts, text_offsets).astype(np.int32)
    doc_indices = np.searchsorted(text_offsets, starts, "right") - 1
    starts, ends = starts - text_offsets[doc_indices], ends - text_offsets[doc_indices]

    kept_bytes = block.texts.to_binary().to_pylist()
    kept_texts = block.rows["text"].cast(pa.binary()).to_pylist()
    for row, span_slice in iter_runs(doc_indices):
        text = kept_bytes[row]
        chunks = [
            text[start:end]
            for start, end in zip([0, *ends[span_slice]], [*starts[span_slice], None])
        ]
        kept_bytes[row] = b"".join(chunks)
        kept_texts[row] = "".join(chunk.decode(errors="ignore") for chunk in chunks)

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
        "kept_bytes": kept_bytes,
        "kept_text": kept_texts,
    }


def removal_summary_columns() -> list[Column]:
    """Return the ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` expressions.

    They are derived from ``text`` and the ``REMOVAL_RESULT_SCHEMA`` columns.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return [
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    ]
