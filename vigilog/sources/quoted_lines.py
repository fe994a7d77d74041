"""Assemble the lines of large CSV files into records within the tasks that read them.

A line with an odd number of quotes (an *odd-quote line*) either toggles the state between inside
and outside a quoted field (``flips``), or resets it to outside. A *span* runs from a line that opens
a quoted field through the next odd-quote line.

A task reading a block from the middle of a file cannot tell whether it starts inside a span. The
first pass therefore summarizes each block as one row, and a window over those rows finds the spans
that cross block boundaries. With their lines excluded, every block starts and ends outside a span,
so the second pass can merge the remaining spans locally. Only cross-block spans are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilog.relational.columns import explode_variants
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes buffered at each end of a block in the first pass. Only longer span fragments are re-read.
EDGE_BYTES = 2**18

_BLOCK = ["file_path", "block"]
_RECORD = [*_BLOCK, "line", "text", "unclosed"]
_SURVEY = (
    "file_path string, block long, settles boolean, flips boolean, first_odd long, last_odd long, "
    "head struct<n_bytes: long, text: binary>, tail struct<n_bytes: long, text: binary>, "
    "first_filled struct<line: long, text: binary, flips: boolean>"
)


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one summary row per block of a scan.

    ``lines`` has ``file_path``, ``block``, an increasing ``line``, ``text`` and ``flips``. Each
    summary contains:

    - ``settles``: whether any line resets the quote state.
    - ``flips``: whether the lines after the last reset (all lines, if none) toggle the state.
    - ``head``: the lines through ``first_odd``, and ``tail``: the lines from ``last_odd`` onward.
    - ``first_filled``: the first non-empty line.
    """
    summarize = partial(
        _summarize_partition, to_arrow_schema(StructType.fromDDL(_SURVEY)), EDGE_BYTES
    )
    return materialize(lines.mapInArrow(summarize, _SURVEY))


def assemble_records(
    lines: DataFrame, blocks_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Return each record's ``text`` with the ``file_path``, ``block`` and ``line`` where it starts.

    Lines of an unterminated or oversized span are left unmerged and flagged as ``unclosed``.
    """
    fragments_df = materialize(_find_cross_block_spans(blocks_df, max_record_bytes))
    range_lookup = LookupTable.measured(
        fragments_df.withColumn("is_kept", F.isnotnull("text")).drop("text")
    )
    tagged_df = range_lookup.attach(
        lines, _BLOCK, where=F.col("line").between(F.col("low"), F.col("high"))
    )
    if not range_lookup.fits_broadcast:
        tagged_df = tagged_df.repartition(*_BLOCK).sortWithinPartitions("line")

    in_block_df = tagged_df.where("unclosed IS NOT FALSE").withColumn(
        "flips", F.when(F.col("unclosed").isNull(), F.col("flips"))
    )
    in_block_df = in_block_df.fillna({"unclosed": False}).select(*_RECORD, "flips")
    records_df = in_block_df.mapInArrow(
        partial(_merge_quoted_spans, max_record_bytes), in_block_df.drop("flips").schema
    )

    cross_block_df = fragments_df.where(~F.col("unclosed")).withColumnRenamed(
        "low", "line"
    )
    n_fragments, n_buffered = cross_block_df.agg(F.count("*"), F.count("text")).first()
    if not n_fragments:
        return records_df
    pieces = cross_block_df.dropna(subset="text").select("span", *_RECORD)
    if n_buffered < n_fragments:
        pieces = pieces.union(
            tagged_df.where("NOT unclosed AND NOT is_kept").select(pieces.columns)
        )
    return records_df.unionByName(_assemble(pieces))


def _find_cross_block_spans(blocks_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return each block's line ranges (``low`` to ``high``) whose span crosses a block boundary.

    A ``span`` is identified by its starting block. The windows hold only one or two rows per block.
    """
    file_window = Window.partitionBy("file_path").orderBy("block")
    since_reset_window = Window.partitionBy("file_path", "n_settled").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_odd_quote_line = F.col("last_odd").isNotNull()
    states_df = (
        blocks_df.withColumn("n_settled", F.count_if("settles").over(file_window))
        .withColumn("ends_open", F.count_if("flips").over(since_reset_window) % 2 == 1)
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn(
            "opened_in",
            F.max(F.when(has_odd_quote_line, F.col("block"))).over(preceding_window),
        )
    )
    min_line = F.lit(0).cast("long")
    max_line = F.lit(2**63 - 1)
    head = {
        "span": F.when(F.col("starts_open"), F.col("opened_in")),
        "low": min_line,
        "high": F.coalesce("first_odd", max_line),
        "closes": has_odd_quote_line,
        "part": F.col("head"),
    }
    tail = {
        "span": F.when(F.col("ends_open") & has_odd_quote_line, F.col("block")),
        "low": F.col("last_odd"),
        "high": max_line,
        "closes": False,
        "part": F.col("tail"),
    }
    span_window = Window.partitionBy("file_path", "span")
    within_limit = F.sum("part.n_bytes").over(span_window) - 1 <= max_record_bytes
    unclosed = ~(F.bool_or("closes").over(span_window) & within_limit)
    fragments_df = states_df.select(*_BLOCK, explode_variants([head, tail])).dropna(
        subset="span"
    )
    return fragments_df.select(
        *_BLOCK, "span", "low", "high", "part.text", unclosed.alias("unclosed")
    )


def _assemble(pieces: DataFrame) -> DataFrame:
    fragment = F.struct("block", "line", F.col("text").cast("string").alias("text"))
    sorted_fragments = F.col("in_order")
    return (
        pieces.groupBy("file_path", "span")
        .agg(F.sort_array(F.collect_list(fragment)).alias("in_order"))
        .select(
            "file_path",
            F.col("span").alias("block"),
            sorted_fragments[0]["line"].alias("line"),
            F.array_join(sorted_fragments["text"], "\n").cast("binary").alias("text"),
            F.lit(False).alias("unclosed"),
        )
    )


@dataclass
class _BoundaryBuffer:
    """Buffers consecutive lines up to ``limit`` bytes and tracks their size, including newlines."""

    limit: int
    n_bytes: int = 0
    texts: list[bytes] = field(default_factory=list)

    def extend(self, lines: pa.RecordBatch) -> None:
        self.n_bytes += int(_line_sizes(lines).sum())
        if self.n_bytes <= self.limit:
            self.texts += lines["text"].to_pylist()

    def as_struct(self) -> dict:
        text = b"\n".join(self.texts) if self.n_bytes <= self.limit else None
        return {"n_bytes": self.n_bytes, "text": text}


def _line_sizes(lines: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(lines["text"]).to_numpy().astype(np.int64) + 1


def _odd_quote_indices(lines: pa.RecordBatch) -> list[int]:
    return np.flatnonzero(lines["flips"].is_valid().to_numpy(False)).tolist()


def _ends_inside_quotes(
    lines: pa.RecordBatch, starts_in_quotes: bool = False
) -> np.ndarray:
    """Return whether each line ends inside a span, i.e. the toggle count since the last reset is odd."""
    n_toggles = starts_in_quotes + np.cumsum(
        lines["flips"].fill_null(False).to_numpy(False)
    )
    is_reset = ~lines["flips"].fill_null(True).to_numpy(False)
    return (n_toggles - np.maximum.accumulate(n_toggles * is_reset)) % 2 == 1


def _summarize_partition(
    schema: pa.Schema, edge_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_changed = pc.or_(
                *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _BLOCK)
            )
            offsets = [
                0,
                *(np.flatnonzero(block_changed.to_numpy(False)) + 1),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(offsets))

    for key, block_batches in groupby(
        split_by_block(), lambda batch: batch[:1].select(_BLOCK).to_pylist()[0]
    ):
        yield pa.RecordBatch.from_pylist(
            [key | _summarize_block(block_batches, edge_bytes)], schema
        )


def _summarize_block(batches: Iterable[pa.RecordBatch], edge_bytes: int) -> dict:
    summary = {"settles": False, "flips": False}
    head = current = _BoundaryBuffer(edge_bytes)
    for lines in batches:
        if "first_filled" not in summary:
            is_empty = pc.is_in(
                lines["text"], pa.array([b"", b"\r"], lines["text"].type)
            )
            for line in lines.filter(pc.invert(is_empty))[:1].to_pylist():
                summary["first_filled"] = line
        odd_quote_indices = _odd_quote_indices(lines)
        if not odd_quote_indices:
            current.extend(lines)
            continue
        if current is head:
            head.extend(lines[: odd_quote_indices[0] + 1])
            summary["first_odd"] = lines["line"][odd_quote_indices[0]].as_py()
        current = _BoundaryBuffer(edge_bytes)
        current.extend(lines[odd_quote_indices[-1] :])
        summary["last_odd"] = lines["line"][odd_quote_indices[-1]].as_py()
        summary["settles"] |= lines["flips"].false_count > 0
        summary["flips"] = bool(_ends_inside_quotes(lines, summary["flips"])[-1])
    return summary | {"head": head.as_struct(), "tail": current.as_struct()}


def _merge_quoted_spans(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge lines into records, buffering at most one record. All input spans must be closed."""
    pending, pending_bytes = [], 0
    for lines in batches:
        if pending_bytes:
            odd_quote_indices = _odd_quote_indices(lines)
            pending.append(
                lines[: odd_quote_indices[0] + 1] if odd_quote_indices else lines
            )
            pending_bytes += _line_sizes(pending[-1]).sum()
            lines = lines[len(pending[-1]) :]
            if pending_bytes - 1 > max_bytes:
                yield from map(_to_unclosed_records, pending)
                pending = []
            if not odd_quote_indices:
                continue
            if pending:
                (span,) = pa.Table.from_batches(pending).combine_chunks().to_batches()
                yield _records(span, np.array([len(span)]), max_bytes)
        end_offsets = np.flatnonzero(~_ends_inside_quotes(lines)) + 1
        n_closed_lines = end_offsets.max(initial=0)
        if n_closed_lines:
            yield _records(lines[:n_closed_lines], end_offsets, max_bytes)
        pending = [lines[n_closed_lines:]]
        pending_bytes = _line_sizes(pending[0]).sum()


def _to_unclosed_records(lines: pa.RecordBatch) -> pa.RecordBatch:
    columns = [*lines.select(_RECORD[:-1]).columns, pa.repeat(True, len(lines))]
    return pa.RecordBatch.from_arrays(columns, _RECORD)


def _records(
    lines: pa.RecordBatch, end_offsets: np.ndarray, max_bytes: int
) -> pa.RecordBatch:
    """Merge lines into records ending at ``end_offsets``; spans over ``max_bytes`` stay unmerged."""
    n_lines = np.diff(end_offsets, prepend=0)
    too_long = (
        np.diff(np.cumsum(_line_sizes(lines))[end_offsets - 1], prepend=0) - 1
        > max_bytes
    )
    unclosed = np.repeat(too_long & (n_lines > 1), n_lines) | lines[
        "unclosed"
    ].to_numpy(False)
    start_offsets = np.union1d(end_offsets - n_lines, np.flatnonzero(unclosed))
    grouped = pa.ListArray.from_arrays(
        np.r_[start_offsets, len(lines)].astype(np.int32), lines["text"]
    )
    texts = pc.binary_join(grouped, pa.scalar(b"\n", lines["text"].type))
    first_lines = lines.select([*_BLOCK, "line"]).take(start_offsets)
    return pa.RecordBatch.from_arrays(
        [*first_lines.columns, texts, pa.array(unclosed[start_offsets])], _RECORD
    )
