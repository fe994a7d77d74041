"""Corpus storage in blocks of a few megabytes, for operators that make several passes over the text.

Blocks are stored as a bucketed table in the shared directory. Intermediate results are shuffled to
the block they belong to, so the texts themselves are never shuffled, and a task retried after an
executor failure reads exactly the same block as the original attempt.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilog.llm.arrays import RaggedArray, ragged_from_strings
from vigilog.llm.block_files import generate_block_ids
from vigilog.llm.documents import (
    estimate_row_bytes,
    with_result_columns,
    make_working_copy,
)
from vigilog.workspace import new_scratch_path

BLOCK_BYTES_SETTING = "spark.vigilog.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20
# Sentinel that replaces a null ID when ordering documents.
MAX_ID = 2**63 - 1

_BUCKET_LIMIT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
_GROUPS_PER_BATCH = 256
_ROWS_PER_BATCH = 512

# Task output: a mapping of column names to values, or a list of rows.
Columns = Mapping[str, Any] | list[dict[str, Any]]


class Block(NamedTuple):
    """The documents in one block, sorted by ``doc_id`` and then ``row``."""

    number: int
    rows: pa.Table
    texts: RaggedArray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        return cls(rows["block"][0].as_py(), rows, ragged_from_strings(rows["text"]))

    def ids_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the ID of the document at each byte offset in the block."""
        ids = self.rows["doc_id"].cast(pa.int64()).fill_null(MAX_ID).to_numpy()
        return ids[np.searchsorted(self.texts.bounds, offsets, "right") - 1]


@dataclass(frozen=True)
class Corpus:
    """A persisted working copy of ``docs``, with a unique ``row`` ID and a ``block`` ID per row."""

    docs: DataFrame
    rows: DataFrame
    n_bytes: int
    n_blocks: int
    block_bytes: int

    @classmethod
    def save(cls, docs: DataFrame, **input_columns: Column) -> Corpus:
        """Split each partition of ``docs`` into ``spark.vigilog.blockBytes`` blocks and save them."""
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        n_buckets = min(
            int(docs.sparkSession.conf.get(key)) for key in _BUCKET_LIMIT_SETTINGS
        )
        rows = make_working_copy(docs, **input_columns).withColumn(
            "row", F.monotonically_increasing_id()
        )
        schema = StructType(
            [*rows.schema, *StructType.fromDDL("weight long, block long")]
        )
        with_block_ids = rows.mapInArrow(
            partial(_assign_blocks, block_bytes, n_buckets), schema
        )
        bucketed = _save_bucketed_by_block(with_block_ids, n_buckets)
        n_bytes, n_blocks = bucketed.agg(
            F.sum("weight"), F.count_distinct("block")
        ).first()
        return cls(docs, bucketed, n_bytes or 0, n_blocks, block_bytes)

    def n_shards(self, blocks_per_shard: float) -> int:
        """Return enough shards for at most ``blocks_per_shard`` each, and at least one per core."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            n_cores, math.ceil(self.n_bytes / self.block_bytes / blocks_per_shard)
        )

    def per_block(
        self,
        function: Callable[..., Columns],
        schema: str,
        findings: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``function`` to each block, cogrouped with its ``findings`` if given."""
        projected = self.rows.select(
            [name for name in self.rows.columns if "passed_" not in name]
        )
        return apply_per_group(
            "block", partial(_apply_to_block, function), schema, projected, findings
        )

    def attach(self, findings: DataFrame) -> DataFrame:
        """Left join ``findings`` to the documents on ``block`` and ``row``."""
        result_ddl = findings.drop("block", "row").schema.toNullable().toDDL()
        return self.annotate(_sort_in_block_order, result_ddl, findings)

    def annotate(
        self,
        function: Callable[[Block, pa.Table], Columns],
        result_ddl: str,
        findings: DataFrame,
    ) -> DataFrame:
        """Apply ``function`` to each block and append its ``result_ddl`` columns to the documents."""
        result_schema = StructType.fromDDL(result_ddl)
        schema = StructType([*self.rows.schema, *result_schema])
        rows = apply_per_group(
            "block",
            partial(_append_block_columns, function),
            schema,
            self.rows,
            findings,
        )
        return with_result_columns(self.docs, rows, result_schema.names)


def apply_per_group(
    key: str,
    function: Callable[..., Columns],
    schema: StructType | str,
    rows: DataFrame,
    other_rows: DataFrame | None = None,
) -> DataFrame:
    """Apply ``function`` to each ``key`` group as Arrow tables, cogrouping any ``other_rows``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    to_table = partial(_to_result_table, to_arrow_schema(schema))
    if other_rows is None:
        return rows.groupBy(key).applyInArrow(
            lambda group: to_table(function(group)), schema
        )
    cogrouped = rows.groupBy(key).cogroup(other_rows.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: to_table(function(left, right)), schema
    )


def flat_map_rows(
    rows: DataFrame, function: Callable[..., Iterable[dict[str, Any]]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over rows that each hold a whole group, passing columns as kwargs."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_BATCH):
                groups = batch.slice(start, _GROUPS_PER_BATCH).to_pylist()
                output_rows = [row for group in groups for row in function(**group)]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _to_result_table(schema: pa.Schema, columns: Columns) -> pa.Table:
    """Build a group's result table in small batches and release unused Arrow memory to the OS."""
    build_table = (
        pa.Table.from_pylist if isinstance(columns, list) else pa.Table.from_pydict
    )
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(
        build_table(columns, schema).to_batches(_ROWS_PER_BATCH), schema
    )


def _apply_to_block(
    function: Callable[..., Columns], rows: pa.Table, *findings: pa.Table
) -> Columns:
    return function(Block.of(rows), *findings)


def _append_block_columns(
    function: Callable[..., Columns], rows: pa.Table, findings: pa.Table
) -> Columns:
    block = Block.of(rows)
    return {
        **dict(zip(rows.column_names, block.rows.columns)),
        **function(block, findings),
    }


def _sort_in_block_order(block: Block, findings: pa.Table) -> Columns:
    indices = pc.index_in(block.rows["row"], findings["row"])
    ordered = findings.take(indices).drop_columns(["block", "row"])
    return dict(zip(ordered.column_names, ordered.columns))


def _assign_blocks(
    block_bytes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign block IDs from the partition's first row ID, avoiding collisions across partitions."""
    id_generator, block_ids, n_bytes = None, [], 0
    for batch in batches:
        if id_generator is None:
            id_generator = generate_block_ids(batch["row"][0].as_py(), n_buckets)
        row_bytes = estimate_row_bytes(batch)
        block_indices = (n_bytes + np.cumsum(row_bytes) - row_bytes) // block_bytes
        block_ids += islice(id_generator, block_indices[-1] + 1 - len(block_ids))
        row_block_ids = np.take(block_ids, block_indices)
        n_bytes += int(row_bytes.sum())
        yield batch.append_column("weight", pa.array(row_bytes)).append_column(
            "block", pa.array(row_block_ids)
        )


def _save_bucketed_by_block(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Save ``rows`` bucketed by block via a short-lived catalog table, which bucketing requires."""
    spark = rows.sparkSession
    table_name = f"vigilog_blocks_{uuid.uuid4().hex}"
    rows.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_path(spark, "blocks"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
