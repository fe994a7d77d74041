"""Read and parse gazetteer dumps: TSV files with no header, quoting or escaping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog import schemas
from vigilog.functions.parsing import parse_as
from vigilog.relational.columns import compute_once


@dataclass(frozen=True)
class DumpLayout:
    """Maps each column of ``schema`` to its zero-based position among a line's ``n_fields`` fields.

    The first column is the key; a line without it is invalid.
    """

    schema: StructType
    positions: tuple[int, ...]
    n_fields: int


LAYOUTS = {
    "places": DumpLayout(schemas.PLACES, positions=(0, 1, 4, 5, 10, 14), n_fields=19),
    "regions": DumpLayout(schemas.ADMIN_REGIONS, positions=(0, 1, 2, 3), n_fields=4),
    "aliases": DumpLayout(schemas.ALTERNATE_NAMES, positions=(1, 3, 7), n_fields=10),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file or directory into a single ``line`` column."""
    return spark.read.schema("line string").text(path)


def parse_lines(lines_df: DataFrame, layout: DumpLayout) -> DataFrame:
    """Parse each non-empty ``line`` into the layout's typed columns, setting ``reason`` if invalid.

    Empty fields and unparseable numbers become null. Other strings are preserved verbatim,
    including a place named ``NA`` and the region code ``07``.
    """
    fields = F.col("_fields")
    parsed_cols = {
        field.name: parse_as(
            F.nullif(F.get(fields, position), F.lit("")), field.dataType
        )
        for field, position in zip(layout.schema, layout.positions, strict=True)
    }
    key_col = layout.schema.names[0]
    reject_reason = (
        F.when(F.size(fields) < layout.n_fields, "too_few_fields")
        .when(F.size(fields) > layout.n_fields, "too_many_fields")
        .when(F.col(key_col).isNull(), f"no_{key_col}")
    )
    return (
        lines_df.where(F.col("line") != "")
        .transform(compute_once, _fields=F.split("line", "\t"))
        .transform(compute_once, **parsed_cols)
        .withColumn("reason", reject_reason)
        .drop("_fields")
    )
