"""Salted joins for two tables that both scale with the corpus and may have skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.relational.lookup import LookupTable

TILE_ROWS = 256


def salted_join(
    rows: DataFrame, other_rows: DataFrame, join_keys: list[str], spread_by: str
) -> DataFrame:
    """Inner join on ``join_keys``, salting hot keys to distribute their work across tasks.

    A hot key's ``rows`` are hashed by ``spread_by`` into salt buckets (tiles) of about
    ``TILE_ROWS`` rows, and its ``other_rows`` are replicated to every bucket. Salting by a key's
    share of the rows is not enough: a key with a tiny share of both sides can still produce most of
    the output.
    """
    tile_counts = rows.groupBy(join_keys).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    )
    hot_keys = LookupTable.stored(tile_counts.where(F.col("n_tiles") > 1))
    if not hot_keys.n_bytes:
        return rows.join(other_rows.hint("merge"), join_keys)
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    salt = F.pmod(F.xxhash64(spread_by), n_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    salted = hot_keys.attach(rows, join_keys, spread_by=[spread_by]).select(
        *rows.columns, salt.alias("tile")
    )
    replicated = hot_keys.attach(
        other_rows, join_keys, spread_by=other_rows.columns
    ).select(*other_rows.columns, all_salts.alias("tile"))
    return salted.join(replicated.hint("merge"), [*join_keys, "tile"]).drop("tile")
