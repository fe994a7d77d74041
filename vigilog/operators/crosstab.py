"""Contingency tables and measures of association between attributes and the attack type."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import (
    create_values_df,
    explode_variants,
    union_by_name,
    total,
)
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ATTACK_TYPES
from vigilog.workspace import materialize_summary

# Standard crosstabs of the encoded log: name -> (row attribute, column attribute).
STANDARD_CROSSTABS = {
    "source_port": ("attack_type", "source_port_ephemeral"),
    "destination_port": ("attack_type", "destination_port_ephemeral"),
    "protocol": ("attack_type", "protocol"),
    "log_source": ("firewall_logs", "log_source_firewall"),
}
SHEET_COLUMNS = 1000

_CELL = ("crosstab", "row_value", "col_value")


def build_percent_crosstabs(
    rows: DataFrame,
    tables: Mapping[str, tuple[str, str]] = STANDARD_CROSSTABS,
    min_count: int = 0,
) -> DataFrame:
    """Build crosstabs in a single scan, with each cell as a percentage of its table's grand total.

    Returns one row per cell, including empty cells. Records with a null key are excluded.

    Two high-cardinality columns, such as addresses, produce far more cells than records. A positive
    ``min_count`` keeps only cells with at least that many records and never generates empty cells.
    Percentages are still relative to the whole table.
    """
    cells = explode_variants(
        {
            "crosstab": name,
            "row_value": F.col(row).cast("string"),
            "col_value": F.col(col).cast("string"),
        }
        for name, (row, col) in tables.items()
    )
    counts = materialize_summary(rows.select(cells).dropna().groupBy(*_CELL).count())

    totals = counts.groupBy("crosstab").agg(F.sum("count").alias("total"))
    n = F.coalesce("count", F.lit(0))
    result_df = (
        counts.where(n >= min_count) if min_count > 0 else _with_empty_cells(counts)
    )
    result_df = result_df.join(
        F.broadcast(totals), "crosstab"
    )  # Broadcasts one row per table
    return result_df.select(
        *_CELL, n.alias("n"), (100 * n / F.col("total")).alias("pct")
    )


def _with_empty_cells(counts: DataFrame) -> DataFrame:
    """Add each table's missing row and column value combinations, with a null ``count``."""
    row_values = counts.select("crosstab", "row_value").distinct()
    col_values = counts.select("crosstab", "col_value").distinct()
    return (
        LookupTable.measured(row_values)
        .attach(col_values, ["crosstab"], "inner", spread_by=["col_value"])
        .join(counts, list(_CELL), "left")
    )


def compute_cell_residuals(rows: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Compare each non-empty crosstab cell with its expected count under independence.

    This identifies notable cells in tables too wide to inspect manually. The output has
    ``row_value``, ``col_value`` and ``n``, followed by:

    - ``row_pct`` and ``col_pct``: the count as a percentage of its row and column totals.
    - ``expected``: the expected count if the keys were independent.
    - ``residual``: observed minus expected, in standard deviations (Haberman's adjusted residual),
      or null if a key has only one value. It is overstated for expected counts below about five.

    Records with a null key are excluded. Empty cells are never generated, so both keys may have
    any cardinality.
    """
    keys = ["row_value", "col_value"]
    values = rows.select(
        *(F.col(key).cast("string") for key in (row_key, col_key))
    ).toDF(*keys)
    cells = counts = materialize_summary(
        values.dropna().groupBy(keys).agg(F.count("*").alias("n"))
    )
    grand_total = counts.agg(total("n")).first()[0]
    for key, other_key, total_col in zip(keys, reversed(keys), ("n_row", "n_col")):
        marginals = LookupTable.stored(
            counts.groupBy(key).agg(F.sum("n").alias(total_col))
        )
        cells = marginals.attach(cells, [key], spread_by=[other_key], traffic=counts)

    n = F.col("n")
    n_row = F.col("n_row")
    n_col = F.col("n_col")
    expected = n_row.cast("double") * n_col / grand_total
    variance = expected * (1 - n_row / grand_total) * (1 - n_col / grand_total)
    return cells.select(
        *keys,
        n,
        (100 * n / n_row).alias("row_pct"),
        (100 * n / n_col).alias("col_pct"),
        expected.alias("expected"),
        F.try_divide(n - expected, F.sqrt(variance)).alias("residual"),
    )


def iter_column_pages(
    cells: DataFrame, sheet_columns: int = SHEET_COLUMNS
) -> Iterator[list[str]]:
    """Yield pages of ascending column values for one :func:`build_percent_crosstabs` table.

    Spark and Parquet handle very wide tables poorly, so a crosstab is split into pages of at most
    ``sheet_columns`` values. An empty crosstab yields a single empty page.
    """
    if sheet_columns < 1:
        raise ValueError("sheet_columns must be positive")
    sorted_df = cells.select("col_value").distinct().orderBy("col_value")
    values = (value for (value,) in sorted_df.toLocalIterator())
    yield list(islice(values, sheet_columns))
    while page := list(islice(values, sheet_columns)):
        yield page


def as_matrix(cells: DataFrame, headings: Sequence[str] | str) -> DataFrame:
    """Reshape one crosstab page to wide format: ``row_value`` plus one column per heading.

    Every row has a cell for every heading, so sorted cells align without a pivot. If the cells are
    stored sorted by ``col_value``, only this page's range is read. Column names that are empty or
    collide case-insensitively with an earlier name are suffixed with underscores.

    ``headings`` is either a page from :func:`iter_column_pages` or the name of a
    :func:`build_percent_crosstabs` table that fits on a single page.
    """
    if isinstance(headings, str):
        cells = cells.where(F.col("crosstab") == headings)
        headings, *extra_pages = islice(iter_column_pages(cells), 2)
        if extra_pages:
            raise ValueError(
                "the crosstab needs several sheets; pass the headings of each"
            )
    if not headings:
        return cells.select("row_value")
    ordered_pcts = F.sort_array(F.collect_list(F.struct("col_value", "pct")))["pct"]
    matrix = (
        cells.where(F.col("col_value").between(headings[0], headings[-1]))
        .groupBy("row_value")
        .agg(ordered_pcts.alias("shares"))
        .selectExpr(
            "row_value", *(f"shares[{index}]" for index in range(len(headings)))
        )
    )
    names, used_names = [], {""}
    for name in ("row_value", *headings):
        while name.lower() in used_names:
            name += "_"
        names.append(name)
        used_names.add(name.lower())
    return matrix.toDF(*names)


def count_by_class(
    rows: DataFrame, attributes: Sequence[str], classes: Sequence[str] = ATTACK_TYPES
) -> DataFrame:
    """Count records per class for each observed combination of ``attributes``.

    Unlisted classes are counted in ``n_other``. Records with a null attribute or class are dropped.
    """
    if not attributes:
        raise ValueError("choose at least one attribute")
    attack_type = F.col("attack_type")
    return (
        rows.dropna(subset=[*attributes, "attack_type"])
        .groupBy(*attributes)
        .agg(
            *(
                F.count_if(attack_type == name).alias(f"n_{name.lower()}")
                for name in classes
            ),
            F.count_if(~attack_type.isin(*classes)).alias("n_other"),
        )
    )


def compute_class_association(
    rows: DataFrame, attributes: Sequence[str], classes: Sequence[str] = ATTACK_TYPES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V of each attribute vs. the class in one scan."""
    values = explode_variants(
        {"attribute": name, "level": F.col(name).cast("string")} for name in attributes
    )
    unpivoted_df = rows.where(F.col("attack_type").isin(*classes)).select(
        values, "attack_type"
    )
    levels = count_by_class(unpivoted_df, ["attribute", "level"], classes)
    count_cols = [f"n_{name.lower()}" for name in classes]
    marginals = levels.groupBy("attribute").agg(
        *(F.sum(c).alias(f"all_{c}") for c in count_cols)
    )

    level_total = sum(F.col(c) for c in count_cols)
    level_share = level_total / sum(F.col(f"all_{c}") for c in count_cols)
    chi2_term, n_classes = F.lit(0.0), F.lit(0)
    for count_col in count_cols:
        expected = level_share * F.col(f"all_{count_col}")
        chi2_term += F.when(
            expected > 0, (F.col(count_col) - expected) ** 2 / expected
        ).otherwise(0.0)
        n_classes += (expected > 0).cast("int")

    joined = levels.join(
        F.broadcast(marginals), "attribute", "left"
    )  # Broadcasts one row per attribute
    effect_dof = F.least(F.count("level"), F.max(n_classes)) - 1
    n = total(level_total)
    chi_square = F.when(effect_dof > 0, F.sum(chi2_term))
    return (
        union_by_name(
            [joined, create_values_df(rows.sparkSession, "attribute", attributes)]
        )
        .groupBy("attribute")
        .agg(
            n.alias("n"),
            F.count("level").alias("n_levels"),
            chi_square.alias("chi_square"),
            F.sqrt(F.try_divide(chi_square, n * effect_dof)).alias("cramers_v"),
        )
    )
