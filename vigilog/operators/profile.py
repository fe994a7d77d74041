"""Data profiling: null counts, value frequencies, histograms and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from vigilog.functions.encoding import map_values
from vigilog.functions.times import TIME_UNITS, truncate_timestamp, parse_timestamp
from vigilog.relational.columns import (
    create_values_df,
    explode_variants,
    union_by_name,
    total,
)
from vigilog.relational.ranking import add_running_total
from vigilog.relational.statistics import describe_value_counts, unpivot_numeric
from vigilog.schemas import STRING
from vigilog.workspace import materialize_summary

NUMERIC_COLUMNS = ("source_port", "destination_port", "packet_length", "anomaly_score")
CATEGORY_COLUMNS = (
    "protocol",
    "packet_type",
    "traffic_type",
    "malware_indicators",
    "alerts",
    "attack_type",
    "attack_signature",
    "action_taken",
    "severity",
    "network_segment",
    "firewall_logs",
    "ids_alerts",
    "log_source",
)
CATEGORY_LABELS = {
    "attack_signature": {
        "Known Pattern A": "Pattern A",
        "Known Pattern B": "Pattern B",
    },
}
BIN_WIDTHS = {"packet_length": 50.0, "anomaly_score": 5.0}


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and ratio for each column that contains nulls."""
    non_null_counts = df.agg(
        F.count("*").alias("n_rows"), *(F.count(c).alias(c) for c in df.columns)
    )
    return _build_null_profile(non_null_counts)


def _build_null_profile(non_null_counts: DataFrame) -> DataFrame:
    n_null = F.col("n_rows") - F.col("n_filled")
    return (
        non_null_counts.unpivot("n_rows", None, "column_name", "n_filled")
        .where(n_null > 0)
        .select(
            "column_name",
            n_null.alias("n_null"),
            "n_rows",
            (n_null / F.col("n_rows")).alias("null_ratio"),
        )
    )


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``item``, dropping null values."""

    def cast_to_string(name: str) -> Column | str:
        data_type = df.schema[name].dataType
        if data_type == STRING:
            return name
        # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
        value = (
            F.col(name) + 0 if isinstance(data_type, FractionalType) else F.col(name)
        )
        return value.cast("string").alias(name)

    unpivoted = df.unpivot(
        [], [cast_to_string(name) for name in columns], "column_name", "item"
    )
    return unpivoted.where(F.col("item").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each non-null value, at any cardinality."""
    unpivoted = _unpivot_as_strings(df, columns)
    return _rank_counts(
        unpivoted.groupBy("column_name", "item").agg(F.count("*").alias("n"))
    )


def _rank_counts(counts: DataFrame) -> DataFrame:
    n = F.col("n")
    ranked = add_running_total(
        counts, ["column_name"], [n.desc(), F.col("item")], F.lit(1)
    )
    column_totals = ranked.groupBy("column_name").agg(F.sum(n).alias("n_filled"))
    return ranked.join(
        F.broadcast(column_totals), "column_name", "left"
    ).select(  # one row per column
        "column_name",
        "item",
        n,
        (n / F.col("n_filled")).alias("share"),
        F.col("running").alias("freq_rank"),
    )


def category_shares(
    df: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    labels: Mapping[str, Mapping[str, str]] = CATEGORY_LABELS,
) -> DataFrame:
    """Return each column's category shares for a pie chart. Labels map by value, not by rank."""
    return _with_category_labels(value_counts(df, columns), labels)


def _with_category_labels(
    ranked: DataFrame, labels: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    item = F.col("item")
    label_exprs = {
        name: map_values(item, value_labels, item)
        for name, value_labels in labels.items()
    }
    return ranked.select(
        "column_name",
        item.alias("category"),
        map_values(F.col("column_name"), label_exprs, item).alias("label"),
        "n",
        "share",
        F.col("freq_rank").cast("int"),
    )


def count_distinct_values(
    df: DataFrame, columns: Sequence[str], max_levels: int = 20
) -> DataFrame:
    """Return exact distinct counts per column, and the values of low-cardinality string columns."""
    distinct_values = _unpivot_as_strings(df, columns).distinct()
    with_placeholders = union_by_name(
        [distinct_values, create_values_df(df.sparkSession, "column_name", columns)]
    )
    counts = with_placeholders.groupBy("column_name").agg(
        F.count("item").alias("n_distinct")
    )

    # Collect values only for columns known to have low cardinality; the shuffle above is reused.
    string_columns = [name for name in columns if df.schema[name].dataType == STRING]
    should_collect = F.col("column_name").isin(string_columns) & (
        F.col("n_distinct") <= max_levels
    )
    level = F.when(should_collect, F.col("item"))
    return (
        with_placeholders.join(
            F.broadcast(counts), "column_name", "left"
        )  # one row per column
        .groupBy("column_name", "n_distinct")
        .agg(
            F.when(should_collect, F.sort_array(F.collect_list(level))).alias("levels")
        )
    )


def _aggregate_hourly(
    log: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the count and min/max event time per ``hour`` (null for records with no timestamp)."""
    event_time = F.col("moment")
    return (
        log.withColumn("moment", parse_timestamp(F.col("ts")))
        .groupBy(truncate_timestamp(event_time, "hour").alias("hour"), *by)
        .agg(
            F.count("*").alias("n"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            *extra_aggs,
        )
    )


def time_range(log: DataFrame) -> DataFrame:
    """Return the first and last event time, and record counts with and without a timestamp."""
    return _compute_time_range(_aggregate_hourly(log))


def _compute_time_range(hourly_counts: DataFrame) -> DataFrame:
    has_timestamp = F.col("hour").isNotNull()
    return hourly_counts.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        total(F.when(has_timestamp, F.col("n"))).alias("n_timed"),
        total(F.when(~has_timestamp, F.col("n"))).alias("n_untimed"),
    )


def time_histogram(log: DataFrame, units: Sequence[str] = TIME_UNITS) -> DataFrame:
    """Count records per bin for each time unit by rolling up a single hourly aggregation."""
    return _build_time_histogram(_aggregate_hourly(log), units)


def _build_time_histogram(hourly_counts: DataFrame, units: Sequence[str]) -> DataFrame:
    bins = explode_variants(
        {"unit": unit, "bin_start": truncate_timestamp(F.col("hour"), unit)}
        for unit in units
    )
    binned = hourly_counts.dropna(subset="first_time").select(bins, "n")
    return binned.groupBy("unit", "bin_start").agg(F.sum("n").alias("n"))


def numeric_histograms(
    df: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Return a fixed-width histogram per column, with bins aligned to 0 and empty bins omitted."""
    if min(bin_widths.values()) <= 0:
        raise ValueError("bin widths must be positive")
    return _build_histograms(
        unpivot_numeric(df, list(bin_widths)).withColumn("n", F.lit(1)), bin_widths
    )


def _build_histograms(counts: DataFrame, bin_widths: Mapping[str, float]) -> DataFrame:
    width = map_values(
        F.col("column_name"), {name: float(w) for name, w in bin_widths.items()}
    )
    bin_index = F.col("bin_index")
    return (
        counts.where(F.col("value").isNotNull() & width.isNotNull())
        .groupBy("column_name", F.floor(F.col("value") / width).alias("bin_index"))
        .agg(F.sum("n").alias("n"))
        .select(
            "column_name",
            bin_index,
            (bin_index * width).alias("bin_low"),
            ((bin_index + 1.0) * width).alias("bin_high"),
            "n",
        )
    )


def summarize_hourly(log: DataFrame) -> DataFrame:
    """Materialize count ``n``, time range and non-null counts per ``hour`` and ``attack_type``."""
    non_null_counts = F.struct(*(F.count(name).alias(name) for name in log.columns))
    return materialize_summary(
        _aggregate_hourly(log, ["attack_type"], [non_null_counts.alias("filled")])
    )


def build_time_profiles(summary: DataFrame) -> dict[str, DataFrame]:
    """Build ``null_profile``, ``time_range`` and ``time_histogram`` from :func:`summarize_hourly`."""
    columns = summary.schema["filled"].dataType.names
    non_null_counts = (total(F.col("filled")[name]).alias(name) for name in columns)
    return {
        "null_profile": _build_null_profile(
            summary.agg(total("n").alias("n_rows"), *non_null_counts)
        ),
        "time_range": _compute_time_range(summary),
        "time_histogram": _build_time_histogram(summary, TIME_UNITS),
    }


def build_value_profiles(log: DataFrame) -> dict[str, DataFrame]:
    """Build ``describe_numeric``, ``numeric_histograms`` and ``category_shares`` in one scan."""
    columns = [*NUMERIC_COLUMNS, *CATEGORY_COLUMNS]
    position = F.col("position")
    numeric_exprs = {
        columns.index(name): F.col(name).cast("double") for name in NUMERIC_COLUMNS
    }
    category_exprs = {columns.index(name): F.col(name) for name in CATEGORY_COLUMNS}
    value = map_values(position, numeric_exprs)
    item = map_values(position, category_exprs)
    summary = materialize_summary(
        log.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1)))
        )
        .groupBy(position, value.alias("value"), item.alias("item"))
        .count()
        .select(
            F.get(F.lit(columns), position).alias("column_name"),
            "value",
            "item",
            "count",
        )
    )
    counts = summary.withColumnRenamed("count", "n")
    numeric_stats = describe_value_counts(
        summary.drop("item"), "column_name", NUMERIC_COLUMNS
    )
    return {
        "describe_numeric": numeric_stats.drop("n_rows"),
        "numeric_histograms": _build_histograms(counts, BIN_WIDTHS),
        "category_shares": _with_category_labels(
            _rank_counts(counts.dropna(subset="item")), CATEGORY_LABELS
        ),
    }


def preview(df: DataFrame, k: int = 5, key: str = "row_id") -> DataFrame:
    """Return the ``k`` rows with the smallest keys.

    Only the key column is read in full. Filtering on the k-th key lets the scan skip the rest.
    """
    max_key = df.select(key).orderBy(key).limit(k).agg(F.max(key)).first()[0]
    return df.where(F.col(key) <= max_key).orderBy(key).limit(k)


def sample_rows(
    df: DataFrame, k: int = 1, seed: int = 42, key: str = "row_id"
) -> DataFrame:
    """Sample ``k`` rows without replacement. The selection depends only on the seed and keys."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(k)
