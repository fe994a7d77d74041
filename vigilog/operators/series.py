"""Attack time series: daily counts, spike detection and weekly seasonality.

The log is aggregated by day first. Window functions run only over those counts, so a window holds
one row per calendar day regardless of the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions.times import to_calendar_date, parse_timestamp
from vigilog.relational.columns import (
    compute_once,
    create_values_df,
    union_by_name,
    total,
)
from vigilog.relational.ranking import share_of_group
from vigilog.schemas import ATTACK_TYPES
from vigilog.workspace import materialize_summary

BASELINE_DAYS = 28
SPIKE_THRESHOLD = 3.0

_STRETCH_DAYS = 2**14


def select_classified_events(log: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``event_day``, keeping records with an attack type and a timestamp."""
    return (
        compute_once(log, event_time=parse_timestamp(F.col("ts")))
        .withColumn("event_day", to_calendar_date(F.col("event_time")))
        .where(F.col("attack_type").isNotNull() & F.col("event_time").isNotNull())
    )


@dataclass(frozen=True)
class DailySeries:
    """Daily record counts for multiple time series over a shared date range.

    The date range excludes the first and last day of the log, which are incomplete.

    Attributes:
        counts: The ``keys``, zero-based day index ``t`` and count ``n``. Missing days count as 0.
        keys: The columns that identify a series.
        first_day: The day where ``t`` is 0, in days since the Unix epoch.
        n_days: The number of days in the date range.
    """

    counts: DataFrame
    keys: tuple[str, ...]
    first_day: int
    n_days: int

    @classmethod
    def of(cls, log: DataFrame, by: Sequence[str] = ()) -> DailySeries:
        """Build one series per observed combination of the ``by`` columns and attack type."""
        return cls._of_events(select_classified_events(log), by, F.lit(1))

    @classmethod
    def of_hours(cls, hours: DataFrame) -> DailySeries:
        """Build one series per attack type from the counts ``n`` per ``hour`` and attack type."""
        events = hours.dropna(subset=["hour", "attack_type"])
        with_event_day = events.withColumn("event_day", to_calendar_date(F.col("hour")))
        return cls._of_events(with_event_day, (), F.col("n"))

    @classmethod
    def _of_events(
        cls, events: DataFrame, by: Sequence[str], weight: Column
    ) -> DailySeries:
        keys, day = (*by, "attack_type"), F.col("day")
        by_day = events.groupBy(*keys, F.unix_date("event_day").alias("day"))
        counts = materialize_summary(by_day.agg(F.sum(weight).alias("n")))
        min_day, max_day = (
            bound or 0 for bound in counts.agg(F.min(day), F.max(day)).first()
        )
        complete_days = counts.where((day > min_day) & (day < max_day))
        complete_days = complete_days.select(
            *keys, (day - (min_day + 1)).alias("t"), "n"
        )
        return cls(complete_days, keys, min_day + 1, max(max_day - min_day - 1, 0))

    @classmethod
    def of_attack_types(
        cls, log: DataFrame, attack_types: Sequence[str] = ATTACK_TYPES
    ) -> DailySeries:
        """Build exactly one series for each of ``attack_types``, even those with no records."""
        return cls.of(log).for_types(attack_types)

    def where(self, condition: Column) -> DailySeries:
        """Filter the series by ``condition``, preserving the date range."""
        return replace(self, counts=self.counts.where(condition))

    def for_types(self, attack_types: Sequence[str] = ATTACK_TYPES) -> DailySeries:
        """Select the series for ``attack_types``, using all zeros for missing types.

        The series must be keyed by attack type only.
        """
        types_df = create_values_df(
            self.counts.sparkSession, "attack_type", attack_types
        )
        placeholders = types_df.withColumn("t", F.lit(0)).where(
            F.col("t") < self.n_days
        )
        observed = self.counts.where(F.col("attack_type").isin(*attack_types))
        by_day = union_by_name([observed, placeholders]).groupBy(*self.keys, "t")
        return replace(self, counts=by_day.agg(total("n").alias("n")))

    def event_day(self) -> Column:
        """Convert the day index ``t`` to a date."""
        return F.date_from_unix_date(F.col("t") + self.first_day).alias("event_day")

    def zero_filled(self, since: int = 0, lead_in: int = 0) -> DataFrame:
        """Return the zero-filled count and ``event_day`` per series and day from ``since`` onward.

        One outlier date can extend the range to millions of days, so it is split into chunks and
        partitioned by ``stretch``, each chunk's first day. Each chunk also includes the preceding
        ``lead_in`` days as overlap.
        """
        t = F.col("t")
        chunk_start = F.col("stretch")
        last_day = F.lit(self.n_days - 1)

        def explode_chunk_starts(first: Column, last: Column) -> Column:
            start = F.greatest(
                first - F.pmod(first - since, _STRETCH_DAYS), F.lit(since)
            )
            return F.explode(
                F.when(start <= last, F.sequence(start, last, F.lit(_STRETCH_DAYS)))
            )

        counts = self.counts.withColumn(
            "stretch", explode_chunk_starts(t, F.least(t + lead_in, last_day))
        )
        placeholders = self.counts.select(*self.keys).distinct()
        placeholders = placeholders.withColumn(
            "stretch", explode_chunk_starts(F.lit(since), last_day)
        )
        chunk_days = F.sequence(
            F.greatest(chunk_start - lead_in, F.lit(0)),
            F.least(chunk_start + _STRETCH_DAYS - 1, last_day),
        )
        n_partitions = self.counts.sparkSession.sparkContext.defaultParallelism
        return (
            union_by_name([counts, placeholders])
            .repartition(n_partitions, *self.keys, "stretch")
            .withColumn(
                "t", F.explode(F.when(t.isNull(), chunk_days).otherwise(F.array(t)))
            )
            .groupBy(*self.keys, "stretch", "t")
            .agg(total("n").alias("n"))
            .select("*", self.event_day())
        )


def daily_counts(
    series: DailySeries, attack_types: Sequence[str] = ATTACK_TYPES
) -> DataFrame:
    """Pivot daily counts by attack type. Days without records are omitted; other gaps are null."""
    pivot_key = F.when(F.col("attack_type").isin(*attack_types), F.lower("attack_type"))
    by_day = series.counts.withColumn("column", pivot_key).groupBy(series.event_day())
    return by_day.pivot("column", [name.lower() for name in attack_types]).sum("n")


def detect_daily_spikes(
    series: DailySeries,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Flag days whose z-score against the preceding ``baseline_days`` exceeds ``threshold``."""
    chunk_window = Window.partitionBy(*series.keys, "stretch").orderBy("t")
    baseline_window = chunk_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.col("t") >= baseline_days
    z_score = F.try_divide(F.col("n") - F.col("baseline_mean"), "baseline_stddev")
    return (
        series.zero_filled(lead_in=baseline_days)
        .withColumn(
            "baseline_mean", F.when(has_baseline, F.avg("n").over(baseline_window))
        )
        .withColumn(
            "baseline_stddev",
            F.when(has_baseline, F.stddev_samp("n").over(baseline_window)),
        )
        .where(F.col("t") >= F.col("stretch"))
        .select(*series.keys, "event_day", "n", "baseline_mean", "baseline_stddev")
        .withColumn("z_score", z_score)
        # Round to six decimals so floating-point error cannot flag a score equal to the threshold.
        .withColumn(
            "is_spike", F.coalesce(F.round("z_score", 6) > threshold, F.lit(False))
        )
    )


def build_weekday_hour_profile(log: DataFrame) -> DataFrame:
    """Return each attack type's record distribution by day of week (Monday is 1) and hour."""
    return (
        select_classified_events(log)
        .groupBy(
            "attack_type",
            (F.weekday("event_day") + 1).alias("day_of_week"),
            F.hour("event_time").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("pct", 100 * share_of_group("n", "attack_type"))
    )
