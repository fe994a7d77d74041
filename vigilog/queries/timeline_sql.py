"""DuckDB statements for the time-series queries."""

from vigilog.queries._shared_sql import LOCATED_LOG, TIMED_LOG

CLASSIFIED_EVENTS = (
    f"FROM ({TIMED_LOG}) WHERE event_time IS NOT NULL AND attack_type IS NOT NULL"
)

_CALENDAR = f"""
SELECT unnest(range(min(event_day) + 1, max(event_day), INTERVAL 1 DAY))::DATE AS event_day
FROM ({CLASSIFIED_EVENTS})
"""

_TYPE_SERIES = f"""
SELECT attack_type, event_day, count(row_id) AS n
FROM (SELECT event_day, unnest(['Malware', 'Intrusion', 'DDoS']) AS attack_type FROM ({_CALENDAR}))
LEFT JOIN ({CLASSIFIED_EVENTS}) USING (attack_type, event_day)
GROUP BY attack_type, event_day
"""

_COUNTRY_SERIES = f"""
WITH counted AS (
    SELECT source_country, attack_type, event_day, count(*) AS seen
    FROM ({LOCATED_LOG}) SEMI JOIN ({_CALENDAR}) USING (event_day)
    WHERE source_country IS NOT NULL AND attack_type IN ('Malware', 'Intrusion', 'DDoS')
    GROUP BY ALL
)
SELECT source_country, attack_type, event_day, coalesce(seen, 0) AS n
FROM (
    SELECT *, unnest((SELECT list(event_day) FROM ({_CALENDAR}))) AS event_day
    FROM (SELECT DISTINCT source_country, attack_type FROM counted)
) LEFT JOIN counted USING (source_country, attack_type, event_day)
"""


def _correlogram_sql(series_sql: str, keys: str) -> str:
    """Build SQL for the ACF and PACF of a zero-filled daily series.

    The ACF is computed on the mean-centred series. The PACF uses the Durbin-Levinson recursion.
    """
    return f"""
    WITH RECURSIVE centred AS MATERIALIZED (
        SELECT {keys}, count(*)::INT AS n_days, sum(n)::BIGINT AS n_records,
            list(n - mean ORDER BY event_day) AS z
        FROM (SELECT *, avg(n) OVER (PARTITION BY {keys}) AS mean FROM ({series_sql}))
        GROUP BY {keys}
    ), plain AS MATERIALIZED (
        SELECT {keys}, lag_days::INT AS lag_days, n_days, n_records,
            list_dot_product(z[:n_days - lag_days], z[lag_days + 1:])
                / nullif(list_dot_product(z, z), 0) AS acf
        FROM (SELECT *, unnest(range(least(101, n_days))) AS lag_days FROM centred)
    ), orders AS (
        SELECT {keys}, 0 AS lag_days, least(100, n_days // 2 - 1) AS last_lag,
            list(acf * n_days / (n_days - plain.lag_days) ORDER BY plain.lag_days)[2:] AS r,
            []::DOUBLE[] AS phi, 1::DOUBLE AS variance, 1::DOUBLE AS pacf
        FROM plain WHERE acf IS NOT NULL GROUP BY {keys}, n_days
        UNION ALL
        SELECT {keys}, lag_days + 1, last_lag, r,
            list_append(list_transform(phi, lambda p, j: p - a * phi[lag_days + 1 - j]), a),
            variance * (1 - a * a), a
        FROM (
            SELECT *, (r[lag_days + 1] - coalesce(list_sum(
                list_transform(phi, lambda p, j: p * r[lag_days + 1 - j])), 0)) / variance AS a
            FROM orders WHERE lag_days < last_lag AND abs(variance) > 1e-10
        )
    )
    SELECT {keys}, lag_days, n_days, n_records, if(abs(acf) < 1e-12, 0, acf) AS acf,
        if(abs(pacf) < 1e-12, 0, pacf) AS pacf
    FROM plain LEFT JOIN orders USING ({keys}, lag_days)
    """


DAILY_COUNTS = f"""
SELECT event_day, nullif(count(*) FILTER (attack_type = 'Malware'), 0) AS malware,
    nullif(count(*) FILTER (attack_type = 'Intrusion'), 0) AS intrusion,
    nullif(count(*) FILTER (attack_type = 'DDoS'), 0) AS ddos
FROM ({CLASSIFIED_EVENTS}) SEMI JOIN ({_CALENDAR}) USING (event_day) GROUP BY event_day
"""

DAILY_ACF = f"""
SELECT attack_type, lag_days, n_days, acf FROM ({_correlogram_sql(_TYPE_SERIES, "attack_type")})
"""

DAILY_PACF = f"""
SELECT attack_type, lag_days, n_days, pacf FROM ({_correlogram_sql(_TYPE_SERIES, "attack_type")})
WHERE lag_days <= n_days // 2 - 1
"""

COUNTRY_CORRELOGRAMS = f"""
SELECT * EXCLUDE (n_days) FROM ({_correlogram_sql(_COUNTRY_SERIES, "source_country, attack_type")})
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT attack_type, isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day,
    count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY attack_type) AS pct
FROM ({CLASSIFIED_EVENTS}) GROUP BY attack_type, day_of_week, hour_of_day
"""

DAILY_SPIKES = f"""
SELECT *, (n - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    coalesce(round(z_score, 6) > 3, false) AS is_spike
FROM (
    SELECT attack_type, event_day, n,
        if(count(*) OVER earlier = 28, avg(n) OVER earlier, NULL) AS baseline_mean,
        if(count(*) OVER earlier = 28, stddev_samp(n) OVER earlier, NULL) AS baseline_stddev
    FROM ({_TYPE_SERIES})
    WINDOW earlier AS (
        PARTITION BY attack_type ORDER BY event_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
"""

SOURCE_BURSTS = f"""
WITH paced AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM ({TIMED_LOG}) WHERE event_time IS NOT NULL AND source_ip IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_ip ORDER BY event_time)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY source_ip ORDER BY event_time) AS burst
    FROM paced
)
SELECT source_ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS n,
    count(DISTINCT destination_ip) AS n_targets
FROM numbered GROUP BY source_ip, burst
"""


def _change_points_sql(series_sql: str, keys: str) -> str:
    """Build SQL that detects change points in a zero-filled daily series.

    Optimal partitioning finds the minimum-cost segmentation by evaluating every start-end pair.
    """
    return f"""
    WITH RECURSIVE described AS MATERIALIZED (
        SELECT {keys}, min(event_day) AS day_one, count(*) AS length,
            list_prepend(0, list(so_far ORDER BY event_day)) AS totals,
            greatest(1, avg(step * step) / 2 / nullif(avg(n), 0)) AS dispersion,
            round_even(3 * dispersion * ln(greatest(count(*), 2)) * 65536, 0) AS price
        FROM (
            SELECT *, (sum(n) OVER days)::BIGINT AS so_far, n - lag(n) OVER days AS step
            FROM ({series_sql}) WINDOW days AS (PARTITION BY {keys} ORDER BY event_day)
        ) GROUP BY {keys}
    ), cheapest({keys}, stop, best, start) AS (
        SELECT {keys}, 0, [0::DOUBLE], 0 FROM described
        UNION ALL
        SELECT {keys}, stop + 1, list_append(best, list_min(costs) + price),
            list_position(costs, list_min(costs)) - 1
        FROM (
            SELECT *, list_transform(best, lambda before, i: before + round(
                -2 * (totals[stop + 2] - totals[i])
                * ln(greatest(totals[stop + 2] - totals[i], 1) / (stop + 2 - i)) * 65536
            )) AS costs
            FROM cheapest JOIN described USING ({keys}) WHERE stop < length
        )
    ), choices AS MATERIALIZED (
        SELECT {keys}, stop, start FROM cheapest WHERE stop > 0
    ), periods AS (
        SELECT choices.* FROM choices JOIN described USING ({keys}) WHERE stop = length
        UNION ALL
        SELECT choices.* FROM choices JOIN periods USING ({keys}) WHERE choices.stop = periods.start
    )
    SELECT {keys}, (row_number() OVER cuts)::INT AS period, day_one + start AS first_day,
        day_one + stop - 1 AS last_day, stop - start AS n_days, n, rate,
        rate - lag(rate) OVER cuts AS change, dispersion
    FROM (
        SELECT *, totals[stop + 1] - totals[start + 1] AS n, n / (stop - start) AS rate
        FROM periods JOIN described USING ({keys})
    ) WINDOW cuts AS (PARTITION BY {keys} ORDER BY start)
    """


DAILY_CHANGE_POINTS = _change_points_sql(_TYPE_SERIES, "attack_type")

COUNTRY_CHANGE_POINTS = _change_points_sql(
    _COUNTRY_SERIES, "source_country, attack_type"
)
