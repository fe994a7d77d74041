"""DuckDB statements for the profiling queries."""

from vigilog.queries._shared_sql import TIMED_LOG, summary_stats_sql, union_all

_NUMBERS = "source_port destination_port packet_length anomaly_score"
_CATEGORIES = """protocol packet_type traffic_type malware_indicators alerts attack_type
    attack_signature action_taken severity network_segment firewall_logs ids_alerts log_source"""
_TEXTS = f"""{_CATEGORIES} ts source_ip destination_ip payload user_info device_info geo_location
    proxy_ip"""

_VALUE_COUNTS = """
SELECT '{name}' AS column_name, {name} AS item, count(*) AS n, n / sum(n) OVER () AS share,
    row_number() OVER (ORDER BY n DESC, item) AS freq_rank
FROM attack_log WHERE {name} IS NOT NULL GROUP BY {name}
"""

DESCRIBE_NUMERIC = union_all(
    f"SELECT '{{name}}' AS column_name, {summary_stats_sql('{name}')} FROM attack_log",
    _NUMBERS,
)

NULL_PROFILE = union_all(
    """SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows,
        n_null / n_rows AS null_ratio
    FROM attack_log HAVING n_null > 0""",
    f"{_NUMBERS} {_TEXTS}",
)

CATEGORY_SHARES = f"""
SELECT column_name, item AS category,
    CASE WHEN column_name = 'attack_signature' AND item IN ('Known Pattern A', 'Known Pattern B')
        THEN item[7:] ELSE item END AS label,
    n, share, freq_rank::INT AS freq_rank
FROM ({union_all(_VALUE_COUNTS, _CATEGORIES)})
"""

DEVICE_AND_LOCATION_COUNTS = f"""
SELECT * EXCLUDE (share) FROM ({union_all(_VALUE_COUNTS, "device_info geo_location")})
"""

_DISTINCT_TEXTS = """
SELECT '{name}' AS column_name, count(*) AS n_distinct,
    CASE WHEN count(*) <= 20 THEN coalesce(list(item ORDER BY item), []) END AS levels
FROM (SELECT DISTINCT {name} AS item FROM attack_log WHERE {name} IS NOT NULL)
"""
DISTINCT_COUNTS = f"""
{union_all(_DISTINCT_TEXTS, _TEXTS)}
UNION ALL
{union_all("SELECT '{name}', count(DISTINCT {name}), NULL FROM attack_log", _NUMBERS)}
"""

TIME_RANGE = f"""
SELECT min(event_time) AS first_time, max(event_time) AS last_time, count(event_time) AS n_timed,
    count(*) - count(event_time) AS n_untimed
FROM ({TIMED_LOG})
"""

TIME_HISTOGRAM = union_all(
    f"""SELECT '{{name}}' AS unit, date_trunc('{{name}}', event_time)::TIMESTAMP AS bin_start,
        count(*) AS n
    FROM ({TIMED_LOG}) WHERE event_time IS NOT NULL GROUP BY bin_start""",
    "hour day week month",
)

NUMERIC_HISTOGRAMS = """
SELECT column_name, floor(amount / width)::BIGINT AS bin_index, bin_index * width AS bin_low,
    (bin_index + 1) * width AS bin_high, count(*) AS n
FROM (
    SELECT 'packet_length' AS column_name, packet_length::DOUBLE AS amount, 50::DOUBLE AS width
    FROM attack_log
    UNION ALL
    SELECT 'anomaly_score', anomaly_score, 5 FROM attack_log
)
WHERE amount IS NOT NULL GROUP BY column_name, bin_index, width
"""

RECODE_LOG = """
SELECT row_id,
    CASE WHEN alerts IS NULL THEN 0 WHEN alerts = 'Alert Triggered' THEN 1 END AS alert_trigger,
    attack_type,
    if(attack_signature = 'Known Pattern A', 1, 0) AS attack_signature,
    CASE severity WHEN 'Low' THEN -1 WHEN 'Medium' THEN 0 WHEN 'High' THEN 1 END AS severity
FROM attack_log
"""

PREVIEW_ROWS = "SELECT * FROM attack_log ORDER BY row_id LIMIT 5"
