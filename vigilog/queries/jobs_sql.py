"""DuckDB statements for the results of the end-to-end jobs."""

from vigilog.queries import addresses_sql, profiling_sql, timeline_sql, traffic_sql
from vigilog.queries._shared_sql import LOCATED_LOG, TIMED_LOG
from vigilog.queries.places_sql import GEOCODE_LOG

ENRICH_LOG = f"""
SELECT row_id, event_time AS ts, source_ip, destination_ip, source_port, destination_port, protocol,
    packet_length, packet_type, traffic_type, payload, malware_indicators, anomaly_score, alerts,
    attack_type, attack_signature, action_taken, severity, user_info, device_info, network_segment,
    geo_lat, geo_lon, l.geo_location, proxy_ip, firewall_logs, ids_alerts, log_source,
    event_day, strftime(event_time, '%H:%M:%S') AS event_clock
FROM ({TIMED_LOG}) l JOIN ({GEOCODE_LOG}) USING (row_id)
"""

IP_LOCATION_CACHE = f"""
SELECT row_id, source_lat, source_lon, source_country, source_city,
    destination_lat, destination_lon, destination_country, destination_city,
    source_ip, destination_ip, attack_type, true AS reused
FROM ({LOCATED_LOG})
"""

PROFILE_AND_MAP_REPORT = f"""
SELECT ip_role, attack_type, color, symbol, count(*) AS n_records,
    count(lat + lon) AS n_points,
    min(lat) FILTER (lon IS NOT NULL) AS min_lat, max(lat) FILTER (lon IS NOT NULL) AS max_lat,
    min(lon) FILTER (lat IS NOT NULL) AS min_lon, max(lon) FILTER (lat IS NOT NULL) AS max_lon
FROM ({addresses_sql.STYLED_ENDPOINTS}) GROUP BY ip_role, attack_type, color, symbol
"""

ATTACK_EXPLORATION_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{report}' AS report, count(*) AS n_rows,
        coalesce(sum(abs({column})), 0)::DOUBLE AS control_total
    FROM ({statement})"""
    for report, column, statement in (
        ("describe_numeric", "n", profiling_sql.DESCRIBE_NUMERIC),
        ("null_profile", "n_null", profiling_sql.NULL_PROFILE),
        ("category_shares", "n", profiling_sql.CATEGORY_SHARES),
        ("time_histogram", "n", profiling_sql.TIME_HISTOGRAM),
        ("numeric_histograms", "n", profiling_sql.NUMERIC_HISTOGRAMS),
        ("map_points", "lat", addresses_sql.MAP_POINTS),
        ("crosstab_percent", "n", traffic_sql.CROSSTAB_PERCENT),
        ("country_flow_links", "n", traffic_sql.COUNTRY_FLOW_LINKS),
        ("attribute_flow_links", "n", traffic_sql.ATTRIBUTE_FLOW_LINKS),
        ("daily_counts", "malware", timeline_sql.DAILY_COUNTS),
        ("daily_acf", "acf", timeline_sql.DAILY_ACF),
        ("daily_pacf", "pacf", timeline_sql.DAILY_PACF),
    )
)
