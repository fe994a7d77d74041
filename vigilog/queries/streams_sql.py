"""DuckDB statements for the results of the streaming jobs after processing the full log."""

from vigilog.queries._shared_sql import AUDITED_LOG, LOCATED_LOG
from vigilog.queries.places_sql import GEOCODE_LOG
from vigilog.queries.timeline_sql import CLASSIFIED_EVENTS, SOURCE_BURSTS

STREAM_ENRICH_LOG = f"""
SELECT row_id, event_time, event_day, attack_type, geo_lat, geo_lon,
    source_country, destination_country, proxy_country
FROM ({LOCATED_LOG}) JOIN ({GEOCODE_LOG}) USING (row_id)
"""

STREAM_DAILY_COUNTS = f"""
SELECT event_day, attack_type, count(*) AS n, count(*) FILTER (severity = 'High') AS n_high
FROM ({CLASSIFIED_EVENTS}) GROUP BY event_day, attack_type
"""

STREAM_PACKET_AUDIT = f"""
SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(6 * back) AS window_start,
    network_segment, count(*) AS n, count(*) FILTER (NOT valid_headers) AS n_invalid,
    n_invalid / n AS invalid_share
FROM (SELECT *, unnest(range(4)) AS back FROM ({AUDITED_LOG}) WHERE event_time IS NOT NULL)
GROUP BY window_start, network_segment
"""

STREAM_COUNTRY_PATHS = f"""
SELECT source_country, proxy_country, destination_country, count(*) AS n,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({LOCATED_LOG}) WHERE COLUMNS('_country') IS NOT NULL GROUP BY ALL
"""

STREAM_SOURCE_BURSTS = SOURCE_BURSTS
