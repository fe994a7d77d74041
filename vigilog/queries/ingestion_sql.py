"""DuckDB statements for the dump readers, the log validation, the export and the place merge."""

from vigilog.queries._shared_sql import TIMED_LOG, union_all
from vigilog.queries.packets_sql import DEVICE_FIELDS


def _dump_lines_sql(dump: str, n_fields: int) -> str:
    return f"""
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '')) AS f
    FROM dump_lines WHERE dump = '{dump}' AND len(string_split(line, chr(9))) = {n_fields}
    """


def _parse_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def _parse_finite_double_sql(expr: str) -> str:
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '[0-9eE.+-]+') AND isfinite({parsed}), {parsed}, NULL)"


_PLACE_LINES = f"""
SELECT * FROM (
    SELECT line_id, {_parse_integer_sql("f[1]")} AS geonameid, f[2] AS name, {_parse_finite_double_sql("f[5]")} AS lat,
        {_parse_finite_double_sql("f[6]")} AS lon, f[11] AS admin1_code, {_parse_integer_sql("f[15]")} AS population
    FROM ({_dump_lines_sql("places", 19)})
) WHERE geonameid IS NOT NULL
"""

INGEST_PLACES_DUMP = f"SELECT * EXCLUDE (line_id) FROM ({_PLACE_LINES})"

INGEST_REGIONS_DUMP = f"""
SELECT f[1] AS code, f[2] AS state, f[3] AS state_ascii, {_parse_integer_sql("f[4]")} AS geonameid
FROM ({_dump_lines_sql("regions", 4)}) WHERE f[1] IS NOT NULL
"""

INGEST_ALIASES_DUMP = f"""
SELECT {_parse_integer_sql("f[2]")} AS geonameid, f[4] AS alt_name, f[8] AS is_historic
FROM ({_dump_lines_sql("aliases", 10)}) WHERE geonameid IS NOT NULL
"""

MERGE_PLACE_UPDATES = f"""
WITH updates AS (
    SELECT * EXCLUDE (line_id) FROM ({_PLACE_LINES})
    WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY geonameid)
)
SELECT *, CASE
    WHEN geonameid NOT IN (SELECT geonameid FROM places) THEN 'inserted'
    WHEN geonameid IN (SELECT geonameid FROM (FROM updates EXCEPT FROM places)) THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM (FROM updates UNION ALL FROM places ANTI JOIN updates USING (geonameid))
"""

_FINDING_TEMPLATE = """
SELECT row_id, '{name}' AS column_name, if({name} IS NULL, 'missing', 'invalid') AS problem,
    {name}::VARCHAR AS raw_value
FROM checked WHERE {name} IS NULL OR NOT {name}_ok
"""
_CHECKED_COLUMNS = (
    "ts geo_location device_info protocol severity attack_type payload packet_length"
)
VALIDATE_LOG = f"""
WITH checked AS MATERIALIZED (
    SELECT *, event_time IS NOT NULL AS ts_ok,
        len(string_split(geo_location, ', ')) = 2 AS geo_location_ok,
        product IS NOT NULL AS device_info_ok,
        protocol IN ('TCP', 'UDP', 'ICMP') AS protocol_ok,
        severity IN ('Low', 'Medium', 'High') AS severity_ok,
        attack_type IN ('Malware', 'Intrusion', 'DDoS') AS attack_type_ok,
        true AS payload_ok, true AS packet_length_ok
    FROM ({TIMED_LOG}) JOIN ({DEVICE_FIELDS}) USING (row_id)
)
{union_all(_FINDING_TEMPLATE, _CHECKED_COLUMNS)}
"""

EXPORT_LOG_BY_CLASS = f"""
SELECT row_id, event_time,
    * EXCLUDE (row_id, ts, user_info, event_time, event_day) RENAME (alerts AS alert_trigger)
FROM ({TIMED_LOG}) WHERE attack_type = 'Malware'
"""
