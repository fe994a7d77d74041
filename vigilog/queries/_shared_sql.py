"""Shared SQL fragments for the DuckDB statements. They favour readability over performance."""


def event_time(expr: str = "ts") -> str:
    """Return SQL that strictly parses ``expr`` as a timestamp, yielding null if it is invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def ipv4_to_int(expr: str) -> str:
    """Return SQL that converts a canonical IPv4 address to an integer, or null if it is invalid."""
    octets = [
        f"try_cast(split_part({expr}, '.', {position}) AS BIGINT)"
        for position in (1, 2, 3, 4)
    ]
    pattern = r"(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND greatest({", ".join(octets)}) < 256
        THEN (({octets[0]} * 256 + {octets[1]}) * 256 + {octets[2]}) * 256 + {octets[3]} END"""


def union_all(template: str, names: str) -> str:
    """Union copies of ``template``, replacing ``{name}`` with each space-separated name."""
    return "\nUNION ALL\n".join(
        f"({template.replace('{name}', name)})" for name in names.split()
    )


def summary_stats_sql(value: str) -> str:
    """Return the select list of summary statistics for a numeric column."""
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS stddev,
        min({value})::DOUBLE AS min_value, quantile_cont({value}::DOUBLE, 0.25) AS q25,
        quantile_cont({value}::DOUBLE, 0.5) AS q50, quantile_cont({value}::DOUBLE, 0.75) AS q75,
        max({value})::DOUBLE AS max_value"""


TIMED_LOG = f"SELECT *, {event_time()} AS event_time, event_time::DATE AS event_day FROM attack_log"

# Every distinct address in the log with its matching ip_ranges row, if any.
ADDRESS_LOCATIONS = f"""
SELECT address, r.*
FROM (
    SELECT address, {ipv4_to_int("address")} AS number
    FROM (SELECT DISTINCT unnest([source_ip, destination_ip, proxy_ip]) AS address FROM attack_log)
    WHERE address IS NOT NULL
) LEFT JOIN ip_ranges r ON number BETWEEN ip_start AND ip_end
"""

LOCATED_LOG = f"""
WITH locations AS MATERIALIZED ({ADDRESS_LOCATIONS})
SELECT l.*,
    s.lat AS source_lat, s.lon AS source_lon, s.country AS source_country, s.city AS source_city,
    d.lat AS destination_lat, d.lon AS destination_lon,
    d.country AS destination_country, d.city AS destination_city,
    p.lat AS proxy_lat, p.lon AS proxy_lon, p.country AS proxy_country, p.city AS proxy_city
FROM ({TIMED_LOG}) l
LEFT JOIN locations s ON s.address = source_ip
LEFT JOIN locations d ON d.address = destination_ip
LEFT JOIN locations p ON p.address = proxy_ip
"""

AUDITED_LOG = f"""
SELECT *,
    length(payload)::INT AS payload_length,
    packet_length::BIGINT - length(payload) - 38 AS header_diff,
    CASE WHEN protocol = 'TCP' THEN 20 WHEN protocol IN ('UDP', 'ICMP') THEN 8 ELSE 0 END AS low,
    CASE WHEN protocol = 'TCP' THEN 60 ELSE low END AS high,
    coalesce(header_diff BETWEEN low AND high, false) AS valid_headers,
    len(list_filter(
        ['lorem', 'ipsum', 'dolor', 'sit amet', 'consectetur', 'adipiscing', 'elit', 'sed do',
         'eiusmod', 'tempor', 'incididunt', 'labore', 'dolore', 'magna', 'aliqua'],
        lambda marker: contains(lower(coalesce(payload, '')), marker))) >= 3 AS is_filler
FROM ({TIMED_LOG})
"""
