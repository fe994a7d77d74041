"""DuckDB statements for the address queries."""

from vigilog.queries._shared_sql import (
    ADDRESS_LOCATIONS,
    LOCATED_LOG,
    TIMED_LOG,
    ipv4_to_int,
    union_all,
)
from vigilog.queries.places_sql import BUILD_GAZETTEER, GEOCODE_LOG

_USES = union_all(
    "SELECT '{name}' AS ip_role, {name}_ip AS address FROM attack_log",
    "source destination proxy",
)

_ENDPOINT = """
SELECT row_id, '{name}' AS ip_role, attack_type, {name}_lat AS lat, {name}_lon AS lon,
    CASE attack_type WHEN 'Malware' THEN 'red' WHEN 'DDoS' THEN 'green' WHEN 'Intrusion' THEN 'blue'
        ELSE 'white' END AS color,
    CASE attack_type WHEN 'Malware' THEN 'triangle-down' WHEN 'DDoS' THEN 'diamond-dot'
        WHEN 'Intrusion' THEN 'circle-dot' END AS symbol,
    {name}_ip AS address
FROM located WHERE attack_type IS NOT NULL
"""
STYLED_ENDPOINTS = (
    f"WITH located AS ({LOCATED_LOG}) {union_all(_ENDPOINT, 'source destination')}"
)

GEOLOCATE_IP_ROLES = f"""
SELECT row_id,
    source_ip, source_lat, source_lon, source_country, source_city,
    destination_ip, destination_lat, destination_lon, destination_country, destination_city,
    proxy_ip, proxy_lat, proxy_lon, proxy_country, proxy_city
FROM ({LOCATED_LOG})
"""

ADDRESS_CITY_COUNTRY = f"""
SELECT address, country, city, count(*) FILTER (ip_role = 'source') AS n_source,
    count(*) FILTER (ip_role = 'destination') AS n_destination,
    count(*) FILTER (ip_role = 'proxy') AS n_proxy
FROM ({_USES}) JOIN ({ADDRESS_LOCATIONS}) USING (address)
GROUP BY address, country, city
"""

IP_LOCATION_COVERAGE = f"""
SELECT ip_role,
    CASE WHEN address IS NULL THEN 'missing'
        WHEN {ipv4_to_int("address")} IS NULL THEN 'not_ipv4'
        WHEN ip_start IS NULL THEN 'unlisted'
        WHEN lat IS NULL OR lon IS NULL OR country IS NULL OR city IS NULL THEN 'partial'
        ELSE 'located' END AS outcome,
    count(*) AS n, count(DISTINCT address) AS n_addresses,
    100 * n / (SELECT count(*) FROM attack_log) AS pct
FROM ({_USES}) LEFT JOIN ({ADDRESS_LOCATIONS}) USING (address)
GROUP BY ip_role, outcome
"""

# Split the address space at network boundaries and assign each range to its most specific network.
IP_BLOCKS_TO_RANGES = f"""
WITH spans AS (
    SELECT *, {ipv4_to_int("split_part(network, '/', 1)")} AS low,
        low + (1::BIGINT << (32 - split_part(network, '/', 2)::INT)) AS beyond
    FROM ip_blocks WHERE NOT contains(network, ':')
), stretches AS (
    SELECT cut AS ip_start, lead(cut) OVER (ORDER BY cut) - 1 AS ip_end
    FROM (SELECT DISTINCT unnest([low, beyond]) AS cut FROM spans)
)
SELECT ip_start, ip_end, network, lat, lon, country, city
FROM stretches JOIN spans ON ip_start >= low AND ip_start < beyond
QUALIFY row_number() OVER (PARTITION BY ip_start ORDER BY beyond - low) = 1
"""

MAP_POINTS = f"""
SELECT * EXCLUDE (address) FROM ({STYLED_ENDPOINTS}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

MAP_DENSITY_GRID = f"""
SELECT ip_role, attack_type, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
    count(*) AS n, count(DISTINCT address) AS n_addresses
FROM ({STYLED_ENDPOINTS}) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""

CLAIMED_LOCATION_DISTANCE = f"""
SELECT row_id, geo_lat, geo_lon, source_lat, source_lon, source_country,
    2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS distance_km,
    proxy_ip IS NOT NULL AS via_proxy
FROM (
    SELECT *, sin(radians(source_lat - geo_lat) / 2) ** 2
        + cos(radians(geo_lat)) * cos(radians(source_lat))
        * sin(radians(source_lon - geo_lon) / 2) ** 2 AS haversine
    FROM ({LOCATED_LOG}) JOIN ({GEOCODE_LOG}) USING (row_id)
)
"""

REVERSE_GEOCODE_SOURCES = f"""
WITH sources AS (
    SELECT source_ip, source_lat AS lat, source_lon AS lon, count(*) AS n
    FROM ({LOCATED_LOG}) WHERE source_lat IS NOT NULL AND source_lon IS NOT NULL GROUP BY ALL
), nearest AS (
    SELECT source_ip, geonameid, name, state,
        2 * 6371 * asin(sqrt(least(1, sin(radians(g.lat - s.lat) / 2) ^ 2
            + cos(radians(s.lat)) * cos(radians(g.lat)) * sin(radians(g.lon - s.lon) / 2) ^ 2)))
            AS distance_km
    FROM sources s, ({BUILD_GAZETTEER}) g
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY round(distance_km, 9), geonameid) = 1
)
FROM sources LEFT JOIN nearest USING (source_ip)
"""

# ``steps`` holds the earliest arrival at each address within each number of hops.
# The recursion stops when no arrival time improves.
_ARRIVALS = f"""
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT row_id, event_time, source_ip, malware_indicators, severity, list_filter(
        [source_ip, proxy_ip, destination_ip], lambda text: {ipv4_to_int("text")} IS NOT NULL
    ) AS route
    FROM ({TIMED_LOG}) WHERE event_time IS NOT NULL
), hops AS MATERIALIZED (
    SELECT row_id, event_time, unnest(route[:-2]) AS origin, unnest(route[2:]) AS address
    FROM routes WHERE len(route) > 1
), starts AS MATERIALIZED (
    SELECT source_ip AS address, event_time, row_id FROM routes
    WHERE malware_indicators = 'IoC Detected' AND severity = 'High' AND route[1] = source_ip
), steps(n_hops, address, arrival) AS (
    SELECT 0, address, min(event_time) FROM starts GROUP BY address
    UNION ALL
    SELECT n_hops + 1, address, arrival FROM (
        SELECT n_hops, address, min(offer) AS arrival, min(known) AS known FROM (
            SELECT n_hops, address, arrival AS offer, arrival AS known FROM steps
            UNION ALL
            SELECT n_hops, hops.address, event_time, NULL
            FROM steps JOIN hops ON origin = steps.address AND event_time >= arrival
        ) GROUP BY n_hops, address
    ) QUALIFY bool_or(arrival IS DISTINCT FROM known) OVER ()
), reached AS MATERIALIZED (
    SELECT address, min(arrival) AS first_reached, min(n_hops) AS min_hops FROM steps GROUP BY ALL
)"""

ATTACK_SPREAD = f"""{_ARRIVALS}, endings AS (
    FROM starts
    UNION ALL
    SELECT hops.address, event_time, row_id
    FROM hops JOIN reached ON origin = reached.address AND event_time >= first_reached
)
SELECT address, first_reached, min(row_id) AS via_row_id, min_hops
FROM reached JOIN endings USING (address) WHERE event_time = first_reached GROUP BY ALL
"""

ATTACK_ROUTES = f"""{_ARRIVALS}, firsts AS MATERIALIZED (
    SELECT address, first_reached, min(n_hops) AS step
    FROM steps JOIN reached USING (address) WHERE arrival = first_reached GROUP BY ALL
), tree AS MATERIALIZED (
    SELECT address, first_reached, first(origin ORDER BY row_id) AS came_from,
        min(row_id) AS hop_row_id
    FROM (
        SELECT address, first_reached, NULL AS origin, row_id
        FROM firsts JOIN starts USING (address) WHERE step = 0 AND event_time = first_reached
        UNION ALL
        SELECT firsts.address, first_reached, origin, row_id
        FROM firsts JOIN hops ON hops.address = firsts.address AND event_time = first_reached
        JOIN steps ON steps.address = origin AND n_hops = step - 1 AND arrival <= event_time
    ) GROUP BY ALL
), lineage(address, ancestor, distance) AS (
    SELECT address, address, 0::BIGINT FROM tree
    UNION ALL
    SELECT lineage.address, came_from, distance + 1
    FROM lineage JOIN tree ON tree.address = ancestor WHERE came_from IS NOT NULL
)
FROM tree JOIN (
    SELECT address, arg_max(ancestor, distance) AS compromised_source, max(distance) AS n_hops
    FROM lineage GROUP BY address
) USING (address) JOIN (
    SELECT ancestor AS address, count(*) - 1 AS n_downstream FROM lineage GROUP BY ancestor
) USING (address)
"""
