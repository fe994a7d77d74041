"""DuckDB statements for the gazetteer and geocoding queries."""

from vigilog.queries._shared_sql import summary_stats_sql

PLACES_WITH_STATE = """
SELECT p.* REPLACE (replace(coalesce(admin1_code, ''), '.0', '') AS admin1_code), r.state
FROM places p
LEFT JOIN admin_regions r ON r.code = 'IN.' || replace(coalesce(p.admin1_code, ''), '.0', '')
"""

POPULATION_BY_STATE_PRESENCE = f"""
SELECT has_state, count(geonameid) AS n_places, {summary_stats_sql("population")}
FROM (VALUES (true), (false)) AS sides(has_state)
LEFT JOIN ({PLACES_WITH_STATE}) ON has_state = (state IS NOT NULL)
GROUP BY has_state
"""

TOP_PLACES = f"""
WITH counted AS (FROM ({PLACES_WITH_STATE}) WHERE population IS NOT NULL)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY population DESC, geonameid)::INT
        AS place_rank,
    geonameid, name, state, population
FROM (
    SELECT if(state IS NULL, 'without_state', 'with_state') AS list_name, * FROM counted
    UNION ALL
    SELECT 'overall', * FROM counted WHERE population <> 0
)
QUALIFY place_rank <= if(list_name = 'overall', 10, 20)
"""

POPULATION_OUTLIERS = f"""
SELECT geonameid, name, state, population FROM ({PLACES_WITH_STATE}) WHERE population > 30000000
"""

BUILD_GAZETTEER = f"""
SELECT * FROM ({PLACES_WITH_STATE})
WHERE population <> 0 AND population <= 30000000
QUALIFY row_number() OVER (PARTITION BY name, state ORDER BY population DESC, geonameid) = 1
"""

GAZETTEER_CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT CASE
        WHEN population = 0 THEN if(state IS NULL, 'zero_without_state', 'zero_with_state')
        WHEN population > 30000000 THEN 'above_cap'
        WHEN population IS NULL THEN 'null_population'
        WHEN geonameid IN (SELECT geonameid FROM ({BUILD_GAZETTEER})) THEN 'kept'
        ELSE 'duplicate' END AS fate
    FROM ({PLACES_WITH_STATE})
)
SELECT outcome, count(fate) AS n
FROM unnest(['zero_without_state', 'zero_with_state', 'above_cap', 'null_population', 'duplicate',
    'kept']) AS outcomes(outcome)
LEFT JOIN judged ON fate = outcome
GROUP BY outcome
"""

ALIAS_COORDINATES = f"""
SELECT geonameid, alt_name, is_historic, lat, lon, population
FROM alternate_names JOIN ({BUILD_GAZETTEER}) USING (geonameid)
"""

NAME_LOOKUP = f"""
SELECT known AS name, origin, geonameid, lat, lon, population, state
FROM (
    SELECT name AS known, 'primary' AS origin, geonameid FROM places
    UNION ALL
    SELECT alt_name, 'alias', geonameid FROM alternate_names WHERE alt_name IS NOT NULL
) JOIN ({BUILD_GAZETTEER}) USING (geonameid)
QUALIFY row_number() OVER (PARTITION BY known ORDER BY origin DESC, population DESC, geonameid) = 1
"""

HISTORIC_NAME_COUNT = """
SELECT count(*) AS n_aliases, count(*) FILTER (is_historic = '1') AS n_historic FROM alternate_names
"""

_PARSED_LOCATIONS = """
SELECT *, string_split(geo_location, ', ') AS pieces, pieces[1] AS city,
    if(len(pieces) = 2, pieces[2], NULL) AS claimed_state
FROM attack_log
"""

_MATCHED_LOCATIONS = f"""
SELECT c.*, origin, geonameid, state, lat AS geo_lat, lon AS geo_lon
FROM ({_PARSED_LOCATIONS}) c LEFT JOIN ({NAME_LOOKUP}) ON name = city
"""

GEOCODE_LOG = f"""
SELECT row_id, geo_lat, geo_lon, geo_location, geo_location AS city_state FROM ({_MATCHED_LOCATIONS})
"""

UNRESOLVED_ROWS = (
    f"SELECT row_id, geo_location FROM ({_MATCHED_LOCATIONS}) WHERE origin IS NULL"
)

GEOCODE_CITY = f"""
SELECT row_id, city, geonameid, lat AS geo_lat, lon AS geo_lon
FROM ({_PARSED_LOCATIONS}) LEFT JOIN ({BUILD_GAZETTEER}) ON name = city
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY population DESC, geonameid) = 1
"""


def _geocode_cascade_sql(n_strategies: int) -> str:
    return f"""
    WITH claims AS ({_PARSED_LOCATIONS}), cities AS ({BUILD_GAZETTEER}), candidates AS (
        SELECT row_id, 1 AS strategy, g.*
        FROM claims JOIN cities g ON name = city AND state = claimed_state
        UNION ALL
        SELECT row_id, 2, g.* FROM claims JOIN cities g ON state = city AND name = claimed_state
        UNION ALL
        SELECT row_id, 3, g.* FROM claims JOIN cities g ON name = city
        UNION ALL
        SELECT row_id, if(is_historic = '1', 5, 4), g.*
        FROM claims
        JOIN alternate_names a ON alt_name = city
        JOIN cities g ON g.geonameid = a.geonameid
    )
    SELECT row_id,
        coalesce(['city_state', 'swapped', 'city', 'alias', 'historic'][strategy], 'unresolved')
            AS matched_by,
        geonameid, state, lat AS geo_lat, lon AS geo_lon
    FROM claims LEFT JOIN (FROM candidates WHERE strategy <= {n_strategies}) USING (row_id)
    QUALIFY
        row_number() OVER (PARTITION BY row_id ORDER BY strategy, population DESC, geonameid) = 1
    """


GEOCODE_CITY_STATE = f"SELECT * EXCLUDE (state) FROM ({_geocode_cascade_sql(2)})"

GEOCODE_CASCADE = _geocode_cascade_sql(5)

GEOCODE_COVERAGE = f"""
WITH outcomes AS (
    SELECT 'city_state' AS strategy, row_id, geo_lat FROM ({GEOCODE_CITY_STATE})
    UNION ALL SELECT 'city', row_id, geo_lat FROM ({GEOCODE_CITY})
    UNION ALL SELECT 'city_and_alias', row_id, geo_lat FROM ({GEOCODE_LOG})
), sizes AS (
    SELECT 'city_state' AS strategy, count(state) AS lookup_size FROM ({BUILD_GAZETTEER})
    UNION ALL SELECT 'city', count(DISTINCT name) FROM ({BUILD_GAZETTEER})
    UNION ALL SELECT 'city_and_alias', count(*) FROM ({NAME_LOOKUP})
)
SELECT strategy, count(row_id) AS n_records, count(row_id) - count(geo_lat) AS n_missing,
    100 * n_missing / nullif(n_records, 0) AS pct_missing,
    count(DISTINCT city) FILTER (geo_lat IS NULL) AS n_missing_cities, lookup_size
FROM sizes LEFT JOIN (outcomes JOIN ({_PARSED_LOCATIONS}) USING (row_id)) USING (strategy)
GROUP BY strategy, lookup_size
"""

TOP_UNRESOLVED = f"""
WITH misses AS (
    SELECT 'city_before_aliases' AS list_name, city AS item
    FROM ({GEOCODE_CITY}) WHERE geo_lat IS NULL
    UNION ALL SELECT 'city', city FROM ({_MATCHED_LOCATIONS}) WHERE geo_lat IS NULL
    UNION ALL SELECT 'location', geo_location FROM ({_MATCHED_LOCATIONS}) WHERE geo_lat IS NULL
)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, item)::INT AS miss_rank,
    item, count(*) AS n
FROM misses WHERE item IS NOT NULL GROUP BY list_name, item
QUALIFY miss_rank <= 30
"""

ATTACKS_BY_STATE = f"""
SELECT state, attack_type, count(*) AS n, count(DISTINCT geonameid) AS n_places,
    count(*) FILTER (severity = 'High') AS n_high,
    count(*) FILTER (claimed_state <> state) AS n_state_conflicts,
    n / sum(n) OVER (PARTITION BY state) AS share_of_state
FROM ({_MATCHED_LOCATIONS}) WHERE geonameid IS NOT NULL GROUP BY state, attack_type
"""
