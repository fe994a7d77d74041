"""DuckDB statements for the feature table, the crosstabs and the flow diagrams."""

from vigilog.queries._shared_sql import LOCATED_LOG, union_all

FEATURE_TABLE = f"""
SELECT row_id, event_time,
    source_ip, source_lat, source_lon, source_country, source_city,
    destination_ip, destination_lat, destination_lon, destination_country, destination_city,
    if(source_port > 49151, 1, 0) AS source_port_ephemeral,
    if(destination_port > 49151, 1, 0) AS destination_port_ephemeral,
    protocol, if(protocol = 'UDP', 1, 0) AS protocol_udp,
    if(protocol = 'TCP', 1, 0) AS protocol_tcp,
    packet_length, if(packet_type = 'Control', 1, 0) AS packet_type_control,
    traffic_type, if(traffic_type = 'DNS', 1, 0) AS traffic_type_dns,
    if(traffic_type = 'HTTP', 1, 0) AS traffic_type_http,
    payload, if(malware_indicators = 'IoC Detected', 1, 0) AS malware_indicators, anomaly_score,
    if(alerts = 'Alert Triggered', 1, 0) AS alert_trigger, attack_type,
    if(attack_signature = 'Known Pattern A', 1, 0) AS attack_signature_a,
    action_taken, if(action_taken = 'Logged', 1, 0) AS action_taken_logged,
    if(action_taken = 'Blocked', 1, 0) AS action_taken_blocked,
    CASE severity WHEN 'Low' THEN -1 WHEN 'Medium' THEN 0 WHEN 'High' THEN 1 END AS severity,
    device_info, network_segment, if(network_segment = 'Segment A', 1, 0) AS network_segment_a,
    if(network_segment = 'Segment B', 1, 0) AS network_segment_b,
    geo_location, if(len(pieces) = 2, pieces[1], NULL) AS geo_city,
    if(len(pieces) = 2, pieces[2], NULL) AS geo_state,
    proxy_ip, proxy_lat, proxy_lon, proxy_country, proxy_city,
    if(firewall_logs = 'Log Data', 1, 0) AS firewall_logs,
    if(ids_alerts = 'Alert Data', 1, 0) AS ids_alerts,
    if(log_source = 'Firewall', 1, 0) AS log_source_firewall
FROM (SELECT *, string_split(geo_location, ', ') AS pieces FROM ({LOCATED_LOG}))
"""

_CODE_COUNTS = """
SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS n,
    n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, category)::INT AS freq_rank
FROM features WHERE {name} IS NOT NULL GROUP BY {name}
"""
_CODED = """source_port_ephemeral destination_port_ephemeral severity packet_type_control
    malware_indicators alert_trigger attack_signature_a firewall_logs ids_alerts
    log_source_firewall"""
ENCODED_CATEGORY_SHARES = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE}), meanings(column_name, meaning) AS (
    VALUES ('packet_type_control', 'Control'), ('malware_indicators', 'IoC Detected'),
        ('alert_trigger', 'Alert Triggered'), ('attack_signature_a', 'Known Pattern A'),
        ('firewall_logs', 'Log Data'), ('ids_alerts', 'Alert Data'),
        ('log_source_firewall', 'Firewall')
)
SELECT column_name, category,
    CASE WHEN column_name = 'severity' THEN ['Low', 'Medium', 'High'][category::INT + 2]
        WHEN category = '1' THEN coalesce(meaning, 'Ephemeral')
        ELSE 'Not ' || coalesce(meaning, 'ephemeral') END AS label,
    n, share, freq_rank
FROM ({union_all(_CODE_COUNTS, _CODED)}) LEFT JOIN meanings USING (column_name)
"""

CROSSTAB_PERCENT = """
WITH pairs AS (
    SELECT 'source_port' AS crosstab, attack_type AS row_value,
        if(source_port > 49151, '1', '0') AS col_value
    FROM attack_log
    UNION ALL
    SELECT 'destination_port', attack_type, if(destination_port > 49151, '1', '0') FROM attack_log
    UNION ALL
    SELECT 'protocol', attack_type, protocol FROM attack_log
    UNION ALL
    SELECT 'log_source', if(firewall_logs = 'Log Data', '1', '0'),
        if(log_source = 'Firewall', '1', '0')
    FROM attack_log
), cells AS (
    SELECT *, count(*) AS seen FROM pairs
    WHERE row_value IS NOT NULL AND col_value IS NOT NULL GROUP BY ALL
)
SELECT crosstab, row_value, col_value, coalesce(seen, 0) AS n,
    100 * n / sum(n) OVER (PARTITION BY crosstab) AS pct
FROM (SELECT DISTINCT crosstab, row_value FROM cells)
JOIN (SELECT DISTINCT crosstab, col_value FROM cells) USING (crosstab)
LEFT JOIN cells USING (crosstab, row_value, col_value)
"""

_RANKED_ROLE = """
SELECT '{name}' AS ip_role, {name}_country AS country,
    row_number() OVER (ORDER BY count(*) DESC, {name}_country) AS place
FROM located WHERE {name}_country IS NOT NULL GROUP BY {name}_country QUALIFY place <= 10
"""
_LEADERS = f"""
located AS MATERIALIZED ({LOCATED_LOG}),
leaders AS ({union_all(_RANKED_ROLE, "source destination proxy")})
"""


def _folded(role: str) -> str:
    return f"""CASE WHEN {role}_country IN (SELECT country FROM leaders WHERE ip_role = '{role}')
        THEN {role}_country WHEN {role}_country IS NOT NULL THEN 'other' END AS {role}_country"""


TOP_COUNTRIES = f"""
WITH {_LEADERS}
SELECT row_id, {_folded("source")}, {_folded("proxy")}, {_folded("destination")} FROM located
"""

COUNTRY_PATHS = f"""
SELECT source_country, proxy_country, destination_country, count(*) AS n
FROM ({TOP_COUNTRIES}) WHERE COLUMNS('_country') IS NOT NULL GROUP BY ALL
"""

COUNTRY_FLOW_NODES = f"""
WITH {_LEADERS}, stages(ip_role, stage, stage_order) AS (
    VALUES ('source', 'SIP', 1), ('destination', 'DIP', 2), ('proxy', 'PIP', 3)
)
SELECT (row_number() OVER (ORDER BY stage_order, place) - 1)::INT AS node_id, stage, country,
    stage || ' ' || country AS label
FROM (FROM leaders UNION ALL SELECT ip_role, 'other', 11 FROM stages) JOIN stages USING (ip_role)
"""

COUNTRY_FLOW_LINKS = f"""
WITH paths AS ({COUNTRY_PATHS}), nodes AS ({COUNTRY_FLOW_NODES}), hops AS (
    SELECT 'SIP ' || source_country AS source_label, 'PIP ' || proxy_country AS target_label, n
    FROM paths
    UNION ALL
    SELECT 'PIP ' || proxy_country, 'DIP ' || destination_country, n FROM paths
)
SELECT s.node_id AS source_node, t.node_id AS target_node, source_label, target_label,
    sum(n)::BIGINT AS n
FROM hops JOIN nodes s ON s.label = source_label JOIN nodes t ON t.label = target_label
GROUP BY ALL
"""

_ATTRIBUTES = """source_country destination_country source_port_ephemeral destination_port_ephemeral
    protocol packet_type_control traffic_type malware_indicators alert_trigger attack_signature_a
    action_taken severity network_segment firewall_logs ids_alerts log_source_firewall"""
_STAGES = [*_ATTRIBUTES.split(), "attack_type"]

_FLOW_RECORDS = f"""
SELECT {", ".join(_STAGES)}
FROM (SELECT * EXCLUDE (source_country, destination_country) FROM ({FEATURE_TABLE}))
JOIN ({TOP_COUNTRIES}) USING (row_id)
"""
_COMPLETE_RECORDS = f"FROM ({_FLOW_RECORDS}) WHERE COLUMNS(*) IS NOT NULL"

ATTRIBUTE_CROSSTAB = f"""
SELECT * EXCLUDE (attack_type),
    count(*) FILTER (attack_type = 'Malware') AS n_malware,
    count(*) FILTER (attack_type = 'Intrusion') AS n_intrusion,
    count(*) FILTER (attack_type = 'DDoS') AS n_ddos,
    count(*) FILTER (attack_type NOT IN ('Malware', 'Intrusion', 'DDoS')) AS n_other
FROM ({_COMPLETE_RECORDS}) GROUP BY ALL
"""

_STOPS = f"""
SELECT stop::INT AS stop, {_STAGES}[stop] AS stage, route[stop] AS value, route[stop + 1] AS onward
FROM (
    SELECT [{", ".join(f"{stage}::VARCHAR" for stage in _STAGES)}] AS route,
        unnest(range(1, {len(_STAGES) + 1})) AS stop
    FROM ({_COMPLETE_RECORDS})
)
"""

ATTRIBUTE_FLOW_NODES = f"""
SELECT (row_number() OVER (ORDER BY stop, value) - 1)::INT AS node_id, stage, value,
    stage || ' ' || value AS label
FROM (
    SELECT stop, stage, value FROM ({_STOPS})
    UNION VALUES (1, 'source_country', 'other'), (2, 'destination_country', 'other')
)
"""

ATTRIBUTE_FLOW_LINKS = f"""
WITH nodes AS MATERIALIZED ({ATTRIBUTE_FLOW_NODES})
SELECT stop AS hop, s.stage AS source_stage, s.value AS source_value, t.stage AS target_stage,
    t.value AS target_value, s.node_id AS source_node, t.node_id AS target_node, count(*) AS n
FROM ({_STOPS}) here
JOIN nodes s ON s.stage = here.stage AND s.value = here.value
JOIN nodes t ON t.stage = {_STAGES}[stop + 1] AND t.value = onward
GROUP BY ALL
"""

_OBSERVED = """
SELECT '{name}' AS attribute, {name}::VARCHAR AS level, attack_type, count(*) AS seen
FROM records WHERE {name} IS NOT NULL AND attack_type IN ('Malware', 'Intrusion', 'DDoS')
GROUP BY level, attack_type
"""
ATTRIBUTE_CLASS_ASSOCIATION = f"""
WITH records AS MATERIALIZED ({_FLOW_RECORDS}),
observed AS MATERIALIZED ({union_all(_OBSERVED, _ATTRIBUTES)}), cells AS (
    SELECT attribute, level, attack_type, coalesce(seen, 0) AS actual,
        of_level * of_type / sum(actual) OVER (PARTITION BY attribute) AS expected
    FROM (SELECT attribute, level, sum(seen) AS of_level FROM observed GROUP BY ALL)
    JOIN (SELECT attribute, attack_type, sum(seen) AS of_type FROM observed GROUP BY ALL)
        USING (attribute)
    LEFT JOIN observed USING (attribute, level, attack_type)
), scored AS (
    SELECT attribute, coalesce(sum(actual), 0)::BIGINT AS n, count(DISTINCT level) AS n_levels,
        least(n_levels, count(DISTINCT attack_type)) AS m,
        if(m >= 2, sum((actual - expected) ** 2 / expected), NULL) AS chi_square
    FROM unnest({_ATTRIBUTES.split()}) AS chosen(attribute) LEFT JOIN cells USING (attribute)
    GROUP BY attribute
)
SELECT attribute, n, n_levels, chi_square, sqrt(chi_square / (n * (m - 1))) AS cramers_v FROM scored
"""

FEATURE_CROSSTAB = """
WITH pairs AS (
    SELECT row_id, attack_type AS row_value, action_taken AS col_value
    FROM attack_log WHERE attack_type IS NOT NULL AND action_taken IS NOT NULL
)
SELECT row_value, col_value, count(row_id) AS n, 100 * n / (SELECT count(*) FROM pairs) AS pct
FROM (SELECT DISTINCT row_value FROM pairs) CROSS JOIN (SELECT DISTINCT col_value FROM pairs)
LEFT JOIN pairs USING (row_value, col_value)
GROUP BY row_value, col_value
"""

CROSSTAB_RESIDUALS = """
WITH cells AS (
    SELECT attack_type AS row_value, source_ip AS col_value, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY attack_type) AS n_row,
        sum(count(*)) OVER (PARTITION BY source_ip) AS n_col, sum(count(*)) OVER () AS n_all
    FROM attack_log WHERE attack_type IS NOT NULL AND source_ip IS NOT NULL
    GROUP BY attack_type, source_ip
)
SELECT row_value, col_value, n, 100 * n / n_row AS row_pct, 100 * n / n_col AS col_pct,
    n_row * n_col / n_all AS expected,
    (n - expected) / nullif(sqrt(expected * (n_all - n_row) * (n_all - n_col)) / n_all, 0)
        AS residual
FROM cells
"""

_TEXT_ATTRIBUTES = """source_country destination_country protocol traffic_type action_taken
    network_segment"""
_PATTERN_COLUMNS = ", ".join(
    f"chosen[list_position(places, {position})]::{'VARCHAR' if name in _TEXT_ATTRIBUTES else 'INT'}"
    f" AS {name}"
    for position, name in enumerate(_ATTRIBUTES.split(), 1)
)

# Each pattern tracks its matching records in a bitmap. Patterns are extended recursively with the
# values of later attributes.
_PATTERNS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT record, unnest(cell) AS value, generate_subscripts(cell, 1) AS place
    FROM (
        SELECT row_number() OVER () AS record,
            [{", ".join(f"{stage}::VARCHAR" for stage in _STAGES)}] AS cell
        FROM ({_FLOW_RECORDS}) WHERE attack_type IN ('Malware', 'Intrusion', 'DDoS')
    )
), items AS MATERIALIZED (
    SELECT place, item, count(*) AS n_used,
        string_agg(if(value = item, '1', '0'), '' ORDER BY record)::BIT AS holders
    FROM cells JOIN (SELECT DISTINCT place, value AS item FROM cells WHERE value IS NOT NULL)
        USING (place)
    GROUP BY place, item
), patterns(places, chosen, matches) AS (
    SELECT [place], [item], holders FROM items
    WHERE place < {len(_STAGES)} AND 20 * bit_count(holders) >= n_used
    UNION ALL
    SELECT list_append(places, place), list_append(chosen, item), matches & holders
    FROM (SELECT *, unnest(range(places[-1] + 1, {len(_STAGES)})) AS place FROM patterns)
    JOIN items USING (place) WHERE 20 * bit_count(matches & holders) >= n_used
), typed AS (
    SELECT places, chosen, item, bit_count(matches & holders) AS n_type,
        bit_count(holders) / n_used AS share
    FROM patterns JOIN items ON place = {len(_STAGES)}
)"""
_PATTERN_MEASURES = f"""
    {_PATTERN_COLUMNS}, len(places)::INT AS n_attributes, sum(n_type)::BIGINT AS n,
    max(if(item = 'Malware', n_type, 0)) AS n_malware,
    max(if(item = 'Intrusion', n_type, 0)) AS n_intrusion,
    max(if(item = 'DDoS', n_type, 0)) AS n_ddos,
    first(item ORDER BY n_type DESC, item) AS top_type, max(n_type) / n AS confidence,
    confidence / first(share ORDER BY n_type DESC, item) AS lift"""

FREQUENT_ATTACK_PATTERNS = f"""{_PATTERNS}
SELECT {_PATTERN_MEASURES} FROM typed GROUP BY places, chosen
"""

TELLING_ATTACK_PATTERNS = f"""{_PATTERNS}, parts AS MATERIALIZED (
    SELECT *, list_filter(places, lambda own: own <> left_out) AS part_places,
        list_filter(chosen, lambda own, nth: places[nth] <> left_out) AS part_chosen
    FROM (
        SELECT *, unnest(places) AS left_out FROM (
            SELECT *, n_type / sum(n_type) OVER (PARTITION BY places, chosen) AS own_share
            FROM typed
        )
    )
), rated(places, chosen, item, n_type, share, own_share, best_of_parts) AS (
    SELECT places, chosen, item, n_type, share, own_share, share FROM parts WHERE len(places) = 1
    UNION ALL
    FROM (
        SELECT p.places, p.chosen, p.item, p.n_type, p.share, p.own_share,
            max(greatest(r.own_share, r.best_of_parts))
        FROM rated r JOIN parts p
            ON p.part_places = r.places AND p.part_chosen = r.chosen AND p.item = r.item
        GROUP BY ALL
    )
)
FROM (
    SELECT {_PATTERN_MEASURES},
        confidence - first(best_of_parts ORDER BY n_type DESC, item) AS improvement
    FROM rated GROUP BY places, chosen
) WHERE improvement >= 0.02
"""
