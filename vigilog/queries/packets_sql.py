"""DuckDB statements for the packet, payload and user-agent queries."""

from vigilog.queries._shared_sql import (
    ADDRESS_LOCATIONS,
    AUDITED_LOG,
    TIMED_LOG,
    ipv4_to_int,
)

PAYLOAD_AUDIT = f"""
SELECT row_id, payload_length, header_diff, valid_headers,
    CASE low WHEN 20 THEN 1402 WHEN 8 THEN 1454 ELSE 0 END - payload_length AS payload_min_diff,
    CASE low WHEN 20 THEN 1442 WHEN 8 THEN 1454 ELSE 0 END - payload_length AS payload_max_diff,
    payload, packet_length, packet_type, protocol, is_filler
FROM ({AUDITED_LOG})
"""

INVALID_PACKETS = f"""
SELECT row_id, protocol, packet_length, header_diff,
    CASE WHEN header_diff < low THEN 'too_short' WHEN header_diff > high THEN 'too_long'
        ELSE 'unknown_length' END AS reason
FROM ({AUDITED_LOG}) WHERE NOT valid_headers
"""

PAYLOAD_AUDIT_SUMMARY = f"""
SELECT if(grouping(protocol) = 1, 'all', 'protocol') AS scope, protocol, count(*) AS n,
    count(*) FILTER (valid_headers) AS n_valid, n - n_valid AS n_invalid,
    count(*) FILTER (is_filler) AS n_filler, n - n_filler AS n_not_filler
FROM ({AUDITED_LOG}) GROUP BY ROLLUP (protocol)
"""

PAYLOAD_ENTROPY = """
WITH shares AS (
    SELECT row_id, count(*) / sum(count(*)) OVER (PARTITION BY row_id) AS p
    FROM (SELECT row_id, unnest(regexp_extract_all(payload, '(?s).')) AS symbol FROM attack_log)
    GROUP BY row_id, symbol
)
SELECT row_id, length(payload)::INT AS payload_length,
    if(payload IS NULL, NULL, count(p))::INT AS n_symbols,
    if(payload IS NULL, NULL, coalesce(sum(p * log2(1 / p)), 0)) AS entropy
FROM attack_log LEFT JOIN shares USING (row_id) GROUP BY row_id, payload
"""

OBFUSCATED_PAYLOAD_SOURCES = f"""
SELECT source_ip, country, count(*) AS n, count(*) FILTER (entropy > 4.8) AS n_obfuscated,
    count(*) FILTER (NOT valid_headers) AS n_invalid, max(entropy) AS max_entropy
FROM ({AUDITED_LOG}) JOIN ({PAYLOAD_ENTROPY}) USING (row_id)
JOIN ({ADDRESS_LOCATIONS}) ON address = source_ip
GROUP BY source_ip, country HAVING n_obfuscated > 0
"""

PAYLOAD_LANGUAGE = r"""
WITH tokens AS (
    SELECT row_id, unnest(regexp_extract_all(lower(payload), '\pL+')) AS token FROM attack_log
)
SELECT row_id, count(token)::INT AS n_words, count(word)::INT AS n_known,
    if(n_words > 0 AND 2 * n_known >= n_words, 'latin', 'not_latin') AS label
FROM attack_log LEFT JOIN tokens USING (row_id) LEFT JOIN lexicon ON word = token
GROUP BY row_id
"""

DEVICE_FIELDS = r"""
WITH cut AS (
    SELECT row_id, split_part(device_info, '/', 1) AS product,
        device_info[length(product) + 2:] AS after_slash,
        split_part(after_slash, ' (', 1) AS product_version,
        after_slash[length(product_version) + 3:] AS inside,
        split_part(inside, ')', 1) AS platform_text,
        inside[length(platform_text) + 2:] AS rest
    FROM attack_log
)
SELECT row_id, product, product_version, string_split(platform_text, '; ') AS platform,
    regexp_extract_all(rest, '[^ \t\n\x0B\f\r]+') AS trailing_tokens
FROM attack_log
LEFT JOIN (FROM cut WHERE contains(inside, ')') AND NOT contains(product_version, '/'))
    USING (row_id)
"""

DEVICE_PLATFORMS_BY_CLASS = f"""
SELECT product, platform[1] AS main_platform, attack_type, count(*) AS n,
    count(DISTINCT source_ip) AS n_sources,
    n / sum(n) OVER (PARTITION BY product, main_platform) AS share
FROM attack_log JOIN ({DEVICE_FIELDS}) USING (row_id)
WHERE product IS NOT NULL AND attack_type IS NOT NULL
GROUP BY product, main_platform, attack_type
"""


def _extract_indicators_sql(source_sql: str, text_column: str) -> str:
    """Build SQL that explodes ``text_column`` into distinct ``indicator`` and ``kind`` rows."""
    return rf"""
    SELECT *, CASE WHEN {ipv4_to_int("indicator")} IS NOT NULL THEN 'ipv4'
        WHEN regexp_full_match(indicator, '[0-9a-f]+') AND length(indicator) IN (32, 40, 64)
            AND len(list_distinct(string_split(indicator, ''))) >= 3 THEN 'hash'
        WHEN regexp_full_match(indicator, '([a-z0-9]([a-z0-9-]*[a-z0-9])?\.)+[a-z][a-z]+')
            THEN 'domain' END AS kind
    FROM (
        SELECT DISTINCT * EXCLUDE ({text_column}),
            translate(trim(unnest(regexp_extract_all({text_column}, '[\pL0-9._-]+')), '.'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS indicator
        FROM ({source_sql})
    ) WHERE kind IS NOT NULL
    """


PAYLOAD_INDICATORS = f"""
SELECT kind, indicator, count(*) AS n,
    count(*) FILTER (malware_indicators = 'IoC Detected') AS n_flagged,
    count(DISTINCT source_ip) AS n_sources,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({_extract_indicators_sql(TIMED_LOG, "payload")}) GROUP BY ALL
"""

_DECODED_PAYLOADS = """
WITH RECURSIVE steps(row_id, layers, data) AS (
    SELECT row_id, []::VARCHAR[], encode(payload) FROM attack_log WHERE payload IS NOT NULL
    UNION ALL
    SELECT row_id, list_append(layers, layer), CASE layer
        WHEN 'hex' THEN unhex(text) WHEN 'base64' THEN from_base64(text)
        ELSE unhex(array_to_string([
            if(piece LIKE '!%__' ESCAPE '!', piece[2:], hex(piece))
            FOR piece IN regexp_extract_all(text, '%[0-9A-Fa-f]{2}|%|[^%]+')
        ], '')) END
    FROM (
        SELECT *, try(decode(data)) AS text, CASE
            WHEN regexp_full_match(text, '([0-9A-Fa-f]{2}){8,}') THEN 'hex'
            WHEN length(text) >= 16 AND length(text) % 4 = 0
                AND regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}') THEN 'base64'
            WHEN regexp_matches(text, '%[0-9A-Fa-f]{2}') THEN 'percent' END AS layer
        FROM steps
    ) WHERE layer IS NOT NULL
)
SELECT row_id, layers, octet_length(data) AS n_bytes, sha256(data) AS sha256,
    try(decode(data)) AS decoded_text
FROM steps QUALIFY len(layers) = max(len(layers)) OVER (PARTITION BY row_id)
"""

PAYLOAD_DECODING = f"""
WITH unwrapped AS MATERIALIZED ({_DECODED_PAYLOADS}), found AS (
    SELECT row_id, list(indicator ORDER BY indicator) AS listed
    FROM ({_extract_indicators_sql("FROM unwrapped", "decoded_text")}) GROUP BY row_id
)
SELECT row_id, layers, n_bytes, sha256, decoded_text,
    if(payload IS NULL, NULL, coalesce(listed, [])) AS indicators
FROM attack_log LEFT JOIN unwrapped USING (row_id) LEFT JOIN found USING (row_id)
"""

OBFUSCATION_CHAINS = f"""
WITH shown AS (
    SELECT row_id, list(indicator) AS visible
    FROM ({_extract_indicators_sql("SELECT row_id, payload FROM attack_log", "payload")}) GROUP BY row_id
)
SELECT array_to_string(layers, ' ') AS chain, count(*) AS n, count(DISTINCT source_ip) AS n_sources,
    count(DISTINCT sha256) AS n_contents, count(decoded_text) AS n_readable,
    count(*) FILTER (NOT list_has_all(coalesce(visible, []), indicators)) AS n_revealing
FROM ({PAYLOAD_DECODING}) JOIN attack_log USING (row_id) LEFT JOIN shown USING (row_id)
WHERE len(layers) > 0 GROUP BY chain
"""

PAYLOAD_TRANSLATION = rf"""
WITH entries AS (
    FROM glossary WHERE english > ''
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY word, language)
), pieces AS MATERIALIZED (
    SELECT row_id, place, piece, regexp_matches(piece, '\pL') AS is_word,
        if(is_word, lower(replace(piece, chr(304), 'i' || chr(775))), NULL) AS word
    FROM (
        SELECT row_id, unnest(runs) AS piece, generate_subscripts(runs, 1) AS place
        FROM (SELECT row_id, regexp_extract_all(payload, '\pL+|\PL+') AS runs FROM attack_log)
    )
), languages AS MATERIALIZED (
    SELECT row_id, first(language ORDER BY n DESC, language) AS payload_language
    FROM (SELECT row_id, language, count(*) AS n FROM pieces JOIN entries USING (word) GROUP BY ALL)
    GROUP BY row_id
), chosen AS (
    FROM pieces LEFT JOIN languages USING (row_id) LEFT JOIN entries USING (word)
    QUALIFY row_number() OVER (
        PARTITION BY row_id, place ORDER BY language = payload_language DESC, entry_id) = 1
), rendered AS (
    SELECT row_id, payload_language,
        string_agg(if(language <> 'en', english, piece), '' ORDER BY place) AS text,
        count(entry_id) / nullif(count(*) FILTER (is_word), 0) AS share
    FROM chosen GROUP BY row_id, payload_language
)
SELECT audited.*, payload_language,
    CASE WHEN share = 1 THEN 'translated' WHEN share > 0 THEN 'partial' WHEN share = 0 THEN 'failed'
        ELSE 'no_text' END AS translation_status,
    if(share > 0, text, NULL) AS payload_english, share AS translated_share
FROM ({PAYLOAD_AUDIT}) audited LEFT JOIN rendered USING (row_id)
"""
