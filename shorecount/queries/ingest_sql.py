"""DuckDB SQL equivalents of the ``ingest`` queries. Lowercase names hold shared CTEs."""

counties_cte = r"""
county_fields AS (
    SELECT line_no, list_transform(
        regexp_extract_all(line || ',', '[ \t]*("(?:[^"]|"")*"|[^,"]*?)[ \t]*,', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) AS f
    FROM county_list
    WHERE regexp_full_match(line || ',', '([ \t]*("([^"]|"")*"|[^,"]*)[ \t]*,){5}')
),
counties AS (
    SELECT line_no,
           repeat('0', 2 - length(f[2])) || f[2] || repeat('0', 3 - length(f[3])) || f[3] AS fips,
           f[1] AS state, f[2] AS state_code, f[3] AS county_code, f[4] AS name, f[5] AS class_code
    FROM county_fields
    WHERE regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS DOUBLE) <= 56 AND f[3] IS NOT NULL
)"""

_STANDARD_COLUMNS = """
               WHEN 'decennial' THEN ['H00010001', 'P0010001', 'P0430001']
               WHEN 'survey' THEN flatten(list_transform(
                   range(1, 11), lambda n: [printf('B25034_%03dE', n), printf('B25034_%03dM', n)]))
"""
_EXTRACTED_COLUMNS = """
               WHEN 'decennial' THEN ['H00010001', 'P0430001']
               WHEN 'survey' THEN ['B25034_002E', 'B25034_010E', 'B25034_010M']
"""

verdicts_cte = f"""
bodies AS (
    SELECT DISTINCT *, state_code || county_code AS fips,
           try(from_json_strict(body, '[["VARCHAR"]]')) AS lines,
           ['state', 'county', 'tract', 'block group'] || CASE product {_STANDARD_COLUMNS} END
               AS needed
    FROM responses
),
verdicts AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN lines IS NULL OR len(list_distinct(list_transform(lines, lambda l: len(l)))) != 1
            THEN 'malformed'
        WHEN list_sort(list_filter(lines[1], lambda c: c IN needed)) = list_sort(needed)
            THEN 'usable'
        ELSE 'incomplete' END AS verdict
    FROM bodies
)"""

ingested_cte = f"""{verdicts_cte},
data_rows AS (
    SELECT product, response_id, fetched_at, needed, lines[1] AS header,
           unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS row_no
    FROM verdicts WHERE verdict = 'usable'
),
coded_rows AS (
    SELECT *, list_transform(needed, lambda c: line[list_position(header, c)]) AS f,
           repeat('0', 2 - length(f[1])) || f[1] || repeat('0', 3 - length(f[2])) || f[2] ||
           repeat('0', 6 - length(f[3])) || f[3] || repeat('0', 1 - length(f[4])) || f[4] AS geoid
    FROM data_rows
),
winners AS (
    SELECT * FROM coded_rows WHERE geoid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product, geoid ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
),
entries AS (
    SELECT product, geoid, response_id, unnest(needed[5:]) AS title,
           try_cast(unnest(f[5:]) AS DOUBLE) AS number
    FROM winners
),
delivered AS (
    SELECT *, geoid[:5] AS fips, if(isfinite(number) AND number >= 0, number, NULL) AS value
    FROM entries
),
delivered_census AS (
    SELECT geoid, fips, title AS variable, value, response_id
    FROM delivered WHERE product = 'decennial'
),
delivered_survey AS (
    SELECT geoid, fips, title[:-2] AS variable,
           max(value) FILTER (title LIKE '%E') AS estimate,
           max(value) FILTER (title LIKE '%M') AS moe, response_id
    FROM delivered WHERE product = 'survey' GROUP BY ALL
)"""

SCAN_COUNTY_CODES = f"WITH {counties_cte} SELECT * FROM counties"

VALIDATE_RESPONSES = f"""
WITH {verdicts_cte}
SELECT response_id, product, fips, verdict,
       if(verdict = 'usable', len(lines) - 1, NULL)::INTEGER AS data_rows
FROM verdicts"""

SCAN_DECENNIAL = f"WITH {ingested_cte} SELECT * FROM delivered_census"

SCAN_SURVEY = f"WITH {ingested_cte} SELECT * FROM delivered_survey"

EXTRACT_VARIABLES = f"""
WITH {counties_cte}, {ingested_cte.replace(_STANDARD_COLUMNS, _EXTRACTED_COLUMNS)}
SELECT product, geoid, fips, title AS variable, value, response_id
FROM delivered WHERE fips IN (SELECT fips FROM counties)"""

REFETCH_PLAN = f"""
WITH {counties_cte}, {verdicts_cte},
expected AS (
    SELECT unnest(['decennial', 'survey']) AS product, fips, 1 AS page FROM counties
    UNION SELECT product, fips, page FROM verdicts
    WHERE needed IS NOT NULL AND fips IN (SELECT fips FROM counties)
)
SELECT product, fips, page, count(response_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM expected LEFT JOIN verdicts USING (product, fips, page)
GROUP BY ALL HAVING count(*) FILTER (verdict = 'usable') = 0"""

SURVEY_UPSERT = f"""
WITH {ingested_cte}
SELECT geoid, variable,
       if(d.geoid IS NULL, s.estimate, d.estimate) AS estimate,
       if(d.geoid IS NULL, s.moe, d.moe) AS moe,
       CASE WHEN s.geoid IS NULL THEN 'inserted'
            WHEN d.geoid IS NULL THEN 'kept'
            WHEN s.estimate IS DISTINCT FROM d.estimate OR s.moe IS DISTINCT FROM d.moe
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT DISTINCT * FROM survey) s FULL JOIN delivered_survey d USING (geoid, variable)"""

COLLAPSE_SPACES = r"""
SELECT DISTINCT geoid, name, regexp_replace(name, '[ \t\n\v\f\r]{2,}', ' ', 'g') AS clean_name
FROM census_long WHERE name IS NOT NULL"""
