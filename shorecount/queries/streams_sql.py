"""Batch DuckDB SQL equivalents of the final tables produced by the ``streams`` queries."""

from shorecount.queries.ingest_sql import SCAN_SURVEY, ingested_cte
from shorecount.queries.population_sql import backcast_cte

# Computes the backcast from the ingested values instead of the stored tables.
ingested_backcast_cte = f"""{ingested_cte},
survey AS (SELECT geoid, variable, estimate, moe FROM delivered_survey),
census_long AS (SELECT geoid, variable, value FROM delivered_census), {backcast_cte}"""

STREAM_SURVEY_INGEST = SCAN_SURVEY

STREAM_BACKCAST = (
    f"WITH {ingested_backcast_cte} SELECT geoid, fips, year, population FROM backcast"
)

STREAM_FETCH_PROGRESS = """
SELECT product, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS response_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       count(DISTINCT (state_code, county_code)) FILTER (http_status = 200) AS counties_reached,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL"""

STREAM_FLOODED_POPULATION = """
SELECT geoid[:5] AS fips, level_ft, count(*) AS cell_count, sum(area) AS area,
       coalesce(sum(population), 0) AS people, min(published_at) AS first_published_at
FROM (SELECT cell_id, level_ft, min(published_at) AS published_at FROM flooded GROUP BY ALL)
JOIN cells USING (cell_id)
WHERE geoid IS NOT NULL AND level_ft BETWEEN 0 AND 5 GROUP BY ALL"""
