"""DuckDB SQL equivalents of the ``steps`` queries."""

from shorecount.queries.flooding_sql import CLASSIFY_ELEVATION, exposed_cte
from shorecount.queries.ingest_sql import ingested_cte
from shorecount.queries.population_sql import (
    backcast_cte,
    controls,
    counts,
    published_select,
    upper_backcast_cte,
    vintage_label_expr,
)

WIDE_CENSUS = f"WITH {counts} SELECT * EXCLUDE (pphu) FROM counts"

STATE_BLOCK_GROUPS = f"{WIDE_CENSUS} WHERE try_cast(geoid[:2] AS INTEGER) <= 56"

ENCLOSING_AREAS = """
SELECT DISTINCT geoid, geoid[:2] AS state, geoid[:5] AS county, geoid[:11] AS tract
FROM census_long"""

PADDED_REQUEST_CODES = """
SELECT DISTINCT response_id, repeat('0', 2 - length(state_code)) || state_code AS state_code,
       repeat('0', 3 - length(county_code)) || county_code AS county_code,
       printf('%04d', page) AS page
FROM responses"""

REQUESTED_COUNTIES = f"""
SELECT state_code || county_code AS fips, count(*) AS responses
FROM ({PADDED_REQUEST_CODES}) GROUP BY ALL"""

DELIVERED_VALUES = f"""
WITH {ingested_cte}
SELECT * FROM delivered_survey
UNION ALL SELECT geoid, fips, variable, value, NULL, response_id FROM delivered_census"""

LABELLED_SURVEY = f"SELECT DISTINCT *, {vintage_label_expr} AS vintage FROM survey"

UPPER_SURVEY = "SELECT DISTINCT geoid, variable, estimate + moe AS estimate FROM survey"

FILLED_TOTALS = (
    r"""SELECT fips, coalesce(COLUMNS('^[hp]\d+$'), 0) FROM county_history"""
)

GROUP_QUARTERS_SHARE = f"""
WITH {counts} SELECT geoid, fips, group_quarters / nullif(population, 0) AS share FROM counts"""

STRICT_COUNTY_COUNTS = f"""
WITH {counts}
SELECT fips, if(count(*) = count(housing), sum(housing), NULL) AS housing,
       if(count(*) = count(population), sum(population), NULL) AS population,
       if(count(*) = count(group_quarters), sum(group_quarters), NULL) AS group_quarters
FROM counts GROUP BY fips"""

KNOWN_COUNTY_COUNTS = f"""
WITH {counts}
SELECT fips, coalesce(sum(housing), 0) AS housing, coalesce(sum(population), 0) AS population,
       coalesce(sum(group_quarters), 0) AS group_quarters
FROM counts GROUP BY fips"""

COUNTS_BESIDE_CONTROLS = f"""
WITH {controls}
SELECT known.*, h AS control_housing, p AS control_population
FROM ({KNOWN_COUNTY_COUNTS}) known
LEFT JOIN (SELECT * FROM controls WHERE year = 2010) USING (fips)"""

COUNTS_BESIDE_COUNTY_SUM = f"""
WITH {counts}
SELECT geoid, fips, population,
       coalesce(sum(population) OVER (PARTITION BY fips), 0) AS county_population
FROM counts"""

STOCK_BESIDE_COUNTY_STOCK = f"""
WITH {backcast_cte} SELECT geoid, fips, year, stock, county_stock FROM backcast WHERE surveyed"""

SURVEY_BESIDE_CENSUS = f"""
WITH {counts}
SELECT geoid, geoid[:5] AS fips, s.geoid IS NOT NULL AS surveyed, c.geoid IS NOT NULL AS counted,
       surveyed_homes, housing
FROM (SELECT geoid, max(estimate) FILTER (variable = 'B25034_001') AS surveyed_homes
      FROM survey GROUP BY geoid) s
FULL JOIN counts c USING (geoid)"""

STOCK_BESIDE_PAST_COUNTS = f"""
WITH {backcast_cte}
SELECT * FROM (SELECT geoid, year, stock FROM stocks) NATURAL FULL JOIN observed_counts"""

BACKCAST_WORKINGS = f"""
WITH {backcast_cte}
SELECT geoid, fips, year, stock, factor, homes AS housing, seed, population
FROM backcast WHERE year < 2010"""

ANCHORED_BACKCAST = f"""
WITH {backcast_cte}
SELECT geoid, fips, year, population, if(year = 2010, 'census', 'backcast') AS basis
FROM backcast"""

PUBLISHED_POPULATIONS = f"WITH {backcast_cte} {published_select}"

PUBLISHED_UPPER_POPULATIONS = f"WITH {upper_backcast_cte} {published_select}"

RECENT_DECADES = f"""
SELECT * EXCLUDE (p1940fin, p1950fin, p1960fin) FROM ({PUBLISHED_POPULATIONS})"""

RANKED_ELEVATION_TIERS = f"""
SELECT geoid, fips, tier,
       CASE tier WHEN 'indirect' THEN 1 WHEN 'direct' THEN 2 WHEN 'inundated' THEN 3 END
           AS tier_rank,
       population
FROM ({CLASSIFY_ELEVATION})"""

COUNTY_TIERS = f"WITH {exposed_cte} SELECT * EXCLUDE (level_ft) FROM timeline_tiers"
