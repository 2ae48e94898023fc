"""DuckDB SQL equivalents of the ``audits`` queries."""

from shorecount.queries.ingest_sql import counties_cte
from shorecount.queries.population_sql import (
    HOUSING_BACKCAST,
    backcast_cte,
    projected_history_cte,
)

# Computes error metrics from a preceding ``pairs (fips, year, estimated, observed)`` CTE.
_errors_cte = """
errors AS (
    SELECT fips, year, count(*) AS pairs, avg(error) AS bias, sqrt(avg(error * error)) AS spread,
           avg(percent) AS mean_percent, median(percent) AS median_percent
    FROM (SELECT *, estimated - observed AS error,
                 100 * abs(error / nullif(observed, 0)) AS percent FROM pairs)
    WHERE error IS NOT NULL GROUP BY ALL
),
error_summary AS (
    SELECT fips, year, pairs, if(abs(bias) < 1e-6, 0, bias) AS mean_error,
           if(spread < 1e-6, 0, spread) AS rmse, if(mean_percent < 1e-6, 0, mean_percent) AS mape,
           if(median_percent < 1e-6, 0, median_percent) AS median_ape
    FROM errors
)"""

HOLDOUT_ERRORS = f"""
WITH {backcast_cte},
pairs AS (
    SELECT fips, year, b.population AS estimated, o.population AS observed
    FROM backcast b JOIN observed_counts o USING (geoid, year)
), {_errors_cte}
SELECT * FROM error_summary"""

HOUSING_HOLDOUT_ERRORS = f"""
WITH {backcast_cte},
pairs AS (
    SELECT fips, year, homes AS estimated, housing AS observed
    FROM backcast JOIN observed_counts USING (geoid, year)
), {_errors_cte}
SELECT * FROM error_summary"""

PROJECTION_HOLDOUT = f"""
WITH {backcast_cte},
history AS (SELECT * FROM backcast WHERE year < 2010),
targets AS (SELECT fips, year, p AS population FROM controls), {projected_history_cte},
pairs AS (
    SELECT j.fips, year, j.population AS estimated, c.population AS observed
    FROM projection j JOIN counts c USING (geoid)
), {_errors_cte}
SELECT * EXCLUDE (year) FROM error_summary"""

CONTROL_TOTAL_AUDIT = f"""
WITH {backcast_cte}
SELECT fips, year, sum(population) AS unit_sum, max(p) AS control_population,
       round(unit_sum - control_population, 2) + 0 AS gap,
       CASE WHEN control_population IS NULL THEN 'no_control'
            WHEN unit_sum IS NULL THEN 'no_estimate'
            WHEN gap = 0 THEN 'balanced' ELSE 'off' END AS verdict
FROM backcast GROUP BY fips, year"""

BACKCAST_GAP_REASONS = f"""
WITH {backcast_cte}
SELECT geoid, fips, year, CASE
    WHEN year = 2010 THEN 'not_counted'
    WHEN fips NOT IN (SELECT fips FROM county_history) THEN 'no_controls'
    WHEN h = 0 OR p = 0 OR base_h = 0 OR base_p = 0 THEN 'zero_control'
    WHEN geoid NOT IN (SELECT geoid FROM survey) THEN 'not_surveyed'
    WHEN year >= first_gap THEN 'missing_vintage'
    WHEN county_stock = 0 THEN 'no_stock'
    WHEN pphu IS NULL THEN 'no_household_size'
    ELSE 'zero_seed_sum' END AS reason
FROM backcast
LEFT JOIN (SELECT fips, min(year) AS first_gap FROM built WHERE built IS NULL GROUP BY fips)
    USING (fips)
WHERE population IS NULL"""

INPUT_COVERAGE_AUDIT = f"""
WITH {counties_cte},
units AS (
    SELECT geoid[:5] AS fips, geoid IN (SELECT geoid FROM census_long) AS counted,
           geoid IN (SELECT geoid FROM survey) AS surveyed,
           geoid IN (SELECT geoid FROM cells WHERE geoid IS NOT NULL) AS gridded
    FROM (SELECT geoid FROM census_long UNION SELECT geoid FROM survey
          UNION SELECT geoid FROM cells WHERE geoid IS NOT NULL)
)
SELECT fips, fips IN (SELECT fips FROM counties) AS listed,
       fips IN (SELECT fips FROM county_history) AS has_history,
       fips IN (SELECT fips FROM tides WHERE tide_ft IS NOT NULL) AS has_tide,
       count(*) FILTER (counted AND surveyed) AS matched_units,
       count(*) FILTER (counted AND NOT surveyed) AS census_only_units,
       count(*) FILTER (surveyed AND NOT counted) AS survey_only_units,
       count(*) FILTER (gridded) AS grid_units,
       count(*) FILTER (gridded AND NOT counted) AS uncounted_grid_units
FROM (SELECT fips FROM units UNION SELECT fips FROM counties
      UNION SELECT fips FROM county_history UNION SELECT fips FROM tides)
LEFT JOIN units USING (fips) GROUP BY fips"""

SURVEY_QUALITY_AUDIT = """
WITH once AS (
    SELECT DISTINCT *, geoid[:5] AS fips,
           regexp_full_match(variable, 'B25034_0(0[1-9]|10)') AS expected
    FROM survey
),
mismatched AS (
    SELECT geoid FROM once WHERE expected GROUP BY geoid
    HAVING count(estimate) = 10 AND sum(if(variable = 'B25034_001', -estimate, estimate)) != 0
)
SELECT fips, count(DISTINCT geoid) AS units, max(all_rows) - count(*) AS repeated_rows,
       count(*) FILTER (NOT expected) AS unknown_rows,
       10 * units - count(estimate) FILTER (expected) AS missing_estimates,
       count(DISTINCT geoid) FILTER (geoid IN (SELECT geoid FROM mismatched)) AS total_mismatches,
       count(*) FILTER (expected AND moe > estimate AND estimate > 0) AS unreliable_estimates
FROM once JOIN (SELECT geoid[:5] AS fips, count(*) AS all_rows FROM survey GROUP BY 1) USING (fips)
GROUP BY fips"""

FLOOD_LAYER_AUDIT = """
WITH unnested AS (
    SELECT level_ft, count(*) AS missed
    FROM (SELECT cell_id, level_ft + 1 AS level_ft FROM flooded
          EXCEPT SELECT cell_id, level_ft FROM flooded)
    GROUP BY level_ft
)
SELECT level_ft, count(*) AS listed_rows, count(DISTINCT cell_id) AS listed_cells,
       count(DISTINCT cell_id) FILTER (area IS NULL) AS orphan_cells,
       count(DISTINCT cell_id) FILTER (area IS NOT NULL AND geoid IS NULL) AS unassigned_cells,
       coalesce(max(missed), 0) AS unnested_cells
FROM flooded LEFT JOIN cells USING (cell_id) LEFT JOIN unnested USING (level_ft)
GROUP BY level_ft"""

COLUMN_SUMMARY = """
WITH entries AS (
    SELECT unnest(['survey.estimate', 'survey.moe']) AS column_name,
           unnest([estimate, moe]) AS entry
    FROM survey
    UNION ALL
    SELECT unnest(['cells.area', 'cells.elevation_m', 'cells.population']),
           unnest([area, elevation_m, population])
    FROM cells
)
SELECT column_name, count(v) AS known_values, count(*) - count(v) AS missing_values,
       min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM (SELECT column_name, if(isnan(entry), NULL, entry) AS v FROM entries) GROUP BY column_name"""

BACKCAST_ERROR_AUTOCORRELATION = f"""
WITH errors AS (
    SELECT unnest([geoid[:2], 'all']) AS state_code, year, geoid, b.housing / o.housing - 1 AS error
    FROM ({HOUSING_BACKCAST}) b JOIN observed_counts o USING (geoid, year)
    WHERE b.housing IS NOT NULL AND o.housing > 0 AND geoid IN (SELECT geoid FROM cells)
),
centred AS (SELECT *, error - avg(error) OVER (PARTITION BY state_code, year) AS z FROM errors),
touching AS (
    SELECT DISTINCT a.geoid AS one, b.geoid AS other
    FROM (SELECT geoid, grid_x + unnest([1, -1, 0, 0]) AS grid_x,
                 grid_y + unnest([0, 0, 1, -1]) AS grid_y FROM cells) a
    JOIN cells b USING (grid_x, grid_y) WHERE one < other
),
linked AS (
    SELECT state_code, year, count(*) AS pairs, sum(a.z * b.z) AS products
    FROM centred a JOIN centred b USING (state_code, year)
    JOIN touching ON (a.geoid = one AND b.geoid = other) GROUP BY ALL
)
SELECT state_code, year, count(*) AS units, coalesce(pairs, 0) AS links,
       if(sum(z * z) >= 1e-12, count(*) / pairs * products / sum(z * z), NULL) AS morans_i
FROM centred LEFT JOIN linked USING (state_code, year) GROUP BY state_code, year, pairs, products"""

# Matches the output of ``holdout_error_intervals``, excluding the interval columns.
STATE_HOLDOUT_ERRORS = f"""
WITH {backcast_cte},
pairs AS (
    SELECT unnest([geoid[:2], 'all']) AS fips, geoid[:11] AS tract, year,
           b.population AS estimated, o.population AS observed
    FROM backcast b JOIN observed_counts o USING (geoid, year)
    WHERE b.population - o.population IS NOT NULL
), {_errors_cte}
SELECT fips AS state_code, year, unnest(['mean_error', 'rmse', 'mape']) AS metric, pairs, tracts,
       unnest([mean_error, rmse, mape]) AS value
FROM error_summary
JOIN (SELECT fips, year, count(DISTINCT tract) AS tracts FROM pairs GROUP BY ALL) USING (fips, year)
"""
