"""DuckDB SQL equivalents of the ``flooding`` queries. Lowercase names hold shared SQL fragments."""

from shorecount.queries.population_sql import backcast_cte, counts, projection_cte

land_cells_cte = """
land_cells AS (
    SELECT cell_id, geoid, geoid[:5] AS fips, grid_x, grid_y, area,
           if(isnan(elevation_m), NULL, elevation_m) AS e, coalesce(population, 0) AS people
    FROM cells WHERE geoid IS NOT NULL
)"""

losses_cte = f"""{land_cells_cte},
cell_levels AS (
    SELECT c.*, f.cell_id IS NOT NULL AS wet
    FROM (SELECT *, unnest(range(6))::INTEGER AS level_ft FROM land_cells) c
    LEFT JOIN (SELECT DISTINCT cell_id, level_ft FROM flooded) f USING (cell_id, level_ft)
),
dry AS (
    SELECT geoid, fips, level_ft, count(*) FILTER (NOT wet) AS dry_cells,
           sum(if(wet, 0, area)) AS dry_area, sum(if(wet, 0, people)) AS dry_people
    FROM cell_levels GROUP BY ALL
),
losses AS (
    SELECT d.*, today.dry_area AS base_area, 1 - d.dry_area / nullif(today.dry_area, 0) AS loss,
           1 - d.dry_people / nullif(today.dry_people, 0) AS people_loss
    FROM dry d JOIN dry today ON (today.geoid = d.geoid AND today.level_ft = 0)
),
tidal AS (
    SELECT l.*, l.level_ft + tide_ft AS tide_level_ft, high.loss AS tidal_loss
    FROM losses l LEFT JOIN tides USING (fips)
    LEFT JOIN losses high ON (high.geoid = l.geoid AND high.level_ft = l.level_ft + tide_ft)
),
scenarios (year, level_ft) AS (VALUES (2010, 0), (2058, 1), (2082, 2), (2100, 3))"""

_tier_columns = """population, population * loss AS inundated, population * tidal_loss AS direct,
    population * (tidal_loss > 0)::INTEGER AS indirect"""

_tier_sums = (
    "sum(inundated) AS inundated, sum(direct) AS direct, sum(indirect) AS indirect"
)

exposed_cte = f"""{losses_cte}, {counts},
exposed AS (SELECT tidal.*, {_tier_columns} FROM tidal LEFT JOIN counts USING (geoid)),
timeline AS (
    SELECT fips, year, level_ft, {_tier_sums}
    FROM exposed JOIN scenarios USING (level_ft) GROUP BY ALL
),
timeline_tiers AS (
    SELECT fips, year, level_ft, unnest(['Indirect', 'Direct', 'Inundated']) AS exposure,
           unnest([1, 2, 3]) AS tier_rank, unnest([indirect, direct, inundated]) AS people
    FROM timeline
)"""

elevation_tier_expr = """
    CASE WHEN e IS NULL THEN 'unknown' WHEN e <= 0.5 THEN 'inundated' WHEN e < 1.25 THEN 'direct'
         WHEN e <= 10 THEN 'indirect' ELSE 'none' END"""

_flood_curve_template = """
    CASE WHEN {x} <= 0 THEN 100 WHEN {x} <= 0.25 THEN 100 - 300 * {x}
         WHEN {x} <= 0.5 THEN 43.75 - 75 * {x} WHEN {x} <= 0.75 THEN 18.75 - 25 * {x}
         WHEN {x} > 0.75 THEN 0 END"""

_binary_exposure_template = f"""
WITH {land_cells_cte}
SELECT geoid, fips, sum(people) AS population, sum(if({{rule}}, people, 0)) AS exposed_people,
       sum(if({{rule}}, area, 0)) AS exposed_area
FROM land_cells GROUP BY ALL"""

DRY_LAND_AREA = (
    f"WITH {losses_cte} SELECT geoid, fips, level_ft, dry_cells, dry_area FROM dry"
)

LAND_LOSS = (
    f"WITH {losses_cte} SELECT geoid, fips, level_ft, base_area, loss FROM losses"
)

EXPOSURE_INUNDATED = f"""
WITH {exposed_cte} SELECT geoid, fips, level_ft, population, inundated FROM exposed"""

EXPOSURE_DIRECT = f"WITH {exposed_cte} SELECT geoid, fips, level_ft, tide_level_ft, direct FROM exposed"

EXPOSURE_INDIRECT = f"""
WITH {exposed_cte} SELECT geoid, fips, level_ft, tidal_loss > 0 AS affected, indirect FROM exposed"""

EXPOSURE_TIERS = f"""
WITH {exposed_cte}
SELECT geoid, fips, level_ft, unnest(['Indirect', 'Direct', 'Inundated']) AS exposure,
       unnest([1, 2, 3]) AS tier_rank,
       unnest([indirect - direct, direct - inundated, inundated]) AS people
FROM exposed"""

EXPOSURE_TIMELINE = f"WITH {exposed_cte} SELECT * FROM timeline"

EXPOSURE_REPORT = f"""
WITH {exposed_cte}
SELECT *, coalesce(sum(people) OVER (PARTITION BY fips, year ORDER BY tier_rank DESC
                                     ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) AS stack_low,
       stack_low + coalesce(people, 0) AS stack_high
FROM timeline_tiers"""

EXPOSURE_UNDERCOUNT_ROLLUP = f"""
WITH {exposed_cte}
SELECT area_type, area_code, year, level_ft, count(*) AS units, {_tier_sums},
       1 - sum(inundated) / nullif(sum(indirect), 0) AS missed_share
FROM (SELECT *, unnest(['county', 'state', 'nation']) AS area_type,
             unnest([fips, geoid[:2], 'all']) AS area_code
      FROM exposed JOIN scenarios USING (level_ft)
      WHERE inundated + direct + indirect IS NOT NULL)
GROUP BY ALL"""

scenario_population_cte = f"""{losses_cte}, {projection_cte},
people AS (
    SELECT geoid, 2010 AS year, population FROM counts
    UNION ALL
    SELECT geoid, unnest([2058, 2082, 2100]), unnest([
        0.2 * max(population) FILTER (year = 2050) + 0.8 * max(population) FILTER (year = 2060),
        0.8 * max(population) FILTER (year = 2080) + 0.2 * max(population) FILTER (year = 2090),
        max(population) FILTER (year = 2100)])
    FROM projection GROUP BY geoid
)"""

# Inputs to ``retreat_projection``: its leading columns and each block group's centroid.
DISPLACEMENT = f"""
WITH {scenario_population_cte},
centres AS (
    SELECT geoid, avg(grid_x) / 10 AS x_km, avg(grid_y) / 10 AS y_km FROM cells GROUP BY ALL
)
SELECT geoid, fips, year, population, greatest(population * loss, 0) AS displaced,
       greatest(0.25 * (population - displaced), 0) AS room, x_km, y_km
FROM losses JOIN scenarios USING (level_ft) JOIN people USING (geoid, year)
JOIN centres USING (geoid)
WHERE population * loss IS NOT NULL"""

EXPOSURE_PROJECTED = f"""
WITH {scenario_population_cte}
SELECT fips, year, level_ft, sum(population) AS population, {_tier_sums}
FROM (SELECT fips, year, level_ft, {_tier_columns}
      FROM tidal JOIN scenarios USING (level_ft) LEFT JOIN people USING (geoid, year))
GROUP BY ALL"""

EXPOSURE_HISTORICAL = f"""
WITH {losses_cte}, {backcast_cte}
SELECT fips, year, sum(population) AS population, {_tier_sums}
FROM (SELECT fips, year, {_tier_columns}
      FROM (SELECT *, unnest(range(1940, 2020, 10))::INTEGER AS year FROM tidal WHERE level_ft = 3)
      LEFT JOIN backcast USING (geoid, fips, year))
GROUP BY ALL"""

EXPOSURE_ONSET = f"""
WITH {losses_cte}
SELECT geoid, fips, min(year) FILTER (tidal_loss > 0) AS tidal_year,
       min(year) FILTER (loss > 0) AS inundation_year,
       min(year) FILTER (loss >= 0.5) AS half_lost_year
FROM tidal JOIN scenarios USING (level_ft) GROUP BY ALL"""

EXPOSURE_HOTSPOTS = f"""
WITH {exposed_cte}
SELECT geoid[:2] AS state_code, row_number() OVER (
           PARTITION BY geoid[:2] ORDER BY round(inundated, 4) DESC, geoid)::INTEGER AS place,
       geoid, loss, inundated
FROM exposed WHERE level_ft = 3 AND inundated > 0 QUALIFY place <= 20"""

EXPOSURE_BY_CELL_WEIGHTS = f"""
WITH {exposed_cte}
SELECT geoid, fips, level_ft, if(abs(inundated) < 1e-6, 0, inundated) AS by_area,
       if(abs(population * people_loss) < 1e-6, 0, population * people_loss) AS by_cells
FROM exposed"""

EXPOSED_HOUSING_BY_VINTAGE = f"""
WITH {losses_cte}
SELECT fips, level_ft, vintage, sum(estimate * loss) AS homes,
       sum((estimate + moe) * loss) AS homes_upper
FROM (SELECT *, printf('B25034_%03d', unnest(range(2, 11))) AS variable,
             'a' || unnest(range(2019, 1930, -10)) AS vintage
      FROM losses WHERE level_ft > 0)
LEFT JOIN (SELECT DISTINCT * FROM survey) USING (geoid, variable) GROUP BY ALL"""

EXPOSURE_COASTAL_ZONE = _binary_exposure_template.format(rule="e <= 10")

EXPOSURE_FLOODPLAIN = _binary_exposure_template.format(rule="e < 0.75")

EXPOSURE_HIGH_WATER = _binary_exposure_template.format(rule="e <= 0.5")

EXPOSURE_MODEL_COMPARISON = f"""
WITH {land_cells_cte}
SELECT fips, sum(people) AS population, sum(if(e IS NULL, people, 0)) AS unknown_elevation,
       sum(if(e <= 10, people, 0)) AS coastal_zone, sum(if(e < 0.75, people, 0)) AS floodplain,
       sum(if(e <= 0.5, people, 0)) AS high_water, sum(if(e <= 0.5, people, 0)) AS inundated,
       sum(if(e > 0.5 AND e < 1.25, people, 0)) AS direct,
       sum(if(e BETWEEN 1.25 AND 10, people, 0)) AS indirect
FROM land_cells GROUP BY fips"""

CLASSIFY_ELEVATION = f"""
WITH {land_cells_cte}
SELECT geoid, fips, {elevation_tier_expr} AS tier, count(*) AS cell_count, sum(area) AS area,
       sum(people) AS population
FROM land_cells GROUP BY ALL"""

FLOOD_PROBABILITY = f"""
SELECT cell_id, {_flood_curve_template.format(x="e")} AS probability_now,
       {_flood_curve_template.format(x="(e - 0.5)")} AS probability_risen
FROM (SELECT cell_id, if(isnan(elevation_m), NULL, elevation_m) AS e FROM cells)"""

EXPECTED_FLOODED_POPULATION = f"""
WITH {land_cells_cte},
expected AS (
    SELECT fips, rise_cm,
           coalesce(sum(people * {_flood_curve_template.format(x="(e - rise_cm / 100)")} / 100), 0) AS risen
    FROM (SELECT *, unnest([0, 50, 90, 180]) AS rise_cm FROM land_cells) GROUP BY ALL
)
SELECT fips, rise_cm, if(abs(risen) < 1e-6, 0, risen) AS expected_people,
       if(abs(risen - today) < 1e-6, 0, risen - today) AS added_people
FROM expected JOIN (SELECT fips, risen AS today FROM expected WHERE rise_cm = 0) USING (fips)"""

ELEVATION_PROFILE = f"""
WITH {land_cells_cte}
SELECT fips, top_cm,
       sum(if(e <= top_cm / 100 AND (top_cm = 0 OR e > (top_cm - 25) / 100), people, 0))
           AS band_people,
       sum(if(e <= top_cm / 100, people, 0)) AS cumulative_people,
       sum(if(e <= top_cm / 100, area, 0)) AS cumulative_area
FROM (SELECT *, unnest(range(0, 1001, 25))::INTEGER AS top_cm FROM land_cells) GROUP BY ALL"""

LOW_LAND_VERSUS_LAYERS = f"""
WITH {losses_cte}
SELECT fips, level_ft, count(*) FILTER (low AND wet) AS both_cells,
       count(*) FILTER (low AND NOT wet) AS low_only_cells,
       count(*) FILTER (wet AND NOT low) AS listed_only_cells,
       sum(if(low AND wet, people, 0)) AS both_people,
       sum(if(low AND NOT wet, people, 0)) AS low_only_people,
       sum(if(wet AND NOT low, people, 0)) AS listed_only_people
FROM (SELECT *, e <= 0.3048::DOUBLE * level_ft AS low FROM cell_levels WHERE e IS NOT NULL)
GROUP BY ALL"""

FLOODED_UNITS = f"""
WITH {losses_cte}
SELECT state_code, level_ft, count(DISTINCT cell_id) AS cell_count,
       count(DISTINCT geoid) AS unit_count, count(DISTINCT geoid[:11]) AS tract_count
FROM (SELECT *, unnest([geoid[:2], 'all']) AS state_code FROM cell_levels WHERE wet) GROUP BY ALL"""

FLOOD_PROXIMITY = f"""
WITH {land_cells_cte},
wet AS (SELECT * FROM cells WHERE cell_id IN (SELECT cell_id FROM flooded WHERE level_ft = 3)),
along_rows AS (
    SELECT grid_x + dx AS grid_x, grid_y, min(abs(dx)) AS across
    FROM (SELECT grid_x, grid_y, unnest(range(-10, 11)) AS dx FROM wet) GROUP BY ALL
),
nearest AS (
    SELECT grid_x, grid_y + dy AS grid_y, min(greatest(across, abs(dy))) AS distance
    FROM (SELECT *, unnest(range(-10, 11)) AS dy FROM along_rows) GROUP BY ALL
)
SELECT fips, coalesce(distance, 11)::INTEGER AS band, count(*) AS cell_count, sum(people) AS people
FROM land_cells LEFT JOIN nearest USING (grid_x, grid_y)
WHERE cell_id NOT IN (SELECT cell_id FROM wet) GROUP BY ALL"""

NEAREST_TIDES = f"""
WITH {losses_cte}, {counts},
runs AS (
    SELECT geoid, fips, tide_ft, grid_y, min(grid_x)::BIGINT AS west, max(grid_x)::BIGINT AS east
    FROM (SELECT *, grid_x - row_number() OVER (PARTITION BY geoid, grid_y ORDER BY grid_x) AS run
          FROM land_cells LEFT JOIN tides USING (fips))
    GROUP BY geoid, fips, tide_ft, grid_y, run
),
nearest AS (
    SELECT a.geoid,
           min({{'squared': pow(greatest(a.west - b.east, b.west - a.east, 0), 2)
                                + pow(a.grid_y::BIGINT - b.grid_y, 2),
                 'fips': b.fips, 'tide_ft': b.tide_ft}}) AS gauge
    FROM runs a, runs b WHERE a.tide_ft IS NULL AND b.tide_ft IS NOT NULL GROUP BY ALL
    UNION
    SELECT geoid, {{'squared': 0, 'fips': fips, 'tide_ft': tide_ft}}
    FROM runs WHERE tide_ft IS NOT NULL
)
SELECT u.geoid, u.fips, gauge.tide_ft AS tide_ft, coalesce(gauge.squared > 0, false) AS filled,
       gauge.fips AS source_fips, 100 * sqrt(gauge.squared) AS distance_m,
       population * loss AS direct
FROM (SELECT DISTINCT geoid, fips FROM land_cells) u
LEFT JOIN nearest USING (geoid) LEFT JOIN counts USING (geoid)
LEFT JOIN losses l ON l.geoid = u.geoid AND l.level_ft = 3 + gauge.tide_ft"""
