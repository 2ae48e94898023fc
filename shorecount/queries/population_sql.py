"""DuckDB SQL equivalents of the ``population`` queries. Lowercase names are CTEs and SQL fragments.

The SQL applies the formulas step by step to long-format tables, whereas the library uses
wide-format rows and cancels out the county factors.
"""

counts = """
counts AS (
    SELECT geoid, geoid[:5] AS fips,
           max(value) FILTER (variable = 'H00010001') AS housing,
           max(value) FILTER (variable = 'P0010001') AS population,
           max(value) FILTER (variable = 'P0430001') AS group_quarters,
           (population - group_quarters) / nullif(housing, 0) AS pphu
    FROM census_long GROUP BY geoid
)"""

controls = """
controls AS (
    SELECT fips, unnest(range(1940, 2020, 10))::INTEGER AS year,
           unnest(list_transform([h1940, h1950, h1960, h1970, h1980, h1990, h2000, h2010],
                                 lambda total: coalesce(total, 0))) AS h,
           unnest(list_transform([p1940, p1950, p1960, p1970, p1980, p1990, p2000, p2010],
                                 lambda total: coalesce(total, 0))) AS p
    FROM county_history
)"""

vintage_label_expr = """
    CASE WHEN variable = 'B25034_001' THEN 'totala'
         WHEN regexp_full_match(variable, 'B25034_0(0[3-9]|10)')
             THEN 'a' || (2039 - 10 * variable[-2:]::INTEGER)
         ELSE 'a2019' END"""

decades_cte = """
decades AS (
    SELECT geoid, geoid[:5] AS fips, year, estimate, moe
    FROM (SELECT geoid, unnest(range(1940, 2020, 10))::INTEGER AS year,
                 printf('B25034_%03d', unnest(range(10, 2, -1))) AS variable
          FROM (SELECT DISTINCT geoid FROM survey))
    LEFT JOIN (SELECT DISTINCT * FROM survey) USING (geoid, variable)
)"""

_backcast_from_built_cte = f"""{counts}, {controls},
stocks AS (
    SELECT *, if(count(*) OVER so_far = count(built) OVER so_far, sum(built) OVER so_far, NULL)
        AS stock
    FROM built WINDOW so_far AS (PARTITION BY geoid ORDER BY year)
),
factors AS (
    SELECT fips, year, county_stock, h, p, h / nullif(county_stock, 0) AS factor
    FROM (SELECT fips, year, if(count(*) = count(stock), sum(stock), NULL) AS county_stock
          FROM stocks GROUP BY ALL)
    LEFT JOIN controls USING (fips, year)
),
unit_years AS (
    SELECT geoid, geoid[:5] AS fips, unnest(range(1940, 2020, 10))::INTEGER AS year
    FROM (SELECT geoid FROM survey UNION SELECT geoid FROM census_long)
),
seeds AS (
    SELECT u.*, s.geoid IS NOT NULL AS surveyed, stock, county_stock, factor, k.h, k.p,
           base.h AS base_h, base.p AS base_p, c.pphu, c.population AS counted,
           stock * k.h / nullif(county_stock, 0) AS homes,
           homes * (k.p / nullif(k.h, 0)) * c.pphu / nullif(base.p / nullif(base.h, 0), 0) AS seed
    FROM unit_years u
    LEFT JOIN stocks s ON (s.geoid = u.geoid AND s.year = u.year)
    LEFT JOIN counts c ON (c.geoid = u.geoid)
    LEFT JOIN factors f ON (f.fips = u.fips AND f.year = u.year)
    LEFT JOIN controls k ON (k.fips = u.fips AND k.year = u.year)
    LEFT JOIN controls base ON (base.fips = u.fips AND base.year = 2010)
),
backcast AS (
    SELECT *, if(year = 2010, counted,
                 p * seed / nullif(sum(seed) OVER (PARTITION BY fips, year), 0)) AS population
    FROM seeds
)"""

backcast_cte = f"""{decades_cte},
built AS (SELECT geoid, fips, year, estimate AS built FROM decades), {_backcast_from_built_cte}"""

upper_backcast_cte = f"""{decades_cte},
built AS (SELECT geoid, fips, year, estimate + moe AS built FROM decades), {_backcast_from_built_cte}"""

# Projects ``history (geoid, fips, year, population)`` to ``targets (fips, year, population)``.
projected_history_cte = """
growth AS (
    SELECT geoid, fips, max(year) AS base_year, last(population ORDER BY year) AS base,
           if(count(population) < 2, 0, regr_slope(population, year)) AS b,
           if(count(*) FILTER (population > 0) < 2, 0,
              regr_slope(ln(if(population > 0, population, NULL)), year)) AS g
    FROM history GROUP BY geoid, fips
),
trends AS (
    SELECT geoid, fips, year, population AS control,
           if(b >= 0, base + b * (year - base_year), base * exp(g * (year - base_year))) AS trend
    FROM growth JOIN targets USING (fips) WHERE year > base_year
),
projection AS (
    SELECT geoid, fips, year, trend,
           control * trend / nullif(sum(trend) OVER (PARTITION BY fips, year), 0) AS population
    FROM trends
)"""

projection_cte = f"""{backcast_cte},
history AS (SELECT * FROM backcast), targets AS (SELECT * FROM future_controls),
{projected_history_cte}"""

published_select = """
SELECT geoid, fips, s[1] AS p1940fin, s[2] AS p1950fin, s[3] AS p1960fin, s[4] AS p1970fin,
       s[5] AS p1980fin, s[6] AS p1990fin, s[7] AS p2000fin, s[8] AS p2010fin
FROM (SELECT geoid, fips, list(population ORDER BY year) AS s FROM backcast GROUP BY ALL)"""

_vintage_pivot_select = f"""
SELECT geoid, geoid[:5] AS fips, max(homes) FILTER (label = 'totala') AS totala,
       max(homes) FILTER (label = 'a1939') AS a1939, max(homes) FILTER (label = 'a1949') AS a1949,
       max(homes) FILTER (label = 'a1959') AS a1959, max(homes) FILTER (label = 'a1969') AS a1969,
       max(homes) FILTER (label = 'a1979') AS a1979, max(homes) FILTER (label = 'a1989') AS a1989,
       max(homes) FILTER (label = 'a1999') AS a1999, max(homes) FILTER (label = 'a2009') AS a2009,
       if(count(DISTINCT variable) FILTER (label = 'a2019') = 1,
          max(homes) FILTER (label = 'a2019'), NULL) AS a2019
FROM (SELECT *, {vintage_label_expr} AS label FROM surveyed) GROUP BY geoid"""

PIVOT_VINTAGES = f"WITH surveyed AS (SELECT *, estimate AS homes FROM survey) {_vintage_pivot_select}"

MOE_UPPER = f"WITH surveyed AS (SELECT *, estimate + moe AS homes FROM survey) {_vintage_pivot_select}"

HOUSEHOLD_SIZE = f"WITH {counts} SELECT * FROM counts"

PARENT_HOUSEHOLD_SIZE = f"""
WITH {controls}
SELECT fips, year, h AS housing, p AS population, p / nullif(h, 0) AS pphu FROM controls"""

RELATIVE_HOUSEHOLD_SIZE = f"""
WITH {counts}, {controls}
SELECT geoid, fips, pphu, p / nullif(h, 0) AS county_pphu, pphu / nullif(county_pphu, 0) AS ratio
FROM counts LEFT JOIN (SELECT * FROM controls WHERE year = 2010) USING (fips)"""

COUNTY_VINTAGE_TOTALS = f"""
WITH {decades_cte}
SELECT fips, 'a' || (year - 1) AS vintage, count(*) AS units,
       count(*) - count(estimate) AS missing_units, coalesce(sum(estimate), 0) AS known_homes,
       if(count(*) = count(estimate), sum(estimate), NULL) AS strict_homes,
       if(count(*) = count(estimate + moe), sum(estimate + moe), NULL) AS strict_upper
FROM decades GROUP BY fips, year"""

CUMULATIVE_STOCK = (
    f"WITH {backcast_cte} SELECT geoid, fips, year, built, stock FROM stocks"
)

HOUSING_FACTORS = f"""
WITH {backcast_cte} SELECT fips, year, county_stock, h AS control_housing, factor FROM factors"""

HOUSING_BACKCAST = f"""
WITH {backcast_cte} SELECT geoid, fips, year, homes AS housing FROM backcast WHERE surveyed"""

SEED_POPULATION = f"WITH {backcast_cte} SELECT geoid, fips, year, seed FROM backcast WHERE year < 2010"

POPULATION_BACKCAST = (
    f"WITH {backcast_cte} SELECT geoid, fips, year, population FROM backcast"
)

POPULATION_BACKCAST_MOE = f"""
SELECT * FROM ({POPULATION_BACKCAST})
JOIN (WITH {upper_backcast_cte} SELECT geoid, year, population AS population_moe FROM backcast)
USING (geoid, year)"""

IMPLIED_HOUSEHOLD_SIZE = f"""
WITH {backcast_cte}
SELECT geoid, fips, year, population, homes AS housing, population / nullif(homes, 0) AS pphu
FROM backcast"""

PROJECT_CONTROLLED = f"WITH {projection_cte} SELECT * FROM projection"

POPULATION_SERIES = f"""
WITH {projection_cte}
SELECT geoid, fips, year, if(year = 2010, 'census', 'backcast') AS basis, homes AS housing,
       population
FROM backcast
UNION ALL SELECT geoid, fips, year, 'projection', NULL, population FROM projection"""

POPULATION_ROLLUP = f"""
WITH {backcast_cte}
SELECT area_type, area_code, year, count(*) AS units,
       count(*) - count(population) AS missing_units, sum(population) AS population
FROM (SELECT unnest(['tract', 'county', 'state', 'nation']) AS area_type,
             unnest([geoid[:11], geoid[:5], geoid[:2], 'all']) AS area_code, year, population
      FROM backcast)
GROUP BY ALL"""

POPULATION_GROWTH = f"""
WITH {backcast_cte}
SELECT geoid, fips, year, population,
       if(abs(population - earlier) < 1e-6, 0, population - earlier) AS growth,
       100 * growth / nullif(earlier, 0) AS growth_pct,
       population / nullif(county, 0) AS county_share
FROM (SELECT *, lag(population) OVER (PARTITION BY geoid ORDER BY year) AS earlier,
             sum(population) OVER (PARTITION BY fips, year) AS county
      FROM backcast)
WHERE year > 1940"""

RAKE_TO_CONTROL = f"""
WITH {controls}
SELECT geoid, fips, estimate, h / nullif(sum(estimate) OVER (PARTITION BY fips), 0) AS factor,
       estimate * factor AS raked
FROM (SELECT DISTINCT geoid, geoid[:5] AS fips, estimate FROM survey WHERE variable = 'B25034_001')
LEFT JOIN (SELECT * FROM controls WHERE year = 2010) USING (fips)"""

RAKE_CELLS_TO_CENSUS = f"""
WITH {counts},
weights AS (
    SELECT cell_id, geoid, if(sum(coalesce(population, 0)) OVER (PARTITION BY geoid) = 0,
                              area, coalesce(population, 0)) AS weight
    FROM cells WHERE geoid IS NOT NULL
)
SELECT cell_id, geoid,
       population * weight / nullif(sum(weight) OVER (PARTITION BY geoid), 0) AS population
FROM weights LEFT JOIN counts USING (geoid)"""

FIT_VINTAGES_TO_MARGINS = f"""
WITH RECURSIVE {decades_cte}, {counts},
taking_part AS (
    SELECT geoid, fips, year, estimate, housing FROM decades JOIN counts USING (geoid, fips)
    WHERE housing > 0 WINDOW unit AS (PARTITION BY geoid)
    QUALIFY count(*) FILTER (estimate >= 0) OVER unit = 8 AND sum(estimate) OVER unit > 0
),
fitted AS (
    SELECT 0 AS sweep, geoid, fips, year, housing,
           sum(estimate) OVER (PARTITION BY fips, year) / sum(estimate) OVER (PARTITION BY fips)
               * sum(housing) OVER (PARTITION BY fips, year) AS target,
           estimate AS homes
    FROM taking_part
    UNION ALL
    SELECT sweep + 1, geoid, fips, year, housing, target,
           scaled * housing / sum(scaled) OVER (PARTITION BY geoid)
    FROM (SELECT *, if(homes = 0, 0, homes * target / sum(homes) OVER (PARTITION BY fips, year))
                 AS scaled
          FROM fitted WHERE sweep < 20)
)
SELECT geoid, fips, 'a' || (year - 1) AS vintage, homes FROM fitted WHERE sweep = 20"""
