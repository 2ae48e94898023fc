"""Shared domain constants: codes, years, water levels and curves."""

CENSUS_YEARS = tuple(range(1940, 2011, 10))
BASE_YEAR = CENSUS_YEARS[-1]
PAST_YEARS = CENSUS_YEARS[:-1]

# Columns with a county's housing unit (h) and population (p) totals for each census year.
TOTAL_COLUMNS = tuple(f"{prefix}{year}" for prefix in "hp" for year in CENSUS_YEARS)

# Response columns that make up a geoid, from largest to smallest area, and their widths.
GEOGRAPHY = {"state": 2, "county": 3, "tract": 6, "block group": 1}

# Length of the block group geoid prefix that identifies each parent area.
AREA_WIDTHS = {"state": 2, "county": 5, "tract": 11}

# Highest state FIPS code; larger codes are territories.
LAST_STATE_CODE = 56

# Maps base-year census variables to column names.
CENSUS_VARIABLES = {
    "H00010001": "housing",
    "P0010001": "population",
    "P0430001": "group_quarters",
}

# Housing survey variables: total units, then units by vintage, named for the decade's last year.
SURVEY_VARIABLES = {
    "B25034_001": "totala",
    "B25034_002": "a2019",
    "B25034_003": "a2009",
    "B25034_004": "a1999",
    "B25034_005": "a1989",
    "B25034_006": "a1979",
    "B25034_007": "a1969",
    "B25034_008": "a1959",
    "B25034_009": "a1949",
    "B25034_010": "a1939",
}
TOTAL_VARIABLE = "B25034_001"

# The vintage first included in each census year. The newest vintage is not included in any.
COUNTED_VINTAGES = tuple(f"a{year - 1}" for year in CENSUS_YEARS)
NEWEST_VINTAGE = "a2019"
VINTAGES = (*COUNTED_VINTAGES, NEWEST_VINTAGE)

# Z-score for a 90% margin of error.
Z_90 = 1.645

# Sea level rises, in feet, that have flood layers. A level is also its index in per-level arrays.
WATER_LEVELS_FT = tuple(range(6))
METRES_PER_FOOT = 0.3048

# Side length of a land grid cell, in metres.
CELL_M = 100.0

# Maps scenario years to sea level rise in feet. Single-level reports default to the last one.
SCENARIOS = {2010: 0, 2058: 1, 2082: 2, 2100: 3}
PLANNING_LEVEL_FT = 3

# Exposure tiers, from least to most severe.
TIERS = ("Indirect", "Direct", "Inundated")

# Pairs of (metres above high water, flood probability in percent).
FLOOD_CURVE = ((0.0, 100.0), (0.25, 25.0), (0.5, 6.25), (0.75, 0.0))
