"""Small random tables with a high rate of edge cases. All data is synthetic."""

import random

from tests.builders import CENSUS_HEADER, SURVEY_HEADER, make_response
from tests.support import timestamp_at

COUNTIES = [
    "01001",
    "01002",
    "01A01",
    "02001",
    "02002",
    "56001",
    "56002",
    "57001",
    "é9001",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table that SQL can read."""
    rng = random.Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def sample(items, fraction=0.8):
        return [item for item in items if rng.random() < fraction]

    def with_duplicates(rows):
        return rng.sample(rows + rows[::5], len(rows + rows[::5]))

    def random_int(high, edge_rate=0.15):
        return (
            pick(0, 0, -rng.randrange(9), None)
            if rng.random() < edge_rate
            else rng.randrange(high)
        )

    def make_body(product, fips):
        header = CENSUS_HEADER if product == "decennial" else SURVEY_HEADER
        geographies = [
            [fips[:2].lstrip("0"), fips[2:], 100, pick(1, 2, "3", None)]
            for _ in range(3)
        ]
        rows = [
            [str(random_int(90, 0.02)) for _ in header[4:]] + geo for geo in geographies
        ]
        return pick(*[[header, *rows]] * 6, [header[1:]], [header, []], "[[", None)

    geoids = [
        f"{fips}00{n // 2:02d}00{n}"
        for fips in COUNTIES
        for n in range(rng.randint(1, 7))
    ]
    geoids += ["", "010", "0100100010012"]
    variables = [f"B25034_{n:03d}" for n in range(1, 11)]
    survey = [
        (geoid, code) for geoid in sample(geoids) for code in sample(variables, 0.995)
    ]
    survey += [
        (geoid, code)
        for geoid in sample(geoids, 0.05)
        for code in ("stray", "P0010001")
    ]
    census = [
        (geoid, code)
        for geoid in sample(geoids)
        for code in sample(CENSUS_HEADER[:4], 0.95)
    ]
    heights = [
        -1,
        0,
        0.25,
        0.3048,
        0.5,
        0.75,
        1.25,
        1.524,
        10,
        10.01,
        float("nan"),
        None,
    ]
    coords = sample([(x, y) for x in range(-40, 40) for y in (-13, -1, 0, 1)])
    requests = [
        (product, fips) for product in ("decennial", "survey", "x") for fips in COUNTIES
    ]
    lines = [f'XX,{fips[:2].lstrip("0")},{fips[2:]},"A, ""B""",' for fips in COUNTIES]
    names = (None, " a \t b", "a")
    levels = (-1, *range(7), 9)
    return {
        "county_list": list(enumerate(sample(lines * 2, 0.6))),
        "responses": with_duplicates(
            [
                make_response(
                    n,
                    make_body(*request),
                    *request,
                    pick(-1, 0, 60),
                    pick(200, 200, 200, None),
                )
                for n, request in enumerate(sample(requests * 3))
            ]
        ),
        "county_history": [
            (f, *(random_int(9999, 0.05) for _ in range(16))) for f in sample(COUNTIES)
        ],
        "census_long": with_duplicates(
            [(g, pick(*names), c, random_int(99)) for g, c in census]
        ),
        "survey": with_duplicates(
            [
                (*key, pick(0, random_int(99, 0.03)), random_int(50, 0.03))
                for key in survey
            ]
        ),
        "future_controls": [
            (fips, year, random_int(9999))
            for fips in COUNTIES
            for year in sample(range(2010, 2101, 10))
        ],
        "observed_counts": [
            (geoid, year, random_int(99), random_int(99))
            for geoid in sample(geoids)
            for year in sample([1940, 1975, 2000, 2010])
        ],
        "cells": [
            (
                n,
                pick(None, *geoids),
                *coord,
                pick(0, 50, 100),
                pick(*heights),
                random_int(9, 0.5),
            )
            for n, coord in enumerate(coords)
        ],
        "flooded": with_duplicates(
            [
                (rng.randrange(-9, 150), pick(*levels), timestamp_at(pick(0, 1, 2)))
                for _ in range(300)
            ]
        ),
        "tides": [(fips, pick(None, -1, 0, 1, 2, 2, 7)) for fips in sample(COUNTIES)],
    }
