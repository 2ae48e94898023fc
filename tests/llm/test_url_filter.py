"""Tests for filtering URLs with nested rules. All URLs are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from shorecount.llm import url_filter
from shorecount.llm.ranges import slice_bounds, find_slice_index
from shorecount.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_matches_brute_force_rule_matching(spark, plans_of):
    rng = random.Random(5)

    def random_host_and_path(label_range):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(*label_range))
        )
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
        return host, rng.choice(["", path, path])

    rules = {
        random_host_and_path((1, 3)): rng.choice(["allow", "block"]) for _ in range(150)
    }
    urls = [random_host_and_path((1, 4)) for _ in range(2000)] + [("a.b", "/x")] * 1000

    def match_longest_rule(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(best), rules[best]) if best else (None, "allow")

    actual = apply_url_rules(
        table(
            spark, PAGES, enumerate(f"http://{host}{path}?q=/x" for host, path in urls)
        ),
        table(spark, RULES, [(*rule, verdict) for rule, verdict in rules.items()]),
    )
    assert "Join" not in plans_of(actual) and "Python" not in plans_of(actual)
    assert_same_rows(
        actual, [(n, *url, *match_longest_rule(*url)) for n, url in enumerate(urls)]
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "p" * 100_000
    urls = [
        None,
        "",
        "a.test/x",
        "x://WWW.A.Test#/no",
        "://b.test/A://c?d",
        "h://notb.test/",
    ]
    rows = [*enumerate(urls), (None, f"h://b.test{long_path}"), (0, None)]
    pages = with_clashing_columns(table(spark, PAGES, rows))
    valid_rules = [
        ("A.test", None, "allow"),
        ("b.test", "/", "block"),
        ("b.test", "/", "allow"),
    ]
    invalid_rules = [(None, "/", "allow"), ("", "", "allow"), ("test", "", None)]
    rules = table(spark, RULES, valid_rules + invalid_rules)
    assert_same_rows(
        apply_url_rules(pages, rules, default="unsure"),
        [
            *[(n, "", "", None, "unsure") for n in (0, 0, 1, 2)],
            (3, "www.a.test", "", "a.test", "allow"),
            (4, "b.test", "/A://c", "b.test/", "block"),
            (5, "notb.test", "/", None, "unsure"),
            (None, "b.test", long_path, "b.test/", "block"),
        ],
    )
    assert apply_url_rules(pages, rules.limit(0)).filter(
        "verdict = 'allow'"
    ).count() == len(rows)
    assert apply_url_rules(pages.limit(0), rules).count() == 0


def test_canonical_matching_blocks_equivalent_urls(spark):
    variants = [
        "B.test:443/no/",
        "me@b.test./no/x",
        "b.test//n%6F/",
        "b.test/yes/../no/./",
    ]
    urls = [
        f"https://{rest}"
        for rest in [*variants, "b.test/no/../yes", "b.test@a.test/no/"]
    ]
    rules = table(spark, RULES, [("b.test", "/no/", "block")])
    actual = apply_url_rules(
        table(spark, PAGES, enumerate(urls)), rules, canonical=True
    )
    assert [row.verdict for row in sorted(actual.collect())] == ["block"] * 4 + [
        "allow"
    ] * 2


def test_slices_are_balanced_and_ordered(spark):
    df = spark.range(50_000)
    sort_key = format_string("%06d", "id").cast("binary")
    grouped = df.groupBy(find_slice_index(sort_key, slice_bounds(df, sort_key)))
    slices = sorted(grouped.agg(F.min("id"), F.max("id")).collect())
    assert [low for _, low, _ in slices[1:]] == [high + 1 for _, _, high in slices[:-1]]
    assert (
        len(slices) == 64
        and max(high - low for _, low, high in slices) < 3 * 50_000 / 64
    )


def test_sample_size_does_not_grow_with_partition_count(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected_rows = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        assert "Limit" not in df._jdf.queryExecution().optimizedPlan().toString()
        collected_rows.extend(original_collect(df))
        return collected_rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    slice_bounds(spark.range(0, 10**6, 1, 200), col("id").cast("string").cast("binary"))
    assert 900 < len(collected_rows) < 1200


def test_long_common_url_prefix_does_not_cause_skew(spark, monkeypatch):
    max_slice_sizes = []

    def spy_slice_bounds(df, sort_key):
        bounds = slice_bounds(df, sort_key)
        sizes = df.groupBy(find_slice_index(sort_key, bounds)).count().collect()
        max_slice_sizes.append(max(size for _, size in sizes))
        return bounds

    monkeypatch.setattr(url_filter, "slice_bounds", spy_slice_bounds)
    prefix = "/" + "p" * 600
    pages = table(spark, PAGES, [(n, f"h://a.test{prefix}{n}") for n in range(4000)])
    rules = [("a.test", f"{prefix}1", "block"), ("a.test", f"{prefix}12", "allow")]
    blocked = apply_url_rules(pages, table(spark, RULES, rules)).filter(
        "verdict = 'block'"
    )
    assert blocked.count() == 1111 - 111 and max(max_slice_sizes) < 200


def test_plan_size_does_not_grow_with_rule_depth(spark, plans_of):
    pages = table(spark, PAGES, [(n, "h://a.test" + "/x" * n) for n in range(1, 300)])
    rules = table(spark, RULES, [("test", "/x" * n, str(n)) for n in range(1, 300)])
    actual = apply_url_rules(pages, rules)
    assert plans_of(actual).count("last(") <= 3
    assert_same_rows(
        actual.select("page_id", "verdict"), [(n, str(n)) for n in range(1, 300)]
    )
