"""Tests for host and path canonicalization. All URLs and user names are synthetic."""

from itertools import product
from posixpath import normpath
from urllib.parse import unquote

from shorecount.llm.urls import (
    canonical_host,
    canonical_path,
    host_suffix,
    registered_domain,
)
from tests.support import assert_same_rows, table


def test_extracts_host_domain_and_suffix(spark):
    expected = [
        ("http://a@b:c@WWW.Shop.test.:8080/x@y", "www.shop.test", "shop.test", "test"),
        ("http://news.example.co.uk", "news.example.co.uk", "example.co.uk", "uk"),
        ("http://a.b.example.uk:", "a.b.example.uk", "example.uk", "uk"),
        ("http://a.com.test", "a.com.test", "com.test", "test"),
        ("http://192.0.2.1:80/", "192.0.2.1", "192.0.2.1", ""),
        ("http://[2001:db8::1]:80/", "[2001:db8::1]", "[2001:db8::1]", ""),
        ("no address", "", "", ""),
        (None, "", "", ""),
    ]
    urls = table(spark, "url string", [row[:1] for row in expected])
    host = canonical_host("url")
    columns = {
        "host": host,
        "domain": registered_domain(host),
        "suffix": host_suffix(host),
    }
    assert_same_rows(urls.withColumns(columns), expected)


def test_canonical_path_matches_posix_normalization(spark):
    def normalize_path(path):
        decoded = "/" + unquote(path).lstrip("/")
        return normpath(decoded).rstrip("/") + "/" * decoded.endswith(
            ("/", "/.", "/..")
        )

    segments = ["/", "/.", "/..", "/%2e%2E", "/a+b", "/..c", "/%C3%A9."]
    paths = [
        "".join(parts)
        for count in range(5)
        for parts in product(segments, repeat=count)
    ]
    expected = {
        path: normalize_path(path) for path in [*paths, "/a" * 5000 + "/.." * 4000]
    }
    expected["/100%/./%61"] = "/100%/%61"
    urls = table(
        spark, "path string, url string", [(p, f"http://a.test{p}?q") for p in expected]
    )
    assert dict(urls.select("path", canonical_path("url")).collect()) == expected
