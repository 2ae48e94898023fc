"""Extract URL components, either as written or canonicalised as a server would interpret them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from shorecount.llm.columns import ascii_lower, let, null_to_empty

# Second-level labels used by country-code registries, as in example.co.uk and example.com.br.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NUMERIC_HOST = r"^(?:\[|[\d.]++\z)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def canonical_host(url: Column | str) -> Column:
    """Return the host without user info, port or trailing dot."""
    return regexp_replace(
        substring_index(url_host(url), "@", -1), r"\.?(?::\d*+)?\z", ""
    )


def canonical_path(url: Column | str) -> Column:
    """Percent-decode the path, collapse repeated slashes, and resolve ``.`` and ``..`` segments.

    The result always starts with a slash. If any escape is malformed, none are decoded.
    """
    raw_path = url_path(url)
    # Escape plus signs first: the decoder uses form encoding and would turn them into spaces.
    decoded = coalesce(
        try_url_decode(replace(raw_path, lit("+"), lit("%2B"))), raw_path
    )
    normalised = regexp_replace(concat(lit("/"), decoded), r"/\.?(?=/)|(?<=/)\.\z", "")
    return let(
        normalised,
        lambda path: when(
            path.contains("/.."), _resolve_parent_segments(path)
        ).otherwise(path),
    )


def host_suffix(host: Column) -> Column:
    """Return the top-level domain of a canonical host, or an empty string for an IP address."""
    return when(host.rlike(_NUMERIC_HOST), "").otherwise(substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """Return the registered domain of a canonical host. IP addresses are returned unchanged."""
    has_registry_label = host.rlike(rf"\.(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z")
    return (
        when(host.rlike(_NUMERIC_HOST), host)
        .when(has_registry_label, substring_index(host, ".", -3))
        .otherwise(substring_index(host, ".", -2))
    )


def _resolve_parent_segments(path: Column) -> Column:
    """Resolve ``..`` segments right to left; each one removes the nearest preceding segment."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return struct(skip_count.alias("owed"), suffix.alias("tail"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count, suffix = acc["owed"], acc["tail"]
        return (
            when(segment == "..", make_state(skip_count + 1, suffix))
            .when(skip_count > 0, make_state(skip_count - 1, suffix))
            .otherwise(make_state(skip_count, concat(lit("/"), segment, suffix)))
        )

    segments = reverse(split(substr(path, lit(2)), "/"))
    trailing_slash = when(path.endswith("/.."), "/").otherwise("")
    return aggregate(segments, make_state(lit(0), trailing_slash), merge_segment)[
        "tail"
    ]
