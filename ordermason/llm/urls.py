"""Column expressions for parsing, resolving and normalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    translate,
    when,
)

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid)="


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL, or null for non-HTTP(S) schemes."""
    origin = concat(lit("http://"), extract_host(base))
    directory = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    return (
        when(link.rlike(r"(?i)^https?://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), lit(None))
        .when(link.startswith("//"), concat(lit("http:"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(concat(origin, directory, lit("/"), link))
    )


def normalize_url(url: Column) -> Column:
    """Normalize ``url`` so that equivalent URLs compare equal; return null if it has no host.

    Removes the scheme, user info, default port, dot segments, tracking parameters and fragment.
    """
    host = regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?\z", "")
    segments = aggregate(
        split(substr(extract_path(url), lit(2)), "/"),
        array().cast("array<string>"),
        lambda acc, segment: (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        ),
    )
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    host_and_path = concat(host, lit("/"), array_join(segments, "/"))
    query = nullif(array_join(query_params, "&"), lit(""))
    return when(host != "", concat_ws("?", host_and_path, query))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)
