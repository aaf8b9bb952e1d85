"""URL allowlist and blocklist filtering with alias propagation, using only DataFrame functions.

Redirects and canonical links mark two URLs as aliases of the same page. A block on any URL
propagates to its entire connected component, even through URLs that were never crawled. Only URLs
that match an allow rule directly are exempt. Allow rules never propagate, so a page cannot bypass
a block by linking to an allowed URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from ordermason.functions.frames import create_literal_df
from ordermason.llm import urls
from ordermason.llm.components import connected_components
from ordermason.llm.scale import attach_lookup, stored
from ordermason.llm.texts import text_or_empty
from ordermason.operators.keys import join_skewed

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched but not captured, so tags inside them are ignored.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_IS_CANONICAL = r"""(?is)^link.*\srel\s*=\s*["']?\s*canonical\b"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s]*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rules DataFrame for :func:`filter_urls` from (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns to ``pages``.

    ``rules`` has columns ``verdict``, ``host`` and ``path`` and may be any size. A rule matches
    its host and all subdomains by path prefix. The longest match wins; ties prefer allow rules,
    then the lexicographically greatest. Rules with no host or an unknown verdict are ignored.

    A page with no matching rule is blocked if any alias is, and ``blocked_alias`` holds the first
    such alias in sort order. Otherwise it is allowed. Aliases come from canonical links and meta
    refreshes anywhere in HTML of any length, and from ``redirects``, a table of two URL columns.

    A null or empty URL, or one without ``://``, has an empty host and path and is allowed. Null
    HTML has no links. Every row gets a verdict, including duplicates, and empty input gives empty
    output. The five new columns replace any with the same names; other columns pass through.
    """
    url = text_or_empty(url_column)
    links = _extract_declared_aliases(pages, url, text_or_empty(html_column))
    if redirects is not None:
        links = links.union(redirects)
    links = stored(links)
    all_urls = pages.select(url.alias("url")).union(
        links.select(explode(array(*links.columns)))
    )
    rules_by_host = stored(_rules_by_host(all_urls, rules))

    joined, rules_col = attach_lookup(
        all_urls, urls.extract_host(col("url")), rules_by_host
    )
    blocked = joined.filter(
        _best_matching_rule(col(rules_col), col("url"))["verdict"] == BLOCK
    )
    blocked_aliases = stored(_propagate_blocks_to_aliases(blocked.select("url"), links))

    pages, rules_col = attach_lookup(pages, urls.extract_host(url), rules_by_host)
    pages, alias_col = attach_lookup(pages, urls.normalize_url(url), blocked_aliases)
    rule = _best_matching_rule(col(rules_col), url)
    alias = when(rule.isNull(), col(alias_col)["alias"])
    return pages.withColumns(
        {
            "host": urls.extract_host(url),
            "path": urls.extract_path(url),
            "rule": rule["rule"],
            "verdict": coalesce(
                rule["verdict"], when(alias.isNull(), ALLOW), lit(BLOCK)
            ),
            "blocked_alias": alias,
        }
    ).drop(rules_col, alias_col)


def _extract_declared_aliases(pages: DataFrame, url: Column, html: Column) -> DataFrame:
    """Return a (``url``, ``target``) row for each canonical link and meta refresh in ``pages``."""
    tag = col("tag")
    link = when(
        tag.rlike(_IS_CANONICAL), regexp_extract(tag, _CANONICAL_TARGET, 1)
    ).when(tag.rlike(_IS_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1))
    tags = explode(regexp_extract_all(html, lit(_LINK_OR_META), 1))
    return (
        pages.select(url.alias("url"), tags.alias("tag"))
        .select("url", replace(link, lit("&amp;"), lit("&")).alias("link"))
        .filter(col("link") != "")
        .select("url", urls.resolve_url(col("url"), col("link")).alias("target"))
    )


def _rules_by_host(all_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Group the ``rules`` matching each host or its parent domains, highest priority first."""
    path = coalesce("path", lit(""))
    rule_name = concat("domain", path)
    sortable_rule = struct(
        length(rule_name).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        rule_name.alias("rule"),
        path.alias("path"),
        "verdict",
    )
    rules = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        .withColumn("domain", urls.lower_ascii(col("host")))
        .select("domain", sortable_rule.alias("ranked"))
    )
    # Cap host suffixes at the maximum label count in the rules, since longer ones cannot match.
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    return (
        all_urls.select(urls.extract_host(col("url")).alias("host"))
        .distinct()
        .withColumn("domain", explode(array_distinct(domains)))
        .join(rules, "domain")
        .groupBy("host")
        .agg(sort_array(collect_set("ranked"), asc=False).alias("rules"))
    )


def _best_matching_rule(host_rules: Column, url: Column) -> Column:
    path = urls.extract_path(url)
    return get(
        F.filter(host_rules["rules"], lambda rule: path.startswith(rule["path"])), 0
    )


def _propagate_blocks_to_aliases(blocked: DataFrame, links: DataFrame) -> DataFrame:
    """Return every normalized URL in the same connected component as a ``blocked`` URL.

    ``alias`` holds the component's first blocked URL in sort order.
    """
    edges = links.select(
        [urls.normalize_url(col(name)).alias(name) for name in links.columns]
    )
    components = connected_components(edges)
    blocked_components = (
        blocked.withColumn("node", urls.normalize_url(col("url")))
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(F.min("url").alias("alias"))
    )
    return blocked_components.union(
        join_skewed(components, blocked_components, ["component"], "inner").select(
            "node", "alias"
        )
    )
