"""Tests for URL rule matching and block propagation to aliases. All hosts and pages are synthetic."""

import re

from ordermason.llm import queries
from ordermason.llm.url_filter import filter_urls, build_rule_table
from tests.llm.support import (
    PAGES_SCHEMA,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, capture_sql_executions

VERDICT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def get_expected_verdict(page_id: int, url: str | None) -> tuple:
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda r: len(r[0]), default=(None, "allow")),
    )


def make_canonical_link_html(href: str) -> str:
    return f'<head><LINK href="{href}" rel=Canonical></head>'


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "http://xcom/",
        ],
        *["HTTP://WWW.Example.COM/en/a?b#c", "http://wwww.example.com/en/"],
        *[
            "http://example.com/EN/",
            "http://É.NET/es/",
            "http://a.net/es",
            "http://a.net?/es/",
        ],
        *[
            "http://a.org/?u=x://net/es/",
            "http://a.net/fr/\nb",
            f"http://{'a.' * 50_000}net/fr/",
        ],
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[-2], "")
    ] * 2
    rules = build_rule_table(spark, queries.URL_RULES)
    result_df = filter_urls(
        with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA)), rules
    )

    assert_same_rows(
        result_df.select(VERDICT_COLUMNS).collect(),
        [get_expected_verdict(*row[:2]) for row in rows],
    )
    assert {row.key for row in result_df.collect()} == {"extra"}
    assert filter_urls(
        create_dataframe(spark, [], PAGES_SCHEMA), rules.limit(0)
    ).isEmpty()


def test_block_propagates_to_aliases_unless_allowlisted(spark):
    blocked_url = "http://bad.test/x?a=1&b=2"
    long_page = "x" * 10**6 + make_canonical_link_html("//BAD.test:80/x?a=1&amp;b=2")
    pages = {
        "http://a.test/canonical": (long_page, "block"),
        "http://a.test/in/folder": (
            make_canonical_link_html("../canonical?utm_source=feed#top"),
            "block",
        ),
        "https://a.test/canonical": (None, "block"),
        "http://b.test/": (
            "<meta http-equiv='refresh' content='0; URL=http://hop.test'>",
            "block",
        ),
        "http://good.test/": (make_canonical_link_html(blocked_url), "allow"),
        "http://bad.test/sneaky": (
            make_canonical_link_html("http://good.test/other"),
            "block",
        ),
        "http://tie.test/": (None, "allow"),
        "http://c.test/quoted": (
            f"<!-- {make_canonical_link_html(blocked_url)} --><script>{make_canonical_link_html(blocked_url)}",
            "allow",
        ),
        "http://c.test/styled": (
            f'<link rel="stylesheet" href="{blocked_url}">',
            "allow",
        ),
        "http://c.test/mail": (make_canonical_link_html("mailto:bad.test"), "allow"),
    }
    verdicts = {
        "bad.test": ["block"],
        "Good.test": ["allow"],
        "tie.test": ["block", "allow"],
    }
    rules = build_rule_table(
        spark, [(v, host, "/") for host in verdicts for v in verdicts[host]]
    )
    redirects = create_dataframe(
        spark,
        [("http://hop.test/", blocked_url), (None, blocked_url)],
        "source string, to string",
    )
    rows = [(0, url, html) for url, (html, _) in pages.items()]
    actual = {}

    def collect_verdicts() -> None:
        result_df = filter_urls(
            create_dataframe(spark, rows, PAGES_SCHEMA), rules, redirects
        )
        actual.update(
            collect_by_key(result_df, "url", "verdict", "rule", "blocked_alias")
        )

    plans = "".join(
        execution.physicalPlanDescription()
        for execution in capture_sql_executions(spark, collect_verdicts)
    )
    assert {url: actual[url][0] for url in actual} == {
        url: pages[url][1] for url in pages
    }
    assert actual["http://b.test/"] == ("block", None, blocked_url)
    assert "Python" not in plans and "Arrow" not in plans


def test_query_applies_url_rules(spark, corpus):
    expected = [
        get_expected_verdict(row["page_id"], row["url"])
        for row in read_rows(corpus, "pages")
    ]
    assert_same_rows(
        queries.url_verdicts(spark, corpus).select(VERDICT_COLUMNS).collect(), expected
    )
