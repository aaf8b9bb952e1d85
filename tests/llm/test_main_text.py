"""Tests for main text extraction using markup and per-host boilerplate. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermason.llm import queries
from ordermason.llm.html_blocks import extract_content_blocks
from ordermason.llm.main_text import MainTextExtractor, _hash_words
from ordermason.llm.suffix_array import ngram_document_frequencies, build_suffix_array
from tests.llm.support import (
    LONG_TEXT,
    PAGES_SCHEMA,
    create_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, capture_stages

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=40)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)

MARKUP_CASES = {
    "<title>t</title><script>'</p>x'</script>a": "a",
    "<p>a<b>b</b> &lt;c&gt;&#33;<br>d\n\te<p>f": "ab <c>! d e f",
    "<nav>n</nav>x<article><h1>h</h1><aside>s</aside><p>p<form>f</form>q</article>y": "h p q",
    "<article><header><h1>h</h1>by me</header>p<span class=ad>ad</span>q</article>": "h pq",
    "<article>a<div id='reader-comments'><article>c</article></div></article>": "a",
    "<aside><article>teaser</article></aside><div>a longer text</div>": "a longer text",
    "<form><div>x</div><article>a whole text</article></form>": "a whole text",
    "<body class=menu><div class='has-sidebar'>x<main>m<p hidden>h</main></div>": "m",
    "<ul><li><a>Home</a><li><a>News</a></ul><p>see <a>this</a> here": "see this here",
    "<div class='cookie-notice'>c</div><p class=ad>ad<p>load <!-- c --> a<![if x]>": "load a",
    "<article></article><div>rest</div>": "",
    "</div></p>cut off <b": "cut off",
}


@HYPOTHESIS_SETTINGS
@given(TOKENS)
def test_suffix_array_sorts_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(TOKENS, min_size=1, max_size=5), st.integers(1, 5))
def test_ngrams_are_counted_once_per_page(token_lists, ngram_size):
    texts = ["".join(map(str, tokens)) for tokens in token_lists]
    for text, counts in zip(
        texts, ngram_document_frequencies(list(map(np.array, token_lists)), ngram_size)
    ):
        ngrams = [text[start : start + ngram_size] for start in range(len(text))]
        expected = [
            1 if len(ngram) < ngram_size else sum(ngram in page for page in texts)
            for ngram in ngrams
        ]
        assert counts.tolist() == expected


def test_word_hashes_match_only_for_equal_words():
    words = [
        "a" * length + last_char for length in range(20) for last_char in "ab\0é😀"
    ]
    hashes, counts = _hash_words(pa.array([" ".join(words), *reversed(words)]))
    assert counts.tolist() == [len(words)] + [1] * len(words)
    assert hashes.tolist() == hashes.tolist()[::-1] and len(set(hashes)) == len(words)


@pytest.mark.parametrize("page", MARKUP_CASES)
def test_extracts_content_blocks_from_markup(page):
    assert (
        " ".join(block.text for block in extract_content_blocks(page)[0])
        == MARKUP_CASES[page]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[&#;'=x 9", "<p", "</b", "<b>", "<li>", "<svg", "<![x["]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    extract_content_blocks("".join(fragments))


def test_removes_unmarked_boilerplate_in_all_shards_and_preserves_quotes_and_duplicates(
    spark,
):
    slogan = prose(901, 12)
    terms = prose(902, 90)
    quote = prose(903)

    def make_div_page(page_number: int, text: str) -> str:
        return f"<div>{slogan}</div><div><p>{text}</div><h4>Like</h4><div>{terms} {page_number}</div>"

    def make_article_page(*blocks: str) -> str:
        return f"<article><p>{'<p>'.join(blocks)}</article>"

    pages = [
        ("plain", make_div_page(n, prose(n)), prose(n)) for n in [*range(60), 0, 0]
    ]
    pages += [("alone", make_div_page(1, "x"), f"{slogan} x Like {terms} 1")]
    pages += [("news", make_article_page(prose(n), slogan), prose(n)) for n in range(6)]
    pages += [
        ("news", make_article_page(prose(n), quote, slogan), f"{prose(n)} {quote}")
        for n in range(6)
    ]
    pages += [
        ("copies", make_article_page(quote, f"v{n}"), f"{quote} v{n}") for n in range(6)
    ]
    rows = [
        (n, f"http://{host}.test/{n}", page) for n, (host, page, _) in enumerate(pages)
    ]
    result_df = MainTextExtractor(shard_pages=16).extract(
        create_dataframe(spark, rows, PAGES_SCHEMA)
    )
    assert collect_by_key(result_df, "page_id", "text") == {
        n: page[2] for n, page in enumerate(pages)
    }


@pytest.mark.parametrize("shards", [{}, {"shard_pages": 1}, {"shard_bytes": 1500}])
def test_extracted_text_is_independent_of_shard_size(spark, shards):
    slogan = prose(901, 12)
    pages = [("news", n, prose(n)) for n in range(12)]
    pages += [("few", n % 4, f"{prose(n % 4)} {slogan}") for n in range(12)]
    rows = [
        (
            n,
            f"http://{host}.test/{n}",
            f"<article><p>{prose(seed)}<p>{slogan}</article>",
        )
        for n, (host, seed, _) in enumerate(pages)
    ]
    result_df = MainTextExtractor(**shards).extract(
        create_dataframe(spark, rows, PAGES_SCHEMA)
    )
    assert collect_by_key(result_df, "page_id", "text") == {
        n: page[2] for n, page in enumerate(pages)
    }


def test_removes_infrequent_boilerplate_on_large_host_and_preserves_duplicate_content(
    spark,
):
    notice = prose(901, 20)
    pages = [([prose(n)] + [notice] * (n % 10 == 0), prose(n)) for n in range(600)]
    for text, num_copies in ((prose(902), 2), (prose(903), 9)):
        pages += [([text, f"v{n}", notice], f"{text} v{n}") for n in range(num_copies)]
    cases = [(tag, *page) for tag in ("article", "div") for page in pages]
    rows = [
        (n, f"http://{tag}.test/{n}", f"<{tag}><p>{'<p>'.join(blocks)}</{tag}>")
        for n, (tag, blocks, _) in enumerate(cases)
    ]
    result_df = MainTextExtractor().extract(create_dataframe(spark, rows, PAGES_SCHEMA))
    assert collect_by_key(result_df, "page_id", "text") == {
        n: case[2] for n, case in enumerate(cases)
    }


def test_does_not_shuffle_all_ngram_hashes_or_uncompressed_text(spark):
    texts = {n: prose(n, 2000).replace(" ", "-and-so-forth ") for n in range(64)}
    rows = [
        (n, f"http://a.test/{n}", f"<article>{text}</article>")
        for n, text in texts.items()
    ]
    pages = create_dataframe(spark, rows, PAGES_SCHEMA)
    actual = {}
    stages = capture_stages(
        spark,
        lambda: actual.update(
            collect_by_key(MainTextExtractor().extract(pages), "page_id", "text")
        ),
    )
    assert actual == texts
    assert max(stage.shuffleWriteBytes() for stage in stages) < 8 * 2000 * len(texts)


def test_handles_edge_case_rows(spark):
    url = "http://a.test/"
    nested_tags = "<div><b>" * 20_000
    cases = [
        (1, url, None, ""),
        (2, None, "", ""),
        (3, url, nested_tags + LONG_TEXT, LONG_TEXT),
        *[(None, url, "<p>😀 twice</p>", "😀 twice")] * 2,
        *[(4, None, f"<p>{prose(1)}<p>{n}", f"{prose(1)} {n}") for n in range(3)],
    ]
    pages = with_conflicting_columns(
        create_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(MainTextExtractor().extract(pages).collect(), expected)
    assert (
        MainTextExtractor().extract(create_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()
    )


def test_query_extracts_full_article_from_each_sample_page(spark, corpus):
    actual = collect_by_key(queries.main_texts(spark, corpus), "page_id", "text")
    for row in read_rows(corpus, "pages"):
        article = re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected = html.unescape(re.sub(r"<[^>]*>", " ", article)).split()
        assert actual[row["page_id"]] == " ".join(expected)
