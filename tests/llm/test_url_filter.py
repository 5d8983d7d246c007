from collections import Counter

import pytest
from pyspark.sql import functions as F

from grandstand.llm import queries
from grandstand.llm.url_filter import Rule, classify_urls, looks_like_junk
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    generate_text,
    uses_python_workers,
)

SCHEMA = "url string, bad boolean"


def test_templates_propagate_labels_to_unlabelled_urls(spark, scattered):
    def make_labelled_urls(pattern, n_pages, n_bad):
        return [
            (pattern.format(at=i, word="w" + "x" * i), i < n_bad)
            for i in range(n_pages)
        ]

    rows = make_labelled_urls(
        "http://a.test/news/{at}.html", 200, 6
    ) + make_labelled_urls("http://a.test/sport/{at}.html", 200, 8)
    # Neither of these two URL patterns has enough pages to be blocked on its own.
    rows += make_labelled_urls("http://a.test/ads/{word}", 10, 10) + make_labelled_urls(
        "http://a.test/tag/t{word}", 10, 10
    )
    rows += make_labelled_urls(
        "http://b.test/user/{word}/posts", 40, 0
    ) + make_labelled_urls("http://b.test/user/{word}/likes", 40, 39)
    rows += make_labelled_urls("http://c.test/en/{at}", 30, 3) + make_labelled_urls(
        "http://c.test/fr/{at}", 30, 4
    )
    rows += make_labelled_urls("http://d.test/once/{at}", 1, 1)
    expected = {
        "http://a.test/news/999.html?x=1": ("/*/<n>.html", "allow"),
        "http://a.test/tag/unseen": ("/{ads..tag}/*", "block"),
        "http://b.test/user/someone/likes": ("/user/*/likes", "block"),
        "http://b.test/user/someone/posts": ("/user/*/posts", "allow"),
        "http://c.test/fr/77": ("/*/<n>", "allow"),
        "http://d.test/once/2": ("/*/*", "allow"),
        "http://e.test/tag/unseen": ("/*/*", "allow"),
    }
    pages_df = create_local_df(spark, rows + [(url, None) for url in expected], SCHEMA)
    classified_df = classify_urls(pages_df.repartition(3), F.col("bad"))
    assert {
        row.url: (row.template, row.verdict)
        for row in classified_df.filter("bad IS NULL").collect()
    } == expected
    assert not uses_python_workers(classified_df)


def test_rule_matching_and_edge_case_urls(spark):
    deep_path = "/x" * 20_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?a=/en/", "example.net", "", None, "allow"),
        ("x://NET/", "net", "/", "net/", "block"),
        (
            "https://WWW.Example.NET/en/1#/x",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://example.net:80/x", "example.net:80", "/x", None, "allow"),
        (
            "://É.example.com/de/a\nb?u=http://org/fr/",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        (f"http://org{deep_path}", "org", deep_path, None, "allow"),
    ]
    pages_df = create_local_df(
        spark, [(row[0], None) for row in expected], SCHEMA
    ).selectExpr("*", "1 AS Host", "2 AS route")
    classified_df = classify_urls(pages_df, F.col("bad"), queries.URL_RULES)
    assert collect_multiset(
        classified_df.filter("route = 2").select(
            "url", "host", "path", "rule", "verdict"
        )
    ) == Counter(expected)


def test_empty_input_and_invalid_verdict(spark):
    assert classify_urls(create_local_df(spark, [], SCHEMA), F.col("bad")).isEmpty()
    with pytest.raises(ValueError):
        Rule("maybe", "net")


def test_pages_are_labelled_by_their_visible_text(spark):
    # The low-quality pages are synthetic test data.
    pages = [
        f"<script>{'$|' * 500}</script><p>{generate_text(0)}</p>",
        f"<p>{generate_text(0).upper()}",
    ]
    pages.append(generate_text(0).replace(" ", "&amp; "))
    html_df = create_local_df(
        spark, [(page,) for page in [*pages, "<p>SHORT</p>", None]], "html string"
    )
    assert [
        row[0] for row in html_df.select(looks_like_junk(F.col("html"))).collect()
    ] == [False, True, True, None, None]


def test_query_matches_reference_sql(spark, tables):
    assert_columns_match_sql(
        queries.url_verdicts(spark, tables), queries.URL_RULE_MATCHES_SQL, tables
    )
