"""Test URL rule matching and the path template tree. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from stowage.llm import queries
from stowage.llm.urls import TemplateTree, classify_urls
from tests.llm.corpora import NO_BROADCAST, read_rows, write_corpus
from tests.support.compare import assert_rows_equal, get_executed_plan, settings

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://A.COM",
    "http://a.com?x=/en/",
    "x://com/",
]
EDGE_CASE_URLS += [
    "HTTP://WWW.Example.com/en/#/",
    "http://notexample.com/en/",
    "http://İ.net/ES/",
]
EDGE_CASE_URLS += [
    "http://a.net:80/es/",
    "a?b=http://x.net/fr/\n1?q",
    "http://a.org" + "/x" * 5000,
]


def reference_url_rule_match(url):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_filter_urls_applies_longest_matching_rule_without_python_udfs(
    spark, sample_dir, tmp_path
):
    urls = [row["url"] for row in read_rows(sample_dir, "pages")] + EDGE_CASE_URLS
    classified_df = queries.filter_urls(
        spark, write_corpus(tmp_path, pages=list(enumerate(urls)))
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(classified_df))
    rows = sorted(classified_df.collect())
    assert [row.page_id for row in rows] == list(range(len(urls)))
    for row, url in zip(rows, urls):
        *match_fields, verdict = reference_url_rule_match(url)
        assert row[1:5] == (
            *match_fields,
            verdict or ("block" if row.purity >= 0.8 else "allow"),
        )


def test_large_rules_dataframe_gives_same_verdicts_as_rule_list(
    spark, frame, sample_dir
):
    urls = [row["url"] for row in read_rows(sample_dir, "pages")] + EDGE_CASE_URLS * 2
    edge_case_rules = [
        ("allow", "net", "/es/"),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    rules_df = frame(
        "verdict string, host string, path string",
        *queries.URL_RULES * 2,
        *edge_case_rules,
    )
    unmatched_rules_df = spark.range(50_000).selectExpr(
        "'block'", "'com'", "concat('/~', id)"
    )
    pages_df = frame("page_id long, url string", *enumerate(urls))
    with settings(spark, NO_BROADCAST):
        rows = classify_urls(
            pages_df, rules_df.union(unmatched_rules_df), tree=TemplateTree(max_depth=1)
        ).collect()
    actual = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_rows_equal(
        actual,
        [(page_id, *reference_url_rule_match(url)) for page_id, url in enumerate(urls)],
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Map each synthetic URL to the template and verdict learned from partially labeled pages."""
    usernames = [first + second for first in "abcdefgh" for second in "wxyz"]
    labels = {f"/user/{name}/ads": True for name in usernames[:20]}
    labels |= {f"/user/{name}/posts": False for name in usernames[:20]}
    labels |= {"/user/new/ads": None, "/user/new/posts": None}
    deep_path_labels = {"/a/b/c/99/ads": None, "/a/b/c/99/posts": None}
    for i in range(30):
        labels |= {f"/{section}/{i}": True for section in ("win", "prize")}
        labels |= {f"/news/{i}.html": i == 0, f"/unknown/{i}": None}
        deep_path_labels |= {f"/a/b/c/{i}/ads": True, f"/a/b/c/{i}/posts": False}
    labels |= {"/win/99": None, "/a/2025-03-10/0123456789abcdef/d/e": None}
    rows = [(0, f"http://shop{path}", is_bad) for path, is_bad in labels.items()]
    rows += [(0, "http://other/win/1", None), (0, "http://tiny/win/1", True)]
    rows += [
        (0, f"http://farm/{segment}/{n}", True) for segment in "abc" for n in range(3)
    ]
    rows += [
        (0, f"http://deep{path}", is_bad) for path, is_bad in deep_path_labels.items()
    ]
    rows += [
        (0, "http://trap" + "/x" * depth, depth > 4 or None) for depth in range(4, 20)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, label boolean")
    with settings(spark, NO_BROADCAST):
        results = classify_urls(
            pages_df, [], col("label"), TemplateTree(max_depth=3)
        ).collect()
    return {row.host + row.path: (row.template, row.verdict) for row in results}


@pytest.mark.parametrize(
    "url, template, verdict",
    [
        ("shop/user/new/ads", "/user/*/ads", "block"),
        ("shop/user/new/posts", "/user/*/posts", "allow"),
        ("shop/win/99", "/win/{n}", "block"),
        ("shop/news/0.html", "/news/{n}.html", "allow"),
        ("shop/unknown/1", "/unknown/{n}", "allow"),
        ("shop/a/2025-03-10/0123456789abcdef/d/e", "/a/{date}/{id}/d/e", "allow"),
        ("deep/a/b/c/99/ads", "/a/b/c/{n}/ads", "block"),
        ("deep/a/b/c/99/posts", "/a/b/c/{n}/posts", "allow"),
        ("trap/x/x/x/x", "/x/x/x/*", "block"),
        ("other/win/1", "/win/{n}", "allow"),
        ("tiny/win/1", "/win/{n}", "allow"),
        ("farm/a/1", "/*/{n}", "block"),
    ],
)
def test_templates_generalize_merge_and_require_minimum_support(
    judged, url, template, verdict
):
    assert judged[url] == (template, verdict)
