"""Compare URL rules with a pure-Python reference and the Bloom filter with an exact set. All URLs are synthetic."""

import re

from payglass.cluster import create_local_df
from payglass.llm import jobs, jobs_sql
from payglass.llm.url_filter import (
    Rule,
    canonical_url,
    classify_urls,
    with_bloom_filter_flag,
)
from tests.llm.corpus import assert_no_python_stage, with_conflicting_columns
from tests.support import assert_same_rows, evaluate_expression, collect_sorted_values


def make_urls_df(spark, urls):
    return with_conflicting_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )


def plain_verdict(url):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return {
        "host": host,
        "path": path,
        "rule": best_match and best_match.host + best_match.path,
        "verdict": best_match.verdict if best_match else "allow",
    }


def test_job_applies_url_rules(spark, input_dir, landed):
    verdicts_df = jobs.url_verdicts(spark, input_dir)
    assert_no_python_stage(verdicts_df)
    assert_same_rows(
        verdicts_df.drop("is_listed"),
        [
            {"page_id": row["page_id"]} | plain_verdict(row["url"])
            for row in landed["pages"]
        ],
    )


def test_job_blocks_blocklisted_urls_with_no_matching_rule(
    spark, input_dir, landed, corpus_sql
):
    listed_urls = {row["url"] for row in landed["pages"][::3]}
    url_variants = [
        f"{url.replace('://', '://WWW.', '://www.' not in url)}#top"
        for url in listed_urls
    ]
    blocklist_df = make_urls_df(
        spark, url_variants + [f"http://unseen{n}.example/" for n in range(20_000)]
    )
    sql_verdicts = {
        row["page_id"]: row for row in corpus_sql(jobs_sql.URL_VERDICTS_SQL)
    }
    expected = []
    for page in landed["pages"]:
        row, is_listed = plain_verdict(page["url"]), page["url"] in listed_urls
        assert row["rule"] == sql_verdicts[page["page_id"]]["rule"]
        verdict = "block" if is_listed and not row["rule"] else row["verdict"]
        expected.append(
            row
            | {"page_id": page["page_id"], "is_listed": is_listed, "verdict": verdict}
        )
    assert any(row["is_listed"] and not row["rule"] for row in expected)
    assert_same_rows(jobs.url_verdicts(spark, input_dir, blocklist_df), expected)


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://notexample.org/es/",
        "HTTP://A.Example.ORG/es/",
        "http://example.org/ES/",
        "http://example.org/en/19",
        "http://example.org/en/19",
        "http://example.org:80/es/",
        "x://É.com/de/\n?a",
        "http://a.com?to=http://b.org/",
        "a?b=http://a.com/fr/#x",
        "http://a.com/de/" + "x" * 200_000,
    ]
    verdicts_df = classify_urls(
        make_urls_df(spark, urls),
        make_urls_df(spark, [None, "example.org/es/"]),
        jobs.URL_RULES,
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), map(plain_verdict, urls)
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.A.example.:443//x//Y/?b=2&utm_source=feed&a=1&#top": "a.example/x/Y?a=1&b=2",
        "http://a.example": "a.example",
        "http://a.example:8080/?gclid=1#?x": "a.example:8080",
        "a.example/x": None,
    }
    assert evaluate_expression(spark, canonical_url, list(cases)) == list(
        cases.values()
    )


def test_rule_overrides_blocklist(spark):
    pages_df = make_urls_df(
        spark, ["http://a.test/ok/1", "https://www.a.test/2/#top", "http://a.test/3"]
    )
    verdicts_df = classify_urls(
        pages_df,
        make_urls_df(spark, ["http://a.test/ok/1", "http://a.test/2"] * 2),
        [Rule("allow", "test", "/ok/")],
    )
    assert collect_sorted_values(verdicts_df, "path", "is_listed", "verdict") == [
        ("/2/", True, "block"),
        ("/3", False, "allow"),
        ("/ok/1", True, "allow"),
    ]


def test_join_removes_false_positives_from_undersized_bloom_filter(spark, any_scale):
    urls = [f"http://a.test/{i}" for i in range(6000)]
    verdicts_df = classify_urls(
        make_urls_df(spark, urls), make_urls_df(spark, urls[::3]), bits_per_url=1
    )
    assert collect_sorted_values(
        verdicts_df.filter("verdict = 'block'").select("url"), "url"
    ) == sorted(urls[::3])
    assert verdicts_df.count() == len(urls)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = spark.range(40_000).selectExpr("id", "string(id) AS url")
    flagged_df, flag_col = with_bloom_filter_flag(
        pages_df, "url", pages_df.filter("id < 20000"), bits_per_url=16
    )
    true_positives, false_positives = (
        flagged_df.filter(flag_col)
        .selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
        .first()
    )
    assert true_positives == 20_000 and 0 < false_positives < 100


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["http://a.test/"])
        ).count()
        == 0
    )
