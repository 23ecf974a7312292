"""Tests for URL filtering rules. All URLs here are synthetic test data."""

import itertools
import re

from pyspark.sql.functions import lit

from herdline.llm import queries
from herdline.llm.columns import literal_table
from herdline.llm.url_rules import (
    index_by_rarest_token,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id bigint, url string")


def make_site_rules(spark, rows):
    return compile_site_rules(literal_table(spark, rows, "host", "path", "verdict"))


def make_pattern_rules(spark, *blocked_patterns):
    return compile_pattern_rules(
        literal_table(
            spark,
            [(pattern, "block") for pattern in blocked_patterns],
            "pattern",
            "verdict",
        )
    )


def brute_force_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(site + path_prefix), verdict, site + path_prefix)
        for site, path_prefix, verdict in rules
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


def test_site_rules_match_brute_force(spark, many_partitions, monkeypatch):
    monkeypatch.setattr("herdline.runtime.hints.BROADCAST_BYTES", -1)
    rules = [
        *queries.SITE_RULES,
        ("a.net", "", "block"),
        ("a.net", "/(x*", "allow"),
        ("é", "/", "block"),
    ]
    rules += [("com", "/fr/", "block"), ("org", "/?q", "block")]
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.example.org",
        "myexample.org",
        "example.org.com",
        "example.org:80",
        "a.net",
    ]
    hosts += ["a.network", "b.a.net", "x.é", "x.É", "", "com", "a\n.org"]
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/es",
        "/en/1",
        "/en/123",
        "/en/21",
        "/fr/a",
        "/de/",
    ]
    paths += ["/x.org/es/", "/(x*y", "/(xy"]
    urls = [
        "https://" + "".join(parts)
        for parts in itertools.product(hosts, paths, ["", "?q=.org/", "#.org/es/"])
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        "a?b://example.org/es/",
        "https://example.org/es/" + "long/" * 50_000,
    ]
    actual_df = apply_url_rules(pages(spark, urls), make_site_rules(spark, rules)).drop(
        "rule_kind"
    )
    assert_same_rows(
        actual_df,
        [
            (page_id, *brute_force_verdict(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_pattern_syntax_and_precedence(spark):
    cases = {
        "http://ads.x.test/": "||ads.",
        "http://a.ADS.x.test/": "||ads.",
        "http://roads.x.test/ads.": None,
        "http://x.test/Login?next=1": "/login^",
        "http://x.test/login": "/login^",
        "http://x.test/logins": None,
        "http://x.test/a.exe#top": ".exe|",
        "http://x.test/a.exe/b": None,
        "http://x.test/topbanner2/x.gif": "banner*.gif",
        "http://ads.x.test/login": "/login^",
        "http://ads.safe.test/login": "safe.test/",
    }
    rules_df = make_pattern_rules(
        spark, "||ads.", "/login^", "/login^", ".exe|", "banner*.gif", None
    )
    rules_df = rules_df.union(
        make_site_rules(
            spark,
            [("safe.test", "/", "allow"), (None, "/", "block"), ("x.test", None, None)],
        )
    )
    assert_same_rows(
        apply_url_rules(pages(spark, cases), rules_df).select("page_id", "rule"),
        enumerate(cases.values()),
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = literal_table(
        spark,
        zip("org org org example example en news news news news".split()),
        "token",
    )
    rules_df = make_site_rules(
        spark, [("example.org", "/en/1", "block"), ("example.org", "/news/", "block")]
    )
    index_df = index_by_rarest_token(
        rules_df.union(make_pattern_rules(spark, "track*")), tokens_df
    )
    expected = {"example.org/en/1": "en", "example.org/news/": "example", "track*": ""}
    assert_same_rows(index_df.select("rule", "token"), expected.items())


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_tables(spark):
    input_df = with_conflicting_columns(
        pages(spark, ["a://b.org/"] * 2).withColumn("page_id", lit(None).cast("long"))
    )
    rules_df = make_site_rules(spark, queries.SITE_RULES)
    actual_df = apply_url_rules(input_df, rules_df, keep=input_df.columns).select(
        "page_id", "host", "rule", "token"
    )
    assert_same_rows(actual_df, [(None, "b.org", "org/", "token")] * 2)
    unmatched_df = apply_url_rules(input_df, rules_df.limit(0), default="block")
    assert_same_rows(unmatched_df.select("rule", "verdict"), [(None, "block")] * 2)
    assert apply_url_rules(pages(spark, []), rules_df).count() == 0


def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir):
    plan = physical_plan(queries.url_verdicts(spark, data_dir))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
