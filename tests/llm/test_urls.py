"""Test URL classification against a brute-force match of every URL with every rule. All URLs are synthetic."""

import random
import re

import pytest

from cashtide.llm.__main__ import main
from cashtide.llm.jobs import url_verdicts
from cashtide.llm.urls import RULE_SCHEMA, classify_urls
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_job_matches_reference, create_dataframe
from tests.test_scale import get_query_plan

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.Org/es/?q=/x#y",
    "x://İ.org/\n",
]
EDGE_CASE_URLS += [
    "http://notexample.org/es/",
    "http://a.com?u=http://b.org/",
    "http://a.org:80/",
    "http://a.com/DE/",
]
EDGE_CASE_URLS += ["http://" + "a." * 5000 + "example.org/en/1" + "9" * 100_000]


def reference_url_verdict(url, rules, default):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


def test_nested_rules_match_reference_across_partitions(spark, many_slices):
    rng = random.Random(3)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return ("/" + "".join(rng.choices("x/é\U0010ffff", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *["http://a.b/x"] * 500,
        *(f"http://{random_host(4).upper()}{random_path(6)}" for _ in range(1500)),
    ]
    classified = classify_urls(
        create_dataframe(spark, "url string", zip(urls)),
        create_dataframe(spark, RULE_SCHEMA, rules),
        default="block",
    )
    assert_same_rows(
        classified.collect(),
        [reference_url_verdict(url, rules, "block") for url in urls],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(classified)
    )


def test_handles_ties_invalid_rules_and_column_name_collisions(spark):
    rules = [
        ("A.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("b.io", None, "allow"),
        ("b.io", "", "block"),
    ]
    rules += [(None, "/", "block"), ("c.io", "/", None), ("c.io", "/", "maybe")]
    pages = [
        (url, "old", 7, 8) for url in ("http://a.net/xy", "http://b.io", "http://c.io/")
    ]
    pages_df = create_dataframe(
        spark, "url string, Rule string, best int, `a.b` int", pages
    )
    classified = classify_urls(pages_df, create_dataframe(spark, RULE_SCHEMA, rules))
    assert classified.columns == [
        "url",
        "rule",
        "best",
        "a.b",
        "host",
        "path",
        "verdict",
    ]
    assert collect_sorted_rows(classified, "host", "rule", "verdict", "best") == [
        ("a.net", "a.net/", "allow", 7),
        ("b.io", "b.io", "block", 7),
        ("c.io", None, "allow", 7),
    ]


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_default_verdict_applies_without_rules(spark, urls):
    classified = classify_urls(
        create_dataframe(spark, "url string", zip(urls)),
        create_dataframe(spark, RULE_SCHEMA, []),
    )
    assert collect_sorted_rows(classified, "rule", "verdict") == [
        (None, "allow")
    ] * len(urls)


def test_job_matches_reference(spark, sample_books, tmp_path):
    edge_cases = create_dataframe(
        spark, "page_id long, url string", [(None, url) for url in EDGE_CASE_URLS * 2]
    )
    sample = spark.read.parquet(f"{sample_books}/pages.parquet").drop("html")
    sample.union(edge_cases).write.parquet(f"{tmp_path}/pages.parquet")
    assert_job_matches_reference(spark, url_verdicts, "pages", str(tmp_path))


def test_cli_writes_job_output(spark, tmp_path):
    create_dataframe(
        spark, "page_id long, url string", [(1, "http://a.com/de/")]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    main(["url_verdicts", f"--data={tmp_path}", f"--output={tmp_path}/out"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "a.com", "/de/", "com/de/", "block")
    ]
