"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

from planfold.llm.jobs import url_verdicts
from planfold.llm.url_filters import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.support import collect_ordered_by_id, table
from tests.support.compare import assert_meets_spec, assert_same_rows

PAGES = "page_id long, url string, host string"
PATTERNS = "pattern string, scope string, verdict string"


def test_site_rules_return_expected_verdicts(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.planet/a\nb://x.net/": ("É.planet", "/a\nb://x.net/", None, "allow"),
        "://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "://casino.org/fra": ("casino.org", "/fra", None, "block"),
        "://occasinos.org/casino": ("occasinos.org", "/casino", None, "allow"),
        f"://net/{'x.' * 100_000}": ("net", f"/{'x.' * 100_000}", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, PAGES, [*enumerate(cases)] * 2)
    expected = [(page_id, *values) for page_id, values in enumerate(cases.values())] * 2
    assert_same_rows(url_verdicts(spark, {"pages": pages_df}).drop("pattern"), expected)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def make_random_string(fragments, min_count, max_count):
        return "".join(rng.choices(fragments, k=rng.randint(min_count, max_count)))

    literals = ["ad", "Ads", "x1", "y", ".", "/", "-", "?"]
    urls = [make_random_string(literals, 0, 8) for _ in range(600)]
    patterns = {
        make_random_string([*literals, "^", "*"], 4, 6)
        + make_random_string(["|"], 0, 1)
        for _ in range(200)
    }
    wildcards = {"*": ".*", "^": "((?<![a-z0-9])|(?![a-z0-9]))", "|": "$"}
    regexes = {
        pattern: "".join(wildcards.get(c, re.escape(c)) for c in pattern)
        for pattern in patterns
    }
    expected = [
        max(
            (
                pattern
                for pattern in patterns
                if re.search(f"(?i){regexes[pattern]}", url)
            ),
            default=None,
        )
        for url in urls
    ]
    rules_df = compile_pattern_rules(
        table(spark, PATTERNS, [(pattern, "url", "block") for pattern in patterns])
    )
    pages_df = table(
        spark, PAGES, [(page_id, f"http://{url}") for page_id, url in enumerate(urls)]
    )
    assert (
        collect_ordered_by_id(apply_url_rules(pages_df, rules_df), "rule") == expected
    )
    assert len(set(expected)) > 20


def test_allow_pattern_overrides_block_pattern(spark):
    patterns = [
        ("^ads^", "host", "block"),
        ("/fine/", "url", "allow"),
        (None, None, None),
    ]
    pages_df = table(
        spark, PAGES, enumerate(["://ads.org/", "://ads.org/fine/", "://x.org/ads"])
    )
    verdicts_df = url_verdicts(spark, {"pages": pages_df}, sites=[], patterns=patterns)
    assert collect_ordered_by_id(verdicts_df, "verdict") == ["block", "allow", "allow"]


def test_indexes_rule_by_least_frequent_complete_token(spark):
    sites_df = table(
        spark,
        "host string, path string, verdict string",
        [("shop.com", "/de/sal", "block")],
    )
    token_counts_df = spark.createDataFrame(
        [("com", 90), ("de", 4), ("shop", 7)], "token string, count long"
    )
    assert (
        index_rules(compile_site_rules(sites_df), token_counts_df).first().token == "de"
    )


def test_job_matches_sql_spec(spark, sample):
    assert_meets_spec(
        url_verdicts(spark, sample, patterns=[]).drop("pattern"),
        "site_verdicts",
        sample,
    )
