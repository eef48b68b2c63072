"""Compare URL rule matching with a brute-force reference implementation. All URLs are synthetic."""

import random
import re
from collections import Counter

from reeltally.llm.queries import URL_RULES
from reeltally.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpora import ascii_lower, count_rows_by
from tests.support import index_by_key, make_dataframe, collect_rows

PAGES_DDL = "page_id bigint, url string"
RULES_DDL = "verdict string, host string, path string"


def compute_expected_verdict(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, "allow")),
    )


def test_handles_nested_rules_and_skewed_urls_across_range_partitions(
    spark, as_if_large
):
    rng = random.Random(3)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/😀", "/."], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(1), random_path())
        for _ in range(300)
    ]
    suffixes = ["", "?/x", "#/"]
    pages = [
        (n, f"http://{random_host(0)}{random_path()}{rng.choice(suffixes)}")
        for n in range(2000)
    ]
    pages += [(n, "https://A.AB.a/x/xy") for n in range(2000, 3000)]
    pages += [(None, None), (None, None), (7, ""), (7, "a/x"), *pages[:9]]
    pages += [(8, "x://a/" + "x" * 10**5)]
    pages_df = make_dataframe(spark, PAGES_DDL, pages).selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS verdict"
    )

    result = apply_url_rules(pages_df, make_dataframe(spark, RULES_DDL, rules))
    assert count_rows_by(result, *result.columns) == Counter(
        compute_expected_verdict(*page, rules) for page in pages
    )


def test_rules_match_whole_host_labels_and_path_prefixes(spark):
    expected = {
        "HTTP://Example.NET/en/a?b#c": "example.net/en/",
        "http://myexample.net/en/": "net/",
        "http://example.net/EN/": "net/",
        "http://example.net": None,
        "http://example.net:80/en/": None,
        "http://a.org/fr/?next=http://b.net/": "org/fr/",
        "http://example.com.test/de/": None,
    }
    pages = make_dataframe(spark, PAGES_DDL, enumerate(expected))
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    assert index_by_key(result, "page_id", "rule") == dict(enumerate(expected.values()))


def test_handles_null_rule_fields_and_empty_inputs(spark):
    pages = make_dataframe(spark, PAGES_DDL, [(1, "x://a"), (2, "x://b/")])
    rules = make_dataframe(
        spark, RULES_DDL, [("allow", "A", None), (None, "b", "/"), ("allow", None, "/")]
    )
    verdicts = index_by_key(
        apply_url_rules(pages, rules, default="block"), "page_id", "verdict"
    )
    assert verdicts == {1: "allow", 2: "block"}
    assert index_by_key(
        apply_url_rules(pages, create_rule_table(spark, [])), "page_id", "rule"
    ) == {1: None, 2: None}
    assert collect_rows(apply_url_rules(pages.limit(0), rules)) == []
