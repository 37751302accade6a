import random
import re
from collections import Counter

import pytest

from policymill.llm.url_rules import apply_url_rules
from tests.llm.plain import lower
from tests.support import make_df, get_physical_plan, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def match_url_rules_reference(url: str, rules: list[tuple]) -> tuple:
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{lower(host)}".endswith(f".{host_suffix}")
        and path.startswith(path_prefix)
    ]
    return lower(host), path, *max(matching_rules, default=(0, 0, None, "block"))[2:]


def test_nested_rules_match_brute_force(spark, table):
    rng = random.Random(5)

    def generate_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("xy/😀", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(1), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    suffixes = rng.choices(["", "?x/y", "#/"], k=3000)
    urls = [
        f"http://{'A.b' if n % 3 == 0 else generate_host(0)}{generate_path(6)}{suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    # Keep range partitions small so that rule stacks must carry across partition boundaries.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    verdicts_df = apply_url_rules(
        make_df(session, list(enumerate(urls)), PAGES),
        make_df(session, rules, RULES),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *match_url_rules_reference(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_rules(spark, table):
    rules = [
        ("Example.ORG", "/", "allow"),
        ("example.org", "/", "block"),
        ("net", None, "block"),
        (None, "/", "block"),
    ]
    long_path = "/" + "p" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/": ("", "", None, "allow"),
        "HTTP://WWW.Example.org/A?u=ftp://x.net/": (
            "www.example.org",
            "/A",
            "example.org/",
            "block",
        ),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/": ("notexample.org", "/", None, "allow"),
        "http://É.net#/": ("É.net", "", "net", "block"),
        f"://net{long_path}": ("net", long_path, "net", "block"),
    }
    pages = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    verdicts_df = apply_url_rules(table(pages, PAGES), make_df(spark, rules, RULES))
    assert Counter(collect_sorted_rows(verdicts_df)) == Counter(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_handles_empty_input_and_rejects_unknown_verdicts(spark, table):
    page_df = table([(1, "http://a.org/")], PAGES)
    assert collect_sorted_rows(apply_url_rules(page_df, make_df(spark, [], RULES))) == [
        (1, "a.org", "/", None, "allow")
    ]
    assert (
        apply_url_rules(
            table([], PAGES), make_df(spark, [("org", "/", "block")], RULES)
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="a verdict must be"):
        apply_url_rules(page_df, make_df(spark, [("org", "/", "deny")], RULES))
