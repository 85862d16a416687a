"""Tests comparing trie-based URL classification with a linear scan of the rules. All hosts are fictitious."""

from itertools import product
from random import Random

import pytest

from polltide.llm.queries import URL_RULES
from polltide.llm.url_filter import classify_urls
from tests.llm.samples import with_conflicting_columns
from tests.support.results import collect_tuples


@pytest.fixture
def judge(spark):
    def classify(pages, rules, **options) -> list[tuple]:
        pages = spark.createDataFrame(list(pages), "page_id long, url string")
        rules = spark.createDataFrame(
            list(rules), "host string, path string, verdict string"
        )
        return collect_tuples(
            classify_urls(
                with_conflicting_columns(pages),
                with_conflicting_columns(rules),
                **options,
            )
        )

    return classify


def test_urls_are_parsed_and_classified_by_longest_matching_rule(judge):
    cases = {
        "https://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.org/fr/://a.net/": ("É.org", "/fr/://a.net/", "org/fr/", "allow"),
        "://": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://"
        + "b." * 9000
        + "net"
        + "/c" * 9000: ("b." * 9000 + "net", "/c" * 9000, "net/", "block"),
    }
    assert [row[1:] for row in judge(enumerate(cases), URL_RULES)] == list(
        cases.values()
    )


@pytest.mark.parametrize("max_trie_chars", [10**6, 120])
def test_single_and_multiple_tries_match_linear_scan(judge, max_trie_chars):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(("a", "ba"), repeat=depth)
    ]
    paths = ["", "/", "//", "/x", "/xy", "/x/", "/x/y", "/x/y/", "/xy/z"]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(45)
    ]
    expected = []
    for page_id, (host, path) in enumerate(product(hosts, paths)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *(
                    (best_rule[0] + best_rule[1], best_rule[2])
                    if best_rule
                    else (None, "block")
                ),
            )
        )
    pages = [(page_id, f"http://{host}{path}") for page_id, host, path, *_ in expected]
    assert (
        judge(pages, rules, default="block", max_trie_chars=max_trie_chars) == expected
    )


def test_handles_edge_case_rules_and_pages(judge):
    rules = [
        ("A.test", None, "block"),
        (None, "/", "block"),
        ("", "/", "block"),
        ("b.test", "/", None),
    ]
    pages = [(1, "http://a.test"), (1, "http://a.test"), (None, "http://b.test/")]
    blocked_row = (1, "a.test", "", "a.test", "block")
    assert judge(pages, rules) == [
        blocked_row,
        blocked_row,
        (None, "b.test", "/", None, "allow"),
    ]
    assert judge(pages[:1], []) == [(1, "a.test", "", None, "allow")]
    assert judge([], rules) == []
    with pytest.raises(ValueError, match="allow or block"):
        judge(pages, [("a.test", "/", "deny")])
