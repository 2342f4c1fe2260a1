"""Test that the token index matches the same rules as a full scan. All URLs are synthetic."""

import random
import re

import pytest

from lossbook.llm import queries, sql, url_filter
from tests.llm.support import run_corpus_sql, uses_python_workers, with_extra_columns
from tests.support import assert_same_rows, create_df, collect_rows, collect_values

RULES_SCHEMA = (
    "rule string, pattern string, action string, priority int, match_case boolean"
)

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://my-example.com/en/": ("my-example.com", "/en/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://example.org?u=http://a.net/es/": ("example.org", "", None, "allow"),
    "http://example.org/a.net/es/": ("example.org", "/a.net/es/", None, "allow"),
    "x://\u00c9.NET/fr/\n": ("\u00c9.net", "/fr/\n", "net/fr/", "block"),
    "http://casino.example.org/": ("casino.example.org", "/", "^casino^", "block"),
    "http://example.org/CASINO": ("example.org", "/CASINO", "^casino^", "block"),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", "allow"),
    "http://alphabets.example.org/": ("alphabets.example.org", "/", None, "allow"),
    "http://a.net/es/"
    + "x/" * 50_000: ("a.net", "/es/" + "x/" * 50_000, "net/es/", "block"),
}


@pytest.mark.usefixtures("either_join")
def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    site_rules_df = url_filter.site_rules(
        url_filter.site_table(spark, queries.SITE_RULES)
    )
    pages_df = create_df(spark, "url string", [(url,) for url in CASES] * 2)
    pages_df = with_extra_columns(pages_df, "verdict", "address", "token")
    actual = collect_rows(
        url_filter.classify_urls(
            pages_df, site_rules_df.union(url_filter.pattern_rules(spark))
        )
    )
    assert len(actual) == 2 * len(CASES)
    for row in actual:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == CASES[
            row["url"]
        ]
        assert row["address"] == row["a.b"] == "mine"


def test_site_rules_escape_wildcards_and_anchors(spark):
    paths = ["/a*b", "/c^d", "/e|", "/f\\*", "/g||h", "/i\\j"]
    sites_df = url_filter.site_table(
        spark, [("block", "example.org", path) for path in paths]
    )
    allowed_paths = ["/ab", "/a-b", "/c-d", "/e", "/f*", "/f\\x", "/ij"]
    urls = [
        (f"http://example.org{path}",) for path in [*paths, "/e|more", *allowed_paths]
    ]
    pages_df = create_df(spark, "url string", urls)
    blocked_df = url_filter.classify_urls(
        pages_df, url_filter.site_rules(sites_df)
    ).filter("verdict = 'block'")
    assert set(collect_values(blocked_df, "path")) == {*paths, "/e|more"}
    assert collect_rows(url_filter.site_rules(url_filter.site_table(spark, []))) == []


def test_index_matches_brute_force_on_random_patterns(spark):
    rng = random.Random(4)
    tokens = ["ad", "ads", "bad", "x1", "Shop", "shop"]

    def make_random_text(separators: list[str], num_tokens: int) -> str:
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(num_tokens)
        )

    def matches(pattern: str, match_case: bool, address: str) -> bool:
        metachar_to_regex = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|^|$)", "|": "$"}
        body = "".join(
            metachar_to_regex.get(c, re.escape(c)) for c in pattern.removeprefix("||")
        )
        anchor = r"^([^/?#]*\.)?" if pattern.startswith("||") else ""
        return bool(
            re.search(anchor + body, address, 0 if match_case else re.IGNORECASE)
        )

    patterns = [
        rng.choice(["", "||", "^", "/"])
        + make_random_text([*"./?*^+", ""], 2)
        + rng.choice(["", "", "|"])
        for _ in range(150)
    ]
    rules = [
        (f"r{i}", pattern, "block", i, i % 2 == 0) for i, pattern in enumerate(patterns)
    ]
    addresses = {
        f"{make_random_text(['.', '-'], 2).lower()}org/{make_random_text([*'./?+', ''], 3)}"
        for _ in range(500)
    }
    expected = {
        f"https://{address}": next(
            (rule[0] for rule in reversed(rules) if matches(rule[1], rule[4], address)),
            None,
        )
        for address in addresses
    }
    pages_df = create_df(spark, "url string", [(url,) for url in expected])
    verdicts_df = url_filter.classify_urls(
        pages_df, create_df(spark, RULES_SCHEMA, rules)
    )
    assert dict(collect_values(verdicts_df, "url", "rule")) == expected
    assert len(set(expected.values())) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["||shop.com/cart", "||com/shop/cart/", "*ad*"]
    rules_df = create_df(
        spark, RULES_SCHEMA, [(p, p, "block", 0, False) for p in patterns]
    )
    tokens_df = create_df(
        spark, "token string", [("",)] * 9 + [("com",)] * 5 + [("shop",)]
    )
    index_df = url_filter.index_rules(rules_df, tokens_df).select(
        "decision.rule", "token"
    )
    assert dict(collect_values(index_df, "rule", "token")) == dict(
        zip(patterns, ["shop", "cart", ""])
    )


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(spark):
    rules = [("z", "a", "allow", None, None), ("b", "a", "block", None, None)] * 2
    rules += [
        ("c", None, "allow", 9, True),
        ("d", "", "allow", 9, True),
        ("e", "a", None, 9, True),
    ]
    rules = create_df(spark, RULES_SCHEMA, rules)
    pages_df = create_df(spark, "url string", [("http://a/",)])
    assert collect_values(
        url_filter.classify_urls(pages_df, rules), "rule", "verdict"
    ) == [("b", "block")]
    assert collect_values(
        url_filter.classify_urls(pages_df, rules.limit(0), "block"), "verdict"
    ) == ["block"]
    assert collect_rows(url_filter.classify_urls(pages_df.limit(0), rules)) == []


def test_sample_results_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(
        collect_rows(verdicts_df.filter("rule IS NOT NULL").drop("blocked_pattern")),
        run_corpus_sql(sample_dir, sql.SITE_RULE_VERDICTS),
    )
    assert not uses_python_workers(verdicts_df)
