"""Test URL filtering against brute-force matching of every rule and URL. All URLs are synthetic."""

import random
import re

from furrow.llm.queries import SITES
from furrow.llm.url_filter import (
    WILDCARD_TOKEN,
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from furrow.workspace import create_small_df
from tests.llm.corpora import ascii_lower
from tests.support import assert_same_rows


def make_rules_df(spark, sites=(), patterns=()):
    site_rules = compile_site_rules(
        create_small_df(spark, sites, "verdict string, host string, path string")
    )
    pattern_rules = compile_pattern_rules(
        create_small_df(spark, patterns, "verdict string, pattern string")
    )
    return site_rules.union(pattern_rules)


def make_pages_df(spark, rows):
    pages = create_small_df(spark, list(rows), "page_id bigint, url string")
    return pages.selectExpr("*", "1 AS host", "2 AS address", "3 AS verdict")


def brute_force(rows, sites, patterns):
    metachar_regexes = {"*": ".*", "^": r"([^\w.%-]|\Z)"}
    for page_id, url in rows:
        parts = re.search(r"://([^/?#]*)([^?#]*)(.*)", url or "", re.DOTALL)
        host, path, rest = parts.groups() if parts else ("", "", "")
        host = ascii_lower(host)
        matches = [
            ("site", rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in sites
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        for verdict, pattern in patterns:
            regex = "".join(
                metachar_regexes.get(char) or re.escape(char) for char in pattern
            )
            if re.search(
                regex, host + path + rest, re.ASCII | re.IGNORECASE | re.DOTALL
            ):
                matches.append(("pattern", pattern, verdict))
        kind, rule, verdict = max(
            matches,
            key=lambda match: (match[0], len(match[1]), match[2] == "allow", match[1]),
            default=(None, None, "allow"),
        )
        url_fields = {"page_id": page_id, "url": url, "host": host, "path": path}
        yield url_fields | {"kind": kind, "rule": rule, "verdict": verdict}


def test_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "http://telecom/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://www.example.com/EN/",
            "http://xexample.com/en/",
        ),
        *(
            "http://example.com:80/en/",
            "http://a.net?x=/es/",
            "http://a.net/es",
            "ftp://Ö.net/fr/",
        ),
        *(
            "http://a.org/r?to=http://b.net/es/",
            "http://a.org/b.net/es/",
            "http://a\n.net/fr/\n#x",
        ),
        *(
            "http://a.org/LOGIN",
            "http://a.org/logins",
            "http://a.com/login",
            "x://a.com\n",
        ),
        "http://a.net/es/" + "long/" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    patterns = [("block", "/login^")]
    actual = classify_urls(
        make_pages_df(spark, rows),
        make_rules_df(spark, SITES, [*patterns, ("block", None)]),
    )
    assert_same_rows(actual, list(brute_force(rows, SITES, patterns)))


def test_rule_index_finds_all_matches(spark, no_broadcasts):
    rng = random.Random(1)

    def random_text(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    def random_verdict():
        return rng.choice(["allow", "block"])

    host_parts = ["ad", "s", "b1", "."]
    path_parts = ["/", "-", "?", "AD", "_", "(", "\\", "|", "$"]
    sites = [
        (
            random_verdict(),
            random_text(host_parts, 3),
            "/" + random_text([*host_parts, "/"], 2),
        )
        for _ in range(30)
    ]
    patterns = [
        (random_verdict(), random_text([*host_parts, *path_parts, "*", "^"], 6))
        for _ in range(200)
    ]
    rows = [
        (
            n,
            f"http://{random_text(host_parts, 4)}/{random_text(host_parts + path_parts, 12)}",
        )
        for n in range(400)
    ]
    actual = classify_urls(
        make_pages_df(spark, rows), make_rules_df(spark, sites, patterns)
    )
    assert_same_rows(actual, list(brute_force(rows, sites, patterns)))


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = ["/common/rare/", "part/common/part*", "*part*"]
    rules = make_rules_df(
        spark, [("block", "rare.common", "/part")], [("block", p) for p in patterns]
    )
    tokens = create_small_df(
        spark, [("common",), ("common",), ("rare",)], "token string"
    )
    token_by_rule = dict(index_rules(rules, tokens).select("rule", "token").collect())
    assert token_by_rule.pop("rare.common/part") == "rare"
    assert token_by_rule == dict(zip(patterns, ["rare", "common", WILDCARD_TOKEN]))


def test_empty_tables(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_rules_df(spark, SITES)
    ).isEmpty()
    unmatched = classify_urls(
        make_pages_df(spark, [(1, "http://a.com/")]),
        make_rules_df(spark),
        default="block",
    )
    assert unmatched.select("rule", "verdict").collect() == [(None, "block")]
