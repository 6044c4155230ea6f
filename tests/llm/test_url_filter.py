"""Tests for URL filtering with listed and mined rules. All URLs are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from farehouse.llm import queries, queries_sql
from farehouse.llm.url_filter import filter_urls, mine_rules, tokenize_url, weak_label
from tests.building import values
from tests.llm.corpora import (
    assert_matches_sql,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"

# Each URL with its expected host, path, matching listed rule and verdict.
URL_CASES = [
    (
        "http://WWW.Example.COM/en/a?/#z",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://net/fr/\n://b", "net", "/fr/\n://b", "net/fr/", "block"),
    ("ftp://É.Example#a/b", "É.example", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def mine_rules_by_brute_force(
    examples: list, min_count: int, min_confidence: float
) -> dict:
    totals, support = Counter(), Counter()
    for tokens, is_blocked in examples:
        subsets = [
            s
            for size in range(len(tokens))
            for s in combinations(sorted(tokens), size + 1)
        ]
        totals.update(subsets)
        support.update(subsets * is_blocked)
    valid_itemsets = {
        s
        for s, n in support.items()
        if n >= min_count and n / totals[s] >= min_confidence
    }
    minimal_itemsets = (
        s
        for s in valid_itemsets
        if valid_itemsets.isdisjoint(combinations(s, len(s) - 1))
    )
    return {
        items: (support[items], support[items] / totals[items])
        for items in minimal_itemsets
    }


def test_applies_longest_matching_rule_and_defaults_to_allow_without_labels(spark):
    pages = table(spark, PAGES_SCHEMA, enumerate(url for url, *_ in URL_CASES))
    empty_rules = mine_rules(table(spark, LABELLED_URLS_SCHEMA, []))
    result = filter_urls(pages, queries.URL_RULES, empty_rules).orderBy("page_id")
    assert (
        result.select("url", "host", "path", "rule", "verdict").collect() == URL_CASES
    )
    assert filter_urls(pages.limit(0), [], empty_rules).collect() == []


def test_mined_rules_and_blocked_urls_match_brute_force(spark, either_size):
    rng, rows = random.Random(1), []
    for i in range(400):
        site, topic, query = map(
            rng.choice, (["free", "news", "shop"], ["bets", "maps"], "xyz")
        )
        is_spam = (
            (site, topic) == ("free", "bets") or query == "x"
        ) and rng.random() < 0.97
        rows.append((f"http://{site}.example/{topic}/{i}?{query}", is_spam))
    labelled = table(
        spark,
        LABELLED_URLS_SCHEMA,
        [*rows[:300], *rows[:1] * 99, (None, True), ("a://b", None)],
    )
    mined_rules = mine_rules(labelled, min_support=0.02, min_confidence=0.9)

    examples = (
        table(spark, LABELLED_URLS_SCHEMA, rows)
        .select(tokenize_url("url"), "blocked")
        .collect()
    )
    expected = mine_rules_by_brute_force(examples[:300], 6, 0.9)
    assert {
        tuple(r["items"]): (r.support, r.confidence) for r in mined_rules.collect()
    } == expected
    assert {("query:x",), ("host:free", "path:bets")} <= expected.keys()

    pages = table(spark, PAGES_SCHEMA, enumerate(url for url, _ in rows))
    blocked_ids = [
        n
        for n, (tokens, _) in enumerate(examples)
        if any(map(set(tokens).issuperset, expected))
    ]
    assert (
        values(
            filter_urls(pages, [], mined_rules).where("verdict = 'block'"), "page_id"
        )
        == blocked_ids
    )


def test_weak_labels_mark_blocked_paths_and_spam_hosts_only(spark):
    labelled = [
        ("http://a.example.net/es/1", True),
        ("http://Lucky-CASINO.example.com/de/", True),
        ("http://roads.example.org/casino", False),
        ("http://www.example.com/en/", False),
        ("casino", False),
        (None, False),
    ]
    pages = table(spark, LABELLED_URLS_SCHEMA, labelled)
    assert (
        pages.select("url", weak_label("url", queries.URL_RULES)).collect() == labelled
    )
    assert pages.where(weak_label("url", [])).collect() == labelled[1:2]


def test_listed_path_rule_does_not_block_other_hosts(spark, tmp_path):
    sites = [
        f"news.example.{tld}/{lang}"
        for tld in ("com", "net", "org")
        for lang in ("en", "es")
    ]
    sites += ["lucky-casino.example.org/en"] * 3
    urls = [f"http://{site}/{i}" for i, site in enumerate(sites * 20)]
    pages = table(
        spark, PAGES_SCHEMA, enumerate([*urls, "http://lucky-dice.example.org/es/"])
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    unlisted = queries.url_verdicts(spark, str(tmp_path)).where("rule IS NULL")
    assert set(values(unlisted, "host", "verdict")) == {
        ("news.example.net", "allow"),
        ("news.example.org", "allow"),
        ("lucky-casino.example.org", "block"),
        ("lucky-dice.example.org", "block"),
    }


def test_handles_edge_case_rows(spark):
    path_prefix = "/".join(f"step{n}" for n in range(60))
    rows = [(f"http://a.example/{path_prefix}/spam/{n}", True) for n in range(6)]
    mined_rules = mine_rules(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [*rows, (f"http://a.example/{path_prefix}", False)],
        )
    )
    long_url = "http://b.example/" + "/".join(map(str, range(50_000))) + "/spam"
    pages = table(
        spark,
        PAGES_SCHEMA,
        [*[(None, long_url)] * 2, (1, "http://x.com/spam"), (1, None)],
    )
    result = filter_urls(
        with_conflicting_columns(pages, "Verdict"), queries.URL_RULES, mined_rules
    ).collect()
    verdict_counts = Counter((row.page_id, row.verdict) for row in result)
    assert verdict_counts == {(None, "block"): 2, (1, "allow"): 2}
    assert preserves_conflicting_columns(result)


def test_query_matches_reference_sql_without_python_udfs(spark, sample, capsys):
    verdicts = queries.url_verdicts(spark, sample)
    assert_matches_sql(verdicts, queries_sql.LISTED_URL_RULES, sample)
    assert set(values(verdicts.where("rule IS NULL"), "verdict")) == {"allow", "block"}
    verdicts.explain()
    assert "Python" not in capsys.readouterr().out
