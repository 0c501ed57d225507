"""All URLs in these tests are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from feedgauge.llm import jobs, settings
from feedgauge.llm.url_filter import classify_urls, label_by_host_words
from feedgauge.llm.url_rules import mine_rules, tokenize_url
from tests.llm.building import assert_passed_through, with_clashing_columns

SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int, noise: float) -> list[tuple]:
    """Generate URLs labelled as blocked for "casino", or for "free" and "pills" together but not alone."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free", "free", "news", "shop", "wiki"])
        path = rng.choice(["pills", "books", "maps"])
        blocked = host == "casino" or (host, path) == ("free", "pills")
        url = f"https://{host}{i % 9}.example.{rng.choice(['com', 'org'])}/{path}/{i}"
        rows.append((url, blocked != (rng.random() < noise)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(generate_labelled_urls(0, 3000, noise=0.02), SCHEMA)


@pytest.fixture(scope="module")
def rules(labelled):
    return mine_rules(with_clashing_columns(labelled), min_support=0.01)


def compute_expected_rules(labelled, min_support_count: int) -> dict:
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in labelled.select(tokenize_url("url"), "blocked").collect():
        for items in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            total_counts[items] += 1
            blocked_counts[items] += blocked
    candidates = {
        itemset: blocked_counts[itemset] / total_counts[itemset]
        for itemset in total_counts
        if blocked_counts[itemset]
        >= max(min_support_count, 0.9 * total_counts[itemset])
    }
    return {
        itemset: (blocked_counts[itemset], confidence)
        for itemset, confidence in candidates.items()
        if not any(
            candidates.get(subset, 0) >= confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    }


def index_rules_by_itemset(rules) -> dict:
    rules_by_itemset = {
        tuple(row["items"]): (row.support, row.confidence)
        for row in rules.frame.collect()
    }
    assert len(rules_by_itemset) == rules.rows
    return rules_by_itemset


def test_mined_rules_match_brute_force(labelled, rules):
    actual = index_rules_by_itemset(rules)
    expected = compute_expected_rules(labelled, 30)
    assert actual == expected and {
        ("host:casino",),
        ("host:free", "path:pills"),
    } <= set(actual)


def test_frequent_host_with_many_tokens_counts_towards_shared_token_support(spark):
    urls = ["http://casino.example/" + "/".join("abcdefghijklmnopqrst")] * 200
    urls += [
        "http://casino.other/",
        *["http://news.example/", "http://news.other/"] * 50,
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    labelled = label_by_host_words(pages, ["casino"])
    mined_rules = mine_rules(labelled)
    assert index_rules_by_itemset(mined_rules) == compute_expected_rules(labelled, 3)
    classified_rows = classify_urls(labelled, [], mined_rules).collect()
    assert all((row.verdict == "block") == row.blocked for row in classified_rows)


def test_mines_all_multi_token_rules_from_long_urls(spark, nothing_is_small):
    rng = random.Random(0)
    words = [a + b for a in "abcde" for b in "abcdefgh"]
    rows = []
    for _ in range(400):
        host = rng.choice(["busy"] * 4 + ["news", "shop"])
        path = rng.sample(words, 20)
        blocked = ({"aa", "bb", "cc"} <= set(path)) or (
            host == "busy" and rng.random() < 0.8
        )
        rows += [(f"http://{host}.example/{'/'.join(path)}", blocked)] * rng.randint(
            1, 2
        )
    labelled = spark.createDataFrame(rows, SCHEMA)
    actual = index_rules_by_itemset(mine_rules(labelled))
    assert (
        actual == compute_expected_rules(labelled, 3)
        and ("path:aa", "path:bb", "path:cc") in actual
    )


def test_classifies_held_out_urls_correctly(spark, rules, nothing_is_small):
    classified_df = classify_urls(
        spark.createDataFrame(generate_labelled_urls(1, 500, noise=0), SCHEMA),
        [],
        rules,
    )
    for row in classified_df.collect():
        assert (row.verdict == "block") == row.blocked == bool(row.mined_rule)


def test_longest_matching_list_entry_takes_precedence_over_mined_rules(spark, rules):
    cases = {
        "http://A.Example.NET/en/x?y/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/?u=http://org/fr/": ("net", "/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://casino.org/f\nr/": ("casino.org", "/f\nr/", None, "block"),
        "http://a.org/fr/"
        + "b/" * 50_000: ("a.org", "/fr/" + "b/" * 50_000, "org/fr/", "allow"),
        **dict.fromkeys([None, "", "casino.net/"], ("", "", None, "allow")),
    }
    pages = spark.createDataFrame([(url,) for url in cases] * 2, "url string")
    classified_df = classify_urls(
        with_clashing_columns(pages), settings.URL_LIST_ENTRIES, rules
    )
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(cases) and all(
        row[1:] == cases[row.url] for row in rows
    )
    assert_passed_through(classified_df, ["host", "path", "rule", "verdict"])
    assert (
        classify_urls(pages.limit(0), settings.URL_LIST_ENTRIES, rules).collect() == []
    )


def test_frequent_long_url_does_not_cause_itemset_explosion(spark):
    long_url = "http://bad.example/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rows = [(long_url, True)] * 300
    rows += [("http://good.example/", False), (None, True), (long_url, None)] * 200
    mined_rules = mine_rules(spark.createDataFrame(rows, SCHEMA)).frame.collect()
    assert mined_rules and all(
        len(row["items"]) == 1 and row.support == 300 for row in mined_rules
    )


def test_mines_rule_for_rare_blocked_host_despite_class_imbalance(spark):
    rows = [("http://poker.example/", True)] * 3 + [
        ("http://news.example/", False)
    ] * 10_000
    assert index_rules_by_itemset(mine_rules(spark.createDataFrame(rows, SCHEMA))) == {
        ("host:poker",): (3, 1.0)
    }


def test_empty_input_yields_no_rules(spark):
    assert mine_rules(spark.createDataFrame([], SCHEMA)).rows == 0


def test_job_blocks_unlisted_urls_only_when_host_contains_blocked_word(
    spark, large_tables
):
    classified_df = jobs.url_verdicts(spark, large_tables).toPandas()
    unlisted_df = classified_df[classified_df.rule.isna()]
    has_blocked_word = unlisted_df.host.str.contains(
        "|".join(settings.BLOCKED_HOST_WORDS)
    )
    assert (
        len(classified_df) == 2500
        and has_blocked_word.any()
        and has_blocked_word.equals(unlisted_df.verdict == "block")
    )
