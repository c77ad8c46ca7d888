"""Test static URL rules on hand-computed cases and mined rules against a brute-force reference. URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarncast.llm.queries import STATIC_URL_RULES, url_verdicts
from tarncast.llm.tables import SCHEMAS, read_table
from tarncast.llm.urls import classify_urls, learn_rules, mine_rules
from tests.tables import make_df

URL_RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
WORDS = [first + second for first in "abcdefgh" for second in "abcdefgh"]


def make_pages_df(spark, rows):
    conflicting_cols = {
        name: F.lit(name) for name in ("host", "rule", "token", "tokens")
    }
    return make_df(spark, rows, "page_id long, url string").withColumns(
        conflicting_cols
    )


def test_longest_matching_static_rule_takes_precedence(spark):
    rules = [
        ("test", "/", "allow"),
        ("Site.test", "/en/", "block"),
        ("www.site.test", "/en/", "allow"),
        ("tie.invalid", "", "allow"),
        ("tie.invalid", "", "block"),
        (None, "/", "block"),
    ]
    cases = {
        "http://SITE.test/en/a?b#c": ("site.test", "/en/a", "site.test/en/", "block"),
        "https://m.www.site.test/en/": (
            "m.www.site.test",
            "/en/",
            "www.site.test/en/",
            "allow",
        ),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", "allow"),
        "http://mysite.test/en/": ("mysite.test", "/en/", "test/", "allow"),
        "http://site.test?next=http://site.test/en/": ("site.test", "", None, "allow"),
        "://tie.invalid": ("tie.invalid", "", "tie.invalid", "block"),
        "x://É.TEST/a\nb": ("É.test", "/a\nb", "test/", "allow"),
        f"x://{'a.' * 20_000}test/": (f"{'a.' * 20_000}test", "/", "test/", "allow"),
        "site.test/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *[(None, "://tie.invalid")] * 2]
    static_df = make_df(spark, rules, URL_RULES_SCHEMA)
    mined_df = mine_rules(make_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(make_pages_df(spark, []), static_df.limit(0), mined_df).collect()
        == []
    )
    classified_df = classify_urls(make_pages_df(spark, rows), static_df, mined_df)
    assert Counter(row[:5] for row in classified_df.collect()) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(0)
    labelled = []
    counts = Counter()
    blocked_counts = Counter()
    for i in range(800):
        host = rng.sample(["free", "news", "prize", "shop", "wiki", "casino"], 2)
        path = rng.sample(["win", "en", "about", "offer"], 2)
        blocked = (
            "casino" in host
            or ("free" in host and "win" in path)
            or rng.random() < 0.02
        )
        labelled.append((f"http://{'-'.join(host)}.test/{'/'.join(path)}/{i}", blocked))
        tokens = sorted(
            [
                "host:test",
                *(f"host:{word}" for word in host),
                *(f"path:{word}" for word in path),
            ]
        )
        itemsets = [
            items for size in (1, 2, 3) for items in combinations(tokens, size)
        ] * (i < 600)
        counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    confident = {
        items
        for items, n in blocked_counts.items()
        if n >= 3 and n / counts[items] >= 0.9
    }
    minimal = [
        items
        for items in confident
        if not any(set(other) < set(items) for other in confident)
    ]
    assert ("host:free", "path:win") in minimal

    edge_cases = [(None, True), ("http://news.test/", None), *labelled[:1] * 300]
    mined_df = mine_rules(
        make_df(spark, labelled[:600] + edge_cases, LABELLED_URLS_SCHEMA)
    )
    actual = {
        tuple(row["items"]): (row.support, row.confidence) for row in mined_df.collect()
    }
    assert actual == {
        items: (blocked_counts[items], blocked_counts[items] / counts[items])
        for items in minimal
    }

    holdout = [
        *((int(blocked), url) for url, blocked in labelled[600:]),
        (0, "http://casino.test/help"),
    ]
    static_df = make_df(spark, [("casino.test", "/help", "allow")], URL_RULES_SCHEMA)
    classified = classify_urls(
        make_pages_df(spark, holdout), static_df, mined_df
    ).collect()
    assert sum(
        (row.verdict == "block") == row.page_id for row in classified
    ) > 0.97 * len(holdout)
    assert [(row.verdict, row.mined_rule) for row in classified if row.rule] == [
        ("allow", "host:casino")
    ]


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    labelled = [(f"http://spam.test/{path}/{n}", True) for n in range(20)] + [
        ("http://fine.test/", False)
    ]
    assert {
        len(row["items"])
        for row in mine_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA)).collect()
    } == {1}


def assert_mining_matches_brute_force(
    spark, paths: list[tuple[list[str], bool]], max_items: int = 3, **options
):
    counts, blocked_counts = Counter(), Counter()
    for words, blocked in paths:
        tokens = sorted(["host:site", "host:test", *(f"path:{word}" for word in words)])
        itemsets = [
            items
            for size in range(1, max_items + 1)
            for items in combinations(tokens, size)
        ]
        counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    confident = {
        items
        for items, n in blocked_counts.items()
        if n >= 3 and n / counts[items] >= 0.9
    }
    minimal = [
        items
        for items in confident
        if all(confident.isdisjoint(combinations(items, n)) for n in range(len(items)))
    ]

    labelled = [
        (f"http://site.test/{'/'.join(words)}/{n}", blocked)
        for n, (words, blocked) in enumerate(paths)
    ]
    mined_df = mine_rules(
        make_df(spark, labelled, LABELLED_URLS_SCHEMA), max_items=max_items, **options
    )
    actual = sorted(
        (tuple(row["items"]), row.support, row.confidence) for row in mined_df.collect()
    )
    assert len(actual) == len(minimal)
    assert actual == sorted(
        (items, blocked_counts[items], blocked_counts[items] / counts[items])
        for items in minimal
    )
    return mined_df


def test_every_high_confidence_token_in_long_url_becomes_a_rule(spark):
    assert assert_mining_matches_brute_force(
        spark, [(WORDS, True)] * 20 + [([], False)] * 20
    ).count() == len(WORDS)


def test_low_confidence_tokens_form_rule_with_support_across_short_and_long_urls(spark):
    blocked = (
        [["free", "win"]] * 2
        + [["free", "win", *WORDS]]
        + [WORDS] * 5
        + [["easy", "cash"]] * 3
    )
    allowed = [["free"], ["win"], ["easy"], ["cash"], WORDS] * 4
    mined_df = assert_mining_matches_brute_force(
        spark, [(words, words in blocked) for words in blocked + allowed]
    )
    unseen_df = make_pages_df(
        spark, [(0, "http://new.test/win/free"), (1, "http://new.test/win")]
    )
    classified_df = classify_urls(
        unseen_df, make_df(spark, [], URL_RULES_SCHEMA), mined_df
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        "block",
        "allow",
    ]


@pytest.mark.parametrize("options", [{}, {"basket_size": 0}, {"max_items": 4}])
def test_mined_rules_match_brute_force_for_any_url_length(spark, options):
    rng, paths = random.Random(1), []
    for _ in range(300):
        words = rng.sample(WORDS[:36], rng.choice([3, 6, 14, 20]))
        blocked = (
            {"aa", "ab"} <= {*words}
            or {"ba", "bb", "bc"} <= {*words}
            or rng.random() < 0.1
        )
        paths.append((words, blocked))
    assert_mining_matches_brute_force(spark, paths, **options)


def test_rule_with_low_domain_support_is_scoped_to_its_hosts(spark):
    blocked = [f"http://{sub}.free-x.co.uk/" for sub in "abc"] + [
        "http://forum.test/spoilt/"
    ]
    blocked += [f"http://{name}.co.uk/jackpot/" for name in ("one", "two", "three")]
    allowed = [
        "http://forum.test/fine/",
        *(f"http://{name}.co.uk/" for name in ("one", "two", "three")),
    ]
    labelled = [
        (f"{url}{n}", url in blocked) for url in blocked + allowed for n in range(5)
    ]
    assert sorted(
        row["items"]
        for row in learn_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA)).collect()
    ) == [
        ["path:jackpot"],
        ["path:spoilt", "site:forum.test"],
        *([f"site:{sub}.free-x.co.uk"] for sub in "abc"),
    ]


def test_url_verdicts_allows_lookalikes_and_blocks_unfetched_hosts_by_itemset(
    spark, sample_dir, tmp_path
):
    lookalikes = [
        "https://x.org/wiki",
        "https://free.fr/",
        "https://farm.gov.uk/advice",
        "https://abc.com.au/en/news",
    ]
    extra_pages, rng, is_spam = (
        [(url, None) for url in [*lookalikes, None, ""]],
        random.Random(2),
        {},
    )
    for i in range(400):
        host = rng.sample(["lucky", "star", "daily", "city", "shop", "club"], 2)
        for path in rng.sample(["bonus", "about", "news", "play"], 3):
            url = f"http://{'-'.join(host)}{i}.test/{path}"
            spam = {"lucky", "star"} == {*host} or ("club" in host and path == "bonus")
            html = (
                "Casino: poker bets, BETTING!"
                if spam or rng.random() < 0.01
                else "a safe bet"
            )
            # The last 30 hosts have no fetched HTML, so their pages are never labelled as spam.
            is_spam |= {url: spam} if i >= 370 else {}
            extra_pages.append((url, None if url in is_spam else html))
    extra_df = make_df(
        spark, [(-n, *page) for n, page in enumerate(extra_pages, 1)], SCHEMAS["pages"]
    )
    crawl_df = read_table(spark, sample_dir, "pages").union(extra_df)
    crawl_df.write.parquet(f"{tmp_path}/pages.parquet")
    rows = url_verdicts(spark, str(tmp_path)).collect()

    assert len(rows) == crawl_df.count()
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", row.url or "://").groups()
        host_rules = [
            rule for rule in STATIC_URL_RULES if f".{host}".endswith(f".{rule[0]}")
        ]
        matches = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in host_rules
            if path.startswith(prefix)
        ]
        default = (None, "block" if row.mined_rule else "allow")
        assert row[1:5] == (
            host,
            path,
            *max(matches, key=lambda rule: len(rule[0]), default=default),
        )
    assert {row.verdict for row in rows if row.url in lookalikes} == {"allow"}
    assert {row.verdict for row in rows if "adult" in row.host and not row.rule} <= {
        "block"
    }
    blocked_rows = [
        row for row in rows if row.url in is_spam and row.verdict == "block"
    ]
    assert {row.mined_rule for row in blocked_rows} == {
        "host:lucky & host:star",
        "host:club & path:bonus",
    }
    assert {row.url for row in blocked_rows} == {
        url for url, spam in is_spam.items() if spam
    }
