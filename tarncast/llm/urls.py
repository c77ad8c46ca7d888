"""URL filtering: allowlist and blocklist rules first, then association rules mined from labelled URLs.

FP-growth finds the frequent itemsets of tokens in blocked URLs; long URLs are mined level-wise instead. Candidates
are counted over all labelled URLs, and the minimal ones that meet the confidence threshold become rules. Each rule
is indexed by its rarest token, so a URL is checked only against the few rules indexed under its own tokens.

A single spam host with many URLs would turn every word in its name into a global rule. To prevent this, a rule
supported by too few domains is scoped to the hosts it was observed on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.values import sum_columns
from tarncast.llm.columns import lower_ascii
from tarncast.operators.skew import SkewAwareLookup, estimate_partition_count
from tarncast.sources.workspace import materialise_as_parquet

ALLOW, BLOCK = "allow", "block"

# Keywords that mark a site as adult, gambling, pharmacy or advertising spam.
BLOCKED_KEYWORDS = "adult porn xxx casino poker bet bets betting pills viagra spam ads malware phishing".split()

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# The registered domain: the last two labels of a host, or three under a country-code suffix such as co.uk or gov.au.
_DOMAIN_PATTERN = r"[^.]*(\.(ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.?[^.]*$"
_SITE_PREFIX = "site:"
_MINED_RULE_SCHEMA = (
    "items array<string>, token string, support long, confidence double"
)


def extract_host(url: str | Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def tokenize_url(url: str | Column) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, each prefixed with `host:`, `path:` or `query:`."""

    def extract_tokens(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(
            extract_tokens(1, "host:"),
            extract_tokens(2, "path:"),
            extract_tokens(3, "query:"),
        )
    )


def generate_weak_labels(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS, min_words: int = 4
) -> DataFrame:
    """Derive a (url, blocked) label from each (url, html) row of an unlabelled crawl.

    A page is blocked if its host contains a keyword or its html contains at least `min_words` distinct keywords.
    Null html is treated as empty.
    """
    host_matches = F.arrays_overlap(
        tokenize_url("url"), F.lit([f"host:{word}" for word in keywords])
    )
    html = F.col("html")
    # The substring check is much faster than the regex and short-circuits it for nearly every page.
    keyword_matches = (
        html.contains(word) & html.rlike(rf"(?<!\p{{L}})\Q{word}\E(?!\p{{L}})")
        for word in keywords
    )
    html_matches = (
        sum_columns(is_match.cast("int") for is_match in keyword_matches) >= min_words
    )
    normalized = pages.select("url", F.lower(F.coalesce(html, F.lit(""))).alias("html"))
    return normalized.select("url", (host_matches | html_matches).alias("blocked"))


def learn_rules(
    labelled: DataFrame, min_domains: int = 3, min_confidence: float = 0.9, **options
) -> DataFrame:
    """Run `mine_rules`, keeping a rule global only if it matches blocked URLs on at least `min_domains` domains.

    Every other rule is replaced by a host-scoped rule for each host on which it meets `min_confidence`, with
    `site:<host>` in place of its host tokens.
    """
    urls = materialise_as_parquet(_deduplicate_urls(labelled), "labels")
    rules = materialise_as_parquet(
        mine_rules(urls, min_confidence=min_confidence, **options), "mined-rules"
    )
    url_counts = urls.groupBy(
        tokenize_url("url").alias("tokens"), extract_host("url").alias("host")
    ).agg(*_support_aggregates())
    host_counts = materialise_as_parquet(
        _totals(
            _match_mined_rules(url_counts, rules.select("items", "token")), "host"
        ).filter("support > 0"),
        "hosts",
    )
    domain = F.regexp_extract(F.substring_index("host", ".", -3), _DOMAIN_PATTERN, 0)
    domain_counts = host_counts.groupBy("items").agg(
        F.count_distinct(domain).alias("n_domains")
    )
    global_itemsets = domain_counts.filter(F.col("n_domains") >= min_domains)

    site_token = F.concat(F.lit(_SITE_PREFIX), "host")
    items = F.array_append(
        F.filter("items", lambda token: ~token.startswith("host:")), site_token
    )
    host_rules = host_counts.join(global_itemsets, "items", "left_anti").withColumns(
        {"items": items, "token": site_token}
    )
    host_rules = _filter_by_confidence(host_rules, min_confidence).distinct()
    return _filter_minimal_rules(
        rules.join(global_itemsets, "items", "left_semi").union(host_rules)
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.9,
    max_items: int = 3,
    basket_size: int = 12,
) -> DataFrame:
    """Mine blocking rules from (url, blocked) rows, returning `items`, the index `token`, `support` and `confidence`.

    A rule must match at least a `min_support` fraction of the blocked URLs, and no fewer than `min_count`. URLs are
    deduplicated and count as blocked if any of their rows is blocked; rows containing a null are skipped.

    A URL's basket holds its frequent tokens that are not rules on their own. FP-growth enumerates every subset of a
    frequent basket, so baskets with more than `basket_size` tokens are mined level-wise instead. This threshold does
    not affect the resulting rules.
    """
    urls = materialise_as_parquet(
        _deduplicate_urls(labelled).withColumn("tokens", tokenize_url("url")),
        "labelled-urls",
    )
    min_support_count = max(
        min_count, math.ceil(min_support * urls.filter("blocked").count())
    )
    support_aggs = _support_aggregates()
    filter_confident = partial(_filter_by_confidence, min_confidence=min_confidence)
    tokens = urls.select("url", "blocked", F.explode("tokens").alias("token"))
    frequent_tokens = SkewAwareLookup(
        tokens.groupBy("token")
        .agg(*support_aggs)
        .filter(F.col("support") >= min_support_count),
        "token",
    )
    if frequent_tokens.is_empty:
        return labelled.sparkSession.createDataFrame([], _MINED_RULE_SCHEMA)

    low_confidence_tokens = frequent_tokens.attach(tokens).filter(
        F.col("support") / F.col("n_urls") < min_confidence
    )
    baskets = (
        low_confidence_tokens.filter("blocked")
        .groupBy("url")
        .agg(F.collect_list("token").alias("items"))
    )
    baskets = materialise_as_parquet(baskets.select("items"), "baskets")
    short_baskets = baskets.filter(F.size("items") <= basket_size)
    long_baskets = baskets.filter(F.size("items") > basket_size)
    n_baskets, n_short = baskets.agg(
        F.count("*"), F.count_if(F.size("items") <= basket_size)
    ).first()

    rules = filter_confident(
        frequent_tokens.table.withColumn("items", F.array("token"))
    )
    if n_short >= min_support_count:
        itemsets = (
            FPGrowth(minSupport=(min_support_count - 0.5) / n_short)
            .fit(short_baskets)
            .freqItemsets
        )
        itemsets = itemsets.filter(F.size("items").between(2, max_items)).select(
            F.sort_array("items").alias("items")
        )
        rarest_token = F.min(F.struct("n_urls", "token"))["token"].alias("token")
        candidates = (
            frequent_tokens.attach(itemsets.withColumn("token", F.explode("items")))
            .groupBy("items")
            .agg(rarest_token)
        )
        # Most URLs differ only in their digits, so match each distinct token set once.
        rules = rules.union(
            filter_confident(
                _totals(
                    _match_mined_rules(
                        urls.groupBy("tokens").agg(*support_aggs), candidates
                    )
                )
            )
        )
    if n_short < n_baskets:
        # Count itemsets of these tokens across all URLs. Any other itemset gets all its support from short baskets.
        long_basket_tokens = SkewAwareLookup(
            long_baskets.select(F.explode("items").alias("token")).distinct(), "token"
        )
        for itemset_counts in _count_frequent_itemsets(
            long_basket_tokens.select(low_confidence_tokens),
            min_support_count,
            min_confidence,
            max_items,
        ):
            rules = rules.union(filter_confident(itemset_counts))
        rules = rules.distinct()
    return _filter_minimal_rules(rules)


def match_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each (page_id, url) to every matching (host, path, verdict) rule, adding `rule` and `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Rules containing a null
    are skipped.
    """
    listed_rules = listed_rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    listed_rules = SkewAwareLookup(listed_rules.dropna(), "domain")
    max_depth = (
        listed_rules.table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    pages = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    matches = listed_rules.attach(
        pages.withColumn("domain", F.explode(domains))
    ).filter(F.startswith("path", "prefix"))
    return matches.select(
        "page_id", "url", F.concat("domain", "prefix").alias("rule"), "verdict"
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each (page_id, url) row, adding `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence`.

    The longest matching listed rule takes precedence, with ties resolved in favour of blocking. If none matches, the
    URL is blocked when a mined rule matches; the highest-confidence match is reported. Null URLs are allowed. Page
    IDs are passed through and do not affect the verdict.
    """
    pages = pages.select("page_id", "url")
    listed_matches = match_listed_rules(pages, listed_rules).select(
        "page_id", "url", F.struct(F.length("rule"), "verdict", "rule").alias("listed")
    )
    tokens = F.array_append(
        tokenize_url("url"), F.concat(F.lit(_SITE_PREFIX), extract_host("url"))
    )
    mined_matches = _match_mined_rules(
        pages.withColumn("tokens", tokens), mined_rules
    ).select(
        "page_id", "url", F.struct("confidence", "support", "items").alias("mined")
    )
    combined = pages.withColumn("is_page", F.lit(True))
    for matches in (listed_matches, mined_matches):
        combined = combined.unionByName(matches, allowMissingColumns=True)
    best_matches = combined.groupBy("page_id", "url").agg(
        F.count("is_page").alias("n_rows"),
        F.max("listed").alias("listed"),
        F.max("mined").alias("mined"),
    )
    verdict = F.coalesce(
        "listed.verdict", F.when(F.col("mined").isNotNull(), BLOCK), F.lit(ALLOW)
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "listed.rule",
        verdict.alias("verdict"),
        F.array_join("mined.items", " & ").alias("mined_rule"),
        "mined.confidence",
        "url",
    )


def _extract_url_part(url: str | Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `items` are a subset of its `tokens`, using the inverted index."""
    candidates = SkewAwareLookup(rules, "token").attach(
        df.withColumn("token", F.explode("tokens"))
    )
    return candidates.filter(
        F.size(F.array_intersect("tokens", "items")) == F.size("items")
    )


def _deduplicate_urls(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("url").agg(F.bool_or("blocked").alias("blocked")).dropna()


def _support_aggregates() -> list[Column]:
    return [F.count_if("blocked").alias("support"), F.count("*").alias("n_urls")]


def _totals(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("items", "token", *extra_keys).agg(
        *(F.sum(name).alias(name) for name in ("support", "n_urls"))
    )


def _filter_by_confidence(counted: DataFrame, min_confidence: float) -> DataFrame:
    confidence = (F.col("support") / F.col("n_urls")).alias("confidence")
    return counted.select("items", "token", "support", confidence).filter(
        F.col("confidence") >= min_confidence
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose items are a strict superset of another rule's."""
    rules = materialise_as_parquet(rules, "url-rules")
    redundant = _match_mined_rules(
        rules.select(F.col("items").alias("tokens")), rules
    ).filter("size(items) < size(tokens)")
    return rules.join(
        redundant.select(F.col("tokens").alias("items")), "items", "left_anti"
    )


def _count_frequent_itemsets(
    tokens: DataFrame, min_support_count: int, min_confidence: float, max_items: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 2, 3 and so on as (items, token, support, n_urls), covering every minimal rule.

    `tokens` has one row per URL and token, with the token's counts. A basket is represented as prefixes (`stem`),
    each with its candidate extensions (`ends`), rarest first. A prefix plus any two of its extensions forms an
    itemset of the next level.
    """
    n_allowed = (F.col("n_urls") - F.col("support")).alias("n_allowed")
    extensions = F.sort_array(F.collect_list("end")).alias("ends")
    baskets = (
        tokens.withColumn("end", F.struct("n_urls", "token", n_allowed))
        .groupBy("url", "blocked")
        .agg(extensions)
    )
    baskets = baskets.groupBy("ends").agg(*_support_aggregates())
    baskets = materialise_as_parquet(
        baskets.withColumn("basket", F.monotonically_increasing_id()),
        "distinct-baskets",
    )
    prefixes = baskets.repartition(
        estimate_partition_count(baskets), "basket"
    ).withColumn("stem", F.array().cast("array<string>"))
    for size in range(2, max_items + 1):
        prefix = F.array_append("stem", F.col("first.token"))
        candidates = prefixes.select(
            "*", F.posexplode("ends").alias("place", "first")
        ).withColumn("stem", prefix)
        candidates = candidates.withColumn(
            "end", F.explode(F.slice("ends", F.col("place") + 2, F.size("ends")))
        ).drop("ends")
        items = F.sort_array(F.array_append("stem", F.col("end.token")))
        candidates = candidates.withColumns({"items": items, "token": F.col("stem")[0]})
        itemset_counts = materialise_as_parquet(
            _totals(candidates).filter(F.col("support") >= min_support_count),
            "combinations",
        )
        yield itemset_counts
        if size == max_items:
            return
        low_confidence_itemsets = itemset_counts.filter(
            F.col("support") / F.col("n_urls") < min_confidence
        )
        candidates = SkewAwareLookup(
            low_confidence_itemsets.select("items", n_allowed), "items"
        ).attach(candidates)
        # Prune tokens that exclude no allowed URL: they cannot raise the confidence of this itemset or any superset.
        candidates = candidates.filter(
            F.col("n_allowed") < F.least("first.n_allowed", "end.n_allowed")
        )
        extension = F.col("end").withField("n_allowed", F.col("n_allowed")).alias("end")
        candidates = materialise_as_parquet(
            candidates.select("basket", "stem", "support", "n_urls", extension), "stems"
        )
        candidates = candidates.repartition(
            estimate_partition_count(candidates), "basket", "stem"
        )
        prefixes = candidates.groupBy("basket", "stem", "support", "n_urls").agg(
            extensions
        )
