"""URL filtering with allow/block lists and association rules, using only DataFrame functions.

Listed rules match a host and a path. Association rules are combinations of URL tokens, mined with
FP-growth, that are frequent in blocked URLs and rare in allowed ones. They generalize a list to
URLs that it does not cover.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.columns import PassthroughColumns, null_to_empty
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint, columnar_checkpoint

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate advertising, adult content, gambling, drug sales or fraud.
SPAM_WORDS = tuple("""
    ads adult bets betting casino escort gambling malware phishing pills poker porn slots spam
    viagra warez xxx
    """.split())
SPAM_TOKEN = "topic:spam"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct alphanumeric tokens of the host, path and query, such as `host:www`.

    `SPAM_TOKEN` is added if any host token is in `SPAM_WORDS`. This lets words that are
    individually too rare reach the minimum support together.
    """

    def tokenize_part(part: str, group: int) -> Column:
        text = _ascii_lower(
            F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
        )
        tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    is_spam = F.arrays_overlap(
        tokenize_part("host", 1), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )
    topics = F.array_compact(F.array(F.when(is_spam, SPAM_TOKEN)))
    return F.array_distinct(
        F.concat(
            topics,
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


@dataclass(frozen=True)
class ListedRule:
    """An allow/block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def match_listed_rule(url: Column | str, rules: Sequence[ListedRule]) -> Column:
    """Return the `rule` and `verdict` of the longest match (the first on a tie), or null."""
    dotted_host = F.concat(F.lit("."), host(url))
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path(url).startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule: string, verdict: string>")


def weak_label(url: Column | str, listed_rules: Sequence[ListedRule]) -> Column:
    """Derive a heuristic `blocked` label for `mine_rules` when a crawl has no manual labels.

    The label is true if a listed rule blocks the URL or any host token is in `SPAM_WORDS`. All
    other URLs, including nulls, count as allowed. Omitting them would bias the labels: a token that
    the list happens to cover only on blocked hosts would be blocked on every host.
    """
    is_blocklisted = match_listed_rule(url, listed_rules)["verdict"].eqNullSafe(BLOCK)
    return is_blocklisted | F.array_contains(tokenize_url(url), SPAM_TOKEN)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.98,
    chunk_size: int = 12,
) -> DataFrame:
    """Mine blocking rules (`items`, `anchor`, `support`, `confidence`) from `url` and `blocked`.

    A rule's `support` is the number of blocked URLs containing all its `items`. It must be at least
    `min_count`, a `min_support` fraction of all URLs, and a `min_confidence` fraction of the URLs
    containing the items. Rules that only add an item to another rule are pruned. The `anchor` is
    the rarest item and serves as the rule's index key.

    Rows are deduplicated so that frequently crawled pages are not overweighted, and rows with nulls
    are dropped. Empty input yields no rules. The number of itemsets doubles with each token, so
    URLs with more than `chunk_size` tokens are split into chunks for candidate generation. Support
    and confidence are then computed exactly over whole URLs.
    """
    distinct_urls = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = columnar_checkpoint(
        distinct_urls.select(tokenize_url("url").alias("tokens"), "blocked")
    )
    chunk = F.slice("tokens", F.col("start") + 1, chunk_size)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("tokens") - 1, F.lit(0)), F.lit(chunk_size)
    )
    baskets = examples.withColumn("start", F.explode(starts)).select(
        F.when(F.col("blocked"), F.array_append(chunk, BLOCK))
        .otherwise(chunk)
        .alias("items")
    )
    min_freq = max(min_count, min_support * examples.count(), 1)
    # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
    fp_growth = FPGrowth(
        minSupport=min((min_freq - 0.5) / max(baskets.count(), 1), 1.0)
    )
    itemsets = checkpoint(fp_growth.fit(baskets).freqItemsets)

    candidate_rules = checkpoint(
        _with_anchors(_minimal_confident_rules(itemsets, min_confidence), itemsets)
    )
    return (
        _match_mined_rules(examples, candidate_rules)
        .groupBy("items", "anchor")
        .agg(
            F.count_if("blocked").alias("support"),
            (F.count_if("blocked") / F.count("*")).alias("confidence"),
        )
        .where((F.col("support") >= min_freq) & (F.col("confidence") >= min_confidence))
    )


def _minimal_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    blocked_freq = F.max(F.when(F.array_contains("items", BLOCK), F.col("freq")))
    confident_rules = (
        itemsets.groupBy(F.array_sort(F.array_remove("items", BLOCK)).alias("items"))
        .agg((blocked_freq / F.max("freq")).alias("confidence"))
        .where((F.col("confidence") >= min_confidence) & (F.size("items") > 0))
        .select("items")
    )
    subsets = F.explode(
        F.transform("items", lambda item: F.array_remove("items", item))
    )
    redundant_rules = confident_rules.select("items", subsets.alias("shorter")).join(
        confident_rules.toDF("shorter"), "shorter", "left_semi"
    )
    return confident_rules.join(redundant_rules, "items", "left_anti")


def _with_anchors(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    item_freqs = itemsets.where(F.size("items") == 1).select(
        F.get("items", 0).alias("item"), "freq"
    )
    return (
        rules.withColumn("item", F.explode("items"))
        .join(item_freqs, "item")
        .groupBy("items")
        .agg(F.min_by("item", F.struct("freq", "item")).alias("anchor"))
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules that its `tokens` match, using `anchor` as the join key."""
    rule_lookup = Lookup(rules, ["anchor"])
    candidates = rule_lookup.join(
        urls.withColumn("anchor", F.explode("tokens")), "inner"
    )
    return candidates.where(F.size(F.array_except("items", "tokens")) == 0)


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return all `pages` with the `host`, `path`, `rule`, `verdict` and `mined_rule` of each `url`.

    A matching listed `rule` takes precedence. Other URLs are blocked if they match any of the
    `mined_rules`, and allowed otherwise. `mined_rule` is the match with the highest confidence,
    with ties broken by support. Existing columns with these names are overwritten.

    URLs that are null or lack `://` have an empty host and path and are allowed. Long URLs are not
    truncated. Duplicate rows are preserved and get the same verdict. Empty input returns an empty
    DataFrame.
    """
    passthrough = PassthroughColumns(pages)
    df = pages.select(
        *passthrough.columns,
        null_to_empty("url").alias("url"),
        match_listed_rule("url", listed_rules).alias("listed"),
    )
    unlisted_urls = df.where(F.col("listed").isNull()).select("url").distinct()
    best_rule = F.max(F.struct("confidence", "support", "items"))["items"].alias(
        "mined_rule"
    )
    blocked_urls = (
        _match_mined_rules(
            unlisted_urls.withColumn("tokens", tokenize_url("url")), mined_rules
        )
        .groupBy("url")
        .agg(best_rule)
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return passthrough.restore(
        # Checkpoint first so that AQE can split skewed URLs in the join.
        df.join(columnar_checkpoint(blocked_urls), "url", "left"),
        host=host("url"),
        path=path("url"),
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", mined_verdict),
        mined_rule=F.col("mined_rule"),
    )
