"""Judging URLs by a list of host and path rules, and by association rules mined from what the list decides.

The listed rules settle the URLs they fit. They also label them: FP-growth
mines which combinations of URL tokens (host labels and path parts) go with
blocked URLs, and combinations with enough support and confidence then judge
the URLs that no listed rule fits. Tokens that the listed rules consist of are
left out: they decide the labels, so they would only say what was listed.

Listed rules mostly go by top-level domain and language, so any token that is
common there looks blocked. A combination must therefore be blocked clearly more
often than other URLs of the same domain and language.

The mined rules are looked up by their rarest token, an inverted index over the
rules, so a URL meets few of them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import cut_lineage, read_table
from .texts import ascii_lower

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with its path.
LISTED = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
BLOCKED = "label:block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: tuple = LISTED) -> Column:
    """The longest listed rule that fits, as ``struct(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path parts of a URL, marked by where they stand."""
    labels = F.transform(F.array_remove(F.split(host, r"\."), ""), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.array_remove(F.split(F.lower(path), r"[^\p{L}\p{N}-]+"), ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(labels, parts))


def place(host: Column, path: Column) -> Column:
    """``struct(domain, language)``: the top-level domain, and the first path part if it has two letters."""
    return F.struct(
        F.regexp_extract(host, r"[^.]*$", 0).alias("domain"), F.regexp_extract(F.lower(path), r"^/([a-z]{2})(?:/|$)", 1).alias("language")
    )


def mine(
    labelled: DataFrame, min_support: float = 0.005, min_urls: int = 5, min_confidence: float = 0.8, min_gain: float = 0.1
) -> DataFrame:
    """``(tokens, confidence)`` of token combinations that go with blocked URLs.

    A combination counts from a share ``min_support`` of the URLs and at least
    ``min_urls`` of them, if its share of blocked URLs is at least ``min_gain``
    above that of other URLs in the same places.

    ``labelled`` has ``tokens``, ``place`` and ``verdict``. A combination is left out when
    one of its tokens alone already qualifies.
    """
    items = F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    support = min(1.0, max(min_support, min_urls / max(labelled.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(labelled.select(items.alias("items")))
    rules = cut_lineage(
        model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(F.col("antecedent").alias("tokens"), "confidence")
    )
    rules = cut_lineage(rules.join(_gains(labelled, rules).where(F.col("gain") >= min_gain), "tokens", "left_semi"))
    single = rules.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"))
    longer = rules.where(F.size("tokens") > 1)
    covered = longer.select("tokens", F.explode("tokens").alias("token")).join(single, "token", "left_semi").select("tokens")
    return rules.join(covered, "tokens", "left_anti")


def _gains(labelled: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, gain)``: how far the blocked share of a rule's URLs is above that of the other URLs in the same places.

    One blocked and one allowed URL are added to the others, so that a few of them prove little.
    """
    blocked = F.count(F.when(F.col("verdict") == "block", 1))
    places = labelled.groupBy("place").agg(F.count(F.lit(1)).alias("all_urls"), blocked.alias("all_blocked"))
    held = fitting(labelled, rules).groupBy("needed", "place").agg(F.count(F.lit(1)).alias("urls"), blocked.alias("blocked"))
    others = (F.col("all_blocked") - F.col("blocked") + 1) / (F.col("all_urls") - F.col("urls") + 2)
    gain = F.sum(F.col("blocked") - F.col("urls") * others) / F.sum("urls")
    return held.join(places, "place").groupBy(F.col("needed").alias("tokens")).agg(gain.alias("gain"))


def fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``urls`` once for each rule whose tokens they all hold; ``needed`` has the rule's tokens."""
    used = rules.select("tokens", F.explode("tokens").alias("token"))
    tokens = urls.select("*", F.explode("tokens").alias("token"))
    counts = tokens.join(used.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = (
        used.join(counts, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("n", "token"))["token"].alias("token"))
        .select(F.col("tokens").alias("needed"), "token")
    )
    return tokens.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)


def match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``(page_id, url)`` of the URLs whose tokens hold all tokens of a rule."""
    return fitting(urls.select("page_id", "url", "tokens"), rules).select("page_id", "url").distinct()


def judge(pages: DataFrame, rules: tuple = LISTED) -> DataFrame:
    """One row per page: host, path, the listed rule that fits or null, and the verdict.

    A null URL, or one without ``://``, has an empty host and path, fits no rule
    and is allowed. Repeated rows get the same verdict each. Without blocked
    URLs to learn from, all URLs that no listed rule fits are allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    urls = urls.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    named = F.flatten(F.array(*(url_tokens(F.lit(h), F.lit(p)) for _, h, p in rules)))
    urls = urls.withColumn("place", place(F.col("host"), F.col("path")))
    placed = F.array(F.concat(F.lit("host:"), "place.domain"), F.concat(F.lit("path:"), "place.language"))
    tokens = F.array_except(url_tokens(F.col("host"), F.col("path")), F.concat(named, placed))
    urls = urls.withColumn("tokens", tokens)
    labelled = urls.where("listed IS NOT NULL").select("tokens", "place", "listed.verdict")
    unknown = urls.where("listed IS NULL")
    blocked = match(unknown, mine(labelled)).select(F.col("page_id").alias("blocked_id"), F.col("url").alias("blocked_url"))
    same = F.col("page_id").eqNullSafe(F.col("blocked_id")) & (F.col("url") == F.col("blocked_url"))
    mined = F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow")
    return urls.join(blocked, same, "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", mined).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or drop each page, by its URL alone."""
    return judge(read_table(spark, folder, "pages"))
