"""Allow or block URLs by a given list and by rules mined from labelled URLs.

Listed rules name a host and the start of a path. URLs that no listed rule fits are judged by association
rules: FP-growth finds combinations of URL tokens that are frequent among labelled URLs, and combinations
that mostly occur in blocked ones become rules. A rule is looked up through an index on its rarest token.
What only a few sites show holds for those sites alone: one site's block says nothing about the others.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.workspace import stored

# (verdict, host and start of path)
LISTED_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MIN_URLS = 5  # no rule rests on fewer labelled URLs
SEVERAL_SITES = 3  # a rule seen on so many sites holds for all
BLOCKED = "blocked"  # the label's item; no URL token is without a prefix


def url_host(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_site(url: Column) -> Column:
    """The host's last two labels, three below endings like co.uk; a numeric address is a site of its own."""
    host = F.regexp_replace(url_host(url), r"^.*@|:[0-9]*$", "")
    return F.regexp_extract(host, r"(^[0-9.]+|[^.]+\.[^.]{1,3}\.[^.]{2}|[^.]+\.[^.]+|[^.]+)$", 1)


def url_tokens(url: Column) -> Column:
    """Distinct labels of the host, directories of the path and names of query fields; digits count as one."""
    parts = lambda prefix, text, cut: F.transform(
        F.filter(F.split(text, cut), lambda x: x != ""), lambda x: F.concat(F.lit(prefix), F.regexp_replace(x, r"[0-9]+", "0")))
    fields = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        parts("host:", url_host(url), r"\."), parts("path:", url_path(url), "/"),
        parts("field:", F.regexp_replace(fields, "=[^&]*", ""), "&")))


def with_listed_rule(urls: DataFrame, rules: Sequence[tuple[str, str]] = LISTED_RULES) -> DataFrame:
    """Add host, path and, from the longest fitting rule, ``rule`` and ``listed`` (its verdict); null if none fits."""
    parsed = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # the longest is tried first
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return parsed.withColumns({"rule": rule, "listed": verdict})


def tokens_that_go_together(labelled: DataFrame, least: int) -> DataFrame:
    """(item, tokens) for the tokens of at least ``least`` blocked URLs; tokens of exactly the same URLs form one item.

    Without this, a long query string that recurs would yield a rule for every subset of its fields.
    """
    address = F.xxhash64("url", "blocked")
    found = labelled.select("blocked", address.alias("address"), F.explode(url_tokens(F.col("url"))).alias("token"))
    marks = found.groupBy("token").agg(
        F.count_if("blocked").alias("n_blocked"), F.count("*").alias("n"), F.bit_xor("address").alias("mixed"),
        F.sum(F.col("address").cast("decimal(20,0)")).alias("total")).where(F.col("n_blocked") >= least)
    return marks.groupBy("n", "mixed", "total").agg(F.sort_array(F.collect_list("token")).alias("tokens")).select(
        F.col("tokens")[0].alias("item"), "tokens")


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9, min_urls: int = MIN_URLS) -> DataFrame:
    """Token combinations that imply blocking, from rows (url, blocked): rule_id, tokens, confidence, support, sites.

    A URL has the combination if it has one of each list in ``tokens``: those in a list always occur together, so the
    labels can't tell which of them matters. Combinations below the support (share of all different URLs, and at least
    ``min_urls`` of them) or confidence (share of blocked URLs among those that have the tokens) are pruned. ``sites``
    are those of the blocked URLs, null for several: such a rule holds anywhere.
    """
    labelled = stored(labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", "blocked").distinct(), "url-labels")
    least = max(min_urls, math.ceil(min_support * labelled.count()))
    items = stored(tokens_that_go_together(labelled, least), "url-items")
    baskets = labelled.withColumn("token", F.explode(url_tokens(F.col("url")))).join(
        items.select("item", F.explode("tokens").alias("token")), "token").groupBy("url", "blocked").agg(
        F.collect_set("item").alias("items")).select(
        F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items"))
    baskets = stored(baskets, "url-baskets")
    count = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / count), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BLOCKED)).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.explode("antecedent").alias("item"), "confidence",
        (F.col("support") * count).alias("urls")).join(items, "item").groupBy("rule_id").agg(
        F.sort_array(F.collect_list("tokens")).alias("tokens"), F.first("confidence").alias("confidence"),
        (F.first("urls") / max(1, labelled.count())).alias("support"))
    rules = stored(rules, "url-combinations")
    seen = rule_matches(labelled.where("blocked").select("url"), rules).select("rule_id", "site").distinct()
    sites = seen.groupBy("rule_id").agg(
        F.when(F.count("*") < SEVERAL_SITES, F.array_distinct(F.array(F.min("site"), F.max("site")))).alias("sites"))
    return rules.join(sites, "rule_id")


def rule_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, site, rule_id) for the distinct ones of ``urls`` (url) and each rule of which they have all tokens."""
    posted = urls.where("url IS NOT NULL").distinct().withColumns(
        {"url_tokens": url_tokens(F.col("url")), "site": url_site(F.col("url"))}).withColumn("token", F.explode("url_tokens"))
    frequency = posted.groupBy("token").agg(F.count("*").alias("n"))
    # A rule is entered under the one of its lists whose tokens are rarest.
    lists = rules.select("rule_id", F.explode("tokens").alias("one_of")).withColumn("token", F.explode("one_of")).join(
        frequency, "token", "left").groupBy("rule_id", "one_of").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    rarest = lists.groupBy("rule_id").agg(F.min(F.struct("n", "one_of"))["one_of"].alias("one_of"))
    index = rarest.join(rules, "rule_id").select("rule_id", "tokens", F.explode("one_of").alias("token"))
    return posted.join(index, "token").where(
        F.forall("tokens", lambda one_of: F.arrays_overlap(one_of, F.col("url_tokens")))).select("url", "site", "rule_id").distinct()


def urls_with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ones of ``urls`` (url) that contain all tokens of a mined rule that holds for their site."""
    return rule_matches(urls, rules).join(rules.select("rule_id", "sites"), "rule_id").where(
        F.col("sites").isNull() | F.array_contains("sites", F.col("site"))).select("url").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = LISTED_RULES, labelled: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url", min_support: float = 0.01,
               min_confidence: float = 0.9) -> DataFrame:
    """One row per page: page_id, host, path, the listed rule that fits (else null) and the verdict.

    Rules are mined from ``labelled`` (url, blocked), by default from the pages that a listed rule decides.
    URLs without any matching rule are allowed, as are null URLs and those without ``://``. Repeated rows
    are judged once each; no pages give no rows; other columns are ignored.
    """
    judged = with_listed_rule(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), rules)
    if labelled is None:
        labelled = judged.where("listed IS NOT NULL").select("url", (F.col("listed") == "block").alias("blocked"))
    mined = stored(mine_rules(labelled, min_support, min_confidence), "url-rules")
    matched = urls_with_rule(judged.where("listed IS NULL").select("url"), mined).select(
        "url", F.lit("block").alias("mined"))
    return judged.join(matched, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of the whole pages table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
