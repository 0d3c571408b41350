"""URL filters: fixed host and path rules first, then association rules mined from labelled pages.

FP-growth finds combinations of URL tokens that often come with a bad label.
Rules are pruned by support and confidence, and by any shorter rule that says as
much. A page's tokens find its rules through an index on one token of each rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.llm.storage import store

BAD = "label:bad"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, upper.lower())


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def fixed_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest of a short list of rules (``host/path`` -> verdict) that fits, else null.

    A rule fits its host and all subdomains if the page's path starts with the rule's path.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}")) & F.startswith(path, F.lit(slash + rest))
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """Distinct tokens: the host's labels, and the path's segments with digits as ``0``.

    Running numbers thus share one token, and hosts share the tokens of their domain.
    """
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:")))


def mine_rules(labelled: DataFrame, min_pages: int = 20, min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """(rule_tokens, confidence, support) from ``labelled`` (tokens array, bad boolean).

    FP-growth runs on all labelled pages. A rule needs ``min_pages`` bad ones, however many pages there are. It is
    dropped if a subset of its tokens is at least as confident. Rows with null tokens or label are left out; no labels
    give no rules.
    """
    known = labelled.where("tokens is not null and bad is not null")
    baskets = known.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    # FP-growth rounds its share of the pages up to a count; half a page less keeps that count at min_pages.
    support = min(1.0, (min_pages - 0.5) / max(1, known.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where((F.col("consequent")[0] == BAD) & (F.col("lift") >= min_lift))
             .select(F.array_sort("antecedent").alias("rule_tokens"), "confidence", "support"))
    rules = store(rules, "mined-rules")
    shorter = _by_rare_token(rules).select("token", F.col("rule_tokens").alias("fewer"), F.col("confidence").alias("as_good"))
    return (rules.withColumn("token", F.explode("rule_tokens")).join(shorter, "token", "left")
            .groupBy("rule_tokens", "confidence", "support")
            .agg(F.max((F.size("fewer") < F.size("rule_tokens")) & (F.size(F.array_except("fewer", "rule_tokens")) == 0)
                       & (F.col("as_good") >= F.col("confidence"))).alias("needless"))
            .where(~F.coalesce("needless", F.lit(False))).drop("needless"))


def _by_rare_token(rules: DataFrame) -> DataFrame:
    """(token, rule_tokens, confidence): each rule under that of its tokens which the fewest rules have.

    Under a common token, such as a top-level domain, most rules would meet most pages.
    """
    held = rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
    return (held.join(held.groupBy("token").agg(F.count("*").alias("n_rules")), "token")
            .groupBy("rule_tokens", "confidence").agg(F.min(F.struct("n_rules", "token")).alias("rarest"))
            .select("rarest.token", "rule_tokens", "confidence"))


def match_rules(pages: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(key, confidence, rule_tokens): the most confident rule for each page that has one.

    The index holds each rule under its rarest token, so a page meets only rules it shares that token with.
    """
    return (pages.select(key, "tokens", F.explode("tokens").alias("token")).join(_by_rare_token(rules), "token")
            .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .groupBy(key).agg(F.max(F.struct("confidence", "rule_tokens")).alias("best")).select(key, "best.*"))
