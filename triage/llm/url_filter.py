"""URL filtering by site rules and by token combinations mined from labelled URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"
BAD_LABEL = "label=bad"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def site_rule_of(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null when none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in ordered],
                      F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, each marked with the part it comes from.

    Host names are cut at dots and hyphens and paths at slashes, dots and
    hyphens; of a query only the parameter names count. Numbers are left out,
    as they name single pages.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = [F.transform(F.split(host_of(url), r"[.\-]"), lambda t: F.concat(F.lit("host:"), t)),
             F.transform(F.split(F.lower(path_of(url)), r"[/.\-_]"), lambda t: F.concat(F.lit("path:"), t)),
             F.transform(F.split(F.lower(query), "&"),
                         lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1)))]
    return F.array_distinct(F.filter(F.concat(*parts), lambda t: ~t.rlike(r":[0-9]*$")))


def mine_block_rules(labelled: DataFrame, min_support: float, min_confidence: float,
                     url: str = "url", bad: str = "bad") -> DataFrame:
    """Association rules from URL tokens to the bad label: ``tokens, confidence, support``.

    ``labelled`` has a URL and a boolean; rows with a null in either teach
    nothing. A rule needs ``min_support`` of the labelled URLs to carry its
    tokens and the label, and ``min_confidence`` of the URLs with its tokens to
    be bad. No rules come from an empty table. A rule is dropped when one with
    fewer of the same tokens is at least as confident.
    """
    baskets = (labelled.where(F.col(url).isNotNull() & F.col(bad).isNotNull())
               .select(F.when(F.col(bad), F.array_append(url_tokens(F.col(url)), F.lit(BAD_LABEL)))
                       .otherwise(url_tokens(F.col(url))).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0] == BAD_LABEL)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    simpler = rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("as_sure"))
    return rules.join(simpler, (F.size("fewer") < F.size("tokens")) & (F.col("as_sure") >= F.col("confidence"))
                      & (F.size(F.array_except("fewer", "tokens")) == 0), "left_anti")


def matching_rules(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """The keys of pages whose URL holds all tokens of a rule, with the surest such rule.

    The rules form an inverted index: each is filed under one of its tokens,
    the one that the fewest rules share, so a page only meets the rules filed
    under a token of its own before the remaining tokens are compared.
    """
    filed = rules.withColumn("rule_id", F.xxhash64("tokens"))
    shares = filed.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    index = (filed.select("rule_id", "tokens", "confidence", F.explode("tokens").alias("token"))
             .join(shares, "token")
             .groupBy("rule_id").agg(F.min(F.struct("n", "token"))["token"].alias("token"),
                                     F.first("tokens").alias("tokens"), F.first("confidence").alias("confidence")))
    page_tokens = (pages.select(F.col(key).alias("__page"), url_tokens(F.col(url)).alias("has"))
                   .select("__page", "has", F.explode("has").alias("token")))
    return (page_tokens.join(index, "token")
            .where(F.size(F.array_except("tokens", "has")) == 0)
            .groupBy("__page").agg(F.max(F.struct("confidence", "tokens")).alias("match"))
            .select(F.col("__page").alias(key), F.col("match.tokens").alias("mined_rule"),
                    F.col("match.confidence").alias("confidence")))


def judge_urls(pages: DataFrame, site_rules: tuple[SiteRule, ...], mined_rules: DataFrame,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``host, path, rule, verdict``, the mined rule and its confidence.

    The longest fitting site rule decides. Where none fits, a page is blocked
    if a mined rule matches its URL and allowed otherwise. Null URLs and those
    without ``://`` have an empty host and path and are allowed. Rows are judged
    by their URL alone, also where keys are repeated or null.
    """
    judged = pages.select(F.col(key), F.col(url).alias("__url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("__site", site_rule_of(F.col("host"), F.col("path"), site_rules))
    urls = pages.select(F.col(url).alias("__of")).distinct()
    return (judged.join(matching_rules(urls, mined_rules, "__of", "__of"), F.col("__url") == F.col("__of"), "left")
            .select(key, "host", "path", F.col("__site.rule").alias("rule"),
                    F.coalesce("__site.verdict", F.when(F.col("mined_rule").isNotNull(), F.lit(BLOCK))
                               .otherwise(F.lit(ALLOW))).alias("verdict"),
                    "mined_rule", "confidence"))
