"""URL filter: rules for hosts and paths first, a character language model for everything else.

The URLs that a rule allows and those that one blocks train two Markov models of up to ``ORDER``
characters of context; longer contexts fall back on shorter ones as far as they are rare. A URL is
judged by the difference of its log-likelihoods per character. The limit lies between the means of
both training groups, closer to the one that varies less.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import materialize, read_table

ORDER = 3
#: URLs whose characters are counted in one task.
URLS_A_TASK = 1 << 13
#: Weight of the next shorter context, in characters seen.
PRIOR = 4.0


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def part(url: Column, group: int) -> Column:
    """Host (1) or path (2) after the first ://, empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))


def letters(url: Column) -> Column:
    """The URL in 32 symbols: a-z, 0 for any digit, . / : - and _ for the rest."""
    return F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), "[^a-z0./:-]", "_")


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio) from the counts (gram, allow, block): log P(last | before) if allowed, less that if blocked.

    There are at most 32^(ORDER + 1) grams, about a million, and far fewer contexts.
    """
    for name in ("allow", "block"):
        grams = grams.withColumn(f"p_{name}", F.lit(1 / 32))
    for order in range(ORDER + 1):
        end = F.right("gram", F.lit(order + 1))
        known = grams.groupBy(end.alias("end")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        context = known.groupBy(F.left("end", F.lit(order)).alias("context")).agg(F.sum("n_allow").alias("of_allow"), F.sum("n_block").alias("of_block"))
        known = known.withColumn("context", F.left("end", F.lit(order))).join(context, "context").drop("context")
        grams = grams.withColumn("end", end).join(known, "end")
        for name in ("allow", "block"):
            grams = grams.withColumn(f"p_{name}", (F.col(f"n_{name}") + PRIOR * F.col(f"p_{name}")) / (F.col(f"of_{name}") + PRIOR))
        grams = grams.select("gram", "allow", "block", "p_allow", "p_block")
    return grams.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judged_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(url, host, path, rule, verdict) for every different URL.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest wins. A
    null URL, or one without ://, has an empty host and path, so no rule; without characters the
    ratio is 0. If rules allow or block no URL at all, the limit is 0.
    """
    host, path = F.translate(part(F.col("url"), 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(F.col("url"), 2)
    urls = pages.select(F.col(url).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    urls = materialize(urls.withColumn("rule", rule).withColumn("ruled", verdict), "urls")

    symbols = F.concat(F.lit("_" * ORDER), letters(F.col("url")))
    places = F.sequence(F.lit(1), F.length("url"))
    # many small rows that become many more: their size alone would put them into one task
    dealt = urls.repartition(urls.count() // URLS_A_TASK + 1)
    grams = dealt.where(F.length("url") > 0).select("url", "ruled", F.explode(F.transform(places, lambda i: F.substring(symbols, i, F.lit(ORDER + 1)))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count_if(F.col("ruled") == "allow").alias("allow"), F.count_if(F.col("ruled") == "block").alias("block"))
    model = materialize(log_ratios(materialize(counts, "grams")), "model")
    # at most a million short rows, whatever the number of URLs
    scores = grams.join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))
    scores = materialize(urls.join(scores, "url", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "scores")

    groups = {r["ruled"]: r for r in scores.where("ruled is not null").groupBy("ruled").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = 0.0
    if len(groups) == 2:
        a, b = groups["allow"], groups["block"]
        total = a["spread"] + b["spread"]
        limit = (a["mean"] * b["spread"] + b["mean"] * a["spread"]) / total if total else (a["mean"] + b["mean"]) / 2
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scores.select("url", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits its URL, and whether it is allowed or blocked."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judged_urls(pages).withColumnRenamed("url", "judged")
    return pages.join(judged, pages["url"].eqNullSafe(judged["judged"])).select("page_id", "host", "path", "rule", "verdict", "score")
