"""URL filtering by host rules and a ratio of two character language models.

Rules decide the URLs that they fit. The URLs they allow and block also train
two character models, one for accepted and one for rejected URLs. Each is a
variable-order Markov model: the chance of a character blends what followed the
last three, two, one and no characters, weighted by how much each context has
been seen. The mean log-ratio of the two models over a URL's characters decides
the URLs without a rule, against a threshold set on labelled URLs held out from
the counts. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from morphspark.llm.frames import materialise, table

#: Rules of the production filter: verdict and host/path prefix.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/")]
#: Characters that the models tell apart. Digits count as 0, all others as ~.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&#:%"
_SYMBOLS = len(ALPHABET) + 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ORDER = 3


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def _ruling(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                     ).otherwise(out)
    return out


def _grams(url: Column) -> Column:
    """Every character of a URL with the three before it; the end counts as one."""
    plain = F.translate(F.coalesce(url, F.lit("")), _UPPER + "123456789", _LOWER + "0" * 9)
    plain = F.regexp_replace(plain, r"(?s)[^a-z0/.\-_?=&#:%]", "~")
    return F.regexp_extract_all(F.concat(F.lit("^" * _ORDER), plain, F.lit("$")),
                                F.lit("(?=(.{%d}))" % (_ORDER + 1)), F.lit(1))


def _log_chance(counts: str) -> Column:
    """log P(last character | those before) of one model, blended over all orders."""
    n = F.col(counts)
    chance = ((F.sum(n).over(Window.partitionBy(F.substring("gram", _ORDER + 1, 1))) + 1)
              / (F.sum(n).over(Window.partitionBy()) + _SYMBOLS))
    for k in range(1, _ORDER + 1):
        context = Window.partitionBy(F.substring("gram", _ORDER + 1 - k, k))
        both = F.sum(n).over(Window.partitionBy(F.substring("gram", _ORDER + 1 - k, k + 1)))
        followers = F.size(F.collect_set(
            F.when(n > 0, F.substring("gram", _ORDER + 1, 1))).over(context))
        seen = F.sum(n).over(context)
        chance = F.when(seen > 0, (both + followers * chance) / (seen + followers)
                        ).otherwise(chance)
    return F.log(chance)


def log_ratio_table(labelled: DataFrame) -> DataFrame:
    """Log-ratio of the models for each character in context (``gram``, ``ratio``).

    ``labelled`` has ``url`` and ``accepted`` (true, false, or null for a URL
    that only needs scores). There is a row for each gram that occurs, at most
    the alphabet's size to the fourth power however many URLs there are.
    """
    count = lambda wanted: F.sum(F.when(F.col("accepted") == wanted, 1).otherwise(0))
    return (labelled.select("accepted", F.explode(_grams(F.col("url"))).alias("gram"))
            .groupBy("gram").agg(count(True).alias("good"), count(False).alias("bad"))
            .select("gram", (_log_chance("good") - _log_chance("bad")).alias("ratio")))


def _calibrate(scored: DataFrame) -> float:
    """The score that best parts both classes' held-out URLs, midway between neighbours."""
    bins = scored.groupBy(F.round("score", 2).alias("bin")).agg(
        F.sum(F.col("accepted").cast("int")).alias("good"),
        F.sum((~F.col("accepted")).cast("int")).alias("bad"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    rate = (F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.greatest(F.sum("bad").over(every), F.lit(1))
            - F.coalesce(F.sum("good").over(below), F.lit(0)) / F.greatest(F.sum("good").over(every), F.lit(1)))
    previous = F.lag("bin").over(Window.orderBy("bin"))
    best = (bins.select(rate.alias("gain"), ((F.col("bin") + previous) / 2).alias("middle"))
            .orderBy(F.desc("gain"), F.abs("middle"), "middle").first())
    return float(best["middle"]) if best and best["gain"] > 0 else 0.0


def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every URL: ``page_id, host, path, rule, verdict, score``.

    ``host`` is what follows the first ``://``, with A-Z lower-cased, and
    ``path`` ends before a query or fragment; both are empty for a null URL or
    one without ``://``. Each input row gives one row, repeated ones too. The
    score is null where a rule decides. URLs at or above the threshold are
    allowed; if no rule fits any URL, the models agree and all are allowed.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    host = F.translate(_part(F.col("url"), 1), _UPPER, _LOWER)
    rows = (rows.withColumn("host", host).withColumn("path", _part(F.col("url"), 2))
            .withColumn("ruling", _ruling(F.col("host"), F.col("path"), rules)))
    held_out = F.pmod(F.crc32(F.coalesce(F.col("url"), F.lit(""))), F.lit(5)) == 0
    accepted = F.col("ruling.verdict") == "allow"
    ratios = F.broadcast(materialise(log_ratio_table(
        rows.select("url", F.when(~held_out, accepted).alias("accepted"))), "url-model"))

    def score(frame: DataFrame, keep: list[str]) -> DataFrame:
        return (frame.withColumn("row", F.monotonically_increasing_id())
                .select("row", *keep, F.explode_outer("grams").alias("gram"))
                .join(ratios, "gram", "left").groupBy("row", *keep)
                .agg(F.avg("ratio").alias("score")).drop("row"))

    known = rows.where(held_out & F.col("ruling").isNotNull()).select(
        accepted.alias("accepted"), _grams(F.col("url")).alias("grams"))
    threshold = _calibrate(score(known, ["accepted"]))
    grams = F.when(F.col("ruling").isNull(), _grams(F.col("url")))
    scored = score(rows.withColumn("grams", grams), ["page_id", "host", "path", "ruling"])
    verdict = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("ruling.rule").alias("rule"),
                         F.coalesce("ruling.verdict", verdict).alias("verdict"), "score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the production rules and models on every crawled page."""
    return filter_urls(table(spark, folder, "pages"))
