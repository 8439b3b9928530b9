"""Acceptance of web addresses by rules and, where none fits, by language models.

Two character models are counted from the addresses that rules accept and
reject. Each predicts a character from up to ``ORDER`` characters before it,
falling back on shorter contexts by how often a context had new characters. An
address is judged by the mean difference of log-likelihood, against a limit set
on addresses that were not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

#: Characters before the predicted one.
ORDER = 4

#: Tasks that share the look-ups of one frequent run of characters.
SALTS = 16

#: One in so many addresses with a rule is kept for setting the limit.
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address, both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict for columns ``host`` and ``path``; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for place, decision in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = place.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, F.lit(place)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _runs(addresses: DataFrame) -> DataFrame:
    """A row per character with the characters before it."""
    text = F.concat(F.lit("\n" * ORDER), "host", "path", F.lit("\n"))
    padded = addresses.withColumn("padded", text).filter("host != '' or path != ''")
    at = padded.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("padded") - ORDER)))
    return at.withColumn("run", F.substr("padded", F.col("at"), F.lit(ORDER + 1))).drop("padded", "at", "host", "path")


def likelihood_ratios(runs: DataFrame) -> DataFrame:
    """``run, ratio`` for every run in ``run, allow, block`` (counts): log-probability of its last character, accepted less rejected."""
    below = None
    for order in range(ORDER + 1):
        grams = runs.groupBy(F.substr("run", F.lit(ORDER + 1 - order)).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.substr("gram", F.lit(1), F.lit(order))
        totals = grams.groupBy(context.alias("context")).agg(
            *(F.sum(c).alias(f"{c}_n") for c in ("allow", "block")), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("allow", "block")),
            F.count(F.lit(1)).alias("kinds"))
        grams = grams.withColumn("context", context).join(totals, "context")
        if below is None:
            grams = grams.withColumns({f"{c}_less": 1 / (F.col("kinds") + 1) for c in ("allow", "block")})
        else:
            grams = grams.withColumn("shorter", F.substr("gram", F.lit(2))).join(below, "shorter")
        share = lambda c: (F.col(c) + F.greatest(f"{c}_kinds", F.lit(1)) * F.col(f"{c}_less")) / (F.col(f"{c}_n") + F.greatest(f"{c}_kinds", F.lit(1)))
        grams = grams.select("gram", share("allow").alias("allow_less"), share("block").alias("block_less"))
        below = stored(grams, "url-model").withColumnRenamed("gram", "shorter")
    return below.select(F.col("shorter").alias("run"), (F.log("allow_less") - F.log("block_less")).alias("ratio"))


def _limit(scores: DataFrame) -> float:
    """The score that best separates accepted from rejected addresses, each kind weighing the same."""
    bins = scores.filter("score is not null").groupBy(F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)), 2).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")).orderBy("bin").toPandas()
    if not bins["allow"].sum() or not bins["block"].sum():
        return 0.0
    below = bins[["allow", "block"]].cumsum() / bins[["allow", "block"]].sum()
    gain = (below["block"] - below["allow"]).to_numpy()
    # The middle of all equally good places.
    edges = np.append(bins["bin"].to_numpy(), bins["bin"].iloc[-1] + 0.01)
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row.

    ``rules`` are (``host/path``, ``allow`` or ``block``); a rule holds for its
    host and all subdomains, for paths that begin with its own, and the longest
    wins. Addresses without a host and path are blocked.
    """
    host, path = host_and_path(F.col(url_col))
    rule, verdict = matching_rule(rules)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = stored(rows.withColumn("rule", rule).withColumn("verdict", verdict), "urls")
    addresses = rows.groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("n"))
    fold = F.pmod(F.xxhash64("host", "path"), F.lit(FOLDS))
    runs = _runs(addresses.withColumn("n", F.when(fold != 0, F.col("n")).otherwise(0)))
    counts = runs.groupBy("run").agg(*(F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")))
    model = likelihood_ratios(stored(counts, "url-runs")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    keyed = addresses.select("host", "path", "verdict", F.xxhash64("host", "path").alias("address"))
    looked_up = _runs(keyed).withColumn("salt", F.pmod("address", F.lit(SALTS)).cast("int")).join(model, ["run", "salt"])
    scores = looked_up.groupBy("address").agg(F.avg("ratio").alias("score"))
    scored = stored(keyed.join(scores, "address", "left").select("host", "path", "verdict", "score"), "url-scores")
    limit = _limit(scored.filter("verdict is not null").filter(fold == 0))
    judged = rows.join(scored.drop("verdict"), ["host", "path"])
    own = F.when(F.col("score") >= limit, F.lit("allow")).otherwise(F.lit("block"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")
