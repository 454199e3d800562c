"""Allowing or blocking pages by their URL.

Rules decide for hosts and paths that are known.  For all other URLs a logistic
regression decides, on hashed runs of characters of host and path.  It learns
from a small table of labelled URLs by gradient steps; each step is one
aggregation over that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import settle

#: The model learns from about so many labelled URLs.
TRAINING_ROWS = 4000
BUCKETS = 4096
RUN = 4
STEPS, RATE, DECAY = 12, 2.0, 0.01
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``blocked`` holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    blocked: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def decided_by(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (rule, blocked); null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.blocked).alias("blocked")),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, blocked: boolean>"))


def character_runs(host: Column, path: Column) -> Column:
    """Buckets of all runs of ``RUN`` characters in host and path, each once."""
    address = F.concat(F.lit("^"), host, F.lit(" "), path, F.lit("$$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(address) - RUN + 1, F.lit(1)))
    bucket = lambda i: F.pmod(F.xxhash64(F.substring(address, i, F.lit(RUN))), F.lit(BUCKETS)).cast("int")
    return F.array_distinct(F.transform(places, bucket))


def _odds(runs: Column, weights: list[float]) -> Column:
    """The model's log odds: the mean weight of a URL's runs, scaled, and the constant term at the end."""
    values = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(runs, F.lit(0.0), lambda s, i: s + F.get(values, i))
    return total / F.sqrt(F.size(runs)) + F.lit(weights[-1])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> list[float]:
    """Learn weights from ``labelled`` (host, path, blocked), of which about ``rows`` are used.

    Without rows, all weights are 0 and every URL has even odds.
    """
    known = labelled.where("blocked is not null").select("host", "path", F.col("blocked").cast("double").alias("label"))
    known = known.groupBy("host", "path").agg(F.max("label").alias("label"))
    grain = 1 << 20
    share = min(1.0, rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("host", "path"), F.lit(grain)) < grain * share)
    known = settle(known.select("label", character_runs(F.col("host"), F.col("path")).alias("runs")))
    weights, squares = [0.0] * (BUCKETS + 1), [1e-8] * (BUCKETS + 1)
    for _ in range(STEPS):
        miss = F.lit(1.0) / (F.exp(-_odds(F.col("runs"), weights)) + 1) - F.col("label")
        slopes = (
            known.select(miss.alias("miss"), F.sqrt(F.size("runs")).alias("scale"), "runs")
            .select(F.explode(F.concat("runs", F.array(F.lit(BUCKETS)))).alias("bucket"), "miss", "scale")
            .groupBy("bucket")
            .agg(F.avg(F.when(F.col("bucket") == BUCKETS, F.col("miss")).otherwise(F.col("miss") / F.col("scale"))).alias("slope"))
            .collect()
        )
        for bucket, slope in slopes:
            slope += DECAY * weights[bucket]
            squares[bucket] += slope * slope
            weights[bucket] -= RATE * slope / squares[bucket] ** 0.5
    return weights


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], weights: list[float]) -> DataFrame:
    """Judge the url of every page (page_id, url; other columns are ignored).

    Returns page_id, host, path, rule (the longest that fits, or null), verdict
    (``allow`` or ``block``: the rule's, else the model's) and score (the model's
    probability that the page is to be blocked).  A url that is null or has no
    ``://`` has an empty host and path and is judged by the model.
    """
    score = F.lit(1.0) / (F.exp(-_odds(character_runs(F.col("host"), F.col("path")), weights)) + 1)
    blocked = F.coalesce(F.col("decision.blocked"), F.col("score") > 0.5)
    return (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("decision", decided_by(rules, F.col("host"), F.col("path")))
        .withColumn("score", score)
        .select(
            "page_id", "host", "path", F.col("decision.rule").alias("rule"),
            F.when(blocked, F.lit("block")).otherwise(F.lit("allow")).alias("verdict"), "score",
        )
    )
