"""Recency / frequency / monetary (RFM) segmentation.

Per customer: ``r`` days from the latest order date to ``as_of`` (today by
default), ``f`` the number of order lines (not distinct orders), ``m`` the
total sales. Each metric is cut into equal-count tiles (quintiles by
default) over all customers, earlier tiles taking the remainder; recency is
ordered descending and the others ascending so 5 is always best, ties broken
by the customer key. The three digits form the RFM code, mapped to a segment
by an exact match in the segment lookup.

The tiles are computed by :mod:`shoplytics.operators.ranking` in parallel
rather than by an unpartitioned window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.expressions import date_literal, not_excluded
from shoplytics.operators import ranking
from shoplytics.sources.store import materialise

log = logging.getLogger(__name__)

TILES = 5
CODE_PATTERN = r"^[1-5]{3}\z"


def _as_of(as_of):
    return F.current_date() if as_of is None else date_literal(as_of)


def rfm_metrics(clean: DataFrame, as_of=None, customer: str = "customername") -> DataFrame:
    """``customername, r, f, m`` from the clean sales lines."""
    agg = clean.groupBy(customer).agg(
        F.max("orderdate").alias("_last"),
        F.count(F.lit(1)).alias("f"),
        F.sum("sales").alias("_m"))
    return agg.select(customer,
                      F.datediff(_as_of(as_of), F.col("_last")).cast("int").alias("r"),
                      F.col("f").cast("bigint"),
                      F.col("_m").cast("double").alias("m"))


def _score_orders(customer: str, r="r", f="f", m="m"):
    return {
        "r_score": [(r, True), (customer, False)],
        "f_score": [(f, False), (customer, False)],
        "m_score": [(m, False), (customer, False)],
    }


def rfm_scores(metrics: DataFrame, tiles: int = TILES, customer: str = "customername",
               keep_metrics: bool = False) -> DataFrame:
    """``customer, r_score, f_score, m_score`` as exact equal-count tiles."""
    base = metrics.select(customer, "r", "f", "m")
    scored = ranking.exact_ntiles(base, _score_orders(customer), tiles)
    return scored if keep_metrics else scored.drop("r", "f", "m")


def approx_rfm_scores(metrics: DataFrame, tiles: int = TILES, customer: str = "customername",
                      sample_rows: int = 50_000) -> DataFrame:
    """Tiles from sampled boundaries: no global numbering at all.

    Each score is monotone in its metric and, with the default sample, within
    one of the exact tile; tile sizes stay within about two percent of the
    ideal share.
    """
    base = materialise(metrics)
    n_rows = base.count()
    scored = base
    for out, order in _score_orders(customer).items():
        scored = ranking.approx_tile(scored, order, tiles, out, sample_rows, n_rows)
    return scored.select(customer, "r_score", "f_score", "m_score")


def rfm_codes(scores: DataFrame, customer: str = "customername") -> DataFrame:
    """``customer, rfm``: the three score digits, recency first."""
    return scores.select(customer, F.concat(F.col("r_score").cast("string"),
                                            F.col("f_score").cast("string"),
                                            F.col("m_score").cast("string")).alias("rfm"))


def rfm_segments(codes: DataFrame, lookup: DataFrame, customer: str = "customername",
                 how: str = "inner") -> DataFrame:
    """``customer, rfm, segment`` by exact code match in the lookup.

    With ``how="inner"`` a code missing from the lookup drops its customers
    and a code listed k times gives k rows; ``how="left"`` keeps them with a
    NULL segment.
    """
    lk = lookup.select(F.col("scores").alias("_code"), "segment")
    joined = codes.join(lk, codes["rfm"] == lk["_code"], how)
    return joined.select(customer, "rfm", "segment")


def segment_counts(segments: DataFrame) -> DataFrame:
    """``segment, count`` ordered smallest first."""
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").asc(), F.col("segment").asc_nulls_first()))


def segment_profile(scored: DataFrame, lookup: DataFrame) -> DataFrame:
    """Size and mean r, f, m of each segment, from scores that kept their metrics."""
    code = F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    lk = lookup.select(F.col("scores").alias("_code"), "segment")
    joined = scored.withColumn("_rfm", code).join(lk, F.col("_rfm") == F.col("_code"))
    return (joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("r").cast("double").alias("avg_r"),
        F.avg("f").cast("double").alias("avg_f"),
        F.avg("m").cast("double").alias("avg_m"),
        F.sum("m").cast("double").alias("total_m"))
        .orderBy(F.col("customers").desc(), "segment"))


def unmatched_codes(codes: DataFrame, lookup: DataFrame) -> DataFrame:
    """``rfm, customers`` for codes held by customers but absent from the lookup."""
    lk = lookup.select(F.col("scores").alias("_code"))
    missing = codes.join(lk, codes["rfm"] == lk["_code"], "left_anti")
    return missing.groupBy("rfm").agg(F.count(F.lit(1)).alias("customers")).orderBy("rfm")


def all_codes(spark: SparkSession, tiles: int = TILES) -> DataFrame:
    """Every three-digit code with digits 1..tiles (125 for quintiles)."""
    n = tiles
    ids = spark.range(n ** 3)
    digit = lambda k: ((F.col("id") / F.lit(n ** k)).cast("bigint") % n + 1).cast("string")
    return ids.select(F.concat(digit(2), digit(1), digit(0)).alias("scores"))


def default_segment_lookup(spark: SparkSession) -> DataFrame:
    """A complete lookup built from a rule on the digits.

    With ``v = (f + m + 1) div 2``: recency 4-5 gives promising (v 1-2), loyal
    (v 3) or champion (v 4-5); recency 3 gives needs_attention (v 1-3) or
    loyal; recency 1-2 gives lost (v 1-2), hibernating (v 3) or at_risk.
    """
    codes = all_codes(spark)
    r = F.substring("scores", 1, 1).cast("int")
    f = F.substring("scores", 2, 1).cast("int")
    m = F.substring("scores", 3, 1).cast("int")
    v = F.floor((f + m + 1) / 2)
    seg = (F.when(r >= 4, F.when(v <= 2, "promising").when(v == 3, "loyal").otherwise("champion"))
           .when(r == 3, F.when(v <= 3, "needs_attention").otherwise("loyal"))
           .otherwise(F.when(v <= 2, "lost").when(v == 3, "hibernating").otherwise("at_risk")))
    return codes.select(seg.alias("segment"), "scores")


def lookup_problems(lookup: DataFrame) -> DataFrame:
    """``scores, problem`` for malformed or repeated codes."""
    counted = lookup.groupBy("scores").agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(
        "scores",
        F.when(F.col("scores").isNull() | ~F.col("scores").rlike(CODE_PATTERN), "malformed")
        .when(F.col("_n") > 1, "repeated").alias("problem")).filter(F.col("problem").isNotNull())


def missing_codes(lookup: DataFrame) -> DataFrame:
    """Codes of the 125 possible that the lookup lacks."""
    return all_codes(lookup.sparkSession).join(lookup.select("scores"), "scores", "left_anti")


def validate_lookup(lookup: DataFrame) -> DataFrame:
    """Fail on malformed or repeated codes, naming them all; warn about missing ones.

    Returns the lookup unchanged when it is valid.
    """
    bad = lookup_problems(lookup).orderBy("scores").collect()
    if bad:
        named = ", ".join(f"{r['scores']!r} ({r['problem']})" for r in bad)
        raise ValueError(f"invalid RFM segment lookup codes: {named}")
    missing = [r["scores"] for r in missing_codes(lookup).orderBy("scores").collect()]
    if missing:
        log.warning("segment lookup lacks %d of the possible codes: %s",
                    len(missing), ", ".join(missing))
    return lookup


def shop_rfm(items: DataFrame, lookup: DataFrame, as_of=None, tiles: int = TILES) -> DataFrame:
    """RFM of the shop's buyers from order items, with a (possibly NULL) segment.

    Purchases are items with a creation time and a counted status, of any
    date. ``r`` counts calendar days from the last purchase date to
    ``as_of``; ``m`` sums the non-NULL prices (0 when none).
    """
    bought = items.filter(F.col("created_at").isNotNull() & not_excluded("status"))
    metrics = bought.groupBy("user_id").agg(
        F.max(F.to_date("created_at")).alias("_last"),
        F.count(F.lit(1)).alias("f"),
        F.sum("sale_price").alias("_m"))
    metrics = metrics.select(
        "user_id",
        F.datediff(_as_of(as_of), F.col("_last")).cast("int").alias("r"),
        F.col("f").cast("bigint"),
        F.coalesce(F.col("_m"), F.lit(0)).cast("decimal(28,4)").alias("m"))
    scored = rfm_scores(metrics, tiles, "user_id", keep_metrics=True)
    codes = scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                              F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))
    lk = lookup.select(F.col("scores").alias("_code"), "segment")
    joined = codes.join(lk, codes["rfm"] == lk["_code"], "left")
    return joined.select("user_id", "r", "f", "m", "rfm", "segment")


def segment_migration(items: DataFrame, lookup: DataFrame, before, after) -> DataFrame:
    """``segment_from, segment_to, customers``: how buyers moved between two dates.

    All buyers of a date are scored at its end, from their purchases so far;
    those known at the first date are followed. A code missing from the lookup
    makes a segment of its own, NULL.
    """
    def segments(day, name: str) -> DataFrame:
        so_far = items.filter(F.to_date("created_at") <= date_literal(day))
        return shop_rfm(so_far, lookup, day).select("user_id", F.col("segment").alias(name))

    moved = segments(before, "segment_from").join(segments(after, "segment_to"), "user_id")
    return (moved.groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("segment_from", "segment_to"))
