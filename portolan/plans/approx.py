"""Approximate aggregates over arrivals: distinct travellers, quantiles, heavy ports.

Sketch-based aggregates (HyperLogLog++, quantile summaries) merge partial
results from every partition, so a hot port or country never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.joins import small_side

# Ports whose estimate falls below this are recounted exactly; it lies far
# above the 1,000 travellers under which results must be exact, given the
# estimator's 1% relative standard error.
EXACT_BELOW = 2_000


def approx_distinct_travellers_by_port(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per port; small ports counted exactly.

    One HyperLogLog++ pass estimates every port.  Ports estimated under
    :data:`EXACT_BELOW` are counted exactly by a second pass restricted to
    them; the hot port is never among them, so the exact pass stays small.
    """
    est = arrivals.groupBy(F.col("i94port").alias("port")).agg(
        F.approx_count_distinct("admnnum", rsd).alias("_est")
    )
    small = small_side(est.where(F.col("_est") < EXACT_BELOW).select(F.col("port").alias("_port")))
    exact = (
        arrivals.join(small, arrivals["i94port"].eqNullSafe(small["_port"]))
        .groupBy("_port")
        .agg(F.count_distinct("admnnum").alias("_exact"))
    )
    joined = est.join(exact, est["port"].eqNullSafe(exact["_port"]), "left")
    return joined.select(
        "port", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_travellers")
    )


def approx_age_quantiles_by_visa(survivors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per visa type; NULL and NaN ages skipped."""
    ages = survivors.where(F.col("age").isNotNull() & ~F.isnan("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("visatype").agg(q.alias("_q")).select(
        "visatype",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_top_ports(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports holding at least ``min_share`` of all arrival rows, with their row counts.

    Port counts come from one partial/final aggregate whose size is the
    number of ports, so they are exact at no extra cost; the total is a
    scalar subquery over the same scan.
    """
    total = arrivals.select(F.count(F.lit(1))).scalar()
    counts = arrivals.groupBy(F.col("i94port").alias("port")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        "port", F.col("_n").cast("double").alias("approx_rows")
    )
