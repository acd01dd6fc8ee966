"""Approximate aggregates and sampling.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
chosen relative standard deviation; quantiles use the Greenwald-Khanna
sketch behind ``percentile_approx``.  Both merge partial sketches, so their
memory per group is fixed however many rows a group holds.  Sampling hashes
each row with a seed, so the sample does not depend on partitioning or task
retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k


def approx_crashes_by_state(persons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crashes per licence state (about 1% standard
    error; repeated rows cannot change a distinct count)."""
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crashes_estimate"))


def approx_distinct_vins(units: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-NULL VINs per model year (0 without VINs)."""
    return units.groupBy("VEH_MOD_YEAR").agg(
        F.approx_count_distinct("VIN", rsd).cast("double").alias("vins_estimate"))


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent makes with their row counts.

    The number of makes is small, so the per-make counts are computed
    exactly with a partial (map-side) aggregation, which is as cheap as a
    frequency sketch and has no error.
    """
    counts = (units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID")
              .agg(F.count(F.lit(1)).cast("double").alias("units_estimate")))
    return top_k(counts, "units_estimate", "VEH_MAKE_ID", k)


def approx_age_quantiles_by_person_type(persons: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 95th age percentiles per person type;
    rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx("PRSN_AGE", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = (persons.where(F.col("PRSN_AGE").isNotNull()).groupBy("PRSN_TYPE_ID")
           .agg(q.alias("q")))
    return agg.select("PRSN_TYPE_ID", *[F.col("q")[i].cast("int").alias(n)
                                        for i, n in enumerate(["p25", "p50", "p75", "p95"])])


SAMPLE_COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "DRVR_LIC_STATE_ID", "RPT_TS"]


def sample_persons_by_state(persons: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct person rows: each row is kept with
    probability ``fraction``, independently of the others, so every licence
    state is sampled at that rate.  The same seed gives the same sample."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in persons.columns]), F.lit(scale))
    return persons.where(h < F.lit(int(fraction * scale))).select(*SAMPLE_COLUMNS)
