"""Approximate reports: sketches and samples with stated error bounds.

These trade exactness for fixed-size state per group: HyperLogLog++ for
distinct counts, a quantile summary for percentiles, a frequent-items
summary for heavy hitters, and a Bernoulli row sample for shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.described_reports import known_regions, title_genres

# Relative standard deviation asked of the distinct-count sketches.  At 1%
# the sketch uses a few kilobytes per group and stays well inside 5%.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_people_per_category(principals: DataFrame) -> DataFrame:
    """Estimated distinct people per credit category."""
    return principals.groupBy("category").agg(
        F.approx_count_distinct("nconst", DISTINCT_RSD).alias("people"))


def approx_distinct_titles_per_region(akas: DataFrame) -> DataFrame:
    """Estimated distinct titles localised in each known region."""
    return known_regions(akas).groupBy("region").agg(
        F.approx_count_distinct("title_id", DISTINCT_RSD).alias("titles"))


def approx_rating_quantiles_by_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per single genre: rated titles (exact) and estimated median and 90th percentile."""
    rated = title_genres(basics.select("tconst", "genres").join(ratings.select("tconst", "average_rating"), "tconst"),
                         "average_rating")
    q = F.percentile_approx("average_rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rated.groupBy("genre").agg(F.count("*").alias("rated_titles"), q.alias("q"))
            .select("genre", "rated_titles", F.col("q")[0].alias("median_rating"),
                    F.col("q")[1].alias("p90_rating")))


def approx_heavy_credit_people(principals: DataFrame, share: float = 0.001) -> DataFrame:
    """People holding more than ``share`` of all credit rows, with their counts.

    A frequent-items summary (Karp, Schenker and Papadimitriou) over the
    person column keeps at most ``2 / share`` candidates per task and
    returns every person above half the share, possibly with a few false
    candidates.  The candidates are then counted exactly in one more scan
    (a broadcast of at most ``2 / share`` keys), and those above the share
    are kept.  Memory is bounded by the share, not by the number of people.
    """
    candidates = (principals.stat.freqItems(["nconst"], share / 2)
                  .select(F.explode("nconst_freqItems").alias("nconst")))
    total = principals.select(F.count("*")).scalar()
    counted = (principals.select("nconst").join(F.broadcast(candidates), "nconst")
               .groupBy("nconst").agg(F.count("*").alias("credits")))
    return counted.where(F.col("credits") > F.lit(share) * total)


def approx_credit_category_mix_sample(principals: DataFrame, fraction: float = 0.01,
                                      seed: int = 17) -> DataFrame:
    """Each category's share of credit rows, estimated from a Bernoulli row sample.

    Shares are computed over the per-category sample counts, which hold one
    row per category, so the total needs no global shuffle of rows.
    """
    sampled = principals.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sampled.groupBy("category").agg(F.count("*").alias("n"))
    return counts.select("category",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


# Exact values the estimates are checked against.

APPROX_DISTINCT_PEOPLE_PER_CATEGORY_EXACT_SQL = """
SELECT category, count(DISTINCT nconst) AS people FROM title_principals GROUP BY category
"""

APPROX_DISTINCT_TITLES_PER_REGION_EXACT_SQL = """
SELECT region, count(DISTINCT title_id) AS titles FROM title_akas
WHERE region IS NOT NULL AND region <> '\\N' GROUP BY region
"""
