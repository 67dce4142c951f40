"""One catalogue per region: the titles known there, under the name to show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_unknown
from marquee.operators.best import best_per_key


def names_by_region(akas: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per known region and catalogued title with a name there, and the title's rating if it has one.

    Of several names the one of type ``display`` is shown, then the one with the smallest
    ordering, then the smallest text.  Regions and names stay as stored.
    """
    named = akas.where(~is_unknown("region")).select(
        "region", F.col("title_id").alias("tconst"), F.col("title").alias("name"), "ordering",
        F.when(F.col("types") == "display", 0).otherwise(1).alias("kind"))
    shown = best_per_key(named, ["region", "tconst"], [("kind", "asc"), ("ordering", "asc"), ("name", "asc")], ["name"])
    return (shown.join(basics.select("tconst"), "tconst", "left_semi").join(ratings.distinct(), "tconst", "left")
            .select("region", "tconst", "name", "average_rating", "num_votes"))


def write_region_catalogues(spark: SparkSession, titles: DataFrame, out: str) -> DataFrame:
    """Write ``titles`` to the new folder ``out``, one folder per region, and return them read back.

    A region's folder is called ``catalogue=region-`` and the region, so that a region of
    empty text or of digits has one too; its files hold the region as stored.  Rows are
    dealt by ranges: a large region fills many tasks, and small ones share a task
    without leaving many small files.
    """
    (titles.withColumn("catalogue", F.concat(F.lit("region-"), "region")).repartitionByRange("region", "tconst")
     .write.partitionBy("catalogue").parquet(out))
    return spark.read.schema(titles.schema).parquet(out).select(titles.columns)


REGION_CATALOGUES_SQL = """
WITH n AS (SELECT region, title_id AS tconst, title AS name FROM title_akas
           WHERE region <> '\\N' AND title_id IN (SELECT tconst FROM title_basics)
           QUALIFY row_number() OVER (PARTITION BY region, title_id
                                      ORDER BY types IS NOT DISTINCT FROM 'display' DESC, ordering, title) = 1)
SELECT region, n.tconst, name, average_rating, num_votes
FROM n LEFT JOIN (SELECT DISTINCT * FROM title_ratings) r ON n.tconst = r.tconst
"""
