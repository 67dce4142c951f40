"""Loading all raw tables as one new clean catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import ingest
from marquee.plans.feed import is_valid
from marquee.sources.catalogue import table_path
from marquee.sources.releases import new_release
from marquee.sources.schemas import RATING_FEED

REFRESHED = ("title_basics", "title_akas", "name_basics", "title_principals", "title_episode", "title_ratings", "rating_feed")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct feed rows with rating and votes, and all others with a reason."""
    rows = feed.select(*RATING_FEED.fieldNames())
    return (rows.where(is_valid()).distinct(),
            rows.where(~is_valid()).withColumn("reason", F.lit("missing rating or votes")))


def refresh_catalogue(spark: SparkSession, raw: Mapping[str, DataFrame], home: str) -> DataFrame:
    """Replace the catalogue kept in ``home`` by a clean load of the ``raw`` tables.

    Clean tables are written where ``Catalogue`` finds them under
    ``current_release(spark, home)``, quarantined rows with their reason in the folder
    ``quarantine`` beside them.  Readers switch once every table is complete; if one
    fails, the old catalogue stays.  Returns per table the rows read, the clean rows,
    those dropped as repeats and those quarantined.
    """
    with new_release(spark, home) as folder:
        counts = []
        for name, table in raw.items():
            parts = split_feed(table) if name == "rating_feed" else ingest.split_clean(table, name)
            written = []
            for part, place in zip(parts, (folder, f"{folder}/quarantine")):
                part.write.parquet(table_path(place, name))
                written.append(spark.read.schema(part.schema).parquet(table_path(place, name)).count())
            read = table.count()
            counts.append((name, read, written[0], read - sum(written), written[1]))
        report = spark.createDataFrame(
            counts, "table_name string, rows_read long, rows_clean long, rows_repeated long, rows_quarantined long")
        report.coalesce(1).write.parquet(f"{folder}/report")
    return spark.read.schema(report.schema).parquet(f"{folder}/report")


def _counts_sql(table: str, clean: str) -> str:
    """``clean`` selects the distinct clean rows of ``table``."""
    every = clean.replace("SELECT DISTINCT *", "SELECT *", 1)
    return (f"SELECT '{table}' AS table_name, a AS rows_read, c AS rows_clean, v - c AS rows_repeated, a - v AS rows_quarantined "
            f"FROM (SELECT (SELECT count(*) FROM {table}) AS a, (SELECT count(*) FROM ({every})) AS v, "
            f"(SELECT count(*) FROM ({clean})) AS c)")


REFRESH_CATALOGUE_SQL = " UNION ALL ".join([
    _counts_sql("title_basics", ingest.INGEST_TITLE_BASICS_SQL), _counts_sql("title_akas", ingest.INGEST_TITLE_AKAS_SQL),
    _counts_sql("name_basics", ingest.INGEST_NAME_BASICS_SQL), _counts_sql("title_principals", ingest.INGEST_TITLE_PRINCIPALS_SQL),
    _counts_sql("title_episode", ingest.INGEST_TITLE_EPISODE_SQL), _counts_sql("title_ratings", ingest.INGEST_TITLE_RATINGS_SQL),
    _counts_sql("rating_feed", "SELECT DISTINCT * FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL")])
