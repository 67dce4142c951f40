"""Data-quality reports: repeated rows, keys pointing nowhere and look-alike titles.

Keys that hold a large share of the rows never meet in one task: checks that
only count rows first count them per key, and those that return rows split
such keys off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalized_name
from marquee.operators.joins import hot_list, split_hot_key_join


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's row count, distinct rows (nulls equal) and extra copies."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return groups.agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long")
        .alias("extra_copies"))


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``repeated_rows`` for every named table, one row each."""
    return reduce(DataFrame.unionByName, [repeated_rows(df, name) for name, df in tables.items()])


def _missing(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Keys of ``df`` without a match in ``ref``'s ``ref_key``, with their number of ``rows``."""
    keys = ref.select(F.col(ref_key).alias(key))
    return df.groupBy(key).agg(F.count("*").alias("rows")).join(keys, key, "left_anti")


def _found(ref: DataFrame, ref_key: str, key: str, flag: str) -> DataFrame:
    """Each key of ``ref`` once as ``key``, with a true ``flag``."""
    return ref.select(F.col(ref_key).alias(key)).distinct().withColumn(flag, F.lit(True))


def _violations(name: str, rows: DataFrame) -> DataFrame:
    """One row: the sum of ``rows``, or the number of rows where there is no such column."""
    number = F.coalesce(F.sum("rows"), F.lit(0)) if "rows" in rows.columns else F.count("*")
    return rows.agg(number.cast("long").alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def catalogue_integrity_checks(basics: DataFrame, akas: DataFrame, names: DataFrame,
                               principals: DataFrame, episodes: DataFrame,
                               ratings: DataFrame) -> DataFrame:
    """Rows breaking each key or plausibility rule, one count per rule.

    Repeated rows count each time they occur.
    """
    checks = [
        _violations("credit_missing_title", _missing(principals, "tconst", basics, "tconst")),
        _violations("credit_missing_person", _missing(principals, "nconst", names, "nconst")),
        _violations("aka_missing_title", _missing(akas, "title_id", basics, "tconst")),
        _violations("episode_missing_title", _missing(episodes, "tconst", basics, "tconst")),
        _violations("episode_missing_parent", _missing(episodes, "parent_tconst", basics, "tconst")),
        _violations("rating_missing_title", _missing(ratings, "tconst", basics, "tconst")),
        _violations("death_before_birth", names.where(F.col("death_year") < F.col("birth_year"))),
        _violations("end_before_start", basics.where(F.col("end_year") < F.col("start_year"))),
    ]
    return reduce(DataFrame.unionByName, checks)


def orphan_credits(principals: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct credits whose title or person is missing, saying which."""
    credits = principals.select("tconst", "ordering", "nconst", "category").distinct()
    titled = credits.join(_found(basics, "tconst", "tconst", "title_found"), "tconst", "left")
    flagged = (split_hot_key_join(titled, _found(names, "nconst", "nconst", "person_found"), "nconst", how="left",
                                  hot=hot_list(principals, "nconst"))
               .withColumn("missing_title", F.col("title_found").isNull())
               .withColumn("missing_person", F.col("person_found").isNull()))
    return (flagged.where(F.col("missing_title") | F.col("missing_person"))
            .select("tconst", "ordering", "nconst", "category", "missing_title", "missing_person"))


def orphan_episodes(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Episodes whose parent series is missing from the title table."""
    parents = _found(basics, "tconst", "parent_tconst", "parent_found")
    return (split_hot_key_join(episodes, parents, "parent_tconst", how="left").where("parent_found is null")
            .select("tconst", "parent_tconst", "season_number", "episode_number"))


def duplicate_title_candidates(basics: DataFrame) -> DataFrame:
    """Groups of different title keys with the same normalised title, type and year.

    Episodes are left out: their titles repeat by design.
    """
    keyed = (basics.where((F.col("title_type") != "tvEpisode") & F.col("start_year").isNotNull())
             .select(normalized_name("primary_title").alias("norm_title"), "title_type",
                     "start_year", "tconst"))
    return (keyed.groupBy("norm_title", "title_type", "start_year")
            .agg(F.count_distinct("tconst").alias("titles"),
                 F.sort_array(F.collect_set("tconst")).alias("tconsts"))
            .where(F.col("titles") >= 2))


def _repeat_count_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
            f" AS extra_copies")


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _repeat_count_sql(t) for t in ("title_basics", "title_akas", "name_basics", "title_principals",
                                 "title_episode", "title_ratings", "rating_feed"))

CATALOGUE_INTEGRITY_CHECKS_SQL = """
SELECT 'credit_missing_title' AS check_name, count(*) AS violations FROM title_principals
  WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) OR tconst IS NULL
UNION ALL SELECT 'credit_missing_person', count(*) FROM title_principals
  WHERE nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL) OR nconst IS NULL
UNION ALL SELECT 'aka_missing_title', count(*) FROM title_akas
  WHERE title_id NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) OR title_id IS NULL
UNION ALL SELECT 'episode_missing_title', count(*) FROM title_episode
  WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) OR tconst IS NULL
UNION ALL SELECT 'episode_missing_parent', count(*) FROM title_episode
  WHERE parent_tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
     OR parent_tconst IS NULL
UNION ALL SELECT 'rating_missing_title', count(*) FROM title_ratings
  WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) OR tconst IS NULL
UNION ALL SELECT 'death_before_birth', count(*) FROM name_basics WHERE death_year < birth_year
UNION ALL SELECT 'end_before_start', count(*) FROM title_basics WHERE end_year < start_year
"""

ORPHAN_CREDITS_SQL = """
SELECT DISTINCT p.tconst, p.ordering, p.nconst, p.category,
       b.tconst IS NULL AS missing_title, n.nconst IS NULL AS missing_person
FROM title_principals p LEFT JOIN title_basics b ON p.tconst = b.tconst
LEFT JOIN name_basics n ON p.nconst = n.nconst
WHERE b.tconst IS NULL OR n.nconst IS NULL
"""

ORPHAN_EPISODES_SQL = """
SELECT tconst, parent_tconst, season_number, episode_number FROM title_episode e
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = e.parent_tconst)
"""
