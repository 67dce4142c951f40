"""The catalogue as relational tables: lists become link tables, and every reference finds its row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import UNKNOWN_LIST_TEXT, list_items, null_if_marker
from marquee.plans.people import CHARACTER_NAMES_SQL, character_names
from marquee.sources.catalogue import table_path
from marquee.sources.releases import new_release
from marquee.sources.schemas import NULL_MARKER

RELATIONAL = ("title_basics", "title_akas", "name_basics", "title_principals", "title_episode", "title_ratings")
# Columns of the written tables that refer to a title or to a person.
TITLE_KEYS = (("names", "title_id"), ("credits", "tconst"), ("episodes", "tconst"), ("episodes", "parent_tconst"),
              ("ratings", "tconst"), ("known_for", "tconst"))
PERSON_KEYS = (("credits", "nconst"),)


def _without_markers(df: DataFrame) -> DataFrame:
    return df.select(*[null_if_marker(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema])


def _links(df: DataFrame, key: str, column: str, name: str, unknown: tuple[str, ...] = (NULL_MARKER,)) -> DataFrame:
    """(key, name): one row per element of the list text in ``column``, but for empty ones."""
    return df.select(key, F.explode(list_items(column, unknown)).alias(name)).where(F.col(name) != "")


def relational_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten tables of distinct rows, from the catalogue's six, before missing titles and people are added."""
    t = {name: _without_markers(raw[name]) for name in RELATIONAL}
    tables = {
        "titles": t["title_basics"].drop("genres"),
        "people": t["name_basics"].drop("primary_profession", "known_for_titles"),
        "names": t["title_akas"],
        "credits": t["title_principals"].drop("characters"),
        "episodes": t["title_episode"],
        "ratings": t["title_ratings"],
        "title_genres": _links(t["title_basics"], "tconst", "genres", "genre", UNKNOWN_LIST_TEXT),
        "person_professions": _links(t["name_basics"], "nconst", "primary_profession", "profession"),
        "known_for": _links(t["name_basics"], "nconst", "known_for_titles", "tconst"),
        "credit_characters": character_names(t["title_principals"]).where("character != ''").drop("position"),
    }
    return {name: table.distinct() for name, table in tables.items()}


def relational_catalogue(spark: SparkSession, raw: Mapping[str, DataFrame], home: str) -> DataFrame:
    """Write the ten tables as the current release in ``home``; returns their row counts.

    A title or person that any table refers to but the catalogue lacks is added with its
    key alone; ``added_keys`` counts these.  Readers see the new tables once all are
    complete.
    """
    with new_release(spark, home) as folder:
        tables = relational_tables(raw)

        def written(name: str) -> DataFrame:
            return spark.read.schema(tables[name].schema).parquet(table_path(folder, name))

        for name, table in tables.items():
            table.write.parquet(table_path(folder, name))
        added = dict.fromkeys(tables, 0)
        for name, key, references in (("titles", "tconst", TITLE_KEYS), ("people", "nconst", PERSON_KEYS)):
            there = written(name)
            before = there.count()
            used = reduce(DataFrame.union, [written(table).select(F.col(column).alias(key)) for table, column in references])
            missing = used.where(F.col(key).isNotNull()).distinct().join(there, key, "left_anti")
            missing.select(*[key if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in there.schema]).write.mode(
                "append").parquet(table_path(folder, name))
            added[name] = written(name).count() - before
        report = spark.createDataFrame([(name, written(name).count(), added[name]) for name in tables],
                                       "table_name string, row_count long, added_keys long")
        report.coalesce(1).write.parquet(f"{folder}/report")
    return spark.read.schema(report.schema).parquet(f"{folder}/report")


def _distinct_sql(columns: str, table: str) -> str:
    return f"SELECT DISTINCT nullif(CAST(COLUMNS({columns}) AS VARCHAR), '\\N') FROM {table}"


def _links_sql(key: str, column: str, table: str, unknown: str = "'\\N'") -> str:
    return (f"SELECT DISTINCT * FROM (SELECT {key}, unnest(string_split({column}, ',')) AS item FROM {table} "
            f"WHERE {column} NOT IN ({unknown})) WHERE item <> ''")


_TABLES_SQL = {
    "titles": _distinct_sql("* EXCLUDE (genres)", "title_basics"),
    "people": _distinct_sql("* EXCLUDE (primary_profession, known_for_titles)", "name_basics"),
    "names": _distinct_sql("*", "title_akas"), "credits": _distinct_sql("* EXCLUDE (characters)", "title_principals"),
    "episodes": _distinct_sql("*", "title_episode"), "ratings": _distinct_sql("*", "title_ratings"),
    "title_genres": _links_sql("tconst", "genres", "title_basics", "'\\N', 'null'"),
    "person_professions": _links_sql("nconst", "primary_profession", "name_basics"),
    "known_for": _links_sql("nconst", "known_for_titles", "name_basics"),
    "credit_characters": f"SELECT DISTINCT tconst, ordering, nconst, character FROM ({CHARACTER_NAMES_SQL}) WHERE character <> ''"}

RELATIONAL_CATALOGUE_SQL = f"""
WITH title_keys AS (SELECT title_id AS k FROM title_akas UNION SELECT tconst FROM title_principals UNION SELECT tconst FROM title_episode
  UNION SELECT parent_tconst FROM title_episode UNION SELECT tconst FROM title_ratings UNION SELECT item FROM ({_TABLES_SQL['known_for']})),
a AS (SELECT 'titles' AS table_name, count(*) AS added FROM title_keys WHERE k <> '\\N' AND k NOT IN (SELECT tconst FROM title_basics)
  UNION ALL SELECT 'people', count(DISTINCT nconst) FROM title_principals
  WHERE nconst <> '\\N' AND nconst NOT IN (SELECT nconst FROM name_basics)),
r AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n FROM ({sql})" for name, sql in _TABLES_SQL.items())})
SELECT r.table_name, n + coalesce(added, 0) AS row_count, coalesce(added, 0) AS added_keys FROM r LEFT JOIN a ON r.table_name = a.table_name
"""
