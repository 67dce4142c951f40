"""Declared column types of the catalogue tables.

Columns bind by position in the tab-separated dumps, so the order here is
the order of the dump files.  Every column is nullable: a file read cannot
enforce anything else, and the quality reports are where missing keys show.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TITLE_BASICS = _schema(
    ("tconst", S), ("title_type", S), ("primary_title", S), ("original_title", S),
    ("is_adult", I), ("start_year", I), ("end_year", I), ("runtime_minutes", I),
    ("genres", S))

TITLE_AKAS = _schema(
    ("title_id", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
    ("types", S), ("attributes", S), ("is_original_title", I))

NAME_BASICS = _schema(
    ("nconst", S), ("primary_name", S), ("birth_year", I), ("death_year", I),
    ("primary_profession", S), ("known_for_titles", S))

TITLE_PRINCIPALS = _schema(
    ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
    ("characters", S))

TITLE_EPISODE = _schema(
    ("tconst", S), ("parent_tconst", S), ("season_number", I), ("episode_number", I))

TITLE_RATINGS = _schema(("tconst", S), ("average_rating", D), ("num_votes", I))

RATING_FEED = _schema(
    ("tconst", S), ("average_rating", D), ("num_votes", I), ("as_of", T.DateType()),
    ("loaded_at", T.TimestampType()))

AKA_RELEASES = _schema(("title_id", S), ("ordering", I), ("released_on", T.DateType()))

# Table name -> declared schema.
SCHEMAS: dict[str, T.StructType] = {
    "title_basics": TITLE_BASICS,
    "title_akas": TITLE_AKAS,
    "name_basics": NAME_BASICS,
    "title_principals": TITLE_PRINCIPALS,
    "title_episode": TITLE_EPISODE,
    "title_ratings": TITLE_RATINGS,
    "rating_feed": RATING_FEED,
    "aka_releases": AKA_RELEASES,
}

# Key columns per table: rows missing any of them cannot be loaded.
KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_akas": ("title_id", "ordering"),
    "name_basics": ("nconst",),
    "title_principals": ("tconst", "ordering", "nconst"),
    "title_episode": ("tconst",),
    "title_ratings": ("tconst",),
    "rating_feed": ("tconst", "as_of", "loaded_at"),
    "aka_releases": ("title_id", "ordering"),
}

# File names of the tab-separated dumps as they are published.
DUMP_FILES: dict[str, str] = {
    "title_basics": "title.basics.tsv",
    "title_akas": "title.akas.tsv",
    "name_basics": "name.basics.tsv",
    "title_principals": "title.principals.tsv",
    "title_episode": "title.episode.tsv",
    "title_ratings": "title.ratings.tsv",
}

# The dumps' marker for an unknown value.
NULL_MARKER = "\\N"


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, e.g. ``tconst STRING, num_votes INT``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
