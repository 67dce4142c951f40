"""Loading raw catalogue tables into typed, clean tables.

Rules shared by every table: read with the declared schema (never
inferred); in every string column the null marker ``\\N`` becomes null;
identical repeated rows are kept once; rows missing a key column, and rows
that do not fit the declared types, go to a quarantine table with a reason.
Nothing else changes: no trimming, case folding or Unicode normalisation.

The clean and quarantine tables are published as new numbered versions, so
a reader sees either the previous load or the new one, never a mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import versioned
from marquee.sources.catalogue import read_tsv_dump
from marquee.sources.schemas import KEYS, NULL_MARKER, SCHEMAS

# Column used for the raw text of rows a text reader could not parse.
CORRUPT_COLUMN = "_unreadable"

# Extra text values that mean "unknown" in particular columns.
EXTRA_NULL_TEXT = {("title_basics", "genres"): ("null",)}


def _clean_column(table: str, field: T.StructField) -> Column:
    c = F.col(field.name)
    if not isinstance(field.dataType, T.StringType):
        return c
    markers = (NULL_MARKER, *EXTRA_NULL_TEXT.get((table, field.name), ()))
    return F.when(~c.isin(*markers), c).alias(field.name)


def split_clean(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows of ``table`` into (clean rows, quarantined rows with a reason).

    ``raw`` has the declared columns, plus ``CORRUPT_COLUMN`` when it came
    from a text reader that records unparsable lines.
    """
    schema = SCHEMAS[table]
    unreadable = (F.col(CORRUPT_COLUMN).isNotNull() if CORRUPT_COLUMN in raw.columns
                  else F.lit(False))
    cleaned = raw.select(*[_clean_column(table, f) for f in schema.fields],
                         unreadable.alias("_bad_types"))
    missing_key = F.lit(False)
    for key in KEYS[table]:
        missing_key = missing_key | F.col(key).isNull()
    reason = (F.when(F.col("_bad_types"), "does not fit the declared types")
              .when(missing_key, "missing key"))
    flagged = cleaned.withColumn("reason", reason)
    clean = flagged.where(F.col("reason").isNull()).select(*schema.fieldNames()).distinct()
    quarantine = flagged.where(F.col("reason").isNotNull()).select(*schema.fieldNames(), "reason")
    return clean, quarantine


def read_raw_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw tab-separated dump with unparsable lines kept in ``CORRUPT_COLUMN``.

    Quoting is off and the null marker stays text here; ``split_clean``
    applies the marker rule to string columns.
    """
    raw = read_tsv_dump(spark, path, table, dialect="clean", null_marker=NULL_MARKER,
                        corrupt_column=CORRUPT_COLUMN)
    return raw


def ingest_table(spark: SparkSession, raw: DataFrame, table: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish the clean and quarantine tables of ``raw`` under ``out_dir`` and
    return them as read back from their new versions."""
    clean, quarantine = split_clean(raw, table)
    clean_dir, quarantine_dir = f"{out_dir}/clean", f"{out_dir}/quarantine"
    versioned.publish(spark, clean, clean_dir)
    versioned.publish(spark, quarantine, quarantine_dir)
    q_schema = T.StructType(SCHEMAS[table].fields + [T.StructField("reason", T.StringType())])
    return (versioned.read_current(spark, clean_dir, SCHEMAS[table]),
            versioned.read_current(spark, quarantine_dir, q_schema))


def _clean_sql(table: str, extra: dict[str, tuple[str, ...]] | None = None) -> str:
    cols = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.StringType):
            markers = ", ".join(f"'{m}'" for m in (NULL_MARKER, *(extra or {}).get(f.name, ())))
            cols.append(f"CASE WHEN {f.name} IN ({markers}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    keys = " AND ".join(f"{k} IS NOT NULL" for k in KEYS[table])
    return f"SELECT DISTINCT * FROM (SELECT {', '.join(cols)} FROM {table}) WHERE {keys}"


INGEST_TITLE_BASICS_SQL = _clean_sql("title_basics", {"genres": ("null",)})
INGEST_TITLE_AKAS_SQL = _clean_sql("title_akas")
INGEST_NAME_BASICS_SQL = _clean_sql("name_basics")
INGEST_TITLE_PRINCIPALS_SQL = _clean_sql("title_principals")
INGEST_TITLE_EPISODE_SQL = _clean_sql("title_episode")
INGEST_TITLE_RATINGS_SQL = _clean_sql("title_ratings")
