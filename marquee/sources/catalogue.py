"""Reading the catalogue tables with their declared types.

Tables are read with an explicit schema, never inferred.  With Parquet the
declared schema also becomes the read schema, so a report that needs two
columns reads two columns, and filters on plain columns reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import DUMP_FILES, NULL_MARKER, SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root``."""
    if fmt == "tsv":
        return f"{root.rstrip('/')}/{DUMP_FILES[name]}"
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               dialect: str = "clean", null_marker: str | None = NULL_MARKER) -> DataFrame:
    """Read catalogue table ``name`` stored under ``root`` with its declared types.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` file or folder per table)
    or ``tsv`` (the dumps, read as ``read_tsv_dump`` does with ``dialect`` and
    ``null_marker``).
    """
    if fmt == "tsv":
        return read_tsv_dump(spark, table_path(root, name, "tsv"), name, dialect, null_marker)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


def read_tsv_dump(spark: SparkSession, path: str, name: str, dialect: str = "clean",
                  null_marker: str | None = NULL_MARKER, mode: str = "PERMISSIVE",
                  corrupt_column: str | None = None) -> DataFrame:
    """Read a tab-separated dump with one header line and the declared schema.

    ``raw`` keeps Spark's CSV defaults: quotes are honoured, and the null
    marker survives as text in string columns.  ``clean`` turns quoting off
    (the dumps never quote, and a stray quote would otherwise swallow the
    rest of its line) and reads ``null_marker`` as null; without a marker
    (None) it stays as text in string columns and is null in the others.

    With ``corrupt_column`` set, a string column of that name is added that
    holds the raw line of every row that does not fit the declared types.
    """
    schema = SCHEMAS[name]
    reader = spark.read.option("header", True).option("sep", "\t").option("mode", mode)
    if dialect == "clean":
        reader = reader.option("quote", "")
        if null_marker is not None:
            reader = reader.option("nullValue", null_marker)
    elif dialect != "raw":
        raise ValueError(f"unknown dialect {dialect!r}")
    if corrupt_column:
        from pyspark.sql import types as T

        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


class Catalogue:
    """The catalogue tables under one root folder, read lazily by name.

    ``dialect`` and ``null_marker`` apply to ``fmt="tsv"``: with ``raw``, text
    columns keep the null marker as a value, and reports group by it.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 dialect: str = "clean", null_marker: str | None = NULL_MARKER):
        self.spark, self.root, self.fmt = spark, root, fmt
        self.dialect, self.null_marker = dialect, null_marker

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt, self.dialect, self.null_marker)

    @cached_property
    def title_basics(self) -> DataFrame:
        return self.table("title_basics")

    @cached_property
    def title_akas(self) -> DataFrame:
        return self.table("title_akas")

    @cached_property
    def name_basics(self) -> DataFrame:
        return self.table("name_basics")

    @cached_property
    def title_principals(self) -> DataFrame:
        return self.table("title_principals")

    @cached_property
    def title_episode(self) -> DataFrame:
        return self.table("title_episode")

    @cached_property
    def title_ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @cached_property
    def rating_feed(self) -> DataFrame:
        return self.table("rating_feed")

    @cached_property
    def aka_releases(self) -> DataFrame:
        return self.table("aka_releases")
