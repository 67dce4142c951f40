"""Writing results as CSV folders that read back unchanged.

Spark's CSV defaults lose information: no header, leading and trailing
white space trimmed, and null written like the empty string.  The options
here keep every value: a header line, no trimming, quotes escaped by
doubling, and an explicit empty-quoted string so that null and ``""``
stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer and reader options that make a CSV folder round-trip exactly.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as a CSV folder at ``path``.

    The default mode fails without writing when the folder already exists.
    Each task writes its own part file; nothing funnels the rows into one
    task.
    """
    opts = {**ROUND_TRIP_OPTIONS, **options}
    opts.pop("multiLine", None)
    df.write.mode(mode).options(**opts).csv(path)


# Spark's reader turns a quoted empty field into its ``emptyValue`` and then
# compares that with ``nullValue``, so with both empty, "" and null collapse.
# Quoted empty fields are therefore read as a NUL character, which text data
# does not hold, and mapped back to the empty string in string columns.
_EMPTY_ON_READ = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the given column types."""
    from pyspark.sql import functions as F

    opts = {**ROUND_TRIP_OPTIONS, **options, "emptyValue": _EMPTY_ON_READ}
    raw = spark.read.options(**opts).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_ON_READ, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
