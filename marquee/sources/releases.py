"""Sets of tables that readers switch to as a whole.

A home folder holds one folder per release, ``<home>/release-<id>``, with every
table of the set in it.  Which release counts is a table of its own,
``<home>/current``, that gets a new version only after all tables are complete.
So readers see all old or all new tables, whatever fails in between.  One writer at
a time is expected; old releases stay until whoever runs the catalogue removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from marquee.sources import versioned
from marquee.sources.files import delete

POINTER = T.StructType([T.StructField("release", T.StringType())])


@contextmanager
def new_release(spark: SparkSession, home: str) -> Iterator[str]:
    """A new folder to write tables into, which becomes the current release at the end.

    If a table fails, the folder is removed and the current release stays.
    """
    home, name = home.rstrip("/"), f"release-{uuid.uuid4().hex[:12]}"
    try:
        yield f"{home}/{name}"
    except BaseException:
        delete(spark, f"{home}/{name}")
        raise
    versioned.publish(spark, spark.createDataFrame([(name,)], POINTER).coalesce(1), f"{home}/current")


def current_release(spark: SparkSession, home: str) -> str:
    """The folder of the current release of ``home``."""
    home = home.rstrip("/")
    row = versioned.read_current(spark, f"{home}/current", POINTER).first()
    if row is None:
        raise FileNotFoundError(f"no complete release in {home}")
    return f"{home}/{row.release}"
