"""Report folders: writing a result once and reading it back.

A report is written as its own CSV folder named after the report.  Writing
fails when the folder exists, so an earlier result is never overwritten.
The rows returned are the folder read back with the report's column types,
so the written rows are exactly the rows the caller sees and the plan runs
once.  Reports whose row order is part of the result are sorted again on
read, by the same total order they were cut with.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from types import SimpleNamespace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import menu_reports
from marquee.sources.catalogue import Catalogue
from marquee.sources.csv_sink import read_csv, write_csv
from marquee.sources.files import delete, exists, is_complete, rename
from marquee.sources.schemas import DUMP_FILES, NULL_MARKER


def write_report(spark: SparkSession, df: DataFrame, path: str,
                 order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Write ``df`` to a new CSV folder at ``path`` and return it read back."""
    schema = df.schema
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    return back.orderBy(*order_by) if order_by else back


def run_menu_reports(spark: SparkSession, catalogue, out_root: str) -> DataFrame:
    """Write the eight menu reports to ``out_root/task1`` ... ``task8``.

    Each report is written to a staging folder and renamed into place only
    once complete, so a ``taskN`` folder is always whole.  A rerun after a
    stop skips every report whose folder is complete and writes the rest; it
    rewrites nothing, and fails at a folder that something else left unfinished.  Returns one row per report: its number,
    name and the rows its folder holds.
    """
    out_root = out_root.rstrip("/")
    rows = []
    for number, (name, build) in sorted(menu_reports.MENU.items()):
        final = f"{out_root}/task{number}"
        if exists(spark, final) and not is_complete(spark, final):
            raise FileExistsError(f"{final} is not a complete report; remove it to have it written")
        if not exists(spark, final):
            staging = f"{out_root}/_staging/task{number}-{uuid.uuid4().hex[:12]}"
            try:
                write_csv(build(catalogue), staging)
                if not rename(spark, staging, final) and not exists(spark, final):
                    raise OSError(f"could not move {staging} to {final}")
            finally:
                # What this run staged goes, whether it was moved or failed; the parent when empty.
                delete(spark, staging)
                delete(spark, f"{out_root}/_staging", only_if_empty=True)
        names = spark.read.option("header", True).csv(final).columns
        written = read_csv(spark, final, T.StructType([T.StructField(n, T.StringType()) for n in names])).count()
        rows.append((number, name, written))
    schema = T.StructType([T.StructField("report", T.IntegerType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def reports_from_dumps(spark: SparkSession, dumps: str, out_root: str, null_marker: str | None = None) -> DataFrame:
    """Run the eight menu reports on the tab-separated dumps in ``dumps``.

    Writes ``out_root/task1`` to ``task8`` and fails before writing anything if one of
    them exists.  Without a ``null_marker`` unknown values stay in text columns as the
    dumps spell them, and reports group by that text.  Returns one row per report: its
    number, name, the rows written and how many of them hold the text ``\\N``.

    Parsing text costs more than most reports.  What several reports or joins read is
    therefore parsed once and kept on the executors' disks until all are written.
    """
    out_root = out_root.rstrip("/")
    taken = [f"{out_root}/task{number}" for number in menu_reports.MENU if exists(spark, f"{out_root}/task{number}")]
    if taken:
        raise FileExistsError(f"already there: {', '.join(taken)}")
    catalogue, rows = Catalogue(spark, dumps, "tsv", null_marker=null_marker), []
    held = {name: part(getattr(catalogue, name)).persist(StorageLevel.DISK_ONLY)
            for name, part in menu_reports.MENU_PARTS.items()}
    tables = SimpleNamespace(**{name: held.get(name, getattr(catalogue, name)) for name in DUMP_FILES})
    try:
        for number, (name, build) in sorted(menu_reports.MENU.items()):
            report, counts = build(tables), Observation()
            texts = [f.name for f in report.schema if isinstance(f.dataType, T.StringType)]
            marked = F.greatest(*[F.coalesce(F.col(c) == NULL_MARKER, F.lit(False)) for c in texts], F.lit(False))
            counted = report.observe(counts, F.count(F.lit(1)).alias("rows"), F.count(F.when(marked, 1)).alias("marked"))
            write_report(spark, counted, f"{out_root}/task{number}")
            rows.append((number, name, counts.get["rows"], counts.get["marked"]))
    finally:
        for table in held.values():
            table.unpersist()
    return spark.createDataFrame(rows, "report int, name string, row_count long, marker_rows long")
