"""Finding the catalogue's titles in lists that give only names and years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalized_name
from marquee.operators.joins import split_hot_key_join


def link_titles(entries: DataFrame, basics: DataFrame, akas: DataFrame, ratings: DataFrame, year_band: int = 1) -> DataFrame:
    """The best title for every entry (entry_id, name, year) of a list.

    A title is a candidate if it started at most ``year_band`` years from the entry's
    year and its primary, original or any localised name equals the entry's; case,
    padding and runs of white space don't matter.  The one nearest in time wins, then
    the one with most votes, then the smallest key.  Returns entry_id, the number of
    ``candidates`` and ``tconst``, null if there is none; an entry without name or year
    has none either.

    Titles and entries never meet one by one: titles are reduced to a single row for
    every name and year that an entry could ask for, however many bear the name.
    """
    started = basics.where("start_year is not null").select("tconst", "start_year").distinct()
    names = (basics.select("tconst", F.explode(F.array("primary_title", "original_title")).alias("name"))
             .unionByName(akas.select(F.col("title_id").alias("tconst"), F.col("title").alias("name")))
             .where("name is not null").distinct())
    votes = ratings.groupBy("tconst").agg(F.max("num_votes").alias("votes"))
    years = F.sequence(F.col("start_year") - year_band, F.col("start_year") + year_band)
    known = (started.join(votes, "tconst", "left").join(names, "tconst")
             .select("tconst", "start_year", "votes", normalized_name("name").alias("name"), F.explode(years).alias("year")))
    best = F.min(F.struct(F.abs(F.col("start_year") - F.col("year")), -F.coalesce("votes", F.lit(0)), F.col("tconst").alias("tconst")))
    index = (known.groupBy(_key("name", "year")).agg(F.count_distinct("tconst").alias("candidates"), best.alias("best"))
             .select("name_year", "candidates", "best.tconst"))
    asked = entries.select("entry_id", _key(normalized_name("name"), "year"))
    return (split_hot_key_join(asked, index, "name_year", how="left")
            .select("entry_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "tconst"))


def _key(name, year):
    """Name and year as one text; null if either is."""
    return F.concat(F.col(year).cast("string"), F.lit(" "), name).alias("name_year")
