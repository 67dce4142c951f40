"""People and credits reports.

One person may hold a large share of all credits.  Reports that end per
person reduce the credits to one row per person (or per person and title)
before looking the person up, so that hot key travels as one row per task;
reports that keep every credit rely on adaptive execution to split the hot
partition of the person join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import character_list, distinct_list_items, list_items, normalized_name
from marquee.operators.joins import hot_list, split_hot_key_join
from marquee.operators.ranking import top_k_ranked
from marquee.sources.schemas import NULL_MARKER

# Credits that one task joins to their titles and counts.
CREDITS_PER_TASK = 1_000_000


def person_filmography(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Distinct (person, title, category) credits of catalogued people and titles."""
    credits = principals.select("nconst", "tconst", "category").distinct()
    titles = basics.select("tconst", "primary_title", "title_type", "start_year")
    named = split_hot_key_join(credits, names.select("nconst", "primary_name"), "nconst", hot=hot_list(principals, "nconst"))
    return (named.join(titles, "tconst")
            .select("nconst", "primary_name", "tconst", "primary_title", "title_type",
                    "start_year", "category"))


def most_credited_people(principals: DataFrame, names: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` catalogued people credited on the most distinct titles."""
    per_person = (principals.select("nconst", "tconst").distinct()
                  .groupBy("nconst").agg(F.count("*").alias("titles")))
    known = per_person.join(names.select("nconst", "primary_name"), "nconst")
    ranked = top_k_ranked(known, [F.col("titles").desc(), F.col("nconst").asc()], n)
    return ranked.select("rank", "nconst", "primary_name", "titles")


def director_rating_summary(principals: DataFrame, ratings: DataFrame, names: DataFrame,
                            min_titles: int = 5) -> DataFrame:
    """Rating summary of each director's distinct rated titles, for directors
    with at least ``min_titles`` of them."""
    directed = (principals.where(F.col("category") == "director")
                .select("nconst", "tconst").distinct().join(ratings, "tconst"))
    per_director = directed.groupBy("nconst").agg(
        F.count("*").alias("rated_titles"),
        F.avg("average_rating").alias("mean_rating"),
        F.try_divide(F.sum(F.col("average_rating") * F.col("num_votes")), F.sum("num_votes"))
        .alias("weighted_rating"),
        F.sum(F.col("num_votes").cast("long")).alias("votes"))
    return (per_director.where(F.col("rated_titles") >= min_titles)
            .join(names.select("nconst", "primary_name"), "nconst", "left")
            .select("nconst", "primary_name", "rated_titles", "mean_rating", "weighted_rating",
                    "votes"))


def career_span_per_person(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """First and last release year of each credited person's titles, and their number."""
    dated = basics.where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    credits = principals.select("nconst", "tconst").distinct().join(dated, "tconst")
    return credits.groupBy("nconst").agg(
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.count("*").alias("titles"))


def cast_size_by_title_type(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Distinct people per credited title, summarised per title type."""
    per_title = (principals.select("tconst", "nconst").distinct()
                 .groupBy("tconst").agg(F.count("*").alias("people")))
    return (per_title.join(basics.select("tconst", "title_type"), "tconst")
            .groupBy("title_type").agg(
                F.count("*").alias("titles"),
                F.avg("people").alias("mean_people"),
                F.max("people").alias("max_people")))


def credit_counts_rollup(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Credits and distinct people per (title type, category), with a subtotal
    per title type and a grand total.

    ``level`` is 2 for a (type, category) row, 1 for a type subtotal and 0
    for the grand total; it comes from the grouping itself, so a null type
    or category in the data is never taken for a subtotal.

    A person's credits become one row per (type, category) first, dealt into tasks of
    a steady size; every level is summed from these rows and no set of people is held.
    """
    tasks = principals.count() // CREDITS_PER_TASK + principals.sparkSession.sparkContext.defaultParallelism
    joined = principals.select("tconst", "nconst", "category").repartition(tasks, "tconst").join(
        basics.select("tconst", "title_type"), "tconst")
    counted = joined.groupBy("nconst", "title_type", "category").agg(F.count("*").alias("credits"))

    def summed(level: int, *keys: str) -> DataFrame:
        people = counted if level == 2 else counted.groupBy("nconst", *keys).agg(F.sum("credits").alias("credits"))
        given = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("title_type", "category")]
        # Without keys an empty table would still give a row.
        return (people.groupBy(F.lit(level).alias("level"), *keys).agg(F.sum("credits").alias("credits"), F.count("nconst").alias("people"))
                .select("level", *given, "credits", "people"))
    return summed(2, "title_type", "category").unionByName(summed(1, "title_type")).unionByName(summed(0))


def profession_counts(names: DataFrame) -> DataFrame:
    """People per single listed profession (each once per person)."""
    professions = names.select(
        "nconst", F.explode(distinct_list_items("primary_profession", (NULL_MARKER,))).alias("profession"))
    # Person keys are unique and each profession is kept once per person.
    return professions.groupBy("profession").agg(F.count("*").alias("people"))


def known_for_resolution(names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each person's known-for list as title keys, resolved against the titles."""
    refs = names.select("nconst", F.posexplode(list_items("known_for_titles", (NULL_MARKER,)))
                        .alias("pos", "tconst"))
    titles = basics.select("tconst", "primary_title", F.lit(True).alias("found"))
    return (refs.join(titles, "tconst", "left")
            .select("nconst", (F.col("pos") + 1).cast("int").alias("position"), "tconst",
                    F.coalesce("found", F.lit(False)).alias("resolved"), "primary_title"))


def namesake_people(names: DataFrame) -> DataFrame:
    """Normalised names carried by at least two distinct people, with their keys."""
    keyed = names.where(F.col("primary_name").isNotNull()).select(
        normalized_name("primary_name").alias("norm_name"), "nconst")
    return (keyed.groupBy("norm_name")
            .agg(F.count_distinct("nconst").alias("people"),
                 F.sort_array(F.collect_set("nconst")).alias("nconsts"))
            .where(F.col("people") >= 2))


def character_names(principals: DataFrame) -> DataFrame:
    """One row per character named in a credit's character list, with its position."""
    credits = principals.select("tconst", "ordering", "nconst", "characters").distinct()
    parsed = credits.select("tconst", "ordering", "nconst",
                            F.posexplode(character_list("characters")).alias("pos", "character"))
    return (parsed.where(F.col("character").isNotNull())
            .select("tconst", "ordering", "nconst", (F.col("pos") + 1).cast("int").alias("position"),
                    "character")
            .distinct())


def most_played_characters(principals: DataFrame, n: int = 100) -> DataFrame:
    """Normalised character names ranked by the distinct titles they appear in."""
    named = character_names(principals).select(
        normalized_name("character").alias("norm_character"), "tconst", "nconst")
    per_name = named.groupBy("norm_character").agg(
        F.count_distinct("tconst").alias("titles"),
        F.count_distinct("nconst").alias("people"))
    ranked = top_k_ranked(per_name, [F.col("titles").desc(), F.col("norm_character").asc()], n)
    return ranked.select("rank", "norm_character", "titles", "people")


def people_age_at_release(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each distinct credit's person age in the title's release year (negative ages kept)."""
    credits = principals.select("tconst", "nconst", "category").distinct()
    born = names.where(F.col("birth_year").isNotNull()).select("nconst", "birth_year")
    released = basics.where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    return (split_hot_key_join(credits, born, "nconst", hot=hot_list(principals, "nconst")).join(released, "tconst")
            .select("tconst", "nconst", "category", "start_year", "birth_year",
                    (F.col("start_year") - F.col("birth_year")).cast("int").alias("age")))


PERSON_FILMOGRAPHY_SQL = """
SELECT DISTINCT p.nconst, n.primary_name, p.tconst, b.primary_title, b.title_type, b.start_year, p.category
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst JOIN title_basics b ON p.tconst = b.tconst
"""

MOST_CREDITED_PEOPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY titles DESC, nconst) AS INT) AS rank, nconst, primary_name, titles
FROM (SELECT p.nconst, n.primary_name, count(DISTINCT p.tconst) AS titles
      FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst GROUP BY 1, 2)
ORDER BY rank LIMIT 100
"""

DIRECTOR_RATING_SUMMARY_SQL = """
SELECT d.nconst, n.primary_name, count(*) AS rated_titles, avg(r.average_rating) AS mean_rating,
       sum(r.average_rating * r.num_votes) / sum(r.num_votes) AS weighted_rating,
       sum(r.num_votes) AS votes
FROM (SELECT DISTINCT nconst, tconst FROM title_principals WHERE category = 'director') d
JOIN title_ratings r ON d.tconst = r.tconst LEFT JOIN name_basics n ON d.nconst = n.nconst
GROUP BY d.nconst, n.primary_name HAVING count(*) >= 5
"""

CAREER_SPAN_PER_PERSON_SQL = """
SELECT p.nconst, min(b.start_year) AS first_year, max(b.start_year) AS last_year,
       count(DISTINCT p.tconst) AS titles
FROM title_principals p JOIN title_basics b ON p.tconst = b.tconst
WHERE b.start_year IS NOT NULL GROUP BY p.nconst
"""

CAST_SIZE_BY_TITLE_TYPE_SQL = """
SELECT b.title_type, count(*) AS titles, avg(c.people) AS mean_people, max(c.people) AS max_people
FROM (SELECT tconst, count(DISTINCT nconst) AS people FROM title_principals GROUP BY tconst) c
JOIN title_basics b ON c.tconst = b.tconst GROUP BY b.title_type
"""

CREDIT_COUNTS_ROLLUP_SQL = """
SELECT CAST(2 - GROUPING(b.title_type) - GROUPING(p.category) AS INT) AS level, b.title_type, p.category,
       count(*) AS credits, count(DISTINCT p.nconst) AS people
FROM title_principals p JOIN title_basics b ON p.tconst = b.tconst
GROUP BY ROLLUP (b.title_type, p.category)
"""

PROFESSION_COUNTS_SQL = """
SELECT profession, count(DISTINCT nconst) AS people
FROM (SELECT nconst, unnest(string_split(primary_profession, ',')) AS profession
      FROM name_basics WHERE primary_profession <> '\\N')
GROUP BY profession
"""

KNOWN_FOR_RESOLUTION_SQL = """
SELECT k.nconst, CAST(k.position AS INT) AS position, k.tconst, b.tconst IS NOT NULL AS resolved,
       b.primary_title
FROM (SELECT nconst, unnest(string_split(known_for_titles, ',')) AS tconst,
             unnest(range(1, len(string_split(known_for_titles, ',')) + 1)) AS position
      FROM name_basics WHERE known_for_titles <> '\\N') k
LEFT JOIN title_basics b ON k.tconst = b.tconst
"""

PEOPLE_AGE_AT_RELEASE_SQL = """
SELECT DISTINCT p.tconst, p.nconst, p.category, b.start_year, n.birth_year,
       CAST(b.start_year - n.birth_year AS INT) AS age
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst JOIN title_basics b ON p.tconst = b.tconst
WHERE n.birth_year IS NOT NULL AND b.start_year IS NOT NULL
"""

CHARACTER_NAMES_SQL = """
SELECT DISTINCT tconst, ordering, nconst, CAST(position AS INT) AS position, character FROM (
  SELECT tconst, ordering, nconst,
         unnest(CAST(json(characters) AS VARCHAR[])) AS character,
         unnest(range(1, CAST(json_array_length(characters) AS BIGINT) + 1)) AS position
  FROM title_principals
  WHERE characters IS NOT NULL AND characters <> '\\N' AND json_valid(characters)
    AND json_type(characters) = 'ARRAY')
WHERE character IS NOT NULL
"""
