"""Localised-name reports: regions, languages and title search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE_CLASS, contains_word, folded, is_ascii
from marquee.plans.described_reports import known_regions

# Languages that get their own column in the region-language matrix.
MATRIX_LANGUAGES = ("en", "fr", "de", "es", "ja", "uk", "ru")


def title_counts_by_region(akas: DataFrame) -> DataFrame:
    """Localised-name rows and distinct titles per known region."""
    return known_regions(akas).groupBy("region").agg(
        F.count("*").alias("aka_rows"),
        F.count_distinct("title_id").alias("titles"))


def localisation_coverage(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """For every title: distinct regions and languages of its localised names, and
    their number; titles without localised names get zeros."""
    region = F.col("region")
    per_title = akas.groupBy(F.col("title_id").alias("tconst")).agg(
        F.count_distinct(F.when(region != "\\N", region)).alias("regions"),
        F.count_distinct("language").alias("languages"),
        F.count("*").alias("names"))
    zero = F.lit(0).cast("long")
    return (basics.select("tconst").join(per_title, "tconst", "left")
            .select("tconst", F.coalesce("regions", zero).alias("regions"),
                    F.coalesce("languages", zero).alias("languages"),
                    F.coalesce("names", zero).alias("names")))


def region_language_matrix(akas: DataFrame, languages: tuple[str, ...] = MATRIX_LANGUAGES) -> DataFrame:
    """Distinct titles per region and language, one column per listed language,
    plus ``other_language`` and ``no_language``.

    Each localised name is mapped to its column first; the distinct
    (region, title, column) triples are then pivoted with the column list
    given, so Spark needs no pass to discover the columns.
    """
    lang = F.col("language")
    column = (F.when(lang.isNull(), "no_language")
              .when(lang.isin(*languages), lang)
              .otherwise("other_language"))
    triples = known_regions(akas).select("region", "title_id", column.alias("bucket")).distinct()
    buckets = [*languages, "other_language", "no_language"]
    pivoted = triples.groupBy("region").pivot("bucket", buckets).agg(F.count(F.lit(1)))
    return pivoted.select("region", *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b)
                                      for b in buckets])


def title_names(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Distinct (title key, name) over primary, original and localised names."""
    return (basics.select("tconst", F.col("primary_title").alias("name"))
            .unionByName(basics.select("tconst", F.col("original_title").alias("name")))
            .unionByName(akas.select(F.col("title_id").alias("tconst"), F.col("title").alias("name")))
            .where(F.col("name").isNotNull())
            .distinct())


def title_word_search(basics: DataFrame, akas: DataFrame, word: str = "live") -> DataFrame:
    """Titles with a name that contains ``word`` as a whole word, ignoring case.

    Names and the word are compared after Unicode NFKC normalisation and
    lower-casing; words are maximal runs of letters and digits.
    """
    import unicodedata

    wanted = unicodedata.normalize("NFKC", word).lower()
    names = title_names(basics, akas)
    # An ASCII name can only match if its lower-cased text contains the word.
    candidates = names.where(~is_ascii("name") | F.lower("name").contains(wanted))
    return candidates.where(contains_word(folded("name"), wanted)).select("tconst", "name")


def original_title_mismatch(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Titles whose original-title localised row disagrees with the title table.

    Values are compared after trimming white space at both ends; a missing
    original title always disagrees.
    """
    def trimmed(c: str):
        return F.regexp_replace(F.col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")

    originals = (akas.where(F.col("is_original_title") == 1)
                 .select(F.col("title_id").alias("tconst"), F.col("title").alias("aka_title")))
    joined = originals.join(basics.select("tconst", "original_title"), "tconst")
    differs = F.col("original_title").isNull() | (trimmed("original_title") != trimmed("aka_title"))
    return joined.where(differs).select("tconst", "original_title", "aka_title").distinct()


def region_first_release(akas: DataFrame) -> DataFrame:
    """Per title, the region of its first localised name with a known region.

    "First" is the smallest ordering (ties: the smaller region); the
    original-title row usually has no region, so this is the first market
    the title was listed for.  Also the number of distinct known regions.
    """
    first = F.min(F.struct("ordering", "region")).alias("first")
    per_title = known_regions(akas).groupBy(F.col("title_id").alias("tconst")).agg(
        first, F.count_distinct("region").alias("regions"))
    return per_title.select("tconst", F.col("first.region").alias("first_region"), "regions")


def title_release_gaps(basics: DataFrame, akas: DataFrame, releases: DataFrame) -> DataFrame:
    """Per title and region, the years from the title's release to its first localised name there.

    Only names with a known region and date count; a name dated before the title's
    own release gives a negative gap.
    """
    dated = (releases.where(F.col("released_on").isNotNull()).groupBy("title_id", "ordering")
             .agg(F.min("released_on").alias("released_on")))
    first = (known_regions(akas).select("title_id", "ordering", "region").join(dated, ["title_id", "ordering"])
             .groupBy(F.col("title_id").alias("tconst"), "region").agg(F.min("released_on").alias("first_release")))
    years = basics.where(F.col("start_year").isNotNull()).select("tconst", "start_year").distinct()
    return first.join(years, "tconst").select(
        "tconst", "region", "first_release", (F.year("first_release") - F.col("start_year")).alias("gap_years"))


REGION_FIRST_RELEASE_SQL = """
SELECT title_id AS tconst, arg_min(region, (ordering, region)) AS first_region,
       count(DISTINCT region) AS regions
FROM title_akas WHERE region IS NOT NULL AND region <> '\\N' GROUP BY title_id
"""

TITLE_COUNTS_BY_REGION_SQL = """
SELECT region, count(*) AS aka_rows, count(DISTINCT title_id) AS titles FROM title_akas
WHERE region IS NOT NULL AND region <> '\\N' GROUP BY region
"""

LOCALISATION_COVERAGE_SQL = """
SELECT b.tconst, coalesce(a.regions, 0) AS regions, coalesce(a.languages, 0) AS languages,
       coalesce(a.names, 0) AS names
FROM title_basics b LEFT JOIN (
  SELECT title_id, count(DISTINCT CASE WHEN region <> '\\N' THEN region END) AS regions,
         count(DISTINCT language) AS languages, count(*) AS names
  FROM title_akas GROUP BY title_id) a ON b.tconst = a.title_id
"""

REGION_LANGUAGE_MATRIX_SQL = """
SELECT region,
  count(DISTINCT title_id) FILTER (WHERE language = 'en') AS en,
  count(DISTINCT title_id) FILTER (WHERE language = 'fr') AS fr,
  count(DISTINCT title_id) FILTER (WHERE language = 'de') AS de,
  count(DISTINCT title_id) FILTER (WHERE language = 'es') AS es,
  count(DISTINCT title_id) FILTER (WHERE language = 'ja') AS ja,
  count(DISTINCT title_id) FILTER (WHERE language = 'uk') AS uk,
  count(DISTINCT title_id) FILTER (WHERE language = 'ru') AS ru,
  count(DISTINCT title_id) FILTER (WHERE language NOT IN ('en','fr','de','es','ja','uk','ru'))
    AS other_language,
  count(DISTINCT title_id) FILTER (WHERE language IS NULL) AS no_language
FROM title_akas WHERE region IS NOT NULL AND region <> '\\N' GROUP BY region
"""

ORIGINAL_TITLE_MISMATCH_SQL = """
SELECT DISTINCT b.tconst, b.original_title, a.title AS aka_title
FROM title_akas a JOIN title_basics b ON a.title_id = b.tconst
WHERE a.is_original_title = 1
  AND (b.original_title IS NULL
       OR regexp_replace(b.original_title, '^[ \\t\\n\\r\\x0B\\x0C]+|[ \\t\\n\\r\\x0B\\x0C]+$', '', 'g')
          <> regexp_replace(a.title, '^[ \\t\\n\\r\\x0B\\x0C]+|[ \\t\\n\\r\\x0B\\x0C]+$', '', 'g'))
"""

TITLE_RELEASE_GAPS_SQL = """
SELECT b.tconst, a.region, min(r.released_on) AS first_release,
  CAST(year(min(r.released_on)) - b.start_year AS INTEGER) AS gap_years
FROM title_akas a JOIN aka_releases r ON a.title_id = r.title_id AND a.ordering = r.ordering
JOIN title_basics b ON b.tconst = a.title_id
WHERE a.region <> '\\N' AND r.released_on IS NOT NULL AND b.start_year IS NOT NULL
GROUP BY b.tconst, a.region, b.start_year
"""
