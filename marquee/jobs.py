"""Runnable reports: one ``run_<report>(spark, root)`` per report.

Each reads the catalogue tables stored under ``root`` with their declared
column types and returns the report as a DataFrame.  The menu reports and
their described versions also write their result as a CSV folder and return
that folder read back.  It is ``out``, which must not exist yet, or else a new
folder named after the report in the shared working folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import (approximate, collaboration, documents, feed, ingest, learning, localisation, merging, people,
                           quality, refresh, region_catalogues, relational, report_files, series, suggestions, titles)
from marquee.plans import building_blocks as blocks
from marquee.plans import described_reports as described
from marquee.plans import menu_reports as menu
from marquee.plans.report_files import write_report
from marquee.session import new_run_dir
from marquee.sources.catalogue import Catalogue
from marquee.streaming import feed_streams as streams


def _written(spark: SparkSession, name: str, df: DataFrame, out: str | None, order_by=None) -> DataFrame:
    return write_report(spark, df, out or f"{new_run_dir(spark, 'reports')}/{name}", order_by)


# Menu reports as computed by the menu.

def run_titles_in_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, "titles_in_region", menu.titles_in_region(Catalogue(spark, root).title_akas), out)


def run_people_born_between(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, "people_born_between",
                    menu.people_born_between(Catalogue(spark, root).name_basics), out)


def run_long_movies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, "long_movies", menu.long_movies(Catalogue(spark, root).title_basics), out)


def run_actor_roles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "actor_roles",
                    menu.actor_roles(c.title_principals, c.name_basics, c.title_basics), out)


def run_smallest_regions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, "smallest_regions", menu.smallest_regions(Catalogue(spark, root).title_akas), out,
                    [F.col("count").desc(), F.col("region").asc_nulls_first()])


def run_highest_episode_numbers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "highest_episode_numbers",
                    menu.highest_episode_numbers(c.title_basics, c.title_episode), out)


def run_top_rated_by_decade_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "top_rated_by_decade_index",
                    menu.top_rated_by_decade_index(c.title_basics, c.title_ratings), out)


def run_top_rated_by_genre_string(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "top_rated_by_genre_string",
                    menu.top_rated_by_genre_string(c.title_basics, c.title_ratings), out)


def run_rank_all_by_genre_string(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return menu.rank_all_by_genre_string(c.title_basics, c.title_ratings)


def run_decade_index_of_titles(spark: SparkSession, root: str) -> DataFrame:
    return menu.decade_index_of_titles(Catalogue(spark, root).title_basics)


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return menu.titles_in_region_preview(Catalogue(spark, root).title_akas)


# Menu reports as described by the menu text.

def run_titles_in_language(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, "titles_in_language",
                    described.titles_in_language(Catalogue(spark, root).title_akas), out)


def run_character_roles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "character_roles",
                    described.character_roles(c.title_principals, c.name_basics, c.title_basics), out)


def run_adult_titles_by_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "adult_titles_by_region",
                    described.adult_titles_by_region(c.title_akas, c.title_basics), out,
                    [F.col("adult_titles").desc(), F.col("region").asc()])


def run_series_episode_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "series_episode_counts",
                    described.series_episode_counts(c.title_episode, c.title_basics), out,
                    [F.col("episodes").desc(), F.col("tconst").asc()])


def run_popular_by_decade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "popular_by_decade",
                    described.popular_by_decade(c.title_basics, c.title_ratings), out)


def run_popular_by_genre(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "popular_by_genre",
                    described.popular_by_genre(c.title_basics, c.title_ratings), out)


# Title, genre and rating statistics.


def run_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return titles.rated_titles(c.title_basics, c.title_ratings)


def run_titles_per_type_and_year(spark: SparkSession, root: str) -> DataFrame:
    return titles.titles_per_type_and_year(Catalogue(spark, root).title_basics)


def run_genre_statistics(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return titles.genre_statistics(c.title_basics, c.title_ratings)


def run_genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return titles.genre_pair_counts(Catalogue(spark, root).title_basics)


def run_runtime_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    return titles.runtime_stats_by_type(Catalogue(spark, root).title_basics)


def run_adult_share_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return titles.adult_share_by_genre(Catalogue(spark, root).title_basics)


def run_decade_genre_share(spark: SparkSession, root: str) -> DataFrame:
    return titles.decade_genre_share(Catalogue(spark, root).title_basics)


def run_weighted_top_titles(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return titles.weighted_top_titles(c.title_basics, c.title_ratings)


def run_vote_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return titles.vote_count_histogram(Catalogue(spark, root).title_ratings)


# Series and episodes.

def run_season_episode_counts(spark: SparkSession, root: str) -> DataFrame:
    return series.season_episode_counts(Catalogue(spark, root).title_episode)


def run_series_summary(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return series.series_summary(c.title_episode, c.title_basics, c.title_ratings)


def run_episode_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.episode_number_gaps(Catalogue(spark, root).title_episode)


def run_best_episode_per_series(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return series.best_episode_per_series(c.title_episode, c.title_ratings, c.title_basics)


def run_season_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return series.season_rating_trend(c.title_episode, c.title_ratings)


def run_series_episode_guide(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return series.series_episode_guide(c.title_episode, c.title_basics)


# People and credits.

def run_person_filmography(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.person_filmography(c.title_principals, c.name_basics, c.title_basics)


def run_most_credited_people(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.most_credited_people(c.title_principals, c.name_basics)


def run_director_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.director_rating_summary(c.title_principals, c.title_ratings, c.name_basics)


def run_career_span_per_person(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.career_span_per_person(c.title_principals, c.title_basics)


def run_cast_size_by_title_type(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.cast_size_by_title_type(c.title_principals, c.title_basics)


def run_credit_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.credit_counts_rollup(c.title_principals, c.title_basics)


def run_profession_counts(spark: SparkSession, root: str) -> DataFrame:
    return people.profession_counts(Catalogue(spark, root).name_basics)


def run_known_for_resolution(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.known_for_resolution(c.name_basics, c.title_basics)


def run_namesake_people(spark: SparkSession, root: str) -> DataFrame:
    return people.namesake_people(Catalogue(spark, root).name_basics)


def run_character_names(spark: SparkSession, root: str) -> DataFrame:
    return people.character_names(Catalogue(spark, root).title_principals)


def run_most_played_characters(spark: SparkSession, root: str) -> DataFrame:
    return people.most_played_characters(Catalogue(spark, root).title_principals)


def run_people_age_at_release(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return people.people_age_at_release(c.title_principals, c.name_basics, c.title_basics)


# Localised names.

def run_title_counts_by_region(spark: SparkSession, root: str) -> DataFrame:
    return localisation.title_counts_by_region(Catalogue(spark, root).title_akas)


def run_localisation_coverage(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return localisation.localisation_coverage(c.title_basics, c.title_akas)


def run_region_language_matrix(spark: SparkSession, root: str) -> DataFrame:
    return localisation.region_language_matrix(Catalogue(spark, root).title_akas)


def run_title_word_search(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return localisation.title_word_search(c.title_basics, c.title_akas)


def run_original_title_mismatch(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return localisation.original_title_mismatch(c.title_basics, c.title_akas)


# Data quality.

def run_repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    names = ["title_basics", "title_akas", "name_basics", "title_principals", "title_episode",
             "title_ratings", "rating_feed"]
    return quality.repeated_rows_report({n: c.table(n) for n in names})


def run_catalogue_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return quality.catalogue_integrity_checks(c.title_basics, c.title_akas, c.name_basics,
                                              c.title_principals, c.title_episode, c.title_ratings)


def run_orphan_credits(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return quality.orphan_credits(c.title_principals, c.title_basics, c.name_basics)


def run_orphan_episodes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return quality.orphan_episodes(c.title_episode, c.title_basics)


def run_duplicate_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_title_candidates(Catalogue(spark, root).title_basics)


# Approximate reports.

def run_approx_distinct_people_per_category(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_people_per_category(Catalogue(spark, root).title_principals)


def run_approx_distinct_titles_per_region(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_titles_per_region(Catalogue(spark, root).title_akas)


def run_approx_rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return approximate.approx_rating_quantiles_by_genre(c.title_basics, c.title_ratings)


def run_approx_heavy_credit_people(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_heavy_credit_people(Catalogue(spark, root).title_principals)


def run_approx_credit_category_mix_sample(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_credit_category_mix_sample(Catalogue(spark, root).title_principals)


# Ratings feed, batch.

def run_upsert_ratings_from_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the feed into the ratings table kept in ``out`` (started from the
    snapshot), publish it as a new version, and return that version."""
    c = Catalogue(spark, root)
    table_dir = out or f"{new_run_dir(spark, 'ratings')}/title_ratings"
    merged, _ = feed.merge_feed_into_ratings_table(spark, table_dir, c.rating_feed, c.title_ratings)
    return merged


def run_feed_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return feed.feed_daily_snapshot(c.title_ratings, c.rating_feed)


def run_rating_trend_per_title(spark: SparkSession, root: str) -> DataFrame:
    return feed.rating_trend_per_title(Catalogue(spark, root).rating_feed)


def run_rating_at_release(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return feed.rating_at_release(c.aka_releases, c.title_ratings, c.rating_feed)


def run_vote_corrections(spark: SparkSession, root: str) -> DataFrame:
    return feed.vote_corrections(Catalogue(spark, root).rating_feed)


# Loading raw tables.

# Each replaces the load in the folder ``out``, if there is one.

def _ingest(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    raw = Catalogue(spark, root).table(table)
    clean, _ = ingest.ingest_table(spark, raw, table, out or f"{new_run_dir(spark, 'ingest')}/{table}")
    return clean


def run_ingest_title_basics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "title_basics", out)


def run_ingest_title_akas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "title_akas", out)


def run_ingest_name_basics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "name_basics", out)


def run_ingest_title_principals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "title_principals", out)


def run_ingest_title_episode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "title_episode", out)


def run_ingest_title_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "title_ratings", out)


def run_refresh_catalogue(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Load all raw tables as the new clean catalogue in ``home`` and account for every row."""
    c = Catalogue(spark, root)
    return refresh.refresh_catalogue(spark, {name: c.table(name) for name in refresh.REFRESHED},
                                     home or new_run_dir(spark, "catalogue"))


def run_merge_duplicate_titles(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Merge titles entered under several keys; the merged tables become the current ones in ``home``."""
    c = Catalogue(spark, root)
    return merging.merge_duplicate_titles(spark, {name: c.table(name) for name in merging.MERGED},
                                          home or new_run_dir(spark, "merged-titles"))


def run_title_documents(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return documents.title_documents(c.title_basics, c.title_ratings, c.title_episode, c.title_akas, c.title_principals, c.name_basics)


def run_relational_catalogue(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Write the catalogue as ten relational tables, the current ones in ``home``, and count their rows."""
    c = Catalogue(spark, root)
    return relational.relational_catalogue(spark, {name: c.table(name) for name in relational.RELATIONAL},
                                           home or new_run_dir(spark, "relational"))


def run_region_catalogues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every region's own catalogue to a folder in ``out``, which must not exist yet."""
    c = Catalogue(spark, root)
    return region_catalogues.write_region_catalogues(
        spark, region_catalogues.names_by_region(c.title_akas, c.title_basics, c.title_ratings),
        out or new_run_dir(spark, "region-catalogues"))


def run_suggest_missing_genres(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return suggestions.suggest_missing_genres(c.title_basics, c.title_principals)


# Streaming jobs over the ratings feed: each processes the feed files under
# ``root`` to the end and returns the job's output table.  With the same folder
# ``work`` a later call goes on where the last one stopped.

def _stream_work_dir(spark: SparkSession, name: str, work: str | None) -> str:
    return work or f"{new_run_dir(spark, 'streams')}/{name}"


def run_ingest_rating_feed(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "ingest_rating_feed", work)
    streams.run_to_completion(streams.start_ingest_rating_feed, spark, root, work)
    return streams.read_ingested_feed(spark, f"{work}/out")


def run_stream_latest_ratings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "stream_latest_ratings", work)
    streams.run_to_completion(streams.start_stream_latest_ratings, spark, root, work)
    return streams.read_latest_ratings(spark, f"{work}/out")


def run_stream_daily_feed_volume(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "stream_daily_feed_volume", work)
    streams.run_to_completion(streams.start_stream_daily_feed_volume, spark, root, work)
    return streams.read_daily_feed_volume(spark, f"{work}/out")


def run_stream_vote_gain_leaders(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "stream_vote_gain_leaders", work)
    streams.run_to_completion(streams.start_stream_vote_gain, spark, root, work)
    return streams.read_vote_gain_leaders(spark, f"{work}/out")


def run_stream_late_updates(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "stream_late_updates", work)
    streams.run_to_completion(streams.start_stream_late_updates, spark, root, work)
    return streams.read_late_updates(spark, f"{work}/out")


def run_stream_rating_bursts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = _stream_work_dir(spark, "stream_rating_bursts", work)
    streams.run_to_completion(streams.start_stream_rating_bursts, spark, root, work)
    return streams.read_rating_bursts(spark, f"{work}/out")


# Report files.

def run_run_all_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the eight menu reports to ``out``, skipping those it holds already."""
    return report_files.run_menu_reports(spark, Catalogue(spark, root), out or new_run_dir(spark, "menu-reports"))


def run_export_report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    c = Catalogue(spark, root)
    return _written(spark, "popular_by_genre",
                    described.popular_by_genre(c.title_basics, c.title_ratings), out)


# Collaboration graph.

def run_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.collaboration_components(Catalogue(spark, root).title_principals)


def run_collaboration_distance(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.collaboration_distance(Catalogue(spark, root).title_principals)


def run_collaboration_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.collaboration_pagerank(Catalogue(spark, root).title_principals)


def run_actor_pair_collaborations(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.actor_pair_collaborations(Catalogue(spark, root).title_principals)


def run_similar_titles_by_cast(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.similar_titles_by_cast(Catalogue(spark, root).title_principals)


# Models.

def run_rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return learning.rating_prediction(c.title_basics, c.title_ratings, c.title_principals)


def run_title_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return learning.title_feature_clusters(c.title_basics, c.title_ratings)


# Building blocks of the menu reports, each on its own.

def run_project_columns(spark: SparkSession, root: str) -> DataFrame:
    return blocks.titles_projected(Catalogue(spark, root).title_basics)


def run_drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return blocks.credits_without_order_and_job(Catalogue(spark, root).title_principals)


def run_filter_equals(spark: SparkSession, root: str) -> DataFrame:
    return blocks.actor_credits(Catalogue(spark, root).title_principals)


def run_filter_range(spark: SparkSession, root: str) -> DataFrame:
    return blocks.births_in_range(Catalogue(spark, root).name_basics)


def run_filter_threshold_and(spark: SparkSession, root: str) -> DataFrame:
    return blocks.long_movie_keys(Catalogue(spark, root).title_basics)


def run_filter_known_years(spark: SparkSession, root: str) -> DataFrame:
    return blocks.titles_with_known_years(Catalogue(spark, root).title_basics)


def run_filter_not_equals(spark: SparkSession, root: str) -> DataFrame:
    return blocks.titles_with_genre_text(Catalogue(spark, root).title_basics)


def run_fill_numeric_nulls(spark: SparkSession, root: str) -> DataFrame:
    return blocks.titles_zero_filled(Catalogue(spark, root).title_basics)


def run_join_people_credits(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.people_with_credits(c.name_basics, c.title_principals)


def run_join_credits_titles(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.credits_with_titles(c.name_basics, c.title_principals, c.title_basics)


def run_join_titles_episodes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.titles_with_episodes(c.title_basics, c.title_episode)


def run_join_titles_ratings(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.titles_with_ratings(c.title_basics, c.title_ratings)


def run_count_by_group(spark: SparkSession, root: str) -> DataFrame:
    return blocks.rows_per_region(Catalogue(spark, root).title_akas)


def run_rank_in_group(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.genre_string_ranks(c.title_basics, c.title_ratings)


def run_top_n_per_group(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return blocks.genre_string_top_ten(c.title_basics, c.title_ratings)


def run_bottom_k(spark: SparkSession, root: str) -> DataFrame:
    return blocks.smallest_region_counts(Catalogue(spark, root).title_akas)


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    return blocks.highest_episode_keys(Catalogue(spark, root).title_episode)


def run_reorder_limited(spark: SparkSession, root: str) -> DataFrame:
    return blocks.largest_of_smallest_regions(Catalogue(spark, root).title_akas)


def run_decade_index(spark: SparkSession, root: str) -> DataFrame:
    return blocks.end_year_decade_index(Catalogue(spark, root).title_basics)


def run_sink_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The title table written as a new CSV folder and read back with its types."""
    return _written(spark, "title_basics", Catalogue(spark, root).title_basics, out)


# Further catalogue reports.

def run_season_finale_ratings(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return series.season_finale_ratings(c.title_episode, c.title_ratings)


def run_feed_rating_volatility(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_rating_volatility(Catalogue(spark, root).rating_feed)


def run_region_first_release(spark: SparkSession, root: str) -> DataFrame:
    return localisation.region_first_release(Catalogue(spark, root).title_akas)


def run_title_release_gaps(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return localisation.title_release_gaps(c.title_basics, c.title_akas, c.aka_releases)


def run_person_collaboration_strength(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return collaboration.person_collaboration_strength(c.title_principals, c.title_ratings)


def run_rating_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history as a Parquet table to ``out``, which must not exist yet, and return it read back."""
    c = Catalogue(spark, root)
    path = out or new_run_dir(spark, "rating-history")
    feed.rating_history(c.title_ratings, c.rating_feed).write.parquet(path)
    return spark.read.parquet(path)
