"""The jobs by name, for the command line and for schedulers.

Each takes the session and one folder: the folder of Parquet tables for batch and topic
jobs, or the landing folder of CSV files for the listing and rating stream jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans import (
    deliveries,
    feed,
    mortality,
    mortality_models,
    movie_catalogue,
    movie_models,
    movies,
    vehicle_entries,
    vehicle_models,
    vehicles,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "mortality_count": mortality.mortality_count,
    "mortality_female": mortality.mortality_female,
    "mortality_male_75": mortality.mortality_male_75,
    "mortality_peak_row": mortality.mortality_peak_row,
    "mortality_young_female_2010": mortality.mortality_young_female_2010,
    "mortality_country_total": mortality.mortality_country_total,
    "mortality_rate_2009": mortality.mortality_rate_2009,
    "mortality_rate_by_country": mortality.mortality_rate_by_country,
    "mortality_rate_by_country_year": mortality.mortality_rate_by_country_year,
    "mortality_rate_by_age_sex": mortality.mortality_rate_by_age_sex,
    "mortality_rate_by_year": mortality.mortality_rate_by_year,
    "mortality_top_countries_by_rate": mortality.mortality_top_countries_by_rate,
    "mortality_null_profile": mortality.mortality_null_profile,
    "mortality_schema_report": mortality.mortality_schema_report,
    "mortality_dedup": mortality.mortality_dedup,
    "mortality_country_year": mortality.mortality_country_year,
    "mortality_adjusted_ratio": mortality.mortality_adjusted_ratio,
    "mortality_subtotals": mortality.mortality_subtotals,
    "mortality_relay": deliveries.mortality_relay,
    "mortality_reconcile": deliveries.mortality_reconcile,
    "mortality_load": mortality.mortality_load,
    "mortality_feed_publish": mortality.mortality_feed_publish,
    "mortality_regression": mortality_models.mortality_regression,
    "mortality_regression_model": mortality_models.mortality_regression_model,
    "mortality_clusters": mortality_models.mortality_clusters,
    "mortality_cluster_assign": mortality_models.mortality_cluster_assign,
    "mortality_cluster_silhouette": mortality_models.mortality_cluster_silhouette,
    "feed_rows_by_country": feed.feed_rows_by_country,
    "feed_count": feed.feed_count,
    "feed_female": feed.feed_female,
    "feed_male_75": feed.feed_male_75,
    "feed_max_by_country": feed.feed_max_by_country,
    "feed_min_young_female": feed.feed_min_young_female,
    "feed_country_total": feed.feed_country_total,
    "feed_percent_2009": feed.feed_percent_2009,
    "feed_percent_by_country": feed.feed_percent_by_country,
    "feed_percent_upsert": feed.feed_percent_upsert,
    "feed_hourly_counts": feed.feed_hourly_counts,
    "feed_distinct_countries_approx": feed.feed_distinct_countries_approx,
    "feed_ingest": feed.feed_ingest,
    "feed_rejects": feed.feed_rejects,
    "feed_redeliveries": feed.feed_redeliveries,
    "feed_late_messages": feed.feed_late_messages,
    "feed_partition_balance": feed.feed_partition_balance,
    "feed_hot_share_by_hour": feed.feed_hot_share_by_hour,
    "feed_current_stats": deliveries.feed_current_stats,
    "feed_delivery_bursts": deliveries.feed_delivery_bursts,
    "feed_silent_countries": deliveries.feed_silent_countries,
    "movies_null_profile": movies.movies_null_profile,
    "movies_genre_index": movies.movies_genre_index,
    "movies_features": movies.movies_features,
    "movies_rating_forest": movies.movies_rating_forest,
    "movies_rating_predictions": movies.movies_rating_predictions,
    "movies_unrated_scores": movie_models.movies_unrated_scores,
    "movies_forest_tuning": movie_models.movies_forest_tuning,
    "movies_label_counts": movies.movies_label_counts,
    "movies_distinct_name_rating": movies.movies_distinct_name_rating,
    "movies_genre_counts": movies.movies_genre_counts,
    "movies_rating_by_genre": movies.movies_rating_by_genre,
    "movies_rating_by_year": movies.movies_rating_by_year,
    "movies_gross_clean": movies.movies_gross_clean,
    "movies_catalogue": movie_catalogue.movies_catalogue,
    "movies_genre_rules": movie_catalogue.movies_genre_rules,
    "movies_duplicate_ids": movies.movies_duplicate_ids,
    "movies_relisting_changes": movies.movies_relisting_changes,
    "movies_all": movies.movies_all,
    "movies_lowest_rated": movies.movies_lowest_rated,
    "movies_2020": movies.movies_2020,
    "movies_best_rated": movies.movies_best_rated,
    "movies_drama_count": movies.movies_drama_count,
    "movies_prefix_a": movies.movies_prefix_a,
    "movies_first_action": movies.movies_first_action,
    "movies_rating_year_ratio": movies.movies_rating_year_ratio,
    "movies_genre_rating_sum": movies.movies_genre_rating_sum,
    "vehicles_make_class": vehicles.vehicles_make_class,
    "vehicles_regression": vehicles.vehicles_regression,
    "vehicles_clusters": vehicles.vehicles_clusters,
    "vehicles_cluster_assign": vehicles.vehicles_cluster_assign,
    "vehicles_cluster_silhouette": vehicles.vehicles_cluster_silhouette,
    "vehicles_co2_model": vehicle_models.vehicles_co2_model,
    "vehicles_null_profile": vehicles.vehicles_null_profile,
    "vehicles_co2_by_class": vehicles.vehicles_co2_by_class,
    "vehicles_co2_by_make": vehicles.vehicles_co2_by_make,
    "vehicles_lowest_co2_per_class": vehicles.vehicles_lowest_co2_per_class,
    "vehicles_distinct_rows": vehicles.vehicles_distinct_rows,
    "vehicles_class_variants": vehicles.vehicles_class_variants,
    "vehicles_consumption_outliers": vehicles.vehicles_consumption_outliers,
    "vehicles_entry_load": vehicle_entries.vehicles_entry_load,
    "vehicles_co2_quantiles_approx": vehicles.vehicles_co2_quantiles_approx,
    "vehicles_stream_ingest": vehicles.vehicles_stream_ingest,
    "vehicles_count": vehicles.vehicles_count,
    "vehicles_small_engine": vehicles.vehicles_small_engine,
    "vehicles_premium_fuel": vehicles.vehicles_premium_fuel,
    "vehicles_bmw_lowest_co2": vehicles.vehicles_bmw_lowest_co2,
    "vehicles_city_counts": vehicles.vehicles_city_counts,
    "vehicles_highway_counts": vehicles.vehicles_highway_counts,
    "vehicles_four_cylinder": vehicles.vehicles_four_cylinder,
    "vehicles_engine_range": vehicles.vehicles_engine_range,
    "vehicles_stream_fanout": vehicles.vehicles_stream_fanout,
}


def describe(name: str) -> str:
    """The first line of a job's docstring."""
    doc = (JOBS[name].__doc__ or "").strip()
    return doc.splitlines()[0] if doc else ""
