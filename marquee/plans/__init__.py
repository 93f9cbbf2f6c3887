"""Named jobs over a folder of catalogue tables.

``JOBS`` maps each job name to a function of ``(spark, data_dir)`` returning a
DataFrame. The command line (``python -m marquee``) and the tests use it.
"""

from __future__ import annotations

from marquee.plans import catalogue, forests, ingest, modelling, overviews, refresh

JOBS = {
    "derive_roi": catalogue.derive_roi,
    "main_country": catalogue.main_country_of_movies,
    "clean_movies": catalogue.clean_movies,
    "title_lookup": catalogue.title_lookup,
    "discover_movies": catalogue.discover_movies,
    "sample_movies": catalogue.sample_movies,
    "movies_with_genres": catalogue.movies_with_genres,
    "genre_counts": catalogue.genre_counts,
    "movies_with_text": catalogue.movies_with_text,
    "keyword_genre_pairs": catalogue.keyword_genre_pairs,
    "movies_with_vectors": catalogue.movies_with_vectors,
    "dataset_summary": catalogue.dataset_summary,
    "quality_profile": catalogue.quality_profile,
    "completeness": catalogue.completeness,
    "describe_numeric": catalogue.describe_numeric,
    "budget_histogram": catalogue.budget_histogram,
    "popularity_buckets": catalogue.popularity_buckets,
    "popularity_density": catalogue.popularity_density,
    "iqr_outliers": catalogue.iqr_outliers,
    "correlation_matrix": catalogue.correlation_matrix,
    "top_values": catalogue.top_values,
    "genre_share_with_other": catalogue.genre_share_with_other,
    "roi_by_genre": catalogue.roi_by_genre,
    "roi_by_country": catalogue.roi_by_country,
    "temporal_trend": catalogue.temporal_trend,
    "keyword_genre_lift": catalogue.keyword_genre_lift,
    "keyword_roi_delta": catalogue.keyword_roi_delta,
    "top_movies": catalogue.top_movies,
    "top_per_country": catalogue.top_per_country,
    "cluster_mean_per_movie": catalogue.cluster_mean_per_movie,
    "talent_track_record": catalogue.talent_track_record,
    "fill_unknown_values": catalogue.fill_unknown_values,
    "publish_discover_pages": catalogue.publish_discover_pages,
    "approx_quantiles": catalogue.approx_quantiles,
    "approx_distinct_counts": catalogue.approx_distinct_counts,
    "scalar_features": modelling.scalar_features,
    "top_n_encode": modelling.top_n_encode,
    "cut_categories": modelling.cut_categories,
    "runtime_windows": modelling.runtime_windows,
    "feature_matrix": modelling.feature_matrix,
    "train_test_split": modelling.train_test_split,
    "standardize_features": modelling.standardize_features,
    "winsorize_target": modelling.winsorize_target,
    "target_transform": modelling.target_transform,
    "regression_metrics": modelling.regression_metrics,
    "classification_metrics": modelling.classification_metrics,
    "roc_analysis": modelling.roc_analysis,
    "residual_diagnostics": modelling.residual_diagnostics,
    "quarantine_payloads": ingest.quarantine_payloads,
    "parse_movie_payloads": ingest.parse_movie_payloads,
    "ingest_batch_stats": ingest.ingest_batch_stats,
    "ingest_movie_details": ingest.ingest_movie_details,
    "link_movie_genres": ingest.link_movie_genres,
    "replace_credits": ingest.replace_credits,
    "replace_keywords": ingest.replace_keywords,
    "sync_genres": ingest.sync_genres,
    "collect_listing_ids": ingest.collect_listing_ids,
    "run_ledger": ingest.run_ledger,
    "run_throughput": ingest.run_throughput,
    "import_summary_report": ingest.import_summary_report,
    "recent_imports": ingest.recent_imports,
    "purge_failed_runs": ingest.purge_failed_runs,
    "typed_catalogue_snapshot": ingest.typed_catalogue_snapshot,
    "train_roi_regressor": forests.train_roi_regressor,
    "train_revenue_regressor": forests.train_revenue_regressor,
    "train_profitability_classifier": forests.train_profitability_classifier,
    "feature_importance": forests.feature_importance,
    "predict_movie_financials": forests.predict_movie_financials,
    "predict_profitability": forests.predict_profitability,
    "what_if_numeric_sweep": forests.what_if_numeric_sweep,
    "what_if_category_sweep": forests.what_if_category_sweep,
    "cross_validate_forest": forests.cross_validate_forest,
    "tune_forest_hyperparameters": forests.tune_forest_hyperparameters,
    "model_store_roundtrip": forests.model_store_roundtrip,
    "compare_models": forests.compare_models,
    "embed_overviews": overviews.embed_overviews,
    "backfill_overview_vectors": overviews.backfill_overview_vectors,
    "density_clusters": overviews.density_clusters,
    "cluster_threshold_sweep": overviews.cluster_threshold_sweep,
    "manifold_layout": overviews.manifold_layout,
    "cluster_overviews": overviews.cluster_overviews,
    "catalogue_eda_report": overviews.catalogue_eda_report,
    "roi_dashboard_overview": overviews.roi_dashboard_overview,
    "listing_run_summary": ingest.listing_run_summary,
    "purged_run_count": ingest.purged_run_count,
    "residual_histogram": modelling.residual_histogram,
    "suspect_budgets": catalogue.suspect_budgets,
    "refresh_catalogue": refresh.refresh_catalogue,
    "details_to_refetch": refresh.details_to_refetch,
    "score_new_movies": refresh.score_new_movies,
    "running_catalogue_profile": ingest.running_catalogue_profile,
    "what_if_profitability": forests.what_if_profitability,
    "cross_validate_revenue": forests.cross_validate_revenue,
    "tune_profitability_classifier": forests.tune_profitability_classifier,
}
