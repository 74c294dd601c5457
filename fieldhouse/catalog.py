"""Every job of the library by name, each a function of (spark, tables_dir).

Used by the command line (``python -m fieldhouse``) and by orchestration that
wants to run jobs by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import drives, features, forecast, ingest, modeling, profiles, quality, ratings, refresh, seasons, tuning
from .streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ingest_drives": drives.ingest_drives,
    "drive_latest_version": drives.drive_latest_version,
    "drive_summary_by_team_season": drives.drive_summary_by_team_season,
    "drive_result_mix_by_season": drives.drive_result_mix_by_season,
    "top_offenses_by_scoring_drives": drives.top_offenses_by_scoring_drives,
    "clock_consistency_check": drives.clock_consistency_check,
    "late_drive_deliveries": drives.late_drive_deliveries,
    "game_drive_integrity": drives.game_drive_integrity,
    "approx_distinct_offenses_by_season": drives.approx_distinct_offenses_by_season,
    "approx_elapsed_quantiles_by_season": drives.approx_elapsed_quantiles_by_season,
    "approx_frequent_offenses": drives.approx_frequent_offenses,
    "defense_drive_summary_by_team_season": drives.defense_drive_summary_by_team_season,
    "scoring_by_field_position": drives.scoring_by_field_position,
    "game_box_scores": drives.game_box_scores,
    "opponent_adjusted_ratings": ratings.opponent_adjusted_ratings,
    "strength_of_schedule": ratings.strength_of_schedule,
    "offense_scoring_vs_expected": ratings.offense_scoring_vs_expected,
    "ingest_team_records": ingest.ingest_team_records,
    "ingest_talent": ingest.ingest_talent,
    "ingest_recruiting": ingest.ingest_recruiting,
    "ingest_season_stats": ingest.ingest_season_stats,
    "ingest_advanced_stats": ingest.ingest_advanced_stats,
    "load_fetched_drives": ingest.load_fetched_drives,
    "refresh_all_feeds": refresh.refresh_all_feeds,
    "season_stats_pivot": features.season_stats_pivot,
    "composite_team_season_basic": features.composite_team_season_basic,
    "composite_team_season_extended": features.composite_team_season_extended,
    "team_season_features_basic": features.team_season_features_basic,
    "team_season_features_extended": features.team_season_features_extended,
    "feed_failures": quality.feed_failures,
    "infer_feed_schema": quality.infer_feed_schema,
    "team_season_feed_coverage": quality.team_season_feed_coverage,
    "unmatched_team_names": quality.unmatched_team_names,
    "duplicate_team_season_keys": quality.duplicate_team_season_keys,
    "stats_conference_mismatch": quality.stats_conference_mismatch,
    "stat_coverage_by_season": quality.stat_coverage_by_season,
    "team_season_win_splits": seasons.team_season_win_splits,
    "conference_standings": seasons.conference_standings,
    "expected_vs_actual_wins": seasons.expected_vs_actual_wins,
    "home_field_advantage_by_season": seasons.home_field_advantage_by_season,
    "conference_strength_by_season": seasons.conference_strength_by_season,
    "conference_membership_changes": seasons.conference_membership_changes,
    "talent_year_over_year": seasons.talent_year_over_year,
    "approx_talent_quantiles_by_season": seasons.approx_talent_quantiles_by_season,
    "advanced_metric_season_averages": seasons.advanced_metric_season_averages,
    "scoring_rate_vs_win_ratio": seasons.scoring_rate_vs_win_ratio,
    "model_input_history": modeling.model_input_history,
    "holdout_rows": modeling.holdout_rows,
    "train_test_assignment": modeling.train_test_assignment,
    "standardize_features": modeling.standardize_features,
    "fit_linear_regression": modeling.fit_linear_regression,
    "fit_lasso": modeling.fit_lasso,
    "fit_elastic_net": modeling.fit_elastic_net,
    "fit_random_forest": modeling.fit_random_forest,
    "fit_gradient_boosting": modeling.fit_gradient_boosting,
    "fit_linear_svr": modeling.fit_linear_svr,
    "fit_deep_boosted_trees": modeling.fit_deep_boosted_trees,
    "fit_mlp": modeling.fit_mlp,
    "model_leaderboard": modeling.model_leaderboard,
    "best_model_choice": modeling.best_model_choice,
    "holdout_metrics": modeling.holdout_metrics,
    "actual_vs_predicted": modeling.actual_vs_predicted,
    "win_ratio_baseline_predictions": modeling.win_ratio_baseline_predictions,
    "win_ratio_best_predictions": modeling.win_ratio_best_predictions,
    "predict_with_named_model": modeling.predict_with_named_model,
    "best_model_feature_importance": modeling.best_model_feature_importance,
    "feature_correlations_with_win_ratio": modeling.feature_correlations_with_win_ratio,
    "tune_linear_penalty": tuning.tune_linear_penalty,
    "holdout_feature_drift": profiles.holdout_feature_drift,
    "team_profile_percentiles": profiles.team_profile_percentiles,
    "next_season_win_forecast": forecast.next_season_win_forecast,
    "forecast_backtest_by_season": forecast.forecast_backtest_by_season,
    "stream_drive_ingest": streaming.stream_drive_ingest,
    "stream_latest_drives": streaming.stream_latest_drives,
    "stream_drive_totals_by_team_season": streaming.stream_drive_totals_by_team_season,
    "stream_feed_failures": streaming.stream_feed_failures,
    "stream_current_responses": streaming.stream_current_responses,
}
