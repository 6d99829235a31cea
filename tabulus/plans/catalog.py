"""Every job of the package by name, for the command line and the tests.

Each job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabulus.plans import cars, districts, meals, parcels, properties, studies
from tabulus.streaming import parcels as parcel_streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        # property workflow
        "acquire_properties": properties.acquire_properties,
        "prepare_properties": properties.prepare_properties,
        "wrangle_properties": properties.wrangle_properties,
        "wrangle_features_target": properties.wrangle_features_target,
        "wrangle_split_first": properties.wrangle_split_first,
        "impute_from_train": properties.impute_from_train,
        "take_sample": properties.take_train_sample,
        "classify_features": properties.classify_extract,
        "extract_csv_roundtrip": properties.extract_csv_roundtrip,
        "scale_property_splits": properties.scale_property_splits,
        "property_value_slice": properties.property_value_slice,
        "county_models": properties.county_models,
        "estimator_comparison": properties.estimator_comparison,
        "property_value_model": properties.property_value_model,
        "kbest_properties": properties.kbest_properties,
        "rfe_properties": properties.rfe_properties,
        "skewed_value_models": properties.skewed_value_models,
        "predict_new_roll": properties.predict_new_roll,
        "explore_properties_report": properties.explore_properties_report,
        "level_points": studies.level_points,
        "dropped_property_rows": studies.dropped_property_rows,
        "formula_models": studies.formula_models,
        "tree_value_model": studies.tree_value_model,
        "monthly_value_summaries": studies.monthly_value_summaries,
        # raw parcel records
        "table_info": parcels.table_info,
        "null_counts": parcels.null_counts,
        "distinct_counts": parcels.distinct_counts,
        "approx_distinct_counts": parcels.approx_distinct_counts,
        "describe_range": parcels.describe_range,
        "profile_table": parcels.profile_table,
        "column_drift": parcels.column_drift,
        "lot_value_model": parcels.lot_value_model,
        "value_lasso_path": studies.value_lasso_path,
        "column_quantiles": parcels.column_quantiles,
        "approx_quantiles": parcels.approx_column_quantiles,
        "fence_outliers": parcels.fence_outliers,
        "yearly_tax": parcels.yearly_tax,
        "impute_mode": parcels.impute_build_year_bedrooms,
        "log10_values": parcels.log10_values,
        "f_scores": parcels.value_f_scores,
        "corr_matrix": parcels.measure_correlations,
        "corr_t_stats": parcels.measure_t_stats,
        "histogram": parcels.measure_histograms,
        "box_stats": parcels.measure_boxes,
        "pair_grid": parcels.measure_pair_grid,
        "regression_errors": parcels.regression_errors,
        "baseline_mean_errors": parcels.baseline_mean_errors,
        "better_than_baseline": parcels.county_better_than_baseline,
        "explained_variance": parcels.explained_variance,
        "power_transform": parcels.value_power_transform,
        "approx_split": parcels.approx_split,
        "latest_parcel_versions": parcels.latest_parcel_versions,
        "zip_value_summary": parcels.zip_value_summary,
        "stream_score_parcels": parcel_streams.stream_score_parcels,
        "stream_intake_profile": parcel_streams.stream_intake_profile,
        # meal checks
        "value_counts": meals.check_value_counts,
        "tip_ratio": meals.tip_ratio,
        "smoker_indicator": meals.label_indicators,
        "prediction_frame": meals.prediction_frame,
        "tip_error_report": meals.tip_error_report,
        "tip_significance_report": meals.tip_significance_report,
        "tip_line_band": studies.tip_line_band,
        "lasso_fit": meals.lasso_fit,
        "tweedie_fit": meals.tweedie_fit,
        "residual_profile": meals.tip_residual_profile,
        "kde_grid": meals.bill_density,
        "histogram_shared_edges": meals.bill_tip_histograms,
        "inverse_scale_roundtrip": meals.inverse_scale_roundtrip,
        "add_scaled_tip_columns": meals.add_scaled_tip_columns,
        "scaling_effect": meals.scaling_effect,
        # car models
        "ols_simple": cars.ols_simple,
        "mpg_regression_errors": cars.mpg_regression_errors,
        "baseline_comparison": cars.baseline_comparison,
        "r2_scores": cars.r2_by_year,
        "split_stratified": cars.split_stratified,
        "select_k_best": cars.mileage_k_best,
        "feature_pairs": cars.car_feature_pairs,
        "pair_level_stats": cars.pair_level_stats,
        "pair_regressions": cars.pair_regressions,
        "pair_joint": cars.pair_joint,
        "mileage_feature_models": cars.mileage_feature_models,
        "fit_curve": cars.fit_curve,
        # districts
        "ols_multi": districts.ols_multi,
        "split_train_test": districts.split_train_test,
        "split_three_way": districts.split_three_way,
        "district_kbest": districts.district_kbest,
        "district_rfe": districts.district_rfe,
        "rfe_ranking": districts.full_rfe_ranking,
        "compare_selectors": districts.district_compare_selectors,
        "scale_minmax": districts.scale_minmax,
        "scale_standard": districts.scale_standard,
        "scale_robust": districts.scale_robust,
        "scale_quantile_uniform": districts.scale_quantile_uniform,
        "scale_quantile_normal": districts.scale_quantile_normal,
        "polynomial_features": districts.polynomial_features,
        "polynomial_fit": districts.polynomial_fit,
        "subset_correlations": districts.district_subset_correlations,
}
