"""Entry points that fit each model on a directory of tables.

Models and auxiliary tables are written to ``output_dir``, which defaults to a new directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.models import (
    feeding_effect,
    imputation,
    local_curves,
    prediction,
    shared_shape,
    site_bias,
    trajectories,
)
from sproutline.schemas import PATIENT_ID
from sproutline.sources.tables import STAGE_TABLES, read_table, read_tables
from sproutline.storage import ScratchDir, materialise, resolve_output_dir, write_table


def site_measurement_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's systematic measurement bias."""
    return site_bias.site_measurement_bias(*read_tables(spark, data_dir, *STAGE_TABLES))


def similar_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each infant's five nearest neighbours by early weight curve."""
    return trajectories.similar_growth_curves(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )


def growth_trajectory_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster infants into four first-year weight trajectories, and write each cluster's size and mean profile."""
    profiles = materialise(
        trajectories.build_weight_profiles(
            *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
        )
    )
    clustered = trajectories.cluster_profiles(profiles)
    write_table(
        trajectories.summarize_clusters(clustered),
        f"{resolve_output_dir(spark, output_dir)}/clusters",
    )
    return clustered.select(PATIENT_ID, "mean_ratio", "cluster")


def predict_six_month_weight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts six-month weight from the data available at term."""
    features = materialise(
        prediction.build_term_features(*read_tables(spark, data_dir, *STAGE_TABLES))
    )
    model = prediction.train_six_month_weight(features)
    model.write().overwrite().save(
        f"{resolve_output_dir(spark, output_dir)}/six_month_weight_model"
    )
    return prediction.score_six_month_weight(model, features)


def predict_arrival_restriction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts the risk of arriving underweight from birth and hospital data."""
    tables = read_tables(spark, data_dir, *STAGE_TABLES, "percentile_curves")
    features = materialise(prediction.build_birth_features(*tables))
    model = prediction.train_arrival_restriction(features)
    model.write().overwrite().save(
        f"{resolve_output_dir(spark, output_dir)}/arrival_restriction_model"
    )
    return prediction.score_arrival_restriction(model, features)


def impute_birth_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate birth length and head circumference, and write the newborn exams with missing values imputed."""
    births = materialise(
        imputation.select_plausible_births(read_table(spark, data_dir, "patient_docs"))
    )
    estimates = imputation.estimate_birth_measures(births)
    imputed = imputation.completed_birth_measures(estimates)
    write_table(
        imputed, f"{resolve_output_dir(spark, output_dir)}/completed_birth_measures"
    )
    return estimates


def fit_local_growth_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the programme's local daily SD curves and write them as curve files."""
    curves = local_curves.fit_local_curves(*read_tables(spark, data_dir, *STAGE_TABLES))
    local_curves.write_local_curves(curves, resolve_output_dir(spark, output_dir))
    return curves


def shared_shape_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's mean weight curve and each infant's size, timing and speed effects; return the effects."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    with ScratchDir(spark) as scratch:
        series = scratch.keep(
            shared_shape.build_weight_series(
                *read_tables(spark, data_dir, *STAGE_TABLES)
            )
        )
        model = shared_shape.fit_shared_shape(series)
        if model is None:
            curve, fits = (
                spark.range(0).to(schema)
                for schema in (
                    shared_shape.MEAN_CURVE_SCHEMA,
                    shared_shape.INFANT_FIT_SCHEMA,
                )
            )
        else:
            curve, fits = shared_shape.build_mean_curve(
                spark, model
            ), shared_shape.estimate_infant_effects(model, series)
        write_table(curve, f"{resolved_dir}/common_curve")
        return write_table(fits, f"{resolved_dir}/infant_fits")


def breastfeeding_growth_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted effect of exclusive breastfeeding on size at six months, with its uncertainty."""
    subjects = feeding_effect.build_study_subjects(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )
    return feeding_effect.estimate_breastfeeding_effects(materialise(subjects))
