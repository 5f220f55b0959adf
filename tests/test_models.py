"""Model tests using held-out patients and synthetic cohorts with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, lit, randn

from sproutline.analytics.sql import MILESTONE_SNAPSHOTS, WEEKLY_CTES, unpivot_measures
from sproutline.catalogue import QUERIES
from sproutline.functions.bands import INNER_DEVIATIONS
from sproutline.models import (
    feeding_effect,
    imputation,
    local_curves,
    prediction,
    shared_shape,
    trajectories,
)
from sproutline.models.regression import ConvergenceError
from sproutline.plans import sql
from sproutline.sources.tables import STAGE_TABLES, read_table, read_tables
from sproutline.storage import materialise
from tests.builders import (
    NAN,
    document,
    make_flat_percentile_curves,
    make_dataframe,
    make_measurement,
    patient,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def test_six_month_weight_beats_median_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    result = QUERIES["predict_six_month_weight"](spark, sample_dir, str(tmp_path))
    expected_sql = f"""
        WITH {WEEKLY_CTES} SELECT Paciente_ID, Iden_Codigo % 5 = 0 AS held_out,
            max(AC_Peso) FILTER (Semana = 66) AS actual_peso
        FROM weeks GROUP BY ALL HAVING min(Semana) <= 40"""
    assert_same_rows(result.drop("predicted_peso"), run_sql(expected_sql, sample_dir))

    scored = result.toPandas()
    assert (
        np.isfinite(scored["predicted_peso"]).all()
        and (scored["predicted_peso"] > 0).all()
    )
    holdout = scored.query("held_out")
    train_median = scored.query("not held_out")["actual_peso"].median()
    mae = (holdout["actual_peso"] - holdout["predicted_peso"]).abs().mean()
    assert mae <= 0.7 * (holdout["actual_peso"] - train_median).abs().mean()

    features_df = materialise(
        prediction.build_term_features(*read_tables(spark, sample_dir, *STAGE_TABLES))
    )
    train_only_model = prediction.train_six_month_weight(
        features_df.where("NOT held_out").repartition(3)
    )
    for model in (
        train_only_model,
        PipelineModel.load(f"{tmp_path}/six_month_weight_model"),
    ):
        assert_same_rows(prediction.score_six_month_weight(model, features_df), result)


def test_term_features_do_not_leak_future_measurements(spark, awkward_dir):
    measurements_df, patients_df = read_tables(spark, awkward_dir, *STAGE_TABLES)
    perturbed_df = measurements_df.withColumn(
        "AC_Peso", expr("AC_Peso * if(AC_EG_Dias > 286 AND AC_Peso > 500, 2, 1)")
    )
    feature_dfs = (
        prediction.build_term_features(df, patients_df).drop("actual_peso")
        for df in (measurements_df, perturbed_df)
    )
    assert_same_rows(*feature_dfs)


def test_arrival_risk_meets_holdout_auc_and_brier_thresholds(
    spark, sample_dir, tmp_path
):
    result = QUERIES["predict_arrival_restriction"](spark, sample_dir, str(tmp_path))
    expected_sql = f"SELECT Paciente_ID, Iden_Codigo % 5 = 0 AS held_out, RCEU_Peso FROM ({sql.GROWTH_RESTRICTION_FLAGS})"
    assert_same_rows(result.drop("risk"), run_sql(expected_sql, sample_dir))

    scored = result.toPandas()
    assert scored["risk"].between(0, 1).all()
    risk, restricted = (
        scored.query("held_out")[name].to_numpy() for name in ("risk", "RCEU_Peso")
    )
    assert (risk[restricted, None] > risk[~restricted]).mean() >= 0.9
    base_rate = scored.query("not held_out")["RCEU_Peso"].mean()
    assert np.mean((risk - restricted) ** 2) < 0.5 * np.mean(
        (base_rate - restricted) ** 2
    )

    features_df = prediction.build_birth_features(
        *read_tables(spark, sample_dir, *STAGE_TABLES, "percentile_curves")
    )
    saved_model = PipelineModel.load(f"{tmp_path}/arrival_restriction_model")
    assert_same_rows(
        prediction.score_arrival_restriction(saved_model, features_df), result
    )


def test_birth_imputation_beats_median_baseline_and_fills_only_missing_values(
    spark, sample_dir, tmp_path
):
    estimates = QUERIES["impute_birth_measures"](
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    imputed = estimates.merge(
        pd.read_parquet(tmp_path / "completed_birth_measures"), validate="1:1"
    )
    is_holdout = imputed["held_out"]
    for measure, column in (("talla", "ERN_Talla"), ("pc", "ERN_PC")):
        observed = imputed[f"observed_{measure}"]
        estimated = imputed[f"estimated_{measure}"]
        baseline_error = (
            (observed - observed[~is_holdout].median())[is_holdout].abs().median()
        )
        assert (observed - estimated)[is_holdout].abs().median() <= 0.6 * baseline_error
        assert imputed[column].equals(observed.fillna(estimated))
        assert (
            imputed[f"{column}_estimated"].equals(observed.isna())
            and observed.isna().any()
        )


def test_outlier_births_get_plausible_estimates_without_holdout_leakage(
    spark, awkward_dir
):
    outliers = [
        document("0", weight=1e9, gestation=10**6, sex=None),
        document("5", weight=501.0, gestation=171, head=NAN),
    ]
    outliers += [document("a", length=900.0), document("b", weight=500.0)]
    docs_df = read_table(spark, awkward_dir, "patient_docs")
    with_outliers_df = docs_df.union(make_dataframe(spark, "patient_docs", outliers))
    before, after = (
        imputation.estimate_birth_measures(imputation.select_plausible_births(df))
        for df in (docs_df, with_outliers_df)
    )
    assert_same_rows(after.where("length(Paciente_ID) > 1"), before)
    is_plausible = "length(Paciente_ID) = 1 AND estimated_talla BETWEEN 25.05 AND 65 AND estimated_pc BETWEEN 15.05 AND 45"
    assert after.where(is_plausible).count() == 3


@pytest.mark.parametrize(
    ("name", "last_column"),
    [
        ("predict_six_month_weight", "predicted_peso"),
        ("predict_arrival_restriction", "risk"),
        ("impute_birth_measures", "estimated_pc"),
        ("growth_trajectory_clusters", "cluster"),
        ("fit_local_growth_curves", "des_2"),
        ("shared_shape_growth_model", "fitted_peso_92"),
        ("breastfeeding_growth_effect", "ci_high"),
    ],
)
def test_empty_input_returns_empty_result_with_all_columns(
    spark, empty_dir, name, last_column
):
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == [] and result.columns[-1] == last_column


def test_models_return_estimates_with_empty_training_set(spark, tmp_path):
    weights = {"0": 1500.0, "5": 2200.0, "a": 3000.0}
    data_dir = write_tables(
        tmp_path,
        stage_measurements=[
            make_measurement(patient_id, n, 250 + n, grams)
            for patient_id, grams in weights.items()
            for n in (0, 1)
        ],
        stage_patients=[patient(patient_id, code=5) for patient_id in weights],
        percentile_curves=make_flat_percentile_curves(),
        patient_docs=[
            document(patient_id, weight=grams) for patient_id, grams in weights.items()
        ],
    )
    for name, low, high in [
        ("predict_six_month_weight", 5000, 9000),
        ("predict_arrival_restriction", 0, 1),
        ("impute_birth_measures", 27, 36),
    ]:
        estimates = [
            row[-1] for row in collect_sorted_rows(QUERIES[name](spark, data_dir))
        ]
        assert (
            len(set(estimates)) == 3 and low < min(estimates) and max(estimates) < high
        )


def test_unconverged_fit_raises_convergence_error(spark, sample_dir):
    measurements_df, patients_df, curves_df = read_tables(
        spark, sample_dir, *STAGE_TABLES, "sd_curves"
    )
    profiles_df = materialise(
        trajectories.build_weight_profiles(measurements_df, patients_df, curves_df)
    )
    with pytest.raises(ConvergenceError):
        trajectories.cluster_profiles(profiles_df, max_passes=1)
    with pytest.raises(ConvergenceError):
        shared_shape.fit_shared_shape(
            shared_shape.build_weight_series(measurements_df, patients_df), max_passes=1
        )


def test_trajectory_clusters_are_converged_ordered_and_tighter_than_quartiles(
    spark, sample_dir, tmp_path
):
    query = f"""
        WITH {WEEKLY_CTES}
        SELECT Paciente_ID, list(least(greatest(AC_Peso / 1000 / des_0, 0.5), 1.5) ORDER BY Semana) AS profile
        FROM weeks JOIN sd_curves c ON {sql.curve_join_condition("c", "'peso'")}
        WHERE Semana IN (40, 53, 66, 92) GROUP BY 1 HAVING count(*) = 4"""
    result = QUERIES["growth_trajectory_clusters"](
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    infants = result.merge(run_sql(query, sample_dir).to_pandas(), how="outer")
    profiles = pd.DataFrame(np.stack(infants["profile"]))
    np.testing.assert_allclose(infants["mean_ratio"], profiles.mean(axis=1))

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(infants["cluster"]).mean().to_numpy()
    nearest = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert len(centroids) == 4 and (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (nearest == infants["cluster"]).mean() >= 0.99
    assert compute_inertia(infants["cluster"]) <= compute_inertia(
        pd.qcut(infants["mean_ratio"], 4, labels=False)
    )
    summary = pd.read_parquet(tmp_path / "clusters").sort_values("cluster")
    np.testing.assert_allclose(summary[list(trajectories.RATIO_COLUMNS)], centroids)


@pytest.mark.parametrize(
    ("ratios", "clusters"), [([1.0] * 97 + [0.5, 0.7, 1.5], 4), ([1.0] * 5, 1), ([], 0)]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, ratios, clusters):
    schema = ", ".join(
        f"{name} double" for name in (*trajectories.RATIO_COLUMNS, "mean_ratio")
    )
    clustered_df = trajectories.cluster_profiles(
        make_dataframe(spark, schema, [(ratio,) * 5 for ratio in ratios])
    )
    assert collect_sorted_rows(
        clustered_df.distinct(), "mean_ratio", "cluster"
    ) == list(zip(sorted(set(ratios)), range(clusters)))


def assert_valid_curves(curves: pd.DataFrame) -> None:
    thresholds = list(INNER_DEVIATIONS)
    assert np.isfinite(curves[thresholds]).all(axis=None) and (
        curves[thresholds] > 0
    ).all(axis=None)
    assert (np.diff(curves[thresholds], axis=1) > 0).all()
    for _, curve in curves.sort_values("days").groupby(["sex", "measure"]):
        assert curve["days"].tolist() == list(range(224, 644))
        assert (np.diff(curve[thresholds], axis=0) >= 0).all()


def test_local_curves_split_cohort_at_normal_quantiles(spark, sample_dir, tmp_path):
    curves = QUERIES["fit_local_growth_curves"](
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert_valid_curves(curves)
    query = f"""
        WITH {sql.STAGE_CTES}, {sql.COHORT_CTES}, {sql.build_resample_ctes("validated", 1)}
        SELECT {sql.SEX_NAME_EXPR} AS sex, name AS measure, x AS days, value
        FROM {unpivot_measures("means", sql.CHART_VALUE_EXPRS)} JOIN cohort USING (Paciente_ID)"""
    observations = run_sql(query, sample_dir).to_pandas().merge(curves)
    groups = [
        group
        for _, group in observations.groupby(
            ["sex", "measure", observations["days"] // 28]
        )
        if len(group) >= 300
    ]
    assert len(groups) > 50
    for group in groups:
        fractions_below = [
            (group["value"] < group[name]).mean() for name in INNER_DEVIATIONS
        ]
        assert fractions_below == pytest.approx(
            [0.023, 0.159, 0.5, 0.841, 0.977], abs=0.05
        )

    written = pd.read_csv(
        tmp_path / "curvas_desviaciones_local/z_scores_peso_ninas_local.csv",
        index_col=0,
    )
    expected = curves.query("sex == 'ninas' and measure == 'peso'").sort_values("days")
    np.testing.assert_allclose(written, expected[["days", *INNER_DEVIATIONS]])


@pytest.mark.parametrize("ages", [(250, 250), (171, 4000), (4000, 4000)])
def test_local_curves_are_valid_for_single_infant(spark, ages):
    measurements_df = make_dataframe(
        spark,
        "stage_measurements",
        [make_measurement("a", visit_num, age) for visit_num, age in enumerate(ages)],
    )
    curves = local_curves.fit_local_curves(
        measurements_df, make_dataframe(spark, "stage_patients", [patient("a")])
    ).toPandas()
    assert len(curves) == 3 * 420
    assert_valid_curves(curves)


def test_smoothing_is_invariant_to_cohort_size_and_robust_to_sparse_week_outlier():
    weeks = pd.DataFrame({"middle": np.arange(230, 650, 7), "weight": 400})
    weeks["quantiles"] = [[np.log(day / 100)] for day in weeks["middle"]]
    baseline = local_curves._smooth_quantiles(weeks, 1e6)
    np.testing.assert_allclose(
        local_curves._smooth_quantiles(weeks.assign(weight=4e9), 1e6), baseline
    )
    with_outlier = pd.concat(
        [weeks, pd.DataFrame({"middle": [690], "weight": 1, "quantiles": [[700.0]]})]
    )
    np.testing.assert_allclose(
        local_curves._smooth_quantiles(with_outlier, 1e6), baseline, atol=0.001
    )


def test_shared_shape_model_includes_extreme_ages_and_weights(spark):
    visits = [(250, 2400.0), (280, 3300.0), (460, 7300.0), (640, 9400.0)]
    measurements = [
        make_measurement(str(patient_id), visit_num, age, grams + 10 * patient_id)
        for patient_id in range(30)
        for visit_num, (age, grams) in enumerate(visits)
    ]
    measurements += [
        make_measurement("0", 9, age, grams)
        for age, grams in [(4000, 5000.0), (10**12, 5000.0), (370, 6e9)]
    ]
    patients = [patient(str(patient_id)) for patient_id in range(30)]
    tables = make_dataframe(spark, "stage_measurements", measurements), make_dataframe(
        spark, "stage_patients", patients
    )
    series_df = materialise(shared_shape.build_weight_series(*tables))
    fit = (
        shared_shape.estimate_infant_effects(
            shared_shape.fit_shared_shape(series_df), series_df
        )
        .where("Paciente_ID = '0'")
        .first()
    )
    assert fit["points"] == 7 and fit["fitted_peso_66"] == pytest.approx(7350, rel=0.03)


def test_shared_shape_model_recovers_known_effects_despite_data_entry_errors(spark):
    rng = np.random.default_rng(5)
    true_effects = rng.normal(0, [0.12, 8, 0.12], (400, 3))
    measurements = []
    for patient_id, (size, timing, speed) in enumerate(true_effects):
        ages = np.array([230, 245, 260, 280, 320, 370, 460, 550, 640]) + rng.integers(
            0, 14, 9
        )
        log_weights = (
            size + 9.2 - 1.1 * np.exp(-(ages - 280 - timing) * np.exp(speed) / 110)
        )
        weights = np.exp(log_weights + rng.normal(0, 0.01, 9)) * rng.choice(
            [1, 10], 9, p=[0.99, 0.01]
        )
        measurements += [
            make_measurement(f"{patient_id:03}", *visit)
            for visit in zip(range(9), ages.tolist(), weights)
        ]
    patients_df = make_dataframe(
        spark,
        "stage_patients",
        [patient(f"{patient_id:03}") for patient_id in range(400)],
    )
    measurements_df = make_dataframe(spark, "stage_measurements", measurements)
    series_df = materialise(
        shared_shape.build_weight_series(measurements_df, patients_df).repartition(3)
    )

    model = shared_shape.fit_shared_shape(series_df)
    fits = (
        shared_shape.estimate_infant_effects(model, series_df)
        .toPandas()
        .sort_values("Paciente_ID")
    )
    estimates = [
        np.log(fits["size_factor"]),
        fits["timing_days"],
        np.log(fits["speed_factor"]),
    ]
    assert (
        min(
            np.corrcoef(estimate, truth)[0, 1]
            for estimate, truth in zip(estimates, true_effects.T)
        )
        > 0.93
    )
    term_weight = (
        shared_shape.build_mean_curve(spark, model).where("days = 280").first()["peso"]
    )
    assert term_weight == pytest.approx(np.exp(8.1), rel=0.03)


def test_shared_shape_model_predicts_held_out_weights(spark, sample_dir):
    measurements_df, patients_df = read_tables(spark, sample_dir, *STAGE_TABLES)
    is_holdout = col("Paciente_ID").rlike("[0-3]$") & (col("AC_EG_Dias") > 400)
    series_df = materialise(
        shared_shape.build_weight_series(
            measurements_df.where(~is_holdout), patients_df
        )
    )
    fits = shared_shape.estimate_infant_effects(
        shared_shape.fit_shared_shape(series_df), series_df
    ).toPandas()
    assert np.isfinite(fits.drop(columns="Paciente_ID")).all(axis=None)
    snapshots = run_sql(MILESTONE_SNAPSHOTS, sample_dir).to_pandas()
    holdout = fits[fits["Paciente_ID"].str.contains("[0-3]$")].merge(snapshots)
    actual = holdout["peso_92"]
    assert (actual - holdout["fitted_peso_92"]).abs().median() < 0.5 * (
        actual - actual.median()
    ).abs().median()


def test_feeding_effect_adjusts_for_confounding_and_dropout(spark):
    rng = np.random.default_rng(6)
    num_infants = 12_000
    true_effect = 0.3
    birth_z = rng.normal(size=num_infants)
    site = rng.integers(0, 4, num_infants)
    exposed = rng.random(num_infants) < 1 / (
        1 + np.exp(-0.8 * birth_z - 0.5 * (site == 0))
    )
    retained = rng.random(num_infants) < 1 / (1 + np.exp(0.7 * birth_z - 0.8))
    outcome_z = np.where(
        retained,
        0.7 * birth_z
        + 0.4 * (site == 0)
        + true_effect * exposed
        + rng.normal(0, 0.6, num_infants),
        NAN,
    )
    infants = pd.DataFrame(
        {
            "Iden_Sede": site,
            "gestation": rng.integers(200, 270, num_infants),
            "LME40": exposed * 1.0,
        }
    )
    infants = infants.assign(Iden_Sexo=1, HD_TotalDiasHospital=3, oxigenoalaentrada=0.0)
    infants = infants.assign(
        LME3m=rng.choice([0.0, 1.0, 9.0, NAN], num_infants), LME6m=0.0
    )
    outcome_z[np.flatnonzero(retained & exposed)[:20]] = 900
    for measure in ("peso", "talla", "pc"):
        infants = infants.assign(
            **{f"birth_z_{measure}": birth_z, f"z_{measure}": outcome_z}
        )

    effects_df = feeding_effect.estimate_breastfeeding_effects(
        materialise(spark.createDataFrame(infants))
    )
    by_exposure = {
        row["exposure"]: row for row in effects_df.where("measure = 'peso'").collect()
    }
    assert by_exposure["LME40"]["crude_difference"] > 2 * true_effect
    assert (
        by_exposure["LME40"]["ci_low"]
        < true_effect
        < by_exposure["LME40"]["ci_high"]
        < by_exposure["LME40"]["ci_low"] + 0.1
    )
    assert by_exposure["LME40"]["implausible"] == 20
    assert by_exposure["LME3m"]["ci_low"] < 0 < by_exposure["LME3m"]["ci_high"]
    assert (by_exposure["LME6m"]["exclusive"], by_exposure["LME6m"]["effect"]) == (
        0,
        None,
    )


def test_feeding_effect_adjusts_for_all_sites_and_handles_missing_exposures_independently(
    spark,
):
    z_scores = {
        f"{prefix}_{measure}": randn(1)
        for prefix in ("birth_z", "z")
        for measure in ("peso", "talla", "pc")
    }
    exposures = {
        "LME40": col("id") % 2 * 1.0,
        "LME3m": lit(NAN),
        "LME6m": lit(None).cast("double"),
    }
    covariates = dict.fromkeys(
        ("gestation", "Iden_Sexo", "HD_TotalDiasHospital", "oxigenoalaentrada"), lit(1)
    )
    infants_df = spark.range(2500).withColumns(
        {**z_scores, **exposures, **covariates, "Iden_Sede": col("id")}
    )
    assert (
        len(feeding_effect._with_covariates(infants_df).first()["background"])
        == len(feeding_effect.COVARIATES) + 2500
    )
    effects_df = feeding_effect.estimate_breastfeeding_effects(
        materialise(infants_df.withColumn("Iden_Sede", col("id") % 3))
    )
    actual = collect_sorted_rows(
        effects_df.where("measure = 'pc'").selectExpr(
            "exposure", "exclusive", "effect IS NULL AS unknown"
        )
    )
    assert actual == [("LME3m", 0, True), ("LME40", 1250, False), ("LME6m", 0, True)]


@pytest.mark.parametrize(
    "name", ["breastfeeding_growth_effect", "shared_shape_growth_model"]
)
def test_feeding_and_shared_shape_models_return_finite_values_on_edge_cases(
    cluster, awkward_dir, name
):
    numeric_values = (
        QUERIES[name](cluster, awkward_dir).toPandas().select_dtypes("number")
    )
    assert len(numeric_values) >= 9 and np.isfinite(numeric_values).all(axis=None)
