"""Analytics tests on small cohorts with hand-computed results. The flat weight curve has median 3 kg and SD 250 g."""

from datetime import date

import pytest

from sproutline.analytics import charts, cohort, individual, sites
from sproutline.quality.curves import curve_edition_impact
from sproutline.quality.documents import source_reconciliation
from sproutline.sources.feeding import cast_feeding_sheet
from tests.builders import (
    make_code_document,
    document,
    make_flat_percentile_curves,
    make_flat_sd_curves,
    make_dataframe,
    make_measurement,
    patient,
    make_sheet_row,
    make_visit,
)
from tests.comparing import approx_rows, collect_sorted_rows

WEEK_WITHOUT_CURVE = 35


@pytest.fixture(scope="module")
def weighed(spark):
    """Return a factory that builds input tables from weekly weights starting at ``start_week``, one site per infant."""
    curves_df = make_dataframe(
        spark, "sd_curves", make_flat_sd_curves(without=[7 * WEEK_WITHOUT_CURVE])
    )

    def make_tables(start_week: int = 30, **series: list[float]):
        measurements = [
            make_measurement(name, visit_number, 7 * (start_week + visit_number), grams)
            for name, weights in series.items()
            for visit_number, grams in enumerate(weights)
        ]
        patients = [patient(name, site=site) for site, name in enumerate(series)]
        return (
            make_dataframe(spark, "stage_measurements", measurements),
            make_dataframe(spark, "stage_patients", patients),
            curves_df,
        )

    return make_tables


def test_low_weight_episode_ends_on_recovery_curve_gap_or_end_of_follow_up(weighed):
    episodes_df = individual.low_weight_episodes(
        *weighed(a=[2400, 2100, 2500, 2499, 2400, 2400, 1500])
    )
    assert collect_sorted_rows(episodes_df) == approx_rows(
        [
            ("a", 30, 31, 2, 0.7, "recovered"),
            ("a", 33, 34, 2, 0.8, "no_curve"),
            ("a", 36, 36, 1, 0.5, "followup_ended"),
        ]
    )


def test_weight_faltering_is_measured_from_latest_week_in_peak_band(weighed):
    tables = weighed(
        falters=[3250, 3300, 3000, 2999, 3000, 1000, 2000], dips=[3250, 3000, 3000]
    )
    assert collect_sorted_rows(individual.weight_faltering(*tables)) == [
        ("falters", 33, 2, 31, 4, 2)
    ]


def test_catch_up_survival_counts_infants_at_risk_until_censored(weighed):
    tables = weighed(
        quick=[2700, 2750],
        leaves=[2000, 2000],
        slow=[2000, 2000, 3000],
        stays=[2000] * 4,
        never_below=[2750, 2000],
    )
    life_table = collect_sorted_rows(
        cohort.catch_up_survival(*tables),
        "weeks",
        "at_risk",
        "caught_up",
        "censored",
        "still_below",
    )
    assert life_table == [(1, 4, 1, 1, 0.75), (2, 2, 1, 0, 0.375), (3, 1, 0, 1, 0.375)]


def test_band_lower_bound_is_inclusive_and_standard_changes_after_week_40(weighed):
    distribution_df = cohort.band_distribution(
        *weighed(40, on=[3000, 3000], below=[2999, 2499], also_on=[3000, 3500])
    )
    assert collect_sorted_rows(
        distribution_df.filter("measure = 'peso'"),
        "Semana",
        "standard",
        "band",
        "patients",
        "share",
    ) == approx_rows(
        [
            (40, "fenton", 3, 1, 1 / 3),
            (40, "fenton", 4, 2, 2 / 3),
            *[(41, "who", band, 1, 1 / 3) for band in (0, 3, 5)],
        ]
    )


def test_band_transitions_use_switch_phase_at_week_40_and_skip_curve_gaps(weighed):
    def collect_transitions(*args, **series):
        return collect_sorted_rows(
            cohort.band_transitions(*weighed(*args, **series))
            .filter("measure = 'peso'")
            .drop("measure")
        )

    assert collect_transitions(
        39, a=[2499, 2500, 3000, 3500], b=[2499, 2499, 2999]
    ) == [
        ("fenton", 0, 0, 1, 0.5),
        ("fenton", 0, 1, 1, 0.5),
        ("switch", 0, 2, 1, 1.0),
        ("switch", 1, 3, 1, 1.0),
        ("who", 3, 5, 1, 1.0),
    ]
    assert collect_transitions(WEEK_WITHOUT_CURVE - 1, a=[3000] * 3) == []


def test_weight_at_tenth_percentile_is_not_growth_restricted(spark):
    below_p10, p10 = 2199, 2200
    infants = [
        (195, below_p10, below_p10),
        (196, p10, below_p10),
        (223, below_p10, p10),
    ]
    infants += [(224, p10, p10), (258, p10, p10), (259, p10, below_p10)]
    measurements = [
        make_measurement(str(days), n, days + n, grams)
        for days, *weights in infants
        for n, grams in enumerate(weights)
    ]
    prevalence_df = cohort.restriction_prevalence(
        make_dataframe(spark, "stage_measurements", measurements),
        make_dataframe(
            spark, "stage_patients", [patient(str(days)) for days, *_ in infants]
        ),
        make_dataframe(spark, "percentile_curves", make_flat_percentile_curves()),
    )
    assert collect_sorted_rows(
        prevalence_df.filter("Iden_Sede IS NULL AND Iden_Sexo = 2").drop(
            "Iden_Sede", "Iden_Sexo"
        )
    ) == [
        (None, 6, 2, 3, 2, 1 / 3, 0.5),
        ("extreme", 1, 1, 1, 0, 1.0, 1.0),
        ("moderate", 2, 0, 0, 0, 0.0, 0.0),
        ("term", 1, 0, 1, 1, 0.0, 1.0),
        ("very", 2, 1, 1, 1, 0.5, 0.5),
    ]


def test_growth_by_feeding_uses_milestone_specific_answers(spark):
    answers = {
        "a": {"LME40": 1, "algoLM40sem": 0, "LME3m": 0, "algoLM3meses": 1},
        "b": {"LME40": 1, "LME3m": 9, "algoLM3meses": 1},
        "c": {"LME40": None, "algoLM40sem": 0, "LME3m": 1},
    }
    weights = {
        "a": [(39, 2800), (54, 5800)],
        "b": [(40, 3400), (53, 6000)],
        "c": [(40, 3100), (52, 5000)],
    }
    measurements = [
        make_measurement(name, visit_number, 7 * week, grams)
        for name in weights
        for visit_number, (week, grams) in enumerate(weights[name])
    ]
    patients_df = make_dataframe(
        spark, "stage_patients", [patient(name, **answers[name]) for name in answers]
    )
    growth_df = cohort.growth_by_feeding(
        make_dataframe(spark, "stage_measurements", measurements), patients_df
    )
    assert collect_sorted_rows(
        growth_df, "Semana", "feeding", "patients", "mean_peso", "sd_peso"
    ) == approx_rows(
        [
            (40, "exclusive", 2, 3200.0, 200 * 2**0.5),
            (40, "none", 1, 3100.0, None),
            (53, "partial", 1, 5600.0, None),
            (53, "unknown", 1, 6000.0, None),
        ]
    )


def test_growth_velocity_averages_same_day_visits_skips_invalid_rows_and_keeps_losses(
    spark,
):
    visits = [
        (171, 1700, 44, 31),
        (171, 2100, 44, 31),
        (175, 500, 44, 31),
        (181, 2100, 46, 32),
        (182, 1900, 46, 31),
    ]
    measurements = [make_measurement("a", 1, *visit) for visit in visits] + [
        make_measurement("b", 1, day) for day in (170, 171)
    ]
    assert collect_sorted_rows(
        individual.growth_velocity(
            make_dataframe(spark, "stage_measurements", measurements)
        )
    ) == approx_rows(
        [
            ("a", 171, 181, 20.0, 10.0, 1.4, 0.7),
            ("a", 181, 182, -200.0, -100.0, 0.0, -7.0),
        ]
    )


def test_conditional_weight_gain_scores_outliers_but_excludes_them_from_fit(weighed):
    # In z-scores, the first four infants are at -1 and +1 at term, with residuals of +/-0.5 from the line "later = 0".
    weights = {
        "a": (2750, 3125),
        "b": (2750, 2875),
        "c": (3250, 3125),
        "d": (3250, 2875),
        "wild": (3000, 253_000),
    }
    series = {
        name: [at_term, *[None] * 25, later]
        for name, (at_term, later) in weights.items()
    }
    series["starved"] = [253_000, *[None] * 25, 2790]
    series["spared"] = [253_000, *[None] * 25, 2800]
    scores_df = individual.conditional_weight_gain(
        *weighed(
            39,
            **{
                name: [3000, *weekly_weights] for name, weekly_weights in series.items()
            },
        )
    )
    assert collect_sorted_rows(
        scores_df, "Paciente_ID", "gain_score", "slow_gain", "implausible"
    ) == approx_rows(
        [
            *[
                (name, gain, False, False)
                for name, gain in zip("abcd", (1.0, -1.0, 1.0, -1.0))
            ],
            ("spared", -1.6, False, True),
            ("starved", -1.68, True, True),
            ("wild", 2000.0, False, True),
        ]
    )


def test_new_curve_edition_reclassifies_boundary_values_and_drops_incomplete_days(
    spark, weighed
):
    changes = {280: {"des_0": 3.001}, 287: {"des_2": None}}
    new_curves_df = make_dataframe(
        spark,
        "sd_curves",
        [row | changes.get(row["days"], {}) for row in make_flat_sd_curves()],
    )
    impact_df = curve_edition_impact(
        *weighed(39, a=[3000] * 3, b=[3001] * 2), new_curves_df
    )
    assert collect_sorted_rows(
        impact_df.filter("measure = 'peso'").drop("measure")
    ) == [
        ("fenton", 3, 2, 1, 1),
        ("fenton", 3, 3, 3, 2),
        ("who", 3, -1, 1, 1),
    ]


def test_reconcile_sources_reports_each_mismatch_separately(spark):
    documents = [
        document("moved", site=2),
        document("no site", site=None),
        *map(document, ("fine", "half", "bare")),
    ]
    codes = [
        ("fine", 1, 1),
        ("moved", 1, 2),
        ("no site", 1, 1),
        ("half", 1, None),
        ("stray", 1, 1),
    ]
    sheet_rows = [
        make_sheet_row(1, " 1.9 "),
        make_sheet_row(2, 1),
        make_sheet_row(2, 1),
        make_sheet_row(1, "#NULL!"),
    ]
    findings_df = source_reconciliation(
        make_dataframe(spark, "patient_docs", documents),
        make_dataframe(spark, "code_docs", [make_code_document(*row) for row in codes]),
        cast_feeding_sheet(make_dataframe(spark, "feeding_sheet", sheet_rows)),
    )
    assert collect_sorted_rows(findings_df) == [
        ("code_without_doc", "stray", 1, 1),
        ("code_without_sheet", "moved", 1, 2),
        ("doc_without_code", "bare", None, None),
        ("doc_without_code", "half", None, None),
        ("sheet_without_code", None, 2, 1),
        ("site_mismatch", "moved", 1, 2),
    ]


def test_export_charts_partitions_by_site_and_removes_stale_partitions(
    weighed, tmp_path
):
    def export(**series):
        exported_df = charts.export_charts(
            charts.build_chart_documents(*weighed(**series)), str(tmp_path)
        )
        return exported_df, sorted(
            path.name for path in tmp_path.iterdir() if path.is_dir()
        )

    assert export(a=[2000, 2100], b=[2000, 2100])[1] == ["Iden_Sede=0", "Iden_Sede=1"]
    exported_df, partitions = export(a=[2000, 2250, None, None, None, 3250])
    assert partitions == ["Iden_Sede=0"]
    assert collect_sorted_rows(
        exported_df, "first_week", "peso_kg", "peso_median_kg"
    ) == [(30, [2.0, 2.25, 2.5, 2.75, 3.0, 3.25], [3.0] * 5 + [None])]


def test_census_includes_months_without_visits_only_during_active_follow_up(cluster):
    documents = [
        document("a", [make_visit(1, 30.99), make_visit(2, 60), make_visit(3, 61)]),
        document("b", [make_visit(1, 151)]),
    ]
    census_df = sites.site_monthly_census(
        make_dataframe(cluster, "patient_docs", documents)
    ).drop("Iden_Sede")
    assert collect_sorted_rows(census_df) == [
        (date(2021, 1, 1), 1, 1, 0, 1, 1),
        (date(2021, 2, 1), 1, 0, 0, 0, 0),
        (date(2021, 3, 1), 1, 0, 1, 1, 2),
        (date(2021, 6, 1), 1, 1, 1, 1, 1),
    ]
