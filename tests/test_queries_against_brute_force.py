"""Test iterative and approximate queries against exact results computed in memory."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sproutline.analytics import sites
from sproutline.analytics.sql import MILESTONE_SNAPSHOTS, WEEKLY_CTES, unpivot_measures
from sproutline.catalogue import QUERIES
from sproutline.plans.sql import (
    COHORT_CTES,
    GROWTH_RESTRICTION_FLAGS,
    MEASURE_COLUMNS,
    curve_join_condition,
    build_resample_ctes,
)
from sproutline.sources.sql import STAGE_CTES
from sproutline.sources.tables import read_table
from tests import brute_force
from tests.comparing import approx_rows, collect_sorted_rows, run_sql


@pytest.fixture(
    params=[
        ("spark", "sample_dir"),
        ("cluster", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def tables(request):
    """Return a Spark session and the directory containing the input tables."""
    return [request.getfixturevalue(name) for name in request.param]


def fetch_rows(query: str, tables) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, tables[1]).to_pylist()]


def test_weight_spikes(tables):
    query = f"""
        WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 1)}
        SELECT Paciente_ID, list(AC_EG_Dias), list(AC_Peso / 1000 / des_0)
        FROM (SELECT *, x AS AC_EG_Dias FROM means) JOIN patients USING (Paciente_ID)
        JOIN sd_curves c ON {curve_join_condition("c", "'peso'")} GROUP BY 1"""
    expected = sorted(
        (patient_id, *spike)
        for patient_id, days, ratios in fetch_rows(query, tables)
        for spike in brute_force.find_spikes(list(zip(days, ratios)))
    )
    assert collect_sorted_rows(QUERIES["remove_weight_spikes"](*tables)) == approx_rows(
        expected, rel=1e-9
    )


def test_clipped_weekly_norms(tables):
    query = f"""
        WITH {WEEKLY_CTES} SELECT Iden_Sexo, Semana, name, list(value) FROM {unpivot_measures("weeks", MEASURE_COLUMNS)}
        WHERE observations > 0 GROUP BY ALL ORDER BY 1, 2, 3"""
    expected = [
        (*key, *brute_force.sigma_clip(values))
        for *key, values in fetch_rows(query, tables)
    ]
    actual = collect_sorted_rows(QUERIES["clipped_weekly_norms"](*tables))
    assert actual == approx_rows(expected, rel=1e-10, abs=1e-9)


def test_site_bias_matches_ridge_regression_on_individual_observations(tables):
    query = f"WITH {WEEKLY_CTES} SELECT * FROM weeks WHERE observations > 0 AND Iden_Sexo IN (1, 2)"
    observations = run_sql(query, tables[1]).to_pandas()
    site_dummies = pd.get_dummies(observations["Iden_Sede"], dtype=float)
    design = np.hstack(
        [
            site_dummies,
            pd.get_dummies(
                observations["Semana"] * 10 + observations["Iden_Sexo"], dtype=float
            ),
        ]
    )
    penalty = np.diag(np.arange(design.shape[1]) < site_dummies.shape[1])
    expected = []
    for measure, column in sorted(MEASURE_COLUMNS.items()):
        effects = np.linalg.solve(
            design.T @ design + penalty, design.T @ np.log(observations[column])
        )
        expected += [
            (measure, *site, math.exp(effect))
            for site, effect in zip(site_dummies.sum().items(), effects)
        ]
    assert collect_sorted_rows(
        QUERIES["site_measurement_bias"](*tables)
    ) == approx_rows(expected, rel=1e-9)


def test_approx_percentiles_have_rank_error_within_one_percent(tables):
    query = f"""
        WITH {STAGE_CTES}, {COHORT_CTES}
        SELECT Iden_Sede, Iden_Sexo, Semana, list_sort(list(AC_Peso))
        FROM (SELECT *, AC_EG_Dias // 7 AS Semana FROM valid) JOIN patients USING (Paciente_ID)
        WHERE Iden_Sexo IN (1, 2) GROUP BY Iden_Sexo, Semana, ROLLUP (Iden_Sede) ORDER BY 1 NULLS FIRST, 2, 3"""
    actual = collect_sorted_rows(QUERIES["approx_site_percentiles"](*tables))
    for row, (*key, values) in zip(actual, fetch_rows(query, tables), strict=True):
        assert row[:4] == (*key, len(values)) and row[4] <= row[5] <= row[6]
        for quantile, value in zip((0.1, 0.5, 0.9), row[4:]):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert value in values[max(min_rank - 1, 0) : max_rank]


def test_approx_patient_counts_are_within_tolerance_and_ignore_duplicates(tables):
    query = """
        SELECT Iden_Sede, visit_year, count(DISTINCT Paciente_ID)
        FROM (SELECT *, year(AN_timestamp) AS visit_year FROM visit_feed)
        WHERE Paciente_ID IS NOT NULL AND Iden_Sede IS NOT NULL AND visit_year IS NOT NULL
        GROUP BY CUBE (Iden_Sede, visit_year) HAVING count(*) > 0 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
    actual = collect_sorted_rows(QUERIES["approx_patients_seen"](*tables))
    for row, (*key, patient_count) in zip(
        actual, fetch_rows(query, tables), strict=True
    ):
        assert row == (*key, pytest.approx(patient_count, rel=0.05, abs=2))
    feed_df = read_table(*tables, "visit_feed")
    assert (
        collect_sorted_rows(
            sites.approx_patients_seen(feed_df.union(feed_df).repartition(5))
        )
        == actual
    )


def test_similar_growth_curves_have_high_recall_and_exact_distances(tables):
    query = f"""
        WITH {WEEKLY_CTES} SELECT Paciente_ID, Iden_Sexo, list(AC_Peso / 1000 ORDER BY Semana) FROM weeks
        WHERE Semana IN (40, 44, 48, 53) GROUP BY ALL HAVING count(*) = 4"""
    patients = {
        patient_id: (sex, np.array(curve))
        for patient_id, sex, curve in fetch_rows(query, tables)
    }
    actual = collect_sorted_rows(QUERIES["similar_growth_curves"](*tables))
    hits = []
    for patient_id, (sex, curve) in patients.items():
        distances = {
            other_id: math.dist(curve, patients[other_id][1])
            for other_id in patients
            if patients[other_id][0] == sex
        }
        del distances[patient_id]
        neighbours, nearest_distances = [
            row[1:] for row in actual if row[0] == patient_id
        ], sorted(distances.values())[:5]
        ranked = sorted({(distance, other_id) for _, other_id, distance in neighbours})
        assert neighbours == approx_rows(
            [
                (rank, other_id, distances[other_id])
                for rank, (_, other_id) in enumerate(ranked, 1)
            ],
            abs=1e-12,
        )
        assert len(neighbours) == len(nearest_distances)
        hits += [
            distance <= nearest_distances[-1] + 1e-9 for *_, distance in neighbours
        ]
    assert len(hits) == len(actual) and sum(hits) >= 0.97 * len(hits)


def fetch_cohort_births(tables) -> dict[str, dict]:
    query = f"""
        WITH {STAGE_CTES}, {COHORT_CTES}
        SELECT * FROM ({MILESTONE_SNAPSHOTS}) JOIN (SELECT Paciente_ID, RCIU_Peso FROM ({GROWTH_RESTRICTION_FLAGS}))
        USING (Paciente_ID) JOIN (
            SELECT Paciente_ID, min(AC_EG_Dias) AS days, min(AC_Peso) AS grams FROM valid WHERE AC_Num = 0 GROUP BY 1
        ) USING (Paciente_ID)"""
    return {row["Paciente_ID"]: row for row in run_sql(query, tables[1]).to_pylist()}


def test_case_control_pairs_form_stable_matching(tables):
    infants = fetch_cohort_births(tables)
    matched_gaps = {}
    actual = collect_sorted_rows(QUERIES["matched_restriction_pairs"](*tables))
    cases, controls = (
        [
            patient_id
            for patient_id in infants
            if infants[patient_id]["RCIU_Peso"] == is_case
        ]
        for is_case in (True, False)
    )

    def compute_gestation_gap(case: str, control: str) -> float:
        same_stratum = all(
            infants[case][key] == infants[control][key]
            for key in ("Iden_Sede", "Iden_Sexo")
        )
        return (
            abs(infants[case]["days"] - infants[control]["days"])
            if same_stratum
            else math.inf
        )

    case_births = [
        (case, *map(infants[case].get, ("Iden_Sede", "Iden_Sexo", "days")))
        for case in cases
    ]
    assert [row[:4] for row in actual] == sorted(case_births)
    for case, _, _, _, control, gap_days, *differences in actual:
        if control is None:
            assert {gap_days, *differences} == {None}
            continue
        assert (
            control in controls
            and control not in matched_gaps
            and gap_days == compute_gestation_gap(case, control) <= 7
        )
        matched_gaps[case] = matched_gaps[control] = gap_days
        weights = [
            (infants[case][f"peso_{week}"], infants[control][f"peso_{week}"])
            for week in (40, 53, 66, 92)
        ]
        assert differences == [
            None if None in pair else pytest.approx(pair[0] - pair[1], abs=1e-6)
            for pair in weights
        ]
    assert all(
        min(matched_gaps.get(a, 8), matched_gaps.get(b, 8))
        <= compute_gestation_gap(a, b)
        for a in cases
        for b in controls
    )


def test_release_generalises_quasi_identifiers_by_level_and_omits_patient_ids(
    tables, tmp_path
):
    remaining = fetch_cohort_births(tables)
    expected = []
    outcome_columns = [
        f"{measure}_{week}"
        for week in (53, 66, 92)
        for measure in ("peso", "talla", "pc")
    ]
    generalisation_levels = [
        lambda row: (
            row["Iden_Sede"],
            row["Iden_Sexo"],
            row["days"] // 7 * 7,
            row["grams"] // 250 * 250,
        ),
        lambda row: (
            row["Iden_Sede"],
            row["Iden_Sexo"],
            row["days"] // 28 * 28,
            row["grams"] // 500 * 500,
        ),
        lambda row: (
            None,
            row["Iden_Sexo"],
            row["days"] // 28 * 28,
            row["grams"] // 500 * 500,
        ),
        lambda row: (None, row["Iden_Sexo"], None, None),
    ]
    for level, generalise in enumerate(generalisation_levels):
        group_sizes = Counter(map(generalise, remaining.values()))
        for patient_id, row in list(remaining.items()):
            if group_sizes[generalise(row)] >= 5:
                expected.append(
                    (
                        patient_id,
                        level,
                        *generalise(row),
                        *map(remaining.pop(patient_id).get, outcome_columns),
                    )
                )

    result = QUERIES["pseudonymised_cohort_release"](*tables, str(tmp_path))
    assert collect_sorted_rows(result.drop("study_id")) == approx_rows(
        sorted(expected + [(patient_id, *[None] * 14) for patient_id in remaining])
    )
    release = pd.read_parquet(tmp_path / "release")
    assert (
        list(release) == result.columns[1:]
        and release["study_id"].is_monotonic_increasing
    )
    assert release["study_id"].nunique() == len(release) == len(expected)
