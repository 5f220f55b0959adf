"""Test the query plan properties that determine the cost of the main queries at scale."""

import re

import pytest

from sproutline.catalogue import QUERIES
from sproutline.sources.documents import extract_document_versions, parse_exports
from sproutline.sources.tables import read_table
from tests.watching import before_each_write, count_scans


@pytest.fixture
def plan_of(cluster, sample_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](cluster, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["measurements", "birth_records", "complete_visits", "visit_sequence_audit"]
)
def test_document_flattening_scans_once_without_shuffle_and_prunes_notes(plan_of, name):
    plan = plan_of(name)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 0)
    assert "Notas" not in plan


def test_null_audit_scans_each_table_once(cluster, sample_dir):
    written_dfs = []
    with before_each_write(written_dfs.append):
        QUERIES["null_audit"](cluster, sample_dir)
    assert [
        (count_scans(df, "patient_docs"), count_scans(df, "code_docs"))
        for df in written_dfs
    ] == [(1, 1)]


def test_nested_columns_are_pruned(plan_of):
    (read_schema,) = re.findall("ReadSchema: .*", plan_of("site_monthly_census"))
    assert (
        "AN_timestamp" in read_schema
        and "AN_Peso" not in read_schema
        and "Iden_Sexo" not in read_schema
    )


def test_growth_bands_scan_each_table_once_and_broadcast_only_the_curves(plan_of):
    plan = plan_of("growth_bands")
    assert (
        count_operators(plan, "Scan") == 3
        and count_operators(plan, "BroadcastExchange") == 1
    )
    assert "GreaterThan(AC_Peso,500.0)" in plan and "LME40" not in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_measurements_are_partially_aggregated_before_patient_shuffle(plan_of):
    plan = plan_of("growth_bands")
    assert (
        plan.index("partial_avg")
        < plan.index("hashpartitioning(Paciente_ID")
        < plan.index("windowspecdefinition")
    )
    assert len(re.findall(r"hashpartitioning\(Paciente_ID", plan)) == 3


@pytest.mark.parametrize(
    "name", ["low_weight_episodes", "weight_faltering", "milestone_snapshots"]
)
def test_per_patient_queries_reuse_series_partitioning(plan_of, name):
    assert len(re.findall(r"hashpartitioning\(Paciente_ID", plan_of(name))) == 3


@pytest.mark.parametrize(
    "name", ["growth_bands", "band_measurements", "measurement_z_scores"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, name):
    result = QUERIES[name](spark, sample_dir)
    result.toArrow()
    result.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rule_failure_counts_scan_each_table_once(plan_of):
    assert count_operators(plan_of("rule_failure_counts"), "Scan") == 2


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("band_measurements", 1),
        ("approx_site_percentiles", 1),
        ("cohort_percentile_curves", 1),
        ("validated_measurements", 2),
        ("measurement_z_scores", 2),
        ("validation_failures", 2),
    ],
)
def test_measurements_are_scanned_once_plus_at_most_one_cohort_scan(
    cluster, sample_dir, name, expected
):
    dfs = []
    with before_each_write(dfs.append):
        dfs.append(QUERIES[name](cluster, sample_dir))
    assert sum(count_scans(df, "stage_measurements") for df in dfs) == expected


@pytest.mark.parametrize("name", ["milestone_snapshots", "growth_by_feeding"])
def test_milestone_queries_do_not_generate_intermediate_weeks(plan_of, name):
    assert "sequence(" not in plan_of(name)


def test_filtered_export_is_parsed_once(cluster, sample_dir):
    versions_df = extract_document_versions(
        parse_exports(read_table(cluster, sample_dir, "patient_exports"))
    )
    plan = (
        versions_df.filter("Identificacion.Iden_Sexo = 1")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
