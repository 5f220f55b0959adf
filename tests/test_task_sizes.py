"""Large inputs increase the number of tasks rather than the size of each task."""

import re

import pytest

from sproutline.catalogue import QUERIES
from sproutline.plans.standards import build_weekly_bands
from sproutline.sources.stored import VersionedTable
from sproutline.sources.tables import STAGE_TABLES, read_tables
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries_against_sql import SQL_BY_NAME
from tests.watching import before_each_write, get_executed_plan


@pytest.fixture
def small_splits(spark):
    """Return a session with a low maxPartitionBytes so the sample data behaves like a large input."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        (4 << 20) // spark.sparkContext.defaultParallelism,
    )
    return session


@pytest.mark.parametrize(
    "name",
    [
        "band_transitions",
        "curve_edition_impact",
        "weight_faltering",
        "low_weight_episodes",
    ],
)
def test_series_partition_count_scales_with_input_size(small_splits, sample_dir, name):
    result = QUERIES[name](small_splits, sample_dir)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(Paciente_ID#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(result),
    )
    assert int(num_partitions) > small_splits.sparkContext.defaultParallelism
    assert_same_rows(result, run_sql(SQL_BY_NAME[name], sample_dir))


def test_large_band_tables_are_written_once_and_support_patient_lookup(
    small_splits, sample_dir, tmp_path
):
    result = QUERIES["refresh_growth_bands"](small_splits, sample_dir, str(tmp_path))
    assert [
        "-by-" in directory.name for directory in (tmp_path / "bands").iterdir()
    ] == [True, True]
    assert (
        max(
            len(list(bucket.glob("*.parquet")))
            for bucket in tmp_path.glob("bands/*/_bucket=*")
        )
        <= 2
    )
    assert_same_rows(result, run_sql(SQL_BY_NAME["refresh_growth_bands"], sample_dir))

    patient_key_df = result.filter("refreshed").selectExpr(
        "min(Paciente_ID) AS Paciente_ID"
    )
    patient_bands_df = VersionedTable(
        small_splits, f"{tmp_path}/bands", result.schema, ["Paciente_ID"]
    ).read(only=patient_key_df)
    assert_same_rows(patient_bands_df, result.join(patient_key_df, "Paciente_ID"))


def test_neighbours_are_aggregated_only_after_shuffle(spark, sample_dir):
    plan = get_executed_plan(QUERIES["similar_growth_curves"](spark, sample_dir))
    assert re.search(
        r"partial_collect_list\(on_curve.*\n.*Exchange hashpartitioning\(id#", plan
    )


def test_ordered_bands_are_range_partitioned_based_on_input_size(
    small_splits, sample_dir
):
    bands_df = build_weekly_bands(
        *read_tables(small_splits, sample_dir, *STAGE_TABLES, "sd_curves"), ordered=True
    )
    assert re.search(
        r"rangepartitioning\(Paciente_ID.*REPARTITION_BY_NUM",
        get_executed_plan(bands_df),
    )
    patient_weeks = bands_df.select("Paciente_ID", "Semana").collect()
    assert patient_weeks and patient_weeks == sorted(patient_weeks)


def test_large_confirmation_batch_is_repartitioned_based_on_size(
    small_splits, sample_dir
):
    plans = []
    with before_each_write(lambda df: plans.append(get_executed_plan(df))):
        result = QUERIES["stream_export_confirmation"](small_splits, sample_dir)
    for shuffle_pattern in (
        r"rangepartitioning\(Paciente_ID",
        r"hashpartitioning\(_slice",
    ):
        assert re.search(f"{shuffle_pattern}.*REPARTITION_BY_NUM", "".join(plans))
    assert_same_rows(
        result, run_sql(SQL_BY_NAME["stream_export_confirmation"], sample_dir)
    )
