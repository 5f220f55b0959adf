"""End-to-end tests for both pipeline stages, covering reruns, failure recovery and the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sproutline import outputs
from sproutline.__main__ import main
from sproutline.plans import sql, stages
from sproutline.schemas import LONG, STRING, build_schema
from tests import builders
from tests.awkward_tables import awkward_tables
from tests.builders import (
    as_json,
    make_code_document,
    document,
    make_visit,
    make_workbook,
    write_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.watching import before_each_write, count_scans

INFANT_DOCUMENT = document(
    "01", [make_visit(1, 3, 2200, 45, 32), make_visit(2, 28, 3700, 50.5, 35.5)]
)
EXPECTED_INFANT_WEEKS = [
    (37, 259, 0, 2.1, 44.5, 31.5, "#ff7402", "outlier_neg", None),
    (38, 266, 1, 2.5, 46.0, 32.5, "#0e7dc2", "des_2Neg", "des_1Neg"),
    (39, 273, 2, 2.9, 47.5, 33.5, "#08c754", "des_1Neg", "des_0"),
    (40, 280, 3, 3.3, 49.0, 34.5, "#0e7dc2", "des_1", "des_2"),
    (41, 287, 4, 3.7, 50.5, 35.5, "#bd8f5d", None, "outlier_pos"),
]
WEEK_COLUMNS = "Semana AC_EG_Dias AC_Num AC_Peso AC_Talla AC_PC AC_Peso_color AC_Peso_min AC_Peso_max".split()


def to_json_array(documents) -> str:
    return "[\n" + ",\n".join(map(as_json, documents)) + "\n]"


def read_report_lines(report_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(report_dir.glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def crash(*arguments, **options):
    raise ConnectionError("the cluster went away")


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    """Write the document, code, workbook and curve inputs for one infant and return their paths."""
    files = {
        "patients.json": to_json_array([INFANT_DOCUMENT]),
        "codes.json": to_json_array([make_code_document("01", 1, 1000)]),
        "sheet.xlsx": make_workbook(
            [["LME40", "Iden_Sede", "Iden_Codigo", "LME3m"], [1, 1, 1000, "#NULL!"]]
        ),
    }
    write_files(tmp_path, files)
    curve_files = builders.curve_files(
        builders.make_flat_sd_curves(), builders.make_flat_percentile_curves()
    )
    return [
        *(str(tmp_path / name) for name in files),
        write_files(tmp_path / "curves", curve_files),
    ]


def test_both_stages_write_every_output(cluster, awkward_dir, tmp_path):
    tables = awkward_tables()
    out_dir = tmp_path / "out"
    document_files = {
        f"{shard}.json": to_json_array(tables["patient_docs"][shard::2])
        for shard in (0, 1)
    }
    bands_df = stages.run_both_stages(
        cluster,
        write_files(tmp_path / "documents", document_files),
        write_files(
            tmp_path / "codes", {"codes.json": to_json_array(tables["code_docs"])}
        ),
        f"{awkward_dir}/feeding_sheet.parquet",
        write_files(
            tmp_path / "curves",
            builders.curve_files(tables["sd_curves"], tables["percentile_curves"]),
        ),
        str(out_dir),
    )
    assert_same_rows(bands_df, run_sql(sql.DOCUMENT_GROWTH_BANDS, awkward_dir))
    sort_keys = pq.read_table(
        out_dir / outputs.BAND_TABLE, columns=["Paciente_ID", "AC_EG_Dias"]
    )
    assert sort_keys.equals(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])
    )

    intermediate_dir = builders.write_tables(
        tmp_path / "between",
        stage_measurements=pq.read_table(
            out_dir / outputs.MEASUREMENT_TABLE
        ).to_pylist(),
        stage_patients=pq.read_table(
            out_dir / outputs.ENRICHED_PATIENT_TABLE
        ).to_pylist(),
        percentile_curves=tables["percentile_curves"],
    )
    for name, reference_sql, source_dir in [
        (outputs.MEASUREMENT_TABLE, sql.MEASUREMENTS, awkward_dir),
        (outputs.PATIENT_TABLE, sql.PATIENT_TABLE, awkward_dir),
        (outputs.ENRICHED_PATIENT_TABLE, sql.ENRICHED_PATIENTS, awkward_dir),
        (outputs.CLEANING_REPORT, sql.CLEANING_REPORT, awkward_dir),
        (outputs.FLAGGED_PATIENT_TABLE, sql.GROWTH_RESTRICTION_FLAGS, intermediate_dir),
        (outputs.VALIDATION_REPORT, sql.VALIDATION_REPORT, intermediate_dir),
    ]:
        expected = run_sql(reference_sql, source_dir)
        if name.endswith(".txt"):
            assert (
                read_report_lines(out_dir / name)
                == expected.sort_by("line_no")["line"].to_pylist()
            )
        else:
            assert_same_rows(pq.read_table(out_dir / name), expected)


def test_cli_builds_growth_bands_and_rerun_overwrites_outputs(spark, inputs, tmp_path):
    out_dir = tmp_path / "out"
    main(["run", *inputs, str(out_dir)])
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(out_dir / outputs.BAND_TABLE)), *WEEK_COLUMNS
        )
        == EXPECTED_INFANT_WEEKS
    )
    flagged_df = spark.read.parquet(str(out_dir / outputs.FLAGGED_PATIENT_TABLE))
    assert collect_sorted_rows(
        flagged_df, "LME40", "LME3m", "RCIU_Peso", "RCEU_Peso"
    ) == [(1.0, None, True, False)]
    main(["query", "growth_bands", str(out_dir), str(tmp_path / "analysis")])
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/analysis/result"), *WEEK_COLUMNS
        )
        == EXPECTED_INFANT_WEEKS
    )

    Path(inputs[0]).write_text("[]")
    main(["run", *inputs, str(out_dir)])
    assert pq.read_table(out_dir / outputs.BAND_TABLE).shape == (0, 16)
    assert pq.read_table(out_dir / outputs.FLAGGED_PATIENT_TABLE).shape == (0, 20)
    assert len(read_report_lines(out_dir / outputs.CLEANING_REPORT)) == 4
    assert [
        line[-3:] for line in read_report_lines(out_dir / outputs.VALIDATION_REPORT)
    ] == [": 0"] * 12


def test_restart_reruns_first_stage_only_if_incomplete(
    spark, inputs, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, "write_report", crash)
        stages.run_both_stages(spark, *inputs, out_dir)
    with pytest.raises(stages.IncompleteStageError):
        stages.annotate(spark, out_dir, inputs[-1], out_dir)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, "annotate", crash)
        stages.run_both_stages(spark, *inputs, out_dir)

    monkeypatch.setattr(stages, "read_documents", crash)
    assert (
        collect_sorted_rows(
            stages.run_both_stages(spark, *inputs, out_dir), *WEEK_COLUMNS
        )
        == EXPECTED_INFANT_WEEKS
    )


def test_rejects_stage_table_without_success_marker(spark, tmp_path):
    write_files(
        tmp_path, {f"{name}/part-0.parquet": "" for name in stages.FIRST_STAGE_OUTPUTS}
    )
    with pytest.raises(stages.IncompleteStageError):
        stages.read_stage_tables(spark, str(tmp_path))


def test_extra_code_schema_fields_are_required_and_propagated(spark, inputs, tmp_path):
    code_docs = [
        make_code_document(patient_id, 1, code)
        for code, patient_id in enumerate(["01", "02"])
    ]
    code_docs[0]["Identificacion"]["Iden_Ciudad"] = "Norte"
    write_files(
        tmp_path,
        {
            "codes.json": to_json_array(code_docs),
            "patients.json": to_json_array([INFANT_DOCUMENT, document("02")]),
        },
    )
    schema = build_schema(
        _id=STRING,
        Identificacion=build_schema(
            Iden_Codigo=LONG, Iden_Sede=LONG, Iden_Ciudad=STRING
        ),
    )
    stages.normalise(spark, *inputs[:3], str(tmp_path / "out"), code_schema=schema)
    patients_df = spark.read.parquet(f"{tmp_path}/out/{outputs.PATIENT_TABLE}")
    assert collect_sorted_rows(
        patients_df, "Paciente_ID", "Iden_Codigo", "Iden_Ciudad"
    ) == [("01", 0, "Norte"), ("02", None, None)]
    heading, id_line = read_report_lines(tmp_path / "out" / outputs.CLEANING_REPORT)[
        3:5
    ]
    assert (
        "'Identificacion_codigo', en la columna 'Iden_Ciudad'" in heading
        and id_line == "id: 02"
    )


def test_reports_documents_without_id_and_rejected_curve_lines(
    spark, inputs, tmp_path, caplog
):
    Path(inputs[0]).write_text(
        to_json_array([INFANT_DOCUMENT, INFANT_DOCUMENT | {"_id": None}])
    )
    curve_path = next(Path(inputs[-1]).rglob("*_pc_ninos_who.csv"))
    curve_path.write_text(curve_path.read_text() + "0,300,1,2,3,4,5,6,7\n")
    out_dir = tmp_path / "out"
    stages.run_both_stages(spark, *inputs, str(out_dir))
    assert (
        pq.read_table(out_dir / outputs.MEASUREMENT_TABLE)["Paciente_ID"].to_pylist()
        == ["01"] * 3
    )
    (rejected_doc,) = pq.read_table(
        out_dir / outputs.UNIDENTIFIED_DOCUMENTS
    ).to_pylist()
    assert rejected_doc["file"].endswith("patients.json")
    assert (
        pq.read_table(out_dir / outputs.REJECTED_CURVE_LINES)["reason"].to_pylist()
        == ["repeated_day"] * 2
    )
    assert (
        "1 documents have no id" in caplog.text
        and "2 curve lines are rejected" in caplog.text
    )


def test_second_stage_computes_cohort_once(cluster, inputs, tmp_path):
    out_dir = str(tmp_path / "out")
    stages.normalise(cluster, *inputs[:3], out_dir)
    written_dfs = []
    with before_each_write(written_dfs.append):
        stages.annotate(cluster, out_dir, inputs[-1], out_dir)
    assert sum(count_scans(df, outputs.MEASUREMENT_TABLE) for df in written_dfs) == 3


def test_fails_fast_on_missing_curve_files(spark, inputs, tmp_path):
    with pytest.raises(SystemExit, match="lacks 18 of the curve files"):
        main(["run", *inputs[:3], str(tmp_path / "nowhere"), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_first_stage_fails_on_malformed_document_file(spark, inputs, tmp_path):
    # Truncate the JSON to make it invalid.
    Path(inputs[0]).write_text(to_json_array([INFANT_DOCUMENT, INFANT_DOCUMENT])[:-40])
    with pytest.raises(Exception, match="patients.json"):
        stages.normalise(spark, *inputs[:3], str(tmp_path / "out"))
    assert not json.loads((tmp_path / "out" / stages.PROGRESS_FILE).read_text())[
        "finished"
    ]


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "patient_table" in capsys.readouterr().out
    main(["query", "patient_table", awkward_dir, str(tmp_path)])
    for output_name in ("result", outputs.PATIENT_TABLE):
        assert_same_rows(
            pq.read_table(tmp_path / output_name),
            run_sql(sql.PATIENT_TABLE, awkward_dir),
        )
