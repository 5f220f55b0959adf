"""Tests for the JSON, workbook and curve file readers. All malformed input is synthetic."""

import pyarrow.parquet as pq
import pytest

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.plans.exports import ingest_exports
from sproutline.quality.export_profile import export_field_profile
from sproutline.sources import curves, sql
from sproutline.sources.documents import (
    filter_documents_with_id,
    parse_exports,
    read_documents,
    filter_documents_without_id,
)
from sproutline.sources.feeding import (
    ingest_workbooks,
    read_feeding_sheet,
    cast_feeding_sheet,
)
from sproutline.sources.tables import read_table
from tests import builders
from tests.awkward_tables import awkward_tables
from tests.builders import (
    as_json,
    document,
    make_export,
    make_dataframe,
    make_visit,
    make_workbook,
    write_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

KEYS = ["Iden_Codigo", "Iden_Sede"]


def make_exports_df(spark, lines):
    return make_dataframe(
        spark,
        "patient_exports",
        [make_export(export_id, 0, line) for export_id, line in enumerate(lines)],
    )


def test_valid_export_requires_single_json_object_with_id(spark):
    valid = '{"_id": {"$oid": "a"}}'
    status_by_line = {
        valid: "ok",
        f" {valid}\n": "ok",
        '{"_id": null, "_id": {"$oid": "a"}}': "ok",
        '{"_ID": {"$oid": "a"}}': "no_id",
        '{"_id": "a"}': "no_id",
        **dict.fromkeys(
            [None, "", "null", f"[{valid}]", valid[:-1], valid.replace('"', "'")],
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid + valid,
                f"{valid},{valid}",
                f"{valid} x",
                f"{valid}]",
                '{"a": NaN}',
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [f'{valid}], "x": [1', f'{valid}, "x"]', f'{valid}, "'], "malformed"
        ),
    }
    parsed_df = parse_exports(make_exports_df(spark, status_by_line))
    assert collect_sorted_rows(parsed_df, "export_id", "status") == list(
        enumerate(status_by_line.values())
    )


def test_invalid_value_becomes_null_without_affecting_other_fields(spark):
    cases = {
        "2.9": (2.9, 2),
        '"-2.9"': (-2.9, -2),
        "2e3": (2000.0, 2000),
        "1e30": (1e30, None),
    }
    cases |= {"9007199254740993": (9007199254740992.0, 9007199254740993)}
    cases |= dict.fromkeys(
        ['"2e3"', '" 2"', '"s/d"', '"NaN"', "true", "null", "[2]", '{"a": 2}'],
        (None, None),
    )
    template = '{{"_id": {{"$oid": "a"}}, "Identificacion": {{"Iden_PesoParto": {0}, "Iden_Sexo": {0}, "Iden_Sede": 7}}}}'
    parsed_df = parse_exports(
        make_exports_df(spark, map(template.format, cases))
    ).select("export_id", "Identificacion.*")
    expected = [
        (export_id, *values, 7) for export_id, values in enumerate(cases.values())
    ]
    assert (
        collect_sorted_rows(
            parsed_df, "export_id", "Iden_PesoParto", "Iden_Sexo", "Iden_Sede"
        )
        == expected
    )


@pytest.mark.parametrize("json_lines", [False, True])
def test_documents_round_trip_through_json_files(spark, tmp_path, json_lines):
    documents = [
        document("a", [make_visit(1, 3), None]) | {"Notas": 'niña "bien"\n'},
        document("b", None),
        {"_id": "c"},
    ]
    json_docs = list(map(as_json, documents))
    write_files(
        tmp_path,
        {
            "documents.json": (
                "\n".join(json_docs)
                if json_lines
                else "[\n" + ",\n".join(json_docs) + "]"
            )
        },
    )
    documents_df = filter_documents_with_id(read_documents(spark, str(tmp_path)))
    assert collect_sorted_rows(documents_df) == collect_sorted_rows(
        make_dataframe(spark, "patient_docs", documents)
    )


def test_object_or_array_in_string_field_becomes_null(spark):
    cases = {
        '"1"': "1",
        "1": "1",
        '"{a}"': "{a}",
        '{"x": 1}': None,
        "[]": None,
        "null": None,
    }
    lines = [
        as_json(document("a", chosen="?")).replace('"?"', value) for value in cases
    ]
    field_path = (
        "Pediatria.ExamenInicialPediatria.EIP_EdadGestacionalAlNacer.EIP_EG_Selecciono"
    )
    assert collect_sorted_rows(
        parse_exports(make_exports_df(spark, lines)), "export_id", field_path
    ) == list(enumerate(cases.values()))


@pytest.mark.parametrize("arrays", [1, 3])
def test_detects_json_array_or_json_lines_per_file(spark, tmp_path, arrays):
    docs_by_file = [
        [as_json(document(f"{file_no}{doc_no}")) for doc_no in range(3)]
        for file_no in range(4)
    ]
    files = {
        f"array {n}%.json": "\ufeff \n[\n" + ",\n".join(docs) + "]\n"
        for n, docs in enumerate(docs_by_file[:arrays])
    }
    files |= {
        f"later/lines{n}.json": "\n" + "\r\n\n".join(docs)
        for n, docs in enumerate(docs_by_file[arrays:])
    }
    documents_df = read_documents(
        spark, write_files(tmp_path, files | {"blank.json": " \n"})
    )
    assert collect_sorted_rows(documents_df, "_id") == [
        (f"{file_no}{doc_no}",) for file_no in range(4) for doc_no in range(3)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "[{0}][{0}]",
        "[{0}]\n[{0}]",
        "[{0}],[{0}]",
        "[{0}]\n{0}",
        "{0}{0}",
        "{0}\n{0}]",
        "[{0}",
    ],
)
def test_rejects_json_file_with_trailing_or_truncated_content(spark, tmp_path, layout):
    write_files(tmp_path, {"odd.json": layout.format(as_json(document("a")))})
    with pytest.raises(Exception, match="odd.json holds neither"):
        read_documents(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["_late.json", "site/_late/deep/a.json", ".a.JSON.gz"])
def test_rejects_hidden_json_files_that_spark_would_skip(spark, tmp_path, name):
    write_files(
        tmp_path, {"a.json": "[]", "_SUCCESS": "", ".a.json.crc": "", name: "[]"}
    )
    with pytest.raises(ValueError, match=name):
        read_documents(spark, str(tmp_path))


def test_documents_without_id_retain_raw_text(spark, tmp_path):
    documents_df = read_documents(
        spark,
        write_files(tmp_path, {"a.json": '[{"_id": {"$oid": "a"}}, {"_id":"b"}, 7]'}),
    )
    assert collect_sorted_rows(filter_documents_with_id(documents_df), "_id") == [
        ("a",)
    ] and collect_sorted_rows(filter_documents_without_id(documents_df), "text") == [
        ("7",),
        ('{"_id":"b"}',),
    ]


def test_ingest_accepts_duplicate_json_keys_and_restores_session_config(
    spark, tmp_path
):
    session, (config_key,) = spark.newSession(), JSON_SETTINGS
    session.conf.set(config_key, "false")
    summary_df = ingest_exports(
        make_exports_df(session, ['{"_id": null, "_id": {"$oid": "a"}}']), str(tmp_path)
    )
    assert (
        collect_sorted_rows(summary_df, "Paciente_ID") == [("a",)]
        and session.conf.get(config_key) == "false"
    )


def test_profile_handles_unpaired_surrogates_and_deep_nesting(spark):
    nested_json = "[" * 20_000 + '"]"' + "]" * 20_000
    lines = ['{"\\ud83d": 1}', f'{{"a": {nested_json}, "a": [1, {{"b": null}}]}}']
    lines += [f'{{"c": {nested_json}, "d": NaN}}', f'{{"c": {nested_json}']
    assert collect_sorted_rows(
        export_field_profile(make_exports_df(spark, lines)), "path", "json_type"
    ) == [
        ("a", "array"),
        ("a[]", "number"),
        ("a[]", "object"),
        ("a[].b", "null"),
        ("\ufffd", "number"),
    ]


def test_loads_workbooks_regardless_of_file_name_or_directory(spark, tmp_path):
    names = ["A.XLSX", "_b.xlsx", "_late/c.xlsx", "site7/a.xlsx", "site8/deep/.a.xlsx"]
    input_dir = write_files(
        tmp_path / "in",
        {name: make_workbook([KEYS, [code, 1]]) for code, name in enumerate(names)},
    )
    assert collect_sorted_rows(
        ingest_workbooks(spark, input_dir, str(tmp_path / "out")), "Iden_Codigo", "path"
    ) == list(enumerate(names))
    assert collect_sorted_rows(read_feeding_sheet(spark, input_dir), "Iden_Codigo") == [
        (code,) for code in range(5)
    ]


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["notes.txt"], "holds no XLSX"),
        (["a.csv", "b/c.xlsx"], "mixes formats"),
        (["a.CSV", "_b/c.csv"], "would skip"),
    ],
)
def test_rejects_sheet_directory_that_cannot_be_fully_read(
    spark, tmp_path, names, complaint
):
    with pytest.raises((FileNotFoundError, ValueError), match=complaint):
        read_feeding_sheet(spark, write_files(tmp_path, dict.fromkeys(names, "x")))


def test_writes_large_curves_in_order_without_scientific_notation(spark, tmp_path):
    file_spec = curves.PERCENTILE_FILE_SPECS[0]
    key_exprs = (
        f"'{getattr(file_spec, name)}' AS {name}"
        for name in ("standard", "sex", "measure")
    )
    curve_df = spark.range(210_000).selectExpr(
        *key_exprs, "id AS days", "get(array(1e-7, 1e22, 100d), int(id)) AS p10"
    )
    curves.write_curve_files(curve_df, [file_spec], str(tmp_path))
    lines = (tmp_path / file_spec.path).read_text().splitlines()
    assert lines[:4] == [",days,10", "0,0,0.0000001", f"1,1,{10**22}", "2,2,100"]
    assert lines[4:] == [f"{day},{day}," for day in range(3, 210_000)]


def test_ingest_writes_nested_documents_and_quarantines_invalid_exports(
    spark, tmp_path
):
    exports_df = make_exports_df(
        spark,
        [document("a", [make_visit(1, 3), make_visit(2, 9, None)]), "cut sho", "{}"],
    )
    summary_df = ingest_exports(exports_df.union(exports_df), str(tmp_path))
    assert collect_sorted_rows(summary_df, "status", "visits", "complete_visits")[
        -1
    ] == ("ok", 2, 1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/documents"), "Antropometria.AN_Peso"
    ) == [([2500.0, None],)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "line", "status") == [
        ("cut sho", "malformed"),
        ("{}", "no_id"),
    ]


def test_profile_traverses_nested_fields_and_counts_last_value_of_duplicate_key(spark):
    lines = [
        '{"a": 1, "a": [[null, "1"], [null]], "\\u00f1": {"A": true}}',
        '{"a": []}',
        "[1]",
        '{"a": NaN}',
        None,
    ]
    assert collect_sorted_rows(export_field_profile(make_exports_df(spark, lines))) == [
        ("a", "array", 2, 2),
        ("a[]", "array", 2, 1),
        ("a[][]", "null", 2, 1),
        ("a[][]", "string", 1, 1),
        ("ñ", "object", 1, 1),
        ("ñ.A", "boolean", 1, 1),
    ]


def test_casts_workbook_columns_by_header_and_quarantines_invalid_files(
    spark, tmp_path
):
    inline_string_cell = (
        "inlineStr",
        "<is><r><t> 1</t></r><r><t>2.5 </t></r><rPh><t>9</t></rPh></is>",
    )
    valid_workbook = make_workbook(
        {
            1: ["notes", "LME40", None, "Iden_Sede", "Iden_Codigo"],
            2: [None, ("n", "<v>2.5E-7</v>"), 99, 7.9, " 1000 "],
            5: [None, inline_string_cell, None, ("e", "<v>#DIV/0!</v>"), "1e3"],
            6: ["", ("n", "")],
            9: ["only a note", ("b", "<v>1</v>")],
        }
    )
    files = {
        "site 7/año 100%.xlsx": valid_workbook,
        "header only.xlsx": make_workbook([KEYS]),
        "cut short.xlsx": valid_workbook[:-30],
        "empty.xlsx": b"",
        "no site.xlsx": make_workbook([["Iden_Codigo", "iden_sede"], [1, 1]]),
        "late header.xlsx": make_workbook({2: KEYS, 3: [1, 1]}),
    }
    ingested_df = ingest_workbooks(
        spark, write_files(tmp_path / "in box", files), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        ingested_df, "path", "row_no", *KEYS, "LME40", "LME3m"
    ) == [
        ("site 7/año 100%.xlsx", 2, 1000, 7, 2.5e-7, None),
        ("site 7/año 100%.xlsx", 5, None, None, 12.5, None),
        ("site 7/año 100%.xlsx", 9, None, None, None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/refused_workbooks")
    ) == [
        ("cut short.xlsx", "not a complete workbook (BadZipFile)"),
        ("empty.xlsx", "not a complete workbook (BadZipFile)"),
        ("late header.xlsx", "the header lacks Iden_Codigo and Iden_Sede"),
        ("no site.xlsx", "the header lacks Iden_Sede"),
    ]


def test_feeding_sheet_matches_across_xlsx_csv_and_parquet(spark, sample_dir, tmp_path):
    sheet_pdf = (
        pq.read_table(f"{sample_dir}/feeding_sheet.parquet")
        .to_pandas()
        .assign(observaciones='a, "b"\nc')
    )
    files = {
        "xlsx/sheet.xlsx": make_workbook([list(sheet_pdf), *sheet_pdf.values.tolist()]),
        "sheet.csv": sheet_pdf.to_csv(index=False),
    }
    write_files(tmp_path, files)
    expected_df = cast_feeding_sheet(read_table(spark, sample_dir, "feeding_sheet"))
    for path in (
        f"{tmp_path}/xlsx",
        f"{tmp_path}/sheet.csv",
        f"{sample_dir}/feeding_sheet.parquet",
    ):
        assert_same_rows(read_feeding_sheet(spark, path), expected_df)


def test_read_feeding_sheet_raises_on_corrupt_workbook(spark, tmp_path):
    write_files(tmp_path, {"sheet.xlsx": b"not a workbook"})
    with pytest.raises(Exception, match="sheet.xlsx: not a complete workbook"):
        read_feeding_sheet(spark, f"{tmp_path}/sheet.xlsx").collect()


def test_load_curves_builds_catalogue_and_writes_rejected_lines(
    spark, awkward_dir, tmp_path
):
    curves_dir = write_files(tmp_path / "curves", dict(awkward_tables()["curve_files"]))
    assert_same_rows(
        curves.load_curves(spark, curves_dir, str(tmp_path)),
        run_sql(sql.CURVE_CATALOGUE_QUERY, awkward_dir),
    )
    rejection_counts_df = (
        spark.read.parquet(f"{tmp_path}/rejected_curve_lines").groupBy("reason").count()
    )
    assert collect_sorted_rows(rejection_counts_df) == [
        ("repeated_day", 2),
        ("unreadable_day", 4),
    ]
    with pytest.raises(FileNotFoundError, match="z_scores_pc_ninas_who.csv"):
        curves.read_curves(spark, curves_dir)


def test_curves_round_trip_through_csv_with_unit_conversion(
    spark, sample_dir, tmp_path
):
    sd_curves_df = read_table(spark, sample_dir, "sd_curves")
    curves.write_curve_files(sd_curves_df, curves.SD_FILE_SPECS, str(tmp_path))
    percentiles_grams = builders.make_flat_percentile_curves()
    percentiles_kg = [
        row | {"p10": 2.2} if row["measure"] == "peso" else row
        for row in percentiles_grams
    ]
    curve_dfs = curves.read_curves(
        spark,
        write_files(tmp_path, builders.curve_files([], percentiles_kg)),
        percentile_unit="kg",
    )
    assert collect_sorted_rows(curve_dfs[0]) == collect_sorted_rows(sd_curves_df)
    assert_same_rows(
        curve_dfs[1], make_dataframe(spark, "percentile_curves", percentiles_grams)
    )
