"""DuckDB SQL equivalents of the input readers. The other ``sql`` modules build on these fragments.

None of this SQL runs in production. It is an independent reference implementation that the tests
compare results against, and is not designed to scale.
"""

from __future__ import annotations

from sproutline.schemas import FEEDING_VARIABLES

FEEDING_COLUMNS = ", ".join(FEEDING_VARIABLES)


def nan_to_null(value: str) -> str:
    """Return a SQL expression that replaces NaN with null in a double value."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def _parse_decimal(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN ({text})::DOUBLE END"


def _truncate_to_bigint(number: str) -> str:
    return f"TRY_CAST(trunc({number}) AS BIGINT)"


def _parse_epoch_millis(text: str) -> str:
    millis = f"TRY_CAST({text} AS BIGINT)"
    in_range = f"{millis} BETWEEN -9223372036854 AND 9223372036854"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') AND {in_range} THEN {millis} END"


def _mongo_date_to_millis(date: str) -> str:
    return _parse_epoch_millis(f'{date}."$date"."$numberLong"')


def _extract_json_number(json_col: str, path: str) -> str:
    text = f"json_extract_string({json_col}, '$.{path}')"
    is_number = f"json_type({json_col}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {text}::DOUBLE ELSE {_parse_decimal(text)} END"


def _extract_json_integer(json_col: str, path: str) -> str:
    return _truncate_to_bigint(_extract_json_number(json_col, path))


def _extract_json_millis(json_col: str, path: str) -> str:
    return _parse_epoch_millis(
        f"""json_extract_string({json_col}, '$.{path}."$date"."$numberLong"')"""
    )


_GESTATIONAL_AGE_PATH = "Pediatria.ExamenInicialPediatria.EIP_EdadGestacionalAlNacer"

DOCUMENT_CTES = f"""
docs AS (
    SELECT _id AS Paciente_ID, {_mongo_date_to_millis("Identificacion.Iden_FechaParto")} AS born,
        {nan_to_null("Identificacion.Iden_PesoParto")} AS Iden_PesoParto,
        Identificacion.Iden_Sexo, Identificacion.Iden_Sede,
        {nan_to_null("ExamenRecienNacido.ERN_Talla")} AS ERN_Talla,
        {nan_to_null("ExamenRecienNacido.ERN_PC")} AS ERN_PC,
        HospitalizacionDiagnostico.HD_TotalDiasHospital,
        {_GESTATIONAL_AGE_PATH}.EIP_EG_DiasTotales, {_GESTATIONAL_AGE_PATH}.EIP_EG_Selecciono,
        coalesce(len(Antropometria), 0) AS visits
    FROM patient_docs
),
doc_visits AS (
    SELECT _id AS Paciente_ID, position, v.V_id, {_mongo_date_to_millis("v.AN_timestamp")} AS seen,
        {nan_to_null("v.AN_Talla")} AS AN_Talla, {nan_to_null("v.AN_Peso")} AS AN_Peso, {nan_to_null("v.AN_PC")} AS AN_PC
    FROM (
        SELECT _id, unnest(Antropometria) AS v, generate_subscripts(Antropometria, 1) AS position
        FROM patient_docs
    )
)"""

CODE_CTES = """
codes AS (SELECT _id AS Paciente_ID, Identificacion.Iden_Codigo, Identificacion.Iden_Sede FROM code_docs),
pairs AS (SELECT * FROM codes WHERE Iden_Codigo IS NOT NULL AND Iden_Sede IS NOT NULL)"""

SHEET_CTES = f"""
sheet AS (
    SELECT {_truncate_to_bigint(_parse_decimal("trim(Iden_Sede, ' ')"))} AS Iden_Sede,
        {_truncate_to_bigint(_parse_decimal("trim(Iden_Codigo, ' ')"))} AS Iden_Codigo,
        {", ".join(_parse_decimal(f"trim({name}, ' ')") + f" AS {name}" for name in FEEDING_VARIABLES)}
    FROM feeding_sheet
)"""

EXPORT_CTES = f"""
export_objects AS (
    SELECT DISTINCT export_id, exported_at,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END AS doc
    FROM patient_exports
),
exported AS (
    SELECT *, json_extract_string(doc, '$._id."$oid"') AS Paciente_ID FROM export_objects
),
versions AS (
    SELECT export_id, exported_at, Paciente_ID,
        {_extract_json_millis("doc", "Identificacion.Iden_FechaParto")} AS born,
        {_extract_json_number("doc", "Identificacion.Iden_PesoParto")} AS Iden_PesoParto,
        {_extract_json_integer("doc", "Identificacion.Iden_Sexo")} AS Iden_Sexo,
        {_extract_json_integer("doc", "Identificacion.Iden_Sede")} AS Iden_Sede,
        {_extract_json_number("doc", "ExamenRecienNacido.ERN_Talla")} AS ERN_Talla,
        {_extract_json_number("doc", "ExamenRecienNacido.ERN_PC")} AS ERN_PC,
        {_extract_json_integer("doc", "HospitalizacionDiagnostico.HD_TotalDiasHospital")} AS HD_TotalDiasHospital,
        {_extract_json_integer("doc", f"{_GESTATIONAL_AGE_PATH}.EIP_EG_DiasTotales")} AS EIP_EG_DiasTotales,
        json_extract_string(doc, '$.{_GESTATIONAL_AGE_PATH}.EIP_EG_Selecciono') AS EIP_EG_Selecciono,
        len(json_extract(doc, '$.Antropometria[*]')) AS visits
    FROM exported WHERE Paciente_ID IS NOT NULL
),
version_visits AS (
    SELECT export_id, Paciente_ID, position, {_extract_json_integer("v", "V_id")} AS V_id,
        {_extract_json_millis("v", "AN_timestamp")} AS seen, {_extract_json_number("v", "AN_Talla")} AS AN_Talla,
        {_extract_json_number("v", "AN_Peso")} AS AN_Peso, {_extract_json_number("v", "AN_PC")} AS AN_PC
    FROM (
        SELECT export_id, Paciente_ID, unnest(items) AS v, generate_subscripts(items, 1) AS position
        FROM (SELECT *, json_extract(doc, '$.Antropometria[*]') AS items FROM exported)
        WHERE Paciente_ID IS NOT NULL
    )
)"""

FEED_CTES = f"""
feed AS (
    SELECT DISTINCT * REPLACE (
        {nan_to_null("AN_Talla")} AS AN_Talla, {nan_to_null("AN_Peso")} AS AN_Peso, {nan_to_null("AN_PC")} AS AN_PC
    )
    FROM visit_feed
)"""

STAGE_CTES = f"""
measured AS (
    SELECT * REPLACE (
        {nan_to_null("AC_Talla")} AS AC_Talla, {nan_to_null("AC_Peso")} AS AC_Peso, {nan_to_null("AC_PC")} AS AC_PC
    )
    FROM stage_measurements
),
patients AS (
    SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in FEEDING_VARIABLES)})
    FROM stage_patients
)"""

CURVE_CELL_CTES = f"""
expected AS (
    SELECT format(pattern, standard, measure, sex, standard) AS path, standard, sex, measure, headings
    FROM (VALUES
        ('curvas_desviaciones_{{}}/z_scores_{{}}_{{}}_{{}}.csv', 'fenton',
            ['des_3Neg', 'des_2Neg', 'des_1Neg', 'des_0', 'des_1', 'des_2', 'des_3']),
        ('curvas_desviaciones_{{}}/z_scores_{{}}_{{}}_{{}}.csv', 'who',
            ['des_2Neg', 'des_1Neg', 'des_0', 'des_1', 'des_2']),
        ('curvas_percentiles_{{}}/percentiles_{{}}_{{}}_{{}}.csv', 'fenton', ['10'])
    ) kinds(pattern, standard, headings),
    unnest(['ninos', 'ninas']) sexes(sex), unnest(['peso', 'talla', 'pc']) measures(measure)
),
split_files AS (
    SELECT *, [string_split(x, ',')[2:] FOR x IN regexp_split_to_array(content, '\\r?\\n') IF x <> ''] AS grid
    FROM expected JOIN curve_files USING (path)
),
file_lines AS (
    SELECT *, trim(cells[list_position(header, 'days')], ' ') AS day_text,
        CASE WHEN regexp_full_match(day_text, '[0-9]+') THEN TRY_CAST(day_text AS BIGINT) END AS days
    FROM (
        SELECT path, standard, sex, measure, headings, grid[1] AS header, unnest(grid[2:]) AS cells,
            generate_subscripts(grid[2:], 1) AS line_no
        FROM split_files
    )
),
file_cells AS (
    SELECT *, {_parse_decimal("trim(cells[list_position(header, heading)], ' ')")} AS value
    FROM (SELECT *, unnest(headings) AS heading, generate_subscripts(headings, 1) AS place FROM file_lines)
    WHERE days IS NOT NULL
),
catalogue AS (
    SELECT standard, sex, measure, days, if(heading = '10', 'p10', heading) AS threshold, value
    FROM file_cells QUALIFY count(*) OVER (PARTITION BY path, days, heading) = 1
)"""

CURVE_CATALOGUE_QUERY = f"WITH {CURVE_CELL_CTES} SELECT * FROM catalogue"
