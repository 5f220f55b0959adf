"""The two stages restated as DuckDB SQL, for the tests to compare with."""

from __future__ import annotations

from sproutline.sources.sql import (
    CODE_CTES,
    DOCUMENT_CTES,
    EXPORT_CTES,
    FEEDING_COLUMNS,
    SHEET_CTES,
    STAGE_CTES,
)

HAS_IDENTITY = "born IS NOT NULL AND Iden_PesoParto IS NOT NULL AND Iden_Sexo IS NOT NULL AND Iden_Sede IS NOT NULL"
IS_COMPLETE = (
    "V_id IS NOT NULL AND seen IS NOT NULL AND AN_Talla + AN_Peso + AN_PC IS NOT NULL"
)
IS_VALID = "AC_EG_Dias >= 171 AND AC_Peso > 500 AND AC_PC > 15 AND AC_Talla > 25"
MEASURE_COLUMNS = {"peso": "AC_Peso", "talla": "AC_Talla", "pc": "AC_PC"}
CHART_VALUE_EXPRS = {**MEASURE_COLUMNS, "peso": "AC_Peso / 1000"}


def millis_to_timestamp(millis: str) -> str:
    """Epoch milliseconds as a timestamp."""
    return f"timezone('UTC', epoch_ms({millis}))"


def births(documents: str) -> str:
    """The table ``births``, in which each section of a document is complete or null."""
    exam = "ERN_Talla IS NOT NULL AND ERN_PC IS NOT NULL"
    gestation = "EIP_EG_DiasTotales IS NOT NULL AND EIP_EG_Selecciono IS NOT NULL"
    gates = {
        **dict.fromkeys(
            ["born", "Iden_PesoParto", "Iden_Sexo", "Iden_Sede"], HAS_IDENTITY
        ),
        **dict.fromkeys(["ERN_Talla", "ERN_PC"], exam),
        **dict.fromkeys(["EIP_EG_DiasTotales", "EIP_EG_Selecciono"], gestation),
    }
    gated = ", ".join(
        f"CASE WHEN {gate} THEN {name} END AS {name}" for name, gate in gates.items()
    )
    return f"births AS (SELECT * REPLACE ({gated}) FROM {documents})"


def build_measured_cte(visits: str) -> str:
    """The table ``measured``, from ``births`` and a table of visits."""
    return f"""
measured AS (
    SELECT Paciente_ID, V_id AS AC_Num, AN_Talla AS AC_Talla, AN_Peso AS AC_Peso, AN_PC AS AC_PC,
        EIP_EG_DiasTotales + floor((seen - born) / 86400000)::BIGINT AS AC_EG_Dias
    FROM {visits} JOIN births USING (Paciente_ID) WHERE {IS_COMPLETE}
    UNION ALL
    SELECT Paciente_ID, 0, ERN_Talla, Iden_PesoParto, ERN_PC, EIP_EG_DiasTotales
    FROM births WHERE born IS NOT NULL
)"""


def build_resample_ctes(rows: str, days: int) -> str:
    """The tables ``means`` and ``series``: a grid of steps of ``days``, filled through as-of joins."""
    lines = ", ".join(
        f"if(a.x = b.x, a.{size}, a.{size} + (b.{size} - a.{size}) / (b.x - a.x) * (g.x - a.x)) AS {size}"
        for size in MEASURE_COLUMNS.values()
    )
    return f"""
means AS (
    SELECT Paciente_ID, AC_EG_Dias // {days} AS x, avg(AC_Peso) AS AC_Peso, avg(AC_Talla) AS AC_Talla,
        avg(AC_PC) AS AC_PC, count(*) AS n
    FROM {rows} GROUP BY 1, 2
),
grid AS (SELECT Paciente_ID, min(x) AS x0, unnest(range(min(x), max(x) + 1)) AS x FROM means GROUP BY 1),
series AS (
    SELECT g.Paciente_ID, g.x, g.x - g.x0 AS AC_Num, g.x * {days} AS AC_EG_Dias, {lines},
        if(a.x = g.x, a.n, 0) AS observations
    FROM grid g
    ASOF JOIN means a ON g.Paciente_ID = a.Paciente_ID AND g.x >= a.x
    ASOF JOIN means b ON g.Paciente_ID = b.Paciente_ID AND g.x <= b.x
)"""


def curve_join_condition(curve: str, measure: str) -> str:
    """The condition on which a row with a sex and an age meets its deviation curve."""
    return (
        f"{curve}.measure = {measure} AND {curve}.sex = {SEX_NAME_EXPR} AND {curve}.days = AC_EG_Dias "
        f"AND {curve}.standard = if(AC_EG_Dias <= 280, 'fenton', 'who')"
    )


def _band_label_exprs(measure: str, applies: str) -> str:
    value = CHART_VALUE_EXPRS[measure]
    size = MEASURE_COLUMNS[measure]
    band = f"""CASE WHEN NOT coalesce({applies}, false) THEN NULL
        WHEN AC_EG_Dias <= 280 THEN CASE
            WHEN {value} < {measure}.des_3Neg THEN ['#ff7402', 'outlier_neg', NULL]
            WHEN {value} < {measure}.des_2Neg THEN ['#8310cc', 'des_3Neg', 'des_2Neg']
            WHEN {value} < {measure}.des_1Neg THEN ['#0e7dc2', 'des_2Neg', 'des_1Neg']
            WHEN {value} < {measure}.des_0 THEN ['#08c754', 'des_1Neg', 'des_0']
            WHEN {value} < {measure}.des_1 THEN ['#08c754', 'des_0', 'des_1']
            WHEN {value} < {measure}.des_2 THEN ['#0e7dc2', 'des_1', 'des_2']
            WHEN {value} < {measure}.des_3 THEN ['#8310cc', 'des_2', 'des_3']
            ELSE ['#ff7402', NULL, 'outlier_pos'] END
        WHEN {value} < {measure}.des_2Neg THEN ['#bd8f5d', 'outlier_neg', NULL]
        WHEN {value} < {measure}.des_1Neg THEN ['#749eb8', 'des_2Neg', 'des_1Neg']
        WHEN {value} < {measure}.des_0 THEN ['#73bc90', 'des_1Neg', 'des_0']
        WHEN {value} < {measure}.des_1 THEN ['#73bc90', 'des_0', 'des_1']
        WHEN {value} < {measure}.des_2 THEN ['#749eb8', 'des_1', 'des_2']
        ELSE ['#bd8f5d', NULL, 'outlier_pos'] END"""
    return ", ".join(
        f"({band})[{n}] AS {size}_{part}"
        for n, part in enumerate(["color", "min", "max"], 1)
    )


SEX_NAME_EXPR = "CASE Iden_Sexo WHEN 1 THEN 'ninos' WHEN 2 THEN 'ninas' END"
CURVE_JOINS = " ".join(
    f"LEFT JOIN sd_curves {name} ON {curve_join_condition(name, repr(name))}"
    for name in MEASURE_COLUMNS
)

PATIENT_CTES = f"""
candidates AS (
    SELECT Paciente_ID, Iden_Sexo, HD_TotalDiasHospital, Iden_Codigo, pairs.Iden_Sede,
        count(*) OVER (PARTITION BY Iden_Codigo, pairs.Iden_Sede) AS holders
    FROM (SELECT * FROM docs WHERE {HAS_IDENTITY}) LEFT JOIN pairs USING (Paciente_ID)
),
matched AS (
    SELECT *, count(*) OVER (PARTITION BY Paciente_ID) AS matches
    FROM candidates LEFT JOIN sheet USING (Iden_Sede, Iden_Codigo) WHERE holders = 1
),
patients AS (
    SELECT Iden_Sexo, HD_TotalDiasHospital, Iden_Sede, Iden_Codigo, {FEEDING_COLUMNS}, Paciente_ID
    FROM matched WHERE matches = 1 AND Iden_Codigo IS NOT NULL
)"""

COHORT_CTES = f"""
valid AS (SELECT * FROM measured WHERE {IS_VALID}),
cohort AS (
    SELECT * FROM patients WHERE Iden_Sexo <> 3
        AND Paciente_ID IN (SELECT Paciente_ID FROM valid WHERE AC_Num = 0)
        AND Paciente_ID IN (SELECT Paciente_ID FROM valid WHERE AC_Num = 1)
),
validated AS (SELECT * FROM valid JOIN cohort USING (Paciente_ID))"""

COHORT_WEEK_CTES = f"""{COHORT_CTES}, {build_resample_ctes("validated", 7)},
weeks AS (SELECT *, x AS Semana FROM series JOIN cohort USING (Paciente_ID))"""

BAND_CTES = f"""{COHORT_WEEK_CTES},
bands AS (
    SELECT Paciente_ID, Semana, AC_Peso / 1000 AS peso_kg, AC_PC, AC_Talla, AC_EG_Dias, AC_Num,
        {", ".join(_band_label_exprs(name, "Iden_Sexo IN (1, 2)") for name in MEASURE_COLUMNS)}
    FROM weeks {CURVE_JOINS}
),
band_table AS (SELECT * RENAME (peso_kg AS AC_Peso) FROM bands)"""

_FLAG_EXPRS = ", ".join(
    f"coalesce(bool_or(AC_Num = {number} AND measure = '{name}' AND {size} < p10), false) AS {flag}{size[2:]}"
    for flag, number in (("RCIU", 0), ("RCEU", 1))
    for name, size in MEASURE_COLUMNS.items()
)
FLAGS_CTE = f"""
flags AS (
    SELECT Paciente_ID, {_FLAG_EXPRS}
    FROM validated LEFT JOIN percentile_curves ON sex = {SEX_NAME_EXPR} AND days = AC_EG_Dias GROUP BY 1
)"""


def _build_null_check(place: int, table: str, rows: str, *fields: str) -> str:
    stored_as = {"Iden_FechaParto": "born", "AN_timestamp": "seen"}
    first = f"list_position([{', '.join(f'{stored_as.get(field, field)} IS NULL' for field in fields)}], true)"
    return (
        f"SELECT '{table}' AS table_name, {list(fields)}[{first}] AS column_name, Paciente_ID, "
        f"{place} * 10 + {first} AS section FROM {rows} WHERE {first} > 0"
    )


_NULL_AUDIT_CTES = f"""
audited_visits AS (
    SELECT * FROM doc_visits UNION ALL BY NAME SELECT Paciente_ID FROM docs WHERE visits = 0
),
null_rows AS (
    {_build_null_check(1, "ExamenRecienNacido", "docs", "ERN_Talla", "ERN_PC")} UNION ALL
    {_build_null_check(2, "HospitalizacionDiagnostico", "docs", "HD_TotalDiasHospital")} UNION ALL
    {_build_null_check(3, "Antropometria", "audited_visits", "V_id", "AN_timestamp", "AN_Talla", "AN_Peso", "AN_PC")}
    UNION ALL
    {_build_null_check(4, "Identificacion", "docs", "Iden_FechaParto", "Iden_PesoParto", "Iden_Sexo", "Iden_Sede")}
    UNION ALL
    {_build_null_check(5, "Identificacion_codigo", "codes", "Iden_Codigo", "Iden_Sede")} UNION ALL
    {_build_null_check(6, "EIP_EG", "docs", "EIP_EG_DiasTotales", "EIP_EG_Selecciono")}
)"""

_DUPLICATE_AUDIT_CTE = """
duplicate_rows AS (
    SELECT 'datos_pacientes' AS table_name, 'duplicate' AS reason, Paciente_ID, Iden_Sede, Iden_Codigo
    FROM candidates WHERE holders > 1
    UNION ALL
    SELECT 'tabla_pacientes_alim_ox', if(matches > 1, 'duplicate', 'null_key'), Paciente_ID, Iden_Sede,
        Iden_Codigo
    FROM matched WHERE matches > 1 OR Iden_Codigo IS NULL
    UNION ALL
    SELECT 'tabla_pacientes_alim_ox', 'null_key', NULL, Iden_Sede, Iden_Codigo
    FROM sheet WHERE Iden_Sede IS NULL OR Iden_Codigo IS NULL
)"""

_VALIDATION_CTES = f"""{STAGE_CTES}, {COHORT_CTES},
rules AS (
    SELECT unnest(range(1, 13)) AS rule_no, unnest([
        'Sexo no es 3', 'No tiene antopometria de nacimiento o esta no tiene valores validos',
        'No tiene anrtopometria de llegada o esta no tiene valores validos', 'edad < 171', 'nacimiento nulo',
        'peso nulo', 'pc nulo', 'talla nula', 'peso < 500 gr', 'pc < 15 cm', 'talla < 25 cm',
        'no tiene datos paciente'
    ]) AS rule
),
verdicts AS (
    SELECT Paciente_ID, NULL::BIGINT AS AC_Num, unnest(range(1, 4)) AS rule_no, unnest([
        Iden_Sexo <> 3, list_contains(numbers, 0), list_contains(numbers, 1)
    ]) AS passes
    FROM patients
    LEFT JOIN (SELECT Paciente_ID, list(DISTINCT AC_Num) AS numbers FROM valid GROUP BY 1) USING (Paciente_ID)
    UNION ALL
    SELECT Paciente_ID, AC_Num, unnest(range(4, 13)), unnest([
        AC_EG_Dias >= 171, AC_EG_Dias IS NOT NULL, AC_Peso IS NOT NULL, AC_PC IS NOT NULL,
        AC_Talla IS NOT NULL, AC_Peso > 500, AC_PC > 15, AC_Talla > 25, Iden_Sexo IS NOT NULL
    ])
    FROM measured LEFT JOIN cohort USING (Paciente_ID)
),
failures AS (
    SELECT rule_no, rule, Paciente_ID, AC_Num FROM verdicts JOIN rules USING (rule_no) WHERE passes IS NOT TRUE
),
tallies AS (
    SELECT rule_no, rule, count(Paciente_ID) AS checked,
        count(Paciente_ID) FILTER (passes IS NOT TRUE) AS failed
    FROM rules LEFT JOIN verdicts USING (rule_no) GROUP BY 1, 2
)"""

BIRTH_RECORDS = f"""
WITH {DOCUMENT_CTES}, {births("docs")}
SELECT Paciente_ID, {millis_to_timestamp("born")} AS Iden_FechaParto, * EXCLUDE (Paciente_ID, born, visits) FROM births"""

IDENTITY = f"""
WITH {DOCUMENT_CTES}
SELECT Paciente_ID, {millis_to_timestamp("born")} AS Iden_FechaParto, Iden_PesoParto, Iden_Sexo, Iden_Sede
FROM docs WHERE {HAS_IDENTITY}"""

NEWBORN_EXAM = f"WITH {DOCUMENT_CTES} SELECT Paciente_ID, ERN_Talla, ERN_PC FROM docs WHERE ERN_Talla + ERN_PC IS NOT NULL"

HOSPITAL_STAY = f"""
WITH {DOCUMENT_CTES} SELECT Paciente_ID, HD_TotalDiasHospital FROM docs WHERE HD_TotalDiasHospital IS NOT NULL"""

GESTATIONAL_AGE = f"""
WITH {DOCUMENT_CTES} SELECT Paciente_ID, EIP_EG_DiasTotales, EIP_EG_Selecciono FROM docs
WHERE EIP_EG_DiasTotales IS NOT NULL AND EIP_EG_Selecciono IS NOT NULL"""

COMPLETE_VISITS = f"""
WITH {DOCUMENT_CTES}
SELECT Paciente_ID, position, V_id, {millis_to_timestamp("seen")} AS AN_timestamp, AN_Talla, AN_Peso, AN_PC
FROM doc_visits WHERE {IS_COMPLETE}"""

IDENTITY_CODES = f"WITH {CODE_CTES} SELECT * FROM pairs"

MEASUREMENTS = f"WITH {DOCUMENT_CTES}, {births('docs')}, {build_measured_cte('doc_visits')} SELECT * FROM measured"

SCAN_PATIENT_EXPORTS = f"""
WITH {EXPORT_CTES}
SELECT export_id, if(doc IS NULL, 'malformed', if(e.Paciente_ID IS NULL, 'no_id', 'ok')) AS status,
    v.Paciente_ID, {millis_to_timestamp("born")} AS Iden_FechaParto, Iden_PesoParto, Iden_Sexo, Iden_Sede, ERN_Talla,
    ERN_PC, HD_TotalDiasHospital, EIP_EG_DiasTotales, visits,
    CASE WHEN visits IS NOT NULL THEN coalesce(complete, 0) END AS complete_visits
FROM exported e LEFT JOIN versions v USING (export_id)
LEFT JOIN (SELECT export_id, count(*) AS complete FROM version_visits WHERE {IS_COMPLETE} GROUP BY 1)
    USING (export_id)"""

PATIENT_TABLE = f"""
WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES} SELECT * EXCLUDE (holders) FROM candidates WHERE holders = 1"""

ENRICHED_PATIENTS = f"WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES} SELECT * FROM patients"

NULL_AUDIT = f"WITH {DOCUMENT_CTES}, {CODE_CTES}, {_NULL_AUDIT_CTES} SELECT * EXCLUDE (section) FROM null_rows"

DUPLICATE_AUDIT = f"WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES}, {_DUPLICATE_AUDIT_CTE} SELECT * FROM duplicate_rows"

CLEANING_REPORT = f"""
WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES}, {_NULL_AUDIT_CTES}, {_DUPLICATE_AUDIT_CTE},
report(section, is_entry, line) AS (
    VALUES (0, false, 'Filas eliminadas por valores nulos:'),
        (100, false, 'Filas eliminadas por valores duplicados:')
    UNION ALL
    SELECT DISTINCT section, false, 'Para la tabla ''' || table_name || ''', en la columna ''' || column_name
        || ''', se eliminaron las siguientes filas debido a valores NaN:'
    FROM null_rows
    UNION ALL
    SELECT section, false, 'Para la tabla ''' || name || ''' se eliminaron las siguientes filas'
        || ' debido a valores de ''Iden_Sede'',''Iden_Codigo'' duplicados '
    FROM (VALUES (101, 'datos_pacientes'), (102, 'tabla_pacientes_alim_ox')) checks(section, name)
    UNION ALL
    SELECT section, true, 'id: ' || Paciente_ID FROM null_rows
    UNION ALL
    SELECT if(table_name = 'datos_pacientes', 101, 102), true, 'id: ' || Paciente_ID
    FROM duplicate_rows WHERE reason = 'duplicate'
)
SELECT row_number() OVER (ORDER BY section, is_entry, line) AS line_no, line FROM report"""

VALIDATED_PATIENTS = f"WITH {STAGE_CTES}, {COHORT_CTES} SELECT Paciente_ID, Iden_Sexo, Iden_Sede, Iden_Codigo FROM cohort"

VALIDATED_MEASUREMENTS = f"""
WITH {STAGE_CTES}, {COHORT_CTES} SELECT Paciente_ID, AC_Num, AC_Talla, AC_Peso, AC_PC, AC_EG_Dias FROM validated"""

VALIDATION_FAILURES = f"WITH {_VALIDATION_CTES} SELECT * FROM failures"

RULE_FAILURE_COUNTS = f"WITH {_VALIDATION_CTES} SELECT * FROM tallies"

VALIDATION_REPORT = f"""
WITH {_VALIDATION_CTES},
report AS (
    SELECT rule_no, NULL AS Paciente_ID, NULL AS AC_Num,
        'Filas ' || if(rule_no <= 3, 'pacientes', 'antropometrias') || ' eliminadas por ' || rule || ': '
        || failed AS line
    FROM tallies
    UNION ALL
    SELECT rule_no, Paciente_ID, AC_Num, if(rule_no <= 3, 'paciente con id ' || Paciente_ID || ' eliminado ',
        'ant ' || AC_Num || ' de paciente ' || Paciente_ID || ' eliminada')
    FROM failures
)
SELECT row_number() OVER (ORDER BY rule_no, Paciente_ID NULLS FIRST, AC_Num) AS line_no, line FROM report"""

GROWTH_RESTRICTION_FLAGS = f"WITH {STAGE_CTES}, {COHORT_CTES}, {FLAGS_CTE} SELECT * FROM cohort JOIN flags USING (Paciente_ID)"

WEEKLY_SERIES = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 7)}
SELECT Paciente_ID, x AS Semana, AC_Peso, AC_PC, AC_Talla, AC_EG_Dias, AC_Num, observations FROM series"""

DAILY_SERIES = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("validated", 1)}
SELECT Paciente_ID, AC_EG_Dias, AC_Peso, AC_Talla, AC_PC, observations > 0 AS observed FROM series"""

BAND_MEASUREMENTS = f"""
WITH {STAGE_CTES}, {COHORT_CTES}
SELECT valid.*, {", ".join(_band_label_exprs(name, f"{name}.days IS NOT NULL") for name in MEASURE_COLUMNS)}
FROM valid LEFT JOIN patients USING (Paciente_ID) {CURVE_JOINS}"""

GROWTH_BANDS = f"WITH {STAGE_CTES}, {BAND_CTES} SELECT * FROM band_table"

DOCUMENT_GROWTH_BANDS = f"""
WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES}, {births("docs")}, {build_measured_cte("doc_visits")}, {BAND_CTES}
SELECT * FROM band_table"""
