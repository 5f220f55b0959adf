"""DuckDB SQL reference implementations of the data quality audits, used to verify results in tests."""

from __future__ import annotations

from sproutline.analytics.sql import (
    WEEKLY_CTES,
    inner_thresholds,
    unpivot_measures,
    count_thresholds_reached,
)
from sproutline.plans.sql import (
    CHART_VALUE_EXPRS,
    COHORT_CTES,
    IS_COMPLETE,
    IS_VALID,
    PATIENT_CTES,
    SEX_NAME_EXPR,
    MEASURE_COLUMNS,
    births,
    build_measured_cte,
    curve_join_condition,
    build_resample_ctes,
)
from sproutline.sources.sql import (
    CODE_CTES,
    CURVE_CELL_CTES,
    DOCUMENT_CTES,
    EXPORT_CTES,
    SHEET_CTES,
    STAGE_CTES,
)

SOURCE_RECONCILIATION = f"""
WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}
SELECT 'doc_without_code' AS issue, Paciente_ID, NULL::BIGINT AS Iden_Sede, NULL::BIGINT AS Iden_Codigo
FROM docs ANTI JOIN pairs USING (Paciente_ID)
UNION ALL
SELECT 'code_without_doc', Paciente_ID, Iden_Sede, Iden_Codigo FROM codes ANTI JOIN docs USING (Paciente_ID)
UNION ALL
SELECT 'site_mismatch', Paciente_ID, codes.Iden_Sede, Iden_Codigo
FROM codes JOIN docs USING (Paciente_ID) WHERE codes.Iden_Sede <> docs.Iden_Sede
UNION ALL
SELECT 'code_without_sheet', Paciente_ID, Iden_Sede, Iden_Codigo
FROM pairs ANTI JOIN sheet USING (Iden_Sede, Iden_Codigo)
UNION ALL
SELECT DISTINCT 'sheet_without_code', NULL, Iden_Sede, Iden_Codigo
FROM sheet ANTI JOIN pairs USING (Iden_Sede, Iden_Codigo)
WHERE Iden_Sede IS NOT NULL AND Iden_Codigo IS NOT NULL"""

COHORT_ATTRITION = f"""
WITH {DOCUMENT_CTES}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES}, {births("docs")}, {build_measured_cte("doc_visits")},
numbers AS (SELECT Paciente_ID, list(AC_Num) AS numbers FROM measured WHERE {IS_VALID} GROUP BY 1),
steps AS (
    SELECT Paciente_ID, CASE WHEN holders IS NULL THEN 1 WHEN c.Iden_Codigo IS NULL THEN 2 WHEN holders > 1 THEN 3
        WHEN p.Iden_Sexo IS NULL THEN 4 WHEN p.Iden_Sexo = 3 THEN 5
        WHEN list_contains(numbers, 0) IS NOT TRUE THEN 6 WHEN NOT list_contains(numbers, 1) THEN 7
        ELSE 8 END::BIGINT AS step
    FROM docs LEFT JOIN candidates c USING (Paciente_ID) LEFT JOIN patients p USING (Paciente_ID)
    LEFT JOIN numbers USING (Paciente_ID)
)
SELECT *, ['incomplete_identity', 'no_code', 'shared_code', 'repeated_sheet_rows', 'undefined_sex',
    'no_valid_birth', 'no_valid_arrival', 'kept'][step] AS outcome
FROM steps"""

SITE_DATA_QUALITY = f"""
WITH {DOCUMENT_CTES},
assessed AS (
    SELECT *, if({IS_COMPLETE}, if(AN_Peso > 500 AND AN_PC > 15 AND AN_Talla > 25, 'good', 'implausible'),
        'incomplete') AS verdict
    FROM doc_visits
),
sites AS (
    SELECT Iden_Sede, count(DISTINCT Paciente_ID) AS documents, count(verdict) AS visits,
        count(*) FILTER (verdict = 'incomplete') AS incomplete,
        count(*) FILTER (verdict = 'implausible') AS implausible,
        count(*) FILTER (verdict <> 'good') / nullif(count(verdict), 0) AS bad_share,
        avg((AN_Talla * 2 = floor(AN_Talla * 2))::INT) FILTER (verdict = 'good') AS rounded_share
    FROM docs LEFT JOIN assessed USING (Paciente_ID) GROUP BY 1
)
SELECT *, CASE WHEN visits > 0 THEN 1 + (SELECT count(*) FROM sites o WHERE o.bad_share < s.bad_share) END
    AS quality_rank
FROM sites s"""

VISIT_SEQUENCE_AUDIT = f"""
WITH {DOCUMENT_CTES},
dated AS (SELECT * FROM doc_visits WHERE V_id IS NOT NULL AND seen IS NOT NULL),
assessed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dated o WHERE o.Paciente_ID = v.Paciente_ID AND o.V_id < v.V_id AND o.seen > v.seen
    ) AS overtaken
    FROM dated v
)
SELECT Paciente_ID, count(*) AS visits, count(*) - count(DISTINCT V_id) AS repeated_numbers,
    greatest(max(V_id), 0) - count(DISTINCT V_id) FILTER (V_id >= 1) AS skipped_numbers,
    count(*) FILTER (V_id = 0) AS numbered_zero, count(*) FILTER (seen < born) AS before_birth,
    count(*) FILTER (overtaken) AS out_of_order
FROM assessed JOIN docs USING (Paciente_ID) GROUP BY 1
HAVING repeated_numbers + skipped_numbers + numbered_zero + before_birth + out_of_order > 0"""

NEAR_DUPLICATE_BIRTHS = f"""
WITH {DOCUMENT_CTES}
SELECT a.Paciente_ID AS id_a, b.Paciente_ID AS id_b, abs(a.born - b.born) AS millis_apart,
    abs(a.Iden_PesoParto - b.Iden_PesoParto) AS grams_apart, a.Iden_Sede = b.Iden_Sede AS same_site
FROM docs a JOIN docs b USING (Iden_Sexo, EIP_EG_DiasTotales)
WHERE id_a < id_b AND millis_apart <= 3600000 AND grams_apart <= 10"""

DUPLICATE_PATIENT_CLUSTERS = f"""
WITH RECURSIVE {DOCUMENT_CTES}, {CODE_CTES},
known AS (SELECT * FROM pairs SEMI JOIN docs USING (Paciente_ID)),
links AS (
    SELECT a.Paciente_ID AS here, b.Paciente_ID AS there FROM known a JOIN known b USING (Iden_Sede, Iden_Codigo)
    UNION
    SELECT a.Paciente_ID, b.Paciente_ID FROM docs a JOIN docs b USING (born, Iden_Sexo, Iden_PesoParto)
),
reach(Paciente_ID, here) AS (
    SELECT Paciente_ID, Paciente_ID FROM docs UNION SELECT Paciente_ID, there FROM reach JOIN links USING (here)
)
SELECT Paciente_ID, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1"""

OUTLIER_FENCE_BREACHES = f"""
WITH {STAGE_CTES}
SELECT Paciente_ID, AC_Num, AC_EG_Dias, measure, value, des_0 - 5 * (des_1 - des_0) AS outlier_neg,
    des_0 + 5 * (des_1 - des_0) AS outlier_pos, if(value < outlier_neg, 'low', 'high') AS side
FROM {unpivot_measures("measured", CHART_VALUE_EXPRS)} JOIN patients USING (Paciente_ID)
JOIN sd_curves c ON {curve_join_condition("c", "name")}
WHERE value < outlier_neg - 1e-9 OR value > outlier_pos + 1e-9"""

MEASUREMENT_REPAIRS = f"""
WITH {STAGE_CTES},
slips(name, slip, factor) AS (
    VALUES ('peso', 'kilograms', 1000), ('peso', 'digit_missing', 10), ('peso', 'digit_too_many', 0.1),
        ('talla', 'metres', 100), ('talla', 'millimetres', 0.1), ('talla', 'swapped', NULL),
        ('pc', 'metres', 100), ('pc', 'millimetres', 0.1), ('pc', 'swapped', NULL)
),
guesses AS (
    SELECT *, if(name = 'peso', 1000, 1) AS unit,
        if(slip = 'swapped', if(name = 'pc', AC_Talla, AC_PC), value * factor) AS suggested
    FROM {unpivot_measures("measured", MEASURE_COLUMNS)} JOIN patients USING (Paciente_ID) JOIN slips USING (name)
)
SELECT Paciente_ID, AC_Num, AC_EG_Dias, measure, value AS recorded, slip, suggested
FROM guesses JOIN sd_curves c ON {curve_join_condition("c", "name")}
WHERE abs(value / unit - des_0) > 5 * (des_1 - des_0) + 1e-9
    AND abs(suggested / unit - des_0) <= 3 * (des_1 - des_0) + 1e-9"""

INTERPOLATION_ERROR = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 7)},
points AS (SELECT Paciente_ID, name, x, value FROM {unpivot_measures("means", MEASURE_COLUMNS)}),
errors AS (
    SELECT h.name AS measure, pow(2, ceil(log2(b.x - a.x)))::BIGINT AS span_up_to,
        100 * ((a.value * (b.x - h.x) + b.value * (h.x - a.x)) / (b.x - a.x) - h.value) / h.value AS error
    FROM points h
    ASOF JOIN points a ON a.Paciente_ID = h.Paciente_ID AND a.name = h.name AND h.x > a.x
    ASOF JOIN points b ON b.Paciente_ID = h.Paciente_ID AND b.name = h.name AND h.x < b.x
)
SELECT measure, span_up_to, count(*) AS weeks, quantile_cont(error, 0.05) AS error_p5,
    median(error) AS error_p50, quantile_cont(error, 0.95) AS error_p95
FROM errors GROUP BY ALL"""

WEANING_WEIGHT_CHECK = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 1)}
SELECT p.Paciente_ID, edaddestete, pesodesteteoxigeno, a.x AS day_before, b.x AS day_after,
    if(a.x = b.x, a.AC_Peso, (a.AC_Peso * (b.x - edaddestete) + b.AC_Peso * (edaddestete - a.x)) / (b.x - a.x))
        AS expected_peso,
    pesodesteteoxigeno / expected_peso AS ratio
FROM patients p
ASOF LEFT JOIN means a ON p.Paciente_ID = a.Paciente_ID AND edaddestete >= a.x
ASOF LEFT JOIN means b ON p.Paciente_ID = b.Paciente_ID AND edaddestete <= b.x
WHERE edaddestete IS NOT NULL AND pesodesteteoxigeno IS NOT NULL"""

CURVE_FILE_CHECKS = f"""
WITH {CURVE_CELL_CTES},
assessed AS (
    SELECT path, line_no, count(*) - count(value) AS bad, bad = 0 AND bool_or(value <= lower) AS unordered
    FROM (SELECT *, lag(value) OVER (PARTITION BY path, line_no ORDER BY place) AS lower FROM file_cells)
    GROUP BY 1, 2
),
counted AS (SELECT *, count(*) OVER (PARTITION BY path, days) AS copies FROM file_lines)
SELECT path, path IN (SELECT path FROM curve_files) AS present, count(line_no) AS data_lines,
    count(line_no) - count(days) AS bad_days, min(days) AS first_day, max(days) AS last_day,
    count(DISTINCT days) FILTER (copies > 1) AS repeated_days,
    coalesce(max(days) - min(days) + 1 - count(DISTINCT days), 0) AS missing_days,
    coalesce(sum(bad), 0)::BIGINT AS bad_values, count(*) FILTER (unordered) AS unordered_lines
FROM expected LEFT JOIN counted USING (path) LEFT JOIN assessed USING (path, line_no) GROUP BY path"""

CURVE_COVERAGE_GAPS = f"""
WITH {WEEKLY_CTES}
SELECT if(AC_EG_Dias <= 280, 'fenton', 'who') AS standard, {SEX_NAME_EXPR} AS sex, name AS measure,
    AC_EG_Dias AS days, count(*) AS patients, count(*) FILTER (observations > 0) AS measured_patients
FROM {unpivot_measures("weeks", CHART_VALUE_EXPRS)} ANTI JOIN sd_curves c ON {curve_join_condition("c", "name")}
WHERE Iden_Sexo IN (1, 2) GROUP BY ALL"""

CURVE_EDITION_IMPACT = f"""
WITH {WEEKLY_CTES}, {CURVE_CELL_CTES},
edition AS (
    SELECT standard, sex, measure, days, list(value) AS steps FROM catalogue
    WHERE threshold NOT IN ('p10', 'des_3Neg', 'des_3') GROUP BY ALL HAVING count(value) = 5
),
moves AS (
    SELECT Paciente_ID, if(AC_EG_Dias <= 280, 'fenton', 'who') AS standard, name AS measure,
        if(o.days IS NULL, -1, {count_thresholds_reached("value + 1e-9", inner_thresholds("o"))}) AS old_band,
        if(n.days IS NULL, -1, {count_thresholds_reached("value + 1e-9", "steps")}) AS new_band
    FROM {unpivot_measures("weeks", CHART_VALUE_EXPRS)}
    LEFT JOIN sd_curves o ON {curve_join_condition("o", "name")} LEFT JOIN edition n ON {curve_join_condition("n", "name")}
)
SELECT standard, measure, old_band, new_band, count(*) AS weeks, count(DISTINCT Paciente_ID) AS patients
FROM moves GROUP BY ALL"""

EXPORT_FIELD_PROFILE = f"""
WITH {EXPORT_CTES}
SELECT replace(regexp_replace(t.fullkey[3:], '\\[[0-9]+\\]', '[]', 'g'), '"', '') AS path,
    CASE WHEN t.type = 'VARCHAR' THEN 'string' WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(t.type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT export_id) AS exports
FROM export_objects, json_tree(doc) t WHERE t.fullkey <> '$' GROUP BY 1, 2"""
