"""DuckDB SQL equivalents of the analytics queries, used as reference implementations in tests."""

from __future__ import annotations

from sproutline.plans.sql import (
    CHART_VALUE_EXPRS,
    COHORT_CTES,
    COHORT_WEEK_CTES,
    CURVE_JOINS,
    FLAGS_CTE,
    IS_VALID,
    MEASURE_COLUMNS,
    curve_join_condition,
    build_resample_ctes,
)
from sproutline.sources.sql import DOCUMENT_CTES, STAGE_CTES


def unpivot_measures(relation: str, value_exprs: dict[str, str]) -> str:
    """Build a subquery that unpivots the measures into ``name`` and ``value`` columns."""
    unnest_exprs = f"unnest({list(value_exprs)}) AS name, unnest([{', '.join(value_exprs.values())}]) AS value"
    return f"(SELECT *, {unnest_exprs} FROM {relation})"


def inner_thresholds(curve_alias: str) -> str:
    """Build a SQL list of a curve row's thresholds from -2 to +2 SD."""
    return f"[{curve_alias}.des_2Neg, {curve_alias}.des_1Neg, {curve_alias}.des_0, {curve_alias}.des_1, {curve_alias}.des_2]"


def standard_thresholds(curve_alias: str) -> str:
    """Build a SQL list of all thresholds used by a curve row's growth standard."""
    inner_list = inner_thresholds(curve_alias)
    return f"if({curve_alias}.standard = 'fenton', [{curve_alias}.des_3Neg] || {inner_list} || [{curve_alias}.des_3], {inner_list})"


def count_thresholds_reached(value: str, thresholds: str) -> str:
    """Build a SQL expression that counts the thresholds at or below a value."""
    return f"len([t FOR t IN {thresholds} IF t <= {value}])"


def _z_score(measure: str) -> str:
    value = CHART_VALUE_EXPRS[measure]
    thresholds = f"{measure}_steps"
    lower_index = f"least(greatest({count_thresholds_reached(value, thresholds)}, 1), len({thresholds}) - 1)"
    return f"""CASE WHEN {thresholds} = list_sort(list_distinct({thresholds})) THEN {lower_index} - (len({thresholds}) + 1) / 2
        + ({value} - {thresholds}[{lower_index}]) / ({thresholds}[{lower_index} + 1] - {thresholds}[{lower_index}]) END AS z_{measure}"""


WEEKLY_CTES = f"{STAGE_CTES}, {COHORT_WEEK_CTES}"

_WEEKLY_WEIGHT_CTES = f"""{WEEKLY_CTES},
weighed AS (
    SELECT Paciente_ID, Iden_Sexo, Semana, AC_Num, AC_Peso / 1000 AS kg, c.*
    FROM weeks LEFT JOIN sd_curves c ON {curve_join_condition("c", "'peso'")}
)"""

_WEEKLY_BAND_CTES = f"""{WEEKLY_CTES},
charted AS (
    SELECT Paciente_ID, Iden_Sexo, Semana, measure, standard,
        {count_thresholds_reached("value + 1e-9", standard_thresholds("c"))} AS band,
        {count_thresholds_reached("value + 1e-9", inner_thresholds("c"))} AS inner_band
    FROM {unpivot_measures("weeks", CHART_VALUE_EXPRS)} JOIN sd_curves c ON {curve_join_condition("c", "name")}
)"""

FOLLOWUP_SPAN = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 7)},
runs AS (SELECT *, sum(observations) OVER (PARTITION BY Paciente_ID ORDER BY x) AS run FROM series),
spans AS (
    SELECT Paciente_ID, min(first_week) AS first_week, max(last_week) AS last_week, count(*) AS observed,
        sum(filled)::BIGINT AS filled, max(filled) AS longest
    FROM (
        SELECT Paciente_ID, min(x) AS first_week, max(x) AS last_week, count(*) - 1 AS filled
        FROM runs GROUP BY Paciente_ID, run
    ) GROUP BY 1
)
SELECT Paciente_ID, count(*) AS measurements, count(*) FILTER ({IS_VALID}) AS valid_measurements,
    first_week, last_week, coalesce(observed, 0) AS observed_weeks, coalesce(filled, 0) AS filled_weeks,
    coalesce(longest, 0) AS longest_gap
FROM measured LEFT JOIN spans USING (Paciente_ID) GROUP BY ALL"""

MEASUREMENT_Z_SCORES = f"""
WITH {STAGE_CTES}, {COHORT_CTES}
SELECT Paciente_ID, AC_Num, AC_EG_Dias, {", ".join(map(_z_score, MEASURE_COLUMNS))}
FROM (
    SELECT validated.*, {", ".join(f"{standard_thresholds(name)} AS {name}_steps" for name in MEASURE_COLUMNS)}
    FROM validated {CURVE_JOINS}
)"""

GROWTH_VELOCITY = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {build_resample_ctes("valid", 1)}
SELECT b.Paciente_ID, a.x AS from_day, b.x AS to_day, (b.AC_Peso - a.AC_Peso) / (b.x - a.x) AS grams_per_day,
    grams_per_day / ((a.AC_Peso + b.AC_Peso) / 2 / 1000) AS grams_per_kg_day,
    7 * (b.AC_Talla - a.AC_Talla) / (b.x - a.x) AS talla_cm_per_week,
    7 * (b.AC_PC - a.AC_PC) / (b.x - a.x) AS pc_cm_per_week
FROM means b ASOF JOIN means a ON a.Paciente_ID = b.Paciente_ID AND b.x > a.x"""

_SNAPSHOT_COLUMNS = ", ".join(
    f"max({column}) FILTER (Semana = {week}) AS {name}_{week}"
    for week in (40, 53, 66, 92)
    for name, column in MEASURE_COLUMNS.items()
)
MILESTONE_SNAPSHOTS = f"WITH {WEEKLY_CTES} SELECT Paciente_ID, Iden_Sede, Iden_Sexo, {_SNAPSHOT_COLUMNS} FROM weeks GROUP BY ALL"

LOW_WEIGHT_EPISODES = f"""
WITH {_WEEKLY_WEIGHT_CTES},
marked AS (SELECT *, coalesce(kg < des_2Neg - 1e-9, false) AS low FROM weighed),
runs AS (SELECT *, count(*) FILTER (NOT low) OVER (PARTITION BY Paciente_ID ORDER BY Semana) AS run FROM marked),
episodes AS (
    SELECT Paciente_ID, min(Semana) AS first_week, max(Semana) AS last_week, count(*) AS weeks,
        min(kg / des_0) AS lowest_ratio
    FROM runs WHERE low GROUP BY Paciente_ID, run
)
SELECT e.*, if(n.Semana IS NULL, 'followup_ended', if(n.days IS NULL, 'no_curve', 'recovered')) AS ending
FROM episodes e LEFT JOIN weighed n ON n.Paciente_ID = e.Paciente_ID AND n.Semana = last_week + 1"""

WEIGHT_FALTERING = f"""
WITH {_WEEKLY_BAND_CTES},
banded AS (SELECT Paciente_ID, Semana, inner_band AS band FROM charted WHERE measure = 'peso'),
drops AS (
    SELECT b.*, a.Semana AS peak_week, a.band AS peak_band
    FROM banded b JOIN banded a ON a.Paciente_ID = b.Paciente_ID AND a.Semana < b.Semana
    WHERE a.band - b.band >= 2
)
SELECT *, count(DISTINCT Semana) OVER (PARTITION BY Paciente_ID) AS faltering_weeks FROM drops
QUALIFY row_number() OVER (PARTITION BY Paciente_ID ORDER BY Semana, peak_band DESC, peak_week DESC) = 1"""

CONDITIONAL_WEIGHT_GAIN = f"""
WITH {WEEKLY_CTES},
scored AS (
    SELECT Paciente_ID, Iden_Sexo, Semana, {_z_score("peso")}
    FROM (SELECT *, {standard_thresholds("c")} AS peso_steps FROM weeks JOIN sd_curves c ON {curve_join_condition("c", "'peso'")})
),
pairs AS (
    SELECT Paciente_ID, Iden_Sexo, a.z_peso AS x, b.z_peso AS y, 1 / (1 + pow(x / 5, 8)) / (1 + pow(y / 5, 8)) AS w
    FROM scored a JOIN scored b USING (Paciente_ID, Iden_Sexo) WHERE a.Semana = 40 AND b.Semana = 66
),
centred AS (
    SELECT *, w / sum(w) OVER sex AS share, x - sum(w * x) OVER sex / sum(w) OVER sex AS dx,
        y - sum(w * y) OVER sex / sum(w) OVER sex AS dy
    FROM pairs WINDOW sex AS (PARTITION BY Iden_Sexo)
),
residuals AS (
    SELECT *, dy - dx * sum(w * dx * dy) OVER sex / sum(w * dx * dx) OVER sex AS rest
    FROM centred WINDOW sex AS (PARTITION BY Iden_Sexo)
),
gains AS (SELECT *, rest / sqrt(sum(share * rest * rest) OVER (PARTITION BY Iden_Sexo)) AS gain_score FROM residuals)
SELECT Paciente_ID, x AS z_term, y AS z_six_months, gain_score, gain_score < -1.644853627 AS slow_gain,
    greatest(abs(x), abs(y)) > 5 + 1e-9 AS implausible
FROM gains"""

EARLY_WEIGHT_GAIN_FITS = f"""
WITH {STAGE_CTES}, {COHORT_CTES}
SELECT Paciente_ID, count(*) AS points, covar_pop(AC_Peso, AC_EG_Dias) / var_pop(AC_EG_Dias) AS grams_per_day,
    avg(AC_Peso) + grams_per_day * (280 - avg(AC_EG_Dias)) AS peso_at_term,
    CASE WHEN count(DISTINCT AC_Peso) > 1 THEN pow(corr(AC_Peso, AC_EG_Dias), 2) END AS r_squared
FROM validated WHERE AC_Num >= 1 AND AC_EG_Dias <= 308 GROUP BY 1 HAVING count(DISTINCT AC_EG_Dias) > 1"""

PATIENT_CHART_EXPORT = f"""
WITH {WEEKLY_CTES}
SELECT Paciente_ID, Iden_Sede, Iden_Sexo, min(Semana) AS first_week,
    list(AC_Peso / 1000 ORDER BY Semana) AS peso_kg, list(AC_Talla ORDER BY Semana) AS talla,
    list(AC_PC ORDER BY Semana) AS pc, list(des_0 ORDER BY Semana) AS peso_median_kg
FROM weeks LEFT JOIN sd_curves c ON {curve_join_condition("c", "'peso'")} GROUP BY ALL"""

BAND_DISTRIBUTION = f"""
WITH {_WEEKLY_BAND_CTES}
SELECT Iden_Sexo, Semana, measure, band, standard, count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY Iden_Sexo, Semana, measure) AS share
FROM charted GROUP BY 1, 2, 3, 4, 5"""

BAND_TRANSITIONS = f"""
WITH {_WEEKLY_BAND_CTES},
moves AS (
    SELECT a.measure, if(a.Semana < 40, 'fenton', if(a.Semana = 40, 'switch', 'who')) AS phase,
        a.inner_band AS from_band, b.inner_band AS to_band, count(*) AS moves
    FROM charted a JOIN charted b
        ON a.Paciente_ID = b.Paciente_ID AND a.measure = b.measure AND a.Semana + 1 = b.Semana
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY measure, phase, from_band) AS share FROM moves"""

RESTRICTION_PREVALENCE = f"""
WITH {STAGE_CTES}, {COHORT_CTES}, {FLAGS_CTE},
maturity AS (
    SELECT Paciente_ID, min(AC_EG_Dias) AS age,
        if(age < 196, 'extreme', if(age < 224, 'very', if(age < 259, 'moderate', 'term'))) AS prematurity
    FROM validated WHERE AC_Num = 0 GROUP BY 1
)
SELECT Iden_Sede, Iden_Sexo, prematurity, count(*) AS patients, count(*) FILTER (RCIU_Peso) AS rciu,
    count(*) FILTER (RCEU_Peso) AS rceu, count(*) FILTER (RCEU_Peso AND NOT RCIU_Peso) AS acquired,
    avg(RCIU_Peso::INT) AS rciu_rate, avg(RCEU_Peso::INT) AS rceu_rate
FROM cohort JOIN flags USING (Paciente_ID) JOIN maturity USING (Paciente_ID)
GROUP BY CUBE (Iden_Sede, Iden_Sexo, prematurity) HAVING count(*) > 0"""

CATCH_UP_SURVIVAL = f"""
WITH {_WEEKLY_WEIGHT_CTES},
subjects AS (
    SELECT Iden_Sexo, min(AC_Num) FILTER (kg >= des_1Neg) AS caught, coalesce(caught, max(AC_Num)) AS ending
    FROM weighed WHERE Paciente_ID IN (SELECT Paciente_ID FROM weighed WHERE AC_Num = 0 AND kg < des_1Neg)
    GROUP BY Paciente_ID, Iden_Sexo
),
life_table AS (
    SELECT Iden_Sexo, weeks, count(*) FILTER (ending >= weeks) AS at_risk,
        count(caught) FILTER (ending = weeks) AS caught_up,
        count(*) FILTER (ending = weeks AND caught IS NULL) AS censored
    FROM (SELECT DISTINCT Iden_Sexo, ending AS weeks FROM subjects) JOIN subjects USING (Iden_Sexo) GROUP BY ALL
)
SELECT *, product(1 - caught_up / at_risk) OVER (PARTITION BY Iden_Sexo ORDER BY weeks) AS still_below
FROM life_table"""

GROWTH_BY_FEEDING = f"""
WITH {WEEKLY_CTES},
answers AS (
    SELECT *, CASE Semana WHEN 40 THEN LME40 WHEN 53 THEN LME3m ELSE LME6m END AS lme,
        CASE Semana WHEN 40 THEN algoLM40sem WHEN 53 THEN algoLM3meses ELSE algoLM6meses END AS algo
    FROM weeks WHERE Semana IN (40, 53, 66)
)
SELECT Semana, Iden_Sexo, CASE WHEN lme = 1 THEN 'exclusive' WHEN lme = 0 AND algo = 1 THEN 'partial'
        WHEN algo = 0 THEN 'none' ELSE 'unknown' END AS feeding,
    count(*) AS patients, avg(AC_Peso) AS mean_peso, stddev_samp(AC_Peso) AS sd_peso,
    avg(AC_Talla) AS mean_talla, avg(AC_PC) AS mean_pc
FROM answers GROUP BY ALL"""

COHORT_PERCENTILE_CURVES = f"""
WITH {WEEKLY_CTES}
SELECT Iden_Sexo, Semana, name AS measure, count(*) AS patients,
    {", ".join(f"quantile_cont(value, {percent / 100}) AS p{percent}" for percent in (3, 10, 50, 90, 97))}
FROM {unpivot_measures("weeks", MEASURE_COLUMNS)} GROUP BY ALL"""

SITE_FEEDING_OXYGEN_SUMMARY = f"""
WITH {STAGE_CTES}
SELECT Iden_Sede, count(*) AS patients,
    avg(oxigenoalaentrada) FILTER (oxigenoalaentrada IN (0, 1)) AS oxygen_rate,
    avg(LME40) FILTER (LME40 IN (0, 1)) AS lme40_rate, avg(LME3m) FILTER (LME3m IN (0, 1)) AS lme3m_rate,
    avg(LME6m) FILTER (LME6m IN (0, 1)) AS lme6m_rate,
    median(edaddestete) FILTER (oxigenoalaentrada = 1) AS median_weaning_age,
    median(pesodesteteoxigeno) FILTER (oxigenoalaentrada = 1) AS median_weaning_peso,
    median(HD_TotalDiasHospital) AS median_hospital_days,
    count(*) FILTER (
        (LME40 = 1 AND algoLM40sem = 0) OR (LME3m = 1 AND algoLM3meses = 0) OR (LME6m = 1 AND algoLM6meses = 0)
    ) AS contradictions
FROM patients GROUP BY 1"""

SITE_MONTHLY_CENSUS = f"""
WITH {DOCUMENT_CTES},
active AS (
    SELECT Paciente_ID, Iden_Sede, date_trunc('month', epoch_ms(seen)) AS first_day, count(*) AS n
    FROM doc_visits JOIN docs USING (Paciente_ID) WHERE seen IS NOT NULL AND Iden_Sede IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT Paciente_ID, Iden_Sede, min(first_day) AS entry, max(first_day) AS exit,
        unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active GROUP BY 1, 2
)
SELECT Iden_Sede, first_day::DATE AS month_start, count(*) AS followed,
    count(*) FILTER (first_day = entry) AS entered, count(*) FILTER (first_day = exit) AS exited,
    count(n) AS seen, coalesce(sum(n), 0)::BIGINT AS visits
FROM followed LEFT JOIN active USING (Paciente_ID, Iden_Sede, first_day) GROUP BY 1, 2"""
