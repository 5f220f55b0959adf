"""DuckDB batch queries that compute the expected final state of each streaming job, for use in tests."""

from __future__ import annotations

from sproutline.analytics.sql import standard_thresholds, count_thresholds_reached
from sproutline.incremental.sql import NEWEST_VERSIONS
from sproutline.plans.sql import (
    SEX_NAME_EXPR,
    births,
    build_measured_cte,
    curve_join_condition,
    build_resample_ctes,
)
from sproutline.sources.sql import DOCUMENT_CTES, EXPORT_CTES, FEED_CTES

_DAY = "86400000000"
_IS_PLAUSIBLE = "AN_Peso > 500 AND AN_PC > 15 AND AN_Talla > 25"

_USABLE = f"""{FEED_CTES},
usable AS (
    SELECT * FROM feed
    WHERE Paciente_ID IS NOT NULL AND V_id IS NOT NULL AND AN_timestamp IS NOT NULL AND {_IS_PLAUSIBLE}
)"""

_AGED = f"""{_USABLE}, {DOCUMENT_CTES}, {births("docs")},
aged AS (
    SELECT feed_id, Paciente_ID, V_id, Iden_Sexo, AN_Peso AS AC_Peso, AN_Talla AS AC_Talla, AN_PC AS AC_PC,
        EIP_EG_DiasTotales + floor((epoch_us(AN_timestamp) - born * 1000) / {_DAY})::BIGINT AS AC_EG_Dias
    FROM usable JOIN births USING (Paciente_ID) WHERE AC_EG_Dias >= 171
)"""

_VISITS = f"""{_USABLE},
visits AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY Paciente_ID, V_id ORDER BY received_at DESC, feed_id DESC) = 1
)"""

STREAM_VISIT_INGEST = f"""
WITH {FEED_CTES}
SELECT feed_id, Paciente_ID, V_id, AN_timestamp, AN_Talla, AN_Peso, AN_PC, reason IS NULL AS accepted, reason
FROM (
    SELECT feed.*, CASE WHEN Paciente_ID IS NULL THEN 'null_Paciente_ID' WHEN V_id IS NULL THEN 'null_V_id'
        WHEN AN_timestamp IS NULL THEN 'null_AN_timestamp' WHEN AN_Talla IS NULL THEN 'null_AN_Talla'
        WHEN AN_Peso IS NULL THEN 'null_AN_Peso' WHEN AN_PC IS NULL THEN 'null_AN_PC'
        WHEN NOT ({_IS_PLAUSIBLE}) THEN 'implausible' WHEN AN_timestamp > received_at THEN 'future_date'
        WHEN _id IS NULL THEN 'unknown_patient' END AS reason
    FROM feed LEFT JOIN patient_docs ON _id = Paciente_ID
)"""

STREAM_VISIT_BANDS = f"""
WITH {_AGED}
SELECT feed_id, Paciente_ID, V_id, AC_EG_Dias, AC_Peso AS AN_Peso,
    CASE WHEN c.days IS NOT NULL THEN {count_thresholds_reached("AC_Peso / 1000", standard_thresholds("c"))} END AS band,
    coalesce(V_id = 1 AND AC_Peso < p10, false) AS arrival_restricted
FROM aged LEFT JOIN sd_curves c ON {curve_join_condition("c", "'peso'")}
LEFT JOIN percentile_curves p ON p.measure = 'peso' AND p.sex = {SEX_NAME_EXPR} AND p.days = AC_EG_Dias"""

STREAM_WEEKLY_SERIES = f"""
WITH {_AGED}, {build_resample_ctes("aged", 7)}
SELECT Paciente_ID, x AS Semana, AC_Peso, AC_Talla, AC_PC, observations FROM series"""

STREAM_CARE_EPISODES = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, epoch_us(AN_timestamp) - lag(epoch_us(AN_timestamp)) OVER (
        PARTITION BY Paciente_ID ORDER BY AN_timestamp, feed_id
    ) > 90 * {_DAY} AS restarts
    FROM feed WHERE Paciente_ID IS NOT NULL AND AN_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY Paciente_ID ORDER BY AN_timestamp) AS episode
    FROM marked
)
SELECT Paciente_ID, min(AN_timestamp) AS first_visit, max(AN_timestamp) AS last_visit, count(*) AS entries,
    list(Iden_Sede ORDER BY AN_timestamp, feed_id)[-1] AS last_site
FROM numbered GROUP BY Paciente_ID, episode"""

STREAM_SITE_WEEKLY_LOAD = f"""
WITH {FEED_CTES}
SELECT Iden_Sede, timezone('UTC', date_trunc('week', timezone('UTC', AN_timestamp))::TIMESTAMP) AS week_start,
    count(*) AS entries, count(DISTINCT Paciente_ID) AS patients, count(*) FILTER (V_id = 1) AS arrivals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(AN_timestamp) > {_DAY}) AS late_entries,
    max(received_at) AS last_received
FROM feed WHERE AN_timestamp IS NOT NULL GROUP BY 1, 2"""

STREAM_WEIGHT_LOSS_ALERTS = f"""
WITH {_VISITS}
SELECT Paciente_ID, V_id, AN_timestamp, AN_Peso, lag(V_id) OVER history AS previous_V_id,
    lag(AN_Peso) OVER history - AN_Peso AS loss_grams, 1 - AN_Peso / lag(AN_Peso) OVER history AS loss_share
FROM visits WINDOW history AS (PARTITION BY Paciente_ID ORDER BY AN_timestamp, V_id) QUALIFY loss_grams > 0"""

STREAM_PATIENT_STATUS = f"""
WITH {_VISITS}
SELECT Paciente_ID, count(*) OVER (PARTITION BY Paciente_ID) AS visits, V_id, AN_timestamp, AN_Talla, AN_Peso,
    AN_PC, (SELECT max(epoch_us(received_at)) FROM feed) - epoch_us(AN_timestamp) > 90 * {_DAY} AS overdue
FROM visits QUALIFY row_number() OVER (PARTITION BY Paciente_ID ORDER BY AN_timestamp DESC, V_id DESC) = 1"""

STREAM_EXPORT_MEASUREMENTS = f"""
WITH {EXPORT_CTES}, {NEWEST_VERSIONS},
newest_visits AS (SELECT * FROM version_visits SEMI JOIN newest USING (export_id)),
{births("newest")}, {build_measured_cte("newest_visits")}
SELECT measured.*, export_id FROM measured JOIN newest USING (Paciente_ID)"""

STREAM_EXPORT_CONFIRMATION = f"""
WITH {FEED_CTES}, {EXPORT_CTES},
listings AS (SELECT export_id, exported_at, v.Paciente_ID, V_id FROM version_visits v JOIN versions USING (export_id))
SELECT feed_id, f.Paciente_ID, f.V_id, export_id, exported_at
FROM feed f LEFT JOIN listings l ON l.Paciente_ID = f.Paciente_ID AND l.V_id = f.V_id
    AND epoch_us(exported_at) - epoch_us(received_at) BETWEEN 0 AND 30 * {_DAY}
WHERE f.Paciente_ID IS NOT NULL AND f.V_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY exported_at, export_id) = 1"""
