"""DuckDB reference queries that compute the expected final state of each merge for the tests."""

from __future__ import annotations

from sproutline.plans.sql import (
    BAND_CTES,
    IS_COMPLETE,
    PATIENT_CTES,
    births,
    millis_to_timestamp,
    build_measured_cte,
)
from sproutline.sources.sql import (
    CODE_CTES,
    DOCUMENT_CTES,
    EXPORT_CTES,
    FEED_CTES,
    SHEET_CTES,
)

NEWEST_VERSIONS = """
newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY Paciente_ID ORDER BY exported_at DESC, export_id DESC) = 1
)"""

_MERGED_VISITS = f"""
stored AS (SELECT *, {millis_to_timestamp("seen")} AS AN_timestamp FROM doc_visits WHERE {IS_COMPLETE}),
winners AS (
    SELECT *, epoch_ms(AN_timestamp) AS seen FROM feed SEMI JOIN docs USING (Paciente_ID) WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY Paciente_ID, V_id ORDER BY received_at DESC, feed_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS change FROM stored ANTI JOIN winners USING (Paciente_ID, V_id)
    UNION ALL BY NAME
    SELECT *, 'updated' AS change FROM winners SEMI JOIN stored USING (Paciente_ID, V_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS change FROM winners ANTI JOIN stored USING (Paciente_ID, V_id)
)"""

UPSERT_PATIENT_DOCUMENTS = f"""
WITH {DOCUMENT_CTES}, {EXPORT_CTES}, {NEWEST_VERSIONS}
SELECT Paciente_ID, change, export_id, Iden_Sexo, Iden_Sede, Iden_PesoParto, HD_TotalDiasHospital, visits
FROM (
    SELECT *, 'kept' AS change FROM docs ANTI JOIN newest USING (Paciente_ID)
    UNION ALL BY NAME
    SELECT *, if(Paciente_ID IN (SELECT Paciente_ID FROM docs), 'updated', 'inserted') AS change FROM newest
)"""

PATIENT_IDENTITY_HISTORY = f"""
WITH {EXPORT_CTES},
states AS (
    SELECT * FROM versions QUALIFY export_id = max(export_id) OVER (PARTITION BY Paciente_ID, exported_at)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY Paciente_ID ORDER BY exported_at) - row_number() OVER (
        PARTITION BY Paciente_ID, Iden_Sexo, Iden_Sede, Iden_PesoParto ORDER BY exported_at
    ) AS island
    FROM states
),
runs AS (
    SELECT Paciente_ID, Iden_Sexo, Iden_Sede, Iden_PesoParto, island, min(exported_at) AS valid_from
    FROM islands GROUP BY ALL
)
SELECT Paciente_ID, row_number() OVER history AS revision, Iden_Sexo, Iden_Sede, Iden_PesoParto, valid_from,
    lead(valid_from) OVER history AS valid_to, lead(valid_from) OVER history IS NULL AS is_current
FROM runs WINDOW history AS (PARTITION BY Paciente_ID ORDER BY valid_from)"""

EXPORT_VISIT_CHANGES = f"""
WITH {EXPORT_CTES},
steps AS (
    SELECT export_id AS later, Paciente_ID AS patient,
        lag(export_id) OVER (PARTITION BY Paciente_ID ORDER BY exported_at, export_id) AS earlier
    FROM versions QUALIFY earlier IS NOT NULL
),
counted AS (
    SELECT * FROM version_visits WHERE V_id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY export_id, V_id)
)
SELECT later AS export_id, V_id, patient AS Paciente_ID,
    if(o.position IS NULL, 'added', if(n.position IS NULL, 'removed', 'corrected')) AS change,
    o.AN_Peso AS old_peso, n.AN_Peso AS new_peso
FROM (SELECT * FROM steps JOIN counted ON export_id = earlier) o
FULL JOIN (SELECT * FROM steps JOIN counted ON export_id = later) n USING (later, patient, V_id)
WHERE change <> 'corrected' OR o.AN_Peso IS DISTINCT FROM n.AN_Peso OR o.AN_Talla IS DISTINCT FROM n.AN_Talla
    OR o.AN_PC IS DISTINCT FROM n.AN_PC"""

MERGE_VISIT_FEED = f"""
WITH {DOCUMENT_CTES}, {FEED_CTES}, {_MERGED_VISITS}
SELECT Paciente_ID, V_id, AN_timestamp, AN_Talla, AN_Peso, AN_PC, change, feed_id FROM merged"""

REFRESH_GROWTH_BANDS = f"""
WITH {DOCUMENT_CTES}, {FEED_CTES}, {_MERGED_VISITS}, {CODE_CTES}, {SHEET_CTES}, {PATIENT_CTES}, {births("docs")},
{build_measured_cte("merged")}, {BAND_CTES}
SELECT *, Paciente_ID IN (SELECT Paciente_ID FROM winners) AS refreshed FROM band_table"""
