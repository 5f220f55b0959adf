"""Change detection between consecutive exported versions of a document.

A catch-all record can account for a large share of all versions. To handle this skew, these jobs order
versions with ``add_window_columns`` instead of a window partitioned by patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    get,
    isnull,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    transform,
)

from sproutline.functions.values import first_true_key
from sproutline.operators.keys import get_latest_records
from sproutline.operators.ordering import add_window_columns
from sproutline.schemas import (
    BIRTH_WEIGHT,
    PATIENT_ID,
    SEX,
    SITE,
    VISIT_ID,
    VISIT_MEASURES,
    VISITS,
)
from sproutline.sources.documents import VERSION_ORDER


def build_identity_history(versions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's sex, site and birth weight, with numbered revisions.

    An export with unchanged values does not create a revision. Timestamp ties go to the highest export ID.
    """
    state = struct(*(f"Identificacion.{name}" for name in (SEX, SITE, BIRTH_WEIGHT)))
    exports_df = versions_df.select(
        col("_id").alias(PATIENT_ID), *VERSION_ORDER, state.alias("state")
    )
    states_df = get_latest_records(
        exports_df, [PATIENT_ID, "exported_at"], ["export_id"]
    )
    changes_df = (
        add_window_columns(
            states_df,
            [PATIENT_ID],
            ["exported_at"],
            previous={"earlier_state": "state"},
        )
        .filter(~col("state").eqNullSafe(col("earlier_state")))
        .select(PATIENT_ID, "state", col("exported_at").alias("valid_from"))
    )
    revisions_df = add_window_columns(
        changes_df,
        [PATIENT_ID],
        ["valid_from"],
        following={"valid_to": "valid_from"},
        position="revision",
    )
    is_current = isnull("valid_to").alias("is_current")
    return revisions_df.select(
        PATIENT_ID, "revision", "state.*", "valid_from", "valid_to", is_current
    )


def detect_visit_changes(versions_df: DataFrame) -> DataFrame:
    """Return the visits each version adds, removes or corrects relative to the patient's previous version.

    Visits are matched by visit number. Only measurements are compared; dates are ignored.
    """
    with_previous_df = add_window_columns(
        _deduplicate_visits(versions_df),
        [PATIENT_ID],
        VERSION_ORDER,
        previous={"earlier_visits": "visits"},
    )
    visit_pairs = map_zip_with(
        map_from_entries("earlier_visits"),
        map_from_entries("visits"),
        lambda visit_id, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("visit.old"), col("visit.new")
    change_type = first_true_key(
        {"added": old.isNull(), "removed": new.isNull(), "corrected": old != new}
    )
    return (
        with_previous_df.select(
            "export_id", explode_outer(visit_pairs).alias(VISIT_ID, "visit"), PATIENT_ID
        )
        .withColumns(
            {
                "change": change_type,
                "old_peso": old["AN_Peso"],
                "new_peso": new["AN_Peso"],
            }
        )
        .dropna(subset=[VISIT_ID, "change"])
        .drop("visit")
    )


def _deduplicate_visits(versions_df: DataFrame) -> DataFrame:
    """Return one row per version, with ``visits`` as (number, measures) pairs deduplicated by visit number.

    The last occurrence of each visit number in the array is kept.
    """

    def build_entry(visit: Column, index: Column) -> Column:
        measures = struct(*(visit[name].alias(name) for name in VISIT_MEASURES))
        return struct(
            visit[VISIT_ID].alias("number"),
            index.alias("place"),
            measures.alias("measures"),
        )

    def is_last_occurrence(visit: Column, index: Column) -> Column:
        return visit["number"].isNotNull() & ~visit["number"].eqNullSafe(
            get("visits", index + 1)["number"]
        )

    sorted_visits = sort_array(transform(coalesce(VISITS, array()), build_entry))
    unique_visits = transform(
        F.filter("visits", is_last_occurrence), lambda visit: visit.dropFields("place")
    )
    visits_df = versions_df.select(
        col("_id").alias(PATIENT_ID), *VERSION_ORDER, sorted_visits.alias("visits")
    )
    return visits_df.dropDuplicates(["export_id"]).withColumn("visits", unique_visits)
