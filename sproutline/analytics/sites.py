"""Site-level analytics: feeding and oxygen summaries, monthly census and distinct patient counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    months_between,
    posexplode_outer,
    sequence,
    sort_array,
    transform,
    trunc,
    when,
    year,
)

from sproutline.functions.dates import parse_extended_json_date, utc_date
from sproutline.functions.values import any_of, nan_to_null
from sproutline.operators.quantiles import compute_exact_percentiles
from sproutline.schemas import (
    FEEDING_ANSWERS,
    HOSPITAL_DAYS,
    PATIENT_ID,
    SITE,
    VISIT_TIMESTAMP,
    VISITS,
)

YES_NO_RATE_COLUMNS = {
    "oxygen_rate": "oxigenoalaentrada",
    "lme40_rate": "LME40",
    "lme3m_rate": "LME3m",
    "lme6m_rate": "LME6m",
}


def site_feeding_oxygen_summary(patients: DataFrame) -> DataFrame:
    """Compute per-site oxygen and exclusive breastfeeding rates, and exact medians for weaning and hospital stay.

    Rates ignore answers other than yes and no. ``contradictions`` counts patients recorded as both
    exclusively breastfed and receiving no breast milk at the same age.
    """
    on_oxygen = col("oxigenoalaentrada") == 1
    median_inputs = {
        "median_weaning_age": when(on_oxygen, nan_to_null("edaddestete")),
        "median_weaning_peso": when(on_oxygen, nan_to_null("pesodesteteoxigeno")),
        "median_hospital_days": col(HOSPITAL_DAYS).cast("double"),
    }
    unpivoted_df = patients.withColumns(median_inputs).unpivot(
        SITE, list(median_inputs), "variable", "value"
    )
    medians = (
        compute_exact_percentiles(
            unpivoted_df, [SITE, "variable"], "value", {"median": 50}
        )
        .groupBy(SITE)
        .agg(
            *(
                F.max(when(col("variable") == name, col("median"))).alias(name)
                for name in median_inputs
            )
        )
    )
    is_contradictory = any_of(
        (col(exclusive) == 1) & (col(any_milk) == 0)
        for exclusive, any_milk in FEEDING_ANSWERS.values()
    )
    site_stats = patients.groupBy(SITE).agg(
        count("*").alias("patients"),
        *(
            _yes_rate(col(answer_col)).alias(name)
            for name, answer_col in YES_NO_RATE_COLUMNS.items()
        ),
        count_if(is_contradictory).alias("contradictions"),
    )
    summary = site_stats.join(medians, SITE, "left")
    return summary.select(
        SITE, "patients", *YES_NO_RATE_COLUMNS, *median_inputs, "contradictions"
    )


def site_monthly_census(documents: DataFrame) -> DataFrame:
    """Count patients under follow-up, entries, exits, patients seen and visits per site and UTC month.

    A patient is under follow-up from the month of their first dated visit to the month of their last.
    The count is a running total of entries minus exits, which avoids exploding to one row per patient-month.
    """
    site_window = Window.partitionBy(SITE).orderBy("month")
    running_totals = _aggregate_monthly_activity(documents).withColumns(
        {
            "staying": F.sum(col("entered") - col("exited")).over(site_window),
            "until": coalesce(add_months(lead("month").over(site_window), -1), "month"),
        }
    )
    gap_months = when(
        col("staying") > 0, months_between("until", "month").cast("int")
    ).otherwise(0)

    def zero_if_gap_month(count_col: str) -> Column:
        return when(col("months_later") == 0, col(count_col)).otherwise(0)

    return running_totals.withColumn(
        "months_later", explode(sequence(lit(0), gap_months))
    ).select(
        SITE,
        add_months("month", "months_later").alias("month_start"),
        (col("staying") + zero_if_gap_month("exited")).alias("followed"),
        *(
            zero_if_gap_month(name).alias(name)
            for name in ("entered", "exited", "seen", "visits")
        ),
    )


def approx_patients_seen(
    visit_feed: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct patients by site and UTC year. A null key marks a total, which counts each patient once.

    HyperLogLog++ registers depend only on the set of ids, so redelivered rows do not affect the estimates.
    """
    return (
        visit_feed.dropna(subset=[PATIENT_ID, SITE, VISIT_TIMESTAMP])
        .withColumn("visit_year", year(utc_date(VISIT_TIMESTAMP)).cast("long"))
        .cube(SITE, "visit_year")
        .agg(approx_count_distinct(PATIENT_ID, relative_error).alias("patients"))
    )


def _yes_rate(answer: Column) -> Column:
    return avg(when(answer.isin(0, 1), answer))


def _aggregate_monthly_activity(documents: DataFrame) -> DataFrame:
    """Count entries, exits, patients seen and visits for each site and month with at least one visit."""
    months = transform(
        f"{VISITS}.{VISIT_TIMESTAMP}",
        lambda date: trunc(utc_date(parse_extended_json_date(date)), "month"),
    )
    visit_months_df = documents.select(
        f"Identificacion.{SITE}", sort_array(array_compact(months)).alias("months")
    )
    position, month = col("place"), col("month")
    return (
        visit_months_df.select(
            SITE, "months", posexplode_outer("months").alias("place", "month")
        )
        .dropna(subset=[SITE, "month"])
        .groupBy(SITE, "month")
        .agg(
            count_if(position == 0).alias("entered"),
            count_if(position == array_size("months") - 1).alias("exited"),
            count_if(~month.eqNullSafe(get("months", position - 1))).alias("seen"),
            count("*").alias("visits"),
        )
    )
