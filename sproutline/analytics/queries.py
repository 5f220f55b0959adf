"""Query entry points that run each analysis on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.analytics import charts, cohort, individual, norms, sites, studies
from sproutline.sources.tables import STAGE_TABLES, read_table, read_tables
from sproutline.storage import resolve_output_dir


def followup_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's follow-up span and number of interpolated weeks."""
    return individual.followup_span(read_table(spark, data_dir, "stage_measurements"))


def measurement_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the cohort's measurements."""
    return individual.measurement_z_scores(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def growth_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth rates between consecutive measurement days."""
    return individual.growth_velocity(read_table(spark, data_dir, "stage_measurements"))


def milestone_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort patient's measurements at term and at 3, 6 and 12 months of corrected age."""
    return individual.milestone_snapshots(*read_tables(spark, data_dir, *STAGE_TABLES))


def low_weight_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks with weight more than 2 SD below the median."""
    return individual.low_weight_episodes(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def weight_faltering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose weight drops at least two bands below its prior peak band."""
    return individual.weight_faltering(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def conditional_weight_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score weight gain from term to six months, conditional on weight at term."""
    return individual.conditional_weight_gain(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def early_weight_gain_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each cohort patient's linear weight trend from arrival to one month after term."""
    return individual.early_weight_gain_fits(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )


def patient_chart_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON chart document per cohort patient, partitioned by site, and read the export back."""
    documents = charts.build_chart_documents(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )
    return charts.export_charts(
        documents, f"{resolve_output_dir(spark, output_dir)}/patient_charts"
    )


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort patients per growth band, by sex, week and measure."""
    return cohort.band_distribution(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-to-week transitions between growth bands."""
    return cohort.band_transitions(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def restriction_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight restriction prevalence by site, sex and prematurity, with all subtotals."""
    return cohort.restriction_prevalence(
        *read_tables(spark, data_dir, *STAGE_TABLES, "percentile_curves")
    )


def catch_up_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to catch-up for underweight infants, accounting for censoring."""
    return cohort.catch_up_survival(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def growth_by_feeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean measurements by feeding category at term, three months and six months."""
    return cohort.growth_by_feeding(*read_tables(spark, data_dir, *STAGE_TABLES))


def cohort_percentile_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's exact weekly percentile curves."""
    return norms.cohort_percentile_curves(*read_tables(spark, data_dir, *STAGE_TABLES))


def clipped_weekly_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's weekly means and standard deviations, excluding outliers beyond 5 SD."""
    return norms.clipped_weekly_norms(*read_tables(spark, data_dir, *STAGE_TABLES))


def approx_site_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly weight percentiles per site and across all sites."""
    return norms.approx_site_percentiles(*read_tables(spark, data_dir, *STAGE_TABLES))


def site_feeding_oxygen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise oxygen use, weaning, hospital stay and exclusive breastfeeding by site."""
    return sites.site_feeding_oxygen_summary(
        read_table(spark, data_dir, "stage_patients")
    )


def site_monthly_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients under follow-up by site and calendar month."""
    return sites.site_monthly_census(read_table(spark, data_dir, "patient_docs"))


def approx_patients_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts by site and year, with totals."""
    return sites.approx_patients_seen(read_table(spark, data_dir, "visit_feed"))


def matched_restriction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each infant born underweight to a control of the same site and sex and similar gestational age."""
    return studies.matched_restriction_pairs(
        *read_tables(spark, data_dir, *STAGE_TABLES, "percentile_curves")
    )


def pseudonymised_cohort_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cohort outcomes under pseudonymous study ids, with k-anonymous birth data (k = 5)."""
    base_dir = resolve_output_dir(spark, output_dir)
    anonymised_df = studies.anonymize_cohort(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )
    return studies.publish_release(
        anonymised_df, f"{base_dir}/release", f"{base_dir}/confidential_link"
    )
