"""Validation and enrichment for the feed of visits and corrections entered by clinics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from sproutline.functions.plausibility import MIN_AGE_DAYS, is_plausible_visit
from sproutline.functions.values import first_true_key, nan_to_null
from sproutline.incremental.births import BirthIndex
from sproutline.operators.joins import skew_safe_join
from sproutline.plans.records import visit_age
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH_TIMESTAMP,
    GESTATION_DAYS,
    PATIENT_ID,
    SEX,
    VISIT_ID,
    VISIT_FIELDS,
    VISIT_MEASURES,
)

VISIT_KEY = (PATIENT_ID, VISIT_ID)

# Deduplication order: the latest entry for a visit supersedes earlier ones.
ENTRY_ORDER = ("received_at", "feed_id")


def add_rejection_reason(
    feed: DataFrame, birth_index: BirthIndex, **rejection_rules: Column
) -> DataFrame:
    """Add a ``reason`` column naming the first check each entry fails, or null if it passes them all.

    Checks for missing values first, then the given ``rejection_rules``, then patients with no document.
    """
    known_patients = birth_index.covering(feed).select(
        PATIENT_ID, lit(True).alias("_known")
    )
    entries = feed.withColumns({name: nan_to_null(name) for name in VISIT_MEASURES})
    null_checks = {f"null_{name}": isnull(name) for name in (PATIENT_ID, *VISIT_FIELDS)}
    reason = first_true_key(
        {**null_checks, **rejection_rules, "unknown_patient": isnull("_known")}
    )
    return skew_safe_join(entries, known_patients, [PATIENT_ID], "left").select(
        *feed.columns, reason.alias("reason")
    )


def filter_complete_entries(feed: DataFrame) -> DataFrame:
    """Keep entries with a patient ID, visit ID, timestamp and all three measures. NaN counts as missing."""
    return feed.dropna(subset=[PATIENT_ID, *VISIT_FIELDS])


def filter_valid_entries(feed: DataFrame) -> DataFrame:
    """Keep entries that are complete and plausible."""
    return filter_complete_entries(feed).filter(is_plausible_visit())


def enrich_with_sex_and_age(feed: DataFrame, birth_index: BirthIndex) -> DataFrame:
    """Add sex and age at the visit from the birth records, dropping unknown patients and implausible ages."""
    births = birth_index.covering(feed).select(
        PATIENT_ID, SEX, BIRTH_TIMESTAMP, GESTATION_DAYS
    )
    enriched = skew_safe_join(feed, births, [PATIENT_ID]).select(
        *feed.columns, SEX, visit_age().alias(AGE_DAYS)
    )
    return enriched.filter(col(AGE_DAYS) >= MIN_AGE_DAYS)
