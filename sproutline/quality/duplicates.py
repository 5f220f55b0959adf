"""Detection of duplicate patient registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from sproutline.operators.components import connected_components, build_edges_by_key
from sproutline.operators.joins import find_nearby_pairs
from sproutline.plans.records import flatten_documents, identity_codes
from sproutline.schemas import (
    BIRTH_TIMESTAMP,
    BIRTH_WEIGHT,
    GESTATION_DAYS,
    PATIENT_ID,
    SEX,
    SITE,
    SITE_AND_CODE,
)


def near_duplicate_births(
    documents: DataFrame, max_millis: int = 3_600_000, max_grams: float = 10
) -> DataFrame:
    """Find document pairs with the same sex and gestational age and a similar birth time and weight."""
    births = flatten_documents(documents).dropna(
        subset=[BIRTH_TIMESTAMP, BIRTH_WEIGHT, SEX, GESTATION_DAYS]
    )
    pairs = find_nearby_pairs(
        births.select(
            PATIENT_ID,
            SITE,
            SEX,
            GESTATION_DAYS,
            BIRTH_WEIGHT,
            unix_millis(BIRTH_TIMESTAMP).alias("millis"),
        ),
        PATIENT_ID,
        equal=[SEX, GESTATION_DAYS],
        within={"millis": max_millis, BIRTH_WEIGHT: max_grams},
    )
    a, b = col("a"), col("b")
    return pairs.select(
        a[PATIENT_ID].alias("id_a"),
        b[PATIENT_ID].alias("id_b"),
        F.abs(a["millis"] - b["millis"]).alias("millis_apart"),
        F.abs(a[BIRTH_WEIGHT] - b[BIRTH_WEIGHT]).alias("grams_apart"),
        (a[SITE] == b[SITE]).alias("same_site"),
    )


def duplicate_patient_clusters(
    documents: DataFrame, code_documents: DataFrame
) -> DataFrame:
    """Assign each document to a cluster based on shared codes or identical birth data.

    Clusters are connected components, so matches are transitive. The cluster ID is its smallest patient ID.
    """
    births = flatten_documents(documents)
    codes = identity_codes(code_documents).join(births, PATIENT_ID, "left_semi")
    edges = build_edges_by_key(codes, PATIENT_ID, SITE_AND_CODE).unionByName(
        build_edges_by_key(births, PATIENT_ID, [BIRTH_TIMESTAMP, SEX, BIRTH_WEIGHT])
    )
    clusters = connected_components(edges).withColumnRenamed("node", PATIENT_ID)
    return births.join(clusters, PATIENT_ID, "left").select(
        PATIENT_ID,
        coalesce("component", PATIENT_ID).alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
