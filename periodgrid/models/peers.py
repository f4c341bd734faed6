"""Clustering of clinics into peer groups for benchmarking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.kmeans import kmeans
from periodgrid.plans.activity import (
    CLINIC_KEYS,
    MODALITY_KEYS,
    SERVICE_KEYS,
    get_exam_lines,
    get_clinic_keys,
    get_modality_keys,
)
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize


def build_modality_profiles(tables: Tables) -> DataFrame:
    """Return total ``exams`` and a ``profile`` vector of modality shares per clinic, excluding unknown clinics and modalities."""
    modalities = get_modality_keys(tables)
    services = (
        sum_by(get_exam_lines(tables).filter("exams > 0"), SERVICE_KEYS, ["exams"])
        .join(modalities, MODALITY_KEYS, "left_semi")
        .join(get_clinic_keys(tables), CLINIC_KEYS, "left_semi")
    )
    modality_mix = services.groupBy(*CLINIC_KEYS).agg(
        F.sum("exams").alias("exams"),
        map_from_entries(collect_list(struct(*MODALITY_KEYS, "exams"))).alias("mix"),
    )
    sorted_modalities = modalities.select(
        sort_array(collect_list("modality_key"))
    ).scalar()
    shares = transform(
        "axes", lambda modality: zeroifnull(col("mix")[modality]) / col("exams")
    )
    return modality_mix.withColumn("axes", explode(array(sorted_modalities))).select(
        *CLINIC_KEYS, "exams", shares.alias("profile")
    )


def clinic_peer_groups(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Cluster clinics by modality mix with k-means, labelling each group with its lowest clinic key."""
    profiles = materialize(build_modality_profiles(open_tables(spark, source)))
    assignments = kmeans(profiles, "profile", groups).assign(profiles, "profile")
    cluster_labels = assignments.groupBy("cluster").agg(
        F.min("clinic_key").alias("peer_group")
    )
    return assignments.join(broadcast(cluster_labels), "cluster").select(
        *CLINIC_KEYS, "exams", "peer_group", "distance"
    )
