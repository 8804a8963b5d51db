"""Entity resolution for pilot records that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.frames import union_all
from airledger.operators.graph import connected_components
from airledger.operators.joins import lookup_join

_SPACES = " \N{NO-BREAK SPACE}"


def resolve_identity_groups(pilots: DataFrame) -> DataFrame:
    """Return each row's ``id``, ``dev_id`` and ``group_id`` (its connected component's lowest id).

    Names are normalized by lowercasing and removing spaces. Each row is linked only to the first
    row with the same ``dev_id`` and the first with the same name, so a common name adds one edge
    per row rather than one per pair.
    """
    normalized_name = F.nullif(F.translate(F.lower("name"), _SPACES, ""), F.lit(""))
    pilots = pilots.withColumn("name", normalized_name)

    def build_edges(join_key: str) -> DataFrame:
        min_ids = pilots.groupBy(join_key).agg(F.min("id").alias("dst"))
        joined = lookup_join(pilots, min_ids, join_key, "inner")
        return joined.select(F.col("id").alias("src"), "dst")

    components = connected_components(
        union_all([build_edges("dev_id"), build_edges("name")])
    )
    return pilots.join(components.toDF("id", "component"), "id", "left").select(
        "id", "dev_id", F.coalesce("component", "id").alias("group_id")
    )


def map_retired_crew_ids(pilots: DataFrame) -> DataFrame:
    """Map each ``retired`` id to a canonical ``crew_id``, its group's first non-null ``dev_id``."""
    members = resolve_identity_groups(pilots).filter(F.isnotnull("dev_id"))
    canonical_ids = members.groupBy("group_id").agg(
        F.min_by("dev_id", "id").alias("crew_id")
    )
    duplicates = lookup_join(members, canonical_ids, "group_id", "inner").filter(
        "dev_id != crew_id"
    )
    return duplicates.select(F.col("dev_id").alias("retired"), "crew_id").distinct()
