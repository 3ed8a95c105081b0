"""Rights reports: current claims, claim history, disputes and recordings with multiple ISRCs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.claims import (
    CLAIM_KEY,
    CURRENT_CLAIMS_SCHEMA,
    claim_periods,
    extract_claims,
    current_claims,
    merge_current_claims,
    find_overclaimed_isrcs,
)
from claimlake.operators.components import component_roots
from claimlake.operators.joins import flag_matching, join_lookup
from claimlake.operators.rules import loadable
from claimlake.sources.extract import Extract, open_extract
from claimlake.sources.tables import KeyedTable
from claimlake.workspace import checkpoint, new_work_path


def _get_claims(tables: Extract) -> DataFrame:
    return extract_claims(loadable(tables["recordings"]), tables["file_index"])


class CurrentClaimsTable:
    """A persisted table of each holder's current claim per ISRC."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CURRENT_CLAIMS_SCHEMA, CLAIM_KEY)

    def merge(self, gold: DataFrame, file_index: DataFrame) -> None:
        """Upsert claims from a batch of gold recordings. The merge is idempotent and independent of batch order."""
        self.table.merge(
            current_claims(extract_claims(gold, file_index)), merge_current_claims
        )


def upsert_current_claims(
    spark: SparkSession, data_dir: str, first_new_lot: str = "lote_31"
) -> DataFrame:
    """Store the current claims from lots before ``first_new_lot``, then upsert those from the remaining lots."""
    tables = open_extract(spark, data_dir)
    gold = loadable(tables["recordings"])
    is_initial_load = F.col("lot") < first_new_lot
    claims_table = CurrentClaimsTable(spark, new_work_path(spark, "claims"))
    for batch in (gold.where(is_initial_load), gold.where(~is_initial_load)):
        claims_table.merge(batch, tables["file_index"])
    return claims_table.table.read()


def claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each holder's claimed share of an ISRC, for point-in-time queries."""
    return claim_periods(_get_claims(open_extract(spark, data_dir)))


def overclaimed_isrcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ISRCs whose currently claimed shares add up to more than 100%."""
    tables = open_extract(spark, data_dir)
    overclaimed = find_overclaimed_isrcs(current_claims(_get_claims(tables)))
    return flag_matching(
        overclaimed, tables["registered_isrcs"], ["isrc"], "is_registered"
    )


def find_dispute_groups(claims: DataFrame) -> DataFrame:
    """Group holders into connected components by their current claims on overclaimed ISRCs, with group sizes."""
    disputed_isrcs = (
        find_overclaimed_isrcs(claims)
        .where(F.col("holders") > 1)
        .select("isrc", "top_holder_id")
    )
    disputed_claims = checkpoint(
        join_lookup(claims.select(*CLAIM_KEY), disputed_isrcs, ["isrc"], "inner")
    )
    # All holders of an ISRC are in the same group, so count it only for its top holder to avoid double counting.
    holders = (
        disputed_claims.groupBy("holder_id")
        .agg(
            F.count("*").alias("own_isrcs"),
            F.count_if(F.col("holder_id") == F.col("top_holder_id")).alias("led"),
        )
        .join(
            component_roots(disputed_claims, "holder_id", ["isrc"]), "holder_id", "left"
        )
        .withColumn("group_id", F.coalesce("root", "holder_id"))
    )
    groups = holders.groupBy("group_id").agg(
        F.count("*").alias("group_holders"), F.sum("led").alias("group_isrcs")
    )
    return join_lookup(holders, groups, ["group_id"]).select(
        "holder_id", "group_id", "group_holders", "group_isrcs", "own_isrcs"
    )


def holder_dispute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of holders with connected disputes, so that each group can be settled as one case."""
    return find_dispute_groups(
        checkpoint(current_claims(_get_claims(open_extract(spark, data_dir))))
    )


def find_identity_clusters(gold: DataFrame) -> DataFrame:
    """Map each ISRC to the smallest ISRC transitively linked to it by matching holder, title and duration."""
    match_key = ["holder_id", "title", "duration_sec"]
    recordings = checkpoint(gold.select("isrc", *match_key))
    roots = component_roots(
        recordings.where(F.col("duration_sec").isNotNull()), "isrc", match_key
    )
    cluster_sizes = roots.groupBy(F.col("root").alias("canonical_isrc")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    isrcs = recordings.select("isrc").distinct().join(roots, "isrc", "left")
    clustered = isrcs.select("isrc", F.coalesce("root", "isrc").alias("canonical_isrc"))
    return join_lookup(clustered, cluster_sizes, ["canonical_isrc"]).fillna(
        1, ["cluster_size"]
    )


def recording_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ISRCs of the same recording, across reissues and title changes, to one canonical ISRC."""
    return find_identity_clusters(loadable(open_extract(spark, data_dir)["recordings"]))
