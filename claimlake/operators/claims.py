"""Track claims: the share of a recording that each rights holder declared, and when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import first_per_key
from claimlake.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_following,
    sum_preceding,
)

CLAIM_KEY = ["isrc", "holder_id"]
CURRENT_CLAIMS_SCHEMA = (
    "isrc string, holder_id string, share_pct double, file_id string, "
    "first_received_at timestamp, last_received_at timestamp"
)

# Rounding tolerance: shares may sum to slightly over 100 because thirds are declared with two decimals.
MAX_TOTAL_SHARE = 100.005


def extract_claims(gold: DataFrame, file_index: DataFrame) -> DataFrame:
    """Return the gold recordings that have a finite share, with their file's ``received_at`` timestamp."""
    finite_claims = gold.where(F.abs("share_pct") < float("inf")).select(
        *CLAIM_KEY, "share_pct", "file_id"
    )
    return finite_claims.join(file_index.select("file_id", "received_at"), "file_id")


def current_claims(claims: DataFrame) -> DataFrame:
    """Return the latest claim per ISRC and holder, with the first and last claim timestamps."""
    received_at = F.col("received_at")
    return _get_latest_claims(
        claims.withColumns(
            {"first_received_at": received_at, "last_received_at": received_at}
        ),
        CLAIM_KEY,
    )


def merge_current_claims(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two sets of current claims. The merge is commutative and idempotent."""
    return _get_latest_claims(stored.unionByName(batch), keys)


def _get_latest_claims(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_claim = F.max(F.struct("last_received_at", "file_id", "share_pct"))
    return claims.groupBy(*keys).agg(
        latest_claim["share_pct"].alias("share_pct"),
        latest_claim["file_id"].alias("file_id"),
        F.min("first_received_at").alias("first_received_at"),
        latest_claim["last_received_at"].alias("last_received_at"),
    )


def claim_periods(claims: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each holder's share of an ISRC. The current period has a null ``valid_to``."""
    deduplicated = first_per_key(
        claims, [*CLAIM_KEY, "received_at"], [F.desc("file_id"), F.desc("share_pct")]
    )
    period_starts = (
        OrderedGroups.of(deduplicated, CLAIM_KEY, ["received_at"])
        .scan(
            earlier_share=previous_non_null(F.col("share_pct")),
            later_claims=sum_following(F.lit(1)),
        )
        .where(~F.col("share_pct").eqNullSafe(F.col("earlier_share")))
        .scan(
            earlier_periods=sum_preceding(F.lit(1)),
            next=next_non_null(F.struct("received_at", "later_claims")),
        )
    )
    return period_starts.rows().select(
        *CLAIM_KEY,
        (F.col("earlier_periods") + 1).cast("int").alias("period_no"),
        "share_pct",
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        "file_id",
        (F.col("later_claims") - F.coalesce("next.later_claims", F.lit(-1))).alias(
            "claims"
        ),
    )


def find_overclaimed_isrcs(latest_claims: DataFrame) -> DataFrame:
    """Return the ISRCs whose current shares total more than ``MAX_TOTAL_SHARE``, with holder count and top holder."""
    top_claim = F.min(F.struct(-F.col("share_pct"), "holder_id", "share_pct"))
    totals = latest_claims.groupBy("isrc").agg(
        F.sum("share_pct").alias("total_share"),
        F.count("*").alias("holders"),
        top_claim["holder_id"].alias("top_holder_id"),
        top_claim["share_pct"].alias("top_share"),
    )
    return totals.where(F.col("total_share") > MAX_TOTAL_SHARE)
