"""Plan the load outcome of each recording so that every key is inserted into the target exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.logic import any_of, alias_columns
from claimlake.operators.gate import MAX_TITLE_LENGTH
from claimlake.operators.joins import first_per_key, join_lookup, union_by_name
from claimlake.operators.sizing import (
    HotKeys,
    can_broadcast,
    broadcast_if_small,
    narrowed,
)
from claimlake.operators.states import filter_by_files
from claimlake.vocabulary import (
    FAILED,
    INSERTED,
    LOAD_OUTCOMES,
    LOADED,
    RECOVERED,
    RULED,
    SKIPPED,
)
from claimlake.workspace import checkpoint, run_with_metrics, run_concurrently

TARGET_KEY = ["message_id", "isrc"]
LEDGER_KEY = ["file_id", "isrc"]

# Recording columns that must be non-null in the target.
REQUIRED_COLUMNS = (
    "message_id",
    "isrc",
    "title",
    "duration_sec",
    "reference_date",
    "holder_id",
)

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition id in the upper bits.
_POSITION_BITS = 33


def violates_target_constraints() -> Column:
    """Return a condition that is true for gold rows that violate a target constraint."""
    has_missing_value = any_of([F.col(column).isNull() for column in REQUIRED_COLUMNS])
    return has_missing_value | (F.length("title") > MAX_TITLE_LENGTH)


def get_load_candidates(
    gold: DataFrame, files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the gold rows of ``files`` with their ``file_name`` and an ``in_ledger`` flag.

    Only retried files have ledger rows. These are counted first, so a small set can be broadcast to avoid shuffling gold.
    """
    candidates_df = gold.join(files.select("file_id", "file_name"), "file_id")
    ledger_keys_df = (
        filter_by_files(ledger, files)
        .select(*LEDGER_KEY)
        .distinct()
        .withColumn("in_ledger", F.lit(True))
    )
    ledger_keys_df, metrics = run_with_metrics(
        checkpoint, ledger_keys_df, rows=F.count("*")
    )
    flagged_df = join_lookup(
        candidates_df, broadcast_if_small(ledger_keys_df, metrics["rows"]), LEDGER_KEY
    )
    return flagged_df.withColumn("in_ledger", F.col("in_ledger").isNotNull())


def plan_load(
    candidates_df: DataFrame,
    target: DataFrame,
    ledger: DataFrame,
    defer_condition: Column | None = None,
) -> DataFrame:
    """Assign an ``outcome`` and ``target_id`` to each row from :func:`get_load_candidates`.

    ``prior_target_id`` and ``prior_file_id`` come from the existing target row with the same key, if any.
    Rows already in the ledger are SKIPPED. For each key missing from the target, the first valid
    remaining row by file name, file id and ``resource_ref`` is INSERTED with a new id. The rest are
    RECOVERED if their key is then in the target, and FAILED otherwise. Rows that match ``defer_condition``
    and are not SKIPPED are always FAILED, which defers them to a later load.

    A small candidate set filters the target during the scan, so only matching target rows are shuffled.
    For a large set, only candidates that share a key with another candidate or the target are shuffled.
    """
    existing_df = target.select(
        *TARGET_KEY,
        *(F.col(name).alias(f"prior_{name}") for name in ("target_id", "file_id")),
    )
    is_deferred = (
        F.lit(False)
        if defer_condition is None
        else F.coalesce(defer_condition, F.lit(False))
    )
    # The ledger retains the ids of rows deleted from the target; include them so they are never reused.
    used_ids_df = target.select("target_id").union(ledger.select("target_id"))
    candidates_df, candidate_count = _assign_surrogate_ids(
        candidates_df.withColumn("is_held_back", is_deferred), used_ids_df
    )

    existing_df = existing_df.dropna(subset=TARGET_KEY)
    if can_broadcast(candidates_df, candidate_count):
        resolved_df = _with_target_ids(
            candidates_df,
            narrowed(existing_df, candidates_df, TARGET_KEY, candidate_count),
        )
    else:
        duplicate_keys = HotKeys(
            union_by_name(
                candidates_df.select(*TARGET_KEY), existing_df.select(*TARGET_KEY)
            ),
            TARGET_KEY,
            limit=1,
        )
        unique_df = duplicate_keys.drop(candidates_df).withColumn(
            "inserted_id", F.when(_can_insert(), F.col("unused_id"))
        )
        resolved_df = union_by_name(
            _with_target_ids(
                duplicate_keys.keep(candidates_df), duplicate_keys.keep(existing_df)
            ),
            unique_df,
        )
    resolved_id = F.coalesce("prior_target_id", "inserted_id")
    outcome = (
        F.when(F.col("in_ledger"), SKIPPED)
        .when(F.col("is_held_back") | resolved_id.isNull(), FAILED)
        .when(F.col("unused_id") == resolved_id, INSERTED)
        .otherwise(RECOVERED)
    )
    return (
        resolved_df.withColumn("outcome", outcome)
        .withColumn(
            "target_id", F.when(F.col("outcome").isin(INSERTED, RECOVERED), resolved_id)
        )
        .drop("in_ledger", "is_held_back", "unused_id", "inserted_id")
    )


def _can_insert() -> Column:
    return ~(F.col("in_ledger") | F.col("is_held_back") | violates_target_constraints())


def _with_target_ids(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add each key's existing target row and its ``inserted_id``, the id of its first insertable candidate.

    Ids are resolved on a narrow projection, so the full candidate rows are shuffled only once.
    """
    order_by = ["file_name", "file_id", "resource_ref", "unused_id"]
    deduplicated_df = first_per_key(
        candidates_df.where(_can_insert()), TARGET_KEY, order_by
    )
    new_ids_df = deduplicated_df.select(
        *TARGET_KEY, F.col("unused_id").alias("inserted_id")
    )
    return join_lookup(
        candidates_df, new_ids_df.join(existing_df, TARGET_KEY, "full"), TARGET_KEY
    )


def _assign_surrogate_ids(
    df: DataFrame, used_ids_df: DataFrame
) -> tuple[DataFrame, int]:
    """Checkpoint and count the rows, and assign each an ``unused_id`` above all used ids, without a global sort.

    Ids are interleaved across partitions: with P partitions, row n of partition p gets offset n * P + p.
    This keeps gaps small, so daily loads don't exhaust the id range.
    """
    row_id = F.col("_row_id")
    partition_id = F.shiftright(row_id, _POSITION_BITS)
    position = row_id % (1 << _POSITION_BITS)
    indexed_df = df.withColumn("_row_id", F.monotonically_increasing_id())
    (checkpointed_df, metrics), max_used_id = run_concurrently(
        df.sparkSession,
        lambda: run_with_metrics(
            checkpoint,
            indexed_df,
            last_partition=F.max(partition_id),
            rows=F.count("*"),
        ),
        lambda: used_ids_df.agg(F.max("target_id")).first()[0],
    )
    num_partitions = (metrics["last_partition"] or 0) + 1
    unused_id = position * num_partitions + partition_id + (max_used_id or 0) + 1
    return (
        checkpointed_df.withColumn("unused_id", unused_id).drop("_row_id"),
        metrics["rows"],
    )


def filter_by_outcome(outcomes_df: DataFrame, *outcomes: str) -> DataFrame:
    """Return the planned rows that have one of the given ``outcomes``."""
    return outcomes_df.where(F.col("outcome").isin(*outcomes))


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count planned rows per outcome, keyed by lowercase outcome name."""
    return {
        outcome.lower(): F.count_if(F.col("outcome") == outcome)
        for outcome in LOAD_OUTCOMES
    }


def target_contributors(
    inserted_df: DataFrame, gold_contributors: DataFrame
) -> DataFrame:
    """Return all contributors of the inserted recordings, matched on file id and ISRC."""
    contributors_df = gold_contributors.select(*LEDGER_KEY, "party_name", "role_class")
    return inserted_df.join(contributors_df, LEDGER_KEY).select(
        "target_id", *TARGET_KEY, "party_name", "role_class"
    )


def summarize_file_completion(
    files: DataFrame, outcomes_df: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each file's row counts by outcome and its ``new_state``: LOADED unless a row FAILED.

    ``control_message_id`` is the message id for a completed file's control row, and null for incomplete files.
    """
    count_exprs = outcome_counts()
    is_complete = F.col("failed") == 0
    return (
        files.select("file_id", "lot")
        .join(
            outcomes_df.groupBy("file_id").agg(*alias_columns(count_exprs)),
            "file_id",
            "left",
        )
        .fillna(0, list(count_exprs))
        .join(messages.select("file_id", "message_id"), "file_id", "left")
        .withColumn("new_state", F.when(is_complete, LOADED).otherwise(RULED))
        .withColumn(
            "control_message_id",
            F.when(is_complete, F.coalesce("message_id", F.lit(""))),
        )
        .drop("message_id")
    )
