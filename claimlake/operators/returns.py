"""Status returns: build one document per file that reports each recording's status to the partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import content_id
from claimlake.functions.logic import alias_columns
from claimlake.functions.manifests import STATUS_COUNTS, manifest_json
from claimlake.functions.text import full_match, natural_sort_key, xml_element
from claimlake.operators.joins import join_lookup, union_by_name
from claimlake.operators.ordered import OrderedGroups, sum_preceding
from claimlake.operators.rules import exclusion_reason, with_flags
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.sources.outbox import DOCUMENT_SUFFIX
from claimlake.vocabulary import (
    ACCEPTED,
    GATE_REASONS,
    ISRC_ALREADY_REGISTERED,
    LOADED,
    POTENTIAL_CONFLICT,
    REJECTED,
)

# XML header and footer of a status document.
DOCUMENT_START = '<?xml version="1.0" encoding="UTF-8"?>\n<RightsClaimStatusUpdate>\n'
DOCUMENT_END = "</RightsClaimStatusUpdate>\n"
INDENT = "  "

MESSAGE_COLUMNS = ["file_id", "lot", "message_id"]
ITEM_COLUMNS = ["resource_ref", "isrc", "status", "reason"]

# Matches message ids that are safe to use as file names.
SAFE_FILENAME_PATTERN = "[A-Za-z0-9_-]{1,200}"


def get_loaded_messages(messages: DataFrame, file_index: DataFrame) -> DataFrame:
    """Return the messages of LOADED files, which are the ones that require a status return."""
    return filter_by_files(messages, filter_by_state(file_index, LOADED)).select(
        *MESSAGE_COLUMNS
    )


def get_messages_with_file_stem(
    messages: DataFrame, file_index: DataFrame
) -> DataFrame:
    """Return :func:`get_loaded_messages` with a ``stem`` column for the output file names.

    The stem is the message id, falling back to the file id if it is unsafe as a file name or not unique in the lot.
    """
    join_keys = ["lot", "message_id"]
    duplicate_ids = messages.groupBy(*join_keys).count().where(F.col("count") > 1)
    is_usable = F.col("count").isNull() & full_match(
        F.col("message_id"), SAFE_FILENAME_PATTERN
    )
    stem = F.when(is_usable, F.col("message_id")).otherwise(F.col("file_id"))
    return join_lookup(
        get_loaded_messages(messages, file_index), duplicate_ids, join_keys
    ).select(*MESSAGE_COLUMNS, stem.alias("stem"))


def _status() -> Column:
    return (
        F.when(F.col("reason").isNotNull(), REJECTED)
        .when(F.col("flags").contains(ISRC_ALREADY_REGISTERED), POTENTIAL_CONFLICT)
        .otherwise(ACCEPTED)
    )


def with_status(recordings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` to declared recordings, applying the quality gate and rules in one pass."""
    evaluated = with_flags(
        recordings.withColumn("reason", exclusion_reason()), registry
    )
    return evaluated.withColumn("status", _status()).drop("flags")


def get_stored_statuses(
    gold: DataFrame, rejections: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Derive each recording's ``status`` and ``reason`` from the gold, rejection and quarantine tables."""
    return (
        union_by_name(gold, rejections, quarantine)
        .withColumn("status", _status())
        .select("file_id", *ITEM_COLUMNS)
    )


def build_return_items(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join recording statuses to ``messages``, adding each message's lot and id."""
    return (
        statuses.select("file_id", *ITEM_COLUMNS)
        .join(messages, "file_id")
        .select(*MESSAGE_COLUMNS, *ITEM_COLUMNS)
    )


def _item_order() -> Column:
    """Build the item sort key: ``resource_ref`` in natural order, then accepted, rejected, quarantined."""
    reason = F.col("reason")
    outcome_rank = (
        F.when(reason.isNull(), 0).when(reason.isin(*GATE_REASONS), 2).otherwise(1)
    )
    return F.struct(
        natural_sort_key(F.col("resource_ref")).alias("label"),
        outcome_rank.alias("fate"),
        "isrc",
        "reason",
    )


def with_item_numbers(items: DataFrame) -> DataFrame:
    """Add ``item_no``, the 1-based position of each item in its file's status document."""
    groups = OrderedGroups.of(
        items.withColumn("sort_key", _item_order()), ["file_id"], ["sort_key"]
    )
    item_no = (F.col("earlier") + 1).cast("int").alias("item_no")
    return (
        groups.scan(earlier=sum_preceding(F.lit(1)))
        .rows()
        .select("file_id", item_no, "lot", "message_id", *ITEM_COLUMNS)
    )


def status_counts() -> dict[str, Column]:
    """Return aggregate expressions that count items by status."""
    return {
        column: F.count_if(F.col("status") == status)
        for status, column in STATUS_COUNTS.items()
    }


def build_status_documents(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Build a document and manifest for each row of :func:`get_messages_with_file_stem`, even if it has no items.

    Each document has to be aggregated into a single value. It is smaller than the corresponding
    delivered file because it omits that file's details.
    """
    line = F.concat(
        F.lit(f"{INDENT}<ClaimStatus>"),
        xml_element("ResourceReference", F.col("resource_ref")),
        xml_element("ISRC", F.col("isrc")),
        xml_element("Status", F.col("status")),
        F.when(
            F.col("reason").isNotNull(), xml_element("Reason", F.col("reason"))
        ).otherwise(""),
        F.lit("</ClaimStatus>\n"),
    )
    # collect_list gains nothing from partial aggregation, so shuffle before expanding the items into XML lines.
    repartitioned = items.repartition("file_id")
    # Spark interprets the argument of collect_list row by row, so precompute the column to get code generation.
    entries = repartitioned.withColumn(
        "entry", F.struct(_item_order().alias("sort_key"), line.alias("line"))
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    counts = {"item_count": F.count("*"), **status_counts()}
    bodies = entries.groupBy("file_id").agg(
        F.array_join(sorted_entries["line"], "").alias("body"), *alias_columns(counts)
    )

    document = F.concat(
        F.lit(DOCUMENT_START + INDENT),
        xml_element("RelatedMessageId", F.col("message_id")),
        F.lit("\n"),
        F.coalesce("body", F.lit("")),
        F.lit(DOCUMENT_END),
    )
    return (
        messages.join(bodies, "file_id", "left")
        .fillna(0, list(counts))
        .withColumn("status_xml", document)
        .withColumn("sha256", content_id("status_xml"))
        .withColumn("file_name", F.concat("stem", F.lit(DOCUMENT_SUFFIX)))
        .select(
            *MESSAGE_COLUMNS,
            "status_xml",
            "sha256",
            *counts,
            "file_name",
            manifest_json().alias("manifest"),
        )
    )


def find_changed_documents(documents: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the documents that are new to the outbox or differ in XML or manifest, with their next ``revision``.

    The stored content is rehashed, so a document that was edited in the outbox counts as changed.
    """
    fingerprint = F.concat(content_id("status_xml"), content_id("manifest"))
    latest_revisions = (
        outbox.select("file_id", "revision", fingerprint.alias("fingerprint"))
        .groupBy("file_id")
        .agg(
            F.max("revision").alias("revision"),
            F.max_by("fingerprint", "revision").alias("stored"),
        )
    )
    return (
        documents.join(latest_revisions, "file_id", "left")
        .where(~fingerprint.eqNullSafe(F.col("stored")))
        .withColumn("revision", F.coalesce("revision", F.lit(0)) + 1)
        .drop("stored")
    )
