"""Read declarations: one row per file, with its header and its recordings as a nested array.

Refusing a file and gating its recordings happen within that row, and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.text import full_match
from claimlake.operators.deliveries import prune_archive
from claimlake.operators.gate import LABEL_KEY, gate_reason
from claimlake.operators.joins import join_lookup
from claimlake.sources.xml import ElementSpec, shred_xml
from claimlake.vocabulary import INVALID_XML, UNSUPPORTED_TYPE

# The message format: its root, and where each value stands in the header, a recording and a contributor.
ROOT_TAG = "DeclarationOfSoundRecordingRightsClaimMessage"
HEADER_PATHS = {
    "message_id": "MessageId",
    "sender_id": "MessageSender/PartyId",
    "created_text": "MessageCreatedDateTime",
}
RECORDING_PATHS = {
    "resource_ref": "ResourceReference",
    "isrc": "SoundRecordingId/ISRC",
    "title": "ReferenceTitle/TitleText",
    "duration_iso": "Duration",
    "release_date": "OriginalReleaseDate",
    "creation_date": "CreationDate",
    "holder_id": "RightsController/PartyId",
    "holder_name": "RightsController/PartyName",
    "share_text": "RightsController/RightSharePercentage",
    "contributors": ElementSpec(
        "Contributor", {"party_name": "PartyName", "party_role": "Role"}
    ),
}
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

MAX_DETAIL_LENGTH = 300

FIELDS_WITHOUT_CONTRIBUTORS = tuple(
    name for name in RECORDING_PATHS if name != "contributors"
)


def read_declarations(
    files: DataFrame,
    fields: Collection[str] = tuple(RECORDING_PATHS),
    count_paths: bool = False,
) -> DataFrame:
    """Read each ``payload`` into the header's columns and ``recordings``, or refuse it.

    A refused file has a ``reason`` and a ``detail``, no header and no recordings; ``root_tag`` is
    set only for a file of another type. Naming fewer recording ``fields`` makes the reading cheaper.
    """
    paths = {
        name: path
        for name, path in RECORDING_PATHS.items()
        if name in fields or name == "share_text"
    }
    shapes = {
        "headers": ElementSpec("MessageHeader", HEADER_PATHS),
        "recordings": ElementSpec("SoundRecording", paths),
    }

    header = F.try_element_at("headers", F.lit(-1))
    other_root = F.when(F.col("root_tag") != ROOT_TAG, F.col("root_tag"))
    bad_shares = F.filter(
        "recordings.share_text",
        lambda share: share.isNotNull() & ~full_match(share, DECIMAL_NUMBER),
    )
    objection = F.coalesce(
        F.concat(F.lit("the root element is "), other_root),
        F.col("parse_error"),
        F.when(
            header["message_id"].isNull(),
            "the last MessageHeader is absent or has no MessageId",
        ),
        F.concat(
            F.lit("a RightSharePercentage is not a number: "), F.get(bad_shares, 0)
        ),
    )
    is_valid = F.col("detail").isNull()
    return (
        shred_xml(files, shapes, count_paths)
        .withColumn("detail", F.substring(objection, 1, MAX_DETAIL_LENGTH))
        .withColumns(
            {
                "reason": F.when(other_root.isNotNull(), UNSUPPORTED_TYPE).when(
                    ~is_valid, INVALID_XML
                ),
                "root_tag": other_root,
                "recordings": F.when(is_valid, F.col("recordings")).otherwise(
                    F.array()
                ),
                **{name: F.when(is_valid, header[name]) for name in HEADER_PATHS},
            }
        )
        .drop("headers", "parse_error")
    )


def read_archived(
    files: DataFrame,
    archive: DataFrame,
    fields: Collection[str] = tuple(RECORDING_PATHS),
) -> DataFrame:
    """The index rows ``files``, each with the declaration read from its archived copy.

    Copies are read where they are scanned, so the join moves their values and not their markup.
    A file whose copy is lost is refused like an empty one.
    """
    declarations = read_declarations(
        prune_archive(archive, files).select("raw_path", "payload"), fields
    )
    is_lost = F.col("recordings").isNull()
    return files.join(declarations, "raw_path", "left").withColumns(
        {
            "reason": F.when(is_lost, INVALID_XML).otherwise(F.col("reason")),
            "detail": F.when(is_lost, "the archive has no copy of the file").otherwise(
                F.col("detail")
            ),
            "recordings": F.coalesce("recordings", F.array()),
        }
    )


def validate_declarations(declarations: DataFrame) -> DataFrame:
    """Give each nested recording the ``reason`` for which it fails the quality gate, or null.

    ``mixed_labels`` lists the labels that the file uses for both a passing and a failing recording.
    """
    gated = F.transform(
        "recordings",
        lambda recording: recording.withField(
            "reason", gate_reason(recording.getField)
        ),
    )
    failed = F.filter("recordings", lambda recording: recording["reason"].isNotNull())
    mixed_labels = F.array_intersect(
        failed["resource_ref"], recordings_with_reason(None)["resource_ref"]
    )
    return declarations.withColumn("recordings", gated).withColumn(
        "mixed_labels", mixed_labels
    )


def recordings_with_reason(reason: str | None) -> Column:
    """A gated file's recordings that fail with ``reason``; for None, those that pass."""
    return F.filter(
        "recordings", lambda recording: recording["reason"].eqNullSafe(reason)
    )


def explode_recordings(declarations: DataFrame, *file_columns: str) -> DataFrame:
    """One row per recording: ``file_columns``, ``recording_no`` from 1, its fields and ``share_pct``."""
    # An inner explode would get a filter for empty arrays, which computes each array twice more.
    exploded = declarations.select(
        *file_columns, F.posexplode_outer("recordings").alias("position", "recording")
    )
    return (
        exploded.where(F.col("position").isNotNull())
        .select(
            *file_columns, (F.col("position") + 1).alias("recording_no"), "recording.*"
        )
        .withColumn(
            "share_pct", F.coalesce(F.col("share_text").cast("double"), F.lit(0.0))
        )
        .drop("share_text")
    )


def explode_contributors(recordings: DataFrame) -> DataFrame:
    """One row per contributor of :func:`recording_rows`, with its recording's columns and ``contributor_no``."""
    kept = recordings.drop("contributors").columns
    exploded = recordings.select(
        *kept, F.posexplode("contributors").alias("position", "contributor")
    )
    return exploded.select(
        *kept, (F.col("position") + 1).alias("contributor_no"), "contributor.*"
    )


def explode_silver_contributors(gated: DataFrame, *file_columns: str) -> DataFrame:
    """The contributors of gated files whose label is that of some passing recording.

    For nearly all of them, their own recording settles this. Only files with mixed labels need a join.
    """
    has_passed = F.col("reason").isNull()
    mixed = gated.where(F.size("mixed_labels") > 0)
    labels = mixed.select("file_id", F.explode("mixed_labels").alias("resource_ref"))
    vouched_for = join_lookup(
        explode_recordings(mixed, *file_columns).where(~has_passed),
        labels,
        LABEL_KEY,
        "left_semi",
    )
    return explode_contributors(
        explode_recordings(gated, *file_columns).where(has_passed).union(vouched_for)
    )
