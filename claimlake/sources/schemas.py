"""Explicit DDL schemas for all tables. Schema inference is never used."""

_LINEAGE_FIELDS = "lot string, file_id string, message_id string"

DELIVERED_FILES = "file_path string, payload binary, delivered_at timestamp"
RAW_ARCHIVE = "raw_path string, lot string, payload binary"
FILE_INDEX = (
    "file_id string, file_name string, lot string, size_bytes bigint, raw_path string, "
    "file_state string, received_at timestamp, updated_at timestamp"
)
STATE_CHANGES = "change_id bigint, file_id string, file_state string, changed_at timestamp, logged_at timestamp"

MESSAGES = "file_id string, lot string, message_id string, sender_id string, created_text string"
RECORDINGS = (
    f"{_LINEAGE_FIELDS}, resource_ref string, isrc string, title string, duration_iso string, "
    "release_date string, creation_date string, holder_id string, holder_name string, share_pct double"
)
CONTRIBUTORS = (
    f"{_LINEAGE_FIELDS}, resource_ref string, party_name string, party_role string"
)
QUARANTINED_FILES = (
    "lot string, file_id string, file_name string, reason string, detail string"
)
QUARANTINED_RECORDINGS = f"{RECORDINGS}, reason string"
REJECTED_RECORDINGS = (
    f"{_LINEAGE_FIELDS}, resource_ref string, isrc string, reason string"
)

REGISTRY = "isrc string"
GOLD_RECORDINGS = (
    f"{_LINEAGE_FIELDS}, resource_ref string, isrc string, title string, duration_sec int, "
    "reference_date string, holder_id string, share_pct double, flags string, passed_over_date string"
)
GOLD_CONTRIBUTORS = (
    f"{_LINEAGE_FIELDS}, isrc string, party_name string, role_class string"
)

TARGET_KEYS = "target_id bigint, message_id string, isrc string"
TARGET_RECORDINGS = (
    f"{TARGET_KEYS}, file_id string, title string, duration_sec int, reference_date string, "
    "holder_id string, share_pct double, flags string"
)
TARGET_CONTRIBUTORS = f"{TARGET_KEYS}, party_name string, role_class string"
TARGET_VALUES = (
    f"{TARGET_KEYS}, title string, duration_sec bigint, reference_date string, holder_id string, "
    "share_pct double, flags string"
)
TARGET_CONTRIBUTOR_VALUES = "target_id bigint, party_name string, role_class string"
TARGET_CONTROL = "file_id string, message_id string, loaded_at timestamp"
LEDGER = "file_id string, message_id string, isrc string, target_id bigint, loaded_at timestamp"

RETURN_ITEMS = (
    f"{_LINEAGE_FIELDS}, resource_ref string, isrc string, status string, reason string"
)
SENT_RETURNS = (
    "file_id string, lot string, message_id string, status_xml string, manifest string"
)
OUTBOX = (
    f"{SENT_RETURNS}, file_name string, sha256 string, item_count bigint, accepted bigint, "
    "conflicts bigint, rejected bigint, revision int, written_at timestamp"
)

LEGACY_RECORDINGS = (
    "message_id string, isrc string, title string, duration_sec string, reference_date string, "
    "holder_id string"
)
