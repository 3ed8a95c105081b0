"""Status and reason codes shared between pipeline stages through persisted tables."""

# File lifecycle: RECEIVED, then PARSED or QUARANTINED, then RULED, then LOADED.
RECEIVED = "RECEIVED"
PARSED = "PARSED"
QUARANTINED = "QUARANTINED"
RULED = "RULED"
LOADED = "LOADED"
FINAL_STATES = (LOADED, QUARANTINED)

# Reasons for quarantining an entire file.
UNSUPPORTED_TYPE = "UNSUPPORTED_TYPE"
INVALID_XML = "INVALID_XML"
FILE_QUARANTINE_REASONS = (UNSUPPORTED_TYPE, INVALID_XML)

# Data quality failure reasons for a recording, in the order the checks run.
TITLE_MISSING = "TITLE_MISSING"
TITLE_TOO_LONG = "TITLE_TOO_LONG"
ISRC_INVALID = "ISRC_INVALID"
DURATION_INVALID = "DURATION_INVALID"
NO_HOLDER = "NO_HOLDER"
GATE_REASONS = (
    TITLE_MISSING,
    TITLE_TOO_LONG,
    ISRC_INVALID,
    DURATION_INVALID,
    NO_HOLDER,
)

# Business rule rejection reasons, and the flag the rules can set on an accepted recording.
TEST_RESOURCE = "TEST_RESOURCE"
NO_DATE = "NO_DATE"
REJECTION_REASONS = (TEST_RESOURCE, NO_DATE)
ISRC_ALREADY_REGISTERED = "ISRC_ALREADY_REGISTERED"

# Load outcomes for a recording.
SKIPPED = "SKIPPED"
INSERTED = "INSERTED"
RECOVERED = "RECOVERED"
FAILED = "FAILED"
LOAD_OUTCOMES = (SKIPPED, INSERTED, RECOVERED, FAILED)

# Recording statuses reported to the partner.
ACCEPTED = "Accepted"
POTENTIAL_CONFLICT = "PotentialConflict"
REJECTED = "Rejected"
