"""Row-by-row Python reference implementation that computes the expected output of each pipeline stage."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from xml.sax.saxutils import escape

from tests.support.documents import ParseResult, read, sha256


def deliveries(files: Iterable[dict]) -> list[dict]:
    """Return the inbox rows with a valid delivery path, sorted by lot and file name."""
    valid_files = []
    for file in files:
        lot, *subpath_parts = file["file_path"].split("/")
        if (
            lot.startswith("lote_")
            and len(subpath_parts) == 1
            and subpath_parts[0].endswith(".xml")
        ):
            valid_files.append(
                {
                    **file,
                    "lot": lot,
                    "file_name": subpath_parts[0],
                    "file_id": sha256(file["payload"]),
                }
            )
    return sorted(valid_files, key=lambda file: (file["lot"], file["file_name"]))


def seconds(duration_iso: str | None) -> int | None:
    parts = re.findall(r"([0-9]+(?:\.[0-9]+(?=S))?)([HMS])", duration_iso or "")
    units = "".join(unit for _, unit in parts)
    if units not in (
        "H",
        "M",
        "S",
        "HM",
        "HS",
        "MS",
        "HMS",
    ) or duration_iso != "PT" + "".join(map("".join, parts)):
        return None
    return math.floor(
        sum(Fraction(amount) * 60 ** "SMH".index(unit) for amount, unit in parts)
        + Fraction(1, 2)
    )


def is_date(text: str | None) -> bool:
    try:
        return (
            datetime.strptime((text or "")[:10], "%Y-%m-%d").date().isoformat()
            == text[:10]
        )
    except ValueError:
        return False


def expected_gate_reason(recording: dict) -> str | None:
    checks = {
        "TITLE_MISSING": recording["title"],
        "TITLE_TOO_LONG": len(recording["title"] or "") <= 100,
        "ISRC_INVALID": re.fullmatch(
            "[A-Z]{2}[A-Z0-9]{3}[0-9]{7}", recording["isrc"] or ""
        ),
        "DURATION_INVALID": seconds(recording["duration_iso"]) is not None,
        "NO_HOLDER": recording["holder_id"],
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def expected_rejection_reason(recording: dict) -> str | None:
    checks = {
        "TEST_RESOURCE": recording["holder_id"] != "PA-9999",
        "NO_DATE": is_date(recording["release_date"])
        or is_date(recording["creation_date"]),
    }
    return (
        None
        if expected_gate_reason(recording)
        else next((reason for reason, passed in checks.items() if not passed), None)
    )


@dataclass
class ReferenceFile:
    """An indexed file and its expected rows in each layer."""

    file_id: str
    lot: str
    file_name: str
    reading: ParseResult
    state: str = "RECEIVED"
    inserted: int = 0
    ledger: list[str] = field(default_factory=list)

    def __post_init__(self):
        recordings = self.reading.recordings
        self.message_id = self.reading.header.get("message_id")
        self.quarantined = [
            recording for recording in recordings if expected_gate_reason(recording)
        ]
        self.silver = [
            recording for recording in recordings if not expected_gate_reason(recording)
        ]
        self.rejected = [
            recording
            for recording in self.silver
            if expected_rejection_reason(recording)
        ]
        self.gold = [
            recording
            for recording in self.silver
            if not expected_rejection_reason(recording)
        ]
        silver_refs = {recording["resource_ref"] for recording in self.silver}
        credits = [
            (recording["resource_ref"], *contributor)
            for recording in recordings
            for contributor in recording["contributors"]
        ]
        self.credits = [credit for credit in credits if credit[0] in silver_refs]
        self.gold_credits = [
            c
            for recording in self.gold
            for c in self.credits
            if c[0] == recording["resource_ref"]
        ]

    def return_sha256(self, registered_isrcs: set[str]) -> str | None:
        def sort_key(recording: dict) -> tuple:
            resource_ref = recording["resource_ref"] or ""
            isrc = recording["isrc"] or ""
            failure_flags = (
                bool(expected_gate_reason(recording)),
                bool(expected_rejection_reason(recording)),
            )
            return (
                int("0" + re.sub("[^0-9]", "", resource_ref)),
                resource_ref,
                failure_flags,
                isrc,
                status(recording, registered_isrcs)[1] or "",
            )

        xml = '<?xml version="1.0" encoding="UTF-8"?>\n<RightsClaimStatusUpdate>\n'
        xml += (
            f"  <RelatedMessageId>{escape(self.message_id or '')}</RelatedMessageId>\n"
        )
        for recording in sorted(self.reading.recordings, key=sort_key):
            claim_status, reason = status(recording, registered_isrcs)
            values = {
                "ResourceReference": recording["resource_ref"] or "",
                "ISRC": recording["isrc"] or "",
                "Status": claim_status,
            }
            values.update({"Reason": reason} if reason else {})
            elements = "".join(
                f"<{tag}>{escape(value)}</{tag}>" for tag, value in values.items()
            )
            xml += f"  <ClaimStatus>{elements}</ClaimStatus>\n"
        return (
            sha256(xml + "</RightsClaimStatusUpdate>\n")
            if self.state == "LOADED"
            else None
        )


def status(recording: dict, registered_isrcs: set[str]) -> tuple[str, str | None]:
    reason = expected_gate_reason(recording) or expected_rejection_reason(recording)
    return (
        "Rejected"
        if reason
        else (
            "PotentialConflict" if recording["isrc"] in registered_isrcs else "Accepted"
        )
    ), reason


def files_to_parse(file_index: list[dict], archive: list[dict]) -> list[ReferenceFile]:
    """Return all files in lots with at least one RECEIVED file, parsed from their archived payloads."""
    payloads_by_path = {row["raw_path"]: row["payload"] for row in archive}
    pending_lots = {row["lot"] for row in file_index if row["file_state"] == "RECEIVED"}
    return [
        ReferenceFile(
            row["file_id"],
            row["lot"],
            row["file_name"],
            read(payloads_by_path.get(row["raw_path"], b"")),
            row["file_state"],
        )
        for row in file_index
        if row["lot"] in pending_lots
    ]


class ReferenceLake:
    """In-memory model of the files and target keys expected after end-to-end pipeline runs."""

    def __init__(self):
        self.files: dict[str, ReferenceFile] = {}
        self.target: set[tuple[str, str]] = set()

    def run(self, inbox: Iterable[dict]) -> list[ReferenceFile]:
        """Simulate one pipeline run and return the newly indexed files."""
        existing_ids = set(self.files)
        for row in deliveries(inbox):
            if row["file_id"] not in self.files:
                parse_result = read(row["payload"])
                state = "QUARANTINED" if parse_result.reason else "RULED"
                self.files[row["file_id"]] = ReferenceFile(
                    row["file_id"], row["lot"], row["file_name"], parse_result, state
                )
        self._load([file for file in self.files.values() if file.state == "RULED"])
        return [
            file for file in self.files.values() if file.file_id not in existing_ids
        ]

    def _load(self, files: list[ReferenceFile]) -> None:
        candidates = [
            (
                seconds(recording["duration_iso"]) >= 2**31,
                file.file_name,
                file.file_id,
                recording["isrc"],
            )
            for file in files
            for recording in file.gold
            if recording["isrc"] not in file.ledger
        ]
        for file in files:
            file.state = "LOADED"
        for duration_overflows, _, file_id, isrc in sorted(candidates):
            file = self.files[file_id]
            is_new = (file.message_id, isrc) not in self.target
            if is_new and duration_overflows:
                file.state = "RULED"
            else:
                self.target.add((file.message_id, isrc))
                file.inserted += is_new
                file.ledger.append(isrc)
