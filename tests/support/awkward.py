"""Generate a small extract from low-cardinality edge-case values to exercise key collisions and boundaries.

All data is synthetic, including the deliberately malformed XML and JSON. The tables satisfy
their unique and not-null constraints, but have no guaranteed cross-table consistency.
"""

from __future__ import annotations

import json
from random import Random

from tests.support.documents import ROOT, declaration_xml, sha256
from tests.support.tables import at

LOTS = ["lote_01", "lote_02", "lote_0", "lote_31", "lote_40", "lote_a b%2F=é"]
STATES = [
    "RECEIVED",
    "PARSED",
    "QUARANTINED",
    "RULED",
    "RULED",
    "LOADED",
    "LOADED",
    "LOADED",
]
MESSAGE_IDS = [
    "M1",
    "M1",
    "M1",
    "M2",
    "M3",
    "m1",
    "M<4>&",
    "../M5",
    *(f"M{n}" for n in range(10, 16)),
]
LABELS = [
    "A1",
    "A1",
    "A2",
    "A10",
    "A007",
    "A7",
    "D1T7",
    "B",
    "",
    None,
    None,
    "A" + "9" * 25,
    "<A&3>",
    "A٣",
]
ISRCS = ["XX0000000000"] * 4 + [f"ZZTST250000{n}" for n in range(8)]
BAD_ISRCS = [
    None,
    "",
    "zztst2500001",
    "ZZTST2500001\n",
    " ZZTST2500002",
    "ZZTST25٠0001",
    "<none> & tbc",
]
TITLES = [
    "Song",
    "SONG",
    "Große Straße " * 4,
    "😀" * 100,
    'Say "no",\nthen',
    "Café (Live)",
    "\uffff",
    "a\\",
]
BAD_TITLES = [None, "", "x" * 101]
DURATIONS = [
    "PT3M",
    "PT3M",
    "PT3M12.5S",
    "PT1H0.49S",
    "PT0S",
    "PT200S",
    "PT999999H",
    "PT2147483647.4S",
]
BAD_DURATIONS = [
    None,
    "",
    "PT",
    "pt3m",
    "PT3M\n",
    "PT1.5M",
    "PT3S2M",
    "P0DT3M",
    "PT3.S",
    "-PT3M",
]
DATES = [
    "2024-02-29",
    "2024-02-29",
    "2020-01-01",
    "2020-01-01T23:00:00-05:00",
    "0001-01-01",
    "1582-10-10",
]
BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    " 2024-01-01",
    "2024-1-1",
    "2024-13-01",
]
HOLDERS = ["PA-1", "PA-1", "PA-1", "PA-2", "PA-3", "pa-1", "PA-9999 ", "PA-9999"]
SHARES = [100.0, 100.0, 50.0, 33.33, 66.67, 0.0, -5.0, 150.0]
NAMES = ["Ana", "ana", "Bo", "Émile", "😀", "\uffff", "", None]
ROLES = [
    "Composer",
    "Lyricist",
    "ComposerLyricist",
    "MainArtist",
    "FeaturedArtist",
    "Producer",
    "producer",
    None,
]


class _RandomDataGenerator(Random):
    def mostly(
        self, valid_values: list, invalid_values: list, invalid_rate: float = 0.07
    ):
        return self.choice(
            invalid_values if self.random() < invalid_rate else valid_values
        )

    def instant(self):
        """Return a random timestamp, favouring ties and values on or near day, hour and half-hour boundaries."""
        return at(
            days=self.choice([0, 0, 1, 2, 2, 3, 6]),
            minutes=self.choice([0, 0, 30, 60, 100, 360, 1439]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def recording(self) -> dict:
        return {
            "resource_ref": self.choice(LABELS),
            "isrc": self.mostly(ISRCS, BAD_ISRCS),
            "title": self.mostly(TITLES, BAD_TITLES),
            "duration_iso": self.mostly(DURATIONS, BAD_DURATIONS),
            "release_date": self.mostly(DATES, BAD_DATES, 0.3),
            "creation_date": self.mostly(DATES, BAD_DATES, 0.3),
            "holder_id": self.mostly(HOLDERS, [None, ""]),
            "holder_name": self.choice(NAMES),
            "share_pct": self.choice(SHARES),
            "contributors": [
                (self.choice(NAMES), self.choice(ROLES))
                for _ in range(self.randrange(3))
            ],
        }

    def payload(self) -> bytes:
        recordings = [self.recording() for _ in range(self.randrange(7))]
        xml = declaration_xml(
            self.mostly(MESSAGE_IDS, [None, " "]), *recordings
        ).replace("\uffff".encode(), b"?")
        malformed = [
            b"",
            xml[:-9],
            xml + b"<x/>",
            b"<Revocation><cut",
            xml.replace(b">50.0<", b">half<"),
        ]
        return self.mostly(
            [xml], [*malformed, f'<{ROOT} xmlns="urn:made-up"/>'.encode()], 0.15
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return self.sample(rows, len(rows))

    def legacy_row(self, recording: dict) -> tuple:
        title = recording["title"] or ""
        return (
            self.mostly([recording["message_id"]], [None, "", "M-unknown"]),
            self.mostly([recording["isrc"]], [None, "", "ZZOLD2500001"]),
            self.mostly(
                [title.upper()[:40], title], [None, "", title[:2], " Song\r\n"], 0.3
            ),
            self.choice(
                [
                    "180",
                    "180",
                    " +180 ",
                    "0180",
                    "180.0",
                    "193",
                    "3600",
                    "-0",
                    "0",
                    "",
                    None,
                    "9" * 30,
                ]
            ),
            self.choice(
                [recording["release_date"], recording["creation_date"], "01/01/2020"]
            ),
            self.mostly([recording["holder_id"]], ["PA-2", None]),
        )

    def target_row(self, target_id: int, recording: dict) -> dict:
        required_fields = {
            "title": recording["title"] or "",
            "holder_id": recording["holder_id"] or "",
            "duration_sec": 180,
        }
        flags = self.choice([None, "", "ISRC_ALREADY_REGISTERED"])
        return {
            **recording,
            **required_fields,
            "target_id": target_id,
            "reference_date": self.choice(DATES),
            "flags": flags,
        }

    def sent_return(self, file_id: str, item_count: int) -> tuple:
        xml = f"<Status>é {file_id}</Status>"
        statuses = ("Accepted", "PotentialConflict", "Rejected")
        status_counts = {
            status: self.mostly([0, 1, 2], ["1", 1.0, None]) for status in statuses
        }
        manifest = {
            "sha256": self.mostly([sha256(xml)], [None, 7, sha256("")], 0.2),
            "items": self.mostly(
                [item_count],
                [
                    item_count + 1,
                    float(item_count),
                    str(item_count),
                    None,
                    [item_count],
                ],
                0.4,
            ),
            "by_status": self.mostly([status_counts], [None, [1], {}]),
        }
        json_text = json.dumps(manifest, indent=self.choice([None, 2]))
        malformed = [
            None,
            "",
            json_text[:-1],
            json_text + "]",
            f"{json_text},{json_text}",
            f"[{json_text}]",
            "null",
            json_text.replace('"', "'"),
        ]
        lot = self.choice(LOTS)
        document = self.mostly([xml], [None])
        return (
            file_id,
            lot,
            "M1",
            document,
            self.mostly([json_text, json_text, "{}"], malformed, 0.25),
        )


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    payloads = list(dict.fromkeys(rng.payload() for _ in range(70)))
    paths = {
        f"{rng.choice(LOTS)}/{rng.choice(['a', 'B', 'c d+', 'é'])}{n % 9}.xml"
        for n in range(70)
    }
    invalid_paths = [
        "lote_01/a.XML",
        "lote_01/deep/a.xml",
        "trial/a.xml",
        "lote_01/a.xml\n",
        "lote_02.xml",
    ]
    delivered_files = [
        (path, rng.choice(payloads[20:]), rng.instant())
        for path in sorted(paths) + invalid_paths
    ]

    file_index = []
    archive = [("raw/lote_01/stray.xml", "lote_01", b"")]
    for payload in payloads[:45]:
        file_id, lot = sha256(payload), rng.choice(LOTS)
        raw_path = rng.mostly([f"raw/{lot}/{file_id}.xml"], [f"elsewhere/{file_id}"])
        state = rng.choice(STATES[2:] if lot == LOTS[0] else STATES)
        file_name = f"a{rng.randrange(9)}.xml"
        file_index.append(
            (
                file_id,
                file_name,
                lot,
                len(payload),
                raw_path,
                state,
                rng.instant(),
                rng.instant(),
            )
        )
        if rng.random() < 0.93:
            archive.append(
                (
                    raw_path,
                    rng.mostly([lot], LOTS),
                    rng.mostly([payload], [payload[:-1], payload + b" "]),
                )
            )
    file_ids = [row[0] for row in file_index] + ["unindexed"]
    messages = [
        (file_id, rng.choice(LOTS), rng.choice(MESSAGE_IDS), rng.choice(NAMES), None)
        for file_id in file_ids
    ]

    recordings, contributors = [], []
    for file_id, lot, message_id, *_ in (
        rng.choices(messages[3:], k=260) + messages[3:4] * 60
    ):
        lineage = {"file_id": file_id, "lot": rng.mostly([lot], LOTS)}
        lineage["message_id"] = rng.mostly([message_id], MESSAGE_IDS)
        recording = {**lineage, **rng.recording()}
        recording["share_pct"] = rng.mostly(
            [recording["share_pct"]], [float("nan"), float("inf"), float("-inf")]
        )
        recordings.append(recording)
        resource_ref = rng.mostly([recording["resource_ref"]], LABELS)
        contributors += [
            {
                **lineage,
                "lot": rng.mostly([lot], LOTS),
                "resource_ref": resource_ref,
                "party_name": name,
                "party_role": role,
            }
            for name, role in recording["contributors"]
        ]

    ledger_keys = [
        (recording["file_id"], recording["message_id"], recording["isrc"])
        for recording in recordings[:45]
        if recording["isrc"]
    ]
    target_ids = {
        key: 100 + index
        for index, key in enumerate(dict.fromkeys(entry[1:] for entry in ledger_keys))
    }
    ledger = [
        (
            *entry,
            rng.mostly([target_ids[entry[1:]]], [100, 101, 7], 0.15),
            rng.instant(),
        )
        for entry in ledger_keys[5:]
    ]
    state_changes = []
    for change_id in range(240):
        file_id = rng.mostly(file_ids, file_ids[:1], 0.33)
        state_changes.append(
            (
                change_id,
                file_id,
                rng.choice([*STATES, "RECEIVED"]),
                rng.instant(),
                rng.instant(),
            )
        )
    recording_file_ids = [recording["file_id"] for recording in recordings]
    recordings_by_key = {
        (recording["message_id"], recording["isrc"]): recording
        for recording in recordings
    }
    target_recordings = {
        target_id: recordings_by_key[key]
        for key, target_id in target_ids.items()
        if target_id < 120
    }
    return {
        "delivered_files": delivered_files,
        "file_index": file_index,
        "raw_archive": archive,
        "state_changes": rng.with_repeats(state_changes),
        "messages": messages[:10] + messages[12:],
        "recordings": rng.with_repeats(recordings),
        "contributors": rng.with_repeats(contributors),
        "registered_isrcs": [
            (isrc,) for isrc in [*ISRCS[:6], *BAD_ISRCS, 'ZZ,"X"', "ZZTST2500005 "]
        ],
        "legacy_recordings": rng.with_repeats(
            [*map(rng.legacy_row, recordings[::3]), (None,) * 6]
        ),
        "target_keys": [
            (target_id, *key)
            for key, target_id in target_ids.items()
            if target_id < 120
        ],
        "load_ledger": rng.with_repeats(ledger),
        "sent_returns": [
            rng.sent_return(file_id, recording_file_ids.count(file_id))
            for file_id in file_ids[2:]
        ],
        "target_values": [
            rng.target_row(target_id, recording)
            for target_id, recording in target_recordings.items()
        ],
        "target_contributors": [
            (
                rng.randrange(98, 118),
                rng.choice(NAMES),
                rng.choice(["AUTHOR", "OTHER", None]),
            )
            for _ in range(50)
        ],
    }
