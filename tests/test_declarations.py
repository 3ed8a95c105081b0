"""XML parsing tests: individual edge cases, and full inboxes compared with a brute-force reference parser.

The malformed and malicious payloads are synthetic.
"""

from collections import Counter
from random import Random

from claimlake.operators.declarations import read_declarations
from claimlake.reports import deliveries as reports
from claimlake.sources.xml import CHUNK_SIZE
from tests.support.documents import (
    ROOT,
    declaration_xml,
    header_xml,
    read,
    recording,
    recording_xml,
)
from tests.support.fixtures import on_every_extract
from tests.support.row_by_row import deliveries, files_to_parse, expected_gate_reason
from tests.support.tables import assert_same_rows, to_dicts, make_df, read_rows

HEADER = header_xml("M1")


def message_xml(body="", prolog="", encoding="utf-8"):
    return f"{prolog}<{ROOT}>{HEADER}{body}</{ROOT}>".encode(encoding)


def recording_with_title(markup):
    return f"<SoundRecording><ReferenceTitle><TitleText>{markup}</TitleText></ReferenceTitle></SoundRecording>"


def encoded_message(title, encoding):
    return message_xml(
        recording_with_title(title),
        f'<?xml version="1.0" encoding="{encoding}"?>',
        encoding,
    )


def parse_payloads(spark, payloads):
    files_df = make_df(spark, "number int, payload binary", enumerate(payloads))
    return sorted(
        to_dicts(read_declarations(files_df, count_paths=True)),
        key=lambda row: row["number"],
    )


def test_invalid_declarations_are_rejected_individually(spark):
    billion_laughs = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
    )
    invalid_payloads = [
        b"",
        b"PK\x03\x04\xff\x00",
        message_xml()[:-3],
        message_xml() + b"<Checksum/>",
        message_xml(recording_with_title("Rock & Roll")),
        message_xml(recording_with_title("é"), encoding="latin-1"),
        message_xml(prolog='<?xml version="1.0" encoding="no-such"?>'),
        message_xml(prolog='<?xml version="1.0" encoding="hex"?>'),
        message_xml("<x:Unbound/>"),
        message_xml(header_xml("\N{NO-BREAK SPACE}")),
        message_xml(
            recording_with_title("&e10;"),
            f'<!DOCTYPE d [<!ENTITY e0 "ha">{billion_laughs}]>',
        ),
        message_xml(
            recording_with_title("&outside;"),
            '<!DOCTYPE d [<!ENTITY outside SYSTEM "file:///made-up">]>',
        ),
        f"<{ROOT}/>".encode(),
        *(
            declaration_xml("M1", recording(share_pct=share))
            for share in ("nan", "1_0", "1d", "5٠", "x" * 999)
        ),
    ]
    *rejected, valid = parse_payloads(spark, [*invalid_payloads, message_xml()])
    assert [
        (row["reason"], row["root_tag"], row["recordings"]) for row in rejected
    ] == [("INVALID_XML", None, [])] * 18
    assert all(
        0 < len(row["detail"]) <= 300 and row["message_id"] is None for row in rejected
    )
    assert (valid["reason"], valid["message_id"]) == (None, "M1")


def test_unexpected_root_tag_is_unsupported_even_in_malformed_xml(spark):
    root_tags = {
        b"<!-- <a> --><Revocation><cut": "Revocation",
        b"<html>\xff<br></html>": "html",
        f'<{ROOT} xmlns="urn:x">{HEADER}</{ROOT}>'.encode(): "{urn:x}" + ROOT,
        f'<p:{ROOT} xmlns:p="urn:y"/>'.encode(): "{urn:y}" + ROOT,
    }
    actual = [
        (row["reason"], row["root_tag"]) for row in parse_payloads(spark, root_tags)
    ]
    assert actual == [("UNSUPPORTED_TYPE", tag) for tag in root_tags.values()]


def test_layout_and_encoding_do_not_change_values(spark):
    nested = recording_with_title("outer").replace(
        "<ReferenceTitle>",
        recording_with_title("inner") + "<ReferenceTitle/><ReferenceTitle>",
    )
    titles = {
        encoded_message("Café", "ISO-8859-1"): ["Café"],
        encoded_message("5 €", "windows-1252"): ["5 €"],
        encoded_message("歌", "Shift_JIS"): ["歌"],
        encoded_message("😀", "UTF-16"): ["😀"],
        message_xml(recording_with_title("marked"), encoding="utf-8-sig"): ["marked"],
        message_xml(
            recording_with_title("\N{NO-BREAK SPACE}\t a \r\n b\N{IDEOGRAPHIC SPACE}")
        ): ["a \n b"],
        message_xml(recording_with_title("a<!-- no --><![CDATA[<&>]]>&#233;&amp;")): [
            "a<&>é&"
        ],
        message_xml(recording_with_title("</TitleText><TitleText>second")): [None],
        message_xml(
            f"<Deep><Deeper>{nested}</Deeper></Deep><!--{recording_with_title('no')}-->"
        ): ["outer", "inner"],
    }
    actual = [
        [rec["title"] for rec in row["recordings"]]
        for row in parse_payloads(spark, titles)
    ]
    assert actual == list(titles.values())


def test_random_unicode_text_round_trips(spark):
    rng = Random(7)
    ranges = [
        (0x9, 0xA),
        (0x20, 0x7E),
        (0x85, 0x2FF),
        (0x2000, 0x206F),
        (0xE000, 0xFFFD),
        (0x10000, 0x10FFFF),
    ]
    texts = [
        "".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.randrange(9)))
        for _ in range(2000)
    ]
    (row,) = parse_payloads(
        spark, [declaration_xml("M1", *(recording(title=text) for text in texts))]
    )
    assert [rec["title"] for rec in row["recordings"]] == [
        text.strip() or None for text in texts
    ]


def test_last_header_fully_replaces_earlier_headers(spark):
    earlier_header = "<MessageHeader><MessageSender><PartyId>S1</PartyId></MessageSender></MessageHeader>"
    (row,) = parse_payloads(
        spark, [message_xml(f"{earlier_header}<Tail>{header_xml('M2')}</Tail>")]
    )
    assert (row["message_id"], row["sender_id"]) == ("M2", None)


def test_element_paths_preserve_namespace_prefixes(spark):
    (row,) = parse_payloads(
        spark, [message_xml('<e:A xmlns:e="urn:e"><b/><b><![CDATA[<c/>]]></b></e:A>')]
    )
    path_counts = {
        path.removeprefix(f"/{ROOT}"): count for path, count in row["path_counts"]
    }
    assert path_counts == {
        "": 1,
        "/MessageHeader": 1,
        "/MessageHeader/MessageId": 1,
        "/e:A": 1,
        "/e:A/b": 2,
    }


def test_multi_chunk_file_is_parsed_completely_and_in_order(spark):
    recordings = [
        recording(number, contributors=[(f"Player {number}", None)] * 2)
        for number in range(6000)
    ]
    parts = [
        "".join(map(recording_xml, recordings[start : start + 700]))
        for start in range(0, len(recordings), 700)
    ]
    payload = message_xml("".join(f"<Part>{part}</Part>" for part in parts))
    assert len(payload) > 3 * CHUNK_SIZE
    complete, truncated = parse_payloads(spark, [payload, payload[:-1]])
    actual = [(rec["isrc"], len(rec["contributors"])) for rec in complete["recordings"]]
    assert actual == [(rec["isrc"], 2) for rec in recordings]
    assert (complete["message_id"], truncated["reason"], truncated["recordings"]) == (
        "M1",
        "INVALID_XML",
        [],
    )


def inbox(folder):
    return [
        (file, read(file["payload"]))
        for file in deliveries(read_rows(folder, "delivered_files"))
    ]


@on_every_extract
def test_file_quarantine_and_headers(spark, folder):
    quarantined, headers = [], []
    for file, parsed in inbox(folder):
        row = {"file_path": file["file_path"], "file_id": file["file_id"]}
        if parsed.reason:
            quarantined.append(
                {**row, "reason": parsed.reason, "root_tag": parsed.root_tag}
            )
        else:
            headers.append(
                {**row, **parsed.header, "recording_count": len(parsed.recordings)}
            )
    assert_same_rows(
        reports.xml_file_quarantine(spark, folder).drop("detail"), quarantined
    )
    assert_same_rows(reports.xml_messages(spark, folder), headers)


@on_every_extract
def test_recordings_and_contributors(spark, folder):
    recordings, contributors = [], []
    for file, parsed in inbox(folder):
        for number, rec in enumerate(parsed.recordings, 1):
            row = {
                "file_path": file["file_path"],
                "recording_no": number,
                "message_id": parsed.header["message_id"],
            }
            row["resource_ref"] = rec["resource_ref"]
            for position, (name, role) in enumerate(rec.pop("contributors"), 1):
                contributors.append(
                    {
                        **row,
                        "contributor_no": position,
                        "party_name": name,
                        "party_role": role,
                    }
                )
            recordings.append({**row, **rec})
    assert_same_rows(reports.xml_recordings(spark, folder), recordings)
    assert_same_rows(reports.xml_contributors(spark, folder), contributors)


@on_every_extract
def test_path_census(spark, folder):
    files, expected = inbox(folder), []
    for path in {path for _, parsed in files for path in parsed.paths}:
        lots, counts = zip(
            *(
                (file["lot"], parsed.paths[path])
                for file, parsed in files
                if path in parsed.paths
            )
        )
        totals = {
            "elements": sum(counts),
            "files": len(counts),
            "max_per_file": max(counts),
        }
        expected.append(
            {
                "element_path": path,
                **totals,
                "first_lot": min(lots),
                "last_lot": max(lots),
            }
        )
    assert_same_rows(reports.xml_path_census(spark, folder), expected)


@on_every_extract
def test_parse_summary_counts_only_newly_received_files(spark, folder):
    counts = Counter({("READ", "files"): 0, ("READ", "recordings"): 0})
    for file in files_to_parse(
        read_rows(folder, "file_index"), read_rows(folder, "raw_archive")
    ):
        if file.state == "RECEIVED":
            counts[
                (
                    ("FILE_QUARANTINE", file.reading.reason)
                    if file.reading.reason
                    else ("READ", "files")
                )
            ] += 1
            counts["READ", "recordings"] += len(
                {rec["resource_ref"] for rec in file.silver}
            )
            counts.update(
                ("RECORD_QUARANTINE", expected_gate_reason(rec))
                for rec in file.quarantined
            )
    expected = [
        {"section": section, "metric": metric, "amount": n}
        for (section, metric), n in counts.items()
    ]
    assert_same_rows(reports.parse_stage_summary(spark, folder), expected)
