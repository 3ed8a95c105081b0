"""Serialize declarations to XML and parse them with a naive, full-DOM reference parser."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field
from xml.dom import minidom
from xml.parsers import expat
from xml.sax.saxutils import escape

ROOT = "DeclarationOfSoundRecordingRightsClaimMessage"

FIELD_PATHS = {
    "resource_ref": "ResourceReference",
    "isrc": "SoundRecordingId/ISRC",
    "title": "ReferenceTitle/TitleText",
    "duration_iso": "Duration",
    "release_date": "OriginalReleaseDate",
    "creation_date": "CreationDate",
    "holder_id": "RightsController/PartyId",
    "holder_name": "RightsController/PartyName",
    "share_pct": "RightsController/RightSharePercentage",
}


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def recording(number: int = 1, **overrides) -> dict:
    """Build a synthetic recording that passes the quality gate and gold rules unless ``overrides`` invalidate it."""
    defaults = {
        "resource_ref": f"A{number}",
        "isrc": f"ZZTST25{number:05}",
        "title": f"Song {number}",
        "duration_iso": "PT3M20S",
        "release_date": "2024-06-01",
        "creation_date": "2024-01-15",
        "holder_id": "PA-1",
        "holder_name": "First Label",
        "share_pct": 100.0,
    }
    return {**defaults, **overrides}


def _element_xml(path: str, value) -> str:
    if value is None:
        return ""
    xml = escape(str(value))
    for tag in reversed(path.split("/")):
        xml = f"<{tag}>{xml}</{tag}>"
    return xml


def header_xml(message_id: str | None) -> str:
    return f"<MessageHeader>{_element_xml('MessageId', message_id)}</MessageHeader>"


def recording_xml(values: dict) -> str:
    fields_xml = "".join(
        _element_xml(path, values.get(name)) for name, path in FIELD_PATHS.items()
    )
    contributors_xml = "".join(
        f"<Contributor>{_element_xml('PartyName', name)}{_element_xml('Role', role)}</Contributor>"
        for name, role in values.get("contributors", ())
    )
    return f"<SoundRecording>{fields_xml}{contributors_xml}</SoundRecording>"


def declaration_xml(message_id: str | None, *recordings: dict) -> bytes:
    body = "\n".join(map(recording_xml, recordings))
    return f"<{ROOT}>{header_xml(message_id)}<ResourceList>{body}</ResourceList></{ROOT}>".encode()


@dataclass
class ParseResult:
    """The parsed contents of a payload, or the reason it was rejected."""

    reason: str | None = None
    root_tag: str | None = None
    header: dict = field(default_factory=dict)
    recordings: list[dict] = field(default_factory=list)
    paths: Counter = field(default_factory=Counter)


def _children(node, tag: str | None = None) -> list:
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [child for child in elements if tag in (None, child.tagName)]


def _value(node, path: str) -> str | None:
    nodes = [node]
    for tag in path.split("/"):
        nodes = [child for parent in nodes for child in _children(parent, tag)]
    texts = [
        child.data
        for first_match in nodes[:1]
        for child in first_match.childNodes
        if isinstance(child, minidom.Text)
    ]
    return "".join(texts).strip() or None


def _root_tag(payload: bytes) -> str | None:
    tags = []
    parser = expat.ParserCreate(namespace_separator="}")
    parser.StartElementHandler = lambda tag, _: tags.append(
        "{" + tag if "}" in tag else tag
    )
    try:
        parser.Parse(payload, True)
    except expat.ExpatError:
        pass
    return tags[0] if tags else None


def _count_paths(node, prefix: str = "") -> Counter:
    path = f"{prefix}/{node.tagName}"
    return sum(
        (_count_paths(child, path) for child in _children(node)), Counter([path])
    )


def read(payload: bytes) -> ParseResult:
    if (tag := _root_tag(payload)) not in (None, ROOT):
        return ParseResult("UNSUPPORTED_TYPE", tag)
    try:
        root = minidom.parseString(payload).documentElement
    except expat.ExpatError:
        return ParseResult("INVALID_XML")
    headers = root.getElementsByTagName("MessageHeader")
    if not headers or not _value(headers[-1], "MessageId"):
        return ParseResult("INVALID_XML")
    header = {
        "message_id": _value(headers[-1], "MessageId"),
        "sender_id": _value(headers[-1], "MessageSender/PartyId"),
        "created_text": _value(headers[-1], "MessageCreatedDateTime"),
    }
    recordings = []
    for node in root.getElementsByTagName("SoundRecording"):
        values = {name: _value(node, path) for name, path in FIELD_PATHS.items()}
        share_text = values["share_pct"] or "0"
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", share_text, re.ASCII
        ):
            return ParseResult("INVALID_XML")
        contributors = [
            (_value(child, "PartyName"), _value(child, "Role"))
            for child in _children(node, "Contributor")
        ]
        recordings.append(
            {**values, "share_pct": float(share_text), "contributors": contributors}
        )
    return ParseResult(header=header, recordings=recordings, paths=_count_paths(root))
