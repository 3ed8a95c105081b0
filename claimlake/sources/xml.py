"""Parse XML payloads into nested columns, one Arrow batch at a time on the executors.

This is the only place where declarations are parsed in Python. Spark's ``from_xml`` takes text rather than
bytes in a declared encoding, accepts trailing garbage and any root, and can't find elements at arbitrary
depth. These helpers only extract text values; column expressions interpret them.
"""

from __future__ import annotations

import gc
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_SIZE = 1 << 20
FILES_PER_BATCH = 256

_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)["']""")
_BUILT_IN_ENCODINGS = (b"utf-8", b"utf-16", b"iso-8859-1", b"us-ascii")


class ElementSpec(NamedTuple):
    """Columns to extract from every ``tag`` element. Each maps to a path or a nested spec for direct children."""

    tag: str
    columns: Mapping[str, str | ElementSpec]

    def data_type(self) -> ArrayType:
        fields = StructType()
        for name, source in self.columns.items():
            fields.add(
                name,
                source.data_type() if isinstance(source, ElementSpec) else StringType(),
            )
        return ArrayType(fields)


def shred_xml(
    files: DataFrame, specs: Mapping[str, ElementSpec], count_paths: bool = False
) -> DataFrame:
    """Replace ``payload`` with ``root_tag``, ``parse_error`` and one array of elements per spec, in document order.

    Elements are matched at any depth. Each value is the stripped text of the first element on its path,
    or null if missing or empty. A malformed file yields an error and no elements, but keeps its
    ``root_tag`` if the parser reached it. If ``count_paths`` is set, ``path_counts`` maps each element
    path, as written in the source, to its number of occurrences.
    """
    result_type = (
        StructType().add("root_tag", StringType()).add("parse_error", StringType())
    )
    result_type.add("path_counts", MapType(StringType(), LongType()))
    for name, spec in specs.items():
        result_type.add(name, spec.data_type())
    readers = {spec.tag: _make_element_reader(spec) for spec in specs.values()}
    arrow_type = to_arrow_type(result_type)

    def parse_document(payload: bytes) -> tuple:
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        records_by_tag = {tag: [] for tag in readers}
        path_counts = None
        error = None
        try:
            source = _decode_if_needed(payload)
            for subtree in _iter_completed_subtrees(source, builder, document, readers):
                for tag, read in readers.items():
                    records_by_tag[tag].extend(map(read, subtree.iter(tag)))
            path_counts = _count_element_paths(source) if count_paths else None
        except (ElementTree.ParseError, LookupError, ValueError) as exc:
            records_by_tag, error = {tag: [] for tag in readers}, str(exc)
        return (
            document[0].tag if len(document) else None,
            error,
            path_counts,
            *records_by_tag.values(),
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                batch_slice = batch.slice(start, FILES_PER_BATCH)
                with _gc_disabled():
                    documents = [
                        parse_document(payload.as_py())
                        for payload in batch_slice.column("payload")
                    ]
                yield batch_slice.append_column(
                    "_xml", pa.array(documents, arrow_type)
                ).drop_columns("payload")

    schema = StructType([*files.drop("payload").schema]).add("_xml", result_type)
    shredded = (
        files.mapInArrow(parse_batches, schema).select("*", "_xml.*").drop("_xml")
    )
    return shredded if count_paths else shredded.drop("path_counts")


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection. Element trees have no reference cycles, so scanning them is pure overhead."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _count_element_paths(source: bytes | str) -> dict[str, int]:
    """Count element paths in a separate, namespace-unaware pass, since ElementTree discards the original prefixes."""
    counts, path_stack = {}, [""]

    def handle_start_element(name: str, _attributes: Any) -> None:
        path = f"{path_stack[-1]}/{name}"
        counts[path] = counts.get(path, 0) + 1
        path_stack.append(path)

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _name: path_stack.pop()
    parser.Parse(source, True)
    return counts


def _decode_if_needed(payload: bytes) -> bytes | str:
    """Decode the payload if the XML parser doesn't support its declared encoding; otherwise return it unchanged."""
    encoding_match = _DECLARED_ENCODING.match(payload)
    if encoding_match and encoding_match[1].lower() not in _BUILT_IN_ENCODINGS:
        try:
            return payload.decode(encoding_match[1].decode())
        except UnicodeDecodeError as exc:
            # Append a NUL to the valid prefix so the parser still reads the root, then fails at the invalid byte.
            return payload[: exc.start].decode(encoding_match[1].decode()) + "\0"
    return payload


def _iter_completed_subtrees(
    source: bytes | str,
    builder: ElementTree.TreeBuilder,
    document: ElementTree.Element,
    target_tags: Mapping,
) -> Iterator[ElementTree.Element]:
    """Parse incrementally, yielding and detaching completed subtrees to limit memory use on large files.

    Unclosed elements are always on the chain of last children, so their preceding siblings are complete.
    """
    parser = ElementTree.XMLParser(target=builder)
    for start in range(0, len(source), CHUNK_SIZE):
        parent = document
        while len(parent) and parent.tag not in target_tags:
            yield from parent[:-1]
            del parent[:-1]
            parent = parent[-1]
        parser.feed(source[start : start + CHUNK_SIZE])
    parser.close()
    yield from document


def _make_element_reader(spec: ElementSpec) -> Callable[[ElementTree.Element], tuple]:
    readers = [_make_column_reader(source) for source in spec.columns.values()]
    return lambda element: tuple([read(element) for read in readers])


def _make_column_reader(
    source: str | ElementSpec,
) -> Callable[[ElementTree.Element], Any]:
    if isinstance(source, ElementSpec):
        tag = source.tag
        read_child = _make_element_reader(source)
        return lambda element: [read_child(child) for child in element.findall(tag)]
    parent_path, _, leaf_tag = source.rpartition("/")

    def read_child_text(element: ElementTree.Element) -> str | None:
        return element.findtext(leaf_tag, "").strip() or None

    def read_nested_text(element: ElementTree.Element) -> str | None:
        for parent in element.findall(parent_path):
            text = parent.findtext(leaf_tag)
            if text is not None:
                return text.strip() or None
        return None

    return read_nested_text if parent_path else read_child_text
