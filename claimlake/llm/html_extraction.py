"""Extract the main text of web pages using templates inferred per host.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens that
occur equally often on each of a host's pages form an equivalence class. Frequent classes are valid if they are
consistently ordered and properly nested, and the valid classes make up the host's template. Text in the template's
slots is page-specific, and the part of it inside the region with most of the host's prose is the main text.

Occurrence vectors are aggregated as additive fingerprints, so no task has to collect all of a host's pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.llm.common.inputs import deduplicate_by_id
from claimlake.llm.common.texts import iter_chunks
from claimlake.llm.markup import (
    CLOSE,
    OPEN_ARTICLE,
    OPEN_REGION,
    TEXT,
    Token,
    tokenize_html,
)
from claimlake.operators.joins import first_per_key, join_lookup
from claimlake.workspace import Materializer, scratch, spool

_OUTLINE_SCHEMA = "host string, page_id long, story long, keys array<long>, kinds array<int>, prose array<int>, new array<boolean>"
_TOKEN_STATS_SCHEMA = (
    "host string, token long, class_id long, place int, is_text boolean, slot long, broken long, pages long, "
    "share double"
)
_PAGES_PER_BATCH = 1024
_ROOT = 0


class TemplateConfig(NamedTuple):
    """Thresholds for template inference and main region selection.

    A class must appear on at least ``min_share`` of its host's distinct pages and be out of order on at most
    ``max_broken`` of those. A text token must appear on at least ``min_text_pages`` pages, since two pages may
    carry the same article. The main region is an article with at least ``article_share`` of the prose, or else
    the innermost region with at least ``region_share``.
    """

    min_share: float = 0.1
    max_broken: float = 0.05
    min_text_pages: int = 5
    region_share: float = 0.6
    article_share: float = 0.2


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``, the article's blocks in page order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Menus, headers, footers,
    sidebars, notices, ads, forms, scripts, styles and comments are removed.

    Pages with no host or no host template fall back to their own markup. Null or empty ``html`` yields empty
    text, and pages are never truncated. Duplicate pages get the same text and count once toward the template.
    Rows are deduplicated by id, null ids are dropped, extra columns are ignored, and empty input returns no rows.
    """
    pages_with_host = _with_host(pages)
    with scratch(pages.sparkSession) as materialize:
        templates = _build_templates(pages_with_host, config, materialize)
        boilerplate_keys = F.collect_list(F.when(F.col("is_text"), F.col("token")))
        shares = F.collect_list(
            F.when(F.col("share").isNotNull(), F.struct("token", "share"))
        )
        host_templates = spool(
            templates.groupBy("host").agg(
                boilerplate_keys.alias("fixed"),
                F.map_from_entries(shares).alias("shares"),
            )
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            template_cache, texts = {}, []
            for row, (host, html) in enumerate(
                zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
            ):
                if host not in template_cache:
                    template_cache[host] = set(chunk["fixed"][row].as_py() or ()), dict(
                        chunk["shares"][row].as_py() or ()
                    )
                texts.append(
                    _extract_page_text(
                        tokenize_html(html), *template_cache[host], config
                    )
                )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages_with_host.join(host_templates, "host", "left").mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Infer each host's template and return one row per ``host`` and template ``token``.

    ``class_id`` is the token's equivalence class and ``place`` is its position in that class. ``slot`` is the
    parent class's token after which the class is nested. ``is_text`` flags boilerplate text, and ``share`` is a
    region's mean fraction of a page's prose.
    """
    with scratch(pages.sparkSession) as materialize:
        return spool(_build_templates(_with_host(pages), config, materialize))


def _with_host(pages: DataFrame) -> DataFrame:
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    unique_pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), html, F.col("url").cast("string")),
        "page_id",
    )
    host = F.lower(
        F.regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    )
    return unique_pages.withColumn("host", F.nullif(host, F.lit("")))


def _build_templates(
    pages_with_host: DataFrame, config: TemplateConfig, materialize: Materializer
) -> DataFrame:
    outlines = pages_with_host.where(F.col("host").isNotNull()).mapInArrow(
        _make_arrow_mapper(_extract_outlines, _OUTLINE_SCHEMA), _OUTLINE_SCHEMA
    )
    outlines = materialize(first_per_key(outlines, ["host", "story"], ["page_id"]))
    classes = materialize(_find_token_classes(outlines, config))
    partial_stats = outlines.join(classes, "host").mapInArrow(
        _make_arrow_mapper(_compute_token_stats, _TOKEN_STATS_SCHEMA),
        _TOKEN_STATS_SCHEMA,
    )
    tokens = partial_stats.groupBy("host", "token", "class_id", "place", "is_text").agg(
        F.min("slot").alias("slot"),
        F.round(F.sum("share") / F.sum("pages"), 6).alias("share"),
        (F.sum("broken") <= config.max_broken * F.sum("pages")).alias("is_valid"),
    )
    return tokens.where("is_valid").drop("is_valid")


def _make_arrow_mapper(
    batch_to_rows: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> Callable:
    """Wrap a function that converts a batch to row tuples for use with ``mapInArrow``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                if rows := list(batch_to_rows(batch[start : start + _PAGES_PER_BATCH])):
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=arrow_schema
                    )

    return map_batches


def _extract_outlines(pages: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each page's tokens without their text.

    ``story`` is a content hash used for deduplication, and ``new`` flags each token's first occurrence.
    """
    for host, page_id, html in zip(
        pages["host"].to_pylist(), pages["page_id"].to_pylist(), pages["html"]
    ):
        keys, kinds, prose_lengths, _ = zip(*tokenize_html(html.as_py()))
        content_hash = hash(
            tuple(key for key, kind in zip(keys, kinds) if kind == TEXT)
        )
        first_positions = dict(zip(reversed(keys), reversed(range(len(keys)))))
        yield host, page_id, content_hash, keys, kinds, prose_lengths, [
            first_positions[key] == pos for pos, key in enumerate(keys)
        ]


def _find_token_classes(outlines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return each ``host`` with its frequent ``classes``, as token lists sorted by mean first position.

    A host has at most ``1 / min_share`` times as many frequent tokens as its average page has tokens.
    """

    def fingerprint(seed: int) -> Column:
        return F.sum(F.shiftright(F.xxhash64(F.lit(seed), "page_id"), 32))

    token_structs = F.arrays_zip(
        F.col("keys").alias("token"), F.col("kinds").alias("kind"), "new"
    )
    occurrences = outlines.select(
        "host", "page_id", F.posexplode(token_structs).alias("place", "shown")
    )
    tokens = occurrences.groupBy(
        "host", "shown.token", (F.col("shown.kind") == TEXT).alias("is_text")
    ).agg(
        F.xxhash64(fingerprint(0), fingerprint(1), F.count("*")).alias("vector"),
        F.count_if("shown.new").alias("support"),
        F.sum(F.when(F.col("shown.new"), F.col("place"))).alias("order"),
    )
    tokens = tokens.where(
        F.col("support") >= F.when(F.col("is_text"), config.min_text_pages).otherwise(2)
    )
    tokens = join_lookup(tokens, outlines.groupBy("host").count(), ["host"], "inner")
    members = F.sort_array(F.collect_list(F.struct("order", "token")))
    classes = (
        tokens.where(F.col("support") >= config.min_share * F.col("count"))
        .groupBy("host", "vector")
        .agg(members.alias("members"), F.min("is_text").alias("wording"))
    )
    # A text-only class with no markup tokens is a passage quoted across pages, not part of the template.
    classes = classes.where((F.size("members") > 1) & ~F.col("wording"))
    return classes.groupBy("host").agg(F.collect_list("members.token").alias("classes"))


def _compute_token_stats(outlines: pa.RecordBatch) -> Iterator[tuple]:
    """Yield per-batch statistics for each class token: slot, invalid and total page counts, and summed prose share."""
    hosts, *token_columns = (
        outlines[name].to_pylist() for name in ("host", "keys", "kinds", "prose")
    )
    for host, rows in groupby(
        sorted(range(len(hosts)), key=hosts.__getitem__), hosts.__getitem__
    ):
        rows = list(rows)
        classes = {
            token: members
            for members in outlines["classes"][rows[0]].as_py()
            for token in members
        }
        page_counts = Counter()
        invalid_counts = Counter()
        slots = {}
        shares = Counter()
        token_kinds = {}
        for keys, kinds, prose_lengths in (
            [column[row] for column in token_columns] for row in rows
        ):
            page_slots, invalid_classes = nest_classes(keys, classes)
            page_counts.update(page_slots.keys() | invalid_classes)
            invalid_counts.update(invalid_classes)
            slots.update(page_slots)
            shares.update(_prose_shares(zip(keys, kinds, prose_lengths), classes))
            token_kinds.update(zip(keys, kinds))
        for class_id, page_count in page_counts.items():
            class_stats = slots.get(class_id), invalid_counts[class_id], page_count
            for pos, token in enumerate(classes[class_id]):
                is_text = token_kinds.get(token) == TEXT
                yield host, token, class_id, pos, is_text, *class_stats, shares.get(
                    token
                )


def nest_classes(
    keys: Iterable[int], classes: Mapping[int, Sequence[int]]
) -> tuple[dict[int, int | None], set[int]]:
    """Determine how a page's token classes nest, identifying each class by its first token.

    Return the token after which each class is nested, and the set of classes that are out of order or improperly
    nested. When two classes overlap, the one that starts later is marked invalid.
    """
    slots = {}
    invalid_classes = set()
    open_classes = {}
    for key in keys:
        if (members := classes.get(key)) is None:
            continue
        class_id = members[0]
        pos = open_classes.get(class_id, 0)
        if members[pos] != key:
            invalid_classes.add(class_id)
            continue
        if not pos:
            parent_id = next(reversed(open_classes), None)
            slots.setdefault(
                class_id,
                (
                    None
                    if parent_id is None
                    else classes[parent_id][open_classes[parent_id] - 1]
                ),
            )
        while pos and (inner_id := open_classes.popitem()[0]) != class_id:
            invalid_classes.add(inner_id)
        if pos + 1 < len(members):
            open_classes[class_id] = pos + 1
    return slots, invalid_classes | open_classes.keys()


def _prose_shares(
    tokens: Iterable[tuple], boilerplate_keys: Collection[int]
) -> dict[int, float]:
    """Return the fraction of a page's non-boilerplate prose contained in each region."""
    region_lengths, stack, total = defaultdict(int), [], 0
    for key, kind, prose_length, *_ in tokens:
        if kind == TEXT:
            total += 0 if key in boilerplate_keys else prose_length
        elif kind != CLOSE:
            stack.append((key, kind, total))
        else:
            key, kind, start_offset = stack.pop()
            if kind >= OPEN_REGION:
                region_lengths[key] += total - start_offset
    return {key: length / max(total, 1) for key, length in region_lengths.items()}


def _extract_page_text(
    tokens: list[Token],
    boilerplate_keys: set[int],
    template_shares: dict[int, float],
    config: TemplateConfig,
) -> str:
    """Return the main region's non-boilerplate text. Regions not in the template use this page's prose share."""
    shares = {
        key: template_shares.get(key, share)
        for key, share in _prose_shares(tokens, boilerplate_keys).items()
    }
    article_key = max(
        (key for key, kind, *_ in tokens if kind == OPEN_ARTICLE),
        key=shares.get,
        default=None,
    )
    if article_key is not None and shares[article_key] >= config.article_share:
        main_key = article_key
    else:
        # Regions are in closing order, so inner ones come first.
        main_key = next(
            (key for key, share in shares.items() if share >= config.region_share),
            _ROOT,
        )
    blocks, in_main_region = [], False
    for key, kind, _, text in tokens:
        if kind != TEXT:
            in_main_region = key == main_key or (in_main_region and key != ~main_key)
        elif in_main_region and key not in boilerplate_keys:
            blocks.append(text)
    return "\n\n".join(blocks)
