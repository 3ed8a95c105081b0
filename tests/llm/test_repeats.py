"""Tests for byte-level and passage-level deduplication, checked against brute-force sliding window counts."""

from collections import Counter
from itertools import groupby

import pytest

from claimlake.llm.substring_dedup import remove_repeated_passages
from claimlake.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_bytes
from claimlake.llm.suffix_index import SuffixIndex
from claimlake.operators.sizing import GROUP_LIMIT_SETTING
from claimlake.workspace import session_settings
from tests.llm.corpora import (
    index_by_id,
    documents,
    edge_case_texts,
    prose,
    perturb_text,
)

with_and_without_hot_keys = pytest.mark.parametrize("group_limit", ["100000", "3"])


def make_corpus() -> dict[int, str | None]:
    passage = prose(2, 120)
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        f"{prose(100 + n, 30)} {perturb_text(passage, n % 3, n)}\n{prose(200 + n, n)}"
        for n in range(12)
    ]
    texts += [
        f"{prose(3, 70)} {prose(4, 9)} {prose(3, 70)}",
        passage.replace(" ", " \t\n"),
        passage.upper(),
    ]
    texts += [
        f"<{digits[:200]}>",
        f"[{digits[:200]}]",
        f"<{digits[400:599]}>",
        f"[{digits[400:599]}]",
    ]
    texts += [
        f"a {prose(5, 50)} b",
        f"c {prose(5, 50)} d",
        f"a {prose(6, 49)} b",
        f"c {prose(6, 49)} d",
    ]
    words = prose(7, 52).split()
    return edge_case_texts() | dict(
        enumerate(
            [*texts, " ".join(words[:26]), " " + " ".join(words[26:]), " ".join(words)]
        )
    )


def reference_substring_dedup(texts: dict, min_bytes: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + min_bytes]
        for data in encoded.values()
        for pos in range(len(data) - min_bytes + 1)
    )
    expected = {}
    for doc_id, data in encoded.items():
        duplicate_starts = [
            pos
            for pos in range(len(data) - min_bytes + 1)
            if counts[data[pos : pos + min_bytes]] > 1
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(min_bytes)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(data)), removed_positions.__contains__
            )
            if is_removed
        ]
        expected[doc_id] = {
            "n_bytes": len(data),
            "removed": [{"start": span[0], "end": span[-1] + 1} for span in spans],
            "kept": bytes(
                byte for pos, byte in enumerate(data) if pos not in removed_positions
            ),
        }
    return expected


@with_and_without_hot_keys
def test_removes_all_repeated_byte_strings(spark, group_limit):
    with session_settings(spark, {GROUP_LIMIT_SETTING: group_limit}):
        actual_df = remove_repeated_bytes(
            documents(spark, make_corpus()), batches=1 if group_limit == "3" else 4
        )
    assert index_by_id(actual_df) == reference_substring_dedup(make_corpus(), 200)


def test_suffix_index_appends_after_reopening_and_merges_levels(spark, tmp_path):
    texts = {n: f"{prose(n + 10, 20)} {prose(n % 2, 15)}" for n in range(3)}
    level_counts = []
    for doc_id, text in texts.items():
        with SuffixIndex(spark, str(tmp_path), min_bytes=40, buckets=2) as index:
            index.add(documents(spark, {doc_id: text}))
            level_counts.append(len(index.levels()))
    with SuffixIndex(spark, str(tmp_path)) as index:
        assert index_by_id(
            remove_indexed_repeats(documents(spark, texts), index)
        ) == reference_substring_dedup(texts, 40)
    assert level_counts == [1, 1, 2]


@with_and_without_hot_keys
def test_keeps_repeated_passages_only_in_first_document(spark, group_limit):
    with session_settings(spark, {GROUP_LIMIT_SETTING: group_limit}):
        actual = index_by_id(remove_repeated_passages(documents(spark, make_corpus())))
    words_by_doc = {
        doc_id: (text or "").encode().split()
        for doc_id, text in sorted(make_corpus().items())
    }
    seen_windows = set()
    assert actual.keys() == words_by_doc.keys()
    for doc_id, words in words_by_doc.items():
        windows = [b" ".join(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        removed_positions = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen_windows
            for offset in range(50)
        }
        seen_windows.update(windows)
        repeats = actual[doc_id].pop("repeats")
        expected_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        assert actual[doc_id] == {
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "text": expected_text,
        }
        assert removed_positions == {
            pos for repeat in repeats for pos in range(repeat["start"], repeat["end"])
        }
        for start, end, source_id, source_start in map(dict.values, repeats):
            assert (
                source_id < doc_id
                and words[start:end]
                == words_by_doc[source_id][source_start : source_start + end - start]
            )


def test_reports_long_passage_as_single_maximal_repeat(spark):
    actual = index_by_id(
        remove_repeated_passages(
            documents(spark, {1: f"a b {prose(1, 500)} c", 2: f"d {prose(1, 500)} e"})
        )
    )
    assert actual[2]["repeats"] == [
        {"start": 1, "end": 501, "source_id": 1, "source_start": 2}
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, {})).count() == 0
