"""Tests for benchmark contamination detection, checked against a dynamic programming edit distance reference."""

from random import Random

from claimlake.llm.cgk import closest_window
from claimlake.llm.decontamination import (
    SearchConfig,
    find_leaks,
    flag_contaminated,
    with_fragments,
)
from tests.llm.corpora import index_by_id, documents, edge_case_texts, prose
from tests.support.tables import make_df, to_sorted_tuples


def min_edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for item_byte in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_byte != text_byte),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(0)
    for _ in range(300):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 70)))
            for min_length in (1, 0)
        )
        assert closest_window(item, text) == min_edit_distance(item, text)


def test_finds_edited_items_with_exact_edit_distance(spark):
    rng = Random(1)
    items = [
        prose(n, 16 + n % 20).encode("ascii", "replace").decode() for n in range(150)
    ]
    texts = {}
    for item_id, item in enumerate(items):
        # Corrupt each copy up to the 10% edit threshold, and the last 30 well beyond it.
        chars = list(item)
        for _ in range(len(item) // (10 if item_id < 120 else 4)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
        texts[item_id] = (
            f"{prose(500 + item_id, item_id % 7)}{''.join(chars)}{prose(900 + item_id, 3)}"
        )
    expected = [
        (n, n, *min_edit_distance(items[n].encode(), texts[n].encode())) for n in texts
    ]
    expected = {leak for leak in expected if leak[2] <= len(items[leak[0]]) // 10}
    two_block_config = SearchConfig(block_bytes=12_000)
    actual = set(
        to_sorted_tuples(
            find_leaks(
                documents(spark, texts),
                benchmark(spark, enumerate(items)),
                two_block_config,
            )
        )
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected) >= 0.98 * 120


def test_handles_edge_case_items_and_documents(spark):
    item = prose(5, 30)
    long_text = max(filter(None, edge_case_texts().values()), key=len)
    items = zip(
        [1, 1, 2, 3, 4, None, 5, 6],
        [item, item, item, None, " \n", "Two", long_text[-300:], "a" * 90],
    )
    texts = edge_case_texts() | {
        1: item.replace(" ", "\n").replace("k", "K"),
        2: item[:100],
        3: item[100:],
        4: item * 3,
    }
    actual = index_by_id(
        flag_contaminated(documents(spark, texts), benchmark(spark, items))
    )
    assert actual.keys() == texts.keys()
    leaks = {
        doc_id: row["item_ids"] for doc_id, row in actual.items() if row["contaminated"]
    }
    assert leaks == {1: [1, 2], 4: [1, 2], -15: [], -14: [6], -(2**63): [5]}


def test_finds_item_with_inner_lines_removed(spark):
    first = prose(1, 6)
    inner = prose(2, 30)
    last = prose(3, 6)
    items_df = with_fragments(
        benchmark(
            spark, [(1, f"{first}\n{inner}\n{last}"), (2, None), (3, prose(4, 6))]
        )
    )
    docs_df = documents(
        spark, {1: f"a {first}\n{last} b", 2: inner, 3: first, 4: prose(4, 6)}
    )
    assert to_sorted_tuples(find_leaks(docs_df, items_df), "doc_id", "item_id") == [
        (1, 1),
        (2, 1),
        (4, 3),
    ]


def test_empty_input_returns_no_leaks(spark):
    assert (
        find_leaks(documents(spark, {}), benchmark(spark, [(1, "some item")])).count()
        == 0
    )
    assert to_sorted_tuples(
        flag_contaminated(documents(spark, {1: "text"}), benchmark(spark, []))
    ) == [(1, False, [])]
