"""The edits to the benchmark items in this file are synthetic test data."""

import random

import pytest

from tests.llm.corpus import (
    collect_ordered_by_id,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import as_multiset, get_executed_plan, make_df
from tripline.llm import qgram_search
from tripline.llm.decontamination import drop_contaminated, find_contamination
from tripline.llm.qgram_search import MatchRule, PassageIndex
from tripline.llm.queries import benchmark_contamination


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (passage_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits, alphabet):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize(
    "alphabet, hits_at_once", [("ab", 500), ("abcd", 50), ("abcdefgh", 10**6)]
)
def test_search_matches_brute_force_alignment(monkeypatch, alphabet, hits_at_once):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(3)
    rule = MatchRule(30, 12, error_rate=0.17, q=4, shortest_item=8)

    def random_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    items = [random_text(50) for _ in range(10)]
    edited_items = (
        apply_random_edits(rng, rng.choice(items) + "x" * 9, n % 10, alphabet)
        for n in range(60)
    )
    texts = [
        random_text(n % 3 * 20) + edited.rstrip("x") + random_text(n % 2 * 20)
        for n, edited in enumerate(edited_items)
    ]
    passages = [
        item[start : start + 30]
        for item in items
        for start in rule.passage_starts(len(item))
    ]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= rule.edit_budget(len(passage))
    }
    matches = sorted(
        PassageIndex(rule, items).search(texts), key=lambda match: -match.edits
    )
    assert {(match.text, match.passage): match.edits for match in matches} == expected
    assert max(expected.values()) == 5
    for match in matches:
        matched_text = texts[match.text][match.start : match.end]
        assert min_edit_distance(passages[match.passage], matched_text) <= match.edits


def test_search_does_not_match_across_text_boundaries():
    item = generate_prose(1, 12)[:70]
    assert list(PassageIndex(MatchRule(), [item]).search([item[:35], item[35:]])) == []


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_contamination_despite_edits_and_formatting(spark, block_chars):
    items = [generate_prose(seed, 40) for seed in range(100, 104)]
    texts = [
        f"😀 {items[0]} and more",
        generate_prose(1) + " " + items[1].upper().replace(" ", " |\n"),
        generate_prose(2)
        + apply_random_edits(random.Random(1), items[2], 18, "xyz")
        + generate_prose(3),
        f"{generate_prose(4, 30_000)} {items[3][50:160]}",
        f"{items[1]} {items[0]}",
        f"{generate_prose(5)} {items[3][:50]}",
        generate_prose(6),
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, block_chars=block_chars
    )
    leaks = collect_ordered_by_id(result_df, "leaks")
    leaked_item_ids = [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks]
    assert leaked_item_ids == [[0], [1], [2], [3], [0, 1], [], []]
    full_leak, partial_leak = leaks[0][0], leaks[3][0]
    assert (texts[0][full_leak.start : full_leak.end], full_leak.edits) == (items[0], 0)
    assert (
        full_leak.passages_found == full_leak.passages
        and partial_leak.passages_found < partial_leak.passages
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    items = [
        (None, generate_prose(2)),
        (7, generate_prose(1)),
        (7, generate_prose(1)),
        (8, None),
        (9, ""),
        (10, "the"),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    rows = find_contamination(odd_docs, benchmark_df).collect()
    contaminated = [
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in rows if row.leaks
    ]
    assert (len(rows), as_multiset(contaminated)) == (
        len(edge_case_rows()),
        as_multiset([(None, 7), (4, None), (4, None)]),
    )
    clean_rows = [
        row
        for row in odd_docs.collect()
        if row.text not in (generate_prose(1), generate_prose(2))
    ]
    assert as_multiset(drop_contaminated(odd_docs, benchmark_df)) == as_multiset(
        clean_rows
    )
    assert as_multiset(
        drop_contaminated(odd_docs, benchmark_df.limit(0))
    ) == as_multiset(odd_docs)
    assert find_contamination(no_docs, benchmark_df).collect() == []


def test_sample_report_matches_substring_search_without_shuffle(spark, samples):
    texts, items = (
        read_sample_column(samples / "sf0.01", name)
        for name in ("documents", "benchmark")
    )
    report_df = benchmark_contamination(spark, str(samples / "sf0.01"))
    assert "Exchange" not in get_executed_plan(report_df)
    for row in report_df.collect():
        text = texts[row.doc_id].upper()
        assert row["items"] == ",".join(
            str(item_id) for item_id, item in items.items() if item.upper() in text
        )
        assert row.contaminated == bool(row.n_items)
