import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
)
from tests.support import as_multiset, make_df
from tripline.llm.components import connected_components
from tripline.llm.queries import near_duplicate_documents
from tripline.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_fingerprint_pairs,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]


def test_edge_case_fingerprints_match_reference():
    edge_case_texts = [text or "" for _, text in edge_case_rows()]
    for text in [*edge_case_texts, "One", "one TWO", "a b c d", "x " * 70_000]:
        assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, segment_bits", [(2, 2), (0, 2), (1, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng, values = random.Random(1), set()
    for center in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(60):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 17, 30, 31, 32, 45, 61, 62, 63], rng.randint(0, 4)
            )
            values.add(center ^ sum(1 << bit for bit in flipped_bits))
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected_pairs = {
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed_values * 2]
    )
    assert (
        set(
            as_multiset(
                find_near_fingerprint_pairs(
                    fingerprints_df, SimHash(3, distance, segment_bits)
                )
            )
        )
        == expected_pairs
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [*pairwise(rng.sample(range(60), 60)), *((199, n) for n in range(100, 200))]
    edges += [tuple(rng.choices(range(200, 400), k=2)) for _ in range(100)]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, *edges, (None, 5)])
    )
    roots = reference_connected_components(range(400), edges)
    assert as_multiset(result_df) == as_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_sample_groups_match_all_pairs_comparison(spark, samples):
    result_df = near_duplicate_documents(spark, str(samples / "sf0.001")).drop(
        "component_size"
    )
    assert as_multiset(result_df) == as_multiset(
        reference_duplicate_groups(read_sample_column(samples / "sf0.001", "documents"))
    )


def test_groups_near_duplicates_transitively_alongside_many_exact_duplicates(spark):
    words = generate_prose(1, 900).split()
    texts = [" ".join(words[start : start + 800]) for start in range(60)] + [
        generate_prose(2, 20)
    ] * 300
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert any(
        (int(h, 16) ^ int(expected[root][1], 16)).bit_count() > 2
        for _, h, root in expected
    )
    docs_df = make_documents_df(spark, texts)
    result_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert as_multiset(result_df) == as_multiset(
        (doc_id, root) for doc_id, _, root in expected
    )
    assert as_multiset(drop_near_duplicates(docs_df)) == as_multiset(
        {(root, texts[root]) for _, _, root in expected}
    )


def test_groups_edge_case_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    blank_rows = [row for row in rows if row.fingerprint == 0]
    assert as_multiset(blank_rows) == as_multiset(
        (doc_id, 0, 1, 4) for doc_id in (1, 2, 3, None)
    )
    assert len(rows) == len(edge_case_rows())
    assert near_duplicate_groups(no_docs).collect() == []


def test_deduplication_keeps_one_unchanged_row_per_edge_case_group(odd_docs, no_docs):
    dropped_rows = [(2, ""), (3, " \t\r\n\x0b\x0c"), (None, None)]
    expected = {tuple(row) for row in odd_docs.collect() if row[:2] not in dropped_rows}
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (deduplicated_df.columns, as_multiset(deduplicated_df)) == (
        odd_docs.columns,
        as_multiset(expected),
    )
    assert drop_near_duplicates(no_docs).collect() == []
