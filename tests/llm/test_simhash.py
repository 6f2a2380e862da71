import random

import numpy as np
import pytest
import xxhash

from tablevet.llm import queries
from tablevet.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpora import (
    sort_rows,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)


def brute_force_fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    doc_fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def make_near_duplicate_rows():
    """Return a chain of documents, each one word different from the previous, plus unrelated ones."""
    words, rows = generate_text(5, 600).split(), []
    for doc_id in range(60, 0, -1):
        words[doc_id * 9] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return [
        *rows,
        (61, " \n".join(words).upper()),
        *((i, generate_text(i, 50)) for i in range(70, 90)),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    actual = group_near_duplicates(
        create_corpus_df(spark, rows, clashing=True)
    ).collect()
    expected = list(brute_force_groups(rows))
    assert sort_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == sort_rows(expected)
    assert len({group_id for _, _, group_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(max_distance=1),
        SimHashConfig(max_distance=5),
        SimHashConfig(cell_rows=60),
    ],
)
def test_spanning_edges_give_same_components_as_all_near_duplicate_pairs(
    spark, simhash
):
    rng, fingerprints = random.Random(3), set()
    for centre in [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(2))]:
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add((centre + 2**63 ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, simhash).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, simhash.max_distance)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicates = [(i, generate_text(7, 60)) for i in range(2000, 2100)]
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows(), *duplicates]
    docs_df = create_corpus_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns

    fingerprints = {fp for _, fp, _ in brute_force_groups(rows)}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = {
        (min_doc_id, min(components[fp]))
        for _, fp, min_doc_id in brute_force_groups(rows)
    }
    actual = [
        (row.doc_id, min(components[brute_force_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_table(spark):
    assert group_near_duplicates(create_corpus_df(spark, [])).count() == 0
    assert drop_near_duplicates(create_corpus_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(queries.near_copies(spark, data_dir).collect()) == sort_rows(
        (doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp, min_doc_id in expected
    )
