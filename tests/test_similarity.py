"""Tests for near-duplicate detection and clustering. All misspellings are synthetic test data."""

import random
from dataclasses import replace
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tablevet.functions import matching
from tablevet.functions.matching import ratio, signature_matrix
from tablevet.operators import similarity
from tablevet.plans.profile import Profile, build_value_counts
from tests.brute.answers import clusters
from tests.helpers import (
    SETTINGS,
    assert_df_matches_rows,
    make_source,
    collect_rows,
    make_table,
)

LETTERS = "abcdefghijklmnopqrstuvwxyz"
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def apply_random_edits(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        inserted = rng.choice(["", rng.choice(alphabet)])
        text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
    return text


@thorough_settings
@given(st.text("abc", min_size=1, max_size=40), st.text("abc", max_size=40))
def test_ratio_matches_difflib(first, second):
    assert (
        ratio(first, second)
        == SequenceMatcher(None, first, second, autojunk=False).ratio()
    )


@thorough_settings
@given(st.integers(4, 130), st.sampled_from([80, 90, 95]), st.integers())
def test_similar_strings_always_share_a_signature(length, pct, seed):
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopqrstuvwxyz éжд😀"
    first = "".join(rng.choices(alphabet, k=length))
    second = apply_random_edits(
        first, rng.randint(1, 1 + length * (100 - pct) // 50), rng, alphabet
    )
    assume(ratio(first, second) >= pct / 100)
    ([first_hashes], extra_matches_required), ([second_hashes], _) = (
        signature_matrix(np.array([list(map(ord, text))], dtype=np.uint64), pct)
        for text in (first, second)
    )
    is_shared = np.isin(first_hashes, second_hashes)
    assert (
        is_shared[extra_matches_required == 0].any()
        or is_shared.sum() > extra_matches_required.max()
    )


@pytest.mark.parametrize("count", [500, 2000])
def test_unrelated_long_strings_produce_few_candidate_pairs(spark, count):
    rng = random.Random(count)
    columns = {
        f"length_{length}": [
            "".join(rng.choices(LETTERS, k=length)) for _ in range(count)
        ]
        for length in (70, 200)
    }
    value_counts_df = build_value_counts(
        make_source(spark, make_table("texts", **columns)), SETTINGS
    )
    candidates_df = similarity.find_candidate_term_pairs(
        similarity.vocabulary(value_counts_df, SETTINGS), 90
    )
    assert candidates_df.count() < count / 20


def test_pairs_and_clusters_match_brute_force(spark):
    rng = random.Random(4)
    alphabet = "aeioubrstlmnİé "
    names = []
    for length in [4, 5, 9, 10, 18, 25, 33, 40, 41, 55, 62, 70, 150] * 3:
        names.append("".join(rng.choices(alphabet, k=length)))
        for _ in range(8):
            names.append(
                apply_random_edits(
                    names[-1], rng.randint(1, 1 + length // 6), rng, alphabet
                )
            )
    unrelated_names = ["".join(rng.choices(alphabet, k=90)) for _ in range(300)]
    duplicates = rng.choices(names, k=150)
    table = make_table(
        "firms",
        name=[
            *names,
            *unrelated_names,
            *duplicates,
            *map(str.upper, duplicates[:40]),
            "unit 1234a",
            "unit 1234b",
        ],
        other=names[::2],
    )
    vocabulary_df = similarity.vocabulary(
        build_value_counts(make_source(spark, table), SETTINGS), SETTINGS
    )

    pairs = [
        (row.column_position, row.first.spelling, row.second.spelling, row.similarity)
        for row in similarity.find_similar_pairs(vocabulary_df, SETTINGS).collect()
    ]
    expected = [
        (column.position, *pair)
        for column in table.columns
        for pair in column.near_copies
    ]
    assert sorted(pairs) == sorted(expected)

    members = {
        (row["column_position"], row["spelling"]): (
            row["suggested_value"],
            row["cluster_size"],
        )
        for row in collect_rows(similarity.cluster_spellings(vocabulary_df, SETTINGS))
    }
    assert members == {
        (column.position, member): (cluster[0], len(cluster))
        for column in table.columns
        for cluster in clusters(column)
        for member in cluster
    }


def test_typo_rule_respects_vocabulary_limit_and_compares_full_strings(spark):
    rng = random.Random(6)
    long_text = " ".join(
        rng.choices(["dock", "gate", "crate", "seal", "ramp", "label"], k=9000)
    )
    fillers = [f"filler {i}" for i in range(299)]
    table = make_table(
        "labels",
        at_limit=["Germany", "Germny", " Germany", *fillers[1:]],
        over_limit=["Germany", "Germny", *fillers],
        tied=["Germany", "Germny"],
        raised_digit=["square m²", "squares m²"],
        alike_until_late=[
            long_text[:30_000] + "x" * 9000,
            long_text[:30_000] + "y" * 9000,
        ],
        long_copies=[long_text, long_text[:20_000] + long_text[20_100:] + "!"],
    )
    typos = collect_rows(Profile(make_source(spark, table), SETTINGS).typos)
    actual = {
        table.columns[row["column_position"]].name: row["rare_value"] for row in typos
    }
    assert actual == {"at_limit": "Germny", "tied": "Germany", "long_copies": long_text}


def test_vocabulary_limit_is_reported_and_can_be_disabled(spark):
    fillers = [f"filler {i}" for i in range(299)]
    table = make_table(
        "labels",
        within=["Germany", "Germny", "Germany", "Netherlands", "Netherland"],
        beyond=["Germany", "Germny", "Germany", *fillers],
        beyond_when_stripped=["Germany", " Germny", "Germany", *fillers],
    )
    limited, unlimited = (
        Profile(make_source(spark, table), replace(SETTINGS, typo_vocabulary=limit))
        for limit in (300, None)
    )
    skipped = {
        row["column_name"]: row["check"] for row in collect_rows(limited.skipped_checks)
    }
    assert skipped == {"beyond": "typos", "beyond_when_stripped": "typos"}
    assert unlimited.skipped_checks.isEmpty()
    assert_df_matches_rows(
        unlimited.typos.where("column_position = 0"), collect_rows(limited.typos)
    )
    actual = sorted(
        (row["column_position"], row["rare_value"])
        for row in collect_rows(unlimited.typos)
    )
    assert actual == [(0, "Germny"), (0, "Netherlands"), (1, "Germny"), (2, "Germny")]


def test_anagrams_are_pruned_before_pairs_are_shuffled(spark):
    rng = random.Random(8)
    names = [
        "".join(rng.sample("aaeeiilmnnorrsst", 16)) + " traders" for _ in range(1500)
    ]
    value_counts_df = build_value_counts(
        make_source(spark, make_table("firms", name=names)), SETTINGS
    )
    candidates_df = similarity.find_candidate_term_pairs(
        similarity.vocabulary(value_counts_df, SETTINGS), 90
    )
    assert candidates_df.count() < len(names) / 20


def test_tiling_skewed_signatures_preserves_all_pairs(spark, monkeypatch):
    for name, size in {"_PACKED_SLICE_SIZE": 8, "_PLANNING_SHARE": 2}.items():
        monkeypatch.setattr(similarity, name, size)
    rng = random.Random(9)
    base_names = ["".join(rng.choices("abcж", k=length)) for length in (12, 24, 38)]
    names = [
        apply_random_edits(base, rng.randint(1, 4), rng, "abcж")
        for base in base_names * 70
    ]
    table = make_table("firms", name=names)
    vocabulary_df = similarity.vocabulary(
        build_value_counts(make_source(spark, table), SETTINGS), SETTINGS
    )
    pairs = similarity.find_similar_pairs(vocabulary_df, SETTINGS).collect()
    actual = [
        (row.first.spelling, row.second.spelling, row.similarity) for row in pairs
    ]
    assert sorted(actual) == sorted(map(tuple, table.columns[0].near_copies))


def test_shuffle_bytes_per_name_stay_bounded_as_input_grows(spark, monkeypatch):
    bytes_received = spark.sparkContext.accumulator(0)
    original_close_terms = similarity.close_terms

    def close_terms_spy(packed_terms, pct):
        bytes_received.add(packed_terms.nbytes)
        return original_close_terms(packed_terms, pct)

    def measure_bytes_per_name(num_names):
        rng, bytes_received.value = random.Random(num_names), 0
        names = [
            "".join(rng.choices(LETTERS, k=17)) + " traders" for _ in range(num_names)
        ]
        value_counts_df = build_value_counts(
            make_source(spark, make_table("firms", name=names)), SETTINGS
        )
        similarity.find_candidate_term_pairs(
            similarity.vocabulary(value_counts_df, SETTINGS), 90
        ).count()
        return bytes_received.value / num_names

    for name, value in {
        "_BUCKET_SIZE": 8192,
        "_PLANNING_SHARE": 4,
        "close_terms": close_terms_spy,
    }.items():
        monkeypatch.setattr(similarity, name, value)
    small_input_cost = measure_bytes_per_name(3000)
    large_input_cost = measure_bytes_per_name(12_000)
    assert 0 < large_input_cost < 500
    assert large_input_cost < 1.1 * small_input_cost


def test_routing_to_many_buckets_preserves_all_pairs(spark, monkeypatch):
    sizes = {"_BUCKET_SIZE": 2048, "_PACKED_SLICE_SIZE": 16, "_PLANNING_SHARE": 2}
    for name, size in sizes.items():
        monkeypatch.setattr(similarity, name, size)
    rng = random.Random(10)
    alphabet = "aeioubrst \0éĀж語😀"
    base_names = [
        "".join(rng.choices(alphabet, k=length)) for length in (6, 11, 25, 42, 64, 76)
    ]
    names = [
        apply_random_edits(base, rng.randint(1, len(base) // 6), rng, alphabet)
        for base in base_names * 40
    ]
    table = make_table("firms", name=names, other=names[::5])
    vocabulary_df = similarity.vocabulary(
        build_value_counts(make_source(spark, table), SETTINGS), SETTINGS
    )
    actual = [
        (row.column_position, row.first.spelling, row.second.spelling, row.similarity)
        for row in similarity.find_similar_pairs(vocabulary_df, SETTINGS).collect()
    ]
    expected = [
        (column.position, *pair)
        for column in table.columns
        for pair in column.near_copies
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("pct", [70, 80, 90, 95, 100])
def test_length_prefilters_keep_all_strings_with_signatures(spark, pct):
    text_col = expr("repeat('é', int(id))")
    prefilters = matching.may_have_projections(text_col, pct), matching.may_have_ngrams(
        text_col, pct
    )
    for length, *filter_results in (
        spark.range(1, 200).select("id", *prefilters).collect()
    ):
        for signature_type, passes_filter in zip(
            [matching.PROJECTIONS, matching.GRAMS], filter_results
        ):
            hashes, _ = signature_matrix(
                np.ones((1, length), np.uint64), pct, [signature_type]
            )
            assert passes_filter or not hashes.size
