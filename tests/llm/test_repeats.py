import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import queries, repeats
from tablevet.llm.repeats import RepeatSearchConfig, remove_repeats
from tablevet.llm.suffix_arrays import (
    compute_lcp_array,
    merge_runs,
    sort_suffixes,
    compute_window_anchors,
)
from tests.llm.corpora import (
    sort_rows,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

PHRASES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab", b"a" * 9, b"abaabab" * 5])
)
TEXTS = PHRASES.map(b"".join).filter(len)
RUNS = st.lists(TEXTS, min_size=1, max_size=5)


def brute_force_span_removals(rows, length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text):
        return [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]

    window_counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos, window_hash in enumerate(hash_windows(text)):
            if window_counts[window_hash] > 1:
                removed_mask[pos : pos + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, spans.tolist(), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def brute_force_repeated_word_counts(rows, length):
    """Yield each row's count of words covered by a repeated n-gram of ``length`` words."""
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    hashes_per_doc = [
        [
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(
        ngram_hash for doc_hashes in hashes_per_doc for ngram_hash in doc_hashes
    )
    for doc_hashes in hashes_per_doc:
        starts = [
            pos
            for pos, ngram_hash in enumerate(doc_hashes)
            if ngram_counts[ngram_hash] > 1
        ]
        yield len({pos + offset for pos in starts for offset in range(length)})


def collect_span_removals(df):
    return [
        (row.doc_id, [list(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in df.collect()
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(st.lists(RUNS, min_size=1, max_size=3), st.integers(1, 14))
def test_merge_finds_duplicate_windows_across_runs(groups, length):
    text, entries = b"", []
    for group, runs in enumerate(groups):
        for run, chunk in enumerate(runs):
            start, text = len(text), text + chunk + b"z" * length
            window_positions = {
                text[pos : pos + length]: pos
                for pos in range(start, start + len(chunk))
            }
            entries += [
                (window_positions[window], group, run)
                for window in sorted(window_positions)
            ]
    merged, merged_group, repeated = merge_runs(
        np.frombuffer(text, np.uint8), *np.array(entries).T, length
    )
    window_counts = Counter(
        (group, text[pos : pos + length]) for pos, group, _ in entries
    )
    actual = [
        (group, text[pos : pos + length]) for pos, group in zip(merged, merged_group)
    ]
    assert sorted(actual, key=lambda entry: entry[0]) == sorted(window_counts)
    assert set(repeated) == {
        pos for pos, g, _ in entries if window_counts[g, text[pos : pos + length]] > 1
    }


def test_identical_windows_share_anchors_and_anchors_are_sparse():
    passage = random.Random(0).randbytes(40_000)
    anchors, _ = compute_window_anchors(
        np.frombuffer(passage + b"gap" + passage, np.uint8), 400, 200
    )
    assert (anchors[:39_601] == anchors[40_003:]).all()
    assert len(set(anchors)) < 40_000 / 80


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(min_bytes=50, shard_bytes=4000),
        RepeatSearchConfig(min_bytes=3),
    ],
    ids=["usual", "many shards", "short windows"],
)
def test_span_removals_match_brute_force(spark, search):
    passage = generate_text(1, 150)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(seed, 40)} {passage} {generate_text(seed + 50, 40)}"
            for seed in range(10, 30)
        ),
        f"1{ascii_text[:400]}2",
        f"3{ascii_text[:400]}4",
        f"5{ascii_text[500:899]}6",
        f"7{ascii_text[500:899]}8",
        passage[:300],
        passage[300:],
        f"{generate_text(3, 100)} | {generate_text(3, 100)}",
        "y" * 400,
        "z" * 401,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = create_corpus_df(spark, rows, clashing=True)
    cleaned_df = remove_repeats(docs_df, search)
    assert cleaned_df.columns == [
        *docs_df.columns,
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert sort_rows(collect_span_removals(cleaned_df)) == sort_rows(
        brute_force_span_removals(rows, search.min_bytes)
    )


def test_frequent_passage_is_merged_in_bounded_batches(spark, monkeypatch):
    search = RepeatSearchConfig(min_bytes=60, shard_bytes=1500, merge_bytes=1500)
    merge_calls = []
    original_merge = repeats._merge_across_shards
    monkeypatch.setattr(
        repeats,
        "_merge_across_shards",
        lambda *args: merge_calls.append(args) or original_merge(*args),
    )
    rows = [
        (
            i,
            f"{generate_text(i, 12)} {generate_text(-1, 14)} {generate_text(i + 500, 12)}",
        )
        for i in range(2, 200)
    ]
    cleaned_df = remove_repeats(create_corpus_df(spark, rows), search)
    assert sort_rows(collect_span_removals(cleaned_df)) == sort_rows(
        brute_force_span_removals(rows, 60)
    )
    assert len(merge_calls) > 1


@pytest.mark.parametrize("doc_id", ["id", "NULL"])
def test_many_duplicates_do_not_cause_shard_skew(spark, monkeypatch, doc_id):
    search = RepeatSearchConfig(shard_bytes=100_000)
    original_search_shard = repeats._search_shard

    def search_shard_with_size_check(rows, search):
        assert rows["text"].nbytes < 5 * search.shard_bytes
        return original_search_shard(rows, search)

    monkeypatch.setattr(repeats, "_search_shard", search_shard_with_size_check)
    duplicates_df = spark.range(3000).selectExpr(
        f"{doc_id} AS doc_id", f"'{generate_text(1, 100)}' AS text"
    )
    assert remove_repeats(duplicates_df, search).groupBy(
        "kept_text"
    ).count().collect() == [("", 3000)]


def test_kept_text_drops_partially_removed_utf8_characters(spark):
    docs_df = create_corpus_df(spark, [(1, "aé-shared-äb"), (2, "cũ-shared-öd")])
    cleaned_row = (
        remove_repeats(docs_df, RepeatSearchConfig(min_bytes=8))
        .orderBy("doc_id")
        .first()
    )
    assert (bytes(cleaned_row.kept_bytes), cleaned_row.kept_text) == (
        b"a\xc3\xa4b",
        "ab",
    )


def test_empty_table(spark):
    assert remove_repeats(create_corpus_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_repeated_words,
        )
        for (doc_id, spans, kept_bytes), size, n_repeated_words in zip(
            brute_force_span_removals(rows, 400),
            (len((text or "").encode()) for _, text in rows),
            brute_force_repeated_word_counts(rows, 50),
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_job_counts_fifty_word_repeats_below_removal_threshold(spark, tmp_path):
    fifty_words, short, long = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in (("a", 50), ("b", 49), ("c", 120))
    )
    texts = [
        f"x {fifty_words} y",
        fifty_words.replace(" ", "\n"),
        short,
        short,
        long,
        f"{long} {fifty_words}",
        None,
    ]
    create_corpus_df(spark, [*enumerate(texts)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_repeated_words for row in rows] == [50, 50, 0, 0, 120, 170, 0]
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, len(long), len(long), 0]


@pytest.mark.parametrize("min_words", [3, 20])
def test_repeated_word_counts_use_word_level_sort_and_match_brute_force_across_shards(
    spark, monkeypatch, min_words
):
    def sort_suffixes_with_input_check(text, depth):
        assert (text.itemsize, depth) in {(1, 400), (8, min_words)}
        return sort_suffixes(text, depth)

    monkeypatch.setattr(repeats, "sort_suffixes", sort_suffixes_with_input_check)
    search = RepeatSearchConfig(shard_bytes=3200, merge_bytes=3200, min_words=min_words)
    rows = [
        (
            i,
            f"{generate_text(i, 12)} {generate_text(-1, 30)} {generate_text(i + 500, 12)}",
        )
        for i in range(2, 200)
    ]
    rows += [(None, generate_text(900, 25))] * 3 + [
        (7, generate_text(901, 25)),
        (300, None),
        (301, " \n"),
    ]
    result_df = remove_repeats(create_corpus_df(spark, rows), search).select(
        "doc_id", "repeated_words"
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        brute_force_repeated_word_counts(rows, min_words),
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)
