import random
import zlib
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablevet.llm import queries
from tablevet.llm.packing import (
    PackingConfig,
    balance_partitions,
    bin_pack,
    pack_documents,
    explode_window_pieces,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    read_table_rows,
    make_tokenizer_edge_cases,
)


def assert_packed(pieces, rows, capacity=2048, tokenizer="byte_bpe_50k.json"):
    """Assert each token is in exactly one piece and windows have no gaps; return the padding ratio."""
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(tokenizer)))
    unmatched_pieces = defaultdict(list)
    for piece in pieces:
        unmatched_pieces[piece.doc_id, piece.doc_tokens, piece.start].append(piece)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(token_ids):
            candidates = unmatched_pieces[doc_id, len(token_ids), start]
            piece, *_ = (
                p
                for p in candidates
                if p.ids_crc32 == zlib.crc32(token_ids[start:][: p.length])
            )
            candidates.remove(piece)
            start += piece.length
        assert start == len(token_ids)
    assert not any(unmatched_pieces.values())

    window_lengths = []
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, (*window,) in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        *offsets, window_length = accumulate(
            (piece.length for piece in window), initial=0
        )
        assert [piece.offset for piece in window] == offsets
        window_lengths.append(window_length)
    assert max(window_lengths) <= capacity
    return 1 - np.mean(window_lengths) / capacity


def test_largest_differencing_matches_textbook_partitions():
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


@pytest.mark.parametrize("windows", [1, 2, 7, 30, 80])
def test_sparse_partitions_match_dense_reference(windows):
    sizes = random.Random(windows).sample(range(10**9), 60)
    partitions = [[0] * (windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    assert [load for load, _ in balance_partitions(sizes, windows)] == list(
        filter(None, partitions[0])
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_bin_pack_assigns_each_item_once_within_capacity(sizes):
    windows = bin_pack(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in window) <= 20 for window in windows)


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_edge_case_documents_without_token_loss(spark, tokenizer):
    rows = [*enumerate(make_tokenizer_edge_cases()), *make_edge_case_rows()]
    config = PackingConfig(capacity=96, pad_id=7, group_documents=40)
    docs_df = create_corpus_df(spark, rows, clashing=True)
    windows_df = pack_documents(docs_df, queries.get_tokenizer_path(tokenizer), config)
    assert_packed(explode_window_pieces(windows_df).collect(), rows, 96, tokenizer)
    for window in windows_df.collect():
        padding = np.frombuffer(window.token_ids, "<u4")[window.length :].tolist()
        assert padding == [7] * (
            0 if window.length.bit_count() == 1 else 96 - window.length
        )


def test_windows_do_not_depend_on_row_order(spark):
    rows = [(i % 7, "word " * (i % 5)) for i in range(60)]
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    forward_df = pack_documents(
        create_corpus_df(spark, rows), tokenizer_path, PackingConfig(16)
    )
    reversed_df = pack_documents(
        create_corpus_df(spark, rows[::-1]), tokenizer_path, PackingConfig(16)
    )
    assert forward_df.collect() == reversed_df.collect()
    assert pack_documents(create_corpus_df(spark, []), tokenizer_path).count() == 0


def test_short_documents_are_not_split_without_trial_packings(spark):
    docs_df = create_corpus_df(spark, [(i, " word" * 8) for i in range(20)])
    config = PackingConfig(capacity=16, trial_packings=0)
    windows_df = pack_documents(
        docs_df, queries.get_tokenizer_path("byte_bpe_50k.json"), config
    )
    assert [window.length for window in windows_df.collect()] == [9] * 20


def test_job_has_low_padding_ratio(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert assert_packed(queries.packed_pieces(spark, data_dir).collect(), rows) < 0.02
