"""Tests for toxicity scoring. All insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import queries
from tablevet.llm.lexicon import Lexicon
from tablevet.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    create_corpus_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for b, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (a != b), up + 1, row[-1] + 1))
    return row[-1]


def score_texts(spark, model, texts):
    scored_df = score_toxicity(create_corpus_df(spark, enumerate(texts)), model)
    return [row.toxicity for row in sorted(scored_df.collect())]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=12),
    st.lists(st.text("abéx", max_size=13), max_size=12),
)
def test_lexicon_matches_nearest_term_within_max_edit_distance(terms, words):
    words += [term[:2] + "x" + term[3:-1] for term in terms] + [
        term[1:] for term in terms
    ]
    matches = zip(*Lexicon(terms).match(pa.array(words, pa.string())))
    for word, (term_index, distance) in zip(words, matches):
        distances = [
            (edit_distance(word, candidate), i) for i, candidate in enumerate(terms)
        ]
        within_threshold = [
            (d, i)
            for d, i in distances
            if d <= (len(terms[i]) >= 5) + (len(terms[i]) >= 9)
        ]
        assert (distance, term_index) == min(within_threshold, default=(0, -1))


def test_lexicon_matches_max_length_term():
    words = pa.array(["a" * length for length in (57, 58, 60, 62, 63, 500)])
    term_indices, distances = Lexicon(["a" * 60]).match(words)
    assert (term_indices.tolist(), distances.tolist()) == (
        [-1, 0, 0, 0, -1, -1],
        [0, 2, 0, 2, 0, 0],
    )


def test_flags_misspelled_insults_but_not_quoted_or_negated_ones(spark):
    model = ToxicityModel.of_terms(["Nitwit", "blockhead", "oaf"])
    insults = [
        "You NITWIT!",
        "you nitwitt",
        "you n1tw!t",
        "u n*twit",
        "blokhed, you",
        '5" oaf, you',
    ]
    mentions = [
        'She said "nitwit" twice.',
        "The word «oaf» is rude.",
        "He is not a blockhead.",
    ]
    scores = score_texts(spark, model, [*insults, *mentions, "an oak loaf", None])
    assert min(scores[:6]) > 0.7 and max(scores[6:]) < 0.5
    assert min(scores[6:9]) > scores[9] == scores[10] > 0


def test_lexicon_and_context_are_learned_from_labels(spark):
    insults = ["nitwit", "blockhead", "dunderpate"]

    def make_text(doc_id):
        a = insults[doc_id % 3]
        b = insults[doc_id // 3 % 3]
        snippet = [
            f"{a} {generate_text(doc_id + 900, 9)} {b}",
            f'"{a}"',
            "nitwits",
            "",
            "",
        ][doc_id % 5]
        sampled_snippet = "" if doc_id % 5 == 1 and doc_id % 4 else snippet
        return f"{generate_text(doc_id, 30)} {sampled_snippet} {generate_text(doc_id + 500, 30)}"

    rows = [*((i, make_text(i)) for i in range(400)), *make_edge_case_rows()]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(300)),
        (1000, 0),
        (-5, 0),
        (301, None),
    ]
    docs_df = create_corpus_df(spark, rows, clashing=True)
    model = train_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert sorted(model.terms) == sorted(insults)
    assert model.innocent_words == ("nitwits",)

    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.toxicity >= 0.7} == set(
        range(0, 400, 5)
    )
    assert (
        score_texts(
            spark, model, [f"{generate_text(1, 20_000)} blockhaed and dunderpat"]
        )[0]
        >= 0.7
    )


def test_empty_tables(spark):
    docs_df = create_corpus_df(spark, [])
    model = train_toxicity_model(
        docs_df, create_labels_df(spark, []), seed_terms=["oaf"]
    )
    assert model == ToxicityModel.of_terms(["oaf"])
    assert score_toxicity(docs_df, model).count() == 0
    assert 0 < score_texts(spark, ToxicityModel(), ["anything"])[0] < 0.1


def test_job_predicts_held_out_labels(spark, data_dir):
    labels_by_id = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    held_out = [
        row for row in scored_rows if row.held_out and row.doc_id in labels_by_id
    ]
    positive_rates = [
        np.mean(
            [row.predicted for row in held_out if labels_by_id[row.doc_id] == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.5
