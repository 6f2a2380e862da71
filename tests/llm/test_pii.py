"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import queries
from tablevet.llm.pii import default_tagger, detect_pii, train_tagger, redact_pii
from tablevet.llm.pii_examples import generate_seed_examples
from tablevet.llm.pii_patterns import find_pattern_spans
from tablevet.llm.skip_chain import Graph, propagate_beliefs
from tests.llm.corpora import (
    sort_rows,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [*"a_@.- +(é0", "25", "256", "1.2", "b.c", "4242 4242 "]


def brute_force_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card_number(match):
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(w - 9 * (w > 9) for w in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_tagged_spans(text, tagger=None):
    (spans,) = (tagger or default_tagger()).spans(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force_spans(text)


def test_patterns_handle_adjacent_matches_and_very_long_runs():
    text = "a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 999.1.2.3.4 +1 (555) 010-9999, 4242-4242-4242-4242"
    assert find_pattern_spans(text) == brute_force_spans(text)
    assert len(brute_force_spans(text)) == 7
    assert find_pattern_spans("7" * 300_000 + ".1.1.1 " + "x" * 300_000) == []


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    edge_weights = np.array([1.2, -0.7])
    tree = [(0, 1, 0), (1, 2, 0), (1, 3, 1), (0, 4, 1)]
    states = np.array(list(product(range(3), repeat=5)))
    for edges, tolerance in ((tree, 1e-9), ([*tree, (3, 4, 0)], 0.03)):
        energy = scores[states, range(5)].sum(axis=1)
        energy += sum(
            edge_weights[kind] * (states[:, a] == states[:, b]) for a, b, kind in edges
        )
        exact = np.array([np.exp(energy) @ (states == label) for label in range(3)])
        beliefs, _ = propagate_beliefs(
            scores, edge_weights, Graph(None, *np.array(edges).T)
        )
        assert beliefs == pytest.approx(exact / np.exp(energy).sum(), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions():
    mentions = f"Later Quill went to Ambleside. {generate_text(1, 3000)}\nAsk QUILL, or Tamsin Quill."
    text = f"{mentions} My name is Tamsin Quill."
    names = ["Quill", "QUILL", "Tamsin Quill", "Tamsin Quill"]
    assert [span_text.split()[-1] for _, span_text in extract_tagged_spans(text)] == [
        n.split()[-1] for n in names
    ]
    assert extract_tagged_spans(mentions) == []

    tagger = default_tagger()
    linear_chain_crf = tagger.field._replace(
        edge_weights=tagger.field.edge_weights * [1, 0, 0]
    )
    assert len(extract_tagged_spans(text, tagger._replace(field=linear_chain_crf))) < 4


def test_tagger_has_high_precision_and_recall_on_unseen_examples():
    examples = generate_seed_examples(300, seed=99)
    predictions = default_tagger().spans(
        pa.array([example.text for example in examples])
    )
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives > 0.95 * sum(map(len, predictions))
    assert true_positives > 0.95 * sum(len(example.spans) for example in examples)


def test_tagger_learns_new_context_cues_from_annotated_rows(spark):
    rows = [
        (f"Tenant: {generate_text(i, 3).split()[0]}q{'x' * i}.", i) for i in range(20)
    ]
    annotated_df = spark.createDataFrame(
        [(text, [("name", 8, len(text) - 1)]) for text, _ in rows] + [(None, None)],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert extract_tagged_spans("Tenant: Okafor.") == []
    assert extract_tagged_spans("Tenant: Okafor.", train_tagger(annotated_df)) == [
        ("name", "Okafor")
    ]


def test_redaction_modifies_only_detected_spans(spark):
    letter = """😀 é.\nDear Zoë Marsh,\nmail zoe@mail.example or +4242 4242 4242 42 from 10.0.0.1
with token = "9f8e7d6c5b4a39281706f5e4", said Marsh."""
    redacted = """😀 é.\nDear [NAME],\nmail [EMAIL] or [PHONE] from [IP]
with token = "[SECRET]", said [NAME]."""
    docs_df = create_corpus_df(
        spark, [(1, letter), *make_edge_case_rows()], clashing=True
    )
    result_df = redact_pii(docs_df)
    assert result_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in result_df.collect()) == sort_rows(
        [(1, redacted), *make_edge_case_rows()]
    )

    (spans,) = [row.spans for row in detect_pii(docs_df).collect() if row.spans != []]
    assert [
        span.kind for span in spans
    ] == "email ip card phone name name secret".split()
    assert detect_pii(create_corpus_df(spark, [])).collect() == []


def test_job_matches_brute_force_without_false_positive_names(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        row, spans = results_by_id.pop(doc_id), brute_force_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialized_spans) and "name" not in row.spans
        assert ("secret" in row.spans) == ('token = "' in text)
    assert not results_by_id
