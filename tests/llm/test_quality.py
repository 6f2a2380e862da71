from collections import Counter

import numpy as np
import pytest

from tablevet.llm import queries
from tablevet.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tablevet.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.helpers import assert_rows_approx_equal, collect_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    sort_rows,
    create_corpus_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def brute_force_statistics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def assert_statistics(actual, rows):
    expected = [brute_force_statistics(*row) for row in rows]
    assert_rows_approx_equal(actual, expected, list(expected[0]))


def test_statistics_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        "a b c x a b c\n \n \na\r\na\na\n<é> & #*$%|",
        "a b",
        "c a b",
        " ".join(distinct_words),
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = collect_rows(
        evaluate_quality(create_corpus_df(spark, rows, clashing=True), QualityRules())
    )
    assert_statistics(results, rows)
    assert all(row["kept"] != row["base_failed"] for row in results)


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("xyzw", rng.random((4, 6000))))
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.3) | (features["z"] > 0.9)
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.03)
    )
    assert {
        frozenset(
            (condition.feature, condition.above, round(condition.threshold, 1))
            for condition in rule
        )
        for rule in decision_list.rules
    } == {
        frozenset({("x", True, 0.6), ("y", False, 0.3)}),
        frozenset({("z", True, 0.9)}),
    }


@pytest.mark.parametrize("target", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_uninformative_data(target):
    assert (
        learn_decision_list({"x": np.ones(len(target))}, np.array(target, bool)).rules
        == ()
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 1), Condition("x", False, 2)),
            (Condition("x", True, 0),),
        )
    )
    values_df = spark.range(4)
    matched_rules = values_df.select(rules.first_fired({"x": values_df.id})).collect()
    assert [row[0] for row in matched_rules] == [
        None,
        "x > 0",
        "x > 1 AND x <= 2",
        "x > 0",
    ]


def test_learned_rules_reject_unlabelled_low_quality_docs_without_false_positives(
    spark,
):
    # Generate low-quality documents by corrupting clean text.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [(i, transforms[i % 4](generate_text(i, 120))) for i in range(200)]
    labels = [
        *((i, int(i % 4 < 2)) for i in range(100)),
        (0, 1),
        (150, None),
        (None, 0),
    ]
    docs_df = create_corpus_df(spark, [*rows, *make_edge_case_rows()], clashing=True)
    filtered_df = filter_by_quality(
        docs_df, learn_quality_rules(docs_df, create_labels_df(spark, labels))
    )
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if row[0] % 4 < 2]
    expected += [
        row
        for row in make_edge_case_rows()
        if not brute_force_statistics(*row)["base_failed"]
    ]
    assert sort_rows(
        filtered_df.select("doc_id", "text", "kept").collect()
    ) == sort_rows((*r, "extra") for r in expected)


def test_empty_tables(spark):
    docs_df = create_corpus_df(spark, [])
    rules = learn_quality_rules(docs_df, create_labels_df(spark, []))
    assert rules == QualityRules()
    assert evaluate_quality(docs_df, rules).count() == 0


def test_job_predictions_match_labels(spark, data_dir):
    results = collect_rows(queries.quality_verdicts(spark, data_dir))
    assert_statistics(results, read_table_rows(data_dir, "documents", "doc_id", "text"))
    labels_by_id = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    results = [
        row
        for row in results
        if row["doc_id"] in labels_by_id and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == labels_by_id[row["doc_id"]] for row in results]) > 0.99
    )
