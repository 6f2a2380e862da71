import re

import pytest

import corpus_pipeline
from tablevet.llm import repeats
from tablevet.llm.frames import save
from tests.llm.corpora import (
    create_corpus_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import assert_packed
from tests.llm.test_quality import brute_force_statistics
from tests.test_recovery import losing_shuffle_output


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    labels_df = create_labels_df(spark, [(i, int(i >= 10)) for i in range(4, 30)])
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def workers_per_task(frame):
    """Return the maximum number of Python operators per task; each needs its own worker process."""

    def count_max_workers(node, parent_count):
        name, children = node.nodeName(), node.children()
        count = (
            0
            if "Exchange" in name
            else parent_count + bool(re.search("Python|Pandas|Arrow", name))
        )
        return max(
            [
                count,
                *(
                    count_max_workers(children.apply(i), count)
                    for i in range(children.size())
                ),
            ]
        )

    plan = frame._jdf.queryExecution().executedPlan()
    return count_max_workers(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, 0
    )


def test_pipeline_applies_all_stages_despite_shuffle_output_loss(spark, folder):
    # Synthetic data with low-quality text, duplicates, a repeated passage and an email address.
    low_quality = [(i, generate_text(i, 90).upper()) for i in range(10)]
    clean = [(i, generate_text(i, 90)) for i in range(10, 40)]
    duplicates = [(50, clean[0][1]), (51, clean[0][1].replace(" ", "  "))]
    contexts = {
        i: (f"{generate_text(i, 90)} {i}", f"{i % 10} {generate_text(-i - 99, 90)}")
        for i in (61, 62)
    }
    overlapping = [
        (i, f"{prefix} {generate_text(70, 100)} {suffix}")
        for i, (prefix, suffix) in contexts.items()
    ]
    pii = [(80, f"{generate_text(80, 90)} me@mail.example")]
    docs_df = create_corpus_df(
        spark,
        [
            *low_quality,
            *clean,
            *duplicates,
            *overlapping,
            *pii,
            (90, None),
            (91, "short"),
        ],
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    with losing_shuffle_output(spark, every_seconds=2):
        pieces = corpus_pipeline.run(spark, folder).collect()
    deduplicated = [(i, prefix + suffix) for i, (prefix, suffix) in contexts.items()]
    assert_packed(
        pieces, [*clean, *deduplicated, (80, f"{generate_text(80, 90)} [EMAIL]")]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    rows = make_edge_case_rows()
    docs_df = create_corpus_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result_df = save(stage(spark, save(docs_df, "odd"), folder), name)
    assert stage(spark, docs_df.limit(0), folder).count() == 0
    if name == "packing":
        assert_packed(result_df.collect(), rows)
        return
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.where("NOT (n_chars <=> length(text))").isEmpty()
    passing_count = sum(not brute_force_statistics(*row)["base_failed"] for row in rows)
    # Four texts have no words and three are identical; deduplication keeps one from each group.
    assert result_df.count() == {
        "quality": passing_count,
        "near_copies": len(rows) - 5,
    }.get(name, len(rows))


def test_removes_repeated_passage_of_many_short_words(spark, folder):
    # Synthetic passages of 50 and 49 words, both well below the 400-byte threshold.
    long, short = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("é", 50), ("b", 49))
    )
    wrapped = long.replace(" ", "\n", 30)
    texts = [
        f"one {long} two",
        f"{wrapped} three",
        long,
        f"four {short}",
        f"{short} five",
        None,
    ]
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, create_corpus_df(spark, [*enumerate(texts)]), folder
    )
    cleaned_texts = [row.text for row in cleaned_df.orderBy("doc_id").collect()]
    assert cleaned_texts == ["one  two", " three", "", *texts[3:]]


def test_passage_removal_uses_one_python_worker_per_task(spark, folder, monkeypatch):
    saved_dfs = []
    monkeypatch.setattr(
        repeats, "save", lambda *args: saved_dfs.append(args[0]) or save(*args)
    )
    rows = [
        (
            i,
            f"{generate_text(i, 60)} {generate_text(-1, 100)} {generate_text(i + 50, 60)}",
        )
        for i in range(2, 20)
    ]
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, create_corpus_df(spark, rows), folder
    )
    assert max(map(workers_per_task, [*saved_dfs, cleaned_df])) == 1
