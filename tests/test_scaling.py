"""Tests for query plan scalability, which results on small datasets would not reveal."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tablevet import profile_tables, temporary_scratch
from tablevet.operators.hierarchy import trace_hierarchy
from tablevet.operators.numbering import with_row_number
from tablevet.plans.profile import Profile
from tablevet.queries import cells, columns, estimates, files, issues, spellings
from tablevet.queries.keys import relationships
from tablevet.sources.tables import DataFrameSource
from tablevet.support.scratch import materialize, get_checkpoint_dir
from tests.helpers import SETTINGS, configured, tables_to_dfs
from tests.test_diagnosis import TABLES, assert_matches_brute_force

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_diagnosis_matches_brute_force_with_auto_broadcast_disabled(spark, saved_plans):
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.ansi.enabled": "false"}):
        dfs = tables_to_dfs(spark, TABLES)
        assert_matches_brute_force(
            profile_tables(spark, dfs, as_of=SETTINGS.as_of), TABLES
        )
    assert not [
        match for plan in saved_plans for match in UNSCALABLE_PLAN_PATTERN.findall(plan)
    ]


def test_near_duplicate_detection_uses_equi_joins(spark, data_dir, saved_plans):
    saved_plans.append(get_physical_plan(spellings.similar_values(spark, data_dir)))
    assert not [
        match for plan in saved_plans for match in UNSCALABLE_PLAN_PATTERN.findall(plan)
    ]


def test_value_joins_use_value_as_leading_sort_key(spark, data_dir, saved_plans):
    with configured(spark, NO_BROADCAST_CONF):
        relationships(spark, data_dir)
    plans = re.sub(r"#\d+L?", "", "\n".join(saved_plans))
    join_keys = [
        keys.split(", ") for keys in re.findall(r"SortMergeJoin \[(.*?)\]", plans)
    ]
    assert {keys[0] for keys in join_keys if "key" in keys} == {"key"}


def test_single_rule_prunes_irrelevant_columns(spark, data_dir, saved_plans):
    issues.issue_discount_range(spark, data_dir)
    read_schemas = re.findall(
        r"ReadSchema: struct<(row_seq.*)>", "\n".join(saved_plans)
    )
    assert set(read_schemas) == {"row_seq:bigint,discount:string"}


@pytest.mark.parametrize(
    "job",
    [
        cells.mark_missing,
        cells.normalize_keys,
        columns.null_profile,
        estimates.approx_cardinality_profile,
        estimates.approx_frequent_values,
        estimates.approx_quartiles,
        files.raw_csv_scan,
    ],
)
def test_lightweight_jobs_avoid_python_udfs_and_shuffle_only_column_aggregates(
    spark, data_dir, job
):
    plan = get_physical_plan(job(spark, data_dir))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert set(shuffle_keys) <= {"table_id, column_position"}
    assert "Python" not in plan


def test_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(num_columns):
        wide_df = spark.range(50).selectExpr(
            *(f"id % {i + 2} AS c{i}" for i in range(num_columns))
        )
        profile = Profile(DataFrameSource.of(spark, {"wide": wide_df}), SETTINGS)
        spark.sparkContext.setJobGroup(f"width {num_columns}", "")
        assert profile.column_facts("samples", "spread").count() == num_columns
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {num_columns}")
        )

    assert 0 < count_jobs(1200) <= count_jobs(3) + 2


def test_row_numbering_splits_skewed_group_across_tasks(spark):
    df = spark.range(9000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS g", "id"
    )
    numbered_df = with_row_number(df, "g", ["-id"], "n", rows_per_task=500)
    assert len(numbered_df.inputFiles()) > 10
    windowed_df = with_row_number(df, "g", ["-id"], "n", rows_per_task=9000)
    assert sorted(numbered_df.collect()) == sorted(windowed_df.collect())


def test_hierarchy_uses_skew_join_for_hot_parent_key(spark, monkeypatch):
    skew_flags = []
    original_write = DataFrameWriter.parquet

    def record_skew_and_write(writer, path):
        writer._df.collect()
        skew_flags.append("skew=true" in get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_skew_and_write)
    staff_df = spark.range(9000).selectExpr(
        "id", "IF(id = 0, NULL, 0) AS boss", "id AS row_seq"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | skew_join_conf):
        hierarchy_df = trace_hierarchy(staff_df, "id", "boss", SETTINGS)
        assert {row.top_key for row in hierarchy_df.collect()} == {"0"}
    assert skew_flags[1:] == [True, True] and "skew=true" in get_physical_plan(
        hierarchy_df
    )


def test_temporary_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    retained_df = materialize(spark.range(2), "lasting")
    with temporary_scratch():
        [first_file, *_] = materialize(spark.range(3), "passing").inputFiles()
        path = Path(first_file.removeprefix("file://"))
        assert path.is_file() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert retained_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
