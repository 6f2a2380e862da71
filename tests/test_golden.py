"""Golden tests on small synthetic datasets with hand-computed expected results."""

from dataclasses import fields, replace
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablevet.operators.drift import compute_monthly_drift
from tablevet.operators.value_formats import count_formats
from tablevet.plans.profile import Profile
from tablevet.streaming.column_profile import ColumnProfileMonitor
from tests.brute.cells import REFERENCE_SETTINGS
from tests.helpers import (
    SETTINGS,
    diagnose,
    collect_by_key,
    make_source,
    make_table,
)

SHOP_CSVS = {
    "categories": "categoryID,label\n1,Tea\n2,Jam",
    "products": "productID,categoryID\n11,1\n12,1\n13,2",
    "customers": "customerID,city\nAAA,Orléans\nBBB,Metz",
    "shippers": "shipperID,label\n31,Rail\n32,Barge",
    "employees": "employeeID,reportsTo\n41,\n42,41\n43,42",
    "orders": """orderID,customerID,employeeID,shipperID,freight,shippedDate
51,AAA,41,31,10.5,2024-01-05
52,AAA,42,31,11.5,2024-01-06
53,BBB,42,32,12.5,2024-01-07
54,BBB,43,32,13.5,
55,AAA,43,31,900.5,2024-01-09""",
    "order_details": "orderID,productID,quantity\n51,11,2\n51,12,3\n52,11,3\n53,13,2",
}


def test_word_lists_match_reference_settings():
    word_list_fields = {
        field.name for field in fields(SETTINGS) if field.type == "Words"
    }
    assert {name: list(getattr(SETTINGS, name)) for name in word_list_fields} == {
        name: words
        for name, words in vars(REFERENCE_SETTINGS).items()
        if name != "as_of"
    }


def test_composite_key_search_limit_is_reported_and_can_be_disabled(spark):
    constant_columns = {f"c{i}": ["x"] * 4 for i in range(10)}
    table = make_table("wide", **constant_columns, day=list("mmtt"), slot=list("abab"))
    limited_result = diagnose(spark, table).listed_tables.first()
    assert (limited_result.primary_key_candidates, limited_result.skipped_checks) == (
        [],
        ([], ["day", "slot"]),
    )
    unlimited_profile = Profile(
        make_source(spark, table), replace(SETTINGS, composite_columns=None)
    )
    assert unlimited_profile.keys.first().primary_key_candidates == [["day", "slot"]]
    assert unlimited_profile.skipped_checks.isEmpty()


def test_mean_and_stddev_do_not_overflow_on_large_values(spark):
    table = make_table("t", a=["1e200", "1", "2"], b=["1.7e308", "1.7e308", "1.1e308"])
    stats = collect_by_key(
        Profile(make_source(spark, table), SETTINGS).spread, "column_position"
    )
    actual = [
        stats[position][name]
        for position in (0, 1)
        for name in ("mean_value", "std_value")
    ]
    assert actual == pytest.approx(
        [1e200 / 3, 1e200 / 3**0.5, 1.5e308, 0.12**0.5 * 1e308]
    )


def test_streaming_mean_is_exact_regardless_of_batching(spark, tmp_path):
    permuted_columns = {
        f"c{i}": cells for i, cells in enumerate(permutations(["1e17", "-1e17", "3"]))
    }
    columns = permuted_columns | {
        "huge": ["1.7e308"] * 3,
        "tiny": ["5e-324"] * 3,
        "none": ["x", "", None],
    }
    table = pa.table(columns | {"zero": ["0", "-0.0", "x"]})
    (tmp_path / "in").mkdir()
    schema = ", ".join(f"{name} string" for name in table.column_names)
    stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    for batch_id, batch in enumerate((table[:2], table[2:])):
        pq.write_table(batch, tmp_path / "in" / f"{batch_id}.parquet")
        (monitor := ColumnProfileMonitor(stream_df, str(tmp_path / "out"))).catch_up()
    means = dict(monitor.result().select("column_name", "mean_value").collect())
    edge_case_means = {"huge": 1.7e308, "tiny": 5e-324, "none": None, "zero": 0}
    assert means == dict.fromkeys(permuted_columns, 1) | edge_case_means


def test_formats_ignore_case_and_padding_and_break_ties_by_first_occurrence(spark):
    cells = ["-3,5", " EUR 12.50", "n/a", "usd 7.1", "été  ٣", None, "-10,25"]
    formats_df = count_formats(make_source(spark, make_table("t", fee=cells)), SETTINGS)
    ranked_df = formats_df.orderBy("format_rank").select(
        "value_format", "share_pct", "example"
    )
    expected = [("-9,9", 40, "-3,5"), ("A 9.9", 40, cells[1]), ("A  ٣", 20, cells[4])]
    assert ranked_df.collect() == expected


def test_monthly_drift_compares_with_previous_non_empty_month(spark):
    dates = "0999-01-05 05/01/0999 2024-03-01T10:00 2024/03/09 2024-07-01 2024-13-01".split()
    source = make_source(
        spark, make_table("t", day=dates, state=["a", "NA", "b", None, "a", "z"])
    )
    drift_df = compute_monthly_drift(
        source, source.catalog.where("column_name = 'day'"), SETTINGS
    )
    columns = [
        "period",
        "null_count",
        "previous_period",
        "new_value_count",
        "value_shift",
    ]
    assert sorted(drift_df.where("column_position = 1").select(columns).collect()) == [
        ("0999-01", 1, None, None, None),
        ("2024-03", 1, "0999-01", 1, 0.5),
        ("2024-07", 0, "2024-03", 0, 1),
        ("unknown", 0, None, None, None),
    ]
