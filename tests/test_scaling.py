"""Tests for physical plans and for code paths only reached with large or skewed data."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loadbay import session
from loadbay.jobs.archive import compact_archive
from loadbay.operators.components import connected_components
from loadbay.operators.frames import join_summary, rank_within_key, repeat_rows, spread
from loadbay.operators.messages import extract_message_orders
from loadbay.operators.orders import FIELDS, parse_file_lines, to_table_rows
from loadbay.reports import feeds, orders, sales
from loadbay.sources.snapshot import Snapshot
from tests.support import assert_rows, group_by, write_files


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def scan(spark, tables):
    return Snapshot(spark, str(tables.folder)).scan


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_lines_are_parsed_once_in_jvm_without_shuffle(scan):
    plan = get_executed_plan(
        to_table_rows(parse_file_lines(scan("order_export_lines")))
    )
    # The last two from_json calls only run for lines with overlong keys or a thousand brackets.
    assert re.findall(r"from_json\((\w+)", plan) == [
        "ArrayType",
        "MapType",
        "ArrayType",
        "StructField",
    ]
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "ReadSchema: struct<line_text:string>" in plan


def test_payloads_are_decoded_once_without_shuffle(scan):
    plan = get_executed_plan(
        extract_message_orders(scan("packed_messages").select("payload")).select(
            "order_id"
        )
    )
    assert re.findall("EvalPython|MapInArrow|Exchange", plan) == ["MapInArrow"]
    assert "ReadSchema: struct<payload:binary>" in plan


@pytest.mark.parametrize(
    ("report", "table"),
    [(feeds.sample_lines, "text_messages"), (sales.top_products, "sales_csv_lines")],
)
def test_top_n_limit_is_applied_before_shuffle(scan, report, table):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(report(scan(table)))
    )


def get_shuffle_columns(df):
    """Return the column names of each shuffle exchange in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_columns = []
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        shuffle_columns += [list(node.schema().fieldNames())] * (
            node.nodeName() == "Exchange"
        )
    return shuffle_columns


def test_reports_shuffle_raw_content_at_most_once(scan):
    reconcile_shuffles = get_shuffle_columns(
        feeds.reconcile_feeds(scan("bucket_files"), scan("text_messages"))
    )
    assert reconcile_shuffles and not {"file_bytes", "first", "body"}.intersection(
        sum(reconcile_shuffles, [])
    )
    sample_shuffles = get_shuffle_columns(feeds.sample_lines(scan("text_messages")))
    assert (
        sum("first" in columns or "body" in columns for columns in sample_shuffles) == 1
    )


def test_reload_diff_filters_rows_and_serializes_values_before_shuffle(scan):
    diff_df = orders.reload_diff(scan("order_details"), scan("order_export_lines"))
    shuffles = get_shuffle_columns(diff_df)
    plan = get_executed_plan(diff_df)
    assert len(shuffles) == 2 and not set(FIELDS[1:]).intersection(sum(shuffles, []))
    assert re.search(r"Filter .*Contains\(amount.*Contains\(profit.*\n.*FileScan", plan)
    # Each shuffle follows a partial aggregate, so hot keys and heavily duplicated rows do not cause task skew.
    assert len(re.findall(r"Exchange .*\n.*HashAggregate.*partial_", plan)) == 2


def test_archive_compaction_shuffles_lines_once(spark, site, monkeypatch):
    shuffles = []
    original_write = DataFrameWriter.text

    def record_shuffles_and_write(writer, *args, **kwargs):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", record_shuffles_and_write)
    write_files(site.folder, {"bucket/archive/a.json": "line"})
    compact_archive(spark, site.bucket, site.table)
    assert (
        sum("line_text" in columns or "block" in columns for columns in shuffles) == 1
    )


def test_spread_repartitions_only_large_underpartitioned_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    tiny_df = spark.range(0, 10, 1, 1)
    parallel_df = spark.range(0, 10**9, 1, 4 * cores)
    serial_df = spark.range(0, 10**9, 1, 1)
    assert spread(tiny_df) is tiny_df and spread(parallel_df) is parallel_df
    assert cores == 1 or f"RoundRobinPartitioning({cores})" in get_executed_plan(
        spread(serial_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_summary_splits_skewed_partition(spark, settings, how):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 50_000, 1, 8).selectExpr("id", "if(id % 10 < 8, 0, id) AS key")
    joined_df = join_summary(
        df, df.groupBy("key").count().where("count > 0"), ["key"], how
    ).agg(F.sum("id"))
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_ranks_are_contiguous_across_range_buckets(spark):
    positions = random.Random(8).sample(range(-500, 500), 300)
    df = spark.createDataFrame(
        [(pos % 3 > 0, pos) for pos in positions], "key boolean, place long"
    )
    by_key = group_by(sorted(positions), lambda pos: pos % 3 > 0)
    expected = [
        (key, pos, rank)
        for key, key_positions in by_key.items()
        for rank, pos in enumerate(key_positions)
    ]
    assert_rows(rank_within_key(df, "key", "place", stretch=16), expected)


def test_rows_are_repeated_in_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 7)], "name string, times long"
    )
    assert_rows(repeat_rows(df, "times", portion=3), zip("abbbccccccc"))


@pytest.mark.parametrize("finish_below", [20, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, finish_below):
    chain = [f"c{number}" for number in random.Random(9).sample(range(400), 400)]
    star = ["hub", *(f"s{number}" for number in range(100))]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string"), finish_below
    ).collect()
    components = [
        sorted(row.node for row in rows)
        for rows in group_by(labels, lambda row: row.component).values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, ["x", "y"]]))


@pytest.mark.parametrize("baskets", [12, 120])
def test_product_pair_counts_are_exact_for_large_baskets(spark, baskets):
    rng = random.Random(baskets)
    contents = [
        sorted(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 12)))
        for _ in range(baskets)
    ]
    lines = [
        (f"{sale_id},{product},1,1,d",)
        for sale_id, products in enumerate(contents)
        for product in products
    ]
    pair_counts = Counter(
        pair for products in contents for pair in combinations(products, 2)
    )
    result_df = sales.bought_together(
        spark.createDataFrame(lines, "line_text string"), tile=3
    )
    assert_rows(
        result_df.select("product_a", "product_b", "together"),
        [(*pair, n) for pair, n in pair_counts.items() if n >= 2],
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    assert session.new_workspace_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "loadbay.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        session.get_shared_folder(spark)
