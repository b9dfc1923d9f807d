import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.jobs.upkeep import compact_table
from loadbay.sinks.tables import ConcurrentModificationError, KeyedTable, Table
from loadbay.sinks.text import write_shards
from loadbay.sources.schema_files import SchemaError
from loadbay.storage import Location


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_named_load_is_idempotent_across_rewrites(spark, table):
    table.append(spark.range(2), "first").append(spark.range(2), "first").append(
        spark.range(1)
    )
    assert ids(table.read()) == [0, 0, 1]
    table.replace(table.read().distinct()).append(spark.range(2), "first")
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        write(
            table,
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('bad row'), id) AS id"
            ),
        )
    assert ids(table.read()) == [0, 1, 2]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.append(spark.range(3)).read()
    table.replace(spark.range(5, 6))
    assert (ids(snapshot_df), ids(table.read()), len(table.superseded())) == (
        [0, 1, 2],
        [5],
        1,
    )


@pytest.mark.parametrize(
    ("stage", "overtake"),
    [
        (Table.stage_replace, Table.replace),
        (Table.stage_replace, Table.append),
        (Table.stage_append, Table.replace),
    ],
)
def test_commit_fails_on_conflicting_concurrent_write(spark, table, stage, overtake):
    staged = stage(table, spark.range(5))
    overtake(table, spark.range(1))
    with pytest.raises(ConcurrentModificationError):
        staged.commit()
    assert ids(table.read()) == [0]


@pytest.mark.parametrize(
    ("write", "after"), [(Table.append, [0, 7, 8]), (Table.replace, [7, 8])]
)
def test_interrupted_rename_does_not_expose_uncommitted_rows(
    spark, table, monkeypatch, write, after
):
    def copy_then_fail(target, source):
        shutil.copytree(source.path, target.path)
        raise OSError("stopped before the source was gone")

    table.append(spark.range(1))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Location, "publish", copy_then_fail)
        write(table, spark.range(7, 9), "second")
    assert (ids(table.read()), table.holds("second")) == ([0], False)
    assert ids(write(table, spark.range(7, 9), "second").read()) == after


def test_compaction_reduces_file_count_and_preserves_rows(spark, table):
    assert (
        compact_table(spark, table.create(spark.range(0).schema).location.path).loads()
        == []
    )
    for batch_id in range(4):
        table.append(spark.range(0, 12, 1, 3), f"batch-{batch_id}")
    for _ in range(2):
        compact_table(spark, table.location.path).append(spark.range(1), "batch-2")
    assert (ids(table.read()), table.files().count(), len(table.superseded())) == (
        sorted([*range(12)] * 4),
        1,
        4,
    )

    table.append(spark.range(0, 50_000, 1, 1), "large").append(spark.range(0, 2, 1, 2))
    compact_table(spark, table.location.path, target_bytes=100_000)
    assert (table.read().count(), table.loads()[1:], table.files().count()) == (
        50_050,
        ["large"],
        2,
    )


def test_rewrite_preserves_concurrent_appends(spark, table):
    table.append(spark.range(1), "old")
    rewrite = table.stage_rewrite(["old"], table.read("old"))
    table.append(spark.range(1, 2))
    racing_append = table.stage_append(spark.range(2, 3))
    late_append = table.stage_append(spark.range(3, 4))
    old_version_target = racing_append.place()
    rewrite.commit()
    old_version_target.publish(racing_append.draft)
    late_append.commit()
    assert (
        ids(table.read())
        == ids(compact_table(spark, table.location.path).read())
        == [0, 1, 2, 3]
    )


def test_catalog_table_commits_are_visible_across_sessions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/a shop'")
    table = Table(spark, "shop.items").create(spark.range(0).schema)
    other_session = spark.newSession()
    assert ids(other_session.table("shop.items")) == []
    staged = table.append(spark.range(2)).stage_append(spark.range(2, 3))
    assert ids(other_session.table("shop.items")) == [0, 1]
    staged.commit()
    compact_table(spark, "shop.items").widen(
        StructType.fromDDL("id bigint, note string")
    ).append(spark.range(1))
    assert sorted(other_session.table("shop.items").collect()) == [
        (0, None),
        (0, None),
        (1, None),
        (2, None),
    ]
    table.replace(spark.range(9, 10))
    assert other_session.table("shop.items").collect() == [(9,)]
    with pytest.raises(Exception, match="SCHEMA_NOT_FOUND"):
        Table(spark, "misspelt.items")
    spark.range(1).write.saveAsTable("shop.foreign")
    with pytest.raises(FileExistsError):
        Table(spark, "shop.foreign")


def test_concurrent_appends_to_new_table_all_commit(spark, table):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda row_id: table.append(spark.range(row_id, row_id + 1)), range(6)
            )
        )
    assert ids(table.read()) == list(range(6))


def test_append_enforces_table_schema(spark, table):
    table.create(StructType.fromDDL("id bigint NOT NULL, note string"))
    for columns in ("'1' AS id", "1L AS id, 2 AS other", "'x' AS note"):
        with pytest.raises(SchemaError):
            table.append(spark.sql(f"SELECT {columns}"))
    with pytest.raises(Exception, match="id is required"):
        table.append(spark.range(2).selectExpr("nullif(id, 1) AS id"))
    assert table.read().isEmpty()


def test_schema_evolution_allows_only_widening(spark, table):
    table.append(spark.range(1)).widen(StructType.fromDDL("id bigint, note string"))
    assert table.read().collect() == [(0, None)]
    for incompatible_ddl in (
        "id bigint",
        "id string, note string",
        "id bigint, note string, more string NOT NULL",
    ):
        with pytest.raises(SchemaError):
            table.widen(StructType.fromDDL(incompatible_ddl))


def test_upserts_are_idempotent_across_rewrites_and_replays(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        f"{tmp_path}/sums",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        keyed_table.upsert(
            spark.range(0, 2, 1, 1).selectExpr("id", "1L AS n"), f"batch-{batch_id}"
        )
    assert sorted(keyed_table.read().collect()) == [(0, 5), (1, 5)]
    assert len(keyed_table.table.loads()) < 5


def test_text_output_is_never_overwritten(spark, tmp_path):
    write_shards(spark.sql("SELECT 'first'"), f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_shards(spark.sql("SELECT 'second'"), f"{tmp_path}/out")
    assert spark.read.text(f"{tmp_path}/out").collect() == [("first",)]
