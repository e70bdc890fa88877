"""Tests for reading extracts and committing changes to a store."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerotally import Extract, Store, open_dataset
from aerotally.plans.loading.tables import replace_tables
from aerotally.sources.merged import MergedTable
from aerotally.sources.schema import TABLES, SchemaMismatch, group_by_dependency_tier
from aerotally.sources.scratch import materialize, get_checkpoint_folder
from tests.compare import collect_sorted_rows
from tests.extracts import write_extract


def publish_tables(store, **tables):
    with store.change() as draft:
        for name, df in tables.items():
            draft.append(name, df)


def test_changes_are_invisible_until_committed(spark, store_root):
    store = Store(spark, store_root)
    with store.change() as draft:
        draft.replace("a", spark.range(2))
        draft.append("b", draft.scan("a"))
        assert Store(spark, store_root).names() == store.names() == []
    reopened = open_dataset(spark, store_root)
    assert (
        collect_sorted_rows(reopened.scan("a"))
        == collect_sorted_rows(reopened.scan("b"))
        == [(0,), (1,)]
    )


def test_failed_change_rolls_back_without_orphaned_files(spark, store_root):
    store = Store(spark, store_root)
    publish_tables(store, a=spark.range(1))
    with pytest.raises(Exception, match="broken"):
        publish_tables(
            store,
            a=spark.range(5),
            b=spark.range(1).where(F.raise_error("broken").isNull()),
        )
    assert (store.names(), store.scan("a").count(), store.unused_folders()) == (
        ["a"],
        1,
        [],
    )


def test_rewrite_retains_old_files_for_existing_readers(spark, store_root):
    store = Store(spark, store_root)
    publish_tables(store, a=spark.range(2))
    snapshot_df = store.scan("a")
    old_folders = store.folders("a")
    with store.change() as draft:
        draft.rewrite_columns("a", {"next": F.col("id") + 1}, drop=["id"])
    assert (store.scan("a").columns, collect_sorted_rows(store.scan("a"))) == (
        ["next"],
        [(1,), (2,)],
    )
    assert (collect_sorted_rows(snapshot_df), store.unused_folders()) == (
        [(0,), (1,)],
        old_folders,
    )


@pytest.mark.parametrize("share_one_object", [False, True])
def test_concurrent_write_conflict_rejects_later_commit(
    spark, store_root, share_one_object
):
    slow_writer = Store(spark, store_root)
    fast_writer = slow_writer if share_one_object else Store(spark, store_root)
    with pytest.raises(FileExistsError), slow_writer.change() as draft:
        draft.append("a", spark.range(5))
        publish_tables(fast_writer, a=spark.range(1))
    publish_tables(slow_writer, a=spark.range(2))
    assert slow_writer.scan("a").count() == 3


def test_append_rejects_schema_mismatch(spark, store_root):
    store = Store(spark, store_root)
    publish_tables(store, a=spark.range(1))
    with pytest.raises(SchemaMismatch, match="id should be bigint but is string"):
        publish_tables(store, a=spark.range(1).select(F.col("id").cast("string")))


def test_small_appends_are_compacted_without_changing_data(
    spark, store_root, monkeypatch
):
    monkeypatch.setattr("aerotally.sources.store.FOLDERS_PER_MERGE", 2)
    store = Store(spark, store_root)
    totals = MergedTable.of_totals("totals", ["id"])
    for batch_number in range(1, 6):
        batch_df = spark.range(batch_number).withColumn("seen", F.lit(1))
        with store.change() as draft:
            totals.merge(draft, batch_df)
            draft.append("log", batch_df)
        expected = [(key, batch_number - key) for key in range(batch_number)]
        assert (
            collect_sorted_rows(totals.read(store))
            == collect_sorted_rows(totals.fold(store.scan("log")))
            == expected
        )
        assert (
            len(store.folders("totals"))
            == len(store.folders("log"))
            == batch_number.bit_count()
        )


def test_replace_tables_is_idempotent_and_does_not_persist_computed_columns(
    spark, awkward, store_root
):
    first_result = collect_sorted_rows(
        replace_tables(spark, awkward, store_root=store_root)
    )
    assert (
        collect_sorted_rows(replace_tables(spark, awkward, store_root=store_root))
        == first_result
    )
    store = Store(spark, store_root)
    extract = Extract(spark, awkward)
    for name, table in TABLES.items():
        assert spark.read.parquet(*store.folders(name)).schema == table.schema
    computed_columns = {
        "employees": "tenure",
        "flights": "duration",
        "part_orders": "unit_price",
    }
    for name, column in computed_columns.items():
        assert store.with_computed(name).columns[-1] == column
        assert collect_sorted_rows(store.with_computed(name)) == collect_sorted_rows(
            extract.with_computed(name)
        )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda planes: planes.drop_columns("model"),
            "model should be string but is missing",
        ),
        (
            lambda planes: planes.set_column(
                3, "capacity", planes["capacity"].cast("int64")
            ),
            "capacity should be smallint but is bigint",
        ),
    ],
)
def test_rejects_input_with_schema_mismatch(
    spark, tmp_path, store_root, damage, complaint
):
    extract = write_extract(
        tmp_path / "extract", planes=[{"registration_number": "N1"}]
    )
    planes_path = Path(extract, "planes.parquet")
    pq.write_table(damage(pq.read_table(planes_path)), planes_path)
    with pytest.raises(SchemaMismatch, match=complaint):
        replace_tables(spark, extract, store_root=store_root)
    assert Store(spark, store_root).names() == []


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="has no table flights"):
        open_dataset(spark, tmp_path).table("flights")


def test_dependency_tiers_are_topologically_ordered():
    loaded = set()
    for tier in group_by_dependency_tier(TABLES):
        assert all(
            field.parent in loaded for table in tier for field in table.references
        )
        loaded |= {table.name for table in tier}
    assert len(loaded) == 15
    assert sum(len(table.references) for table in TABLES.values()) == 17


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_path = urlparse(get_checkpoint_folder(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(checkpoint_path) for file in files
    )


def test_cluster_requires_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
