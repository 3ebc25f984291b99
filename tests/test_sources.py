"""Tests for source readers, the staging area, versioned table stores and snapshots."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from starkeep import errors
from starkeep.model import source as tables
from starkeep.model.table import FLAG, ID, MONEY, TEXT, TIMESTAMP, Field, Table
from starkeep.operators.conform import cast_to_schema, conform
from starkeep.plans.changes.log import trim_log
from starkeep.plans.dimensions.backlog import load_staging_table
from starkeep.plans.sync.queries import source_database_snapshot
from starkeep.plans.sync.snapshot import MANIFEST, snapshot_source
from starkeep.session import run_concurrently
from starkeep.sources.folders import Folder
from starkeep.sources.readers import (
    CatalogSource,
    DataFrameSource,
    JdbcSource,
    ParquetSource,
    Source,
)
from starkeep.sources.scratch import materialize, scratch_folder, temporary_steps
from starkeep.sources.sinks import (
    FolderTarget,
    JdbcTarget,
    VersionedTableStore,
    copy_query,
)
from starkeep.sources.staging import StagingArea, read_staged
from tests.duck import sql_rows
from tests.rows import make_df, has_same_rows, make_table_df, values

ITEMS = Table(
    "items",
    (
        Field("id", ID),
        Field("name", TEXT, 3),
        Field("price", MONEY),
        Field("sold", TIMESTAMP),
    ),
)
OTHER_ITEMS = ITEMS.renamed("others")
SOLD_AT = datetime(2024, 3, 11, 2, 30, 0, 123456)


def items(spark, *ids):
    rows = (
        {"id": id_, "name": "é'", "price": Decimal("1.2345"), "sold": SOLD_AT}
        for id_ in ids
    )
    return make_table_df(spark, ITEMS, rows)


def test_conform_maps_and_casts_columns_and_truncates_only_when_enabled(spark):
    staged_df = make_df(
        spark,
        "cost double, ID int, name string, sold string",
        [(0.1, 7, "😀😀😀😀", "2024-01-02")],
    )
    expected_row = (7, "😀😀😀😀", Decimal("0.1"), datetime(2024, 1, 2))
    assert values(conform(staged_df, ITEMS, {"price": "cost"})) == [(*expected_row, [])]
    truncated_df = conform(staged_df, ITEMS, {"price": "cost"}, truncate=True)
    assert values(truncated_df, "name", "truncated_columns") == [("😀😀😀", ["name"])]


def test_cast_to_schema_rejects_missing_columns_and_numeric_to_boolean_casts(spark):
    with pytest.raises(errors.SchemaMismatchError, match="no column"):
        cast_to_schema(spark.range(1), ITEMS)
    with pytest.raises(errors.SchemaMismatchError, match="flags and numbers"):
        cast_to_schema(spark.range(1), Table("flags", (Field("id", FLAG),)))


def test_restaging_overwrites_only_that_run_partition(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    other_run = staging.stage(items(spark, 1), ITEMS, "monday")
    staging.stage(items(spark, 2), ITEMS, "tuesday")
    restaged_run = staging.stage(items(spark, 3), ITEMS, "tuesday")
    assert (values(other_run.rows, "id"), values(restaged_run.rows, "id")) == (
        [(1,)],
        [(3,)],
    )
    assert all(
        file.endswith(".snappy.parquet") for file in restaged_run.rows.inputFiles()
    )
    restaged_run.clear()
    assert staging.pending() == ["items/run_id=monday"]


def test_staging_table_is_overwritten_on_each_load(spark, tmp_path):
    load_staging_table(items(spark, 1), ITEMS, str(tmp_path))
    assert values(load_staging_table(items(spark, 2), ITEMS, str(tmp_path)), "id") == [
        (2,)
    ]


def test_failed_multi_table_publish_keeps_previous_version(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    first_version = store.publish(
        {ITEMS: items(spark, 1), OTHER_ITEMS: items(spark, 1)}
    )
    failing_df = first_version.read(OTHER_ITEMS).withColumn(
        "id", raise_error("lost executor")
    )
    with pytest.raises(PySparkException):
        store.publish({ITEMS: items(spark, 2), OTHER_ITEMS: failing_df})
    assert values(store.latest().read(ITEMS), "id") == [(1,)]

    store.publish({ITEMS: first_version.read(ITEMS).union(items(spark, 3))})
    assert values(store.latest().read(ITEMS), "id") == [(1,), (3,)]


def test_copy_query_binds_parameters_matches_columns_by_name_and_overwrites_when_empty(
    spark, tmp_path
):
    source = DataFrameSource(spark, {ITEMS: items(spark, 1, 2)})
    target = FolderTarget(spark, str(tmp_path), OTHER_ITEMS)
    query = (
        "SELECT sold, price, name, id FROM {items} WHERE name = :name AND sold = :sold"
    )
    copy_query(source, query, {"name": "é'", "sold": SOLD_AT}, target)
    assert has_same_rows(target.read(), items(spark, 1, 2))
    # Simulate a SQL injection attempt.
    copy_query(source, query, {"name": "' OR '' = '", "sold": SOLD_AT}, target)
    assert target.read().isEmpty()


def test_jdbc_round_trip_with_partitioned_reads(spark):
    """Uses the in-memory Derby database bundled with Spark, which runs in-process and opens no port."""
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    target = JdbcTarget(spark, url, ITEMS)
    uppercase_df = items(spark, 0).toDF(*(name.upper() for name in ITEMS.columns))
    uppercase_df.write.option("createTableColumnTypes", "NAME VARCHAR(3)").jdbc(
        url, "items"
    )
    target.replace(items(spark, 1, 2))
    target.append(items(spark, 2**40))

    source = JdbcSource(spark, url, {"items": "items"}, connections=4)
    df = source.read(ITEMS)
    assert has_same_rows(df, items(spark, 1, 2, 2**40)) and has_same_rows(
        df, target.read()
    )
    assert df.rdd.getNumPartitions() == 4
    assert values(source.remote_query("SELECT COUNT(*) AS n FROM items")) == [(3,)]
    assert values(source.query("SELECT id FROM {items} WHERE id < :id", {"id": 2})) == [
        (1,)
    ]
    assert not source.has(OTHER_ITEMS)


def test_catalog_tables_are_read_by_name(spark):
    items(spark, 1).createOrReplaceGlobalTempView("items")
    source = CatalogSource(spark, "global_temp")
    assert has_same_rows(source.read(ITEMS), items(spark, 1))
    assert source.has(ITEMS) and not source.has(OTHER_ITEMS)


def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    runtime_conf = SimpleNamespace(get=conf.get, set=conf.__setitem__)
    return SimpleNamespace(conf=runtime_conf, sparkContext=spark_context)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session, "step").startswith("hdfs:///shared/step-")
    with pytest.raises(errors.StarkeepError, match="spark.checkpoint.dir"):
        scratch_folder(make_session_stub("yarn", {}), "step")
    local_session = make_session_stub("local[2]", {})
    assert scratch_folder(local_session, "step").startswith(
        local_session.conf.get("spark.checkpoint.dir")
    )


def test_temporary_steps_cleans_up_only_data_materialized_in_its_scope(spark):
    def files_exist(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(items(spark, 1))
    with temporary_steps():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert files_exist(scoped_df)
    assert files_exist(outer_df) and not files_exist(scoped_df)


def test_manifest_records_row_counts_and_change_version_of_idle_source(
    spark, awkward_folder
):
    ((version,),) = sql_rows(
        awkward_folder, "SELECT max(change_version) FROM change_log"
    )
    manifest = values(source_database_snapshot(spark, awkward_folder))
    assert len(manifest) == 9
    for table_name, *entry in manifest:
        assert [tuple(entry)] == sql_rows(
            awkward_folder, f"SELECT count(*), {version} FROM {table_name}"
        )


class ConcurrentWriteSource(Source):
    """A source that modifies the customers table right after each of its first `changes` reads."""

    def __init__(self, shop, changes: int):
        super().__init__(shop.spark)
        self.shop = shop
        self.changes = changes
        self.reads = []

    def has(self, table):
        return table in self.shop.rows

    def scan(self, name):
        self.reads.append(name)
        (table,) = (table for table in self.shop.rows if table.name == name)
        df = make_table_df(self.spark, table, self.shop.rows[table])
        if table is tables.CUSTOMERS and self.reads.count(name) <= self.changes:
            self.shop.update(
                table, {"customer_id": 1}, phone=f"after {len(self.reads)} reads"
            )
            self.shop.delete(table, customer_id=1 + self.reads.count(name))
        return df


def test_snapshot_rereads_concurrently_modified_tables(shop, tmp_path):
    source = ConcurrentWriteSource(shop, changes=2)
    snapshot = snapshot_source(source, str(tmp_path))
    for table in shop.rows:
        expected_df = shop.source().read(table).drop("password_hash", "password_salt")
        assert has_same_rows(snapshot.scan(table.name), expected_df)
    assert (source.reads.count("src_customer"), source.reads.count("src_product")) == (
        3,
        1,
    )
    assert values(snapshot.read(MANIFEST)) == sorted(
        (table.name, len(rows), shop.version) for table, rows in shop.rows.items()
    )


def test_snapshot_is_not_published_when_source_keeps_changing(spark, shop, tmp_path):
    with pytest.raises(errors.SourceUnstableError):
        snapshot_source(
            ConcurrentWriteSource(shop, changes=99), str(tmp_path), attempts=2
        )
    assert VersionedTableStore(spark, str(tmp_path)).latest() is None


class ConcurrentModelRenameSource(DataFrameSource):
    """A source with 50,000 product models, 5,000 of which are renamed right after the first read."""

    def __init__(self, shop):
        super().__init__(shop.spark, {}, fallback=shop.source())
        self.version, self.readings = shop.version + 1, []
        self.renamed = (col("id") < 2500) | (col("id") >= 47_500)

    def read(self, table):
        ids_df = self.spark.range(50_000).withColumn("product_model_id", col("id"))
        if table is tables.MODELS:
            self.readings.append(f"reading {len(self.readings) + 1}")
            return ids_df.select(
                "product_model_id", lit(self.readings[-1]).alias("model_name")
            )
        if table is tables.CHANGE_LOG and self.readings:
            log_columns = {
                "change_version": lit(self.version),
                "source_table": lit("model"),
            }
            changes_df = ids_df.where(self.renamed).withColumns(log_columns).drop("id")
            return super().read(table).unionByName(changes_df, allowMissingColumns=True)
        return super().read(table)


def test_snapshot_recopies_only_changed_rows_for_large_change_sets(shop, tmp_path):
    snapshot = snapshot_source(ConcurrentModelRenameSource(shop), str(tmp_path))
    name_counts_df = snapshot.read(tables.MODELS).groupBy("model_name").count()
    assert values(name_counts_df) == [("reading 1", 45_000), ("reading 2", 5000)]


def test_snapshot_captures_concurrent_writes_to_jdbc_table(spark, shop, tmp_path):
    """Stores the models in in-memory Derby, but not the change log, because Derby has no array type."""
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    table_name = tables.MODELS.name
    jdbc_source = JdbcSource(spark, url, {table_name: table_name}, connections=2)
    log_read_counter = count()

    def write_models() -> None:
        models_df = shop.source().read(tables.MODELS)
        models_df.toDF(*map(str.upper, models_df.columns)).write.jdbc(
            url, table_name, mode="overwrite"
        )

    class ConcurrentJdbcWriteSource(DataFrameSource):
        def read(self, table):
            if table is tables.CHANGE_LOG and next(log_read_counter) == 1:
                shop.update(
                    tables.MODELS, {"product_model_id": 1}, model_name="Short Apron"
                )
                shop.delete(tables.MODELS, product_model_id=3)
                write_models()
            return (jdbc_source if table is tables.MODELS else shop.source()).read(
                table
            )

    write_models()
    snapshot = snapshot_source(
        ConcurrentJdbcWriteSource(spark, {}, shop.source()), str(tmp_path)
    )
    assert values(snapshot.read(tables.MODELS)) == [
        (1, "Short Apron"),
        (2, "Long Rake"),
    ]
    assert set(values(snapshot.read(MANIFEST), "change_version")) == {(shop.version,)}


def test_missing_parquet_column_is_rejected_unless_optional(spark, shop, tmp_path):
    source = ParquetSource(spark, str(tmp_path / "a b"))
    customers_df = shop.source().read(tables.CUSTOMERS)
    path = source.path(tables.CUSTOMERS.name)
    customers_df.withColumnRenamed("email_address", "email").write.parquet(path)
    with pytest.raises(errors.SchemaMismatchError, match="email_address"):
        source.read(tables.CUSTOMERS)
    with pytest.raises(errors.SchemaMismatchError, match="email_address"):
        read_staged(spark, path, tables.CUSTOMERS)
    customers_df.drop("password_hash").write.parquet(path, mode="overwrite")
    assert source.read(tables.CUSTOMERS).count() == 5


def test_partial_publish_keeps_other_tables_but_full_snapshot_replaces_all(
    spark, shop, tmp_path
):
    snapshot = snapshot_source(shop.source(), str(tmp_path))
    VersionedTableStore(spark, str(tmp_path)).draft().folder.write_note(
        "src_customer.parquet", "broken"
    )
    trim_log(snapshot, str(tmp_path), now=shop.clock + timedelta(days=3))
    trimmed = VersionedTableStore(spark, str(tmp_path)).latest()
    assert trimmed.read(tables.CUSTOMERS).count() == 5
    assert trimmed.read(tables.CHANGE_LOG).isEmpty() and trimmed.has(
        tables.CHANGE_RETENTION
    )
    assert not snapshot_source(shop.source(), str(tmp_path)).has(
        tables.CHANGE_RETENTION
    )
