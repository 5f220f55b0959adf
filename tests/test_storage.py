"""Tests for shared storage and for upserts, deletes and compaction in versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from sproutline.session import settings_applied
from sproutline.sources.stored import VersionedTable
from sproutline.storage import ScratchDir, new_shared_path, get_shared_dir
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows

SCHEMA_DDL = "key string, value long"


@pytest.fixture
def pairs(cluster):
    return lambda *rows: make_dataframe(cluster, SCHEMA_DDL, rows)


def make_versioned_table(spark, table_dir, keys=("key",), **options) -> VersionedTable:
    return VersionedTable(
        spark, str(table_dir), StructType.fromDDL(SCHEMA_DDL), keys, **options
    )


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_shared_path(spark, "output")).parent == shared_dir
    initial_paths = set(shared_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("max_folders", [1, 2, 24])
def test_upserts_and_deletes_apply_to_all_rows_of_a_key(
    cluster, pairs, tmp_path, max_folders
):
    table = make_versioned_table(cluster, tmp_path, max_folders=max_folders)
    assert collect_sorted_rows(table.read()) == [] and table.superseded_folders() == []
    table.write(
        pairs(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4), ("e", 0), ("e", 0))
    )
    table.write(pairs(("a", 5), (None, 6)), remove=pairs(("a", 0), ("b", 0), ("c", 0)))
    table.write(pairs(("b", 7), ("b", 8)))
    table.write(pairs(("d", 9)), remove=pairs(("a", 0)))
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("b", 7),
        ("b", 8),
        ("d", 9),
        ("e", 0),
        ("e", 0),
    ]
    assert collect_sorted_rows(
        table.read(only=pairs(("a", 0), ("b", 0), ("b", 0)).select("key"))
    ) == [("b", 7), ("b", 8)]
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert [name[:10] for name in superseded] == (
        ["0000000000", "0000000001"] if max_folders <= 2 else []
    )


def test_key_lookup_returns_latest_rows_and_prunes_files(cluster, pairs, tmp_path):
    def make_key_value_df(ids_df, value):
        return ids_df.select(
            col("id").cast("string").alias("key"), lit(value).alias("value")
        )

    table = make_versioned_table(cluster, tmp_path)
    with settings_applied(cluster, {"spark.sql.files.maxPartitionBytes": "8k"}):
        table.write(make_key_value_df(cluster.range(30_000), 0))
        table.write(
            make_key_value_df(cluster.range(1, 30_000, 3), 1),
            remove=make_key_value_df(cluster.range(2, 30_000, 3), 0),
        )
    lookup_df = pairs(("9", 0), ("10", 0), ("11", 0))
    assert collect_sorted_rows(table.read(only=lookup_df)) == [("10", 1), ("9", 0)]
    assert (
        len(table.read(only=lookup_df).inputFiles())
        <= 6
        < len(table.read().inputFiles()) / 4
    )
    assert (
        table.read().count() == 20_000 and table.read(only=lookup_df.limit(0)).isEmpty()
    )
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "0000000000-from-0",
        "0000000001-from-1",
    ]


def test_compacts_small_deltas_without_rewriting_large_table(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path, max_folders=3)
    table.write(
        spark.range(100_000).select(
            col("id").cast("string").alias("key"), col("id").alias("value")
        )
    )
    for version in range(1, 6):
        table.write(
            make_dataframe(spark, SCHEMA_DDL, [("0", -version)]),
            remove=make_dataframe(spark, SCHEMA_DDL, [(str(version), None)]),
        )
    assert [
        int(folder.name.split("-")[-1]) for folder in sorted(tmp_path.iterdir())
    ] == [0, 1, 2, 1, 4, 1]
    assert collect_sorted_rows(table.read().filter("value < 7")) == [
        ("0", -5),
        ("6", 6),
    ]


def test_compaction_preserves_all_appended_rows(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path, keys=(), max_folders=2)
    for _ in range(5):
        table.write(make_dataframe(spark, SCHEMA_DDL, [("a", 1)]))
    assert collect_sorted_rows(table.read()) == [("a", 1)] * 5
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_replayed_version_reads_same_snapshot_and_writes_idempotently(
    cluster, pairs, tmp_path
):
    table = make_versioned_table(cluster, tmp_path, keys=())
    for version in (0, 1, 1):
        assert collect_sorted_rows(table.at(version).read()) == [("a", 0)] * version
        table.at(version).write(pairs(("a", version)))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_failed_write_leaves_table_unchanged(cluster, pairs, tmp_path):
    table = make_versioned_table(cluster, tmp_path)
    table.write(pairs(("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.write(
            pairs(("a", 2))
            .repartition(1)
            .withColumn("value", raise_error("disk on fire").cast("long"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(pairs(("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]
