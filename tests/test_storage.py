"""Tests for atomic and idempotent writes, and for checkpoint directory use and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from corate.storage import files, scratch
from corate.storage.tables import (
    MergeTable,
    PartitionedTable,
    ReplaceableTable,
    VersionedTable,
    hash_bucket,
    publish,
    read_published,
    make_sum_combiner,
)
from tests.support import assert_rows

COUNTS_SCHEMA = "key string, n bigint"


def inject_failure(df):
    """Return a DataFrame that raises an error when the row with key 'bad' is evaluated."""
    return df.repartition(4).withColumn(
        "n", expr("IF(key = 'bad', raise_error('lost'), n)")
    )


def test_failed_publish_preserves_previous_version(spark, table, tmp_path):
    publish(table(COUNTS_SCHEMA, [("a", 1)]), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        publish(
            inject_failure(table(COUNTS_SCHEMA, [("b", 2), ("bad", 3)])), str(tmp_path)
        )
    assert_rows(VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).read(), [("a", 1)])
    assert_rows(publish(table(COUNTS_SCHEMA, [("c", 4)]), str(tmp_path)), [("c", 4)])


def test_read_published_does_not_require_schema(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    for count in (1, 2):
        publish(table(COUNTS_SCHEMA, [("a", count)]), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [("a", 2)])


def test_publish_rejects_path_with_glob_characters(table, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        publish(table(COUNTS_SCHEMA, [("a", 1)]), f"{tmp_path}/run[1]")
    assert list(tmp_path.iterdir()) == []


def test_versioned_append_is_idempotent_and_supports_time_travel(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert_rows(versioned_table.read(), [])
    for version, key in [(1, "a"), (2, "b"), (2, "again"), (1, "again")]:
        versioned_table.append(table(COUNTS_SCHEMA, [(key, version)]), version)
    assert_rows(versioned_table.read(), [("a", 1), ("b", 2)])
    assert_rows(versioned_table.read(as_of=1), [("a", 1)])
    assert_rows(versioned_table.added_by(2), [("b", 2)])


def test_compaction_rewrites_files_and_preserves_data(spark, table, tmp_path):
    totals = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, make_sum_combiner("key"), compact_after=2
    )
    for step in range(4):
        totals.merge(table(COUNTS_SCHEMA, [("all", 1), (str(step), 1)]))
    assert [version.number for version in totals.live_versions()] == [2, 3]
    assert_rows(totals.current(), [("all", 4), *((str(step), 1) for step in range(4))])
    assert_rows(totals.current(as_of=1), [("all", 2), ("0", 1), ("1", 1)])


def test_single_key_merge_and_lookup_avoid_full_rewrite_and_scan(
    spark, table, tmp_path
):
    totals = MergeTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        make_sum_combiner("key"),
        2,
        hash_bucket("key"),
    )
    totals.replace(spark.range(20_000).selectExpr("string(id) AS key", "1L AS n"))
    update_df = table(COUNTS_SCHEMA, [("7", 1)])
    for _ in range(2):
        totals.merge(update_df)
    assert (
        len(totals.live_versions()) == 3 and totals.read_near(update_df).count() < 1000
    )
    assert_rows(
        totals.combine(totals.read_near(update_df).filter("key = '7'")), [("7", 3)]
    )


@pytest.mark.parametrize("compact_after", [2, 16])
def test_replace_keys_matches_either_key_of_a_pair(
    spark, table, tmp_path, compact_after
):
    schema = "key string, key2 string, n bigint"
    pairs = ReplaceableTable(spark, str(tmp_path), schema, ["key"], second_key=["key2"])
    pairs.compact_after = compact_after
    pairs.replace_all(
        table(schema, [("a", "b", 0), ("b", "c", 0), ("c", "d", 0), ("d", "e", 0)])
    )
    pairs.replace_keys(table("key string", [("b",)]), table(schema, [("a", "b", 1)]))
    assert pairs.added_by(1).count() == 2
    pairs.replace_keys(table("key string", [("e",)]), table(schema, []))
    assert_rows(pairs.current(), [("a", "b", 1), ("c", "d", 0)])
    assert_rows(pairs.current(as_of=1), [("a", "b", 1), ("c", "d", 0), ("d", "e", 0)])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, table, tmp_path
):
    partitioned_table = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    partitioned_table.replace(table(COUNTS_SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    partitioned_table.replace_partitions(
        table(COUNTS_SCHEMA, [("a", 2), ("c", 2)]), ["a", "b"]
    )
    assert_rows(partitioned_table.read(), [("a", 2), ("c", 1)])


def test_output_directory_is_published_atomically(spark, tmp_path):
    with pytest.raises(RuntimeError), files.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/half", "x")
        raise RuntimeError
    assert list(tmp_path.iterdir()) == []
    with files.publishing(spark, f"{tmp_path}/out") as staging_dir:
        files.write_text(spark, f"{staging_dir}/whole", "é")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert files.read_text(spark, f"{tmp_path}/out/whole") == "é"


def test_publishing_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("x")
    with pytest.raises(FileExistsError), files.publishing(spark, str(tmp_path)):
        pass
    assert (tmp_path / "precious").exists()


def test_export_retains_only_last_successful_run(spark, table, tmp_path):
    def export(df):
        with files.exporting(spark, f"{tmp_path}/lists") as staging_dir:
            df.write.json(staging_dir)

    for count in (1, 2):
        export(table(COUNTS_SCHEMA, [("a", count)]))
    with pytest.raises(Exception, match="lost"):
        export(inject_failure(table(COUNTS_SCHEMA, [("b", 3), ("bad", 4)])))
    assert_rows(spark.read.json(f"{tmp_path}/lists"), [("a", 2)])
    with pytest.raises(FileExistsError), files.exporting(spark, str(tmp_path)):
        pass


def test_repeat_retains_only_the_checkpoint_backing_its_result(spark):
    result_df = scratch.repeat(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), 7, 2
    )
    checkpoint_dir = Path(
        result_df.inputFiles()[0].removeprefix("file://")
    ).parent.parent
    assert_rows(result_df, [(7,)])
    assert len(list(checkpoint_dir.iterdir())) == 1


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(checkpoint_dir)
    assert not inner_path.exists() and outer_df.count() == 3


def test_iterate_until_converged_retains_only_last_checkpoint(spark):
    result_df = scratch.iterate_until_converged(
        spark.range(1),
        step=lambda df: df.selectExpr("id + 1 AS id"),
        is_final=lambda df: df.first().id == 3,
    )
    checkpoint_dir = Path(
        result_df.inputFiles()[0].removeprefix("file://")
    ).parent.parent
    assert_rows(result_df, [(3,)])
    assert len(list(checkpoint_dir.iterdir())) == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
