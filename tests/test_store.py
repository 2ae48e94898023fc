"""Tests for atomic table publishing, keyed upserts and recovery from failed writes."""

from functools import partial
from pathlib import Path

import pytest

from shorecount.errors import SetupError
from shorecount.sources import keyed, store
from shorecount.sources.keyed import KeyedTable
from tests.support import assert_same_rows, table

SCHEMA = "k string, v double"


def make_failing_df(df):
    return df.repartition(2).selectExpr("k", "double(raise_error('stopped')) AS v")


def get_input_versions(df):
    return {Path(file).parts[-3] for file in df.inputFiles()}


def test_publish_replaces_table(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read_published(spark, path)
    store.publish(table(spark, SCHEMA, [("a", 1)]), path)
    store.publish(table(spark, SCHEMA, [("b", 2)]), path)
    assert_same_rows(store.read_published(spark, path), [("b", 2)])
    store.publish(table(spark, SCHEMA, []), path)
    assert_same_rows(store.read_published(spark, path), [])


def test_failed_and_rejected_writes_preserve_previous_version(spark, tmp_path):
    def fail_validation(df):
        raise ValueError("refused")

    path = str(tmp_path)
    df = table(spark, SCHEMA, [("b", 2)])
    (tmp_path / "notes.txt").write_text("not ours")
    store.publish(table(spark, SCHEMA, [("a", 1)]), path)
    with pytest.raises(Exception, match="stopped"):
        store.publish(make_failing_df(df), path)
    with pytest.raises(ValueError, match="refused"):
        store.publish(df, path, check=fail_validation)
    assert_same_rows(store.read_published(spark, path), [("a", 1)])
    store.publish(df, path)
    assert_same_rows(store.read_published(spark, path), df)
    assert (tmp_path / "notes.txt").exists()


def test_csv_preserves_leading_zeros_nulls_precision_and_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(f"{n:05d}", None if n % 7 == 0 else n / 3) for n in range(200, 0, -1)]
    published_df = store.publish_csv(
        table(spark, SCHEMA, rows), str(tmp_path), order=["k"]
    )
    assert sorted(map(tuple, published_df.collect())) == rows[::-1]

    version_dir = store.get_latest_version(spark, str(tmp_path))
    files = [
        file.read_text().splitlines()
        for file in sorted(Path(version_dir).glob("*.csv"))
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {"k,v"}
    lines = [line for lines in files for line in lines[1:]]
    assert lines == sorted(lines) and lines[6] == "00007,NA"


def test_keyed_table_matches_dict_across_upserts_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_changes=2)
    assert not keyed_table.exists()
    assert_same_rows(keyed_table.read(), [])
    expected = {}
    for update in [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {},
        {"a": 5, "d": 5},
    ]:
        keyed_table.upsert(table(spark, SCHEMA, update.items()))
        expected |= update
        assert_same_rows(keyed_table.read(), list(expected.items()))
    assert get_input_versions(keyed_table.read()) == {
        "00000004-full",
        "00000006-changes",
    }
    with pytest.raises(ValueError, match="KeyedTable"):
        store.read_published(spark, keyed_table.path)


@pytest.mark.parametrize("most", [0, 9])
def test_groups_are_fully_replaced_and_broadcast_only_within_threshold(
    spark, tmp_path, settings, final_plan, monkeypatch, most
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        keyed, "broadcast_if_few", partial(keyed.broadcast_if_few, most=most)
    )
    schema = f"g string, {SCHEMA}"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["k"], written_by=["g"])
    keys_by_group = {"x": "ab", "y": "c", "z": "d", None: "e"}
    for value, groups in enumerate([keys_by_group, ["x", None], [], ["x", "y"]]):
        keyed_table.upsert(
            table(
                spark, schema, [(g, k, value) for g in groups for k in keys_by_group[g]]
            )
        )
    result_df = KeyedTable.found_at(spark, keyed_table.path).read()
    assert_same_rows(
        result_df.drop("g"), [("a", 3), ("b", 3), ("c", 3), ("d", 0), ("e", 1)]
    )
    assert ("Broadcast" in final_plan(result_df)) == bool(most)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    df = table(spark, SCHEMA, [("a", 1)])
    keyed_table.upsert(df)
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(make_failing_df(df))
    assert_same_rows(keyed_table.read(), df)


def test_buckets_are_read_and_compacted_independently(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], bucket_by=["k"], max_changes=1
    )
    initial_rows = [(str(n), 0) for n in range(30)]
    keyed_table.upsert(table(spark, SCHEMA, initial_rows))
    changes_df = keyed_table.upsert(table(spark, SCHEMA, [("0", 1)]))
    assert_same_rows(
        KeyedTable.found_at(spark, keyed_table.path).read(),
        [("0", 1), *initial_rows[1:]],
    )
    assert get_input_versions(keyed_table.read()) == {
        "00000001-full",
        "00000003-changes",
    }
    pruned_df = keyed_table.read(near=changes_df)
    assert (
        get_input_versions(pruned_df) == {"00000003-changes"} and pruned_df.count() < 20
    )


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], bucket_by=["left(k, 1)"]
    )
    keyed_table.upsert(
        spark.range(0, 60_000, 1, 8).selectExpr("'a' || id AS k", "double(id) AS v")
    )
    bucket_df = keyed_table.read(near=table(spark, SCHEMA, [("a", 0)]))
    assert len({Path(file).parent for file in bucket_df.inputFiles()}) == 1
    rows_per_task = (
        bucket_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(bucket_df.inputFiles()) >= 4
        and sum(count for _, count in rows_per_task) == 60_000
    )
    assert max(count for _, count in rows_per_task) <= 30_000


def test_range_partitioning_splits_skewed_bucket_and_limits_file_count(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], bucket_by=["left(k, 1)"]
    )
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 'a', '') || id AS k", "double(id) AS v"
    )
    keyed_table.upsert(keyed_table.in_key_ranges(df), placed=True)
    rows_per_file = keyed_table.read().groupBy("_metadata.file_path").count().collect()
    assert (
        len(rows_per_file) <= 10 and max(count for _, count in rows_per_file) <= 15_000
    )
    assert_same_rows(keyed_table.read(), df)


def test_upsert_into_unbucketed_published_table_raises(spark, tmp_path):
    published_df = store.publish(table(spark, SCHEMA, [("a", 1)]), str(tmp_path))
    with pytest.raises(SetupError, match="without buckets"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).upsert(published_df)
