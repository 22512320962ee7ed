"""Tests that table updates are atomic and rewrite only the affected partitions."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.changes import replace_by_key, upsert_latest
from tallyhouse.sinks.folders import materialize, get_shared_folder
from tallyhouse.sinks.layout import ByHash, ByPrefix, ByRange, ByTime, ByValue, Layout
from tallyhouse.sinks.merge import merge_by_key
from tests.builders import make_df, values

DAILY_LAYOUT = Layout(ByValue("day"))


def days(*rows):
    return make_df("day date, n int", *rows)


def test_readers_have_snapshot_isolation(stored):
    snapshot_df = stored("d").publish("t", days(("2025-01-01", 1)), DAILY_LAYOUT)
    stored("d").publish("t", days(("2025-01-02", 2)), DAILY_LAYOUT)
    assert values(snapshot_df, "n") == [1]
    assert values(stored("d").read("t"), "n") == [2]
    assert len(stored("d").superseded_folders()) == 1


def test_failed_update_leaves_all_tables_unchanged(stored):
    dataset = stored("d")
    dataset.publish("a", days(("2025-01-01", 1)))
    with pytest.raises(Exception, match="broken row"), dataset.update() as update:
        update.replace("a", days(("2025-01-01", 2)))
        update.note_progress("batch", 1)
        update.replace(
            "b",
            days(("2025-01-01", 3)).select(
                F.raise_error("broken row").cast("int").alias("n")
            ),
        )
    for reader in (dataset, stored("d")):
        assert (
            reader.tables,
            reader.progress("batch"),
            values(reader.read("a"), "n"),
        ) == (["a"], None, [1])


def test_concurrent_writer_is_rejected(stored):
    first_writer = stored("d")
    second_writer = stored("d")
    first_writer.publish("t", days(("2025-01-01", 1)))
    with pytest.raises(FileExistsError):
        second_writer.publish("t", days(("2025-01-01", 2)))
    assert values(stored("d").read("t"), "n") == [1]


def test_merge_does_not_rewrite_unaffected_partitions(stored):
    dataset = stored("d")
    dataset.publish(
        "t", days(("2025-01-01", 1), ("2025-01-02", 2), (None, 3)), DAILY_LAYOUT
    )
    original_files = dataset.read("t", ["2025-01-01"]).inputFiles()
    with dataset.update() as update:
        update.merge(
            "t",
            days(("2025-01-02", 20), (None, 30)),
            DAILY_LAYOUT,
            partial(replace_by_key, keys=["day"]),
        )
    assert values(dataset.read("t")) == [
        (None, 30),
        ("2025-01-01", 1),
        ("2025-01-02", 20),
    ]
    assert dataset.read("t", ["2025-01-01"]).inputFiles() == original_files


def test_merge_by_key_rewrites_only_changed_partitions_for_any_batch_size(
    spark, stored
):
    def merge_batch(key_range, version):
        batch_df = spark.range(*key_range, numPartitions=1).withColumn(
            "version", F.lit(version)
        )
        upsert = partial(upsert_latest, keys=["id"], order=["version"])
        before = dataset.partition_writes("t")
        with dataset.update() as update:
            merge_by_key(
                update,
                "t",
                batch_df,
                ["id"],
                Layout(ByPrefix("id", 3)),
                upsert,
                version=["version"],
            )
        written = {
            label
            for label, folders in dataset.partition_writes("t").items()
            if folders != before.get(label)
        }
        return dict(values(stored("d").read("t").groupBy("version").count())), written

    dataset = stored("d")
    merge_batch((0, 10_000), version=5)
    assert merge_batch((9_990, 10_010), version=7) == ({5: 9_990, 7: 20}, {"9_", "10_"})
    assert merge_batch((9_980, 10_005), version=6) == ({5: 9_980, 6: 10, 7: 20}, {"9_"})
    assert merge_batch((0, 20), version=4) == ({5: 9_980, 6: 10, 7: 20}, set())
    assert merge_batch((0, 2_000), version=8) == (
        {5: 7_980, 6: 10, 7: 20, 8: 2_000},
        {"_", "1_"},
    )


def test_date_range_read_prunes_partitions(stored):
    dataset = stored("d")
    rows = [
        ("2025-01-31", 1),
        ("2025-02-01", 2),
        ("2025-02-10", 3),
        ("2025-03-01", 4),
        (None, 5),
    ]
    dataset.publish("t", days(*rows), Layout(ByTime("day", "month")))
    day_df = dataset.read_days("t", "day", date(2025, 2, 10), date(2025, 2, 10))
    assert values(day_df, "n") == [3] and all(
        "day_month=2025-02" in file for file in day_df.inputFiles()
    )


def test_replacing_partition_with_empty_df_drops_it(stored):
    dataset = stored("d")
    dataset.publish("t", days(("2025-01-01", 1)), DAILY_LAYOUT)
    with dataset.update() as update:
        update.replace_partitions("t", days(), DAILY_LAYOUT, ["2025-01-01"])
    assert dataset.partitions("t") == set()
    assert (
        dataset.read("t").dtypes == [("day", "date"), ("n", "int")]
        and dataset.read("t").isEmpty()
    )


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(stored):
    dataset = stored("d")
    dataset.publish("t", make_df("n int", (1,)))
    with dataset.update() as update:
        update.append("t", make_df("n int, `odd.name` string", (2, "x")))
    assert values(dataset.read("t")) == [(1, None), (2, "x")]
    with pytest.raises(
        ValueError, match="cannot become string"
    ), dataset.update() as update:
        update.append("t", make_df("n string", ("3",)))
    with pytest.raises(
        ValueError, match="is partitioned as"
    ), dataset.update() as update:
        update.append("t", make_df("n int", (3,)), Layout(ByHash(("n",), 2)))


@pytest.mark.parametrize(
    ("partition", "labels"),
    [
        (ByTime("at", "hour"), {"2024-12-31T23", "2025-01-01T00", None}),
        (ByTime("at", "day"), {"2024-12-31", "2025-01-01", None}),
        (ByTime("at", "month"), {"2024-12", "2025-01", None}),
        (ByTime("at", "year"), {"2024", "2025", None}),
        (ByRange("n", -10, 20, 10), {"-10", "10", None}),
        (ByPrefix("code", 3), {"_", "a/_", None}),
        (ByValue("code"), {"007", "a/b=c", None}),
    ],
)
def test_partitioned_write_round_trips(stored, partition, labels):
    df = make_df(
        "n int, at timestamp, code string",
        (-1, "2024-12-31 23:59", "007"),
        (19, "2025-01-01", "a/b=c"),
        (20, None, None),
    )
    assert values(
        stored("d").publish("t", df, Layout(partition, cluster=("n",)))
    ) == values(df)
    assert stored("d").partitions("t") == labels


@pytest.mark.parametrize(
    "layout",
    [
        Layout(ByTime("missing", "day")),
        Layout(ByTime("n", "day")),
        Layout(ByTime("day", "hour")),
        Layout(ByTime("day", "week")),
        Layout(ByRange("day", 0, 10, 1)),
        Layout(ByRange("n", 0, 10, 0)),
        Layout(cluster=("missing",)),
    ],
)
def test_invalid_layout_is_rejected_before_writing(stored, settings, layout):
    with pytest.raises(ValueError):
        stored("d").publish("t", days(("2025-01-01", 1)), layout)
    assert not Path(settings.output_dir).exists()


def test_clustered_files_are_sorted(spark, stored):
    df = days(*(("2025-01-01", n) for n in (3, 1, 2)))
    (file,) = (
        stored("d")
        .publish("t", df, Layout(ByTime("day", "month"), cluster=("n",)))
        .inputFiles()
    )
    assert [row.n for row in spark.read.parquet(file).collect()] == [1, 2, 3]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
