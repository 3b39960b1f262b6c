"""Tests that writes are idempotent and modify only the affected day partitions."""

from datetime import date, timedelta
from pathlib import Path

from rampline.sources.inputs import read_table
from rampline.sources.retention import RetentionPolicy, TelemetryStore
from rampline.sources.storage import DayTable, RunTable
from tests.support.tables import DAY, HOUR, at, collect_dicts, frame, rows, run, sample

EVENTS_SCHEMA = "ts timestamp, name string, total int, failed int"
KEY_COLUMNS = ["ts", "name"]


def list_partition_files(table_path: str | Path, day: int) -> set[str]:
    return {
        file.name
        for file in Path(table_path).glob(f"day={at(day * DAY).date()}/*.parquet")
    }


def three_day_table(spark, tmp_path) -> DayTable:
    events = [
        (at(day * DAY + hour * HOUR), "a", 1, None)
        for day in range(3)
        for hour in (0, 12)
    ]
    return DayTable(spark, str(tmp_path)).replace_days(
        frame(spark, EVENTS_SCHEMA, events)
    )


def test_replace_days_overwrites_only_affected_partitions(spark, tmp_path):
    table = three_day_table(spark, tmp_path)
    original_files = list_partition_files(tmp_path, 0)
    table.replace_days(frame(spark, EVENTS_SCHEMA, [(at(DAY + 5), "b", 2, None)]))
    assert [name for _, name in rows(table.read(), *KEY_COLUMNS)] == [
        "a",
        "a",
        "b",
        "a",
        "a",
    ]
    assert list_partition_files(tmp_path, 0) == original_files


def test_read_period_prunes_partitions(spark, tmp_path):
    table = three_day_table(spark, tmp_path)
    # This invalid Parquet file fails the read unless its partition is pruned.
    (tmp_path / f"day={at(2 * DAY).date()}" / "broken.parquet").write_text(
        "made up for the test"
    )
    assert rows(table.read_period(at(HOUR), at(2 * DAY)), "ts") == [
        (at(hours * HOUR),) for hours in (12, 24, 36)
    ]


def test_replace_period_deletes_rows_missing_from_source(spark, tmp_path):
    table = three_day_table(spark, tmp_path)
    source_df = frame(
        spark,
        EVENTS_SCHEMA,
        [(at(13 * HOUR), "new", 1, None), (at(0), "outside", 1, None)],
    )
    table.replace_period(source_df, at(HOUR), at(2 * DAY + 1))
    assert rows(table.read(), *KEY_COLUMNS) == [
        (at(0), "a"),
        (at(13 * HOUR), "new"),
        (at(60 * HOUR), "a"),
    ]


def test_upsert_replaces_rows_and_merge_preserves_omitted_columns(spark, tmp_path):
    three_day_table(spark, tmp_path)
    table = DayTable(spark, str(tmp_path))
    original_files = list_partition_files(tmp_path, 1)
    failures_df = frame(
        spark,
        "ts timestamp, name string, failed int",
        [(at(0), "a", 5), (at(1), "b", 6)],
    )
    for _ in range(2):
        table.merge_fields(failures_df, KEY_COLUMNS)
        assert rows(table.read_period(at(0), at(2)), "name", "total", "failed") == [
            ("a", 1, 5),
            ("b", None, 6),
        ]
    table.upsert(frame(spark, EVENTS_SCHEMA, [(at(0), "a", 9, None)]), KEY_COLUMNS)
    assert rows(table.read())[0] == (at(0), "a", 9, None)
    assert (
        table.read().count() == 7
        and list_partition_files(tmp_path, 1) == original_files
    )


def test_read_table_supports_arbitrary_partition_columns(spark, tmp_path):
    samples_df = frame(spark, "metric_samples", [sample(0, 1.0)])
    samples_df.selectExpr("*", "7 AS shard").write.partitionBy(
        "shard", "metric"
    ).parquet(f"{tmp_path}/metric_samples.parquet")
    assert collect_dicts(
        read_table(spark, str(tmp_path), "metric_samples")
    ) == collect_dicts(samples_df)


def test_empty_table_reads_as_empty_dataframe_with_columns(spark, tmp_path):
    table = DayTable(spark, f"{tmp_path}/none").replace_days(
        frame(spark, EVENTS_SCHEMA, [])
    )
    assert (
        table.read().columns == ["ts", "name", "total", "failed"]
        and table.read().isEmpty()
    )


def test_replace_runs_handles_partition_changes_and_empty_results(spark, tmp_path):
    def replace_and_read(results: list[tuple], *runs: dict) -> list[tuple]:
        table.replace_runs(
            frame(spark, "run_id string, n int", results),
            frame(spark, "test_runs", runs),
        )
        return rows(table.read())

    table = RunTable(spark, str(tmp_path))
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    assert (
        replace_and_read(
            initial_rows, run("a", 0, 1), run("b", 5, 6), run("c", DAY, DAY + 1)
        )
        == initial_rows
    )
    assert replace_and_read([("a", 7), ("b", 0)], run("a", 0, 1)) == [
        ("a", 7),
        ("b", 3),
        ("c", 4),
    ]
    assert replace_and_read(
        [("b", 8)], run("b", 2 * DAY, None), run("c", DAY, None)
    ) == [("a", 7), ("b", 8)]
    assert rows(table.read_run("b", at(2 * DAY))) == [("b", 8)]


def test_retention_deletes_expired_partitions_and_rows_idempotently(spark, tmp_path):
    unrelated_dir = tmp_path / "events" / "day=2000-01-01"
    unrelated_dir.mkdir(parents=True)
    store = TelemetryStore(
        spark, str(tmp_path), {"events": RetentionPolicy(timedelta(days=1))}
    )
    events = [(at(hours * HOUR), "a", 1, None) for hours in (1, 24, 36, 50, 99)]
    store.load({"events": frame(spark, EVENTS_SCHEMA, events)})
    original_files = list_partition_files(f"{store.path}/events", 2)

    report_df = store.expire(at(60 * HOUR))
    assert rows(report_df, "day", "kept_rows", "removed_rows")[:3] == [
        (date(2025, 4, 7), 0, 1),
        (date(2025, 4, 8), 1, 1),
        (date(2025, 4, 9), 1, 0),
    ]
    assert rows(store.read("events")) == events[2:]
    assert list_partition_files(f"{store.path}/events", 0) == set()
    assert list_partition_files(f"{store.path}/events", 2) == original_files
    assert store.expire(at(60 * HOUR)).where("removed_rows > 0").isEmpty()
    assert unrelated_dir.exists()
