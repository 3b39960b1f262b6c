"""Tests for the CLI, session configuration and scratch folders."""

from types import SimpleNamespace

import pytest

from rampline.cli import EXIT_GATE_FAILED, main
from rampline.jobs import BATCH_JOBS
from rampline.scratch import resolve_output_folder, get_shared_root
from rampline.session import (
    DEFAULT_SETTINGS,
    STREAM_SETTINGS,
    apply_defaults,
    create_stream_session,
)
from tests.support.tables import HOUR, at, request, rows, run, write_tables


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("in"),
        test_runs=[
            run("good", 0, 60, tags=["gatling"]),
            run("bad", HOUR, 2 * HOUR, tags=["gatling"]),
        ],
        load_requests=[request(1, 100), request(HOUR + 1, 5000)],
    )


@pytest.mark.parametrize(
    ("run_id", "code"),
    [("good", 0), ("bad", EXIT_GATE_FAILED), ("?", EXIT_GATE_FAILED)],
)
def test_strict_gate_sets_exit_code(source, tmp_path, run_id, code):
    path_args = ["--input", source, "--output", f"{tmp_path}/out"]
    assert main(["load_test_gate", *path_args, "--run", run_id, "--strict"]) == code


def test_panel_filters_by_system_and_time_range(spark, tmp_path):
    records = [
        request(second, 1, system_under_test=system)
        for second in (-1, 0, HOUR)
        for system in ("shop", "other", None)
    ]
    path_args = [
        "--input",
        write_tables(tmp_path, load_requests=records),
        "--save",
        f"{tmp_path}/out",
    ]
    time_args = ["--since", "2025-04-07", "--until", "2025-04-07T03:00+02:00"]
    assert (
        main(["cumulative_throughput", *path_args, "--system", "shop", *time_args]) == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(saved_df, "system_under_test", "bucket_ts") == [
        ("", at(0)),
        ("shop", at(0)),
    ]


def test_follow_processes_stream_until_caught_up(spark, source, tmp_path):
    assert (
        main(["follow", "throughput", "--input", source, "--output", str(tmp_path)])
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/throughput/counts"), "total") == [(1,)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(BATCH_JOBS) <= set(capsys.readouterr().out.split())


def test_defaults_do_not_override_session_settings(spark):
    session, (custom_key, default_key, *_) = spark.newSession(), DEFAULT_SETTINGS
    session.conf.set(custom_key, "8m")
    apply_defaults(session)
    assert (session.conf.get(custom_key), session.conf.get(default_key)) == (
        "8m",
        DEFAULT_SETTINGS[default_key],
    )


@pytest.mark.parametrize("megabytes", [1, 65])
def test_stream_session_inherits_settings_and_uses_one_state_store(
    spark, tmp_path, megabytes
):
    with open(tmp_path / "backlog", "wb") as sparse_file:
        sparse_file.truncate(megabytes * 2**20)
    session = spark.newSession()
    overrides = {"spark.sql.files.maxPartitionBytes": "8m"}
    session.conf.set(*overrides, "8m")
    stream_session = create_stream_session(session, str(tmp_path))
    expected = STREAM_SETTINGS | overrides
    assert {key: stream_session.conf.get(key) for key in expected} == expected


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(get_shared_root(spark))


def test_cluster_requires_explicit_shared_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
