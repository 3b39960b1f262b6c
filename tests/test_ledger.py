"""Test the difference ledger when raw points are only available for the current batch of runs."""

import pyarrow.parquet as pq

from rampline.streaming.differences import DifferenceLedger
from tests.support.tables import (
    DAY,
    add_file,
    make_arrow_table,
    panel_point,
    rows,
    run,
    write_tables,
)
from tests.test_judging import LOWER_IS_BETTER, make_points_with_median

ENTRY_COLUMNS = (
    "first_run_id label runs control_value latest_value retests resolved_run_id".split()
)


def take_in(
    spark, folder, medians: dict[int, float | None], baselines=()
) -> DifferenceLedger:
    """Ingest one run per day in ``medians``, overwriting the raw points of earlier batches."""
    source = folder / "in"
    if not source.exists():
        documents = [
            {"doc_no": n, **document} for n, document in enumerate(LOWER_IS_BETTER)
        ]
        write_tables(source, rule_documents=documents)
    runs = [
        run(f"d{d}", d * DAY, d * DAY + 60, is_baseline=d in baselines) for d in medians
    ]
    points = [
        panel_point(day * DAY + second, value)
        for day, median in medians.items()
        for second, value in enumerate(
            make_points_with_median(median) if median else []
        )
    ]
    add_file(source, "test_runs", runs)
    pq.write_table(
        make_arrow_table("panel_points", points), source / "panel_points.parquet"
    )
    job = DifferenceLedger(spark, str(source), str(folder / "out"))
    job.catch_up()
    return job


def test_open_regression_persists_after_raw_points_and_baseline_expire(spark, tmp_path):
    job = take_in(spark, tmp_path, {0: 100, 1: 200, 2: 210}, baselines=[0, 1, 2])
    assert rows(job.result(), *ENTRY_COLUMNS) == [
        ("d1", "regression", 1, 100, 210, 1, None)
    ]
    assert rows(job.differences.read(), "control.n", "control.iqr") == [(5, 10)]

    job = take_in(spark, tmp_path, {3: None, 4: 190, 5: 105, 6: 200})
    assert rows(job.result(), *ENTRY_COLUMNS) == [
        ("d1", "regression", 1, 100, 105, 4, "d5")
    ]
    assert rows(job.retests.read(), "run_id", "label", "latest_value") == [
        ("d2", "regression", 210),
        ("d3", "incomparable", 210),
        ("d4", "regression", 190),
        ("d5", "no_difference", 105),
    ]


def test_out_of_order_run_splits_regression_streak_and_resolves_it_earlier(
    spark, tmp_path
):
    job = take_in(
        spark, tmp_path, {0: 100, 1: 200, 2: 220, 4: 300, 5: 100}, baselines=[0]
    )
    assert rows(job.result(), *ENTRY_COLUMNS) == [
        ("d1", "regression", 3, 100, 100, 3, "d5")
    ]
    assert rows(take_in(spark, tmp_path, {3: 101}).result(), *ENTRY_COLUMNS) == [
        ("d1", "regression", 2, 100, 101, 2, "d3"),
        ("d4", "regression", 1, 100, 100, 1, "d5"),
    ]
