"""Incrementally update the ledger of differences with new runs, without reprocessing earlier ones.

Each entry represents one streak. It is keyed by the run in which it opened and stores a snapshot of
the control statistics and settings needed for retests. All of its counts are based on positions in
the run history, so an entry can be rolled back to any earlier run. This supports out-of-order runs
and makes updates idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    last,
    max_by,
    struct,
)

from rampline.keys import HISTORY_KEYS, PANEL_SERIES_KEYS
from rampline.operators.frames import alias_columns, union_by_name
from rampline.operators.ordered import group_consecutive_positions, lowest
from rampline.operators.regressions import (
    FROZEN,
    STREAK,
    changed_results,
    numbered_runs,
    retest,
)
from rampline.scratch import materialize

MEASURE_COLUMNS = ("control_value", "opening_value", "latest_value", "retests")

_POSITION_COLUMNS = [*HISTORY_KEYS, *PANEL_SERIES_KEYS, "label", "last_run_no"]
_ENTRY_COLUMNS = ["run_no", "run_id", *MEASURE_COLUMNS, "resolved_run_id", *FROZEN]


class LedgerUpdate(NamedTuple):
    """New or potentially changed ledger entries, and the retests from the processed runs."""

    entries: DataFrame
    retests: DataFrame


def get_affected_histories(runs: DataFrame, changed_runs: DataFrame) -> DataFrame:
    """Return ``numbered_runs`` for the histories that contain ``changed_runs``.

    ``from_no`` is the number of the earliest changed run in each history.
    """
    sort_key = struct("start_ts", "run_id")
    history_keys = list(HISTORY_KEYS)
    affected = runs.join(
        changed_runs.groupBy(*history_keys).agg(F.min(sort_key).alias("first")),
        history_keys,
    )
    from_no = (count_if(sort_key < col("first")) + 1).alias("from_no")
    return numbered_runs(affected).join(
        affected.groupBy(*history_keys).agg(from_no), history_keys
    )


def _roll_back_entries(
    ledger: DataFrame, last_retests: DataFrame, histories: DataFrame
) -> DataFrame:
    """Restore entries to their state just before ``from_no``, keeping open or unbroken streaks."""
    return (
        ledger.join(histories, "run_id")
        .selectExpr(
            "*",
            "run_no + runs >= from_no AS is_unbroken",
            "resolved_run_id IS NULL OR run_no + retests >= from_no AS is_open",
        )
        .where("run_no < from_no AND (is_unbroken OR is_open)")
        .join(
            last_retests.selectExpr(
                "first_run_id AS run_id", *PANEL_SERIES_KEYS, "latest_value AS was"
            ),
            ["run_id", *PANEL_SERIES_KEYS],
            "left",
        )
        .withColumns(
            {
                "retests": expr("least(retests, from_no - 1 - run_no)"),
                "resolved_run_id": expr("if(is_open, NULL, resolved_run_id)"),
                "latest_value": expr(
                    "if(is_open, coalesce(was, opening_value), latest_value)"
                ),
            }
        )
    )


def _merge_new_streaks(prior_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Group new changes into streaks and merge them with the prior entries.

    An unbroken entry is treated as a change at ``from_no - 1``, so its streak can be extended.
    """
    new_entries = changes.selectExpr(
        "*",
        "test_value AS opening_value",
        "test_value AS latest_value",
        "0L AS retests",
    )
    candidates = union_by_name(
        prior_entries.where("is_unbroken").withColumn("position", col("from_no") - 1),
        new_entries.withColumn("position", col("run_no")),
    )
    earliest = lowest(struct(*_ENTRY_COLUMNS))
    streaks = group_consecutive_positions(
        candidates, _POSITION_COLUMNS, col("position"), entry=earliest
    )
    return union_by_name(
        streaks.selectExpr(
            *_POSITION_COLUMNS, "entry.*", "last_position - entry.run_no + 1 AS runs"
        ),
        prior_entries.where("NOT is_unbroken").select(
            *_POSITION_COLUMNS, *_ENTRY_COLUMNS, "runs"
        ),
    )


def update_ledger(
    ledger: DataFrame,
    last_retests: DataFrame,
    differences: DataFrame,
    histories: DataFrame,
) -> LedgerUpdate:
    """Process the runs in ``histories`` (see ``get_affected_histories``) from each ``from_no`` onward.

    ``differences`` is the ``label_differences`` output for those runs, and ``last_retests`` holds
    the retests from the run immediately before them. Each retest records its entry's
    ``latest_value`` after that run. Both ``differences`` and ``histories`` should be materialized.
    """
    prior_entries = _roll_back_entries(ledger, last_retests, histories)
    entries = materialize(
        _merge_new_streaks(prior_entries, changed_results(differences, histories))
    )
    unresolved = (
        entries.where("resolved_run_id IS NULL")
        .withColumnsRenamed({"run_id": "first_run_id", "label": "first_label"})
        .withColumn("run_no", expr("run_no + retests"))
    )
    last_test_value = last("test_value", True).over(
        Window.partitionBy(*STREAK).orderBy("run_no")
    )
    retests = retest(unresolved, differences, histories, keep=["latest_value"])
    retests = retests.withColumn(
        "latest_value", coalesce(last_test_value, "latest_value")
    )
    outcomes = retests.groupBy(
        col("first_run_id").alias("run_id"), *PANEL_SERIES_KEYS
    ).agg(
        *alias_columns(
            added=count("*"),
            newest_value=max_by("latest_value", "run_no"),
            resolved_by=expr("max(if(status = 'resolved', run_id, NULL))"),
        )
    )
    updated = entries.join(
        outcomes, ["run_id", *PANEL_SERIES_KEYS], "left"
    ).withColumns(
        {
            "retests": expr("retests + coalesce(added, 0)"),
            "latest_value": coalesce("newest_value", "latest_value"),
            "resolved_run_id": coalesce("resolved_run_id", "resolved_by"),
        }
    )
    status = expr("if(resolved_run_id IS NULL, 'open', 'resolved')")
    return LedgerUpdate(updated.withColumn("status", status), retests)
