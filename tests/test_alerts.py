"""Test alert state transitions and notifications against step-by-step simulations."""

import random

from rampline.functions.times import MINUTE
from rampline.operators import alerts
from rampline.panels.alert_rules import MetricRule, build_metric_episodes
from tests.support.tables import DAY, assert_same_multiset, at, frame, rows, sample


def test_state_transitions_with_pending_periods_spanning_evaluations_and_days(spark):
    rng = random.Random(8)
    evaluations = []
    expected = []
    for hold_s in (0, 30, 200, DAY):
        state, pending_since = "ok", None
        for tick in [day * DAY + 60 * n for day in range(12) for n in range(-6, 6)]:
            if rng.random() < 0.2:
                continue
            breached = rng.random() < 0.88
            evaluations.append((str(hold_s), at(tick), breached, hold_s * 10**6))
            if not breached:
                next_state = "ok"
            elif state == "ok":
                next_state, pending_since = "pending", tick
            else:
                next_state = "alerting" if tick - pending_since >= hold_s else state
            expected += (
                [(str(hold_s), at(tick), state, next_state)]
                if next_state != state
                else []
            )
            state = next_state
    df = frame(
        spark,
        "target string, tick_ts timestamp, breached boolean, hold_us bigint",
        evaluations,
    )
    transitions = alerts.get_state_transitions(df, ["target"])
    assert_same_multiset(
        rows(transitions, "target", "tick_ts", "old_state", "new_state"), expected
    )


def test_notifications_with_short_repeat_interval(spark):
    rng, expected = random.Random(9), []
    starts = [15 * rng.randint(-300, 300) for _ in range(60)]
    episodes = [(start, start + 15 * rng.choice([1, 4, 8, 30])) for start in starts]
    was_firing, last_notified = False, None
    for tick in range(-4500, 5000, 15):
        firing_count = sum(start <= tick < end for start, end in episodes)
        if firing_count and not was_firing:
            reason = "start"
        elif tick in starts:
            reason = "new_member"
        else:
            reason = "repeat" if firing_count and tick - last_notified >= 60 else None
        if reason:
            expected.append(
                (at(tick), at(tick + 1), reason, firing_count, starts.count(tick))
            )
            last_notified = tick
        was_firing = firing_count > 0
    records = [("a", at(start), at(end)) for start, end in episodes]
    df = frame(
        spark, "alert_name string, start_ts timestamp, end_ts timestamp", records
    )
    assert_same_multiset(
        rows(alerts.schedule_notifications(df, repeat=MINUTE).drop("alert_name")),
        expected,
    )


def test_custom_rules_can_share_a_metric(spark):
    rules = [
        MetricRule("busy", "queue", 5),
        MetricRule("full", "queue", 8, by=("pod",), severity="critical"),
    ]
    records = [sample(0, 9, "queue", pod="a"), sample(0, 3, "queue", pod="b")]
    records.append(sample(30, 0, "queue", pod="a"))
    episodes = build_metric_episodes(frame(spark, "metric_samples", records), rules)
    assert rows(
        episodes, "alert_name", "pod", "start_ts", "end_ts", "peak_value", "severity"
    ) == [
        ("busy", "", at(0), at(30), 6.0, "warning"),
        ("full", "a", at(0), at(30), 9.0, "critical"),
    ]
