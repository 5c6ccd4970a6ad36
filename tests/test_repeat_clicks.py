"""Repeat clicks against a plain walk through each shopper's clicks."""

import datetime as dt

import numpy as np
import pytest

from clickyield.operators.repeat_clicks import repeat_click_report, without_repeat_clicks

SCHEMA = "click_id long, user_id string, utm_source string, event_time timestamp_ntz"


def _made_up_clicks():
    """Shoppers invented for the test: a crawler that never pauses, busy and rare ones, ties in time, unknown ones."""
    rng = np.random.default_rng(5)
    start = dt.datetime(2026, 3, 28, 20)
    rows = [("crawler", "a", start + dt.timedelta(seconds=97 * i, microseconds=i)) for i in range(3000)]
    rows += [("steady", None, start + dt.timedelta(minutes=15 * i)) for i in range(400)]
    for _ in range(3000):
        time = start + dt.timedelta(minutes=int(rng.integers(6000)))
        rows.append(([None, "u1", "u2", f"v{rng.integers(300)}"][rng.integers(4)], [None, "a", "b"][rng.integers(3)], None if rng.random() < 0.02 else time))
    return [(i, *rows[j]) for i, j in enumerate(rng.permutation(len(rows)))]


def _walk(rows, seconds):
    """The ids of counted clicks."""
    latest, counted = {}, set()
    for i, user, source, time in sorted(rows, key=lambda r: (r[3] is not None, r[3] or 0, r[0])):
        if user is not None and time is not None:
            before = latest.get((user, source))
            if before is not None and (time - before).total_seconds() < seconds:
                continue
            latest[user, source] = time
        counted.add(i)
    return counted


@pytest.mark.parametrize("seconds", [1800, 7000])
def test_counted_clicks_match_a_plain_walk(spark, seconds):
    rows = _made_up_clicks()
    counted = _walk(rows, seconds)
    clicks = spark.createDataFrame(rows, SCHEMA)
    kept = without_repeat_clicks(clicks, seconds)
    assert kept.columns == clicks.columns and {r.click_id for r in kept.collect()} == counted
    want = {}
    for i, user, source, _ in rows:
        of = want.setdefault(source, [0, 0, 0, set()])
        of[0] += 1
        of[1 if i in counted else 2] += 1
        if i not in counted:
            of[3].add(user)
    got = {r[0]: tuple(r)[1:] for r in repeat_click_report(clicks, seconds).collect()}
    assert got == {s: (n, c, r, len(users)) for s, (n, c, r, users) in want.items()}
    assert all(r.repeat_clicks == 0 for r in repeat_click_report(kept, seconds).collect())


def test_the_window_ends_with_its_last_microsecond(spark):
    time = dt.datetime(2026, 3, 29, 1, 45)  # a night in which many zones skip an hour
    late = [dt.timedelta(0), dt.timedelta(minutes=30, microseconds=-1), dt.timedelta(minutes=30), dt.timedelta(minutes=60)]
    clicks = spark.createDataFrame([(i, "u", "a", time + d) for i, d in enumerate(late)], SCHEMA)
    assert sorted(r.click_id for r in without_repeat_clicks(clicks).collect()) == [0, 2, 3]


def test_no_clicks(spark):
    assert repeat_click_report(spark.createDataFrame([], SCHEMA)).count() == 0
