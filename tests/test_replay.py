"""Replayed requests against a sequential replay in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from kilotrack import schemas
from kilotrack.operators import changes, replay, source_days
from kilotrack.plans import replay as jobs
from tests import brute
from tests.conftest import data_dir

TABLES = ["weight_entries", "entry_requests", "sync_requests", "fit_payloads", "map_payloads"]


def same_instant(at):
    return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at is not None else None


def as_history(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.version):
        out.setdefault((r.user_id, r.entry_date), []).append([r.weight, r.set_by, r.request_id, same_instant(r.valid_from), same_instant(r.valid_to)])
        assert r.version == len(out[r.user_id, r.entry_date])
    return out


def plain_history(history):
    return {k: [[w, by, i, same_instant(a), same_instant(b)] for w, by, i, a, b in v] for k, v in history.items() if v}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_jobs_match_a_sequential_replay(spark, name):
    d = data_dir(name)
    table, history = brute.replay(*(brute.load(d, t) for t in TABLES))
    assert {(r.user_id, r.entry_date): r.weight for r in jobs.replay_requests(spark, d).collect()} == table
    assert as_history(jobs.entry_history(spark, d).collect()) == plain_history(history)


def made_up(seed):
    """Few users, days and instants, so that requests, syncs and fetches often meet; all values are made up for the test."""
    rng = random.Random(seed)
    at = lambda: dt.datetime(2026, 5, 1 + rng.randrange(3), rng.randrange(4), 0, tzinfo=dt.timezone.utc)
    day = lambda: dt.date(2026, 4, 1 + rng.randrange(4))
    user = lambda: rng.choice("abc")
    stored = {(user(), day()): float(rng.randint(50, 59)) for _ in range(5)}
    point = lambda: {"endTimeNanos": str((day() - brute.EPOCH).days * 86_400 * 10**9 + rng.randrange(9)), "value": [{"fpVal": rng.choice([None, 60.0, 61.5, 62.25])}]}
    requests = [(i, user(), rng.choice(["insert", "update", "delete", "delete"]), str(day()), float(rng.randint(70, 79)), at()) for i in range(40)]
    return {
        "weight_entries": [(*k, w) for k, w in stored.items()],
        "entry_requests": requests + requests[:5],
        "sync_requests": [(i, user(), rng.choice(["gfit", "mfp", "mfp", "GFIT", None]), at()) for i in range(30)],
        "fit_payloads": [(i, user(), at(), "0-1", json.dumps({"point": [point() for _ in range(rng.randrange(4))]})) for i in range(25)],
        "map_payloads": [(i, user(), at(), json.dumps({str(day()): rng.choice([80.0, 81.5, None]) for _ in range(2)})) for i in range(15)],
    }


@pytest.mark.parametrize("seed", range(3))
def test_crowded_days_match_a_sequential_replay(spark, seed):
    rows = made_up(seed)
    frames = [spark.createDataFrame(rows[t], schemas.TABLES[t]) for t in TABLES]
    plain = [[dict(zip(schemas.TABLES[t].fieldNames(), r, strict=True)) for r in rows[t]] for t in TABLES]
    stored, requests, syncs, fits, maps = frames
    events = replay.replay_events(stored, changes.validate_entries(requests).kept, syncs, source_days.readings(fits, maps)).cache()
    history = replay.entry_history(events).cache()
    assert as_history(history.collect()) == plain_history(brute.replay(*plain)[1])
    # Each report is what a whole replay up to its own instant would give.
    asked = [(i, "abcd"[i % 4], None, None, None, None, dt.datetime(2026, 5, 1 + i % 3, i % 5, tzinfo=dt.timezone.utc)) for i in range(8)]
    shown = replay.reports_as_shown(history, spark.createDataFrame(asked, schemas.REPORT_REQUESTS)).collect()
    for request in asked:
        then = [(*k, w) for k, w in brute.replay(*plain, until=request[-1])[0].items()]
        own = [(w, a) for w, a, *_ in brute.weekly_report([(day, w) for user, day, w in then if user == request[1]], "lose", None)]
        assert sorted((r.week_start, r.avg_weight) for r in shown if r.request_id == request[0]) == own
