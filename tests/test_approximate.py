"""Approximate reports against exact counts computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cadence.plans import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listener_estimates_are_within_tolerance(spark, data_dir, folder):
    root = str(data_dir / folder)
    plays = queries.Inputs(spark, root).activity_log.where(
        "page = 'NextSong' AND userId <> ''").select("artist", "userId").collect()
    exact = defaultdict(set)
    for r in plays:
        exact[r.artist].add(r.userId)
    got = {r.artist: r.listeners for r in queries.approx_listeners_per_artist(spark, root).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for artist, users in exact.items():
        n, est = len(users), got[artist]
        if n <= 10:
            assert abs(est - n) <= 1, (artist, n, est)
        assert abs(est - n) <= 0.15 * n, (artist, n, est)
        within5 += abs(est - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_length_quantiles_are_observed_values_of_the_right_rank(spark, data_dir, folder):
    root = str(data_dir / folder)
    events = sorted(r.events for r in queries.session_summary(spark, root).collect())
    n = len(events)
    for row in queries.approx_session_length_quantiles(spark, root).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(events) if v == row.events_estimate]
        assert ranks, row
        assert min(abs(r - target) for r in ranks) <= 0.01 * n, row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_gaps_match_a_brute_force_model(spark, data_dir, folder):
    from cadence.plans import reports
    root = str(data_dir / folder)
    rows = queries.Inputs(spark, root).activity_log.where("userId <> ''").select(
        "userId", "sessionId", "ts").collect()
    spans = defaultdict(lambda: [None, None])
    for r in rows:
        span = spans[(int(r.userId), r.sessionId)]
        span[0] = r.ts if span[0] is None else min(span[0], r.ts)
        span[1] = r.ts if span[1] is None else max(span[1], r.ts)
    per_user = defaultdict(list)
    for (user, session), (first, last) in spans.items():
        per_user[user].append((first, session, last))
    # Small chunks force many chunk edges.
    got = {r.user_id: r for r in reports.session_gaps(
        queries.Inputs(spark, root).activity_log, bucket_ms=3_600_000).collect()}
    assert set(got) == set(per_user)
    for user, items in per_user.items():
        items.sort()
        gaps = sorted((b[0] - a[2]) / 1000.0 for a, b in zip(items, items[1:]))
        row = got[user]
        assert row.sessions == len(items)
        if not gaps:
            assert row.median_gap_seconds is None and row.max_gap_seconds is None
            continue
        assert row.max_gap_seconds == gaps[-1]
        target = math.ceil(0.5 * len(gaps))
        ranks = [i + 1 for i, g in enumerate(gaps) if g == row.median_gap_seconds]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(gaps))
