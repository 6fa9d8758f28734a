"""Audience and delivery reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest

from streamstar import jobs
from streamstar.plans import monitoring, reports
from streamstar.plans.warehouse import build_warehouse
from streamstar.schemas import STAGING_COLUMNS

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{folder}/stream_rows.parquet")
    tables = {k: v.cache() for k, v in build_warehouse(rows, spark.read.parquet(f"{folder}/game_catalog.parquet")).items()}
    collected = {k: [r.asDict() for r in v.collect()] for k, v in tables.items()}
    return folder, rows.cache(), tables, collected


def rounded(rows):
    """Rows in a fixed order, fractions to nine places."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def mean(values):
    return sum(values) / len(values) if values else None


def total(values):
    return sum(values) if values else None


def test_audience_by_period(spark, data):
    folder, _, _, w = data
    channels = {r["broadcaster_id"]: r for r in w["broadcasters"]}
    titles = {r["game_id"]: r["game_title"] for r in w["games"]}
    groups = defaultdict(list)
    for s in w["streams"]:
        day = s["time_id"].date()
        for grain, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1)),
                             ("year", day.replace(month=1, day=1))):
            groups["game", s["game_id"], grain, start, titles[s["game_id"]]].append(s)
            name = channels[s["broadcaster_id"]]["broadcaster_name"]
            groups["broadcaster", str(s["broadcaster_id"]), grain, start, name].append(s)
    expected = []
    for key, streams in groups.items():
        views = [s["views"] for s in streams if s["views"] is not None]
        followers = [channels[b]["broadcaster_followers"] for b in {s["broadcaster_id"] for s in streams}]
        followers = [f for f in followers if f is not None]
        expected.append((*key, len(streams), total(views), mean(views), total(followers), mean(followers)))
    assert rounded(jobs.audience_by_period(spark, folder).collect()) == rounded(expected)


def companions(w, min_common=3, k=10):
    players = defaultdict(set)
    for s in w["streams"]:
        players[s["game_id"]].add(s["broadcaster_id"])
    titles, near = {r["game_id"]: r["game_title"] for r in w["games"]}, defaultdict(list)
    for a, b in combinations(players, 2):
        common = len(players[a] & players[b])
        if common >= min_common:
            for x, y in ((a, b), (b, a)):
                near[x].append((-common / len(players[a] | players[b]), -common, y))
    return players, [(g, i + 1, y, titles[g], titles[y], -common, -similarity)
                     for g, found in near.items() for i, (similarity, common, y) in enumerate(sorted(found)[:k])]


def test_delivery_profile(data):
    _, rows, _, _ = data
    values = defaultdict(list)
    for r in rows.collect():
        for c in STAGING_COLUMNS:
            values[c, r.batch_day].append(r[c])
    expected, before = [], defaultdict(lambda: [0, 0])
    for (column, day), found in sorted(values.items(), key=lambda x: (x[0][0], x[0][1] or dt.date.min)):
        nulls, unknown = found.count(None), sum(v in (-1, "-1") for v in found)
        missing, n = before[column]
        expected.append((day, column, len(found), nulls, unknown, len({v for v in found if v is not None}),
                         (nulls + unknown) / len(found), missing / n if n else None))
        before[column] = [missing + nulls + unknown, n + len(found)]
    assert rounded(monitoring.delivery_profile(rows).collect()) == rounded(expected)


def test_follower_growth(spark, data):
    folder, rows, _, w = data
    followers = defaultdict(dict)
    for r in rows.collect():
        if r.broadcaster_id is not None and r.batch_day is not None and (r.broadcaster_followers or 0) >= 0 and r.broadcaster_followers is not None:
            of = followers[r.broadcaster_id]
            of[r.batch_day] = max(of.get(r.batch_day, 0), r.broadcaster_followers)
    names = {r["broadcaster_id"]: (r["broadcaster_name"], r["partner_status"]) for r in w["broadcasters"]}
    expected = []
    for channel, of in followers.items():
        for day, n in of.items():
            earlier = [d for d in of if d < day]
            week_ago = [d for d in of if (day - d).days >= 7]
            expected.append((channel, day, *names.get(channel, (None, None)), n, n - of[max(earlier)] if earlier else None,
                             n - of[max(week_ago)] if week_ago else None))
    assert any(r[-1] is not None for r in expected)
    assert rounded(jobs.follower_growth(spark, folder).collect()) == rounded(expected)


def test_partner_periods(spark, data):
    folder, rows, _, w = data
    best = defaultdict(dict)
    order = lambda r: (r.broadcaster_followers is not None, -(r.broadcaster_followers or 0), r.partner_status is not None,
                       [-ord(c) for c in r.partner_status or ""] + [1], r.broadcaster_name)
    for r in rows.collect():
        if None not in (r.broadcaster_id, r.broadcaster_name, r.batch_day):
            of = best[r.broadcaster_id]
            of[r.batch_day] = min(of.get(r.batch_day, r), r, key=order)
    names = {r["broadcaster_id"]: r["broadcaster_name"] for r in w["broadcasters"]}
    expected = []
    for channel, of in best.items():
        starts = []
        for day in sorted(of):
            partner = of[day].partner_status != "-1"
            if not starts or starts[-1][1] != partner:
                starts.append((day, partner))
        for (day, partner), after in zip(starts, [*starts[1:], (None, None)]):
            views = [s["views"] for s in w["streams"] if s["broadcaster_id"] == channel
                     and (day == starts[0][0] or s["time_id"].date() >= day) and (after[0] is None or s["time_id"].date() < after[0])]
            known = [v for v in views if v is not None]
            expected.append((channel, day, after[0] and after[0] - dt.timedelta(1), names[channel], partner, len(views), total(known), mean(known)))
    assert rounded(jobs.partner_periods(spark, folder).collect()) == rounded(expected)
    assert sum(r[5] for r in expected) == len(w["streams"])


@pytest.mark.parametrize("grain", ["week", "month"])
def test_period_measures_of_other_grains(data, grain):
    _, _, tables, w = data
    first, last = dt.date(2015, 2, 1), dt.date(2015, 2, 15)
    groups = defaultdict(list)
    for s in w["streams"]:
        day = s["time_id"].date()
        if first <= day < last:
            groups[s["broadcaster_id"], day.replace(day=1) if grain == "month" else day - dt.timedelta(day.weekday())].append(s["views"])
    got = reports.broadcaster_period_measures(tables["streams"], tables["broadcasters"], first, last, grain)
    assert {(r.broadcaster_id, r.day): r.n_streams for r in got.collect()} == {k: len(v) for k, v in groups.items()}
    by_game = reports.game_period_measures(tables["streams"], tables["games"], tables["broadcasters"], first, last, grain)
    assert sum(r.n_streams for r in by_game.collect()) == sum(map(len, groups.values()))
    assert {r.day for r in by_game.collect()} == {day for _, day in groups}


def test_late_rows_report(data):
    _, rows, _, _ = data
    from streamstar.functions import parse_stream_time
    parsed = rows.select("stream_id", "batch_day", parse_stream_time("stream_time").alias("t")).where("stream_id IS NOT NULL").collect()
    start = {}
    for r in parsed:
        if r.t is not None:
            start[r.stream_id] = min(start.get(r.stream_id, r.t), r.t)
    late = defaultdict(list)
    for r in parsed:
        if r.stream_id in start and r.batch_day is not None and (delay := (r.batch_day - start[r.stream_id].date()).days) >= 1:
            late[delay].append(r.stream_id)
    assert late and rounded(monitoring.late_rows_report(rows).collect()) == sorted(
        ((d, len(ids), len(set(ids))) for d, ids in late.items()), key=repr)
