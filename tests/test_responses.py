"""Stored search answers: edge cases of the first-hit rule.

The answer bodies below are made up for the test; some are deliberately
broken JSON.
"""

import datetime as dt
from decimal import Decimal

from streamstar.plans import responses
from tests.fixtures import row, stream_rows

T0 = dt.datetime(2015, 2, 1, 0, 0, 0)
T1 = dt.datetime(2015, 2, 2, 0, 0, 0)
HIT = '{"id": %d, "slug": "%s", "name": "X", "released": "2001-02-03", "rating": 3.5, "ratings_count": 7}'


def _answers(spark, rows):
    return spark.createDataFrame(rows, "title string, status int, body string, fetched_at timestamp_ntz")


def test_outcomes_and_first_hits(spark):
    answers = _answers(spark, [
        ("not found", 404, '{"detail": "Not found."}', T0),
        ("html", 200, "<html>oops</html>", T0),
        ("cut", 200, '{"count": 3, "results": [{"id": 1', T0),
        ("empty", 200, '{"count": 0, "next": null, "results": []}', T0),
        ("two", 200, '{"count": 2, "results": [%s, %s]}' % (HIT % (1, "one"), HIT % (2, "two")), T0),
        ("no slug first", 200, '{"count": 2, "results": [{"id": 3}, %s]}' % (HIT % (4, "four")), T0),
        ("sparse", 200, '{"count": 1, "results": [{"id": 5, "slug": "five", "rating": null}]}', T0),
        ("later", 200, '{"count": 1, "results": [%s]}' % (HIT % (6, "six")), T0),
        ("later", 500, None, T1),
    ])
    outcomes = {(r.title, r.fetched_at): (r.outcome, r.hit_count)
                for r in responses.scan_search_responses(answers).collect()}
    assert outcomes[("not found", T0)] == ("http_error", None)
    assert outcomes[("html", T0)] == ("unparsable", None)
    assert outcomes[("cut", T0)] == ("unparsable", None)
    assert outcomes[("empty", T0)] == ("empty", 0)
    assert outcomes[("two", T0)] == ("ok", 2)
    assert outcomes[("later", T1)] == ("http_error", None)

    first = {r.title: (r.game_id, r.game_slug) for r in responses.first_hit_per_title(answers).collect()}
    assert first == {"not found": (None, None), "html": (None, None), "cut": (None, None),
                     "empty": (None, None), "two": ("1", "one"), "no slug first": (None, None),
                     "sparse": ("5", "five"), "later": (None, None)}

    hits = {(r.title, r.position): r for r in responses.search_response_hits(answers).collect()}
    assert hits[("two", 2)].id == 2 and hits[("two", 1)].rating == Decimal("3.5000")
    assert hits[("two", 1)].released == dt.date(2001, 2, 3)
    sparse = hits[("sparse", 1)]
    assert (sparse.released, sparse.rating, sparse.ratings_count) == (None, None, None)
    assert ("no slug first", 1) in hits and hits[("no slug first", 1)].slug is None


def test_games_from_answers_keep_the_greatest_title(spark):
    answers = _answers(spark, [
        ("Moon Miner", 200, '{"count": 1, "results": [%s]}' % (HIT % (9, "moon")), T0),
        ("MOON MINER", 200, '{"count": 1, "results": [%s]}' % (HIT % (9, "moon")), T0),
        ("Nothing", 404, None, T0),
    ])
    staging = stream_rows(spark, [
        row(1, 1, 1, "2015-02-01T00:00:00Z", "Moon Miner", 1, "a", 1, "-1", "en"),
        row(1, 2, 1, "2015-02-01T00:00:00Z", "MOON MINER", 1, "a", 1, "-1", "en"),
        row(1, 3, 1, "2015-02-01T00:00:00Z", "Nothing", 1, "a", 1, "-1", "en"),
        row(1, 4, 1, "2015-02-01T00:00:00Z", "-1", 1, "a", 1, "-1", "en"),
    ])
    games = [tuple(r) for r in responses.build_games_from_responses(staging, answers).collect()]
    assert games == [("9", "moon", "Moon Miner", dt.date(2001, 2, 3), Decimal("3.5000"), 7)]
