"""Related items, steps, searches before items, important pages and unusual hours on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import duck_views
from weblens.operators import items, timeline
from weblens.plans import journeys
from weblens.sinks.tables import stored
from weblens.sinks.visitors import add_visitors, visitors_in_range


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def related_by_pairs(views, k, least):
    seen = defaultdict(set)
    for guid, url in views:
        if "/item/" in url and guid.strip():
            seen[url].add(guid)
    found = []
    for url in seen:
        common = sorted((-len(seen[url] & seen[o]), o) for o in seen if o != url and len(seen[url] & seen[o]) >= least)
        found += [(url, o, -n, i) for i, (n, o) in enumerate(common[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("few", [3, 8, 200])
def test_related_items_with_visitors_of_many_items(spark, monkeypatch, few):
    monkeypatch.setattr(items, "FEW_ITEMS", few)
    draw = random.Random(few)
    views = [(f"v{v}", f"/item/{draw.randint(0, 30)}") for v in range(25) for _ in range(draw.choice([2, 3, 6, 20]))]
    views += [(bot, f"/item/{i}") for bot in ("bot1", "bot2") for i in range(40)]
    views += [("bot3", f"/item/{i}") for i in range(0, 40, 2)] + [(" ", "/item/1"), ("", "/item/2"), ("v1", "/c/1"), ("v2", "/item/1")]
    track = spark.createDataFrame(views + views[:9], "guid string, url string")
    for k, least in ((10, 2), (2, 1), (3, 4)):
        assert rows(items.related_items(track, k=k, min_visitors=least)) == related_by_pairs(views, k, least)


def test_a_visitor_of_every_item_makes_no_pairs(spark):
    track = spark.range(20_000).selectExpr("concat('bot', id % 2) AS guid", "concat('/item/', id DIV 2) AS url")
    found = items.related_items(track).groupBy("related_url").count().collect()
    assert sum(r["count"] for r in found) == 100_000 and len(found) == 11


def test_a_crawler_pairs_only_items_that_others_pair_too(spark, monkeypatch):
    """Nearly every item has a set of visitors of its own, and one visitor saw them all."""
    monkeypatch.setattr(items, "FEW_ITEMS", 20)
    written = []

    def counted(df, label):
        written.append(stored(df, label))
        return written[-1]
    monkeypatch.setattr(items, "stored", counted)
    draw = random.Random(5)
    views = [("bot", f"/item/{i}") for i in range(900)]
    views += [(f"v{v}", f"/item/{i}") for i in range(900) for v in draw.sample(range(60), 2)]
    track = spark.createDataFrame(views, "guid string, url string")
    assert rows(items.related_items(track)) == related_by_pairs(views, 10, 2)
    assert max(df.count() for df in written) <= len(views)


def test_latest_before_spans_blocks(spark):
    draw = random.Random(3)
    events = [(draw.choice("ab"), draw.randint(0, 90), draw.choice([None, *range(50)])) for _ in range(300)]
    got = timeline.latest_before(spark.createDataFrame(events, "key string, second bigint, value bigint"), "key", "value", "best", 10)
    want = [(k, s, v, max((w for j, t, w in events if j == k and t < s and w is not None), default=None)) for k, s, v in events]
    assert Counter(map(tuple, got.select("key", "second", "value", "best").collect())) == Counter(want)


def test_funnel_takes_the_latest_fitting_begin(spark):
    track = spark.createDataFrame([
        ("a", "/s?kw=1", "2024-03-01 10:00:00"), ("a", "/s?kw=2", "2024-03-05 10:00:00"), ("a", "/c/1", "2024-03-06 10:00:00"),
        ("a", "/item/1", "2024-03-12 10:00:00"),  # within seven days of the second search only
        ("b", "/s?", "2024-03-01 10:00:00"), ("b", "/c/1", "2024-03-01 10:00:00"),  # in the same second
        ("c", "/s?", "2024-03-01 10:00:00"), ("c", "/c/1", "2024-03-08 10:00:01"),  # one second too late
        ("", "/s?", "2024-03-01 10:00:00"), ("d", "/item/1", "2024-03-01 10:00:00"), ("e", "/s?", "soon"),
    ], "guid string, url string, track_time string")
    assert rows(timeline.funnel(track)) == [(1, "/s?", 3, 1.0), (2, "/c/", 1, 1 / 3), (3, "/item/", 1, 1 / 3)]
    assert rows(timeline.funnel(track.where("false"))) == [(1, "/s?", 0, None), (2, "/c/", 0, None), (3, "/item/", 0, None)]


def test_searches_before_items(spark):
    track = spark.createDataFrame([
        ("a", "/s?kw=tea", "2024-03-01 23:00:00"), ("a", "/item/1", "2024-03-02 01:00:00"), ("a", "/item/2", "2024-03-02 23:00:01"),
        ("a", "/s?kw=cup", "2024-03-02 01:00:00"), ("b", "/item/1", "2024-03-02 01:00:00"),
    ], "guid string, url string, track_time string")
    found = {(r.guid, r.url): (r.term, r.seconds_since) for r in timeline.item_search_context(track.union(track)).collect()}
    assert found == {("a", "/item/1"): ("tea", 7200), ("a", "/item/2"): ("cup", 79_201), ("b", "/item/1"): (None, None)}


def test_silent_and_crowded_hours(spark):
    begin = datetime(2024, 3, 30, 9)
    views = [begin + timedelta(days=d, minutes=m) for d in range(3) for m in range(4)]
    views += [begin + timedelta(days=4, minutes=m) for m in range(9)]
    track = spark.createDataFrame([("/x", t.strftime("%Y-%m-%d %H:%M:%S")) for t in views] + [(" ", "2024-03-29 00:00:00")],
                                  "url string, track_time string")
    assert rows(timeline.traffic_anomalies(track, days=2)) == [
        (begin, 4, None, None), (begin + timedelta(days=1), 4, None, None), (begin + timedelta(days=2), 4, 4.0, False),
        (begin + timedelta(days=3), 0, 4.0, True), (begin + timedelta(days=4), 9, 2.0, True)]


def test_page_importance_equals_the_solved_equations(spark):
    draw = random.Random(4)
    views = [(f"g{draw.randint(0, 9)}", f"/{draw.randint(0, 12) ** 2 // 12}", f"/{draw.randint(0, 12)}") for _ in range(120)]
    views += [("g", "/0", "/end"), ("g", " ", "/1"), ("g", "/1", ""), ("", "/1", "/2"), ("g", "/5", "/5")]
    links = Counter((a, b) for _, a, b in set(views) if a.strip() and b.strip() and a != b)
    pages = sorted({p for link in links for p in link})
    moves = np.full((len(pages), len(pages)), 1 / len(pages))
    for i, page in enumerate(pages):
        if out := {b: n for (a, b), n in links.items() if a == page}:
            moves[i] = [out.get(p, 0) / sum(out.values()) for p in pages]
    walk = 0.85 * moves + 0.15 / len(pages)
    want = np.linalg.matrix_power(walk, 500)[0]
    got = rows(items.page_importance(spark.createDataFrame(views + views, "guid string, referer string, url string")))
    assert [p for p, _ in got] == pages and np.allclose([x for _, x in got], want, rtol=1e-3)


def test_page_importance_needs_few_rounds_when_visitors_mix_well(spark, monkeypatch):
    written = []
    monkeypatch.setattr(items, "stored", lambda df, label: written.append(label) or stored(df, label))
    draw = random.Random(5)
    views = [(f"g{draw.randint(0, 99)}", f"/{draw.randint(0, 19)}", f"/{draw.randint(0, 19)}") for _ in range(900)]
    found = items.page_importance(spark.createDataFrame(views, "guid string, referer string, url string")).collect()
    assert len(found) == 20 and written.count("page-ranks") <= 4


def test_visitor_summaries_merge(spark, scratch):
    def log(*visits):
        return spark.createDataFrame(visits, "day string, guid string")

    path = f"{scratch}/visitors"
    first = log(("2024-03-01", "a"), ("2024-03-01", ""), ("2024-03-02", "a"), ("2024-02-30", "x"), ("1/3/2024", "x"))
    add_visitors(first, path)
    add_visitors(log(("2024-03-02", "b"), ("2024-03-04", "a")), path)
    add_visitors(first, path)
    assert rows(visitors_in_range(spark, path)) == [
        ("2024-03-01", "2024-03-01", 2), ("2024-03-01", "2024-03-02", 3), ("2024-03-01", "2024-03-04", 3),
        ("2024-03-02", "2024-03-02", 2), ("2024-03-02", "2024-03-04", 2), ("2024-03-04", "2024-03-04", 1)]


def test_visitors_in_range_are_close(spark, sf001):
    exact = {r[:2]: r[2] for r in duck_views(sf001).sql(journeys.EXACT_VISITORS_IN_RANGE_SQL).fetchall()}
    got = {(r.first_day, r.last_day): r.visitors_approx for r in journeys.visitors_in_range(spark, sf001).collect()}
    assert got.keys() == exact.keys() and all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())
