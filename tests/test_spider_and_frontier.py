"""Listing pages, cursor walks, graph closure and global ranking on small built inputs (made up for the tests)."""

from __future__ import annotations

import random
from collections import deque

from appsift.operators import frontier as FR

from helpers import response, responses_df

PAGE = ('<a href="https://apps.apple.com/us/app/a/id11">A</a> <a href="https://apps.apple.com/us/app/a/id11">A</a>\n'
        '<a href="https://apps.apple.com/gb/app/b/id12">another country</a>\n'
        '<!-- <a href="https://apps.apple.com/us/app/c/id13">in a comment</a> -->\n'
        '<script>var s = \'<a class="paginate-more" href="#">x</a>\';</script>\n'
        '<a class="paginate-more" href="https://apps.apple.com/us/genre/x/id6002?letter=A&amp;page=2#page">Next</a>')
LAST = '<a href="https://apps.apple.com/us/app/z/id99999999999999999999">overflow</a><a href="https://apps.apple.com/us/app/y/id21">Y</a>'


def url(genre, letter, page):
    return f"https://apps.apple.com/us/genre/id{genre}?letter={letter}&page={page}"


def pages(spark):
    rows = [
        response(1, "apple_genre", PAGE, app_ids=(), request_id=None, url=url(6002, "A", 1)),
        response(2, "apple_genre", PAGE, app_ids=(), request_id=None, url=url(6002, "A", 2)),
        response(3, "apple_genre", LAST, app_ids=(), request_id=None, url=url(6002, "A", 3)),
        response(4, "apple_genre", PAGE, app_ids=(), request_id=None, url=url(6002, "A", 5)),
        response(5, "apple_genre", PAGE, app_ids=(), request_id=None, url=url(6003, "B", 1)),
        response(6, "apple_genre", PAGE, app_ids=(), request_id=None, url=url(6003, "B", 1), http_status=500),
    ]
    return responses_df(spark, rows)


def brute_force_closure(seeds, edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        node = queue.popleft()
        for nxt in adj.get(node, []):
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    return dist


def test_closure_matches_breadth_first_search(spark):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(40)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)} | {("n1", "n1"), ("n2", "n3"), ("n3", "n2")}
    seeds = ["n0", "n1", "n2", "n39"]
    got = FR.similar_closure(spark.createDataFrame([(s,) for s in seeds], "app_id string"),
                             spark.createDataFrame(sorted(edges), "src string, dst string"))
    assert {r.app_id: r.hops for r in got.collect()} == brute_force_closure(seeds, sorted(edges))


def test_global_rank_is_a_dense_order(spark):
    values = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "app_id bigint")
    ranked = {r.app_id: r["rank"] for r in FR.global_rank(df, "app_id", partitions=7).collect()}
    assert ranked == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_lookup_batches_cut_in_hundreds(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 251)], "app_id bigint")
    got = {r.chunk: (r.n_ids, r.app_ids[0], r.ids_csv.count(",")) for r in FR.lookup_batches(df).collect()}
    assert got == {0: (100, 1, 99), 1: (100, 101, 99), 2: (50, 201, 49)}


def test_play_id_rule(spark):
    ids = ["a.b", "Com.X_1.y", "a", "a..b", "a.1b", " a.b", "a.b\n", "A.b"]
    df = spark.createDataFrame([(i,) for i in ids], "app_id string")
    assert [r.app_id for r in FR.valid_android_ids(df).collect()] == ["a.b", "Com.X_1.y", "A.b"]
