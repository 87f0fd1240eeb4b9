"""People behind browsers, teams, outages and keywords, against plain computations on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from weblens.operators.access import endpoint_outages
from weblens.operators.links import manager_teams, visitor_identities


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def people_by_search(seen):
    near = defaultdict(set)
    for guid, account in seen:
        if guid.strip():
            near["guid", guid] |= {("account", account)} if account.strip() else set()
            if account.strip():
                near["account", account].add(("guid", guid))
    found = []
    for node in [n for n in near if n[0] == "guid"]:
        group, edge = {node}, [node]
        while edge:
            edge = [n for n in near[edge.pop()] - group if not group.add(n)] + edge
        guids = [name for kind, name in group if kind == "guid"]
        found.append((node[1], min(guids), len(guids), len(group) - len(guids)))
    return sorted(found, key=repr)


def test_people_behind_browsers(spark):
    draw = random.Random(5)
    seen = [(f"g{draw.randint(0, 60)}", f"u{draw.randint(0, 60)}") for _ in range(45)]
    names = draw.sample(range(100, 200), 41)
    chain = [(f"c{names[i]}", f"k{j}") for i in range(41) for j in (i, i + 1)]
    shared = [(f"s{i}", "everybody") for i in range(50)]
    odd = [("x", ""), ("x", " "), ("", "u1"), (" ", "u2"), ("u3", "g3"), ("g3", "u3"), ("é", "z"), ("\U0001f600", "z")]
    table = spark.createDataFrame(seen + chain + shared + odd + seen[:5], "guid string, account string")
    assert rows(visitor_identities(table)) == people_by_search(seen + chain + shared + odd)
    assert rows(visitor_identities(table.where("false"))) == []
    assert rows(visitor_identities(table.where("guid = 'x'"))) == [("x", "x", 1, 0)]


def test_teams_with_circles_and_unknown_managers(spark):
    staff = [(i, i // 2 or None, float(i)) for i in range(1, 20)]
    staff += [(30, 31, 1.0), (31, 32, None), (32, 30, 4.0), (40, 40, 5.0), (50, 99, None), (33, 30, 8.0)]
    boss = {e: m for e, m, _ in staff}
    below = defaultdict(set)
    for e in boss:
        m, met = boss[e], set()
        while m is not None and m not in met:
            met.add(m)
            below[m] |= {e} - {m}
            m = boss.get(m)
    pay = {e: s for e, _, s in staff if s is not None}
    expected = [(m, sum(b == m != e for e, b in boss.items()), len(team),
                 sum(pay[e] for e in team if e in pay) if team & set(pay) else None) for m, team in below.items()]
    emp = spark.createDataFrame(staff + staff[:7], "empno int, mgr int, sal double")
    assert rows(manager_teams(emp)) == sorted(expected, key=repr)
    assert rows(manager_teams(emp.where("false"))) == []


def test_outages(spark):
    def at(second, zone="+0000", hour=10):
        return f"05/Mar/2024:{hour}:00:{second:02} {zone}"

    log = [("/a", at(1), 500), ("/a", at(1), 503), ("/a", at(3, "+0200", 12), 599), ("/a", at(5), 200), ("/a", at(5), 500),
           ("/a", at(7), 500), ("/a", at(8), None), ("/a", at(9), 500), ("/b", at(1), 404), ("/b", "no time", 500),
           ("/c", at(2), 500), ("/c", at(2), 500)]
    day = "2024-03-05 10:00:0"
    found = rows(endpoint_outages(spark.createDataFrame(log, "endpoint string, date_time string, response_code int")))
    assert found == [("/a", f"{day}1", f"{day}3", 3, f"{day}5"), ("/a", f"{day}7", f"{day}7", 1, f"{day}8"),
                     ("/a", f"{day}9", f"{day}9", 1, None), ("/c", f"{day}2", f"{day}2", 2, None)]
