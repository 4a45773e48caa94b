"""Household components against a union-find over the same links."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import tables
from tests.fixtures import write_tables
from utility_ledger.plans import insights
from utility_ledger.sources.tables import read_table


def union_find_groups(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, apart in links:
        a, b = find(("u", user)), find(("a", apart))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for user, apart in links:
        members[find(("a", apart))].update({("u", user), ("a", apart)})
    out = {}
    for nodes in members.values():
        aparts = sorted(n[1] for n in nodes if n[0] == "a")
        users = sum(1 for n in nodes if n[0] == "u")
        for a in aparts:
            out[a] = (aparts[0], len(aparts), users)
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, dataset):
    folder = tables(dataset)
    users = {r["id"] for r in read_table(spark, folder, "users").collect()}
    aparts = {r["id"] for r in read_table(spark, folder, "apartments").collect()}
    links = {(r["user_id"], r["apart_id"]) for r in read_table(spark, folder, "ownerships").collect()
             if r["user_id"] in users and r["apart_id"] in aparts}
    got = {r["apart_id"]: (r["group_id"], r["apartments"], r["users"])
           for r in insights.co_ownership_groups(spark, folder).collect()}
    assert got == union_find_groups(links)


def test_long_chain_joins_one_household(spark, tmp_path):
    # A made-up chain: user i owns apartments i and i + 1, so all form one household.
    n = 12
    folder = write_tables(
        str(tmp_path),
        users=[(i, "F", "L", None) for i in range(1, n + 1)],
        apartments=[(i, "C", "T", "S", "1", str(i)) for i in range(1, n + 2)],
        ownerships=[(100 + 2 * i, i, i) for i in range(1, n + 1)] + [(101 + 2 * i, i, i + 1) for i in range(1, n + 1)],
    )
    got = {r["apart_id"]: (r["group_id"], r["apartments"], r["users"])
           for r in insights.co_ownership_groups(spark, folder).collect()}
    assert got == {a: (1, n + 1, n) for a in range(1, n + 2)}
