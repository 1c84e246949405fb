"""Identity resolution equals a brute-force union-find on made-up customers."""

import random

import pytest

from vitrine.plans.identity import resolve_identities

SCHEMA = "customer_id string, customer_name string, email string, city string, state string"


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a in rows:
        for b in rows:
            same_email = (a[2] is not None and b[2] is not None
                          and a[2].strip().lower() == b[2].strip().lower())
            same_name = (a[1] is not None and a[3] is not None and a[1] != "Desconhecido"
                         and (a[1], a[3]) == (b[1], b[3]))
            if same_email or same_name:
                union(a[0], b[0])
    clusters = {}
    for r in rows:
        clusters.setdefault(find(r[0]), []).append(r[0])
    return {cid: (min(members), len(members)) for members in clusters.values() for cid in members}


def test_chains_link_transitively(spark):
    # Made-up customers: c1-c2 share an e-mail, c2-c3 a name and city, c4 is alone,
    # c5 and c6 are both unknown by name and must not be linked through it.
    rows = [("c1", "Ana", "a@x.com", "RIO", "RJ"), ("c2", "Bia", " A@X.com ", "SP", "SP"),
            ("c3", "Bia", "b@x.com", "SP", "SP"), ("c4", "Caio", "c@x.com", "RIO", "RJ"),
            ("c5", "Desconhecido", None, "RIO", "RJ"), ("c6", "Desconhecido", None, "RIO", "RJ")]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in resolve_identities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert got["c3"] == ("c1", 3) and got["c5"] == ("c5", 1)


def test_random_graphs_match_union_find(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        rows.append((f"k{i:03d}", rnd.choice(["Ana", "Bia", "Caio", "Desconhecido", None]),
                     rnd.choice([None, f"m{rnd.randrange(25)}@x.com"]),
                     rnd.choice(["RIO", "SP", None]), "RJ"))
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in resolve_identities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("order", ["rising", "falling", "random"])
def test_long_chain_settles_whatever_the_id_order(spark, order):
    # Made-up customers linked in one chain of 300: neighbours alternately share an
    # e-mail or a (name, city).
    ids = list(range(300))
    if order == "falling":
        ids = [0, *range(299, 0, -1)]
    elif order == "random":
        random.Random(3).shuffle(ids)
    rows = []
    for i in range(300):
        email = f"m{i // 2}@x.com" if i % 2 == 0 else f"m{(i - 1) // 2}@x.com"
        rows.append((f"k{ids[i]:04d}", f"N{(i + 1) // 2}", email, "RIO", "RJ"))
    rows.append(("z0000", "Solo", "solo@x.com", "SP", "SP"))
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in resolve_identities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {v for k, v in got.items() if k != "z0000"} == {("k0000", 300)}
    assert len(got) == 301 and got["z0000"] == ("z0000", 1)
