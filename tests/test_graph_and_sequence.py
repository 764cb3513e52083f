import random

import pandas as pd
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.plans import identity, sequence
from reelhouse.plans.inputs import Inputs


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)]  # a long chain
    edges += [(500, j) for j in range(501, 540)]  # a star
    edges += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(250)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {k: v for k, v in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_phone_components_brute_force(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    holdings = identity.phone_holdings(inputs).toPandas()
    by_phone = holdings.groupby("phone")["user_id"].apply(list)
    edges = [(users[0], u) for users in by_phone for u in users[1:]]
    roots = _union_find(edges)
    users = [r[0] for r in inputs.reviews.where(F.col("cid").isNotNull()).select("cid").distinct().collect()]
    comp = {u: roots.get(u, u) for u in users}
    sizes = pd.Series(comp).value_counts().to_dict()
    got = {r.user_id: (r.component_id, r.component_size) for r in
           identity.phone_identity_components(spark, odd_dir).collect()}
    assert got == {u: (c, sizes[c]) for u, c in comp.items()}


def test_user_sequence_brute_force(spark, odd_dir):
    got = sequence.user_review_sequence(spark, odd_dir).toPandas().set_index("review_id").sort_index()
    raw = Inputs(spark, odd_dir).reviews.toPandas()
    raw = raw[raw.id_review.notna()]
    cur = raw.sort_values("arrived_at").groupby("id_review").tail(1)
    cur = cur[cur.cid.notna()].sort_values(["cid", "arrived_at", "id_review"])
    cur["seq"] = cur.groupby("cid").cumcount() + 1
    cur["prev"] = cur.groupby("cid")["id_review"].shift(1)
    cur["prev_batch"] = cur.groupby("cid")["batch_date"].shift(1)
    cur = cur.set_index("id_review").sort_index()
    assert list(got.index) == list(cur.index)
    assert list(got.seq) == list(cur.seq)
    assert [None if pd.isna(x) else int(x) for x in got.prev_review_id] == \
        [None if pd.isna(x) else int(x) for x in cur.prev]
    gaps = [None if pd.isna(p) else (b - p).days for b, p in zip(cur.batch_date, cur.prev_batch)]
    assert [None if pd.isna(x) else int(x) for x in got.gap_days] == gaps
