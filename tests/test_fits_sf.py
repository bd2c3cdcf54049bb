"""Whole k-means queries against a NumPy Lloyd loop on the sf0.01 tables.

Points and seeds come from the DuckDB statements of the feature rules, so the
fits are checked end to end against an implementation that shares no code
with the Spark one.
"""

import hashlib
import os

import duckdb
import numpy as np
import pytest

from userseg.plans import queries
from userseg.plans.sql import DISTINCT_ASKER_PROFILES, PROFILES, _scaled

TABLES = ("user_lines", "post_lines", "tag_vocab", "run_grid", "embeddings")


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield c
    c.close()


def lloyd(x, init, max_iter=300, tol=1e-8):
    c = np.array(init, dtype=float)
    for it in range(1, max_iter + 1):
        lab = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)).argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(axis=0)
        move = ((new - c) ** 2).sum()
        c = new
        if move < tol:
            break
    lab = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)).argmin(axis=1)
    return c, lab, it


def seeds(candidates, k):
    """First k of (name, vector) candidates in the order md5('42:' + name), name, vector."""
    order = sorted(candidates, key=lambda c: (hashlib.md5(f"42:{c[0]}".encode()).hexdigest(), c[0], c[1]))
    return [list(v) for _, v in order[:k]]


def test_users_job_matches_numpy(spark, con, base):
    got = queries.cluster_users(spark, base).collect()
    labels = {}
    for r in got:
        labels.setdefault((r["mask"], r["k"]), []).append(r)
    for mask in ("100110", "100011"):
        pts = con.execute(f"SELECT id, f0, f1, f2 FROM {_scaled(mask)}").fetchall()
        x = np.array([p[1:] for p in pts])
        cands = {}
        for p in pts:
            v = tuple(p[1:])
            cands[v] = min(cands.get(v, p[0]), p[0])
        for k in (3, 4, 5, 6):
            init = seeds([(name, v) for v, name in cands.items()], k)
            _, lab, _ = lloyd(x, init)
            want = sorted(zip((p[0] for p in pts), lab.tolist()))
            have = sorted((r["id"], r["cluster"]) for r in labels[(mask, k)])
            assert have == want, (mask, k)


def test_posts_job_matches_numpy(spark, con, base):
    got = {r["id"]: r["cluster"] for r in queries.cluster_askers(spark, base).collect()}
    prof = con.execute(f"SELECT id, p0, p1, p2 FROM {PROFILES}").fetchall()
    cands = [(r[0], tuple(r[1:])) for r in con.execute(f"SELECT id, p0, p1, p2 FROM ({DISTINCT_ASKER_PROFILES})").fetchall()]
    c, lab, _ = lloyd(np.array([p[1:] for p in prof]), seeds(cands, 3))
    assert {p[0]: int(l) for p, l in zip(prof, lab)} == got
    cents = queries.cluster_askers_centroids(spark, base).collect()
    have = np.zeros_like(c)
    for r in cents:
        have[r["cluster"], r["dim"]] = r["value"]
    assert np.allclose(have, c, atol=1e-9)


def test_embeddings_fit_matches_numpy(spark, con, base):
    got = {r["vec_id"]: r["cluster"] for r in queries.kmeans_fit_embeddings(spark, base).collect()}
    rows = con.execute(
        "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) > 0 "
        "AND list_bool_and(list_transform(embedding, lambda e: e IS NOT NULL AND isfinite(e))) ORDER BY vec_id"
    ).fetchall()
    d = len(rows[0][1])
    rows = [(vid, [float(e) for e in emb]) for vid, emb in rows if len(emb) == d]
    x = np.array([e for _, e in rows])
    firsts = {}
    for vid, e in rows:
        firsts.setdefault(tuple(e), vid)
    order = sorted(firsts.items(), key=lambda kv: (hashlib.md5(f"42:{kv[1]}".encode()).hexdigest(), kv[1]))
    _, lab, _ = lloyd(x, [list(v) for v, _ in order[:10]])
    assert {vid: int(l) for (vid, _), l in zip(rows, lab)} == got


def test_posts_fit_report_matches_numpy(spark, con, base):
    rep = queries.fit_report_askers(spark, base).collect()
    assert len(rep) == 1
    r = rep[0]
    prof = con.execute(f"SELECT id, p0, p1, p2 FROM {PROFILES}").fetchall()
    cands = [(row[0], tuple(row[1:])) for row in con.execute(f"SELECT id, p0, p1, p2 FROM ({DISTINCT_ASKER_PROFILES})").fetchall()]
    _, _, it = lloyd(np.array([p[1:] for p in prof]), seeds(cands, 3))
    assert (r["mask"], r["k"], r["iterations"], r["n_points"], r["n_distinct"]) == ("111", 3, it, len(prof), len(cands))
    assert r["converged"] == (r["movement"] < 1e-8)
