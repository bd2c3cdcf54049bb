"""Queries without a SQL statement, checked by brute force on the sf0.01 tables.

Features, seeds and questions come from the DuckDB statements of the rules;
fits are redone with a NumPy Lloyd loop.
"""

import hashlib
import os

import duckdb
import numpy as np
import pytest

from userseg.plans import queries
from userseg.plans.sql import POST_RECORDS, USER_RECORDS, _scaled

TABLES = ("user_lines", "post_lines", "tag_vocab", "run_grid")
MASKS = ("100110", "100011")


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
    move = float("inf")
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
    return c, lab, it, move


@pytest.fixture(scope="module")
def numpy_runs(con):
    """Per (mask, k): ids, points, final centroids, labels, passes, movement, distinct count."""
    out = {}
    for mask in MASKS:
        pts = con.execute(f"SELECT id, f0, f1, f2 FROM {_scaled(mask)}").fetchall()
        x = np.array([p[1:] for p in pts])
        cands = {}
        for p in pts:
            cands[tuple(p[1:])] = min(cands.get(tuple(p[1:]), p[0]), p[0])
        order = sorted(cands.items(), key=lambda kv: (hashlib.md5(f"42:{kv[1]}".encode()).hexdigest(), kv[1], kv[0]))
        for k in (3, 4, 5, 6):
            c, lab, it, move = lloyd(x, [list(v) for v, _ in order[:k]])
            out[(mask, k)] = ([p[0] for p in pts], x, c, lab, it, move, len(cands))
    return out


def test_corrupt_lines_are_the_malformed_records(spark, con, base):
    for name, records in (("corrupt_user_lines", USER_RECORDS), ("corrupt_post_lines", POST_RECORDS)):
        got = sorted(r["value"] for r in getattr(queries, name)(spark, base).collect())
        want = sorted(r[0] for r in con.execute(f"SELECT value FROM {records} WHERE NOT ok").fetchall())
        assert got == want and got


def test_approx_distinct_within_five_percent(spark, con, base):
    got = {r["mask"]: (r["n_distinct"], r["n_points"]) for r in queries.approx_distinct_points(spark, base).collect()}
    for mask in MASKS:
        exact, n = con.execute(f"SELECT count(DISTINCT (f0, f1, f2)), count(*) FROM {_scaled(mask)}").fetchone()
        assert got[mask][1] == n
        assert abs(got[mask][0] - exact) <= 0.05 * exact


def test_refit_from_given_centroids(spark, con, base):
    pts = con.execute(f"SELECT id, f0, f1, f2 FROM {_scaled('100110')}").fetchall()
    _, lab, _, _ = lloyd(np.array([p[1:] for p in pts]), queries.USER_PROBE_CENTROIDS)
    got = sorted((r["id"], r["cluster"]) for r in queries.refit_users_from_centroids(spark, base).collect())
    assert got == sorted(zip((p[0] for p in pts), lab.tolist()))


def test_fit_report_and_costs(spark, base, numpy_runs):
    report = {(r["mask"], r["k"]): r for r in queries.fit_report_users(spark, base).collect()}
    costs = {(r["mask"], r["k"]): r for r in queries.sweep_cost_users(spark, base).collect()}
    for key, (ids, x, c, lab, it, move, n_distinct) in numpy_runs.items():
        r = report[key]
        assert (r["iterations"], r["n_points"], r["n_distinct"]) == (it, len(ids), n_distinct)
        assert r["converged"] == (move < 1e-8)
        cost = float(((x - c[lab]) ** 2).sum())
        assert costs[key]["cost"] == pytest.approx(cost, rel=1e-9)
        assert costs[key]["n_points"] == len(ids)


def test_sizes_and_centroids_in_units(spark, con, base, numpy_runs):
    sizes = {(r["mask"], r["k"], r["cluster"]): (r["n"], r["share"]) for r in queries.cluster_sizes_users(spark, base).collect()}
    units = queries.centroids_in_units(spark, base).collect()
    for (mask, k), (ids, _, c, lab, _, _, _) in numpy_runs.items():
        for j in range(k):
            n = int((lab == j).sum())
            assert sizes[(mask, k, j)] == (n, pytest.approx(n / len(ids)))
    attrs = {"100110": ("Reputation", "Views", "UpVotes"), "100011": ("Reputation", "UpVotes", "DownVotes")}
    for r in units:
        lo, hi = con.execute(
            f"SELECT min(x{r['dim']}), max(x{r['dim']}) FROM (SELECT "
            + ", ".join(f"coalesce(CASE WHEN regexp_full_match({a}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                        f"AND isfinite(TRY_CAST({a} AS DOUBLE)) THEN TRY_CAST({a} AS DOUBLE) END, 0.0) AS x{i}"
                        for i, a in enumerate(attrs[r["mask"]]))
            + f" FROM {USER_RECORDS} WHERE ok AND AccountId IS NOT NULL AND AccountId <> '')"
        ).fetchone()
        assert r["attribute"] == attrs[r["mask"]][r["dim"]]
        assert r["scaled"] == pytest.approx(numpy_runs[(r["mask"], r["k"])][2][r["cluster"], r["dim"]], abs=1e-12)
        assert r["value"] == pytest.approx(lo if hi == 0 else r["scaled"] * hi + lo)


def test_text_layout_reads_back_as_the_job_output(spark, base):
    lines = queries.write_assignments_text(spark, base).collect()
    back = []
    for r in lines:
        cluster, ident, *fs = r["line"][1:-1].split(",")
        back.append((r["mask"], r["k"], ident, int(cluster), *map(float, fs)))
    job = [tuple(r) for r in queries.cluster_users(spark, base).collect()]
    assert sorted(back) == sorted(job)
