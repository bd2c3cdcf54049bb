"""Named queries against the DuckDB statements of their rules, on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from userseg.plans import queries
from userseg.plans.sql import ORACLE_SQL
from userseg.streaming import posts_stream

TABLES = ("user_lines", "post_lines", "tag_vocab", "run_grid")
SPECIAL = {
    "questions_only": queries.questions,
    "load_posts_stream": posts_stream.load_posts_stream_query,
    "asker_profiles_stream": posts_stream.asker_profiles_stream_query,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    """The regular tables and a small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield c
    c.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, con, base, name):
    fn = SPECIAL.get(name) or getattr(queries, name)
    df = fn(spark, base)
    got = _rows(tuple(r) for r in df.collect())
    cur = con.execute(ORACLE_SQL[name])
    want_cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols]
    assert len(got) == len(want)
    assert got == want
