"""DuckDB SQL that states what many of the named queries return.

Each constant runs over the dump tables registered as views under their own
names (``user_lines``, ``post_lines``, ``tag_vocab``, ``run_grid``) and is an
independent statement of a query's rules: records are recognised and split
with regular expressions instead of an XML parser, so it cross-checks the
Spark implementation rather than repeating it. It covers the double-quoted
attribute form that the dumps use.
"""

from __future__ import annotations

from userseg.plans.queries import PURE_PROFILES, USER_PROBE_CENTROIDS

# An entity or character reference allowed inside an attribute value.
_REF = r"&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
# A whole well-formed record element on one line, attribute by attribute.
_ELEMENT = (
    r"^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*"
    r"(\"[^\"<&]*(" + _REF + r"[^\"<&]*)*\"|'[^'<&]*(" + _REF + r"[^'<&]*)*'))*\s*/>\s*$"
)
# One attribute: its name and its double-quoted raw value.
_PAIR = r"\s([A-Za-z_:][-A-Za-z0-9_.:]*)\s*=\s*\"([^\"]*)\""


def _lit(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("'", "''") + "'"


def _unescape(raw: str) -> str:
    """XML attribute value: white space characters to spaces, references decoded, trimmed."""
    v = f"regexp_replace({raw}, '[\\t\\n\\r]', ' ', 'g')"
    for ref, ch in [("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"), ("&apos;", "''''"),
                    ("&#xA;", "chr(10)"), ("&#xa;", "chr(10)"), ("&#10;", "chr(10)"),
                    ("&#xD;", "chr(13)"), ("&#xd;", "chr(13)"), ("&#13;", "chr(13)"),
                    ("&#x9;", "chr(9)"), ("&#9;", "chr(9)"), ("&amp;", "'&'")]:
        v = f"replace({v}, '{ref}', {ch})"
    return f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"


def _records(table: str, fields: tuple[str, ...]) -> str:
    """Record lines of ``table`` with ``ok`` (well formed) and one column per field."""
    attrs = ",\n    ".join(
        f"CASE WHEN ok AND list_position(names, '{f}') > 0 "
        f"THEN {_unescape(f'vals[list_position(names, {chr(39)}{f}{chr(39)})]')} END AS {f}"
        for f in fields
    )
    return f"""(
  SELECT value, ok,
    {attrs}
  FROM (
    SELECT value, names, vals,
      regexp_matches(value, {_lit(_ELEMENT)}) AND len(names) = len(list_distinct(names)) AS ok
    FROM (
      SELECT value,
        regexp_extract_all(value, {_lit(_PAIR)}, 1) AS names,
        regexp_extract_all(value, {_lit(_PAIR)}, 2) AS vals
      FROM {table}
      WHERE regexp_matches(value, '^\\s*<row\\s')
    )
  )
)"""


USER_FIELDS = ("AccountId", "Reputation", "CreationDate", "LastAccessDate", "Views", "UpVotes", "DownVotes")
POST_FIELDS = ("Id", "OwnerUserId", "PostTypeId", "Tags")

USER_RECORDS = _records("user_lines", USER_FIELDS)
POST_RECORDS = _records("post_lines", POST_FIELDS)
KEYED_USERS = f"(SELECT * FROM {USER_RECORDS} WHERE ok AND AccountId IS NOT NULL AND AccountId <> '')"
QUESTIONS = (
    f"(SELECT * FROM {POST_RECORDS} WHERE ok AND OwnerUserId IS NOT NULL AND OwnerUserId <> '' "
    f"AND (PostTypeId IS NULL OR PostTypeId = '1'))"
)


def _number(v: str) -> str:
    valid = f"regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {valid} AND isfinite(TRY_CAST({v} AS DOUBLE)) THEN TRY_CAST({v} AS DOUBLE) END)"


def _days(v: str) -> str:
    head = f"substr({v}, 1, 10)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(DATE '2016-12-25' - TRY_CAST({head} AS DATE) AS INTEGER) END)"
    )


def _feature(attr: str) -> str:
    if attr in ("CreationDate", "LastAccessDate"):
        return f"coalesce(CAST({_days(attr)} AS DOUBLE), 0.0)"
    return f"coalesce({_number(attr)}, 0.0)"


MASK_ATTRIBUTES = {
    "100110": ("Reputation", "Views", "UpVotes"),
    "100011": ("Reputation", "UpVotes", "DownVotes"),
    "111111": ("Reputation", "CreationDate", "LastAccessDate", "Views", "UpVotes", "DownVotes"),
}


def _points(mask: str) -> str:
    cols = ", ".join(f"{_feature(a)} AS x{i}" for i, a in enumerate(MASK_ATTRIBUTES[mask]))
    return f"(SELECT AccountId AS id, {cols} FROM {KEYED_USERS})"


def _scaled(mask: str, method: str = "max") -> str:
    n = len(MASK_ATTRIBUTES[mask])
    bounds = ", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(n))
    if method == "max":
        cols = ", ".join(f"CASE WHEN hi{i} = 0 THEN 0.0 ELSE (x{i} - lo{i}) / hi{i} END AS f{i}" for i in range(n))
    else:
        cols = ", ".join(
            f"CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (x{i} - lo{i}) / (hi{i} - lo{i}) END AS f{i}" for i in range(n)
        )
    return f"(SELECT id, {cols} FROM {_points(mask)} p, (SELECT {bounds} FROM {_points(mask)}) b)"


def _flags() -> str:
    tags = "coalesce(regexp_extract_all(lower(Tags), '(?s)<(.*?)>', 1), [])"
    flags = ", ".join(
        f"CASE WHEN list_contains({tags}, (SELECT tag FROM tag_vocab WHERE slot = {i})) THEN 1.0 ELSE 0.0 END AS f{i}"
        for i in range(3)
    )
    return f"(SELECT OwnerUserId AS id, {flags} FROM {QUESTIONS})"


ASKER_COUNTS = (
    f"(SELECT id, count(*) AS n_questions, sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2 FROM {_flags()} GROUP BY id)"
)
PROFILES = (
    "(SELECT id, n_questions, s0, s1, s2, "
    "s0 / (CASE WHEN s0 + s1 + s2 = 0 THEN 1.0 ELSE s0 + s1 + s2 END) * 100 AS p0, "
    "s1 / (CASE WHEN s0 + s1 + s2 = 0 THEN 1.0 ELSE s0 + s1 + s2 END) * 100 AS p1, "
    f"s2 / (CASE WHEN s0 + s1 + s2 = 0 THEN 1.0 ELSE s0 + s1 + s2 END) * 100 AS p2 FROM {ASKER_COUNTS})"
)


def _distances(cols: tuple[str, ...], centres) -> str:
    out = []
    for j, c in enumerate(centres):
        terms = " + ".join(f"({x} - {float(v)!r}) * ({x} - {float(v)!r})" for x, v in zip(cols, c))
        out.append(f"sqrt({terms}) AS d{j}")
    return ", ".join(out)


_NEAREST3 = "CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END"

SCAN_USER_LINES = "SELECT value FROM user_lines"
SCAN_POST_LINES = "SELECT value FROM post_lines"

USER_RECORD_COLUMNS = (
    f"SELECT {', '.join(USER_FIELDS)}, CASE WHEN NOT ok THEN value END AS corrupt_record FROM {USER_RECORDS}"
)
POST_RECORD_COLUMNS = (
    "SELECT CASE WHEN ok THEN OwnerUserId END AS OwnerUserId, PostTypeId, Tags, "
    f"CASE WHEN NOT ok THEN value END AS corrupt_record FROM {POST_RECORDS}"
)
KEYED_USER_RECORDS = f"SELECT {', '.join(USER_FIELDS)} FROM {KEYED_USERS}"
OWNED_POST_RECORDS = (
    f"SELECT OwnerUserId, PostTypeId, Tags FROM {POST_RECORDS} WHERE ok AND OwnerUserId IS NOT NULL AND OwnerUserId <> ''"
)
QUESTION_RECORDS = f"SELECT OwnerUserId, Tags FROM {QUESTIONS}"
USERS_TABLE = f"SELECT {', '.join(USER_FIELDS)} FROM {USER_RECORDS} WHERE ok"
POSTS_TABLE = f"SELECT {', '.join(POST_FIELDS)} FROM {POST_RECORDS} WHERE ok"

INVALID_USER_VALUES = " UNION ALL ".join(
    f"SELECT AccountId AS id, '{a}' AS attribute, {a} AS value FROM {USER_RECORDS} "
    f"WHERE ok AND {a} IS NOT NULL AND {a} <> '' AND "
    + (f"{_days(a)} IS NULL" if a in ("CreationDate", "LastAccessDate") else f"{_number(a)} IS NULL")
    for a in ("Reputation", "CreationDate", "LastAccessDate", "Views", "UpVotes", "DownVotes")
)


def _select(mask: str) -> str:
    return f"SELECT AccountId AS id, {', '.join(MASK_ATTRIBUTES[mask])} FROM {KEYED_USERS}"


def _vector(mask: str) -> str:
    n = len(MASK_ATTRIBUTES[mask])
    return f"SELECT id, [{', '.join(f'x{i}' for i in range(n))}] AS features FROM {_points(mask)}"


def _bounds(mask: str) -> str:
    return "SELECT " + ", ".join(f"min(x{i}) AS min_f{i}, max(x{i}) AS max_f{i}" for i in range(3)) + f" FROM {_points(mask)}"


def _days_of(attr: str) -> str:
    return f"SELECT AccountId AS id, {attr} AS value, {_days(attr)} AS days FROM {KEYED_USERS}"


SELECT_FEATURES_100110 = _select("100110")
SELECT_FEATURES_100011 = _select("100011")
NUMERIC_FEATURES_100110 = _vector("100110")
NUMERIC_FEATURES_100011 = _vector("100011")
NUMERIC_FEATURES_ALL = _vector("111111")
USER_DATE_FEATURES = (
    f"SELECT AccountId AS id, {_feature('CreationDate')} AS created_days, "
    f"{_feature('LastAccessDate')} AS last_access_days FROM {KEYED_USERS}"
)
DAYS_BEFORE_CREATION = _days_of("CreationDate")
DAYS_BEFORE_LAST_ACCESS = _days_of("LastAccessDate")
FLAT_USER_POINTS_100110 = f"SELECT id, x0 AS f0, x1 AS f1, x2 AS f2 FROM {_points('100110')}"
FEATURE_BOUNDS_100110 = _bounds("100110")
FEATURE_BOUNDS_100011 = _bounds("100011")
SCALED_POINTS_100110 = f"SELECT id, f0, f1, f2 FROM {_scaled('100110')}"
SCALED_POINTS_100011 = f"SELECT id, f0, f1, f2 FROM {_scaled('100011')}"
RANGE_SCALED_POINTS_100110 = f"SELECT id, f0, f1, f2 FROM {_scaled('100110', 'range')}"

REPEATED_ACCOUNT_IDS = (
    f"SELECT AccountId AS id, count(*) AS n_records, count(DISTINCT value) AS n_distinct "
    f"FROM {KEYED_USERS} GROUP BY AccountId HAVING count(*) >= 2"
)

DISTINCT_USER_POINTS = (
    f"SELECT min(id) AS id, f0, f1, f2, count(*) AS n FROM {_scaled('100110')} GROUP BY f0, f1, f2"
)
USER_SEEDS_K3 = (
    "SELECT CAST(row_number() OVER (ORDER BY md5('42:' || id), id, f0, f1, f2) - 1 AS INTEGER) AS cluster, "
    f"id, f0, f1, f2 FROM ({DISTINCT_USER_POINTS}) ORDER BY md5('42:' || id), id, f0, f1, f2 LIMIT 3"
)

_USER_DIST = f"(SELECT id, f0, f1, f2, {_distances(('f0', 'f1', 'f2'), USER_PROBE_CENTROIDS)} FROM {_scaled('100110')})"
USER_PROBE_DISTANCES = f"SELECT id, d0, d1, d2 FROM {_USER_DIST}"
USER_PROBE_LABELS = f"SELECT id, f0, f1, f2, {_NEAREST3} AS cluster FROM {_USER_DIST}"
USER_PROBE_UPDATE = (
    "SELECT g.cluster, coalesce(s.n, 0) AS n, "
    + ", ".join(f"CASE WHEN coalesce(s.n, 0) > 0 THEN s.m{i} ELSE g.c{i} END AS c{i}" for i in range(3))
    + ", "
    + " + ".join(
        f"(CASE WHEN coalesce(s.n, 0) > 0 THEN s.m{i} ELSE g.c{i} END - g.c{i}) * "
        f"(CASE WHEN coalesce(s.n, 0) > 0 THEN s.m{i} ELSE g.c{i} END - g.c{i})"
        for i in range(3)
    )
    + " AS movement FROM (VALUES "
    + ", ".join(f"({j}, {c[0]!r}, {c[1]!r}, {c[2]!r})" for j, c in enumerate(USER_PROBE_CENTROIDS))
    + ") g(cluster, c0, c1, c2) LEFT JOIN (SELECT cluster, count(*) AS n, avg(f0) AS m0, avg(f1) AS m1, avg(f2) AS m2 "
    + f"FROM ({USER_PROBE_LABELS}) GROUP BY cluster) s ON s.cluster = g.cluster"
)

QUESTION_TAGS = f"SELECT OwnerUserId AS id, coalesce(regexp_extract_all(lower(Tags), '(?s)<(.*?)>', 1), []) AS tags FROM {QUESTIONS}"
QUESTION_FLAGS = f"SELECT id, f0, f1, f2 FROM {_flags()}"
QUESTION_SHARES = (
    "SELECT id, f0 / (CASE WHEN f0 + f1 + f2 = 0 THEN 1.0 ELSE f0 + f1 + f2 END) * 100 AS p0, "
    "f1 / (CASE WHEN f0 + f1 + f2 = 0 THEN 1.0 ELSE f0 + f1 + f2 END) * 100 AS p1, "
    f"f2 / (CASE WHEN f0 + f1 + f2 = 0 THEN 1.0 ELSE f0 + f1 + f2 END) * 100 AS p2 FROM {_flags()}"
)
ASKER_TAG_COUNTS = f"SELECT id, n_questions, s0, s1, s2 FROM {ASKER_COUNTS}"
ASKER_PROFILES = f"SELECT id, p0, p1, p2 FROM {PROFILES}"
ASKER_PROFILE_STATE = f"SELECT id, n_questions, s0, s1, s2, p0, p1, p2 FROM {PROFILES}"
DISTINCT_ASKER_PROFILES = f"SELECT min(id) AS id, p0, p1, p2, count(*) AS n FROM {PROFILES} GROUP BY p0, p1, p2"
ASKER_SEEDS_K3 = (
    "SELECT CAST(row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS INTEGER) AS cluster, id, p0, p1, p2 "
    f"FROM ({DISTINCT_ASKER_PROFILES}) ORDER BY md5('42:' || id), id LIMIT 3"
)
_ASKER_DIST = f"(SELECT id, {_distances(('p0', 'p1', 'p2'), PURE_PROFILES)} FROM {PROFILES})"
ASKER_PURE_DISTANCES = f"SELECT id, d0, d1, d2 FROM {_ASKER_DIST}"
ASKER_PURE_LABELS = f"SELECT id, {_NEAREST3} AS cluster FROM {_ASKER_DIST}"

_USER_IDS = _records("user_lines", ("Id", "Reputation", "Views", "UpVotes"))
ASKER_USER_FEATURES = (
    "SELECT p.id, p.p0, p.p1, p.p2, u.reputation, u.views, u.upvotes "
    f"FROM {PROFILES} p LEFT JOIN (SELECT DISTINCT Id, "
    f"coalesce({_number('Reputation')}, 0.0) AS reputation, coalesce({_number('Views')}, 0.0) AS views, "
    f"coalesce({_number('UpVotes')}, 0.0) AS upvotes FROM {_USER_IDS} WHERE ok AND Id IS NOT NULL AND Id <> '') u "
    "ON u.Id = p.id"
)

_KINDS = (
    "SELECT dump, kind FROM (VALUES ('users'), ('posts')) d(dump), "
    "(VALUES ('blank'), ('declaration'), ('root'), ('record'), ('malformed'), ('other')) k(kind)"
)


def _kind(table: str, dump: str) -> str:
    stripped = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"
    return (
        f"SELECT '{dump}' AS dump, value, CASE WHEN {stripped} = '' THEN 'blank' "
        f"WHEN starts_with({stripped}, '<?xml') THEN 'declaration' "
        f"WHEN {stripped} IN ('<users>', '</users>', '<posts>', '</posts>') THEN 'root' "
        f"WHEN regexp_matches(value, '^\\s*<row\\s') AND value IN (SELECT value FROM {_records(table, ())} WHERE ok) "
        "THEN 'record' "
        f"WHEN regexp_matches(value, '^\\s*<row\\s') THEN 'malformed' ELSE 'other' END AS kind FROM {table}"
    )


DUMP_LINE_REPORT = (
    f"SELECT g.dump, g.kind, coalesce(c.lines, 0) AS lines, coalesce(c.distinct_lines, 0) AS distinct_lines "
    f"FROM ({_KINDS}) g LEFT JOIN (SELECT dump, kind, count(*) AS lines, count(DISTINCT value) AS distinct_lines "
    f"FROM ({_kind('user_lines', 'users')} UNION ALL {_kind('post_lines', 'posts')}) GROUP BY dump, kind) c "
    "ON c.dump = g.dump AND c.kind = g.kind"
)

ORACLE_SQL: dict[str, str] = {
    "scan_user_lines": SCAN_USER_LINES,
    "scan_post_lines": SCAN_POST_LINES,
    "ingest_users": USER_RECORD_COLUMNS,
    "ingest_posts": POST_RECORD_COLUMNS,
    "drop_unkeyed_users": KEYED_USER_RECORDS,
    "drop_unowned_posts": OWNED_POST_RECORDS,
    "questions_only": QUESTION_RECORDS,
    "load_users_table": USERS_TABLE,
    "load_posts_table": POSTS_TABLE,
    "load_posts_stream": POSTS_TABLE,
    "invalid_user_values": INVALID_USER_VALUES,
    "dump_line_report": DUMP_LINE_REPORT,
    "select_features_100110": SELECT_FEATURES_100110,
    "select_features_100011": SELECT_FEATURES_100011,
    "numeric_features_100110": NUMERIC_FEATURES_100110,
    "numeric_features_100011": NUMERIC_FEATURES_100011,
    "numeric_features_all": NUMERIC_FEATURES_ALL,
    "user_date_features": USER_DATE_FEATURES,
    "days_before_creation": DAYS_BEFORE_CREATION,
    "days_before_last_access": DAYS_BEFORE_LAST_ACCESS,
    "flatten_user_points": FLAT_USER_POINTS_100110,
    "feature_bounds_100110": FEATURE_BOUNDS_100110,
    "feature_bounds_100011": FEATURE_BOUNDS_100011,
    "scale_features_100110": SCALED_POINTS_100110,
    "scale_features_100011": SCALED_POINTS_100011,
    "scale_features_range_100110": RANGE_SCALED_POINTS_100110,
    "repeated_account_ids": REPEATED_ACCOUNT_IDS,
    "distinct_user_points": DISTINCT_USER_POINTS,
    "sample_seeds_users": USER_SEEDS_K3,
    "centroid_distances_users": USER_PROBE_DISTANCES,
    "assign_clusters_users": USER_PROBE_LABELS,
    "update_centroids_users": USER_PROBE_UPDATE,
    "extract_tags": QUESTION_TAGS,
    "tag_indicators": QUESTION_FLAGS,
    "percent_shares_questions": QUESTION_SHARES,
    "asker_tag_counts": ASKER_TAG_COUNTS,
    "tag_profiles": ASKER_PROFILES,
    "asker_profiles_stream": ASKER_PROFILE_STATE,
    "distinct_asker_points": DISTINCT_ASKER_PROFILES,
    "sample_seeds_askers": ASKER_SEEDS_K3,
    "centroid_distances_askers": ASKER_PURE_DISTANCES,
    "assign_clusters_askers": ASKER_PURE_LABELS,
    "asker_user_features": ASKER_USER_FEATURES,
}
