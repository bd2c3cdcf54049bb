"""Reports on answers and on the clusters, redone in plain Python from the dump lines."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import median
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import pytest

from userseg.operators import answers, ranking, stability
from userseg.plans import answerers, asker_reports, queries, run_quality, user_model
from userseg.sources import dump
from userseg.streaming import tag_trends

from helpers import lines_df
from test_fits_sf import lloyd

WORDS = ("scala", "java", "php")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def records(base, name):
    out = []
    for line in pq.read_table(f"{base}/{name}.parquet").column("value").to_pylist():
        if re.match(r"\s*<row\s", line):
            try:
                out.append({k: v.strip() for k, v in ElementTree.fromstring(line.strip()).attrib.items()})
            except ElementTree.ParseError:
                pass
    return out


@pytest.fixture(scope="module")
def posts(base):
    return records(base, "post_lines")


@pytest.fixture(scope="module")
def users(base):
    return records(base, "user_lines")


def tags_of(post):
    return [t.lower() for t in re.findall(r"(?s)<(.*?)>", post.get("Tags") or "")]


def is_question(post):
    return post.get("PostTypeId") in (None, "1")


def day(text):
    try:
        return date.fromisoformat((text or "")[:10]) if re.match(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def shares(sums):
    return tuple(s / (sum(sums) or 1) * 100 for s in sums)


def fit(profiles, k=3):
    """Centroids and labels of profiles by id, seeded like the library."""
    named = {}
    for i, p in profiles.items():
        named[p] = min(named.get(p, i), i)
    order = sorted(named, key=lambda p: (hashlib.md5(f"42:{named[p]}".encode()).hexdigest(), named[p]))
    centres, labels, _ = lloyd(np.array(list(profiles.values())), order[:k])
    return centres, dict(zip(profiles, labels.tolist()))


@pytest.fixture(scope="module")
def asker_fit(posts):
    sums = defaultdict(lambda: [0.0] * 3)
    for p in posts:
        if is_question(p) and p.get("OwnerUserId"):
            for i, w in enumerate(WORDS):
                sums[p["OwnerUserId"]][i] += w in tags_of(p)
    return fit({i: shares(s) for i, s in sums.items()})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def close(got, want):
    """Equal rows, floats up to rounding."""
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(a == (pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else b) for a, b in zip(g, w)), (g, w)


def test_answerers(spark, base, posts):
    flags = defaultdict(lambda: [0] * 3)
    for p in posts:
        if is_question(p) and p.get("Id"):
            flags[p["Id"]] = [a or (w in tags_of(p)) for a, w in zip(flags[p["Id"]], WORDS)]
    sums, n = defaultdict(lambda: [0.0] * 3), Counter()
    for p in posts:
        if p.get("PostTypeId") == "2" and p.get("OwnerUserId"):
            n[p["OwnerUserId"]] += 1
            sums[p["OwnerUserId"]] = [a + b for a, b in zip(sums[p["OwnerUserId"]], flags.get(p.get("ParentId"), [0] * 3))]
    profiles = {i: shares(s) for i, s in sums.items()}
    labels = fit(profiles)[1]
    close(rows(answerers.cluster_answerers(spark, base)), sorted((i, n[i], labels[i], *p) for i, p in profiles.items()))


def test_answerers_refuse_to_overwrite(spark, scratch):
    made_up = [f'<row Id="{i}" PostTypeId="2" ParentId="q{i % 4}" OwnerUserId="u{i % 5}" />' for i in range(20)]
    made_up += [f'<row Id="q{i}" Tags="&lt;{w}&gt;" />' for i, w in enumerate((*WORDS, "other"))]
    posts = dump.well_formed(dump.parse_records(lines_df(spark, made_up), answers.FIELDS))
    answerers.fit_answerers(posts, WORDS, f"{scratch}/out", k=1)
    assert spark.read.parquet(f"{scratch}/out/centroids").count() == 3
    with pytest.raises(FileExistsError):
        answerers.fit_answerers(posts, WORDS, f"{scratch}/out", k=1)


def test_moves_between_years(spark, base, posts, asker_fit):
    centres, _ = asker_fit
    yearly = defaultdict(lambda: defaultdict(lambda: [0.0] * 3))
    for p in posts:
        when = day(p.get("CreationDate"))
        if is_question(p) and p.get("OwnerUserId") and when:
            sums = yearly[p["OwnerUserId"]][when.year]
            for i, w in enumerate(WORDS):
                sums[i] += w in tags_of(p)
    moves = Counter()
    for years in yearly.values():
        labels = [(y, int(np.sqrt(((centres - np.array(shares(s))) ** 2).sum(1)).argmin())) for y, s in sorted(years.items())]
        moves.update((y, a, b) for (_, a), (y, b) in zip(labels, labels[1:]))
    assert rows(asker_reports.asker_cluster_moves(spark, base)) == sorted((*m, n) for m, n in moves.items())


def test_cluster_tags(spark, base, posts, asker_fit):
    _, labels = asker_fit
    sizes, counts, everywhere = Counter(), Counter(), Counter()
    for p in posts:
        if is_question(p) and p.get("OwnerUserId"):
            cluster = labels[p["OwnerUserId"]]
            sizes[cluster] += 1
            counts.update((cluster, t) for t in set(tags_of(p)))
            everywhere.update(set(tags_of(p)))
    want = [(c, t, n, n / sizes[c], n / sizes[c] / (everywhere[t] / sizes.total())) for (c, t), n in counts.items()]
    close(rows(asker_reports.cluster_askers_tags(spark, base)), sorted(want))


def test_activity_bands(spark, base, users, asker_fit):
    best = {}
    for u in users:
        if u.get("Id"):
            text = u.get("Reputation") or ""
            value = float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text) else 0.0
            best[u["Id"]] = max(value, best.get(u["Id"], value))
    bands = Counter()
    for i, c in asker_fit[1].items():
        band = "none" if i not in best else str(max([b for b in (0, 10, 100, 1000, 10000) if b <= best[i]], default=0))
        bands[c, band] += 1
    sizes = Counter(asker_fit[1].values())
    close(rows(asker_reports.cluster_sizes_askers_by_activity(spark, base)), sorted((*b, n, n / sizes[b[0]]) for b, n in bands.items()))


def test_expert_ranks_solve_the_equations(spark, base, posts):
    askers = defaultdict(set)
    for p in posts:
        if is_question(p) and p.get("Id") and p.get("OwnerUserId"):
            askers[p["Id"]].add(p["OwnerUserId"])
    links = {
        (a, p["OwnerUserId"])
        for p in posts
        if p.get("PostTypeId") == "2" and p.get("OwnerUserId")
        for a in askers.get(p.get("ParentId"), ())
        if a != p["OwnerUserId"]
    }
    ids = sorted({i for link in links for i in link})
    place = {i: n for n, i in enumerate(ids)}
    out = Counter(a for a, _ in links)
    moves = np.zeros((len(ids), len(ids)))
    for a, b in links:
        moves[place[b], place[a]] = 1 / out[a]
    for i in ids:
        if not out[i]:
            moves[:, place[i]] = 1 / len(ids)
    rank = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves, np.full(len(ids), 0.15 / len(ids)))
    helped = Counter(b for _, b in links)
    close(rows(answerers.rank_experts(spark, base)), [(i, helped[i], out[i], rank[place[i]]) for i in ids])


def test_ranks_without_links(spark):
    assert ranking.rank_by_links(spark.createDataFrame([], "source string, target string")).count() == 0


def experts(posts, places=3):
    tags, owners, given, people = defaultdict(set), defaultdict(set), set(), set()
    for p in posts:
        if is_question(p) and p.get("Id"):
            tags[p["Id"]] |= set(tags_of(p))
            owners[p["Id"]] |= {p.get("OwnerUserId")}
        elif p.get("PostTypeId") == "2":
            given.add(p.get("ParentId"))
            people.add((p.get("ParentId"), p.get("OwnerUserId")))
    skill = Counter((t, i) for q, i in people if i for t in tags.get(q, ()))
    by_tag = defaultdict(list)
    for (t, i), n in skill.items():
        by_tag[t].append((i, n))
    out = []
    for q in tags.keys() - given:
        scores = Counter()
        for t in tags[q]:
            for i, n in by_tag[t]:
                scores[i] += n
        best = sorted((-n, i) for i, n in scores.items() if i not in owners[q])[:places]
        out += [(q, place, i, -n) for place, (n, i) in enumerate(best, 1)]
    return sorted(out)


def test_open_questions(spark, base, posts):
    assert rows(answerers.route_open_questions(spark, base)) == experts(posts)


def test_experts_who_are_best_on_no_single_tag(spark):
    """Made-up posts in which the best sum belongs to people who lead on none of the tags."""
    lines, n = ['<row Id="open" Tags="&lt;a&gt;&lt;b&gt;&lt;c&gt;" OwnerUserId="even1" />'], 0
    for tag in "abc":
        for person, count in ((f"top{tag}", 9), ("even1", 5), ("even2", 4), ("even3", 3), (f"low{tag}", 1)):
            for _ in range(count):
                n += 1
                lines.append(f'<row Id="{n}" PostTypeId="1" Tags="&lt;{tag}&gt;" OwnerUserId="x" />')
                lines.append(f'<row Id="{n}a" PostTypeId="2" ParentId="{n}" OwnerUserId="{person}" />')
    parsed = dump.well_formed(dump.parse_records(lines_df(spark, lines), answers.FIELDS))
    assert rows(answers.open_question_experts(parsed)) == [("open", 1, "even2", 12), ("open", 2, "even3", 9), ("open", 3, "topa", 9)]


def test_people_who_cannot_reach_the_best_are_not_summed(spark, monkeypatch):
    """Made-up skills: four people lead on both tags, and fifty others have more than half of that on one tag."""
    skill = [(tag, f"top{i}", 10) for tag in "ab" for i in range(4)] + [("ab"[i % 2], f"other{i}", 6) for i in range(50)]
    summed, best_sums = [], answers._best_sums

    def watched(per_tag, people, skill):
        summed.append(people.distinct().count())
        return best_sums(per_tag, people, skill)

    monkeypatch.setattr(answers, "_best_sums", watched)
    sets = spark.createDataFrame([(0, ["a", "b"], 4)], "set long, tags array<string>, wanted int")
    got = rows(answers.best_for_tags(sets, spark.createDataFrame(skill, "tag string, id string, n long")))
    assert got == [(0, [(i + 1, f"top{i}", 20) for i in range(4)])]
    assert summed == [4, 4]


def moment(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_time_to_answer(spark, base, posts):
    asked, tags, given = {}, defaultdict(set), defaultdict(list)
    for p in posts:
        when = moment(p.get("CreationDate"))
        if is_question(p) and p.get("Id"):
            tags[p["Id"]] |= set(tags_of(p))
            if when:
                asked[p["Id"]] = min(when, asked.get(p["Id"], when))
        elif p.get("PostTypeId") == "2" and when:
            given[p.get("ParentId")].append(when)
    waits = defaultdict(list)
    for q, start in asked.items():
        later = [g for g in given[q] if g >= start]
        for t in tags[q]:
            waits[t, start.year].append((min(later) - start) / timedelta(hours=1) if later else None)
    want = []
    for key, hours in waits.items():
        known = [h for h in hours if h is not None]
        want.append((*key, len(hours), len(known) / len(hours), median(known) if known else None))
    close(rows(answerers.time_to_answer(spark, base)), sorted(want))


def trends(posts):
    questions, askers = defaultdict(set), defaultdict(set)
    for p in posts:
        when = day(p.get("CreationDate"))
        if is_question(p) and p.get("Id") and when:
            for t in tags_of(p):
                key = (when - timedelta(days=when.weekday()), t)
                questions[key].add(p["Id"])
                askers[key] |= {p["OwnerUserId"]} if p.get("OwnerUserId") else set()
    return sorted((*k, len(q), len(askers[k])) for k, q in questions.items())


def test_tag_trends(spark, base, posts):
    assert rows(tag_trends.tag_trends_stream(spark, base)) == trends(posts)


@pytest.fixture(scope="module")
def user_fits(spark, base):
    """Labelled points of every run of the users job."""
    runs = defaultdict(list)
    for r in queries.cluster_users(spark, base).collect():
        runs[r["mask"], r["k"]].append((r["id"], r["cluster"], r["f0"], r["f1"], r["f2"]))
    return runs


def test_sweeps_equal_the_users_job(spark, base, user_fits):
    """The sweeps over k and over feature sets give the labels of the whole job, which are checked against NumPy."""
    runs = defaultdict(list)
    for r in queries.sweep_features_users(spark, base).collect():
        runs[r["mask"], r["k"]].append((r["id"], r["cluster"], r["f0"], r["f1"], r["f2"]))
    for r in queries.sweep_k_users(spark, base).collect():
        runs["k", r["k"]].append((r["id"], r["cluster"], r["f0"], r["f1"], r["f2"]))
    assert len(runs) == len(user_fits) + 4
    for (mask, k), points in runs.items():
        assert sorted(points) == sorted(user_fits["100110" if mask == "k" else mask, k])


def test_sizes_and_centroids_of_single_fits(spark, base, user_fits, asker_fit):
    labels = Counter(p[1] for p in user_fits["100110", 3])
    for r in queries.kmeans_fit_users_centroids(spark, base).collect():
        own = np.array([p[2:] for p in user_fits["100110", 3] if p[1] == r["cluster"]])
        assert r["n"] == labels[r["cluster"]]
        assert [r["c0"], r["c1"], r["c2"]] == pytest.approx(own.mean(0).tolist(), abs=1e-6)
    sizes = Counter(asker_fit[1].values())
    close(rows(queries.cluster_askers_sizes(spark, base)), [(c, sizes[c], sizes[c] / sizes.total()) for c in range(3)])


def test_silhouettes_equal_all_pairs(spark, base, user_fits):
    want = {}
    for run, points in user_fits.items():
        x, labels = np.array([p[2:] for p in points]), np.array([p[1] for p in points])
        pairs = ((x[:, None] - x[None]) ** 2).sum(2)
        clusters = np.unique(labels)
        scores = np.zeros(len(x))
        for i, own in enumerate(labels):
            same = (labels == own).sum()
            if same > 1 and len(clusters) > 1:
                a = pairs[i, labels == own].sum() / (same - 1)
                b = min(pairs[i, labels == c].mean() for c in clusters if c != own)
                scores[i] = (b - a) / max(a, b) if max(a, b) else 0
        want[run] = scores.mean()
    got = run_quality.choose_k_users(spark, base).collect()
    assert {(r["mask"], r["k"]): r["silhouette"] for r in got} == pytest.approx(want, rel=1e-7)
    for mask in {m for m, _ in want}:
        best = max((k for m, k in want if m == mask), key=lambda k: want[mask, k])
        assert [r["k"] for r in got if r["mask"] == mask and r["chosen"]] == [best]


def test_stability_over_seeds(spark, base, user_fits):
    got = {(r["mask"], r["k"], r["seed"]): r for r in run_quality.cluster_stability_users(spark, base).collect()}
    assert len(got) == 5 * len(user_fits)
    for r in queries.sweep_cost_users(spark, base).collect():
        assert got[r["mask"], r["k"], 42]["cost"] == pytest.approx(r["cost"], rel=1e-9)
    run = ("100110", 4)
    points = user_fits[run]
    named = {}
    for p in points:
        named[p[2:]] = min(named.get(p[2:], p[0]), p[0])
    fits = {}
    for seed in range(42, 47):
        order = sorted(named, key=lambda v: (hashlib.md5(f"{seed}:{named[v]}".encode()).hexdigest(), named[v], v))
        fits[seed] = lloyd(np.array([p[2:] for p in points]), order[: run[1]])[1]
    index = {}
    for a, b in combinations(fits, 2):
        together = [(f[:, None] == f[None]) for f in (fits[a], fits[b])]
        upper = np.triu_indices(len(points), 1)
        one, other = (t[upper] for t in together)
        both, total = (one & other).sum(), len(one)
        expected = one.sum() * other.sum() / total
        index[a, b] = 1.0 if (one == other).all() else (both - expected) / ((one.sum() + other.sum()) / 2 - expected)
    for seed in fits:
        want = sum(v for pair, v in index.items() if seed in pair) / 4
        assert got[*run, seed]["agreement"] == pytest.approx(want, rel=1e-9)


def test_groupings_without_any_pair_agree():
    assert stability.adjusted_rand({(0, 0): 1, (1, 1): 1}) == 1.0
    assert stability.adjusted_rand({(0, 0): 1, (0, 1): 1}) == 0.0


def test_new_users_are_labelled_from_the_old_ones(spark, base, users):
    def number(text):
        return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text or "") else 0.0

    keyed = [u for u in users if u.get("AccountId")]
    is_new = [bool(day(u.get("CreationDate")) and day(u["CreationDate"]) >= date(2016, 1, 1)) for u in keyed]
    want = []
    for mask, cols in (("100110", ("Reputation", "Views", "UpVotes")), ("100011", ("Reputation", "UpVotes", "DownVotes"))):
        x = np.array([[number(u.get(c)) for c in cols] for u in keyed])
        old = x[~np.array(is_new)]
        high = old.max(0)
        scaled = np.where(high == 0, 0.0, (x - old.min(0)) / np.where(high == 0, 1, high))
        named = {}
        for u, new, v in zip(keyed, is_new, map(tuple, scaled.tolist())):
            if not new:
                named[v] = min(named.get(v, u["AccountId"]), u["AccountId"])
        order = sorted(named, key=lambda v: (hashlib.md5(f"42:{named[v]}".encode()).hexdigest(), named[v], v))
        for k in (3, 4, 5, 6):
            centres, _, _ = lloyd(scaled[~np.array(is_new)], order[:k])
            for u, new, v in zip(keyed, is_new, scaled):
                if new:
                    want.append((mask, k, u["AccountId"], int(np.sqrt(((centres - v) ** 2).sum(1)).argmin()), *v.tolist()))
    close(rows(user_model.label_new_users(spark, base)), sorted(want))


def test_saved_model_labels_each_user_alone(spark, scratch):
    old = spark.createDataFrame([(f"u{i}", float(i), float(i % 3), 0.0) for i in range(30)], "id string, Reputation double, Views double, UpVotes double")
    user_model.fit_model(old, [("100110", 2), ("100110", 3)], f"{scratch}/model")
    model = user_model.SavedModel.read(spark, f"{scratch}/model")
    new = spark.createDataFrame([("far", 1000.0, 0.0, 5.0), ("low", -3.0, 0.0, 0.0)], old.schema)
    both = rows(model.label(new))
    assert both == sorted(r for name in ("far", "low") for r in rows(model.label(new.where(f"id = '{name}'"))))
    assert {r[4] for r in both if r[2] == "far"} == {1000 / 29} and {r[6] for r in both} == {0.0}
    with pytest.raises(FileExistsError):
        user_model.fit_model(old, [("100110", 2)], f"{scratch}/model")
