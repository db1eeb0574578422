"""Resampling, benchmark passages and clustering against brute force, on small tables with odd rows."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tessera.llm import clustering, decontamination, resampling

# Extra columns with names that the operators use themselves.
DOCS = "doc_id bigint, text string, score string, words string, text_key int, n int"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "other", "other", 1, 2) for i, t in rows], DOCS)


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.fixture(scope="module")
def benchmark():
    """Made-up benchmark items: long, overlapping, repeated, short, and without words."""
    rng = np.random.default_rng(3)
    long = [" ".join(rng.choice([f"q{i}" for i in range(60)], 25)) for _ in range(6)]
    return [*enumerate(long, 5), (20, " ".join(long[0].split()[5:18])), (21, long[1]), (21, long[1]), (22, "Rare, pair"), (23, "same " * 14),
            (24, None), (25, " .,! "), (None, "nameless item words"), (100, "Ünï-çode"), (101, "solitary")]


@pytest.fixture(scope="module")
def texts(benchmark):
    """Made-up documents: some repeat passages of the items, and some are odd."""
    rng = np.random.default_rng(4)
    vocabulary = [f"q{i}" for i in range(60)] + ["The", "of", "42", "naïve", "日本語"]

    def filler(n):
        return " ".join(rng.choice(vocabulary, n))
    items = [t for _, t in benchmark]
    rows = [(i, filler(int(rng.integers(1, 90)))) for i in range(30)]
    rows += [(50, f"{filler(9)} {items[0]} {filler(30)} {items[0].upper()}"), (51, f"{filler(4)}\n{items[1].replace(' ', '  -- ')}"),
             (52, " ".join(items[2].split()[:9])), (53, " ".join(items[2].split()[3:13])), (54, "a RARE (pair) of same " + "same " * 40),
             (55, items[3] + "x"), (56, f"x{items[3]}"), (57, "nameless item words"), (58, "pair rare"), (59, "ünï çode Ünï_çode"),
             (60, None), (61, ""), (62, " \t\n.,"), (None, f"no id {items[4]}"), (None, None), (50, "another text of a repeated id"),
             (63, items[0]), (63, items[0]), (64, "w" * 1_100_000 + " solitary " + "w" * 1_100_000),
             (65, f"{filler(60_000)} {items[5]} {filler(9)}"), (66, "solitary\0solitary"), (67, "solitary")]
    return rows


def test_benchmark_passages_match_a_plain_search(spark, texts, benchmark):
    windows = {}
    for item, text in benchmark:
        words = _words(text)
        n = min(len(words), decontamination.WINDOW)
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)

    def search(doc_id, text):
        words, hit, items = _words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit |= set(range(i, i + n))
                    items |= found - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        return doc_id, len(words), len(hit), len(items), digest, bool(hit)
    want = sorted((search(*row) for row in texts), key=str)
    assert sum(row[-1] for row in want) > 10
    got = decontamination.benchmark_overlap(_docs(spark, texts), _items(spark, benchmark)).collect()
    assert sorted(map(tuple, got), key=str) == want


def test_benchmark_passages_of_empty_tables(spark, benchmark):
    assert decontamination.benchmark_overlap(_docs(spark, []), _items(spark, benchmark)).collect() == []
    got = decontamination.benchmark_overlap(_docs(spark, [(1, "some words")]), _items(spark, [])).collect()
    assert [tuple(r)[:4] for r in got] == [(1, 2, 0, 0)]


def test_resampling_matches_plain_counts(spark, texts, benchmark):
    def runs(text):
        w = _words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    s, t = (np.bincount([b for _, text in rows for b in runs(text)], minlength=10_000) for rows in (texts, benchmark))
    gain = [math.floor(1000 * math.log(float(b + 1) * float(s.sum() + 10_000) / (float(a + 1) * float(t.sum() + 10_000)))) for a, b in zip(s.tolist(), t.tolist())]
    want = []
    for doc_id, text in texts:
        own = runs(text)
        weight = sum(gain[b] for b in own)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([doc_id, len(own), weight, score, None])
    large = [row for row, (_, text) in zip(want, texts) if len(_words(text)) >= 20]
    drawn = sorted((r for r in large if r[3] is not None), key=lambda r: (-r[3], r[0], r[1]))[:30 * len(large) // 100]
    for rank, row in enumerate(drawn, 1):
        row[4] = rank
    assert len(drawn) > 5
    got = resampling.resampled_documents(_docs(spark, texts), _items(spark, benchmark), percent=30).collect()
    assert sorted(map(list, got), key=str) == sorted(want, key=str)


def test_resampling_of_empty_tables(spark, benchmark):
    assert resampling.resampled_documents(_docs(spark, []), _items(spark, benchmark)).collect() == []
    got = resampling.resampled_documents(_docs(spark, [(1, "some words"), (2, None)]), _items(spark, [])).collect()
    assert sorted((r["doc_id"], r["n_features"], r["rank"]) for r in got) == [(1, 3, None), (2, 0, None)]


def _clusters(vectors, k, rounds):
    """Plain clustering of (id, integer vector) rows: every vector compared with all centroids."""
    order = sorted(vectors, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centroids = [v for _, v in order[:k]]
    x = np.array([v for _, v in vectors], dtype=object)
    for step in range(rounds + 1):
        away = np.array([[((v - np.array(c, dtype=object)) ** 2).sum() for c in centroids] for v in x])
        own = [min(range(len(centroids)), key=lambda j: (row[j], j)) for row in away]
        if step < rounds:
            centroids = [[sum(col) // own.count(j) for col in zip(*(v for v, c in zip(x, own) if c == j))] if j in own else centroids[j]
                         for j in range(len(centroids))]
    best = [int(row[c]) for row, c in zip(away, own)]
    return [(i, c, d, sum(b for b, o in zip(best, own) if o == c), sum(best), hashlib.sha256(",".join(map(str, map(int, centroids[c]))).encode()).hexdigest())
            for (i, _), c, d in zip(vectors, own, best)]


@pytest.mark.parametrize(("rows", "k"), [(300, 7), (5, 7), (60, 1)])
def test_clusters_match_plain_clustering(spark, rows, k):
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(6, 4)) * 3
    table = [(i, [float(v) for v in centres[i % 6] + rng.normal(size=4)]) for i in range(rows)]
    table += [(i + 1000, table[0][1]) for i in range(9)] + [(3, table[3][1]), (None, [0.0, 1.0, -1.0, 0.5]), (2000, [0.0] * 4), (2001, [9000.5, 0.0, 0.0, -7.25])]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 5), (3003, [1.0, None, 1.0, 1.0]), (3004, [1.0, float("nan"), 1.0, 1.0]),
           (3005, [float("-inf"), 1.0, 1.0, 1.0]), (3006, [1e30, 1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 5) for i, v in table + odd], "vec_id bigint, embedding array<double>, cluster int")
    want = _clusters([(i, [math.floor(256 * x) for x in v]) for i, v in table], k, 5)
    got = clustering.cluster_vectors(df, k=k, dims=4).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert clustering.cluster_vectors(df.limit(0), dims=4).collect() == []


def test_loosened_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(8)
    old = rng.normal(size=(5, 3)) * 4
    new = old + rng.normal(size=(5, 3))
    radius = rng.uniform(0.5, 3, 5)
    bound = clustering.approach(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    for i in range(5):
        way = rng.normal(size=(4000, 3))
        x = old[i] + way / np.linalg.norm(way, axis=1)[:, None] * radius[i]
        others = [j for j in range(5) if j != i]
        nearer = max((np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)).max() for j in others)
        assert nearer <= bound[i] <= drift[others].max()
    assert bound.mean() < 0.95 * drift.max()


def test_most_vectors_keep_their_centroid_without_a_scan():
    rng = np.random.default_rng(9)
    centroids = rng.integers(-1000, 1000, (8, 16))
    x = centroids[rng.integers(0, 8, 500)] + rng.integers(-50, 50, (500, 16))
    cluster, distance, others, scanned = clustering.reassign(x, np.zeros(500, "i4"), np.zeros(500), centroids)
    assert scanned == 500
    moved = centroids + rng.integers(-9, 9, centroids.shape)
    radius = np.array([np.sqrt(distance[cluster == j].max()) for j in range(8)])
    loosened = others - clustering.approach(centroids.astype("f8"), moved.astype("f8"), radius)[cluster]
    again, _, _, scanned = clustering.reassign(x, cluster, loosened, moved)
    assert scanned < 50
    assert (again == clustering.squared_distances(x, moved).argmin(axis=1)).all()
