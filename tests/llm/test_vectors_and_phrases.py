"""Whitening, clusters and phrase search against plain recomputations, with odd rows and empty tables."""

import hashlib
import re

import numpy as np
import pytest

from clickyield.llm import clusters, phrases, whitening

VECTORS = "vec_id long, embedding array<float>, cluster int, X string"
ITEMS = "item_id long, text string, doc_id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors around four places, with copies, an outlier, incomplete ones and one of another length."""
    rng = np.random.default_rng(5)
    points = rng.normal(0, 0.1, (300, 6)) + rng.normal(0, 1, (4, 6))[rng.integers(0, 4, 300)]
    points[:40] = points[0]
    points[41] *= 50
    rows = [(i, p.tolist(), 0, "x") for i, p in enumerate(points)]
    rows += [(400, None, 0, "x"), (401, [], 0, "x"), (402, [1.0] * 5, 0, "x"), (None, points[60].tolist(), 0, "x")]
    rows += [(403 + i, [*points[3][:5].tolist(), odd], 0, "x") for i, odd in enumerate([None, float("nan"), float("-inf")])]
    return spark.createDataFrame(rows, VECTORS).repartition(3).checkpoint()


def complete(df, scale):
    rows = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding and len(r.embedding) == 6 and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all()]
    return [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * scale).astype(np.int64)


def test_whitening_matches_numpy(vectors):
    ids, x = complete(vectors, 64)
    kept = np.unique(x, axis=0)
    n, sums = len(kept), kept.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(kept.T, bias=True))
    want = np.abs((x - kept.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    rows = whitening.whiten(vectors).collect()
    assert len(rows) == 6 * len(ids) and {r.n for r in rows} == {n}
    got = {(r.vec_id, r.component): r for r in rows}
    for i, vec_id in enumerate(ids):
        for c in range(6):
            r = got[vec_id, c + 1]
            assert abs(r.whitened) == pytest.approx(want[i, c], abs=1e-9)
            assert r.deviation == sum(int(d) ** 2 for d in n * x[i] - sums)
            assert r.explained == pytest.approx(values[::-1][c] / values.sum()) and r.identity_error < 1e-9


@pytest.mark.parametrize("spread", [1, 200, 2**40])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (130, 5)) + 10**12
    sums, cross = whitening.cross_products(x)
    plain = x.astype(object)
    assert (sums == plain.sum(axis=0)).all() and (cross == plain.T @ plain).all()


def test_whitening_without_variance_or_rows(spark, vectors):
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, "x"), (2, [1.0, 2.0], 0, "x")], VECTORS)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, 0.0)] * 4
    assert whitening.whiten(vectors.limit(0)).collect() == []


def test_clusters_match_a_plain_computation(vectors):
    ids, x = complete(vectors, 1024)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:8]]
    nearest = lambda: np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    for _ in range(5):
        own = nearest().argmin(axis=1)
        centroids = np.array([x[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else centroids[c] for c in range(8)])
    own, distance = nearest().argmin(axis=1), nearest().min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, int(c), int(d), int(distance[own == c].sum()), int(distance.sum()), names[c]) for i, c, d in zip(ids, own, distance)]
    got = clusters.cluster(vectors, rounds=5, dims=6).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    centres = rng.integers(-9000, 9000, (6, 8))
    block = clusters.Block(centres[rng.integers(0, 6, 2000)] + rng.integers(-500, 500, (2000, 8)), 6)
    history = (centres + rng.integers(-900, 900, (6, 8)))[None]
    block.assign(history)
    for _ in range(6):
        history = np.concatenate([history, (history[-1] + rng.integers(-60, 60, (6, 8)))[None]])
        assert block.assign(history) < 2000
        assert (block.nearest == clusters.squared_distances(block.points, history[-1]).argmin(axis=1)).all()


def test_few_or_no_vectors_and_too_large_ones(spark, vectors):
    two = spark.createDataFrame([(1, [1.0, 2.0], 0, "x"), (2, [1.0, 2.0], 0, "x")], VECTORS)
    assert [(r.cluster, r.distance) for r in clusters.cluster(two, dims=2).collect()] == [(0, 0)] * 2
    assert clusters.cluster(vectors.limit(0)).collect() == []
    with pytest.raises(Exception, match="smaller scale"):
        clusters.cluster(spark.createDataFrame([(1, [1e9], 0, "x")], VECTORS), dims=1).collect()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(texts):
    """Passages of the documents, whole short texts, a shared one, and odd rows."""
    passages = [" ".join((texts[i] or "").split()[5:40]) for i in (6, 8, 9)]
    return [
        *enumerate(passages), (3, "Two, WORDS!"), (4, passages[1]), (4, passages[1]), (11, "not in any document"), (12, None), (13, " .. "),
        (14, "É ü 日本"), (15, " ".join(f"long{j}" for j in range(4990, 5000)) + " long0"), (None, "one"), (16, "same same line line"),
    ]


def test_phrases_match_a_plain_search(spark, docs, items, tmp_path, monkeypatch):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    want = []
    for r in docs.collect():
        text, hit, whose = words(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(text) - n + 1):
                if tuple(text[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    whose |= windows[tuple(text[i : i + n])]
        listed = ",".join(sorted(str(i) for i in whose if i is not None))
        want.append((r.doc_id, len(text), len(hit), len(whose), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    table = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    phrases.write_index(docs, str(tmp_path / "index"))
    for size in (phrases.PART_BYTES, 300):  # at once, and in several parts
        monkeypatch.setattr(phrases, "PART_BYTES", size)
        got = phrases.contaminated(spark, str(tmp_path / "index"), table).drop("n_near_items").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_edited_passages_are_near(spark, tmp_path):
    passage = [f"p{i}" for i in range(12)]
    edited = " ".join([*passage[:5], "new", *passage[6:]])
    texts = [edited, "p0 " + "x " * 40 + " ".join(passage[9:]), " ".join(passage), "p5 " * 9]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    phrases.write_index(docs, str(tmp_path / "index"))
    item = spark.createDataFrame([(7, " ".join(passage), "x")], ITEMS)
    got = {r.doc_id: (r["items"], r.near_items) for r in phrases.find_phrases(spark, str(tmp_path / "index"), item).collect()}
    assert got == {1: ([], ["7"]), 2: ([], []), 3: (["7"], ["7"]), 4: ([], [])}


def test_phrases_without_documents_or_items(spark, docs, nothing, tmp_path):
    none = spark.createDataFrame([], ITEMS)
    phrases.write_index(nothing, str(tmp_path / "empty"))
    assert phrases.contaminated(spark, str(tmp_path / "empty"), none).collect() == []
    phrases.write_index(docs, str(tmp_path / "index"))
    assert {r.contaminated for r in phrases.contaminated(spark, str(tmp_path / "index"), none).collect()} == {False}
