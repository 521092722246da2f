"""Periodic runs, text scores and whitening, held against plain Python on invented rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import jobs
from shopfloor.llm.periods import periodic_runs
from shopfloor.llm.scoring import score_texts
from shopfloor.llm.whitening import principal_components, whiten
from tests.llm.conftest import invented_words

DOCS = "doc_id long, text string, runs string, version string, key int, n int"


def table(spark, texts: dict | list):
    """Documents with further columns whose names the operators use themselves."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", None, 1, None) for i, t in pairs], DOCS)


def plain_runs(words: list[str], least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period), by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if i > start and length >= max(least, repeats * p):
                found.setdefault((start, length), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def looping_words(rng: random.Random) -> list[str]:
    out: list[str] = []
    for _ in range(rng.randrange(5)):
        unit = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40, 64]))]
        size = rng.randrange(6 * len(unit) + 30)
        out += (unit * (size // len(unit) + 1))[:size] + [str(rng.randrange(3)) for _ in range(rng.randrange(9))]
    return out


def test_periodic_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(3)
    texts = {i: " ".join(looping_words(rng)) for i in range(150)}
    texts[150] = "\n\t".join(["same"] * 30_000) + " "
    got = {r["doc_id"]: r for r in periodic_runs(spark, table(spark, texts)).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = text.encode().split()
        runs = plain_runs(words) if i < 150 else [(0, 29_999, 1)]
        assert [tuple(r) for r in got[i]["runs"]] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i]["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert sum(len(r["runs"]) > 1 for r in got.values()) > 20


def test_periodic_runs_of_odd_rows(spark):
    loop = "a b " * 12
    rows = [(1, loop), (1, loop), (1, "a b"), (None, loop), (None, None), (2, None), (3, ""), (4, " \n "), (5, "Ab ab " * 12)]
    got = periodic_runs(spark, table(spark, rows)).collect()
    found = Counter((r["doc_id"], r["collapsed"], len(r["runs"])) for r in got)
    assert found == Counter([
        (1, "a b", 1), (1, "a b", 1), (1, "a b", 0), (None, "a b", 1), (None, "", 0), (2, "", 0), (3, "", 0), (4, "", 0), (5, "Ab ab", 1),
    ])
    assert periodic_runs(spark, table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(spark, table(spark, []), min_words=10)


def test_run_digests(spark):
    words = [*"abc" * 10, "x", *"de" * 15, "y"]
    rows = {r["doc_id"]: r for r in jobs.run_digests(spark, table(spark, {1: " ".join(words), 2: None})).collect()}
    assert tuple(rows[1][:6]) == (1, 2, 31, 30, 2, 15_000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,30,3\n31,30,2\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b c x d e y").hexdigest()
    assert tuple(rows[2]) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def tree_score(train: list[str], text: str, depth: int) -> float:
    """Log10 probability of a text, by context-tree weighting with recursion over the whole tree."""
    end = bytes([255])
    plain = [b" ".join(t.lower().encode().split()) + end for t in train]
    counts: dict = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for t in plain:
        padded = end * depth + t
        for i in range(depth, len(padded)):
            for k in range(8):
                node, bit = (1 << k) | (padded[i] >> (8 - k)), padded[i] >> (7 - k) & 1
                for d in range(depth + 1):
                    counts[padded[i - d : i], node][bit] += 1
                    if d:
                        children[padded[i - d + 1 : i], node].add(padded[i - d : i])

    def block(context, node):
        a, b = counts[context, node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def mixed(context, node):
        own = block(context, node)
        if len(context) == depth:
            return own
        below = sum(mixed(c, node) for c in children[context, node])
        return math.log(0.5 * math.exp(own - max(own, below)) + 0.5 * math.exp(below - max(own, below))) + max(own, below)

    def chance(past, node, bit, d=0):
        context = past[len(past) - d :]
        seen = counts[context, node]
        own = (seen[bit] + 0.5) / (sum(seen) + 1)
        longer = past[len(past) - d - 1 :]
        if d == depth or (longer, node) not in counts:
            return own
        share = 0.5 * math.exp(block(context, node) - mixed(context, node))
        return share * own + (1 - share) * chance(past, node, bit, d + 1)

    padded = end * depth + b" ".join(text.lower().encode().split()) + end
    total = 0.0
    for i in range(depth, len(padded)):
        for k in range(8):
            node, bit = (1 << k) | (padded[i] >> (8 - k)), padded[i] >> (7 - k) & 1
            total += math.log10(chance(padded[i - depth : i], node, bit))
    return total


def test_text_scores_equal_a_plain_context_tree(spark):
    rng = random.Random(8)
    texts = {i: " ".join(invented_words(rng, 12, 9)) for i in range(12)}
    texts |= {12: "Wholly OTHER words", 13: "", 14: None, 15: " w1\n\n W2  ", 16: "w1 w2"}
    got = {r["doc_id"]: r for r in score_texts(spark, table(spark, texts), F.col("doc_id") < 10, depth=2).collect()}
    train = [texts[i] for i in range(10)]
    tokens = Counter(w for t in train for w in [*t.lower().split(), None])
    for i, text in texts.items():
        assert got[i]["score"] == pytest.approx(tree_score(train, text or "", 2), rel=1e-6)
        own = [*(text or "").lower().split(), None]
        base = sum(math.log10((tokens[w] + 1) / (tokens.total() + len(tokens) + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(w in tokens for w in own))
        assert (got[i]["train_tokens"], got[i]["train"]) == (tokens.total(), i < 10)
    assert got[15]["score"] == got[16]["score"]
    assert got[13]["score"] == got[14]["score"]


def test_rare_entries_count_like_frequent_ones(spark, monkeypatch):
    rng = random.Random(9)
    docs = table(spark, {i: " ".join(invented_words(rng, 30)) for i in range(20)})
    whole = {r["doc_id"]: r for r in score_texts(spark, docs, F.col("doc_id") > 3).collect()}
    import shopfloor.llm.scoring as scoring

    monkeypatch.setattr(scoring, "frequent_values", lambda values, kind, own=scoring.frequent_values: own(values.where("n % 3 = 0"), kind))
    for r in score_texts(spark, docs, F.col("doc_id") > 3).collect():
        assert r["score"] == pytest.approx(whole[r["doc_id"]]["score"])
        assert r["base_score"] == pytest.approx(whole[r["doc_id"]]["base_score"])
        assert r["n_known"] == whole[r["doc_id"]]["n_known"]


def test_text_scores_of_odd_tables(spark):
    nobody = score_texts(spark, table(spark, [(1, "ab"), (None, "ab"), (1, "ab")]), F.lit(None).cast("boolean")).collect()
    assert [r["score"] for r in nobody] == pytest.approx([3 * math.log10(1 / 256)] * 3)
    assert {(r["train_tokens"], r["n_known"]) for r in nobody} == {(0, 0)}
    assert score_texts(spark, table(spark, []), F.lit(True)).count() == 0


def test_components_equal_a_symmetric_solver():
    rng = np.random.default_rng(1)
    for trial in range(24):
        n = int(rng.integers(1, 40))
        rows = rng.standard_normal((80, n)) * 10.0 ** rng.uniform(-3, 3)
        rows = [rows, rows * np.logspace(0, -5, n), rows[:, :1] @ rng.standard_normal((1, n))][trial % 3]
        a = np.eye(n) if trial == 0 else rows.T @ rows
        variances, parts = principal_components(a)
        assert np.allclose(variances, np.linalg.eigvalsh(a)[::-1], atol=1e-12 * variances[0])
        assert np.allclose(a @ parts, parts * variances, atol=1e-11 * variances[0])
        assert np.allclose(parts.T @ parts, np.eye(n), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    points = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).tolist()
    odd = [None, [], [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*points, *points[:1] * 200, *odd])] + [(None, points[0], 1)]
    table, model = whiten(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int"))
    got = table.collect()
    assert sorted((r["vec_id"] for r in got if r["vec_id"] is not None)) == list(range(500)) and len(got) == 501
    x = np.floor(np.array(points) * 256)
    assert model.n == 300 and model.sums == x.sum(0).tolist() and model.identity_error < 1e-10
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ parts[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = np.array([r["whitened"] for r in sorted(got, key=lambda r: (r["vec_id"] is None, r["vec_id"]))[:300]])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)


def test_vectors_without_spread_have_no_components(spark):
    kind = "vec_id long, embedding array<double>"
    table, model = whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind))
    assert [r["whitened"] for r in table.collect()] == [[], []] and model.n == 1
    flat, _ = whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], kind))
    assert [abs(r["whitened"][0]) for r in flat.collect()] == pytest.approx([1.0, 1.0])
    empty, model = whiten(spark, spark.createDataFrame([], kind))
    assert empty.count() == 0 and model is None
