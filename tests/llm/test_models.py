"""Divergence of sources, text likelihood and vector clusters against plain
versions, on small tables made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from telesight.llm import centroids, divergence, language_model

SCHEMA = "doc_id long, text string, lang string, source string, n int, value string, row int"


@pytest.fixture(scope="module")
def rows():
    """Texts with nulls, repeated rows, a source without terms, a language
    without counted ones, and columns named like those the operators add."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("the", "Größe", "ñandú", "I", "x7y") for b in "abcdefghijkl"]
    rows = [(None, None, None, None), (900, "", "en", ""), (901, "12 ,.", "en", "digits"), (902, "only here", "xx", "a"), (903, None, "xx", "b")]
    for k in range(120):
        lang, source = rng.choice(["en", "en", "de", None]), f"s{min(rng.randrange(9), 5)}"
        own = vocabulary[: rng.choice([10, 60])]
        rows.append((k, " ".join(rng.choices(own, k=rng.randrange(1, 80))) + rng.choice(["", ".\n", " end"]), lang, source))
    rows += rows[10:13]
    return [(*r, 1, "x", i) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_divergence(rows, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        found = term.findall((text or "").translate(lower))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence(docs, rows, monkeypatch):
    found = divergence.source_divergence(docs, top_terms=7).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(rows, 7)
    # The same in many blocks, with few entries looked up at a time.
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 20)
    monkeypatch.setattr(divergence, "LOOKED_UP", 3)
    assert set(map(tuple, divergence.source_divergence(docs, top_terms=7).collect())) == plain_divergence(rows, 7)


def plain_counts(rows):
    tokens = lambda text: [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    known = Counter(t for i, text, *_ in rows if not held(i) for t in tokens(text))
    total = sum(known.values())
    each = lambda t: math.log10((known[t] + 0.5) / (total + 0.5 * (len(known) + 1)))
    return sorted(
        (-1 if i is None else i, held(i), len(tokens(text)), sum(known[t] > 0 for t in tokens(text)), total, round(sum(map(each, tokens(text))), 6))
        for i, text, *_ in rows
    )


def test_likelihood(docs, rows, monkeypatch):
    def digest(found):
        return sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:5], round(r["base_score"], 6)) for r in found)

    found = language_model.score_documents(docs).collect()
    assert digest(found) == plain_counts(rows)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) - len(held)
    # The same with rare words alone, and with the filter in many slices and parts.
    monkeypatch.setattr(language_model, "FREQUENT", 1)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 2000)
    monkeypatch.setattr(language_model, "PART_BYTES", 3000)
    parts = language_model.score_documents(docs).collect()
    assert digest(parts) == plain_counts(rows)
    scores = lambda found: np.array([r["score"] for r in sorted(found, key=lambda r: (r["doc_id"] or -1, r["n_tokens"]))])
    assert np.abs(scores(parts) - scores(found)).mean() < 1  # other false positives


def test_filter_reads_counts_back():
    rng = np.random.default_rng(2)
    run, other = np.split(rng.integers(0, 2**64, 60_000, np.uint64, endpoint=False), [30_000])
    count = rng.zipf(1.7, len(run)).clip(1, 10**12)
    bits = language_model.make_slice(run, count)
    row = {"slice": 0, "bits": bits.tobytes()}
    part = language_model.FilterPart(1, [row])
    expected = np.searchsorted(language_model.STARTS, count, side="right")
    assert (part.levels(run) >= expected).all()
    assert (part.levels(run) == expected).mean() > 0.97
    assert (part.levels(other) > 0).mean() < 0.03
    assert (np.abs(np.log(language_model.COUNTS[expected] / count)) < 0.5).all()


def test_runs_stay_within_texts():
    import pyarrow as pa

    hashes, bounds = language_model.tokens(pa.array(["a b", None, "A  b\n", "b"]))
    assert np.diff(bounds).tolist() == [4, 2, 4, 3]
    assert (hashes[:4] == hashes[6:10]).all()
    lengths = [(ends.tolist(), run) for ends, run in language_model.runs(hashes, bounds, 3)]
    assert lengths[1][0] == [1, 2, 3, 5, 7, 8, 9, 11, 12]
    assert lengths[2][0] == [2, 3, 8, 9, 12]
    assert lengths[2][1][0] == lengths[2][1][2] and len(set(lengths[2][1].tolist())) == 3


def plain_clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if groups[j] else c for j, c in enumerate(centers)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    return Counter((i, j, d, sum(e for _, h, e in found if h == j), sum(e for *_, e in found), tuple(centers[j])) for i, j, d in found)


@pytest.mark.parametrize(("k", "size", "spread"), [(5, 4, 0.02), (16, 8, 1.0), (40, 3, 0.1)])
def test_clusters(spark, k, size, spread):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(0, spread) for _ in range(size)]) for i in range(150)]
    rows += rows[:9] + [(None, rows[0][1]), (500, None), (501, []), (502, [1.0] * (size + 1)), (503, [None] * size), (504, [math.nan] * size), (505, [math.inf] * size)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = centroids.cluster_vectors(vectors, k=k, size=size).collect()
    assert Counter((*r[:5], tuple(r[5])) for r in found) == plain_clusters(rows, k, 3, size)


def test_fewer_vectors_than_clusters(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert {r["cluster"] for r in centroids.cluster_vectors(vectors, size=2).collect()} == {0}


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_rows_or_with_one_null_row(spark, n):
    docs = spark.createDataFrame([(None,) * 7] * n, SCHEMA)
    assert divergence.source_divergence(docs).count() == 0
    assert language_model.score_documents(docs).count() == n
    assert centroids.cluster_vectors(spark.createDataFrame([(None, None)] * n, "vec_id long, embedding array<float>")).count() == 0
