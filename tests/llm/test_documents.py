"""The document operators against plain versions, on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from telesight.llm import copies, lines, mixing, packing, passages, privacy, quality, simhash, tokens

GAP = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, hash int"


def words_of(text):
    return [w for w in GAP.split(text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages and lines, nulls, empty
    and long texts, and columns named like those the operators add."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["Größe", "naïve,", "END."]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = say(30), "A licence line that is long enough to count: " + say(4)
    texts = [None, "", " \t ", "one", "two words", say(5000)]
    for k in range(60):
        own = [say(rng.randint(3, 60)) for _ in range(4)]
        if k % 3 == 0:
            own.insert(1, passage)
        if k % 4 == 0:
            own += [line if k % 8 else f"  {line.upper()}\r"]
        texts.append("\n".join(own))
    texts += [texts[10], texts[10].replace(" ", "  "), texts[12] + " more", texts[12].upper()]
    return [(i * 7 % 101, t, "en", None if i % 11 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_copies(docs, rows, monkeypatch):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[GAP.sub(" ", t or "")].append(i)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    columns = ("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert set(map(tuple, copies.mark_copies(docs).select(*columns).collect())) == expected
    # The same when frequent texts are split over partitions.
    split = lambda rows, key: real(rows, key, share=1e-9, least=2)
    real = copies.frequent
    monkeypatch.setattr(copies, "frequent", split)
    assert set(map(tuple, copies.mark_copies(docs).select(*columns).collect())) == expected
    kept = copies.drop_copies(docs)
    assert kept.schema == docs.schema and kept.count() == len(groups)


def test_lines(docs, rows, monkeypatch):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(str.maketrans(lines.UPPER, lines.LOWER))
    held = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and max(held[key(line)]) != i
    expected = {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t, *_ in rows}
    result = lambda: dict(lines.drop_repeated_lines(docs).select("row.doc_id", "kept_text").collect())
    assert {i: t or "" for i, t in result().items()} == expected
    real = lines.frequent
    monkeypatch.setattr(lines, "frequent", lambda rows, key: real(rows, key, share=1e-9, least=2))
    assert {i: t or "" for i, t in result().items()} == expected


def test_passages(docs, rows):
    first = {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        own = words_of(t)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    expected = {}
    for i, t, *_ in rows:
        own = words_of(t)
        keep = [True] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                keep[k : k + 13] = [False] * 13
        expected[i] = (" ".join(w for w, k in zip(own, keep) if k), len(own), keep.count(False))
    found = {r.doc_id: tuple(r)[1:] for r in passages.drop_repeated_passages(docs).collect()}
    assert found == expected and any(n for _, _, n in expected.values())


def test_near_duplicates(docs, rows):
    def fingerprint(text):
        own = words_of((text or "").translate(str.maketrans(lines.UPPER, lines.LOWER)))
        runs = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.drop_near_duplicates(docs).count() == len(set(group.values()))


def test_two_flipped_bits_are_linked_and_three_are_not(spark):
    pairs = [(0, 0b101), (0xFF << 40, 0xFF << 40 | 0b111), (-(2**63) + 0xFF00, -(2**63) + 0xFF05)]
    prints = spark.createDataFrame([(p,) for pair in pairs for p in pair], "print long")
    assert {tuple(sorted(r)) for r in simhash.near_links(prints).collect()} == {pairs[0], pairs[2]}


def test_mix(docs, rows):
    found = mixing.mix_sources(docs).select("row.source", "size", "source_size", "target", "taken").collect()
    taken, targets = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(n for _, n in targets.values()))
    for source, (target, _) in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    assert sorted(mixing.take_mix(docs).collect(), key=str) == sorted(mixing.take_mix(docs).collect(), key=str)


def test_small_sources_get_their_target_in_a_large_corpus(spark, monkeypatch):
    """The texts are numbers that stand for so many words, 300 million in all."""
    monkeypatch.setattr(mixing, "word_count", lambda text: text.cast("long"))
    sizes = [("large", 1_000_000)] * 300 + [("tiny", 200)] * 3 + [("small", 340)] * 4 + [("word", 1)]
    docs = spark.createDataFrame([(i, str(n), source) for i, (source, n) in enumerate(sizes)], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, lambda rank: 1).toPandas()
    found["source"] = [r["source"] for r in found["row"]]
    assert (found["taken"] <= 3 * found["size"]).all()
    assert found["taken"].sum() == round(found.groupby("source")["target"].first().sum())
    for _, own in found.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1


def test_cut_texts_are_the_words_that_the_mix_chose(spark):
    texts = {i: [f"{i}.{k}" for k in range(150)] for i in range(240)}
    docs = spark.createDataFrame([(i, " ".join(t), f"s{i % 4}") for i, t in texts.items()], "doc_id long, text string, source string")
    expected, inner = [], 0
    for r in mixing.mix_sources(docs).select("row.doc_id", "taken", "first").collect():
        run = (texts[r.doc_id] * 5)[r.first : r.first + r.taken]
        cuts = [0, *range(150 - r.first, r.taken, 150), r.taken]
        expected += [" ".join(run[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        inner += r.first > 0
    assert inner
    assert sorted(r.text for r in mixing.take_mix(docs).collect()) == sorted(expected)


def test_highest_quotients_take_the_seats():
    votes = np.array([53.0, 24.0, 23.0])
    for seats in range(1, 40):
        have = np.zeros(3, int)
        for _ in range(seats):
            have[np.argmax(votes / (2 * have + 1))] += 1
        assert mixing.sainte_lague(votes, seats, np.full(3, 1000)).tolist() == have.tolist()


def test_whole_blocks_go_to_the_shards_with_the_highest_quotients(monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 10)
    words = np.array([530, 240, 237, 4])
    for quota in (0, 7, 10, 1004, 1500, 3030, 3033):
        blocks, most = np.zeros(4, int), 3 * words // 10
        for _ in range(min(quota // 10, most.sum())):
            blocks[np.argmax(np.where(blocks < most, words / (2 * blocks + 1), -1))] += 1
        found = mixing.shard_quotas(words, quota)
        assert found.sum() == quota and (found <= 3 * words).all()
        rest = found - 10 * blocks
        assert (rest >= 0).all() and rest.sum() == quota - 10 * blocks.sum()


def test_shards_of_a_mix_are_bounded_in_rows(spark, monkeypatch):
    """A source of short and empty texts, half of them without an id, is cut like one of long texts."""
    monkeypatch.setattr(mixing, "SHARD_ROWS", 100)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    docs = [(i if i % 2 else None, f"w{i} " * (i % 4), "hot" if i % 3 else "cold") for i in range(3000)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    most, shard_quotas = spark.sparkContext.accumulator(0), mixing.shard_quotas

    def counted(words, quota):
        most.add(len(words))
        return shard_quotas(words, quota)

    monkeypatch.setattr(mixing, "shard_quotas", counted)
    found = mixing.mix_sources(docs).selectExpr("row.source", "size", "target", "taken").toPandas()
    assert len(found) == 3000 and most.value >= 30
    assert (found["taken"] <= 3 * found["size"]).all()
    for _, own in found.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1


def test_equal_rows_are_packed_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 50)
    items = spark.range(3000).selectExpr("cast(null as long) doc_id", "7L size", "'s' source", "cast(null as long) cluster")
    found = packing.pack(items, 100, 100).toPandas()
    assert len(found) == 3000 and found["n_words"].sum() == 21000
    assert found.groupby("bin_id").size().max() == 14
    assert (found.groupby(found["bin_id"] // 2**32).size() < 100).all()


def test_best_fit_takes_the_tightest_compatible_bin():
    """Against a plain search of all bins."""
    rng = random.Random(9)
    for _ in range(50):
        items = sorted(((rng.randint(1, 60), rng.randint(-1, 5), rng.randint(0, 2)) for _ in range(80)), reverse=True)
        bins, expected = [], []
        for size, cluster, source in items:
            fits = [
                (100 - sum(n for n, _, _ in b), k) for k, b in enumerate(bins)
                if sum(n for n, _, _ in b) + size <= 100 and sum(s == source for _, _, s in b) < 3
                and (cluster < 0 or all(c != cluster for _, c, _ in b))
            ]
            k = min(fits)[1] if fits else len(bins)
            if k == len(bins):
                bins.append([])
            expected.append((k, len(bins[k])))
            bins[k].append((size, cluster, source))
        assert packing.best_fit(*zip(*items), 100, 3) == expected


def test_packing_places_every_word_once_and_keeps_copies_apart(spark):
    rng = random.Random(5)
    items = [(i, rng.choice([0, 5, 40, 90, 250]), f"s{i % 4 and 1}", i // 3 if i % 2 else None) for i in range(400)]
    found = packing.pack(spark.createDataFrame(items, "doc_id long, size long, source string, cluster long"), 100, 4).toPandas()
    assert found.groupby("doc_id")["n_words"].sum().to_dict() == {i: n for i, n, *_ in items}
    placed = found[found["n_words"] > 0].merge(spark.createDataFrame(items, "doc_id long, a long, b string, cluster long").toPandas())
    assert placed.groupby("bin_id")["n_words"].sum().max() <= 100
    assert placed.groupby(["bin_id", "source"]).size().max() <= 4
    assert placed.dropna(subset="cluster").groupby(["bin_id", "cluster"]).size().max() == 1


def test_tokens_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokens.write_tokens(docs, file, str(tmp_path / "ids"))
    found, start = {r.doc_id: r for r in tokens.read_tokens(spark, str(tmp_path / "ids")).collect()}, 0
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_ID]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_no_frequent_pair_is_left_in_compressed_ids():
    rng = np.random.default_rng(4)
    passage, brk = rng.integers(0, 5000, 300), [tokens.BREAK]
    parts = [p for _ in range(40) for p in (passage, rng.integers(0, 300, 50), brk)]
    ids = np.concatenate([*parts, np.zeros(999), brk, brk]).astype(np.uint32)
    first, rules, symbols = tokens.compress(ids.copy())
    pairs = defaultdict(list)
    for k, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist())):
        if tokens.BREAK not in pair and pairs[pair][-1:] != [k - 1]:
            pairs[pair].append(k)
    assert max(map(len, pairs.values())) < tokens.MIN_COUNT
    assert tokens.expanded_lengths(first, rules).max() >= 300
    whole = [tokens.expand(first, rules, np.array([s], np.uint32)) if s != tokens.BREAK else [s] for s in symbols]
    assert np.concatenate(whole).tolist() == ids.tolist()


def test_odd_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    import pyarrow as pa

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's Σ.x,y ..,a \x01 b\x01c", "é. a̧,b c d", "x.,y 12.5,7 İI", "", None]
    texts += ["<|ENDOFTEXT|> <|endoftext|>", "J\u030c", "H\u0331 T\u0308 W\u030a", "End.Of,A.b"]
    ids, counts = tokens.WordEncoder(open(file, encoding="utf-8").read())(pa.array(texts))
    expected = [Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert np.split(ids, np.cumsum(counts)[:-1])[0].tolist() == expected[0]
    assert ids.tolist() == [i for e in expected for i in e]


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    rows = docs.join(labels, "doc_id").where(quality.held_out(docs["doc_id"]))
    scored = rows.select("quality", quality.quality_score(model, docs["text"]).alias("score")).toPandas()
    assert ((scored["score"] >= quality.THRESHOLD) == scored["quality"]).mean() > 0.95
    nothing = quality.train(docs, labels.limit(0))
    assert nothing.score(np.zeros((1, len(quality.FEATURES))))[0] > 0.99


def test_strict_private_spans_match_their_patterns():
    # Made-up data.
    text = "a.b@c.de@f.gh x@y q@r.st"
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert [(a, b) for a, _, b in privacy.strict_spans(text)] == [m.span() for m in email]
    text = "é +1 (564) 555-4526, 1.2.3.4.5; 300.1.1.1; 4111 1111 1111 1111, 4111111111111112"
    assert [text[a:b] for a, _, b in privacy.strict_spans(text)] == ["+1 (564) 555-4526", "1.2.3.4", "4111 1111 1111 1111"]


def test_private_spans_beyond_the_patterns(spark, sf01):
    """Made-up numbers and keys. What only looks private is left alone."""
    model = privacy.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    kinds = lambda text: [(kind, text[a:b]) for kind, a, b, _ in privacy.all_spans(text, model)]
    harmless = [
        "on 2024-01-15 12 people came", "a population 1402112000 strong", "see ISBN 9783161484100 or 978-3-1614-8410-0.", "between 1914-1918 and",
        "sum e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855 ok", "at example.org/articles/history/2019/overview now",
    ]
    assert [kinds(text) for text in harmless] == [[]] * len(harmless)
    key = "".join(np.random.default_rng(1).choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 1600))
    assert kinds(f'private_key = "{key}"') == [("secret", key)]
    assert kinds(f'api_key = "{"x" * 80}{key[:20]}7"') == [("secret", f"{'x' * 80}{key[:20]}7")]


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_rows_or_with_one_null_row(spark, n, tmp_path):
    docs = spark.createDataFrame([(None,) * 6] * n, SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert copies.drop_copies(docs).count() == n
    assert lines.drop_repeated_lines(docs).count() == n
    assert passages.drop_repeated_passages(docs).count() == n
    assert simhash.drop_near_duplicates(docs).count() == n
    assert mixing.mix_sources(docs).count() == n
    assert mixing.take_mix(docs).count() == 0
    assert quality.drop_low_quality(docs, labels).count() == n
    assert docs.select(privacy.private_spans(privacy.train(docs), docs["text"])).count() == n
    assert packing.pack(docs.selectExpr("doc_id", "0L size", "source", "1L cluster")).count() == n
    tokens.write_tokens(docs, file, str(tmp_path / "t"))
    assert tokens.read_tokens(spark, str(tmp_path / "t")).count() == n
