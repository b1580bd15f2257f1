"""How far the sources of each language are apart in their choice of words.

Shares of terms are whole parts of a billion with one count added to each term,
and two groups are apart by the sum over all terms of (p - q)^2 / q, rounded
down for each term. So every value is exact.

Most groups lack most terms, and there all have the same share, their baseline.
Differences between baselines and what one group's own terms add to them follow
from how many terms a group has with each count. What remains are terms that
both groups have. For these, blocks of terms are held as an index from term to
groups. Each group's terms are looked up there and scatter what they add into
one accumulator with a place for every other group: no pair of entries is ever
sent, only one sum for a pair of groups and a block.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.text import pieces
from telesight.sources.store import materialize

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # runs of letters; every byte of a non-ASCII character counts as one
SHARES = 1_000_000_000
BLOCK_ENTRIES = 50_000  # (term, source) entries in a block, about
LOOKED_UP = 2_000_000  # entries that one group's terms find at a time, about
GROUP = ["lang", "source"]


def _count_terms(batches):
    """Occurrences and documents of each term, added up over a few megabytes of text."""
    for piece in pieces(batches):
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in zip(*(column.to_pylist() for column in piece.columns)):
            terms = TERM.findall(text.encode().lower())  # of bytes, lower() changes A-Z alone
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        rows = [(*group, term.decode(), n, docs[group][term]) for group, own in counts.items() for term, n in own.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARES * (count + 1) / (total + terms)), in decimals so that nothing overflows."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(count + 1) * F.lit(SHARES), wide(total + terms))


def apart(p, q):
    """What a term adds to the distance of a group with share p from one with share q."""
    return (p - q) * (p - q) // q


def _from_baselines(batches):
    """For each group x and each other group y: the distance of y from x as if
    y had no terms, and what the terms of x add to that of x from y where y has none."""
    for batch in batches:
        for x in batch.to_pylist():
            p, k = np.array([(e["p"], e["terms"]) for e in x["shares"]], np.int64).reshape(-1, 2).T
            peers, low = [y["source"] for y in x["peers"]], np.array([y["p0"] for y in x["peers"]], np.int64)
            to_x = apart(low, x["p0"]) * (x["all_terms"] - k.sum())
            from_x = np.zeros_like(to_x)
            for share, terms in zip(p, k):
                to_x += terms * apart(low, share)
                from_x += terms * (apart(share, low) - apart(x["p0"], low))
            n = len(peers)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x["lang"]] * 2 * n), pa.array(peers + [x["source"]] * n), pa.array([x["source"]] * n + peers), pa.array(np.append(to_x, from_x))],
                ["lang", "source", "item", "value"],
            )


def _scatter(block: pd.DataFrame) -> pd.DataFrame:
    """What the terms that two groups share add to their distances, for a block of terms."""
    block = block.sort_values("term", kind="stable")
    term, (group, names) = pd.factorize(block["term"])[0], pd.factorize(block["source"])
    p, low = block["p"].to_numpy(), block["p0"].to_numpy()
    start = np.searchsorted(term, np.arange(term.max() + 2))  # the groups of term t lie from start[t] to start[t + 1]
    by_group = np.argsort(group, kind="stable")
    out = []
    for own in np.split(by_group, np.searchsorted(group[by_group], np.arange(1, len(names)))):
        sums, met = np.zeros(len(names), np.int64), np.zeros(len(names), bool)
        found = start[term[own] + 1] - start[term[own]]
        for part in np.split(own, np.flatnonzero(np.diff(found.cumsum() // LOOKED_UP)) + 1):
            first, n = start[term[part]], start[term[part] + 1] - start[term[part]]
            mine = np.repeat(part, n)
            theirs = np.arange(n.sum()) + np.repeat(first - (n.cumsum() - n), n)
            added = apart(p[mine], p[theirs]) - apart(low[mine], p[theirs]) - apart(p[mine], low[theirs]) + apart(low[mine], low[theirs])
            np.add.at(sums, group[theirs], added)
            met[group[theirs]] = True
        met[group[own[0]]] = False
        out.append(pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[group[own[0]]], "item": names[met], "value": sums[met]}))
    return pd.concat(out, ignore_index=True)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) from columns ``text``,
    ``lang`` and ``source``.

    Part ``pair`` has a row for every other source of the language, with its
    distance as ``value``. Part ``term`` has the ``top_terms`` terms that the
    source uses more than its language does. Ranks start at 1 for the highest
    value; equal ones are ordered by item.

    A term is a run of letters, with A-Z in lower case; only those in at least
    ``min_docs`` documents of a language count there. Null columns are empty
    texts. Repeated rows are documents of their own. A source without any
    counted term still has its pairs, and a language without any has pairs of value 0.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("groups")
    )
    index = materialize(spark, index.where(F.col("docs") >= min_docs).drop("docs"), "term-index")
    entries = index.select("lang", "term", "all_n", F.inline("groups"))

    langs = index.groupBy("lang").agg(F.count(F.lit(1)).alias("all_terms"), F.sum("all_n").alias("lang_total"))
    totals = entries.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "all_terms", "lang_total"])
    none = F.col("all_terms") == 0
    groups = groups.withColumn("p0", F.when(none, 1).otherwise(_share(F.lit(0), F.col("total"), F.when(none, 1).otherwise(F.col("all_terms")))))
    groups = materialize(spark, groups, "sources")

    shares = entries.join(groups, GROUP).select(
        *GROUP, "term", "p0", _share(F.col("n"), F.col("total"), F.col("all_terms")).alias("p"),
        _share(F.col("all_n"), F.col("lang_total"), F.col("all_terms")).alias("q"),
    )
    shares = materialize(spark, shares, "shares")

    # Distances: baselines first, then the terms that both have.
    # A group has few different shares: their number grows with the root of its size.
    alike = shares.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("terms")).groupBy(*GROUP).agg(F.collect_list(F.struct("p", "terms")).alias("shares"))
    peers = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "p0")).alias("peers"))
    each = groups.join(alike, GROUP, "left").join(peers, "lang")
    each = each.select(*GROUP, "p0", "all_terms", F.coalesce("shares", F.array()).alias("shares"), F.filter("peers", lambda y: y["source"] != F.col("source")).alias("peers"))
    sums = "lang string, source string, item string, value long"
    blocks = -(-shares.count() // BLOCK_ENTRIES) or 1
    dealt = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    both = dealt.groupBy("lang", "block").applyInPandas(_scatter, sums)
    pairs = each.mapInArrow(_from_baselines, sums).unionByName(both).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))

    used_more = shares.where("p > q").select(*GROUP, F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")).alias("rank")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank)
    return pairs.unionByName(used_more.select(*GROUP, F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top_terms))
