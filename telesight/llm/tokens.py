"""Token ids of documents, stored as grammars.

Texts are sorted by id over many files and encoded with a tokenizer of the
``tokenizers`` library. A file holds blocks of whole documents. Each block is
compressed by Re-Pair: frequent pairs of neighbouring ids are replaced by new
symbols, until no pair is frequent. The block stores the pair behind every new symbol and
the number of ids it stands for, so one document can be decoded alone.

Format: Parquet, a row per block, with the columns of BLOCK_SCHEMA. Arrays of
numbers are little-endian and unsigned, of 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telesight.llm.text import pieces

END_ID = 2
BREAK = np.uint32(2**32 - 1)  # stands for the id at a document's end while its block is compressed
MIN_COUNT = 16  # a pair is replaced if it occurs so often in its block
BLOCK_BYTES = 4 << 20  # of text
KNOWN_PARTS = 1_500_000  # parts of texts of which a process remembers the ids

BLOCK_SCHEMA = (
    "part int, offset long, doc_ids array<long>, ends array<int>, n_tokens long,"
    " first_symbol int, rules binary, lengths binary, symbols binary"
)
# part: order of the file; offset: ids in the file before this block
# doc_ids, ends: documents in order, and where each ends in symbols
# first_symbol: the smallest new symbol; the k-th next has the k-th pair of rules and the k-th of lengths


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The first new symbol, the rules (pairs, a row each) and the shortened
    sequence, in which no pair occurs MIN_COUNT times, overlaps left out. BREAK
    is in no pair, so it keeps documents apart.

    Every frequent pair is replaced in the round that finds it, and the others
    only become rarer. So later rounds look at pairs with a new symbol alone.
    """
    first = symbol = int(ids[ids != BREAK].max(initial=END_ID)) + 1
    rules = []
    at = np.arange(len(ids) - 1, dtype=np.int32)  # where pairs begin that may be frequent
    slot = lambda p: ((p * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32)
    while len(at):
        left, right = ids[at], ids[at + 1]
        apart = (left != BREAK) & (right != BREAK)
        # Of overlapping pairs of the same id every second one counts.
        same = np.flatnonzero(left == right)
        run = np.diff(at[same], prepend=-2) > 1
        begin = np.maximum.accumulate(np.where(run, at[same], 0))
        apart[same[(at[same] - begin) % 2 == 1]] = False
        at, pairs = at[apart], (left[apart].astype(np.uint64) << np.uint64(32)) | right[apart]
        slots = slot(pairs)
        maybe = (np.bincount(slots, minlength=1 << 18) >= MIN_COUNT)[slots]
        at, pairs, slots = at[maybe], pairs[maybe], slots[maybe]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        chosen = ordered[starts[np.diff(np.append(starts, len(ordered))) >= MIN_COUNT]]
        if not len(chosen):
            break
        rule, table = np.full(len(pairs), -1, np.int32), np.zeros(1 << 18, np.int32)
        waiting, unknown = np.arange(len(chosen), dtype=np.int32), np.arange(len(pairs), dtype=np.int32)
        while len(waiting):  # pairs that share a slot take turns
            table[slot(chosen[waiting])] = waiting
            which = table[slots[unknown]]
            right = chosen[which] == pairs[unknown]
            rule[unknown[right]] = which[right]
            waiting = waiting[table[slot(chosen[waiting])] != waiting]
            unknown = unknown[~right]
        at, rule = at[rule >= 0], rule[rule >= 0]
        # Of overlapping pairs every second one is replaced.
        run = np.diff(at, prepend=-2) > 1
        begin = np.maximum.accumulate(np.where(run, at, 0))
        taken = (at - begin) % 2 == 0
        at, rule = at[taken], rule[taken]
        used = np.bincount(rule, minlength=len(chosen)) > 0
        ids[at] = symbol + (np.cumsum(used) - 1)[rule]
        chosen = chosen[used]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        ids = ids[keep]
        at = at - np.arange(len(at), dtype=np.int32)  # where the new symbols are now
        near = np.zeros(len(ids) + 1, bool)
        near[at] = near[at - 1] = True
        at = np.flatnonzero(near[: max(0, len(ids) - 1)]).astype(np.int32)
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        symbol += len(chosen)
    return first, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), ids


def expanded_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.uint32)
    while True:
        known = np.concatenate([np.ones(1, np.uint32), lengths])
        new = known[np.maximum(rules.astype(np.int64) - first + 1, 0)].sum(axis=1, dtype=np.uint32)
        if (new == lengths).all():
            return lengths
        lengths = new


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids behind a run of symbols."""
    while (new := symbols >= first).any():
        at = np.cumsum(1 + new) - 1 - new
        out = np.repeat(symbols, 1 + new)
        pairs = rules[symbols[new] - first]
        out[at[new]], out[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


class WordEncoder:
    """Encodes texts with a tokenizer that cuts them at white space, and
    between a letter and a full stop or comma.

    A text then has the ids of its parts, and a part is encoded once for all
    texts in which it occurs, as long as there is room to remember it.
    """

    MARK = "\x01"  # set between parts that are encoded together

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the text of the tokenizer's JSON file."""
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._mark = self._encode([self.MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        ids, sizes = [self._ids], [self._sizes]
        for k in range(0, len(new), 1000):
            group = new[k : k + 1000]
            own = np.array(self._encode([f" {self.MARK} ".join(group)])[0], np.uint32)
            cuts = np.flatnonzero(own == self._mark[0])
            if len(self._mark) == 1 and len(cuts) == len(group) - 1:
                ids.append(np.delete(own, cuts))
                sizes.append(np.diff(cuts, prepend=-1, append=len(own)) - 1)
            else:  # a part holds the mark itself
                each = self._encode(group)
                ids.append(np.array([i for e in each for i in e], np.uint32))
                sizes.append(np.array([len(e) for e in each]))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has. Null has none."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), "([A-Za-z])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        new = [p for p in parts if p not in self._known]
        if len(self._known) + len(new) > KNOWN_PARTS:
            self._forget()
            new = parts
        self._learn(new)
        which = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))[coded.indices.to_numpy()]
        counts = self._sizes[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        begins = (np.cumsum(self._sizes) - self._sizes)[which]
        ids = self._ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], counts)]
        return ids, np.diff(total[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a process."""
    return WordEncoder(tokenizer)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the ids of all texts, each followed by END_ID, in ascending
    order of doc_id, null first. Null text is empty."""
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, offset = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in pieces(batches, most=BLOCK_BYTES):
            ids, counts = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), BREAK)
            first, rules, symbols = compress(ids)
            ends = np.flatnonzero(symbols == BREAK) + 1
            symbols[ends - 1] = END_ID
            row = {
                "part": part, "offset": offset, "doc_ids": batch.column("doc_id").to_pylist(),
                "ends": ends, "n_tokens": len(ids), "first_symbol": first,
                "rules": rules.tobytes(), "lengths": expanded_lengths(first, rules).tobytes(), "symbols": symbols.tobytes(),
            }
            offset += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    arrow = pa.schema([
        ("part", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
        ("n_tokens", pa.int64()), ("first_symbol", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of the documents in files that
    ``write_tokens`` wrote; start counts the ids of all documents before, and
    ids holds the document's own as little-endian unsigned 32-bit numbers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = F.broadcast(parts.select("part", before.alias("before")))  # a row for each file

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                numbers = {k: np.frombuffer(row[k], "<u4") for k in ("rules", "lengths", "symbols")}
                first, symbols = row["first_symbol"], numbers["symbols"]
                lengths = np.concatenate([np.ones(1, np.int64), numbers["lengths"]])
                stops = np.cumsum(lengths[np.maximum(symbols.astype(np.int64) - first + 1, 0)])[np.array(row["ends"]) - 1]
                data = expand(first, numbers["rules"].reshape(-1, 2), symbols).astype("<u4").tobytes()
                begins = [0, *stops[:-1].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(stops), pa.int32()),
                        pa.array([row["offset"] + a for a in begins], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(begins, stops.tolist())], pa.binary()),
                    ],
                    ["doc_id", "part", "offset", "ids"],
                )

    decoded = blocks.mapInArrow(decode, "doc_id long, part int, offset long, ids binary").join(parts, "part")
    return decoded.select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids"
    )
