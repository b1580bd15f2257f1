"""JSON export documents, read in parts.

An export is one JSON document with its records in a list: the document itself,
or what stands at one of LISTS. Spark cuts documents at closing braces, so that
any number of tasks share a large one. Whether a brace ends a record depends on
all that stands before it. So every part is read twice. At first it tells how
it changes the depth of nesting, both if it begins inside a string and if not.
Put together, these tell how each part begins, and it then yields its records.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.sources.store import materialize

LISTS = {(), ("rows",), ("leads",), ("query_result", "data", "rows")}  # keys that lead to a record list

_REST = r'[^"\\]*(?:\\.[^"\\]*)*'
_STRING = re.compile(f'"{_REST}("?)', re.S)
_TOKEN = re.compile(f'"({_REST})"?|[][{{}}:]', re.S)
_PART = ["file", "part"]


class Documents(NamedTuple):
    """Feed rows (file_name, pos, landed_at, payload), and the documents set
    aside (file_name, reason)."""

    rows: DataFrame
    set_aside: DataFrame


def outline(text: str, inside: bool) -> tuple[str, bool]:
    """The text without its strings, and whether it ends inside one."""
    # With escaped characters replaced, every quote left begins or ends a string.
    parts = ('"' + text if inside else text).replace("\\\\", "\\.").replace('\\"', "\\.").split('"')
    rest = "".join(parts[::2])
    if "\\" not in rest:
        return rest, len(parts) % 2 == 0

    # A backslash outside strings, which no valid document has, escapes nothing.
    ends = [True]

    def leave_out(match: re.Match) -> str:
        ends.append(bool(match[1]))
        return ""

    rest = _STRING.sub(leave_out, '"' + text if inside else text)
    return rest, not ends[-1]


def find_list(pieces: Iterator[str]) -> tuple[str, int] | None:
    """What follows the opening bracket of the record list in its piece, and
    how many brackets are open there."""
    keys, last, inside = [], None, False
    for piece in pieces:
        text = '"' + piece if inside else piece
        for token in _TOKEN.finditer(text):
            kind = token[0][0]
            if kind == '"':
                last = token[1]
            elif kind == ":" and keys:
                keys[-1] = last
            elif kind == "[" and tuple(keys) in LISTS:
                return text[token.end() :], len(keys) + 1
            elif kind in "[{":
                keys.append(None)
            elif kind in "]}" and keys:
                keys.pop()
        inside = outline(piece, inside)[1]
        if not inside and keys:
            keys.pop()  # the brace that ended the piece
    return None


def _parts(batches: Iterator[pa.RecordBatch]):
    """The rows of each part, one part after the other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: (row["file"], row["part"]))


def _walk(pieces: Iterator[str], inside: bool, depth: int) -> Iterator[tuple[str, bool, int, int]]:
    """Each piece with whether its final brace ends an object, the depth behind
    it and the lowest depth on the way."""
    for piece in pieces:
        rest, inside = outline(piece, inside)
        low = depth
        if "]" in rest or "}" in rest:
            for bracket in rest:
                if bracket in "[{":
                    depth += 1
                elif bracket in "]}":
                    depth -= 1
                    low = min(low, depth)
        else:
            depth += rest.count("[") + rest.count("{")
        if not inside:
            depth -= 1
        yield piece, not inside, depth, min(low, depth)


def _survey(batches):
    """How each part changes the depth, begun outside and inside a string."""
    for (file, part), rows in _parts(batches):
        rows = list(rows)
        pieces, level = [row["value"] for row in rows], None
        if part == 0:
            rest = iter(pieces)
            found = find_list(rest)
            pieces, level = ([found[0], *rest], found[1]) if found else ([], 0)
        for inside in (False,) if part == 0 else (False, True):
            depth, low, closed, ends = 0, 0, Counter(), True
            for _, ends, depth, least in _walk(pieces, inside, 0):
                low = min(low, least)
                closed[depth] += ends
            yield pa.RecordBatch.from_pylist(
                [{
                    "file": file, "part": part, "inside": inside, "level": level, "bytes": sum(row["bytes"] for row in rows), "size": rows[0]["size"],
                    "ends_inside": not ends if pieces else inside, "depth": depth, "low": low, "closed": list(closed.items()),
                }],
                _SURVEY_TYPES,
            )


_SURVEY = "file string, part long, inside boolean, level int, bytes long, size long, ends_inside boolean, depth long, low long, closed map<long, long>"
_SURVEY_TYPES = pa.schema([
    ("file", pa.string()), ("part", pa.int64()), ("inside", pa.bool_()), ("level", pa.int32()), ("bytes", pa.int64()), ("size", pa.int64()),
    ("ends_inside", pa.bool_()), ("depth", pa.int64()), ("low", pa.int64()), ("closed", pa.map_(pa.int64(), pa.int64())),
])


def _chain(batches):
    """How each part of a document begins, and why the document is unfit. The
    rows of a document follow each other, in the order of its parts."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for file, survey in groupby(rows, key=lambda row: row["file"]):
        inside, depth, number, over, out = False, 0, 0, False, []
        level, size, read = None, 0, 0
        for part, ways in groupby(survey, key=lambda row: row["part"]):
            ways = {row["inside"]: row for row in ways}
            way = ways[inside]
            if not out:
                level, size = way["level"], way["size"]
            read += way["bytes"]
            out.append({"file": file, "part": part, "inside": inside, "depth": depth, "number": number, "over": over})
            number += dict(way["closed"]).get(-depth, 0)
            over |= depth + way["low"] < 0
            inside, depth = way["ends_inside"], depth + way["depth"]
        if read > size and not inside:
            depth += 1  # the last piece had no brace behind it
        reason = "no_record_list" if not level else "invalid_json" if inside or depth != -level else None
        yield pa.RecordBatch.from_pylist([row | {"reason": reason} for row in out], _BEGINS_TYPES)


_BEGINS = "file string, part long, inside boolean, depth long, number long, over boolean, reason string"
_BEGINS_TYPES = pa.schema([
    ("file", pa.string()), ("part", pa.int64()), ("inside", pa.bool_()), ("depth", pa.int64()), ("number", pa.int64()), ("over", pa.bool_()),
    ("reason", pa.string()),
])


def _records(batches):
    """The records of each part; of those that go on in the next one, the piece here."""
    for (file, part), rows in _parts(batches):
        first = next(rows)
        number, depth, over = first["number"], first["depth"], first["over"]
        pieces = (row["value"] for group in ([first], rows) for row in group)
        if part == 0:
            rest = find_list(pieces)[0]
            pieces = (piece for group in ([rest], pieces) for piece in group)
        out, held, begun = [], [], depth > 0 or first["inside"]
        for piece, ends, depth, low in _walk(pieces, first["inside"], depth):
            over |= low < 0
            if over:
                break
            held.append(piece)
            if ends and depth == 0:
                out.append((file, number, part, not begun, "}".join(held) + "}"))
                number, held, begun = number + 1, [], False
        if held and not over:
            out.append((file, number, part, False, "}".join(held) + "}"))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["file", "pos", "part", "whole", "payload"])


def read_documents(spark: SparkSession, path: str | list[str]) -> Documents:
    """Records of all JSON documents under ``path``, as rows of a landed feed.

    A file lands at the last time in its path (``20260504T222238``), or else
    when it was last changed. Documents whose brackets or strings do not close,
    and those without a record list in their first part, are set aside. What
    stands in a list without being an object makes the next record invalid,
    which the feed's parser sets aside with its position.

    The documents are read twice, here and now: what both readings find is
    stored until the session ends, so that using the rows reads no document again.
    """
    text = spark.read.option("lineSep", "}").text(path)
    meta = lambda name: F.col(f"_metadata.{name}")
    pieces = text.select(
        meta("file_path").alias("file"), meta("file_block_start").alias("part"), meta("file_size").alias("size"),
        (F.octet_length("value") + 1).alias("bytes"), "value",
    )
    survey = pieces.mapInArrow(_survey, _SURVEY).repartition("file").sortWithinPartitions(*_PART, "inside")
    begins = materialize(spark, survey.mapInArrow(_chain, _BEGINS), "document-parts")
    # One row for each part, which holds spark.sql.files.maxPartitionBytes of text.
    fit = F.broadcast(begins.where("reason is null").drop("reason"))
    found = pieces.select(*_PART, "value").join(fit, _PART).mapInArrow(_records, "file string, pos long, part long, whole boolean, payload string")
    found = materialize(spark, found, "document-records")
    cut = found.where("not whole").groupBy("file", "pos").agg(F.sort_array(F.collect_list(F.struct("part", "payload"))).alias("parts"))
    cut = cut.select("file", "pos", F.array_join("parts.payload", "").alias("payload"))
    records = found.where("whole").select("file", "pos", "payload").unionByName(cut)

    files = spark.read.format("binaryFile").load(path)  # of which only names and times are read
    times = files.select(meta("file_path").alias("file"), F.col("modificationTime").cast("timestamp_ntz").alias("changed"))
    stamp = F.try_to_timestamp(F.regexp_extract("file", r".*(\d{8}T\d{6})", 1), F.lit("yyyyMMdd'T'HHmmss")).cast("timestamp_ntz")
    rows = records.join(F.broadcast(times), "file").select(
        F.col("file").alias("file_name"), F.col("pos").cast("int"), F.coalesce(stamp, "changed").alias("landed_at"),
        F.regexp_replace("payload", r"^\s*,?\s*(?=\{)", "").alias("payload"),
    )
    return Documents(rows, begins.where("reason is not null").select(F.col("file").alias("file_name"), "reason").distinct())
