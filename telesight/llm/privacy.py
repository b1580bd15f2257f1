"""Personal data and secrets in texts.

Addresses, card and phone numbers of the usual forms are found by patterns and
checks and are always reported. Beyond them, loose patterns propose overlapping
spans: mistyped card numbers, phone numbers without a country code, keys and
tokens. Boosted trees judge these by their format and context, and a threshold
for each kind, set on a held-out part of the examples, selects among them.

There are no labels to learn from. Spans that the strict patterns confirm, and
values assigned in quotes, serve as examples of private data, as do confirmed
numbers without their country code or with one digit mistyped. Counter-examples
are numbers with too few digits to identify anyone, and made-up dates, amounts,
book numbers, digests and paths. Other proposals are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.llm.boosting import bin_edges, grow, log_odds, logistic, to_bins, value

KINDS = ("email", "ip", "card", "phone", "secret")
SAMPLE_DOCS = 20_000
SAMPLE_SPANS = 50  # of a document, that training sees
ROUNDS = 60
RATE = 0.3
PRECISION = 0.99  # that the threshold has to reach on held-out examples

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

_PROPOSED = (
    ("email", re.compile(r"(?<![^\s@])[^\s@]+@[^\s@]{3,}")),
    ("ip", re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])\(?[0-9][0-9 ().-]{5,20}[0-9](?![0-9])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z])[0-9]+(?:\.[0-9]+)?(?![0-9A-Za-z])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}")),
)
_ASSIGNED = re.compile(r"[\w-]\s?[=:]\s?[\"']$")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what patterns and checks find; kind is a place in KINDS."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that might be private; spans may overlap."""
    return sorted({(m.start(), KINDS.index(kind), m.end()) for kind, p in _PROPOSED for m in p.finditer(text)})


def describe(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format and context of a span as numbers."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - 6) : start], text[end : end + 1]
    digits = sum(c.isdigit() for c in own)
    numbers = re.findall(r"[0-9]+", own)
    runs = [len(r) for r in numbers]
    return [
        kind, len(own), digits, digits / len(own), sum(c.isalpha() for c in own) / len(own), len(runs), max(runs, default=0),
        own.count("."), own.count("@"), len(set(own)) / len(own), before[-1:] == "+", bool(_ASSIGNED.search(before)),
        before[-1:].isalnum(), after.isalnum(), own.count("-"), own.count(" "), own.count("("), own.count("/"), sum(c.isupper() for c in own) / len(own),
        12 <= digits <= 19 and _luhn("".join(numbers)),
    ]


def example_label(text: str, span: tuple[int, int, int], strict: list[tuple[int, int, int]]) -> float | None:
    """1 for an example, 0 for a counter-example, None for neither."""
    start, kind, end = span
    if any(a <= start and end <= b and 2 * (end - start) > b - a for a, _, b in strict):
        return 1.0
    if KINDS[kind] == "secret":
        return 1.0 if _ASSIGNED.search(text[max(0, start - 6) : start]) else None
    return 0.0 if sum(map(str.isdigit, text[start:end])) < 7 and "@" not in text[start:end] else None


def altered(text: str, span: tuple[int, int, int]) -> tuple[str, tuple[int, int, int]] | None:
    """A confirmed phone number without its country code, or a card number with
    its last digit mistyped, in place of the span."""
    start, kind, end = span
    own = text[start:end]
    if KINDS[kind] == "phone":
        new = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", own)
        if len(new) == len(own) or len(re.findall("[0-9]+", new)) < 2:
            return None
    elif KINDS[kind] == "card" and re.search("[ -]", own):
        new = own[:-1] + str((int(own[-1]) + 1) % 10)
    else:
        return None
    before = text[max(0, start - 6) : start]
    return before + new + text[end : end + 1], (len(before), kind, len(before) + len(new))


def counter_examples(n: int = 150) -> list[list[float]]:
    """Made-up dates, amounts, book numbers, failed card numbers, digests and
    paths that look like private data, as the model sees them."""
    rng = np.random.default_rng(7)
    number = lambda size: "".join(map(str, rng.integers(0, 10, size)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 10)))
    day = lambda: f"{rng.integers(1900, 2100)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}"
    forms = [
        day, lambda: f"{day()} {rng.integers(0, 24):02}", lambda: day().replace("-", "."), lambda: f"{rng.integers(1800, 2100)}-{rng.integers(1800, 2100)}",
        lambda: str(rng.integers(1, 10)) + number(rng.integers(6, 12)), lambda: str(rng.integers(1, 10)) + number(rng.integers(12, 18)),
        lambda: f"97{rng.integers(8, 10)}" + number(10), lambda: f"97{rng.integers(8, 10)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        lambda: rng.bytes(rng.choice([16, 20, 32])).hex(), lambda: "/".join([word(), word(), day()[:4], word()]), lambda: "-".join([word(), word(), word(), number(2)]),
    ]
    out = []
    for form in forms:
        for _ in range(n):
            text = f"{word()} {form()}{rng.choice([' ', '.', ','])}"
            out += [[0.0, *map(float, describe(text, span))] for span in proposed_spans(text)]
    return out


@dataclass
class SpanModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    trees: list = field(default_factory=list)
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(KINDS), 2.0))  # of each kind; 2 selects nothing

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = to_bins(values, self.edges)
        return logistic(self.base + RATE * sum(value(t, bins) for t in self.trees))


def fit(values: np.ndarray, labels: np.ndarray) -> SpanModel:
    """Every fifth example is held out to set the threshold. With examples of
    one kind only, the model selects nothing."""
    kept = np.arange(len(labels)) % 5 == 0
    if any(len(set(labels[part].tolist())) < 2 for part in (kept, ~kept)):
        return SpanModel()
    model = SpanModel(log_odds(labels[~kept]), bin_edges(values[~kept]))
    bins, total = to_bins(values[~kept], model.edges), np.full((~kept).sum(), model.base)
    for _ in range(ROUNDS):
        p = logistic(total)
        model.trees.append(grow(bins, labels[~kept] - p, p * (1 - p), range(values.shape[1]), depth=3))
        total = total + RATE * value(model.trees[-1], bins)
    scores = model.score(values[kept])
    for kind in range(len(KINDS)):
        own = values[kept][:, 0] == kind
        order = np.argsort(-scores[own], kind="stable")
        precise = np.cumsum(labels[kept][own][order]) / np.arange(1, len(order) + 1) >= PRECISION
        if precise.any():  # half-way to the first example that would be one too many
            last, ranked = np.flatnonzero(precise)[-1], np.append(scores[own][order], 0.0)
            model.thresholds[kind] = max(0.5, (ranked[last] + ranked[last + 1]) / 2)
    return model


def train(docs: DataFrame) -> SpanModel:
    """Learn from the proposed spans of at most SAMPLE_DOCS documents, drawn by
    a hash of their ids."""
    sample = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)

    @F.pandas_udf("array<array<double>>")
    def examples(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            rows = []
            if t and _ANY.search(t):
                strict = strict_spans(t)
                for span in proposed_spans(t)[:SAMPLE_SPANS]:
                    if (label := example_label(t, span, strict)) is not None:
                        rows.append([label, *map(float, describe(t, span))])
                rows += [[1.0, *map(float, describe(*new))] for span in strict[:SAMPLE_SPANS] if (new := altered(t, span))]
            out.append(rows)
        return pd.Series(out)

    rows = docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id").select("doc_id", examples("text").alias("rows"))
    rows = rows.where(F.size("rows") > 0).toPandas().sort_values("doc_id")
    table = np.array([[*map(float, r)] for own in rows["rows"] for r in own], float)
    if not len(table):
        return SpanModel()
    table = np.concatenate([table, counter_examples()])
    return fit(table[:, 1:], table[:, 0])


def all_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, strict), by start and then by kind."""
    if not text or not _ANY.search(text):
        return []
    strict = strict_spans(text)
    found = [(a, k, b, True) for a, k, b in strict]
    proposed = [s for s in proposed_spans(text) if model.thresholds[s[1]] <= 1]
    if proposed:
        scores = model.score(np.array([describe(text, s) for s in proposed], float))
        taken = np.zeros(len(text), bool)
        for a, _, b in strict:
            taken[a:b] = True
        for j in np.lexsort(([a - b for a, _, b in proposed], -np.round(scores, 6))):  # best first, then longest
            a, k, b = proposed[j]
            if scores[j] >= model.thresholds[k] and not taken[a:b].any():
                taken[a:b] = True
                found.append((a, k, b, False))
    return [(KINDS[k], a, b, s) for a, k, b, s in sorted(found)]


SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("strict", T.BooleanType())
)


def private_spans(model: SpanModel, text: Column) -> Column:
    """Array of the private spans of each text, in code points with the end
    exclusive. ``strict`` marks those that patterns and checks confirm. Null and
    empty texts have none."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "strict"), s)) for s in all_spans(t, model)] for t in texts], dtype=object)

    return find(text)
