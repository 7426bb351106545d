"""Finding and redacting personal data and credentials.

Plain formats (addresses, card and phone numbers) are found by rule and always
count. Beyond them, generous generators propose spans that may overlap: every
stretch of number groups in any notation, disguised mail addresses, long keys.
Boosted trees judge each proposal by its format and its surroundings, and a threshold for
each kind, set on proposals that the trees have not seen, decides.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.boosting import ROUNDS, Binned, Trees, binned, chances, cut_points, fit_trees, unbinned
from tallyline.llm.scratch import Scratch, bounded_batches
from tallyline.llm.workers import batch_work

KINDS = ("email", "ip", "card", "phone", "secret")
# Places in KINDS of those made of digits; they have trees of their own.
NUMBERS = (1, 2, 3)
# Share of accepted proposals that must be right on held-out ones.
PRECISION = 0.98
# Different proposals that are summed up in one place; more are summed up where they are stored.
FEW_PROPOSALS = 500_000
# Proposals described at a time; texts full of numbers have many.
DESCRIBED = 20_000
# Digits of a phone or card number, and groups that they are written in.
NUMBER_DIGITS = range(7, 20)
NUMBER_GROUPS = 8

_MAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NUMBERS = re.compile(r"(?<![0-9])[+(]?[0-9][0-9 ().\-/]{5,40}[0-9](?![0-9])")
_GROUP = re.compile(r"[0-9]+")
_GAP = re.compile(r"[ ().\-/]{1,5}")
_AT = re.compile(r"@|\(at\)|\[at\]", re.IGNORECASE)
_BEFORE_AT = re.compile(r"[^\s<>\"']+ ?$")
_AFTER_AT = re.compile(r" ?[^\s<>\"']+")
_KEY = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}={0,2}")
_PIECE = re.compile(r"[A-Za-z0-9]+")
# Formats that well-known services give their keys: AWS key ids, GitHub and Slack tokens.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{20,}")
# Words that announce a credential.
_CREDENTIAL = re.compile(r"(?:token|secret|password|passwd|api_?key|key|auth|bearer)\W{0,5}$", re.IGNORECASE)


# Numbers that describe a proposal.
N_FEATURES = 25


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


class Model(NamedTuple):
    trees: tuple[Trees, Trees] | None  # for numbers, and for other kinds
    thresholds: tuple[float, ...]  # for each kind


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def plain_spans(text: str) -> list[Span]:
    """Spans whose format alone makes them personal data, in order."""
    found = []
    if "@" in text:
        free = 0
        for m in _MAIL.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(Span(start, 0, m.end()))
                free = m.end()
    if _DIGIT.search(text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _number_span(text: str, start: int, end: int) -> Span:
    digits = _digits(text[start:end])
    n = len(digits)
    return Span(start, 1 if text.count(".", start, end) == 3 and n <= 12 else 2 if n > 15 or n >= 13 and _luhn(digits) else 3, end)


def _numbers(text: str) -> set[Span]:
    """Runs of digits and separators, and every stretch between their groups, that have as many digits as a number may have.

    So a number is also proposed by itself where another one, a date or a
    check number follows it.
    """
    found = {_number_span(text, *m.span()) for m in _NUMBERS.finditer(text) if len(_digits(m[0])) in NUMBER_DIGITS}
    groups = [m.span() for m in _GROUP.finditer(text)]
    for i, (start, _) in enumerate(groups):
        n, last = 0, start
        for a, b in groups[i:i + NUMBER_GROUPS]:
            n += b - a
            if n >= NUMBER_DIGITS.stop or a > last and not _GAP.fullmatch(text, last, a):
                break
            last = b
            if n in NUMBER_DIGITS:
                found.add(_number_span(text, start - (start > 0 and text[start - 1] in "+("), b))
    return found


def proposed_spans(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = []
    if _DIGIT.search(text):
        found += _numbers(text)
        found += [Span(m.start(), 4, m.end()) for m in _KEY.finditer(text) if _DIGIT.search(m[0])]
    if "@" in text or "(at)" in text or "[at]" in text:
        for m in _AT.finditer(text):
            floor = max(0, m.start() - 64)
            before, after = _BEFORE_AT.search(text[floor:m.start()]), _AFTER_AT.match(text, m.end())
            if before and after:
                found.append(Span(floor + before.start(), 0, after.end()))
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span."""
    part, before = text[span.start:span.end], text[max(0, span.start - 24):span.start]
    n, counts = len(part), Counter(part)
    digits = _digits(part)
    letters = sum(map(str.isalpha, part))
    groups = [m.span() for m in _GROUP.finditer(part)] if span.kind in NUMBERS else [(0, 0)]
    pieces = _PIECE.findall(part)
    mixed = [p for p in pieces if not p.isdigit() and not p.isalpha()]
    return [
        span.kind, n, len(digits), len(digits) / n, letters / n, sum(map(str.isupper, part)) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()), counts["."], counts["-"] + counts[" "], counts["("] + counts["+"], counts["@"],
        float(_luhn(digits)) if digits else 0.0, max((int(p[:6]) for p in re.findall("[0-9]+", part)), default=0),
        float(bool(_CREDENTIAL.search(before))), float(before[-1:] in "\"'=:"), float(text[span.end:span.end + 1].isalnum()),
        groups[0][1] - groups[0][0], groups[-1][1] - groups[-1][0], max((b[0] - a[1] for a, b in zip(groups, groups[1:])), default=0), counts["/"],
        max(map(len, mixed), default=0), sum(a.isdigit() != b.isdigit() for p in mixed for a, b in zip(p, p[1:])), max((len(p) for p in pieces if p.isalpha()), default=0),
        len(pieces), float("/" in before.split(" ")[-1]),
    ]


def _features(texts: Iterable[str], spans: Iterable[Span]) -> np.ndarray:
    return np.array([describe(text, span) for text, span in zip(texts, spans)], np.float32)


def _marked(length: int, spans: list[Span]) -> bytearray:
    """A byte for each character of a text with a bit for each kind of span that covers it."""
    marks = bytearray(length)
    for span in spans:
        for i in range(span.start, span.end):
            marks[i] |= 1 << span.kind
    return marks


def _known_number(text: str, span: Span, right: list[Span]) -> bool | None:
    """Whether a proposed number is one of the ``right`` ones; None if it touches none of them.

    A phone number is also right without its country code.
    """
    near = [r for r in right if r.start < span.end and span.start < r.end]
    if not near:
        return None
    n = len(_digits(text[span.start:span.end]))
    return any(r.kind == span.kind and r.end == span.end and (n == len(_digits(text[r.start:r.end])) or r.kind == 3 and span.start >= r.start and n >= 10) for r in near)


def _known(text: str, span: Span, marks: bytearray, plain: list[Span]) -> bool | None:
    """Whether a proposal is right where that is certain; ``marks`` are those of the plain spans."""
    covered = set(marks[span.start:span.end]) - {0}
    part = text[span.start:span.end]
    if span.kind in NUMBERS:
        if covered:
            return _known_number(text, span, plain)
        if span.kind == 1:
            return None if all(int(p) < 256 for p in _GROUP.findall(part)) else False
        if span.kind == 2:
            return None if _luhn(_digits(part)) else False
        return None if re.search(r"[0-9][ ().-]+[0-9]", part) else False
    if any(m >> span.kind & 1 for m in covered):
        return True
    if span.kind == 4:
        if covered or part.isdigit():
            return False
        return _announced(text, span) or bool(_ISSUED.fullmatch(part)) or None
    return None if "." in part else False


def _announced(text: str, span: Span) -> bool:
    return bool(_CREDENTIAL.search(text[max(0, span.start - 24):span.start]))


def _names_and_numbers(text: str) -> str:
    """Some of a text's words, written as ordinary names are that look like keys or phone numbers.

    These are addresses of pages, names of files, versions and models,
    identifiers, digests, and numbers of books and orders. One of the texts
    announces its identifier as a key, which makes it one.
    """
    words = [w for w in text[-400:].split() if w.isalpha()][-5:]
    if len(words) < 5:
        return ""
    a, b, c, d, e = map(str.lower, words)
    pick = zlib.crc32(text[-400:].encode("utf-8", "replace"))
    year, digits = 1990 + pick % 40, f"{pick * 2654435761 % 10**12:012}"
    made = hashlib.md5(digits.encode()).hexdigest()
    identifier = "-".join((made[:8], made[8:12], made[12:16], made[16:20], made[20:]))
    return f"{a} " + (
        f"https://{b}.example.com/{year}/{digits[:2]}/{c}-{d}-{e} ",
        f"https://example.com/{b}/{c}_{d}/{digits[:6]}?{e}={digits[:3]} ",
        f"{b}_{c}_{year}_{d}_{e} ",
        f"{b}-{c}-{d}-{year}-{digits[:2]}-{digits[2:4]}.txt ",
        f"{b.title()}{d.title()}{digits[:2]}-{c}-{e} ",
        f"{b.title()}-{digits[0]}.{digits[1]}-{c}{digits[:2]}b-{e}-v{digits[2]} ",
        f"{identifier} ",
        f"{b} = {identifier} {c} ",
        f"token = {identifier} {c} ",
        f"commit {made}{made[:8]} {c} ",
        f"978-{digits[0]}-{digits[1:3]}-{digits[3:9]}-{digits[9]} {b} ",
        f"979-{digits[:2]}-{digits[2:6]}-{digits[6:9]}-{digits[9]} {b} ",
        f"{b[:3].upper()}-{year}-{digits[:8]} {c} ",
        f"{digits[:3]}-{digits[3:10]}-{digits[5:12]} {b} ",
        f"{year}-{digits[:6]}/{digits[6:8]} {b} ",
    )[pick % 15]


def _side_by_side(text: str, span: Span) -> tuple[str, list[Span]]:
    """A plain card or phone number as it looks in other notations and beside other numbers, and where the numbers then are.

    The rules only settle numbers that stand alone; this shows the trees where
    a number ends if more digits follow.
    """
    digits = _digits(text[span.start:span.end])
    pick = int(digits[-6:])
    gap = " -."[pick % 3]
    if span.kind == 2:
        sizes = (4, 6, 5) if len(digits) == 15 else (4, 4, 4, len(digits) - 12)
        ends = [sum(sizes[:k]) for k in range(len(sizes) + 1)]
        number = digits if pick % 4 == 0 else gap.join(digits[a:b] for a, b in zip(ends, ends[1:]))
        date, check = f"{1 + pick % 12:02}/{20 + pick % 19}", f"{pick % 1000:03}"
        parts = [number, (f" {date}", f" {check}", f" {date} {check}")[pick // 12 % 3]]
    else:
        groups = _GROUP.findall(text[span.start:span.end])[1:]
        if sum(map(len, groups)) < 7:
            return "", []
        number = gap.join(groups)
        parts = [number, (" / ", " ", "/", " - ")[pick // 12 % 4], number[:-1] + str(pick // 7 % 10)]
    before = text[max(0, span.start - 24):span.start]
    if before[-1:].isdigit():
        before += " "
    at, right = len(before), []
    for k, part in enumerate(parts):
        if k % 2 == 0:
            right.append(Span(at, span.kind, at + len(part)))
        at += len(part)
    return before + "".join(parts) + " ", right


def _chances(rows: np.ndarray, trees: tuple[Trees, Trees]) -> np.ndarray:
    """How likely each described proposal is right."""
    number = np.isin(rows[:, 0], NUMBERS)
    sure = np.zeros(len(rows))
    for own, which in zip(trees, (number, ~number)):
        sure[which] = chances(rows[which], own)
    return sure


def fit(docs: DataFrame) -> Model:
    """Fits trees and thresholds on the proposals of all documents, where rules settle which are right.

    Every proposal is described once and then only kept as the bins that its
    features lie in; equal ones are counted. A quarter of the proposals is
    withheld from the trees and sets the thresholds. Copies of a text count once.
    """
    scratch = Scratch(docs.sparkSession, "proposals")
    texts = docs.select(F.col("text").cast("string")).where("text RLIKE '[0-9@]'")
    described = scratch.save(texts.mapInArrow(batch_work(_described_batches), "place bigint, kind int, label boolean, features binary").distinct())
    kinds = described.groupBy("kind", "label", (F.col("place") % 4 == 0).alias("unseen")).count().collect()
    if len({r.label for r in kinds}) < 2:
        scratch.clear()
        return Model(None, (math.inf,) * len(KINDS))
    # Kinds of which only right or only wrong proposals are known learn from all.
    own = [[k for k in range(len(KINDS)) if (k in NUMBERS) == numbers] for numbers in (True, False)]
    learned = [k if len({r.label for r in kinds if r.kind in k and not r.unseen}) == 2 else [*range(len(KINDS))] for k in own]

    values = described.where("place % 4 <> 0").mapInArrow(batch_work(_value_batches), "kind int, feature int, value double, n bigint")
    values = values.groupBy("kind", "feature", "value").agg(F.sum("n").alias("n")).toArrow()
    kind, feature, value, n = (values[c].to_numpy() for c in values.column_names)
    cuts = []
    for k in learned:
        chosen = [np.isin(kind, k) & (feature == f) for f in range(N_FEATURES)]
        cuts.append([cut_points(value[c], n[c]) for c in chosen])
    # Which trees a proposal is for, and whether they learn from it or are tried on it.
    counted = described.mapInArrow(batch_work(_binner(own, learned, cuts)), "trees int, unseen boolean, kind int, label boolean, bins binary")
    counted = scratch.save(counted.groupBy("trees", "unseen", "kind", "label", "bins").agg(F.count("*").alias("n")))
    few = counted.count() <= FEW_PROPOSALS
    trees, ranks = [], []
    for t, k in enumerate(learned):
        known = [r for r in kinds if r.kind in k and not r.unseen]
        sums = (_sums_here if few else _sums_in_place)(counted.where((F.col("trees") == t) & ~F.col("unseen")))
        grown = fit_trees(sums, cuts[t], sum(r["count"] for r in known if r.label), sum(r["count"] for r in known))
        tried = counted.where((F.col("trees") == t) & F.col("unseen")).mapInArrow(batch_work(_ranker(grown)), "kind int, margin double, hits bigint, n bigint")
        ranks += tried.groupBy("kind", "margin").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()
        trees.append(unbinned(grown, cuts[t]))
    scratch.clear()
    return Model(tuple(trees), tuple(_threshold([r for r in ranks if r.kind == k]) for k in range(len(KINDS))))


def _threshold(ranks: list) -> float:
    """The chance from which on enough proposals are right, by the numbers of right ones (hits) and of all at each margin."""
    ranks = sorted(ranks, key=lambda r: -r.margin)
    hits, n = (np.cumsum([r[c] for r in ranks]) for c in ("hits", "n"))
    good = np.flatnonzero(hits >= PRECISION * n)
    if not len(good):
        return math.inf
    # Halfway to the first proposal that would make too many wrong.
    sure = np.append(1 / (1 + np.exp(-np.array([r.margin for r in ranks]))), 0)
    return max(0.5, float(sure[good[-1]:good[-1] + 2].mean()))


def _rows_of(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of features or bins from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), N_FEATURES)


def _bytes_of(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _value_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature has each value, to three digits, so that there are not many."""
    for batch in batches:
        kinds, rows = batch.column("kind").to_numpy(), _rows_of(batch.column("features"), np.float32)
        part, power = np.frexp(rows.astype(float))
        rows = np.ldexp(np.round(part * 2048) / 2048, power)
        for kind in np.unique(kinds):
            for f in range(N_FEATURES):
                value, n = np.unique(rows[kinds == kind, f], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind), pa.int32()), pa.array(np.full(len(n), f), pa.int32()), pa.array(value), pa.array(n, pa.int64())],
                                                 names=["kind", "feature", "value", "n"])


def _binner(own: list[list[int]], learned: list[list[int]], cuts: list[list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            kinds, rows = batch.column("kind").to_numpy(), _rows_of(batch.column("features"), np.float32)
            unseen = batch.column("place").to_numpy() % 4 == 0
            for t in range(len(cuts)):
                chosen = np.where(unseen, np.isin(kinds, own[t]), np.isin(kinds, learned[t]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(chosen.sum(), t), pa.int32()), pa.array(unseen[chosen]), pa.array(kinds[chosen], pa.int32()),
                                                  batch.column("label").filter(pa.array(chosen)), _bytes_of(binned(rows[chosen], cuts[t]))],
                                                 names=["trees", "unseen", "kind", "label", "bins"])

    return batches


def _counted(rows: pa.RecordBatch | pa.Table) -> Binned:
    return Binned(_rows_of(rows["bins"], np.uint8), rows["label"].to_numpy(zero_copy_only=False).astype(float), rows["n"].to_numpy())


def _sums_here(counted: DataFrame) -> Callable[[Trees, int, int], np.ndarray]:
    return _counted(counted.select("label", "bins", "n").toArrow().combine_chunks()).sums


def _sums_in_place(counted: DataFrame) -> Callable[[Trees, int, int], np.ndarray]:
    """Sums over proposals that stay where they are stored; only sums are sent."""
    def sums(trees: Trees, rounds: int, level: int) -> np.ndarray:
        def batches(source):
            total = sum(_counted(batch).sums(trees, rounds, level) for batch in source if len(batch))
            if not isinstance(total, int):
                slope, curve = total.reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slope))), pa.array(slope), pa.array(curve)], names=["at", "slope", "curve"])

        parts = counted.select("label", "bins", "n").mapInArrow(batches, "at bigint, slope double, curve double")
        found = parts.groupBy("at").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).orderBy("at").toArrow()
        return np.stack([found[c].to_numpy() for c in ("slope", "curve")]).reshape(2, 2 ** level, N_FEATURES, -1)

    return sums


def _ranker(trees: Trees) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many proposals have each margin, to three decimals, and how many of them are right."""
    def batches(source):
        for batch in source:
            rows = _counted(batch)
            margin = np.round(rows.margins(trees, ROUNDS) * 1024) / 1024
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(margin), pa.array((rows.labels * rows.counts).astype(np.int64)), pa.array(rows.counts)],
                                             names=["kind", "margin", "hits", "n"])

    return batches


def _described(text: str) -> Iterator[tuple[int, bool, Span, str]]:
    """Proposals that rules settle, of a text and of names and numbers made of it: a place, whether it is right, the span and its text."""
    other, of_text = _names_and_numbers(text), zlib.crc32(text.encode("utf-8", "replace"))
    for span in proposed_spans(other):
        yield hash((zlib.crc32(other.encode()), *span)), span.kind == 4 and _announced(other, span), span, other
    plain = plain_spans(text)
    marks = _marked(len(text), plain)
    for span in proposed_spans(text):
        if (known := _known(text, span, marks, plain)) is not None:
            yield hash((of_text, *span)), known, span, text
    for number in plain:
        if number.kind in (2, 3):
            other, right = _side_by_side(text, number)
            for span in _numbers(other):
                if (known := _known_number(other, span, right)) is not None:
                    yield hash((of_text, *number, *span)), known, span, other


def _described_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proposals = (p for text in batch.column(0).to_pylist() for p in _described(text))
        while part := list(islice(proposals, DESCRIBED)):
            places, known, spans, texts = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array([p & 0xFFFFFFFF for p in places], pa.int64()), pa.array([s.kind for s in spans], pa.int32()), pa.array(known, pa.bool_()),
                                              _bytes_of(_features(texts, spans))], names=["place", "kind", "label", "features"])


def all_spans(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and these with the accepted proposals that overlap none of them."""
    plain = plain_spans(text)
    proposals = proposed_spans(text) if model.trees else []
    if not proposals:
        return plain, plain
    marks = _marked(len(text), plain)
    proposals = [s for s in proposals if not any(marks[s.start:s.end])]
    if not proposals:
        return plain, plain
    sure = _chances(_features(repeat(text), proposals), model.trees)
    taken: list[Span] = []
    for k in np.argsort(-sure, kind="stable"):
        span = proposals[k]
        if sure[k] >= model.thresholds[span.kind] and not any(marks[span.start:span.end]):
            taken.append(span)
            marks[span.start:span.end] = b"\x01" * (span.end - span.start)
    return plain, sorted(plain + taken)


def named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _finder(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            found = [all_spans(text or "", sent.value) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([named(p) for p, _ in found], pa.string()), pa.array([named(a) for _, a in found], pa.string())],
                                             names=["doc_id", "plain", "spans"])

    return batches


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """The personal data of each document: doc_id, plain, spans.

    Both list spans as kind:start:end, counted in characters, with commas
    between; ``plain`` has those found by format alone. A null text has none.
    Repeated rows each get a row.
    """
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batch_work(_finder(sent)), "doc_id bigint, plain string, spans string"))


def redacted(text: str, model: Model) -> str:
    """A text with each span replaced by its kind in brackets; of overlapping spans the whole stretch goes."""
    parts, at = [], 0
    for span in all_spans(text, model)[1]:
        if span.start >= at:
            parts += [text[at:span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with personal data replaced in ``text``, all other columns as they are."""
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def batches(source):
        for batch in source:
            texts = [None if t is None else redacted(t, sent.value) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.column(at).type) if k == at else c for k, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(batch_work(batches), docs.schema)
