"""Finds secrets by rules, and more of them by testing strings for randomness.

Three rules find the usual forms: assignments to names such as password, access keys,
and long hexadecimal numbers.  Keys that no rule knows still look random.  Every long
string without spaces goes through a battery of tests for the smallest encoding that has
all of its characters: chi-squared for even use of the alphabet, runs above and below its
middle, and correlation of neighbours.  One clear failure and the string isn't random.

Short strings pass such tests by chance.  So each string is also held against ordinary
text: how rarely text changes between letters, capitals and digits is counted over the
whole corpus, and the chance that text changes as often as the string shrinks with its
length.  Strings are reported as far as the expected share of false reports over the
corpus stays below a limit (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.worker import rows_by_size

KINDS = ("assign", "access", "hex", "random")
# the rules; letters of the names count in either case
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_HINT = re.compile(r"[0-9a-f]{32}")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 8, 16, 32

# strings long enough for the tests; padding belongs to the encoding before it
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# encodings of random bytes, the smallest first
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_uppercase + string.ascii_lowercase,
             string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
             string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_")
PLACES = tuple({c: i for i, c in enumerate(alphabet)} for alphabet in ALPHABETS)
# kind of each character: within a word, text rarely changes between them
KIND_OF = str.maketrans({c: k for k, chars in zip("dul ", (
    string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/_-"), strict=True) for c in chars})
COUNTED = frozenset({("d", "u"), ("d", "l"), ("u", "d"), ("l", "d"), ("l", "u")})

# a random string fails one of the tests this rarely
FAILS = 0.003
# expected share of ordinary strings among those reported
FALSE_SHARE = 0.001
# changes and characters taken as seen before any text is, for corpora with few ordinary strings
PRIOR_CHANGES, PRIOR_STEPS = 5, 100
# evidence is counted in this many steps of a factor e; more is as good as the last
MOST_EVIDENCE = 100


@dataclass(frozen=True)
class TextModel:
    """How often ordinary strings change between kinds of characters, and the evidence needed to report one."""

    rate: float
    least: float

    def evidence(self, steps: int, changes: int) -> float:
        return evidence(steps, changes, self.rate)


def evidence(steps: int, changes: int, rate: float) -> float:
    """Minus the log of a bound on the chance that text has so many changes in so many steps (Chernoff)."""
    share = changes / steps
    if share <= rate:
        return 0.0
    rest = 0.0 if share == 1 else (1 - share) * math.log((1 - share) / (1 - rate))
    return steps * (share * math.log(share / rate) + rest)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float:
    """The smallest p-value of the battery, for the smallest encoding with all characters; 0 if none has them."""
    text = text.rstrip("=")
    places = next((p for p in PLACES if all(c in p for c in text)), None)
    if places is None:
        return 0.0
    at, size, n = [places[c] for c in text], len(places), len(text)
    # chi-squared of the characters' counts, as a normal deviate (Wilson and Hilferty)
    counts = [0] * size
    for x in at:
        counts[x] += 1
    free = size - 1
    square = size / n * sum(c * c for c in counts) - n
    spread = 2 / (9 * free)
    uniform = math.erfc(((max(square, 0) / free) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    # runs of characters in the lower and in the upper half of the alphabet
    high = [2 * x >= size for x in at]
    up = sum(high)
    if not 0 < up < n:
        return 0.0
    expected = 1 + 2 * up * (n - up) / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    in_runs = _two_sided((runs - expected) / math.sqrt(variance)) if variance > 0 else 0.0
    # correlation of each character with the next
    mean = sum(at) / n
    total = sum((x - mean) ** 2 for x in at)
    serial = sum((a - mean) * (b - mean) for a, b in zip(at, at[1:], strict=False)) / total
    return min(uniform, in_runs, _two_sided((serial + 1 / n) * math.sqrt(n)))


def changes(text: str) -> int:
    """Neighbours of which one is a letter, capital or digit and the other isn't.

    A capital that begins a word is no change, nor are signs between words.
    """
    kinds = text.rstrip("=").translate(KIND_OF)
    return sum(map(COUNTED.__contains__, zip(kinds, kinds[1:], strict=False)))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind, end) of the rules' finds in reading order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED] \
        if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if HEX_HINT.search(text):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= LEAST_HEX]
    return sorted(found)


def random_spans(text: str, model: TextModel, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings that pass the tests and are no ordinary text, but for those that overlap known spans."""
    found = []
    starts = [start for start, _, _ in known]
    reach = list(accumulate((end for _, _, end in known), max))
    for m in CANDIDATE.finditer(text):
        many = changes(m[0])
        if many and model.evidence(len(m[0]) - 1, many) >= model.least and randomness(m[0]) >= FAILS / 3:
            before = bisect_left(starts, m.end())
            if not before or reach[before - 1] <= m.start():
                found.append((m.start(), 3, m.end()))
    return found


def learn(docs: DataFrame, text_column: str = "text") -> TextModel:
    """Counts over all long strings of all texts what is ordinary, and sets the limit for reports.

    Only sums reach the Spark driver: one pair for the corpus, then one count for each step
    of evidence.  Without long strings the limit is out of reach.
    """
    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, "text", 8 << 20):
            rows = [(len(m[0]) - 1, changes(m[0]), randomness(m[0]) >= FAILS / 3)
                    for text in batch.column("text") for m in CANDIDATE.finditer(text.as_py() or "")]
            steps, many, random = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(steps, pa.int64()), pa.array(many, pa.int64()),
                                              pa.array(random, pa.bool_())], names=["steps", "changes", "random"])

    # texts repeat lengths and changes so often that few rows leave a task
    seen = docs.select(F.col(text_column).alias("text")).mapInArrow(
        strings, "steps long, changes long, random boolean").groupBy("steps", "changes", "random").count().persist()
    plain = seen.where("not random").agg(F.sum(F.col("changes") * F.col("count")).alias("changes"),
                                         F.sum(F.col("steps") * F.col("count")).alias("steps")).first()
    rate = ((plain["changes"] or 0) + PRIOR_CHANGES) / ((plain["steps"] or 0) + PRIOR_STEPS)
    share = F.col("changes") / F.col("steps")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    level = F.when(F.col("random") & (share > rate), F.least(
        F.floor(F.col("steps") * (share * F.log(share / rate) + rest)), F.lit(MOST_EVIDENCE))).otherwise(0)
    levels = {r["level"]: r["n"] for r in seen.groupBy(level.alias("level")).agg(F.sum("count").alias("n")).collect()}
    seen.unpersist()
    return TextModel(rate, report_limit(levels))


def report_limit(levels: dict[int, int], false_share: float = FALSE_SHARE) -> float:
    """The least evidence at which the expected share of false reports stays below ``false_share``.

    ``levels`` counts the strings by whole steps of evidence.
    """
    total, reported, limit = sum(levels.values()), 0, math.inf
    for level in sorted(levels, reverse=True):
        reported += levels[level]
        if total * math.exp(-level) <= false_share * reported:
            limit = level
    return limit


def find(docs: DataFrame, model: TextModel, text_column: str = "text", rule_column: str = "rule_spans",
         span_column: str = "spans") -> DataFrame:
    """Replaces the text by ``rule_spans`` and ``spans`` (rules and tests together); other columns stay.

    Spans are structs of start, end and kind, ordered by start, then by kind as in ``KINDS``.
    Places count code points, ends are exclusive.  Null and empty texts have none.  Columns
    that already have the name of a result are replaced.
    """
    docs = docs.drop(*{rule_column, span_column} - {text_column})
    others = [c for c in docs.columns if c != text_column]
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                      T.StructField("kind", T.StringType())]))
    schema = docs.drop(text_column).schema.add(rule_column, spans).add(span_column, spans)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def column(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
        return pa.array([[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in row] for row in rows], kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, text_column, 8 << 20):
            by_rule, every = [], []
            for value in batch.column(text_column):
                text = value.as_py() or ""
                by_rule.append(rule_spans(text))
                every.append(sorted(by_rule[-1] + random_spans(text, model, by_rule[-1])))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), column(by_rule), column(every)],
                                             names=[*others, rule_column, span_column])

    return docs.mapInArrow(run, schema)
