"""Finds personal data by rules, and more of it by the contexts that the rules' finds share.

Four rules give the seeds: email addresses, IP addresses, payment cards, phone numbers.
The words beside a seed are lexical patterns.  Patterns and values form a graph: a pattern
is as sure of a kind as the share of its values known to be of that kind, and a value as
its surest patterns together.  Values that reach the threshold count as known in the next
round.  So an identifier that no rule matches is found where only identifiers stand.

All of this is column expressions, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.names import unused
from transitlens.session import reusable

# The rules.  Groups repeat possessively, which matches the same text without recursion.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# groups of digits with single spaces, names with (at), words with a digit or @; and what such
# a value looks like if it may be of a kind
CANDIDATE = (r"(?<!\S)(?:\(?[0-9]{2,5}\)?(?:\x20[0-9]{2,5}+)+(?![^\s.,;:!?])|[^\s0-9@(\[]++[(\[]at[)\]]\S++"
             r"|[^\s0-9@]*+[0-9@]\S*+)")
SHAPES = {"email": r"^\S+(?:@|\(at\)|\[at\])\S+$", "ip": r"^\D{0,2}[0-9]{1,3}(?:[.:,_-][0-9]{1,3}){3}\D{0,2}$",
          "card": r"^\D{0,2}[0-9](?:[._/-]?[0-9]){11,18}\D{0,2}$", "phone": r"^\(?[0-9][0-9()\x20./-]{5,17}[0-9]\D{0,2}$"}
LEAST_SEEDS = 3
THRESHOLD = 0.8

SPAN = "array<struct<start:int,end:int,value:string>>"


# Texts are cut, and lists of finds built, in pieces of these sizes.  Otherwise each find would
# cost as much as the whole text or list before it.
CHUNK, BLOCK = 4096, 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, length: Column) -> Column:
    """That many code points of a text in chunks from ``start`` on, without reading what lies before."""
    first = F.floor(start / CHUNK).cast("int")
    many = F.floor((start + length) / CHUNK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(chunks, first + 1, many), ""), start - first * CHUNK + 1, length)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    The text between matches is what splitting leaves, so places are sums of lengths.
    """
    parts = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
                     lambda p: p["value"].isNotNull())

    def add(found: Column, part: Column) -> Column:
        start = found["end"] + part["gap"]
        end = start + F.length(part["value"])
        return F.struct(end.alias("end"), F.array_append(found["all"], F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value"))).alias("all"))

    def place(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("end"), F.array().cast(SPAN).alias("all")), add, lambda found: found["all"])

    def size(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, part: n + part["gap"] + F.length(part["value"]))

    def in_blocks(blocks: Column) -> Column:
        starts = F.aggregate(F.transform(blocks, size), F.array(F.lit(0)),
                             lambda known, n: F.array_append(known, F.element_at(known, F.lit(-1)) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), place))

    return _bound(parts, lambda p: F.when(F.size(p) > 0, _bound(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda i: F.slice(p, i * BLOCK + 1, BLOCK)),
        in_blocks)).otherwise(F.array().cast(SPAN)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.lpad(_digits(value), 20, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = sum(F.substring(doubled if i % 2 else digits, i, 1).cast("int") for i in range(1, 21))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """Spans (start, place of the kind, end, kind, value) of all rules in reading order."""
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
             "phone": text.contains("+")}
    rules = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

    def found(place: int, kind: str) -> Column:
        all_matches = F.when(hints[kind], matches(text, rules[kind])).otherwise(F.array().cast(SPAN))
        return F.transform(F.filter(all_matches, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value")))

    return F.array_sort(F.concat(*(found(place, kind) for place, kind in enumerate(KINDS))))


def _mentions(texts: DataFrame) -> DataFrame:
    """Rows (key, start, end, value, kind, pattern): seeds with their kind, candidates without.

    ``texts`` has key, text and rule_spans.  Candidates are read from a copy of the text in
    which the seeds are blank.
    """
    some = texts.where(F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]"))
    blank = _bound(_chunks(F.col("text")), lambda chunks: F.aggregate(
        "rule_spans", F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["start"] < a["end"], a).otherwise(F.struct(
            s["end"].alias("end"), F.array_append(a["parts"], F.concat(
                _cut(chunks, a["end"], s["start"] - a["end"]), F.repeat(F.lit(" "), s["end"] - s["start"]))).alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring("text", a["end"] + 1, F.length("text")))))
    some = some.withColumn("blank", F.when(F.size("rule_spans") > 0, blank).otherwise(F.col("text")))
    seeds = F.transform("rule_spans", lambda s: F.struct(s["start"], s["end"], s["value"], s["kind"].alias("kind")))
    candidates = F.transform(matches(F.col("blank"), CANDIDATE), lambda m: F.struct(
        m["start"], m["end"], m["value"], F.lit(None).cast("string").alias("kind")))

    def around(chunks: Column) -> Column:
        """Each mention with the text beside it, which is cut before mentions become rows of their own."""
        return F.transform(F.concat(seeds, candidates), lambda m: F.struct(
            *(m[c].alias(c) for c in ("start", "end", "value", "kind")),
            _cut(chunks, F.greatest(m["start"] - 40, F.lit(0)), F.least(m["start"], F.lit(40))).alias("before"),
            _cut(chunks, m["end"], F.lit(40)).alias("after")))

    rows = some.select("key", F.inline(_bound(_chunks(F.col("text")), around))) \
        .withColumn("shape", F.coalesce("kind", *(F.when(F.col("value").rlike(SHAPES[k]), F.lit(k)) for k in KINDS))) \
        .where("shape is not null")
    return rows.select("key", "start", "end", "value", "kind", "shape", F.explode(F.array(
        F.concat(F.lit("after "), F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))),
        F.concat(F.lit("before "), F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))))).alias("pattern")) \
        .where(~F.col("pattern").isin("after ", "before "))


def learned_spans(texts: DataFrame) -> DataFrame:
    """(key, learned): spans of identifiers that only their contexts give away, per text.

    A pattern counts once it stands beside ``LEAST_SEEDS`` different values known to be of the
    kind.  Values that it gives away are known from then on, until none is added.
    """
    mentions = reusable(_mentions(texts))
    graph = reusable(mentions.groupBy("pattern", "shape", "value").agg(F.max(F.col("kind").isNotNull()).alias("seed")))
    seeds = graph.where("seed").select("shape", "value").distinct().withColumn("sure", F.lit(1.0))
    known = reusable(seeds)
    before, count = -1, known.count()
    while before < count:
        patterns = graph.join(known, ["shape", "value"], "left").groupBy("pattern", "shape").agg(
            (F.sum(F.coalesce("sure", F.lit(0.0))) / F.count("*")).alias("trust"), F.count("sure").alias("known")) \
            .where(F.col("known") >= LEAST_SEEDS).where(F.col("trust") > 0.5)
        # chances that every pattern errs multiply
        values = graph.where("not seed").join(patterns, ["pattern", "shape"]).groupBy("shape", "value").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))).alias("sure")) \
            .where(F.col("sure") >= THRESHOLD)
        known = reusable(seeds.unionByName(values).groupBy("shape", "value").agg(F.max("sure").alias("sure")))
        before, count = count, known.count()
    places = F.create_map(*(F.lit(x) for place, kind in enumerate(KINDS) for x in (kind, place)))
    return mentions.where("kind is null").join(known, ["shape", "value"], "left_semi").groupBy("key").agg(
        F.collect_set(F.struct("start", places[F.col("shape")].alias("place"), "end", F.col("shape").alias("kind"),
                               "value")).alias("learned"))


def find(docs: DataFrame, text_column: str = "text", rule_column: str = "rule_spans",
         span_column: str = "spans") -> DataFrame:
    """Adds ``rule_spans`` and ``spans`` (rules and contexts together) to all columns.

    Spans are ordered by start, then kind; places count code points, ends are exclusive.
    Null and empty texts have none.  The texts are read twice.  Columns that already have
    the name of a result are replaced.
    """
    docs = docs.drop(rule_column, span_column)
    key, more = unused(docs, "text_key", "learned")
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.withColumn(key, F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("size"))) \
        .withColumn(rule_column, rule_spans(text))
    learned = reusable(learned_spans(keyed.select(
        F.col(key).alias("key"), text.alias("text"), F.col(rule_column).alias("rule_spans")))
        .withColumnsRenamed({"key": key, "learned": more}))
    return keyed.join(learned, key, "left") \
        .withColumn(span_column, F.when(F.col(more).isNull(), F.col(rule_column)).otherwise(
            F.array_sort(F.concat(rule_column, more)))).drop(key, more)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are one."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    return _bound(_chunks(text), lambda chunks: F.aggregate(spans, start, lambda a, s: F.when(s["start"] < a["end"], F.struct(
        F.greatest(a["end"], s["end"]).alias("end"), a["parts"].alias("parts"))).otherwise(F.struct(
            s["end"].alias("end"), F.array_append(a["parts"], F.concat(
                _cut(chunks, a["end"], s["start"] - a["end"]), F.lit("<"), s["kind"], F.lit(">"))).alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["end"] + 1, F.length(text)))))
