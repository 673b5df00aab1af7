"""Finding and redacting personal data: emails, IP addresses, payment cards and phone numbers.

Strict patterns with their checks (address parts, Luhn sum, digit counts) give
the spans that always count. Wider generators then propose further, possibly
overlapping candidates in looser notations, such as ``name (at) site.com`` or a
phone number without its country code. Boosted trees score a candidate by its
format and its surroundings, and a threshold per kind, calibrated on held-out
candidates, selects what is added.

The trees learn from the strict spans of the same corpus: each one, also
rewritten in a looser notation, is a positive example in its real context;
broken copies (a changed digit, glued to letters) and lists of plain numbers
are negative ones. Every strict span takes part. Examples with the same
features train as one with their number as its weight, so training stays small
however many spans there are.

The trees become one SQL expression over the candidates of a row, so scoring
needs no shuffle and no Python. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import cut_lineage, read_table

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
#: Bins of a feature in the trees. Spark looks for split points in at least the square of this many rows.
BINS = 256

# A match can only start at the start of its run of characters or where the last match ended,
# which keeps long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[\p{L}\p{N}-]++"
    r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\p{L}\p{N}-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20._/-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])(?:00|\+)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20./-]{1,2}(?:\([0-9]{2,4}\)|[0-9]{2,4})){2,5}(?![0-9])",
}
MAY_HOLD = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\]?\.", "card": r"[0-9]", "phone": r"[0-9]"}
HINTS = {
    "email": r"(?i)mail|contact|write|reach",
    "ip": r"(?i)\bip\b|host|server|address|from",
    "card": r"(?i)card|visa|master|credit|pay",
    "phone": r"(?i)phone|tel|call|mobile|fax|contact",
}
FEATURES = ("kind", "digits", "length", "separators", "plus", "checked", "glued", "hinted", "at_sign")
SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
#: Elements that :func:`_fold` gathers before it adds them to the result.
BLOCK = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The check that a kind's format must pass."""
    n = F.char_length(_digits(value))
    if kind == "ip":
        parts = F.transform(F.split(F.translate(value, "[]", ""), r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255")))
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, empty: Column, step: Callable, advance: Callable) -> Column:
    """Go through ``items`` with a running position ``at`` and return what ``step`` gathers in ``found``.

    ``advance`` gives the position after an item. Each step copies what was
    gathered so far. So a first pass finds the positions at which blocks of
    items start, and each block is then gathered by itself, which keeps texts
    with hundreds of thousands of matches from taking hours.
    """

    def split(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        firsts = F.when(F.size(items) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda b: F.slice(items, b * BLOCK + 1, BLOCK))

    def gather(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(0)), lambda ats, block: F.concat(ats, F.array(F.aggregate(block, F.element_at(ats, -1), advance)))
        )
        starts = F.slice(ends, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                starts,
                lambda block, at: F.aggregate(block, F.struct(at.alias("at"), empty.alias("found")), step, lambda done: done["found"]),
            )
        )

    return _once(_once(items, split), gather)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their positions and the text around them, up to the next match.

    The texts between matches and the matches themselves alternate, so their
    running lengths are the positions.
    """

    def steps(parts: Column) -> Column:
        between, hits = parts["between"], parts["hits"]
        n = F.size(hits)
        return F.zip_with(
            F.zip_with(F.slice(between, 1, n), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))),
            F.slice(between, 2, n),
            lambda s, after: F.struct(
                F.char_length(s["gap"]).alias("gap"),
                s["hit"].alias("hit"),
                F.right(s["gap"], F.lit(20)).alias("before"),
                F.left(after, F.lit(10)).alias("after"),
            ),
        )

    def place(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + F.char_length(step["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), step["hit"].alias("value"), step["before"].alias("before"), step["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(found["found"], F.array(span)).alias("found"))

    def skip(at: Column, step: Column) -> Column:
        return at + step["gap"] + F.char_length(step["hit"])

    none = F.array().cast(SPAN)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.struct(F.split(text, pattern, -1).alias("between"), hits.alias("hits"))
    return F.when(text.rlike(MAY_HOLD[kind]), _fold(_once(parts, steps), none, place, skip)).otherwise(none)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def strict_spans(docs: DataFrame) -> DataFrame:
    """``docs`` as ``(row, doc_id, text)`` with one array of strict spans per kind; a null text is empty."""
    df = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.select("*", *(_spans(F.col("text"), k, STRICT[k]).alias(k) for k in KINDS))
    return df.select("row", "doc_id", "text", *(_checked(k).alias(k) for k in KINDS))


def _features(kind: str, value: Column, before: Column, after: Column) -> Column:
    """Format and context of a candidate as an array of numbers, in the order of ``FEATURES``."""
    n = F.char_length(_digits(value))
    values = {
        "kind": F.lit(float(KINDS.index(kind))),
        "digits": n,
        "length": F.char_length(value),
        "separators": F.char_length(F.regexp_replace(value, r"[\p{L}\p{N}]", "")),
        "plus": value.startswith("+"),
        "checked": _valid(kind, value),
        "glued": before.rlike(r"[\p{L}\p{N}]$") | after.rlike(r"^[\p{L}\p{N}]"),
        "hinted": before.rlike(HINTS[kind]),
        "at_sign": F.instr(value, "@") > 0,
    }
    return F.array(*(values[f].cast("double") for f in FEATURES))


def _of_kind(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))


def _number_list(seed: int) -> Column:
    """Three to five numbers of equal width in a row, such as years, prices or scores, made from the column ``order``."""
    draw = F.xxhash64("order", F.lit(seed))
    width = F.lit(2) + F.pmod(draw, F.lit(3)).cast("int")
    count = F.lit(3) + F.pmod(F.shiftright(draw, 8), F.lit(3)).cast("int")
    numbers = F.transform(F.sequence(F.lit(1), count), lambda i: F.left((F.pmod(F.xxhash64(draw, i), F.lit(9000)) + 1000).cast("string"), width))
    return F.array_join(numbers, " ")


def _examples(spans: DataFrame) -> DataFrame:
    """Labelled candidates ``(label, held_out, <features>)`` made from all strict spans."""
    every = F.concat(*(_of_kind(k) for k in KINDS))
    found = spans.select("doc_id", F.explode(every).alias("x")).select("doc_id", "x.kind", "x.span")
    order = F.xxhash64("doc_id", "kind", "span")
    found = cut_lineage(found.withColumn("order", order))
    value, before, after = (F.col(f"span.{c}") for c in ("value", "before", "after"))
    looser = {
        "email": F.replace(F.replace(value, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) ")),
        "ip": F.replace(value, F.lit("."), F.lit("[.]")),
        "card": F.regexp_replace(value, r"([0-9]{4})(?=[0-9])", "$1."),
        "phone": F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20-]?", ""),
    }
    # Adding one to a digit breaks a Luhn sum; a leading 9 overflows a three-digit address part.
    broken = {
        "email": F.replace(value, F.lit("@"), F.lit(" (at) ")),
        "ip": F.concat(F.lit("9"), value),
        "card": F.concat(F.expr("substring(span.value, 1, char_length(span.value) - 1)"), F.pmod(F.right(value, F.lit(1)).cast("int") + 1, F.lit(10)).cast("string")),
        "phone": F.expr("substring(span.value, 2, 8)"),
    }
    rows = []
    for k in KINDS:
        glued = F.concat(before, F.lit("x"))
        cases = F.array(
            *(F.struct(F.lit(y).alias("label"), _features(k, v, b, after).alias("f")) for y, v, b in ((1.0, value, before), (1.0, looser[k], before), (0.0, broken[k], glued if k == "email" else before), (0.0, looser[k], glued)))
        )
        rows.append(found.where(F.col("kind") == k).select("order", F.explode(cases).alias("x")))
    lists = F.array(*(F.struct(F.lit(0.0).alias("label"), _features("phone", _number_list(i), F.lit(""), F.lit("")).alias("f")) for i in range(3)))
    rows.append(found.where("kind = 'phone'").select("order", F.explode(lists).alias("x")))
    named = (F.col("x.f")[i].alias(f) for i, f in enumerate(FEATURES))
    return reduce(DataFrame.unionByName, rows).select(
        F.col("x.label").alias("label"), (F.pmod("order", F.lit(5)) == 0).alias("held_out"), *named
    )


def _parse_tree(lines: list[str]) -> tuple | float:
    """A printed decision tree as nested ``(feature, limit, low, high)`` with numbers as leaves; uses up ``lines``."""
    line = lines.pop(0)
    if found := re.match(r"\s*Predict: (\S+)", line):
        return float(found[1])
    feature, limit = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _parse_tree(lines)
    lines.pop(0)  # the matching Else
    return int(feature), float(limit), low, _parse_tree(lines)


def _vote(tree: tuple | float, f: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, low, high = tree
    return F.when(f[feature] <= limit, _vote(low, f)).otherwise(_vote(high, f))


class Selector:
    """Boosted trees with one calibrated threshold per kind; without examples of both labels it selects nothing."""

    def __init__(self, spans: DataFrame):
        self.trees: list[tuple[float, tuple | float]] = []
        self.thresholds = dict.fromkeys(KINDS, 2.0)
        examples = _examples(spans)
        training = examples.where("NOT held_out").groupBy("label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"))
        training = cut_lineage(training)
        if training.select("label").distinct().count() < 2:
            return
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training)
        model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=BINS, weightCol="n", seed=1).fit(vectors)
        printed = (t.toDebugString.strip("\n").split("\n")[1:] for t in model.trees)
        self.trees = [(w, _parse_tree(lines)) for w, lines in zip(model.treeWeights, printed, strict=True)]
        self._calibrate(examples.where("held_out"))

    def _calibrate(self, held: DataFrame) -> None:
        """Per kind the lowest score down to which at least ``PRECISION`` of the held-out candidates are right."""
        # Rounded down, so that every candidate counted for a threshold also reaches it.
        score = F.floor(self.probability(F.array(*FEATURES)) * 100) / 100
        # At most 101 scores per kind reach the driver.
        counts = held.groupBy("kind", score.alias("score")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
        right, n = dict.fromkeys(KINDS, 0), dict.fromkeys(KINDS, 0)
        for row in counts.orderBy(F.desc("score")).collect():
            kind = KINDS[int(row.kind)]
            right[kind], n[kind] = right[kind] + row.right, n[kind] + row.n
            if row.score >= 0.5 and right[kind] >= PRECISION * n[kind]:
                self.thresholds[kind] = row.score

    def probability(self, f: Column) -> Column:
        """The boosted score of an array of features, as a probability."""
        total = reduce(Column.__add__, (w * _vote(t, f) for w, t in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))

    def select(self, kind: str, text: Column, taken: Column) -> Column:
        """Candidates of a kind that score well enough and touch none of the spans ``taken``."""
        free = F.filter(
            F.filter(_spans(text, kind, LOOSE[kind]), lambda c: _valid(kind, c["value"])),
            lambda c: ~F.exists(taken, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])),
        )
        scored = F.transform(
            free, lambda c: F.struct(c.alias("span"), _features(kind, c["value"], c["before"], c["after"]).alias("f"))
        )
        chosen = F.filter(scored, lambda c: self.probability(c["f"]) >= self.thresholds[kind])
        return F.transform(chosen, lambda c: c["span"])


def find(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text, <kind>, more_<kind>)`` per document: strict spans and those that the trees add.

    A null text counts as empty and holds nothing; repeated rows get the same
    spans each; an empty table gives an empty result. Added spans never overlap
    strict ones or each other. Long texts are searched whole, in time that grows
    little faster than their number of matches.
    """
    spans = strict_spans(docs)
    selector = Selector(spans)
    taken = list(KINDS)
    for kind in KINDS:
        spans = spans.withColumn(f"more_{kind}", selector.select(kind, F.col("text"), F.concat(*taken)))
        taken.append(f"more_{kind}")
    return spans


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _tagged(kind: str, spans: Column) -> Column:
    tag = F.lit(f"[{kind.upper()}]").alias("tag")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), tag))


def redacted_text(found: DataFrame) -> Column:
    """The text of :func:`find` rows with every span replaced by its kind in brackets."""
    tagged = F.concat(*(_tagged(k, F.concat(k, f"more_{k}")) for k in KINDS))
    text = found["text"]

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.concat(done["found"], F.array(between, s["tag"]))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], parts).otherwise(done["found"]).alias("found"),
        )

    parts = _fold(F.sort_array(tagged), F.array().cast("array<string>"), cut, lambda at, s: F.greatest(at, s["end"]))
    rest = F.substring(text, F.array_max(F.transform(tagged, lambda s: s["end"])) + 1, F.char_length(text))
    return F.concat(F.array_join(parts, ""), rest)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, if there, follows the new text.

    Texts without personal data, null ones included, stay as they are.
    """
    found = find(docs)
    some = F.size(F.concat(*KINDS, *(f"more_{k}" for k in KINDS))) > 0
    found = found.select("row", F.when(some, redacted_text(found)).otherwise(F.col("row.text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    kinds = dict(docs.dtypes)
    return found.select(*((new[c].cast(kinds[c]) if c in new else F.col("row")[c]).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions of strict spans, and all spans."""
    found = find(read_table(spark, folder, "documents"))
    strict = F.concat(*(_listed(k, F.col(k)) for k in KINDS))
    every = F.concat(*(_listed(k, F.concat(k, f"more_{k}")) for k in KINDS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(strict, ","), 256).alias("base_sha256"),
        F.array_join(every, ",").alias("spans"),
    )
