"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Two kinds of generators propose spans.  Strict formats with their checks (the
range of address parts, the card checksum, the count of digits) always count.
Wide formats propose more, such as numbers without a country code or disguised
addresses; boosted trees judge those by their form and by the words around
them.  The trees learn from confirmed addresses and phone numbers, rewritten into
forms that the strict formats miss, and from numbers of other sorts.  IP
addresses and card numbers have checks of their own and need no trees.

Everything is a column expression, the trees included, so texts never leave
the JVM and no row is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds keep the time linear on long runs; they match what the plain formats match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().\-/]{0,2}[0-9])++",
}
# What else numbers stand for: dates, times, spans of years, amounts, book numbers, fractions, counts.
OTHER_NUMBERS = ("2024-03-17", "17.03.2024", "03/17/2024", "2024-03-17 10", "17.03.2024 10", "1998-2004", "1998 - 2004", "1 250 000", "12.500.000", "12 500 000 000",
                 "978-3-16-148410-0", "3-16-148410-0", "3.14159265", "1250000", "1710670000", "17106700001", "171067000012", "1710670000123", "42", "2024")
PRICES = ("3 @ 1.50", "12 @ 4.99", "100 @ 0.25", "2 @ 1.250.00")  # these look like addresses
# Formats to learn from where texts have few of their own.
EXAMPLES = ("jo.do@mail.example.com", "info@example.org", "a@b.org", "x.y@z.example", "+1 (555) 010-9999", "+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"
FEATURES = ("is_email", "letters", "digits", "others", "plus", "brackets", "dots", "dashes", "blanks", "slashes", "at_sign", "groups",
            "after_contact_word", "after_card_word", "after_host_word", "after_letter", "before_letter")


@dataclass(frozen=True)
class WideJudge:
    """Trees as an SQL expression over the features, and the threshold of each kind; empty: no wide span counts."""

    margin: str = ""
    thresholds: dict[int, float] = field(default_factory=dict)


def _place(text: Column, pattern: str, found: Column, kind: int) -> Column:
    """Start, kind, end and text of each match, in code points from 0.  ``found`` holds the matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(F.aggregate(parts, empty, add, lambda done: done["spans"]))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts twice, less 9 if above 9."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, at: c.cast("int") * (at % 2 + 1) - F.when((at % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda total, value: (total + value).cast("int")) % 10 == 0


def _confirmed(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        return found.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(14, 19), _passes_luhn(_digits(found))).otherwise(False)
    return F.length(_digits(found)).between(10, 15) if kind == "phone" else F.lit(True)


def with_strict_spans(frame: DataFrame, text: str) -> DataFrame:
    """Add ``strict``: confirmed spans of the strict formats by start, then kind."""
    matches = frame.withColumns({f"_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in STRICT.items()})
    spans = [F.filter(_place(F.col(text), STRICT[kind], F.col(f"_{kind}"), number), partial(_confirmed, kind))
             for number, kind in enumerate(KINDS)]
    return matches.withColumn("strict", F.sort_array(F.concat(*spans))).drop(*[f"_{kind}" for kind in KINDS])


def with_wide_spans(frame: DataFrame, text: str) -> DataFrame:
    """Add ``wide``: what the wide formats propose, with the text before and after; numbers get the kind their form suggests."""
    matches = frame.withColumns({f"_{name}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in WIDE.items()})
    placed = F.concat(_place(F.col(text), WIDE["email"], F.col("_email"), 0), _place(F.col(text), WIDE["number"], F.col("_number"), 3))

    def describe(span: Column) -> Column:
        kind = (F.when(span["kind"] == 0, 0).when(span["found"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1)
                .when(F.length(_digits(span["found"])) >= 14, 2).otherwise(3))
        return F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"), span["found"].alias("found"),
                        F.substring(F.col(text), F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24))).alias("before"),
                        F.substring(F.col(text), span["end"] + 1, F.lit(1)).alias("after"))

    return matches.withColumn("wide", F.transform(placed, describe)).drop(*[f"_{name}" for name in WIDE])


def span_features(span: Column) -> dict[str, Column]:
    """What the trees see of a wide candidate: its form and its surroundings."""
    found, before = span["found"], F.lower(span["before"])

    def count(pattern: str) -> Column:
        return F.length(found) - F.length(F.regexp_replace(found, pattern, ""))

    columns = {
        "is_email": span["kind"] == 0, "letters": count("[A-Za-z]"), "digits": count("[0-9]"), "others": F.length(found), "plus": count(r"\+"), "brackets": count(r"[()\[\]]"),
        "dots": count(r"\."), "dashes": count("-"), "blanks": count(" "), "slashes": count("/"), "at_sign": count("@"),
        "groups": F.size(F.split(found, r"[^0-9A-Za-z]+")), "after_contact_word": before.rlike("phone|tel|call|fax|mobil|mail|contact|kontakt"),
        "after_card_word": before.rlike("card|visa|credit|karte|carte|tarjeta|konto|account"), "after_host_word": before.rlike("ip|host|server|addr"),
        "after_letter": before.rlike(r"\p{L}$"), "before_letter": span["after"].rlike(r"\p{L}"),
    }
    return {name: column.cast("double") for name, column in columns.items()}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def tree_as_sql(described: str) -> str:
    """One MLlib tree, described by ``toDebugString``, as a nested SQL condition over the features."""
    lines = iter([line.strip() for line in described.splitlines() if re.match(r"\s*(If|Else|Predict)", line)])

    def node() -> str:
        line = next(lines)
        if line.startswith("Predict"):
            return f"({line.split(':')[1].strip()}D)"
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return f"if({FEATURES[int(feature)]} <= {limit}D, {low}, {node()})"

    return node()


def _rewritten(span: Column) -> Column:
    """A confirmed address or phone number in forms that the strict formats miss."""
    name, host = F.substring_index(span["found"], "@", 1), F.substring_index(span["found"], "@", -1)
    disguised = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
                 for at, dot in ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."), (" @ ", "."))]
    national = F.regexp_replace(span["found"], r"^\+[0-9]{1,3}[\x20.-]*(?=[(0-9])", "")
    plain = F.regexp_replace(national, "[()]", "")
    local = [national, plain, F.concat(F.lit("0"), plain), *[F.regexp_replace(plain, r"[\x20.-]+", mark) for mark in "-./ "]]
    return F.when(span["kind"] == 0, F.array(*disguised)).otherwise(F.array(*local))


def _examples(texts: DataFrame) -> DataFrame:
    """Spans to learn from, with ``label`` 1 for personal data and 0 for others, and ``part`` by text."""
    made_up = texts.sparkSession.range(40).select(F.concat_ws(" ; ", F.col("id"), *map(F.lit, EXAMPLES), F.lit("")).alias("text"))
    spans = (with_wide_spans(with_strict_spans(texts.unionByName(made_up), "text"), "text").where(F.size("wide") > 0)
             .select("strict", F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), F.explode("wide").alias("span")).where("span.kind in (0, 3)").checkpoint())
    span, shape = F.col("span"), F.regexp_replace("span.found", "[0-9]", "9")
    confirmed = spans.where(F.exists("strict", lambda other: (other["start"] == span["start"]) & (other["end"] == span["end"]) & (other["kind"] == span["kind"])))

    def with_forms(of: DataFrame, forms: Column, label: float) -> DataFrame:
        return of.withColumn("form", F.explode(forms)).select("part", F.lit(label).alias("label"), span.withField("found", F.col("form")).alias("span"))

    personal = with_forms(confirmed, _rewritten(span), 1.0)
    others = with_forms(confirmed, F.when(F.col("span.kind") == 0, F.array(*map(F.lit, PRICES))).otherwise(F.array(*map(F.lit, OTHER_NUMBERS))), 0.0)
    # A number that is grouped as phone numbers are may well be one, so it says nothing about the others.
    grouped = personal.where("span.kind = 3").select(shape.alias("shape")).where("shape rlike '[^9]'").distinct()
    numbers = (spans.where((F.col("span.kind") == 3) & ~_overlaps(span, F.col("strict"))).withColumn("shape", shape)
               .join(grouped, "shape", "left_anti").select("part", F.lit(0.0).alias("label"), "span"))
    return personal.unionByName(others).unionByName(numbers)


def fit(frame: DataFrame, text_column: str = "text", rounds: int = 10, depth: int = 3, passed_share: float = 0.99, seed: int = 7) -> WideJudge:
    """Learn to judge wide candidates from all texts of ``frame``.

    Confirmed spans in rewritten forms count as personal, numbers of other sorts
    don't.  A quarter of the texts sets the thresholds: of the other numbers this
    share stays below.
    """
    texts = frame.select(F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    known = _examples(texts).select("part", "label", F.col("span.kind").alias("kind"),
                                    *[column.alias(name) for name, column in span_features(F.col("span")).items()]).checkpoint()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known.where("part > 0"))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=seed, maxMemoryInMB=64).fit(vectors)
    margin = " + ".join(f"{weight}D * {tree_as_sql(tree.toDebugString)}" for weight, tree in zip(model.treeWeights, model.trees))
    limit = F.percentile_approx(F.when(F.col("label") == 0, F.expr(margin)), passed_share, 10_000)
    limits = known.where("part = 0").groupBy("kind").agg(F.coalesce(limit, F.lit(0.0)).alias("limit")).collect()
    return WideJudge(margin, {row["kind"]: max(0.0, row["limit"]) for row in limits})


def find(frame: DataFrame, judge: WideJudge, text_column: str = "text") -> DataFrame:
    """Add ``strict`` and ``spans``: the confirmed strict spans, and those with the accepted wide ones.

    Both are arrays of ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``found`` by start, then
    kind; positions count code points from 0.  A null text counts as empty.  Columns
    of these names are replaced, all others kept.
    """
    kept = F.struct(*[F.col(f"`{name}`") for name in frame.columns if name not in ("strict", "spans")])
    texts = with_strict_spans(frame.select(kept.alias("kept"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")), "text")
    if not judge.thresholds:
        return texts.select("kept.*", "strict", F.col("strict").alias("spans"))
    open_ = F.filter(F.col("wide"), lambda span: ~_overlaps(span, F.col("strict")))
    described = F.transform(open_, lambda span: F.struct(
        span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), span["found"].alias("found"),
        *[column.alias(name) for name, column in span_features(span).items()]))
    named = re.sub(r"\b(" + "|".join(FEATURES) + r")\b", r"span.\1", judge.margin)
    limit = " ".join(f"when {kind} then {limit}D" for kind, limit in sorted(judge.thresholds.items()))
    accepted = F.expr(f"transform(filter(described, span -> {named} > case span.kind {limit} end), "
                      "span -> struct(span.start as start, span.kind as kind, span.end as end, span.found as found))")
    return (with_wide_spans(texts, "text").withColumn("described", described)
            .select("kept.*", "strict", F.sort_array(F.concat("strict", F.when(F.size("described") == 0, F.array().cast(SPANS)).otherwise(accepted))).alias("spans")))


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; spans that overlap become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        added = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.get(names, span["kind"]))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], added)).alias("parts"))

    whole = F.aggregate(spans, begin, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)
