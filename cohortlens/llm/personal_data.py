"""Personal data by weak supervision.

Fixed patterns find email addresses, ip addresses, card and phone numbers; these spans always count. Wider
patterns propose further candidates. Three labelers vote on every candidate (does its form fit, is a part of
it listed, do the words before it name such data), expectation-maximisation estimates from the agreement of
their votes how reliable each one is, and the resulting soft labels train a logistic classifier that decides
which candidates become spans.

The votes of all documents are reduced to counts per vote pattern (a few hundred at most) before the driver
sees them. Everything else is column expressions. Offsets count code points, ends are exclusive; a null text
counts as empty.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources import store

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and a look-behind keep matching linear in long runs and change no match.
LOCAL = r"[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a pattern to match at all.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Candidates beyond the fixed patterns: spelled-out addresses, and numbers grouped like national phone numbers.
WIDE = {
    "email": r"(?i)[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9A-Za-z+.-])(?<!\) )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])",
}
FORM = {"email": r"(?i)[a-z0-9.-]\.[a-z]{2,}$", "phone": r"^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|^([0-9]{3})([ .-])[0-9]{3}\2[0-9]{4}$"}
LISTED = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at)$",
    "phone": r"^\(?[2-9][0-8][0-9]",
}
CUES = {
    "email": r"(?i)(e-?mail|contact|write to|reach|kontakt|correo|courriel)[^a-z]*(\w+ ){0,2}$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|anruf|appel|llam)[a-z]*[^a-z]*(\w+ ){0,2}$",
}
NUMBERED = r"(?i)(order|invoice|isbn|part|serial|version|id|no|ref)\W{0,3}$"
CONTEXT = 32


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _chunks(items: Column) -> Column:
    """An array cut into about as many parts as each part has members."""
    def cut(own: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(own))), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(0), F.ceil(F.size(own) / width).cast("int") - 1)
        return F.when(F.size(own) > 0, F.transform(starts, lambda i: F.slice(own, i * width + 1, width))).otherwise(
            F.slice(F.array(own), 1, 0))
    return _let(items, cut)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as array of (start, end, text, before), leftmost and not overlapping.

    The pieces between matches have known lengths, so each match's place is the sum of what came before it. Places
    are summed inside chunks first and then over the chunks, because a running sum copies its array at every step.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda piece, match: F.struct(
        F.length(piece).alias("gap"), match.alias("text"), F.right(piece, F.lit(CONTEXT)).alias("before")))
    pairs = F.filter(pairs, lambda pair: pair["text"].isNotNull())  # the last piece has no match behind it

    def ends(lengths: Column) -> Column:
        return F.aggregate(lengths, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))

    def inside(chunk: Column) -> Column:
        return F.struct(chunk.alias("pairs"), ends(F.transform(chunk, lambda p: p["gap"] + F.length(p["text"]))).alias("ends"))

    def placed(parts: Column) -> Column:
        offsets = ends(F.transform(parts, lambda part: F.element_at(part["ends"], -1)))
        return F.flatten(F.zip_with(parts, F.slice(offsets, F.lit(1), F.size(parts)), lambda part, at: F.zip_with(
            part["pairs"], F.slice(part["ends"], F.lit(2), F.size(part["pairs"])), lambda p, end: F.struct(
                (at + end - F.length(p["text"])).alias("start"), (at + end).alias("end"), p["text"].alias("text"),
                p["before"].alias("before")))))

    return _let(F.transform(_chunks(pairs), inside), placed)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
        return F.forall(F.split(text, r"\."), lambda p: part(p) & (F.when(part(p), p.substr(-3, 3).cast("int")).otherwise(999) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_candidates(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``base`` (spans of the fixed patterns) and ``wide`` (further candidates with votes)."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    has_digit = F.col("__digit")
    noted = documents.withColumn("__text", text).withColumn("__digit", F.col("__text").rlike("[0-9]"))
    for kind in KINDS:
        possible = F.col("__text").contains(NEEDED[kind]) & (has_digit if kind != "email" else F.lit(True))
        noted = noted.withColumn(f"__{kind}", F.when(possible, _matches(F.col("__text"), BASE[kind])).otherwise(none))
    for kind in WIDE:
        possible = F.col("__text").rlike(r"(?i)[\[(]at[\])]") if kind == "email" else has_digit
        noted = noted.withColumn(f"__wide_{kind}", F.when(possible, _matches(F.col("__text"), WIDE[kind])).otherwise(none))

    def base_spans(kind: str) -> Column:
        kept = F.filter(f"__{kind}", lambda m: _valid(kind, m["text"]))
        return F.transform(kept, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))

    def votes(kind: str) -> Column:
        def vote(m: Column) -> Column:
            form = m["text"].rlike(FORM[kind]).cast("int")
            listed = m["text"].rlike(LISTED[kind]).cast("int")
            context = F.when(m["before"].rlike(CUES[kind]), 1).when(m["before"].rlike(NUMBERED), 0).otherwise(-1)
            return F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"], form.alias("form"),
                            listed.alias("listed"), context.alias("context"))
        return F.transform(f"__wide_{kind}", vote)

    found = noted.select(
        *[c for c in documents.columns if c != "text"],
        F.sort_array(F.concat(*map(base_spans, KINDS))).alias("base"), F.concat(*map(votes, WIDE)).alias("wide"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # Chunks of neighbouring spans are compared as a whole first.
    parts = F.transform(_chunks(F.col("base")), lambda own: F.struct(
        own[0]["start"].alias("start"), F.array_max(F.transform(own, lambda b: b["end"])).alias("end"), own.alias("spans")))
    apart = _let(parts, lambda known: F.filter("wide", lambda w: ~F.exists(
        known, lambda part: meets(part, w) & F.exists(part["spans"], lambda b: meets(b, w)))))
    return found.withColumn("wide", F.when(F.size("wide") > 0, apart).otherwise(F.col("wide")))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that a candidate is personal data, per vote pattern, by expectation-maximisation.

    ``patterns`` holds (votes, number of candidates); a vote is 1, 0 or -1 (abstains, says nothing). Labelers
    are taken as independent given the truth and start as right in 7 of 10 cases, which fixes the meaning of the
    two classes.
    """
    labelers = range(len(patterns[0][0])) if patterns else []
    right = {(j, y): 0.7 for j in labelers for y in (0, 1)}
    share, truth = 0.5, [0.5] * len(patterns)
    for _ in range(rounds):
        for at, (votes, _) in enumerate(patterns):
            odds = [(share if y else 1 - share) * prod(right[j, y] if v == y else 1 - right[j, y]
                                                       for j, v in enumerate(votes) if v >= 0) for y in (0, 1)]
            truth[at] = odds[1] / sum(odds)
        weight = lambda at, y: patterns[at][1] * (truth[at] if y else 1 - truth[at])
        whole = sum(n for _, n in patterns)
        share = (sum(weight(at, 1) for at in range(len(patterns))) + 1) / (whole + 2)
        for j, y in right:
            voted = [(weight(at, y), votes[j] == y) for at, (votes, _) in enumerate(patterns) if votes[j] >= 0]
            right[j, y] = (sum(w for w, ok in voted if ok) + 7) / (sum(w for w, _ in voted) + 10)
    return truth


FEATURES = ("form", "listed", "cue", "numbered")


def _features(c) -> Column:
    return F.array(c["form"].cast("double"), c["listed"].cast("double"), (c["context"] == 1).cast("double"),
                   (c["context"] == 0).cast("double"))


def train_classifier(candidates: DataFrame) -> list[float]:
    """Weights of the span classifier (one per feature, then the intercept); empty without candidates."""
    counts = candidates.select(F.explode("wide").alias("c")).select("c.form", "c.listed", "c.context").groupBy(
        "form", "listed", "context").count().collect()
    if not counts:
        return []
    truth = estimate_reliability([((r["form"], r["listed"], r["context"]), r["count"]) for r in counts])
    rows = F.array(*[
        F.struct(*[F.lit(r[k]).alias(k) for k in ("form", "listed", "context")], F.lit(float(label)).alias("label"),
                 F.lit(float(r["count"] * (p if label else 1 - p))).alias("weight"))
        for r, p in zip(counts, truth) for label in (0, 1)])
    soft = candidates.sparkSession.range(1).select(F.inline(rows))
    table = soft.select(array_to_vector(_features({k: F.col(k) for k in ("form", "listed", "context")})).alias("features"),
                        "label", "weight").where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(table)
    return [*map(float, model.coefficients), float(model.intercept)]


def find_personal_data(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Replace ``text`` by ``base`` and ``spans`` (also where such columns exist): arrays of (start, kind, end), ``kind`` an index into KINDS."""
    candidates = store(find_candidates(documents.drop("base", "wide", "spans")), "pii-candidates")
    weights = train_classifier(candidates)

    def accepted(c: Column) -> Column:
        terms = F.zip_with(_features(c), F.array(*map(F.lit, weights[:-1])), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(weights[-1]), lambda a, b: a + b) > F.log(F.lit(least / (1 - least)))

    more = F.filter("wide", accepted) if weights else F.slice("wide", 1, 0)
    added = F.transform(more, lambda c: F.struct(c["start"], c["kind"], c["end"]))
    return candidates.withColumn("spans", F.sort_array(F.concat("base", added))).drop("wide")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, e.g. ``[email]``; overlapping spans merge."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add(acc: Column, s: Column) -> Column:
        between = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        new = F.when(s["start"] >= acc["at"], F.concat(acc["done"], between, F.lit("["), name(s), F.lit("]"))).otherwise(acc["done"])
        return F.struct(new.alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, add, lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)))
