"""Find personal data in texts: strict patterns, and boosted trees over candidates.

Strict patterns with their checks always count.  Besides them, generators with a
high recall propose spans that may overlap; gradient-boosted trees judge each by its
format and surroundings, and those above a threshold calibrated on held-out
candidates are added.  The trees learn from strict matches, written without the very
marks those patterns test for, and from candidates that are clearly something else.
Candidates that are neither, such as a phone number without "+", teach nothing.

Everything runs as column expressions, the trees included, so a text is read once
and never leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

KINDS = ("email", "ip", "card", "phone")
#: Java patterns.  Possessive repeats and the look at the character before keep long
#: runs of digits or letters linear; \G lets a match start right after another.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be tried at all.
TRIGGERS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
#: Candidates: addresses, also when written out, and groups of seven digits or more.
GENERATORS = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?: ?\.| \. | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+",
}
WORDS_NEAR = r"(?i)(?:phone|tel|call|fax|mobile|contact|card|visa|mail|address|host|server)"
FEATURES = ("digits", "groups", "longest", "dots", "dashes", "spaces", "letters", "glued", "named", "busy")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _small_part(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.when(F.length(short) > 3, False).otherwise(short.cast("int") <= 255)


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), _small_part),
    "card": lambda m: F.when(F.length(_digits(m)).between(16, 19), _luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(8, 15),
}


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right as (start, end, match), in code
    points: each starts after the gaps and matches before it."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.array_append(done["found"], F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])


def with_strict_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: (kind, start, end) of all checked matches, by kind and start."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    found = docs.withColumns({f"_{k}": F.when(text.rlike(TRIGGERS[k]), located(text, PATTERNS[k])).otherwise(none) for k in KINDS})

    def checked(i: int, kind: str) -> Column:
        right = F.filter(f"_{kind}", lambda m: CHECKS[kind](m["match"]))
        return F.transform(right, lambda m: F.struct(F.lit(i).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    spans = [checked(i, k) for i, k in enumerate(KINDS)]
    return found.withColumn("base", F.concat(*spans)).drop(*(f"_{k}" for k in KINDS))


def _written_out(address: Column, style: Column) -> Column:
    """An address as people hide it from programs, in one of three styles."""
    at = F.when(style == 0, " (at) ").when(style == 1, "(at)").otherwise(" [at] ")
    dot = F.when(style == 0, " (dot) ").when(style == 1, ".").otherwise(" [dot] ")
    return F.replace(F.replace(address, F.lit("."), dot), F.lit("@"), at)


def with_candidates(docs: DataFrame, unmarked: bool = False) -> DataFrame:
    """Add ``candidates``: each proposed span with its kind, its features,
    ``strict``, whether it overlaps a span of ``base``, and ``refuted``, whether it
    is clearly no personal data: part of a word or code, a date or time, an address
    without a domain's ending, or a number that fails its kind's check.

    With ``unmarked``, strict addresses are described as if written out; a phone
    number's "+" is never part of a candidate.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    triggers = {"address": r"@|[\[(]at[\])]", "number": "[0-9](?:[ ().:/-]{0,2}[0-9]){6}"}
    proposed = docs.withColumn("_found", F.concat(*(F.when(text.rlike(triggers[g]), located(text, p)).otherwise(none) for g, p in GENERATORS.items())))

    def described(c: Column) -> Column:
        strict = F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        m, number = c["match"], _digits(c["match"])
        digits = F.length(number)
        before = F.substring(text, F.greatest(F.lit(1), c["start"] - 23), F.least(F.lit(24), c["start"]))
        after = F.substring(text, c["end"] + 1, F.lit(24))
        address = m.rlike(r"@|[\[(]at[\])]")
        card = F.when(digits.between(13, 19), _luhn(number)).otherwise(False)
        kind = F.when(address, 0).when(m.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), 1).when(card | (digits > 15), 2).otherwise(3)
        inside = before.rlike("[A-Za-z_]$") | after.rlike("^[A-Za-z_]")
        wrong = F.when(kind == 0, ~m.rlike("[A-Za-z]{2}$")).when(kind == 1, True).when(kind == 2, inside | ~card)
        refuted = ~strict & wrong.otherwise(inside | m.rlike("[:/]|^(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"))
        if unmarked:
            m = F.when(address & strict, _written_out(m, c["start"] % 3)).otherwise(m)
        groups = F.split(m, "[^0-9]+")
        values = {
            "digits": digits, "groups": F.size(groups), "longest": F.array_max(F.transform(groups, F.length)),
            "dots": F.regexp_count(m, F.lit(r"\.")), "dashes": F.regexp_count(m, F.lit("[-/:]")), "spaces": F.regexp_count(m, F.lit("[ ()]")),
            "letters": F.regexp_count(m, F.lit("[A-Za-z]")), "glued": (before.rlike("[A-Za-z_=]$") | after.rlike("^[A-Za-z_=]")).cast("int"),
            "named": before.rlike(WORDS_NEAR).cast("int"), "busy": F.regexp_count(F.concat(before, after), F.lit("[0-9]")),
        }
        return F.struct(kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"), strict.alias("strict"), refuted.alias("refuted"),
                        *(values[f].cast("double").alias(f) for f in FEATURES))

    return proposed.withColumn("candidates", F.transform("_found", described)).drop("_found")


@dataclass
class CandidateModel:
    """Boosted trees as (weight, root) with nodes (feature, threshold, left, right)
    or a leaf's value, and the threshold of each kind (above 1: never)."""

    trees: list[tuple[float, tuple | float]] = field(default_factory=list)
    thresholds: tuple[float, ...] = (2.0,) * len(KINDS)

    def probability(self, candidate: Column) -> Column:
        def value(node: tuple | float) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(candidate[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        margin = reduce(Column.__add__, (F.lit(w) * value(root) for w, root in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, candidate: Column) -> Column:
        limit = F.array(*map(F.lit, self.thresholds))[candidate["kind"]]
        return ~candidate["strict"] & ~candidate["refuted"] & (self.probability(candidate) >= limit)


def _node(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _node(node.leftChild()), _node(node.rightChild())


def train(docs: DataFrame, precision: float = 0.99, trees: int = 10) -> CandidateModel:
    """Learn strict matches from clear non-matches, on all candidates of all documents.

    Candidates that look the same are one weighted row, so the trees read a small table.
    Each kind's matches and non-matches weigh the same in all, so rare ones count too.
    Three quarters fit the trees; the rest set each kind's threshold.
    """
    rows = with_candidates(with_strict_spans(docs), unmarked=True).select("doc_id", F.explode("candidates").alias("c"))
    held = F.pmod(F.xxhash64("doc_id", "c.start", "c.end", "c.kind"), F.lit(4)) == 0
    rows = rows.filter("c.strict or c.refuted").groupBy(held.alias("held"), "c.kind", "c.strict", *(f"c.{f}" for f in FEATURES)).count()
    rows = stage(rows, docs.sparkSession, "candidates")
    sizes = {(r["kind"], r["strict"]): r["n"] for r in rows.groupBy("kind", "strict").agg(F.sum("count").alias("n")).collect()}
    if rows.filter("not held").select("strict").distinct().count() < 2:
        return CandidateModel()
    size = F.coalesce(*(F.when((F.col("kind") == k) & (F.col("strict") == s), float(n)) for (k, s), n in sizes.items()))
    mean = sum(sizes.values()) / len(sizes)
    rows = rows.withColumns({"label": F.col("strict").cast("double"), "weight": F.col("count") * mean / size})
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7, weightCol="weight").fit(rows.filter("not held"))
    judged = model.transform(rows.filter("held")).groupBy("kind", "label", vector_to_array("probability")[1].alias("p"))
    judged = judged.agg(F.sum("weight").alias("weight")).collect()
    found = [(float(w), _node(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]
    return CandidateModel(found, tuple(_threshold([(r["p"], r["label"], r["weight"]) for r in judged if r["kind"] == k], precision) for k in range(len(KINDS))))


def _threshold(judged: list[tuple[float, float, float]], precision: float) -> float:
    """The smallest probability from one half on above which at least ``precision`` of
    the candidates, given as (probability, label, weight), are matches; above 1 if there
    is none, and one half without candidates."""
    ordered = sorted((j for j in judged if j[0] >= 0.5), reverse=True)
    best, right, total = 2.0 if ordered else 0.5, 0.0, 0.0
    for i, (p, label, weight) in enumerate(ordered, 1):
        right, total = right + label * weight, total + weight
        if right >= precision * total and (i == len(ordered) or ordered[i][0] < p):
            best = 0.5 if i == len(ordered) else p
    return best


def find_private_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """Add ``base`` (strict spans) and ``private`` (all spans) to every row, each an
    array of (kind, start, end): ``kind`` is a place in ``KINDS``, positions are code
    points, the end is exclusive.  A null text has no spans."""
    judged = with_candidates(with_strict_spans(docs))
    span = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    added = F.transform(F.filter("candidates", model.selects), span)
    return judged.withColumn("private", F.array_sort(F.array_distinct(F.concat("base", added)))).drop("candidates")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; a span that starts
    inside another one is covered with it."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), names[s["kind"]], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, mark).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, rest)
