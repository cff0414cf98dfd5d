"""Personal data in texts: fixed formats, and further candidates chosen by gradient-boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers follow fixed formats. Other private
strings (passwords, access keys, national phone numbers, account and identity numbers) look like harmless ones, so
generous patterns propose spans, and boosted trees judge each by its format and its context. The trees are trained on
a small table of labelled snippets and then written out as a SQL expression. Everything runs within
one pass over the texts, in built-in functions only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Possessive quantifiers and the look-behind only spare useless retries: a run of characters that can't begin a
# match at its start can't at a later place either. \G lets a match begin where the last one ended.
_LOCAL = "[A-Za-z0-9._%+-]"
#: Kinds with a fixed format, in the order in which spans at the same place are listed.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates for the trees: strings that mix letters and digits, and long numbers with separators.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{10,}+",
    "number": r"(?<![A-Za-z0-9+.-])[(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])",
}
#: Characters of context that the trees see before a candidate.
CONTEXT = 24
#: Elements that a running value is carried through at once; see :func:`_scan`.
TOGETHER = 256

_WORDS = {
    "credential": r"(?i)(?:passw(?:or)?d|passwort|pwd|token|secret|api.?key|access.?key|private.?key|credentials?)[\s:='\"]*(?:is|of)?[\s:='\"]*$",
    "contact": r"(?i)(?:tel|phone|telefon|call|mobile|cell|fax|contact)[\s:.='\"]*(?:me|us|is|at|on)?[\s:.='\"]*$",
    "identity": r"(?i)(?:ssn|social security|passport|iban|account|licen[cs]e no|tax id|identity)[\s:.#='\"]*(?:number|no|is)?[\s:.#='\"]*$",
    "harmless": r"(?i)(?:version|commit|order|isbn|invoice|page|pages|part|model|build|checksum|md5|sha1|sha256|figure|table|from|between|id)[\s:.#='\"]*$",
}


def _scan(items: Column, start: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column]) -> Column:
    """What ``emit`` makes of each item and the value that ``advance`` has carried through all items before it.

    An array can only grow by being copied, so items go in blocks, and the time is near to linear in their number."""

    def grown(part: Column, at: Column) -> Column:
        none = F.transform(F.slice(part, 1, 0), lambda x: emit(at, x))
        return F.aggregate(part, F.struct(at.alias("at"), none.alias("done")), lambda s, x: F.struct(advance(s["at"], x).alias("at"), F.concat(s["done"], F.array(emit(s["at"], x))).alias("done")))["done"]

    def in_blocks(whole: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), ((F.size(whole) - 1) / TOGETHER).cast("int")), lambda i: F.slice(whole, i * TOGETHER + 1, TOGETHER))
        none = F.transform(F.slice(blocks, 1, 0), lambda b: F.struct(start.alias("at"), b.alias("part")))
        begun = F.aggregate(blocks, F.struct(start.alias("at"), none.alias("done")), lambda s, b: F.struct(F.aggregate(b, s["at"], advance).alias("at"), F.concat(s["done"], F.array(F.struct(s["at"].alias("at"), b.alias("part")))).alias("done")))
        return F.flatten(F.transform(begun["done"], lambda b: grown(b["part"], b["at"])))

    # As the variable of a function, the array is computed once.
    return F.get(F.transform(F.array(items), lambda whole: F.when(F.size(whole) <= TOGETHER, grown(whole, start)).otherwise(in_blocks(whole))), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found, before) for each match, counted in code points; ``before`` is the
    text since the last match."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")

    def end(at: Column, x: Column) -> Column:
        return at + F.char_length(x["before"]) + F.coalesce(F.char_length(x["found"]), F.lit(0))

    def span(at: Column, x: Column) -> Column:
        start = at + F.char_length(x["before"])
        return F.struct(start.alias("start"), end(at, x).alias("end"), x["found"].alias("found"), F.right(x["before"], F.lit(CONTEXT)).alias("before"))

    spans = _scan(pairs, F.lit(0), end, span)
    # Most texts hold no "@" or no digit, and so no match; they need no more than a look.
    return F.when(text.contains("@") if "@" in pattern else text.rlike("[0-9]"), F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(none)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.char_length(digits)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.char_length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return size.between(14, 19) & F.call_function("luhn_check", digits)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def format_spans(text: Column, kind: str) -> Column:
    """Spans (start, end) of one kind with a fixed format: leftmost matches, less those that fail its check."""
    return F.transform(F.filter(_matches(text, FORMATS[kind]), lambda s: _valid(kind, s["found"])), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _apart(spans: Column, others: Column) -> Column:
    """The (start, end) of ``spans`` that overlap none of ``others``, last first: one pass tells how far the others before a
    span reach, one back where the next of them begins."""

    def placed(rows: Column, other: bool) -> Column:
        return F.transform(rows, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other")))

    def reach(at: Column, s: Column) -> Column:
        return F.when(s["other"], F.greatest(at, s["end"])).otherwise(at)

    def begin(at: Column, s: Column) -> Column:
        return F.when(s["other"], s["start"]).otherwise(at)

    def noted(at: Column, s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["other"].alias("other"), (~s["other"] & (at <= s["start"])).alias("free"))

    forward = _scan(F.array_sort(F.concat(placed(spans, False), placed(others, True))), F.lit(0), reach, noted)
    back = _scan(F.reverse(forward), F.lit(2**31 - 1), begin, lambda at, s: F.struct(s["start"].alias("start"), s["end"].alias("end"), (s["free"] & (at >= s["end"])).alias("free")))
    plain = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("free")))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), plain).otherwise(F.filter(back, lambda s: s["free"]))


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{characters}]", ""))


def _features(found: Column, before: Column) -> list[Column]:
    """What the trees see of a candidate: its format, then its context."""
    size = F.char_length(found)
    return [
        size, _count(found, "0-9"), _count(found, "A-Z") / size, _count(found, "a-z") / size, _count(found, "0-9a-f") / size,
        _count(found, r"\x20()./_+-"), found.rlike(r"^[(]?[0-9]{3}[)]?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}$").cast("int"),
        found.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$").cast("int"), found.rlike("^[A-Z]{4}[A-Z0-9]{16}$").cast("int"),
        *[before.rlike(words).cast("int") for words in _WORDS.values()],
    ]


def labelled_snippets() -> list[tuple[str, bool]]:
    """The labelled table, made by rule: invented snippets with a private string, or one that only looks like it."""
    rows = []
    for i in range(16):
        digest = hashlib.md5(str(i).encode()).hexdigest()
        n = str(int(digest, 16))
        upper = digest.upper().translate(str.maketrans("01", "XY"))
        word = ("and", "the new", "in", "with it")[i % 4]
        rows += [(f"{word} {s}", True) for s in (
            f"password={digest[:10 + i % 9]} {word}", f'token = "{digest}{digest[:8]}" {word}', f"api_key: {digest[:20]}", f"secret is {upper[:16]}", f"AKIA{upper[:16]} {word}",
            f"key {word} AKIA{upper[3:19]}", f"call {n[:3]}-{n[3:6]}-{n[6:10]} {word}", f"({n[:3]}) {n[3:6]}-{n[6:10]}", f"phone {n[:3]} {n[3:6]} {n[6:10]}", f"ssn {n[:3]}-{n[3:5]}-{n[5:9]}",
            f"{n[:3]}-{n[3:5]}-{n[5:9]} {word}", f"iban DE{n[:20]}", f"account number {n[:10]}",
        )]
        rows += [(f"{word} {s}", False) for s in (
            f"version {n[0]}.{n[1:3]}.{n[3:5]}-build{n[5:8]}", f"commit {digest}{digest[:8]}", f"checksum {digest}", f"order {n[:9]}", f"isbn 978-{n[0]}-{n[1:3]}-{n[3:9]}-{n[9]}",
            f"20{n[:2]}-{1 + i % 9:02}-{10 + i} {10 + i % 9}:30", f"20{n[:2]}/0{1 + i % 9}/{10 + i} {word}", f"img_{n[:8]}_{n[8:12]}.png", f"covid{n[:2]}vaccination", f"figure {n[:2]} {n[2:4]} {n[4:6]} {n[6:8]}",
            f"{word} {digest}", f"{n[:2]} {n[2:4]} {n[4:6]} {n[6:8]} {n[8:10]}", f"from {n[:4]}-{n[4:8]}", f"section-{n[0]}-of-the-report", f"invoice {n[:10]} {word}", f"population {n[:8]}",
            f"{word} {n[:12 + i % 8]} {word}", f"{word} {n[:16]}", f"{n[:16]} {word}",
        )]
    return rows


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as a SQL expression over f0, f1, ..., and the least score of each kind to accept."""

    score: str
    thresholds: dict[str, float]


def _tree_sql(node) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return repr(float(node.prediction()))
    test = node.split()
    return f"if(f[{test.featureIndex()}] <= {test.threshold()!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def _candidates(text: Column, kind: str) -> Column:
    def describe(s: Column) -> Column:
        features = F.array(*[f.cast("double") for f in _features(s["found"], s["before"])])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), features.alias("f"))

    return F.transform(_matches(text, CANDIDATES[kind]), describe)


def train_candidate_model(spark: SparkSession, precision: float = 0.95, trees: int = 12) -> CandidateModel:
    """Trains on two thirds of the labelled snippets; on the rest, each kind gets the lowest threshold from which
    on at least ``precision`` of what is accepted is private."""
    data = [(i, text, float(private)) for i, (text, private) in enumerate(labelled_snippets())]
    table = spark.createDataFrame(data, "n int, text string, label double").coalesce(1)
    parts = [table.select("n", "label", F.lit(kind).alias("kind"), F.explode(_candidates(F.col("text"), kind)).alias("c")) for kind in CANDIDATES]
    rows = parts[0].unionByName(parts[1]).select("n", "label", "kind", "c.f", array_to_vector("c.f").alias("features")).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=4, minInstancesPerNode=3, seed=1).fit(rows.where("n % 3 <> 0"))
    sums = [f"{weight!r}D * ({_tree_sql(tree._java_obj.rootNode())})" for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
    score = f"1 / (1 + exp(-2 * ({' + '.join(sums)})))"
    held = rows.where("n % 3 = 0").select("kind", "label", F.expr(score).alias("score")).collect()
    rows.unpersist()
    thresholds = {}
    for kind in CANDIDATES:
        best, hits = 1.0, []
        for r in sorted((r for r in held if r["kind"] == kind), key=lambda r: (-r["score"], r["label"])):
            hits.append(r["label"])
            if sum(hits) >= precision * len(hits):
                best = r["score"]
        thresholds[kind] = max(0.5, best)
    return CandidateModel(score, thresholds)


def find_personal_data(docs: DataFrame, model: CandidateModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (start, place, kind, end), in order.

    ``place`` is the kind's place in :data:`FORMATS` and then :data:`CANDIDATES`. ``start`` and ``end`` count code
    points, the end excluded. Spans with a fixed format always stay; a candidate counts if the trees accept it and it
    overlaps none of them. Null texts have no spans. Columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def listed(spans: Column, place: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    base = F.array_sort(F.concat(*[listed(format_spans(text, kind), place, kind) for place, kind in enumerate(FORMATS)]))
    rows = docs.withColumn("base_spans", base)
    added = []
    for place, kind in enumerate(CANDIDATES, len(FORMATS)):
        rows = rows.withColumn(f"__{kind}", _candidates(text, kind))
        accepted = F.expr(f"filter(__{kind}, c -> {model.score.replace('f[', 'c.f[')} >= {model.thresholds[kind]!r}D)")
        added.append(listed(_apart(accepted, F.col("base_spans")), place, kind))
    return rows.withColumn("spans", F.array_sort(F.concat("base_spans", *added))).drop(*[f"__{kind}" for kind in CANDIDATES])


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        hidden = F.struct(s["end"].alias("at"), F.concat(state["done"], before, F.lit("["), s["kind"], F.lit("]")).alias("done"))
        return F.when(s["start"] >= state["at"], hidden).otherwise(state)

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.char_length(text))))
