"""Personal data: spans of e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the certain spans. Loose generators then propose further,
overlapping spans; boosted trees score them by format and context, and a
calibrated threshold decides which are added. All of it runs on DataFrame
functions and Spark's own boosted trees, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.columns import text_of
from spendlens.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. Possessive repeats and the checks on the character before
#: keep them linear in the text without changing what they match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns, several for one kind: their proposals may overlap each other and the strict spans.
LOOSE = (
    ("email", r"[^\s@<>\x22]{1,64}@[^\s@<>\x22]{2,64}"),
    ("ip", r"[0-9]{1,3}(?:\x20?[.,]\x20?[0-9]{1,3}){3}"),
    ("card", r"[0-9](?:[\x20./-]{0,2}[0-9]){12,}+"),
    ("phone", r"[(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"),
    ("phone", r"[(]?[0-9]{3}[)]?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"),
)
#: Words before a span that speak for personal data.
CUES = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|credit|address|server|host|ip)\W*$"

SPAN = "array<struct<start:int,end:int,hit:string>>"
#: A calendar date at the start of a number, which is no phone number then.
DATE = r"^[(]?((19|20)[0-9]{2}[\x20./-]?(0[1-9]|1[0-2])[\x20./-]?(0[1-9]|[12][0-9]|3[01])|[0-3]?[0-9][./-][0-3]?[0-9][./-](19|20)[0-9]{2})(?![0-9])"
#: Precision that a threshold must reach on the examples kept for calibration, both sorts weighing the same.
PRECISION = 0.99


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point positions, the end exclusive."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    found = F.aggregate(pairs, start, step, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    value = lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + doubled(i))
    return F.when(F.length(digits) > 0, total % 10 == 0).otherwise(False)


def _valid(kind: str, hit: Column) -> Column:
    n = F.length(_digits(hit))
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(hit))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _possible(kind: str, hit: Column) -> Column:
    """Whether a loose proposal can be of its kind at all."""
    if kind == "ip":
        return _valid(kind, F.regexp_replace(hit, r"\x20", ""))
    if kind == "email":
        return hit.rlike(r"[\p{L}0-9][^@]*@[^@]*[\p{L}0-9]\.\p{L}{2,}\P{L}*$")
    return _valid(kind, hit) & ~hit.rlike(DATE) if kind == "phone" else _valid(kind, hit)


def _rewritten(kind: str, hit: Column) -> list[Column]:
    """A strict hit in the ways in which people write the same thing loosely."""
    if kind == "phone":
        shapes = ("($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "$1 $2 $3", "$1$2$3")
        local = F.substring(_digits(hit), -10, 10)
        return [F.regexp_replace(hit, r"^\+", ""), *[F.regexp_replace(local, "^(...)(...)(....)$", x) for x in shapes]]
    if kind == "card":
        return [F.regexp_replace(_digits(hit), "([0-9]{4})(?=[0-9])", x) for x in ("$1.", "$1/")]
    return [F.regexp_replace(hit, r"\.", x) for x in (" . ", ". ")] if kind == "ip" else [hit]


def _strict_spans(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, STRICT[kind]), lambda s: _valid(kind, s["hit"]))


def _ranked(spans: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def _proposed(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["hit"].alias("hit"),
        F.lit(False).alias("sure"), F.coalesce(_possible(kind, s["hit"]), F.lit(False)).alias("possible"),
    ))


def _examples(spans: Column, kind: str) -> Column:
    """Strict spans with their text rewritten, at their own places."""
    return F.flatten(F.transform(spans, lambda s: F.array(*[F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), hit.alias("hit"),
        F.lit(True).alias("sure"), F.lit(True).alias("possible"),
    ) for hit in _rewritten(kind, s["hit"])])))


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context. What ``_possible`` checks is left out: it tells the examples apart, but no two proposals."""
    hit = span["hit"]
    groups = F.transform(F.filter(F.split(hit, "[^0-9]+", -1), lambda p: p != ""), lambda p: F.least(F.length(p), F.lit(5)))
    before = F.substr(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
    after = F.substr(text, span["end"] + 1, F.lit(3))
    return {
        "n_letters": F.length(F.regexp_replace(hit, r"\P{L}", "")),
        "n_marks": F.length(F.regexp_replace(hit, r"[\p{L}0-9]", "")),
        "n_groups": F.size(groups),
        "n_dots": F.length(F.regexp_replace(hit, r"[^.]", "")),
        "longest": F.coalesce(F.array_max(groups), F.lit(0)),
        "first": F.coalesce(F.get(groups, F.lit(0)), F.lit(0)),
        "last": F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(0)),
        "joined_left": before.rlike(r"[\p{L}0-9_=#/]$").cast("int"),
        "joined_right": after.rlike(r"^[\p{L}0-9_=#/]").cast("int"),
        "more_digits": (before.rlike(r"[0-9][\x20().,:/-]{0,2}$") | after.rlike(r"^[\x20().,:/-]{0,2}[0-9]")).cast("int"),
        "cue": before.rlike(CUES).cast("int"),
    }


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, ``base`` and ``spans``, arrays of (start, rank of kind, end, kind) in order.

    ``base`` holds the strict spans that pass their checks: IP parts up to
    255, cards of 14 to 19 digits with a right check digit, phones of 10 to 15
    digits. ``spans`` adds accepted proposals that overlap no strict span. NULL
    text counts as empty. Positions are code points, the end exclusive.

    The trees learn from strict spans, rewritten in looser formats, against
    proposals that can't be of their kind: they fail its checks or lie in a
    strict span of another kind. All other proposals are unlabelled and only
    scored. All examples are used: equal ones are counted and weigh as many. A
    third only sets each kind's threshold, which must reach ``PRECISION``. A kind
    without examples of both sorts gets no additions. Each text is read once; what follows works
    on the proposals alone.
    """
    scratch = Scratch(docs.sparkSession, "personal")
    text = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    strict = {k: _strict_spans(F.col("text"), k) for k in KINDS}
    loose = [_proposed(_spans(F.col("text"), pattern), kind) for kind, pattern in LOOSE]
    examples = [_examples(strict[k], k) for k in KINDS]
    possible = F.col("text").rlike("[0-9@]")  # no pattern matches a text without a digit or an at sign
    ranked = [_ranked(strict[k], k) for k in KINDS]
    found = text.select(
        "id", "version", "text",
        F.when(possible, F.array_sort(F.concat(*ranked))).alias("base"),
        F.when(possible, F.array_distinct(F.concat(*loose, *examples))).alias("loose"),
    )
    proposals = F.transform("loose", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["sure"].alias("sure"), s["possible"].alias("possible"), *[c.cast("double").alias(n) for n, c in _features(F.col("text"), s).items()],
    ))
    found = scratch.save(found.select("id", "version", "base", proposals.alias("loose")), "found")

    one = found.select("id", "version", "base", F.explode("loose").alias("p")).select("id", "version", "base", "p.*")
    inside = lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))
    same = F.exists("base", lambda b: inside(b) & (b["kind"] == F.col("kind")))
    one = one.withColumn("known", F.exists("base", inside)).withColumn(
        "label", F.when(F.col("sure"), 1.0).when(~same & (F.col("known") | ~F.col("possible")), 0.0)
    )
    added = _accepted(one.drop("base", "sure", "possible"), scratch)
    both = found.select("id", "version", F.coalesce("base", F.array()).alias("base"))
    if added is None:
        return both.select("id", "base", F.col("base").alias("spans"))
    joined = both.join(added, ["id", "version"], "left")
    return joined.select("id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"))


def _accepted(one: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Per document, the proposals outside strict spans that the trees accept."""
    names = [c for c in one.columns if c not in ("id", "version", "kind", "start", "end", "known", "label")]
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double")
    rows = VectorAssembler(inputCols=["rank", *names], outputCol="features").transform(one.withColumn("rank", kind))
    held = F.pmod(F.xxhash64("id", "start", "end", "kind"), F.lit(3)) == 0
    examples = one.where("label is not null").withColumn("rank", kind).groupBy("kind", "label", held.alias("held"), "rank", *names)
    examples = scratch.save(examples.agg(F.count("*").cast("double").alias("weight")), "examples")
    fit, hold = examples.where("not held"), examples.where("held")
    if len(fit.groupBy("label").agg(F.sum("weight").alias("n")).where("n >= 20").collect()) < 2:
        return None
    vectors = VectorAssembler(inputCols=["rank", *names], outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7, weightCol="weight").fit(vectors.transform(fit))
    score = F.round(vector_to_array(F.col("probability"))[1], 2)
    bins = trees.transform(vectors.transform(hold)).groupBy("kind", score.alias("score")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")
    ).collect()  # at most 101 scores for each kind
    limits = {}
    for name in KINDS:
        own = sorted((b for b in bins if b["kind"] == name), key=lambda b: -b["score"])
        all_right = sum(b["right"] for b in own)
        all_wrong = sum(b["n"] for b in own) - all_right
        n = right = 0.0
        for row in own if all_right and all_wrong else ():
            n, right = n + row["n"], right + row["right"]
            good, bad = right / all_right, (n - right) / all_wrong
            if good >= PRECISION * (good + bad) and n >= 20 and row["score"] > 0.5:
                limits[name] = row["score"]
    if not limits:
        return None
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("kind"))
    accepted = trees.transform(rows.where(~F.col("known") & F.col("label").isNull())).withColumn("score", score).where(F.col("score") >= limit)
    best = F.array_sort(F.collect_list(F.struct(
        F.col("start").cast("int").alias("start"), (F.col("rank") - 1).cast("int").alias("rank"), F.col("end").cast("int").alias("end"), "kind", "score"
    )))

    def keep(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        clash = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > s["start"])
        return F.when(~clash, F.concat(done, F.array(s))).when(
            last["score"] < s["score"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(s))
        ).otherwise(done)

    spans = accepted.groupBy("id", "version").agg(best.alias("all"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    chosen = F.aggregate("all", empty, keep)
    return spans.select("id", "version", F.transform(chosen, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("added"))


def personal_data_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: strict spans counted by kind and hashed, and all spans as text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return find_personal_data(docs).select(
        F.col("id").alias("doc_id"), *map(count, KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
