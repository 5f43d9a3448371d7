"""Personal data in texts: fixed patterns, and identifiers found by the words before them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomrec.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
#: Kind, what a text must hold to be searched, and the pattern. Possessive runs and look-behinds
#: keep the search linear on long runs; they change no match.
_KINDS = [
    ("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"),
    ("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
KINDS = [kind for kind, _, _ in _KINDS]
#: Digit groups, some in brackets, up to the end of a word but for closing signs.
_GROUPS = r"(?:[0-9]++|\([0-9]++\))(?:[.-]?(?:[0-9]++|\([0-9]++\)))*+(?=\p{P}*+(?!\S))"
#: A word with an at sign or five digits may be an identifier, and so may a run of digit groups with
#: five digits, joined by single spaces, brackets, dots or hyphens. A run is taken from its first group.
_WORD = (
    "word",
    "[0-9@]",
    rf"(?<![^\s(])(?=\(?[0-9](?:\)?[\x20.-]?\(?[0-9]){{4}}){_GROUPS}(?:\x20{_GROUPS})*+"
    r"|(?<!\S)(?=[^\s@]*+@|(?:[^\s0-9]*+[0-9]){5})\S++",
)
#: Characters before an identifier in which its context is sought.
CONTEXT_CHARS = 64
#: Rounds of scoring, and the scores at which a pattern counts and a word is taken for private.
ROUNDS, PATTERN_SCORE, WORD_SCORE = 3, 0.8, 0.9


def _segments(kind: str, guard: str, pattern: str) -> Column:
    """Every match of ``pattern`` in ``text`` with the text before it, in order."""
    searched = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
    found = F.zip_with(
        F.regexp_extract_all("text", searched, F.lit(1)),
        F.regexp_extract_all("text", searched, F.lit(2)),
        lambda gap, hit: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), hit.alias("value")
        ),
    )
    return F.when(F.col("text").rlike(guard), found)


def _valid() -> Column:
    """Whether the match in ``value`` is one of its ``kind``."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0))
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(\.|$)){4}"))
        .when(F.col("kind") == "card", luhn)
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .when(F.col("kind") == "word", F.col("value").contains("@") | (F.length(digits) >= 5))
        .otherwise(True)
    )


def _mentions(docs: DataFrame) -> DataFrame:
    """All valid matches and identifier-like words and numbers: ``doc_id, row, kind, start, end, value, before``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    segments = F.flatten(F.array_compact(F.array(*(_segments(*k) for k in [*_KINDS, _WORD]))))
    found = (
        rows.where(F.col("text").rlike("[0-9@]"))
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "row", F.posexplode(segments).alias("number", "segment"))
        .select("doc_id", "row", "number", "segment.*")
        .where("value != ''")
    )
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(_valid())


def _discovered(mentions: DataFrame) -> DataFrame:
    """Words outside all matches that stand where private data stands: ``doc_id, kind, start, end``.

    Patterns are the word, or two words, before an identifier. A pattern's score for a kind is the
    mean score of the values it comes before, with one more of score 0; known values score 1. A
    value's score is the chance that not all its patterns mislead. Both are computed in turn,
    so found values teach further patterns.
    """
    known = F.col("kind") != "word"
    row = Window.partitionBy("row")
    before = F.max(F.when(known, F.col("end"))).over(row.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(known, F.col("start"))).over(row.orderBy("start").rangeBetween(Window.currentRow, Window.unboundedFollowing))
    free = mentions.withColumn("covered", (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end")))
    free = free.where(known | ~F.col("covered"))
    words = F.lower("before")
    contexts = F.array_distinct(F.array(F.regexp_extract(words, r"(?<!\S)(\S+)\s+\(?$", 1), F.regexp_extract(words, r"(?<!\S)(\S+\s+\S+)\s+\(?$", 1)))
    seen = materialize(free.select("doc_id", "kind", "start", "end", F.md5("value").alias("value"), F.array_remove(contexts, "").alias("contexts")))
    edges = seen.select("kind", "value", F.explode("contexts").alias("context")).distinct()
    seeds = edges.where(known)
    number = edges.groupBy("context").agg(F.count("*").alias("number"))
    seeded = seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"))
    unknown = edges.where(~known).select("context", "value")
    scores = None
    for _ in range(ROUNDS):
        patterns = seeded
        total = F.coalesce("seeds", F.lit(0))
        if scores is not None:
            learned = unknown.join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("learned"))
            patterns = seeded.join(learned, ["context", "kind"], "full")
            total = total + F.coalesce("learned", F.lit(0.0))
        patterns = patterns.join(number, "context").select("context", "kind", (total / (F.col("number") + 1)).alias("trust")).where(F.col("trust") >= PATTERN_SCORE)
        missed = F.exp(F.sum(F.log1p(-F.col("trust"))))
        scores = materialize(unknown.join(patterns, "context").groupBy("value", "kind").agg((1 - missed).alias("score")))
    best = scores.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).where(F.col("best.score") >= WORD_SCORE)
    return seen.where(~known).join(best, "value").select("doc_id", F.col("best.kind").alias("kind"), "start", "end")


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: where its text holds personal data, in characters, end exclusive.

    Returns ``doc_id, base`` (matches of the fixed patterns) and ``spans`` (those and the words
    found by context), both arrays of ``kind_no, kind, start, end`` in that order; ``kind_no``
    counts through ``KINDS``. Fixed patterns are e-mail and IP addresses, card numbers that pass
    the Luhn check and phone numbers.

    Null counts as empty and has no spans. Repeated rows each get the same spans. An empty table
    gives no rows; other columns are not read.
    """
    mentions = materialize(_mentions(docs))
    base = mentions.where("kind != 'word'").select("doc_id", "kind", "start", "end", F.lit(True).alias("base"))
    found = base.union(_discovered(mentions).withColumn("base", F.lit(False))).distinct()
    number = reduce(lambda rest, i: F.when(F.col("kind") == KINDS[i], i).otherwise(rest), range(len(KINDS)), F.lit(-1))
    span = F.struct(number.alias("kind_no"), "kind", "start", "end")
    listed = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.sort_array(F.collect_set(span)).alias("spans")
    )
    none = F.array().cast("array<struct<kind_no: int, kind: string, start: bigint, end: bigint>>")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .join(listed, "doc_id", "left")
        .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))
    )


def span_list(spans: str) -> Column:
    """An array of spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: str) -> Column:
    """The text with each of its spans replaced by its kind in angle brackets; overlaps count as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    ends = F.transform(ordered, lambda s: s["end"].cast("int"))

    def piece(span: Column, i: Column) -> Column:
        done = F.when(i == 0, 0).otherwise(F.array_max(F.slice(ends, 1, F.greatest(i, F.lit(1)))))
        kept = F.substring(F.col(text), done + 1, span["start"].cast("int") - done)
        return F.when(span["start"] >= done, F.concat(kept, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

    rest = F.substring(F.col(text), F.coalesce(F.array_max(ends), F.lit(0)) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)
