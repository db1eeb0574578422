"""Document fingerprints that keep every shingle hash below a fixed fraction.

The hashes kept do not depend on how long a document is, so the sketches of a page and of a
book share exactly the small hashes of the shingles they share. Sketches merge by union, and
the part of one document found in another is estimated without bias at any ratio of sizes.
A document none of whose hashes is small enough keeps its smallest one, so that every text
with words has a fingerprint; union keeps that rule (small hashes replace it). Everything
is DataFrame expressions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SHINGLE = 5
FRACTION = 1 / 8


def sketch(text: Column, words: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """Sorted distinct small hashes of all runs of ``words`` lower-cased words (of the whole
    text, if it has fewer). Null, empty and white-space texts give an empty sketch."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = F.transform(found, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        last = F.greatest(F.size(h) - words, F.lit(0))
        one = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(one)

    # Hashes are signed: the smallest fraction of them lies just above the lowest bigint.
    edge = -(1 << 63) + int(fraction * (1 << 64))

    def small(h: Column) -> Column:
        low = F.filter(h, lambda x: x < edge)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).when(
            F.size(h) > 0, F.array(F.array_min(h))).otherwise(h)
    # A transform over a one-item array computes its item once for all its uses.
    step = F.transform(F.array(hashed), runs)
    return F.transform(step, small)[0]


def containment(own: Column, other: Column) -> Column:
    """Estimated share (0 to 1) of a document's shingles that another holds, from their
    sketches. Two empty sketches are alike; an empty one shares nothing with any other."""
    both_empty = (F.size(own) == 0) & (F.size(other) == 0)
    return F.when(both_empty, 1.0).when(F.size(own) == 0, 0.0).otherwise(
        F.size(F.array_intersect(own, other)) / F.size(own))


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two documents taken together."""
    edge = -(1 << 63) + int(fraction * (1 << 64))
    union = F.array_sort(F.array_union(one, other))
    low = F.filter(union, lambda x: x < edge)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(union, 1, 1))


def hex_digits(value: str | Column) -> Column:
    """A bigint's 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def as_text(hashes: Column) -> Column:
    """The sketch as 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, hex_digits), "")


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next doc_id, the last with the
    first. Null texts are empty; rows without a doc_id come first, and rows that share one
    are ordered by their text's hash. A single row is its own next.

    Rows are dealt into ranges of doc_id whose bounds are ids of the table. The first rows of
    a range are also dealt to the range before it, so every row finds its next in its own.
    """
    spark = docs.sparkSession
    n = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_at"))
    low, cuts = rows.agg(F.min("_at"), F.percentile_approx("_at", [i / n for i in range(1, n)], 100 * n)).first()
    bounds = sorted({low, *(cuts or [])} - {None}) or [0]
    # Two levels of bounds keep the search for a row's range short when there are many.
    step = isqrt(len(bounds)) + 1
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    upto = lambda xs: F.size(F.filter(xs, lambda b: b <= F.col("_at")))
    coarse = upto(F.array(*[F.lit(g[0]) for g in groups])) - 1
    rows = rows.withColumn("_group", coarse)
    fine = F.get(F.array(*[F.array(*[F.lit(b) for b in g]) for g in groups]), F.col("_group"))
    rows = rows.withColumn("_bounds", fine).withColumn("_fine", upto(F.col("_bounds")) - 1)
    own = (F.col("_group") * step + F.col("_fine")).cast("int")
    first = F.get("_bounds", F.col("_fine")) == F.col("_at")
    before = F.pmod(own - 1, F.lit(len(bounds)))
    copy = lambda part, guard: F.struct(part.alias("part"), F.lit(guard).alias("guard"))
    dealt = rows.select("doc_id", "text", "_at", F.explode(
        F.when(first, F.array(copy(own, False), copy(before, True))).otherwise(F.array(copy(own, False)))).alias("_to"))
    ordered = Window.partitionBy("_to.part").orderBy("_to.guard", "_at", F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(ordered)).where(~F.col("_to.guard")).select(
        "doc_id", "text", "next_text")


def edited_fingerprints(docs: DataFrame, part: int = 4) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next) for every row of ``docs`` (doc_id, text).

    The edited text has its last 1/``part`` (rounded down) replaced by as many opening
    characters of the next document. ``near_edited`` and ``near_next`` estimate the share of
    the document found in the edited text and in the next document. See ``with_next_text``
    for nulls and repeated ids; other columns are ignored, an empty table gives no rows.
    """
    size = F.length("text")
    edited = F.concat(F.expr(f"substring(text, 1, length(text) - cast(floor(length(text) / {part}) as int))"),
                      F.expr(f"substring(next_text, 1, cast(floor(length(text) / {part}) as int))"))
    found = with_next_text(docs).select(
        "doc_id", size.alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        F.transform(F.array("text", edited, "next_text"), lambda t: sketch(t)).alias("s"))
    return found.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256", as_text(F.col("s")[0]).alias("fingerprint"),
        as_text(F.col("s")[1]).alias("edited_fingerprint"), containment(F.col("s")[0], F.col("s")[1]).alias("near_edited"),
        containment(F.col("s")[0], F.col("s")[2]).alias("near_next"))
