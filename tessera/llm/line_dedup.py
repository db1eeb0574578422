"""Removal of repeated lines, exact or slightly edited, across all documents.

Lines are normalised and reduced to a 63-bit SimHash of their words, in four blocks. Each
word belongs to one block and votes on that block's bits only, so a changed word touches at
most two blocks (the old word's and the new one's) and leaves the others as they were. Lines
that agree on two blocks meet in a bucket, are linked if the edit similarity of their texts
is high enough, and one occurrence per connected group stays. Everything is DataFrame
expressions, so no Python runs on the executors.

Two blocks with few of a line's words say too little to file it under them. Where a line,
mostly a short one, has such blocks, it is also filed under its words but for each one in turn,
so lines that differ in one word always meet.

Each member of a bucket is first compared with the bucket's first member and with the
NEIGHBOURS before it in fingerprint order. That covers every pair of a bucket with up to
NEIGHBOURS + 2 different lines and connects most of the larger ones. In these, all pairs that
no chain of links connects yet are then compared as well, so no similar pair of a bucket ends
up in two groups. A sketch of their letters rules out most of them without their texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored

BLOCKS = 4
NEIGHBOURS = 3
# Three counters share a bigint: bits i, i + 21 and i + 42 of a word's hash add to the lanes
# of counter i. Only a line of a million words could blur its own fingerprint.
LANE = 21
LANES = 1 | 1 << LANE | 1 << 2 * LANE
FILTER_BITS = 1 << 22
MASKS = [(1 << min(16 * i + 16, 3 * LANE)) - (1 << 16 * i) for i in range(BLOCKS)]
MOST_COUNTED = (1 << 15) - 1
TILE = 1000               # members of a crowded bucket that meet as many others in one task
PART = 1000               # characters of a very long line that are compared at once
BANDS = (12, 36)          # edits that are looked for before as many as allowed
HALVINGS = 8              # times that a shared half is taken off two lines before they are compared


# Marks say little about a line, and one that stands between all its words, as in a table,
# would outweigh them.
MARKS = r"""[.,;:!?"'|*#%$&_\-/\\()\[\]{}<>=+~^`\t\r]+"""


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _clean(text: str) -> Column:
    return F.regexp_replace(F.lower(text), MARKS, "")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, pos, norm): the lines with at least ``min_words`` words, in lower
    case without marks, trimmed. Whole texts are cleaned before they are split: one call a
    document instead of one a line."""
    lines = docs.select("doc_id", _text_key().alias("text_key"), F.posexplode(F.split(_clean("text"), "\n")).alias("pos", "norm"))
    lines = lines.withColumn("norm", F.trim("norm"))
    return lines.where(F.length("norm") - F.length(F.replace("norm", F.lit(" "), F.lit(""))) >= min_words - 1)


def _line_prints(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, pos, line, print, sizes): hash and SimHash of every line, and the
    number of words in each block, 16 bits apiece (at most MOST_COUNTED are told apart)."""
    words = _lines(docs, min_words).select("doc_id", "text_key", "pos", F.xxhash64("norm").alias("line"),
                                           F.explode(F.split("norm", " ")).alias("word")).where("word <> ''")
    words = words.withColumn("h", F.xxhash64("word"))
    # A word votes only on the bits of its own block, which other bits of its hash choose.
    block = F.shiftrightunsigned("h", 62).cast("int")
    votes = F.expr("(h ^ shiftright(h, 31)) & shiftleft(65535L, 16 * cast(shiftrightunsigned(h, 62) as int))")
    words = words.select("doc_id", "text_key", "pos", "line", votes.alias("h"), block.alias("block"))
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES))).alias(f"s{i}") for i in range(LANE)]
    counts = [F.sum(F.expr(f"if(block in ({i}, {i + 1}), shiftleft(1L, 31 * (block - {i})), 0L)")).alias(f"c{i}") for i in (0, 2)]
    counted = words.groupBy("doc_id", "text_key", "pos", "line").agg(*counts, *sums)
    counted = counted.withColumns({f"n{i}": F.shiftright(f"c{i // 2 * 2}", i % 2 * 31).bitwiseAND(F.lit((1 << 31) - 1)) for i in range(BLOCKS)})

    def majority(i: int) -> Column:
        """Bits i, i + 21 and i + 42: a lane reaches its highest bit if over half the words set it."""
        halves = [F.shiftleft(F.shiftright(f"n{(i + at) // 16}", 1), at) for at in (0, LANE, 2 * LANE)]
        lanes = F.col(f"s{i}") + F.lit(((1 << LANE - 1) - 1) * LANES) - sum(halves[1:], halves[0])
        return F.shiftleft(F.shiftrightunsigned(lanes, LANE - 1).bitwiseAND(F.lit(LANES)), i)
    bits, sizes = majority(0), F.lit(0).cast("bigint")
    for i in range(1, LANE):
        bits = bits.bitwiseOR(majority(i))
    for i in range(BLOCKS):
        sizes = sizes.bitwiseOR(F.shiftleft(F.least(F.col(f"n{i}"), F.lit(MOST_COUNTED)), 15 * i))
    return counted.select("doc_id", "text_key", "pos", "line", bits.alias("print"), sizes.alias("sizes"))


def _block_sizes() -> list[Column]:
    return [F.shiftright("sizes", 15 * i).bitwiseAND(F.lit(MOST_COUNTED)) for i in range(BLOCKS)]


def _buckets(prints: DataFrame) -> DataFrame:
    """(bucket, line, print) for every pair of blocks that holds a fair share of the line's words."""
    size, keys = _block_sizes(), []
    for i, j in combinations(range(BLOCKS), 2):
        both, words = MASKS[i] | MASKS[j], size[i] + size[j]
        keys.append(F.when((words >= 2) & (words * 4 >= sum(size)), F.xxhash64(F.lit(i * BLOCKS + j), F.col("print").bitwiseAND(F.lit(both)), size[i], size[j])))
    return prints.select("line", "print", F.explode(F.array_compact(F.array(*keys))).alias("bucket"))


def _has_thin_blocks() -> Column:
    """Whether two blocks hold too few words for ``_buckets``, or would with one more word elsewhere."""
    size = _block_sizes()
    return reduce(Column.__or__, [(size[i] + size[j] < 2) | ((size[i] + size[j]) * 4 <= sum(size)) for i, j in combinations(range(BLOCKS), 2)])


def _gap_buckets(thin: DataFrame) -> DataFrame:
    """(bucket, line, print) for the words of every line (line, print, norm) and for all of them
    but one, whichever it is."""
    # Sums of hashes, whatever the order of the words; 48 bits leave room for any line.
    words = F.transform(F.filter(F.split("norm", " "), lambda w: w != ""), lambda w: F.shiftrightunsigned(F.xxhash64(w), 16))
    counted = thin.select("line", "print", words.alias("words")).withColumn(
        "all", F.aggregate("words", F.lit(0).cast("bigint"), lambda x, y: (x + y).bitwiseAND(F.lit((1 << 48) - 1))))
    gaps = F.transform(F.array_distinct("words"), lambda w: F.xxhash64(F.size("words") - 1, (F.col("all") - w).bitwiseAND(F.lit((1 << 48) - 1))))
    return counted.select("line", "print", F.explode(F.array_append(gaps, F.xxhash64(F.size("words"), "all"))).alias("bucket"))


def _meetings(buckets: DataFrame) -> DataFrame:
    """(bucket, line, place, n, others) for every bucket of several lines: the line's place among
    the bucket's n, its first line and the NEIGHBOURS before this one."""
    # Most buckets hold one line. They go before the others are put in order.
    shared = buckets.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("n > 1")
    ordered = Window.partitionBy("bucket").orderBy("print", "line")
    return shared.select(
        "bucket", "line", F.row_number().over(ordered).alias("place"), "n",
        F.array(F.first("line").over(ordered), *[F.lag("line", i).over(ordered) for i in range(1, NEIGHBOURS + 1)]).alias("others"))


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct lines that share a bucket, at most NEIGHBOURS + 1 a line and bucket."""
    return met.select("line", F.explode(F.array_distinct(F.array_compact("others"))).alias("other")).where("line <> other").select(
        F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()


def _letter_pairs(text: str) -> list[Column]:
    """Two bigints with a bit for every two letters that follow each other in the text. One edit
    removes two such pairs at most and adds as many."""
    letters = F.split(text, "")
    hashes = F.zip_with(letters, F.slice(letters, 2, F.size(letters)), lambda x, y: F.xxhash64(x, y))

    def half(k: int) -> Column:
        def added(bits: Column, h: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(F.lit(63)).cast("int"))
            return F.when(F.shiftright(h, 6).bitwiseAND(F.lit(1)) == k, bits.bitwiseOR(bit)).otherwise(bits)
        return F.aggregate(hashes, F.lit(0).cast("bigint"), added)
    return [half(0), half(1)]


def _crowded_pairs(met: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) that share a bucket of more than NEIGHBOURS + 2 lines, may be similar and
    are not connected by ``roots``. Every two tiles of a bucket meet under a key of their own, so
    a very large bucket is spread over many tasks."""
    crowded = met.where(F.col("n") > NEIGHBOURS + 2).select("bucket", "line", "place", "n").join(
        roots.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    apart = crowded.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket")
    low, high = _letter_pairs("norm")
    members = stored(crowded.join(apart, "bucket").join(texts, "line").select(
        "bucket", "line", "root", "place", "n", F.length("norm").alias("size"), low.alias("low"), high.alias("high")))
    tile, last = F.floor((F.col("place") - 1) / TILE), F.floor((F.col("n") - 1) / TILE)
    first = members.withColumns({"tile": tile, "other": F.explode(F.sequence(tile, last))}).alias("x")
    second = members.withColumns({"other": tile, "tile": F.explode(F.sequence(F.lit(0).cast("bigint"), tile))}).alias("y")
    most = _most_edits(F.greatest("x.size", "y.size"), similarity)
    differ = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("low", "high"))
    met_all = first.join(second, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.tile") == F.col("y.tile")) & (F.col("x.other") == F.col("y.other"))
                         & (F.col("x.place") < F.col("y.place")) & (F.col("x.root") != F.col("y.root"))
                         & (F.abs(F.col("x.size") - F.col("y.size")) <= most) & (differ <= 4 * most))
    return met_all.select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct()


def _texts(found: DataFrame, docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, norm): the normalised text of every line hash in ``wanted``, from one place of
    each. A bit table of fixed size, small enough to send to every task, first drops most
    other lines of the documents before they are cleaned or shuffled; the join decides."""
    place = F.xxhash64("text_key", "pos")
    places = stored(found.join(wanted, "line", "left_semi").groupBy("line").agg(F.min(F.struct("text_key", "pos")).alias("at"))
                    .select("line", "at.*"))
    bit = F.pmod(place, F.lit(FILTER_BITS)).cast("int")
    word, mask = F.shiftright(bit, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(text_key, pos), {FILTER_BITS}) as int) & 63)")
    table = [0] * (FILTER_BITS // 64)
    for at, bits in places.groupBy(word.alias("at")).agg(F.bit_or(mask)).collect():
        table[at] = bits
    sent = docs.sparkSession.createDataFrame([(table,)], "table array<bigint>")
    raw = docs.select(_text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    # As a scalar subquery the table is a constant of the scan.
    likely = raw.where(F.get(sent.scalar(), word).bitwiseAND(mask) != 0)
    return likely.join(places, ["text_key", "pos"]).select("line", F.trim(_clean("raw")).alias("norm")).distinct()


def _without_common_half(pair: Column) -> Column:
    """The texts x and y without a first or last half that they share, which leaves their
    distance as it is."""
    x, y = pair["x"], pair["y"]
    half = F.shiftright(F.least(F.length(x), F.length(y)), 1)
    first, last = F.left(x, half) == F.left(y, half), F.right(x, half) == F.right(y, half)
    return F.struct(*[F.when(first, F.substring(c, half + 1, F.length(c))).when(last, F.left(c, F.length(c) - half)).otherwise(c).alias(name)
                      for name, c in (("x", x), ("y", y))])


def _within(pair: Column, most: Column) -> Column:
    """Whether the edit distance of the texts x and y is at most ``most``."""
    x, y = pair["x"], pair["y"]
    # The time for one distance grows with the square of the length. What is left of very
    # long lines is compared part by part: the parts' distances add up to the whole or more.
    size = F.greatest(F.length(x), F.length(y))
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(PART))
    parts = F.aggregate(starts, F.lit(0), lambda sum_, at: sum_ + F.levenshtein(F.substring(x, at, F.lit(PART)), F.substring(y, at, F.lit(PART))))
    # Most edits are few, so narrow bands settle most pairs and a band as wide as allowed the
    # others. A distance beyond its band is -1, which the remainder makes very large.
    near = F.lit(False)
    for band in BANDS:
        worth = F.lit(True) if band == BANDS[0] else most > 2 * band
        near = near | (worth & (F.pmod(F.levenshtein(x, y, band), F.lit(1 << 30)) <= most))
    near = near | ((most > BANDS[0]) & (F.call_function("levenshtein", x, y, most) >= 0))
    return F.when(size <= most, True).when(size <= 2 * PART, near).otherwise(parts <= most)


def _most_edits(size: Column, similarity: float) -> Column:
    return F.floor(size * (1 - similarity) + 1e-9).cast("int")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts have at least this edit similarity."""
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("norm").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("norm").alias("y")), "b"))
    both = both.withColumn("most", _most_edits(F.greatest(F.length("x"), F.length("y")), similarity))
    both = both.where(F.abs(F.length("x") - F.length("y")) <= F.col("most"))
    # Most pairs differ in few places, and halving what they share leaves little around these.
    # As a lambda's variable the rest is computed once, however often it is used.
    rest = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), F.struct("x", "y"), lambda pair, _: _without_common_half(pair))
    return both.where(F.exists(F.array(rest), lambda pair: _within(pair, F.col("most")))).select("a", "b")


def _line_groups(found: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(node, root): the groups of lines that chains of similar pairs connect."""
    prints = found.select("line", "print", "sizes").distinct()
    met = stored(_meetings(_buckets(prints)))
    thin = stored(prints.where(_has_thin_blocks()).select("line", "print"))
    texts = stored(_texts(found, docs, met.select("line").union(thin.select("line")).distinct()))
    met = met.union(stored(_meetings(_gap_buckets(thin.join(texts, "line")))))
    roots = connected_components(_similar(_candidates(met), texts, similarity))
    more = stored(_similar(_crowded_pairs(met, roots, texts, similarity), texts, similarity))
    return roots if more.isEmpty() else connected_components(roots.union(more))


def repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, pos) of every line that repeats an earlier one. The first
    occurrence, by doc_id and then by position, stays; rows without a doc_id come last."""
    found = stored(_line_prints(docs, min_words))
    roots = _line_groups(found, docs, similarity)
    grouped = stored(found.join(roots, found["line"] == roots["node"], "left").select(
        "doc_id", "text_key", "pos", F.coalesce("root", "line").alias("group")))
    # One sortable number a row, so that the minimum is combined before the shuffle.
    big = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(38,0)")
    place = (big * F.lit(10 ** 9) + F.pmod("text_key", F.lit(10 ** 9))) * F.lit(10 ** 9) + F.col("pos")
    grouped = grouped.withColumn("place", place.cast("decimal(38,0)"))
    kept = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("kept")).where("n > 1")
    return grouped.join(kept, "group").where("place > kept").select("doc_id", "text_key", "pos")


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated line removed but for its first occurrence.

    Two lines are linked if their fingerprints share two blocks and their normalised texts
    have at least this edit similarity; groups are connected links. Lines of fewer than
    ``min_words`` words are never removed. A document that loses all its lines keeps its row
    with an empty text; null texts stay null. Rows equal in doc_id and text count as one
    document and get the same text. ``n_chars``, where present, follows the new text; other
    columns pass through, whatever their names.
    """
    gone = (repeated_lines(docs, min_words, similarity).distinct().groupBy("doc_id", "text_key")
            .agg(F.collect_list("pos").alias("gone")).withColumnRenamed("doc_id", "id"))
    # The document travels as one value, so that its column names meet no others.
    whole = docs.select(F.struct("*").alias("doc"), _text_key().alias("own_key"))
    joined = whole.join(gone, (F.col("own_key") == F.col("text_key")) & F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)
    joined = joined.select("doc", "gone", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
