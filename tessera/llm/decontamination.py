"""Benchmark passages in training documents, by a prefix-filtered set join.

Every run of WINDOW words of a benchmark item is a window, a set of short shingles that a
document must hold in full. It therefore holds the window's rarest shingle too, and that
one alone is worth looking up. Shingles are counted over all documents, each window is
filed under its rarest, and documents are joined on it. The shingle's place in both texts
fixes where the window would have to start; windows that would stick out of the document
are dropped, and the words of the others are compared one by one.

Documents are scanned by hashing their words in bulk. A bit table of fixed size, sent to
every task, drops most shingles that no window has; the joins decide about the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 1 << 25
CHUNK = 1 << 20           # bytes hashed at once; a longer word is hashed by itself
HITS = 10_000             # found shingles that are passed on at once
# ASCII letters lower-cased; ASCII bytes that belong to no word become zero.
_WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], "u1")


def _powers(base: int) -> np.ndarray:
    factors = np.full(CHUNK + 1, base, "u8")
    factors[0] = 1
    return np.cumprod(factors)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Words:
    """The words of several texts: where each starts and ends, and a 64-bit hash of each."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1]
        self.bytes = _WORD_BYTES[np.frombuffer(data, "u1")[cuts[0]:cuts[-1]]] if data else np.zeros(0, "u1")
        cuts = cuts - cuts[0]
        inside = self.bytes != 0
        # A word also ends where its text does, so each text's first byte may start one.
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = cuts[:-1][cuts[:-1] < len(inside)]
        starts[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = cuts[1:][cuts[1:] > 0] - 1
        ends[edges] = inside[edges]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.firsts = np.searchsorted(self.starts, cuts)      # number of each text's first word
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        out, i = np.zeros(len(self.starts), "u8"), 0
        while i < len(out):
            low = self.starts[i]
            j = int(np.searchsorted(self.ends, low + CHUNK, "right"))
            if j <= i:
                out[i] = xxhash.xxh64_intdigest(self.bytes[low:self.ends[i]].tobytes())
                i += 1
                continue
            chunk = self.bytes[low:self.ends[j - 1]]
            sums = np.zeros(len(chunk) + 1, "u8")
            np.cumsum(chunk * _UP[:len(chunk)], out=sums[1:])
            at = self.starts[i:j] - low
            out[i:j] = (sums[self.ends[i:j] - low] - sums[at]) * _DOWN[at]
            i = j
        return out ^ out >> np.uint64(29)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(number of the first word, signed hash) of every run of ``length`` words of one text."""
        at = np.arange(len(self.starts))
        text_end = np.repeat(self.firsts[1:], np.diff(self.firsts))
        at = at[at + length <= text_end]
        out = np.full(len(at), length, "u8")
        for i in range(length):
            out = (out ^ self.hashes[at + i]) * np.uint64(_BASE)
            out ^= out >> np.uint64(32)
        return at, out.view("i8")

    def text(self, first: int, last: int) -> str:
        """Words ``first`` up to ``last``, joined by single spaces."""
        return b" ".join(self.bytes[self.starts[first]:self.ends[last - 1]].tobytes().replace(b"\0", b" ").split()).decode()


def _windows(items: DataFrame) -> DataFrame:
    """(item_id, words, n, place, shingle): every window of every item, with each of its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"))
            for row, (first, last) in enumerate(zip(words.firsts, words.firsts[1:])):
                if first == last:
                    continue
                n = min(WINDOW, int(last - first))
                own = Words(pa.array([words.text(first, last)]))
                _, shingles = own.shingles(min(SHINGLE, n))
                starts, places = np.divmod(np.arange((last - first - n + 1) * (n - min(SHINGLE, n) + 1)), n - min(SHINGLE, n) + 1)
                texts = [own.text(i, i + n) for i in range(last - first - n + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("item_id")[row].as_py()] * len(starts), pa.int64()), pa.array([texts[i] for i in starts], pa.string()),
                     pa.array(np.full(len(starts), n, "i4")), pa.array(places.astype("i4")), pa.array(shingles[starts + places])],
                    names=["item_id", "words", "n", "place", "shingle"])
    return items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").mapInArrow(
        run, "item_id bigint, words string, n int, place int, shingle bigint")


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, of which those that stand for one of the ``shingles`` are set."""
    place = F.pmod("shingle", F.lit(FILTER_BITS)).cast("int")
    rows = shingles.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(shingle, {FILTER_BITS}) as int) & 63)"))).collect()
    table = np.zeros(FILTER_BITS // 64, "i8")
    for at, bits in rows:
        table[at] = bits
    return table


def _likely(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which shingles may be in the bit table."""
    place = shingles & (FILTER_BITS - 1)
    return np.flatnonzero(table[place >> 6] >> (place & 63) & 1)


def _scan(docs: DataFrame, table: np.ndarray, lengths: list[int], schema: str,
          report: Callable[[pa.RecordBatch, Words, np.ndarray, np.ndarray], Iterator[dict]]) -> DataFrame:
    """Rows that ``report`` makes of each batch of documents and the places and hashes of its likely shingles."""
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"))
            found = [(at[some], s[some]) for at, s in map(words.shingles, lengths) for some in [_likely(s, sent.value)]]
            places, shingles = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, "i8") for i in (0, 1))
            yield from map(pa.RecordBatch.from_pydict, report(batch, words, places, shingles))
    return docs.mapInArrow(run, schema)


def _counted(batch: pa.RecordBatch, words: Words, places: np.ndarray, shingles: np.ndarray) -> Iterator[dict]:
    values, counts = np.unique(shingles, return_counts=True)
    yield {"shingle": pa.array(values), "n": pa.array(counts)}


def _located(batch: pa.RecordBatch, words: Words, places: np.ndarray, shingles: np.ndarray) -> Iterator[dict]:
    """A row with the number of words for every document, and one for each likely shingle:
    its place, and the words around it that a window could cover."""
    def rows(texts: np.ndarray, **more: pa.Array) -> dict:
        n = len(texts)
        own = {name: batch.column(name).take(pa.array(texts)) for name in ("doc_id", "text_key")}
        return own | {"n_words": pa.nulls(n, pa.int64()), "shingle": pa.nulls(n, pa.int64()), "at": pa.nulls(n, pa.int64()),
                      "before": pa.nulls(n, pa.int32()), "around": pa.nulls(n, pa.string())} | more
    yield rows(np.arange(batch.num_rows), n_words=pa.array(np.diff(words.firsts)))
    for start in range(0, len(places), HITS):
        at = places[start:start + HITS]
        texts = np.searchsorted(words.firsts, at, "right") - 1
        low = np.maximum(at - WINDOW + 1, words.firsts[texts])
        high = np.minimum(at + WINDOW, words.firsts[texts + 1])
        yield rows(texts, shingle=pa.array(shingles[start:start + HITS]), at=pa.array(at - words.firsts[texts]),
                   before=pa.array((at - low).astype("i4")), around=pa.array([words.text(a, b) for a, b in zip(low, high)], pa.string()))


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs``.

    ``docs`` has doc_id and text, ``items`` item_id and text. A window is WINDOW consecutive
    words of an item, or all of a shorter one; ``n_hit`` counts the document's words inside
    any occurrence of a window, and ``n_items`` the items with such windows, whose sorted ids
    are hashed. Null, empty and wordless texts hit nothing. An item without an item_id hits
    words but is not counted or named. Repeated documents each get their row, repeated items
    count once; other columns are ignored, and an empty table gives an empty result.
    """
    windows = stored(_windows(items))
    lengths = [row[0] for row in windows.select(F.least("n", F.lit(SHINGLE))).distinct().collect()]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = _scan(texts.select("text"), _bit_table(windows), lengths, "shingle bigint, n bigint", _counted)
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("seen"))
    # A window with a shingle that no document has cannot occur; the others keep their rarest.
    filed = stored(windows.select("words", "n", "place", "shingle").distinct().join(counts, "shingle", "left")
                   .groupBy("words", "n").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "place", "shingle")).alias("rarest"))
                   .where("rarest.seen > 0").select("words", "n", "rarest.place", "rarest.shingle"))

    keyed = texts.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = stored(_scan(keyed, _bit_table(filed), lengths, "doc_id bigint, text_key bigint, n_words bigint, shingle bigint, "
                         "at bigint, before int, around string", _located))
    start = F.col("before") - F.col("place")
    around = F.split("around", " ")
    fits = (start >= 0) & (start + F.col("n") <= F.size(around))
    same = F.array_join(F.slice(around, F.greatest(start, F.lit(0)) + 1, F.col("n")), " ") == F.col("words")
    hits = stored(found.where("shingle is not null").join(filed, "shingle").where(fits & same).select(
        "doc_id", "text_key", (F.col("at") - F.col("place")).alias("start"), "n", "words"))

    by_place = Window.partitionBy("doc_id", "text_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("n")
    covered = hits.groupBy("doc_id", "text_key", "start").agg(F.max("n").alias("n")).withColumn(
        "new", F.greatest(F.lit(0), stop - F.greatest("start", F.coalesce(F.max(stop).over(by_place), F.lit(0)))))
    covered = covered.groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit"))
    named = (hits.select("doc_id", "text_key", "words").distinct().join(windows.where("item_id is not null").select("item_id", "words").distinct(), "words")
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    result = covered.join(named, [covered["doc_id"].eqNullSafe(named["doc_id"]), covered["text_key"] == named["text_key"]], "left").select(
        covered["doc_id"].alias("hit_id"), covered["text_key"].alias("hit_key"), "n_hit", "items")
    rows = found.where("n_words is not null").select("doc_id", "text_key", "n_words")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return rows.join(result, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items_found), ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
