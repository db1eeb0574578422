"""Importance resampling towards a target distribution.

Documents are drawn by how much their words look like those of the target texts. Features
are runs of one to three words, counted in hashed buckets; a bucket's gain is the log of how
much commoner it is in the target. A document's weight is the sum of its gains, and a random
Gumbel term, fixed by its id, turns the highest scores into a sample without replacement.

No run of words is ever put together as text. A dictionary automaton holds each distinct
word between delimiters, with the word's CRC and length as payload. Scanning a text emits
the payloads in order, and those of neighbouring words combine into the CRC of their run.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.operators.ordering import with_position

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_CHARS = 8_000_000     # text that shares one automaton; a longer text has its own
LONGEST_KEY = 1000
_LONG_WORD = re.compile(f"[^ ]{{{LONGEST_KEY + 1},}}")
# ASCII letters lower-cased; ASCII bytes that belong to no word become the delimiter.
_DELIMITED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _byte_shifts() -> np.ndarray:
    """[k, i, b]: what byte i of a CRC, with value b, becomes after 2^k more zero bytes."""
    columns = np.left_shift(np.uint32(1), np.arange(32, dtype="u4"))
    for _ in range(8):
        columns = (columns >> 1) ^ np.where(columns & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = np.zeros((32, 4, 256), "u4")
    for table in tables:
        for bit in range(32):
            table[bit // 8] ^= np.where(np.arange(256) >> bit % 8 & 1, columns[bit], np.uint32(0))
        columns = _shifted(table, columns)
    return tables


def _shifted(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0, crcs & 255] ^ table[1, crcs >> 8 & 255] ^ table[2, crcs >> 16 & 255] ^ table[3, crcs >> 24]


_SHIFTS = _byte_shifts()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each first text followed by its second, from both CRCs and the second's bytes."""
    first = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> k & 1)
        first[some] = _shifted(_SHIFTS[k], first[some])
    return first ^ second


def _word_ids(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """The words of each text as numbers, and the distinct words that these stand for."""
    words = list({word for text in texts for word in text.split(" ")} - {""})
    if not words:
        return [np.zeros(0, "i4")] * len(texts), []
    # The automaton is as deep as its longest key, so very long words get short stand-ins,
    # made with a byte that no word has.
    keys = {word: f"\1{i}" if len(word) > LONGEST_KEY else word for i, word in enumerate(words)}
    if any(len(word) > LONGEST_KEY for word in words):
        texts = [_LONG_WORD.sub(lambda m: keys[m[0]], text) for text in texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {keys[word]} ", i)
    automaton.make_automaton()
    return [np.fromiter(map(itemgetter(1), automaton.iter(text)), "i4") for text in texts], [word.encode() for word in words]


def run_buckets(texts: Sequence[str | None], buckets: int = BUCKETS) -> list[np.ndarray]:
    """The buckets of all runs of one to LONGEST_RUN words, for each text."""
    found, words = _word_ids([f" {(text or '').encode().translate(_DELIMITED).decode()} " for text in texts])
    ids = np.concatenate(found) if found else np.zeros(0, "i4")
    alone = np.array([zlib.crc32(word) for word in words], "u4")[ids]
    spaced = np.array([zlib.crc32(b" " + word) for word in words], "u4")[ids]
    sizes = np.array([len(word) + 1 for word in words], "i8")[ids]
    ends = np.cumsum([len(x) for x in found], dtype="i8")
    runs, parts = alone, [[] for _ in texts]
    for length in range(LONGEST_RUN):
        if length:
            # Runs that would reach into the next text are made too, and left out below.
            runs = joined_crcs(runs[:-1], spaced[length:], sizes[length:])
        places = (runs % buckets).astype("u2")
        for part, end, own in zip(parts, ends, found):
            part.append(places[end - len(own):max(end - length, end - len(own))])
    return [np.concatenate(part) for part in parts]


def _slices(texts: pd.Series) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    yield slice(start, len(texts))


def _with_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, runs) of every row of ``texts`` (doc_id, text): its buckets, two bytes each."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch["text"]):
                rows = batch.iloc[part]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "runs": [x.tobytes() for x in run_buckets(list(rows["text"]), buckets)]})
    return stored(texts.select("doc_id", "text").mapInPandas(scan, "doc_id bigint, runs binary"))


def _bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for runs in batch["runs"]:
                total += np.bincount(np.frombuffer(runs, "u2"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})
    rows = scanned.select("runs").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, "i8")
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares, target to corpus, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, rounded down, that depends only on id and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                        buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    ``target`` has a column text. Of the documents with at least ``least_words`` words,
    ``percent`` in a hundred are drawn, rounded down: those with the highest scores, ties to
    the smaller doc_id. ``rank`` counts the drawn from 1 and is null for the others. Null and
    empty texts have no features and weight 0. Rows without a doc_id are weighed, but have no
    score and are never drawn; repeated rows are drawn each by itself. Other columns are
    ignored, and an empty table gives an empty result. ``buckets`` is at most 65,536.
    """
    scanned = _with_runs(docs, buckets)
    wanted = _with_runs(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), buckets)
    table = gains(_bucket_counts(scanned, buckets), _bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [np.frombuffer(x, "u2") for x in batch["runs"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": [len(x) for x in runs],
                                "weight": [int(table[x].sum()) for x in runs]})
    weighed = stored(scanned.mapInPandas(weigh, "doc_id bigint, n_features bigint, weight bigint")
                     .withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed)))
    # n words make n + (n - 1) + (n - 2) runs, so enough words show in the number of runs.
    least = sum(max(least_words - i, 0) for i in range(LONGEST_RUN))
    fit = (F.col("n_features") >= least) & F.col("score").isNotNull()
    draws = weighed.where(F.col("n_features") >= least).count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    placed = with_position(weighed.where(fit), order, "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, F.when(F.col("rank") <= draws, F.col("rank")).alias("rank")).unionByName(
        weighed.where(~fit).select(*columns, F.lit(None).cast("bigint").alias("rank")))
