"""Token-id files in a byte-aligned variable-length code, written and read by Spark.

Documents are range-partitioned by doc_id, tokenised, and packed into blocks. A block
ranks its own ids by frequency and stores each id's rank in one to four bytes; the lengths
stand apart, two bits an id, so a reader finds every value with one table lookup on the
control bytes and a running sum, without branching on the data. Blocks rank for
themselves, so they can be written in one pass and read alone.

The files are Parquet, one row a block, written through Spark's committer: a task that is
lost or repeated leaves no partial or doubled output, on any storage Spark can reach.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import SLICE, slices
from tessera.llm.words import WordIds, space_runs, take_lists
from tessera.session import shared_dir

BLOCK_IDS = 1 << 20      # a block is closed once it holds this many ids
# Characters that normalising leaves as they are but for their case: ASCII, Latin letters and marks.
PLAIN = re.compile("[\t\n\f\r -~¡-©«-±´¶-¸»¿-ÿ\u2010-\u2027]*").fullmatch
BREAK = "\v"               # stands between runs while they are cut into words
PLAIN_WORDS = re.compile(r"\v|'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+").findall
BLOCK = ("part int, part_start bigint, n_tokens bigint, doc_ids binary, no_id binary, doc_sizes binary, "
         "ranked_ids binary, control binary, data binary")
_LENGTHS = 1 + ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)   # of four ids, by control byte


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    ranks = rank[ids]
    extra = (ranks > 0xFF).astype("u1") + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view("u1").reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.zeros((len(ids) + 3) // 4 * 4, "u1")
    quads[:len(ids)] = extra
    control = quads.reshape(-1, 4) @ np.array([1, 4, 16, 64], "u1")
    return order.astype("<u4").tobytes(), control.astype("u1").tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` packed."""
    lengths = _LENGTHS[np.frombuffer(control, "u1")].ravel()[:n]
    start = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + b"\0\0\0", "u1")
    ranks = padded[start].astype("<u4") if n else np.empty(0, "<u4")
    for k in (1, 2, 3):
        more = lengths > k
        if more.any():
            ranks[more] |= padded[start[more] + k].astype("<u4") << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    return np.fromiter(itertools.chain.from_iterable(lists), "<u4"), list(map(len, lists))


class WordTokenizer:
    """A ``tokenizers`` model whose words never reach across a space. The library sees each new
    word once.

    Runs of plain characters are cut into words here, by the model's own rule, and its byte
    alphabet and merges are applied to the words. Runs with any other character, or with the
    name of a special token, pass through the whole model.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs a task a core
        from tokenizers import Tokenizer, pre_tokenizers
        self.model = Tokenizer.from_str(model)
        self.merge = self.model.model.tokenize
        self.in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t.content) for t in self.model.get_added_tokens_decoder().values()) or "(?!)")
        self.words, self.others = WordIds(self._merged), WordIds(self._whole)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        # Plain ASCII stands for itself in the byte alphabet, which writes a space as one letter.
        accented = [w for w in words if not w.isascii()]
        letters = dict(zip(accented, self.in_bytes(" ".join(accented))[0][0].split(self.in_bytes(" ")[0][0]))) if accented else {}
        return _flat([[] if w == BREAK else [t.id for t in self.merge(letters.get(w, w))] for w in words])

    def _whole(self, runs: list[str]) -> tuple[np.ndarray, list[int]]:
        return _flat([x.ids for x in self.model.encode_batch_fast(runs, add_special_tokens=False)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self.words.forget_if_many()
        self.others.forget_if_many()
        runs, which, stops = space_runs(texts)
        plain = np.array([found is not None for found in map(PLAIN, runs)], bool)
        if self.special.search(BREAK.join(runs)):
            plain &= [self.special.search(run) is None for run in runs]
        lines = BREAK.join(["", *itertools.compress(runs, plain), ""]).lower()
        words = self.words.numbers(PLAIN_WORDS(lines))
        ids, ends = self.words.of(words)
        ends = ends[np.flatnonzero(words == self.words.number[BREAK])]
        more, more_ends = self.others.of(self.others.numbers(list(itertools.compress(runs, ~plain))))
        place = np.empty(len(runs), "i8")
        place[plain], place[~plain] = np.arange(len(ends) - 1), np.arange(len(ends) - 1, len(runs))
        found, run_ends = take_lists(np.concatenate((ids, more)), np.concatenate((ends, ends[-1] + more_ends[1:])), place[which])
        cuts = run_ends[stops].tolist()
        return [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def _shared(model: str) -> WordTokenizer:
    return WordTokenizer(model)


def write_token_files(docs: DataFrame, model_path: str, end_id: int, folder: str) -> None:
    """Tokenise ``docs`` (doc_id, text) and write the blocks in ascending doc_id order.

    ``end_id`` closes every document. Null texts are empty: only the end id. Rows without a
    doc_id come first; rows that share one are ordered by their text's hash. An empty table
    writes files without blocks.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, start, held, size = _shared(model.value), 0, [], 0

        def block(part: int) -> pd.DataFrame:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            ranked, control, data = pack_ids(ids)
            names = np.array([0 if i is None else i for i, _ in held], "<i8").tobytes()
            none = np.array([i is None for i, _ in held], "u1").tobytes()
            sizes = np.array([len(x) // 4 for _, x in held], "<i8").tobytes()
            return pd.DataFrame([[part, start, len(ids), names, none, sizes, ranked, control, data]],
                                columns=[c.split()[0] for c in BLOCK.split(", ")])
        part = 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for rows in slices([batch], SLICE):
                for name, ids in zip(rows["doc_id"], tokenizer.encode([t or "" for t in rows["text"]])):
                    held.append((None if pd.isna(name) else int(name), ids + end))
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield block(part)
                        start, held, size = start + size, [], 0
        if held:
            yield block(part)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()))
    # Ids beyond 2^53 must not pass through a float, which a column with nulls would become.
    ranged = ranged.withColumn("doc_id", F.col("doc_id").cast("string"))
    ranged.mapInPandas(run, BLOCK).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``folder``.

    ``start`` is the number of ids of all documents before it: the ids of earlier parts,
    from a table with one row a part, and the document's place within its own.
    """
    blocks = spark.read.parquet(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids = unpack_ids(b.ranked_ids, b.control, b.data, b.n_tokens)
                sizes = np.frombuffer(b.doc_sizes, "<i8")
                stops = np.cumsum(sizes)
                none = np.frombuffer(b.no_id, "u1").astype(bool)
                names = pd.Series(np.frombuffer(b.doc_ids, "<i8")).astype("Int64").mask(none)
                crcs = [zlib.crc32(ids[a:z].tobytes()) for a, z in zip((stops - sizes).tolist(), stops.tolist())]
                yield pd.DataFrame({"part": b.part, "doc_id": names, "place": b.part_start + stops - sizes,
                                    "n_tokens": sizes, "ids_crc32": crcs})
    found = blocks.mapInPandas(run, "part int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the cluster's shared storage."""
    return f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
