"""SimHash near-duplicate groups by covering locality-sensitive hashing.

Each document is reduced to a 64-bit fingerprint. Fingerprints within ``radius`` bits are
found through structured masks: every bit position is given a non-zero vector of
``radius + 1`` bits, and mask v keeps the positions whose vector has an odd product with v.
Up to ``radius`` differing positions never span the whole space, so at least one of the
2^(radius+1) - 1 masks hides all of them: every pair within the radius meets in some table,
and nothing has to be tuned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored

SEED = 42
# Fingerprints of one bucket that are compared in one place; larger buckets are dealt out
# as pairs of tiles, so that a task never holds more than two of them.
TILE = 4096


def simhash(text: str | None, words: int) -> int:
    """Unsigned 64-bit fingerprint: ASCII letters lower-cased, words split at ASCII white
    space, each run of ``words`` words hashed; a bit is set if it is in over half the hashes."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a bigint."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, words) for t in batch["text"]], "u8").view("i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are all hidden by one."""
    size = 1 << (radius + 1)
    masks = []
    for v in range(1, size):
        mask = sum(1 << i for i in range(64) if (v & (i % (size - 1) + 1)).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def bucket_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members of a bucket exactly as all pairs within ``radius`` would.

    A search from each group's first member compares a fingerprint only with those not yet
    reached, so a dense bucket costs little more than its size and gives one link a member.
    """
    left = np.unique(members)
    links = []
    while len(left) > 1:
        root, todo = int(left[0]), [left[0]]
        left = left[1:]
        while todo and len(left):
            near = np.bitwise_count((left ^ todo.pop()).view("u8")) <= radius
            if near.any():
                todo.extend(left[near])
                links.extend((root, int(x)) for x in left[near])
                left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect whatever lies within ``radius``."""
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    keys = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bits"))
    crowded = keys.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE).select(
        "mask", "bits", F.ceil(F.col("n") / (TILE / 2)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = (keys.join(crowded, ["mask", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", own).withColumn("other", other))
    buckets = (tiled.groupBy("mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
               .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for members in batch["members"] for link in bucket_links(np.asarray(members, "i8"), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return buckets.mapInPandas(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``radius``
    bits apart. Null, empty and white-space texts share the zero fingerprint, which links
    like any other. Repeated rows are kept; rows without a doc_id belong to a group but
    never name it (a group of only such rows has a null component_id). Other columns are
    ignored, and an empty table gives an empty result.
    """
    marked = stored(with_fingerprints(docs, words))
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    doc_id (of rows that repeat it, one). Rows without a doc_id cannot be named and stay."""
    groups = near_duplicate_groups(docs, words, radius).where(F.col("doc_id") == F.col("component_id"))
    keep = stored(groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")))
    once = docs.join(keep.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(keep.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)
