"""Byte-level BPE encoding by replaying the merges over many words at once.

New words of one length form a matrix of byte symbols, and each step merges one pair in all of
them. Long words, for which that would take too many steps, are laid out in one array. An
index from merge rank to the positions where that pair stands drives the work: ranks are
taken in order, each is applied at all its positions, and only the two touched neighbours
are looked up again. Every word is thus encoded once however often it occurs, and the cost
follows the number of merges, not the number of ranks.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from tessera.llm.words import WordIds, space_runs, take_lists

GAP, GONE = -1, -2
NEVER = np.iinfo("i8").max
LONG = 64                # bytes of a word from which merges are replayed by rank
SLICE = 4_000_000        # characters whose words are laid out together, at least one text


def replay_merges(words: list[bytes], merges: dict[int, int], singles: list[int]) -> list[np.ndarray]:
    """Token ids of each word. ``merges`` maps left << 32 | right to the merged id, whose
    value is its rank; ``singles`` has the id of each byte."""
    sizes = np.fromiter(map(len, words), "i8", len(words))
    flat = np.full(int(sizes.sum()) + len(words) + 1, GAP, "i8")
    starts = np.concatenate(([1], 1 + np.cumsum(sizes + 1)[:-1])) if len(words) else np.empty(0, "i8")
    inside = np.ones(len(flat), bool)
    inside[0] = False
    inside[starts + sizes] = False
    flat[inside] = np.asarray(singles, "i8")[np.frombuffer(b"".join(words), "u1")]
    symbols = flat.tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    first, rank_of = starts.tolist(), merges.get

    index: dict[int, list[int]] = {}
    for at, pair in enumerate(((flat[:-1] << 32) | flat[1:]).tolist()):
        if pair >= 0 and (rank := rank_of(pair)) is not None:
            index.setdefault(rank, []).append(at)
    waiting = list(index)
    heapq.heapify(waiting)
    while waiting:
        rank = heapq.heappop(waiting)
        places = index.pop(rank, None)
        if places is None:
            continue
        places.sort()
        held: set[int] = set()   # words in which this merge made a pair of an earlier rank
        for at in places:
            left = symbols[at]
            if left < 0:
                continue
            gone = after[at]
            right = symbols[gone]
            if right < 0 or rank_of(left << 32 | right) != rank:
                continue
            if held and bisect_right(first, at) in held:
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(at)
                continue
            symbols[at], symbols[gone] = rank, GONE
            following = after[at] = after[gone]
            before[following] = at
            previous = before[at]
            for place, one, two in ((previous, symbols[previous], rank), (at, rank, symbols[following])):
                if one >= 0 and two >= 0 and (new := rank_of(one << 32 | two)) is not None:
                    if new not in index:
                        index[new] = []
                        heapq.heappush(waiting, new)
                    index[new].append(place)
                    if new < rank:
                        held.add(bisect_right(first, at))
    done = np.array(symbols, "i8")
    ids = done[done >= 0].astype("<u4")
    alive = np.concatenate(([0], np.cumsum(done >= 0)))
    return [ids[a:b] for a, b in zip(alive[starts].tolist(), alive[starts + sizes].tolist())]


class PairRanks:
    """Ranks of many pairs of ids at once; NEVER for pairs that do not merge."""

    def __init__(self, merges: dict[int, int]):
        self.pairs = np.array([*sorted(merges), NEVER], "i8")
        self.ranks = np.array([*map(merges.get, self.pairs[:-1].tolist()), NEVER], "i8")

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)


def merge_together(symbols: np.ndarray, table: PairRanks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge words of one length, a row of ids each, as (rows, their ids, ids a row) once done.

    Each step merges the first pair of lowest rank in every row, so all rows that go on stay
    equally long.
    """
    rows = np.arange(len(symbols))
    ranks = table.of(symbols[:, :-1], symbols[:, 1:])
    while len(rows):
        width = symbols.shape[1]
        at = ranks.argmin(1) if width > 1 else np.zeros(len(rows), "i8")
        best = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NEVER)
        done = best == NEVER
        if done.any():
            yield rows[done], symbols[done].ravel(), np.full(np.count_nonzero(done), width)
            rows, symbols, ranks, at, best = (x[~done] for x in (rows, symbols, ranks, at, best))
        if not len(rows):
            return
        row = np.arange(len(rows))
        symbols[row, at] = best
        symbols = symbols[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
        ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
        for left in (at - 1, at):
            here = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[here, left[here]] = table.of(symbols[here, left[here]], symbols[here, left[here] + 1])


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and ranks, with its split pattern."""

    def __init__(self, ranks_text: str, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_text.splitlines())}
        self.find = regex.compile(pattern).findall
        self.singles = np.array([self.ranks[bytes([b])] for b in range(256)], "i8")
        self.merges: dict[int, int] = {}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = rank
        self.table = PairRanks(self.merges)
        self.token_bytes = np.frombuffer(b"".join(tokens), "u1")
        self.token_stops = np.concatenate(([0], np.cumsum(list(map(len, tokens)))))
        self.words = WordIds(self._merged)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words. A word that is a token takes that one; the others are merged, those
        of one length together."""
        by_length: dict[int, list[int]] = {}
        spelled = [w.encode() for w in words]
        whole = np.array([self.ranks.get(w, -1) for w in spelled], "i8")
        for at in np.flatnonzero(whole < 0).tolist():
            by_length.setdefault(min(len(spelled[at]), LONG), []).append(at)
        rows, ids, sizes = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], [np.ones(np.count_nonzero(whole >= 0), "i8")]
        for length, places in by_length.items():
            group = [spelled[at] for at in places]
            if length == LONG:
                found = replay_merges(group, self.merges, self.singles)
                parts = [(np.arange(len(group)), np.concatenate(found), np.array(list(map(len, found))))]
            else:
                parts = merge_together(self.singles[np.frombuffer(b"".join(group), "u1")].reshape(-1, length), self.table)
            for which, merged, counts in parts:
                rows.append(np.array(places)[which])
                ids.append(merged)
                sizes.append(counts)
        order = np.argsort(np.concatenate(rows))
        stops = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        found, _ = take_lists(np.concatenate(ids).astype("<u4"), stops, order)
        return found, np.diff(stops)[order]

    def _of_lists(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.words.of(self.words.numbers(list(chain.from_iterable(lists))))
        return ids, ends[np.concatenate(([0], np.cumsum(list(map(len, lists)), dtype="i8")))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Texts are cut at single spaces, since a word never reaches across one. A text in
        which a cut would touch other white space is matched as a whole instead.
        """
        self.words.forget_if_many()
        runs, which, stops = space_runs(texts)
        unsound = np.array([not run or run[0].isspace() or run[-1].isspace() for run in runs], bool)
        whole = np.logical_or.reduceat(unsound[which], stops[:-1])
        # A run takes the space before it, but for the first of a text, which counts as another run.
        which[stops[:-1]] += len(runs)
        which = which[np.repeat(~whole, np.diff(stops))]
        used = np.zeros(2 * len(runs), bool)
        used[which] = True
        cut = [self.find(" " + run) for run in compress(runs, used[:len(runs)])]
        cut += [self.find(run) for run in compress(runs, used[len(runs):])]
        ids, ends = take_lists(*self._of_lists(cut), (np.cumsum(used) - 1)[which])
        ends = ends[np.concatenate(([0], np.cumsum(np.diff(stops)[~whole])))]
        more, more_ends = self._of_lists([self.find(text) for text in compress(texts, whole)])
        out = np.empty(len(texts), object)
        for rows, found, at in ((~whole, ids, ends.tolist()), (whole, more, more_ends.tolist())):
            out[rows] = [found[a:b].tobytes() for a, b in zip(at, at[1:])]
        return out.tolist()

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        ids = np.frombuffer(b"".join(texts), "<u4").astype("i8")
        found, ends = take_lists(self.token_bytes, self.token_stops, ids)
        at = ends[np.concatenate(([0], np.cumsum([len(x) // 4 for x in texts], dtype="i8")))].tolist()
        return [found[a:b].tobytes() for a, b in zip(at, at[1:])]


def slices(batches: Iterable[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The batches' rows in slices of at most this many characters of text, or one row."""
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch["text"]])
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.iloc[start:stop].reset_index(drop=True)
            start = stop


@functools.lru_cache(maxsize=2)
def _shared(ranks_text: str, pattern: str) -> ByteBpe:
    return ByteBpe(ranks_text, pattern)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str, keep_ids: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row of ``docs`` (doc_id, text).

    Null texts count as empty: no tokens. Repeated rows are encoded alike, rows without a
    doc_id keep a null one, other columns are ignored. ``decoded_sha256`` is taken from the
    bytes that the ids decode to. With ``keep_ids`` the ids come too, as binary
    little-endian unsigned 32-bit integers, and so do the columns of ``docs`` named in
    ``keep``. ``ranks_path`` is read by Spark's driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_text())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _shared(vocabulary.value, pattern)
        for rows in slices(batches, SLICE):
            ids = bpe.encode([t or "" for t in rows["text"]])
            out = pd.DataFrame({
                "doc_id": rows["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in bpe.decode(ids)]})
            yield out.assign(**({"ids": ids} if keep_ids else {}), **{c: rows[c] for c in keep})
    columns = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    columns += ", ids binary" * keep_ids + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("doc_id", "text", *keep).mapInPandas(run, columns)
