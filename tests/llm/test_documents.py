"""The training-data operators against brute force, on small tables with odd rows."""

import hashlib
import itertools
import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import byte_bpe, html_text, line_dedup, near_dedup, nearest, quality, queries, sketches, token_files, url_filter
from tessera.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, component_id string, n_chars int"
SEVEN = "alpha beta gamma delta epsilon zeta eta"
WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, rows, source="s"):
    return spark.createDataFrame([(i, t, source, "other", len(t or "")) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, copies, near copies, and odd rows."""
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 120)) for _ in range(12)]
    rows = list(enumerate(base, 10))
    rows += [(40 + i, base[0]) for i in range(5)]
    rows += [(60 + i, base[1].replace(base[1].split()[i * 7], "changed", 1)) for i in range(15)]
    rows += [(100, None), (101, ""), (102, " \t\n "), (103, "one"), (104, "One"), (None, base[2]), (None, "nameless"), (11, base[1]),
             (105, " ".join(rng.choice(WORDS, 70_000))), (106, "日本語 テスト 🎉 x"), (107, "a  b\n\n c ")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _docs(spark, texts)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 200)] + [(300, 301), (301, 302), (302, 300), (5, 5), (None, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    want = _components([p for p in links if None not in p], {n for p in links for n in p if n is not None})
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def _simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    short = [(i, t) for i, t in texts if len(t or "") < 10_000]
    prints = [_simhash(t) for _, t in short]
    links = [(a, b) for a, b in itertools.combinations(range(len(short)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = _components(links, range(len(short)))
    first = {}
    for n, g in groups.items():
        if short[n][0] is not None:
            first[g] = min(first.get(g, 1 << 60), short[n][0])
    want = sorted((str(short[n][0]), prints[n], str(first.get(g))) for n, g in groups.items())
    got = near_dedup.near_duplicate_groups(docs.where("coalesce(length(text), 0) < 10000")).collect()
    assert sorted((str(r[0]), r[1] % (1 << 64), str(r[2])) for r in got) == want
    assert len({g for g in groups.values()}) < len(short) - 10
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = [r["doc_id"] for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert 10 in kept and not {40, 41, 42, 43, 44, 101, 102} & set(kept)
    assert kept.count(11) == 1 and kept.count(None) == 2 and 100 in kept


def test_covering_masks_hide_any_three_bits():
    masks = [m % (1 << 64) for m in near_dedup.covering_masks(3)]
    hidden = [~m % (1 << 64) for m in masks]
    assert all(any(h & d == d for h in hidden) for d in (1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(64), 3)))


def test_dense_buckets_link_as_all_pairs_do():
    rng = np.random.default_rng(1)
    members = np.unique(rng.integers(0, 1 << 12, 400)) * 257
    want = _components([(a, b) for a, b in itertools.combinations(members.tolist(), 2) if (a ^ b).bit_count() <= 1], members.tolist())
    links = near_dedup.bucket_links(members.astype("i8"), 1)
    assert _components(links, members.tolist()) == want and len(links) < len(members)


def test_repeated_lines_keep_their_first_occurrence(spark, empty):
    fuzzy = " ".join(WORDS[:60])
    rows = [(1, f"{SEVEN}.\nunique words of the first text"), (2, f"short\n{SEVEN.upper()}\nshort"), (3, fuzzy), (4, fuzzy + "."),
            (5, f"own words of the fifth text\n{SEVEN}\n{SEVEN}"), (6, None), (7, ""), (None, SEVEN), (8, f"{SEVEN}"), (8, f"{SEVEN}")]
    got = line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()
    texts = sorted((str(r["doc_id"]), r["text"], r["n_chars"]) for r in got if r["text"] is not None)
    assert texts == sorted([
        ("1", rows[0][1], len(rows[0][1])), ("2", "short\nshort", 11), ("3", fuzzy, len(fuzzy)), ("4", "", 0),
        ("5", "own words of the fifth text", 27), ("7", "", 0), ("None", "", 0), ("8", "", 0), ("8", "", 0)])
    assert [r["doc_id"] for r in got if r["text"] is None] == [6]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_edited_lines_join_their_group(spark):
    """Lines that all differ from each other in one or two words keep one a group."""
    rng = np.random.default_rng(3)
    lines = []
    for _ in range(8):
        words = list(rng.choice(WORDS, 150))
        lines.append(" ".join(words))
        for i in range(12):
            lines.append(" ".join(words[:i * 9] + [f"new{i}"] + words[i * 9 + 1:]))
    got = {r["doc_id"] for r in line_dedup.drop_repeated_lines(_docs(spark, list(enumerate(lines)))).where("text <> ''").collect()}
    assert got == set(range(0, len(lines), 13))


def test_lines_with_one_changed_word_are_found(spark):
    """Recall over planted pairs of each length; unrelated lines stay."""
    rng = np.random.default_rng(6)
    syllables = ["ka", "ro", "min", "tel", "su", "ban", "ori", "ve"]
    words = ["".join(rng.choice(syllables, int(rng.integers(1, 4)))) for _ in range(3000)]
    rows, sizes = [], (8, 12, 20, 40, 100)
    for size in sizes:
        for _ in range(100):
            line = list(rng.choice(words, size))
            short = min(range(size), key=lambda i: len(line[i]))
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(line[:short] + ["zu"] + line[short + 1:]))]
    # Two made-up books of one line each must not stall the job.
    book = " ".join(rng.choice(words, 60_000))
    rows += [(9000, book), (9001, book.replace(" ori ", " oro "))]
    left = {r["doc_id"] for r in line_dedup.drop_repeated_lines(_docs(spark, rows)).where("text <> ''").collect()}
    assert {i for i in range(0, 1000, 2)} <= left
    for n, size in enumerate(sizes):
        found = sum(i not in left for i in range(200 * n + 1, 200 * n + 200, 2))
        assert found >= 90, (size, found)
    assert 9001 not in left


def test_short_lines_that_differ_in_one_word_always_meet(spark):
    """Pairs of made-up lines, with one short word changed, added or removed."""
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(["ka", "ro", "min", "tel", "su", "ban", "ori", "ve"], 3)) for _ in range(3000)]
    rows = []
    for i in range(450):
        line, at = list(rng.choice(words, 5 + i % 4)), int(rng.integers(5))
        one, other = [["zu"], ["zu"], []][i % 3], [["pa"], [], ["pa"]][i % 3]
        rows += [(len(rows) + k, " ".join(line[:at] + word + line[at:])) for k, word in enumerate((one, other))]
    assert {r["doc_id"] for r in line_dedup.repeated_lines(_docs(spark, rows)).collect()} == set(range(1, 900, 2))


def test_crowded_buckets_lose_no_similar_pair(spark, monkeypatch):
    """Short lines with two words in common crowd the same buckets, where every pair counts."""
    monkeypatch.setattr(line_dedup, "TILE", 20)
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(["ka", "ro", "min", "tel", "su", "ban", "ori", "ve"], 3)) for _ in range(3000)]
    rows = []
    for _ in range(600):
        line = ["over", "there", *rng.choice(words, 3)]
        rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join([*line[:4], line[4][:-1] + "x"]))]
    docs = _docs(spark, rows)
    prints = line_dedup._line_prints(docs, 5)
    members = line_dedup._buckets(prints.select("line", "print", "sizes").distinct()).join(prints.select("doc_id", "line"), "line").join(docs, "doc_id")
    met = {}
    for r in members.select("bucket", "doc_id", "text").collect():
        met.setdefault(r["bucket"], []).append((r["doc_id"], r["text"]))
    for doc_id, text in rows:      # lines that differ in one word meet whatever their blocks hold
        words = sorted(text.split())
        for i in range(len(words)):
            met.setdefault(tuple(words[:i] + words[i + 1:]), []).append((doc_id, text))
    pairs = {(*a, *b) for bucket in met.values() for a, b in itertools.combinations(sorted(bucket), 2)}
    near = spark.createDataFrame(list(pairs), "a bigint, x string, b bigint, y string").where(
        "levenshtein(x, y) <= floor(greatest(length(x), length(y)) * 0.2 + 1e-9)")
    groups = _components([(r["a"], r["b"]) for r in near.collect()], range(len(rows)))
    left = {r["doc_id"] for r in line_dedup.drop_repeated_lines(docs).where("text <> ''").collect()}
    assert max(map(len, met.values())) > 40 and left == set(groups.values())


def test_pipeline_on_odd_and_empty_tables(spark, data_root, tmp_path):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(None, "a text without an id", "en", None, 20), (None, None, None, None, None), (-5, "", "en", "s", 0), (-5, "", "en", "s", 0)], docs.schema)
    for name, table in (("odd", docs.union(odd)), ("empty", docs.limit(0))):
        table.withColumn("_id", F.lit("x")).write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
    got = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    positions = [r["position"] for r in got]
    assert len(set(positions)) == len(positions) > 50
    assert {r["doc_id"] for r in got} <= {r["doc_id"] for r in docs.select("doc_id").collect()} | {None}


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_library(spark, docs, texts, folder, empty):
    tiktoken = pytest.importorskip("tiktoken")
    import base64
    path = f"{folder}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=queries.BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        want.append((str(i), len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = byte_bpe.encode_documents(docs, path, queries.BYTE_BPE_PATTERN)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(want)
    assert byte_bpe.encode_documents(empty, path, queries.BYTE_BPE_PATTERN).count() == 0


def test_merges_that_unlock_an_earlier_rank_go_first():
    """b+c ranks last, but a+bc then ranks before the b+c still to come in the same word."""
    merges = {1 << 32 | 2: 20, 0 << 32 | 20: 10, 10 << 32 | 1: 5}
    singles = [255] * 256
    singles[97], singles[98], singles[99] = 0, 1, 2
    got = byte_bpe.replay_merges([b"abcbc", b"bc", b""], merges, singles)
    assert [g.tolist() for g in got] == [[5, 2], [20], []]


def test_words_of_one_length_merge_as_the_replay_does():
    """The earlier rank that a merge unlocks goes first here too; so do random merges."""
    rng = np.random.default_rng(4)
    planted = {1 << 32 | 2: 20, 0 << 32 | 20: 10, 10 << 32 | 1: 5}
    made_up = {int(a) << 32 | int(b): rank for rank, (a, b) in enumerate(rng.integers(0, 60, (900, 2)), 6)}
    singles = np.arange(256) % 6
    for merges in (planted, made_up):
        words = [bytes(w) for w in rng.integers(0, 3, (500, 7), "u1")] + [bytes([0, 1, 2, 1, 2, 0, 0])]
        symbols = singles[np.frombuffer(b"".join(words), "u1")].reshape(-1, 7)
        got = {}
        for rows, ids, sizes in byte_bpe.merge_together(symbols, byte_bpe.PairRanks(merges)):
            got |= dict(zip(rows.tolist(), np.split(ids, np.cumsum(sizes)[:-1])))
        want = byte_bpe.replay_merges(words, merges, singles)
        assert [got[i].tolist() for i in range(len(words))] == [w.tolist() for w in want]


def test_byte_bpe_merges_a_word_once_whatever_stands_around_it(folder, monkeypatch):
    with open(f"{folder}/byte_bpe_50k.tiktoken") as file:
        bpe = byte_bpe.ByteBpe(file.read(), queries.BYTE_BPE_PATTERN)
    first, text = "xqomarmal (xqomarmal) , .\n, xqomarmal", "(xqomarmal,\nxqomarmal) xqomarmal."
    bpe.encode([first, "(x)\nx,x."])
    monkeypatch.setattr(bpe.words, "encode", None)
    assert bpe.decode(bpe.encode([text])) == [text.encode()]


def test_token_files_give_back_every_document(spark, docs, texts, folder, empty, tmp_path):
    from tokenizers import Tokenizer
    path = f"{folder}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, 1, str(tmp_path / "t"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    ids = {}
    for i, text in texts:
        found = library.encode(text or "", add_special_tokens=False).ids + [1]
        ids.setdefault(i, []).append((len(found), zlib.crc32(struct.pack(f"<{len(found)}I", *found))))
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    assert all((r["n_tokens"], r["ids_crc32"]) in ids[r["doc_id"]] for r in got)
    assert [r["start"] for r in got] == [0, *itertools.accumulate(r["n_tokens"] for r in got[:-1])]
    token_files.write_token_files(empty, path, 1, str(tmp_path / "e"))
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_any_text_gets_the_ids_of_the_whole_model(folder):
    with open(f"{folder}/word_bpe_49k.json") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    rng = np.random.default_rng(3)
    # Made-up jumbles of letters, marks, white space, special tokens and other scripts.
    parts = [chr(c) for c in range(0x250)] + list(" \n\t\v'") * 60 + list("strevmlldST'") * 30 + ["<|endoftext|>", "’", "Σς", "e\u0301", "日本", "🎉"] * 9
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 40, 3000)]
    want = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.model.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer.encode(texts) == want


def test_words_are_encoded_once_whatever_stands_around_them(folder, monkeypatch):
    with open(f"{folder}/word_bpe_49k.json") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    text = "(Übung).\nmarmalade, übung marmalade."
    want = np.array(tokenizer.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    tokenizer.encode(["übung marmalade ( ). , ."])
    monkeypatch.setattr(tokenizer, "model", None)
    monkeypatch.setattr(tokenizer, "merge", None)
    assert tokenizer.encode([text]) == [want]


@pytest.mark.parametrize("ids", [[], [5], [70_000, 5, 5], list(range(70_000)), [1] * 9])
def test_packed_ids_round_trip(ids):
    packed = token_files.pack_ids(np.array(ids, "<u4"))
    assert token_files.unpack_ids(*packed, len(ids)).tolist() == ids


def test_quality_is_learnt_from_the_other_folds(spark, data_root, empty):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = quality.quality_scores(docs, labels).join(labels, "doc_id").toPandas()
    held = got[got["held_out"]]
    assert set(held["doc_id"]) == {i for i in got["doc_id"] if zlib.crc32(str(i).encode()) % 4 == 2}
    assert (held["predicted"] == held["quality"]).mean() > 0.98
    assert quality.quality_scores(empty, labels).count() == 0


def test_quality_scores_odd_rows(docs, texts, spark):
    labels = spark.createDataFrame([(10, 1), (10, 0), (None, 1), (11, None), (12, 1), (13, 7)], "doc_id bigint, quality int")
    got = quality.quality_scores(docs, labels).collect()
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got)
    none = quality.quality_scores(docs, labels.limit(0)).collect()
    assert {r["score"] for r in none} == {0.5}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(size=(2500, 8)), np.ones((300, 8)), rng.normal(size=(300, 8)).round()]).astype("f4")
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9100, []), (9200, [0.0] * 8), (9300, [float("nan")] * 8), (9400, [None] * 8), (None, [1.0] * 8),
           (9500, [1.0, 2.0]), (9501, [1.0, 3.0]), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {*range(0, 3100, 100), 9500} and got[9500] == [(9501, 1.0)]
    exact = points.astype("f8")
    for q in range(0, 3100, 100):
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(away)), away)) if i != q][:10]
        assert [i for i, _ in got[q]] == want and np.allclose([s for _, s in got[q]], away[want], atol=1e-12)
    relaxed = nearest.nearest_neighbours(table, factor=1.3).collect()
    hits = sum((r["vec_id"] in [i for i, _ in got[r["query_id"]]]) for r in relaxed)
    assert hits >= 0.9 * sum(map(len, got.values()))
    assert nearest.nearest_neighbours(table.limit(0)).count() == 0


def test_edited_texts_and_their_likeness(docs, texts, empty):
    order = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0))
    named = [(i, t or "") for i, t in order if i is not None and i != 11]
    got = {r["doc_id"]: r for r in sketches.edited_fingerprints(docs.where("doc_id is not null and doc_id <> 11")).collect()}
    assert len(got) == len(named)
    for (i, text), (_, following) in zip(named, named[1:] + named[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i]["n_chars"] == len(text) and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    long = got[105]
    assert abs(long["near_edited"] - 0.75) < 0.02 and long["near_next"] == 0 and got[40]["near_next"] == 1
    assert got[40]["fingerprint"] == got[41]["fingerprint"] != got[12]["fingerprint"]
    assert got[101]["fingerprint"] == "" and got[103]["fingerprint"] != ""
    assert sketches.edited_fingerprints(docs).count() == len(texts) and sketches.edited_fingerprints(empty).count() == 0
    assert sketches.edited_fingerprints(docs.where("doc_id = 105")).first()["near_next"] == 1


def test_merged_sketch_is_that_of_the_union(spark):
    rows = spark.createDataFrame([(SEVEN, " ".join(WORDS)), ("a", "b"), ("", "b")], "x string, y string")
    x, y = sketches.sketch(F.col("x")), sketches.sketch(F.col("y"))
    got = rows.select(x.alias("x"), y.alias("y"), sketches.merged(x, y).alias("m")).collect()
    edge = -(1 << 63) + (1 << 61)
    for r in got:
        both = sorted({*r["x"], *r["y"]})
        assert r["m"] == ([h for h in both if h < edge] or both[:1])


def _targets(sizes):
    """Shares by weight; whatever passes three times its source is shared out again."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full, total = set(), sum(sizes.values())
    while True:
        left, rest = total - sum(3 * sizes[s] for s in full), sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a></header>
<div id="cookie-notice"><p>We use cookies, as all sites do, and ask you to accept them now.</p></div>
<div class="content-with-sidebar"><div class="post"><h1>A  title</h1><p>First&nbsp;&lt;para&gt; with <b>bo</b>ld<br>&amp; <a href=x>link</a>.
<div class="ad">An advert with a long text, that goes on and on.</div><ul><li>one<li>two</ul><p>Short.</p><form><label>Name</label></form></div>
<div class="sidebar"><p>About the author, who writes long sentences.</p></div></div>
<section id="comments"><article><p>I liked this very much, thank you.</p></article></section><footer>2020</footer><script>"</p>"</script></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "plain <b>text"), (1, "u", PAGE), (4, "u", "<p>x</p>" * 3000)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    want = "A title First <para> with bold & link. one two Short."
    assert [r["text"] for r in got] == [want, "", "", "plain text", want, " ".join("x" * 3000)]
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_minimum_cut_equals_the_best_labelling():
    rng = np.random.default_rng(0)
    for _ in range(300):
        n = int(rng.integers(1, 8))
        costs = rng.integers(-9, 10, n).tolist()
        edges = [(a, b, int(rng.integers(1, 9))) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def total(kept):
            return sum(max(c, 0) if k else max(-c, 0) for k, c in zip(kept, costs)) + sum(w for a, b, w in edges if kept[a] != kept[b])
        assert total(html_text.minimum_cut(costs, edges)) == min(map(total, itertools.product((True, False), repeat=n)))


def test_url_rules_and_learnt_templates(spark):
    rules = queries.URL_RULES
    urls = {
        "http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "x.example.com/de/": ("", "", None, "allow"),
        "http://example.com/de/#a/b": ("example.com", "/de/", "example.com/de/", "block"), None: ("", "", None, "allow"),
        "http://h.org?q=://x/fr/": ("h.org", "", None, "allow"), "HTTP://ÄB.org/fr/é": ("Äb.org", "/fr/é", "org/fr/", "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    # Made-up site: one of two sections is labelled bad on a tenth of its pages.
    site = [(i, f"http://site.io/{'spam' if i % 2 else 'news'}/{i}/x") for i in range(400)]
    site += [(1000 + i, f"http://site.io/tag/{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 80)] + [(1000 + i, 1) for i in range(30)] + [(None, 1)], "page_id bigint, bad int")
    judged = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(
        spark.createDataFrame(site, "page_id bigint, url string"), (), labels).collect()}
    assert all(v == ("block" if i >= 1000 or i % 2 else "allow") for i, v in judged.items())
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_templates_reach_every_level(spark):
    """A made-up site whose bad pages differ from each other only far down the path."""
    site = [(i, f"http://site.io/a/b/c/d/{'spam' if i % 2 else 'news'}/{chr(97 + i % 26)}{chr(97 + i // 26)}/x/") for i in range(400)]
    site += [(1000, "http://site.io/a/b"), (1001, "http://site.io/a/b/c/d/"), (1002, "http://site.io/" + "deep/" * 200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "page_id bigint, bad int")
    judged = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(
        spark.createDataFrame(site, "page_id bigint, url string"), (), labels).collect()}
    assert judged == {i: "block" if i < 1000 and i % 2 else "allow" for i, _ in site}


LONG = "This is a fairly long paragraph about how the harbour was rebuilt after the storm, with many details in it."
AROUND = "<nav><a href=1>Home</a> <a href=2>About</a></nav>{}<footer>All rights reserved</footer>"


@pytest.mark.parametrize("opening", ['article class="post category-social tag-promo"', 'div class="post category-notice"', 'div class="promo-layout"',
                                     "div", 'main id="has-sidebar"'])
def test_class_names_alone_do_not_empty_a_page(opening):
    page = AROUND.format(f"<{opening}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{opening.split()[0]}>")
    assert html_text.main_text(page) == f"Title {LONG} {LONG}"


def test_text_in_formulas_and_objects_stays():
    page = "<article><p>So <math><mi>x</mi><mo>+</mo><mn>1</mn></math> and <object data=a>a b</object> end.</p></article>"
    assert html_text.main_text(page) == "So x+1 and a b end."


def test_the_cut_corrects_blocks_by_their_neighbours():
    # Made-up page: a link on its own line and a badly named paragraph look like boilerplate.
    page = (f'<div><p>{LONG}</p><p>{LONG}</p><p><a href=x>See the map</a></p><p>{LONG}</p><p class="tags-intro">{LONG} Intro.</p><p>{LONG}</p></div>'
            f'<div class="comments"><div class="comment"><div class="content">{LONG} Nice!</div></div></div><div class="ad">Buy now. {LONG}</div>')
    costs = {text: cost for text, cost, _ in html_text.text_blocks(page)}
    assert costs["See the map"] > 0 and costs[f"{LONG} Intro."] > 0
    assert html_text.main_text(page) == f"{LONG} {LONG} See the map {LONG} {LONG} Intro. {LONG}"
