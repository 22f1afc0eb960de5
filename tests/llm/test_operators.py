"""Each corpus operator against a brute-force version, a round trip or hand-made rows.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
import tracemalloc
import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.llm import (
    arrays,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    token_files,
)
from chainlens.llm.components import connected_components
from chainlens.llm.tables import Workspace
from chainlens.sources.storage import new_run_dir

WORDS = "the of and thing red stone river under glass seven light moving paper silent Ärger café".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(50)}" for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, nulls, empty and long texts, repeated rows and a repeated id."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    line = "This line of more than forty characters is in many documents."
    rows = [(i, f"{prose(i + 10, 40)}\n {line.upper() if i % 2 else line} \n{prose(i + 90, 3)}") for i in range(6)]
    rows += [(20, base), (21, base), (22, near), (23, base + " " + prose(5, 60)), (None, base), (None, None)]
    return [*rows, (24, ""), (25, None), (26, "one"), (27, "one"), (20, base), (28, " \n\t "), (20, prose(77, 30)), (29, prose(6, 9000))]


def test_shingles_are_the_sets_of_word_runs():
    texts = [t.encode() for t in ("", "a", "a b a b a", " a\tb\nc ", "é ü é ü")]
    for n in (1, 2, 5):
        _, offsets = arrays.shingles(texts, n)
        for text, size in zip(texts, np.diff(offsets), strict=True):
            words = text.split()
            runs = {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}
            assert size == len(runs)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 50)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), Workspace(spark, "test")).collect())
    assert got == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(40, 51), 40), 7: 7}


def brute_groups(rows, n):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))})
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [d for (d, _), r, s in zip(rows, root, sets, strict=True) if r == root[i] and s and d is not None]
        out.append((doc, len(sets[i]), (min(ids, default=None) if sets[i] else doc)))
    return sorted(out, key=str)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(table, words):
    rows = odd_rows()
    got = near_duplicates.near_duplicate_groups(table(rows), words).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_groups(rows, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_duplicates.remove_near_duplicates(table([(i, "x" + t, 5) for i, t in ((1, prose(3, 50)), (2, prose(3, 50)))], "doc_id bigint, text string, node int"))
    assert [(r.doc_id, r.node) for r in kept.collect()] == [(1, 5)]


def test_one_row_of_each_group_stays_also_without_ids(table):
    rows = [(None, prose(1, 50)), (None, prose(1, 50)), (None, prose(1, 50) + " more"), (4, prose(2, 50)), (4, prose(2, 50)), (None, prose(2, 50))]
    rows += [(5, prose(3, 50)), (5, prose(3, 50) + " more"), (6, None), (6, None), (7, prose(4, 50))]
    kept = near_duplicates.remove_near_duplicates(table([(*r, "x") for r in rows], "doc_id bigint, text string, copies string"))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 5, 6, 6, 7, None]


def test_collisions_join_what_any_pair_above_the_threshold_joins():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 256, (1, 100), dtype=np.uint8).repeat(60, axis=0)
    for i in range(60):  # a chain of neighbours that differ more and more
        rows[i:, rng.choice(100, 12 if i % 9 else 60, replace=False)] = rng.integers(0, 256)
    rows = rows[rng.permutation(60)]
    close = [(i, j) for i in range(60) for j in range(i) if (rows[i] == rows[j]).sum() >= 60]
    pairs = near_duplicates._forest(rows, 60)
    assert set(pairs) <= set(close) and len(pairs) < 60

    def roots(edges):
        root = list(range(60))
        for _ in root:
            for i, j in edges:
                root[i] = root[j] = min(root[i], root[j])
        return root

    assert roots(pairs) == roots(close) and len(set(roots(close))) > 1


def test_large_families_are_compared_in_blocks(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(1, 100).split()
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :])) for i in range(20)]
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(table(rows)).collect()} == {0}


def test_shared_lines_match_brute_force(table):
    rows = odd_rows()
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    held = {}
    for doc, text in rows:
        for x in (text or "").split("\n"):
            if len(key(x)) >= 40:
                held.setdefault(key(x), set()).add(-1 if doc is None else doc)
    last = {k: max(v) for k, v in held.items() if len(v) >= 5}
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        rest = [x for x in lines if last.get(key(x), doc) == doc]
        expected.append((doc, "\n".join(rest), len(lines), len(lines) - len(rest)))
    got = line_dedup.drop_repeated_lines(table(rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert sum(e[3] for e in expected) >= 5


def test_line_filters_take_a_bit_for_each_place():
    lines = [f"line {i} of a text that is long enough to count" for i in range(2_000)]
    batches = [pd.DataFrame({"text": lines[:1_500]}), pd.DataFrame({"text": lines[1_000:]})]
    tracemalloc.start()
    try:
        parts = pd.concat(line_dedup._seen(40)(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    once, twice = np.zeros(line_dedup.FILTER_BITS, bool), np.zeros(line_dedup.FILTER_BITS, bool)
    for part, a, b in parts.itertuples(index=False):
        at = slice(part * line_dedup._PART_BITS, (part + 1) * line_dedup._PART_BITS)
        once[at], twice[at] = np.unpackbits(np.frombuffer(a, np.uint8)), np.unpackbits(np.frombuffer(b, np.uint8))
    count = np.zeros(line_dedup.FILTER_BITS, np.int64)
    np.add.at(count, line_dedup._bits([k for pdf in batches for t in pdf["text"] for k in line_dedup.line_keys(t, 40)]).ravel(), 1)
    assert (once == (count > 0)).all() and (twice == (count > 1)).all()
    assert peak < 50_000_000


def test_repeated_passages_match_brute_force(table):
    rows = [r for r in odd_rows() if r[0] != 20] + [(20, prose(1, 120)), (3000, "ab" * 300)]
    seen, expected = {}, []
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (doc, i)) != (doc, i):
                gone[i : i + 100] = 1
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        expected.append((doc, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[gone[:-1] == 0])))
    got = [(*r[:4], bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(table(rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(table):
    rows = [*odd_rows(), (30, "a  b\n c   d 'tis don't, x'")]
    got = packing.pack_documents(table(rows), tokenizer("word_bpe_49k.json"), capacity=256).toPandas()
    expected = []
    for _, text in rows:
        ids = np.array([*library_ids("word_bpe_49k.json", text), 1], "<u4")
        expected += [(i // 256, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)]
    assert sorted(zip(got.piece, got.start, got.length, got.ids_crc32, strict=True)) == sorted(expected)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256
    assert got.sequence_id.nunique() <= got.length.sum() / 256 + 2


def test_packing_keeps_the_order_of_the_input(spark, table, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    folder = new_run_dir(spark, "test-packing-order")
    rows = [(i, prose(i, 60 if i % 2 else 5 + i % 7)) for i in range(200)]
    # Later files are larger, so that Spark reads them first.
    for start, end in ((0, 30), (30, 80), (80, 200)):
        table(rows[start:end]).coalesce(1).write.parquet(f"{folder}/docs/from={start:03d}")
    docs = spark.read.parquet(f"{folder}/docs")
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=512).toPandas()
    assert sorted(got.doc_id) == list(range(200))
    assert (got.sequence_id // 2**32 == got.doc_id // 50).all()
    sequences = [s.sort_values("offset") for _, s in got.groupby("sequence_id")]
    assert all(s.doc_id.is_monotonic_increasing for s in sequences)
    longest = [s.doc_id.iloc[s.length.argmax()] for s in sequences]
    assert longest == sorted(longest)
    joined = packing.pack_documents(docs.join(docs.select("doc_id"), "doc_id"), tokenizer("word_bpe_49k.json"))
    assert joined.count() == 200


def test_local_search_empties_bins():
    sizes = [6, 4, 4, 3, 3]
    bins = packing.improve([[0, 3], [1, 2], [4]], sizes, 10)
    assert sorted(sum(sizes[i] for i in b) for b in bins) == [10, 10]
    assert packing.improve([[0], [1]], [6, 6], 10) == [[0], [1]]


def test_local_search_tries_every_bin():
    # No two or three of these sizes fill a bin, so best fit leaves room in nearly every one.
    rng = np.random.default_rng(5)
    sizes = rng.integers(900, 1900, 2000).tolist()
    start = packing.best_fit(sizes, 4096)
    bins = packing.improve(start, sizes, 4096)
    assert sorted(i for b in bins for i in b) == list(range(2000)) and max(sum(sizes[i] for i in b) for b in bins) <= 4096
    assert packing.fewest_bins(sizes, 4096) <= len(bins) <= 0.98 * len(start)
    assert packing.fewest_bins([6, 6, 7, 5, 5, 3], 10) == 4


def test_token_files_round_trip(spark, table):
    rows = [*odd_rows(), (-5, "first  !"), (31, "a\n b <|x|> !!")]
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(table(rows), folder, tokenizer("byte_bpe_50k.json"))
    back = token_files.read_tokens(spark, folder, table(rows)).collect()
    expected = [(d, np.array([*library_ids("byte_bpe_50k.json", t), 0], "<u4").tobytes()) for d, t in rows]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in back), key=str) == sorted(expected, key=str)
    back.sort(key=lambda r: r.start)
    assert all(a.start + a.n_tokens == b.start for a, b in pairwise(back)) and back[0].start == 0
    ids = [r.doc_id for r in back if r.doc_id is not None]
    assert ids == sorted(ids)
    assert token_files.read_tokens(spark, folder, table([(999, None)])).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(token_files.slots(token_files.perfect_hash(keys), keys)) == list(range(len(keys)))


@pytest.mark.parametrize("weights", [[5, 3, 1, 1], [1] * 7, [100, 1, 1, 1.5, 33]])
def test_schedule_stays_within_one_block(weights):
    quota = mixing.quotas(weights, 1000)
    done = np.zeros(len(quota))
    for slot, (i, _) in enumerate(mixing.schedule(quota), 1):
        done[i] += 1
        assert (abs(done - np.array(quota) * slot / 1000) < 1).all()
    assert done.tolist() == quota


def test_mixing_keeps_rows_and_weights(spark, table):
    rows = [(i, "x" * 4000, "a" if i % 4 else None, 1) for i in range(400)] + [(1, None, "b", 2), (1, None, "b", 2)]
    docs = table(rows, "doc_id bigint, text string, source string, slot int")
    got = [tuple(r) for r in mixing.mix_sources(docs, {"a": 1.0, None: 1.0}).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)
    first = [r[2] for r in got if r[2] != "b"][:160]
    assert abs(first.count("a") - 80) <= 4


def test_quality_counts_and_verdicts(table):
    good = [(i, " ".join(np.random.default_rng(i).choice(WORDS, 60))) for i in range(40)]
    bad = [(100 + i, t.replace(" ", "%% ")) for i, t in good]
    odd = [(200, None), (201, ""), (202, "a b c d e " * 9), (None, good[0][1]), (203, "x y\nx y\n\nz #"), (1, good[1][1])]
    labels = table([*[(i, 1) for i, _ in good[:20]], *[(100 + i, 0) for i in range(20)], (None, 1), (7, None)], "doc_id bigint, quality int")
    got = quality.quality_rules(table(good + bad + odd), labels).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in bad) and kept[None]
    rows = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got}
    assert rows[200] == rows[201] == (0, 0, 0, 0, 0)
    assert rows[202] == (45, 45, 0, 0, 45) and rows[203] == (6, 6, 1, 1, 0)
    assert all(r.kept != (r.n_words < 10) for r in got if r.doc_id in (200, 201, 203, 5))


def test_every_labelled_document_is_trusted(spark):
    # Made-up texts: 4,000 of 24,000 good documents, the last by the hash of their ids, have words of their own.
    ids = [r.id for r in spark.range(24_000).orderBy(F.xxhash64("id")).collect()]
    words = ["".join(c) for c in zip("abcdefghijkl", "mnopqrstuvwx", strict=True)]
    text = lambda prefix: " ".join(prefix + w for w in words)
    rows = [(i, text("x" if n < 20_000 else "y")) for n, i in enumerate(ids)] + [(30_000 + i, text("z")) for i in range(100)]
    docs = spark.createDataFrame(pd.DataFrame(rows, columns=["doc_id", "text"]))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 30_000, 1).otherwise(0).alias("quality"))
    kept = quality.quality_rules(docs, labels).groupBy(F.substring("text", 1, 1)).agg(F.count_if("kept")).collect()
    assert dict(kept) == {"x": 20_000, "y": 4_000, "z": 0}


def test_trusted_words_are_counted_without_shuffling_texts(spark, table):
    # Made-up texts, some without an id or words, one id twice; labels are few enough to be broadcast.
    rows = [(i, prose(i, 50)) for i in range(30)] + [(None, prose(40, 50)), (3, prose(41, 5)), (50, None), (51, " "), (52, prose(42, 70_000))]
    graded = table([*[(i, int(i < 10)) for i in range(20)], (52, 1)], "doc_id bigint, quality int")
    counts = quality.bucket_counts(table(rows), graded)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    for line, below in pairwise(plan.splitlines()):
        assert "Exchange" not in line or "MapInPandas" in below or "text#" not in below
    want = np.zeros((2, quality.BUCKETS), np.int64)
    for doc, text in rows:
        bucket = quality._buckets(arrays.Flat(arrays.as_bytes([text])))[2]
        np.add.at(want[0], bucket, 1)
        if doc is not None and (doc < 10 or doc == 52):
            np.add.at(want[1], bucket, 1)
    got = np.zeros_like(want)
    for r in counts.collect():
        got[:, r.bucket] += r.total, r.good
    assert (got == want).all()


def test_quality_threshold_has_the_least_weighted_error(spark):
    rng = np.random.default_rng(4)
    good, bad = np.round(rng.normal(0.01, 0.01, 300), 4), np.round(rng.normal(-0.01, 0.01, 200), 4)
    examples = pd.DataFrame({"score": [*good, *bad], "quality": [1] * 300 + [0] * 200})
    cuts = np.unique(examples.score)
    wrong = [quality.CARE * (good < c).mean() + (bad >= c).mean() for c in cuts]
    best = int(np.argmin(np.round(wrong, 9)))
    assert quality.best_threshold(spark.createDataFrame(examples)) == pytest.approx((cuts[best] + cuts[best - 1]) / 2)
    assert quality.best_threshold(spark.createDataFrame(examples[:300])) == float("-inf")


@pytest.mark.parametrize("crowded", [20_000, 400])
def test_neighbours_recall_and_odd_vectors(spark, monkeypatch, crowded):
    monkeypatch.setattr(neighbours, "CROWDED", crowded)
    if crowded == 400:  # the first tree has few leaves, and they are divided
        monkeypatch.setattr(neighbours, "SAMPLE", 600)
        monkeypatch.setattr(neighbours, "LEAF_PART", 300)
        monkeypatch.setattr(neighbours, "LEAF", 200)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8)) * 4
    rows = [(i, (centres[i % 20] + rng.normal(size=8)).tolist()) for i in range(3000)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0, None] * 4), (None, [1.0] * 8), (5004, [1.0]), (3, rows[3][1])]
    same = [(6000 + i, [9.0] * 8) for i in range(500)]
    vectors = spark.createDataFrame(rows + odd + same, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).toPandas()
    ids, points = np.array([r[0] for r in rows + same]), np.array([r[1] for r in rows + same])
    hits = 0
    queries = [i for i in ids if i % 100 == 0]
    for q in queries:
        distance = np.sqrt(((points - points[ids == q][0]) ** 2).sum(axis=1))
        distance[ids == q] = np.inf
        found = got[got.query_id == q].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11)) and found.score.is_monotonic_increasing
        hits += len(set(ids[np.lexsort((ids, distance))[:10]]) & set(found.vec_id))
    assert hits >= 0.9 * 10 * len(queries)
    assert got[got.query_id == 6000].sort_values("rank").vec_id.tolist() == list(range(6001, 6011))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies on this page to remember what you like to read.</div>
<article><h1>Head &amp; line</h1><p>First <b>bold</b>er  text<br>goes &lt;on&gt;<p>Second.<script>if (a < b) "</p>"</script>
<aside>Also read this long and interesting text about other things.</aside><ul><li>point<li>next</ul>
<div id="comments"><p>Nice article, thank you for all the work you put into it!</p></div></article><footer>&copy; us"""


def test_main_text_of_a_page(table):
    plain = "<body><ul><li><a>Home</a><li><a>News</a></ul><p>" + "word " * 30 + "<p>" + "more " * 40
    pages = table([(1, PAGE), (2, None), (3, ""), (4, "<nav>a</nav>"), (5, plain)], "page_id int, html string")
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Head & line First bolder text goes <on> Second. point next", 2: "", 3: "", 4: "", 5: ("word " * 30 + "more " * 40).strip()}


def test_layout_words_around_an_article_keep_its_text(table):
    article = '<article class="post social"><p>The text of the page.</p><div class="comments"><article>Nice!</article></div></article>'
    teasers = '<div class="related"><article>Read on.</article></div>'
    pages = [
        f'<body class="no-sidebar">{article}',
        f'<div class="content with-sidebar">{article}{teasers}</div><div class="sidebar">Links</div>',
        f'<main class="has-banner"><div class="search-page">{article}</div></main>',
        '<body class="no-sidebar"><main>The text of the page.<div id="comments"><article>Nice!</article></div></main>',
    ]
    got = main_text.extract_main_text(table(list(enumerate(pages)), "page_id int, html string")).collect()
    assert [r.main_text for r in got] == ["The text of the page."] * 4


def test_links_and_neighbours_decide_inside_an_article(table):
    long = ["word " * 49 + f"end{i}." for i in range(3)]
    links = "<ul>" + "".join(f"<li><a href=x>Another story {i}</a></li>" for i in range(4)) + "</ul>"
    page = (
        f"<nav><a>Home</a></nav><article><h1><a>Title</a></h1><p>Short.</p><p>{long[0]}</p>{links}<p>{long[1]}</p>"
        f'<div class="notice">{long[2]}</div><p>{long[0]}</p><div class="notice">We have moved.</div><p>So.</p>{links}</article>'
    )
    (got,) = main_text.extract_main_text(table([(1, page)], "page_id int, html string")).collect()
    assert got.main_text == " ".join(["Title Short.", *long, long[0], "So."])


SENTENCE = "These words are long enough to be a text of their own, and nothing else on the page is."


def test_ordinary_markup_keeps_the_articles_text(table):
    bodies = [
        "<form id=all><article><p>{}</p></article><div>Imprint</div></form>",
        "<form id=all><p>{}</p><footer>Imprint</footer></form>",
        '<article><svg class="i"/><p>{}</p><svg><text>Logo</text></svg></article>',
        '<article><p title="a hidden gem > others">{}</p><p hidden>Gone</p><p style="display : none">Gone</p></article>',
        '<article><section id="comments-in-code"><p>{}</p></section><section id="comments"><p>Nice!</p></section></article>',
        "<article><p title=it's>{}</p></article><div>That's the imprint</div>",
        "<article><p>{}</p><form><p>Your name and address for our letters, please.</p></form></article>",
    ]
    pages = [f"<nav><a>Home</a></nav>{b.format(SENTENCE)}" for b in bodies]
    got = main_text.extract_main_text(table(list(enumerate(pages)), "page_id int, html string")).collect()
    assert [r.main_text for r in got] == [SENTENCE] * len(pages)
    titles = '<article><h2 id="related-work">Related</h2><p>{0}</p><h2 id="search-engines">Search</h2><p>{0}</p></article>'.format(SENTENCE)
    (got,) = main_text.extract_main_text(table([(1, titles)], "page_id int, html string")).collect()
    assert got.main_text == f"Related {SENTENCE} Search {SENTENCE}"


def test_broken_pages_and_endless_words_take_time_by_their_length():
    began = time.process_time()
    for part in ("<a ", '<a "', '<a =">" ', "<! ", "<svg ", "</p>", "<div>x", "<form>x"):
        main_text.blocks(part * (2_000_000 // len(part)))
    main_text.blocks("<div>" * 100_000 + "</p>" * 100_000 + "</div>" * 100_000)
    for text in ("a" * 5_000_000, " " * 5_000_000, "secret=abcdefgh " * 100_000 + "word-" * 100_000):
        list(secret_scan._candidates(text, secret_scan.known_secrets(text)))
        list(secret_scan._decoys(text))
    assert time.process_time() - began < 90  # hours, if any of these took time by the square of its length


def test_keys_of_letters_alone_are_found(table):
    rng = np.random.default_rng(6)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
    keys = ["".join(rng.choice(letters, 40)) for _ in range(60)]  # invented
    names = ["internationalisationofthings", "thisIsTheNameOfAFunction", "international-conference-on-rivers-and-other-moving-waters"]
    rows = [(i, f"{' '.join(rng.choice(WORDS, 80))} {k} {names[i % 3]} end") for i, k in enumerate(keys)]
    found = secret_scan.find_secrets(table(rows)).collect()
    spans = [r.text[s.start : s.end] for r in found for s in r.secrets]
    assert len(set(spans) & set(keys)) > 50 and not set(spans) & set(names)


def test_secrets_of_odd_texts(table):
    rng = np.random.default_rng(4)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    keys = ["".join(rng.choice(letters, 48)) for _ in range(60)]  # invented
    rows = [(i, f"{prose(i, 80)} {k} end") for i, k in enumerate(keys)]
    rows += [(100, None), (101, ""), (102, "é API_KEY = 'abcdef1' token:abc AKIA" + "Z" * 16 + " " + "0a" * 12)]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(table(rows)).collect()}
    assert got[100] == got[101] == []
    assert got[102] == [("assign", 2, 20), ("access", 32, 52), ("hex", 53, 77)]
    found = sum(("random", rows[i][1].index(k), rows[i][1].index(k) + 48) in got[i] for i, k in enumerate(keys) if re.search("[0-9]", k))
    assert found >= 50


def test_long_names_are_no_secrets(table):
    rng = np.random.default_rng(5)
    words = np.array("photo summer holidays family garden report meeting winter picture school project travel kitchen music".split())
    names = ["photo2021summerholidaysfamily"] * 30  # one that recurs, and many that differ
    names += [f"{rng.choice(words)}{rng.integers(1990, 2030)}{''.join(rng.choice(words, 3))}" for _ in range(100)]
    opening = "the same opening words stand in every one of these files " * 40
    rows = [(i, f"{opening}{' '.join(rng.choice(words, 60))} {name} end") for i, name in enumerate(names)]
    assert sum(secret_scan.randomness(name) > 0.001 for name in names) > 60
    assert not any(r.secrets for r in secret_scan.find_secrets(table(rows)).collect())


def test_empty_tables(spark, table):
    docs = table([], "doc_id bigint, text string, source string")
    labels = table([], "doc_id bigint, quality int")
    vectors = table([], "vec_id bigint, embedding array<double>")
    folder = new_run_dir(spark, "test-empty")
    token_files.write_token_files(docs, folder, tokenizer("byte_bpe_50k.json"))
    for result in (
        near_duplicates.near_duplicate_groups(docs), line_dedup.drop_repeated_lines(docs), repeated_passages.remove_repeated_passages(docs),
        packing.pack_documents(docs, tokenizer("word_bpe_49k.json")), token_files.read_tokens(spark, folder, docs), mixing.mix_sources(docs),
        quality.quality_rules(docs, labels), neighbours.nearest_neighbours(vectors, vectors), secret_scan.find_secrets(docs),
    ):
        assert result.count() == 0
