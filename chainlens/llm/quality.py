"""Quality rules for documents: repetition counts, and how much a text's words resemble trusted documents.

Single words and word pairs are hashed into BUCKETS buckets. Two multinomials
over the buckets, of trusted documents and of the whole corpus, give each text
the mean log-likelihood ratio of its words; a text below the threshold is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm import arrays
from chainlens.llm.tables import Workspace

BUCKETS = 1 << 16
SMOOTHING = 0.5
# A score is the sum of ratios over this many words more than the text has, so short texts need strong evidence.
EXTRA_WORDS = 20
# How much worse it is to reject a good document than to keep a bad one, when the threshold is set.
CARE = 20
# Scores this close are counted together first when the threshold is sought; there are at most some ten thousand such bins.
SCORE_BIN = 0.001

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACES = " \t\n\x0b\x0c\r"


def _buckets(flat: arrays.Flat) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, each word's text, buckets of words and pairs, each bucket's text)."""
    start, end, text = flat.words()
    word = flat.hashes(start, end)
    pair = arrays.mix(word[:-1] * np.uint64(3) + word[1:])[text[:-1] == text[1:]] if len(word) else word
    both = np.concatenate([word, pair]) % np.uint64(BUCKETS)
    return word, text, both.astype(np.int64), np.concatenate([text, text[:-1][text[:-1] == text[1:]]]) if len(word) else text


def _packed_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's buckets in rising order, as compressed steps from one to the next: about half as large as the compressed text."""
    for pdf in batches:
        texts = arrays.as_bytes(pdf["text"])
        for a, b in arrays.slices([len(t) for t in texts]):
            _, _, bucket, text = _buckets(arrays.Flat(texts[a:b]))
            placed = np.sort(text * BUCKETS + bucket)
            cuts = np.searchsorted(placed, np.arange(b - a + 1) * BUCKETS)
            placed = (placed % BUCKETS).astype(np.uint16)
            steps = [np.diff(placed[i:j], prepend=np.uint16(0)) for i, j in pairwise(cuts)]
            yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[a:b], "buckets": [zlib.compress(s.tobytes(), 1) for s in steps]})


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's counts by bucket: over all its texts and over the trusted ones, those of quality 1."""
    total, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for pdf in batches:
        packed, known = pdf["buckets"].to_numpy(), pdf["quality"].eq(1).to_numpy(bool)
        for a, b in arrays.slices([len(p) for p in packed]):
            each = [np.cumsum(np.frombuffer(zlib.decompress(p), np.uint16), dtype=np.uint16) for p in packed[a:b]]
            total += np.bincount(np.concatenate(each), minlength=BUCKETS)
            trusted = [e for e, k in zip(each, known[a:b], strict=True) if k]
            if trusted:
                good += np.bincount(np.concatenate(trusted), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": seen, "total": total[seen], "good": good[seen]})


def bucket_counts(texts: DataFrame, graded: DataFrame) -> DataFrame:
    """bucket, total and good: how often each bucket occurs in all texts and in those of quality 1, in parts to be added up.

    Texts stay where they are read; only their packed buckets meet the labels.
    """
    packed = texts.filter("doc_id is not null").mapInPandas(_packed_buckets, "doc_id bigint, buckets binary")
    # Merged at every size, so disk use grows in step with the texts and does not jump once the labels are too many to broadcast.
    labelled = packed.join(graded.hint("merge"), "doc_id", "left").select("buckets", "quality")

    def unlabelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counts(pdf.assign(quality=np.nan) for pdf in _packed_buckets(batches))

    # Documents without an id have no label; in the join they would all meet in one task.
    parts = "bucket int, total bigint, good bigint"
    return labelled.mapInPandas(_counts, parts).union(texts.filter("doc_id is null").mapInPandas(unlabelled, parts))


def _scores(bucket: np.ndarray, text: np.ndarray, ratio: np.ndarray, n_texts: int) -> np.ndarray:
    """The mean log-likelihood ratio of each text."""
    return np.bincount(text, ratio[bucket], minlength=n_texts) / (np.bincount(text, minlength=n_texts) + EXTRA_WORDS)


def _repeated_words(word: np.ndarray, text: np.ndarray, n_texts: int, width: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of `width` words found twice or more in it."""
    n = len(word) - width + 1
    if n <= 0:
        return np.zeros(n_texts, np.int64)
    rank = text[:n].astype(np.uint64)
    for i in range(width):
        rank = arrays.mix(rank * np.uint64(5) + word[i : i + n])
    at = np.flatnonzero(text[:n] == text[width - 1 :])
    _, back, count = np.unique(rank[at], return_inverse=True, return_counts=True)
    at = at[count[back] > 1]
    cover = np.zeros(len(word) + 1, np.int64)
    cover[at] += 1
    np.subtract.at(cover, at + width, 1)
    return np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=n_texts)


def measure(texts: list[str | None], ratio: np.ndarray) -> pd.DataFrame:
    """The counts of each text and its mean log-likelihood ratio (0 without words)."""
    encoded, out = arrays.as_bytes(texts), []
    for a, b in arrays.slices([len(t) for t in encoded]):
        flat = arrays.Flat(encoded[a:b])
        word, text, bucket, of = _buckets(flat)
        sums = lambda mask: np.add.reduceat(mask.astype(np.int64), flat.starts)
        out.append(
            pd.DataFrame(
                {
                    "n_words": np.bincount(text, minlength=b - a),
                    "word_chars": sums(((flat.bytes & 0xC0) != 0x80) & ~arrays.IS_SPACE[flat.bytes]),
                    "n_symbols": sums(_SYMBOL[flat.bytes]),
                    "n_dup_lines": [_repeated_lines(t) for t in texts[a:b]],
                    "n_repeat_words": _repeated_words(word, text, b - a),
                    "score": _scores(bucket, of, ratio, b - a),
                }
            )
        )
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def best_threshold(examples: DataFrame) -> float:
    """The score with the smallest weighted error rates when lower scores are rejected.

    `examples` has score and quality (1 good, 0 bad). Rejected good examples weigh CARE
    times as much as kept bad ones; without examples of both nothing is rejected.
    """
    cuts = examples.groupBy("score").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    cuts = cuts.withColumn("bin", F.floor(F.col("score") / SCORE_BIN))
    n_good, n_bad = cuts.agg(F.sum("good"), F.sum("bad")).first()
    if not n_good or not n_bad:
        return float("-inf")
    # Running sums over the few bins, then inside each bin.
    bins = cuts.groupBy("bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.max("score").alias("top"))
    earlier = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = bins.select("bin", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in ("good", "bad")], F.max("top").over(earlier).alias("top_before"))
    lower = Window.partitionBy("bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = lambda c: F.coalesce(F.sum(c).over(lower), F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))
    best = (
        cuts.join(before, "bin")
        .select("score", F.coalesce(F.max("score").over(lower), "top_before").alias("previous"), (CARE * below("good") / n_good + 1 - below("bad") / n_bad).alias("wrong"))
        .orderBy("wrong", "score").first()
    )
    return best.score if best.previous is None else (best.score + best.previous) / 2


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score, base_failed and kept.

    `docs` has doc_id (bigint) and text (string; null is without words);
    `labels` has doc_id and quality (1 good, 0 bad), for some documents. A text
    fails the base rules with fewer than 10 words, or if over 20 % of its words
    lie in repeated five-word windows; kept says that it passed them and that its
    score reaches the threshold. The score compares counts over all of `docs`
    with those of all trusted documents; the threshold
    is the one that best parts good and bad labelled documents, with care for the good ones. Without labels of
    both kinds only the base rules reject. Columns of these names are replaced.
    An empty table gives none.
    """
    spark = docs.sparkSession
    graded = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.select("doc_id", "text")
    counts = bucket_counts(texts, graded).groupBy("bucket").agg(F.sum("total"), F.sum("good")).collect()  # at most BUCKETS rows
    table = np.zeros((2, BUCKETS))
    for i, total, good in counts:
        table[:, i] = total, good
    share = (table + SMOOTHING) / (table.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    ratio = spark.sparkContext.broadcast(np.log(share[1] / share[0]))

    @F.pandas_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, score double")
    def measured(text: pd.Series) -> pd.DataFrame:
        return measure(list(text), ratio.value)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            encoded = arrays.as_bytes(pdf["text"])
            for a, b in arrays.slices([len(t) for t in encoded]):
                _, _, bucket, of = _buckets(arrays.Flat(encoded[a:b]))
                yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[a:b], "score": _scores(bucket, of, ratio.value, b - a)})

    # Scores meet the labels, not texts: these rows are narrow.
    known = texts.filter("doc_id is not null").mapInPandas(scores, "doc_id bigint, score double").groupBy("doc_id").agg(F.min("score").alias("score"))
    threshold = best_threshold(Workspace(spark, "quality").write(known.join(graded, "doc_id").select("score", "quality")))
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept")
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("row"), measured("text").alias("m"))
    return rows.select("row.*", "m.*", failed.alias("base_failed"), (~failed & (F.col("m.score") >= threshold)).alias("kept"))
