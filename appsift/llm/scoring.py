"""Scoring documents by cross-entropy difference.

Two bigram models over one vocabulary, one of a target domain and one of
the whole corpus, give each word of a document a loss; the mean difference
says how much more the document resembles the target than the corpus does.
The corpus model is scaled to the target's size, so both are smoothed alike.

The models are exact counts, however many words and word pairs there are, and no task holds
them whole.  Every word goes once, with the word before it, to the tile of that word, where its
pairs are counted and scored at the same time.  The loss of a pair is a logarithm that depends on
the pair and its second word, less one that depends on its first word alone, so each
tile can work out its part.  Only sums for each document come back.  Frequent words, limited in number, are known to every task with their counts:
they travel as short numbers, and the pairs of those that would fill a tile are dealt over all tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.llm.text import STEP, WORD_BYTES, mix, slices, words
from appsift.sources.tables import read_table

#: Weight of the single-word model, in words.
SMOOTHING = 5.0
#: Stands before the first word of a text.
START = 0
TILE_WORDS = 2_000_000
#: Words that make up more than one in so many are frequent; there cannot be more of them than this.
FREQUENT = 50_000


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**31: all their lowest bytes first, then the next, so that empty ones take no room."""
    planes = np.ascontiguousarray(numbers, np.int32).view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).reshape(-1)


def _both(docs: DataFrame, target: DataFrame) -> DataFrame:
    """All texts; those of the target are there to be counted only."""
    return docs.select("doc_id", "text", F.lit(False).alias("target")).unionAll(
        target.select("doc_id", "text", F.lit(True).alias("target")))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``word``, its hash) occurs in the ``target`` and in the ``corpus``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours = batch["target"].to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                found = words(part, WORD_BYTES)
                mine = np.repeat(ours[part.first: part.first + len(part)], np.diff(found.rows))
                word, at = np.unique(found.hashes, return_inverse=True)
                n, n_target = np.bincount(at, minlength=len(word)), np.bincount(at[mine], minlength=len(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n_target), pa.array(n - n_target)], ["word", "target", "corpus"])

    found = texts.select("text", "target").mapInArrow(count, "word long, target long, corpus long")
    return found.groupBy("word").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))


def cross_entropy_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """How far each text is from the ``target`` texts, relative to ``docs`` as a whole.

    Returns ``doc_id, n_words, target_loss, corpus_loss`` (bits a word) and ``score``, the
    first loss less the second: the lower, the more like the target.  One row for each
    input row; texts without words, null ones included, have null losses and
    score.  With an empty target all words are equally likely in it.
    """
    texts = _both(docs, target)
    counts = written(word_counts(texts), "words")
    total = counts.agg(F.sum("target"), F.sum("corpus"), F.count("*")).first()
    totals, vocabulary = np.array([total[0] or 0, total[1] or 0]), total[2]
    factors = np.array([1.0, max(totals[0], 1) / max(totals[1], 1)])
    tiles = int(totals.sum()) // TILE_WORDS + 1
    frequent = counts.filter((F.col("target") + F.col("corpus")) * FREQUENT > int(totals.sum())).collect()
    frequent_words = np.array([r.word for r in frequent], np.int64).view(np.uint64)
    order = np.argsort(frequent_words)
    frequent_words = frequent_words[order]
    frequent_counts = np.array([(r.target, r.corpus) for r in frequent], np.int64).reshape(-1, 2)[order]
    spread_words = frequent_words[frequent_counts.sum(axis=1) > TILE_WORDS // 4]

    def known(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and their places among the frequent ones."""
        if not len(frequent_words):
            return np.zeros(len(word), bool), np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(frequent_words, word), len(frequent_words) - 1)
        return frequent_words[at] == word, at

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            ours = batch["target"].to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                found, number = words(part, WORD_BYTES), number + 1
                n_words, word = np.diff(found.rows), found.hashes
                some = n_words > 0
                row, before, last = np.repeat(np.arange(len(part)), n_words), np.roll(word, 1), np.zeros(len(word), bool)
                before[found.rows[:-1][some]] = START
                last[found.rows[1:][some] - 1] = True
                mine = ours[part.first: part.first + len(part)]
                # A text's place in the slice, whether it is of the target, and whether the word ends it.
                place = row * 4 + mine[row] * 2 + last
                tile = (np.where(np.isin(word, spread_words), mix(word + before * STEP), word) % np.uint64(tiles)).astype(np.int64)
                order = np.lexsort((word, tile))
                tile, word, before, place = tile[order], word[order], before[order], place[order]
                short, code = known(before)
                code = np.where(short, code + 1, 0)
                ends = np.searchsorted(tile, np.arange(tiles + 1))
                rows = []
                for t in np.flatnonzero(np.diff(ends)):
                    a, b = ends[t], ends[t + 1]
                    new = np.flatnonzero(np.append(True, word[a + 1: b] != word[a: b - 1]))
                    rows.append((t, word[a:b][new].tobytes(), _packed(np.diff(np.append(new, b - a))),
                                 _packed(code[a:b]), before[a:b][~short[a:b]].tobytes(), _packed(place[a:b])))
                # The texts themselves, which get back their sums at the end.
                ids = batch["doc_id"].slice(part.first, len(part)).filter(pa.array(~mine))
                rows.append((number % tiles, None, _packed(np.flatnonzero(~mine)), None, None, _packed(n_words[~mine])))
                columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows, strict=True))]
                own = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                ids = pa.concat_arrays([pa.nulls(len(rows) - 1, own.type), own])
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([number] * len(rows), pa.int64()), ids], ["tile", "words", "sizes", "codes", "before", "places", "part", "ids"])

    def score(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_null(table["words"]))
        table = table.filter(pc.is_valid(table["words"]))
        out = {"part": texts["part"].to_pylist(), "places": texts["sizes"].to_pylist(), "values": texts["places"].to_pylist()}
        ids = pa.concat_arrays(texts["ids"].chunks) if texts["ids"].num_chunks else pa.nulls(0, texts["ids"].type)
        if len(table):
            word = np.concatenate([np.repeat(np.frombuffer(w.as_buffer(), np.uint64), _unpacked(n))
                                   for w, n in zip(table["words"], table["sizes"], strict=True)])
            code = np.concatenate([_unpacked(c) for c in table["codes"]])
            before = np.empty(len(code), np.uint64)
            before[code > 0] = frequent_words[code[code > 0] - 1]
            before[code == 0] = np.frombuffer(b"".join(b.as_buffer() for b in table["before"]), np.uint64)
            places = [_unpacked(p) for p in table["places"]]
            ends = np.cumsum([0] + [len(p) for p in places])
            place = np.concatenate(places)
            mine = (place & 2) > 0

            def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                each, at = np.unique(keys, return_inverse=True)
                n = np.bincount(at)
                ours = np.bincount(at[mine], minlength=len(each))
                return each, at, np.stack([ours, n - ours], axis=1)

            each, at_word, own = counted(word)
            is_frequent, at = known(each)
            own[is_frequent] = frequent_counts[at[is_frequent]]  # the other tiles' too
            _, at_pair, pairs = counted(mix(word + before * STEP))
            bits = []
            for m in range(2):
                alone = (own[:, m] * factors[m] + 1) / (totals[m] * factors[m] + vocabulary)
                as_first = np.log2(own[:, m] * factors[m] + SMOOTHING)[at_word]
                alone = alone[at_word]
                both = np.where(before == START, alone, pairs[at_pair, m] * factors[m] + SMOOTHING * alone)
                bits.append(np.where(place & 1, 0, as_first) - np.log2(both))
            for i, part in enumerate(table["part"].to_pylist()):
                a, b = ends[i], ends[i + 1]
                scored = np.flatnonzero(~mine[a:b]) + a
                rows, at = np.unique(place[scored] >> 2, return_inverse=True)
                if len(rows):
                    out["part"].append(part)
                    out["places"].append(_packed(rows))
                    out["values"].append(np.stack([np.bincount(at, x[scored]) for x in bits]).astype(np.float32).tobytes())
        more = len(out["part"]) - len(ids)
        return pa.table({
            "part": pa.array(out["part"], pa.int64()), "places": pa.array(out["places"], pa.binary()),
            "values": pa.array(out["values"], pa.binary()), "ids": pa.concat_arrays([ids, pa.nulls(more, ids.type)])})

    def add(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_valid(table["ids"]))
        rows, n_words = _unpacked(texts["places"][0]), _unpacked(texts["values"][0])
        sums = np.zeros((2, int(rows[-1]) + 1 if len(rows) else 0))
        for places, values in zip(*(table.filter(pc.is_null(table["ids"]))[c] for c in ("places", "values")), strict=True):
            at = _unpacked(places)
            sums[:, at] += np.frombuffer(values.as_buffer(), np.float32).reshape(2, -1)
        none = n_words == 0
        mean = sums[:, rows] / np.maximum(n_words, 1)
        ids = texts["ids"][0].values
        return pa.table({"doc_id": ids, "n_words": pa.array(n_words.astype(np.int64)), "target_loss": pa.array(mean[0], mask=none),
                         "corpus_loss": pa.array(mean[1], mask=none), "score": pa.array(mean[0] - mean[1], mask=none)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = texts.mapInArrow(deal, "tile int, words binary, sizes binary, codes binary, before binary, places binary, "
                                   f"part long, ids array<{kind}>")
    scored = dealt.groupBy("tile").applyInArrow(score, f"part long, places binary, values binary, ids array<{kind}>")
    return scored.groupBy("part").applyInArrow(
        add, f"doc_id {kind}, n_words long, target_loss double, corpus_loss double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of ``documents`` against those labelled as of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    # Written, so that its size is known before the join: the few bytes of the identifiers travel to the texts, not the texts to them.
    good = written(read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id").distinct(), "target-ids")
    # Written, as the models are built in two passes.
    return cross_entropy_differences(docs, written(docs.select("doc_id", "text").join(good, "doc_id", "left_semi"), "target-texts"))
