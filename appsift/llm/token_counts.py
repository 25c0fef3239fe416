"""Token counts of whole texts by byte-pair merging.

Counting needs no token identifiers: a text starts as its characters, the
best-ranked adjacent pair is merged again and again, and what is left is the
number of initial symbols less the number of merges.  Pairs wait in a heap and
symbols form a linked list, so a merge touches two neighbours only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.sources.tables import read_table

SPACE = "▁"
#: Counts of so many distinct words are remembered by each Python worker.
REMEMBERED = 1_000_000
MODEL = "piece_bpe_32k.model"


class PairMerger(dict):
    """Token count of a piece of text that no merge can leave; remembers short ones.

    ``model`` is a serialised SentencePiece BPE model.  Characters without a
    piece of their own count as their UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != pb.TrainerSpec.BPE or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only BPE models without text normalisation are supported")
        piece = pb.ModelProto.SentencePiece
        self.ranks = {p.piece: -p.score for p in proto.pieces if p.type == piece.NORMAL}
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.byte_fallback = proto.trainer_spec.byte_fallback
        inner = [p for p in self.ranks if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in inner):
            raise ValueError("the model has pieces that go on after a space")
        # No piece holds a line break among other characters, so none can be merged across one.
        alone = "" if any("\n" in p for p in inner) else "\n"
        self.cut = re.compile(f" *[^ {alone}]+| +|\n").findall

    def __missing__(self, unit: str) -> int:
        count = self.merge(unit.replace(" ", SPACE))
        if len(unit) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = count
        return count

    def merge(self, unit: str) -> int:
        ranks = self.ranks
        symbols = list(unit)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in ranks:
                heap.append((ranks[pair], i, pair))
        heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two was merged elsewhere meanwhile
            symbols[i], symbols[j] = pair, ""
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                joined = pair + symbols[k]
                if joined in ranks:
                    heappush(heap, (ranks[joined], i, joined))
            h = before[i]
            if h >= 0:
                joined = symbols[h] + pair
                if joined in ranks:
                    heappush(heap, (ranks[joined], h, joined))
        extra = 0
        if self.byte_fallback:
            extra = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
        return n - merges + extra

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.cut(self.prefix + text.replace(SPACE, " "))))


_mergers: dict[int, PairMerger] = {}


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether it has more than ``limit`` tokens.

    ``model_file`` is read where the job is started and sent to the executors.
    One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.  A null or
    empty text has none of either.  Other columns of ``docs`` are ignored.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(model.value)
        if key not in _mergers:  # kept by the worker process for its later tasks
            _mergers.clear()
            _mergers[key] = PairMerger(model.value)
        count = _mergers[key].count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of ``documents`` under the public 32,000-piece model in ``$TOKENIZER_DIR``."""
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
