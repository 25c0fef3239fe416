"""Language identification by averaged hashed subword embeddings.

A text's overlapping three- and four-byte subwords are hashed into a fixed
table of small vectors; their average goes through a linear softmax layer.
Both are trained by stochastic gradient descent on a bounded sample of
labelled documents.  For prediction the two layers fold into one table of
class scores, so a text costs one look-up for each subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appsift.llm.text import LOWER, SLICE_BYTES, WORD_BYTES, Slice, slices
from appsift.sources.tables import read_table

SLOTS = 1 << 16
DIMENSIONS = 16
SUBWORDS = (3, 4)
#: The bound of the training sample: documents for each language, and characters of each.
SAMPLE_DOCUMENTS = 250
SAMPLE_CHARACTERS = 5_000
UNDETERMINED = "und"

#: Lower-cased letters; every other ASCII byte is a space.
LETTERS = np.where(WORD_BYTES & ~np.isin(np.arange(256), np.arange(48, 58)), LOWER, 32).astype(np.uint32)


def subwords(part: Slice) -> Iterator[np.ndarray]:
    """For each size, the slot of the subword that starts at each byte; 0 where it would leave its text."""
    letters = LETTERS[part.data]
    for size in SUBWORDS:
        code = np.zeros(len(letters), np.uint32)
        for j in range(min(size, len(letters))):
            code[: len(letters) - j] += letters[j:] * np.uint32(pow(2654435761, j + 1, 1 << 32))
        slots = (code ^ (code >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(16)
        for j in range(1, size):
            slots[np.maximum(part.offsets[1:] - j, 0)[part.offsets[1:] > 0]] = 0
        yield slots


@dataclass
class Model:
    """``scores[slot]`` are the class scores of a subword; slot 0 has none."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, part: Slice) -> np.ndarray:
        """Probabilities of each text's languages."""
        total = np.zeros((len(part), len(self.languages)), np.float64)
        sizes = np.diff(part.offsets)
        some = np.flatnonzero(sizes)
        if len(some):
            for slots in subwords(part):
                for k in range(len(self.languages)):
                    total[some, k] += np.add.reduceat(self.scores[k][slots], part.offsets[some])
        logits = (total / np.maximum(sizes * len(SUBWORDS), 1)[:, None] + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 2.0, seed: int = 7) -> Model:
    """Fit the embeddings and the softmax layer; a fifth of the texts calibrates scores and rejection."""
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    order = np.random.default_rng(seed).permutation(len(texts))
    held = order[: len(order) // 5] if len(order) >= 10 * len(languages) else order
    rng, bags = np.random.default_rng(seed), []
    for text in texts:
        (part,) = slices(pa.array([text]), limit=SLICE_BYTES)
        slots, counts = np.unique(np.concatenate(list(subwords(part))), return_counts=True)
        bags.append((slots, (counts / max(counts.sum(), 1)).astype(np.float32)))
    table = rng.uniform(-1, 1, (SLOTS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    fitted = np.setdiff1d(order, held) if len(held) < len(order) else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            slots, shares = bags[i]
            hidden = shares @ table[slots]
            odds = np.exp((z := hidden @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[truth[i]] -= 1
            table[slots] -= step * np.outer(shares, layer @ error) * 10
            layer -= step * np.outer(hidden, error)
            bias -= 0.01 * step * error
    table[0] = 0
    model = Model(languages, np.ascontiguousarray((table @ layer).T), bias)
    (part,) = slices(pa.array(["".join(texts[i]) for i in held]), limit=1 << 62)
    loss = {}
    for temperature in (0.03, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0):
        model.temperature = temperature
        p = model.predict(part)
        loss[temperature] = -np.log(np.maximum(p[np.arange(len(held)), truth[held]], 1e-6)).mean()
    model.temperature = min(loss, key=loss.get)
    p = model.predict(part)
    right = p.max(1)[p.argmax(1) == truth[held]]
    model.least_score = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return model


def sample(labelled: DataFrame) -> list:
    """Up to ``SAMPLE_DOCUMENTS`` rows of each language, picked by a hash of the identifier."""
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = some.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= SAMPLE_DOCUMENTS)
    picked = [row.doc_id for row in ids.select("doc_id").distinct().collect()]
    rows = some.filter(F.col("doc_id").isin(picked)).select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    return rows.distinct().orderBy("doc_id", "lang", "text").collect()


def languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every whole text, learned from the labelled rows that are not ``held_out``.

    Returns ``doc_id, held_out, lang_pred, score, accepted``, one row per input
    row.  ``lang_pred`` is ``und`` with score 0 for a null text, for one without
    a letter, and when no row is labelled.  ``accepted`` is false for scores lower than
    99 % of the right predictions on the calibration texts have.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows = sample(docs.filter(~F.col("held_out")))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not rows:
        return docs.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(train([r.text for r in rows], [r.lang for r in rows]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(names))), *(model.predict(part) for part in slices(batch["text"]))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["letters"], pa.array(names[found.argmax(1)], pa.string()), pa.array(found.max(1) if len(found) else [], pa.float64()),
                 pa.array(found.max(1) >= model.least_score if len(found) else [], pa.bool_())],
                ["doc_id", "held_out", "letters", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", "held_out", letters.alias("letters")).mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, letters boolean, lang_pred string, score double, accepted boolean")
    return found.select(
        "doc_id", "held_out", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), (F.col("letters") & F.col("accepted")).alias("accepted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of ``documents``; a third of them, by checksum, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return languages(read_table(spark, tables_dir, "documents"), held_out)
