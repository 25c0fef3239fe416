"""Finding and removing personal data, and the words that give it away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form.  Words may disclose them too: a word that nearly always stands
next to an identifier tells that one is, or was, there.  Over the whole corpus
each word's pointwise mutual information with "an identifier is near" is
compared with the information content of that event; words above a share of it
are generalised, and those near the full amount are removed.

A word's distinct contexts are counted, near identifiers and in all, not its
occurrences, so text that is copied many times counts as one copy on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.llm.text import STEP, WORD_BYTES, Words, mix, slices, words
from appsift.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an identifier that count as near.
NEAR = 3
#: Distinct identifiers that a revealing word must have been near to.
LEAST_IDENTIFIERS = 20
#: Shares of the disclosed information from which words are generalised, and removed.
GENERALISED, REMOVED = 0.8, 0.95
#: Words on either side that make up a word's context: enough to hold a near identifier too.
CONTEXT = 8
#: Share of the texts in which common words are told first.
SAMPLE = 1 / 16
SPANS = "array<struct<kind: string, start: long, end: long>>"

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every identifier, in the order of start and then ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _contexts(found: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the words around, and with, each of the words ``at``."""
    row = np.searchsorted(found.rows, at, "right")
    first, end = found.rows[row - 1], found.rows[row]
    total = np.zeros(len(at), np.uint64)
    for i in range(2 * CONTEXT + 1):
        place = at + i - CONTEXT
        inside = (place >= first) & (place < end)
        total += np.where(inside, found.hashes[np.where(inside, place, 0)], np.uint64(0)) * STEP ** np.uint64(i)
    return mix(total).view(np.int64)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word near an identifier, with its context; and one with the number of all words."""
    for batch in batches:
        word, context, value, total = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
        for part in slices(batch["text"]):
            found = words(part, WORD_BYTES)
            total += len(found.hashes)
            for row, text in enumerate(batch["text"].slice(part.first, len(part)).to_pylist()):
                for start, _, end in identifiers(text or ""):
                    a = int(part.offsets[row]) + len(text[:start].encode())
                    b = a + len(text[start:end].encode())
                    first, last = np.searchsorted(found.ends, a, "right"), np.searchsorted(found.starts, b)
                    near = np.r_[max(first - NEAR, found.rows[row]): first, last: min(last + NEAR, found.rows[row + 1])].astype(np.int64)
                    if len(near):
                        word.append(found.hashes[near].view(np.int64))
                        context.append(_contexts(found, near))
                        value.extend([text[start:end]] * len(near))
        n = len(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*np.concatenate(word).tolist(), None], pa.int64()), pa.array([*np.concatenate(context).tolist(), None], pa.int64()),
             pa.array([*value, None], pa.string()), pa.array([0] * n + [total], pa.int64())], ["word", "context", "identifier", "n_words"])


def _n_contexts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many distinct contexts each of the ``wanted`` words (sorted) occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = words(part, WORD_BYTES)
                at = np.flatnonzero(np.isin(found.hashes.view(np.int64), shared.value))
                yield pa.RecordBatch.from_arrays([pa.array(found.hashes[at].view(np.int64)), pa.array(_contexts(found, at))], ["word", "context"])

    found = texts.mapInArrow(occurrences, "word long, context long").distinct().groupBy("word").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(len(wanted), np.int64)
    counts[np.searchsorted(wanted, found["word"].to_numpy())] = found["n"].to_numpy()
    return counts


def revealing_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words to generalise and of those to remove, from the whole corpus."""
    texts = docs.select("text")
    near = written(texts.mapInArrow(_neighbours, "word long, context long, identifier string, n_words long"), "personal-data")
    total = near.agg(F.sum("n_words").alias("words"), F.count("word").alias("near")).first()
    often = near.filter("word is not null").groupBy("word").agg(F.countDistinct("identifier").alias("identifiers"), F.countDistinct("context").alias("n"))
    often = often.filter(F.col("identifiers") >= LEAST_IDENTIFIERS).select("word", "n").orderBy("word").toArrow()
    word, n = often["word"].to_numpy(), often["n"].to_numpy()
    if not len(word):
        return word, word
    p_near = total.near / total.words

    def share(contexts: np.ndarray) -> np.ndarray:
        return np.log2(n / np.maximum(contexts, n) / p_near) / -np.log2(min(p_near, 0.999))

    # A part of the texts has no more contexts than all of them: words that are too common there
    # already cannot be revealing, and only the others are counted in full.
    possible = share(_n_contexts(texts.sample(SAMPLE, seed=1), word)) >= GENERALISED
    word, n = word[possible], n[possible]
    if not len(word):
        return word, word
    shares = share(_n_contexts(texts, word))
    return word[(shares >= GENERALISED) & (shares < REMOVED)], word[shares >= REMOVED]


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's spans of personal data, and its text without them.

    Returns the columns of ``docs`` but ``text``, and ``spans`` (kind, start and exclusive end in characters, in
    order) and ``clean_text``, where ``<email>`` and the like stand for identifiers,
    ``<term>`` for generalised words, and nothing for removed ones.  One row for each input
    row; null and empty texts have no spans and stay as they are.
    """
    general, removed = revealing_words(docs)
    shared = docs.sparkSession.sparkContext.broadcast((np.sort(np.concatenate([general, removed])), np.sort(removed)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, removed = shared.value
        for batch in batches:
            spans, clean = [], []
            for part in slices(batch["text"]):
                if len(terms):
                    found = words(part, WORD_BYTES)
                    hashes = found.hashes.view(np.int64)
                    told = np.flatnonzero(np.isin(hashes, terms))
                    rows = np.searchsorted(told, found.rows)
                for row, text in enumerate(batch["text"].slice(part.first, len(part)).to_pylist()):
                    own = identifiers(text or "")
                    gone = set()
                    if len(terms) and rows[row] < rows[row + 1]:
                        data, base = text.encode(), int(part.offsets[row])
                        for w in told[rows[row]: rows[row + 1]]:
                            start = len(data[: found.starts[w] - base].decode())
                            end = start + len(data[found.starts[w] - base: found.ends[w] - base].decode())
                            if not any(a < end and start < b for a, known, b in own if known != "term"):
                                own.append((start, "term", end))
                                if np.isin(hashes[w], removed):
                                    gone.add(start)
                        own.sort(key=lambda s: (s[0], KINDS.index(s[1])))
                    spans.append([{"kind": k, "start": a, "end": b} for a, k, b in own])
                    if own:
                        pieces, done = [], 0
                        for a, k, b in own:
                            if a >= done:
                                pieces += [text[done:a], "" if a in gone else f"<{k}>"]
                            done = max(done, b)
                        text = "".join(pieces) + text[done:]
                    clean.append(text)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "text"), pa.array(spans, kind), pa.array(clean, pa.string())],
                                             [*(c for c in batch.schema.names if c != "text"), "spans", "clean_text"])

    docs = docs.drop("spans", "clean_text")
    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(search, f"{rest}, spans {SPANS}, clean_text string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in ``documents``."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind != "term")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *map(number, KINDS[:4]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
