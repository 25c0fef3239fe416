"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed.  Each
step multiplies X by a direction v, and X transposed by the result u, in one
pass over the rows.  A u is as long as the table, so it is never stored: it is
X times a short vector, from which each task works out its own part again.
The driver holds a few square matrices of a vector's width and no more.  The
singular values of the small bidiagonal matrix are those of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.sources.tables import read_table

COMPONENTS = 8
#: Entries become whole numbers: rounded down to 1/SCALE, then moved by SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries from here on would not fit into a long as whole numbers.
LARGEST = 2.0 ** 52
#: A length below this share of the largest one counts as zero.
TINY = 1e-12


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, each vector as whole numbers.

    Null vectors and those with null, non-finite or huge entries are left out.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    x = F.transform("embedding", lambda c: (F.floor(c.cast("double") * SCALE) + SHIFT).cast("long"))
    return embeddings.select("vec_id", F.when(usable, x).alias("x")).filter("x is not null")


def _packed(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` as bytes, which every pass reads faster than lists."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(x, np.int64).tobytes() for x in batch["x"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(rows, pa.binary())], ["vec_id", "x"])

    return vectors.mapInArrow(pack, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, x binary")


@dataclass
class Centre:
    """The exact mean of ``n`` vectors: whole numbers and, in ``rest``, what is left over of their sums."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def _from_whole(self, packed: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(len(packed), len(self.whole)) - self.whole

    def centred(self, packed: pa.Array) -> np.ndarray:
        return self._from_whole(packed) - self.rest / self.n

    def deviations(self, packed: pa.Array) -> pa.Array:
        """``n`` squared times the squared distance from the mean, exactly; null where no long can hold it."""
        fits = ((self.centred(packed) * self.n) ** 2).sum(axis=1) < 2.0 ** 63
        return pa.array(((self._from_whole(packed) * self.n - self.rest) ** 2).sum(axis=1), mask=~fits)


def _total(rows: DataFrame, centre: Centre, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(centred vectors)``, an array of ``size`` numbers.  Each task adds up its own rows first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += of(centre.centred(batch["x"]))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = rows.select("x").mapInArrow(add, "sums array<double>")
    sums = parts.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
    return np.array([r.sum for r in sorted(sums.collect())])


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``x`` without its parts along the columns of ``basis``; done twice, as once leaves rounding errors."""
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def bidiagonalised(rows: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """``V`` and upper bidiagonal ``B`` with ``X V = U B``, both U and V with orthonormal columns.

    Takes as many steps as vectors have entries, so that equal singular values
    are all found.  Where the directions met so far are closed under X, the
    next step starts from a new one.
    """
    d = len(centre.whole)
    v, b = np.zeros((d, d)), np.zeros((d, d))
    # Column j of w gives u_j as X w_j; column j of z is X transposed times u_j.
    w, z = np.zeros((d, d)), np.zeros((d, d))
    random = np.random.default_rng(0)
    new = random.standard_normal(d)
    for j in range(d):
        v[:, j] = new / np.linalg.norm(new)
        short = v[:, j] - (b[j - 1, j] * w[:, j - 1] if j else 0)

        def products(x: np.ndarray, short: np.ndarray = short) -> np.ndarray:
            u = x @ short
            return np.concatenate([x.T @ u, (x @ w).T @ u, [u @ u]])

        sums = _total(rows, centre, 2 * d + 1, products)
        back, along, length = sums[:d], sums[d:-1], np.sqrt(max(sums[-1] - sums[d:-1] @ sums[d:-1], 0))
        b[j, j] = length if length > TINY * b.max(initial=0) else 0
        if b[j, j]:
            w[:, j] = (short - w @ along) / b[j, j]
            z[:, j] = (back - z @ along) / b[j, j]
        if j + 1 < d:
            new = _orthogonal(z[:, j] - b[j, j] * v[:, j], v[:, :j + 1])
            b[j, j + 1] = np.linalg.norm(new)
            if b[j, j + 1] <= TINY * b.max(initial=0):
                b[j, j + 1] = 0
                new = _orthogonal(random.standard_normal(d), v[:, :j + 1])
    return v, b


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's whitened coordinates along the strongest components.

    ``vectors`` has ``vec_id`` and ``x``, whole numbers, as many in every row;
    other columns are ignored, and repeated rows count as often as they occur.
    Returns, for each row and component from 1, ``n`` (rows), ``deviation``
    (``n`` squared times the squared distance from the mean, exact; null beyond
    the range of a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the result is
    from the identity).  Components without variance are left out, so equal
    vectors, or none, give no rows.  Vectors of different lengths raise an error.
    """
    # Written once, as every step reads it.
    rows = written(_packed(vectors.select("vec_id", "x")), "vectors")
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    entries = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38, 0)")).alias("x"), F.count("*").alias("n"))
    sums = entries.orderBy("at").collect()
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    if len({r.n for r in sums}) > 1:
        raise ValueError("vectors have different lengths")
    n = sums[0].n
    whole, rest = np.array([divmod(int(r.x), n) for r in sums], np.int64).T
    centre = Centre(n, whole, rest)

    v, b = bidiagonalised(rows, centre)
    _, sizes, turned = np.linalg.svd(b)
    variances = sizes ** 2 / n
    k = min(components, int((sizes > TINY * max(sizes[0], 1)).sum()))
    project = (v @ turned.T)[:, :k] / np.sqrt(variances[:k])
    explained = variances[:k] / max(variances.sum(), TINY)

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ project
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    found = _total(rows, centre, k * k + k, moments) / n if k else np.zeros(0)
    covariance = found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))

    def project_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each, size = np.repeat(np.arange(len(batch)), k), len(batch) * k
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(size, n)), centre.deviations(batch["x"]).take(pa.array(each)),
                pa.array((centre.centred(batch["x"]) @ project).ravel()),
                pa.array(np.tile(explained, len(batch))), pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project_all, schema)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings`` along their eight strongest components."""
    return whitened(whole_numbers(read_table(spark, tables_dir, "embeddings")))
