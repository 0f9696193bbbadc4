"""Whitening of embeddings by their leading principal components.

Vectors are put on a grid of whole numbers, so counts, sums and deviations are exact at
any number of rows. Each task sends one matrix of centred products; the components of
their sum are found by contour integration: intervals of the spectrum that hold a few
eigenvalues each are cut out by counting negative pivots, a quadrature of complex
shifted solves projects onto one interval, and Rayleigh-Ritz steps extract its vectors.
The same counts tell that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import stored

#: Grid steps in one unit, and the grid number of zero.
STEPS, ZERO = 64, 1_000_000
#: Eigenvalues in one interval, at most unless they are equal, and quadrature points on half a contour.
IN_INTERVAL = 8
NODES = 12
ROUNDS = 60


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    By Sylvester's law these are the positive pivots of the shifted matrix, taken one by one or, where a
    single pivot would be too small, in pairs of which each has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        p, q = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] >= 0.64 * off[p, q]:
            chosen = [i]
            above += int(rest[i, i] > 0)
        else:
            chosen = [int(p), int(q)]
            above += 1
        if not rest[np.ix_(chosen, chosen)].any():
            return above
        kept = np.setdiff1d(np.arange(len(rest)), chosen)
        side = rest[np.ix_(kept, chosen)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
    return above


def spectrum_intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the largest eigenvalue down that hold at least ``wanted``, with the number in each."""
    top = float(np.abs(matrix).sum(1).max()) * 1.01
    floor = -top
    least = top * 1e-13
    intervals: list[tuple[float, float, int]] = []
    high, done = top, 0
    while done < min(wanted, len(matrix)):
        # the lower end moves up while too many eigenvalues lie above it, but never past all of them
        low, empty, n = floor, high, len(matrix) - done
        while n > IN_INTERVAL and empty - low > least:
            middle = (low + empty) / 2
            inside = count_above(matrix, middle) - done
            if inside:
                low, n = middle, inside
            else:
                empty = middle
        intervals.append((low, high, n))
        high, done = low, done + n
    return intervals


def interval_vectors(matrix: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues of a symmetric matrix between ``low`` and ``high``, falling, and their unit vectors."""
    size = min(len(matrix), 2 * n + 4)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi / 2 * (points + 1)
    radius, centre = (high - low) / 2, (high + low) / 2
    turns = np.exp(1j * angles)
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(len(matrix)) - matrix) for t in turns]
    basis = np.random.default_rng(0).normal(size=(len(matrix), size))
    scale = np.abs(matrix).sum(1).max()
    best: tuple[float, np.ndarray, np.ndarray] | None = None
    for _ in range(ROUNDS):
        basis = sum((w * radius / 2 * t * (inverse @ basis)).real for w, t, inverse in zip(weights, turns, inverses))
        basis, _ = np.linalg.qr(basis)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ small
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0) / scale
        if len(inside) == n and (best is None or error < best[0] / 2):
            best = error, values[inside], basis[:, inside]
        elif best is not None and best[0] < 1e-12:
            return best[1], best[2]
    raise ArithmeticError(f"found {len(inside)} of {n} eigenvalues between {low} and {high}")


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues of a covariance, falling, and their unit vectors as columns.

    Those that rounding can't tell from zero have no direction to whiten and are left out.
    """
    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = [interval_vectors(matrix, *interval) for interval in spectrum_intervals(matrix, wanted)]
    values, vectors = np.concatenate([v for v, _ in parts])[:wanted], np.concatenate([v for _, v in parts], 1)[:, :wanted]
    kept = values > values[0] * len(matrix) * 1e-14
    # vectors of neighbouring intervals are made orthogonal to the last digit
    vectors, signs = np.linalg.qr(vectors[:, kept])
    return values[kept], vectors * np.sign(np.diag(signs))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def summed_products(rows: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """The sum of each row's products of every two entries, less ``centre``."""
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(0)) - centre
                total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    summed = rows.select(column).mapInArrow(products, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    total = np.zeros((width, width))
    for row in summed.toLocalIterator():
        total[row["i"], row["j"]] = row["v"]
    return total


@dataclass
class Whitening:
    """Grid vectors less ``centre`` and then ``rest``, their exact mean, on ``vectors`` over the roots of ``values``."""

    n: int
    sums: list[int]
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def fit_whitening(grid: DataFrame, components: int) -> Whitening:
    """Mean and leading components of all rows' ``x``, arrays of whole numbers of one length."""
    sums = grid.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(20,0)")).alias("s")).orderBy("i").collect()
    if not sums:
        return Whitening(0, [], np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    # centred at a whole number, products stay exact; what is left of the mean is at most a half
    centre = [(2 * s + n) // (2 * n) for s in totals]
    rest = np.array([(s - c * n) / n for s, c in zip(totals, centre)])
    covariance = summed_products(grid, "x", np.array(centre, float)) / n - np.outer(rest, rest)
    values, vectors = leading_components(covariance, components)
    return Whitening(n, totals, np.array(centre, float), rest, values, vectors, float(np.trace(covariance)))


def whiten(table: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening, float]:
    """``vec_id``, ``deviation`` and ``whitened`` for each row with a usable ``embedding``; the fit; and its error.

    ``whitened`` has the row's leading components, uncorrelated and of variance one; the error is the largest
    difference of their measured covariance from that. ``deviation`` sums the squares of n times an entry less
    the entries' sum, exactly; the query fails where that exceeds a long. Entries are rounded down to a 64th.

    Rows with a NULL vector or with NULL or non-finite entries are left out, and so are empty vectors and those not of the most
    common length (the longest of these). Repeated rows all count. Directions without variance are no components, so
    equal vectors, or fewer than two, have none. Other columns are ignored.
    """
    usable = F.expr("embedding IS NOT NULL AND size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(double(c)) < double('infinity'))")
    grid = stored(table.where(usable).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ZERO).alias("x")), "grid-vectors")
    length = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    grid = grid.where(F.size("x") == (length["length"] if length else 0))
    fit = fit_whitening(grid, components)
    identifier = table.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = fit.vectors / np.sqrt(fit.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            # whole numbers beyond a long are summed as Python's
            gaps = x.astype(object) * fit.n - np.array(fit.sums, object) if fit.n * np.abs(x - fit.centre).max() > 2**31 / len(fit.centre) ** 0.5 else x * fit.n - np.array(fit.sums, "int64")
            deviation = (gaps * gaps).sum(1)
            own = (x - fit.centre - fit.rest) @ turned
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation.tolist(), pa.int64()), pa.array(list(own), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    rows = stored(grid.mapInArrow(project, f"vec_id {identifier}, deviation long, whitened array<double>"), "whitened-vectors")
    if not len(fit.values):
        return rows, fit, 0.0
    mean = np.array([r["m"] for r in rows.select(F.posexplode("whitened").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m")).orderBy("i").collect()])
    covariance = summed_products(rows, "whitened", mean) / fit.n
    return rows, fit, float(np.abs(covariance - np.eye(len(covariance))).max())
