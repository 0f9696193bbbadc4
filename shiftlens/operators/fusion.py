"""A linear model over two feature blocks and all products between them.

The products of p and q features would need p * q columns. A tensor sketch folds them
into a fixed number of columns: every feature of a block is added with a random sign to
one of ``size`` slots, and the circular convolution of both blocks' slots holds each
product, with the product of the signs, in one slot. Inner products of sketched rows
equal those of the full product rows on average, which is all that ridge regression uses.

How much the products may count is chosen with the penalty, from the folds' Gram matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.operators.boosting import PENALTIES, gram_loss
from shiftlens.operators.linear import RidgeFit, solve_ridge

SKETCH_SIZE = 128
#: Root mean square that the products' columns are brought to; 0 leaves them out.
PRODUCT_SCALES = (0.0, 0.1, 0.3, 1.0)


def slots(width: int, size: int, rng: np.random.Generator) -> np.ndarray:
    """A ``width`` x ``size`` matrix with one random sign in a random slot of each row."""
    out = np.zeros((width, size))
    out[np.arange(width), rng.integers(0, size, width)] = rng.choice([-1.0, 1.0], width)
    return out


def sketch(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE, seed: int = 42) -> np.ndarray:
    """The products of every column of ``a`` with every column of ``b``, folded into ``size`` columns."""
    rng = np.random.default_rng(seed)
    left, right = (np.fft.rfft(x @ slots(x.shape[1], size, rng)) for x in (a, b))
    return np.fft.irfft(left * right, size)


def sketched_products(a: list[str], b: list[str], size: int = SKETCH_SIZE, seed: int = 42) -> Column:
    """``sketch`` of numeric columns without NULLs, as an array of ``size`` numbers."""
    @F.pandas_udf("array<double>")
    def fold(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series(list(sketch(np.stack(left), np.stack(right), size, seed))) if len(left) else pd.Series([], dtype=object)

    return fold(*[F.array(*[F.col(c).cast("double") for c in names]) for names in (a, b)])


def fused_ridge(grams: np.ndarray, features: list[str], n_products: int, scales: tuple[float, ...] = PRODUCT_SCALES,
                penalties: tuple[float, ...] = PENALTIES) -> RidgeFit:
    """One model per left-out fold; scale and penalty are those that predict its own training folds best.

    The last ``n_products`` features are the sketched products. Other features are brought to a mean square of 1.
    """
    total, k, p = grams.sum(0), len(grams), len(features)
    squares = np.sqrt(np.diag(total)[1:-1] / max(total[0, 0], 1.0))
    level = np.where(squares > 0, 1 / np.where(squares > 0, squares, 1.0), 0.0)
    filled = [f for f in range(k) if grams[f][0, 0] > 0]
    scaled = {}
    for s in scales:
        size = np.concatenate([[1.0], level, [1.0]])
        size[1 + p - n_products:1 + p] *= s
        scaled[s] = (grams * np.outer(size, size), size[1:-1])
    intercepts, coefs = np.zeros(k), np.zeros((k, p))
    for f in range(k):
        inner = [g for g in filled if g != f]

        def loss(choice: tuple[float, float]) -> float:
            g, alpha = scaled[choice[0]][0], choice[1]
            rest = g.sum(0) - g[f]
            return sum(gram_loss(g[i], *solve_ridge(rest - g[i], alpha)) for i in inner)

        scale, alpha = min(product(scales, penalties), key=loss) if len(inner) > 1 else (scales[0], penalties[0])
        g, size = scaled[scale]
        intercepts[f], b = solve_ridge(g.sum(0) - g[f], alpha)
        coefs[f] = b * size
    return RidgeFit(list(features), intercepts, coefs, float("nan"))
