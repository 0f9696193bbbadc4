"""Ridge models of many overlapping groups of rows, from one pass over the data.

Rows are told apart by cells, such as a year and a fold. One pass sums the products of
all columns in each cell; the model of any union of cells is then solved from the sum of
their tables. NULLs count as 0 there, beside a flag, so that each union can fill them
with its own median and standardise with its own moments afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.linear import fold_grams
from shiftlens.operators.quantiles import exact_quantiles, unpivot

#: A column whose squares about the mean are a smaller part of its squares than this is constant.
CONSTANT = 1e-12


@dataclass
class CellMoments:
    """Sums of products of ``[1, numbers, missing flags, labels]`` in each cell.

    ``shifts`` are taken off the numbers first, which keeps large sums exact enough.
    """

    numbers: list[str]
    gappy: list[str]
    labels: list[str]
    shifts: np.ndarray
    grams: np.ndarray

    def inputs(self) -> Column:
        """The numbers and flags of a row, in the order of a model's coefficients."""
        numbers = [F.coalesce(F.col(c).cast("double") - float(s), F.lit(0.0)) for c, s in zip(self.numbers, self.shifts)]
        return F.array(*numbers, *[F.col(c).isNull().cast("double") for c in self.gappy])

    def count(self, cells: Iterable[int]) -> int:
        return int(self.grams[list(cells), 0, 0].sum())

    def label_sums(self, label: str, cells: Iterable[int]) -> np.ndarray:
        """A label's sums of products with ``[1, numbers, flags]`` over some cells."""
        at = 1 + len(self.numbers) + len(self.gappy)
        return self.grams[list(cells), :at, at + self.labels.index(label)].sum(0)

    def solve(self, cells: Iterable[int], products: np.ndarray, fills: dict[str, float | None], alpha: float) -> list[float] | None:
        """Intercept and coefficients of a ridge model on standardised columns; None without rows.

        ``products`` are the label's, as ``label_sums`` gives them; ``fills`` stand in for NULLs.
        """
        p, width = len(self.numbers), 1 + len(self.numbers) + len(self.gappy)
        gram = self.grams[list(cells), :width, :width].sum(0)
        n = gram[0, 0]
        if n <= 0:
            return None
        filled = np.zeros((width, 1 + p))
        filled[:1 + p, :] = np.eye(1 + p)
        for i, c in enumerate(self.gappy):
            j = self.numbers.index(c)
            filled[1 + p + i, 1 + j] = (fills.get(c) or 0.0) - self.shifts[j]
        gram, products = filled.T @ gram @ filled, filled.T @ products
        mean = gram[0, 1:] / n
        centred = gram[1:, 1:] - n * np.outer(mean, mean)
        squares = np.diag(centred)
        varied = squares > CONSTANT * np.diag(gram)[1:]
        per_unit = np.where(varied, 1 / np.sqrt(np.where(varied, squares, 1.0) / n), 0.0)
        cross = (products[1:] - mean * products[0]) * per_unit
        slopes = np.linalg.solve(centred * np.outer(per_unit, per_unit) + alpha * np.eye(p), cross) * per_unit
        full = filled @ np.concatenate([[0.0], slopes])
        return [float(products[0] / n - slopes @ mean), *map(float, full[1:])]


def cell_moments(rows: DataFrame, numbers: list[str], labels: list[str], cell: str, n_cells: int) -> CellMoments:
    """Moments of ``rows`` in the cells 0 to ``n_cells`` - 1; labels hold no NULLs."""
    stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(numbers)],
                     *[F.count_if(F.col(c).isNull()).alias(f"gaps_{i}") for i, c in enumerate(numbers)]).first()
    shifts = np.array([stats[f"mean_{i}"] or 0.0 for i in range(len(numbers))])
    moments = CellMoments(numbers, [c for i, c in enumerate(numbers) if stats[f"gaps_{i}"]], labels, shifts, np.zeros((0, 0, 0)))
    inputs = [f"_in_{i}" for i in range(len(numbers) + len(moments.gappy))]
    wide = rows.withColumn("_in", moments.inputs()).select(cell, *labels, *[F.col("_in")[i].alias(c) for i, c in enumerate(inputs)])
    moments.grams = fold_grams(wide, [*inputs, *labels[:-1]], labels[-1], cell, n_cells)
    return moments


def group_medians(rows: DataFrame, columns: list[str], cell: str, groups: dict[str, list[int]]) -> dict[str, dict[str, float | None]]:
    """Median of each column over each named group of cells; a row counts in every group that holds its cell."""
    if not columns:
        return {name: {} for name in groups}
    member = rows.sparkSession.createDataFrame([(c, name) for name, cells in groups.items() for c in cells], f"{cell} int, _group string")
    long = unpivot(rows.join(F.broadcast(member), cell), columns, ["_group"])
    found = exact_quantiles(long.where("value is not null").withColumn("_key", F.concat_ws("\n", "_group", "column_name")), [0.5], "_key")
    return {name: {c: found.get((f"{name}\n{c}", 0.5)) for c in columns} for name in groups}


def predicted(model: Column, inputs: Column) -> Column:
    """Prediction of a model, an array with its intercept first, from a row's inputs; NULL without a model."""
    terms = F.zip_with(F.slice(model, 2, F.size(inputs)), inputs, lambda b, x: b * x)
    return model[0] + F.aggregate(terms, F.lit(0.0), lambda a, v: a + v)
