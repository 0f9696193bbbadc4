"""The model over profile and text features together, and its sketch of their products."""

import numpy as np
from shiftlens.operators.fusion import sketch
from shiftlens.plans.ensembles import weighted_labels


def test_sketch_keeps_inner_products_on_average():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 5)), rng.normal(size=(2, 7))
    found = [np.dot(*sketch(a, b, 64, seed)) for seed in range(3000)]
    want = (a[0] @ a[1]) * (b[0] @ b[1])
    assert abs(np.mean(found) - want) < 5 * np.std(found) / np.sqrt(len(found))
    # one product only: it stands in one slot, with a sign
    one = sketch(np.array([[3.0]]), np.array([[2.0]]), 16)[0]
    assert np.isclose(np.abs(one).max(), 6) and np.isclose(np.abs(one).sum(), 6)
