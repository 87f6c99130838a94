"""Distance metrics for neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Metric:
    """A distance metric of the form ``root(sum(term(offset)))``, with one offset per axis.

    Searches compare the sums (*reduced distances*), so crossing a split plane changes only one term of a lower bound.
    """

    term: np.ufunc
    root: np.ufunc

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the distances between paired rows. All final comparisons and results use this same formula."""
        return self.root(self.term(left - right).sum(axis=1))


EUCLIDEAN = Metric(np.square, np.sqrt)
MANHATTAN = Metric(np.absolute, np.positive)
METRICS = {"euclidean": EUCLIDEAN, "manhattan": MANHATTAN}


def get_metric(name: str) -> Metric:
    """Look up a metric by name in ``METRICS``."""
    if name not in METRICS:
        raise ValueError(f"the metric must be one of {', '.join(METRICS)}")
    return METRICS[name]
