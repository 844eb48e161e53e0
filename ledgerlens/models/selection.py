"""Cross-validation and recursive feature elimination for any estimator."""

from collections.abc import Iterable, Sequence

import numpy as np

from ledgerlens.models.training import (
    NO_HOLDOUT,
    Estimator,
    FitTask,
    LinearFit,
    TrainingData,
)


def fit_folds(
    estimator: Estimator, data: TrainingData, folds: Iterable[int] = (NO_HOLDOUT,)
) -> list[LinearFit]:
    """Fit one model on all features for each held-out fold."""
    return estimator.fit(data, [FitTask(fold, data.features) for fold in folds])


def compute_elimination_paths(
    estimator: Estimator,
    data: TrainingData,
    n_features: int,
    folds: Iterable[int] = (NO_HOLDOUT,),
) -> list[Sequence[LinearFit]]:
    """Return each fold's fits from all features down to ``n_features``, dropping the weakest at each step.

    Each fold selects features on its own training rows, so selection does not leak into held-out scores.
    """
    if n_features < 1:
        raise ValueError(f"n_features must be at least 1, not {n_features}")
    steps = [fit_folds(estimator, data, folds)]
    for _ in range(len(data.features) - n_features):
        tasks = [
            FitTask(fit.held_out, _drop_weakest_feature(fit), start=fit)
            for fit in steps[-1]
        ]
        steps.append(estimator.fit(data, tasks))
    return list(zip(*steps))


def rank_features(path: Sequence[LinearFit]) -> dict[int, int]:
    """Return each feature's rank: 1 if selected, 2 if eliminated last, 3 if second to last, and so on."""
    return {
        feature: len(path) - step
        for step, fit in enumerate(path)
        for feature in fit.features
    }


def _drop_weakest_feature(fit: LinearFit) -> tuple[int, ...]:
    """Drop the feature with the smallest absolute coefficient, or the first of any near-ties (e.g. duplicates)."""
    magnitudes = np.abs(fit.coefficients)
    weakest_idx = int(np.argmax(magnitudes <= magnitudes.min() * (1 + 1e-9)))
    return fit.features[:weakest_idx] + fit.features[weakest_idx + 1 :]
