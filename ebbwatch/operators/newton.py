"""Damped Newton's method for logistic regression, using statistics that can be summed across tasks.

A single outlier can cause false convergence: it dominates a feature's curvature until it is classified correctly by a
wide margin. Such a row is *unstable*, meaning that its margin keeps changing. A fit therefore converges only when the
stable rows alone also offer no further improvement, and the loss of the unstable rows is negligible.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace

import numpy as np

# A fit converges when the predicted relative loss decrease of a full step, or the mean loss itself, is below this.
TOLERANCE = 2e-7

# A row is stable if the last full step changed its margin by less than this.
CALM_MARGIN = 0.1

# Warm-start weights are rejected if any row's absolute margin exceeds this.
MAX_START_MARGIN = 30.0

# Enough for a feature value at the maximum double, where the margin must reach about 700 and grows by one per pass.
MAX_PASSES = 3000


@dataclass(frozen=True)
class LossStats:
    """Loss, gradient and Hessian of a set of rows. Derivatives use features divided by ``scale`` to avoid overflow."""

    n: float
    loss: float
    scale: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of(cls, design: np.ndarray, sign: np.ndarray, weights: np.ndarray) -> LossStats:
        loss = np.logaddexp(0.0, -sign * (design @ weights))
        error_prob = -np.expm1(-loss)
        weighted = design * np.sqrt(np.exp(-loss) * error_prob)[:, None]
        scale = np.abs(weighted).max(axis=0, initial=np.finfo(float).tiny)
        weighted /= scale
        return cls(
            len(design),
            loss.sum(),
            scale,
            -(sign * error_prob) @ design / scale,
            weighted.T @ weighted,
        )

    @classmethod
    def of_penalty(cls, roots: np.ndarray, weights: np.ndarray) -> LossStats:
        """Compute the statistics of the L2 penalty ``sum((roots * weights) ** 2) / 2``."""
        scale = np.maximum(roots, np.finfo(float).tiny)
        terms = roots * weights
        return cls(0, terms @ terms / 2, scale, terms, np.diag(1.0 * (roots > 0)))

    def __add__(self, other: LossStats) -> LossStats:
        scale = np.maximum(self.scale, other.scale)
        ratio = self.scale / scale
        other_ratio = other.scale / scale
        hessian = self.hessian * np.outer(ratio, ratio) + other.hessian * np.outer(
            other_ratio, other_ratio
        )
        return LossStats(
            self.n + other.n,
            self.loss + other.loss,
            scale,
            self.gradient * ratio + other.gradient * other_ratio,
            hessian,
        )

    def step(self) -> tuple[np.ndarray, float]:
        """Return the full Newton step and its predicted loss decrease.

        Constant features are not updated, and collinear features share the update.
        """
        gradient, hessian = self.gradient, self.hessian
        if not (hessian[0, 0] > 0 and np.isfinite(gradient).all()):
            return np.zeros(len(gradient)), 0.0
        means = hessian[0, 1:] / hessian[0, 0]
        centred_hessian = hessian[1:, 1:] - np.outer(means, hessian[0, 1:])
        has_variance = np.diag(centred_hessian) > 1e-12 * np.diag(hessian)[1:]
        scaling = np.zeros(len(means))
        scaling[has_variance] = np.diag(centred_hessian)[has_variance] ** -0.5
        scaled_gradient = scaling * (gradient[1:] - means * gradient[0])
        step = (
            scaling
            * np.linalg.lstsq(
                centred_hessian * np.outer(scaling, scaling),
                scaled_gradient,
                rcond=1e-12,
            )[0]
        )
        step = np.concatenate(([gradient[0] / hessian[0, 0] - means @ step], step))
        return -step / self.scale, gradient @ step


def compute_block_stats(
    block: bytes, search: NewtonState
) -> tuple[LossStats, LossStats]:
    """Return statistics for a block's stable and unstable rows. Each row is a label sign followed by the features."""
    design = np.nan_to_num(np.frombuffer(block).reshape(-1, len(search.best)))
    sign = design[:, 0].copy()
    design[:, 0] = 1.0
    with np.errstate(all="ignore"):
        stable = np.abs(design @ search.probe) < CALM_MARGIN
        return LossStats.of(design[stable], sign[stable], search.trial), LossStats.of(
            design[~stable], sign[~stable], search.trial
        )


@dataclass(frozen=True)
class NewtonState:
    """Solver state between passes. The next pass tries a ``fraction`` of ``step``. Weight 0 is the intercept."""

    best: np.ndarray
    step: np.ndarray
    penalty_roots: np.ndarray
    fraction: float = 1.0
    loss: float = np.inf
    n_passes: int = 0
    done: bool = False

    @classmethod
    def starting(cls, weights: np.ndarray, penalty_roots: np.ndarray) -> NewtonState:
        return cls(
            weights, np.zeros(len(weights)), np.concatenate(([0.0], penalty_roots))
        )

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.fraction * self.step

    @property
    def probe(self) -> np.ndarray:
        """The vector used to detect unstable rows. On the first pass, it flags margins beyond ``MAX_START_MARGIN``."""
        return (
            self.step if self.n_passes else self.best * (CALM_MARGIN / MAX_START_MARGIN)
        )

    def advance(self, stable: LossStats, unstable: LossStats) -> NewtonState:
        """Accept the trial weights and compute the next step, or halve the step size if the loss increased."""
        if unstable.n and not self.n_passes:
            return replace(self, best=np.zeros(len(self.best)))
        n = stable.n + unstable.n
        state = replace(
            self, n_passes=self.n_passes + 1, done=self.n_passes >= MAX_PASSES
        )
        stable += LossStats.of_penalty(self.penalty_roots * np.sqrt(n), self.trial)
        total = stable + unstable
        if not total.loss / n <= self.loss * (1 + 1e-12):
            return replace(state, fraction=self.fraction / 2)
        step, predicted_decrease = total.step()
        remaining_decrease = (
            max(predicted_decrease, stable.step()[1], unstable.loss)
            if self.n_passes
            else np.inf
        )
        converged = (
            remaining_decrease <= TOLERANCE * total.loss or total.loss <= TOLERANCE * n
        )
        updates = {
            "best": self.trial,
            "step": step,
            "fraction": min(1.0, 2 * self.fraction),
            "loss": total.loss / n,
        }
        return replace(state, **updates, done=bool(state.done or converged))


def dumps(*values: NewtonState | LossStats) -> bytes:
    """Pickle only the fields, because workers may receive these classes by value and be unable to import them."""
    return pickle.dumps([vars(value) for value in values])


def loads(kind: type, payload: bytes) -> list:
    return [kind(**fields) for fields in pickle.loads(payload)]
