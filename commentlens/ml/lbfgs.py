"""Vector-free L-BFGS for distributed vectors (Chen, Wang and Zhou, 2014).

Every iterate is the initial point plus a linear combination of earlier gradients, so only their inner products are needed.
The line search and convergence criteria match MLlib's, so both optimizers reach the same solution.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Generator
from functools import partial
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20

# The gradient norm that counts as converged at any tolerance, and the improvement below which a step counts as failed.
_GRADIENT_TOLERANCE = 1e-8
_MIN_IMPROVEMENT = 1e-10

# Constants of the strong Wolfe conditions, and the trial limit for each line search phase (bracketing, then zoom).
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_MAX_LINE_SEARCH_TRIALS = 10

# The coefficient of each gradient, keyed by the index of the evaluation that produced it.
type Point = dict[int, float]

# Yields points to evaluate. For each, the caller sends back the loss and the inner products of that point's
# gradient with all gradients so far, ending with itself.
type Search[T] = Generator[Point, tuple[float, np.ndarray], T]


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float


def minimize(max_iterations: int, tolerance: float) -> Search[Point]:
    """Return a generator that minimizes a smooth, convex, positive function. ``tolerance`` is relative."""
    gram, gradient_basis = np.zeros((max_iterations + 1, max_iterations + 1)), np.eye(
        max_iterations + 1
    )
    point, accepted_eval_ids, last_eval_id = np.zeros(max_iterations + 1), [], 0

    def evaluate_step(direction: np.ndarray, step: float) -> Search[_LineSearchTrial]:
        nonlocal last_eval_id
        loss, inner_products = yield dict(
            zip(accepted_eval_ids, point + step * direction)
        )
        last_eval_id, index = len(inner_products) - 1, len(accepted_eval_ids)
        gram[index, : index + 1] = gram[: index + 1, index] = inner_products[
            [*accepted_eval_ids, last_eval_id]
        ]
        return _LineSearchTrial(step, loss, gram[index] @ direction)

    loss = initial_loss = (yield from evaluate_step(point, 0.0)).value
    accepted_eval_ids.append(last_eval_id)
    loss_history, history, last_step_failed = (
        deque([math.inf], _LOSS_HISTORY_SIZE),
        deque(maxlen=_HISTORY_SIZE),
        False,
    )
    while (iteration := len(accepted_eval_ids) - 1) < max_iterations:
        grad_norm = math.sqrt(gram[iteration, iteration])
        if (
            grad_norm <= max(tolerance * loss, _GRADIENT_TOLERANCE)
            or max(loss_history) - loss <= tolerance * initial_loss
        ):
            break
        direction = _compute_search_direction(gradient_basis[iteration], history, gram)
        initial_trial = _LineSearchTrial(0.0, loss, gram[iteration] @ direction)
        trial = yield from _line_search(
            partial(evaluate_step, direction),
            initial_trial,
            1.0 if iteration else 1 / grad_norm,
        )
        if (
            step_accepted := trial is not None
            and trial.step * grad_norm >= _MIN_IMPROVEMENT
        ):
            point, loss = point + trial.step * direction, trial.value
            history.appendleft(
                (
                    trial.step * direction,
                    gradient_basis[iteration + 1] - gradient_basis[iteration],
                )
            )
            loss_history.append(loss)
            accepted_eval_ids.append(last_eval_id)
        elif last_step_failed:
            break
        else:
            history.clear()
        last_step_failed = not step_accepted
    return dict(zip(accepted_eval_ids, point))


def _compute_search_direction(
    gradient: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    gram: np.ndarray,
) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over recent steps and their gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in history:
        alphas.append(step @ gram @ direction / (step @ gram @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[0]
        direction = direction * (
            step @ gram @ grad_diff / (grad_diff @ gram @ grad_diff)
        )
    for (step, grad_diff), alpha in zip(reversed(history), reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_diff @ gram @ direction / (step @ gram @ grad_diff)) * step
        )
    return direction


def _line_search(
    evaluate_step: Callable[[float], Search[_LineSearchTrial]],
    initial: _LineSearchTrial,
    step: float,
) -> Search[_LineSearchTrial | None]:
    """Return the first trial that meets the strong Wolfe conditions, or None (Nocedal and Wright, 2006, section 3.5)."""
    low = initial
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS if initial.slope < 0 else 0
    while trials_left:
        trial = yield from evaluate_step(
            _interpolate_cubic_step(*sorted([low, high])) if high else step
        )
        was_bracketed = high is not None
        if (
            trial.value > initial.value + _WOLFE_C1 * trial.step * initial.slope
            or trial.value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(initial.slope):
            return trial
        else:
            if trial.slope * (high.step - low.step if high else 1) >= 0:
                high = low
            low, step = trial, 1.5 * step
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if high and not was_bracketed else trials_left - 1
        )
    return None


def _interpolate_cubic_step(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step that minimizes the cubic interpolant of two trials, clamped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return min(max(step, left.step + 0.1 * width), left.step + 0.9 * width)
