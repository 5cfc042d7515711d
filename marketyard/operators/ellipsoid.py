"""The 2D ellipsoid method, which minimizes a convex function from its values and gradients.

The solver state is an ellipse containing the minimum, with centre (x, y) and semi-axes (ux, uy) and (vx, vy). The
gradient at the centre eliminates half of it. Unlike Weiszfeld's algorithm, this converges by a fixed factor per
step on any data, and maintains a guaranteed lower bound (`floor`) on the minimum.
"""

from collections.abc import Callable, Mapping
from typing import TypeVar

import numpy as np
import pandas as pd

# One value per optimization problem: a NumPy array when solving within a task, or a Spark column when distributed.
Values = TypeVar("Values")

# Avoids division by zero when numerator and denominator are both 0.
EPSILON = 1e-300
# The optimality gap shrinks by 12% per step, so this many steps reach the limit of double precision.
MAX_STEPS = 300
CONVERGENCE_ERROR_MESSAGE = f"A geometric median could not be proven to lie within the tolerance in {MAX_STEPS} steps"

_EXPANSION_FACTOR = 2 / 3**0.5
_CONTRACTION_FACTOR = 2 / 3 - _EXPANSION_FACTOR
_POINTS_PER_CHUNK = 12_000


def start(x: Values, y: Values, mean_distance: Values) -> dict[str, Values]:
    """Return the initial state centred on (x, y). The median is within twice the points' `mean_distance` from it."""
    zero = mean_distance * 0
    radius = mean_distance * 2
    ellipse = {"x": x, "y": y, "ux": radius, "uy": zero, "vx": zero, "vy": radius}
    return {**ellipse, "best_x": x, "best_y": y, "best": mean_distance, "floor": zero}


def step(
    state: Mapping[str, Values],
    mean_distance: Values,
    grad_x: Values,
    grad_y: Values,
    if_else: Callable,
) -> dict[str, Values]:
    """Return the next state from the value and gradient at the centre. `if_else(condition, a, b)` is element-wise."""
    x, y, ux, uy, vx, vy = (state[name] for name in ("x", "y", "ux", "uy", "vx", "vy"))
    grad_u = ux * grad_x + uy * grad_y
    grad_v = vx * grad_x + vy * grad_y
    grad_norm = (grad_u**2 + grad_v**2) ** 0.5
    unit_u = grad_u / (grad_norm + EPSILON)
    unit_v = grad_v / (grad_norm + EPSILON)
    ascent_x = ux * unit_u + vx * unit_v
    ascent_y = uy * unit_u + vy * unit_v
    improved = mean_distance < state["best"]
    return {
        "x": x - ascent_x / 3,
        "y": y - ascent_y / 3,
        "ux": ux * _EXPANSION_FACTOR + ascent_x * unit_u * _CONTRACTION_FACTOR,
        "uy": uy * _EXPANSION_FACTOR + ascent_y * unit_u * _CONTRACTION_FACTOR,
        "vx": vx * _EXPANSION_FACTOR + ascent_x * unit_v * _CONTRACTION_FACTOR,
        "vy": vy * _EXPANSION_FACTOR + ascent_y * unit_v * _CONTRACTION_FACTOR,
        "best_x": if_else(improved, x, state["best_x"]),
        "best_y": if_else(improved, y, state["best_y"]),
        "best": if_else(improved, mean_distance, state["best"]),
        "floor": if_else(
            mean_distance - grad_norm > state["floor"],
            mean_distance - grad_norm,
            state["floor"],
        ),
    }


def solve_batch(xs: pd.Series, ys: pd.Series, tolerance: float) -> pd.DataFrame:
    """Compute the geometric median of each point list in a batch, using chunks that fit in the CPU cache."""
    chunk_ids = xs.map(len).cumsum() // _POINTS_PER_CHUNK
    return pd.concat(
        [
            _solve_chunk(chunk, ys[chunk.index], tolerance)
            for _, chunk in xs.groupby(chunk_ids)
        ],
        ignore_index=True,
    )


def _solve_chunk(xs: pd.Series, ys: pd.Series, tolerance: float) -> pd.DataFrame:
    sizes = xs.map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    point_x, point_y = np.concatenate(xs.to_numpy()), np.concatenate(ys.to_numpy())
    # Sort within each list so that floating-point sums do not depend on input order.
    sort_indices = np.lexsort((point_y, point_x, offsets.repeat(sizes)))
    point_x, point_y = point_x[sort_indices], point_y[sort_indices]

    def group_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets) / sizes

    def evaluate_objective(
        x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dx = x.repeat(sizes) - point_x
        dy = y.repeat(sizes) - point_y
        distance = np.sqrt(dx**2 + dy**2)
        return (
            group_mean(distance),
            group_mean(dx / (distance + EPSILON)),
            group_mean(dy / (distance + EPSILON)),
        )

    centroid = group_mean(point_x), group_mean(point_y)
    state = start(*centroid, evaluate_objective(*centroid)[0])
    for _ in range(MAX_STEPS):
        converged = state["best"] <= state["floor"] * (1 + tolerance)
        if converged.all():
            return pd.DataFrame(
                {
                    "x": state["best_x"],
                    "y": state["best_y"],
                    "mean_distance": state["best"],
                }
            )
        next_state = step(state, *evaluate_objective(state["x"], state["y"]), np.where)
        state = {
            name: np.where(converged, state[name], next_state[name]) for name in state
        }
    raise ArithmeticError(CONVERGENCE_ERROR_MESSAGE)
