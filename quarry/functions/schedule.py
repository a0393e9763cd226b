"""Step-decay learning-rate schedule shared by the gradient-descent trainers."""

from __future__ import annotations


def step_decay(lr0: float, decay: float, every: int, floor: float, steps: int) -> list[float]:
    """The rate used at each of ``steps`` updates.

    The first update uses ``lr0``; after every ``every`` updates the rate is
    multiplied by ``decay`` but never falls below ``floor``.
    """
    rates = []
    lr = float(lr0)
    for step in range(1, steps + 1):
        rates.append(lr)
        if step % every == 0:
            lr = max(floor, lr * decay)
    return rates


def decayed_rate(step: int, lr0: float, decay: float, every: int, floor: float) -> float:
    """The rate that ``step_decay`` lists for one step, counted from 1, without the steps before it."""
    decays = (step - 1) // every
    return max(floor, lr0 * decay ** decays) if decays else lr0
