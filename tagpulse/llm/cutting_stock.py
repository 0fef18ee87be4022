"""Packing patterns for pieces of known lengths: cutting stock by column generation.

A pattern says how many pieces of each width share one sequence. A linear
program chooses how often to use each pattern; a knapsack dynamic program
finds the pattern that would improve it most, until none does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GAP = 1e-3  # stop when proven to be within this share of the optimum


def width_classes(capacity: int) -> np.ndarray:
    """Upper ends of the length classes: every length up to 64, then steps of at most 1/128 of the length."""
    widths, width = [], 0
    while width < capacity:
        width += max(1, 1 << max(0, width.bit_length() - 7) >> (width < 64))
        widths.append(min(width, capacity))
    return np.array(widths)


def best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pattern with the highest total price that fits: unbounded knapsack by dynamic programming."""
    value = np.zeros(capacity + 1)
    item = np.full(capacity + 1, -1)
    many = np.zeros(capacity + 1, np.int64)
    for i in np.argsort(-prices / widths):
        copies = 1
        while copies * widths[i] <= capacity:  # 1, 2, 4, ... copies make every number
            step = copies * widths[i]
            offered = value[:-step] + copies * prices[i]
            better = offered > value[step:] + 1e-12
            if not better.any():
                break
            at = np.flatnonzero(better) + step
            value[at] = offered[better]
            item[at], many[at] = i, copies
            copies *= 2
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if item[room] < 0:
            room -= 1
            continue
        pattern[item[room]] += many[room]
        room -= many[room] * widths[item[room]]
    return pattern, float(pattern @ prices)


def first_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[np.ndarray]:
    """Patterns filled from the widest piece down; after each, one width is used up."""
    rest, left = demand.astype(float), list(range(len(widths)))[::-1]
    while left:
        pattern, room = np.zeros(len(widths)), capacity
        for i in left:
            if widths[i] <= room:
                pattern[i] = min(room // widths[i], max(1, np.floor(rest[i])))
                room -= int(pattern[i]) * widths[i]
        held = np.flatnonzero(pattern)
        out = held[(rest[held] / pattern[held]).argmin()]
        rest = np.maximum(rest - rest[out] / pattern[out] * pattern, 0)
        left.remove(out)
        yield pattern


def solve(widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, possibly a fraction, to cover ``demand``.

    Revised simplex method. It starts from patterns of one width each, takes
    in the simply filled ones, then those that the knapsack program finds.
    These are priced near the best known dual solution, at first the widths
    themselves, as the raw prices swing widely. The search also ends after two
    patterns per width: the answer then covers the demand all the same, with a
    little more padding.
    """
    alone = capacity // widths
    basis, inverse, used = np.diag(alone.astype(float)), np.diag(1.0 / alone), demand / alone

    def take_in(pattern: np.ndarray) -> None:
        change = (inverse * pattern).sum(1)
        grows = change > 1e-9
        steps = np.where(grows, used / np.where(grows, change, 1), np.inf)
        out = int(steps.argmin())
        step = steps[out]
        used[:] = np.maximum(used - step * change, 0)
        used[out] = step
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse[:] -= change[:, None] * row
        inverse[out] = row

    for pattern in first_patterns(widths, demand, capacity):
        if (inverse.sum(0) * pattern).sum() > 1 + 1e-6:  # every pattern costs one sequence
            take_in(pattern)
    centre = widths / capacity
    bound = float((centre * demand).sum())
    for _ in range(2 * len(widths)):
        if used.sum() <= bound * (1 + gap):
            break
        prices = inverse.sum(0)
        for near in (0.9, 0.5, 0.0):
            asked = near * centre + (1 - near) * prices
            pattern, worth = best_pattern(widths, np.maximum(asked, 0), capacity)
            if asked.min() >= 0 and (asked * demand).sum() / worth > bound:
                bound, centre = float((asked * demand).sum() / worth), asked / worth
            if (pattern * prices).sum() > 1 + 1e-6:
                break
        else:
            break
        take_in(pattern)
    return basis, used


def whole_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, copies) pairs that use up ``demand`` exactly.

    The program's solution is rounded down; the few pieces left over, less
    than one sequence per pattern, are packed from the widest down.
    """
    if not len(widths):
        return []
    basis, used = solve(widths, demand, capacity)
    copies = np.floor(used + 1e-6).astype(np.int64)
    plan, rest = [], demand.astype(np.int64).copy()
    for pattern, n in zip(basis.T.astype(np.int64), copies, strict=True):
        held = pattern > 0
        n = min([int(n), *(rest[held] // pattern[held])])
        if n > 0:
            plan.append((pattern, n))
            rest -= n * pattern
    while rest.any():
        pattern, room = np.zeros_like(rest), capacity
        for i in np.flatnonzero(rest)[::-1]:
            pattern[i] = min(rest[i], room // widths[i])
            room -= pattern[i] * widths[i]
        held = pattern > 0
        n = int((rest[held] // pattern[held]).min())
        plan.append((pattern, n))
        rest -= n * pattern
    return plan
