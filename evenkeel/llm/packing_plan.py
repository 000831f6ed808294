"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are in whole units, and ``histogram[n]`` is the number of chunks of ``n`` units. A pattern lists the chunk
lengths in one sequence, longest first. The cost depends on the number of units, not the number of chunks.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every chunk is assigned exactly once.

    The sequence capacity is the histogram's last index. All exact-fit patterns of up to three chunks are weighted to
    match the histogram as closely as possible. The weights are rounded and capped by the available chunks, and the
    remaining chunks are packed greedily.
    """
    capacity = len(histogram) - 1
    patterns = exact_fit_patterns(capacity)
    packing_matrix = np.zeros((capacity + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        for length in pattern:
            packing_matrix[length, column] += 1
    # Exclude full-length chunks: they fill a sequence alone, and their count would dominate the fit.
    weights = non_negative_least_squares(
        packing_matrix, np.append(histogram[:-1], 0).astype(float)
    )

    remaining = [int(count) for count in histogram]
    plan = Counter()
    for column in np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]:
        pattern = patterns[column]
        repeats = min(
            round(weights[column]),
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        plan[pattern] = repeats
        for length in pattern:
            remaining[length] -= repeats
    return plan + _pack_greedily(remaining, capacity)


def drop_underfilled_sequences(
    plan: Counter[Pattern], capacity: int, max_padding_ratio: float
) -> tuple[Counter[Pattern], Counter[int]]:
    """Drop the least-filled sequences until the remaining padding is within budget.

    Padding must be at most ``max_padding_ratio`` of the original plan's total capacity, or less than one sequence.
    Returns the remaining plan and the number of unassigned chunks of each length.
    """
    remaining_plan = plan.copy()
    unassigned = Counter()
    total_padding = sum(
        (capacity - sum(pattern)) * repeats for pattern, repeats in plan.items()
    )
    excess = total_padding - max(
        int(max_padding_ratio * capacity * plan.total()), capacity - 1
    )
    for pattern in sorted(plan, key=lambda pattern: (sum(pattern), pattern)):
        if excess <= 0:
            break
        padding = capacity - sum(pattern)
        n_dropped = min(plan[pattern], -(-excess // padding))
        remaining_plan[pattern] -= n_dropped
        excess -= n_dropped * padding
        for length in pattern:
            unassigned[length] += n_dropped
    return +remaining_plan, unassigned


def exact_fit_patterns(capacity: int) -> list[Pattern]:
    """Return every combination of one, two or three lengths that sums to ``capacity``."""
    return [
        tuple(
            length
            for length in (capacity - middle - shortest, middle, shortest)
            if length
        )
        for shortest in range(capacity // 3 + 1)
        for middle in range(shortest, (capacity - shortest) // 2 + 1)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to ``x >= 0`` with the Lawson-Hanson active set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    active, values = np.zeros(0, int), np.zeros(0)
    residual = target
    while True:
        negative_gradient = residual @ matrix
        negative_gradient[active] = 0
        if negative_gradient.max() <= tolerance:
            break
        columns = np.append(active, negative_gradient.argmax())
        trial = np.append(values, 0)
        while (unconstrained := _least_squares(matrix[:, columns], target)).min(
            initial=1
        ) <= 0:
            # Step towards the unconstrained solution until a weight reaches zero, then drop that column.
            steps = np.divide(
                trial,
                np.maximum(trial - unconstrained, 1e-300),
                np.full(len(unconstrained), np.inf),
                where=unconstrained <= 0,
            )
            trial = trial + steps.min() * (unconstrained - trial)
            keep_mask = (trial > 0) & (steps > steps.min())
            columns = columns[keep_mask]
            trial = trial[keep_mask]
        new_residual = target - matrix[:, columns] @ unconstrained
        if new_residual @ new_residual >= residual @ residual:
            break
        active = columns
        values = unconstrained
        residual = new_residual
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations.

    The active columns are linearly independent, since a dependent column has zero gradient and is never added.
    """
    return np.linalg.solve(matrix.T @ matrix, target @ matrix)


def _pack_greedily(counts: list[int], capacity: int) -> Counter[Pattern]:
    """Pack chunks using best fit decreasing, processing all sequences with the same pattern at once."""
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    bins_by_space[capacity].append(((), sum(counts)))
    for length in range(capacity, 0, -1):
        n_chunks = counts[length]
        while n_chunks:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if bins_by_space[free_space]
            )
            pattern, n_sequences = bins_by_space[free_space].pop()
            per_sequence = min(free_space // length, n_chunks)
            n_filled = min(n_sequences, n_chunks // per_sequence)
            bins_by_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            if n_filled < n_sequences:
                bins_by_space[free_space].append((pattern, n_sequences - n_filled))
            n_chunks -= n_filled * per_sequence
    plan = Counter()
    for pattern, n_sequences in (
        entry for entries in bins_by_space[:capacity] for entry in entries
    ):
        plan[pattern] += n_sequences
    return plan
