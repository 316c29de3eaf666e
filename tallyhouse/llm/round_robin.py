"""Deficit round-robin scheduling over token queues, with state that can be computed directly for any window.

Each round fills one window, serving the queues smallest first. A queue adds its *quantum* (its share
of the remaining capacity) to its *deficit*, sends that many tokens rounded to the nearest integer,
and carries the remainder into the next window. The last queue fills the rest of the window.

A deficit is the cumulative quanta minus the cumulative tokens sent, and both depend only on the
window index. A task that starts in the middle of a queue can therefore compute its exact starting
deficits without waiting for the tasks that fill the earlier windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class QueueState(NamedTuple):
    """A queue's state at the start of a window: tokens `sent`, `deficit`, and tokens sent by lower-numbered queues."""

    sent: np.ndarray
    deficit: np.ndarray
    sent_before: np.ndarray


class DeficitRoundRobin:
    """Scheduler that drains queues of `totals` tokens into windows of `length` tokens, in proportion to `weights`.

    When a queue is exhausted a new *phase* begins, in which the remaining queues share the windows by weight.
    """

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], length: int
    ) -> None:
        self.length = length
        self.windows = -(-sum(totals) // length)
        self.phases: list[list[tuple[int, int]]] = []
        remaining = dict(enumerate(totals))
        while remaining := {
            queue_id: tokens for queue_id, tokens in remaining.items() if tokens
        }:
            scale = min(
                tokens / Fraction(weights[queue_id])
                for queue_id, tokens in remaining.items()
            )
            self.phases.append(
                sorted(
                    (int(scale * Fraction(weights[queue_id])), queue_id)
                    for queue_id in remaining
                )
            )
            remaining = {
                queue_id: remaining[queue_id] - tokens
                for tokens, queue_id in self.phases[-1]
            }

    def state(self, queue_id: int, windows: np.ndarray) -> QueueState:
        """Return the state of a queue at the start of each given window."""
        budget = windows * self.length
        queue_sent = np.zeros_like(budget)
        deficit = np.zeros(len(budget))
        sent_before = np.zeros_like(budget)
        for phase in self.phases:
            pending = sum(tokens for tokens, _ in phase)
            capacity = budget.clip(0, pending)
            budget = budget - pending
            for tokens, current_id in phase:
                quanta = capacity * (tokens / pending)
                sent = np.rint(quanta).astype(np.int64)
                capacity = capacity - sent
                pending = pending - tokens
                if current_id == queue_id:
                    queue_sent = queue_sent + sent
                    deficit = deficit + (quanta - sent)
                elif current_id < queue_id:
                    sent_before += sent
        return QueueState(queue_sent, deficit, sent_before)

    def window_of(self, queue_id: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each token position in a queue, using binary search."""
        windows = np.zeros_like(positions)
        for bit in reversed(range(self.windows.bit_length() if len(positions) else 0)):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.state(queue_id, candidates).sent <= positions, candidates, windows
            )
        return windows
