"""Forward and backward recursions over many chains at once, for models with hidden states.

All chains take a step together. Their positions are laid out step by step, the longest
chains first, so that the chains still running at a step are a stretch of memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Layout:
    """Where the positions of chains go that lie one after another."""

    order: np.ndarray  # the position that lies at each place
    active: list[int]  # chains that reach each step
    places: list[int]  # where each step begins

    @staticmethod
    def of(lengths: np.ndarray) -> Layout:
        """The layout of chains with these lengths; empty ones are left out."""
        starts = np.cumsum(lengths) - lengths
        longest = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        reach = np.bincount(lengths[longest], minlength=1)
        active = np.cumsum(reach[::-1])[::-1][1:]
        places = np.cumsum(active) - active
        step = np.repeat(np.arange(len(active)), active)
        chain = np.arange(len(step)) - places[step]
        return Layout(starts[longest][chain] + step, active.tolist(), places.tolist())

    def restored(self, values: np.ndarray) -> np.ndarray:
        """Values by place, back in the order of the positions."""
        back = np.empty_like(values)
        back[self.order] = values
        return back


def forward(first: np.ndarray, moves: np.ndarray, emitted: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Each place's state distribution given the chain up to it, and the scale taken out there.

    ``emitted`` weighs the states at each place. The product of a chain's scales is its
    total weight.
    """
    states, scales = np.empty_like(emitted), np.empty(len(emitted), emitted.dtype)
    now = first
    for n, at in zip(layout.active, layout.places, strict=True):
        now = (now[:n] @ moves if at else first) * emitted[at : at + n]
        scale = now.sum(1)
        now /= scale[:, None]
        states[at : at + n], scales[at : at + n] = now, scale
    return states, scales


def log_weights(
    first: np.ndarray, moves: np.ndarray, emissions: np.ndarray, seen: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The log10 of each chain's total weight, keeping one state distribution a chain.

    ``seen`` has the symbols of all chains, one chain after another, and ``emissions``
    weighs the states for each symbol. A chain without symbols has weight one.
    """
    longest = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest]
    reach = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    totals = np.zeros(len(lengths))
    now = first
    for step, n in enumerate(reach.tolist()):
        now = (now[:n] @ moves if step else first) * emissions[seen[starts[:n] + step]]
        scale = now.sum(1)
        now /= scale[:, None]
        totals[:n] += np.log10(scale)
    logs = np.empty_like(totals)
    logs[longest] = totals
    return logs


def posterior(
    states: np.ndarray, moves: np.ndarray, emitted: np.ndarray, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Each place's state distribution given the whole chain, and the expected number of moves between states.

    ``states`` are those of ``forward`` and are overwritten.
    """
    counts = np.zeros(moves.shape)
    ahead = None
    for n, at in zip(reversed(layout.active), reversed(layout.places), strict=True):
        now = states[at : at + n]
        rest = np.ones_like(now)
        if ahead is not None:
            running = now[: len(ahead)]
            back = ahead @ moves.T
            weight = np.einsum("ij,ij->i", running, back)
            counts += (running / weight[:, None]).T @ ahead
            rest[: len(ahead)] = back / back.sum(1, keepdims=True)
        ahead = emitted[at : at + n] * rest
        now *= rest
        now /= now.sum(1, keepdims=True)
    return states, counts * moves
