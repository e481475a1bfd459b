"""Probabilities of words that are spelled from the pieces of a vocabulary.

A word can be cut into pieces in many ways; its probability is the sum over all of them. A forward
recursion in log space finds that sum for many words of one length at a time, so no Python code runs
per word. Together with the backward recursion it tells how often each piece is expected in a set of
words, from which better weights of the pieces follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

BLOCK = 1 << 19  # cells of an array at a time
_BASE = 0x9E3779B97F4A7C15
_BYTE = math.log(1e-4 / 256)  # any character can be spelled by its bytes


class Lattice:
    """Natural log probabilities of pieces: as the first of a word, as a later one, and of a word's end."""

    def __init__(self, pieces: list[str], first: np.ndarray, later: np.ndarray, stop: float):
        self.pieces, self.stop = pieces, stop
        self.first, self.later = np.append(first, -np.inf), np.append(later, -np.inf)
        self.longest = max(map(len, pieces), default=1)
        self.index = pd.Index(np.array([_hash(p) for p in pieces], np.uint64).view(np.int64))

    @classmethod
    def even(cls, pieces: list[str]) -> Lattice:
        """Equal weights for all pieces, to learn from."""
        same = np.full(len(pieces), -math.log(max(1, len(pieces))))
        return cls(pieces, same, same + math.log(0.5), math.log(0.5))

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word over all its segmentations."""
        out = np.zeros(len(words))
        for own, codes in _same_length(words, self.longest):
            slots = min(self.longest, len(codes))
            reach = np.full((slots, len(own)), -np.inf)
            reach[-1] = 0
            step = max(slots, BLOCK // (slots * len(own)))
            for start in range(0, len(codes), step):
                _, ways = self._ways(codes, start, min(len(codes), start + step), slots)
                reach = _forward(ways, reach)[-slots:]
            out[own] = reach[-1] + self.stop
        return out

    def expected(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How often each piece is expected first in these words, and how often later; spelled bytes come last.

        Long words are walked block by block: forward once, keeping what reaches each block, then backward.
        """
        counts = np.zeros((2, len(self.pieces) + 1))
        for own, codes in _same_length(words, self.longest):
            slots = min(self.longest, len(codes))
            step = max(slots, BLOCK // (slots * len(own)))
            edge = np.full((slots, len(own)), -np.inf)
            edge[-1] = 0
            after, reached = edge, []
            for start in range(0, len(codes), step):
                found, ways = self._ways(codes, start, min(len(codes), start + step), slots)
                reach = _forward(ways, edge)
                reached.append((start, edge))
                edge = reach[-slots:]
            total, last = reach[-1], start
            for start, edge in reversed(reached):
                if start != last:
                    found, ways = self._ways(codes, start, start + step, slots)
                    reach = _forward(ways, edge)
                after = np.concatenate((np.full((len(ways), len(own)), -np.inf), after))
                for end in range(len(ways) - 1, -1, -1):
                    after[end : end + slots] = np.logaddexp(after[end : end + slots], ways[end] + after[end + slots])
                starts = np.arange(len(ways))[:, None] + np.arange(slots)
                chance = np.exp(reach[starts] + ways + after[slots:, None] - total)
                for end in range(min(slots, len(ways)) if start == 0 else 0):
                    counts[0] += np.bincount(found[end, slots - 1 - end], chance[end, slots - 1 - end], counts.shape[1])
                    chance[end, slots - 1 - end] = 0
                counts[1] += np.bincount(found.ravel(), chance.ravel(), counts.shape[1])
                after = after[:slots]
        return counts[0], counts[1]

    def refitted(self, first: np.ndarray, later: np.ndarray) -> Lattice:
        """Weights from expected counts. Pieces of several characters that are hardly expected are left out."""
        if not first.sum():
            return self
        stop = first.sum() / (first.sum() + later.sum() + 1)
        kept = ((first + later)[:-1] > 0.5) | np.array([len(p) == 1 for p in self.pieces], bool)
        first, later = first[:-1][kept] + 0.01, later[:-1][kept] + 0.01
        return Lattice([p for p, k in zip(self.pieces, kept) if k], np.log(first / first.sum()), np.log(later / later.sum()) + math.log(1 - stop), math.log(stop))

    def _ways(self, codes: np.ndarray, start: int, stop: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that end at characters start to stop, and their weights: [end, slot, word].

        The last slot has pieces of one character, the one before it those of two, and so on.
        """
        before = max(0, start - slots + 1)
        part = codes[before:stop].astype(np.uint64)
        found = np.full((len(part), slots, codes.shape[1]), len(self.pieces))
        hashes = np.zeros_like(part)
        for length in range(1, min(slots, len(part)) + 1):
            hashes = hashes[length > 1 :] + part[: len(part) - length + 1] * np.uint64(pow(_BASE, length - 1, 1 << 64))
            place = self.index.get_indexer(hashes.view(np.int64).ravel()).reshape(hashes.shape)
            found[length - 1 :, slots - length] = np.where(place < 0, len(self.pieces), place)
        found, part = found[start - before :], codes[start:stop]
        ways = self.later[found]
        if start == 0:
            for end in range(min(slots, len(part))):
                ways[end, slots - 1 - end] = self.first[found[end, slots - 1 - end]]
        size = 1 + (part > 0x7F).astype(int) + (part > 0x7FF) + (part > 0xFFFF)
        ways[:, -1] = np.logaddexp(ways[:, -1], _BYTE * size)
        return found, ways


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * _BASE + ord(character)) % (1 << 64)
    return value


def _forward(ways: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Log probability of reaching each place; `reach` holds the places before."""
    slots = len(reach)
    reach = np.concatenate((reach, np.empty((len(ways), reach.shape[1]))))
    for end in range(len(ways)):
        sums = reach[end : end + slots] + ways[end]
        top = sums.max(axis=0)
        reach[end + slots] = top + np.log(np.exp(sums - top).sum(axis=0))
    return reach


def _same_length(words: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and characters [place, word] of words that have one length, of not too many at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    ordered, start = lengths[order], 0
    while start < len(order):
        size = int(ordered[start])
        stop = min(int(np.searchsorted(ordered, size, "right")), start + max(1, BLOCK // (size * min(size, longest))))
        own = order[start:stop]
        codes = np.frombuffer("".join([words[i] for i in own]).encode("utf-32-le"), np.uint32)
        yield own, codes.reshape(len(own), size).T
        start = stop
