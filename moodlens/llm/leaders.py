"""The best entries of many groups, kept while scores pass by."""

from __future__ import annotations

import numpy as np

_LEAST = np.iinfo(np.int64).min


class Leaders:
    """For each group the ``k`` entries with the highest scores; of equal scores the smaller ids come first.

    Memory holds a few times ``k`` entries for each group, however many are offered.
    """

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        #: scores below this can't be among the best of their group any more
        self.bound = np.full(groups, _LEAST)
        self._held: list[tuple[np.ndarray, ...]] = []
        self._size, self._most = 0, max(1 << 18, 4 * groups * k)

    def offer(self, group: np.ndarray, score: np.ndarray, entry: np.ndarray) -> None:
        self._held.append((group, score, entry))
        self._size += len(group)
        if self._size > self._most:
            self._prune()

    def _prune(self) -> None:
        group, score, entry = (np.concatenate(part) for part in zip(*self._held))
        order = np.lexsort((entry, -score, group))
        group, score, entry = group[order], score[order], entry[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        last = place == self.k - 1
        self.bound[group[last]] = score[last]
        best = place < self.k
        self._held, self._size = [(group[best], score[best], entry[best])], int(best.sum())

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, scores and ids of the entries that are left."""
        if not self._held:
            return (np.zeros(0, np.int64),) * 3
        self._prune()
        return self._held[0]
