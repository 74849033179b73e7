"""Binary fuse filter: a static membership filter for 64-bit keys, at just over two bytes per key.

Each key maps to one cell in each of three adjacent segments, and the cells are assigned so that
they XOR to the key's fingerprint (Graf and Lemire, 2022). There are no false negatives, and the
false positive rate is 1 in 65,536.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from cabstand.llm.text import mix64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned keys, retrying with new seeds and increasing capacity."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for three cells per key.
        segment_bits = min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_segments = max(math.ceil(capacity / (1 << segment_bits)), 3)
        for seed in count():
            cells = np.zeros((n_segments + seed // 4) << segment_bits, np.uint16)
            candidate = cls(seed, segment_bits, cells)
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[positions]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape `(3, len(keys))`, and their fingerprints."""
        hashes = mix64(keys + np.uint64(self.seed))
        segment = (hashes >> 32) * ((len(self.cells) >> self.segment_bits) - 2) >> 32
        offset_bits = mix64(hashes)
        mask = (1 << self.segment_bits) - 1
        positions = [
            (segment + n) << self.segment_bits | offset_bits >> 20 * n & mask
            for n in range(3)
        ]
        return np.stack(positions).view(np.int64), hashes.astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign the cells in reverse order."""
        positions, fingerprints = self._locate(keys)
        degrees = np.bincount(positions.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, positions.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singletons = np.flatnonzero(degrees == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = positions[:, peeled].ravel()
            np.subtract.at(degrees, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[degrees[affected_cells] == 1]
        if degrees.any():
            return False
        for peeled, target_cells in reversed(rounds):
            current_xor = np.bitwise_xor.reduce(self.cells[positions[:, peeled]])
            self.cells[target_cells] = fingerprints[peeled] ^ current_xor
        return True
