"""Shingle sets as sorted arrays of 64-bit hashes, and their bottom-k sketches (the k smallest hashes of each set)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from periodgrid.llm.components import SpanningForest

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` over ``shingle_words``-word shingles.

    ``miss_chance`` bounds the sketch filter's false negative probability for a pair exactly at the threshold.
    The probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.needed_overlap < 1
        ):
            raise ValueError(
                "needs a positive shingle length, a percentage, and a sketch large enough for both"
            )

    @cached_property
    def needed_overlap(self) -> int:
        """Minimum shared hashes in a pair's union sketch to qualify for verification, based on the binomial tail."""
        k = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
            for hits in range(k)
        )
        return min(
            sum(probability <= self.miss_chance for probability in cdf),
            k * self.percent // 100,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text.

        Lowercasing and splitting operate on bytes, so they are intentionally ASCII-only.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
        for offset in range(width):
            shingles += word_hashes[offset : offset + len(shingles)]
            for multiplier in HASH_MULTIPLIERS:
                shingles *= multiplier
                shingles ^= shingles >> np.uint64(31)
        sorted_hashes = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def estimates_pass(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the padded sketches in ``candidates`` that overlap ``sketch`` enough to be verified."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
        )
        in_both = np.zeros(merged.shape, bool)
        in_both[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union = (merged != PADDING) & (
            np.cumsum(~in_both, axis=1) <= self.sketch_size
        )
        overlap = (in_union & in_both).sum(axis=1)
        union_size = (in_union & ~in_both).sum(axis=1)
        return overlap * self.sketch_size >= union_size * self.needed_overlap

    def links(
        self,
        shingle_sets: Sequence[np.ndarray],
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return verified spanning-forest edges connecting similar sets between indices ``probes`` and ``targets``."""
        sketches = np.full((len(shingle_sets), self.sketch_size), PADDING)
        for sketch, hashes in zip(sketches, shingle_sets):
            sketch[: len(hashes)] = hashes[: self.sketch_size]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        forest = SpanningForest(len(shingle_sets))
        probed = np.zeros(len(shingle_sets), bool)
        unique_hashes, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(unique_hashes), bool)
        for probe in probes.tolist():
            probed[probe] = True
            candidates = forest.apart(probe, targets[~probed[targets]])
            candidates = candidates[
                self.estimates_pass(sketches[probe], sketches[candidates])
            ]
            if len(candidates):
                in_probe[encoded_sets[probe]] = True
                hits = in_probe[
                    np.concatenate(
                        [encoded_sets[candidate] for candidate in candidates]
                    )
                ]
                in_probe[encoded_sets[probe]] = False
                overlap = np.add.reduceat(
                    hits,
                    np.cumsum(sizes[candidates]) - sizes[candidates],
                    dtype=np.int64,
                )
                forest.join(
                    probe,
                    candidates[
                        100 * overlap
                        >= self.percent * (sizes[probe] + sizes[candidates] - overlap)
                    ],
                )
        return forest.links
