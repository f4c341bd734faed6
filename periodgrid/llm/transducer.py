"""A SentencePiece BPE model, compiled to a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded on its own,
yields the same two pieces. This defines a nondeterministic automaton with exactly one accepting path per text.
Each *hypothesis* tracks the prefix of the current piece and the pieces allowed after the previous one. Weighted
determinisation turns the automaton into a transducer: a state is a set of hypotheses, each with a *residual*
(its token count above the minimum), and a transition emits the token count common to all hypotheses.

States are built lazily on first use, like the lazy DFA of a regular-expression engine.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import sentencepiece

SPACE_MARKER = "▁"
NO_MERGE = float("inf")
# The caches are cleared and rebuilt beyond this many transitions, to bound worker memory.
MAX_TRANSITIONS = 500_000
# Texts that expose an unsupported model type, normalisation or unknown-character handling.
PROBE_TEXTS = (
    "  two  spaces ",
    "Ｆull ﬁ Ǻ\n\ttabs",
    "internationalisation <s> 12345",
    "\U000e0041\U000e0042 梦",
)

# A serialised state that another process can restore: (previous piece, prefix, residual) for each hypothesis.
StateName = list[tuple[int, str, int]]


class PieceModel:
    """The sorted vocabulary of pieces that BPE can produce, and the rules for which can be adjacent.

    Each merge step that builds a piece is a *phase* of its first and last parts. A phase is stored as
    the part, the cost of the merge that ends the phase, and the maximum cost of any prior merge.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.costs = {piece: -score for piece, score in scores.items()}
        candidates = set(scores) | {char for piece in scores for char in piece}
        histories = {
            piece: history
            for piece in candidates
            if (history := self._history(piece))[-1][0] == piece
        }
        self.pieces = sorted(histories)
        piece_to_idx = {piece: idx for idx, piece in enumerate(self.pieces)}
        self.partners: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for piece, cost in self.costs.items():
            for split_pos in range(1, len(piece)):
                if (
                    piece[:split_pos] in piece_to_idx
                    and piece[split_pos:] in piece_to_idx
                ):
                    self.partners[piece[:split_pos]].append(
                        (piece_to_idx[piece[split_pos:]], cost)
                    )
        phases = sorted(
            (piece_to_idx[first], piece_to_idx[piece], next_cost, prior_max)
            for piece, history in histories.items()
            for first, _, next_cost, prior_max in history
        )
        first_parts, self.owners, self.endings, self.earlier = map(
            np.array, zip(*phases)
        )
        self.phases_from = np.searchsorted(first_parts, np.arange(len(self.pieces) + 1))

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a BPE model with byte fallback, a dummy prefix and no normalisation. Raise ValueError for any other."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_tokens = (
            token
            for token in range(processor.get_piece_size())
            if not any(check(token) for check in special_checks)
        )
        model = cls(
            {
                processor.id_to_piece(token): processor.get_score(token)
                for token in normal_tokens
            }
        )
        if list(map(Transducer(model).count, PROBE_TEXTS)) != [
            len(processor.encode(probe)) for probe in PROBE_TEXTS
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        return model

    def weight(self, piece: str) -> int:
        """Return a piece's token count: one, or one per byte for an out-of-vocabulary character."""
        return 1 if piece in self.costs else len(piece.encode())

    def followers(self, prev_idx: int) -> int:
        """Return a bitmask of the pieces that may follow piece ``prev_idx``. Any piece may follow -1 (start of text).

        A pair is excluded if, in overlapping phases, a merge across the boundary costs less than the next
        merge within either piece. Ties go to the leftmost merge.
        """
        allowed = np.ones(len(self.pieces), bool)
        for _, last, next_cost, prior_max in (
            self._history(self.pieces[prev_idx]) if prev_idx >= 0 else ()
        ):
            boundary_merges = [
                merge for merge in self.partners.get(last, ()) if merge[1] < next_cost
            ]
            if boundary_merges:
                parts, costs = map(np.array, zip(*boundary_merges))
                starts = self.phases_from[parts]
                sizes = self.phases_from[parts + 1] - self.phases_from[parts]
                phases = np.repeat(
                    starts - np.cumsum(sizes) + sizes, sizes
                ) + np.arange(sizes.sum())
                right_next_cost = self.endings[phases]
                right_prior_max = self.earlier[phases]
                overlaps = (
                    prior_max <= np.maximum(right_next_cost, right_prior_max)
                ) & (right_prior_max < max(next_cost, prior_max))
                allowed[
                    self.owners[
                        phases[overlaps & (np.repeat(costs, sizes) <= right_next_cost)]
                    ]
                ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def span(self, prefix: str) -> range:
        """Return the index range of the pieces that start with ``prefix``."""
        start = bisect_left(self.pieces, prefix)
        return range(
            start,
            bisect_right(
                self.pieces, prefix, start, key=lambda piece: piece[: len(prefix)]
            ),
        )

    def _history(self, text: str) -> list[tuple[str, str, float, float]]:
        """Return (first part, last part, next merge cost, maximum prior cost) for each BPE step on ``text``."""
        parts, steps = list(text), []
        while True:
            pairs = (
                (self.costs.get(parts[pos] + parts[pos + 1], NO_MERGE), pos)
                for pos in range(len(parts) - 1)
            )
            cost, pos = min(pairs, default=(NO_MERGE, 0))
            steps.append((parts[0], parts[-1], cost))
            if cost == NO_MERGE:
                prior_maxima = accumulate(
                    (step[2] for step in steps), max, initial=-NO_MERGE
                )
                return [
                    (*step, prior_max) for step, prior_max in zip(steps, prior_maxima)
                ]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


class PieceHypothesis(dict):
    """A partially matched piece. Maps a character to the next hypothesis, or to None if no allowed piece matches."""

    __slots__ = (
        "allowed",
        "first",
        "is_open",
        "is_whole",
        "number",
        "prefix",
        "previous",
    )

    def __init__(
        self,
        hypothesis_id: int,
        prev_idx: int,
        prefix: str,
        first: int,
        allowed: int,
        is_complete: bool,
    ) -> None:
        self.number = hypothesis_id
        self.previous = prev_idx
        self.prefix = prefix
        self.first = first
        self.allowed = allowed
        self.is_whole = is_complete
        self.is_open = allowed > is_complete


class State(dict):
    """Maps a character to (next state, tokens emitted). ``pending`` tokens are added if the text ends here."""

    __slots__ = ("owner", "pending", "threads")

    def __init__(self, transducer: Transducer, hypotheses: tuple[int, ...]) -> None:
        # Alternating hypothesis ids and residuals. The last hypothesis has just completed a piece.
        self.owner = transducer
        self.threads = hypotheses
        self.pending = hypotheses[-1]

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = transition = self.owner.transition(
            self, SPACE_MARKER if char == " " else char
        )
        return transition


class Transducer:
    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._clear()

    def __reduce__(self) -> tuple:
        return Transducer, (self.model,)

    def count(self, text: str) -> int:
        """Return the number of tokens in a complete text."""
        state, emitted = self.run(self.start(), f"{SPACE_MARKER}{text}" if text else "")
        return emitted + state.pending

    def start(self) -> State:
        return self.restore([(-1, "", 0)])

    @staticmethod
    def run(state: State, text: str) -> tuple[State, int]:
        total = 0
        for char in text:
            state, emitted = state[char]
            total += emitted
        return state, total

    def first_reset(self, text: str) -> int | None:
        """Return the first interior offset no piece can span, if any. From there, all states act as the start state."""
        pairs = (
            text[pos - 1 : pos + 1].replace(" ", SPACE_MARKER)
            for pos in range(1, len(text))
        )
        return next(
            (pos for pos, pair in enumerate(pairs, 1) if pair not in self._inner_pairs),
            None,
        )

    def name(self, state: State) -> StateName:
        return [
            (hypothesis.previous, hypothesis.prefix, residual)
            for hypothesis, residual in self._threads_of(state)
        ]

    def restore(self, state_name: StateName) -> State:
        """Restore a serialised state. This may clear the caches, so states obtained earlier must not be reused."""
        if self._n_transitions > MAX_TRANSITIONS:
            self._clear()
        hypotheses = []
        for prev_idx, prefix, residual in state_name:
            hypothesis = self._after(prev_idx)
            for char in prefix:
                hypothesis = self._extend(hypothesis, char)
            hypotheses += hypothesis.number, residual
        return self._state(hypotheses)

    def transition(self, state: State, char: str) -> tuple[State, int]:
        self._n_transitions += 1
        hypotheses = []
        completed = (self._after(-1).number, state.pending + self.model.weight(char))
        for hypothesis, residual in self._threads_of(state):
            extended = (
                hypothesis[char]
                if char in hypothesis
                else self._extend(hypothesis, char)
            )
            if extended is None:
                continue
            if extended.is_open:
                hypotheses += extended.number, residual
            if extended.is_whole:
                completed = (
                    self._after(extended.first).number,
                    residual + self.model.weight(extended.prefix),
                )
        hypotheses += completed
        emitted = min(hypotheses[1::2])
        hypotheses[1::2] = [residual - emitted for residual in hypotheses[1::2]]
        return self._state(hypotheses), emitted

    def _clear(self) -> None:
        self._states: dict[tuple[int, ...], State] = {}
        self._threads: list[PieceHypothesis] = []
        self._thread_by_future: dict[tuple[str, int], PieceHypothesis] = {}
        self._thread_after: dict[int, PieceHypothesis] = {}
        self._spans: dict[str, range] = {}
        self._inner_pairs = {
            piece[pos : pos + 2]
            for piece in self.model.pieces
            for pos in range(len(piece) - 1)
        }
        self._n_transitions = 0

    def _threads_of(self, state: State) -> zip:
        return zip(
            map(self._threads.__getitem__, state.threads[::2]), state.threads[1::2]
        )

    def _state(self, hypotheses: list[int]) -> State:
        key = tuple(hypotheses)
        if key not in self._states:
            self._states[key] = State(self, key)
        return self._states[key]

    def _after(self, prev_idx: int) -> PieceHypothesis:
        if prev_idx not in self._thread_after:
            self._thread_after[prev_idx] = self._thread(
                prev_idx, "", 0, self.model.followers(prev_idx)
            )
        return self._thread_after[prev_idx]

    def _extend(self, hypothesis: PieceHypothesis, char: str) -> PieceHypothesis | None:
        prefix = hypothesis.prefix + char
        if prefix not in self._spans:
            self._spans[prefix] = self.model.span(prefix)
        span = self._spans[prefix]
        allowed = span and (hypothesis.allowed >> (span.start - hypothesis.first)) & (
            (1 << len(span)) - 1
        )
        hypothesis[char] = (
            self._thread(hypothesis.previous, prefix, span.start, allowed)
            if allowed
            else None
        )
        return hypothesis[char]

    def _thread(
        self, prev_idx: int, prefix: str, first: int, allowed: int
    ) -> PieceHypothesis:
        """Get or create a hypothesis, deduplicated by prefix and allowed pieces regardless of the previous piece."""
        if (prefix, allowed) not in self._thread_by_future:
            is_complete = bool(allowed & 1) and self.model.pieces[first] == prefix
            self._threads.append(
                PieceHypothesis(
                    len(self._threads), prev_idx, prefix, first, allowed, is_complete
                )
            )
            self._thread_by_future[prefix, allowed] = self._threads[-1]
        return self._thread_by_future[prefix, allowed]
