"""Segment words into pieces with a Viterbi search that reuses work across common prefixes.

Iterating over sorted distinct words is a depth-first traversal of their trie. Forward scores for
the current path are kept on a stack, so each node is scored once, however many words share it.

A unigram model selects the highest-scoring path. In a BPE model the scores are merge ranks, and the
correct segmentation is the only path on which re-encoding each adjacent pair of pieces yields the
same pair. The search allows only those transitions for BPE, so it reproduces the reference token
IDs for both model types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import inf
from typing import Any

from stowage.llm.piece_model import PieceType, PieceModel

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class _LazyCache(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable[[str], Any]):
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        return self.setdefault(key, self._compute(key))


class Segmenter:
    """Segments words into pieces. Cached transitions are never evicted, so bound the input size."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        self._is_bpe = model.is_bpe
        self._ids = {text: [token_id] for text, token_id in ids.items()}
        self._scores = {
            text: model.pieces[token_id].score for text, token_id in ids.items()
        }
        self._prefixes = {text[:end] for text in ids for end in range(len(text))}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._unknown_id = model.unknown_id
        self._byte_ids = [
            token_id for _, token_id in sorted(model.ids_of(PieceType.BYTE).items())
        ]
        self._steps_from = _LazyCache(
            lambda prefix: _LazyCache(partial(self._step, prefix))
        )
        self._endings, self._stages = _LazyCache(self._ending), _LazyCache(self._merges)

    def walk(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token IDs of each word."""
        get_ids, is_bpe = self._ids.get, self._is_bpe
        # One entry per node on the current trie path: (forward score, last piece, transitions).
        stack = [(0.0, "", self._steps_from[""])]
        prev_word = ""
        for word in sorted_words:
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            del stack[depth + 1 :]

            transitions = stack[-1][2]
            for char in word[depth:]:
                transitions, candidates = transitions[char]
                best_score, best_piece = -inf, ""
                for piece, offset, score, may_follow in candidates:
                    prev_score, prev_piece, _ = stack[offset]
                    if prev_score + score > best_score and (
                        not is_bpe or may_follow[prev_piece]
                    ):
                        best_score, best_piece = prev_score + score, piece
                        if is_bpe:
                            break
                stack.append((best_score, best_piece, transitions))

            ids, end = [], len(word)
            while end:
                piece = stack[end][1]
                ids += get_ids(piece) or self._fallback(piece)[::-1]
                end -= len(piece)
            ids.reverse()
            yield ids
            prev_word = word

    def _may_follow(self, right: str, left: str) -> bool:
        """Return whether BPE allows `right` after `left`, which is '' at the start of a word.

        Replays both pieces' merges in priority order and rejects the pair if a merge across their
        boundary would be applied first.
        """
        left_stages = self._stages[left]
        right_stages = self._stages[right]
        if not left_stages or not right_stages:
            return bool(right_stages)
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_score = self._scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True

    def _step(self, prefix: str, char: str) -> tuple[_LazyCache, list[tuple]]:
        """Return the transitions after `char` and the pieces that end with it, longest first."""
        suffixes = [prefix[start:] + char for start in range(len(prefix) + 1)]
        matches = (
            piece for piece in suffixes if piece in self._scores or piece == char
        )
        next_prefix = next((piece for piece in suffixes if piece in self._prefixes), "")
        return self._steps_from[next_prefix], [
            self._endings[piece] for piece in matches
        ]

    def _ending(self, piece: str) -> tuple[str, int, float, _LazyCache]:
        score = self._scores.get(piece, self._unknown_score)
        return piece, -len(piece), score, _LazyCache(partial(self._may_follow, piece))

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE merge stage of a piece.

        Returns an empty list if merging the piece's characters does not produce the piece.
        """
        symbols, stages = list(piece), []
        while len(symbols) > 1:
            pair_scores = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            if max(pair_scores) == -inf:
                return []
            stages.append((max(pair_scores), symbols[0], symbols[-1]))
            i = pair_scores.index(max(pair_scores))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*stages, (-inf, piece, piece)]

    def _fallback(self, char: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown_id]
        return [self._byte_ids[byte] for byte in char.encode()]
