"""Batch byte-pair encoding (BPE) by traversing a trie of the input words.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. The encoding of a prefix is thus
determined by its last token: the only token that ends there and is compatible with the preceding
one. This state is computed once per trie node, however many words share the prefix, and merges
are never replayed.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

_CACHE_SIZE = 1 << 17
_WORD_KEY = None


class Merges:
    """A vocabulary's BPE merge rules, defined over its base symbol ids.

    Args:
        symbols: Ids of the base tokens, which are not produced by any merge.
        merges: Mapping from each token pair to its merged token, in rank order.
    """

    def __init__(self, symbols: Iterable[int], merges: Mapping[tuple[int, int], int]):
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._born = dict.fromkeys(symbols, -1)
        self._parts = {}
        expansions = {symbol: (symbol,) for symbol in self._born}
        for rank, ((left, right), token) in enumerate(merges.items()):
            # Skip merges that earlier ones always preempt, since their tokens are unreachable.
            if (
                left in expansions
                and right in expansions
                and self.stay_apart(left, right, rank)
            ):
                expansions[token] = expansions[left] + expansions[right]
                self._born[token], self._parts[token] = rank, (left, right)
        self._tokens = {symbols: token for token, symbols in expansions.items()}
        self._prefixes = {
            seq[:end] for seq in self._tokens for end in range(len(seq) + 1)
        }

    def extend(
        self, suffix: tuple[int, ...], symbol: int
    ) -> tuple[tuple[int, ...], list]:
        """Append ``symbol``; return the longest suffix that prefixes a token, and tokens ending here."""
        suffix += (symbol,)
        while suffix not in self._prefixes:
            suffix = suffix[1:]
        suffixes = (suffix[start:] for start in range(len(suffix)))
        return suffix, [
            (self._tokens[seq], len(seq)) for seq in suffixes if seq in self._tokens
        ]

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so a cross-boundary merge takes precedence.
                rank_limit = self._born[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class TrieEncoder:
    """BPE word encoder that caches recent transitions and compatibility checks across calls."""

    def __init__(self, merges: Merges):
        self._fits = lru_cache(_CACHE_SIZE)(merges.stay_apart)
        self._step = lru_cache(_CACHE_SIZE)(merges.extend)

    def encode(
        self, words: Iterable[tuple[Hashable, Sequence[int]]]
    ) -> Iterator[tuple[Hashable, list[int]]]:
        """Encode distinct ``(word, symbols)`` pairs, yielding ``(word, tokens)`` in any order."""
        trie = {}
        for word, symbols in words:
            node = trie
            for symbol in symbols:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[_WORD_KEY] = word

        extend_suffix = self._step
        is_compatible = self._fits
        # Maps each prefix length on the current path to its last token and that token's offset.
        path = {}
        stack = [(symbol, node, 1, ()) for symbol, node in trie.items()]
        while stack:
            symbol, node, depth, suffix = stack.pop()
            suffix, candidates = extend_suffix(suffix, symbol)
            for token, length in candidates:
                if length == depth or is_compatible(path[depth - length][0], token):
                    path[depth] = token, depth - length
                    break
            for symbol, child in node.items():
                if symbol is _WORD_KEY:
                    yield child, _backtrack_tokens(path, depth)
                else:
                    stack.append((symbol, child, depth + 1, suffix))


def _backtrack_tokens(path: dict[int, tuple[int, int]], depth: int) -> list[int]:
    tokens = []
    while depth:
        token, depth = path[depth]
        tokens.append(token)
    return tokens[::-1]
