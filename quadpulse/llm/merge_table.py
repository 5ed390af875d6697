"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap greedy
tokenization can therefore be verified, and only the words that fail need the merge loop.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from quadpulse.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

_NOT_FOUND = -1
# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_LONG_WORD_LENGTH = 48


class MergeTable:
    """A tokenizer's BPE merge rules over token ids. A word is a sequence of base symbol ids."""

    def __init__(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]], size: int
    ):
        """`merges` holds (left, right, merged) in rank order; all ids must be less than `size`."""
        self._size = size
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._merged = merged.copy()
        self._rank_by_pair = dict(
            zip((left * size + right).tolist(), range(len(merged)))
        )
        self._ranks = _VectorizedLookup(self._rank_by_pair)
        self._made_at, self._left, self._right = np.full((3, size), _NOT_FOUND)
        self._made_at[merged] = ranks = np.arange(len(merged))
        self._left[merged], self._right[merged] = left, right
        max_part_rank = np.maximum(self._made_at[left], self._made_at[right])
        if np.any(self._made_at[merged] != ranks) or np.any(max_part_rank >= ranks):
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )
        self._build_trie(symbols, merges, self._compatible(left, right, ranks))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets` and return their tokens and token offsets."""
        tokens, token_offsets = self.propose(symbols, offsets)
        invalid = self.failing_words(tokens, token_offsets)
        starts = token_offsets[:-1].copy()
        sizes = np.diff(token_offsets)
        chunks = [tokens]
        num_tokens = len(tokens)
        for words, exact_tokens, exact_offsets in self._merge_exactly(
            symbols, offsets, invalid
        ):
            starts[words], sizes[words] = num_tokens + exact_offsets[:-1], np.diff(
                exact_offsets
            )
            chunks.append(exact_tokens)
            num_tokens += len(exact_tokens)
        return np.concatenate(chunks)[concat_ranges(starts, sizes)], sizes_to_offsets(
            sizes
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word from left to right by greedy longest match."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match, match_end = np.empty((2, len(symbols)), np.int64)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(active):
            nodes = self._children(nodes * self._size + symbols[active + depth])
            active = active[nodes != _NOT_FOUND]
            nodes = nodes[nodes != _NOT_FOUND]
            depth = depth + 1
            is_token = self._token_at[nodes] != _NOT_FOUND
            longest_match[active[is_token]] = self._token_at[nodes[is_token]]
            match_end[active[is_token]] = active[is_token] + depth
            in_word = active + depth < word_end[active]
            active, nodes = active[in_word], nodes[in_word]

        is_start = np.zeros(len(symbols) + 1, bool)
        is_start[offsets] = True
        frontier = np.flatnonzero(is_start[:-1])
        while len(frontier):
            frontier = match_end[frontier]
            frontier = frontier[~is_start[frontier]]
            is_start[frontier] = True
        token_starts = np.flatnonzero(is_start)
        return longest_match[token_starts[:-1]], np.searchsorted(token_starts, offsets)

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words with an adjacent token pair that BPE would not produce."""
        word_ids = segment_ids(offsets)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        rank_limit = np.full(len(pairs), len(self._merged))
        is_valid = self._compatible(tokens[pairs], tokens[pairs + 1], rank_limit)
        return np.unique(word_ids[pairs[~is_valid]])

    def _merge_exactly(
        self, symbols: np.ndarray, offsets: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (words, tokens, offsets) from exact BPE: lowest rank first, leftmost on ties.

        Words of equal length are stacked into a matrix. Each iteration applies one merge per row,
        and the rows that were merged are carried over to the matrix for the next shorter length.
        """
        sizes = np.diff(offsets)[words]
        for word in words[sizes > _LONG_WORD_LENGTH]:
            tokens = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            yield np.array([word]), np.array(tokens), np.array([0, len(tokens)])

        max_width = min(sizes.max(initial=1), _LONG_WORD_LENGTH)
        active = words[:0]
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_words = words[sizes == width]
            active = np.concatenate([active, new_words])
            matrix = np.concatenate(
                [matrix, symbols[offsets[new_words, None] + np.arange(width)]]
            )
            ranks = self._ranks((matrix[:, :-1] * self._size + matrix[:, 1:]).ravel())
            ranks = np.where(ranks == _NOT_FOUND, len(self._merged), ranks).reshape(
                -1, width - 1
            )
            positions = ranks.argmin(axis=1)
            min_ranks = ranks.min(axis=1)
            done = min_ranks == len(self._merged)
            yield active[done], matrix[done].ravel(), np.arange(done.sum() + 1) * width
            active = active[~done]
            matrix = matrix[~done]
            positions = positions[~done]
            matrix = np.where(
                np.arange(width - 1) < positions[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(active)), positions] = self._merged[min_ranks[~done]]
        yield active, matrix.ravel(), np.arange(len(active) + 1)

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one word of any length, using a min-heap and a doubly linked list."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        get_rank = self._rank_by_pair.get
        size = self._size
        ranks = (
            get_rank(left * size + right) for left, right in zip(tokens, tokens[1:])
        )
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                right_pos == end
                or get_rank(tokens[pos] * size + tokens[right_pos]) != rank
            ):
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), _NOT_FOUND
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left >= 0 and right < end:
                    if (
                        rank := get_rank(tokens[left] * size + tokens[right])
                    ) is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != _NOT_FOUND]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` would cross each token pair's boundary.

        Undoing the tokens' own merges in reverse order gives every pair that was ever adjacent at
        the boundary, and the rank up to which it stayed adjacent.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self._ranks(left * self._size + right)
            crosses_boundary = (rank != _NOT_FOUND) & (rank < rank_limit)
            is_valid[pending[crosses_boundary]] = False
            max_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = ~crosses_boundary & (max_rank != _NOT_FOUND)
            pending = pending[active]
            left = left[active]
            right = right[active]
            max_rank = max_rank[active]
            undo_right = self._made_at[right] == max_rank
            # Ties merge leftmost first, so a boundary merge precedes the right token's own merge.
            rank_limit = max_rank + undo_right
            left = np.where(undo_right, left, self._right[left])
            right = np.where(undo_right, self._left[right], right)
        return is_valid

    def _build_trie(self, symbols, merges, valid_mask: np.ndarray) -> None:
        """Build a trie of the tokens that are the encoding of their own text; no others occur."""
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for (left, right, merged), is_valid in zip(merges, valid_mask):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        children, terminal_nodes = {}, []
        for sequence in token_symbols.values():
            node = 0
            for symbol in sequence:
                node = children.setdefault(
                    node * self._size + symbol, len(children) + 1
                )
            terminal_nodes.append(node)
        self._children = _VectorizedLookup(children)
        self._token_at = np.full(len(children) + 1, _NOT_FOUND)
        self._token_at[terminal_nodes] = list(token_symbols)


class _VectorizedLookup:
    """An integer mapping that looks up an array of keys at once; missing keys give _NOT_FOUND."""

    def __init__(self, mapping: dict[int, int]):
        self._keys = pd.Index(list(mapping), dtype=np.int64)
        self._values = np.array([*mapping.values(), _NOT_FOUND])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]
