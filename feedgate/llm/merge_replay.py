"""Apply a vocabulary's BPE merges to a batch of words in rank order.

The words are concatenated with separators, and each token is identified by the offset of its first
byte. An inverted index maps each rank to the positions of the adjacent pairs that would merge into
that token. A merge is applied at all its positions in one step, and only the neighbouring pairs
are reindexed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedgate.llm.batches import to_list_array

_NO_TOKEN = -1
_NO_MERGE = 2**31 - 1
_ENQUEUE_BATCH_SIZE = 2**18


class MergeTable:
    """Maps token pairs to merged tokens. A pair can merge if its concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[2**63 - 1] = _NO_MERGE
        self.ranks = dict(ranks)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = np.array(sorted(merges))
        self._merged = np.array([merges[pair] for pair in sorted(merges)], np.int32)

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = (np.int64(left) << 32) + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)


def replay_merges(words: Sequence[bytes], table: MergeTable) -> pa.ListArray:
    """Return each word's token ids, as if always merging the lowest-ranked, leftmost pair first.

    A word in the vocabulary is encoded as one token, even if no merge sequence produces it.
    """
    replayer = _MergeReplayer(words, table)
    while replayer.due:
        replayer.merge(heappop(replayer.due))
    return replayer.token_lists()


class _MergeReplayer:
    def __init__(self, words: Sequence[bytes], table: MergeTable):
        self.due: list[int] = []
        self._table = table
        self._positions: dict[int, list[np.ndarray]] = {}
        widths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._gaps = np.append(0, widths.cumsum())
        self._tokens = table.byte_tokens[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        word_tokens = np.array(
            [table.ranks.get(word, _NO_TOKEN) for word in words], np.int32
        )
        in_vocab = word_tokens != _NO_TOKEN
        self._tokens[self._gaps] = self._tokens[1:][in_vocab.repeat(widths)] = _NO_TOKEN
        self._tokens[self._gaps[:-1][in_vocab] + 1] = word_tokens[in_vocab]

        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._following = positions + 1
        self._preceding = positions - 1
        self._filed_under = np.full_like(positions, _NO_MERGE)
        for start in range(0, len(positions) - 1, _ENQUEUE_BATCH_SIZE):
            self._file_pairs(positions[:-1][start : start + _ENQUEUE_BATCH_SIZE])

    def merge(self, rank: int) -> None:
        candidates = np.sort(np.concatenate(self._positions.pop(rank)))
        is_current = self._filed_under[candidates] == rank
        is_current[1:] &= candidates[1:] != candidates[:-1]
        if not is_current.any():
            return
        non_overlapping = self._without_overlaps(candidates[is_current])
        left_pos = self._until_a_lower_rank_opens(non_overlapping, rank)
        if len(left_pos) < len(non_overlapping):
            self._file(rank, candidates[is_current])
        right_pos = self._following[left_pos]
        next_pos = self._following[right_pos]
        self._tokens[left_pos], self._tokens[right_pos] = rank, _NO_TOKEN
        self._following[left_pos], self._preceding[next_pos] = next_pos, left_pos
        self._filed_under[right_pos] = _NO_MERGE
        self._file_pairs(np.concatenate([self._preceding[left_pos], left_pos]))

    def token_lists(self) -> pa.ListArray:
        starts = np.flatnonzero(self._tokens != _NO_TOKEN)
        return to_list_array(
            self._tokens[starts], np.diff(starts.searchsorted(self._gaps))
        )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in a run like `aaaaa`."""
        overlaps = self._following[left_pos[:-1]] == left_pos[1:]
        if not overlaps.any():
            return left_pos
        indices = np.arange(len(left_pos))
        run_starts = np.maximum.accumulate(indices * ~np.append(False, overlaps))
        return left_pos[(indices - run_starts) % 2 == 0]

    def _until_a_lower_rank_opens(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Keep each word's merges up to and including the first to create a lower-ranked pair.

        That pair takes priority, so the word's remaining merges must be deferred.
        """
        next_pos = self._following[self._following[left_pos]]
        prev_tokens = self._tokens[self._preceding[left_pos]]
        prev_tokens[1:][next_pos[:-1] == left_pos[1:]] = rank
        new_ranks = self._table.merged(prev_tokens, rank), self._table.merged(
            rank, self._tokens[next_pos]
        )
        preempts = np.minimum(*new_ranks) < rank
        if not preempts.any():
            return left_pos
        word_ids = self._gaps.searchsorted(left_pos)
        prior_preemptions = preempts.cumsum() - preempts
        return left_pos[
            prior_preemptions == prior_preemptions[word_ids.searchsorted(word_ids)]
        ]

    def _file_pairs(self, left_pos: np.ndarray) -> None:
        ranks = self._table.merged(
            self._tokens[left_pos], self._tokens[self._following[left_pos]]
        )
        self._filed_under[left_pos] = ranks
        order = ranks.argsort()
        ranks, left_pos = ranks[order], left_pos[order]
        bounds = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        for rank, (start, stop) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds), strict=True
        ):
            if rank != _NO_MERGE:
                self._file(rank, left_pos[start:stop])

    def _file(self, rank: int, left_pos: np.ndarray) -> None:
        if rank not in self._positions:
            self._positions[rank] = []
            heappush(self.due, rank)
        self._positions[rank].append(left_pos)
