"""The probe side of an exact set-containment join, using the PPJoin filters (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np

from scorelab.llm.batches import expand_ranges, sizes_to_offsets, sorted_distinct


class ContainmentIndex:
    """An inverted index that finds every block containing at least a ``threshold`` fraction of a template's tokens.

    Tokens are integer ids below ``n_tokens``. Any id assignment gives the same result, but the filters prune best
    when ids are ordered from the rarest token to the most frequent.
    """

    def __init__(
        self, templates: Sequence[Iterable[int]], n_tokens: int, threshold: float
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        token_sets = [sorted(set(template)) for template in templates]
        self._n_tokens = n_tokens
        self._tokens = np.concatenate(token_sets)
        self._starts = sizes_to_offsets([len(tokens) for tokens in token_sets])
        self._needed = np.array(
            [math.ceil(Fraction(str(threshold)) * len(tokens)) for tokens in token_sets]
        )

        # Prefix filter: a block with none of a template's first `size - needed + 1` tokens cannot reach the threshold.
        template_ids, prefix_idx = expand_ranges(
            self._starts[:-1], self._starts[1:] - self._needed + 1
        )
        token_order = np.argsort(self._tokens[prefix_idx], kind="stable")
        self._postings = template_ids[token_order]
        self._posting_starts = np.searchsorted(
            self._tokens[prefix_idx][token_order], np.arange(n_tokens + 1)
        )

    def matches(
        self, blocks: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block and template ids of all matches, given the block and token id of each token occurrence."""
        block_token_keys = sorted_distinct(blocks * self._n_tokens + tokens)
        block_ids, template_ids = self._candidates(block_token_keys)
        pair_idx, token_idx = expand_ranges(
            self._starts[template_ids], self._starts[template_ids + 1]
        )
        lookup_keys = block_ids[pair_idx] * self._n_tokens + self._tokens[token_idx]
        is_shared = (
            block_token_keys.take(
                np.searchsorted(block_token_keys, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        meets_threshold = (
            np.bincount(pair_idx, is_shared, len(block_ids))
            >= self._needed[template_ids]
        )
        return block_ids[meets_threshold], template_ids[meets_threshold]

    def _candidates(
        self, block_token_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (block, template) pairs that pass the prefix, length and positional filters."""
        blocks, tokens = np.divmod(block_token_keys, self._n_tokens)
        key_idx, posting_idx = expand_ranges(
            self._posting_starts[tokens], self._posting_starts[tokens + 1]
        )
        block_ids, template_ids = blocks[key_idx], self._postings[posting_idx]
        starts, stops = np.searchsorted(blocks, block_ids), np.searchsorted(
            blocks, block_ids, "right"
        )
        length_mask = stops - starts >= self._needed[template_ids]
        key_idx, block_ids, template_ids, stops = (
            values[length_mask] for values in (key_idx, block_ids, template_ids, stops)
        )
        position_mask = stops - key_idx >= self._needed[template_ids]
        return np.divmod(
            sorted_distinct(
                (block_ids * len(self._needed) + template_ids)[position_mask]
            ),
            len(self._needed),
        )
