"""Prefix filtering with k-wise token signatures for set similarity joins.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are
sorted by ascending frequency and split into groups; a group of arity k is indexed by the
k-combinations of its tokens. A candidate that shares no signature contains at most k - 1 of a
group's tokens, so each additional token is a guaranteed mismatch. The prefix is extended until its
guaranteed mismatches exceed what the threshold allows, so similar sets always share a signature.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def allowed_misses(size: int, threshold_pct: int) -> int:
    """Return the maximum number of a set's tokens that a matching set may be missing."""
    return size * (100 - threshold_pct) // 100


def prefix_signatures(
    tokens: Sequence[tuple[int, int]], n_unshared: int, size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each signature to the size of the largest candidate set that could first match on it.

    Args:
        tokens: (token, arity) pairs for tokens that also occur in other sets, rarest first.
        n_unshared: the number of tokens unique to this set, each a guaranteed mismatch.
        size: the size of the set.
        threshold_pct: the minimum Jaccard similarity for a match, as a percentage.
    """
    max_misses = allowed_misses(size, threshold_pct)
    min_candidate_size = size - max_misses
    min_misses: dict[int, int] = {}
    # The group count grows with set size to keep groups small. A pair uses the smaller set's count.
    for scale in range(
        _scale(min_candidate_size, threshold_pct), _scale(size, threshold_pct) + 1
    ):
        signatures, misses = _build_prefix(tokens, n_unshared, max_misses, 2**scale)
        if misses <= max_misses:
            # Too few tokens to combine. Any match with no shared combination also falls back here.
            signatures += _build_prefix(
                [(token, 1) for token, _ in tokens], n_unshared, max_misses, 1
            )[0]
        for signature, prior_misses in signatures:
            min_misses[signature] = min(
                prior_misses, min_misses.get(signature, prior_misses)
            )
    return {
        signature: (size - misses) * (100 + threshold_pct) // threshold_pct - size
        for signature, misses in min_misses.items()
    }


def _scale(size: int, threshold_pct: int) -> int:
    return max(allowed_misses(size, threshold_pct).bit_length() - 1, 0)


def _build_prefix(
    tokens: Sequence[tuple[int, int]], misses: int, max_misses: int, n_groups: int
) -> tuple[list[tuple[int, int]], int]:
    """Return the prefix's (signature, prior mismatches) pairs and total guaranteed mismatches."""
    signatures = []
    groups = defaultdict(list)
    for token, arity in tokens:
        if misses > max_misses:
            break
        group = groups[arity, token % n_groups]
        signatures += [
            (token + sum(others), misses) for others in combinations(group, arity - 1)
        ]
        misses += len(group) >= arity - 1
        group.append(token)
    return signatures, misses
