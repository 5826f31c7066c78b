"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def roc_auc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    scores = group_by_key(labeled_scores)
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in scores[True]
        for negative in scores[False]
    )
    return u_statistic / len(scores[True]) / len(scores[False])
