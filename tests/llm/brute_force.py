"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def near_duplicates(
    docs: Sequence[tuple[int, str | None]], n: int, threshold: str
) -> list[tuple]:
    ngrams = {doc_id: shingles(text, n) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        and overlap >= Fraction(threshold) * (len(ngrams[a]) + len(ngrams[b]) - overlap)
    ]
    return [
        (node, len(ngrams[node]), label, node == label)
        for node, label in connected_components(list(ngrams), edges).items()
    ]


def edit_distances_by_end(pattern: Sequence, text: Sequence) -> list[int]:
    """For each end offset, return the minimum edit distance between the pattern and any substring ending there."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def count_best_fit_bins(lengths: Sequence[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)
