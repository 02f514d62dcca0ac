"""Brute-force reference implementations that compute exact expected results."""

import hashlib
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import Docs


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def compute_duplicate_masks(
    docs: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Return a mask per document, marking elements in any window that also occurs in a document with a smaller id."""
    min_id_by_window: dict[Sequence, int] = {}
    for doc_id, items in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(items) - window_size + 1):
            min_id_by_window.setdefault(items[start : start + window_size], doc_id)
    masks = [[False] * len(items) for _, items in docs]
    for (doc_id, items), mask in zip(docs, masks, strict=True):
        for start in range(len(items) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[items[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
    return masks


def drop_masked(items: Sequence, mask: Sequence[bool]) -> list:
    return [item for item, is_masked in zip(items, mask, strict=True) if not is_masked]


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    )


def compute_jaccard_components(
    docs: Docs, shingle_size: int, threshold: float
) -> list[tuple[int | None, int, int | None]]:
    """Compare all pairs and return each row's id, shingle count and connected component."""
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    min_similarity, component_by_id = Fraction(str(threshold)), {
        doc_id: doc_id for doc_id, _ in docs
    }
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if min(
            len(left_set), len(right_set)
        ) * min_similarity.denominator < min_similarity.numerator * max(
            len(left_set), len(right_set)
        ):
            continue
        intersection_size = len(left_set & right_set)
        if (
            intersection_size
            >= min_similarity * (len(left_set) + len(right_set) - intersection_size)
            and component_by_id[left_id] != component_by_id[right_id]
        ):
            low, high = sorted((component_by_id[left_id], component_by_id[right_id]))
            component_by_id = {
                doc_id: low if label == high else label
                for doc_id, label in component_by_id.items()
            }
    return [
        (doc_id, len(shingle_set), component_by_id[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def compute_jaccard_edges(
    docs: Docs, shingle_size: int, threshold: float
) -> tuple[list[tuple], list[tuple]]:
    """Compare all pairs and return the edges between distinct texts, plus each row's id, representative and degree."""
    shingle_sets = [
        shingles(text, shingle_size) if doc_id is not None else frozenset()
        for doc_id, text in docs
    ]
    min_id_by_text: dict[str, int] = {}
    for doc_id, text in sorted(
        doc for doc, shingle_set in zip(docs, shingle_sets, strict=True) if shingle_set
    ):
        min_id_by_text.setdefault(text, doc_id)
    representatives = [
        min_id_by_text[text] if shingle_set else doc_id
        for (doc_id, text), shingle_set in zip(docs, shingle_sets, strict=True)
    ]
    min_similarity = Fraction(str(threshold))
    edges = set()
    degrees = [0] * len(docs)
    for i, j in combinations(
        [index for index, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    ):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if intersection_size >= min_similarity * union_size:
            degrees[i] += 1
            degrees[j] += 1
            if representatives[i] != representatives[j]:
                edges.add(
                    (
                        *sorted((representatives[i], representatives[j])),
                        intersection_size,
                        union_size,
                        intersection_size / union_size,
                    )
                )
    return sorted(edges), [
        (doc_id, *rest)
        for (doc_id, _), *rest in zip(docs, representatives, degrees, strict=True)
    ]
