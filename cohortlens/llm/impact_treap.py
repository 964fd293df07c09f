"""A K2-treap over a grid of terms and documents, and best-first search for the documents with the highest scores.

The grid holds the impact of a term in a document where it occurs. It is halved in both directions again and again; a
square without any impact is left out, and every other one keeps the highest impact inside it. A query owns one row per
term. Its row paths go down together over ranges of documents: the highest impacts of a range bound the score of every
document in it, so ranges that can't reach the best results found so far are never opened.
"""

from __future__ import annotations

import numpy as np

# For the children present in a square (4 bits) and a wanted one: its place among them, or -1.
_PLACE = np.array([[bin(mask & ((1 << q) - 1)).count("1") if mask >> q & 1 else -1 for q in range(4)]
                   for mask in range(16)], dtype=np.int64)


class ImpactTreap:
    """Squares are numbered from 1, level by level; number 0 stands for an empty one."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        """One entry per occurring (term, document) pair, with impacts above 0."""
        self.height = int(max(term.max(), doc.max(), 1)).bit_length()
        code = np.zeros(len(term), dtype=np.int64)
        for bit in range(self.height):
            code |= (term.astype(np.int64) >> bit & 1) << (2 * bit + 1) | (doc.astype(np.int64) >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        codes, best = code[order], impact[order].astype(np.int64)
        levels = [(best, np.zeros(len(best), dtype=np.int64), np.zeros(len(best), dtype=np.int64))]
        for _ in range(self.height):
            parent = codes >> 2
            first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
            children = np.add.reduceat(1 << (codes & 3), first)
            best = np.maximum.reduceat(best, first)
            levels.append((best, children, first))
            codes = parent[first]
        levels.reverse()
        starts = np.cumsum([1, *[len(level[0]) for level in levels]])
        self.best = np.concatenate([[0], *[level[0] for level in levels]])
        self.children = np.concatenate([[0], *[level[1] for level in levels]])
        self.first = np.concatenate([[0], *[level[2] + below for level, below in zip(levels, starts[1:])]])

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` highest sums of weight times impact above 0; ties go to the lower document."""
        found_doc, found_score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        squares = np.ones((1, len(terms)), dtype=np.int64)
        bound = self.best[squares] @ weights
        level, start = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        while len(bound):
            # The best ranges first; opening a share of all keeps the number of rounds small.
            some = max(64, len(bound) // 4)
            chosen = np.lexsort((start, -bound))[:some] if len(bound) > some else np.arange(len(bound))
            rest = np.ones(len(bound), dtype=bool)
            rest[chosen] = False
            below = self.height - 1 - level[chosen]
            row = terms[None, :] >> below[:, None] & 1
            parents = squares[chosen]
            present = self.children[parents]
            opened = []
            for half in (0, 1):
                place = _PLACE[present, 2 * row + half]
                child = np.where(place >= 0, self.first[parents] + place, 0)
                opened.append((child, self.best[child] @ weights, level[chosen] + 1, start[chosen] + (half << below)))
            squares, bound, level, start = (np.concatenate([old[rest], *new]) for old, new in zip(
                (squares, bound, level, start), zip(*opened)))
            leaf = (level == self.height) & (bound > 0)
            found_doc, found_score = np.r_[found_doc, start[leaf]], np.r_[found_score, bound[leaf]]
            order = np.lexsort((found_doc, -found_score))[:k]
            found_doc, found_score = found_doc[order], found_score[order]
            useful = (level < self.height) & (bound > 0)
            if len(found_doc) == k:
                useful &= (bound > found_score[-1]) | ((bound == found_score[-1]) & (start < found_doc[-1]))
            squares, bound, level, start = squares[useful], bound[useful], level[useful], start[useful]
        return found_doc, found_score
