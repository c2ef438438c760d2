"""Cheapest path through each segment's lattice, for a batch of segments at once.

A path covers a segment with candidates end to end. Its cost is the sum of
the candidate costs plus ``matrix[right_id of the earlier, left_id of the
later]`` for each adjacent pair, the segment start having right context
``start_context`` and the end left context ``end_context``. Among paths of
equal cost the one chosen is, at the first token where they differ, the
longer token, then the lower entry id.

That tie rule looks at paths from the front, so the search runs backwards: the
cheapest completion is found for every candidate, last offset first. Candidates
of one offset are kept longest-first, then by entry id, so the first minimum is
the preferred one.

A segment is first cut into pieces wherever every path must pass through one and
the same candidate. The best path of a piece then doesn't depend on the others,
and all pieces of a batch take each step together: first the offsets that are one
code point from the end of their piece, then those that are two, and so on.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# The search runs in Python workers; shipping this module with the function
# (rather than importing it there) means executors need nothing installed
# beyond numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREACHABLE = 1 << 43   # above the cost of any path


def _totals(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _spread(first: np.ndarray, count: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """first, first + 1, .. of each range, one range after the other."""
    return np.repeat(first - offsets[:-1], count) + np.arange(offsets[-1])


def best_paths(lengths: np.ndarray, start: np.ndarray, length: np.ndarray, left: np.ndarray,
               right: np.ndarray, cost: np.ndarray, entry: np.ndarray, matrix: np.ndarray,
               start_context: int = 0, end_context: int = 0):
    """Solve segments that lie end to end.

    ``lengths`` are the segments' lengths, none of them 0; the other arrays describe
    the candidates, whose ``start`` counts from the start of the first segment.
    Returns ``(costs, picks, pick_offsets)``: the cost of each segment (None if
    no path exists), and the chosen candidates in path order, those of segment r
    being ``picks[pick_offsets[r]:pick_offsets[r + 1]]``.
    """
    cuts = _totals(lengths)
    size = int(cuts[-1])
    if not size:
        return [], np.zeros(0, np.int64), np.zeros(1, np.int64)
    end = start + length
    here = np.bincount(start, minlength=size)
    crossed = np.cumsum(np.bincount(start + 1, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size]
    opens = np.zeros(size + 1, dtype=bool)
    opens[cuts] = True
    piece_start = np.flatnonzero(opens[:-1] | ((here == 1) & (crossed == 0)))
    piece_end = np.append(piece_start[1:], size)
    pieces = len(piece_start)
    next_left = np.zeros(size + 1, dtype=np.int64)
    next_left[start] = left
    next_left[opens] = end_context

    # Offsets in order of their distance to the end of their piece, and candidates likewise.
    piece_sizes = piece_end - piece_start
    piece_of = np.repeat(np.arange(pieces), piece_sizes)
    distance = piece_end[piece_of] - np.arange(size)
    if piece_sizes.max() < 1 << 16:
        distance = distance.astype(np.uint16)   # sorted faster
    by_distance = np.argsort(distance, kind="stable")
    rank = np.empty(size, dtype=np.int64)
    rank[by_distance] = np.arange(size)
    longest, entries = int(length.max(initial=0)) + 1, int(entry.max(initial=0)) + 1
    if size * longest * entries < 1 << 62:
        order = np.argsort((rank[start] * longest - length) * entries + entry, kind="stable")
    else:
        order = np.lexsort((entry, -length, rank[start]))
    start, end, left, right, cost = (a[order] for a in (start, end, left, right, cost))
    candidates = len(order)
    first = np.empty(size + 1, dtype=np.int64)
    first[by_distance] = _totals(here[by_distance])[:-1]

    # A candidate is followed by all that start at its end, by the end of its piece
    # (one more candidate for each piece), or by nothing (the last one).
    closes = end == piece_end[piece_of[start]]
    inside = np.where(closes, 0, end)
    dead = candidates + pieces
    follower = np.where(closes, candidates + piece_of[start], np.where(here[inside] > 0, first[inside], dead))
    count = np.where(closes, 1, np.maximum(here[inside], 1))
    links = _totals(count)
    target = _spread(follower, count, links)
    bits = int(here.max()).bit_length()
    mask = (1 << bits) - 1
    left = np.concatenate((left, next_left[piece_end], [0]))
    flat, width = matrix.ravel(), matrix.shape[1]
    # Costs are shifted to hold the follower's place among its like in the low bits,
    # so that one minimum gives both.
    joint = (flat[np.repeat(right * width, count) + left[target]].astype(np.int64) << bits) + _spread(
        np.zeros_like(count), count, links)
    best = np.zeros(dead + 1, dtype=np.int64)
    best[dead] = (2 * UNREACHABLE) << bits
    chosen = np.zeros(candidates, dtype=np.int64)
    cost = cost << bits
    levels = _totals(here[by_distance])[_totals(np.bincount(distance)[1:])].tolist()
    level_links = links[levels].tolist()
    for a, b, la, lb in zip(levels, levels[1:], level_links, level_links[1:]):
        if a < b:
            least = np.minimum.reduceat(best[target[la:lb]] + joint[la:lb], links[a:b] - la)
            chosen[a:b] = least & mask
            best[a:b] = (least & ~mask) + cost[a:b]

    # The first candidate of each piece; only a segment's first has the start before it.
    begun = np.maximum(here[piece_start], 1)
    offsets = _totals(begun)
    firsts = _spread(np.where(here[piece_start] > 0, first[piece_start], dead), begun, offsets)
    opening = np.where(np.repeat(opens[piece_start], begun), matrix[start_context, left[firsts]], 0).astype(np.int64)
    least = np.minimum.reduceat(best[firsts] + (opening << bits) + _spread(np.zeros_like(begun), begun, offsets),
                                offsets[:-1])
    piece_costs = least >> bits
    segment_pieces = np.searchsorted(piece_start, cuts[:-1])
    solved = np.maximum.reduceat(piece_costs, segment_pieces) < UNREACHABLE
    costs = np.add.reduceat(piece_costs, segment_pieces).tolist()
    for segment in np.flatnonzero(~solved):
        costs[segment] = None

    at = np.full(size, -1)
    current = firsts[offsets[:-1] + (least & mask)][np.repeat(solved, np.diff(np.append(segment_pieces, pieces)))]
    while len(current):
        at[start[current]] = current
        current = target[links[current] + chosen[current]]
        current = current[current < candidates]
    taken = np.flatnonzero(at >= 0)
    return costs, order[at[taken]], np.searchsorted(taken, cuts)
