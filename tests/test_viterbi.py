"""The batched path search against its one-segment form and brute force."""

import itertools

import numpy as np

from morphspark.operators.viterbi import best_paths


def random_lattice(rng, n):
    # Made-up candidates: at every offset one single-character candidate (so a
    # path always exists) and a few longer ones, with small ids and costs.
    rows = []
    entry = 0
    for i in range(n):
        for length in [1] + list(rng.integers(1, 4, size=rng.integers(0, 3))):
            if i + length <= n:
                entry += 1
                rows.append((i, int(length), int(rng.integers(0, 4)), int(rng.integers(0, 4)),
                             int(rng.integers(-50, 100)), int(rng.integers(1, 30))))
    return rows


def brute(n, rows, matrix):
    by_start = {}
    for k, r in enumerate(rows):
        by_start.setdefault(r[0], []).append(k)
    paths = []

    def walk(pos, prev, cost, path):
        if pos == n:
            paths.append((cost + matrix[prev][0], path))
            return
        for k in by_start.get(pos, []):
            s, ln, lf, rt, c, e = rows[k]
            walk(pos + ln, rt, cost + matrix[prev][lf] + c, path + [k])
    walk(0, 0, 0, [])
    return min(paths, key=lambda p: (p[0], [(-rows[k][1], rows[k][5]) for k in p[1]]))


def solve(lattices, matrix):
    lengths = np.array([n for n, _ in lattices], dtype=np.int64)
    sizes = [len(rows) for _, rows in lattices]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    flat = [r for _, rows in lattices for r in rows]
    start, length, left, right, cost, entry = np.array(flat, dtype=np.int64).reshape(-1, 6).T
    start = start + np.repeat(np.cumsum(lengths) - lengths, sizes)
    costs, picks, pick_offsets = best_paths(lengths, start, length, left, right, cost, entry, matrix)
    return [(costs[r], (picks[pick_offsets[r]:pick_offsets[r + 1]] - offsets[r]).tolist())
            for r in range(len(lattices))]


def test_batched_and_single_segments_agree_with_brute_force():
    rng = np.random.default_rng(3)
    matrix = rng.integers(-20, 40, size=(4, 4)).astype(np.int32)
    lattices = [(n, random_lattice(rng, n)) for n in itertools.chain(range(1, 9), range(1, 9))]
    batched = solve(lattices, matrix)
    assert batched == [solve([lattice], matrix)[0] for lattice in lattices]
    for (n, rows), (cost, picks) in zip(lattices, batched):
        want_cost, want_path = brute(n, rows, matrix.tolist())
        assert cost == want_cost
        assert picks == want_path


def test_a_segment_without_a_path_has_no_cost():
    # Made-up lattices: nothing covers the second character of the middle one, and
    # negative connection costs must not make up for it.
    matrix = np.full((2, 2), -1000, dtype=np.int32)
    word = (0, 1, 1, 1, 5, 1)
    assert solve([(1, [word]), (2, [word]), (1, [word])], matrix) == [
        (-1995, [0]), (None, []), (-1995, [0])]
    assert solve([], matrix) == []
