"""Lattices and tokens of a batch of texts, as arrays.

Spark hands each task its rows in Arrow batches. The code points of a batch lie
end to end in one array, so each step below serves all its texts at once:

* Dictionary words are found at every offset by walking the word list as a prefix
  tree, one code point further at a time (exact, no folding).
* At each offset where no word starts, or whose class has ``invoke``, one unknown
  word for each template of the class is added. It spans the rest of the run of
  that class if the class is ``grouped``, else one code point.
* ``best_paths`` picks the cheapest sequence for every segment.

Rows don't depend on each other, so no shuffle, sort or join is needed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from morphspark.operators.viterbi import _spread, _totals, best_paths

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text solved at a time, which bounds a task's memory (a longer text is solved whole).
PART_BYTES = 1 << 19
SEGMENT_ENDS = [ord("。"), ord("、")]
CODE_POINTS = 0x110000


@dataclass
class WordArrays:
    """A dictionary as arrays. Entries are its words, sorted by tree node, and then its templates."""

    edges: np.ndarray            # node * 2**21 + code point, sorted; edge i leads to node i + 1
    node_words: np.ndarray       # the words of node n are node_words[n] .. node_words[n + 1] - 1
    classes: np.ndarray          # class code of each code point
    invoke: np.ndarray
    grouped: np.ndarray
    class_templates: np.ndarray  # the templates of class c are class_templates[c] .. class_templates[c + 1] - 1
    kanji: int
    entry_id: np.ndarray
    order: np.ndarray            # place of each entry by entry id
    left: np.ndarray
    right: np.ndarray
    cost: np.ndarray
    penalty: np.ndarray          # SEARCH mode's extra cost of each word
    part_of_speech: pa.Array
    base_form: pa.Array
    penalties: tuple             # (KANJI minimum, cost), (other minimum, cost)


def code_points(texts: pa.Array) -> np.ndarray:
    """The code points of all texts, one after the other."""
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


def prefix_tree(surfaces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tree's edges (see ``WordArrays``) and the node at which each word ends."""
    lengths = np.array([len(s) for s in surfaces.to_pylist()], dtype=np.int64)
    points, first = code_points(surfaces), _totals(lengths)
    node, edges, depth, nodes = np.zeros(len(lengths), dtype=np.int64), [np.zeros(0, np.int64)], 0, 1
    while len(open_words := np.flatnonzero(lengths > depth)):
        found, which = np.unique((node[open_words] << 21) + points[first[open_words] + depth], return_inverse=True)
        node[open_words] = nodes + which
        edges.append(found)
        nodes += len(found)
        depth += 1
    return np.concatenate(edges), node


def _words_at(words: WordArrays, points: np.ndarray, left_in_segment: np.ndarray):
    """start, length and tree node of every stretch that is a dictionary word."""
    at, node, depth = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), 0
    starts, lengths, nodes = [at[:0]], [at[:0]], [at[:0]]
    while len(at) and len(words.edges):
        wanted = (node << 21) + points[at + depth]
        edge = np.minimum(np.searchsorted(words.edges, wanted), len(words.edges) - 1)
        found = words.edges[edge] == wanted
        at, node, depth = at[found], edge[found] + 1, depth + 1
        is_word = words.node_words[node + 1] > words.node_words[node]
        starts.append(at[is_word])
        lengths.append(np.full(len(starts[-1]), depth))
        nodes.append(node[is_word])
        further = left_in_segment[at] > depth
        at, node = at[further], node[further]
    return np.concatenate(starts), np.concatenate(lengths), np.concatenate(nodes)


def _distance_to_end(ends: np.ndarray) -> np.ndarray:
    """For each offset, how many code points are left up to the next offset marked as an end."""
    last = np.flatnonzero(ends)
    return np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(ends)) + 1


class Part:
    """Some texts of a batch, with their segments and candidates."""

    def __init__(self, texts: pa.Array, words: WordArrays):
        raw = texts.buffers()[2]
        byte_offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(byte_offsets[0]), int(byte_offsets[-1])
        self.words, self.raw = words, raw
        view = np.frombuffer(raw, dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.bytes_at = np.append(np.flatnonzero((view & 0xC0) != 0x80) + low, high)
        points = np.frombuffer(view.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
        self.text_starts = np.searchsorted(self.bytes_at, byte_offsets)
        self.size = size = len(points)

        ends = (points == SEGMENT_ENDS[0]) | (points == SEGMENT_ENDS[1])
        ends[self.text_starts[1:][self.text_starts[1:] > 0] - 1] = True
        self.segment_ends = np.flatnonzero(ends) + 1
        self.lengths = np.diff(self.segment_ends, prepend=0)
        classes = words.classes[points]
        run_ends = ends.copy()
        run_ends[:-1] |= classes[1:] != classes[:-1]

        start, length, node = _words_at(words, points, _distance_to_end(ends))
        has_word = np.zeros(size, dtype=bool)
        has_word[start] = True
        count = words.node_words[node + 1] - words.node_words[node]
        entry = _spread(words.node_words[node], count, _totals(count))
        at = np.flatnonzero(words.invoke[classes] | ~has_word)
        kind = classes[at]
        run = np.where(words.grouped[kind], _distance_to_end(run_ends)[at], 1)
        templates = words.class_templates[kind + 1] - words.class_templates[kind]
        (kanji_min, kanji_cost), (other_min, other_cost) = words.penalties
        extra = np.where((kind == words.kanji) & (run > kanji_min), (run - kanji_min) * kanji_cost,
                         np.maximum(run - other_min, 0) * other_cost)
        self.start = np.concatenate((np.repeat(start, count), np.repeat(at, templates)))
        self.length = np.concatenate((np.repeat(length, count), np.repeat(run, templates)))
        self.entry = np.concatenate((entry, _spread(words.class_templates[kind], templates, _totals(templates))))
        self.penalty = np.concatenate((words.penalty[entry], np.repeat(extra, templates)))

    def solve(self, matrix: np.ndarray, search: bool):
        """Cost of each segment, the chosen candidates in order, and where each segment's begin."""
        words, entry = self.words, self.entry
        cost = words.cost[entry] + self.penalty if search else words.cost[entry]
        return best_paths(self.lengths, self.start, self.length, words.left[entry], words.right[entry], cost,
                          words.order[entry], matrix)

    def lists(self, starts: np.ndarray, values: pa.Array) -> pa.Array:
        """One list for each text, of the values that start within it."""
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, self.text_starts).astype(np.int32)), values)

    def tokens(self, picks: np.ndarray, split_unknown: bool) -> pa.Array:
        """Tokens of each text. Their surfaces are slices of the batch's own text."""
        start, entry = self.start[picks], self.entry[picks]
        if split_unknown:
            pieces = np.where(entry >= self.words.class_templates[0], self.length[picks], 1)
            start, entry = _spread(start, pieces, _totals(pieces)), np.repeat(entry, pieces)
        # The texts of segments without a path are left out, so ends are taken from the last token on.
        bounds = np.append(self.bytes_at[start], self.bytes_at[-1]).astype(np.int32)
        surfaces = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), self.raw)
        kinds = pa.array(entry)
        return self.lists(start, pa.StructArray.from_arrays(
            [surfaces, self.words.part_of_speech.take(kinds), self.words.base_form.take(kinds)],
            ["surface_form", "part_of_speech", "base_form"]))

    def segments(self, costs: list, pick_offsets: np.ndarray) -> pa.Array:
        """Path cost and number of tokens of each text's segments."""
        return self.lists(self.segment_ends - self.lengths, pa.StructArray.from_arrays(
            [pa.array(costs, pa.int64()), pa.array(np.diff(pick_offsets), pa.int64())], ["path_cost", "tokens"]))

    def entries(self, picks: np.ndarray) -> pa.Array:
        """Entry ids of each text's dictionary words."""
        known = picks[self.entry[picks] < self.words.class_templates[0]]
        return self.lists(self.start[known], pa.array(self.words.entry_id[self.entry[known]], pa.int64()))


def _parts(texts: pa.Array):
    """The texts in runs of about ``PART_BYTES``."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    group = (offsets[:-1].astype(np.int64) - offsets[0]) // PART_BYTES
    bounds = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(texts)]))
    return [texts.slice(a, b - a) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def solve_batch(texts: pa.Array, words: WordArrays, matrix: np.ndarray, wanted: dict[str, tuple[str, str]]) -> pa.Array:
    """A struct for each text with one field for each of ``wanted``: name -> (what, mode).

    ``what`` is ``tokens``, ``segments`` or ``entries``. A NULL text is solved as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:   # bytes that aren't UTF-8 become replacement characters
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
    fields = {name: [] for name in wanted}
    for run in _parts(texts) if len(texts) else [pa.array([""])[:0]]:
        part, solved = Part(run, words), {}
        for name, (what, mode) in wanted.items():
            search = mode != "NORMAL"
            if search not in solved:
                solved[search] = part.solve(matrix, search)
            costs, picks, pick_offsets = solved[search]
            fields[name].append(part.tokens(picks, mode == "EXTENDED") if what == "tokens" else
                                part.segments(costs, pick_offsets) if what == "segments" else part.entries(picks))
    return pa.StructArray.from_arrays([pa.concat_arrays(arrays) for arrays in fields.values()], list(fields))
