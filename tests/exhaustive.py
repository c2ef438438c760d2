"""An exhaustive tokenizer for short texts, written independently of the
Spark jobs: it lists every path through each segment and keeps the cheapest,
breaking ties by the first differing token (longer, then lower entry id)."""

from __future__ import annotations

import re

SEGMENT = re.compile("[^。、]*[。、]|[^。、]+")


class Dictionary:
    def __init__(self, words, connections, classes, unknown):
        # words: (entry_id, surface, left, right, cost, pos, base)
        self.words = words
        self.by_surface = {}
        for w in words:
            self.by_surface.setdefault(w[1], []).append(w)
        self.max_len = max(len(w[1]) for w in words)
        self.conn = {(r, l): c for (r, l, c) in connections}
        # classes: (name, first, last, invoke, grouped); DEFAULT has None bounds
        self.ranges = [(f, l, n) for (n, f, l, _, _) in classes if f is not None]
        self.flags = {n: (inv, grp) for (n, _, _, inv, grp) in classes}
        self.unknown = unknown   # (entry_id, class, left, right, cost, pos)

    def char_class(self, ch):
        cp = ord(ch)
        for f, l, n in self.ranges:
            if f <= cp <= l:
                return n
        return "DEFAULT"

    def candidates(self, seg, search):
        out = []
        classes = [self.char_class(ch) for ch in seg]
        for i in range(len(seg)):
            starts = False
            for n in range(1, min(self.max_len, len(seg) - i) + 1):
                for w in self.by_surface.get(seg[i:i + n], []):
                    starts = True
                    out.append((i, n, w[0], w[2], w[3], w[4] + penalty(seg[i:i + n], self, search),
                                w[5], w[6]))
            cls = classes[i]
            invoke, grouped = self.flags.get(cls, (False, True))
            if starts and not invoke:
                continue
            n = 1
            if grouped:
                while i + n < len(seg) and classes[i + n] == cls:
                    n += 1
            for (e, k, left, right, cost, pos) in self.unknown:
                if k == cls:
                    out.append((i, n, e, left, right, cost + penalty(seg[i:i + n], self, search),
                                pos, None))
        return out

    def best(self, seg, search=False):
        cands = self.candidates(seg, search)
        by_start = {}
        for c in cands:
            by_start.setdefault(c[0], []).append(c)
        paths = []

        def walk(pos, prev_right, cost, path):
            if pos == len(seg):
                paths.append((cost + self.conn.get((prev_right, 0), 0), path))
                return
            for c in by_start.get(pos, []):
                walk(pos + c[1], c[4], cost + self.conn.get((prev_right, c[3]), 0) + c[5],
                     path + [c])
        walk(0, 0, 0, [])
        return min(paths, key=lambda p: (p[0], [(-c[1], c[2]) for c in p[1]]))


def penalty(surface, dic, search):
    if not search:
        return 0
    n = len(surface)
    if n > 2 and all(dic.char_class(ch) == "KANJI" for ch in surface):
        return 3000 * (n - 2)
    if n > 7:
        return 1700 * (n - 7)
    return 0


def tokenize(text, dic, mode="NORMAL"):
    """[(surface, part_of_speech, base_form)] of a text."""
    out = []
    for seg in SEGMENT.findall(text):
        _, path = dic.best(seg, search=mode != "NORMAL")
        for (i, n, e, _, _, _, pos, base) in path:
            if mode == "EXTENDED" and base is None and e in {u[0] for u in dic.unknown}:
                out.extend((ch, pos, None) for ch in seg[i:i + n])
            else:
                out.append((seg[i:i + n], pos, base))
    return out


def path_cost(text, dic):
    return [dic.best(seg)[0] for seg in SEGMENT.findall(text)]
