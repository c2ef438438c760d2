"""The morphological dictionary as four DataFrames, and its compiled form.

``Lexicon`` holds the tables a tokenizer needs:

* ``words``: entry_id, surface, left_id, right_id, cost, part_of_speech, base_form
* ``connections``: right_id (earlier token), left_id (later token), cost
* ``char_classes``: char_class, first_code_point, last_code_point, invoke, grouped
  (one row with NULL bounds names the DEFAULT class)
* ``unknown``: entry_id, char_class, left_id, right_id, cost, part_of_speech

``compile()`` turns the small tables into plain values that every task can use
without a join: the character-class ranges become a balanced ``CASE`` tree,
the unknown-word templates a literal per class, and the connection costs a
dense matrix shipped once per executor as a broadcast variable. For tokenization
the word list is broadcast too, as the arrays of a prefix tree. Each of these
depends on the dictionary's size, not on the data's. To list all matches, the word
list stays a DataFrame and is joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morphspark.functions.text import code_point_chars, code_point_value, segments
from morphspark.operators.batches import CODE_POINTS, WordArrays, prefix_tree

DEFAULT_CLASS = "DEFAULT"
KANJI_CLASS = "KANJI"


@dataclass
class Lexicon:
    words: DataFrame
    connections: DataFrame
    char_classes: DataFrame
    unknown: DataFrame
    _compiled: "CompiledLexicon | None" = field(default=None, repr=False)

    @classmethod
    def from_tables(cls, words: DataFrame, connections: DataFrame,
                    char_classes: DataFrame, unknown: DataFrame) -> "Lexicon":
        """Normalise raw dictionary tables.

        ``words`` and ``unknown`` may carry the four part-of-speech levels as
        pos1..pos4 (joined here by commas) or a ready ``part_of_speech``.
        """
        return cls(
            words=words.select(
                F.col("entry_id").cast("bigint"), F.col("surface"),
                F.col("left_id").cast("int"), F.col("right_id").cast("int"),
                F.col("cost").cast("int"), _part_of_speech(words), F.col("base_form")),
            connections=connections.select(
                F.col("right_id").cast("int"), F.col("left_id").cast("int"),
                F.col("cost").cast("int")),
            char_classes=char_classes.select(
                F.col("char_class"), F.col("first_code_point").cast("int"),
                F.col("last_code_point").cast("int"), F.col("invoke").cast("boolean"),
                F.col("grouped").cast("boolean")),
            unknown=unknown.select(
                F.col("entry_id").cast("bigint"), F.col("char_class"),
                F.col("left_id").cast("int"), F.col("right_id").cast("int"),
                F.col("cost").cast("int"), _part_of_speech(unknown)),
        )

    def with_user_words(self, user_words: DataFrame) -> "Lexicon":
        """This dictionary and a user's own words; neither table is changed.

        ``user_words`` has surface, left_id, right_id, cost, part_of_speech and,
        if it isn't the surface, base_form. Its words compete by cost like any
        others. A word listed twice counts once, and rows without a surface don't
        count. Entry ids follow those of the dictionary and depend on the word
        alone.
        """
        base = F.col("base_form") if "base_form" in user_words.columns else F.lit(None).cast("string")
        fields = ["surface", "left_id", "right_id", "cost", "part_of_speech", "base_form"]
        own = user_words.select(
            "surface", F.col("left_id").cast("int"), F.col("right_id").cast("int"), F.col("cost").cast("int"),
            _part_of_speech(user_words), F.coalesce(base, F.col("surface")).alias("base_form"))
        own = own.where(F.length("surface") > 0).distinct()
        last = self.words.select("entry_id").union(self.unknown.select("entry_id")).agg(F.max("entry_id")).first()[0]
        own = own.select((F.lit((last or 0) + 1) + F.shiftright(F.xxhash64(*fields), 2).bitwiseAND(
            F.lit((1 << 61) - 1))).cast("bigint").alias("entry_id"), *fields)
        return Lexicon(self.words.unionByName(own), self.connections, self.char_classes, self.unknown)

    def compile(self) -> "CompiledLexicon":
        if self._compiled is None:
            self._compiled = CompiledLexicon.build(self)
        return self._compiled


def _part_of_speech(df: DataFrame) -> Column:
    if "part_of_speech" in df.columns:
        return F.col("part_of_speech")
    return F.concat_ws(",", "pos1", "pos2", "pos3", "pos4").alias("part_of_speech")


def read_lexicon(spark: SparkSession, folder: str, fmt: str = "parquet") -> Lexicon:
    """Read the four dictionary tables ``lex_words``, ``lex_connections``,
    ``lex_char_classes`` and ``lex_unknown`` stored under ``folder``."""
    def load(name: str) -> DataFrame:
        return spark.read.format(fmt).load(f"{folder}/{name}.{fmt}")
    return Lexicon.from_tables(load("lex_words"), load("lex_connections"),
                               load("lex_char_classes"), load("lex_unknown"))


@dataclass
class CompiledLexicon:
    """Small, driver-held parts of a dictionary (their size depends on the dictionary alone)."""

    class_names: list[str]               # index = class code
    ranges: list[tuple[int, int, int]]   # (first, last, class code), sorted, disjoint
    invoke: list[bool]
    grouped: list[bool]
    templates: list[list[tuple]]         # per class: (entry_id, left, right, cost, pos code)
    parts_of_speech: list[str]           # index = pos code
    kanji_code: int
    default_code: int
    word_lengths: list[int]              # lengths looked up; longer words by their first code points
    longest: int
    matrix_shape: tuple[int, int]
    matrix: object                       # broadcast numpy int32 [right_id, left_id]
    words_rows: int
    words_join: DataFrame                # surface -> candidate attributes
    source: Lexicon

    @classmethod
    def build(cls, lex: Lexicon) -> "CompiledLexicon":
        spark = lex.words.sparkSession
        class_rows = lex.char_classes.distinct().collect()
        names = sorted({r["char_class"] for r in class_rows} | {DEFAULT_CLASS})
        code = {n: i for i, n in enumerate(names)}
        invoke = [False] * len(names)
        grouped = [True] * len(names)
        ranges = []
        for r in class_rows:
            c = code[r["char_class"]]
            invoke[c] = bool(r["invoke"])
            grouped[c] = bool(r["grouped"])
            if r["first_code_point"] is not None and r["last_code_point"] is not None:
                ranges.append((int(r["first_code_point"]), int(r["last_code_point"]), c))
        ranges.sort()
        for (f1, l1, c1), (f2, l2, c2) in zip(ranges, ranges[1:]):
            if f2 <= l1:
                raise ValueError(f"character class ranges overlap: {f1}-{l1} and {f2}-{l2}")

        tmpl_rows = lex.unknown.collect()
        parts_of_speech = [r[0] for r in lex.words.select("part_of_speech").union(
            lex.unknown.select("part_of_speech")).distinct().dropna().orderBy("part_of_speech").collect()]
        pos_code = {p: i for i, p in enumerate(parts_of_speech)}
        templates: list[list[tuple]] = [[] for _ in names]
        for r in sorted(tmpl_rows, key=lambda r: r["entry_id"]):
            if r["char_class"] not in code:
                continue
            templates[code[r["char_class"]]].append(
                (int(r["entry_id"]), int(r["left_id"]), int(r["right_id"]), int(r["cost"]),
                 pos_code.get(r["part_of_speech"])))
        used = {c for (_, _, c) in ranges} | {code[DEFAULT_CLASS]}
        missing = [names[c] for c in sorted(used) if not templates[c]]
        if missing:
            raise ValueError(f"character classes without an unknown-word template: {missing}")

        stats = lex.words.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.greatest("left_id", "right_id")).alias("max_id"),
            F.collect_set(F.length("surface")).alias("lengths")).first()
        conn_stats = lex.connections.agg(
            F.max(F.greatest("left_id", "right_id")).alias("max_id")).first()
        max_id = max([stats["max_id"] or 0, conn_stats["max_id"] or 0]
                     + [max(t[1], t[2]) for ts in templates for t in ts])
        size = max_id + 1
        conn = lex.connections.toPandas()
        matrix = np.zeros((size, size), dtype=np.int32)   # an absent pair costs 0
        matrix[conn["right_id"].to_numpy(), conn["left_id"].to_numpy()] = conn["cost"].to_numpy()
        matrix_bc = spark.sparkContext.broadcast(matrix)

        found = [int(x) for x in stats["lengths"] if x and x > 0]
        lengths = sorted({min(x, PREFIX) for x in found})
        compiled = cls(names, ranges, invoke, grouped, templates, parts_of_speech, code.get(KANJI_CLASS, -1),
                       code[DEFAULT_CLASS], lengths, max(found, default=0), (size, size), matrix_bc,
                       int(stats["rows"]), None, lex)
        compiled.words_join = compiled._words_join()
        return compiled

    @cached_property
    def word_arrays(self):
        """Broadcast fields of the whole dictionary's ``WordArrays``: plain arrays, which any executor can load."""
        listed = self.words_join.where(F.length("gram") > 0).select(
            F.coalesce("whole", "gram").alias("surface"), "entry_id", "left_id", "right_id", "cost", "penalty", "pos",
            F.when(F.col("as_written"), F.coalesce("whole", "gram")).otherwise(F.col("base_form")).alias("base_form"))
        found = listed.toArrow().combine_chunks()
        edges, node = prefix_tree(found["surface"].combine_chunks())
        order = np.argsort(node, kind="stable")
        found = found.take(pa.array(order))
        templates = [t for ts in self.templates for t in ts]
        extra = np.array([t[:4] for t in templates], dtype=np.int64).reshape(-1, 4).T

        def column(name: str, more: np.ndarray) -> np.ndarray:
            return np.concatenate((found[name].to_numpy().astype(np.int64), more))
        entry_id = column("entry_id", extra[0])
        place = np.empty(len(entry_id), dtype=np.int64)
        place[np.argsort(entry_id, kind="stable")] = np.arange(len(entry_id))
        classes = np.full(CODE_POINTS, self.default_code, dtype=np.int32)
        for first, last, code in self.ranges:
            classes[first:last + 1] = code
        codes = found["pos"].to_pylist() + [t[4] for t in templates]
        arrays = WordArrays(
            edges=edges, node_words=np.searchsorted(node[order], np.arange(len(edges) + 2)), classes=classes,
            invoke=np.array(self.invoke), grouped=np.array(self.grouped),
            class_templates=len(found) + np.cumsum([0] + [len(ts) for ts in self.templates]), kanji=self.kanji_code,
            entry_id=entry_id, order=place, left=column("left_id", extra[1]), right=column("right_id", extra[2]),
            cost=column("cost", extra[3]), penalty=found["penalty"].to_numpy().astype(np.int64),
            part_of_speech=pa.array(self.parts_of_speech, pa.string()).take(pa.array(codes, pa.int32())),
            base_form=pa.array(found["base_form"].to_pylist() + [None] * len(templates), pa.string()),
            penalties=((KANJI_PENALTY_MIN, KANJI_PENALTY), (OTHER_PENALTY_MIN, OTHER_PENALTY)))
        return self.source.words.sparkSession.sparkContext.broadcast(vars(arrays))

    # ---- expressions -----------------------------------------------------

    def class_code(self, cp: Column) -> Column:
        """int: the class code of code point ``cp``, by a balanced CASE tree."""
        def node(lo: int, hi: int) -> Column:
            if lo == hi:
                f, l, c = self.ranges[lo]
                return F.when((cp >= f) & (cp <= l), F.lit(c)).otherwise(F.lit(self.default_code))
            mid = (lo + hi + 1) // 2
            return F.when(cp < self.ranges[mid][0], node(lo, mid - 1)).otherwise(node(mid, hi))
        if not self.ranges:
            return F.lit(self.default_code)
        return node(0, len(self.ranges) - 1)

    def class_letter(self, class_code: Column) -> Column:
        """A character that stands for the class alone; surrogates are left out."""
        letters = [chr(c + 65 if c + 65 < 0xD800 else c + 65 + 0x800) for c in range(len(self.class_names))]
        return F.element_at(F.array(*map(F.lit, letters)), class_code + 1)

    def search_penalty(self, length: Column, all_kanji: Column) -> Column:
        """Extra SEARCH-mode cost of a candidate of ``length`` code points."""
        return (F.when((length > KANJI_PENALTY_MIN) & all_kanji,
                       (length - KANJI_PENALTY_MIN) * KANJI_PENALTY)
                .when(length > OTHER_PENALTY_MIN, (length - OTHER_PENALTY_MIN) * OTHER_PENALTY)
                .otherwise(F.lit(0)))

    def flag_of(self, flags: list[bool], class_code: Column) -> Column:
        return F.element_at(F.array(*[F.lit(b) for b in flags]), class_code + 1)

    def templates_of(self, class_code: Column) -> Column:
        """array<struct>: the unknown-word templates of a class, as a literal table."""
        per_class = []
        for ts in self.templates:
            per_class.append(F.array(*[
                F.struct(F.lit(e).cast("bigint").alias("entry_id"), F.lit(lf).alias("left_id"),
                         F.lit(rt).alias("right_id"), F.lit(c).alias("cost"),
                         F.lit(p).cast("int").alias("pos"))
                for (e, lf, rt, c, p) in ts]) if ts else
                F.array().cast("array<struct<entry_id:bigint,left_id:int,right_id:int,"
                               "cost:int,pos:int>>"))
        return F.element_at(F.array(*per_class), class_code + 1)

    def part_of_speech(self, pos: Column) -> Column:
        """The part of speech that a code stands for."""
        return F.element_at(F.array(*[F.lit(p).cast("string") for p in self.parts_of_speech]), pos + 1)

    def _words_join(self) -> DataFrame:
        """The word list keyed by its first code points, with each entry's SEARCH penalty.

        ``whole`` is the surface of a word longer than the key, which is then
        only a beginning. ``base_form`` is left out where it equals the surface
        (``as_written``). A word with a segment's end inside can never match and
        is left out."""
        words = self.source.words.where(F.size(segments(F.col("surface"))) == 1)
        names = F.array(*[F.lit(p) for p in self.parts_of_speech]).cast("array<string>")
        chars = code_point_chars(F.col("surface"))
        all_kanji = F.forall(chars, lambda ch: self.class_code(code_point_value(ch)) == self.kanji_code)
        as_written = F.col("base_form").eqNullSafe(F.col("surface"))
        return words.select(
            F.substring("surface", 1, PREFIX).alias("gram"),
            F.when(F.length("surface") > PREFIX, F.col("surface")).alias("whole"),
            F.length("surface").alias("len"), "entry_id", "left_id", "right_id", "cost",
            self.search_penalty(F.length("surface"), all_kanji).cast("int").alias("penalty"),
            (F.array_position(names, F.col("part_of_speech")) - 1).cast("int").alias("pos"),
            F.when(~as_written, F.col("base_form")).alias("base_form"), as_written.alias("as_written"))


# Code points by which words are looked up. Longer words, such as the phrases of a
# user dictionary, are found by their beginning and then compared as a whole.
PREFIX = 3

# SEARCH mode splits long compounds by making long candidates dearer: a
# candidate of n code points costs 3000 x (n - 2) more when n > 2 and every
# code point is KANJI, else 1700 x (n - 7) more when n > 7.
KANJI_PENALTY_MIN = 2
KANJI_PENALTY = 3000
OTHER_PENALTY_MIN = 7
OTHER_PENALTY = 1700
