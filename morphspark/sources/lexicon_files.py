"""Dictionaries shipped as files, in the layout MeCab-style analyzers use.

A dictionary folder holds:

* ``words.csv``: one word per line, ``surface,left_id,right_id,cost,pos1,pos2,
  pos3,pos4,conj_type,conj_form,base_form,reading,pronunciation``; a word's
  entry id is its line number, from 1.
* ``matrix.def``: a first line with the right and left context counts, then
  ``right_id left_id cost`` per line. A pair not listed costs 0.
* ``char.def``: class lines ``NAME invoke grouped`` (0 or 1 each) and perhaps a
  length, and range lines ``0xFIRST..0xLAST NAME`` or ``0xCODE NAME``, which may
  name more classes. Where ranges overlap, the later line holds. ``#`` starts a
  comment.
* ``unk.def``: unknown-word templates ``class,left_id,right_id,cost,pos1,pos2,
  pos3,pos4``; a template's entry id is ``unknown_id_base`` plus its line
  number.

A published dictionary (``load_dictionary_release``) has the same files, but its
words come in many ``.csv`` files and the lines of ``unk.def`` are as long as a
word's.

Files are read with Spark (line-oriented, so a large word list is split over
tasks). Encodings other than UTF-8 and the other standard ones (EUC-JP is
usual for these dictionaries) need ``spark.sql.legacy.javaCharsets``, which
``load_lexicon_files`` switches on for the session when it is given such an
encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from morphspark.functions.text import code_point_chars, code_point_value
from morphspark.session import written
from morphspark.sources.lexicon import DEFAULT_CLASS, Lexicon

STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}

WORD_COLUMNS = ("surface string, left_id int, right_id int, cost int, pos1 string, pos2 string, "
                "pos3 string, pos4 string, conj_type string, conj_form string, base_form string, "
                "reading string, pronunciation string")
UNKNOWN_COLUMNS = ("char_class string, left_id int, right_id int, cost int, pos1 string, "
                   "pos2 string, pos3 string, pos4 string")
RELEASED_UNKNOWN_COLUMNS = UNKNOWN_COLUMNS + ", conj_type string, conj_form string, base_form string"


class LexiconFileError(ValueError):
    pass


def escape_characters(text: Column, encoding: str) -> Column:
    """Write every character that ``encoding`` lacks as ``&#x`` and its code point in hex.

    Dictionary files in a legacy encoding keep all words this way. The session
    must let encode() replace what it can't write
    (``spark.sql.legacy.codingErrorAction``).
    """
    same = lambda x: F.decode(F.encode(x, encoding), encoding) == x
    written = lambda c: F.when(same(c), c).otherwise(
        F.concat(F.lit("&#x"), F.hex(code_point_value(c).cast("long")), F.lit(";")))
    return F.when(same(text), text).otherwise(
        F.array_join(F.transform(code_point_chars(text), written), ""))


def _unescape(text: Column) -> Column:
    parts = F.regexp_extract_all(text, F.lit("(?s)&#x[0-9A-F]+;|."), F.lit(0))
    code = lambda p: F.unhex(F.lpad(F.regexp_replace(p, "[&#x;]", ""), 8, "0"))
    read = lambda p: F.when(p.rlike("^&#x"), F.decode(code(p), "UTF-32")).otherwise(p)
    return F.when(text.contains("&#x"), F.array_join(F.transform(parts, read), "")).otherwise(text)


def _csv(spark: SparkSession, path: str, schema: str, encoding: str, released: bool = False) -> DataFrame:
    """The fields of each line, and where it stands: ``__file``, ``__block`` and ``__row``.

    Published files double a quotation mark inside quotes and hold their
    characters as they are."""
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.schema(schema).option("encoding", encoding).option("mode", "FAILFAST")
    rows = (reader.option("escape", '"') if released else reader).csv(path)
    return rows.select(
        *[_unescape(F.col(c)).alias(c) if kind == "string" and not released else F.col(c) for c, kind in rows.dtypes],
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"))


def _numbered(df: DataFrame, name: str, base: int = 0) -> DataFrame:
    """Number the rows of ``_csv`` from base + 1, by file name and then by line.

    A task reads each block of a file from its start to its end, so a line's
    number is its place in the block plus the lines of all blocks before."""
    df = written(df, "dictionary-lines")
    blocks = df.groupBy("__file", "__block").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__lines").over(before), F.lit(0))).drop("__lines")
    number = F.col("__row") - F.col("__first") + F.col("__before") + F.lit(base + 1)
    return (df.join(blocks, ["__file", "__block"]).select(
        number.cast("bigint").alias(name), *[c for c in df.columns if not c.startswith("__")]))


def read_words(spark: SparkSession, path: str, encoding: str = "EUC-JP") -> DataFrame:
    """entry_id (line number) and the 13 word-list fields."""
    return _numbered(_csv(spark, path, WORD_COLUMNS, encoding), "entry_id")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """right_id, left_id, cost from a matrix file (its header line skipped)."""
    lines = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("f"))
    cells = lines.where(F.size("f") == 3)
    return cells.select(F.col("f")[0].cast("int").alias("right_id"),
                        F.col("f")[1].cast("int").alias("left_id"),
                        F.col("f")[2].cast("int").alias("cost"))


def read_char_classes(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """char_class, first_code_point, last_code_point, invoke, grouped, length, also.

    ``also`` lists the further classes that a range names, ``length`` is the
    class's third figure, if any. The tokenizer uses neither.
    """
    lines = (spark.read.option("encoding", encoding).text(path)
             .select(F.monotonically_increasing_id().alias("line"), F.trim(
                 F.regexp_replace("value", r"#.*$|[\t\r]", " ")).alias("text"))
             .where(F.length("text") > 0)
             .select("line", F.split("text", r"\s+").alias("f")))
    classes = lines.where(~F.col("f")[0].startswith("0x")).select(
        F.col("f")[0].alias("char_class"), (F.col("f")[1] == "1").alias("invoke"),
        (F.col("f")[2] == "1").alias("grouped"), F.try_element_at("f", F.lit(4)).cast("int").alias("length"))
    bounds = F.split(F.col("f")[0], r"\.\.")
    code = lambda text: F.conv(F.substring(text, 3, 8), 16, 10).cast("int")
    ranges = _last_wins(lines.where(F.col("f")[0].startswith("0x")).select(
        "line", F.col("f")[1].alias("char_class"), F.slice("f", 3, F.size("f")).alias("also"),
        code(bounds[0]).alias("first_code_point"),
        code(F.coalesce(F.try_element_at(bounds, F.lit(2)), bounds[0])).alias("last_code_point")))
    default = classes.where(F.col("char_class") == DEFAULT_CLASS).withColumns({
        "first_code_point": F.lit(None).cast("int"), "last_code_point": F.lit(None).cast("int"),
        "also": F.array().cast("array<string>")})
    return ranges.join(classes, "char_class").unionByName(default).select(
        "char_class", "first_code_point", "last_code_point", "invoke", "grouped", "length", "also")


def _last_wins(ranges: DataFrame) -> DataFrame:
    """Disjoint ranges: where some overlap, each code point goes to the last line that has it.

    The ranges' ends cut the code points into stretches. There are a few hundred
    at most, as many as the file has lines."""
    ends = ranges.select(F.explode(F.array("first_code_point", F.col("last_code_point") + 1)).alias("low")).distinct()
    stretches = ends.withColumn("high", F.lead("low").over(Window.orderBy("low"))).where(F.col("high").isNotNull())
    inside = (F.col("first_code_point") <= F.col("low")) & (F.col("low") <= F.col("last_code_point"))
    return (stretches.join(F.broadcast(ranges), inside).groupBy("low", "high")
            .agg(F.max(F.struct("line", "char_class", "also")).alias("r"))
            .select("r.char_class", "r.also", F.col("low").alias("first_code_point"),
                    (F.col("high") - 1).alias("last_code_point")))


def read_unknown(spark: SparkSession, path: str, encoding: str = "EUC-JP",
                 unknown_id_base: int = 9_000_000) -> DataFrame:
    return _numbered(_csv(spark, path, UNKNOWN_COLUMNS, encoding), "entry_id", unknown_id_base)


def check_lexicon(words: DataFrame, connections: DataFrame, classes: DataFrame,
                  unknown: DataFrame, spaces: bool = False) -> None:
    """Raise LexiconFileError if the dictionary cannot be used as loaded:
    a context id used by a word or template without a matrix row, a surface
    containing white space (unless ``spaces`` allows it), or a class without an
    unknown-word template."""
    rights = connections.select(F.col("right_id").alias("id")).distinct()
    lefts = connections.select(F.col("left_id").alias("id")).distinct()
    used_left = words.select(F.col("left_id").alias("id")).unionByName(
        unknown.select(F.col("left_id").alias("id"))).distinct()
    used_right = words.select(F.col("right_id").alias("id")).unionByName(
        unknown.select(F.col("right_id").alias("id"))).distinct()
    missing_left = used_left.join(lefts, "id", "left_anti").limit(5).collect()
    missing_right = used_right.join(rights, "id", "left_anti").limit(5).collect()
    if missing_left or missing_right:
        raise LexiconFileError("context ids without a matrix row: "
                               f"left {[r.id for r in missing_left]}, right {[r.id for r in missing_right]}")
    spaced = words.where(F.col("surface").rlike(r"(?U)\s")).limit(5).collect()
    if spaced and not spaces:
        raise LexiconFileError(f"surfaces containing white space: {[r.surface for r in spaced]}")
    bare = (classes.select("char_class").distinct()
            .join(unknown.select("char_class").distinct(), "char_class", "left_anti")
            .limit(5).collect())
    if bare:
        raise LexiconFileError(f"classes without an unknown-word template: "
                               f"{[r.char_class for r in bare]}")


def load_lexicon_files(spark: SparkSession, folder: str, encoding: str = "EUC-JP",
                       unknown_id_base: int = 9_000_000) -> tuple[Lexicon, DataFrame]:
    """Load and check a dictionary folder. Returns the Lexicon and the raw
    word table (entry_id and the 13 fields)."""
    words = read_words(spark, f"{folder}/words.csv", encoding)
    connections = read_matrix(spark, f"{folder}/matrix.def")
    classes = read_char_classes(spark, f"{folder}/char.def")
    unknown = read_unknown(spark, f"{folder}/unk.def", encoding, unknown_id_base)
    check_lexicon(words, connections, classes, unknown)
    return Lexicon.from_tables(words, connections, classes, unknown), words


def load_dictionary_release(spark: SparkSession, folder: str,
                            encoding: str = "EUC-JP") -> tuple[Lexicon, DataFrame, DataFrame]:
    """Load and check a dictionary in the layout it is published in.

    Returns the Lexicon; all entries (``entry_id, char_class, surface, left_id,
    right_id, cost, part_of_speech, base_form, reading``); and the character
    classes as ``read_char_classes`` has them. Words are numbered from 1 by file
    name and line, and the lines of ``unk.def`` go on from there; only these have
    a ``char_class``, and only words have a surface, base form and reading.
    """
    words = _numbered(_csv(spark, f"{folder}/*.csv", WORD_COLUMNS, encoding, released=True), "entry_id")
    unknown = _numbered(_csv(spark, f"{folder}/unk.def", RELEASED_UNKNOWN_COLUMNS, encoding, released=True),
                        "entry_id", words.count())
    connections = read_matrix(spark, f"{folder}/matrix.def")
    classes = written(read_char_classes(spark, f"{folder}/char.def", encoding), "char-classes")
    check_lexicon(words, connections, classes, unknown, spaces=True)
    part = F.concat_ws(",", "pos1", "pos2", "pos3", "pos4").alias("part_of_speech")
    text = lambda name: F.lit(None).cast("string").alias(name)
    entries = words.select("entry_id", text("char_class"), "surface", "left_id", "right_id", "cost", part,
                           "base_form", "reading")
    entries = entries.unionByName(unknown.select(
        "entry_id", "char_class", text("surface"), "left_id", "right_id", "cost", part, text("base_form"), text("reading")))
    return Lexicon.from_tables(words, connections, classes, unknown), entries, classes
