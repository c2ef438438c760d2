"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as one stream of
words, cut into blocks of equal length. A schedule of slots says which source
gives the next block: slot k is the van der Corput point k (its bits reversed),
mapped through the sources' cumulative block counts. Any stretch of the
schedule therefore holds every source close to its share, and over the whole
schedule each source gets exactly the blocks of its target. Slots are ranked
within their source, and the rank picks the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from morphspark.llm.frames import WORD, materialise, running_start, table

#: Production mix: weights repeat over the sources in order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words to take, as a share of all words.
TOTAL_SHARE = 1.5
#: How often a source may be repeated.
MAX_REPEATS = 2
#: Words in a block of the schedule.
BLOCK_WORDS = 4096
#: Slots that one task makes at a time.
_RUN = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source (``source, source_size, target``).

    Shares follow the weights. A source that cannot give its share stops at its
    limit, and the rest is shared again by weight. The final level (words per
    unit of weight) follows from the sources in order of limit per weight:
    sources are full as long as their limit lies below the level that the
    remaining sources would get.
    """
    names = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    every = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    ranked = (sizes.withColumn("__place", F.row_number().over(names) - 1)
              .withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   F.pmod("__place", F.lit(len(weights))) + 1))
              .withColumn("__ratio", limit / F.col("__weight")))
    fuller = Window.orderBy("__ratio", "__place").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum(limit).over(fuller), F.lit(0))
    left = F.sum("__weight").over(every) - F.coalesce(F.sum("__weight").over(fuller), F.lit(0.0))
    total = F.sum("source_size").over(every) * min(total_share, max_repeats)
    ranked = ranked.withColumn("__level", (total - used) / left)
    level = F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(every)
    return ranked.withColumn("__final", level).select(
        "source", "source_size",
        F.least(limit.cast("double"), F.coalesce(F.col("__final") * F.col("__weight"), limit))
        .alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots in order (``slot, source, pass, block, length``), one for each block taken.

    ``length`` is the number of words to take from the block. It is short only
    for the last block of a pass and for the block in which the target ends.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    want = F.round("target").cast("long")
    part = F.ceil((want % F.col("source_size")) / block_words)
    plan = (targets.where("source_size > 0 and round(target) > 0").withColumn("want", want)
            .withColumn("blocks", blocks)
            .withColumn("slots", F.floor(want / F.col("source_size")) * blocks + part))
    names = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    ends = F.sum("slots").over(names)
    every = Window.partitionBy()
    bits = F.greatest(F.length(F.bin(F.sum("slots").over(every) - 1)), F.lit(1))
    plan = plan.withColumn("first", ends - F.col("slots")).withColumn("bits", bits)
    last = F.col("first") + F.col("slots") - 1
    plan = (plan.withColumn("run", F.explode(F.sequence(F.col("first"), last, F.lit(_RUN))))
            .repartition("run"))
    point = F.explode(F.sequence(F.col("run"), F.least(F.col("run") + _RUN - 1, last)))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), "0")), 2, 10).cast("long")
    slots = plan.withColumn("point", point).withColumn("slot", slot)
    slots = running_rank(slots)
    start = F.col("rank") % F.col("blocks") * block_words
    done = F.floor(F.col("rank") / F.col("blocks"))
    length = F.least(F.lit(block_words), F.col("source_size") - start,
                     F.col("want") - done * F.col("source_size") - start)
    return slots.select("slot", "source", done.alias("pass"),
                        (start / block_words).cast("long").alias("block"), length.alias("length"))


def running_rank(slots: DataFrame) -> DataFrame:
    """Rank of each slot within its source, counted in stretches of the schedule."""
    stretch = F.shiftright("slot", 16)
    counts = slots.groupBy("source", stretch.alias("s")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("source").alias("from"), "s",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", stretch).orderBy("slot")
    return (slots.withColumn("inside", F.row_number().over(inside) - 1)
            .join(counts, F.col("source").eqNullSafe(F.col("from")) & (stretch == F.col("s")))
            .withColumn("rank", F.col("offset") + F.col("inside")).drop("from", "s"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
        max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> tuple:
    """Places of the documents in their sources, and the pieces that the mix takes.

    ``docs`` has ``row`` (unique), ``doc_id``, ``source`` and ``size`` in words.
    The first result adds ``source_size`` and ``target``; the second has ``row,
    slot, pass, start, taken``: the words taken from each document, by slot of
    the schedule. A null source is a source of its own. Documents without words
    are never taken. Reruns agree; of documents with equal id and size either
    may be taken first.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(source_targets(sizes, weights, total_share, max_repeats), "mix-targets")
    of = targets.withColumnRenamed("source", "from")
    placed = running_start(docs, ["source"], ["doc_id", "size"], F.col("size"), "begin", "row")
    placed = materialise(placed.join(of, F.col("source").eqNullSafe(F.col("from"))).drop("from"),
                         "mix-places")
    span = F.sequence(F.floor(F.col("begin") / block_words),
                      F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    pieces = placed.where("size > 0").select("row", "source", "begin", "size",
                                             F.explode(span).alias("block"))
    slots = schedule(targets, block_words).withColumnsRenamed({"source": "from", "block": "at"})
    start = F.greatest(F.col("begin"), F.col("at") * block_words)
    end = F.least(F.col("begin") + F.col("size"), F.col("at") * block_words + F.col("length"))
    pieces = (pieces.join(slots, F.col("source").eqNullSafe(F.col("from"))
                          & (F.col("block") == F.col("at")))
              .select("row", "slot", "pass", (start - F.col("begin")).alias("start"),
                      (end - start).alias("taken")).where("taken > 0"))
    return placed, pieces


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, all columns kept.

    A document that is taken in part is cut to the words taken. Each pass over
    a source gives a document at most one row. Rows, and so the files written
    from them, come in order of the schedule.
    """
    stored = materialise(docs.select(F.monotonically_increasing_id().alias("row"),
                                     word_count(F.col("text")).alias("size"),
                                     F.struct("*").alias("doc")), "mix-input")
    pieces = mix(stored.select("row", "doc.doc_id", "doc.source", "size"), **options)[1]
    taken = pieces.groupBy("row", "pass").agg(F.min("slot").alias("slot"),
                                              F.min("start").cast("int").alias("start"),
                                              F.sum("taken").cast("int").alias("taken"))
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(words, F.col("start") + 1, F.col("taken")), ""))
    return (stored.join(taken, "row").orderBy("slot", "row")
            .withColumn("doc", F.col("doc").withField("text", text))
            .select("doc.*"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the production mix takes from each document of the corpus."""
    docs = table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        word_count(F.col("text")).alias("size"))
    placed, pieces = mix(materialise(docs, "mix-sizes"))
    taken = pieces.groupBy("row").agg(F.sum("taken").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
