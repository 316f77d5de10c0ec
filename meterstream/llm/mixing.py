"""Mix text sources to target weights by drawing fixed-length blocks of words.

The texts of each source form one stream of words, cut into blocks of equal
length. A source's target gives the number of blocks to draw. Each draw picks
its output shard at random, so the counts of a source over the shards are
multinomial while their total meets the target. Draw number n of a source
takes the block at place n of a pseudorandom permutation of its blocks, with a
new permutation after each full pass, so no block comes again before all
others came as often. The blocks are then joined by their index. All work is
done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterstream.llm.tables import stored

#: A word is a run of characters without spaces, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources by name; no source gives more than ``most_passes`` times its words.

    ``shard_blocks`` is the average number of blocks of an output shard. Words
    are placed in groups of about ``group_rows`` documents.
    """

    weights: tuple[int, ...] = (1, 2, 3)
    most_passes: int = 3
    block_words: int = 64
    shard_blocks: int = 1 << 16
    group_rows: int = 5_000
    seed: int = 17


def word_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, source, size (the number of words of ``text``, none for null) and the columns to ``keep``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), *keep)


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Per source its number by name (null last), source_size, target, and its blocks and draws.

    All targets add up to all words. Shares follow the weights; what a source
    cannot give is shared among the others by weight. Filling the sources in
    order of what they can give per weight finds the level at which the rest
    shares what is left.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))  # a row for each source
    number = F.row_number().over(names) - 1
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    most = F.col("source_size") * F.lit(float(settings.most_passes))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    totals = totals.withColumn("weight", F.get(weights, F.col("number") % len(settings.weights))).withColumn("most", most)

    fill, every = F.col("most") / F.col("weight"), Window.partitionBy()
    before = Window.orderBy("fill", "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = totals.withColumn("fill", fill).withColumn("level", left / weight_left)
    first = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "number", "level"))).over(every)["level"]
    target = F.least("most", F.coalesce(first * F.col("weight"), "most"))
    blocks = F.ceil(F.col("source_size") / settings.block_words)
    draws = F.least(F.round(F.col("target") / F.greatest("source_size", F.lit(1)) * F.col("blocks")).cast("long"), F.col("blocks") * settings.most_passes)
    return levels.withColumn("target", target).withColumn("blocks", blocks).select("source", "number", "source_size", "target", "blocks", draws.alias("draws"))


def permuted(place: Column, size: Column, keys: list[Column], rounds: int = 12) -> Column:
    """The image of ``place`` (0 to ``size`` - 1) under a pseudorandom permutation chosen by ``keys``.

    Every round pairs the places around a random centre and swaps the two of
    a pair or leaves them, as a hash of the larger one says.
    """

    def step(at: Column, number: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(number, *keys), size) - at, size)
        return F.when(F.xxhash64(-number, *keys, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), place, step)


def draws(sources: DataFrame, settings: MixSettings, run: int = 4096) -> DataFrame:
    """Every draw of a block: source number, block, output shard and the place by which the shard is ordered."""
    total = sources.agg(F.sum("draws")).first()[0] or 0
    shards, tasks = max(1, -(-total // settings.shard_blocks)), max(sources.sparkSession.sparkContext.defaultParallelism, -(-total // 1_000_000))
    runs = sources.where("draws > 0").withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / run))))
    within = F.sequence(F.col("run") * run, F.least((F.col("run") + 1) * run, F.col("draws")) - 1)
    every = runs.repartition(tasks, "number", "run").withColumn("draw", F.explode(within))
    seed = F.lit(settings.seed)
    turn, place = F.floor(F.col("draw") / F.col("blocks")), F.col("draw") % F.col("blocks")
    return every.select(
        "number",
        permuted(place, F.col("blocks"), [seed, F.col("number"), turn]).alias("block"),
        F.pmod(F.xxhash64(seed, F.lit("shard"), "number", "draw"), F.lit(shards)).alias("shard"),
        F.xxhash64(seed, F.lit("place"), "number", "draw").alias("place"),
    )


def pieces(rows: DataFrame, sizes: DataFrame, sources: DataFrame, settings: MixSettings) -> DataFrame:
    """``rows`` once for each block of their source that they reach into, with ``first`` and ``words`` of the part in it.

    A source's stream runs through its groups of documents in turn; only the
    totals of groups are summed up in one place. A text without words comes
    once, with no block. ``row`` tells apart the rows of a group.
    """
    groups = max(1, -(-sizes.count() // settings.group_rows))
    group = F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)).cast("int")

    def grouped(df: DataFrame) -> DataFrame:
        known = sources.select(F.col("source").alias("_source"), "number")
        return df.join(known, df["source"].eqNullSafe(known["_source"])).drop("_source").withColumn("group", group)

    totals = grouped(sizes).groupBy("number", "group").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("number", "group", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("number", "group").orderBy("doc_id", "size")
    placed = grouped(rows).withColumns({"row": F.row_number().over(inside), "upto": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    placed = placed.join(starts, ["number", "group"]).withColumn("begin", F.col("begin") + F.col("upto") - F.col("size")).drop("upto")
    length = settings.block_words
    reached = F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("size") - 1) / length))
    cut = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, reached)))
    first = F.greatest(F.col("block") * length - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * length - F.col("begin"), F.col("size"))
    return cut.withColumns({"first": F.coalesce(first, F.lit(0)), "words": F.coalesce(end - first, F.lit(0))})


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mixture itself: shard, place, part, doc_id, source, words and text.

    Rows of equal shard and place are the parts of one block, in order of
    ``part``; a shard is read by ascending place. Words are joined by single
    spaces. Null texts and texts without words add nothing, a null source is
    one of the sources, and an empty table gives an empty mixture. Rows that
    share a doc_id are mixed as the separate rows they are.
    """
    sizes = stored(word_counts(docs), "word-counts")
    sources = stored(source_targets(sizes, settings), "source-targets")
    rows = word_counts(docs, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("_list")).where("size > 0")
    parts = pieces(rows, sizes, sources, settings)
    text = F.array_join(F.slice("_list", (F.col("first") + 1).cast("int"), F.col("words").cast("int")), " ")
    parts = parts.select("number", "block", "begin", "doc_id", "source", "words", text.alias("text"))
    return draws(sources, settings).join(parts, ["number", "block"]).select("shard", "place", F.col("begin").alias("part"), "doc_id", "source", "words", "text")


def mix_report(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, the words that the mixture has of it.

    Counts the draws of ``mix`` without building its texts; rows and odd cases as there.
    """
    sizes = stored(word_counts(docs), "word-counts")
    sources = stored(source_targets(sizes, settings), "source-targets")
    times = draws(sources, settings).groupBy("number", "block").agg(F.count(F.lit(1)).alias("times")).hint("merge")  # grows with the texts
    drawn = pieces(sizes, sizes, sources, settings).join(times, ["number", "block"], "left")
    taken = F.sum(F.col("words") * F.coalesce("times", F.lit(0)))
    found = drawn.groupBy("number", "group", "row", "doc_id", "size").agg(taken.alias("taken"))
    return found.join(sources, "number").select("doc_id", "size", "source_size", "target", "taken")
