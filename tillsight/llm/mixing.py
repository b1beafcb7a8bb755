"""Mix sources of text to target weights, all in DataFrame operations.

Each source's words are laid end to end and cut into blocks of a fixed number of
words.  A target says how many blocks a source gives to the mix.  These slots are
dealt over output shards at random, so a shard's source counts are a multinomial
draw given the run's totals.  A slot's number is mapped through its source's own
pseudorandom permutation of block numbers, once per pass over the source, and the
chosen blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import saved, square_root_buckets, text_words

#: Words in a block.
BLOCK_WORDS = 128
#: Slots that a task draws, about.
SLOTS_IN_TASK = 1 << 17
#: A source is repeated this often at most.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.size(text_words(text)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words that each source should give: weighted shares of all words, none above its passes.

    Sources take the weights in turn by code point, null last.  What a full source
    can't take is shared among the others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    goal, open_sources, left = {}, order, float(sum(sizes.values()))
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > MOST_PASSES * sizes[s]]
        if not full:
            return goal | {s: left * weight[s] / total for s in open_sources}
        goal |= {s: float(MOST_PASSES * sizes[s]) for s in full}
        left -= sum(goal[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return goal


def shuffled(index: Column, size: Column, key: Column, steps: int = 12) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, different for each ``key``.

    Each step pairs numbers at random and swaps a pair or not by a hash of it.
    """
    def step(x: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, k), size) - x, size)
        swap = F.xxhash64(key, k, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), index.cast("long"), step)


def source_plan(sized: DataFrame, weights: tuple[int, ...], block_words: int) -> DataFrame:
    """Per source: its size, target, number of blocks and of slots in the mix."""
    spark = sized.sparkSession
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).toLocalIterator()}
    goal, rows, first = targets(sizes, weights), [], 0
    for source, size in sizes.items():
        blocks = -(-size // block_words)
        slots = min(MOST_PASSES * blocks, round(goal[source] * blocks / size)) if size else 0
        rows.append((source, size, goal[source], blocks, slots, first))
        first += slots
    return spark.createDataFrame(
        rows, "source string, source_size long, target double, blocks long, slots long, first long"
    )


def draw_blocks(plan: DataFrame, shard_blocks: int = 4096, seed: int = 7) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``place`` in it, ``source``, ``block`` and ``pass``."""
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    source_key = F.xxhash64(F.lit(seed), "source")
    slots = (
        plan.filter("slots > 0")
        .withColumn("band", F.explode(F.expr("sequence(0L, (slots - 1) div 65536)")))
        .repartition(max(1, total // SLOTS_IN_TASK), "source", "band")
        .withColumn("slot", F.explode(F.expr("sequence(band * 65536, least(slots, (band + 1) * 65536) - 1)")))
    )
    position = shuffled(F.col("first") + F.col("slot"), F.lit(total), F.lit(seed))
    turn = F.expr("slot div blocks")
    return slots.select(
        "source",
        turn.alias("pass"),
        shuffled(F.expr("slot % blocks"), F.col("blocks"), F.xxhash64(source_key, turn)).alias("block"),
        F.floor(position / shard_blocks).alias("shard"),
        (position % shard_blocks).alias("place"),
    )


def located(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``start``: words of the same source before the document.

    Rows equal in id, source and text are told apart by ``copy``.
    Sources are laid out bucket by bucket, so that a large one is spread over tasks.
    """
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "source", "text").alias("mark"),
        )
        .groupBy("doc_id", "source", "mark", "size").agg(F.count("*").alias("copies"))
        .select("doc_id", "source", "mark", "size", F.explode(F.expr("sequence(1L, copies)")).alias("copy")),
        "sized",
    )
    buckets = square_root_buckets(sized.count())
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "mark", "copy"), F.lit(buckets)))
    upto = Window.partitionBy("source").orderBy("bucket")
    before = (
        sized.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), (F.sum("n").over(upto) - F.col("n")).alias("shift"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "mark", "copy").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sized.withColumn("start", F.sum("size").over(inside) - F.col("size"))
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("doc_id", "source", "size", "mark", "copy", (F.col("start") + F.col("shift")).alias("start"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Choose blocks of words so that sources meet their weights.

    Returns the located documents, the plan per source, and the pieces of documents
    in the mix: ``doc_id``, ``mark`` and ``copy`` (hash of id and text, number among equal rows), ``from`` and ``to``
    (words of the document), ``times`` (how often the mix takes them) and
    ``first_shard`` (the first output shard with them).  Null and blank texts have no
    words and give no piece; a null source counts as a source; repeated rows are
    documents of their own; an empty table gives empty results.
    """
    placed = saved(located(docs), "located")
    plan = source_plan(placed, weights, block_words)
    taken = (
        draw_blocks(plan)
        .groupBy("source", "block")
        .agg(F.count("*").alias("times"), F.min("shard").alias("first_shard"))
    )
    spans = placed.filter("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    keys = [F.coalesce("source", F.lit("")).alias("k"), F.col("source").isNull().alias("none")]
    pieces = (
        spans.select("*", *keys)
        # slots are made from a few rows of the plan, which Spark would take for a small table
        .join(taken.select("block", "times", "first_shard", *keys).hint("merge"), ["k", "none", "block"])
        .select(
            "doc_id",
            "mark",
            "copy",
            F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("from"),
            F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("to"),
            "times",
            "first_shard",
        )
    )
    return placed, plan, pieces


def words_taken(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per document its ``size``, its source's size and target, and the words ``taken`` by the mix."""
    placed, plan, pieces = mix_sources(docs, weights)
    taken = pieces.groupBy(F.col("doc_id").alias("id"), F.col("mark").alias("m"), F.col("copy").alias("c")).agg(
        F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken"), F.min("first_shard").alias("first_shard")
    )
    sources = plan.select(F.col("source").alias("s"), "source_size", "target")
    return (
        placed.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("m")) & (F.col("copy") == F.col("c")), "left")
        .join(sources, F.col("source").eqNullSafe(F.col("s")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_shard")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per pass over a document.

    A pass that takes a whole document keeps its text as it is; one that takes a part
    keeps those words with the white space before them.  ``n_chars`` follows the text.
    """
    _, _, pieces = mix_sources(docs, weights)
    chosen = (
        pieces.withColumn("pass", F.explode(F.expr("sequence(1, cast(times as int))")))
        .groupBy("doc_id", "mark", "copy", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("parts"), F.sum(F.expr("to - from")).alias("n"))
        .groupBy("doc_id", "mark", "copy")
        .agg(F.collect_list(F.struct("parts", "n")).alias("passes"))
    )
    # the documents' own columns stay together, so that none can clash with those made here
    ids = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text")]
    marked = docs.select(F.struct("*").alias("doc"), ids[0].alias("own_id"), F.xxhash64(*ids).alias("own_mark"))
    marked = marked.dropDuplicates(["own_id", "own_mark"])  # what a copy gives is taken from the row that stays
    spaced = F.regexp_extract_all("doc.text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    part = F.array_join(
        F.flatten(
            F.transform("take.parts", lambda p: F.slice("spaced", (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")))
        ),
        "",
    )
    rows = (
        marked.join(chosen, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_mark") == F.col("mark")))
        .withColumn("spaced", spaced)
        .withColumn("words", F.size("spaced"))
        .withColumn("take", F.explode("passes"))
        .withColumn("mixed_text", F.when(F.col("take.n") == F.col("words"), F.col("doc.text")).otherwise(part))
    )
    replaced = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text")}
    return rows.select(
        *[replaced.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema.fields]
    )
