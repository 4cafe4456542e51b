"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source gets an exact word quota.  Its documents are dealt at random into
blocks, and the blocks lie in a random order; the quota is a prefix of that
stream, or the whole stream and a second prefix.  A binary tree splits the
block counts of all sources among the output shards: each node draws from the
multivariate hypergeometric distribution how many blocks of each source go
left, exactly as if all blocks had been shuffled together.  A shard then takes
the next blocks of each source, so draws are disjoint, and shuffles locally.
No step orders or holds all rows of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 1 << 18
SHARD_BLOCKS = 16
SPREAD_LEVEL = 8  # of the splitting tree, whose 256 nodes there are dealt to all tasks
SEED = 20_240_229


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                  shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """Draw ``share`` times all words from the sources by weight, no source above ``most_repeats`` times its size.

    Sources in code-point order, null last, take the weights in turn.  Returns
    one row per document row: ``doc_id``, ``size`` in words (null text: 0),
    ``source_size``, ``target`` of its source, ``taken`` words, and ``draws``:
    for each pass that takes it, the output ``shard``, the ``position`` to sort
    by there and the number of leading ``words``.  At most one document per
    source and pass is taken in part.  Equal input gives equal output; an empty
    table gives no rows.  Other input columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    sized = staged(docs.select("doc_id", key.alias("source_key"), size.alias("size")), "mix-sizes")
    sources = staged(source_targets(sized, weights, share, most_repeats, block_words), "mix-sources")
    dealt = (sized.join(sources, "source_key")
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")))
             .withColumn("luck", F.xxhash64(F.lit(seed + 1), "doc_id")))
    in_block = Window.partitionBy("source_key", "block").orderBy("luck", "doc_id")
    dealt = dealt.withColumn("before", F.sum("size").over(in_block) - F.col("size"))
    blocks = staged(sized.join(sources, "source_key")
                    .groupBy("source_key", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")).alias("block"))
                    .agg(F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"),
                         F.first("quota").alias("quota"), F.first("source_no").alias("source_no"))
                    .withColumn("block_start", F.sum("block_size").over(
                        Window.partitionBy("source_key").orderBy("block")) - F.col("block_size")), "mix-blocks")
    placed = place_blocks(blocks, shard_blocks, seed)
    found = dealt.join(placed, ["source_key", "block"], "left")
    start = F.col("block_start") + F.col("before")

    def draw(turn: int) -> Column:
        left = F.col("quota") - turn * F.col("source_size") - start
        words = F.greatest(F.lit(0), F.least(F.col("size"), left))
        return F.struct(F.lit(turn).alias("pass"), F.col("shards")[turn].alias("shard"),
                        F.xxhash64(F.lit(seed + 2 + turn), "doc_id").alias("position"), words.alias("words"))

    passes = int(-(-most_repeats // 1))
    draws = F.filter(F.array(*(draw(i) for i in range(passes))), lambda d: d["words"] > 0)
    return (found.withColumn("draws", draws)
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]).alias("taken"),
                    "draws"))


def draw_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: a row for each time a document is drawn, dealt to its shard and shuffled there.

    All columns stay.  A document taken in part keeps its leading words, joined
    by blanks, and ``n_chars``, if there, follows the text.  Rows that repeat a
    doc_id share one draw.
    """
    drawn = (mix_documents(docs).groupBy("doc_id").agg(F.max_by(F.struct("draws", "size"), "taken").alias("m"))
             .select(F.col("doc_id").alias("drawn_id"), "m.size", F.explode("m.draws").alias("draw")))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(F.col("draw.words") >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("draw.words").cast("int")), " "))
    columns = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    mixed = docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")))
    return (mixed.select("draw", *(columns.get(c, F.col(c)).alias(c) for c in docs.columns))
            .repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.position", "doc_id")
            .select(*docs.columns))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float,
                   block_words: int) -> DataFrame:
    """One row per source with its target in words: weights filled up to the cap, the excess shared again.

    A source stops at its cap once the common level reaches cap / weight.  With
    sources ordered by that ratio, the level follows from running sums.
    """
    by_ratio = Window.orderBy("ratio", "source_no")
    table = (sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
             .withColumn("source_no", F.row_number().over(Window.orderBy("source_key")) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
             .withColumn("cap", most_repeats * F.col("source_size"))
             .withColumn("ratio", F.col("cap") / F.col("weight"))
             .withColumn("goal", share * F.sum("source_size").over(Window.partitionBy()))
             .withColumn("capped", F.sum("cap").over(by_ratio) - F.col("cap"))
             .withColumn("open_weight", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_ratio)
                         + F.col("weight"))
             .withColumn("level", (F.col("goal") - F.col("capped")) / F.col("open_weight")))
    fits = F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.struct("ratio", "source_no", "level"))
    level = F.coalesce(F.min(fits).over(Window.partitionBy())["level"], F.max("ratio").over(Window.partitionBy()))
    target = F.least("cap", F.col("weight") * level)
    return table.select("source_key", "source_size", "source_no", target.alias("target"),
                        F.round(target).cast("long").alias("quota"),
                        (1 + F.floor((F.col("source_size") + F.col("documents")) / block_words)).alias("blocks"))


def place_blocks(blocks: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """The output shard of every block in each pass over its source."""
    whole = F.floor(F.col("quota") / F.greatest("source_size", F.lit(1)))
    rest = F.col("quota") - whole * F.col("source_size")
    used = whole + F.when(F.col("block_start") < rest, 1).otherwise(0)
    turns = blocks.select("source_key", "block", "source_no", "block_start", F.explode(
        F.when(used > 0, F.sequence(F.lit(0).cast("long"), used - 1))).alias("turn"))
    drawn = turns.withColumn("nth", F.row_number().over(
        Window.partitionBy("source_no").orderBy("turn", "block")) - 1)
    quotas = turns.groupBy("source_no").agg(F.count("*").alias("n"))
    shares = split_quotas(quotas, shard_blocks, seed)
    runs = (shares.withColumn("first", F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("n"))
            .where("n > 0")
            .select("source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("nth")))
    shard_of = (drawn.join(runs, ["source_no", "nth"]).groupBy("source_key", "block")
                .agg(F.map_from_entries(F.collect_list(F.struct("turn", "shard"))).alias("shards")))
    return blocks.select("source_key", "block", "block_start").join(shard_of, ["source_key", "block"], "left")


def split_quotas(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Split block counts (``source_no``, ``n``) among shards of ``shard_blocks`` blocks by a binary tree.

    Each node holds a range of shards and a count per source, one entry per
    source.  The left half receives a multivariate hypergeometric draw, made
    source by source.  Returns ``shard``, ``source_no`` and ``n``.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "n"))).alias("counts"), F.sum("n").alias("total")) \
        .where("total > 0") \
        .selectExpr("0L AS low", f"CAST(ceil(total / {shard_blocks}) AS long) AS high", "total", "counts")
    shards = nodes.agg(F.max("high")).first()[0] or 1
    for level in range((int(shards) - 1).bit_length()):
        if level == SPREAD_LEVEL:
            nodes = nodes.repartition("low")
        nodes = nodes.selectExpr(f"explode({split_node_sql(seed)}) AS node").select("node.*")
    return nodes.selectExpr("low AS shard", "explode(counts) AS c").select("shard", "c.source_no", "c.n")


def split_node_sql(seed: int) -> str:
    """SQL for the two halves of a tree node (low, high, total, counts); a node of one shard stays whole."""
    left_size = "CAST(round(total * ((high - low) DIV 2) / (high - low)) AS long)"
    # s.n draws are still to make among s.pool blocks, x.n of which belong to source x.
    k = hypergeometric_sql("s.pool", "x.n", "s.n", f"xxhash64({seed}L, low, high, x.source_no)")
    drawn = f"""aggregate(counts, named_struct('pool', total, 'n', {left_size}, 'k', CAST(array() AS array<long>)),
        (s, x) -> aggregate(array({k}), s, (t, k) -> named_struct('pool', t.pool - x.n, 'n', t.n - k, 'k', t.k || array(k))),
        s -> s.k)"""
    left = "transform(counts, (x, i) -> named_struct('source_no', x.source_no, 'n', k[i]))"
    right = "transform(counts, (x, i) -> named_struct('source_no', x.source_no, 'n', x.n - k[i]))"
    middle = "low + (high - low) DIV 2"
    return f"""CASE WHEN high - low <= 1 THEN array(named_struct('low', low, 'high', high, 'total', total, 'counts', counts))
        ELSE flatten(transform(array({drawn}), k -> array(
            named_struct('low', low, 'high', {middle}, 'total', {left_size}, 'counts', {left}),
            named_struct('low', {middle}, 'high', high, 'total', total - {left_size}, 'counts', {right})))) END"""


def hypergeometric_sql(pool: str, marked: str, draws: str, luck: str) -> str:
    """SQL for a hypergeometric draw: how many of ``draws`` from ``pool`` hit the ``marked`` ones.

    The probabilities are added up from ten standard deviations below the mean;
    each follows from the one before by a ratio, so no factorial is needed.
    """
    mean = f"({draws} * CAST({marked} AS double) / greatest({pool}, 1))"
    spread = f"(10 * sqrt({mean}) + 2)"
    low = f"CAST(greatest(0, {draws} + {marked} - {pool}, floor({mean} - {spread})) AS long)"
    high = f"CAST(least({draws}, {marked}, ceil({mean} + {spread})) AS long)"
    ratio = (f"CAST({marked} - k AS double) * ({draws} - k) "
             f"/ greatest((k + 1.0D) * ({pool} - {marked} - {draws} + k + 1), 1.0D)")
    step = f"(w, k) -> named_struct('w', w.w * {ratio}, 'sum', w.sum + w.w)"
    total = f"aggregate(sequence({low}, {high}), named_struct('w', 1.0D, 'sum', 0.0D), {step}, w -> w.sum)"
    aim = f"(pmod({luck}, 9007199254740992L) / 9007199254740992.0D * {total})"
    return f"""aggregate(array({aim}), {low}, (at, aim) -> aggregate(sequence({low}, {high}),
        named_struct('w', 1.0D, 'sum', 0.0D, 'k', {low}),
        (w, k) -> named_struct('w', w.w * {ratio}, 'sum', w.sum + w.w, 'k', IF(w.sum <= aim, k, w.k)), w -> w.k))"""


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, by source weights 5, 2, 1 in turn."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "draws")
