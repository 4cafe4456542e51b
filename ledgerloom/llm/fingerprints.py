"""Document fingerprints: bottom-k sketches of word-shingle hashes, with column functions only.

A sketch keeps the ``k`` smallest distinct hashes of a text's five-word
shingles.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, staged

BLANKS = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
KEPT = 64


def sketch(text: Column, width: int = SHINGLE_WORDS, k: int = KEPT) -> Column:
    """The ``k`` smallest shingle hashes; a text of fewer words is one shingle, one without words has none."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    # The words are held as a one-element array, so they are split only once.
    hashes = F.transform(F.array(words), lambda w: F.when(
        F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))),
                                   lambda i: F.xxhash64(F.slice(w, i, width)))).otherwise(F.array().cast("array<long>")))
    return lowest(hashes[0], k)


def lowest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = KEPT) -> Column:
    """The sketch of two parts together."""
    return lowest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of common shingles; 1 for two texts without words."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    part = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / part)


def containment(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    union = distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * union / distinct_shingles(a, k)))


def printed(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def following_ids(docs: DataFrame) -> DataFrame:
    """The next lower ``doc_id`` of each one, as ``next_id``; the lowest is followed by the highest.

    Ids are dealt by range, so each part finds its own neighbours, and only the
    parts' highest ids, one row each, are ordered together.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = staged(docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
                   .repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()), "id-ranges")
    highest = dealt.groupBy("part").agg(F.max("doc_id").alias("top"))
    downwards = Window.orderBy(F.desc("top"))
    highest = highest.select("part", F.coalesce(
        F.lead("top").over(downwards), F.max("top").over(Window.partitionBy())).alias("below"))
    own = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return (dealt.withColumn("lower", F.lead("doc_id").over(own)).join(highest, "part")
            .select("doc_id", F.coalesce("lower", "below").alias("next_id")))


def fingerprint_edits(docs: DataFrame, k: int = KEPT) -> DataFrame:
    """Fingerprint every text and the same text with its last third replaced by the start of the next document.

    The next document has the next lower doc_id.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (resemblance to the edited text and to the
    next document), and ``distinct_shingles``.  Null texts count as empty.  A
    row without doc_id has no neighbour: its last third is only removed.
    Where a doc_id repeats, its longest text is the neighbour.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text"), k=k))
    texts = every.where("doc_id IS NOT NULL")  # both joins start here, so texts are shuffled once
    third = F.floor(F.char_length("text") / 3).cast("int")
    lengths = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.floor(F.coalesce(F.char_length("text"), F.lit(0)) / 3)).cast("int").alias("most"))
    asked = lengths.join(following_ids(docs), "doc_id").select(
        F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "most")
    starts = (texts.join(asked, "doc_id")
              .select(F.col("before").alias("doc_id"), F.expr("substring(text, 1, most)").alias("start"),
                      F.col("sketch").alias("next_sketch"), F.char_length("text").alias("length")))
    if docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").isEmpty():
        starts = starts.drop("length")
    else:
        starts = starts.groupBy("doc_id").agg(F.max_by(F.struct("start", "next_sketch"), F.struct("length", "start"))
                                              .alias("s")).select("doc_id", "s.*")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - CAST(floor(char_length(text) / 3) AS int))"),
                      F.coalesce(F.col("start").substr(F.lit(1), third), F.lit("")))
    alone = every.where("doc_id IS NULL")
    both = texts.join(starts, "doc_id", "left").unionByName(alone, allowMissingColumns=True).withColumn("edited", edited).withColumn(
        "edited_sketch", sketch(F.col("edited"), k=k))
    return both.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        F.coalesce(resemblance(F.col("sketch"), F.col("next_sketch"), k), F.lit(0.0)).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("distinct_shingles"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their resemblance."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
