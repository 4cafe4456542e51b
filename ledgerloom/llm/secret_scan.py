"""Secret scans: known forms by pattern, unknown ones by a battery of randomness tests.

Long tokens are read in the encoding that their characters allow.  Three tests
ask whether the token could be random in that encoding: chi-squared for even
use of the alphabet, the number of runs above and below its middle, and the
correlation of neighbouring characters.  Ordinary names and paths fail at least
one.  The verdicts of all tokens in the corpus are drawn together by a
false-discovery rule that weighs long tokens more, since tests tell more about
them.  What cannot be told from random is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6
ERROR_RATE = 0.05
MASK = "[secret]"
# The characters of each encoding in the order of their values.
BASE16 = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SPAN = "array<struct<start:long,end:long,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right as ``start``, ``end`` (exclusive) and ``value``, in code points.

    Splitting gives the text between matches, so running lengths give positions.
    """
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    matches = F.filter(pairs, lambda p: p["value"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matches, start, add, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def as_kind(spans: Column, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end")))


def below_normal(z: Column) -> Column:
    """Two-sided chance of a normal deviate beyond ``z``; a logistic approximation, right to four decimals."""
    size = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * size + 0.070566 * size * size * size))


def randomness(value: Column) -> Column:
    """Chance that random characters of the inferred encoding look as uneven as ``value`` in the worst of three tests."""
    base16 = value.rlike("^[0-9A-Fa-f]+$")
    alphabet = F.when(base16, BASE16).when(value.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64)
    token = F.when(base16, F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    letters = F.filter(F.split(token, ""), lambda c: c != "")
    codes = F.transform(letters, lambda c: F.instr(alphabet, c) - 1)
    held = F.array(F.struct(codes.alias("codes"), F.char_length(alphabet).cast("double").alias("size")))

    def test(t: Column) -> Column:
        codes, size, n = t["codes"], t["size"], F.size(t["codes"]).cast("double")
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda s, x: s + x)
        repeats = total(F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0))))
        square, free = size * repeats / n - n, size - 1
        even = (F.pow(F.greatest(square, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = F.transform(codes, lambda c: F.when(c >= size / 2, 1.0).otherwise(0.0))
        above = total(high)
        below = n - above
        changes = total(F.zip_with(F.slice(high, 2, 1 << 30), high, lambda a, b: F.coalesce(F.abs(a - b), F.lit(0.0))))
        product = 2 * above * below
        spread = F.sqrt(F.greatest(product * (product - n), F.lit(1.0)) / (n * n * (n - 1)))
        runs = F.when(product > 0, (changes - product / n) / spread).otherwise(12.0)
        mean = total(F.transform(codes, lambda c: c.cast("double"))) / n
        moved = F.transform(codes, lambda c: c - mean)
        power = F.greatest(total(F.transform(moved, lambda c: c * c)), F.lit(1e-9))
        serial = total(F.zip_with(F.slice(moved, 2, 1 << 30), moved, lambda a, b: F.coalesce(a * b, F.lit(0.0)))) / power * F.sqrt(n)
        # Too even is no sign of text, so the first test has one side.
        return F.least(F.lit(1.0), 3 * F.least(below_normal(F.greatest(even, F.lit(0.0))), below_normal(runs), below_normal(serial)))

    return F.transform(held, test)[0]


def known_secrets(text: Column) -> Column:
    """Assigned values, access keys and long hexadecimal runs: ``start``, ``kind`` and ``end``, sorted."""
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 2)
    return F.sort_array(F.concat(
        as_kind(F.filter(located(text, ASSIGN), lambda s: F.char_length(value(s)) >= LEAST_VALUE), 0),
        as_kind(located(text, ACCESS), 1), as_kind(located(text, HEX), 2)))


def tested_tokens(text: Column, known: Column) -> Column:
    """Long tokens with letters and digits that overlap no known secret, with the chance that they are random."""
    mixed = F.filter(located(text, TOKEN), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    free = F.filter(mixed, lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return F.transform(free, lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), randomness(t["value"]).alias("chance")))


def with_secrets(docs: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Add ``spans`` to every row: an array of ``start``, ``kind`` (index in ``KINDS``) and ``end``.

    Positions count code points, ends are exclusive.  Known forms are always
    reported.  Other tokens of 20 or more characters with letters and digits are
    reported as random unless the tests reject randomness at ``error_rate``,
    which one pass over all texts decides first.  A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select(F.explode(tested_tokens(text, known_secrets(text))).alias("t"))
    limit = rejection_level(tokens.select("t.chance", (F.col("t.end") - F.col("t.start")).alias("length")), error_rate)

    def spans(known: Column) -> Column:
        random = F.filter(tested_tokens(text, known),
                          lambda t: -F.log10(t["chance"]) + weight(t["end"] - t["start"]) < limit)
        return F.sort_array(F.concat(known, as_kind(random, 3)))

    return docs.withColumn("spans", F.transform(F.array(known_secrets(text)), spans)[0])


def weight(length: Column) -> Column:
    """What a token's length adds to its evidence, as a power of ten: none at 32 characters."""
    return F.log10(length / 32)


def rejection_level(tokens: DataFrame, error_rate: float) -> float:
    """Evidence, as a negative power of ten, from which randomness is rejected for all tokens together.

    The step-up rule of Benjamini and Hochberg on hundredths of a power, so
    only a bounded table of counts is put in order.
    """
    evidence = F.floor(100 * (-F.log10("chance") + weight(F.col("length")))) / 100
    steps = tokens.select(evidence.alias("evidence")).groupBy("evidence").count().orderBy(F.desc("evidence")).collect()
    total, seen, level = sum(row["count"] for row in steps), 0, float("inf")
    for row in steps:
        seen += row["count"]
        if 10 ** -row["evidence"] <= error_rate * seen / total:
            level = row["evidence"]
    return level


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret in the texts by ``mask``; all rows stay, and ``n_chars``, if there, follows the text."""
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = text.substr((state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["out"], gap, F.when(span["start"] >= state["at"], mask).otherwise("")).alias("out"))

    masked = F.aggregate("spans", start, cut, lambda s: F.concat(
        s["out"], text.substr((s["at"] + 1).cast("int"), F.char_length(text))))
    out = with_secrets(docs).withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    spans = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
