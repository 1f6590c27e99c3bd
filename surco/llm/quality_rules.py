"""Quality rules: line frequency across a host's documents, and counts within a text.

A line that very many different texts of one host repeat is boilerplate.  Such
lines are removed, and a document that then keeps too little is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import read_documents, stored

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words in repeated three-word windows
LEAST_TEXTS = 10  # a line in fewer different texts of a host is never boilerplate
MOST_TEXTS = 0.1  # share of a host's different texts above which a line is boilerplate
MANY_TEXTS = 100  # a line in more different texts of a host is boilerplate, however many texts the host has
LEAST_LEFT = 0.3  # share of its lines' characters that a document must keep


def removed_characters(text: Column, characters: str) -> Column:
    """How many of the given characters a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in a three-word window that the array ``words`` holds twice or more.

    Windows are compared by 64-bit hash: sorted by hash, equal ones are
    neighbours.  In order of place, each repeated window adds three words, less
    those that the window before it has covered.
    """
    word = lambda i: F.get("words", i)
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                          lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("hash"), i.alias("place")))
    hash_at = lambda i: F.get("windows", i)["hash"]
    repeated = F.filter("windows", lambda w, i: (w["hash"] == hash_at(i - 1)) | (w["hash"] == hash_at(i + 1)))
    covered = F.aggregate("places", F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
                          lambda s, p: F.struct((s["words"] + F.least(F.lit(3), p - s["last"])).alias("words"), p.alias("last")))
    return (rows.withColumn("windows", F.sort_array(windows))
            .withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["place"])))
            .withColumn("n_repeat_words", F.when(F.size("places") > 0, covered["words"]).otherwise(0))
            .drop("windows", "places"))


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with a number ``row``."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def alike(text: Column) -> Column:
    """The text in lower case with all digits equal."""
    return F.translate(F.lower(text), "123456789", "0" * 9)


def measured(docs: DataFrame) -> DataFrame:
    """row, doc_id, host, the counts within each text, its hash, and hash and length of its lines that have a word."""
    text = docs.select("row", "doc.doc_id", F.col("doc.source").alias("host"), F.coalesce("doc.text", F.lit("")).alias("text"))
    split = text.withColumns({
        "words": F.array_remove(F.split("text", f"[{SPACE}]+"), ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]")),
        "plain": F.filter(F.split(alike(F.col("text")), "\n"), lambda x: x.rlike(f"[^{SPACE}]")),
    })
    return with_repeated_words(split).select(
        "row", "doc_id", "host", F.xxhash64("text").alias("text"), F.size("words").cast("long").alias("n_words"),
        (F.length("text") - removed_characters(F.col("text"), " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        removed_characters(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.transform("plain", lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform("plain", lambda x: F.length(x)).alias("lengths"))


def boilerplate(rows: DataFrame) -> DataFrame:
    """host and hash of each line that too many of the host's different texts repeat."""
    texts = rows.groupBy("host").agg(F.count_distinct("text").alias("texts"))
    return (rows.select("host", "text", F.explode(F.array_distinct("lines")).alias("line"))
            .distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_TEXTS)
            .join(texts, "host").where((F.col("n") > MANY_TEXTS) | (F.col("n") > MOST_TEXTS * F.col("texts")))
            .select("host", "line"))


def judged(docs: DataFrame) -> DataFrame:
    """The measures and verdict of numbered documents, and ``gone``: the hashes of their boilerplate lines, null if none."""
    rows = stored(measured(docs), "measured_texts")
    common = stored(boilerplate(rows), "boilerplate_lines")
    lines = rows.select("row", "host", F.inline(F.arrays_zip(F.col("lines").alias("line"), F.col("lengths").alias("length"))))
    gone = (lines.join(common, ["host", "line"])
            .groupBy("row").agg(F.sum("length").alias("removed"), F.collect_set("line").alias("gone")))
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (rows.withColumn("total", total).drop("host", "text", "lines", "lengths").join(gone, "row", "left")
            .withColumn("left", F.when(F.col("removed").isNotNull(), 1 - F.col("removed") / F.col("total")).otherwise(1.0))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("left") >= LEAST_LEFT)))


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, left.

    Words are runs of anything but white space.  A document fails the base
    rules with fewer than 50 words, or with over half of them in repeated
    three-word windows.  Any other is kept unless less than ``LEAST_LEFT`` of it
    is left without its host's boilerplate.  Lines are compared in lower case,
    trimmed, digits being equal; copies of one text count once.  Null counts as
    empty text; a null host (column ``source``) has no boilerplate.
    """
    return judged(numbered(docs)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "left")


def keep_own_text(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their host's boilerplate lines in ``text``; all other columns stay as they are."""
    docs = stored(numbered(docs), "numbered_documents")
    kept = docs.join(judged(docs).where("kept").select("row", "gone"), "row")
    own = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("gone", F.xxhash64(F.trim(alike(x)))))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(own, "\n"))
    return kept.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    return judge(read_documents(spark, folder))
