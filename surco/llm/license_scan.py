"""License notices found by diagonal voting.

Every three-word window of a text is joined with the windows of the license
phrases.  A window at word i that equals a phrase's window j votes for the
diagonal i - j, where the phrase would start.  A diagonal with a vote for every
window is the whole phrase, word for word.  Neighbouring diagonals are merged,
so that a notice with words added or left out still counts by the places of the
template that it has.  Last, the notice is verified: the words that tell its
license from others with a like text must stand in it as they do in the template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import read_documents

WINDOW = 3
SHIFT = 5  # diagonals at most so far apart belong to one notice
ENOUGH = 0.6  # share of a template's windows that a notice must have

#: Short mentions of a license; each place where one stands word for word counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Opening sentences of public license texts; most of their windows must be there, and the words in
#: brackets, which tell the license from similar ones, word for word.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to [deal in the software] without restriction"),
    ("apache-2", "licensed under the [apache license version 2] 0 the license you may not use this file except in compliance "
                 "with the license"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted provided that the "
            "following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public "
            "license] as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the [mozilla public license v 2 0]"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee [is hereby granted "
            "provided that] the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "[gnu lesser general public license]"),
    ("agpl", "[gnu affero general public license]"),
    ("epl", "[eclipse public license]"),
    ("cc-by", "this work is licensed under a creative commons [attribution 4 0]"),
    ("cc-by", "this work is licensed under a creative commons [attribution 3 0]"),
    ("cc-by-nc", "this work is licensed under a creative [commons attribution noncommercial]"),
    ("cc-by-nc", "this work is licensed under a creative [commons attribution non commercial]"),
    ("cc-by-sa", "this work is licensed under a creative [commons attribution sharealike]"),
    ("cc-by-sa", "this work is licensed under a creative [commons attribution share alike]"),
)
#: Words of the identifiers that source files name in a line "SPDX-License-Identifier: ...", and their labels.
IDENTIFIERS = (
    ("agpl", "agpl 3 0"), ("apache-2", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("cc-by", "cc by 3 0"), ("cc-by", "cc by 4 0"),
    ("cc-by-nc", "cc by nc 4 0"), ("cc-by-sa", "cc by sa 4 0"), ("epl", "epl 1 0"), ("epl", "epl 2 0"), ("gpl", "gpl 2 0"), ("gpl", "gpl 3 0"),
    ("isc", "isc"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"), ("mit", "mit"), ("mpl-2", "mpl 2 0"),
)


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z in lower case) and characters beyond ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()),
                                  "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def windows(words: Column) -> Column:
    """The three-word windows of an array of words, as joined text."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<string>"))


def phrase_windows(spark: SparkSession) -> DataFrame:
    """One row per window of every phrase and template: a table of fixed size.

    ``telling`` has a bit for each place whose window lies in the brackets, or
    for every place of a phrase.
    """
    rows, named = [], tuple((label, f"[spdx license identifier {words}]") for label, words in IDENTIFIERS)
    for n, (label, text) in enumerate(PHRASES + TEMPLATES + named):
        words = text.split()
        first = next((i for i, w in enumerate(words) if w[0] == "["), 0)
        last = next((i for i, w in enumerate(words) if w[-1] == "]"), len(words) - 1)
        telling = sum(1 << i for i in range(first, last - WINDOW + 2))
        rows.append((n, label, n < len(PHRASES), telling, re.sub(r"[\[\]]", "", text)))
    listed = spark.createDataFrame(rows, "phrase int, label string, exact boolean, telling long, text string")
    split = listed.withColumn("words", F.split("text", " ")).withColumn("grams", windows(F.col("words")))
    return split.select("phrase", "label", "exact", "telling", F.size("grams").alias("places_needed"),
                        F.posexplode("grams").alias("place", "gram"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts all places where a phrase stands word for word, first_word
    and last_word are the first and last word numbers they start at (null
    without any).  ``labels`` adds licenses whose template is there for the most
    part, with the words that tell it from others.  Labels are distinct, sorted and joined by commas, empty if none.
    ``score`` is the largest share of a phrase's or template's windows found in
    one notice, 0 without a vote.  Null counts as empty text; only doc_id and
    text are read.
    """
    words = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
             .select("doc_id", "row", F.size("words").alias("n_words"), windows(F.col("words")).alias("grams")))
    # one more entry, without text, carries each row through the join
    grams = words.select("doc_id", "row", "n_words", F.posexplode(F.array_append("grams", F.lit(None))).alias("at", "gram"))
    hashed = lambda df: df.withColumn("hash", F.xxhash64("gram"))
    votes = (hashed(grams).join(F.broadcast(hashed(phrase_windows(docs.sparkSession))), ["hash", "gram"], "left")
             .where(F.col("phrase").isNotNull() | F.col("gram").isNull()))
    diagonals = (votes.groupBy("row", "phrase", (F.col("at") - F.col("place")).alias("start"))
                 .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                      F.first("exact").alias("exact"), F.first("telling").alias("telling"), F.first("places_needed").alias("needed"),
                      F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("found"))
                 .withColumn("told", F.col("found").bitwiseAND(F.col("telling")) == F.col("telling")))
    along = W.partitionBy("row", "phrase").orderBy("start")
    notices = (diagonals
               .withColumn("new", F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True)).cast("int"))
               .withColumn("notice", F.sum("new").over(along))
               .groupBy("row", "phrase", "notice")
               .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                    F.first("exact").alias("exact"),
                    F.when(F.col("phrase").isNotNull(), F.bit_count(F.bit_or("found")) / F.first("needed")).alias("share"),
                    F.max("told").alias("told"),
                    F.count_if(F.col("exact") & F.col("told")).alias("places"),
                    F.min(F.when(F.col("exact") & F.col("told"), F.col("start"))).alias("first"),
                    F.max(F.when(F.col("exact") & F.col("told"), F.col("start"))).alias("last")))
    base = F.col("places") > 0
    listed = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return notices.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"), F.sum("places").alias("n_base"),
        F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(base | (~F.col("exact") & F.col("told") & (F.col("share") >= ENOUGH))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_documents(spark, folder))
