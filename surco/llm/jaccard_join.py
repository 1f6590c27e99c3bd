"""Near-duplicate texts: an exact Jaccard join of word shingles with a token-group matrix.

Each text becomes a set of shingle hashes, and the first of them in a fixed order,
rare words first, are its tokens.  Two similar sets differ in few shingles, so they share a known
number of tokens at least.  Texts that share tokens are partitioned into groups of
bounded size, and a matrix holds the union of each group's tokens.  A text is
compared only with the groups whose union has enough of its own tokens: with
fewer, no member can be similar.  Opened groups are compared exactly, and links are
joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.components import components
from surco.llm.documents import portions, read_documents, stored
from surco.operators.sizing import broadcast_if_bounded

GROUP = 1 << 17  # shingles of a group, on average, and of the texts compared with it at a time
LEAST_WEIGHT = 64  # shingles that a text counts as at least, which bounds the texts of a group
COLUMNS = 1024  # shingles whose presence is multiplied out at a time
SAMPLE = 20_000  # texts in which common shingles and words are counted
MORE = 16  # one shingle in so many is sent besides those of which similar sets share one; they must share as many more
COMMON = 1 << 16  # common shingles, and common words, at most
SLOTS = 1 << 24  # bits at most of the filter that texts pass before they are joined
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, a common hash multiplier


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(32))) * ODD
    h = (h ^ (h >> np.uint64(29))) * ODD
    return h ^ (h >> np.uint64(32))


class Frequencies(NamedTuple):
    """Shingles that many texts have, and words that several have with a logarithm of how many; hashes are sorted."""

    common: np.ndarray
    words: np.ndarray
    levels: np.ndarray


def find(hashes: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``hashes`` are among the sorted ``names``, and their places there."""
    if not len(names):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
    return names[at] == hashes, at


def ranked_shingles(texts: list[str], words: int, known: Frequencies | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run, an empty one has none.

    Words are runs of anything but ASCII white space, A-Z in lower case.  With each
    hash comes a rank, the same in all texts: low for runs of rare words.
    """
    split = [t.encode("utf-8").lower().split() for t in texts]
    flat = np.array([w for some in split for w in some], dtype=object)
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)
    run = hashed[:max(0, len(hashed) - words + 1)]
    rank = np.zeros(len(run), dtype=np.int64)
    if known is not None:
        seen, at = find(mix(hashed), known.words)
        level = np.zeros(len(hashed), dtype=np.int64)
        level[seen] = known.levels[at[seen]]
        for k in range(words):
            rank += level[k:k + len(run)]
    for k in range(1, words):
        run = mix(run) + hashed[k:len(hashed) - words + 1 + k]
    run, start = mix(run), 0
    for some in split:
        if len(some) >= words:
            own, first = np.unique(run[start:start + len(some) - words + 1], return_index=True)
            yield own, rank[start + first]
        elif some:
            one = np.uint64(len(some)) + np.zeros(1, dtype=np.uint64)
            for h in hashed[start:start + len(some)]:
                one = mix(one) + h
            yield one, np.zeros(1, dtype=np.int64)
        else:
            yield np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        start += len(some)


def shingles(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The hashes of ``ranked_shingles`` alone."""
    return (hashes for hashes, _ in ranked_shingles(texts, words))


def tokens(hashes: np.ndarray, rank: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, int]:
    """The set's first shingles in an order that all sets follow, and how many of them any similar set also has among its own.

    A similar set has at least ``percent`` of the shingles, so it can't miss all of
    the first ones.  Runs of rare words come first, since unrelated texts seldom
    share one however many texts there are; ``common`` shingles, sorted, come last.
    """
    n = len(hashes)
    shared = -(-n * percent // 100)
    order = np.lexsort((rank, find(hashes, common)[0]))
    return hashes[order[:n - shared + 1 + n // MORE]], 1 + shared // MORE


def fingerprint(hashes: np.ndarray) -> bytes | None:
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """Add ``print`` (equal for equal shingle sets, null for empty ones) and the sorted hashes ``set`` to a table with a text."""
    @F.pandas_udf("print binary, set array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in (p for texts in batches for p in portions(texts)):
            found = list(shingles(some, words))
            yield pd.DataFrame({"print": [fingerprint(s) for s in found], "set": [s.view(np.int64) for s in found]})

    # nondeterministic, lest a filter on the result moves the work to before a join
    return docs.withColumn("s", sets.asNondeterministic()("text")).select(*[c for c in docs.columns if c != "text"], "s.*")


def with_tokens(docs: DataFrame, words: int, percent: int, known: Frequencies) -> DataFrame:
    """doc_id, ``copy``, ``print``, number of shingles, tokens and least number of tokens in common with a similar text."""
    @F.pandas_udf("print binary, size long, tokens array<long>, need int")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in (p for texts in batches for p in portions(texts)):
            rows = [(fingerprint(s), len(s), *tokens(s, rank, percent, known.common)) for s, rank in ranked_shingles(some, words, known)]
            yield pd.DataFrame([(p, n, t.view(np.int64), need) for p, n, t, need in rows], columns=["print", "size", "tokens", "need"])

    return docs.select("doc_id", "copy", found("text").alias("s")).select("doc_id", "copy", "s.*")


def frequent(docs: DataFrame, words: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than ``texts`` texts of a sample have, sorted, and their numbers of texts."""
    sample = docs.select("text").sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    often = (with_sets(sample, words).select(F.explode("set").alias("token")).groupBy("token").count()
             .where(F.col("count") > texts).orderBy(F.desc("count"), "token").limit(COMMON)).collect()
    names = np.array([r.token for r in often], dtype=np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], np.array([r["count"] for r in often], dtype=np.int64)[order]


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that many texts of a sample have, sorted.  They only set the order of tokens; any order finds all links."""
    return frequent(docs, words, SAMPLE // 500)[0]


def frequencies(docs: DataFrame, words: int) -> Frequencies:
    """What a sample tells of common shingles and words.  Like them, it only sets the order of tokens."""
    names, texts = frequent(docs, 1, 1)
    return Frequencies(common_shingles(docs, words), names, np.round(4 * np.log2(texts)).astype(np.int64))


def links_between(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each query and member are similar, from exact intersection sizes."""
    flat = np.concatenate([*queries, *members])
    owner = np.repeat(np.arange(len(queries) + len(members)), [len(s) for s in (*queries, *members)])
    _, token, often = np.unique(flat, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often > 1)
    number = np.full(len(often), -1)
    number[shared] = np.arange(len(shared))
    token, both = number[token], np.zeros((len(queries), len(members)), dtype=np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for first in range(0, len(shared), COLUMNS):
        a, b = np.searchsorted(token, [first, first + COLUMNS])
        has = np.zeros((len(queries) + len(members), COLUMNS), dtype=np.float32)
        has[owner[a:b], token[a:b] - first] = 1
        both += has[:len(queries)] @ has[len(queries):].T
    sizes = np.add.outer([len(s) for s in queries], [len(s) for s in members])
    return 100 * both >= percent * (sizes - both)


def opened(visits: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts met in a unit, one per text and not one per pair."""
    def compare(found: pd.DataFrame) -> pd.DataFrame:
        asks = found["asks"].to_numpy()
        names, sets = found["print"].to_numpy(), [np.asarray(s).view(np.uint64) for s in found["set"]]
        queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(queries) or not len(members):
            return pd.DataFrame({"a": [], "b": []}, dtype=object)
        near = links_between([sets[i] for i in queries], [sets[i] for i in members], percent)
        out, left = [], np.ones(len(queries), dtype=bool)
        for first in range(len(queries)):
            if not left[first]:
                continue
            left[first], ahead, reached = False, np.array([first]), np.zeros(len(members), dtype=bool)
            while len(ahead):  # breadth first from one text over everything linked to it
                new = near[ahead].any(axis=0) & ~reached
                reached |= new
                ahead = np.flatnonzero(near[:, new].any(axis=1) & left)
                left[ahead] = False
                out += [(names[queries[first]], names[queries[i]]) for i in ahead]
            out += [(names[queries[first]], names[members[i]]) for i in np.flatnonzero(reached)]
        return pd.DataFrame([x for x in out if x[0] != x[1]], columns=["a", "b"], dtype=object)

    return visits.groupBy("unit").applyInPandas(compare, "a binary, b binary")


def narrow(rows: DataFrame) -> DataFrame:
    """A stored table of ids to join with texts: broadcast if it is small, else hashed, so that texts are never sorted."""
    return broadcast_if_bounded(rows.hint("shuffle_hash"), rows, 64)


def may_be_among(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``ids`` (one column), so that few texts are shuffled for a join.

    Each id sets one bit of sixteen or more to an id, ``SLOTS`` at most; the bits
    are broadcast 64 to a row.  A row whose key is among the ids always passes.
    """
    slots = min(SLOTS, 64 << (ids.count() // 4).bit_length())
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(slots))
    bits = (ids.select(slot(F.col(ids.columns[0])).alias("slot"))
            .groupBy(F.expr("slot div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("_bits")))
    return (rows.withColumn("_slot", slot(key)).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(bits), "_word")
            .where(F.expr("getbit(_bits, cast(_slot % 64 as int)) = 1")).select(*rows.columns))


def similar_texts(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The shingle sets of ``docs`` (doc_id, print, size) and the links between different similar sets (a, b)."""
    known = frequencies(docs, words)
    keyed = stored(with_tokens(docs, words, percent, known), "text_tokens")
    sets = keyed.select("doc_id", "copy", "print", "size")

    # tokens that different texts share, with the number of texts; all other tokens end here.  The few common
    # tokens are counted map-side, so that no task gets all texts of one that very many share
    spread = keyed.select("print", F.explode("tokens").alias("token"))
    counts = {"texts": F.count("*"), "low": F.min("print"), "high": F.max("print")}
    often = docs.sparkSession.createDataFrame([(h,) for h in known.common.view(np.int64).tolist()], "token long")
    counted = (spread.join(F.broadcast(often), "token", "left_semi").groupBy("token").agg(*[c.alias(n) for n, c in counts.items()]))
    same = W.partitionBy("token")
    rare = spread.join(F.broadcast(often), "token", "left_anti").withColumns({n: c.over(same) for n, c in counts.items()})
    tokens = (spread.join(F.broadcast(counted), "token").unionByName(rare)
              .where("low < high").groupBy("print", "token").agg(F.first("texts").alias("texts")))
    tokens = stored(tokens, "shared_tokens")

    # texts that share too few tokens with all others together have no partner; of the rest, a home group
    # gathers those with the same most widely shared token, cut to a bounded size
    texts = keyed.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("need").alias("need"))
    homes = (tokens.groupBy("print").agg(F.max(F.struct("texts", "token"))["token"].alias("home"), F.count("*").alias("shared"))
             .join(texts, "print").where("shared >= need"))
    weight = F.sum(F.greatest("size", F.lit(LEAST_WEIGHT)))
    parts = homes.groupBy("home").agg(F.ceil(weight / GROUP).alias("parts"))
    homes = homes.join(parts, "home").select(
        "print", "doc_id", "size", "need", F.xxhash64("home", F.pmod(F.xxhash64("print"), "parts")).alias("home"))
    homes = stored(homes, "groups")

    # the matrix: each group's union of tokens; a text asks the groups that have enough of its own, each pair of groups once
    placed = tokens.select("print", "token").join(homes.select("print", "size", "need", "home"), "print")
    matrix = placed.select("token", F.col("home").alias("group")).distinct()
    single = homes.groupBy("home").agg(F.count("*").alias("n")).where("n = 1").select("home", F.col("home").alias("group"))
    asks = (placed.join(matrix, "token").where(F.col("home") >= F.col("group"))
            .groupBy("print", "size", "home", "group", "need").agg(F.count("*").alias("common")).where("common >= need")
            .join(single, ["home", "group"], "left_anti"))
    asks = stored(asks, "qualifying_groups")
    blocks = asks.groupBy("group").agg(F.ceil(weight / GROUP).alias("blocks"))
    unit = lambda block: F.xxhash64("group", block)
    queries = (asks.join(blocks, "group")
               .select("print", unit(F.pmod(F.xxhash64("print"), "blocks")).alias("unit"), F.lit(True).alias("asks")))
    members = (homes.withColumnRenamed("home", "group").join(blocks, "group")
               .select("print", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
               .select("print", unit(F.col("block")).alias("unit"), F.lit(False).alias("asks")))

    visits = stored(queries.unionByName(members), "visits")

    # read the texts to compare once more; the fingerprint tells apart texts that share an id
    wanted = stored(homes.join(visits.select("print").distinct(), "print", "left_semi")
                    .select(F.col("doc_id").alias("id"), F.col("print").alias("wanted")), "texts_to_compare")
    near = may_be_among(docs.select("doc_id", "text"), F.col("doc_id"), wanted.select("id"))
    texts = with_sets(near.join(narrow(wanted), F.col("doc_id").eqNullSafe(F.col("id"))).select("wanted", "text"), words)
    compared = stored(texts.where("print = wanted").select("print", "set"), "compared_sets")
    return sets, opened(compared.join(visits.hint("shuffle_hash"), "print"), percent)


def labelled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, ``copy`` (a hash of the text), size and ``component`` of each row; the component is null without words."""
    sets, links = similar_texts(docs.select("doc_id", "text", text_hash(F.col("text")).alias("copy")), words, percent)
    joined = components(links).select(F.col("node").alias("print"), "component")
    return stored(sets.join(joined, "print", "left")
                  .select("doc_id", "copy", "size", F.coalesce("component", "print").alias("component")), "labelled_texts")


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  component_id is the smallest
    doc_id that links reach.  A text with fewer words is a single shingle; one
    without words, or null, is linked with nothing and has its own id.
    """
    texts = labelled(docs, words, percent)
    least = texts.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("least"))
    return texts.join(least, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, one with the smallest doc_id; all columns stay.

    Rows that share a doc_id are told apart by their texts.  Texts without words all stay.
    """
    texts = labelled(docs, words, percent).where(F.col("component").isNotNull()).withColumn("name", F.struct("doc_id", "copy"))
    stays = texts.groupBy("component").agg(F.min("name").alias("best"))
    judged = texts.join(stays, "component").groupBy("name").agg((F.first("name") == F.first("best")).alias("stays"), F.count("*").alias("rows"))
    # only rows to drop, and repeats of a row that stays, need a look at the texts
    judged = stored(judged.where("not stays or rows > 1")
                    .select(F.col("name.doc_id").alias("id"), F.col("name.copy").alias("copy"), "stays"), "judged_texts")
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (text_hash(F.col("doc.text")) == F.col("copy"))
    once = rows.join(narrow(judged.where("stays")), same).dropDuplicates(["id", "copy"])
    return rows.join(narrow(judged), same, "left_anti").unionByName(once.select("doc")).select("doc.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_documents(spark, folder), words=3, percent=90)
