"""Removes lines that repeat or nearly repeat an earlier line, in built-in functions only.

An exact set-similarity join over the distinct words of each line. The words are put
in order of rarity; two similar lines must then share one of their first few
words, so only those are joined. Sizes, positions and a bitmap of each line's words rule
out most pairs that meet, and the rest are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import WorkTables

_CLASSES = 1 << 18
_PAGE = 1 << 10
_PLACE = ("doc_id", "line", "n", "at", "bits")
_SPACES = "[\\x20\\x09-\\x0D]+"


def _in_order(line: Column) -> Column:
    return F.array_remove(F.split(line, _SPACES), "")


def _words(line: Column) -> Column:
    return F.array_distinct(_in_order(line))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, content, words``: every line with a word, of the documents that have an id."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # Tested on the line itself: a test on its words would split each line once more.
    lines = lines.where(F.col("content").rlike("[^\\x20\\x09-\\x0D]"))
    return lines.select("doc_id", "line", "content", _words(F.col("content")).alias("words"))


def word_frequencies(docs: DataFrame) -> bytes:
    """How often words occur, from 0 to 127 on a log scale, for each of 2**18 hash classes.

    The table has the same size for any corpus. Words of one class share a byte, which
    only makes their order less sharp.
    """
    used = docs.select(F.explode(F.split("text", _SPACES)).alias("word")).select(_class_of(F.xxhash64("word")).alias("class"), F.lit(1).cast("long").alias("n"))
    every = docs.sparkSession.range(_CLASSES).select(F.col("id").cast("int").alias("class"), F.lit(0).cast("long").alias("n"))
    counts = used.groupBy("class").agg(F.sum("n").alias("n")).unionByName(every).groupBy("class").agg(F.sum("n").alias("n"))
    code = F.lpad(F.hex(F.least(F.lit(127), F.floor(F.log2(F.col("n") + 1) * 3)).cast("long")), 2, "0")
    pages = counts.groupBy(F.floor(F.col("class") / _PAGE).alias("page")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("class", code.alias("code")))), lambda c: c["code"]), "").alias("codes"))
    return bytes.fromhex("".join(r["codes"] for r in pages.orderBy("page").collect()))


def _class_of(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_CLASSES - 1)).cast("int")


def _by_rarity(words: Column, frequencies: bytes) -> Column:
    """A number for each word, in ascending order: its frequency in the top byte, then 56 bits of its hash.

    Rare words come first, and all lines agree on the order.
    """
    table = F.lit(frequencies)

    def number(hashed: Column) -> Column:
        often = F.ascii(F.substring(table, _class_of(hashed) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(often.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    return F.sort_array(F.transform(F.transform(words, lambda word: F.xxhash64(word)), number))


def _bitmap(words: Column) -> Column:
    """64 bits, each set if a word falls on it. Where two lines differ in a bit, they differ in a word."""
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseOR(F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63)).cast("int"))))


def repeated_lines(docs: DataFrame, percent: int = 90, least_words: int = 5) -> DataFrame:
    """``doc_id, lines``: the numbers, from 0, of each document's lines that repeat an earlier one.

    A line repeats another when they share ``percent`` of the distinct words that
    either has. Earlier means a smaller id, or a line further up in the same
    document. A line with fewer than ``least_words`` distinct words says too little to
    be compared by shares; it repeats another when both have the same words in the same
    order. Blank lines are left alone, and so are rows without an id or text; rows with
    the same id count as one document.
    """
    work = WorkTables(docs.sparkSession)
    ordered = _lines(docs).select("doc_id", "line", "content", _by_rarity(F.col("words"), word_frequencies(docs)).alias("words"))
    n = F.size("words")
    short = n < least_words

    def key(seed: int) -> Column:
        return F.when(short, F.xxhash64(F.lit(seed), _in_order(F.col("content")))).otherwise(F.xxhash64(F.lit(seed), "words"))

    first = n - F.ceil(n * percent / 100.0).cast("int") + 1
    lines = work.store(ordered.select("doc_id", "line", n.alias("n"), key(0).alias("key_a"), key(1).alias("key_b"), F.when(~short, _bitmap(F.col("words"))).alias("bits"),
                                      F.when(~short, F.slice("words", F.lit(1), first)).alias("rare")), "lines")

    sets = work.store(lines.groupBy("key_a", "key_b").agg(
        F.min(F.struct("doc_id", "line")).alias("place"), F.count("*").alias("lines"), F.max("n").alias("n"), F.min("bits").alias("bits"),
        F.min("rare").alias("rare")).select("place.*", "lines", "n", "bits", "key_a", "key_b", "rare"), "line-sets")
    repeated = sets.where("lines > 1").select("key_a", "key_b", F.col("doc_id").alias("own_doc"), F.col("line").alias("own_line"))
    copies = work.store(lines.join(repeated, ["key_a", "key_b"]).where("doc_id != own_doc or line != own_line").select("doc_id", "line"), "copies")
    work.drop("lines")

    rare = sets.where(F.col("n") >= least_words).select(F.posexplode("rare").alias("at", "word"), "doc_id", "line", "n", "bits")
    # Most repeats are found beside the earliest line that has the word; only lines
    # that aren't are joined with all earlier ones, so a group of copies makes few pairs.
    # Most rare words stand in a single line, which has nothing to be compared with.
    leaders = work.store(rare.groupBy("word").agg(F.min(F.struct("doc_id", "line", "n", "at", "bits")).alias("e"), F.count("*").alias("lines")).where(
        "lines > 1").select("word", F.struct(*[F.col(f"e.{c}").alias(f"early_{c}") for c in _PLACE]).alias("e")), "leaders")
    shared = work.store(rare.join(leaders, "word").select("word", *_PLACE, "e"), "shared-words")
    work.drop("line-sets", "leaders")
    near = _similar(work, _met(shared.select(*_PLACE, "e.*"), percent), docs, percent, "near-leaders")
    early = shared.select("word", *[F.col(c).alias(f"early_{c}") for c in _PLACE])
    others = shared.drop("e").join(near, ["doc_id", "line"], "left_anti").join(early, "word")
    near = near.unionByName(_similar(work, _met(others, percent), docs, percent, "near-others"))
    gone = work.store(copies.unionByName(near).groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "repeated-lines")
    work.drop_all_but("repeated-lines")
    return gone


def _met(both: DataFrame, percent: int) -> DataFrame:
    """Of lines beside another line with the same rare word: those where the other is earlier and may be similar enough."""
    common = F.least(F.col("n") - F.col("at"), F.col("early_n") - F.col("early_at"))
    met = both.where(
        "early_doc_id < doc_id or early_doc_id = doc_id and early_line < line").where(
        100 * F.least("n", "early_n") >= percent * F.greatest("n", "early_n")).where(
        # The first word that two lines share and those after it must suffice.
        (100 + percent) * common >= percent * (F.col("n") + F.col("early_n"))).where(
        (100 + percent) * F.bit_count(F.col("bits").bitwiseXOR(F.col("early_bits"))) <= (100 - percent) * (F.col("n") + F.col("early_n")))
    return met.select("doc_id", "line", "early_doc_id", "early_line").distinct()


def _similar(work: WorkTables, met: DataFrame, docs: DataFrame, percent: int, name: str) -> DataFrame:
    """The later line of each pair that is similar enough, from the words of both."""
    pairs = work.store(met, "pairs")
    asked = pairs.select("doc_id", "line").unionByName(pairs.select("early_doc_id", "early_line").toDF("doc_id", "line"))
    asked = asked.groupBy("doc_id").agg(F.collect_set("line").alias("asked"))
    numbered = F.transform(F.split("text", "\n"), lambda content, i: F.struct(i.alias("line"), content.alias("content")))
    wanted = F.filter(numbered, lambda x: F.array_contains("asked", x["line"]))
    # Always by a shuffle, so that the disk this takes follows from the size of the corpus.
    found = work.store(docs.join(asked.hint("merge"), "doc_id").select("doc_id", F.inline(wanted)), "line-words")
    words = found.select("doc_id", "line", _words(F.col("content")).alias("words"))
    both = pairs.join(words, ["doc_id", "line"]).join(words.toDF("early_doc_id", "early_line", "early_words"), ["early_doc_id", "early_line"])
    common = F.size(F.array_intersect("words", "early_words"))
    enough = 100 * common >= percent * (F.size("words") + F.size("early_words") - common)
    similar = work.store(both.where(enough).select("doc_id", "line").distinct(), name)
    work.drop("pairs", "line-words")
    return similar


def drop_repeated_lines(docs: DataFrame, percent: int = 90, least_words: int = 5) -> DataFrame:
    """The documents without the lines that repeat an earlier one, with ``n_lines_removed``.

    All rows come back with their columns; a text may become empty.
    """
    gone = repeated_lines(docs.select("doc_id", "text"), percent, least_words).toDF("doc_id", "__gone")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    joined = docs.drop("n_lines_removed").join(gone.hint("merge"), "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept)).withColumn(
        "n_lines_removed", F.coalesce(F.size("__gone"), F.lit(0)).cast("long")).drop("__gone")
