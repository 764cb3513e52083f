"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import Block, mix, text_blocks, window_hashes
from reelhouse.operators.graph import connected_components
from reelhouse.session import WorkTables

SHINGLE = 5
REGISTERS, BANDS, MANTISSA = 128, 32, 10
_BUCKET_BITS = REGISTERS.bit_length() - 1


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each begins."""
    words, text = block.word_hashes(), block.text_of_word()
    n = np.diff(block.first)
    shingles = window_hashes(words, SHINGLE)
    whole = text[:len(shingles)] == text[SHINGLE - 1:] if len(shingles) else np.zeros(0, bool)
    owner, shingles = text[:len(shingles)][whole], shingles[whole]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        own = [int(mix(np.array([sum(int(w) * 3 ** (2 * k) for k, w in enumerate(words[block.first[i]:block.first[i] + n[i]])) % 2**64 + int(n[i])],
                                np.uint64))[0]) for i in short]
        owner, shingles = np.concatenate([owner, short]), np.concatenate([shingles, np.array(own, np.uint64)])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _compress(value: np.ndarray) -> np.ndarray:
    """The position of the highest set bit and the bits after it, as one ordered 16-bit code."""
    exponent = np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    mantissa = (value << (np.uint64(53) - exponent)) >> np.uint64(52 - MANTISSA) & np.uint64(2**MANTISSA - 1)
    return (exponent << np.uint64(MANTISSA) | mantissa).astype(np.uint16)


_TRIES = (mix(np.arange(REGISTERS * 4 * REGISTERS, dtype=np.uint64)) % np.uint64(REGISTERS)).astype(np.int64).reshape(-1, REGISTERS)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per set. Shingles are sorted, so the first of a bucket is its least.

    An empty register copies another one, tried in the same order for all sets,
    so that two sets still agree on it as often as they share shingles.
    """
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    cell = owner * REGISTERS + (shingles >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    least = np.ones(len(cell), bool)
    least[1:] = cell[1:] != cell[:-1]
    found = np.zeros(n * REGISTERS, np.uint16)
    full = np.zeros(n * REGISTERS, bool)
    rest = np.uint64(2**53 - 1)
    found[cell[least]] = _compress((shingles[least] >> np.uint64(64 - _BUCKET_BITS - 53)) & rest)
    full[cell[least]] = True
    out = found.copy()
    empty = np.flatnonzero(~full & np.repeat(np.diff(first) > 0, REGISTERS))
    for tries in _TRIES:
        if not len(empty):
            break
        source = empty // REGISTERS * REGISTERS + tries[empty % REGISTERS]
        hit = full[source]
        out[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    if len(empty):
        any_full = np.argmax(full.reshape(n, REGISTERS), axis=1)
        out[empty] = found[empty // REGISTERS * REGISTERS + any_full[empty // REGISTERS]]
    return out.reshape(n, REGISTERS)


def same_share(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of pairs of signatures.

    Registers hold ten bits after the leading one, so different shingles agree
    now and then; the expected number of such collisions is taken off.
    """
    agree = (left == right).mean(axis=1)
    spread = 4 * n_left * n_right / (n_left + n_right) ** 2
    chance = 0.17 * 2.0 ** -MANTISSA * spread
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def _signed(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit key of the set and the registers of each document."""
    names = ["doc_id", "n_shingles", "key_a", "key_b", "registers"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True):
                shingles, first = shingle_sets(block)
                keys = []
                for salt in (1, 2):
                    total = np.zeros(len(shingles) + 1, np.uint64)
                    np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
                    keys.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                registers = signatures(shingles, first)
                n = len(first) - 1
                data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, (n + 1) * REGISTERS * 2, REGISTERS * 2, dtype=np.int32)),
                                                              pa.py_buffer(registers.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.rows.start, n), pa.array(np.diff(first)), *keys, data], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, key_a long, key_b long, registers binary")


def _bands(classes: DataFrame) -> DataFrame:
    """``bucket, doc``: each class of equal sets, once per band of four registers."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, REGISTERS // BANDS)
            key = np.tile(mix(np.arange(BANDS, dtype=np.uint64)), (len(registers), 1))
            for k in range(registers.shape[2]):
                key = mix(key + registers[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column("doc").to_numpy(), BANDS))],
                                             names=["bucket", "doc"])

    return classes.select("doc", "registers").mapInArrow(band, "bucket long, doc long")


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` whose sizes allow the similarity and whose estimate isn't five deviations below it."""
    cut = least - 5 * (least * (1 - least) / REGISTERS) ** 0.5

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("left", "right"))
            likely = same_share(left, right, *(batch.column(c).to_numpy().astype(float) for c in ("n_left", "n_right"))) >= cut
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    left = classes.select(F.col("doc").alias("a"), F.col("n_shingles").alias("n_left"), F.col("registers").alias("left"))
    right = classes.select(F.col("doc").alias("b"), F.col("n_shingles").alias("n_right"), F.col("registers").alias("right"))
    both = pairs.join(left, "a").join(right, "b").where(F.least("n_left", "n_right") >= least * F.greatest("n_left", "n_right"))
    return both.select("a", "b", "left", "right", "n_left", "n_right").mapInArrow(judge, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, percent: int, part_size: int = 64) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Partners of one document are dealt into parts of bounded size, and its text
    goes to each part, so a document with many partners is no single task.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    partners = pairs.join(parts, "a").select("a", F.pmod(F.hash("b"), "parts").alias("part"), F.col("b").alias("doc"))
    centres = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("doc"))
    # Always by a shuffle, so that the disk this takes follows from the size of the corpus.
    rows = centres.unionByName(partners).hint("merge").join(texts, "doc").repartition("a", "part")
    rows = rows.sortWithinPartitions("a", "part", F.col("doc") != F.col("a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, centre = None, []
        for batch in batches:
            a, part, doc = (batch.column(c).to_pylist() for c in ("a", "part", "doc"))
            found = []
            for block in text_blocks(batch.column("text"), lower=True):
                shingles, first = shingle_sets(block)
                for k, i in enumerate(range(block.rows.start, block.rows.stop)):
                    own = shingles[first[k]:first[k + 1]].copy()
                    if group != (a[i], part[i]):
                        group, centre = (a[i], part[i]), []
                    if doc[i] == a[i]:
                        centre.append(own)
                        continue
                    for other in centre:
                        common = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * common >= percent * (len(own) + len(other) - common):
                            found.append((a[i], doc[i]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.select("a", "part", "doc", "text").mapInArrow(compare, "a long, b long").distinct()


def _rest(work: WorkTables, mixed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Further pairs ``a, b`` of documents in different groups that could be similar enough.

    ``mixed``: ``doc, component`` of all that share a bucket with another group.
    Two similar sets share one of their rarest shingles: of ``n`` shingles, put
    in order of rarity, one of the first ``n - ceil(n * similarity) + 1``. Texts
    that only have a common frame don't meet here, as their own parts are rarer.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, component = batch.column("doc").to_numpy(), batch.column("component").to_numpy()
            for block in text_blocks(batch.column("text"), lower=True):
                shingles, first = shingle_sets(block)
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(np.repeat(doc[block.rows], n)), pa.array(np.repeat(
                    component[block.rows], n)), pa.array(np.repeat(n, n))], names=["shingle", "doc", "component", "n"])

    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    shingles = mixed.hint("merge").join(texts, "doc").select("doc", "component", "text").mapInArrow(explode, "shingle long, doc long, component long, n long")
    shingles = work.store(shingles, "shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = shared.where("low < high").select("shingle", "docs")
    met = shingles.join(shared, "shingle").groupBy("doc", "component", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("met"))
    # Shingles that no other group has are the rarest of all, so they fill the first places.
    first = F.expr(f"n - int(ceil(n * {percent} / 100.0)) + 1 - (n - size(met))")
    rare = met.where(first > 0).select("doc", "component", "n", (F.col("n") - F.size("met")).alias("unmet"), F.posexplode(
        F.slice("met.shingle", F.lit(1), first.cast("int"))).alias("at", "shingle")).withColumn("left", F.col("n") - F.col("unmet") - F.col("at"))
    left, right = (rare.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "component", "n", "left")]) for side in "ab")
    # The first shingle that two sets share and those after it must suffice for the similarity.
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    return left.join(right, (left["shingle"] == right["shingle"]) & (F.col("component_a") < F.col("component_b")) & enough).select(
        F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``doc_id`` and ``text``.

    Words are lower-cased from A to Z. Two documents are linked when their sets of
    five-word shingles share at least ``percent`` of the shingles that either
    has; ``component_id`` is the least id reachable over links. Texts with fewer
    words have one shingle, and those without words are linked with nothing. A
    row without an id has no component and stays. An id's repeated rows count as
    one document.

    Equal sets fall together first. In each bucket of equal bands, every class is
    checked against the least one; classes that stay apart although they share a
    bucket then meet over their rarest shingles, so no link depends on a cap.
    """
    work = WorkTables(docs.sparkSession)
    signed = work.store(_signed(docs), "signatures")
    same = ["key_a", "key_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc"), F.first("registers").alias("registers"))
    classes = work.store(classes, "classes")
    bands = work.store(_bands(classes), "bands")
    centres = bands.groupBy("bucket").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = bands.join(centres, "bucket").where("a < doc").select("a", F.col("doc").alias("b")).distinct()
    likely = work.store(_likely(pairs, classes, percent / 100), "likely")
    links = work.store(_linked(likely, docs, percent), "links")
    groups = work.store(_components(links), "groups")
    member = bands.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component"))
    member = work.store(member.join(centres.select("bucket"), "bucket"), "members")
    work.drop("bands", "likely", "groups")
    mixed = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = work.store(member.join(mixed, "bucket", "left_semi").select("doc", "component").distinct(), "mixed")
    work.drop("members")
    rest = work.store(_rest(work, mixed, docs, percent), "rest")
    work.drop("mixed", "shingles")
    more = work.store(_linked(rest, docs, percent), "more-links")
    groups = _components(links.unionByName(more)).withColumnRenamed("node", "doc")
    classes = classes.select(*same, "doc").join(groups, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    out = signed.join(classes, same, "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    out = out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    out = work.store(out, "document-groups")
    work.drop_all_but("document-groups")
    return out


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group, with its columns; rows without an id all stay."""
    kept = group_near_duplicates(docs.select("doc_id", "text"), percent).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
