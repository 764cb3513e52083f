"""Whitening, nearest neighbours and tokenizer alignment against brute force, on rows made up for the test."""

import collections
import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import nearest, queries, tokenizer_alignment, whitening
from reelhouse.llm.blocks import stored
from reelhouse.llm.tokens import encode_column
from reelhouse.llm.vectors import finite, of_one_length

BYTES, PIECES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))


def table(spark, vectors, schema="vec_id long, vector array<double>"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], schema)


def test_usable_vectors(spark):
    rows = table(spark, [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 2.0], [1.0, 2.0], [0.0, 0.0], [1.0]])
    assert sorted(r.vec_id for r in of_one_length(rows.where(finite("vector")), "vector").collect()) == [5, 6]
    assert of_one_length(rows.where("false"), "vector").count() == 0


@pytest.mark.parametrize("spread", [1.0, 1e-6])
def test_whitening_matches_eigenvectors(spark, spread):
    """Far from the origin, with one direction that hardly varies, one constant entry and repeated rows."""
    r = np.random.default_rng(3)
    x = (r.normal(size=(400, 5)) * [900, 500, 200, 60, 3e6 * spread] + 10**7).astype(np.int64)
    x = np.hstack([x, np.full((400, 1), 7), x[:, :1] * 2])
    rows = table(spark, np.vstack([x, x[:50]]).tolist(), "vec_id long, vector array<long>").withColumn("whitened", F.lit("mine"))
    fitted = whitening.fit_whitening(whitening.distinct_vectors(rows, "vector"), "vector")
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    _, sizes, vectors = np.linalg.svd(centred)
    values = sizes[:5] ** 2 / len(distinct)
    assert fitted.rows == len(distinct) and fitted.sums == distinct.sum(axis=0).tolist() and fitted.error < 1e-9
    assert len(fitted.variance) == 5 and np.allclose(fitted.variance, values, rtol=1e-9)
    assert np.allclose(np.abs(np.sum(fitted.components * vectors[:5], axis=1)), 1, atol=1e-10)
    got = np.array([v.whitened for v in whitening.whiten(rows, "vector", fitted).orderBy("vec_id").collect()])
    assert np.allclose(got[:50], got[400:]) and np.allclose(np.abs(got[:400]), np.abs((x - distinct.mean(axis=0)) @ vectors[:5].T / np.sqrt(values)), atol=1e-7)


def test_whitening_without_spread(spark):
    assert whitening.fit_whitening(table(spark, [], "vec_id long, vector array<long>"), "vector") is None
    assert whitening.fit_whitening(table(spark, [[3, 4]] * 3, "vec_id long, vector array<long>"), "vector") is None


def nearest_by_force(x, ids, k):
    scores = x @ x.T
    out = {}
    for i in range(len(x)):
        order = sorted((j for j in range(len(x)) if ids[j] != ids[i]), key=lambda j: (-round(scores[i, j], 9), ids[j]))
        out[ids[i]] = [ids[j] for j in order[:k]]
    return out


def test_small_tables_are_searched_in_full(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(60, 6))
    x[20:45] = x[3]
    rows = table(spark, x.tolist())
    got = collections.defaultdict(list)
    for row in nearest.find_nearest(rows.union(rows.limit(5)), rows.withColumn("rank", F.lit("mine")), k=7, block_bytes=700).orderBy("query_id", "rank").collect():
        got[row.query_id].append(row.vec_id)
        assert row.rank == len(got[row.query_id]) and abs(row.score - x[row.query_id] @ x[row.vec_id]) < 1e-9
    assert got == nearest_by_force(x, list(range(60)), 7)
    few = nearest.find_nearest(rows.limit(3), rows.limit(1), k=7)
    assert few.count() == 2
    assert nearest.find_nearest(rows.where("false"), rows, k=7).count() == nearest.find_nearest(rows, rows.where("false"), k=7).count() == 0


def test_learned_partitions_find_most_neighbours(spark):
    """Clustered vectors of different lengths: a visit to some partitions finds nine tenths of the neighbours."""
    r = np.random.default_rng(5)
    x = (r.normal(size=(40, 16))[r.integers(0, 40, 4000)] + 0.5 * r.normal(size=(4000, 16))) * r.uniform(0.5, 1.5, (4000, 1))
    learned = nearest.learn_partitions(x)
    sizes = np.bincount(learned.part_of(x)[:, 0])
    assert len(sizes) == 16 and sizes.max() < 3 * sizes.mean() and learned.visits < 12
    rows = table(spark, x.tolist())
    found = nearest.find_nearest(rows, rows.where("vec_id % 20 = 0")).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(row.ids) & set(np.argsort(-scores[row.query_id])[:20].tolist())) for row in found]
    assert len(hits) == 200 and np.mean(hits) >= 18


def test_parts_that_no_query_visits_may_hold_rows(spark):
    """Each query alone visits a few parts only, and not always the last one."""
    r = np.random.default_rng(6)
    x = 10 * r.normal(size=(16, 16))[np.arange(1600) % 16] + 0.1 * r.normal(size=(1600, 16))
    rows = table(spark, x.tolist()).coalesce(2).cache()
    for query in (0, 1, 2):
        found = nearest.find_nearest(rows, rows.where(F.col("vec_id") == query), k=5).orderBy("rank").collect()
        scores = x @ x[query]
        scores[query] = -np.inf
        assert [row.vec_id for row in found] == np.argsort(-scores)[:5].tolist()


# Made up: white space of many kinds, names of special tokens, characters of several bytes, text that one model can't spell out.
ODD_TEXTS = [
    None, "", " ", "a  b\n c é😀 ꙮ <|endoftext|> x", "a▁b", "x  y\r\nz;\r\n\tq \r", "\n\n", "foo();\r\n\r\n  bar   z", "  lead\x0b\x0ctail  \x00z", "é" * 5000,
    "<s></s> <0x41> <unk>", "one  two  three \n", "word " * 3000, "tail ", "ﬁ ½ 日本語 text", "don't  I'll\t42nd",
]


def aligned_by_force(texts):
    letters, plain = tokenizer_alignment._byte_alphabet(), Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found, counts = {}, collections.Counter()
    for key, text in texts:
        a = plain.encode(" " + text, add_special_tokens=False) if text else None
        b = model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[key] = None
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
        links, i, j = [], 0, 0
        groups, ours, theirs = [], [], []
        while i < len(ends_a) and j < len(ends_b):
            links.append((a.ids[i], b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            if end_a <= end_b:
                ours.append(str(a.ids[i]))
                i += 1
            if end_b <= end_a:
                theirs.append(str(b[j]))
                j += 1
            if end_a == end_b:
                groups.append(",".join(ours) + "|" + ",".join(theirs))
                ours, theirs = [], []
        found[key] = len(ends_a), len(ends_b), groups, links
        counts.update(links)
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((key, *((0,) * 6 + ("",) if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]),
        hashlib.sha256(";".join(f[2]).encode()).hexdigest()))) for key, f in found.items())


def test_alignment_matches_brute_force(spark, small_dir):
    real = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 60").select("doc_id", "text").collect()
    texts = [(-1 - i, t) for i, t in enumerate(ODD_TEXTS)] + [tuple(r) for r in real]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts], "doc_id long, text string, unit string").repartition(3)
    got = tokenizer_alignment.align_tokenizers(docs, BYTES, PIECES, block_bytes=20_000).collect()
    assert sorted(map(tuple, got)) == aligned_by_force(texts)
    assert tokenizer_alignment.align_tokenizers(docs.where("false"), BYTES, PIECES).count() == 0


def test_vector_queries_have_their_columns(spark, small_dir):
    assert queries.whitened_embeddings(spark, small_dir).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert queries.nearest_embeddings(spark, small_dir).columns == ["query_id", "rank", "vec_id", "score"]


@pytest.mark.parametrize(("path", "keeps_space"), [(BYTES, True), (WORDS, False)])
def test_names_of_special_tokens_get_the_ids_of_the_library(path, keeps_space):
    """The texts are made up to hold such names next to white space and to other words, in any order."""
    import pyarrow as pa

    own = Tokenizer.from_file(path)
    texts = ["plain words", "x  <|endoftext|>  y", "<|startoftext|>a <|endoftext|>b", "a<|startoftext|>", "<|ENDOFTEXT|> <|", "", "x <|endoftext|>"]
    for order in (texts, texts[::-1], texts[2:3]):
        got = [ids[first[k]:first[k + 1] - 1].tolist() for _, ids, first in encode_column(pa.array(order), path, keeps_space, 1) for k in range(len(first) - 1)]
        assert got == [own.encode(t, add_special_tokens=False).ids for t in order]


def test_tables_of_large_rows_have_small_row_groups(spark):
    rows = spark.range(40, numPartitions=1).select(F.expr("id as block"), F.randstr(F.lit(1 << 21), F.lit(7)).alias("payload"))
    files = [f.removeprefix("file://") for f in stored(rows, "large-rows").inputFiles()]
    groups = [pq.ParquetFile(f).metadata for f in files]
    assert sum(m.num_rows for m in groups) == 40
    assert max(m.row_group(i).total_byte_size for m in groups for i in range(m.num_row_groups)) < 48 << 20
