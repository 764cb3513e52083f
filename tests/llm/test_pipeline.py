"""The whole preparation of a corpus, over the smallest sample tables and a few added documents."""

import glob
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.session import checkpoint_dir

KEPT, NEAR_COPY, COPY, TEST_ITEM, NO_TEXT, EMPTY = range(9_000_001, 9_000_007)


def test_each_stage_takes_effect(spark, data_root, tmp_path, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    labels, items = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("labels", "benchmark"))
    good = documents.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where("lang = 'en' and n_chars > 1500")
    words = good.orderBy("doc_id").first()["text"].split()
    item = items.where(F.length("text") > 80).orderBy("item_id").first()["text"]

    # Made-up documents: the words of a good one in another order, so that they share no passage with it.
    def fresh(seed):
        return random.Random(seed).sample(words, len(words))

    text, host = fresh(1), fresh(2)
    near = text[:100] + ["changed"] + text[101:]
    added = {KEPT: " ".join(text), NEAR_COPY: " ".join(near), COPY: " ".join(text), NO_TEXT: None, EMPTY: "",
             TEST_ITEM: " ".join(host[:90]) + "\n" + item + "\n" + " ".join(host[90:])}
    rows = spark.createDataFrame([(i, t, "en", "added", len(t or "")) for i, t in added.items()], "doc_id long, text string, lang string, source string, n_chars long")
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in documents.schema])
    documents.unionByName(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    seen = []

    def watched(stage):
        def run(spark, docs, folder):
            assert docs.columns == documents.columns
            seen.append({r[0] for r in docs.select("doc_id").collect()})
            return stage(spark, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {os.path.basename(p).rpartition("-")[0] for p in glob.glob(checkpoint_dir(spark).removeprefix("file:") + "/reelhouse-work/*")}
    assert "packing" in left and not left & {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES[:-1]}
    seen.append({p.doc_id for p in pieces})
    assert all(after <= before for before, after in zip(seen, seen[1:]))
    raw, good_texts, _, distinct, untested, packed = seen
    assert raw >= set(added) and good_texts & set(added) == {KEPT, NEAR_COPY, COPY, TEST_ITEM}
    assert distinct & set(added) == {KEPT, TEST_ITEM}
    assert packed == untested and packed & set(added) == {KEPT}
    assert len(packed) > len(raw) / 2
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096
