"""Corpus operators against brute-force versions on small, made-up rows with odd cases."""

import collections
import glob
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import (
    chat, decontaminate, language_model, line_dedup, near_duplicates, packing, quality, repeated_passages, suffixes, token_files,
)
from reelhouse.llm.ngram_trie import EliasFano, PackedInts, SuccessorLevel
from reelhouse.llm.sketch import merge_counters
from reelhouse.session import checkpoint_dir, work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_rows():
    """Texts with copies, near copies, shared passages, nulls, blanks, a long text and a repeated row."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 7))) for _ in range(900)] + ["the", "The", "é", "ß x", "日本"]

    def prose(n):
        return " ".join(r.choices(vocabulary, k=n))

    shared, base = prose(60), prose(120)
    near = base.split(" ")
    near[40] = "changed"
    texts = [None, "", " \t\n", "one", "one", "two words here", base, base, " ".join(near), base.upper(), prose(80) + "\n" + shared, shared + "\r\n" + prose(70),
             prose(20) + " " + shared, "same " * 200, "same " * 230, prose(9000), prose(300), "a b c d", "A b c d", "x y\x1cz " * 30]
    rows = [(i * 3 - 4, t, "extra", i) for i, t in enumerate(texts)]
    return rows + [rows[6]]


SCHEMA = "doc_id long, text string, words string, part int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages_match_brute_force(docs, none):
    texts = {i: words(t) for i, t, *_ in made_up_rows()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][k:k + 50]), i)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(made_up_rows())
    for row in got:
        own, gone = texts[row.doc_id], set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < row.doc_id:
                gone.update(range(k, k + 50))
        assert (row.n_words, row.n_removed) == (len(own), len(gone)), row.doc_id
        assert row.text == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_shared_passages_are_found(docs, none):
    got = suffixes.find_shared_passages(docs).collect()
    assert {r.doc_id for r in got} == {14, 17, 20, 26, 29, 32, 35, 38}
    assert {r.doc_id for r in got if r.repeats} == {17, 20, 29, 32, 38}
    assert suffixes.find_shared_passages(none).count() == 0


def test_suffixes_spread_over_parts():
    """Random words, made up: no part of the table gets more than twice its share."""
    r = random.Random(9)
    texts = [" ".join(str(r.randrange(5000)) for _ in range(400)) for _ in range(60)]
    finder = suffixes.SuffixFinder(50, 24_000, part_suffixes=200)
    row = {"answers": None}
    docs = pa.table({"doc_id": pa.array(range(120)), "text": pa.array(texts * 2, pa.large_string())})
    sent = list(finder.sketch(docs, {}))
    row["answers"] = merge_counters_of_each(sent)
    sizes = [int(np.frombuffer(data, "<i8", 1)[0]) for _, data in finder.send(docs, row)]
    assert len(sizes) == 2 ** finder.part_bits >= 8 and max(sizes) < 2 * sum(sizes) / len(sizes)


def merge_counters_of_each(sent):
    return [merge_counters([data])[0] for _, data in sent]


def test_shared_runs_of_one_word_are_found_in_full(spark):
    r = random.Random(6)

    def other(n):
        return [f"w{r.randrange(10**9)}" for _ in range(n)]

    texts = [other(40) + ["same"] * 500 + other(30), other(90) + ["same"] * 230 + other(60), ["same"] * 300, other(50) + ["na"] * 90, ["na"] * 140 + other(45), other(200)]
    places = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for k in range(len(t) - 49):
            places[tuple(t[k:k + 50])].add(i)
    expected = {(i, k + j) for i, t in enumerate(texts) for k in range(len(t) - 49) if len(places[tuple(t[k:k + 50])]) > 1 for j in range(50)}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for rows in (frame.coalesce(1), frame.repartition(6, "doc_id")):
        got = suffixes.find_shared_passages(rows).collect()
        assert {(x.doc_id, x.first_word + j) for x in got for j in range(x.n_words)} == expected


def work_tables(spark):
    return set(glob.glob(checkpoint_dir(spark).removeprefix("file:") + "/reelhouse-work/*"))


def test_near_duplicates_leave_one_table_behind(spark, docs):
    before = work_tables(spark)
    groups = near_duplicates.group_near_duplicates(docs)
    left, = work_tables(spark) - before
    assert "document-groups" in left and groups.count() == len(made_up_rows())


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for i, text, *_ in made_up_rows():
        w = words(lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert len(got) == len(made_up_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({g for g in group.values()})
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_quality_counts_and_verdicts(spark, none):
    good = "The house of the old man is in the valley and it was built by his father. He lives there with a dog."
    texts = [None, "", good, good + " " + good + " " + good, "BUY!! NOW!! " + " ".join(f"GREAT{i}!!" for i in range(40)), good + " You idiot, you stupid loser.",
             "a # b $ c | d | e | f\n" * 3, "x " * 6000]
    frame = spark.createDataFrame([(i, t, "kept as it is") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    got = {r.doc_id: r.quality for r in quality.judge(frame).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        lines = [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often, covered = collections.Counter(windows), set()
        for k, x in enumerate(windows):
            if often[x] > 1:
                covered.update(range(k, k + 5))
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert q.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    # Accuracies need a corpus: more texts of both kinds, each a little different.
    shout = [f"SALE{i}!! " + " ".join(f"BUY{k}{i}!!" for k in range(30 + i)) for i in range(10)]
    plain = [f"{good} It is number {i} of the street, as far as we know." for i in range(40)]
    more = spark.createDataFrame([(100 + i, t, "kept as it is") for i, t in enumerate(shout + plain)], frame.schema)
    kept = quality.keep_good(frame.unionByName(more)).collect()
    assert sorted(r.doc_id for r in kept) == [2, *range(110, 150)]
    assert {(r.text, r.quality) for r in kept if r.doc_id == 2} == {(good, "kept as it is")}
    assert quality.judge(none).count() == 0


def test_harm_is_learned_for_languages_without_a_word_list(spark):
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abdegilmnorstuv", k=7)) for _ in range(400)] + ["der", "die", "und", "nicht"] * 60

    def text(i):
        # Made-up words stand in for insults.
        own = r.choices(vocabulary, k=80) + (["Zwoxel", "zwoxig", "quimpf"] if i % 5 == 0 else [])
        return " ".join(r.sample(own, len(own))) + "."

    docs = spark.createDataFrame([(i, text(i), "de") for i in range(300)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    harmful = quality.learn_harmful_beginnings(docs, labels)
    assert {"zwox", "quim"} <= set(harmful["de"])
    kept = {x.doc_id for x in quality.keep_good(docs, harmful=harmful).collect()}
    assert kept == {i for i in range(300) if i % 5}
    assert quality.learn_harmful_beginnings(docs, labels.limit(0)) == {}


def test_rule_accuracies_follow_agreement(spark):
    rules = tuple(quality.Rule(str(i), None, None, 0.7) for i in range(4))
    r = random.Random(1)
    rows = []
    for _ in range(3000):
        truth = r.choice((1, -1))
        rows.append(([truth if r.random() < a else -truth for a in (0.95, 0.9, 0.85, 0.5)],))
    got = quality.estimate_weights(spark.createDataFrame(rows, "votes array<int>"), rules)
    for (good, bad), accuracy in zip(got, (0.95, 0.9, 0.85, 0.5)):
        assert good == pytest.approx(math.log(accuracy / (1 - accuracy)), abs=0.5) == pytest.approx(bad, abs=1.0)


def test_scores_are_those_of_the_smoothed_counts(docs, none):
    rows = made_up_rows()
    texts = [(i, words(lower(t)) + [None]) for i, t, *_ in rows]
    single, pairs = collections.Counter(), collections.Counter()
    for i, t in texts:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            single.update(t)
            pairs.update(zip([None, *t], t))
    n, v, weight = sum(single.values()), len(single), 32
    expected = {}
    for i, t in texts:
        alone = [(single[w] + 1) / (n + v + 1) for w in t]
        both = [(pairs[a, b] + weight * p) / (single[a] + weight) for a, b, p in zip([None, *t], t, alone)]
        expected[i] = (len(t), sum(single[w] > 0 for w in t), n, sum(map(math.log10, alone)), sum(map(math.log10, both)))
    got = language_model.score_documents(docs, part_pairs=2000).collect()
    assert len(got) == len(rows)
    for r in got:
        e = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == e[:3]
        assert r.base_score == pytest.approx(e[3]) and abs(r.score - e[4]) <= 0.021 * r.n_tokens
    assert language_model.score_documents(none).count() == 0


def test_compact_levels_round_trip():
    r = np.random.default_rng(0)
    for bits in (0, 1, 7, 8, 13, 40, 56):
        values = r.integers(0, 2**bits, 999)
        assert (PackedInts(values, bits)[np.arange(999)] == values).all()
    for top in (1, 1000, 10**12):
        values = np.sort(r.integers(0, top, 999))
        assert (EliasFano(values)[np.arange(999)] == values).all()
    context, successor = np.sort(r.integers(0, 50, 999).astype(np.uint64)), r.integers(0, 2**40, 999)
    order = np.lexsort((successor, context))
    level = SuccessorLevel(context, successor[order], r.random(999))
    assert (level.find(context, successor[order]) == level.codes).all()
    assert not level.find(context + np.uint64(1), successor[order])[-20:].any()


def test_repeated_lines_leave_one_table_behind(spark, docs):
    before = work_tables(spark)
    cleaned = line_dedup.drop_repeated_lines(docs)
    left, = work_tables(spark) - before
    assert "repeated-lines" in left and cleaned.count() == len(made_up_rows())


def test_repeated_lines_match_brute_force(spark, none):
    r = random.Random(3)
    line = [" ".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=30)) for _ in range(6)]
    long = " ".join(f"w{i}" for i in range(40))
    texts = [None, "", "\n\n", line[0] + "\nshort one\n" + line[1], "short one\n" + line[1] + "\n" + line[2], long, long + " more", long + " a b c d e f g", line[2] + "\n" + line[2],
             "All rights reserved.\n\none short", " All  rights reserved.\r\n\nno", "no no\nno"]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    seen, short, expected = [], [], {}
    for i, text, _ in rows:
        kept = []
        for x in (text or "").split("\n"):
            own = set(words(x))
            if len(own) >= 5:
                again = any(100 * len(own & s) >= 90 * len(own | s) for s in seen)
                seen.append(own)
            else:
                again = bool(own) and words(x) in short
                short.append(words(x))
            kept += [] if again else [x]
        expected[i] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = line_dedup.drop_repeated_lines(frame)
    assert got.columns == [*frame.columns, "n_lines_removed"]
    assert {x.doc_id: x.text for x in got.collect()} == expected
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_test_items_are_found_and_clean_texts_stay(spark, docs, none):
    r = random.Random(8)
    vocabulary = [f"term{i}" for i in range(400)] + ["the", "of", "and"] * 40
    item = [" ".join(r.choices(vocabulary, k=25)) for _ in range(30)]
    items = spark.createDataFrame([(i, t, "forty two degrees") for i, t in enumerate(item)] + [(None, "x", "y"), (99, None, None)], "item_id long, question string, answer string")
    clean = " ".join(r.choices(vocabulary, k=500))
    rows = [(1, clean, 0), (2, f"{clean} {item[3].upper()} forty two degrees {clean}", 0), (3, item[4], 0), (4, None, 0), (5, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    found = decontaminate.find_test_items(frame, items)
    assert [(x.doc_id, x.item_id) for x in found.collect()] == [(2, 3)], "a question without its answer is no match"
    blocks = decontaminate.find_test_items(frame, items, words_at_once=200)
    assert [(x.doc_id, x.item_id) for x in blocks.collect()] == [(2, 3)]
    assert sorted(x.doc_id for x in decontaminate.drop_contaminated(frame, items).collect()) == [1, 3, 4, 5]
    assert decontaminate.find_test_items(none, items).count() == 0
    assert decontaminate.find_test_items(docs, items.limit(0)).count() == 0


def test_items_with_short_answers_are_found_when_a_word_changed(spark):
    r = random.Random(9)
    question = [" ".join(f"term{r.randrange(500)}" for _ in range(25)) for _ in range(20)]
    answer = ["Paris.", "forty two degrees", "one two three four five six"]
    items = spark.createDataFrame([(i, q, answer[i % 3]) for i, q in enumerate(question)], "item_id long, question string, answer string")
    # Deliberately corrupted copies, made up for this test; the last one has no answer.
    texts = [f"{question[0]} paris.&&&", f"{question[1]} «forty two degrxes»", f"{question[2]} one two thrxe four five six", f"{question[4]} nothing of the kind"]
    found = decontaminate.find_test_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_block_max_search_equals_full_scoring():
    r = np.random.default_rng(2)
    items, terms = np.unique(np.stack([np.repeat(np.arange(300), 12), r.zipf(1.3, 3600) % 500]), axis=1)
    index = decontaminate.ItemIndex(items, terms.astype(np.uint64), r.random(len(items)))
    for _ in range(50):
        query = np.unique(r.integers(0, len(index.vocabulary), 60)).tolist()
        score = np.zeros(300)
        for t in query:
            for i, w in zip(*index.postings[t][:2]):
                score[i] += w
        assert [i for i, _ in index.search(query, 0.3)] == np.flatnonzero(score >= 0.3).tolist()


def test_packing_places_every_token_once(docs, none):
    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=512).collect()
    pieces = collections.Counter()
    for i, text, *_ in made_up_rows():
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 512):
            pieces[i, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())] += 1
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == pieces
    full = collections.defaultdict(list)
    for r in got:
        full[r.sequence_id].append((r.offset, r.length))
    for places in full.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(full) <= -(-sum(r.length for r in got) // 512) + 1
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_token_files_keep_order_and_ids(spark, docs):
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = work_dir(spark, "token-file-test")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    at = 0
    for row, (i, text, *_) in zip(got, sorted(made_up_rows(), key=lambda x: (x[0], x[1] or "")), strict=True):
        assert (row.doc_id, row.start, row.ids) == (i, at, encode.encode(text or "", add_special_tokens=False).ids + [2])
        at += row.n_tokens
    scan = token_files.read_token_files(spark, path).select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in scan


def test_reading_token_files_moves_no_tokens(spark, docs):
    path, limit = work_dir(spark, "token-file-test"), "spark.sql.autoBroadcastJoinThreshold"
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = token_files.read_token_files(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_chat_round_trip_with_attachments(spark):
    tricky = r"\</turn>" + "\n<turn:user> \\ <image>"  # made up to look like the template
    text = {"kind": "text", "text": tricky}
    rows = [(1, 0, "user", [text, {"kind": "image", "ref": "a.png", "width": 57, "height": 28}, {"kind": "audio", "ref": "b.wav", "seconds": 1.5}]),
            (1, 1, "assistant", [text, {"kind": "document", "ref": "c.pdf", "pages": 2}, {"kind": "text", "text": None}]), (None, None, None, None)]
    frame = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(frame)
    row = formatted.where("conv_id = 1").first()
    assert chat.read_turns(row.formatted) == [("user", tricky), ("assistant", tricky)]
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048)]
    digest = chat.digest_conversations(formatted).where("conv_id = 1").first()
    assert (digest.loss_chars, digest.loss_sha256) == (len(tricky), hashlib.sha256(tricky.encode()).hexdigest())
    assert chat.read_turns(formatted.where("conv_id is null").first().formatted) == [("", "")]
    assert chat.format_conversations(frame.limit(0)).count() == 0
