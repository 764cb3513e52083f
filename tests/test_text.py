from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from reelhouse.functions.text import has_keyword, mentions_keyword, remove_stop_words, token_count, tokenize
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.reviews import positive_flag

NBSP = " "


def test_tokenize_edge_cases(spark):
    rows = [(" a  b ",), ("",), ("   ",), (None,), ("x" + NBSP + "good",), ("Tab\tNL\nCR\r\nVT\x0bFF\x0cend \t",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], None, ["x" + NBSP + "good"],
                   ["tab", "nl", "cr", "", "vt", "ff", "end"]]
    assert [r[0] for r in df.select(token_count("t")).collect()] == [4, 1, 0, None, 1, 7]


def test_tokenize_matches_spark_tokenizer(spark, odd_dir):
    reviews = Inputs(spark, odd_dir).reviews.where(F.col("review_str").isNotNull())
    ours = reviews.select("review_str", tokenize("review_str").alias("ours"))
    theirs = Tokenizer(inputCol="review_str", outputCol="theirs").transform(ours)
    assert theirs.where(~F.col("ours").eqNullSafe(F.col("theirs"))).count() == 0


def test_stop_word_removal_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["The", "a", "a", "", "the"],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(remove_stop_words("t", ["the", "THE"])).collect()]
    assert got == [["a", "a", ""], None]


def test_stop_word_removal_matches_spark_remover(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    tokens = inputs.reviews.where(F.col("review_str").isNotNull()).select(tokenize("review_str").alias("tokens"))
    ours = tokens.select("tokens", remove_stop_words("tokens", inputs.stop_list).alias("ours"))
    remover = StopWordsRemover(inputCol="tokens", outputCol="theirs", stopWords=inputs.stop_list,
                               caseSensitive=False, locale="en_US")
    assert remover.transform(ours).where(~F.col("ours").eqNullSafe(F.col("theirs"))).count() == 0


def test_keyword_score_examples(spark):
    # Made-up review texts covering the keyword rule's edge cases.
    positive = ["GOOD film", "not good", "x\ngood", "Good", "so good\r\n"]
    negative = ["good.", "goodness", "feel-good", "ｇｏｏｄ", "x" + NBSP + "good", "", "  ", None, "good,"]
    df = spark.createDataFrame([(t,) for t in positive + negative], "review_str string")
    got = [r[0] for r in df.select(positive_flag("review_str", ["the"])).collect()]
    assert got == [1] * len(positive) + [0] * len(negative)


def test_fast_keyword_test_equals_token_test(spark, odd_dir):
    reviews = Inputs(spark, odd_dir).reviews
    for keyword in ("good", "bad", "great"):
        fast = F.coalesce(mentions_keyword("review_str", keyword), F.lit(False))
        slow = F.coalesce(has_keyword(tokenize("review_str"), keyword), F.lit(False))
        assert reviews.where(fast != slow).count() == 0


def test_stop_word_keyword_uses_token_path(spark):
    df = spark.createDataFrame([("the film",), ("film",)], "review_str string")
    assert [r[0] for r in df.select(positive_flag("review_str", ["The"], keyword="the")).collect()] == [0, 0]


def test_line_separators_are_not_whitespace(spark):
    # Unicode line separators neither split tokens nor count as trailing whitespace.
    rows = [("good\u0085",), ("a  ",), ("good  ",), ("\u0085",)]
    df = spark.createDataFrame(rows, "review_str string")
    assert [r[0] for r in df.select(tokenize("review_str")).collect()] == [
        ["good\u0085"], ["a", " "], ["good", " "], ["\u0085"]]
    assert [r[0] for r in df.select(positive_flag("review_str", [])).collect()] == [0, 0, 1, 0]
    theirs = Tokenizer(inputCol="review_str", outputCol="t").transform(df).collect()
    assert [r.t for r in theirs] == [r[0] for r in df.select(tokenize("review_str")).collect()]
