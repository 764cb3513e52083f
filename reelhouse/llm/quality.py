"""Quality filtering by weak supervision, in built-in functions only.

Each rule votes good, votes bad or abstains on a text. No rule decides alone:
expectation-maximisation estimates from the votes of the whole corpus how often
each rule is right, and a text stays when the votes, weighted by those
accuracies, make it more likely good than bad. Form and harm are judged apart,
since a well-formed text can still insult. Lists of insults cover English only; for
other languages, the beginnings of words that harmful texts use are learned from
labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import work_dir

_BLANKS = " \t\n\x0b\f\r"
_STATS = "__text_stats"
_BEGINNING = 4

#: Frequent function words of English, Spanish, French and German.
FUNCTION_WORDS = (
    "the of and to in is that it for with as on are this be by was "
    "de la que el en los las un una por con del es no para "
    "le les des et est du dans qui pour sur au une par pas "
    "der die und das den von zu mit ist im des auf sich ein nicht dem"
).split()

#: English words that insult people.
INSULTS = "idiot idiots loser losers moron morons scum stupid pathetic worthless disgusting trash clown imbecile".split()


@dataclass(frozen=True)
class Rule:
    """Votes good or bad where its conditions hold, and abstains elsewhere.

    ``trust`` is how often its author expects it to be right, where estimation starts.
    """

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]
    trust: float


def _never(_: Column) -> Column:
    return F.lit(False)


FORM_RULES = (
    Rule("repeated windows", lambda s: 10 * s.n_repeat_words > s.n_words, lambda s: 50 * s.n_repeat_words < s.n_words, 0.8),
    Rule("symbols", lambda s: 10 * s.n_symbols > s.n_words, lambda s: s.n_symbols * 100 < s.n_words, 0.8),
    Rule("repeated lines", lambda s: 10 * s.n_dup_lines > 3 * s.n_lines, _never, 0.8),
    Rule("word length", lambda s: (s.word_chars < 3 * s.n_words) | (s.word_chars > 12 * s.n_words), _never, 0.8),
    Rule("capitals", lambda s: 10 * s.n_capitals > 3 * s.word_chars, _never, 0.95),
    Rule("function words", lambda s: 100 * s.n_function_words < s.n_words, lambda s: 20 * s.n_function_words > s.n_words, 0.7),
    Rule("open lines", lambda s: 10 * s.n_closed_lines < 2 * s.n_lines, _never, 0.6),
)

HARM_RULES = (
    # That English insults are missing says nothing about a text in another language.
    Rule("several insults", lambda s: s.n_insults >= 2, lambda s: (s.n_insults == 0) & (s.maybe_english == 1), 0.9),
    Rule("share of insults", lambda s: 100 * s.n_insults > s.n_words, lambda s: (1000 * s.n_insults < s.n_words) & (s.maybe_english == 1), 0.9),
    Rule("harmful beginnings", lambda s: s.harm_permille >= 1000, lambda s: s.harm_permille < 900, 0.9),
)

RULES = {"form": FORM_RULES, "harm": HARM_RULES}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by 5-word windows that occur twice or more in the text.

    Sorting puts equal windows side by side; each repeated window then adds the
    words up to the start of the next one, at most five.
    """
    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda at, i: F.least(F.lit(5), F.coalesce(F.get(found, i + 1) - at, F.lit(5))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (
            F.coalesce(F.get(ordered, i - 1)["key"] == w["key"], F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["key"] == w["key"], F.lit(False))))
        return _bound(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    keyed = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_bound(keyed, repeated))


def _beginnings(words: Column) -> Column:
    return F.transform(words, lambda w: F.lower(F.substring(w, 1, _BEGINNING)))


def _harm(words: Column, weights: dict[str, float]) -> Column:
    """The mean weight of a text's words."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    telling = F.filter(_beginnings(words), lambda b: b.isin(list(weights)))
    return F.aggregate(telling, F.lit(0.0), lambda total, b: total + F.element_at(table, b)) / F.greatest(F.size(words), F.lit(1))


def _harm_by_language(words: Column, harmful: dict[str, dict[str, float]]) -> Column:
    """The mean weight in the text's own language; null where nothing was learned."""
    found = F.lit(None).cast("double")
    for lang, weights in harmful.items():
        found = F.when(F.col("lang") == lang, _harm(words, weights)).otherwise(found)
    return found


def learn_harmful_beginnings(docs: DataFrame, labels: DataFrame, texts: int = 10_000, least_texts: int = 10) -> dict[str, dict[str, float]]:
    """Weights of the word beginnings that harmful texts use more than others, for each language.

    ``docs`` has ``doc_id, text, lang`` and ``labels`` has ``doc_id, toxic``. About
    ``texts`` labelled texts are read, chosen by a hash of their ids, so the cost doesn't
    grow with the labels. A beginning counts if a tenth of the harmful texts have it, and
    at least three, and its share among them is more than e times that among the others.
    Its weight is the logarithm of that ratio, scaled so that a mean weight of 1 lies halfway
    between what nine tenths of the harmful texts reach and what 1 % of the others exceed.
    A language with fewer than ``least_texts`` harmful texts has no weights.
    """
    every = max(1, labels.count())
    chosen = labels.where(F.col("toxic").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) < texts)).select("doc_id", (F.col("toxic") == 1).alias("harmful"))
    words = F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")
    path = work_dir(docs.sparkSession, "labelled-texts")
    docs.where("lang is not null and text is not null").join(F.broadcast(chosen), "doc_id").select("lang", "harmful", words.alias("words")).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    harmful, other = F.count_if("harmful"), F.count_if(~F.col("harmful"))
    sizes = sample.groupBy("lang").agg(harmful.alias("all_harmful"), other.alias("all_other")).where(F.col("all_harmful") >= least_texts)
    used = sample.select("lang", "harmful", F.explode(F.array_distinct(_beginnings(F.col("words")))).alias("beginning")).where(F.length("beginning") == _BEGINNING)
    counts = used.groupBy("lang", "beginning").agg(harmful.alias("in_harmful"), other.alias("in_other")).join(F.broadcast(sizes), "lang")
    ratio = (F.col("in_harmful") + 0.5) / (F.col("all_harmful") + 1) / ((F.col("in_other") + 0.5) / (F.col("all_other") + 1))
    telling = counts.where(F.col("in_harmful") >= F.greatest(F.lit(3), F.col("all_harmful") / 10)).select("lang", "beginning", F.log(ratio).alias("weight")).where("weight > 1")
    weights: dict[str, dict[str, float]] = {}
    for row in telling.orderBy("lang", "beginning").collect():
        weights.setdefault(row["lang"], {})[row["beginning"]] = row["weight"]
    scored = sample.select("lang", "harmful", _harm_by_language(F.col("words"), weights).alias("score")).where("score is not null")
    low, high = F.percentile(F.when(F.col("harmful"), F.col("score")), 0.1), F.percentile(F.when(~F.col("harmful"), F.col("score")), 0.99)
    limits = scored.groupBy("lang").agg(((low + F.coalesce(high, F.lit(0.0))) / 2).alias("limit")).where("limit > 0").collect()
    return {row["lang"]: {b: w / row["limit"] for b, w in weights[row["lang"]].items()} for row in limits}


def with_text_stats(docs: DataFrame, text: str = "text", harmful: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Adds a struct column of counts over each whole text; a null text has no words.

    ``harmful`` has the weights of word beginnings for each value of the column ``lang``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)
    n = F.size("__words")
    windows = F.when(n >= 5, F.transform(F.sequence(F.lit(0), F.greatest(n - 5, F.lit(0))), lambda i: F.xxhash64(
        *[F.get(F.col("__words"), i + k) for k in range(5)]))).otherwise(F.array().cast("array<bigint>"))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    split = docs.select(*kept, words.alias("__words"), lines.alias("__lines"))
    split = split.select(*kept, "__words", "__lines", windows.alias("__windows"))
    letters = F.translate(value, _BLANKS, "")

    def lost(characters: str) -> Column:
        return F.length(value) - F.length(F.translate(value, characters, ""))

    stats = {
        "n_words": n, "word_chars": F.length(letters), "n_symbols": lost("#*$%&|<>"), "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")), "n_repeat_words": _repeated_words(F.col("__windows")),
        "n_capitals": lost("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_function_words": F.size(F.filter("__words", lambda w: w.isin(FUNCTION_WORDS))),
        "n_closed_lines": F.size(F.filter("__lines", lambda x: F.substring(F.rtrim(x), -1, 1).isin(*'.!?:;"”»…)'))),
        "maybe_english": F.coalesce(F.col("lang") == "en", F.lit(True)) if "lang" in docs.columns else F.lit(True),
        "harm_permille": 1000 * _harm_by_language(F.col("__words"), harmful or {}),
        "n_insults": F.regexp_count(value, F.lit(f"(?i)\\b(?:{'|'.join(INSULTS)})\\b")),
    }
    return split.select(*kept, F.struct(*[c.cast("long").alias(k) for k, c in stats.items()]).alias(_STATS))


def base_failed(stats: Column) -> Column:
    """Whether a text is too short or repeats itself too much to be judged at all."""
    return (stats.n_words < 10) | (100 * stats.n_repeat_words > 20 * stats.n_words)


def votes(stats: Column, rules: tuple[Rule, ...]) -> Column:
    """One number per rule: 1 for good, -1 for bad, 0 where it abstains."""
    return F.array(*[F.when(r.bad(stats), -1).when(r.good(stats), 1).otherwise(0) for r in rules])


def _log_odds(ballot: Column, weights: Column) -> Column:
    """What the votes say for the text being good; a good and a bad vote of a rule weigh differently."""
    said = F.zip_with(ballot, weights, lambda v, w: F.when(v > 0, w["good"]).when(v < 0, -w["bad"]).otherwise(0.0))
    return F.aggregate(said, F.lit(0.0), lambda total, x: total + x)


def _weights(pairs: list[tuple[float, float]]) -> Column:
    return F.array(*[F.struct(F.lit(g).alias("good"), F.lit(b).alias("bad")) for g, b in pairs])


def estimate_weights(ballots: DataFrame, rules: tuple[Rule, ...], rounds: int = 25, prior_texts: float = 5.0) -> list[tuple[float, float]]:
    """The log odds that each rule's good vote and bad vote are right, from a column ``votes`` over all texts.

    Equal ballots are counted first, which leaves at most three to the power of
    the number of rules, whatever the corpus holds. Each round takes the chance
    that a ballot's texts are good under the present weights, then how often each
    vote falls on good and on bad texts. So a vote that nearly every text gets
    says little, and a rare one that falls on bad texts says much. A rule's trust
    counts as ``prior_texts`` texts. The last pair stands for no rule: its first
    number is the log odds that any text is good.
    """
    counted = ballots.groupBy("votes").agg(F.count("*").alias("n")).agg(
        F.collect_list(F.struct(F.concat("votes", F.array(F.lit(1))).alias("votes"), "n")).alias("ballots"))
    trust = F.array(*[F.lit(r.trust) for r in rules])
    start = _weights([(math.log(r.trust / (1 - r.trust)),) * 2 for r in rules] + [(0.0, 0.0)])

    def texts(judged: Column, rule: Column | None, vote: int, good: bool) -> Column:
        def add(total: Column, b: Column) -> Column:
            share = b["n"] * (b["good"] if good else 1 - b["good"])
            return total + (share if rule is None else F.when(F.get(b["votes"], rule) == vote, share).otherwise(0.0))

        return F.aggregate(judged, F.lit(0.0), add)

    def refit(both: Column) -> Column:
        judged, all_good, all_bad = both["judged"], both["good"], both["bad"]

        def odds(rule: Column, prior: Column, vote: int) -> Column:
            right, wrong = texts(judged, rule, vote, vote > 0), texts(judged, rule, vote, vote < 0)
            of_right, of_wrong = (all_good, all_bad) if vote > 0 else (all_bad, all_good)
            return F.log((right + prior_texts * prior) / (of_right + prior_texts) / ((wrong + prior_texts * (1 - prior)) / (of_wrong + prior_texts)))

        share = F.log((all_good + prior_texts) / (all_bad + prior_texts))
        return F.concat(F.transform(trust, lambda prior, rule: F.struct(odds(rule, prior, 1).alias("good"), odds(rule, prior, -1).alias("bad"))),
                        F.array(F.struct(share.alias("good"), F.lit(0.0).alias("bad"))))

    def step(weights: Column, _: Column) -> Column:
        judged = _bound(weights, lambda w: F.transform("ballots", lambda b: F.struct(
            b["votes"].alias("votes"), b["n"].alias("n"), (1 / (1 + F.exp(-_log_odds(b["votes"], w)))).alias("good"))))
        return _bound(_bound(judged, lambda j: F.struct(
            j.alias("judged"), texts(j, None, 0, True).alias("good"), texts(j, None, 0, False).alias("bad"))), refit)

    fitted = counted.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step).alias("weights")).first()["weights"]
    return [(w["good"], w["bad"]) for w in fitted]


def probability_good(ballot: Column, weights: list[tuple[float, float]]) -> Column:
    """The chance that a text with these votes is good."""
    return 1 / (1 + F.exp(-_log_odds(F.concat(ballot, F.array(F.lit(1))), _weights(weights))))


def judge(docs: DataFrame, text: str = "text", least: float = 0.5, rules: dict[str, tuple[Rule, ...]] = RULES,
          harmful: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Each row with a struct ``quality``: the counts, ``base_failed``, ``probability`` and ``kept``.

    ``probability`` is that of the topic which speaks most against the text. A
    text that fails the base test never stays. All rows come back, also
    repeated ones; an earlier column ``quality`` is replaced. The votes are
    stored once in the shared work folder, so texts are read a single time.
    ``harmful`` comes from ``learn_harmful_beginnings``; without it, harm is only
    found in English.
    """
    spark = docs.sparkSession
    stats = F.col(_STATS)
    path = work_dir(spark, "quality")
    with_text_stats(docs.drop("quality"), text, harmful).withColumn("__votes", F.struct(
        *[votes(stats, own).alias(topic) for topic, own in rules.items()])).write.parquet(path)
    stored = spark.read.parquet(path)
    judged = stored.where(~base_failed(stats))
    chance = F.least(F.lit(1.0), *[probability_good(F.col(f"__votes.{topic}"), estimate_weights(
        judged.select(F.col(f"__votes.{topic}").alias("votes")), own)) for topic, own in rules.items()])
    verdict = F.struct(f"{_STATS}.*", base_failed(stats).alias("base_failed"), chance.alias("probability"),
                       (~base_failed(stats) & (chance >= least)).alias("kept"))
    return stored.withColumn("quality", verdict).drop(_STATS, "__votes")


def keep_good(docs: DataFrame, text: str = "text", harmful: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The rows whose texts pass, with their columns as they were."""
    renamed = docs.withColumnsRenamed({"quality": "__own_quality"})
    return judge(renamed, text, harmful=harmful).where("quality.kept").select(
        *[F.col("`__own_quality`").alias("quality") if c == "quality" else F.col(f"`{c}`") for c in docs.columns])
