"""Queries over reviews and logs, compared with a plain Python version of the same warehouse."""

import datetime as dt
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import erasure, fact_versions, history, log_elements, logs, reports, reviews, warehouse
from reelhouse.plans.inputs import CsvInputs, Inputs
from reelhouse.schemas import RAW_LOGS
from reelhouse.session import work_dir
from reelhouse.sources.text import write_csv_text

SPACE = " \t\r\n"
TAGS = {"log_date": "logDate", "device": "device", "location": "location", "os": "os", "phone_number": "phoneNumber"}
BROWSERS = {"Apple MacOS": "Safari", "Apple iOS": "Safari", "Google Android": "Google Chrome", "Linux": "Firefox", "Microsoft Windows": "Edge"}
SEASONS = ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer", "Fall", "Fall", "Fall", "Winter"]


def read_log(text):
    """The staged fields of a log, None if it is not well-formed."""
    if text is None:
        return dict.fromkeys(TAGS)
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None
    found = {name: root.find(f"log/{tag}") if root.tag == "reviewlog" else None for name, tag in TAGS.items()}
    return {name: None if e is None else "".join(e.itertext()).strip(SPACE) or None for name, e in found.items()}


def read_date(text):
    if text is None or not re.fullmatch(r"\d\d-\d\d-\d{4}", text, re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%m-%d-%Y").date()
    except ValueError:
        return None


def tokens(text):
    return [] if text is None else re.split("[ \t\n\v\f\r]", text.lower().rstrip(" \t\n\v\f\r"))


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    tables = Inputs(spark, odd_dir)
    return [r.asDict() for r in tables.reviews.collect()], [r.asDict() for r in tables.logs.collect()]


@pytest.fixture(scope="module")
def staged(raw):
    found = [(row, read_log(row["log"])) for row in raw[1]]
    return [{**row, **fields} for row, fields in found if fields is not None]


def fact_at(raw, staged, last=dt.date.max):
    """The complete enriched rows of all batches up to a date, by review id."""
    review, log = {}, {}
    for rows, newest in ((raw[0], review), (staged, log)):
        for row in rows:
            key = row["id_review"]
            if key is not None and row["batch_date"] <= last and (key not in newest or newest[key]["arrived_at"] < row["arrived_at"]):
                newest[key] = row
    out = {}
    for key in review.keys() & log.keys():
        row, text = log[key], tokens(review[key]["review_str"])
        values = (review[key]["cid"], read_date(row["log_date"]), row["device"], row["location"], row["os"], BROWSERS.get(row["os"]), int("good" in text))
        if None not in values[1:]:
            out[key] = values
    return out


def test_log_values(spark, odd_dir, staged):
    dates = Counter(r["log_date"] for r in staged if r["log_date"])
    assert {(r.log_date_text, r.log_date, r.rows) for r in logs.parse_log_dates(spark, odd_dir).collect()} == {
        (text, read_date(text), n) for text, n in dates.items()}
    systems = Counter(r["os"] for r in staged if r["os"])
    assert {(r.os, r.browser, r.rows) for r in logs.browser_for_os_values(spark, odd_dir).collect()} == {
        (name, BROWSERS.get(name), n) for name, n in systems.items()}
    ids = defaultdict(set)
    for r in staged:
        ids[r["os"]].add(r["id_review"])
    assert {(r.os, r.rows, r.ids) for r in logs.unknown_os_values(spark, odd_dir).collect()} == {
        (name, n, len(ids[name] - {None})) for name, n in systems.items() if name not in BROWSERS}
    days = {read_date(text) for text in dates} - {None}
    assert {(r.date, int(r.day), int(r.month), int(r.year), r.season) for r in logs.calendar_attributes(spark, odd_dir).collect()} == {
        (d, d.day, d.month, d.year, SEASONS[d.month - 1]) for d in days}


def test_keyword_flags(spark, odd_dir, raw):
    got = Counter(tuple(r) for r in reviews.keyword_flags(spark, odd_dir).collect())
    words = [(r["id_review"], tokens(r["review_str"])) for r in raw[0]]
    assert got == Counter((i, *(k in w for k in reviews.SENTIMENT_KEYWORDS), int("good" in w)) for i, w in words)


def test_star_reports(spark, odd_dir, raw, staged):
    fact = fact_at(raw, staged)
    season = defaultdict(list)
    day = defaultdict(list)
    length = defaultdict(list)
    newest = {}
    for r in sorted((r for r in raw[0] if r["id_review"] is not None), key=lambda r: r["arrived_at"]):
        newest[r["id_review"]] = r
    for key, (_, date, _, _, _, browser, score) in fact.items():
        season[SEASONS[date.month - 1], browser].append(score)
        day[date].append(score)
        length[SEASONS[date.month - 1]].append(len(tokens(newest[key]["review_str"])))
    assert {(r.season, r.browser): (r.reviews, r.positives) for r in reports.positive_share_by_season_browser(spark, odd_dir).collect()} == {
        k: (len(v), sum(v)) for k, v in season.items()}
    assert {r.log_date: (r.reviews, r.positives) for r in reports.daily_review_counts(spark, odd_dir).collect()} == {
        k: (len(v), sum(v)) for k, v in day.items()}
    assert {r.season: (r.reviews, r.min_tokens, r.max_tokens) for r in reports.review_length_by_season(spark, odd_dir).collect()} == {
        k: (len(v), min(v), max(v)) for k, v in length.items()}


def test_device_and_system_pairs(spark, odd_dir, raw, staged):
    review, log = ({r[key]: r for r in sorted(rows, key=lambda r: r["arrived_at"]) if r[key] is not None}
                   for rows, key in ((raw[0], "id_review"), (staged, "id_review")))
    pairs = defaultdict(list)
    for key in review.keys() & log.keys():
        pairs[log[key]["device"], log[key]["os"]].append("good" in tokens(review[key]["review_str"]))
    assert {(r.device, r.os): (r.reviews, r.positives) for r in reports.device_os_matrix(spark, odd_dir).collect()} == {
        k: (len(v), sum(v)) for k, v in pairs.items()}


def test_late_arrivals(spark, odd_dir, staged):
    newest = {r["id_review"]: r for r in sorted(staged, key=lambda r: r["arrived_at"]) if r["id_review"] is not None}
    late = {(key, date, r["batch_date"], (r["batch_date"] - date).days) for key, r in newest.items()
            if (date := read_date(r["log_date"])) and (r["batch_date"] - date).days > 7}
    assert late and {tuple(r) for r in reports.late_arrivals(spark, odd_dir).collect()} == late


def test_backfill_replaces_its_range_only(spark, odd_dir, raw, staged):
    tables, last, raw = first_batches(spark, odd_dir, raw, 12)
    layout = history.Layout(work_dir(spark, "backfill-test"))
    dates = sorted({r["batch_date"] for rows in raw for r in rows})
    first, middle = dates[0], dates[len(dates) // 2]
    n_reviews, n_logs = Counter(r["batch_date"] for r in raw[0]), Counter(r["batch_date"] for r in staged)
    history.backfill(spark, tables, layout, str(first), str(middle - dt.timedelta(days=1)))
    got = history.backfill(spark, tables, layout, str(middle), str(last)).collect()
    assert {tuple(r) for r in got} == {(d, n_reviews[d], n_logs[d]) for d in dates if d >= middle}
    assert spark.read.parquet(f"{layout.warehouse}/fact_movie_analytics").count() == len(fact_at(raw, staged, last))
    tables.reviews = tables.reviews.where(F.col("batch_date") != last)
    history.backfill(spark, tables, layout, str(middle), str(last))
    left = Counter(r.batch_date for r in reviews.read_review_staging(spark, layout.reviews).collect())
    assert left == {d: n for d, n in n_reviews.items() if d != last}


def test_preview_is_the_start_of_the_fact(spark, odd_dir, raw, staged):
    fact = fact_at(raw, staged)
    whole = {r.id_movie_analytics: r for r in warehouse.fact_movie_analytics(spark, odd_dir).collect()}
    assert [whole[i].review_score for i in range(len(whole))] == [fact[key][-1] for key in sorted(fact)]
    preview = warehouse.preview_fact(spark, odd_dir).collect()
    assert sorted(preview) == [whole[i] for i in range(min(20, len(whole)))]


def test_history_gives_the_fact_of_every_date(spark, odd_dir, raw, staged):
    rows = fact_versions.fact_history(spark, odd_dir).collect()
    dates = sorted({r["batch_date"] for table in raw for r in table})
    for date in dates[::max(1, len(dates) // 25)] + dates[-1:]:
        valid = {r.review_id: tuple(r)[3:] for r in rows if r.valid_from <= date and (r.valid_to is None or r.valid_to > date)}
        assert valid == fact_at(raw, staged, date)


def test_latency(spark, odd_dir, staged):
    seconds = defaultdict(list)
    for r in staged:
        if date := read_date(r["log_date"]):
            seconds[r["batch_date"]].append((r["arrived_at"] - dt.datetime.combine(date, dt.time())) // dt.timedelta(seconds=1))
    expected = {}
    for date, values in seconds.items():
        values.sort()
        expected[date] = (len(values), values[0], *(values[-(-p * len(values) // 100) - 1] for p in (50, 90, 99)), values[-1])
    assert {r.batch_date: tuple(r)[1:] for r in reports.review_latency(spark, odd_dir).collect()} == expected


def test_element_inventory(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("<a><b>x</b><b/></a>", later), ("<a><b> <c>&#32;</c></b></a>", day), ("<a><b></a>", day), (None, day), ("<a/>", later)]
    got = {tuple(r) for r in log_elements.element_inventory(spark.createDataFrame(rows, "log string, batch_date date")).collect()}
    assert got == {("a", 3, 0, 2, day, later), ("a/b", 2, 1, 1, day, later), ("a/b/c", 1, 0, 1, day, day)}


def test_text_of_nested_elements(spark):
    log = "<reviewlog><log><os>A<b>x</b>C</os><device><![CDATA[<i>]]></device></log></reviewlog>"
    folder = work_dir(spark, "nested")
    spark.createDataFrame([(1, log, None, None)], RAW_LOGS).write.parquet(f"{folder}/review_logs.parquet")
    row = logs.xml_log_fields(spark, folder).first()
    assert (row.os, row.device, row.location) == ("AxC", "<i>", "")


def first_batches(spark, folder, raw, n=30):
    """The tables up to their n-th batch date, that date, and the same rows as lists."""
    last = sorted({r["batch_date"] for r in raw[0]})[n - 1]
    tables = Inputs(spark, folder)
    tables.reviews, tables.logs = (t.where(F.col("batch_date") <= last) for t in (tables.reviews, tables.logs))
    return tables, last, [[r for r in rows if r["batch_date"] <= last] for rows in raw]


def test_erased_authors_leave_no_row(spark, odd_dir, raw, staged):
    tables, last, raw = first_batches(spark, odd_dir, raw)
    author = Counter(r["cid"] for r in raw[0] if r["cid"] is not None and r["id_review"] is not None).most_common(1)[0][0]
    ids = {r["id_review"] for r in raw[0] if r["cid"] == author} - {None}
    layout = history.Layout(work_dir(spark, "erase-test"))
    history.stage(spark, tables, layout)
    for _ in range(2):
        erasure.erase(spark, layout, spark.createDataFrame([(author,)], "user_id long"))
        left = Counter(r.review_id for r in reviews.read_review_staging(spark, layout.reviews).collect())
        assert left == Counter(r["id_review"] for r in raw[0] if r["cid"] != author and r["id_review"] not in ids)
        left = Counter(r.log_id for r in logs.read_all_log_staging(spark, layout.logs).collect())
        assert left == Counter(r["id_review"] for r in raw[1] if r["id_review"] not in ids)
    assert spark.read.parquet(f"{layout.warehouse}/fact_movie_analytics").count() == len(fact_at(raw, staged, last).keys() - ids)


def test_named_tables_from_text_drops(spark, odd_dir, raw, staged):
    root, (tables, last, _) = work_dir(spark, "named"), first_batches(spark, odd_dir, raw)
    write_csv_text(tables.reviews, f"{root}/drops/movie_reviews.csv")
    write_csv_text(tables.logs, f"{root}/drops/review_logs.csv")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS named_test LOCATION '{root}/tables'")
    drops = CsvInputs(spark, odd_dir, f"{root}/drops")
    assert sorted(map(repr, drops.reviews.collect())) == sorted(map(repr, tables.reviews.collect()))
    fact = fact_at(raw, staged, last)
    for _ in range(2):
        history.load_named_tables(spark, drops, history.Layout(root), "named_test")
        got = {r.id_movie_analytics: tuple(r)[1:] for r in warehouse.readable_fact(spark, "named_test").collect()}
        assert got == {i: (date, SEASONS[date.month - 1], place, system, browser, score)
                       for i, (_, date, _, place, system, browser, score) in enumerate(fact[key] for key in sorted(fact))}


def test_rerun_of_a_date_that_became_empty(spark, odd_dir):
    tables, layout = Inputs(spark, odd_dir), history.Layout(work_dir(spark, "empty-date"))
    date = str(tables.reviews.agg({"batch_date": "max"}).first()[0])
    reviews.run_review_job(spark, tables, layout.reviews, date)
    assert reviews.read_review_staging(spark, layout.reviews).count() > 0
    tables.reviews = tables.reviews.where("false")
    reviews.run_review_job(spark, tables, layout.reviews, date)
    assert reviews.read_review_staging(spark, layout.reviews).count() == 0
