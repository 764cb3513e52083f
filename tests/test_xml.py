from pyspark.sql import functions as F

from reelhouse.functions.xml import parse_logs, staged_value, xpath_value
from reelhouse.plans.inputs import Inputs

FIELDS = ["log_date", "device", "location", "os", "phone_number"]

# Made-up activity logs covering the extraction rules.
CASES = [
    ("<reviewlog><log><logDate> 04-25-2021 </logDate><device> Mobile </device><location>A &amp; B</location>"
     "<os>linux</os><phoneNumber>555-1</phoneNumber></log></reviewlog>", "ok"),
    ('<?xml version="1.0"?><reviewlog><log source="app"><os>Microsoft  Windows</os><device></device></log></reviewlog>', "ok"),
    ("<reviewlog>\n  <log>\n    <location><![CDATA[Kestrel Point]]></location>\n  </log>\n</reviewlog>", "ok"),
    ("<reviewlog><log><os>A</os></log><log><os>B</os><device>Tablet</device></log></reviewlog>", "ok"),
    ("<reviewLog><log><os>Linux</os></log></reviewLog>", "wrong_root"),
    ("<log><os>Linux</os></log>", "wrong_root"),
    ("<reviewlog><log><os>Linux</OS></log></reviewlog>", "malformed"),
    ("<reviewlog><log><logDate>08-05-2023</logDa", "malformed"),
    ("<reviewlog><log><os>Linux</os></log>", "malformed"),
    ("<reviewlog><log><os>Linux</os></log></reviewlog>junk", "malformed"),
    ("", "malformed"),
    (None, "null_log"),
]


def _parsed(spark):
    df = spark.createDataFrame([(i, log) for i, (log, _) in enumerate(CASES)], "id_review long, log string")
    return parse_logs(df).orderBy("id_review")


def test_status(spark):
    assert [r.log_status for r in _parsed(spark).collect()] == [status for _, status in CASES]


def test_staged_values(spark):
    status = F.col("log_status")
    rows = _parsed(spark).select(*[staged_value(status, F.col(f"raw_{f}")).alias(f) for f in FIELDS]).collect()
    assert tuple(rows[0]) == ("04-25-2021", "Mobile", "A & B", "linux", "555-1")
    assert rows[1].os == "Microsoft  Windows" and rows[1].device is None
    assert rows[2].location == "Kestrel Point"
    assert rows[3].os == "A" and rows[3].device == "Tablet"
    assert all(v is None for r in rows[4:] for v in r)


def test_xpath_values(spark):
    status = F.col("log_status")
    rows = _parsed(spark).select(*[xpath_value(status, F.col(f"raw_{f}")).alias(f) for f in FIELDS]).collect()
    assert rows[0].device == " Mobile " and rows[0].log_date == " 04-25-2021 "
    assert rows[1].device == "" and rows[1].log_date == ""
    assert tuple(rows[4]) == ("",) * 5 and tuple(rows[5]) == ("",) * 5
    assert all(v is None for r in rows[6:] for v in r)


def test_matches_xpath_on_well_formed_logs(spark, odd_dir):
    """Spark's xpath_string agrees on every log the parser accepts."""
    parsed = parse_logs(Inputs(spark, odd_dir).logs.withColumn("xml", F.col("log")))
    status = F.col("log_status")
    good = parsed.where(status.isin("ok", "wrong_root"))
    elements = {"log_date": "logDate", "device": "device", "location": "location", "os": "os",
                "phone_number": "phoneNumber"}
    for name, element in elements.items():
        ours = xpath_value(status, F.col(f"raw_{name}"))
        theirs = F.expr(f"xpath_string(xml, 'reviewlog/log/{element}')")
        assert good.where(~ours.eqNullSafe(theirs)).count() == 0, name


def test_rejected_logs_fail_xpath(spark, odd_dir):
    """Every log flagged malformed is one Spark's XPath parser refuses too."""
    parsed = parse_logs(Inputs(spark, odd_dir).logs.withColumn("xml", F.col("log")))
    bad = [r.xml for r in parsed.where(F.col("log_status") == "malformed").select("xml").collect()]
    assert bad
    for xml in bad[:40]:
        df = spark.createDataFrame([(xml,)], "xml string")
        try:
            df.select(F.expr("xpath_string(xml, 'reviewlog/log/os')")).collect()
        except Exception:
            continue
        raise AssertionError(f"xpath accepted a log flagged malformed: {xml!r}")


def test_general_xpath_extraction_skips_broken_logs(spark):
    from reelhouse.functions.xml import extract_xml_fields

    df = spark.createDataFrame([(i, log) for i, (log, _) in enumerate(CASES)], "id_review long, log string")
    out = extract_xml_fields(df, "log", {"os": "reviewlog/log/os", "n_logs": "count(reviewlog/log)"})
    rows = {r.id_review: r for r in out.collect()}
    assert rows[0].os == "linux" and rows[3].os == "A" and rows[3].n_logs == "2"
    assert rows[4].os == "" and rows[6].os is None and rows[11].os is None


def test_column_operators(spark):
    from reelhouse.operators.columns import cast_columns, distinct_values, preview, project

    df = spark.createDataFrame([(3, "b"), (1, "a"), (2, None), (1, "a")], "id_review int, cid string")
    assert project(df, {"review_id": "id_review", "user_id": "cid"}).columns == ["review_id", "user_id"]
    assert dict(cast_columns(df, {"id_review": "bigint"}).dtypes)["id_review"] == "bigint"
    assert distinct_values(df, ["id_review", "cid"]).count() == 3
    assert [r.id_review for r in preview(df, 2, ["id_review"]).collect()] == [1, 1]


def test_names_match_exactly(spark):
    """Made-up logs whose element names differ only in case."""
    logs = ["<reviewlog><log><OS>Lin</OS><os>Linux</os></log></reviewlog>", "<reviewlog><LOG><os>A</os></LOG><log><os>B</os></log></reviewlog>",
            "<reviewlog><log><Os>A</Os></log></reviewlog>", "<reviewlog><log><os>A</os><note><![CDATA[<OS>]]></note></log></reviewlog>"]
    parsed = parse_logs(spark.createDataFrame(list(enumerate(logs)), "id_review long, log string")).orderBy("id_review")
    assert [r[0] for r in parsed.select(staged_value(F.col("log_status"), F.col("raw_os"))).collect()] == ["Linux", "B", None, "A"]


def test_second_roots_are_malformed(spark):
    """Made-up logs with one root or two, holding elements named like the root."""
    one = ["<reviewlog><reviewlogs/></reviewlog>", "<reviewlog><reviewlog a='>'></reviewlog></reviewlog>", "<reviewlog><reviewlog/><log/></reviewlog>",
           "<reviewlog><!-- </reviewlog><reviewlog> --></reviewlog>", "<reviewlog/>"]
    two = ["<reviewlog><reviewlogs/></reviewlog><reviewlog></reviewlog>", "<reviewlog><reviewlog></reviewlog></reviewlog><reviewlog></reviewlog>",
           "<reviewlog/><reviewlog></reviewlog>", "<reviewlog></reviewlog>\n<reviewlog/>", "<reviewlog></reviewlog><reviewlog></reviewlog>"]
    parsed = parse_logs(spark.createDataFrame(list(enumerate(one + two)), "id_review long, log string")).orderBy("id_review")
    assert [r.log_status for r in parsed.collect()] == ["ok"] * len(one) + ["malformed"] * len(two)
