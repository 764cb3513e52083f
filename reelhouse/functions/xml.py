"""XML activity logs: one parse per document, then field extraction.

Each log is parsed once with Spark's built-in ``from_xml`` in permissive mode
(one XPath evaluation per field would parse every document five times). The
parse reports documents that are not well-formed in a corrupt-record column,
which we combine with two anchored checks ``from_xml`` does not make: the
root element's name, and that nothing follows the root element.

Every field is read as an array of texts per ``<log>`` record, so flattening
the records gives the element texts in document order and the first one is
what the XPath ``reviewlog/log/<field>`` selects first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Staged column name -> child element of <log>.
LOG_FIELDS = {
    "log_date": "logDate",
    "device": "device",
    "location": "location",
    "os": "os",
    "phone_number": "phoneNumber",
}

ROOT_ELEMENT = "reviewlog"
RECORD_ELEMENT = "log"

# Status of a raw log, in the order the checks apply.
NULL_LOG = "null_log"
MALFORMED = "malformed"
WRONG_ROOT = "wrong_root"
WELL_FORMED = "ok"

_XML_SPACE = "[ \\t\\r\\n]"
# Whitespace, processing instructions (the declaration), comments and a document
# type. Runs are matched whole and never given back, so long ones need no stack.
_MISC = "(?:" + _XML_SPACE + "++|<\\?.*?\\?>|<!--.*?-->|<!DOCTYPE[^\\[>]*+(?:\\[.*?\\]" + _XML_SPACE + "*+)?>)*+"
_NAME = "([^ \\t\\r\\n/<>!?=\"']+)"
_ROOT_NAME_RE = "(?s)^" + _MISC + "<" + _NAME
_LAST_END_TAG_RE = "(?s)</" + _NAME + _XML_SPACE + "*>" + _MISC + "\\z"
_SELF_CLOSED_ROOT_RE = "(?s)^" + _MISC + "<" + _NAME + "(?:" + _XML_SPACE + "[^<>]*)?/>" + _MISC + "\\z"

_CORRUPT = "_corrupt_record"
_PARSED = "_log_parsed"


def _record_schema(fields: dict[str, str], record: str) -> str:
    members = ", ".join(f"`{element}`: array<string>" for element in fields.values())
    return f"`{record}` array<struct<{members}>>, `{_CORRUPT}` string"


def _first_text(parsed: Column, record: str, element: str) -> Column:
    """First text of ``element`` over all ``record`` children, in document order."""
    per_record = F.transform(parsed[record], lambda r: F.coalesce(r[element], F.array().cast("array<string>")))
    return F.try_element_at(F.flatten(per_record), F.lit(1))


_ROOT = "_log_root"
_LAST_CLOSE = "_log_last_close"
_SELF_CLOSED = "_log_self_closed"
_TEXT = "_log_text"
_MIXED = "_log_mixed_case"


def _shape_columns(log: Column) -> list[Column]:
    """Root name, name of the final end tag, and name of a self-closed root (each '' if absent)."""
    return [
        F.regexp_extract(log, _ROOT_NAME_RE, 1).alias(_ROOT),
        F.regexp_extract(log, _LAST_END_TAG_RE, 1).alias(_LAST_CLOSE),
        F.regexp_extract(log, _SELF_CLOSED_ROOT_RE, 1).alias(_SELF_CLOSED),
    ]


def _has_second_root(log: Column, root_name: Column) -> Column:
    """Whether another element with the root's name begins after the root has ended.

    Follows how deep the tags of that name are nested; only asked where the name occurs in several tags.
    """
    plain = F.regexp_replace(log, "(?s)<!--.*?-->|<!\\[CDATA\\[.*?\\]\\]>|<\\?.*?\\?>", "")
    begin = F.concat(F.lit("<"), root_name)
    tag = F.concat(F.lit("</?\\Q"), root_name, F.lit("\\E(?=[ \\t\\r\\n/>])(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>"))

    def follow(state: Column, found: Column) -> Column:
        step = F.when(found.startswith("</"), -1).when(found.endswith("/>"), 0).otherwise(1)
        again = state["again"] | state["begun"] & (state["depth"] == 0)
        return F.struct((state["depth"] + step).alias("depth"), F.lit(True).alias("begun"), again.alias("again"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("begun"), F.lit(False).alias("again"))
    several = F.length(log) - F.length(F.replace(log, begin, F.lit(""))) > F.length(begin)
    return F.when(several, F.aggregate(F.regexp_extract_all(plain, tag, F.lit(0)), start, follow)["again"]).otherwise(F.lit(False))


def _names_differ_in_case(log: Column, names: list[str]) -> Column:
    """Whether a tag is named like one of ``names`` but for the case of its letters; the parser takes them for the same."""
    either = "|".join(names)
    return F.rlike(log, F.lit(f"<(?!(?:{either})[ \\t\\r\\n/>])(?i:{either})[ \\t\\r\\n/>]"))


def log_status(log: Column, parsed: Column, root: str = ROOT_ELEMENT, root_name: Column | None = None,
               last_close: Column | None = None, self_closed_name: Column | None = None) -> Column:
    """``null_log``, ``malformed``, ``wrong_root`` or ``ok`` for one raw log."""
    if root_name is None:
        root_name, last_close, self_closed_name = _shape_columns(log)
    closes_root = last_close == root_name
    self_closed = self_closed_name == root_name
    well_formed = parsed[_CORRUPT].isNull() & (root_name != "") & (self_closed | closes_root & ~_has_second_root(log, root_name))
    return (
        F.when(log.isNull(), F.lit(NULL_LOG))
        .when(~well_formed, F.lit(MALFORMED))
        .when(root_name != root, F.lit(WRONG_ROOT))
        .otherwise(F.lit(WELL_FORMED))
    )


def parse_logs(df: DataFrame, column: str = "log", fields: dict[str, str] = LOG_FIELDS,
               root: str = ROOT_ELEMENT, record: str = RECORD_ELEMENT) -> DataFrame:
    """Add ``log_status`` and, per field, ``raw_<field>``: the untrimmed first text.

    ``raw_<field>`` is NULL when the element is missing; it only carries
    meaning when ``log_status`` is ``ok``. The XML text itself is not kept, so
    later shuffles move only the extracted fields.
    """
    from reelhouse.operators.partitioning import spread_if_narrow

    df = spread_if_narrow(df)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "ignoreSurroundingSpaces": "false"}
    log = F.col(column)
    # Parse and shape checks are computed once each, in their own projection,
    # and everything below refers to those columns.
    with_parse = df.select("*", F.from_xml(log, _record_schema(fields, record), options).alias(_PARSED),
                           *_shape_columns(log))
    parsed = F.col(_PARSED)
    raw = [_first_text(parsed, record, element).alias(f"raw_{name}") for name, element in fields.items()]
    status = log_status(log, parsed, root, F.col(_ROOT), F.col(_LAST_CLOSE), F.col(_SELF_CLOSED))
    kept = [F.col(c) for c in df.columns if c != column]
    mixed = _names_differ_in_case(log, [record, *fields.values()]).alias(_MIXED)
    found = with_parse.select(*kept, log.alias(_TEXT), status.alias("log_status"), mixed, *raw)

    def plain(name: str, element: str) -> Column:
        """By path where the parse isn't exact: nested elements come back as markup, and names match in any case."""
        value = F.col(f"raw_{name}")
        inexact = (F.col("log_status") == WELL_FORMED) & (F.col(_MIXED) | value.contains("<"))
        return F.when(inexact, F.xpath_string(F.col(_TEXT), F.lit(f"{root}/{record}/{element}"))).otherwise(value).alias(f"raw_{name}")

    return found.select(*kept, "log_status", *[plain(name, element) for name, element in fields.items()])


def xpath_value(status: Column, raw: Column) -> Column:
    """The XPath string value: '' for a missing element or a foreign root, NULL for NULL or broken logs."""
    return (
        F.when(status == WELL_FORMED, F.coalesce(raw, F.lit("")))
        .when(status == WRONG_ROOT, F.lit(""))
        .otherwise(F.lit(None).cast("string"))
    )


def staged_value(status: Column, raw: Column) -> Column:
    """The staged value: trimmed of XML whitespace, and NULL when empty or missing."""
    trimmed = F.btrim(raw, F.lit(" \t\r\n"))
    return F.when((status == WELL_FORMED) & (trimmed != ""), trimmed)


def with_log_status(df: DataFrame, column: str, root: str = ROOT_ELEMENT) -> DataFrame:
    """Add ``log_status`` alone, from a parse that keeps nothing but its verdict."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    log = F.col(column)
    checked = df.select("*", F.from_xml(log, f"`{_CORRUPT}` string", options).alias(_PARSED), *_shape_columns(log))
    status = log_status(log, F.col(_PARSED), root, F.col(_ROOT), F.col(_LAST_CLOSE), F.col(_SELF_CLOSED))
    return checked.select(*[F.col(c) for c in df.columns], status.alias("log_status"))


def extract_xml_fields(df: DataFrame, column: str, paths: dict[str, str], root: str = ROOT_ELEMENT) -> DataFrame:
    """Add one column per XPath in ``paths`` (``{name: xpath}``): the XPath string value.

    For arbitrary paths. XPath is evaluated only on well-formed documents, so a
    broken document gives NULL instead of failing the job; NULL gives NULL.
    """
    ok = F.col("log_status").isin(WELL_FORMED, WRONG_ROOT)
    values = [F.when(ok, F.xpath_string(F.col(column), F.lit(path))).alias(name) for name, path in paths.items()]
    return with_log_status(df, column, root).select(*[F.col(c) for c in df.columns], *values)
