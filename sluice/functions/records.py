"""Parsers that turn raw text records into typed rows.

Each parser returns the input with a ``reject_reason`` column (NULL for a good
record) and the typed fields.  :func:`split_valid` then separates the good rows
from the quarantined ones, so bad input is kept and counted instead of failing
the job or vanishing silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.text import split_fields, trim_control

INTEGER_TEXT = "^[+-]?[0-9]+$"


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, else NULL."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def split_valid(parsed: DataFrame, columns: list[str],
                quarantine_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a parsed frame into (good rows, quarantined rows with their reason)."""
    good = parsed.where(F.col("reject_reason").isNull()).select(*columns)
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(*quarantine_columns, "reject_reason")
    return good, bad


def set_aside(rejected: DataFrame, path: str) -> int:
    """Write rejected rows to the new folder ``path`` and return their number, in one pass."""
    seen = Observation("rejected")
    rejected.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return seen.get["n"]


def epoch_ms_day(ms: Column) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")).cast("string")


def utc_day(ts: Column | str) -> Column:
    """The date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# Epoch milliseconds of the years 1 to 9999, the range of Spark's timestamps and of ten-character days.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# Whole-record shapes, equivalent to splitting like Java's String.split and
# checking the fields: ``[^ ]+`` is a non-empty space-separated field and a
# tail of `` .*`` holds ignored extra fields or trailing spaces.
AD_RECORD = "(?s)^[+-]?[0-9]+(?: [^ ]+){4}(?: .*)?\\z"
SCORE_LINE = "(?s)^[^ ]+ [^ ]+ [+-]?[0-9]+ [^ ]+(?: .*)?\\z"
STUDENT_LINE = "(?s)^(?:[^,]*,){7}[+-]?[0-9]+,*\\z"


def _checked(df: DataFrame, valid: Column, fields: Column, checks: list[tuple[Column, str]]) -> DataFrame:
    """Add ``_f`` (the fields) and ``reject_reason``.

    ``valid`` is a cheap test on the raw text, so a filter on the reason that
    the optimizer pushes below this projection stays cheap; the detailed reason
    is only worked out for rejected rows.
    """
    out = df.withColumn("_ok", valid).withColumn("_f", fields)
    reason = F.coalesce(_first_failure(*checks), F.lit("malformed"))
    return out.withColumn("reject_reason", F.when(~F.col("_ok"), reason))


def parse_ad_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``<epoch_ms> <area> <city_name> <user_id> <ad_id>`` click records.

    Fields are split on single spaces after dropping trailing spaces.  A record
    needs five or more fields, an integer first field that is a time in the years 1 to 9999
    and non-empty fields two to five; further fields are ignored.  Text fields are kept exactly.
    """
    v = F.col(value)
    ms = F.regexp_extract(v, "^([+-]?[0-9]+) ", 1).try_cast("bigint")
    f = F.col("_f")
    out = _checked(df, v.rlike(AD_RECORD) & F.coalesce(ms.between(FIRST_MS, LAST_MS), F.lit(False)), split_fields(v, " "), [
        (v.isNull() | (F.length(v) == 0), "empty record"),
        (F.size(f) < 5, "fewer than five fields"),
        (~F.get(f, 0).rlike(INTEGER_TEXT) | F.get(f, 0).try_cast("bigint").isNull(), "event time is not an integer"),
        (~F.get(f, 0).try_cast("bigint").between(FIRST_MS, LAST_MS), "event time is out of range"),
        ((F.length(F.get(f, 1)) == 0) | (F.length(F.get(f, 2)) == 0)
         | (F.length(F.get(f, 3)) == 0) | (F.length(F.get(f, 4)) == 0), "empty field"),
    ])
    ok = F.col("reject_reason").isNull()
    out = out.select(
        *df.columns, "reject_reason",
        F.when(ok, F.get(f, 0).try_cast("bigint")).alias("event_ms"),
        F.when(ok, F.get(f, 0)).alias("event_ms_text"),
        *[F.when(ok, F.get(f, i)).alias(name) for i, name in
          enumerate(["area", "city_name", "user_id", "ad_id"], start=1)])
    return (out.withColumn("event_time", F.timestamp_millis(F.col("event_ms")))
            .withColumn("dt", epoch_ms_day(F.col("event_ms"))))


def parse_score_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``<name> <course> <score> <year>`` score lines.

    Split on single spaces after dropping trailing spaces; four or more fields,
    an integer third field and non-empty fields one, two and four.
    """
    v = F.col(line)
    score = F.regexp_extract(v, "^[^ ]+ [^ ]+ ([+-]?[0-9]+)", 1).try_cast("int")
    f = F.col("_f")
    out = _checked(df, v.rlike(SCORE_LINE) & score.isNotNull(), split_fields(v, " "), [
        (F.size(f) < 4, "fewer than four fields"),
        (~F.get(f, 2).rlike(INTEGER_TEXT) | F.get(f, 2).try_cast("int").isNull(), "score is not an integer"),
        ((F.length(F.get(f, 0)) == 0) | (F.length(F.get(f, 1)) == 0)
         | (F.length(F.get(f, 3)) == 0), "empty field"),
    ])
    ok = F.col("reject_reason").isNull()
    return out.select(*df.columns, "reject_reason",
                      F.when(ok, F.get(f, 0)).alias("name"), F.when(ok, F.get(f, 1)).alias("course"),
                      F.when(ok, F.get(f, 2).try_cast("int")).alias("score"), F.when(ok, F.get(f, 3)).alias("year"))


STUDENT_FIELDS = ["name", "student_id", "class_id", "gender", "birth_date", "phone", "address"]


def parse_student_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse comma-separated student records of exactly eight fields.

    The line is trimmed of characters up to U+0020, split on ',' with trailing
    empty fields dropped; the eighth field must be an integer score.
    """
    t = trim_control(F.col(line))
    score = F.regexp_extract(t, "^(?:[^,]*,){7}([+-]?[0-9]+)", 1).try_cast("int")
    f = F.col("_f")
    out = _checked(df, t.rlike(STUDENT_LINE) & score.isNotNull(), split_fields(t, ","), [
        (F.size(f) != 8, "not eight fields"),
        (~F.get(f, 7).rlike(INTEGER_TEXT) | F.get(f, 7).try_cast("int").isNull(), "score is not an integer"),
    ])
    ok = F.col("reject_reason").isNull()
    return out.select(*df.columns, "reject_reason",
                      *[F.when(ok, F.get(f, i)).alias(name) for i, name in enumerate(STUDENT_FIELDS)],
                      F.when(ok, F.get(f, 7).try_cast("int")).alias("score"))


def json_document(line: Column) -> Column:
    """The line as a variant if it is exactly one JSON value, else NULL.

    Spark's parser stops after the first value, so the line is parsed as the first element of
    an array whose second and last element is known.  A repeated field name makes a line invalid.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"end"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(framed, "$[0]", "variant"))


def parse_grade_json(df: DataFrame, line: str = "line") -> DataFrame:
    """Bind a JSON grade line to ``name, grade, subject, year``.

    The line must be a JSON object.  Strings are kept exactly (leading spaces
    matter).  ``grade`` is a JSON integer or a string of digits; anything else,
    null or a missing field gives NULL.  The line is parsed once.
    """
    out = df.withColumn("_doc", json_document(F.col(line)))
    doc = F.col("_doc")
    is_object = F.ltrim(F.col(line), F.lit("\t\n\r ")).startswith("{")
    out = out.withColumn("reject_reason", _first_failure(
        (doc.isNull(), "not valid JSON"),
        (~is_object, "not a JSON object"),
    )).withColumn("_grade", F.try_variant_get(doc, "$.grade", "variant"))
    kind, text = F.schema_of_variant("_grade"), F.try_variant_get("_grade", "$", "string")
    grade = F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike("^[0-9]+\\z")), text.try_cast("bigint"))
    ok = F.col("reject_reason").isNull()
    return out.select(*df.columns, "reject_reason",
                      F.when(ok, F.try_variant_get(doc, "$.name", "string")).alias("name"),
                      F.when(ok, grade).alias("grade"),
                      F.when(ok, F.try_variant_get(doc, "$.subject", "string")).alias("subject"),
                      F.when(ok, F.try_variant_get(doc, "$.year", "string")).alias("year"))
