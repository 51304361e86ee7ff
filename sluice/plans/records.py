"""Grade, student and wide-cell jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.records import set_aside
from sluice.operators import grades as g
from sluice.operators import students as st
from sluice.session import run_dir
from sluice.sources.cells import latest_profiles, scan_cells
from sluice.sources.json import read_json_inferred
from sluice.sources.tables import load_table

log = logging.getLogger(__name__)

# Typed grade rows in DuckDB: the line must be a JSON object; grade is a JSON
# integer or a string of digits.
GRADES_DUCKDB_CTE = """
lines AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS jt FROM grade_json),
grades AS (
  SELECT file_name, line_no, line ->> '$.name' AS name,
         CASE WHEN json_type(line, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line ->> '$.grade' AS BIGINT)
              WHEN json_type(line, '$.grade') = 'VARCHAR' AND regexp_full_match(line ->> '$.grade', '[0-9]+')
              THEN TRY_CAST(line ->> '$.grade' AS BIGINT) END AS grade,
         line ->> '$.subject' AS subject, line ->> '$.year' AS year
  FROM lines WHERE jt = 'OBJECT')
"""

LOAD_GRADES_TYPED_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + "SELECT * FROM grades"

DESCRIBE_GRADES_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + """
SELECT CAST(count(grade) AS BIGINT) AS n, avg(grade) AS mean, stddev_samp(grade) AS stddev,
       min(grade) AS min, max(grade) AS max FROM grades
"""

FILTER_GRADES_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + """
SELECT * FROM grades WHERE subject = ' math' OR grade > 60
"""

AVG_GRADE_BY_NAME_SUBJECT_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + """
SELECT name, subject, avg(grade) AS avg_grade FROM grades GROUP BY name, subject
"""

PIVOT_AVG_GRADES_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + """
SELECT name, avg(grade) FILTER (WHERE subject = ' Chinese') AS avg_chinese,
       avg(grade) FILTER (WHERE subject = ' math') AS avg_math
FROM grades WHERE name IS NOT NULL GROUP BY name
"""

# Student lines: trimmed of characters up to U+0020, split on ',' with
# trailing empty fields dropped, exactly eight fields and an integer score.
STUDENTS_DUCKDB_CTE = """
t AS (SELECT file_name, line_no,
             regexp_replace(regexp_replace(line, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '') AS s
      FROM student_records),
sp AS (SELECT *, CASE WHEN length(s) > 0 AND length(regexp_replace(s, ',+$', '')) = 0 THEN []
                      ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS f FROM t),
students AS (
  SELECT file_name, line_no, f[1] AS name, f[2] AS student_id, f[3] AS class_id, f[4] AS gender,
         f[5] AS birth_date, f[6] AS phone, f[7] AS address, TRY_CAST(f[8] AS INTEGER) AS score
  FROM sp WHERE len(f) = 8 AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)
"""

PARSE_STUDENT_RECORDS_DUCKDB_SQL = "WITH " + STUDENTS_DUCKDB_CTE + "SELECT * FROM students"

TOP_STUDENTS_DUCKDB_SQL = "WITH " + STUDENTS_DUCKDB_CTE + """
SELECT file_name, line_no, name, score FROM students ORDER BY score DESC, file_name, line_no LIMIT 3
"""

JDBC_APPEND_STUDENTS_DUCKDB_SQL = "WITH " + STUDENTS_DUCKDB_CTE + """
SELECT student_id, name, phone, score FROM students
"""

APPROX_GRADE_QUANTILES_EXACT_DUCKDB_SQL = "WITH " + GRADES_DUCKDB_CTE + """
SELECT subject, CAST(quantile_disc(grade, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(grade, 0.9) AS DOUBLE) AS p90
FROM grades WHERE grade IS NOT NULL GROUP BY subject
"""


def _grades(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = g.bind_grades(load_table(spark, data_dir, "grade_json"))
    return rows


def load_grades_typed(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed grade rows; lines that are not JSON objects go to a quarantine table."""
    rows, bad = g.bind_grades(load_table(spark, data_dir, "grade_json"))
    quarantine_path = quarantine_path or f"{run_dir(spark, 'grade_quarantine')}/quarantine"
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return rows


def read_grades_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.dynamic_docs(load_table(spark, data_dir, "grade_json"))


def read_grades_inferred(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """Grade lines as JSON Lines files, read back with an inferred schema."""
    lines_path = lines_path or f"{run_dir(spark, 'grade_lines')}/lines"
    load_table(spark, data_dir, "grade_json").select("line").write.mode("errorifexists").text(lines_path)
    return read_json_inferred(spark, lines_path)


def describe_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.describe_grades(_grades(spark, data_dir))


def filter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.filter_grades(_grades(spark, data_dir))


def avg_grade_by_name_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.avg_by(_grades(spark, data_dir), ["name", "subject"])


def pivot_avg_grades(spark: SparkSession, data_dir: str,
                     subjects: tuple[str, str] = (" Chinese", " math")) -> DataFrame:
    return g.pivot_avg(_grades(spark, data_dir), "name", "subject", list(subjects),
                       ["avg_chinese", "avg_math"])


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.grade_quantiles(_grades(spark, data_dir))


def grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, filter, means and pivot of the grades in one long table
    ``section, name, subject, metric, value`` for display."""
    from pyspark.sql import functions as F

    grades = _grades(spark, data_dir)
    summary = g.describe_grades(grades)
    parts = [
        summary.select(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("name"),
                       F.lit(None).cast("string").alias("subject"),
                       F.explode(F.create_map(*[x for c in ["n", "mean", "stddev", "min", "max"]
                                                for x in (F.lit(c), F.col(c).cast("double"))]))
                       .alias("metric", "value")),
        g.filter_grades(grades).select(F.lit("filtered").alias("section"), "name", "subject",
                                       F.lit("grade").alias("metric"), F.col("grade").cast("double").alias("value")),
        g.avg_by(grades, ["name", "subject"]).select(F.lit("mean").alias("section"), "name", "subject",
                                                     F.lit("avg_grade").alias("metric"),
                                                     F.col("avg_grade").alias("value")),
        g.pivot_avg(grades, "name", "subject", [" Chinese", " math"], ["avg_chinese", "avg_math"])
        .select(F.lit("pivot").alias("section"), "name", F.lit(None).cast("string").alias("subject"),
                F.explode(F.create_map(F.lit("avg_chinese"), "avg_chinese", F.lit("avg_math"), "avg_math"))
                .alias("metric", "value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = st.parse_students(load_table(spark, data_dir, "student_records"))
    return rows


def parse_student_records(spark: SparkSession, data_dir: str, dropped_path: str | None = None) -> DataFrame:
    """Typed student rows; dropped lines are counted and written out."""
    rows, dropped = st.parse_students(load_table(spark, data_dir, "student_records"))
    dropped_path = dropped_path or f"{run_dir(spark, 'student_dropped')}/dropped"
    log.info("%d student lines dropped, kept in %s", set_aside(dropped, dropped_path), dropped_path)
    return rows


def top_students(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return st.top_students(_students(spark, data_dir), k)


def wide_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_cells(load_table(spark, data_dir, "wide_cells"))


def latest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_profiles(load_table(spark, data_dir, "wide_cells"))
