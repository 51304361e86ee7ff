"""Record parsers: good rows are typed, bad rows are kept with a reason."""

from sluice.functions.records import parse_ad_value, parse_grade_json, parse_score_line, parse_student_line


def test_ad_log_values(spark):
    # Made-up click records covering each way a record can be malformed.
    rows = [("1740787200000 North CityA 7 3",), ("1740787200000 North CityA 7 3 extra",),
            ("1740787200000 North CityA 7 3   ",), ("1740787200000 North CityA 7",),
            ("abc North CityA 7 3",), ("1740787200000 North  CityA 7 3",), ("",), ("   ",)]
    out = parse_ad_value(spark.createDataFrame(rows, "value string")).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 3
    assert {(r.area, r.city_name, r.user_id, r.ad_id, r.dt) for r in good} == {("North", "CityA", "7", "3", "2025-03-01")}
    reasons = [r.reject_reason for r in out if r.reject_reason is not None]
    assert reasons == ["fewer than five fields", "event time is not an integer", "empty field",
                       "empty record", "fewer than five fields"]


def test_score_lines(spark):
    rows = [("ann math 70 2020",), ("ann math 70.5 2020",), ("ann math",), ("ann  math 70 2020",),
            ("bob art 59 2021 extra",), ("cy bio -3 2022  ",)]
    out = parse_score_line(spark.createDataFrame(rows, "line string")).collect()
    good = [(r.name, r.course, r.score, r.year) for r in out if r.reject_reason is None]
    assert good == [("ann", "math", 70, "2020"), ("bob", "art", 59, "2021"), ("cy", "bio", -3, "2022")]


def test_student_lines(spark):
    # Made-up student rows; phone numbers are not real.
    rows = [(" Ann,S1,C1,F,2000-01-01,000-1,Road 1,91\r",), ("Bob,S2,C1,M,2000-01-01,000-2,Road 2,",),
            ("Cy,S3,C1,M,2000-01-01,000-3,Road 3,80,x",), ("Di,S4,,F,2000-01-01,000-4,Road 4,abc",), ("",),
            ("Ed,S5,,F,2000-01-01,,Road 5,77",)]
    out = parse_student_line(spark.createDataFrame(rows, "line string")).collect()
    good = [(r.name, r.class_id, r.phone, r.score) for r in out if r.reject_reason is None]
    assert good == [("Ann", "C1", "000-1", 91), ("Ed", "", "", 77)]


def test_grade_json(spark):
    rows = [('{"name":" a", "grade": 86, "subject":" math", "year":" 2020"}',),
            ('{"name":"b", "grade": "70", "subject":"art"}',), ('{"name":"c", "grade": null}',),
            ('{"name":"d", "grade": 7.5, "remarks": ["x"]}',), ('{"name":"e", "grade": " 70"}',),
            ('{"name":"f", "gra',), ('[1, 2]',), ('"text"',)]
    out = parse_grade_json(spark.createDataFrame(rows, "line string")).collect()
    good = [(r.name, r.grade, r.subject, r.year) for r in out if r.reject_reason is None]
    assert good == [(" a", 86, " math", " 2020"), ("b", 70, "art", None), ("c", None, None, None),
                    ("d", None, None, None), ("e", None, None, None)]
    assert sum(r.reject_reason is not None for r in out) == 3


def test_grade_line_is_exactly_one_json_object(spark):
    """Made-up grade lines: text after the object, a second object and a repeated name are invalid."""
    lines = ['{"name":"a","grade":85}', '{"grade":85.0}', '{"grade":"7"}', '{"grade":"7 "}', '{"grade":1} junk', '{"a":1}{"a":2}',
             '{"a":1},"end"', '{"a":1},{"a":2}', '[1]', '{"grade":1,"grade":2}', '', None]
    parsed = parse_grade_json(spark.createDataFrame(list(enumerate(lines)), "n int, line string")).orderBy("n").collect()
    assert [r.n for r in parsed if r.reject_reason is None] == [0, 1, 2, 3]
    assert [r.grade for r in parsed[:4]] == [85, None, 7, None]
