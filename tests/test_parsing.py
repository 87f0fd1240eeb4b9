"""Parsers: grammar edge cases, split rules and rejected lines."""

from __future__ import annotations

import re

import pytest

from weblens.operators import parsing

ACCESS_CASES = [
    ('10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 10', True),
    ('10.0.0.1 - u1 [01/Jan/2024:00:00:02 -0800] "GET /a HTTP/1.1" 200 5 "-" "agent"', True),
    ('host.example - - [junk +0000] "POST /a?x=1 HTTP/1.0" 404 0', True),
    ('10.0.0.2 - - [01/Jan/2024:00:00:03 +0000] "GET /b HTTP/1.1" 500 12kb', True),
    ('10.0.0.2 - - [01/Jan/2024:00:00:04 +0000] "GET /b HTTP/1.1" 304 -', False),
    ('10.0.0.2 - - [01/Jan/2024:00:00:05 +0000] "GET /b" 200 1', False),
    (' 10.0.0.2 - - [01/Jan/2024:00:00:06 +0000] "GET /b HTTP/1.1" 200 1', False),
    ('10.0.0.2 - - [01/Jan/2024:00:00:07 +0000] "GET /b HTTP/1.1" 200 99999999999999999999', False),
    ('10.0.0.2 - - [01/Jan/2024:00:00:07 +0000] "GET /b HTTP/1.1" 200 9223372036854775807', True),
    ('10.0.0.2 - - [01/Jan/2024:00:00:07\t+0000] "GET /b HTTP/1.1" 200 3', True),
    ('10.0.0.2 - - [01/Jan/2024:00:00:07 +0000] "GET /b c HTTP/1.1" 200 3', False),
    ('', False),
    ('# a comment line', False),
]


def _python_parse(line: str):
    """The grammar read field by field: client, identity, user, [time zone], "method endpoint protocol", status, size."""
    word, blank = r"[^ \t\n\x0b\f\r]+", r"[ \t\n\x0b\f\r]"
    time = rf"\[([0-9A-Za-z_:/]+{blank}[-+][0-9]{{4}})\]"
    m = re.match(rf'({word}) ({word}) ({word}) {time} "({word}) ({word}) ({word})" ([0-9]{{3}}) ([0-9]+)', line)
    if not m or int(m[9]) >= 2 ** 63:
        return None
    return (*m.groups()[:7], int(m[8]), int(m[9]))


def test_access_grammar_matches_independent_reading(spark):
    lines = spark.createDataFrame([("s", line) for line, _ in ACCESS_CASES], "source string, line string")
    got = {(r["line"]) for r in parsing.valid_access_lines(lines).collect()}
    assert got == {line for line, ok in ACCESS_CASES if ok}
    parsed = parsing.parse_access_log(lines, keep_line=True).collect()
    for row in parsed:
        assert tuple(row[c] for c in parsing.ACCESS_LOG_FIELDS) == _python_parse(row["line"])


def test_access_expected_statistics(spark):
    from weblens.operators.access import content_size_stats, response_code_counts, top_endpoints
    lines = spark.createDataFrame([("s", line) for line, _ in ACCESS_CASES[:8]], "source string, line string")
    log = parsing.parse_access_log(lines)
    stats = content_size_stats(log).first().asDict()
    assert stats == {"total_size": 27, "cnt": 4, "avg_size": 6, "min_size": 0, "max_size": 12}
    assert {tuple(r) for r in response_code_counts(log).collect()} == {(200, 2), (404, 1), (500, 1)}
    assert [tuple(r) for r in top_endpoints(log, 1).collect()] == [("/a", 2)]


def test_empty_log_statistics(spark):
    from weblens.operators.access import content_size_stats
    lines = spark.createDataFrame([("s", "junk")], "source string, line string")
    stats = content_size_stats(parsing.parse_access_log(lines)).first().asDict()
    assert stats == {"total_size": None, "cnt": 0, "avg_size": None, "min_size": None, "max_size": None}


def test_failing_mode_stops_the_job(spark):
    lines = spark.createDataFrame([("s", "junk")], "source string, line string")
    with pytest.raises(Exception):
        parsing.parse_access_log(lines, on_error="fail").collect()


def test_access_day(spark):
    df = spark.createDataFrame([("04/Mar/2024:12:05:44 +0000",), ("bad-date +0000",), ("31/Feb/2024:00:00:00 +0000",)],
                               "date_time string")
    days = [r[0] for r in df.select(parsing.access_day("date_time")).collect()]
    assert days == ["2024-03-04", None, None]


def _track_line(url: str, guid: str, time: str, width: int = 21) -> str:
    fields = [""] * width
    fields[0], fields[1], fields[5], fields[17] = "1", url, guid, time
    fields[width - 1] = fields[width - 1] or "end"
    return "\t".join(fields)


def test_track_fields_split_rules(spark):
    lines = ["", "\t\t", "\t\t ", "a\t\tb\t\t", " \t"]
    df = spark.createDataFrame([("d", "h", x) for x in lines], "ds string, hour string, line string")
    got = [r["fields"] for r in parsing.track_fields(df).collect()]
    assert got == [[""], [], ["", "", " "], ["a", "", "b"], [" "]]


def test_track_log_rules(spark):
    rows = [
        _track_line("/a", "g1", "2024-01-01 10:00:00"),
        _track_line("/b", "g1", "2024-01-01 11:00:00"),
        _track_line(" ", "g2", "2024-01-01 12:00:00"),
        _track_line("/a", "", "2024-01-01 13:00:00"),
        "\t".join(["1", "/a", "", "", "", "g3"] + [""] * 11 + ["2024-01-01 14:00:00"] + [""] * 3),
        _track_line("", "g1", "2024-01-02 09:00:00"),
        "\t\t ",
        _track_line("/a", "g4", "2024"),
        _track_line("/c", "g5", "15/03/2024 10:00:00"),
    ]
    df = spark.createDataFrame([("20240101", "10", x) for x in rows], "ds string, hour string, line string")
    from weblens.operators import traffic
    track = parsing.parse_track_log(df)
    assert {tuple(r) for r in traffic.daily_pv(track).collect()} == {("2024-01-01", 3), ("15/03/2024", 1)}
    assert {tuple(r) for r in traffic.daily_uv(track).collect()} == {
        ("2024-01-01", 3), ("2024-01-02", 1), ("15/03/2024", 1)}
    joined = {tuple(r) for r in traffic.pv_uv_join(traffic.daily_pv(track), traffic.daily_uv(track)).collect()}
    assert joined == {("2024-01-01", 3, 3), ("15/03/2024", 1, 1)}
    assert {tuple(r) for r in traffic.daily_traffic(track).collect()} == joined
    assert traffic.pv_uv_union(traffic.daily_pv(track), traffic.daily_uv(track)).count() == 5
    statuses = [r[0] for r in df.select(parsing.track_status("line")).collect()]
    assert statuses == ["parsed"] * 4 + ["short", "parsed", "blank", "undated", "parsed"]


def test_page_view_rules(spark):
    rows = ["t\t/a\ts1\tr\tip\tu\tc", 't\t"/b\ts1\t\tip\t\tc\textra', "t\t/c\t\tr\tip\tu\tc",
            "t\t/d\ts2\tr\tip\tu\t", "t\t/e\ts3\tr"]
    df = spark.createDataFrame([(x,) for x in rows], "line string")
    views = parsing.parse_page_views(df)
    assert views.count() == 3
    assert views.where("url = '\"/b'").first()["referer"] == ""
    from weblens.operators.traffic import top_sessions
    assert [tuple(r) for r in top_sessions(views, 10).collect()] == [("s1", 2), ("", 1)]


def test_score_rules(spark):
    rows = ["a 9", "a 10", "a 10", "a 2", "b -1 ignored", "a_x 99", "k 5 ", "k +7",
            "c", "c x", "c  1", "c 2147483648", " k 5", "k\t5", "k 5.5", "c 5\n"]
    df = spark.createDataFrame([(x,) for x in rows], "line string")
    got = sorted(tuple(r) for r in parsing.parse_scores(df).collect())
    assert got == sorted([("a", 9), ("a", 10), ("a", 10), ("a", 2), ("b", -1), ("a_x", 99),
                          ("k", 5), ("k", 7)])


def test_tokenize_rules(spark):
    rows = [(1, "a A a,"), (2, "a  b"), (3, " a"), (4, "a  "), (5, ""), (6, " "), (7, "a\tb")]
    df = spark.createDataFrame(rows, "file_id bigint, line string")
    got = {}
    for r in parsing.tokenize(df).collect():
        got.setdefault(r["file_id"], []).append(r["word"])
    assert got == {1: ["a", "A", "a,"], 2: ["a", "", "b"], 3: ["", "a"], 4: ["a"], 5: [""], 7: ["a\tb"]}


def test_size_bound_pattern_matches_integer_comparison():
    import random
    pattern = re.compile(parsing._digits_at_most(str(2 ** 63 - 1)) + r"\Z")
    limit = 2 ** 63 - 1
    rng = random.Random(11)
    samples = [str(limit + d) for d in range(-3, 4)] + ["0", "00", "000123", "0" * 30 + "7", "1" * 19, "9" * 19]
    samples += [str(rng.randint(0, 10 ** rng.randint(1, 21))) for _ in range(3000)]
    samples += ["0" * rng.randint(1, 4) + s for s in samples[:200]]
    for text in samples:
        assert bool(pattern.match(text)) == (int(text) <= limit), text
    for small in ("100", "7", "1000"):
        bounded = re.compile(parsing._digits_at_most(small) + r"\Z")
        for v in range(0, 1200):
            assert bool(bounded.match(str(v))) == (v <= int(small)), (small, v)


def test_null_lines_are_rejected_everywhere(spark):
    df = spark.createDataFrame([("d", "h", None)], "ds string, hour string, line string")
    assert parsing.parse_track_log(df).count() == 0
    assert df.select(parsing.track_status("line")).first()[0] == "blank"
    assert parsing.parse_page_views(df).count() == 0 and parsing.parse_scores(df).count() == 0
    assert parsing.tokenize(df.withColumn("file_id", df.ds)).count() == 0
    logs = spark.createDataFrame([("s", None)], "source string, line string")
    assert parsing.parse_access_log(logs).count() == 0 and parsing.valid_access_lines(logs).count() == 0
