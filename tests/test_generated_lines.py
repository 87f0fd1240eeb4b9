"""Generated lines: the split and field rules against a plain-Python reading of them."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weblens.functions.columns import field_at, has_fields, split_fields
from weblens.operators import parsing


def java_split(text: str, sep: str) -> list[str]:
    """Java's String.split for a one-character separator: trailing empty strings removed."""
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", "\n", "\x01"]), max_size=40),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_split_rules_match_java_split(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    rows = df.select("i", split_fields("t", "\t").alias("tabs"), split_fields("t", " ").alias("spaces"),
                     has_fields("t", 3).alias("three"), field_at("t", 1).alias("second")).collect()
    for row in rows:
        text = lines[row.i]
        assert row.tabs == java_split(text, "\t")
        assert row.spaces == java_split(text, " ")
        assert row.three == (len(java_split(text, "\t")) >= 3)
        if len(text.split("\t")) > 1:
            assert row.second == text.split("\t")[1]
    words = [w for (w,) in parsing.tokenize(df.withColumnRenamed("t", "line"), keep=()).collect()]
    assert sorted(words) == sorted(w for t in lines for w in java_split(t, " "))


TRACK_FIELD = st.one_of(st.text(alphabet=st.sampled_from(["x", " ", "9", "-"]), max_size=12),
                        st.just("2024-03-01 10:00:00"), st.just("15/03/2024"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.lists(TRACK_FIELD, min_size=15, max_size=26), min_size=1, max_size=40))
def test_track_parse_matches_its_rules(spark, records):
    lines = ["\t".join(fields) for fields in records]
    df = spark.createDataFrame([("d", "h", line) for line in lines], "ds string, hour string, line string")
    got = sorted(tuple(r) for r in parsing.parse_track_log(df).select("day", "url", "guid").collect())
    want = []
    for line in lines:
        fields = java_split(line, "\t")
        blank = all(ord(ch) <= 0x20 for ch in line)
        if not blank and len(fields) >= 21 and len(fields[17]) >= 10:
            want.append((fields[17][:10], fields[1], fields[5]))
    assert got == sorted(want)


SIZES = st.one_of(st.integers(min_value=0, max_value=2 ** 64).map(str),
                  st.tuples(st.text(alphabet="0", max_size=3), st.integers(0, 10 ** 20).map(str)).map("".join),
                  st.sampled_from(["-", "9223372036854775807", "9223372036854775808", "12kb", ""]))
ACCESS_LINE = st.builds(
    lambda ip, ws, code, size, tail: f'{ip} - - [01/Mar/2024:10:00:00{ws}+0000] "GET /a?b=1 HTTP/1.1" {code} {size}{tail}',
    st.sampled_from(["10.0.0.1", "host.example", "a[b", ""]),
    st.sampled_from([" ", "\t", "\x0b", "  ", "x"]),
    st.sampled_from(["200", "404", "20", "2000"]),
    SIZES,
    st.sampled_from(["", ' "-" "agent"', "kb", "0", " 5"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(ACCESS_LINE, min_size=1, max_size=80))
def test_access_parse_matches_independent_reading(spark, lines):
    from tests.test_parsing import _python_parse
    df = spark.createDataFrame([("s", line) for line in lines], "source string, line string")
    got = sorted(tuple(r[c] for c in parsing.ACCESS_LOG_FIELDS)
                 for r in parsing.parse_access_log(df).collect())
    want = sorted(p for p in (_python_parse(line) for line in lines) if p is not None)
    assert got == want
