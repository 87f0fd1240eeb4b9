"""Parsers that turn raw text lines into typed rows.

Each parser is a projection and a filter over native expressions, so Spark
prunes the fields a query does not use and pushes the row filter into the
scan stage.  Lines that do not parse are dropped by default
(``on_error="drop"``); ``on_error="fail"`` stops the job at the first bad
line instead, which suits pipelines that must not lose data silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.columns import field_at, has_fields, is_blank, split_fields

# Grammar of a web-server access log line (common log format), anchored at
# the first character only, so a referer/agent tail after the size is
# ignored.  Java's \w, \d, \s and \S are ASCII classes.  Groups: client,
# identity, user, date-time with zone, method, endpoint, protocol, status,
# size.
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

ACCESS_LOG_FIELDS = [
    "ip", "client_ident", "user_id", "date_time", "method",
    "endpoint", "protocol", "response_code", "content_size",
]


def _digits_at_most(limit: str) -> str:
    """A pattern for digit strings (leading zeros allowed) whose value is at most ``limit``.

    Built from the limit's digits: any shorter number, or the limit's first i
    digits followed by a smaller digit and any digits, or the limit itself.
    The match must not be followed by another digit.
    """
    n = len(limit)
    choices = [f"[0-9]{{1,{n - 1}}}"] if n > 1 else []
    for i, digit in enumerate(limit):
        if digit != "0":
            choices.append(f"{limit[:i]}[0-{int(digit) - 1}][0-9]{{{n - i - 1}}}")
    choices.append(limit)
    return f"0*(?:{'|'.join(choices)})(?![0-9])"


# The grammar with its size group restricted to values that fit a signed
# 64-bit integer, so one match decides whether a line parses.
ACCESS_LOG_STRICT_PATTERN = (
    ACCESS_LOG_PATTERN[: -len(r"(\d+)")] + f"({_digits_at_most(str(2 ** 63 - 1))})"
)

# Lines that parse are rewritten into their fields joined by single spaces.
# Groups 1-3 and 5-9 never contain a space; the date-time group holds one
# whitespace character, so it goes last and a split with a limit of nine
# keeps it whole.
_ACCESS_REWRITE = "$1 $2 $3 $5 $6 $7 $8 $9 $4"
_ACCESS_PART_INDEX = {
    "ip": 0, "client_ident": 1, "user_id": 2, "method": 3, "endpoint": 4,
    "protocol": 5, "response_code": 6, "content_size": 7, "date_time": 8,
}

TRACK_MIN_FIELDS = 21
TRACK_URL, TRACK_REFERER, TRACK_GUID, TRACK_TIME, TRACK_ACCOUNT = 1, 2, 5, 17, 18
DAY_LENGTH = 10

PAGE_VIEW_FIELDS = ["track_time", "url", "session_id", "referer", "ip", "end_user_id", "city_id"]

_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# English month abbreviations, and zone offsets of at most 18 hours.
_ACCESS_TIME = (r"^[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}(?::[0-9]{2}){3} "
                r"[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\z")

_SCORE_TEXT = r"^[+-]?[0-9]+\z"


def _check(on_error: str) -> None:
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")


def _keep(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    """Drop rows where ``ok`` is false, or fail the job on the first one."""
    _check(on_error)
    if on_error == "drop":
        return df.where(ok)
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"bad {what}"))))


# ---------------------------------------------------------------- access log

def _access_parts(line: Column) -> Column:
    """The nine fields of a line that parses (undefined for other lines)."""
    rewritten = F.regexp_replace(line, ACCESS_LOG_STRICT_PATTERN + "(?s:.*)", _ACCESS_REWRITE)
    return F.split(rewritten, " ", len(ACCESS_LOG_FIELDS))


def access_line_is_valid(line="line") -> Column:
    """True when the line fits the log grammar and its size fits 64 bits (one regex match)."""
    text = F.col(line) if isinstance(line, str) else line
    return F.coalesce(text.rlike(ACCESS_LOG_STRICT_PATTERN), F.lit(False))


def parse_access_log(lines: DataFrame, line_col: str = "line", on_error: str = "drop",
                     keep_line: bool = False) -> DataFrame:
    """Parse access log lines into nine typed fields.

    Other input columns (such as ``source``) are kept in front.  ``date_time``
    is not validated; ``-`` stays ``-``; a size followed by other text (``12kb``)
    reads as its digits.  A line is rejected when it does not match the
    grammar from its first character or when its size exceeds a signed 64-bit
    integer.
    """
    line = F.col(line_col)
    parts = _access_parts(line)
    carried = [c for c in lines.columns if c != line_col or keep_line]
    typed = {
        name: F.get(parts, idx) for name, idx in _ACCESS_PART_INDEX.items()
    }
    typed["response_code"] = typed["response_code"].cast("int")
    typed["content_size"] = typed["content_size"].cast("bigint")
    # The filter runs before the projection in the same stage, so only lines
    # that parse are rewritten.
    checked = _keep(lines, access_line_is_valid(line), on_error, "access log line")
    return checked.select(*carried, *[typed[name].alias(name) for name in ACCESS_LOG_FIELDS])


def valid_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The raw lines that parse, unchanged."""
    return lines.where(access_line_is_valid(line_col))


def access_day(date_time="date_time") -> Column:
    """Calendar day ``yyyy-MM-dd`` of a log date-time ``dd/Mon/yyyy:HH:mm:ss ±hhmm``.

    The text before the first ':' is read with English month abbreviations;
    the zone offset is ignored, so this is the server's local day.  NULL when
    the date does not read.
    """
    text = F.col(date_time) if isinstance(date_time, str) else date_time
    return F.date_format(F.try_to_date(F.substring_index(text, ":", 1), "dd/MMM/yyyy"), "yyyy-MM-dd")


def access_second(date_time="date_time") -> Column:
    """Seconds since 1970 of a log date-time, its zone offset included; NULL unless it is exactly a real time."""
    text = F.col(date_time) if isinstance(date_time, str) else date_time
    return F.when(text.rlike(_ACCESS_TIME), F.unix_seconds(F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))))


# ----------------------------------------------------------------- click log

def local_time(text) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a time without a zone; NULL unless it is exactly a real time."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def track_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (tab-split, trailing empty fields dropped) and ``n_fields``."""
    fields = split_fields(F.col(line_col), "\t")
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def non_blank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines whose characters are all at most U+0020."""
    return lines.where(~is_blank(line_col))


def complete_track_lines(lines: DataFrame, n: int = TRACK_MIN_FIELDS, line_col: str = "line") -> DataFrame:
    """Keep non-blank lines with at least ``n`` tab-separated fields after trailing empties go."""
    return lines.where(~is_blank(line_col) & has_fields(line_col, n))


def track_status(line_col: str = "line") -> Column:
    """Why a click record is rejected: 'blank' (NULL too), 'short', 'undated', else 'parsed'."""
    return (
        F.when(F.col(line_col).isNull() | is_blank(line_col), F.lit("blank"))
        .when(~has_fields(line_col, TRACK_MIN_FIELDS), F.lit("short"))
        .when(F.length(field_at(line_col, TRACK_TIME)) < DAY_LENGTH, F.lit("undated"))
        .otherwise(F.lit("parsed"))
    )


def parse_track_log(lines: DataFrame, line_col: str = "line", on_error: str = "drop",
                    keep_time: bool = False, keep_referer: bool = False,
                    keep_account: bool = False) -> DataFrame:
    """Turn click records into ``day, url, guid`` rows.

    A record is kept when it is not blank, has at least 21 fields once
    trailing empty fields are dropped, and its track time (field 17) has at
    least ten characters.  ``day`` is the first ten characters of the track
    time, not validated.  Other input columns (``ds``, ``hour``) are kept in
    front.  With ``keep_time`` the full ``track_time`` is kept as well, with
    ``keep_referer`` the ``referer`` and with ``keep_account`` the user's
    ``account``.

    Fields are cut out by position with byte scans; no array of all thirty
    fields is built.
    """
    track_time = field_at(line_col, TRACK_TIME)
    ok = F.coalesce(
        ~is_blank(line_col) & has_fields(line_col, TRACK_MIN_FIELDS) & (F.length(track_time) >= DAY_LENGTH),
        F.lit(False),
    )
    carried = [c for c in lines.columns if c != line_col]
    extra = [track_time.alias("track_time")] if keep_time else []
    extra += [field_at(line_col, TRACK_REFERER).alias("referer")] if keep_referer else []
    extra += [field_at(line_col, TRACK_ACCOUNT).alias("account")] if keep_account else []
    return _keep(lines, ok, on_error, "click record").select(
        *carried,
        F.substring(track_time, 1, DAY_LENGTH).alias("day"),
        field_at(line_col, TRACK_URL).alias("url"),
        field_at(line_col, TRACK_GUID).alias("guid"),
        *extra,
    )


# ---------------------------------------------------------------- page views

def parse_page_views(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Apply the seven-column all-string page-view schema to tab-separated lines.

    Fields are cut at every tab with trailing empty fields dropped; lines with
    fewer than seven fields left are rejected, fields after the seventh are
    ignored, quotes are data and empty fields are ''.
    """
    width = len(PAGE_VIEW_FIELDS)
    ok = F.coalesce(has_fields(line_col, width), F.lit(False))
    # A split with a limit keeps everything after the seventh tab in one piece.
    fields = F.split(F.col(line_col), "\t", width + 1)
    return _keep(lines, ok, on_error, "page view line").select(
        *[F.get(fields, i).alias(name) for i, name in enumerate(PAGE_VIEW_FIELDS)]
    )


# -------------------------------------------------------------------- scores

def parse_scores(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Turn ``key value`` lines into ``key`` and 32-bit ``score``.

    The line is cut at every single space with trailing empty pieces dropped;
    the second piece must be an optional sign and ASCII digits within the
    signed 32-bit range.  Further pieces are ignored.
    """
    score_text = field_at(line_col, 1, " ")
    score = score_text.try_cast("int")
    ok = F.coalesce(has_fields(line_col, 2, " ") & score_text.rlike(_SCORE_TEXT) & score.isNotNull(),
                    F.lit(False))
    return _keep(lines, ok, on_error, "score line").select(
        field_at(line_col, 0, " ").alias("key"), score.alias("score")
    )


# ---------------------------------------------------------------------- text

def tokenize(lines: DataFrame, line_col: str = "line", keep=("file_id",)) -> DataFrame:
    """One row per space-separated token, case and punctuation kept.

    Tokens are the pieces between single spaces after trailing empty pieces are
    removed: an empty line gives one empty token, a line of spaces none, and a
    tab stays inside its token.
    """
    carried = [c for c in keep if c in lines.columns]
    return lines.select(*carried, F.explode(split_fields(F.col(line_col), " ")).alias("word"))
