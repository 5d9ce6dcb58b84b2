"""Typed reading and date parsing agree with a plain-Python reading of the same text."""

import re
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tillroll.functions.parsing import lenient_invoice_date, strict_number, strict_timestamp

NULL_TOKENS = {"", "NA", "N/A", "NaN", "NULL"}
DATE_SHAPE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$")


def python_number(text, kind):
    if text is None or text.strip(" ") in NULL_TOKENS:
        return None
    t = text.strip(" ")
    if kind == "bigint":
        return int(t) if re.fullmatch(r"[+-]?\d+", t) else "error"
    return float(t) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) else "error"


def python_date(text):
    m = DATE_SHAPE.match(text) if text is not None else None
    if not m:
        return None
    month, day, year, hour, minute, second = (int(g) if g else 0 for g in m.groups())
    try:
        return datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None


digits = st.integers(min_value=-10**6, max_value=10**6).map(str)
decimals = st.tuples(st.integers(-9999, 9999), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]}")
spaced = st.tuples(st.sampled_from(["", " ", "  "]), st.one_of(digits, decimals), st.sampled_from(["", " "])).map(
    lambda t: "".join(t)
)
numbers = st.one_of(spaced, st.sampled_from(sorted(NULL_TOKENS)), st.none())
dates = st.one_of(
    st.tuples(
        st.integers(0, 14), st.integers(0, 33), st.integers(1999, 2052), st.integers(0, 25),
        st.integers(0, 61), st.one_of(st.none(), st.integers(0, 61)),
    ).map(lambda t: f"{t[0]}/{t[1]}/{t[2]} {t[3]}:{t[4]:02d}" + ("" if t[5] is None else f":{t[5]:02d}")),
    st.sampled_from(["not recorded", "#VALUE!", "2024-13-45", "12/1/2023", "12/1/23 8:05", "1/2/2024/10/00"]),
)

SETTINGS = settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)


@SETTINGS
@given(st.lists(numbers, min_size=50, max_size=200), st.sampled_from(["bigint", "double"]))
def test_numbers_parse_like_python(spark, values, kind):
    expected = [python_number(v, kind) for v in values]
    if "error" in expected:
        values = [v for v, e in zip(values, expected) if e != "error"]
        expected = [e for e in expected if e != "error"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(strict_number("q", kind)).collect()]
    assert got == expected


@SETTINGS
@given(st.lists(dates, min_size=50, max_size=200))
def test_lenient_dates_parse_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(lenient_invoice_date("d")).collect()]
    assert got == [python_date(v) for v in values]


def test_junk_number_raises(spark):
    df = spark.createDataFrame([("12",), ("1 2",)], "q string")
    try:
        df.select(strict_number("q", "bigint")).collect()
    except Exception as error:
        assert "q is not a number: 1 2" in str(error)
    else:
        raise AssertionError("expected the read to fail")


def test_strict_and_lenient_agree_on_valid_text(spark):
    # Valid invoice date texts made up for the test.
    texts = ["12/1/2023 8:05", "2/2/2025 11:47:00", "1/31/2011 23:59", "02/03/2024 09:05"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(strict_timestamp("d").alias("a"), lenient_invoice_date("d").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_a_number_is_read_once_for_each_use(spark):
    text = spark.createDataFrame([(" 2.5 ",), ("NaN",), ("",), (None,)], "unitprice string")
    typed = text.select(strict_number("unitprice", "double").alias("unitprice"))
    assert typed._jdf.queryExecution().optimizedPlan().toString().lower().count("try_cast") <= 1
    assert [row[0] for row in typed.collect()] == [2.5, None, None, None]
