"""Column functions on small made-up inputs, odd values included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickstar import functions as tf

UTC = dt.timezone.utc


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_try_double(spark):
    values = ["12.5", " 101.5 ", "n/a", "", "-", "NaN", "Infinity", "-Infinity", None, "40.00257873535156"]
    got = [r[0] for r in _one_col(spark, values).select(tf.try_double("v")).collect()]
    assert got == [12.5, 101.5, None, None, None, None, float("inf"), float("-inf"), None, 40.00257873535156]


def test_try_integer_rounds_half_away_from_zero(spark):
    values = ["1200.0", "2.5", "1499.5", "-0.0", "3000000000.0", "1.2E16", "-2.5", "NaN", "Infinity",
              "1e30", "junk", None]
    got = [r[0] for r in _one_col(spark, values).select(tf.try_integer("v")).collect()]
    assert got == [1200, 3, 1500, 0, 3000000000, 12000000000000000, -3, None, None, None, None, None]


def test_strict_integer(spark):
    ok = [r[0] for r in _one_col(spark, ["1234.5", "950598979.0", None, "3.1e12"])
          .select(tf.strict_integer("v")).collect()]
    assert ok == [1235, 950598979, None, 3100000000000]
    for bad in ["n/a", "1e30"]:
        with pytest.raises(Exception):
            _one_col(spark, [bad]).select(tf.strict_integer("v")).collect()


def test_nan_to_null_keeps_infinities(spark):
    got = [r[0] for r in _one_col(spark, [float("nan"), float("inf"), None, 1.5], "double")
           .select(tf.nan_to_null("v")).collect()]
    assert got == [None, float("inf"), None, 1.5]


def test_leaf_text_of_tokens(spark):
    doc = '{"a": NaN, "b": Infinity, "c": -Infinity, "d": 1200.0, "e": "x", "f": null}'
    df = _one_col(spark, [doc])
    got = df.select(*[tf.json_field("v", k).alias(k) for k in "abcdefg"]).first().asDict()
    assert got == {"a": "NaN", "b": "Infinity", "c": "-Infinity", "d": "1200.0", "e": "x", "f": None, "g": None}


def test_json_paths_are_case_sensitive(spark):
    doc = '{"ticker": "T", "raw_data": {"Sector": "wrong", "sector": null, "longName": " Ünïcode "}}'
    df = _one_col(spark, [doc])
    row = df.select(tf.json_nested_field("v", "raw_data", "Sector").alias("upper"),
                    tf.json_nested_field("v", "raw_data", "sector").alias("lower"),
                    tf.json_nested_field("v", "raw_data", "longName").alias("name")).first()
    assert (row.upper, row.lower, row.name) == ("wrong", None, " Ünïcode ")


def test_parse_event_time_keeps_wall_clock(spark):
    df = _one_col(spark, ["2026-03-02 09:30:00-05:00", "2026-03-02 14:30:00+00:00", None])
    got = [r[0] for r in df.select(tf.parse_event_time("v")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 9, 30), dt.datetime(2026, 3, 2, 14, 30), None]
    with pytest.raises(Exception):
        _one_col(spark, ["junk"]).select(tf.parse_event_time("v")).collect()


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([("AAA", dt.datetime(2026, 1, 30, 9, 30)), ("AAA", None), (None, None)],
                               "ticker string, trade_timestamp timestamp_ntz")
    got = [(r.t, r.c) for r in df.select(tf.bar_key().alias("t"), tf.company_key().alias("c")).collect()]
    assert got[0] == ("ee29f8372441027808cd6d94c2ea0796", "e1faffb3e614e6c2fba74296962386b7")
    assert got[1][0] == "46e46aafd9ec6239f9353f73faffafa7"
    assert all(len(t) == 32 and len(c) == 32 for t, c in got)


def test_exchange_clock_text_follows_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC),),
                                (dt.datetime(2026, 3, 6, 14, 30, tzinfo=UTC),)], "t timestamp")
    got = [r[0] for r in df.select(tf.exchange_clock_text("t")).collect()]
    assert got == ["2026-03-13 09:30:00-04:00", "2026-03-06 09:30:00-05:00"]


def test_iso_utc_text_fraction_only_when_present(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC),),
                                (dt.datetime(2026, 3, 13, 13, 30, 0, 500, tzinfo=UTC),)], "t timestamp")
    got = [r[0] for r in df.select(tf.iso_utc_text("t")).collect()]
    assert got == ["2026-03-13T13:30:00+00:00", "2026-03-13T13:30:00.000500+00:00"]
    always = df.select(tf.iso_utc_text("t", fraction="always")).first()[0]
    assert always == "2026-03-13T13:30:00.000000+00:00"


def test_session_zone_does_not_change_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(tf.exchange_clock_text("t").alias("x"), tf.iso_utc_text("t").alias("i")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.x, row.i) == ("2026-03-13 09:30:00-04:00", "2026-03-13T13:30:00+00:00")


def test_append_json_key_keeps_text(spark):
    docs = ['{"a": NaN, "b": [1, {"c": null}]}', "{}", '{"x": 1}  ']
    got = [r[0] for r in _one_col(spark, docs).select(tf.append_json_key("v", "K", F.lit('"t"'))).collect()]
    assert got == ['{"a": NaN, "b": [1, {"c": null}], "K": "t"}', '{"K": "t"}', '{"x": 1, "K": "t"}']


# Made-up lines, most of them damaged on purpose.
ODD_JSON = [
    '{"a": NaN}', '{"a": -Infinity, "b": Infinity}', '{"a": +Infinity}', '{"a": -INF}', '{"a": "+INF -INF"}', '{"a": 1e+5}',
    '{"a": 1} junk', '{"a": 1} {"b": 2}', '{"a": 1}, "b": 2', '{"a": 1},', '{"a": 1}}', '{}}{', "[1]", "5", "null", '"x"', '{"a": 1',
    '{"a": "1', '{"a": {"b": [1, {"c": null}]}}', "", " ", "{}", " {} ", None, "{'a': 1}", '{a: 1}', '{"a": 01}', '{"a": 1.}', '{"a": .5}',
    '{"a": "tab\there"}', '{"a": "\\t \\u00e9 \\" }"}', '{"a": "\\x"}', '{"v": 1, "v": 2}', '{"a": 1,}', '{"a": [1, 2}', '/* c */ {}', '{"a": tru}',
]


def _is_one_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_is_json_object(spark):
    texts = ODD_JSON + [text[:i] for text in ODD_JSON if text for i in range(len(text))]
    got = [r[0] for r in _one_col(spark, texts).select(tf.is_json_object("v")).collect()]
    assert [(t, g) for t, g in zip(texts, got, strict=True) if g != _is_one_object(t)] == []


def test_object_keys_count_a_repeated_key_once(spark):
    df = _one_col(spark, ['{"a": 1, "a": 2, "B": NaN}', '{"raw_data": {"x": [1], "x": 2}}', "{}"])
    keys = [sorted(r[0]) if r[0] is not None else None for r in df.select(tf.object_keys("v")).collect()]
    assert keys == [["B", "a"], ["raw_data"], []]
    nested = [r[0] for r in df.select(tf.nested_object_keys("v", "raw_data")).collect()]
    assert nested[1] == ["x"] and not nested[0] and not nested[2]


def test_json_encode_round_trips_doubles(spark):
    df = spark.createDataFrame([("T", 187.44000244140625, None)], "ticker string, Close double, Volume double")
    value = df.select(tf.json_encode("ticker", "Close", "Volume")).first()[0]
    assert json.loads(value) == {"ticker": "T", "Close": 187.44000244140625, "Volume": None}


def test_parse_event_time_rejects_other_layouts(spark):
    for bad in ["2026-03-02", "2026-03-02T09:30:00", "2026-03-02 09:30", "2026-13-02 09:30:00"]:
        with pytest.raises(Exception):
            _one_col(spark, [bad]).select(tf.parse_event_time("v")).collect()
    ok = _one_col(spark, ["2026-03-02 09:30:00", "2026-03-02 09:30:00+0530"]).select(tf.parse_event_time("v"))
    assert [r[0] for r in ok.collect()] == [dt.datetime(2026, 3, 2, 9, 30)] * 2


def test_json_string_escapes_and_writes_null(spark):
    # Made-up tickers with a quote, a backslash and non-ASCII letters.
    df = _one_col(spark, ['A"B', "C\\D", "Ünï", None])
    got = [r[0] for r in df.select(tf.json_string("v")).collect()]
    assert [json.loads(x) for x in got] == ['A"B', "C\\D", "Ünï", None]
