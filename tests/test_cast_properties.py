"""Casts of generated text agree with the plain-Python rules."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st

import brute
from tickstar.functions import try_double, try_integer

_numbers = st.one_of(
    st.integers(min_value=-(10 ** 20), max_value=10 ** 20).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.floats(min_value=-1e6, max_value=1e6).map(lambda x: f"{x:.1f}"),
    st.floats(min_value=-1e20, max_value=1e20).map(lambda x: f"{x:e}"),
)
_texts = st.one_of(
    _numbers,
    _numbers.map(lambda s: f"  {s} "),
    st.sampled_from(["", "-", "n/a", "NaN", "Infinity", "-Infinity", "2.5", "-2.5", "1499.5", "-0.0"]),
    st.text(alphabet="0123456789.eE+- x", max_size=8),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_texts, min_size=50, max_size=200))
def test_casts_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", try_double("v").alias("d"), try_integer("v").alias("i")).collect()
    for r in got:
        want_d = brute.to_double(r.v)
        if want_d is None or r.d is None:
            assert want_d == r.d, r.v
        else:
            assert r.d == want_d or (math.isinf(want_d) and r.d == want_d), r.v
        assert r.i == brute.to_bigint(r.v) or (brute.to_bigint(r.v) is None and r.i is None), r.v
