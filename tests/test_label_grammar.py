"""Label decoding agrees with a plain-Python reading of the grammar on generated labels."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landalloc.functions.labels import decode

TOKENS = st.sampled_from(["Corn", "Root", "Tuber", "tuber", "grass", "tree", "IRR", "RFD", "IRRavan", "hi", "lo", ""])


def python_decode(label):
    if label is None:
        return None
    t = label.split("_")
    if len(t) < 2:
        return None
    compound = t[1] in ("Tuber", "grass", "tree")
    if compound and len(t) < 3:
        return None
    base = "_".join(t[:2]) if compound else t[0]
    basin = t[2] if compound else t[1]
    use = "_IRR" if "IRR" in t else "_RFD" if "RFD" in t else ""
    return base, basin, use, base + use


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(TOKENS, min_size=1, max_size=6).map("_".join), min_size=1, max_size=40))
def test_decode_matches_python(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    d = decode(F.col("label"))
    got = df.select("label", d.base_class, d.basin, d.use_suffix, d.landclass, d.decodable).collect()
    for row in got:
        expected = python_decode(row[0])
        if expected is None:
            assert row[5] is False and row[4] is None, row
        else:
            assert tuple(row[1:5]) == expected, row
