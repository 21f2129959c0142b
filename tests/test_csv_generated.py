"""CSV output read back equals the input for generated text and numbers."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from frames import assert_same_rows
from landalloc.sources.csv_files import read_csv_back, write_csv

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\'\n\t;é€_-0.xNA')), max_size=12),
)
NUMBER = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
ID = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, ID, NUMBER), min_size=1, max_size=30))
def test_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "name string, id bigint, v double")
    path = write_csv(df, tempfile.mkdtemp(prefix="landalloc-csv-") + "/out", single_file=True)
    back = read_csv_back(spark, path, {f.name: f.dataType for f in df.schema.fields})
    assert_same_rows(back, df, rel=0, abs_tol=0)
