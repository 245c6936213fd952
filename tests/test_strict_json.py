"""The strict JSON check against Python's parser on generated documents,
with and without text after them."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_ingest_bruteforce import strict
from tickwise.functions import json as J

SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)), max_leaves=12)
TAILS = st.sampled_from(["", " ", "\n", " x", "}", "]", ", 1", ' {"a": 1}', "], [2", "} {", "NaN", ",", "\"\""])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(VALUES, TAILS), min_size=1, max_size=20))
def test_matches_python_strict_parser(spark, docs):
    texts = [json.dumps(v) + tail for v, tail in docs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.ok for r in J.strict_json(df, "text", "v").select("i", F.col("v").isNotNull().alias("ok")).collect()}
    assert got == {i: strict(t)[1] for i, t in enumerate(texts)}
