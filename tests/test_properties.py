"""Property checks: column functions against plain-Python statements of their rules,
run on many generated inputs in one Spark job each."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadfit.functions.numbers import pct
from roadfit.functions.text import STREET_STOPWORDS, street_key

WORDS = st.sampled_from(["N", "maple", "RD", "Rd.", "I-47", "the", "Old", "Mill", "S", "hwy", "47", "É", "", " "])
STREETS = st.one_of(st.none(), st.lists(WORDS, max_size=6).map(lambda ws: " ".join(ws)),
                    st.text(alphabet="aZ9 -./\t", max_size=12))


def key_rule(text: str | None) -> str | None:
    if text is None:
        return None
    words = re.sub(r"[^A-Z0-9]+", " ", text.upper()).split()
    return " ".join(w for w in words if w not in STREET_STOPWORDS)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STREETS, min_size=1, max_size=60))
def test_street_key_follows_its_rule(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(street_key("t")).collect()]
    assert got == [key_rule(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(0, 10 ** 12)), min_size=1, max_size=60))
def test_pct_is_exact_half_up(spark, pairs):
    got = [r[0] for r in spark.createDataFrame(pairs, "n long, d long").select(pct("n", "d")).collect()]
    want = [None if d == 0 else float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
            for n, d in pairs]
    assert got == want
