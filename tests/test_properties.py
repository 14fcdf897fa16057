"""Properties of normalization over randomly shaped documents (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docnorm.operators.normalize import normalize
from docnorm.plans.migration import expected_row_exprs
from docnorm.spec import Detail, Mapping

SCHEMA = (
    "id STRING, code STRING, auditoria STRUCT<who: STRING>, "
    "lines ARRAY<STRUCT<id: STRING, lineCode: STRING, auditoria: STRUCT<who: STRING>, "
    "taxes ARRAY<STRUCT<rate: INT>>>>, extra STRUCT<note: STRING>"
)

MAPPING = Mapping(
    table="Orders",
    audit=True,
    details=(
        Detail(
            field="lines",
            table="Lines",
            key="code",
            audit=True,
            details=(Detail(field="taxes", table="Taxes", key="LineCode"),),
        ),
        Detail(field="extra", table="Extra"),
    ),
)

maybe_text = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "ñ", ""]))
tax = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(-5, 5))))
line = st.one_of(
    st.none(),
    st.tuples(maybe_text, maybe_text, st.one_of(st.none(), st.tuples(maybe_text)), st.one_of(st.none(), st.lists(tax, max_size=3))),
)
doc = st.tuples(
    maybe_text, maybe_text, st.one_of(st.none(), st.tuples(maybe_text)),
    st.one_of(st.none(), st.lists(line, max_size=4)), st.one_of(st.none(), st.tuples(maybe_text)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(doc, min_size=0, max_size=12))
def test_row_counts_and_keys(spark, docs):
    df = spark.createDataFrame(docs, SCHEMA)
    tables = normalize(df, MAPPING)
    counts = {k: v.count() for k, v in tables.items()}
    lines = sum(len(d[3]) for d in docs if d[3])
    taxes = sum(len(ln[3]) for d in docs if d[3] for ln in d[3] if ln and ln[3])
    assert counts == {
        "Orders": len(docs), "auditoria_Orders": len(docs), "Lines": lines, "auditoria_Lines": lines,
        "Taxes": taxes, "Extra": len(docs),
    }
    exprs = expected_row_exprs(MAPPING, df.schema)
    sums = df.agg(*[F.coalesce(F.sum(e), F.lit(0)).alias(n) for n, e in exprs.items()]).first().asDict()
    assert sums == counts
    parent_codes = {d[1] for d in docs}
    assert {r.Code for r in tables["Lines"].collect()} <= parent_codes
