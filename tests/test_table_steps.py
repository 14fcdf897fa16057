"""Single migration steps over whole collections."""

from __future__ import annotations

from docnorm.plans import table_steps as S
from tests.conftest import data_dir
from tests.oracle_support import duck


def test_steps(spark):
    f = data_dir("sf0.01")
    con = duck(f)
    n_docs = con.execute("SELECT count(*) FROM passages").fetchall()[0][0]
    assert S.scan_documents(spark, f).count() == n_docs
    cap = S.capitalized_passages(spark, f)
    assert "PlacaOCR" in cap.columns and "_ts" in cap.columns
    rest = S.passages_without_details(spark, f)
    assert rest.count() == n_docs and "ajustes" not in rest.columns and "auditoria" not in rest.columns
    ren = S.renamed_denials(spark, f)
    assert "VersionLista" in ren.columns and "Version" not in ren.columns and "Nada" not in ren.columns
    ph = S.confirmations_with_placeholders(spark, f)
    assert dict(ph.dtypes)["FechaCreacion"] == "timestamp" and ph.where("CodigoOperador IS NOT NULL").count() == 0
    ts = {r.id: r for r in S.passage_creation_times(spark, f).collect()}
    for r in list(ts.values())[:50]:
        assert int(r.FechaCreacion.timestamp()) == r._ts
    assert dict(S.adjustment_amounts_as_double(spark, f).dtypes)["ValorAjuste"] == "double"
    desc = {r.table_name: r.rows for r in S.normalized_passage_tables(spark, f).collect()}
    assert desc["Pasos"] == n_docs and len(desc) == 8
    conf = {r.table_name: r.columns for r in S.conformed_passage_tables(spark, f).collect()}
    assert "FechaCreacion timestamp" in conf["Pasos"]
    written = {r.table_name: r.rows_written for r in S.write_passage_table_set(spark, f).collect()}
    assert written == desc


def test_steps_match_expected_sql(spark):
    from tests.oracle_support import compare

    for scale in ("sf0.01", "odd"):
        f = data_dir(scale)
        con = duck(f)
        compare(S.passage_creation_times(spark, f), con, S.PASSAGE_CREATION_TIMES_SQL, "epoch")
        compare(S.adjustment_amounts_as_double(spark, f), con, S.ADJUSTMENT_AMOUNTS_AS_DOUBLE_SQL, "cast")
        compare(S.write_passage_table_set(spark, f), con, S.WRITE_PASSAGE_TABLE_SET_SQL, "table set")
