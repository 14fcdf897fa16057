"""Reading documents under a declared schema from JSON and Parquet."""

from __future__ import annotations

import pytest

from docnorm import mappings as M
from docnorm.plans import catalog
from docnorm.sources.documents import read_documents
from tests.conftest import data_dir


def test_json_round_trip_equals_parquet(spark, scratch):
    f = data_dir("sf0.01")
    docs = catalog.passages(spark, f)
    path = f"{scratch}/passages-json"
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    docs.write.mode("overwrite").option("timestampFormat", micros).json(path)
    back = read_documents(spark, path, M.PASSAGES_SCHEMA, fmt="json", timestampFormat=micros)
    assert back.schema == docs.schema
    assert docs.exceptAll(back).count() == 0 and back.exceptAll(docs).count() == 0


def test_json_wrong_type_fails_fast(spark, scratch):
    path = f"{scratch}/bad-json"
    # A document invented for this test whose amount is text instead of a number.
    spark.createDataFrame([('{"id": "x", "valor": "12,500", "_ts": 1}',)], "value STRING").write.text(path)
    with pytest.raises(Exception):
        read_documents(spark, path, M.PASSAGES_SCHEMA, fmt="json").collect()
