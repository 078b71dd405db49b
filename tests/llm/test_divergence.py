"""The audit of sources against its reference SQL.  The odd texts are made up for the test."""

import os
from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.divergence import audit_sources

SQL = resources.files("shelfwise.llm").joinpath("sql/source_divergence.sql").read_text(encoding="utf-8")
SCHEMA = "doc_id bigint, text string, lang string, source string"


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents) if not isinstance(documents, str) else con.execute(f"CREATE VIEW documents AS FROM '{documents}'")
    return sorted(con.execute(SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_equals_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert sorted(tuple(r) for r in queries.source_divergence(spark, folder).collect()) == expected(f"{folder}/documents.parquet")


def test_odd_texts(spark):
    """Null columns, terms beyond ASCII, a source without terms, a language without common terms,
    and one term that many counts share."""
    texts = ["", None, "É 漢字🙂 a-b A'b", "...", "x" * 3000, "One two, TWO three\x00three three", "two\ntwo"]
    rows = [(i, texts[i % 7] if i % 11 else " ".join(["word"] * i), "en" if i % 5 else None, [None, "a", "b", "c", "d"][i % 13 % 5]) for i in range(900)]
    rows += [(1000 + i, "rare" * i, "xx", str(i % 3)) for i in range(5)] + [(2000, "...", "en", "silent")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("n", "term", "total", "share", "item", "value", "block")})
    found = sorted(tuple(r) for r in audit_sources(docs).collect())
    assert found == expected(docs.toPandas())
    assert {r[1] for r in found if r[0] == "xx"} == {"0", "1", "2"} and {r[4] for r in found if r[0] == "xx"} == {0}
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
