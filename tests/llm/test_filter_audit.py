"""The filter audit against its reference SQL and against filters run one after the other."""

import duckdb
import pytest

from playmart.llm import filter_audit


def _by_sql(folder):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return sorted(con.execute(filter_audit.AUDIT_SQL).fetchall())


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_audit_equals_its_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    assert sorted(tuple(r) for r in filter_audit.audited_documents(spark, folder).collect()) == _by_sql(folder)


def test_copies_and_odd_rows(spark, tmp_path):
    # Made-up texts: each fails a known set of filters.
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [plain, plain, plain + " #", "w " * 60, "LOUD", "", None, plain + " #", "é\x1cü " * 50]
    rows = [(i, t, None if i % 2 else "s") for i, t in enumerate(texts)] + [(None, plain, "s"), (None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 1), (4, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audited_documents(spark, str(tmp_path)).collect()}
    assert len(found) == 2 * 120 * 5
    own = [r["failed"] for r in spark.createDataFrame([(t or "",) for t in texts], "t string").select(filter_audit.text_failures(filter_audit.F.col("t")).alias("failed")).collect()]
    assert own == [0, 0, 8, 2, 5, 1, 1, 8, 2]
    assert sorted(r["doc_id"] for r in filter_audit.copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()) == [1, 6, 7]
    first = found["", "EDCBA", 1]
    assert (first["removed"], first["kept"], first["good_lost"], first["toxic_lost"]) == (2, 3, 1, 1)
    empty = filter_audit.audit(spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert empty.count() == 0
