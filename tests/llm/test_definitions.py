"""Compare the reports that can be expressed in SQL against their reference queries in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import edge_case_rows, as_multiset, sample_rows
from txnrisk.definitions import sql_definition
from txnrisk.llm import queries


@pytest.mark.parametrize(
    "report", [queries.repeated_passages, queries.near_duplicate_components]
)
def test_report_matches_duckdb_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path, report
):
    texts = [text for _, text in sample_rows(sample_dir) + edge_case_rows()]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(
            sql_definition(report)
        )
        result_df = report(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert as_multiset(result_df.collect()) == as_multiset(expected.fetchall())
