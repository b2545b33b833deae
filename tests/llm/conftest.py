import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import create_df


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, DOCUMENT_SCHEMA, [])
