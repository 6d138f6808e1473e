import pytest

from tests.llm.corpus import run_corpus_sql
from tests.support import rows
from tidepeg.llm import queries


@pytest.mark.parametrize(
    "name", [name[:-4].lower() for name in vars(queries) if name.endswith("_SQL")]
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    actual_df = getattr(queries, name)(spark, sample_tables)
    expected_df = spark.createDataFrame(
        run_corpus_sql(sample_tables, getattr(queries, f"{name.upper()}_SQL"))
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df)
