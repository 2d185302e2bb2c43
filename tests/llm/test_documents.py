import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.llm.documents import without, without_few
from forecourt.runtime import create_small_df


@pytest.mark.parametrize("remove", [without, without_few])
@pytest.mark.parametrize("unwanted", [[], [3, 3, 7, 99, None]])
def test_removal_matches_int_and_long_ids_and_preserves_schema(spark, remove, unwanted):
    docs_df = spark.range(10).selectExpr(
        "int(id) AS doc_id", "'a' AS row", "'b' AS _place"
    )
    remaining_df = remove(docs_df, create_small_df(spark, zip(unwanted), "doc_id long"))
    assert remaining_df.dtypes == docs_df.dtypes
    assert sorted(remaining_df.collect()) == [
        (doc_id, "a", "b") for doc_id in range(10) if doc_id not in unwanted
    ]


def test_without_few_preserves_partitioning(spark, no_broadcast):
    docs_df = spark.range(0, 400, numPartitions=4).toDF("doc_id")
    remaining_df = without_few(docs_df, spark.range(0, 400, 50).toDF("doc_id"))
    doc_partitions = remaining_df.select("doc_id", spark_partition_id()).collect()
    assert doc_partitions == [
        (doc_id, doc_id // 100) for doc_id in range(400) if doc_id % 50
    ]
