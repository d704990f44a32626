import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rpad

from tillroll.llm.documents import BATCH_SETTING, repartition_for_arrow


@pytest.mark.parametrize(("own_setting", "megabytes"), [(None, 6), ("2000000", 2)])
def test_arrow_batch_size_uses_small_default_or_session_override(
    spark, own_setting, megabytes
):
    session = spark.newSession()
    if own_setting:
        session.conf.set(BATCH_SETTING, own_setting)
    num_partitions = session.sparkContext.defaultParallelism
    docs_df = session.range(200 * num_partitions, numPartitions=num_partitions).select(
        rpad("id", 50_000, "x").alias("text")
    )
    batch_sizes_df = repartition_for_arrow(docs_df).mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert round(batch_sizes_df.agg(F.max("size")).first()[0] / 1e6) == megabytes
