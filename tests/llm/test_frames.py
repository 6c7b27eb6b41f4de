from pyspark.sql import functions as F

from runshift.llm.frames import SMALL_BATCH_BYTES, map_batches, use_small_batches


def test_small_batches_limit_batch_bytes_and_preserve_row_count(spark):
    text_length = 10_000
    num_rows = 3 * SMALL_BATCH_BYTES // 10_000
    texts_df = spark.range(num_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length).alias("text")
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ([[batch.num_rows]] for batch in batches), "rows long"
    )
    with use_small_batches(spark):
        batch_sizes = [row.rows for row in sizes_df.collect()]
    assert (
        sum(batch_sizes) == num_rows
        and (max(batch_sizes) - 1) * text_length <= SMALL_BATCH_BYTES
    )
