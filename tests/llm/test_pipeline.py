"""All stages in a row over a small corpus."""

import corpus_pipeline
from pyspark.sql import functions as F

from dailymart.llm import byte_bpe
from dailymart.sources.tables import read_table


def test_stages_keep_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").cache()
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.columns == [*docs.columns, "ids", "ends"]
    kept = encoded.count()
    assert 0.5 * docs.count() < kept < docs.count() and encoded.select("doc_id").distinct().count() == kept
    assert byte_bpe.decode(encoded).join(encoded.select("doc_id", F.col("text").alias("same")), "doc_id").where("text = same").count() == kept
    toxic = read_table(spark, sf001, "labels").where("toxic = 1")
    assert encoded.join(toxic, "doc_id", "left_semi").count() <= 0.1 * toxic.count()


def test_stages_take_odd_tables(spark, odd):
    docs = read_table(spark, odd, "documents").withColumn("Hits", F.lit(1)).withColumn("severity", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() > 0, name
