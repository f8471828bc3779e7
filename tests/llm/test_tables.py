from collections import Counter

from pyspark.sql import functions as F

from tillbank.llm.tables import sample_per_label


def test_sample_holds_the_ids_with_the_smallest_hashes(spark):
    """One common label and one rare one; the ids are made up."""
    rows = spark.range(60_000).select(F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("label"), F.col("id").alias("doc_id"))
    got = sample_per_label(rows, "label", 700).collect()
    assert Counter(r.label for r in got) == {"common": 700, "rare": 600}
    hashed = sorted(rows.where("label = 'common'").select(F.xxhash64("doc_id"), "doc_id").collect())
    assert {r.doc_id for r in got if r.label == "common"} == {i for _, i in hashed[:700]}
    assert sample_per_label(rows.limit(0), "label", 5).count() == 0
