import numpy as np
from pyspark.sql.functions import lit, xxhash64

from spokehouse.llm.bounded import BloomFilter, sample_labelled_docs, most_frequent
from tests.builders import values
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def test_most_frequent_respects_limit_with_ties(spark):
    counts = spark.createDataFrame([(n,) for n in [900, 50, 50, 50, 1]], "n long")
    actual = [values(most_frequent(counts, limit), "n") for limit in (0, 3, 4, 9)]
    assert actual == [[], [900], [50, 50, 50, 900], [1, 50, 50, 50, 900]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(10_000), xxhash64("id"))
    matched_ids = (
        bloom_filter.screen(spark.range(110_000), xxhash64("id"))
        .toArrow()["id"]
        .to_numpy()
    )
    assert np.sum(matched_ids < 10_000) == 10_000 and len(matched_ids) < 10_020


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [(n, "text") for n in range(500)])
    labels = docs.select("doc_id", lit(1).alias("good"))
    sampled_ids = [
        set(
            collect_by_doc_id(
                sample_labelled_docs(docs, labels.repartition(n), "good", 40)
            )
        )
        for n in (1, 5)
    ]
    assert len(sampled_ids[0]) == 40 and sampled_ids[0] == sampled_ids[1]
