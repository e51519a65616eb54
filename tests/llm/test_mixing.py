import random

from pyspark.sql import functions as F

from firmlake.llm.mixing import mixed_documents, sampled_copies, source_targets

from .corpus import odd_documents


def fair_shares(sizes):
    """Share by weight again and again until no source is over three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            target |= {s: left * weight[s] / total for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_targets_equal_sharing_in_rounds(spark):
    rng = random.Random(1)
    for n in (1, 2, 7, 25):
        sizes = {f"s{k}": rng.choice([0, 1, 10, 500, 100_000]) for k in range(n)} | {None: 40}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = fair_shares(sizes)
        assert len(rows) == len(sizes)
        assert all(abs(r.target - expected[r.source]) < 1e-6 * (1 + expected[r.source]) for r in rows)


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randint(1, 300), rng.choice("aaaaabc")) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = sampled_copies(docs).select("doc_id", "source", "mix.*")
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) < 300
        assert r.most <= 3
    assert sorted(mixed.collect()) == sorted(sampled_copies(docs.repartition(7)).select("doc_id", "source", "mix.*").collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    sampled = sampled_copies(docs, "how")
    assert sampled.columns == [*docs.columns, "how"]
    assert sampled.count() == docs.count()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sampled.agg(F.sum("how.copies")).first()[0]
    assert mixed_documents(docs.limit(0)).count() == 0
