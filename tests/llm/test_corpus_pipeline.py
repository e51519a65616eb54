"""The pipeline's stages on a small made-up corpus."""

import random

import corpus_pipeline

from .corpus import words


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(19)
    item = words(rng, 20)
    good = [words(rng, 80) for _ in range(60)]
    rows = [(k, text, "en", "ab"[k % 2]) for k, text in enumerate(good)]
    rows += [(100, good[3], "en", "a"), (101, good[4] + " more", "en", "b")]  # copies, exact and near
    rows += [(102, f"{words(rng, 30)} {item}", "en", "a"), (103, "too short", "en", "a"), (104, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = docs
    gone = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, left, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        gone.append({r.doc_id for r in left.collect()} - {r.doc_id for r in kept.collect()})
        left = kept
    assert gone == [{103, 104}, {100, 101}, {102}]

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(range(60))
    assert len(found) > 40 and all(r.n_tokens > 80 for r in found)
