import random
import zlib

import pyarrow as pa

from firmlake.llm import quality_classifier, queries
from firmlake.llm.quality_classifier import scored, train

from .corpus import odd_documents, words


def made_up(rng, label):
    text = words(rng, rng.randint(20, 120))
    return text if label else rng.choice([text.upper(), " | ".join(text.split()), "spam " * 40])


def test_held_out_accuracy(spark):
    rng = random.Random(10)
    rows = [(k, made_up(rng, k % 3 > 0), int(k % 3 > 0)) for k in range(900)]
    examples = spark.createDataFrame(rows[:600], "doc_id long, text string, label int")
    model = train(examples.select("doc_id", "text"), examples.select("doc_id", "label"))
    margins = model.margins(pa.array([t for _, t, _ in rows[600:]]))
    right = sum((m >= 0) == bool(label) for m, (_, _, label) in zip(margins, rows[600:]))
    assert right >= 0.98 * 300

    scores = scored(odd_documents(spark), model).collect()
    assert len(scores) == 12
    assert all(0 <= r.score <= 1 for r in scores)
    assert scored(odd_documents(spark).limit(0), model).count() == 0


def test_without_examples_of_both_classes_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d e")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, 1)], [(1, 0), (2, None)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert set(model.margins(pa.array(["a b", None, "c"])).tolist()) == {0.0}


def test_examples_stay_within_their_bound(spark, monkeypatch):
    """One text in a third of the rows, and one id in many rows, don't add to the sample."""
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_CLASS", 40)
    seen = []
    monkeypatch.setattr(quality_classifier, "fit_linear", lambda sets, labels, ratios: seen.append(labels.tolist()))
    rng = random.Random(4)
    rows = [(k, "the same words in every third row" if k % 3 == 0 else made_up(rng, k % 2)) for k in range(600)] + [(1, "more rows of one id")] * 300
    labels = [(k, k % 2) for k in range(600)] * 2
    train(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label int"))
    assert sorted(seen[0]) == [0] * 40 + [1] * 40


def test_held_out_documents_are_never_learned_from(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [(k, made_up(rng, k % 2)) for k in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    learned = []
    train_on = quality_classifier.train
    monkeypatch.setattr(quality_classifier, "train", lambda docs, labels: learned.extend(r.doc_id for r in labels.collect()) or train_on(docs, labels))
    scores = queries.quality_scores(spark, str(tmp_path)).collect()
    held_out = {k for k in range(300) if zlib.crc32(str(k).encode()) % 3 == 1}
    assert {r.doc_id for r in scores if r.held_out} == held_out
    assert set(learned) == set(range(300)) - held_out
    assert sum(r.predicted == r.doc_id % 2 for r in scores if r.held_out) >= 0.95 * len(held_out)
