import hashlib
import random
import re

from firmlake.llm.decontamination import benchmark_overlap, without_contaminated

from .corpus import odd_documents, words


def cut(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, held = cut(text), set(), []
        for item_id, item in items:
            w = cut(item)
            n = min(13, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            at = [i for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows] if n else []
            if at:
                held.append(item_id)
                hit.update(k for i in at for k in range(i, i + n))
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(held), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=repr)


def test_overlap_equals_searching_every_window(spark):
    rng = random.Random(5)
    items = [(str(k), words(rng, n)) for k, n in enumerate([1, 2, 3, 5, 12, 13, 14, 30, 60])] + [("none", ""), ("null", None)]
    docs = []
    for k in range(120):
        item = cut(items[k % 9][1])
        start = rng.randint(0, max(0, len(item) - 13))
        part = " ".join(item[start : start + rng.randint(10, 40)]).upper()
        docs.append((k, f"{words(rng, rng.randint(0, 90))}, {part}! {words(rng, rng.randint(0, 60))}"))
    result = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((tuple(r) for r in result.collect()), key=repr) == brute_force(docs, items)


def test_odd_rows_and_stage(spark):
    docs = odd_documents(spark)
    items = [("a", "one two"), ("b", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], items)
    assert sorted((tuple(r) for r in benchmark_overlap(docs, benchmark).collect()), key=repr) == expected
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - 1
    assert without_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0


def test_documents_without_ids_are_judged_one_by_one(spark):
    rng = random.Random(12)
    item = words(rng, 20)
    rows = [(None, item), (None, words(rng, 40)), (None, words(rng, 40)), (None, None), (1, item), (2, words(rng, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_contaminated(docs, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([*rows[1:4], rows[5]], key=repr)


def test_an_item_of_100000_words(spark):
    rng = random.Random(13)
    item = words(rng, 100_000)
    part = " ".join(item.split()[70_000:70_020])
    docs = spark.createDataFrame([(1, f"{words(rng, 30)} {part}"), (2, words(rng, 30))], "doc_id long, text string")
    found = benchmark_overlap(docs, spark.createDataFrame([("long", item)], "item_id string, text string"))
    assert sorted((r.doc_id, r.contaminated, r.n_hit >= 20) for r in found.collect()) == [(1, True, True), (2, False, False)]
