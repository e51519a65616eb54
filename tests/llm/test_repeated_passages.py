import random

import numpy as np

from firmlake.llm.repeated_passages import cut_places, repeated_passages

from .corpus import odd_documents, words


def test_shared_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    rows = []
    for k in range(60):
        shared = words(rng, 55)
        rows += [(2 * k + j, f"{words(rng, rng.randint(0, 200))} {shared} {words(rng, rng.randint(0, 90))}") for j in (0, 1)]
    rows += [(1000 + k, words(rng, 300)) for k in range(60)]
    texts = dict(rows)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(120))
    for r in found:
        for p in r.passages:
            assert texts[r.doc_id][p.start : p.end] in texts[r.doc_id ^ 1]


def test_no_passage_of_51_short_words_is_missed(spark):
    rng = random.Random(11)
    short = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    rows = []
    for k in range(3000):
        shared = short(51)
        rows += [(2 * k + j, f"{short(rng.randint(1, 40))} {shared} {short(rng.randint(1, 40))}") for j in (0, 1)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(6000))


def test_an_insertion_moves_only_chunks_near_by():
    rng = random.Random(9)
    text = words(rng, 400).encode()
    places = cut_places(np.frombuffer(text, np.uint8))
    moved = cut_places(np.frombuffer(b"seven b" + text, np.uint8)) - 7
    assert set(places[places > 100]) == set(moved[moved > 100])


def test_odd_rows(spark):
    found = repeated_passages(odd_documents(spark)).collect()
    assert sorted(r.doc_id for r in found) == [1, 2]
    assert repeated_passages(odd_documents(spark).limit(0)).count() == 0
