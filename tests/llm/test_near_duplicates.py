import random
import re

from firmlake.llm import near_duplicates
from firmlake.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

from .corpus import odd_documents, words


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def brute_force(rows):
    """(doc_id, set size, smallest doc_id reachable) by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def edited(rng, text, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = words(rng, 1)
    return " ".join(parts)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=repr)


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(30):
        base = words(rng, 80)
        rows += [(len(rows) + k, edited(rng, base, rng.randint(0, 4))) for k in range(4)]
    assert found(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_a_large_group_of_unequal_copies_is_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 8)
    rng = random.Random(4)
    base = words(rng, 120)
    rows = [(k, edited(rng, base, rng.randint(0, 7))) for k in range(150)]
    assert found(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_texts_that_share_a_template_are_grouped_alike_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 8)
    rng = random.Random(5)
    template = words(rng, 154)
    # Own parts of 12 to 40 words put pairs on both sides of 75%, and some texts share a second part.
    seconds = [words(rng, 30) for _ in range(12)]
    rows = [(k, f"{template} {words(rng, rng.randint(12, 40))}") for k in range(120)]
    rows += [(200 + k, f"{template} {seconds[k % 12]} {words(rng, rng.randint(18, 30))}") for k in range(60)]
    assert found(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert found(near_duplicate_groups(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]


def test_no_documents(spark):
    assert near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0
