import random
import re
from collections import Counter

import numpy as np

from firmlake.llm import quality_rules
from firmlake.llm.quality_rules import judged_documents, kept_documents

from .corpus import odd_documents, words


def counted(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    covered = {k for i, x in enumerate(windows) if often[x] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python_on_odd_rows(spark):
    docs = odd_documents(spark)
    result = judged_documents(docs).collect()
    expected = sorted((r.doc_id or 0, *counted(r.text)) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in result) == expected
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in result)
    kept = kept_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in result)
    assert judged_documents(docs.limit(0)).count() == 0


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(6)
    rows = [(k, words(rng, rng.randint(30, 300)), "en", "a") for k in range(600)]
    rows += [(1000 + k, " ".join(w + "***" for w in words(rng, 100).split()), "en", "a") for k in range(60)]
    rows += [(2000 + k, words(rng, 100).upper(), "en", "b") for k in range(30)]
    kept = {r.doc_id: r.kept for r in judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[k] for k in range(600))
    assert not any(kept[1000 + k] for k in range(60))
    assert sum(kept[2000 + k] for k in range(30)) in (0, 30)


def test_junk_in_a_small_group_goes(spark):
    rng = random.Random(16)
    rows = [(k, words(rng, rng.randint(30, 300)), "en", "a") for k in range(300)]
    rows += [(1000 + k, words(rng, rng.randint(30, 300)), "en", "b") for k in range(26)]
    rows += [(2000 + k, " ".join(w + "***" for w in words(rng, 100).split()), "en", "b") for k in range(4)]
    rows += [(3000 + k, words(rng, 200).replace(" ", "") + " 漢字" * 12, "zh", "c") for k in range(3)]
    kept = {r.doc_id: r.kept for r in judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(kept[2000 + k] for k in range(4))
    assert all(kept[k] for k in range(300)) and all(kept[1000 + k] for k in range(26))


def _core(points):
    """Concentration steps in numpy, from the same two starts."""
    width = (np.quantile(points, 0.75, axis=0) - np.quantile(points, 0.25, axis=0)) / 1.349
    least = np.diag(np.square(quality_rules.LEAST_SPREAD))
    found = []
    for centre, spread in ((np.median(points, axis=0), np.diag(width**2)), (points.mean(axis=0), np.cov(points.T, bias=True))):
        for _ in range(quality_rules.STEPS):
            away = points - centre
            far = np.einsum("ij,ij->i", away @ np.linalg.inv(spread + least), away)
            core = points[far <= np.sort(far)[int(np.ceil(quality_rules.CORE * len(points))) - 1]]
            centre, spread = core.mean(axis=0), np.cov(core.T, bias=True) * quality_rules.CORE_FACTOR
        found.append((np.linalg.det(spread + least), centre, spread))
    return min(found, key=lambda x: x[0])[1:]


def test_estimates_equal_plain_numpy(spark):
    """Two sources of one language; the wider estimates come in by the share that sizes give."""
    rng = np.random.default_rng(2)
    groups = {"a": rng.normal(size=(400, 5)), "b": rng.normal(size=(100, 5)) * 0.7 + 0.5}
    rows = [("en", source, *map(float, x)) for source, points in groups.items() for x in points]
    frame = spark.createDataFrame(rows, "lang string, source string, x0 double, x1 double, x2 double, x3 double, x4 double")
    got = {("b" if '"b"' in r.cell else "a"): r for r in quality_rules.group_estimates(frame).collect()}
    centre, spread = _core(np.concatenate(list(groups.values())))  # the language and all documents alike
    for source, points in groups.items():
        own_centre, own_spread = _core(points)
        w = quality_rules.EVEN_GROUP / (quality_rules.EVEN_GROUP + len(points))
        mixed = (1 - w) * own_spread + w * spread + w * (1 - w) * np.outer(own_centre - centre, own_centre - centre)
        assert np.allclose([got[source][f"m{i}"] for i in range(5)], (1 - w) * own_centre + w * centre, atol=0.02)
        assert np.allclose([got[source][f"c{i}{i}"] for i in range(5)], np.diag(mixed), rtol=0.06)
