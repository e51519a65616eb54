import random
import re
import time

import numpy as np

from firmlake.llm.personal_data import KINDS, candidate_spans, labeler_posteriors, passes_luhn, personal_data, strict_spans

from .corpus import odd_documents


def plain_search(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_strict_spans_equal_plain_search():
    rng = random.Random(11)
    # Made-up pieces that join into near misses; none is anybody's data.
    pieces = ["a", "@", ".", "1", "25", "255", "-", " ", "+", "(", ")", "é", "@b.c", "4111111111111111", "1.2.3.4", "+1 555 123 4567", "_", "²", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert strict_spans(text) == plain_search(text), text


def test_reliable_labelers_outweigh_a_random_one():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.4
    vote = lambda right: np.where(rng.random(len(truth)) < right, truth, ~truth) * 2 - 1
    votes, counts = np.unique(np.column_stack([vote(0.95), vote(0.9), vote(0.5)]), axis=0, return_counts=True)
    chance = labeler_posteriors(votes, counts.astype(float))
    assert all((p > 0.5) == (v[0] > 0) for v, p in zip(votes, chance) if v[0] == v[1])


def test_secrets_are_added_and_odd_rows_pass(spark):
    rng = random.Random(12)
    # Made-up credentials, random for each row.
    secrets = [(100 + k, f'then token = "{rng.getrandbits(160):040x}" and 192.0.2.7 more', *"enabc") for k in range(40)]
    docs = odd_documents(spark)
    rows = {r.doc_id: r for r in personal_data(docs.union(spark.createDataFrame(secrets, docs.schema))).collect()}
    assert all(rows[k].spans.startswith("secret:14:54,ip:60:69") and rows[k].n_ip == 1 for k in range(100, 140))
    for r in rows.values():
        kinds = [x.split(":")[0] for x in r.spans.split(",")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in KINDS[:4]]
    assert rows[3].spans == "" and rows[8].n_card == 0
    assert personal_data(docs.limit(0)).count() == 0


def test_decoys_are_rejected_whatever_their_share(spark):
    rng = random.Random(13)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card(right):
        while True:
            digits = rng.choice("49") + number(15)
            if passes_luhn(digits) == right:
                return digits

    # All made up: keys and phone numbers to find, and identifiers, paths and numbers with wrong check digits to leave.
    keys = [f'api key: "{rng.getrandbits(130):033x}"' for _ in range(60)]
    phones = [f"call 555-{number(3)}-{number(4)} now" for _ in range(60)]
    names = [f"see {rng.choice(['reports/annual/summary', 'a_rather_long_variable_name'])}_{number(4)} there" for _ in range(60)]
    for decoys in (30, 600):
        wrong = [f"order {card(False)} of" for _ in range(decoys)] + [f"isbn 978-{number(1)}-{number(4)}-{number(4)}-{number(1)}x" for _ in range(20)]
        texts = keys + phones + names + [t for t in wrong if not strict_spans(t)]
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        spans = {r.doc_id: r.spans for r in personal_data(rows).collect()}
        assert all(spans[k].startswith("secret:10:") for k in range(60))
        assert all(spans[k] == "number:5:17" for k in range(60, 120))
        assert not any(spans[k] for k in range(120, len(texts)))


def test_a_megabyte_of_phone_numbers_takes_seconds():
    text = "+44 20 7946 0958, 123456789012 and " * 30_000  # made-up numbers
    began = time.process_time()
    strict = strict_spans(text)
    assert len(strict) == 30_000 and len(candidate_spans(text, strict)) == 30_000
    assert time.process_time() - began < 10
