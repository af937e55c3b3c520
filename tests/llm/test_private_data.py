"""Strict spans against Python's patterns; all data below is made up for the tests."""

import re

from pyspark.sql import functions as F

from loanlens.llm import private_data as P

TEXTS = [
    "mail ann.lee+x@example.org, or bob@host (no dot) or a@b.c@d.e", "at 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-9999 now, +12 3, or +49 30 1234567 +49 30 7654321",
    "🙂 é ann@example.org 🙂 192.168.001.001", "", None, "no data", "9" * 500, "+" * 50 + "1-" * 200, "@" * 100, "a" * 5000 + "@",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, right) in enumerate(rules) for m in re.finditer(pattern, text or "") if right(m[0])]


def test_strict_spans_equal_the_patterns(docs):
    rows = P.find_private_data(docs(TEXTS), P.CandidateModel()).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert [tuple(s) for s in r["base"]] == expected(r["text"])
        assert sorted(map(tuple, r["private"])) == sorted(expected(r["text"]))


def test_trees_add_candidates_and_keep_strict_spans(docs):
    # One tree: a candidate with over 6.5 digits is private.
    model = P.CandidateModel([(1.0, (P.FEATURES.index("digits"), 6.5, -5.0, 5.0))], (0.9,) * len(P.KINDS))
    found = P.find_private_data(docs(["tel 555 010 9999, ann@example.org", None]), model)
    rows = {r["doc_id"]: r for r in found.withColumn("clean", P.redact("text", "private")).collect()}
    assert (3, 4, 16) in [tuple(s) for s in rows[0]["private"]]
    assert rows[0]["clean"] == "tel [phone], [email]"
    assert rows[1]["private"] == []


def test_training_learns_what_strict_spans_look_like(docs):
    texts = [f"call +1 555 {i:03d} {i * 7 % 10000:04d} or id {i * 977 % 10000000:07d}x" for i in range(400)]
    model = P.train(docs(texts), trees=2)
    assert model.trees and len(model.thresholds) == len(P.KINDS)
    assert P.find_private_data(docs(texts), model).filter(F.size("private") < F.size("base")).count() == 0
    assert P.train(docs(["nothing here", None])) == P.CandidateModel()


def test_items_without_their_marks_are_found(docs):
    # Invented numbers and addresses; every third text leaves out the marks that strict patterns need.
    texts = []
    for i in range(240):
        phone, code = f"1 (555) {i * 37 % 1000:03d}-{i * 7919 % 10000:04d}", f"f{i * 7919 % 10**8:08d}a"
        texts.append(f"ask {phone} or joe{i} (at) example (dot) org. Then {code}" if i % 3 == 0 else f"ask +{phone} or joe{i}@example.org then {code}")
    model = P.train(docs(texts))
    for r in P.find_private_data(docs(texts), model).withColumn("clean", P.redact("text", "private")).collect():
        assert r["clean"].replace("+", "").startswith("ask [phone] or [email]") and r["clean"].endswith(texts[r["doc_id"]][-10:])


def test_all_candidates_are_learnt_from(docs, monkeypatch):
    # Invented numbers and codes, 24,000 of each.
    texts = [" ".join(f"+1 555 {i % 1000:03d} {j:04d} x{i * 100 + j:08d}y" for j in range(10)) for i in range(2400)]
    learnt, fit = [], P.GBTClassifier.fit

    def watched(self, rows):
        learnt.append(rows.agg(F.sum("count")).first()[0])
        return fit(self, rows)

    monkeypatch.setattr(P.GBTClassifier, "fit", watched)
    model = P.train(docs(texts), trees=1)
    assert 35_000 < learnt[0] < 37_000  # three quarters of 48,000
    assert model.thresholds[P.KINDS.index("phone")] <= 1
