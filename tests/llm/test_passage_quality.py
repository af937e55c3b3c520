"""Learning from document labels, judged on held-out documents."""

import random

from loanlens.llm import passage_quality as Q


def text(rng, good):
    prose = lambda n: " ".join(rng.choice(("river", "stone", "garden", "letter", "and", "the")) for _ in range(n)) + ". "
    noise = "".join(rng.choice("#$%&*<>|0123456789") for _ in range(1200))
    return prose(300) + ("" if good else noise) + prose(300)


def test_one_bad_passage_decides(spark, docs):
    rng = random.Random(1)
    train = docs([text(rng, i % 2 == 1) for i in range(120)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (500, 0), (3, None)], "doc_id long, label int")
    model = Q.train(train, labels)
    held_out = Q.with_quality(docs([text(rng, i % 2 == 1) for i in range(40)]), model).collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held_out) >= 38


def test_odd_texts_and_missing_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    rows = Q.with_quality(docs([None, "", "é" * 5000, "x"]), Q.train(docs(["a"]), none)).collect()
    assert [r["score"] for r in rows] == [0.5] * 4
    assert Q.with_quality(docs([]), Q.train(docs([]), none)).count() == 0


def test_the_deciding_passage_may_be_anywhere(spark, docs):
    """Training sees all of about a hundred passages, of which one differs."""
    rng = random.Random(3)
    prose = " ".join(rng.choice(("river", "stone", "garden", "letter", "and", "the")) for _ in range(20_000))
    noise = "".join(rng.choice("#$%&*<>|0123456789") for _ in range(2048))

    def long_text(good):
        at = rng.randrange(len(prose))
        return prose if good else prose[:at] + noise + prose[at:]

    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, label int")
    model = Q.train(docs([long_text(i % 2) for i in range(80)]), labels)
    held_out = Q.with_quality(docs([long_text(i % 2) for i in range(20)]), model).collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held_out) >= 18
    assert Q.train(docs(["a", "b"]), labels, most_passages=0).score(Q.encode_passages("a")) == 0.5
