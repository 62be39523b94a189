import numpy as np

from aerosent.operators.themes import comment_vectors, group_by_theme


def test_few_repeated_and_unknown_texts(spark):
    vectors = spark.createDataFrame([("late", [0.0, 0.0]), ("rude", [1.0, 1.0])], "word string, vector array<float>")
    comments = spark.createDataFrame(
        [(1, "A", "late", "negative"), (2, None, "late", "negative"), (3, "A", "rude!", "negative"), (4, "A", "zzz", "negative"),
         (5, "A", None, "negative"), (6, "A", "rude", "positive"), (7, "B", "late", None)],
        "id long, airline string, text string, sentiment string")
    rows = comment_vectors(comments, vectors)  # a mean of zeros is a vector like any other
    members, examples = group_by_theme(rows)
    assert sorted(members.collect()) == [(1, "A", 1), (2, None, 1), (3, "A", 2)]
    assert sorted(examples.collect()) == [(1, 1, "late", 2), (2, 1, "rude!", 1)]
    members, examples = group_by_theme(rows.limit(0))
    assert members.collect() == examples.collect() == []
