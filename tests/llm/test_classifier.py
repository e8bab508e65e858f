"""Boosted trees and the document statistics that they read."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crmlake.llm import boosting, classifier
from tests.llm.rows import documents, prose


def walk(trees: boosting.Trees, row: np.ndarray) -> float:
    total = trees.base
    for at in trees.roots.tolist():
        while trees.below[at] != at:
            at = trees.below[at] + int(row[trees.feature[at]] > trees.threshold[at])
        total += trees.value[at]
    return total


def test_flat_arrays_give_what_each_tree_gives_and_learn_interactions():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(3000, 4))
    rows[:, 3] = 1.0
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = boosting.fit(rows[:2000], labels[:2000])
    assert np.allclose(trees.margins(rows[2000:2100]), [walk(trees, r) for r in rows[2000:2100]])
    assert ((trees.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_without_rows_or_with_one_label():
    assert boosting.fit(np.zeros((0, 2)), np.zeros(0)).probabilities(np.zeros((3, 2))).tolist() == [0.5] * 3
    assert boosting.fit(np.zeros((9, 2)), np.ones(9)).probabilities(np.zeros((1, 2)))[0] > 0.8


def test_statistics_equal_plain_counts():
    texts = ["one two two\none two two\n\nEND!", None, "", "a b c d e f a b c d e f", "É 1."]
    [rows] = classifier.statistics(pa.array(texts))
    found = {name: rows[:, i] for i, name in enumerate(classifier.STATISTICS)}
    assert np.allclose(found["different_words"], [3 / 7, 0, 0, 0.5, 1])
    assert np.allclose(found["repeated_lines"], [1 / 3, 0, 0, 0, 0])
    assert np.allclose(found["doubled_words"], [2 / 7, 0, 0, 0, 0])
    assert np.allclose(found["repeated_windows"], [0, 0, 0, 2 / 8, 0])
    assert np.allclose(found["capitals"][0], 3 / len(texts[0])) and np.allclose(found["beyond_ascii"][4], 2 / 5)


def test_held_out_documents_are_told_apart(spark):
    # Texts are made up: good ones are prose, bad ones repeat a line or shout.
    bad = [lambda i: f"buy {i} now\n" * 30, lambda i: prose(i).upper() + "!!!", lambda i: prose(i).replace(" ", " ### ")]
    texts = [prose(i) if i % 4 else bad[i % 3](i) for i in range(900)] + ["", None, "x" * 300_000]
    docs = documents(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(900)] + [(5, None), (None, 1)], "doc_id long, quality int")
    labels = labels.withColumn("quality", F.when(classifier.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    scored = classifier.score(docs, classifier.learn(docs, labels)).withColumn("held", classifier.held_out(F.col("doc_id")))
    rows = scored.collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.doc_id < 900]
    assert len(held) > 200 and np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.97
    assert classifier.score(docs.limit(0), classifier.learn(docs.limit(0), labels)).count() == 0
