"""Spelling variants against comparisons of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from crmlake.llm import spelling
from tests.llm.rows import documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def expected(words: list[str], letters: int, ratio: int) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= 2}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] if x and n[x[0]] >= ratio * n[w] else None for w, x in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, words: list[str], letters: int, ratio: int) -> dict:
    rows = spelling.variants(spark.createDataFrame([(w,) for w in words], "word string"), letters, 2, ratio).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_crowded_words_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abç", k=rng.randint(1, 9))) for _ in range(1500)]
    words = [w for w in words for _ in range(rng.choice([1, 2, 3, 40]))]
    assert found(spark, words, 2, 3) == expected(words, 2, 3)


def test_every_edit_of_a_word_and_chains_of_forms(spark):
    base = "straßenbau🎉"
    edits = {base[:i] + x + base[j:] for i in range(len(base) + 1) for j in (i, i + 1) for x in ("", "s", "ß", "z")} - {base}
    words = [base] * 5000 + [w for w in edits for _ in range(2)] + ["strassenbau"] * 300 + ["strassenba"] * 20 + ["strassenb"] * 2 + ["q" * 5000] * 2 + ["q" * 5001] * 30
    result = found(spark, words, 7, 10)
    assert result == expected(words, 7, 10)
    assert result["strassenb"][1] == "strassenbau" and result["q" * 5000][0] == "q" * 5001


def test_words_of_documents(spark):
    docs = documents(spark, [(1, "Grüßen, GRÜßEN x-Abcdefgh2abcdefg École's"), (2, None), (3, "")])
    assert sorted(r.word for r in spelling.runs(docs, 5).collect()) == ["abcdefg", "abcdefgh", "grÜßen", "grüßen", "École"]
    assert spelling.variants(spelling.runs(docs)).count() == 0
    assert spelling.variants(docs.select(F.lit(None).cast("string").alias("word"))).count() == 0
