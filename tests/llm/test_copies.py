"""Near copies, components and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crmlake.llm import near_copies, repeats
from crmlake.operators.components import components
from crmlake.llm.suffixes import suffix_array
from tests.llm.rows import documents, prose


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for n in range(80):
        text = rng.integers(0, 1 + n % 5, n).astype(np.uint8)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: bytes(text[i:]))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.a: r.b for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_dart_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    one, other = rng.uniform(0.2, 4, 300), rng.uniform(0.2, 4, 300)
    rows = near_copies.signatures(2, np.repeat([0, 1], 300), np.tile(elements, 2), np.concatenate([one, other]))
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((rows[0] == rows[1]).mean() - expected) < 0.15 and rows.all()


@pytest.fixture(scope="module")
def copied(spark):
    base = prose(1).split()
    near = [[*base[:k], "changed", *base[k + 1 :]] for k in (10, 50, 90)]
    line = " ".join(prose(2, 12).split())
    texts = [(5, " ".join(base)), (9, " ".join(base)), *((20 + i, " ".join(w)) for i, w in enumerate(near)), (30, prose(3)), (31, ""), (32, ""), (33, None), (34, "?!"), (35, "one two"),
             (36, "one two"), (36, "one two"), (None, " ".join(base)), (40, f"{prose(4)}\n" + f"{line}\n" * 40), (41, f"{prose(5)}\n" + f"{line}\n" * 40), (42, prose(6, 30_000))]
    return documents(spark, texts)


def test_near_copies_share_the_smallest_id(copied):
    found = [(r.doc_id, r.class_id) for r in near_copies.classes(copied).collect()]
    assert len(found) == copied.count()
    assert dict(found) == {5: 5, 9: 5, 20: 5, 21: 5, 22: 5, 30: 30, 31: 31, 32: 31, 33: 33, 34: 34, 35: 35, 36: 35, None: None, 40: 40, 41: 41, 42: 42}
    kept = near_copies.drop_near_copies(copied)
    assert kept.columns == copied.columns and {r.doc_id for r in kept.collect()} == {5, 30, 31, 33, 34, 35, None, 40, 41, 42}
    assert near_copies.classes(copied.limit(0)).count() == 0


def test_chains_of_near_copies_are_one_class(spark):
    words, texts = prose(9, 200).split(), []
    for step in range(12):  # each differs from the one before in five shingles, the ends in most
        words[step * 15] = f"new{step}"
        texts.append((step, " ".join(words)))
    sets = near_copies._sets(pa.array([t for _, t in texts]))
    assert near_copies.similarity(sets[0], sets[-1]) < 0.8 < near_copies.similarity(sets[0], sets[1])
    assert {r.class_id for r in near_copies.classes(documents(spark, texts)).collect()} == {0}


def expected_digests(texts):
    """The removal rule applied string by string."""
    first, result = {}, {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                covered[i : i + 50] = b"\1" * 50
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        result[doc_id] = (len(data), sum(covered), runs, hashlib.sha256(bytes(b for b, c in zip(data, covered) if not c)).hexdigest())
    return result


def test_repeated_passages_match_brute_force(spark):
    rng, passages = random.Random(2), [prose(i, 14) for i in range(6)]
    texts = [(i * 3, " ".join(x for _ in range(4) for x in (prose(100 + i, rng.randint(0, 9)), rng.choice(passages)[rng.randint(0, 20) :]))) for i in range(40)]
    texts += [(200, None), (201, ""), (202, "é" * 40), (203, "é" * 60), (204, passages[0][:49]), (205, passages[0][:50]), (206, "\0" * 70), (207, "\0" * 90), (1, "a" * 200)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.digest(documents(spark, texts)).collect()}
    assert found == expected_digests(texts)


def test_text_that_repeats_itself_matches_brute_force(spark):
    """One anchor then serves hundreds of strings in a row."""
    texts = [(i, prose(i, 5) + part * n + prose(50 + i, 5)) for i, (part, n) in enumerate(
        [("=", 270), ("=", 900), ("=", 280), ("ab ", 200), ("ab ", 85), ("b a", 150), ("long, long ago ", 40), ("long ago, long ", 90), ("=", 3000)])]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.digest(documents(spark, texts)).collect()}
    assert found == expected_digests(texts)


def test_a_passage_that_most_documents_hold_is_dealt_to_many_tasks(spark):
    passage = prose(1, 12)
    texts = [(i, f"{prose(10 + i % 1900, 9)} {passage} {prose(5000 + i % 1700, 9)}") for i in range(2000)]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.digest(docs).collect()}
    assert found == expected_digests(texts)
    undecided = repeats._find(docs.selectExpr("doc_id as id", "text"), 8).where("undecided is not null").collect()
    spans = np.concatenate([np.frombuffer(r.undecided, repeats.SPAN) for r in undecided])
    data = {i: t.encode() for i, t in texts}
    pieces = [data[d][a:b] for d, a, b in zip(*(spans[c].tolist() for c in ("doc", "start", "end")))]
    assert max(Counter(spans["anchor"].tolist()).values()) > repeats.COMMON
    sizes, whole = Counter(), Counter()
    for batch in repeats._shares(spans, pieces, 64):
        for row in batch.to_pylist():
            if row["kind"] == 0:
                sizes[row["part"]] += len(row["rows"])
            elif row["kind"] == 2:
                whole.update(np.frombuffer(row["rows"], repeats.SPAN)["anchor"].tolist())
    assert len(sizes) == 64 and max(sizes.values()) < 2 * sum(sizes.values()) / 64
    assert max(whole.values(), default=0) <= 2 * repeats.COMMON


def test_documents_without_rest_are_dropped(spark):
    passage, own = prose(1, 20), prose(2, 20)
    docs = documents(spark, [(1, passage), (2, passage), (3, f"{own} {passage}"), (4, None), (None, passage)])
    kept = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}
    assert set(kept) == {1, 3, 4, None} and kept[3].text.strip() == own and kept[3].n_chars == len(kept[3].text)
    assert repeats.drop_repeats(docs.limit(0)).count() == 0
