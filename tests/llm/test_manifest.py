"""Merkle manifests against trees that are hashed level by level in plain Python."""

from hashlib import sha256

import numpy as np

from crmlake.llm import manifest
from tests.llm.rows import documents


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over these nodes, and each one's siblings from the bottom up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    siblings[i] += [nodes[x] for x in run if x != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows: list) -> dict:
    trees, found = {}, {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        trees.setdefault(r.lang, []).append((r.doc_id, h(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: climb([leaf for _, leaf in trees[lang]]) for lang in langs}
    root, above = climb([own[lang][0] for lang in langs])
    for lang, over in zip(langs, above):
        for (doc_id, leaf), siblings in zip(trees[lang], own[lang][1]):
            found[doc_id] = (leaf, own[lang][0], root, h(*siblings, *over))
    return found


def test_proofs_equal_a_plain_tree(spark):
    langs = ["en"] * 1100 + ["de"] * 65 + [None] * 9 + [""] * 8 + ["fr"] + [f"x{i}" for i in range(7)]
    docs = documents(spark, [(7 * i - 50, [f"Text {i}", None, "", "ÄÖ 🎉\n"][i % 4], lang, ["web", None][i % 2]) for i, lang in enumerate(langs)])
    lost = docs.where("doc_id <> 20").replace("Text 8", "text 8", "text")
    found = {r.doc_id: r for r in manifest.verify(docs, lost).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in found.items()} == expected(docs.collect())
    assert {i for i, r in found.items() if not r.verified} == {20, 6}
    assert found[20].folded_root is None and found[6].folded_root != found[6].root


def test_one_document_is_its_own_root(spark):
    [row] = manifest.verify(documents(spark, [(1, "a")]), documents(spark, [(1, "a")])).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h()


def test_repeated_missing_and_no_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "x" * 300_000)])
    rows = manifest.verify(docs, docs).collect()
    assert len(rows) == 5 and len({r.root for r in rows}) == 1
    assert sorted((r.doc_id or 0, r.verified) for r in rows)[0] == (0, False) and sum(r.verified for r in rows) >= 2
    assert manifest.verify(docs.limit(0), docs).count() == 0


def test_every_node_has_its_own_place_and_halves_lie_together():
    for levels in range(1, 6):
        depths = [manifest.place(d, np.arange(8**d), levels) for d in range(levels)]
        assert sorted(np.concatenate(depths)) == list(range(sum(8**d for d in range(levels))))
    assert manifest.place(3, np.array([9]), 4)[0] - manifest.place(2, np.array([1]), 4)[0] == 2
