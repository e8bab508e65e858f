"""Encoding, token counts, quality rules, licences and toxicity."""

import io
import os
import textwrap
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from crmlake.llm import licenses, pieces, quality, token_counts, toxicity
from tests.llm.rows import documents, prose

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
ODD = ["", None, " ", "  a  b ", "a\x00b", "日本語 🎉", "a\n\n  b\t c", " " * 40 + "x", "<s> </s> <0x41>", prose(1), "word " * 5000, "▁ marked"]


@needs_tokenizers
def test_pieces_equal_the_original_library_and_come_back(spark):
    docs = documents(spark, list(enumerate(ODD)))
    model = pieces.read_model()
    encoded = pieces.encode(docs, model)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.tokens for i, r in found.items()} == {i: original.encode(t or "") for i, t in enumerate(ODD)}
    back = {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()}
    assert {i: back[i] == (t or "") for i, t in enumerate(ODD)} == {i: r.round_trip for i, r in found.items()}
    assert [i for i, r in found.items() if not r.round_trip] == [len(ODD) - 1]
    assert pieces.encode(docs.limit(0), model).count() == 0


@needs_tokenizers
def test_a_difference_in_any_word_is_noticed():
    encoder = pieces.Encoder(pieces.read_model())
    core = encoder.core

    class LastWordWrong:
        def encode_batch_fast(self, words, **options):
            found = core.encode_batch_fast(words, **options)
            return [*found[:-1], found[0]]

    texts = pa.array([prose(1, 300)])
    assert len(list(encoder(texts))) == 1
    encoder.forget()
    encoder.core = LastWordWrong()
    with pytest.raises(ValueError, match="disagree"):
        list(encoder(texts))


def test_unigram_models_are_rebuilt_too():
    written = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter([prose(i % 40, 60) for i in range(400)]), model_writer=written, model_type="unigram", vocab_size=400, byte_fallback=True,
                                             normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2)
    encoder, original = pieces.Encoder(written.getvalue()), sentencepiece.SentencePieceProcessor(model_proto=written.getvalue())
    assert encoder.model.kind == pieces.UNIGRAM
    texts = [prose(i) for i in range(30, 60)] + ["", "  a  b ", "日本語"]
    found = [(sizes.tolist(), ids.tolist()) for sizes, ids, _ in encoder(pa.array(texts))]
    expected = original.encode(texts)
    assert found == [([len(x) for x in expected], [i for x in expected for i in x])]


def test_totals_for_every_context_limit(spark):
    sizes = [0, 0, 3, 3, 3, 7, 2000, 5000]
    histogram = spark.createDataFrame(list(Counter(sizes).items()), "n_tokens long, documents long")
    limits = token_counts.context_limits(histogram)
    for r in limits.collect():
        assert r.tokens_truncated == sum(min(s, r.n_tokens) for s in sizes) and r.longer == sum(s > r.n_tokens for s in sizes)
        assert r.tokens_fitting == sum(s for s in sizes if s <= r.n_tokens) and r.all_tokens == sum(sizes)
    for most in (1, 3, 500, 9000):
        assert token_counts.truncated_total(limits, most).first()[0] == sum(min(s, most) for s in sizes)
    assert token_counts.quantile(limits, 0.5).first()[0] == 3
    assert token_counts.context_limits(histogram.limit(0)).count() == 0


@needs_tokenizers
def test_lengths_are_those_of_the_encoding(spark):
    encoding = token_counts._encoding(token_counts.read_ranks())
    rows = token_counts.length_histogram(documents(spark, list(enumerate(ODD))), token_counts.read_ranks()).collect()
    assert {r.n_tokens: r.documents for r in rows} == dict(Counter(len(encoding.encode_ordinary(t or "")) for t in ODD))


def test_quality_rules_reject_outliers_of_their_source(spark):
    clean = [(i, prose(i), "en", "web1") for i in range(250)]
    signs = [(i, " ".join(w + "###" for w in prose(i).split()), "en", "web1") for i in (900, 901)]
    others = [(902, None, None, None), (903, "", "en", None), (904, prose(7, 19), "en", "web1"), (905, "same old words again and once more " * 9, "en", "web1"), (906, prose(8), None, None)]
    docs = documents(spark, clean + signs + others)
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert [i for i, r in found.items() if not r.kept and not r.base_failed] == [900, 901]
    assert {i for i, r in found.items() if r.base_failed} == {902, 903, 904, 905}
    assert quality.drop_rejected(docs).count() == 251
    assert quality.judge(docs.limit(0)).count() == 0


def test_one_more_text_changes_no_verdict(spark):
    def kept(size: int) -> dict:
        tables = [(i, " ".join(w + "|" * (i % 3) for w in prose(i).split()), "en", "tables") for i in range(size)]
        rows = quality.judge(documents(spark, tables + [(1000 + i, prose(i), "en", "web1") for i in range(300)])).collect()
        return {r.doc_id: r.kept for r in rows}

    few, more = kept(199), kept(200)
    assert few == {i: more[i] for i in few}


def test_sketches_of_parts_merge_to_that_of_the_whole(spark):
    measured = quality.measure(documents(spark, [(i, prose(i, 30 + i)) for i in range(60)]))
    parts = quality.sketch(measured.where("doc_id % 2 = 0")).unionByName(quality.sketch(measured.where("doc_id % 2 = 1")))
    merged = parts.groupBy("lang", "source", "signal", "bin").agg(F.sum("texts").alias("texts"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, quality.sketch(measured).collect()))


def test_declared_licences_are_found_and_mentions_are_not(spark):
    texts = [(i, prose(i)) for i in range(60)]
    texts += [(100, prose(1) + "\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0.\n" + prose(2)), (102, "He was licensed to drive at MIT."), (103, None), (104, ""),
              (105, prose(3, 40) + " Distributed under the terms of the Apache License, Version 2.0. " + prose(4, 40))]
    docs = documents(spark, texts)
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(docs)).collect() if r.licenses}
    assert found == {100: ["MIT"], 101: ["CC-BY-NC"], 105: ["Apache"]}


def test_notices_are_found_wrapped_and_at_every_offset(spark):
    texts, expected = [(i, prose(i)) for i in range(60)], {}
    for family, (grant,) in licenses.GRANTS.items():
        for offset in range(8):
            words = [*prose(offset, offset).split(), *grant.split(), *prose(9, 30).split()]
            wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(words), 60 + offset))
            for text in (" ".join(words), wrapped):
                expected[len(texts)] = [family]
                texts.append((len(texts), text))
    expected[len(texts)] = ["Apache", "MIT"]
    texts.append((len(texts), "Licensed under either of Apache License, Version\n2.0 or MIT license at your option."))
    docs = documents(spark, texts)
    assert {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(docs)).collect() if r.licenses} == expected


def test_identifiers_and_versions_declare_their_family(spark):
    declared = {"MIT": ["MIT"], "BSD-3-Clause": ["BSD"], "GPL-2.0-only": ["GPL"], "LGPL-2.1-or-later": ["LGPL"], "AGPL-3.0-or-later": ["AGPL"], "Apache-1.1": ["Apache"], "MPL-1.1": ["MPL"], "CC0-1.0": ["CC0"],
                "CC-BY-3.0": ["CC-BY"], "CC-BY-SA-3.0": ["CC-BY-SA"], "CC-BY-NC-2.5": ["CC-BY-NC"], "Apache-2.0 OR MIT": ["Apache", "MIT"], "(GPL-2.0-only WITH Classpath-exception-2.0) OR MIT": ["GPL", "MIT"]}
    texts = [f"# SPDX-License-Identifier: {name}\n{prose(i)}" for i, name in enumerate(declared)]
    others = {"license: mit": ["MIT"], "Licensed under the GNU General Public License v2.": ["GPL"], "Released under the GPL.": ["GPL"]}
    texts += [f"{prose(50 + i, 30)} {text} {prose(70 + i, 30)}" for i, text in enumerate(others)]
    texts += ["Wir kommen mit dem Auto.", "She studied at MIT in Boston.", *map(prose, range(100, 160))]
    docs = documents(spark, list(enumerate(texts)))
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(docs)).collect() if r.licenses}
    assert found == dict(enumerate([*declared.values(), *others.values()]))


def test_further_families_disclaimers_and_denials(spark):
    declared = {
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"], "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND"],
        "Released under the ISC License.": ["ISC"], "SPDX-License-Identifier: EPL-2.0": ["EPL"], "Available under the Eclipse Public License v 2.0.": ["EPL"],
        'The Software is provided \u201cas is\u201d, ' + licenses.WARRANTIES["MIT"][0]: ["MIT"], licenses.WARRANTIES["BSD"][0].upper(): ["BSD"],
        "This is not released under the MIT License.": [], "The code isn't available under the GPL.": [], "This is not legal advice. Released under the MIT License.": ["MIT"],
    }
    texts = [f"{prose(i, 30)}. {text} {prose(i + 50, 30)}" for i, text in enumerate(declared)] + [None, "", "MIT License", prose(7, 40_000) + " Released under the MIT License. " + prose(8, 40_000)]
    docs = documents(spark, [*enumerate(texts), *((i, prose(i)) for i in range(100, 160)), (12, "MIT License")])
    model = licenses.train(docs)
    found = [(r.doc_id, r.licenses) for r in licenses.scan(docs, model).orderBy("doc_id").collect()]
    assert found[:15] == [*enumerate(declared.values()), (10, []), (11, []), (12, ["MIT"]), (12, ["MIT"]), (13, ["MIT"])]
    assert not any(names for _, names in found[15:])
    assert licenses.scan(docs.limit(0), licenses.train(docs.limit(0))).count() == 0


def test_clauses_weigh_by_whom_they_address_and_deny():
    insult, other = toxicity.INSULT, toxicity.OTHER
    weigh = lambda *kinds: toxicity.clause_weight(list(kinds), [float(k in (insult, toxicity.THREAT)) for k in kinds])
    assert weigh(toxicity.TARGET, other, insult) > weigh(other, insult) > weigh(toxicity.REPORT, insult) > weigh(toxicity.NEGATION, other, insult) > 0
    assert weigh(toxicity.THREAT) == 0 < weigh(toxicity.TARGET, toxicity.THREAT)


def test_toxicity_of_documents_that_were_held_out(spark):
    # Made-up insults, inflected, among made-up words; some documents hold only a very short one.
    texts = [(i, prose(i, 60) + ([f". You zorgling{i % 7} and quixnar{i % 5}. ", ". You zq. "][i % 8 // 4] if i % 4 == 0 else ". ") + prose(i + 5000, 20)) for i in range(400)] + [(900, None), (901, "")]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    found = toxicity.score(docs, toxicity.learn(docs, labels)).withColumn("out", toxicity.held_out(F.col("doc_id"))).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in found if r.out and r.doc_id < 400)
    assert toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).count() == 402
