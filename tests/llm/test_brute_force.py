"""Text operators over the given tables against plain Python that compares or counts everything."""

import hashlib
import re
from collections import Counter, defaultdict

from crmlake.llm import chat, near_copies, quality


def test_near_copies_equal_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    sets, holders, parent = {}, defaultdict(list), {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {(text, i if text is None else None)}
        for shingle in sets[i]:
            holders[shingle].append(i)

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(texts):
        shared = Counter(j for shingle in sets[i] for j in holders[shingle] if j < i)
        for j, n in shared.items():
            if n >= 0.8 * (len(sets[i]) + len(sets[j]) - n):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    expected = {i: top(i) for i in texts}
    assert len(set(expected.values())) < len(texts)
    assert {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()} == expected


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    repeated = {k + d for at in places.values() if len(at) > 1 for k in at for d in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    expected = {r.doc_id: plain_counts(r.text) for r in docs.select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {i: tuple(r[c] for c in quality.COUNTS) for i, r in found.items()} == expected
    for i, (n, _, _, _, repeated) in expected.items():
        assert found[i].base_failed == (n < 20 or 100 * repeated > 30 * n) and not (found[i].base_failed and found[i].kept)


def test_conversation_digests_equal_plain_ones(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    turns = defaultdict(list)
    for r in sorted(messages.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id].append((r.role, r.text or ""))
    found = {r.conv_id: r for r in chat.digest(chat.format_conversations(messages)).collect()}
    assert found.keys() == turns.keys()
    for i, rows in turns.items():
        said = "".join(text for role, text in rows if role == "assistant")
        plain = "".join(f"{role}\n{text}\n" for role, text in rows)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (plain, said)]
        assert (found[i].n_turns, found[i].turns_sha256, found[i].loss_chars, found[i].loss_sha256) == (len(rows), digests[0], len(said), digests[1])
