"""Token links equal those of whole texts, worked out token by token."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larkspur.llm import alignment
from larkspur.llm.jobs import model_file, vocabulary

# Odd texts made up for the test: white space of all kinds, marks of both vocabularies, other scripts.
TEXTS = [
    None, "", " ", "\n", "one", " two  words ", "It's 12.50 € — naïve\n\n\tcafé?  \n x", "日本語 テスト。　全角  b", "a▁b", "<s> <|endoftext|></s> <unk>",
    "    deep\n        indent\r\n  \x00\x1c end\t", "👩‍👩‍👧 ok", "one two three one two three", "a" * 3000, "x \n" * 50, "the cat sat on the mat.\nThe dog, too!",
]


def ranges(tokens):
    at, found = 0, []
    for token in tokens:
        found.append((at, at + len(token)))
        at += len(token)
    return found


def plain_links(first, second, text):
    """Ids and byte ranges of both kinds, from whole texts; None if bytes are lost."""
    if not text:
        return None
    a = first.encode(" " + text, add_special_tokens=False)
    strings = (" " + text).encode()
    letters = bytes_to_letters()
    a_bytes = [bytes(letters[x] for x in token) for token in a.tokens]
    b = second.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.encode(text, out_type=str))]
    if b"".join(a_bytes) != strings or b"".join(b_bytes) != strings:
        return None
    return list(zip(a.ids, ranges(a_bytes))), list(zip(b, ranges(b_bytes)))


def bytes_to_letters():
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    found, extra = {chr(b): b for b in visible}, 0
    for b in range(256):
        if b not in visible:
            found[chr(256 + extra)] = b
            extra += 1
    return found


@pytest.mark.parametrize("hot, limit", [(1_000_000, 400_000), (5, 3), (0, 400_000)])
def test_links(spark, monkeypatch, hot, limit):
    monkeypatch.setattr(alignment, "HOT_PAIRS", hot)
    monkeypatch.setattr(alignment, "PIECE_LIMIT", limit)
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    aligned = [plain_links(first, second, text) for text in TEXTS]
    links = [[(i, j) for i, (s, e) in a for j, (t, f) in b if s < f and t < e] if both else [] for both in aligned for a, b in [both or ((), ())]]
    counts = Counter(pair for some in links for pair in some)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)

    docs = spark.createDataFrame([(i, text, "clash", i) for i, text in enumerate(TEXTS)], "doc_id long, text string, rare string, row int").repartition(3)
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model")).collect()}
    assert len(found) == len(TEXTS)
    for i, (both, some) in enumerate(zip(aligned, links)):
        r = found[i]
        if both is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", 0)
            continue
        ends = sorted({e for _, (_, e) in both[0]} & {e for _, (_, e) in both[1]})
        groups = [[[i for i, (s, e) in kind if low <= s and e <= high] for kind in both] for low, high in zip([0, *ends], ends)]
        text = ";".join("|".join(",".join(map(str, kind)) for kind in group) for group in groups)
        assert r["groups_sha256"] == hashlib.sha256(text.encode()).hexdigest(), TEXTS[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(both[0]), len(both[1]), len(groups), len(some))
        assert r["n_group_links"] == sum(len(a) * len(b) for a, b in groups)
        assert r["count_sum"] == sum(counts[pair] for pair in some)
        assert r["n_best"] == sum(counts[pair] == most[pair[1]] for pair in some)


def test_empty_table_and_repeated_ids(spark):
    files = vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model")
    assert json.loads(files[0])["model"]["type"] == "BPE"
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    found = alignment.align_tokens(docs, *files).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in found) == [(0, 1, 1), (1, 2, 4), (1, 2, 4)]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
