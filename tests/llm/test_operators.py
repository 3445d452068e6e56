"""Each operator against a plain version of what it promises, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from larkspur.llm import jobs, katz, tokens
from larkspur.llm.boosting import fit_trees
from larkspur.llm.components import components
from larkspur.llm.exact_dedup import exact_duplicates
from larkspur.llm.huffman import Codec, code_lengths
from larkspur.llm.katz import back_off, score_texts
from larkspur.llm.licenses import scan_licenses
from larkspur.llm.line_dedup import dedup_lines
from larkspur.llm.mixing import fit_lengths, mix_sources, subset_sum
from larkspur.llm.packing import bin_completion, pack, token_pieces
from larkspur.llm.quality import judge_quality
from larkspur.llm.simhash import fingerprint, near_duplicates
from larkspur.llm.token_files import read_token_files, with_checksums, write_token_files
from larkspur.llm.toxicity import fit_nonnegative_pu, fit_toxicity, score_toxicity

# Invented texts: copies, near copies, empty, blank, very long, odd white space and other scripts.
PASSAGE = "one line of a passage\nand a second line\nthen the third line\nand the last one"
TEXTS = [
    "The quick brown fox jumps over the lazy dog and runs away from it", "the quick brown fox  jumps over the lazy dog\nand runs away from it",
    None, "", " \n\t", "word", "Word", "a b c", f"Intro here\n{PASSAGE}\nOutro", f"Other start\n{PASSAGE}", PASSAGE, "x\ny",
    "Été Σίγμα ΣΑΣ  \x1c\x85 ende.\n\n\n  Neue 'Zeile', it's done!  ", "same\nsame\nsame\nsame\nsame\nsame", "é" * 3000, "long text of words " * 2000,
    "Released under the MIT License.", "Relaesed under the MIT Licence", "It has the GNU General Public License here, and the Apache License too",
]
SCHEMA = "doc_id long, text string, source string, component_id string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 5}", "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("bits", [256, 4])  # a digest of 4 bits confuses many texts
def test_exact_duplicates(docs, bits):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    found = by_id(exact_duplicates(docs, digest_bits=bits))
    for plain, members in groups.items():
        keep = min(members, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in members:
            assert found[i][1:] == (keep, len(members), i == keep, hashlib.sha256(plain.encode()).hexdigest())
    assert len(found) == len(TEXTS)


def plain_fingerprint(text, n):
    parts = words(lower(text))
    shingles = [" ".join(parts[i : i + n]) for i in range(max(1, len(parts) - n + 1))] if parts else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    prints = [plain_fingerprint(t, 4) for t in TEXTS]
    assert [fingerprint((t or "").encode(), 4) for t in TEXTS] == prints
    for distance in (4, 12):
        found = by_id(near_duplicates(docs, 4, distance)) if distance == 4 else None
        root = list(range(len(TEXTS)))
        for _ in root:
            for a in root[:]:
                for b in range(len(TEXTS)):
                    if (prints[a] ^ prints[b]).bit_count() <= distance:
                        root[b] = root[a] = min(root[a], root[b])
        if found:
            assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_ball_hashing_finds_every_close_pair(spark):
    from larkspur.llm.simhash import near_links

    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in range(7)} | {0, 1, 3, 2**63, 2**64 - 1}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    for cell_size in (2000, 1):  # few leading bits, and many
        links = near_links(spark.createDataFrame(signed, "bits long"), 4, cell_size)
        roots = {r["node"]: r["root"] for r in components(links).collect()}
        for (a,) in signed:
            for (b,) in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    assert roots.get(a, a) == roots.get(b, b)
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= 4 for r in links.collect())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(1, 1), (None, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 300)}}


def test_repeated_passages_go(docs):
    found = by_id(dedup_lines(docs))
    assert found[8]["text"] == TEXTS[8]
    assert (found[9]["text"], found[9]["n_removed"]) == ("Other start", 4)
    assert (found[10]["text"], found[10]["n_lines"]) == ("", 4)
    assert found[13]["text"] == "same\nsame\nsame"
    assert all(found[i]["text"] == TEXTS[i] for i in range(len(TEXTS)) if i not in (9, 10, 13))


@pytest.mark.parametrize("name, blanks", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_like_whole_texts(name, blanks, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_LIMIT", 50)
    plain, encoder = Tokenizer.from_str(jobs.vocabulary(name)), tokens.PieceEncoder(jobs.vocabulary(name), blanks)
    plain.encode_special_tokens = True
    rng = random.Random(1)
    odd = ["".join(rng.choices(" \n\t a'sbé́ \x1c\x850Σσ.,<|endoftext|> ", k=rng.randrange(30))) for _ in range(2000)]
    for start in range(0, len(odd), 100):
        part = odd[start : start + 100] + [t or "" for t in TEXTS]
        assert [x.tolist() for x in encoder.encode([t.encode() for t in part])] == [plain.encode(t, add_special_tokens=False).ids for t in part]


def test_packing_places_every_piece(docs):
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    plain = Tokenizer.from_str(vocabulary)
    found = pack(token_pieces(docs, vocabulary, 1, 256), 256, group_pieces=20).collect()
    sequences = collections.defaultdict(list)
    for r in found:
        ids = [*plain.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        part = ids[r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and r["length"] == len(part) and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_bin_completion_beats_best_fit():
    assert len(bin_completion([6, 5, 5, 4, 4, 4, 3, 3, 3, 3], 10)) == 4
    assert bin_completion([], 10) == []
    sizes = [random.Random(i).randint(20, 60) for i in range(60)]
    found = bin_completion(sizes, 100)
    assert sorted(x for one in found for x in one) == sorted(sizes) and max(map(sum, found)) <= 100


def test_huffman_round_trip():
    rng = np.random.default_rng(2)
    for n, kinds in ((0, 5), (1, 1), (255, 3), (70_000, 40_000)):
        ids = np.minimum(rng.zipf(1.3, n), kinds) - 1
        lengths = code_lengths(np.bincount(ids, minlength=kinds))
        assert lengths.max(initial=0) <= 16 and sum(2.0 ** -lengths[lengths > 0]) <= 1
        assert (Codec(lengths).decode(*Codec(lengths).encode(ids), n) == ids).all()


def test_token_files_round_trip(docs, spark, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), jobs.vocabulary("byte_bpe_50k.json"), 0, 50_257)
    found, start = by_id(with_checksums(read_token_files(spark, str(tmp_path / "files")))), 0
    plain = Tokenizer.from_str(jobs.vocabulary("byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_language_model(docs, monkeypatch):
    monkeypatch.setattr(katz, "HOT_WORDS", 12)  # most words are then counted and scored by joins
    found = by_id(score_texts(docs, F.col("doc_id") % 4 == 2))
    texts = {i: [*words(lower(t)), None] for i, t in enumerate(TEXTS)}
    count = collections.Counter(w for i, t in texts.items() if i % 4 != 2 for w in t)
    total = sum(count.values())
    for i, t in texts.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(t), sum(count[w] > 0 for w in t), total)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] <= 0


def test_rare_words_and_pairs_score_like_frequent_ones(docs, monkeypatch):
    """The result doesn't depend on which words and pairs every task knows and which are looked up in the tables."""
    expected = by_id(score_texts(docs, F.col("doc_id") % 4 == 2))
    assert any(abs(r["score"] - r["base_score"]) > 0.1 for r in expected.values())
    monkeypatch.setattr(katz, "HOT_WORDS", 3)
    monkeypatch.setattr(katz, "HOT_PAIRS", 3)
    monkeypatch.setattr(katz, "PART_TOKENS", 1000)
    found = by_id(score_texts(docs.repartition(5), F.col("doc_id") % 4 == 2))
    assert {i: r["score"] for i, r in found.items()} == pytest.approx({i: r["score"] for i, r in expected.items()}, abs=1e-6)


def test_back_off_adds_up_to_one(spark):
    single = {1: 0.3, 2: 0.25, 3: 0.2, 4: 0.15}  # unknown words have the rest
    rows = [(1, 2, 2), (1, 3, 2), (4, 1, 2), (3, 2, 3), (3, 4, 1), (2, 2, 1)]
    lower = spark.createDataFrame(list(single.items()), "key long, p double")
    held, back = back_off(spark.createDataFrame(rows, "before long, after long, n long"), lower)
    held, back = {r["key"]: r for r in held.collect()}, dict(map(tuple, back.collect()))
    for before in single:
        pairs = {w: held[k] for w in single if (k := before << katz.TURN[2] ^ w) in held}
        for w, r in pairs.items():
            assert math.log10(single[w]) + back[before] + r["gain"] == pytest.approx(math.log10(r["p"]))
        rest = 1 - sum(single[w] for w in pairs)
        assert sum(r["p"] for r in pairs.values()) + 10 ** back[before] * rest == pytest.approx(1, abs=1e-6)


def test_pairs_seen_once_count(spark):
    texts = ["a b c d e", "e d a", "b d", "b c d e", "b e d c"]  # the last two have the same words, but only one has known pairs
    found = by_id(score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") >= 3))
    assert found[3]["base_score"] == pytest.approx(found[4]["base_score"]) and found[3]["score"] > found[4]["score"] + 0.5


def test_license_notices(docs):
    found = by_id(scan_licenses(docs))
    assert found[16][2:7] == (1, 3, 3, "mit", "mit") and found[16]["score"] == 1
    assert (found[17]["n_base"], found[17]["labels"]) == (0, "mit") and 0.8 < found[17]["score"] < 1
    assert found[17]["notices"][0][1:3] == (0, 5)
    assert (found[18]["base_labels"], found[18]["first_word"], found[18]["last_word"]) == ("apache,gpl", 4, 10)
    assert (found[2]["n_words"], found[2]["labels"], found[2]["first_word"]) == (0, "", None)


def test_subset_sums_are_nearest():
    rng = random.Random(4)
    for _ in range(200):
        sizes = rng.sample(range(1, 30), 4)
        counts = [rng.randint(0, 3) for _ in sizes]
        sums = {0}
        for s, n in zip(sizes, counts):
            sums = {x + s * k for x in sums for k in range(n + 1)}
        budget = rng.randint(0, 90)
        taken = subset_sum(sizes, counts, budget)
        assert all(taken.get(s, 0) <= n for s, n in zip(sizes, counts))
        assert abs(sum(s * n for s, n in taken.items()) - budget) == min(abs(x - budget) for x in sums)
    assert fit_lengths([0, 2], [3, 0], 5) == [(0, 0), (0, 0)]


def test_mix(docs):
    found = by_id(mix_sources(docs))
    sizes = collections.Counter()
    for i, text in enumerate(TEXTS):
        assert found[i]["size"] == len(words(text))
        sizes[i % 5] += len(words(text))
    targets = {i % 5: found[i]["target"] for i in found}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    free = {s: targets[s] / [1, 2, 3, 1, 2][s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(r["taken"] in [k * r["size"] for k in range(4)] for r in found.values())
    assert found == by_id(mix_sources(docs.repartition(2)))


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(1)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rng.random(2000) < 0.1)).astype(float)
    trees = fit_trees(rows, labels, {0: 1, 1: -1})
    assert ((trees.score(rows) > 0.5) == (rows[:, 0] > 0.5)).mean() > 0.95
    line = np.full((50, 3), 0.4)
    line[:, 1] = np.linspace(0, 1, 50)
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_positive_unlabelled_risk():
    rng = np.random.default_rng(3)
    toxic, mixed = rng.random((200, 2)) < [0.9, 0.3], rng.random((3000, 2)) < [0.02, 0.3]
    mixed[:300] = rng.random((300, 2)) < [0.9, 0.3]
    weights = fit_nonnegative_pu(toxic.astype(float), mixed.astype(float), 0.1)
    assert weights[0] > 2 and abs(weights[1]) < 1 and weights[2] < 0 < weights[0] + weights[2]


def test_held_out_toxicity_and_quality(spark, mid_dir):
    labels = jobs.label_table(spark, mid_dir)
    judged = jobs.quality_verdicts(spark, mid_dir).join(labels, "doc_id").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert judged > 0.9
    scored = jobs.toxicity_scores(spark, mid_dir).join(labels, "doc_id").filter("held_out").groupBy("toxic").agg(F.avg("score")).collect()
    means = dict(map(tuple, scored))
    assert means[1] > means[0]


def test_empty_tables(empty, spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    model = fit_toxicity(empty, labels, F.lit(True))
    results = [
        exact_duplicates(empty), near_duplicates(empty), dedup_lines(empty), score_texts(empty, F.lit(False)), scan_licenses(empty), mix_sources(empty),
        pack(token_pieces(empty, vocabulary, 1, 64), 64), judge_quality(empty, labels), score_toxicity(empty, model),
    ]
    write_token_files(empty, str(tmp_path / "none"), jobs.vocabulary("byte_bpe_50k.json"), 0, 50_257)
    assert [df.count() for df in [*results, read_token_files(spark, str(tmp_path / "none"))]] == [0] * 10


def test_repeated_and_null_ids(docs, spark):
    rows = docs.union(docs.filter("doc_id < 6")).union(docs.filter("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long")))
    n = len(TEXTS) + 9
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    assert pack(token_pieces(rows, vocabulary, 1, 10_000), 10_000).count() == n
    for found in (exact_duplicates(rows), near_duplicates(rows), score_texts(rows, F.col("doc_id") == 1), mix_sources(rows), scan_licenses(rows)):
        assert found.count() == n


def test_pipeline(spark, small_dir):
    import corpus_pipeline

    docs = jobs.documents(spark, small_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
    assert os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name,blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_accents_and_symbols_keep_their_tokens(name, blanks):
    text = "İstanbul ŉa Ǆ ǆX.-- don't' O'Neil's* ſt ß ẞ a_b_ 'S' foo''s ½ª º__ x\u0301 \n\nÉcole\nÀ bas.- <|endoftext|> Дом. дом* 中文。 Wh%%% un,&&& été"
    plain, encoder = Tokenizer.from_str(jobs.vocabulary(name)), tokens.PieceEncoder(jobs.vocabulary(name), blanks)
    plain.encode_special_tokens = True
    for some in (text, text[::-1], text):
        assert encoder.encode([some.encode()])[0].tolist() == plain.encode(some, add_special_tokens=False).ids
