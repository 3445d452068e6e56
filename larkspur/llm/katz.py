"""Language-model scores of texts under a Katz back-off model of three words.

Every pair and every three neighbouring words in the training texts are counted.  Three words that
the texts hold have their Good-Turing discounted share of what follows the first two; for any
others the score falls back to the last two words, and from those in the same way to the single
word, weighted so that the probabilities after the same words add up to one.

The model is never written down: all that a probability takes is how often the sequences around
its middle word occur.  So each block of texts deals its tokens, with the two words before them, to
parts by the word before; a part counts its sequences, works out their probabilities and sends
back one sum for each text.  Words are known by 64-bit hashes, frequent ones (``HOT_WORDS`` at
most) by a number that every task knows, which keeps what is sent small.  The counts of rarer
words are sent to the parts that meet them.

A word that fills more than a part is spread over several by the word before it.  The pairs that it
begins are then counted first: the most frequent (``HOT_PAIRS`` at most) go to every task, the
others to the parts of their word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .text import as_bytes, slices

HOT_WORDS = 500_000
HOT_PAIRS = 250_000
PART_TOKENS = 500_000  # tokens of the training texts for each part
TURN = {2: 21, 3: 42}  # bits that a hash is turned by before the next one is added, for each length of a sequence
RELIABLE = 5  # counts above this are not discounted
COUNT_BYTES = 8 << 20  # of texts that are counted together
BLOCK_BYTES = 4 << 20  # of texts that deal their tokens together
HASH_BYTES = 1 << 18
TOKEN_BYTES = 6  # of a text, about
TRACE = 1e-9  # the least probability that is left to what the model doesn't hold
FACTS = ["word", "pair", "back"]  # what parts are told: a word's count, a pair's probability, the weight of falling back
UNIT = 2.0**-30  # sums are sent as multiples of this


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread what tells 64-bit numbers apart over all their bits; different numbers stay different."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


# A word's hash is a polynomial of its letters' numbers, modulo 2**64; white space counts as nothing.
LETTERS = _mixed(np.arange(1, 258, dtype=np.uint64))
END = LETTERS[256:].view(np.int64)[0]  # stands for the end of a text, and for what is before its first word
LETTERS[65:91] = LETTERS[97:123]
LETTERS[[*b" \t\n\v\f\r"]] = 0
STEP = 0x2545F4914F6CDD1D


@lru_cache(4)
def _powers(base: int, doublings: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << doublings, base, np.uint64))


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by ``END``, and how many each text has."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    letters = LETTERS[data]
    first = letters != 0
    first[1:] &= letters[:-1] == 0
    first[ends] = True
    at, doublings = np.flatnonzero(first), len(data).bit_length()
    letters *= _powers(STEP, doublings)[: len(data)]
    found = _mixed(np.add.reduceat(letters, at) * _powers(pow(STEP, -1, 1 << 64), doublings)[at]).view(np.int64)
    ends = np.searchsorted(at, ends)
    found[ends] = END
    return found, np.diff(ends, prepend=-1)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a batch's texts, each text closed by ``END``, and where each text starts."""
    found, sizes = map(np.concatenate, zip(*(_hashes(as_bytes(part.column("text"))) for part in slices([batch], size=HASH_BYTES))))
    return found, np.cumsum(sizes) - sizes


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in the sorted ``keys``, -1 for those that aren't there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of ``numbers``, in no order, and the place of each number among them."""
    coded = pa.array(numbers).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def _joint(before: np.ndarray | Column, after: np.ndarray | Column, length: int) -> np.ndarray | Column:
    """The hash of a sequence, from those of its parts without the last and without the first word."""
    turn = TURN[length]
    if isinstance(before, Column):
        return F.shiftleft(before, turn).bitwiseOR(F.shiftrightunsigned(before, 64 - turn)).bitwiseXOR(after)
    bits = before.view(np.uint64)
    return (bits << np.uint64(turn) | bits >> np.uint64(64 - turn)).view(np.int64) ^ after


def _before(hashes: np.ndarray) -> np.ndarray:
    """The hash before each one; every text follows an ``END``."""
    return np.concatenate(([END], hashes[:-1]))


def _with_before(last: np.ndarray, end: int, starts: np.ndarray) -> np.ndarray:
    """Each token and, in rows before it, the two that it follows; ``end`` is before the start of a text."""
    found = np.full((3, len(last)), end, last.dtype)
    found[0, 2:], found[1, 1:], found[2] = last[:-2], last[:-1], last
    found[0, starts] = last[starts]  # nothing comes before that; the tokens themselves spread first words over parts
    return found


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in packed] or [np.zeros(0, kind)])


def _runs(ordered: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal values starts and ends."""
    edges = np.flatnonzero(np.diff(ordered)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(ordered)])) if len(ordered) else []


def _count(docs: DataFrame, parts: int) -> DataFrame:
    """Occurrences ``n`` of each word ``key`` in ``docs``, with ``length`` 1.

    For ``length`` 2 and 3, ``n`` is how many sequences of so many words occur ``key`` times, up to ``RELIABLE`` + 1.
    The start of a text counts as a word, so three words end at a text's second token at the earliest.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNT_BYTES):
            tokens, starts = _tokens(batch)
            pairs = _joint(_before(tokens), tokens, 2)
            for length, keys in (1, tokens), (2, pairs), (3, np.delete(_joint(_before(pairs), pairs, 3), starts)):
                keys, n = np.unique(keys, return_counts=True)
                part = keys % parts
                order = np.argsort(part, kind="stable")
                part, keys, n = part[order], keys[order], n[order].astype(np.uint32)
                runs = _runs(part)
                columns = [pa.array([length] * len(runs), pa.int32()), pa.array([part[a] for a, _ in runs], pa.int64())]
                columns += [pa.array([_packed(x[a:b]) for a, b in runs], pa.binary()) for x in (keys, n)]
                yield pa.RecordBatch.from_arrays(columns, ["length", "part", "keys", "n"])

    def add(group: tuple, dealt: pa.Table) -> pa.Table:
        keys, at = _distinct(_unpacked(dealt.column("keys").to_pylist(), np.int64))
        n = np.bincount(at, _unpacked(dealt.column("n").to_pylist(), np.uint32)).astype(np.int64)
        if (length := group[0].as_py()) > 1:
            keys, n = np.unique(n[n <= RELIABLE + 1], return_counts=True)
        return pa.table({"length": pa.array([length] * len(n), pa.int32()), "key": keys, "n": n})

    dealt = docs.select("text").mapInArrow(deal, "length int, part long, keys binary, n binary")
    return dealt.groupBy("length", "part").applyInArrow(add, "length int, key long, n long")


def _pair_counts(docs: DataFrame, first: np.ndarray) -> DataFrame:
    """Occurrences ``n`` of the pairs that begin with one of the words ``first``, as ``before`` and ``after``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNT_BYTES):
            after, _ = _tokens(batch)
            before = _before(after)
            wanted = _lookup(first, before) >= 0
            before, after = before[wanted], after[wanted]
            _, at, n = np.unique(_joint(before, after, 2), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[at]), pa.array(after[at]), pa.array(n)], ["before", "after", "n"])

    found = docs.select("text").mapInArrow(count, "before long, after long, n long")
    return found.groupBy("before", "after").agg(F.sum("n").alias("n"))


def _most_frequent(table: DataFrame, most: int, *columns: str) -> tuple[int, list[np.ndarray]]:
    """The least count ``n`` of the most frequent rows, ``most`` at most, ties together; their keys in order and ``columns``."""
    sizes = table.groupBy("n").count().toPandas().sort_values("n", ascending=False)  # one row for each different count
    fits = sizes[sizes["count"].cumsum() <= most]
    least = int(fits["n"].min()) if len(fits) else int(sizes["n"].max() + 1) if len(sizes) else 1
    found = table.filter(F.col("n") >= least).select("key", *columns).toArrow()
    order = np.argsort(found.column("key").to_numpy())
    return least, [column.to_numpy()[order] for column in found.columns]


def discounts(types: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts for counts 0 to ``RELIABLE`` + 1, from how many sequences occur how often.

    Where the counts are too few for an estimate between nothing and all, a count is halved.
    """
    n = [float(types.get(r, 0)) for r in range(RELIABLE + 2)]
    found = np.ones(RELIABLE + 2)
    tail = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        if n[r] and tail < 1:
            share = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
            found[r] = share if 0 < share < 1 else 0.5
    return found


def back_off(counts: DataFrame, lower: DataFrame, kept: np.ndarray | None = None) -> tuple[DataFrame, DataFrame]:
    """The probabilities of the pairs in ``counts``, and the weight of falling back to the words in ``lower``, their ``p``.

    The first table has for each pair its ``key``, the word ``before``, ``n``, probability ``p`` and ``gain``: how much
    more its log10 is than that of falling back.  The second has ``back`` for each ``key`` that something follows:
    all probability that held pairs leave goes to the others; where they leave none, a trace does.
    ``kept`` are the discounts, by default those of ``counts``.
    """
    if kept is None:
        kept = discounts({r["n"]: r["count"] for r in counts.filter(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()})
    share = F.element_at(F.array(*map(F.lit, kept.tolist())), F.least("n", F.lit(RELIABLE + 1)).cast("int") + 1) * F.col("n")
    found = counts.join(lower.select(F.col("key").alias("after"), F.col("p").alias("low")), "after").withColumn("share", share)
    sums = found.groupBy("before").agg(F.sum("n").alias("total"), F.sum("share").alias("taken"), F.sum("low").alias("lows"))
    left = F.greatest(1 - F.col("taken") / F.col("total"), F.lit(TRACE)) / F.greatest(1 - F.col("lows"), F.lit(TRACE))
    sums = stored(sums.select("before", "total", F.log10(left).alias("back")), "back-off", free=True)
    p = F.col("share") / F.col("total")
    found = found.join(sums, "before").select(
        _joint(F.col("before"), F.col("after"), 2).alias("key"), "before", "n", p.alias("p"), (F.log10(p / F.col("low")) - F.col("back")).alias("gain")
    )
    return stored(found, "held", free=True), sums.select(F.col("before").alias("key"), "back")


def _shares(n: np.ndarray, of: np.ndarray, lower: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Probabilities of sequences that occur ``n`` times after the words ``of``, where ``lower`` are those to fall back to."""
    held = n > 0
    total = np.bincount(of, n)
    share = kept[np.minimum(n, RELIABLE + 1)] * n / np.maximum(total, 1)[of]
    left = np.maximum(1 - np.bincount(of, share), TRACE) / np.maximum(1 - np.bincount(of, lower * held), TRACE)
    return np.where(held, share, np.where(total > 0, left, 1.0)[of] * lower)


class Model:
    """What every task knows: frequent words by number, the words that fill several parts, discounts."""

    def __init__(self, total: int, distinct: int, kept: dict[int, np.ndarray], words: list[np.ndarray], full: list[np.ndarray]) -> None:
        self.size, self.kept, self.parts = total + distinct + 1, kept, total // PART_TOKENS + 1
        self.words, n = words
        order = np.argsort(-n)
        self.number = np.empty(len(n), np.uint32)  # the more frequent, the smaller
        self.number[order] = np.arange(len(n))
        self.hashes, self.n = self.words[order], n[order]
        self.single = np.append(np.log10((self.n + 1) / self.size), 0.0)  # rare words are added by the parts
        self.full, n = full
        self.spread = np.append(n // PART_TOKENS + 1, 1)  # over how many parts; the last is for all other words
        self.pairs = [np.zeros(0, np.int64), np.zeros(0)]

    def deal(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token with the two before it (rows: first, middle, last), its part, and where each text starts."""
        last, starts = _tokens(batch)
        words = _with_before(last, END, starts)
        first, middle, _ = words
        part = middle % self.parts
        if len(self.full):
            part = (part + first % self.spread[_lookup(self.full, middle)]) % self.parts
        return words, part, starts

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of frequent words; all others have the next one."""
        found, at = _distinct(hashes)
        place = _lookup(self.words, found)
        return np.where(place >= 0, np.append(self.number, 0)[place], len(self.words)).astype(np.uint32)[at]

    def score(self, words: np.ndarray, rare: np.ndarray, learn: np.ndarray, facts: dict[str, list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log10 probability of each dealt token; for rare ones, too, whether they are known and their base score.

        ``words`` are numbers, those after the frequent words' are places in ``rare``, hashes; ``learn`` tells training texts.
        """
        hashes = np.concatenate((self.hashes, rare))
        known, n = facts["word"]
        place = _lookup(known, rare)
        n = np.concatenate((self.n, np.where(place >= 0, np.append(n, 0)[place], 0)))
        chance = (n + 1) / self.size
        first, middle, last = words
        is_rare = last >= len(self.words)

        pairs, pair = _distinct(middle << 32 | last)
        before, after = pairs >> 32, pairs & 0xFFFFFFFF
        of = _distinct(before)[1]
        p = _shares(np.bincount(pair[learn], minlength=len(pairs)), of, chance[after], self.kept[2])
        full = np.flatnonzero(_lookup(self.full, hashes[before]) >= 0)
        if len(full):  # this part has only some of what follows these words
            back, weight = facts["back"]
            p[full] = 10 ** weight[_lookup(back, hashes[before[full]])] * chance[after[full]]
            for keys, held in (self.pairs, facts["pair"]):
                place = _lookup(keys, _joint(hashes[before[full]], hashes[after[full]], 2))
                p[full[place >= 0]] = held[place[place >= 0]]
        score = np.log10(p)[pair]

        inner = np.flatnonzero(hashes[middle] != END)  # no three words end at a text's first token
        if len(inner):
            of = _distinct(first[inner] << 32 | middle[inner])[1]
            triples, triple = _distinct(of << 32 | pair[inner])
            n3 = np.bincount(triple[learn[inner]], minlength=len(triples))
            score[inner] = np.log10(_shares(n3, triples >> 32, p[triples & 0xFFFFFFFF], self.kept[3]))[triple]
        return score, is_rare & (n[last] > 0), np.where(is_rare, np.log10(chance[last]), 0.0)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``held_out``, token counts, ``base_score`` and ``score``, the log10 probability.

    The model learns from documents for which ``held_out``, a condition on the id column, is
    false or null.  Words are lower-cased in A-Z; the end of a text is a token; a null text is empty.
    ``base_score`` is that of single words with one added to each count; ``n_known`` tokens
    occur in the training texts, which have ``train_tokens``.  Rows that repeat an id are scored each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter("not held_out")
    size = training.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    counts = stored(_count(training, size // (TOKEN_BYTES * PART_TOKENS) + 1), "counts", free=True)
    types = counts.filter("length > 1").groupBy("length", "key").agg(F.sum("n").alias("n")).collect()
    kept = {length: discounts({r["key"]: r["n"] for r in types if r["length"] == length}) for length in (2, 3)}
    words = counts.filter("length = 1").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, frequent = _most_frequent(words, HOT_WORDS, "n")
    full = words.filter(F.col("n") > PART_TOKENS).orderBy("key").toArrow()
    model = Model(total, distinct, kept, frequent, [column.to_numpy() for column in full.columns])
    facts = _rare_words(rows, words.filter(F.col("n") < least), model)
    if len(model.full):
        facts = facts.union(_full_words(training, words, model))
    return _scored(rows, facts, model).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _rare_words(rows: DataFrame, words: DataFrame, model: Model) -> DataFrame:
    """The counts of rare ``words`` for each part that meets them, as facts: ``part``, ``kind``, ``key`` and ``value``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BLOCK_BYTES):
            (_, _, last), part, _ = shared.value.deal(batch)
            rare = shared.value.numbers(last) == len(shared.value.words)
            key, part = last[rare], part[rare]
            order = np.lexsort((part, key))
            key, part = key[order], part[order]
            new = np.append(True, (np.diff(key) != 0) | (np.diff(part) != 0))[: len(key)]
            yield pa.RecordBatch.from_arrays([pa.array(part[new]), pa.array(key[new])], ["part", "key"])

    met = rows.select("text").mapInArrow(meet, "part long, key long")
    return met.join(words, "key").select("part", F.lit(FACTS.index("word")).alias("kind"), "key", F.col("n").cast("double").alias("value"))


def _full_words(training: DataFrame, words: DataFrame, model: Model) -> DataFrame:
    """What each part of a word that fills several has to know of the pairs that the word begins, as facts."""
    chance = words.select("key", ((F.col("n") + 1) / F.lit(float(model.size))).alias("p"))
    held, back = back_off(stored(_pair_counts(training, model.full), "word-pairs", free=True), chance, model.kept[2])
    least, model.pairs = _most_frequent(held, HOT_PAIRS, "p")
    pairs = held.filter(F.col("n") < least).select("before", F.lit(FACTS.index("pair")).alias("kind"), "key", F.col("p").alias("value"))
    facts = pairs.union(back.select("key", F.lit(FACTS.index("back")), "key", "back"))
    spread = words.filter(F.col("n") > PART_TOKENS).select(F.col("key").alias("before"), F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / PART_TOKENS).cast("int"))).alias("i"))
    part = F.pmod(F.pmod("before", F.lit(model.parts)) + F.col("i"), F.lit(model.parts)).cast("long")
    return facts.join(F.broadcast(spread), "before").select(part.alias("part"), "kind", "key", "value")


def _scored(rows: DataFrame, facts: DataFrame, model: Model) -> DataFrame:
    """``rows`` with their token counts and scores: blocks of texts deal their tokens to parts and get sums back."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["id"].dataType.simpleString()
    about = f"texts array<struct<id: {kind}, held_out: boolean, n_tokens: bigint, n_known: bigint, base: double>>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=BLOCK_BYTES):
            model = shared.value
            words, part, starts = model.deal(batch)
            numbers = model.numbers(words[2])
            sizes = np.diff(np.append(starts, len(part)))
            sums = map(pa.array, (sizes, *(np.add.reduceat(x, starts) for x in ((numbers < len(model.words)).astype(np.int64), model.single[numbers]))))
            texts = pa.StructArray.from_arrays([batch.column("id"), batch.column("held_out"), *sums], ["id", "held_out", "n_tokens", "n_known", "base"])
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            place = np.repeat(np.arange(len(starts), dtype=np.uint32) * 2 + learn.astype(np.uint32), sizes)
            numbers = _with_before(numbers, model.numbers(np.array([END]))[0], starts)
            order = np.argsort(part << 32 | numbers[1])
            part, place, numbers = part[order], place[order], np.take(numbers, order, 1)
            runs, packed = _runs(part), []
            for a, b in runs:
                row, column = np.nonzero(numbers[:, a:b] == len(model.words))
                rest = words[row, order[a + column]]
                packed.append([_packed(x) for x in (numbers[:, a:b].ravel(), rest, place[a:b])])
            columns = [pa.array([part[a] for a, _ in runs], pa.int64()), pa.array([block] * len(runs)), *(pa.array(x, pa.binary()) for x in zip(*packed))]
            own = pa.ListArray.from_arrays(pa.array([0] + [len(texts)] * len(runs), pa.int32()), texts)  # the first row has the texts
            yield pa.RecordBatch.from_arrays([*columns, own], ["part", "block", "words", "rest", "places", "texts"])
            block += 1

    def score(dealt: pa.Table, facts: pa.Table) -> pa.Table:
        if not dealt.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "places": pa.array([], pa.binary()), "sums": pa.array([], pa.binary()), "texts": dealt.column("texts")})
        told = {}
        kinds, keys, values = (facts.column(name).to_numpy() for name in ("kind", "key", "value"))
        for number, name in enumerate(FACTS):
            key, at = np.unique(keys[kinds == number], return_index=True)
            told[name] = [key, values[kinds == number][at]]
        packed = {name: dealt.column(name).to_pylist() for name in ("words", "rest", "places")}
        edges = np.cumsum([0, *(len(x) // 4 for x in packed["places"])]).tolist()
        words, done = np.empty((3, edges[-1]), np.int64), 0
        rare, at = _distinct(_unpacked(packed["rest"], np.int64))
        for a, b, numbers in zip(edges, edges[1:], packed["words"]):
            words[:, a:b] = _unpacked([numbers], np.uint32).reshape(3, -1)
            row, column = np.nonzero(words[:, a:b] == len(shared.value.words))
            words[row, a + column] += at[done : done + len(row)]
            done += len(row)
        places = _unpacked(packed["places"], np.uint32)
        found = shared.value.score(words, rare, places % 2 == 1, told)
        answers = []
        for a, b in zip(edges, edges[1:]):
            place, at = _distinct(places[a:b] // 2)
            sums = [np.bincount(at, x[a:b]) / unit for x, unit in zip(found, (UNIT, 1, UNIT))]
            answers.append((_packed(place), _packed(np.rint(np.concatenate(sums)).astype(np.int64))))
        places, sums = (pa.array(x, pa.binary()) for x in zip(*answers))
        return pa.table({"block": dealt.column("block"), "places": places, "sums": sums, "texts": dealt.column("texts")})

    def add(answers: pa.Table) -> pa.Table:
        texts = answers.column("texts").combine_chunks().flatten()
        sums = np.zeros((3, len(texts)), np.int64)
        for places, found in zip(answers.column("places").to_pylist(), answers.column("sums").to_pylist()):
            sums[:, _unpacked([places], np.uint32)] += _unpacked([found], np.int64).reshape(3, -1)
        id_, held_out, n_tokens, n_known, base = texts.flatten()
        columns = [id_, held_out, n_tokens, n_known.to_numpy() + sums[1], base.to_numpy() + sums[2] * UNIT, sums[0] * UNIT]
        return pa.table(columns, ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    dealt = rows.mapInArrow(deal, f"part long, block long, words binary, rest binary, places binary, {about}")
    answers = dealt.groupBy("part").cogroup(facts.groupBy("part")).applyInArrow(score, f"block long, places binary, sums binary, {about}")
    return answers.groupBy("block").applyInArrow(add, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
