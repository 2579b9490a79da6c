"""Log-probabilities of texts under an n-gram model with deleted interpolation.

A text is a row of tokens: its words, then an end, which also counts as both tokens before
the text. Every token is rated by the two tokens before it. Four estimates are mixed: its
share after these two, its share after the last one, its share of all tokens, and for words
the spelling (each letter after the two before it), which knows words that no training text has.

The weight of each estimate depends on how often its context was seen (buckets of
powers of two). Weights are learned by expectation-maximisation on held-out counts: a tenth
of the training texts is deleted from the counts, and the weights make these texts
likeliest.

All words, pairs and triples of the corpus are counted. Texts are dealt into blocks of about
``BLOCK_BYTES``. A block sends its distinct keys and their counts to the tasks that each sum
up a range of keys, and gets the sums back in the order of its keys, so no task grows with
the corpus. Keys travel as packed rows of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import saved
from quayside.llm.wordhash import Words, mix, text_bytes, words_of
from quayside.session import table_path

BLOCK_BYTES = 12_000_000
SLICE_BYTES = 2_000_000
ROWS_AT_ONCE = 1_000_000
# Keys of pairs and triples have 48 bits: of ten billion, an unseen one meets another's key once in 28,000 times.
_LONG_KEY = np.uint64(0xFFFFFFFFFFFF0000)
# Letters, digits and 27 groups of other bytes; the last sign is the end of a word.
_SIGN = np.array([b - 97 if 97 <= b <= 122 else b - 22 if 48 <= b <= 57 else 36 + b % 27 for b in range(256)])
_SIGNS, _WORD_END = 64, 63
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_STEPS = 4  # estimates are compared in steps of a quarter of a bit
_MOST = 400.0


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``SLICE_BYTES`` together."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def _packed(rows: DataFrame) -> DataFrame:
    """(doc_id, text, ...) with texts compressed, as they are for the shuffle, and their ``bytes``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            packed = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, *batch.columns[2:], pa.array([len(t) for t in texts], pa.int64())],
                                             [*batch.schema.names, "bytes"])

    return rows.mapInArrow(pack, "doc_id long, text binary, trained boolean, held_part boolean, block long, bytes long")


def _unpacked(block: pa.Table) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a block's texts, each with the place of its first one."""
    packed, sizes = block["text"], block["bytes"].to_numpy()
    upto = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] - sizes[at] + SLICE_BYTES, side="right")))
        yield at, pa.array([pa.decompress(packed[i].as_py(), int(sizes[i]), codec="zstd", asbytes=True) for i in range(at, end)],
                           pa.binary()).cast(pa.string())
        at = end


# Expectation-maximisation of mixture weights.


def learned_weights(bucket: np.ndarray, ratio: np.ndarray, count: np.ndarray, rounds: int = 60) -> np.ndarray:
    """For each bucket (0 to 63) the weight of an estimate that is ``ratio`` times the lower one on ``count`` held-out cases.

    Buckets without cases take the weight of the next bucket that has some.
    """
    total = np.bincount(bucket, weights=count, minlength=64)
    weight = np.full(64, 0.5)
    for _ in range(rounds):
        own = weight[bucket] * ratio
        weight = np.bincount(bucket, weights=count * own / (own + 1 - weight[bucket]), minlength=64) / np.maximum(total, 1e-300)
        weight = np.clip(weight, 1e-4, 1 - 1e-4)
    seen = np.flatnonzero(total)
    if not len(seen):
        return np.full(64, 0.5)
    return weight[seen[np.minimum(np.searchsorted(seen, np.arange(64)), len(seen) - 1)]]


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(count, 1)).astype(np.int64)


def spelling_table(seen: np.ndarray, held: np.ndarray) -> np.ndarray:
    """log2 of each sign's probability after two others, from counts ``[sign, sign, sign]`` of all and of held-out words."""
    full = deleted = np.full(1, 1 / _SIGNS)
    for order in (1, 2, 3):
        older = tuple(range(3 - order))
        own, out = seen.sum(axis=older), held.sum(axis=older)
        left = own - out
        whole, whole_left = own.sum(axis=-1, keepdims=True), left.sum(axis=-1, keepdims=True)
        lower = np.broadcast_to(deleted, own.shape)
        upper = left / np.maximum(whole_left, 1)
        cases = (out > 0) & (whole_left > 0)
        weights = learned_weights(_bucket(np.broadcast_to(whole_left, own.shape)[cases]), upper[cases] / lower[cases], out[cases])
        w, w_left = weights[_bucket(whole)] * (whole > 0), weights[_bucket(whole_left)] * (whole_left > 0)
        full = w * own / np.maximum(whole, 1) + (1 - w) * full
        deleted = w_left * upper + (1 - w_left) * lower
    return np.log2(full)


def _grams(spelled: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every sign of some words (bytes, then an end) the number of it and the two before it, and where each word begins."""
    data, bounds = text_bytes(spelled.cast(pa.large_string()))
    first = bounds[:-1] + np.arange(len(spelled))
    signs = np.insert(_SIGN[data], bounds[1:], _WORD_END)
    before = np.concatenate([[_WORD_END], signs[:-1]])
    second = np.concatenate([[_WORD_END], before[:-1]])
    second[first] = _WORD_END
    return (second * _SIGNS + before) * _SIGNS + signs, first


_GROUP = np.log2(np.bincount(_SIGN, minlength=_SIGNS).clip(1))


def spelled_log2(spelled: pa.Array, table: np.ndarray) -> np.ndarray:
    """log2 of the probability of each word's bytes."""
    if not len(spelled):
        return np.zeros(0)
    grams, first = _grams(spelled)
    return np.add.reduceat(table.ravel()[grams] - _GROUP[grams % _SIGNS], first)


# Tokens of texts.


@dataclass
class Tokens:
    """Keys of the tokens of some texts (an end is 0), of the pairs and of the triples that end at each; text i has ``bounds[i]:bounds[i+1]``."""

    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    bounds: np.ndarray


def _before(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """For each token the value of the one before it, ``start`` for the first ones of texts."""
    out = np.concatenate([values[:1], values[:-1]])
    out[first] = start
    return out


def tokens_of(words: Words) -> Tokens:
    bounds = words.bounds + np.arange(len(words.bounds))
    word = np.insert(words.hashes, words.bounds[1:], 0)
    pair = mix(_before(word, bounds[:-1], 0) * np.uint64(3) + word)
    triple = mix(_before(pair, bounds[:-1], 1) * np.uint64(5) + word)
    return Tokens(word, pair & _LONG_KEY, triple & _LONG_KEY, bounds)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit keys in order, and the place of each key among them.

    The leading bits of a key and its position are sorted as one number, which is much faster than
    sorting positions by key. Keys that differ only in later bits are rare and put in order afterwards.
    """
    low, bits = keys.min(), len(keys).bit_length()
    order = keys - low
    order >>= np.uint64(max(0, int(order.max()).bit_length() + bits - 64))
    order <<= np.uint64(bits)
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= np.uint64((1 << bits) - 1)
    order = order.view(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")  # fast on rows that are nearly in order
        order, found = order[again], found[again]
    new = np.concatenate([[True], found[1:] != found[:-1]])
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return found[new], place


def _numbers_packed(values: np.ndarray) -> bytes:
    """64-bit numbers, none negative, compressed byte by byte without the high bytes that all lack; their width comes first."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([width]) + pa.compress(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), codec="zstd", asbytes=True)


def _numbers(packed: bytes, size: int) -> np.ndarray:
    width = packed[0]
    raw = np.zeros((size, 8), dtype=np.uint8)
    raw[:, :width] = np.frombuffer(pa.decompress(packed[1:], width * size, codec="zstd", asbytes=True), dtype=np.uint8).reshape(width, size).T
    return raw.view(np.uint64).ravel()


def _distinct_words(texts: pa.Array, words: Words) -> tuple[np.ndarray, pa.Array]:
    """The place of each of the texts' ``words`` among the distinct ones, and the spellings of these."""
    place = pa.array(words.hashes).dictionary_encode().indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1))
    starts, lengths = words.starts[first], words.ends[first] - words.starts[first]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    letters = _LOWER[text_bytes(texts)[0][np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]]
    return place, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])


def _flagged(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Slices of a batch (text, trained, held_part) with both flags as rows of numbers."""
    at = 0
    for texts in _slices(batch.column(0)):
        yield texts, np.stack([batch.column(i).slice(at, len(texts)).to_numpy(zero_copy_only=False) for i in (1, 2)]).astype(float)
        at += len(texts)


def _sums(place: np.ndarray, flags: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """For each place how often training texts and their held-out part have it."""
    return np.stack([np.bincount(place, weights=np.repeat(f, np.diff(bounds)), minlength=size) for f in flags]).astype(np.int64)


def _summed(docs: DataFrame, count, key: str) -> DataFrame:
    """(key, n, held) over the tables that ``count`` makes of slices of (text, trained, held_part). Tasks sum up before the shuffle."""
    name = key.split()[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for texts, flags in _flagged(batch):
                waiting.append(count(texts, flags))
                rows += len(waiting[-1])
                if rows > ROWS_AT_ONCE:
                    waiting = [merged(waiting)]
                    rows = len(waiting[0])
                    if 2 * rows > ROWS_AT_ONCE:
                        yield from waiting.pop().to_batches()
                        rows = 0
        if waiting:
            yield from merged(waiting).to_batches()

    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(name, use_threads=False).aggregate([("n", "sum"), ("held", "sum")])
        return sums.select([name, "n_sum", "held_sum"]).rename_columns([name, "n", "held"])

    return docs.select("text", "trained", "held_part").mapInArrow(counted, f"{key}, n long, held long").groupBy(name).agg(
        F.sum("n").alias("n"), F.sum("held").alias("held"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, held) of every different word of the training texts: its count, and the held-out part of it."""

    def count(texts: pa.Array, flags: np.ndarray) -> pa.Table:
        words = words_of(texts)
        place, spelled = _distinct_words(texts, words)
        n, held = _sums(place, flags, words.bounds, len(spelled))
        return pa.table({"word": spelled, "n": n, "held": held}).filter(pa.array(n > 0))

    return _summed(docs, count, "word binary")


def learned_spelling(words: DataFrame) -> np.ndarray:
    """:func:`spelling_table` of the different words in ``words``. Words that only held-out texts have are held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _SIGNS ** 3), dtype=np.int64)
        for batch in batches:
            new = pa.compute.equal(batch.column(1), batch.column(2))
            for i, own in enumerate((batch.column(0), batch.column(0).filter(new))):
                if len(own):
                    counts[i] += np.bincount(_grams(own)[0], minlength=_SIGNS ** 3)
        found = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts[:, found])], ["gram", "n", "held"])

    sums = words.select("word", "n", "held").mapInArrow(count, "gram long, n long, held long").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("held").alias("held"))
    table = np.zeros((2, _SIGNS ** 3))
    for gram, n, held in sums.collect():  # 262,144 rows at most
        table[:, gram] = n, held
    return spelling_table(*table.reshape(2, _SIGNS, _SIGNS, _SIGNS))


def weight_of_counts(words: DataFrame, spelling: np.ndarray, left: int) -> float:
    """How much a word's share of the ``left`` words counts against its spelling, by the held-out part of (word, n, held)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, held = (batch.column(i).to_numpy() for i in (1, 2))
            with np.errstate(divide="ignore"):
                ratio = np.log2((n - held) / left) - spelled_log2(batch.column(0), spelling)
            yield pa.RecordBatch.from_arrays([pa.array(_in_steps(ratio)), pa.array(held)], ["steps", "n"])

    rows = words.where("held > 0").select("word", "n", "held").mapInArrow(compare, "steps long, n long").groupBy("steps").agg(
        F.sum("n").alias("n")).collect()  # a row for each step at most
    steps, n = np.array(rows, dtype=float).reshape(-1, 2).T
    return float(learned_weights(np.zeros(len(n), dtype=np.int64), 2.0 ** (steps / _STEPS), n)[0])


def summed_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, single, part, size, n, left): how often training texts have each distinct key of a block, in order.

    ``single`` tells words from pairs and triples, ``part`` is one of ``parts`` ranges of keys, and
    ``left`` (for held-out blocks only) leaves held-out texts out. A block's texts have equal flags.
    """
    starts = np.array([i * 2 ** 64 // parts for i in range(parts)], dtype=np.uint64)

    def count(table: pa.Table) -> pa.Table:
        found = [tokens_of(words_of(texts)) for _, texts in _unpacked(table)]
        block, trained, held = (table[c][0].as_py() for c in ("block", "trained", "held_part"))
        rows = []
        for single, keys in ((True, [t.word for t in found]), (False, [k for t in found for k in (t.pair, t.triple)])):
            keys = np.sort(np.concatenate(keys))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            times = np.diff(np.append(first, len(keys))) * int(trained)
            keys = keys[first]
            cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
            rows += [(part, block, held, single, b - a, _numbers_packed(np.diff(keys[a:b], prepend=np.uint64(0))), _numbers_packed(times[a:b]))
                     for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table(dict(zip(("part", "block", "held", "single", "size", "keys", "times"), map(list, zip(*rows)))))

    def add(table: pa.Table) -> pa.Table:
        sizes, held = table["size"].to_pylist(), table["held"].to_numpy()
        keys = np.concatenate([np.cumsum(_numbers(k.as_py(), n), dtype=np.uint64) for k, n in zip(table["keys"], sizes)])
        times = np.concatenate([_numbers(t.as_py(), n) for t, n in zip(table["times"], sizes)])
        distinct, place = distinct_keys(keys)
        n = np.bincount(place, weights=times, minlength=len(distinct)).astype(np.int64)
        left = n - np.bincount(place, weights=times * np.repeat(held, sizes), minlength=len(distinct)).astype(np.int64)
        places = np.split(place, np.cumsum(sizes)[:-1])
        return table.select(["block", "single", "part", "size"]).append_column(
            "n", pa.array([_numbers_packed(n[p]) for p in places], pa.binary())).append_column(
            "left", pa.array([_numbers_packed(left[p]) if h else None for p, h in zip(places, held)], pa.binary()))

    return blocks.groupBy("block").applyInArrow(
        count, "part long, block long, held boolean, single boolean, size long, keys binary, times binary").groupBy("single", "part").applyInArrow(
        add, "block long, single boolean, part long, size long, n binary, left binary")


@dataclass
class Estimates:
    """For the tokens of some texts: the count of each, log2 of its probability by itself, and for the one and the two tokens before
    it how often these were seen and its share after them."""

    bounds: np.ndarray
    count: np.ndarray
    alone: np.ndarray
    seen: tuple[np.ndarray, np.ndarray]
    share: tuple[np.ndarray, np.ndarray]


@dataclass
class WordModel:
    """What it takes to rate a token by itself."""

    spelling: np.ndarray
    by_count: float  # weight of a word's share against its spelling

    def estimates(self, table: pa.Table, sums: pa.Table, column: str, tokens: int, ends: int) -> Iterator[Estimates]:
        """Estimates for slices of a block's texts by the ``column`` of :func:`summed_keys`."""
        found, letters = [], []
        for _, texts in _unpacked(table):
            words = words_of(texts)
            place, spelled = _distinct_words(texts, words)
            letters.append(spelled_log2(spelled, self.spelling)[place])
            found.append(tokens_of(words))
        cuts = np.cumsum([len(t.word) for t in found])
        sums = sums.sort_by("part")

        def counts(keys: list[np.ndarray], single: bool) -> np.ndarray:
            own = sums.filter(pa.compute.equal(sums["single"], single))
            values = np.concatenate([_numbers(x.as_py(), n) for x, n in zip(own[column], own["size"].to_pylist())]).view(np.int64)
            return values[distinct_keys(np.concatenate(keys))[1]]

        word = counts([t.word for t in found], True)
        pair, triple = np.split(counts([t.pair for t in found] + [t.triple for t in found], False), 2)
        bounds = [t.bounds for t in found]
        del found
        for spelling, own, to in zip(letters, bounds, cuts.tolist()):
            one, two, three = (x[to - own[-1]:to] for x in (word, pair, triple))
            seen = _before(one, own[:-1], ends), _before(two, own[:-1], ends)
            yield Estimates(own, one, self._alone(spelling, own, one, tokens, ends), seen,
                            (two / np.maximum(seen[0], 1), three / np.maximum(seen[1], 1)))

    def _alone(self, letters: np.ndarray, bounds: np.ndarray, count: np.ndarray, tokens: int, ends: int) -> np.ndarray:
        """log2 of each token's probability by itself, from that of each word's ``letters``."""
        last = bounds[1:] - 1
        with np.errstate(divide="ignore"):
            share = np.log2(self.by_count * np.delete(count, last) / max(tokens - ends, 1))
        word = np.logaddexp2(share, np.log2(1 - self.by_count) + letters) + np.log2((tokens - ends + 1) / (tokens + 2))
        return np.insert(word, last - np.arange(len(last)), np.log2((ends + 1) / (tokens + 2)))


def _in_steps(ratio: np.ndarray) -> np.ndarray:
    return np.round(_STEPS * np.clip(ratio, -_MOST, _MOST)).astype(np.int64)


def _mixed(share: np.ndarray, weight: np.ndarray, lower: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.logaddexp2(np.log2(weight * share), np.log2(1 - weight) + lower)


def context_weights(cases: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the weights of shares after one and after two tokens.

    ``cases`` has for held-out tokens the buckets of both contexts (``seen1``, ``seen2``; -1 if unseen), how both shares
    compare with the estimate of the token alone (``steps1``, ``steps2``), and ``n``.
    """
    seen1, seen2, steps1, steps2, n = (cases[c].to_numpy() for c in ("seen1", "seen2", "steps1", "steps2", "n"))
    ratio1, ratio2 = 2.0 ** (steps1 / _STEPS), 2.0 ** (steps2 / _STEPS)
    known = seen1 >= 0
    after_one = learned_weights(seen1[known], ratio1[known], n[known])
    weight = after_one[seen1] * known
    known = seen2 >= 0
    return after_one, learned_weights(seen2[known], (ratio2 / (weight * ratio1 + 1 - weight))[known], n[known])


def scored(docs: DataFrame, trained: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The model learns from the rows where ``trained`` holds. Tokens are the
    words (case of A-Z ignored) and one end for each text; ``base_score`` is the
    log10 probability under add-one word frequencies, ``score`` the model's. A
    null or empty text is an end alone. Repeated rows count each time. A text is scored
    by one task, however long it is. An empty table gives an empty one. Other columns are ignored.
    """
    held_part = trained & (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(10)) == 0)
    flagged = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"),
                          F.coalesce(held_part, F.lit(False)).alias("held_part"))
    flags = [(True, False), (True, True), (False, False)]
    sizes = {(r.trained, r.held_part): r for r in flagged.groupBy("trained", "held_part").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("texts")).collect()}
    held_ends = sizes[True, True].texts if (True, True) in sizes else 0
    ends = held_ends + (sizes[True, False].texts if (True, False) in sizes else 0)
    words = saved(word_counts(flagged), "words")
    seen, distinct, held = words.agg(F.sum("n"), F.count("*"), F.sum("held")).first()
    tokens, kinds = (seen or 0) + ends, distinct + (ends > 0)
    left, left_ends = tokens - (held or 0) - held_ends, ends - held_ends
    spelling = learned_spelling(words)
    model = WordModel(spelling, weight_of_counts(words, spelling, max(left - left_ends, 1)))

    # Blocks of texts with equal flags.
    block, blocks = F.lit(0), 0
    for own in flags:
        n = max(1, -(-(sizes[own].bytes or 0) // BLOCK_BYTES)) if own in sizes else 1
        block = F.when((F.col("trained") == own[0]) & (F.col("held_part") == own[1]),
                       F.pmod(F.xxhash64("doc_id"), F.lit(n)) + blocks).otherwise(block)
        blocks += n
    placed = _packed(flagged.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "trained", "held_part",
                                    block.cast("long").alias("block")))
    sums = saved(summed_keys(placed, blocks), "key-sums")

    def with_sums(rows: DataFrame, own: DataFrame, use, schema: str) -> DataFrame:
        return rows.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(use, schema)

    def compared(table: pa.Table, own: pa.Table) -> pa.Table:
        span = int(2 * _STEPS * _MOST) + 1
        codes = []
        for e in model.estimates(table, own, "left", left, left_ends):
            code = np.zeros(len(e.count), dtype=np.int64)
            for seen, share in zip(e.seen, e.share):
                with np.errstate(divide="ignore"):
                    steps = _in_steps(np.log2(share) - e.alone) + span // 2
                code = (code * 65 + np.where(seen > 0, _bucket(seen) + 1, 0)) * span + np.where(seen > 0, steps, 0)
            codes.append(code)
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        out = {"n": n}
        for i in ("2", "1"):
            code, out[f"steps{i}"] = np.divmod(code, span)
            code, out[f"seen{i}"] = np.divmod(code, 65)
            out[f"steps{i}"] = np.where(out[f"seen{i}"] > 0, out[f"steps{i}"] - span // 2, 0)
            out[f"seen{i}"] = out[f"seen{i}"] - 1
        return pa.table(out).select(["seen1", "seen2", "steps1", "steps2", "n"])

    weights = np.full(64, 0.5), np.full(64, 0.5)
    if held_ends and left > 0:
        keys = ["seen1", "seen2", "steps1", "steps2"]
        cases = with_sums(placed.where("held_part"), sums.where("left is not null"), compared, ", ".join(f"{k} long" for k in [*keys, "n"]))
        weights = context_weights(cases.groupBy(*keys).agg(F.sum("n").alias("n")).toArrow())  # bounded by buckets and steps

    def score(table: pa.Table, own: pa.Table) -> pa.Table:
        out = []
        for e in model.estimates(table, own, "n", tokens, ends):
            log2 = e.alone
            for weight, seen, share in zip(weights, e.seen, e.share):
                log2 = _mixed(share, weight[_bucket(seen)] * (seen > 0), log2)
            first = e.bounds[:-1]
            base = np.log10((e.count + 1) / (tokens + kinds + 1))
            out.append(np.stack([np.diff(e.bounds), *(np.add.reduceat(x, first) for x in ((e.count > 0).astype(int), base, log2 * np.log10(2)))]))
        n, n_known, base, model_score = np.concatenate(out, axis=1)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": n.astype(np.int64), "n_known": n_known.astype(np.int64),
                         "base_score": base, "score": model_score})

    return with_sums(placed, sums, score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
                     ).withColumn("train_tokens", F.lit(tokens).cast("long"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability; a seventh of the documents is held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scored(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
