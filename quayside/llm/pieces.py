"""SentencePiece encoding and decoding with the best segmentation by piece scores.

A text's segmentation is the one whose pieces have the largest sum of scores.
Short texts are encoded where they are. A long text is split into chunks that
different tasks encode, as a max-plus parallel scan:

1. A piece may reach over a chunk's end by a few characters. Each chunk yields
   a transfer matrix: the best score for entering with the first ``i``
   characters already taken and leaving with a piece that reaches ``j``
   characters into the next chunk.
2. These matrices are combined over the chunks, where scores add and
   alternatives take the maximum; this fixes the states at all boundaries. A
   text's matrices are far smaller than the text.
3. Every chunk is then segmented on its own between its two boundary states.

Spaces are written as U+2581 and a text begins with one, as SentencePiece does.
Characters that the vocabulary lacks become one byte piece for each UTF-8 byte,
so decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import saved
from quayside.session import table_path

CHUNK_CHARS = 20_000
SPACE = "▁"
# Stands for a U+2581 of the text itself; no text can hold a lone surrogate.
OWN_SPACE = "\udc01"
_WORD_END = re.compile("(?<=[^ ]) ")
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MEMO_SIZE = 250_000

Matrix = dict[tuple[int, int], float]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with integer scores, the ids of the byte pieces, and each id's bytes."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    byte_score: int
    spelled: tuple[bytes, ...]
    longest: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Scores are thousandths of a natural logarithm. A BPE model has whole
    numbers as scores, which only order its pieces; these then get the
    probability that Zipf's law gives their place in that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = all(model.get_score(i).is_integer() for i in plain)
    if ranked:
        plain.sort(key=lambda i: (-model.get_score(i), i))
    harmonic = math.log(len(plain)) + 0.5772
    pieces, spelled = {}, [b""] * size
    for rank, i in enumerate(plain):
        piece = model.id_to_piece(i)
        score = -math.log((rank + 1) * harmonic) if ranked else model.get_score(i)
        pieces[piece] = (i, round(1000 * score))
        spelled[i] = piece.replace(SPACE, " ").encode()
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_file} has no byte pieces")
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError(f"{model_file} has pieces that go over the end of a word")
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Vocabulary(pieces, tuple(byte_ids), min(s for _, s in pieces.values()) - 1000, tuple(spelled), max(map(len, pieces)))


def written(text: str, first: bool = True) -> str:
    """The text as the pieces write it."""
    return SPACE * first + text.replace(SPACE, OWN_SPACE).replace(" ", SPACE)


class Encoder:
    """Segments written text; units (a word with the spaces before it) are looked up once and remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.letters = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.memo: dict[str, tuple[int, ...]] = {}

    def _paths(self, text: str, begin: int, end: int) -> tuple[list[float], list[int]]:
        """Best score of each place reached from ``begin`` by pieces that start before ``end``, and the place before it."""
        size = len(text)
        best, before = [-math.inf] * (size + 1), [0] * (size + 1)
        best[begin] = 0
        found = self.automaton.iter(text, begin, size)
        if not self.letters.issuperset(text):
            unknown = [(at, (1, self.vocabulary.byte_score * len(self._spelled(text[at]))))
                       for at in range(begin, size) if text[at] not in self.letters]
            found = sorted([*found, *unknown], key=itemgetter(0))
        for last, (length, score) in found:  # in the order of their ends, the longest first
            at = last + 1 - length
            if at < end and best[at] + score > best[last + 1]:
                best[last + 1], before[last + 1] = best[at] + score, at
        return best, before

    def _spelled(self, char: str) -> tuple[int, ...]:
        return tuple(self.vocabulary.byte_ids[b] for b in (SPACE if char == OWN_SPACE else char).encode())

    def between(self, text: str, begin: int, end: int, stop: int) -> tuple[int, ...]:
        """Ids of the best segmentation from ``begin`` to ``stop`` with no piece starting at ``end`` or later."""
        _, before = self._paths(text, begin, end)
        places = [stop]
        while places[-1] != begin:
            places.append(before[places[-1]])
        places.reverse()
        ids: list[int] = []
        for at, to in zip(places, places[1:]):
            piece = self.vocabulary.pieces.get(text[at:to])
            ids.extend((piece[0],) if piece else self._spelled(text[at]))
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole written text."""
        ids: list[int] = []
        memo = self.memo
        for unit in _UNITS.findall(text):
            own = memo.get(unit)
            if own is None:
                if len(memo) >= _MEMO_SIZE:
                    memo.clear()
                own = memo[unit] = self.between(unit, 0, len(unit), len(unit))
            ids.extend(own)
        return ids

    def _cuts(self, text: str, end: int) -> tuple[int, int] | None:
        """First and last place up to ``end`` that no piece goes over: after a word, before spaces."""
        first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, 1, end)
        if not first:
            return None
        last = end - 1
        while not (text[last] == SPACE and text[last - 1] != SPACE):
            last -= 1
        return first.start(), last

    def transfer(self, text: str, end: int, first: bool, last: bool) -> Matrix:
        """Best scores by (entry, exit) of the chunk ``text[:end]``; what follows ``end`` is only looked at.

        Scores leave out the part between the first and the last cut, which
        is the same for every entry and exit.
        """
        entries = [0] if first else range(self.vocabulary.longest)
        cuts = self._cuts(text, end)
        matrix: Matrix = {}
        if cuts is None:
            for entry in entries:
                if entry > end:  # the piece goes over this whole chunk
                    matrix[entry, entry - end] = 0
                else:
                    best, _ = self._paths(text, entry, end)
                    matrix.update({(entry, leave): score for leave, score in enumerate(best[end:]) if score > -math.inf})
        else:
            tail, _ = self._paths(text[cuts[1]:], 0, end - cuts[1])
            for entry in entries:
                if entry <= cuts[0]:
                    head = self._paths(text[:cuts[0]], entry, cuts[0])[0][cuts[0]]
                    matrix.update({(entry, leave): head + score for leave, score in enumerate(tail[end - cuts[1]:])
                                   if score > -math.inf})
        return {k: v for k, v in matrix.items() if not last or k[1] == 0}

    def encode_chunk(self, text: str, end: int, entry: int, leave: int) -> list[int]:
        cuts = self._cuts(text, end)
        if cuts is None:
            return list(self.between(text, entry, end, end + leave))
        first, last = cuts
        return [*self.between(text[:first], entry, first, first), *self.encode(text[first:last]),
                *self.between(text[last:], 0, end - last, end - last + leave)]


def combine(a: Matrix, b: Matrix) -> Matrix:
    """The transfer matrix of two neighbouring chunks."""
    out: Matrix = {}
    for (entry, middle), x in a.items():
        for (start, leave), y in b.items():
            if start == middle and x + y > out.get((entry, leave), -math.inf):
                out[entry, leave] = x + y
    return out


def boundary_states(matrices: list[Matrix]) -> list[int]:
    """The states at all chunk boundaries of one text, from its begin to its end (both 0)."""
    upto = [{(0, 0): 0}]
    for matrix in matrices:
        upto.append(combine(upto[-1], matrix))
    states = [0]
    for before, matrix in zip(reversed(upto[:-1]), reversed(matrices), strict=True):
        states.append(max((before[0, s] + score, -s) for (s, leave), score in matrix.items()
                          if leave == states[-1] and (0, s) in before)[1] * -1)
    return states[::-1]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that the ids stand for."""
    return b"".join(map(vocabulary.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def chunk_ends(text: str, chunk_chars: int) -> list[int]:
    """Where the chunks of a text end: after a word, or, if none ends within another chunk's length, inside one.

    No piece goes over the end of a word, so there the pieces are the same as in an uncut text.
    """
    ends = []
    while (at := ends[-1] if ends else 0) + chunk_chars < len(text):
        cut = at + chunk_chars
        word_end = _WORD_END.search(text, cut, cut + chunk_chars)
        ends.append(word_end.start() if word_end else cut)
    return [*ends, len(text)]


def _long_text_pieces(texts: DataFrame, shared, chunk_chars: int) -> DataFrame:
    """(key, pieces) of the long texts in (key, text), by the parallel scan."""
    ahead = shared.value.longest

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                cuts = chunk_ends(text, chunk_chars)
                for chunk, (at, end) in enumerate(zip([0, *cuts], cuts)):
                    yield pd.DataFrame({"key": [key], "chunk": [chunk], "chars": [end - at], "last": [end == len(text)],
                                        "part": [text[at:end + ahead]]})

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                first = row.chunk == 0
                matrix = encoder.transfer(written(row.part, first), row.chars + first, first, row.last)
                yield pd.DataFrame({"key": [row.key], "chunk": [row.chunk], "matrix": [[(*k, v) for k, v in matrix.items()]]})

    def states(matrices: pd.DataFrame) -> pd.DataFrame:
        matrices = matrices.sort_values("chunk")
        at = boundary_states([{(r["entry"], r["leave"]): r["score"] for r in m} for m in matrices["matrix"]])
        return pd.DataFrame({"key": matrices["key"], "chunk": matrices["chunk"], "entry": at[:-1], "leave": at[1:]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode_chunk(written(r.part, r.chunk == 0), r.chars + (r.chunk == 0), r.entry, r.leave)
                   for r in batch.itertuples()]
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "ids": ids})

    chunks = saved(texts.mapInPandas(split, "key string, chunk long, chars long, last boolean, part string")
                   .repartition("key", "chunk"), "text-chunks")
    matrices = chunks.mapInPandas(
        transfer, "key string, chunk long, matrix array<struct<entry: int, leave: int, score: long>>")
    entered = matrices.groupBy("key").applyInPandas(states, "key string, chunk long, entry int, leave int")
    return (chunks.join(entered, ["key", "chunk"]).mapInPandas(encode, "key string, chunk long, ids array<int>")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("key", F.flatten("parts.ids").alias("pieces")))


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS, checked: bool = False) -> DataFrame:
    """``docs`` with a column ``pieces``, the ids of the best segmentation of ``text``.

    A null text has null pieces and an empty one has none. Equal long texts
    are encoded once; other repeated rows each get their pieces. Of segmentations with
    equal scores, the one with the longest last piece counts. An empty table gives an empty
    one. With ``checked``, ``restored`` says whether decoding the pieces gives back the
    text. Existing columns of these names are replaced; all other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for texts in batches:
            ids = [None if t is None else encoder.encode(written(t)) if t else [] for t in texts]
            restored = [None if not checked else t is None or decode(own, shared.value) == t for own, t in zip(ids, texts)]
            yield pd.DataFrame({"pieces": ids, "restored": restored}, dtype=object)

    added = ["pieces", "restored"] if checked else ["pieces"]
    names = [c for c in docs.columns if c not in added]
    row = F.struct(*names).alias("row")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).select(row, encode("text").alias("found")).select("row", *[f"found.{c}" for c in added])
    long = docs.where(is_long).select(row, F.sha2("text", 256).alias("key"))
    ids = _long_text_pieces(docs.where(is_long).select(F.sha2("text", 256).alias("key"), "text").dropDuplicates(["key"]), shared, chunk_chars)
    long = long.join(ids, "key").select("row", "pieces")
    if checked:
        long = long.withColumn("restored", decoded(F.col("pieces"), vocabulary).eqNullSafe(F.col("row.text")))
    return short.union(long).select(*[F.col("row")[c].alias(c) for c in names], *added)


def decoded(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The texts that arrays of piece ids stand for; null for null."""
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def restore(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode(x.tolist(), shared.value) for x in ids], dtype=object)

    return restore(pieces)


def piece_encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_pieces(docs, vocabulary, checked=True).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
