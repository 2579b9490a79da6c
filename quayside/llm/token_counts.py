"""Token counts by greedy longest match, from a linear-time automaton that builds no pieces.

The vocabulary's trie gets a failure link at every node: where the match goes on
after the longest pieces that fit have been taken off the node's text, and how
many pieces that takes. Counting a word is then one walk over its characters,
however often the greedy match would have to step back.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.pieces import SPACE, read_vocabulary
from quayside.llm.tables import free_names
from quayside.session import table_path

_MEMO_SIZE = 400_000


class TokenCounter:
    """Counts the greedy pieces of words.

    A character that is no piece itself counts as one piece for each of its
    UTF-8 bytes, so there is a way on from every node.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = set(pieces) - {""}
        cost = {char: len(char.encode()) for piece in pieces for char in piece} | dict.fromkeys(pieces, 1)
        self.next: list[dict[str, int]] = [{}]
        taken = [0]
        for piece, n in cost.items():
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    taken.append(0)
                node = self.next[node][char]
            taken[node] = n
        self.fail = [0] * len(self.next)
        self.popped = taken
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for char, child in self.next[node].items():
                waiting.append(child)
                if taken[child]:
                    continue
                back, count = self.fail[node], self.popped[node]
                while char not in self.next[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                self.fail[child], self.popped[child] = self.next[back][char], count
        self.memo: dict[str, int] = {}

    def count(self, word: str) -> int:
        follow, fail, popped = self.next, self.fail, self.popped
        count = node = 0
        for char in word:
            while char not in follow[node] and node:
                count += popped[node]
                node = fail[node]
            if char in follow[node]:
                node = follow[node][char]
            else:
                count += len(char.encode())
        while node:
            count += popped[node]
            node = fail[node]
        return count

    def count_text(self, text: str | None) -> tuple[int, int]:
        """Words and tokens of a text; frequent words are counted once and remembered."""
        words = [SPACE + w.decode() for w in (text or "").encode().split()]
        if len(self.memo) > _MEMO_SIZE:
            self.memo.clear()
        memo, tokens = self.memo, 0
        for word in words:
            n = memo.get(word)
            if n is None:
                n = memo[word] = self.count(word)
            tokens += n
        return len(words), tokens


def with_token_counts(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``, replacing columns of these names.

    Words are separated by ASCII white space and begin with U+2581 in the
    vocabulary. A null or empty text has no words and no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pd.DataFrame([counter.count_text(t) for t in texts], columns=["n_words", "n_tokens"])

    names = [c for c in docs.columns if c not in ("n_words", "n_tokens")]
    counts, = free_names(docs, "counts")
    return docs.select(*names, count("text").alias(counts)).select(*names, f"{counts}.n_words", f"{counts}.n_tokens")


def token_counted_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's number of words and tokens."""
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_counts(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"),
                             vocabulary.pieces).drop("text")
