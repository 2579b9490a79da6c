"""Secrets in texts: known formats by rule, others by a linear-chain conditional random field.

The field tags tokens as begin of a secret, inside or outside, from their shape,
the words around them and what kind of file the text looks like. It learns from
the secrets that the rules find in a sample of texts, each also with a made-up
value and another name, so that it knows a secret by more than the rules'
formats. Only long tokens with a digit, and values given to a name like that of
a secret, can be secrets; elsewhere every tag is "outside", so the chain is
decoded in the windows around these.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.sequence_models import LinearChain
from quayside.llm.spans import Span, apart, by_rule, count_of, listed, training_texts, with_spans
from quayside.session import table_path

KINDS = ("assign", "access", "hex", "other")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*[0-9][A-Za-z0-9+/_=-]*")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+=*|[^\sA-Za-z0-9]")
_NAME = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer|private", re.IGNORECASE)
_NAMED = re.compile(
    r"""(?<![A-Za-z])(?:(?:api|private|access|user|db)[_-]?)?"""
    r"""(?:pass(?:word|phrase|code|wd|key)?|pwd|secret|token|key|auth|credential|bearer|private)s?(?:[_-][A-Za-z0-9]{1,20})?"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,})""", re.IGNORECASE | re.ASCII)

SHORTEST, LONG, BEFORE, AFTER = 8, 12, 40, 12
TRAINING_TEXTS = 2_000


def rule_spans(text: str) -> list[Span]:
    found = [("assign", m.start(), m.end(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end(), True) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), True) for m in _HEX.finditer(text)]


def _windows(text: str) -> list[tuple[int, int]]:
    """Parts of the text around tokens that could be secrets; parts that touch are one."""
    windows: list[tuple[int, int]] = []
    found = [m.span() for m in _CANDIDATE.finditer(text) if m.end() - m.start() >= LONG]
    for a, b in sorted(found + [m.span(1) for m in _NAMED.finditer(text)]):
        begin, end = max(0, a - BEFORE), min(len(text), b + AFTER)
        if windows and begin <= windows[-1][1]:
            windows[-1] = windows[-1][0], max(end, windows[-1][1])
        else:
            windows.append((begin, end))
    return windows


def _file_kind(text: str) -> str:
    return "file:code" if 100 * sum(map(text.count, "={};")) > len(text) else "file:prose"


def _tokens(text: str, begin: int, end: int, file: str) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Places and features of the tokens in a window of a text of the kind ``file``."""
    places = [m.span() for m in _TOKEN.finditer(text, begin, end)]
    words = [text[a:b] for a, b in places]
    given = {m.start(1) for m in _NAMED.finditer(text, begin, end)}
    features = []
    for i, word in enumerate(words):
        kinds = (word.isdigit(), any(c.isdigit() for c in word), any(c.islower() for c in word), any(c.isupper() for c in word))
        shape = f"{min(len(word), 40) // 6}:{''.join('01'[k] for k in kinds)}"
        before = words[max(0, i - 4):i]
        features.append(["any", f"shape:{shape}", f"long:{len(word) >= LONG}:{kinds[1]}", f"spread:{len(set(word)) // 4}",
                         f"before:{before[-1] if before and not before[-1].isalnum() else 'word'}",
                         f"after:{words[i + 1] if i + 1 < len(words) and not words[i + 1].isalnum() else 'word'}",
                         f"named:{any(map(_NAME.search, before))}:{len(word) >= SHORTEST}",
                         f"given:{places[i][0] in given}", file])
    return places, features


def _tags(places: list[tuple[int, int]], values: list[tuple[int, int]]) -> list[int]:
    tags = []
    for a, b in places:
        hit = next((v for v in values if v[0] <= a and b <= v[1]), None)
        tags.append(0 if hit is None else 1 if a == hit[0] else 2 if tags and tags[-1] else 1)
    return tags


def fit_secret_model(docs: DataFrame, texts: int = TRAINING_TEXTS) -> LinearChain | None:
    """Learn from up to ``texts`` different texts, half of them with secrets by rule; None if the rules find nothing."""
    chance = random.Random(7)
    sequences, secrets = [], 0
    for text in training_texts(docs, rule_spans, "[0-9]{2}", texts):
        values = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        values += [s[1:3] for s in rule_spans(text) if s[0] != "assign"]
        file = _file_kind(text)
        for begin, end in _windows(text):
            places, features = _tokens(text, begin, end, file)
            tags = _tags(places, values)
            if not any(tags) and _NAME.search(text, begin, end):
                continue  # may be a secret that the rules don't know
            sequences.append((features, tags))
            if any(tags):
                secrets += 1
                # The same place with a made-up value and name.
                a, b = next(p for p, t in zip(places, tags, strict=True) if t)
                signs = chance.choice([string.ascii_letters + string.digits, string.ascii_lowercase + "-"])
                value = "".join(chance.choices(signs, k=chance.randint(SHORTEST, 44)))
                name = chance.choice(["auth", "credential", "private_key", "pwd", "bearer", "passphrase"])
                head = re.sub(r"[A-Za-z_]+(?=\W*$)", name, text[begin:a])
                other = head + value + text[b:end]
                places, features = _tokens(other, 0, len(other), _file_kind(other))
                sequences.append((features, _tags(places, [(len(head), len(head) + len(value))])))
    return LinearChain().fit(sequences) if secrets else None


def model_spans(text: str, model: LinearChain) -> list[Span]:
    found: list[Span] = []
    file = _file_kind(text)
    for begin, end in _windows(text):
        places, features = _tokens(text, begin, end, file)
        for (a, b), tag in zip(places, model.decode(features), strict=True):
            if tag == 2 and found and found[-1][2] <= a:
                found[-1] = ("other", found[-1][1], b, False)
            elif tag:
                found.append(("other", a, b, False))
    return [s for s in found if s[2] - s[1] >= SHORTEST]


def with_secrets(docs: DataFrame, model: LinearChain | None) -> DataFrame:
    """``docs`` with a column ``secrets``, replacing one of that name: spans by start, then by kind.

    What the rules find always stays; the model adds spans that overlap none
    of theirs. Null and empty texts have no secrets.
    """

    def finder():
        def search(text: str) -> list[Span]:
            spans = rule_spans(text)
            if model is not None:
                spans += apart(model_spans(text, model), spans)
            return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
        return search

    return with_spans(docs, "secrets", finder)


def secret_scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by rule, a hash of the rules' spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_secrets(docs, fit_secret_model(docs)).select(
        "doc_id", *(count_of("secrets", k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(by_rule("secrets")), 256).alias("base_sha256"), listed("secrets").alias("spans"))
