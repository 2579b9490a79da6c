"""Personal data in texts: known formats by rule, others by a semi-Markov conditional random field.

The field scores whole candidate spans (their shape, number of digits, check
digit and what surrounds them) and chooses boundaries and types together, with
spans of bounded length. It learns from what the rules find in a sample of
texts. Personal data of these types needs a digit or an ``@``, so only runs of
words with one are searched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.sequence_models import SemiMarkov
from quayside.llm.spans import Span, apart, by_rule, count_of, listed, training_texts, with_spans
from quayside.session import table_path

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never begins inside a number, so the first condition only saves time.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REGION = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:\x20[^\s0-9@]*[0-9@]\S*)*")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")

# A digit's value, and the digit sum of twice that.
_PLAIN = bytes.maketrans(b"0123456789", bytes(range(10)))
_DOUBLED = bytes.maketrans(b"0123456789", bytes([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))

LONGEST = 14
TRAINING_TEXTS = 2_000


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    backwards = digits.encode()[::-1]
    return (sum(backwards[::2].translate(_PLAIN)) + sum(backwards[1::2].translate(_DOUBLED))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Mail addresses, found from their ``@`` so that long words cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        host = _HOST.match(text, at) if begin < at else None
        if host:
            found.append((begin, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    return found


def rule_spans(text: str) -> list[Span]:
    spans = [("email", *s, True) for s in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span(), True) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span(), True))
    return spans + [("phone", *m.span(), True) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _tokens(text: str, begin: int, end: int) -> list[tuple[int, int]]:
    """Places of the tokens in a part of the text."""
    return [m.span() for m in _TOKEN.finditer(text, begin, end)]


def _features(text: str, a: int, b: int) -> tuple[str, ...]:
    """Features of the whole span from ``a`` to ``b``."""
    own = text[a:b]
    digits = _digits(own)
    shape = re.sub(r"9+", "9", re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", own)))
    around = f"{text[a - 1:a].isalnum()}{text[b:b + 1].isalnum()}"
    return ("any", f"shape:{shape}", f"digits:{len(digits)}:{'@' in own}", f"around:{around}",
            f"check:{len(digits) >= 13 and passes_luhn(digits)}:{own.isdigit()}",
            f"ends:{own[0] if not own[0].isalnum() else 'x'}{own[-1] if not own[-1].isalnum() else 'x'}")


def _regions(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _REGION.finditer(text)]


def fit_personal_data_model(docs: DataFrame, texts: int = TRAINING_TEXTS) -> SemiMarkov | None:
    """Learn from up to ``texts`` different texts, half of them with data by rule; None if the rules find nothing."""
    sequences, found = [], 0
    for text in training_texts(docs, rule_spans, "[0-9@]", texts):
        known = rule_spans(text)
        for begin, end in _regions(text):
            places = _tokens(text, begin, end)
            spans = {(i, j): _features(text, places[i][0], places[j - 1][1])
                     for i in range(len(places)) for j in range(i + 1, min(i + LONGEST, len(places)) + 1)}
            first, last = {a: i for i, (a, _) in enumerate(places)}, {b: i + 1 for i, (_, b) in enumerate(places)}
            types, free = {}, 0
            for kind, a, b, _ in sorted(known, key=lambda s: (s[1], -s[2])):
                span = first.get(a, -1), last.get(b, -1)
                if span in spans and span[0] >= free:
                    types[span] = KINDS.index(kind) + 1
                    free = span[1]
            found += len(types)
            sequences.append((len(places), spans, types))
    return SemiMarkov(len(KINDS), LONGEST).fit(sequences) if found else None


def model_spans(text: str, model: SemiMarkov) -> list[Span]:
    spans: list[Span] = []
    for begin, end in _regions(text):
        places = _tokens(text, begin, end)
        spans += [(KINDS[kind - 1], places[i][0], places[j - 1][1], False)
                  for i, j, kind in model.decode(
                      len(places), lambda i, j: _features(text, places[i][0], places[j - 1][1]))]
    return spans


def with_personal_data(docs: DataFrame, model: SemiMarkov | None) -> DataFrame:
    """``docs`` with a column ``personal_data``, replacing one of that name: spans by kind, then by start.

    What the rules find always stays; the model adds spans that overlap none
    of theirs. Null and empty texts have none.
    """

    def finder():
        def search(text: str) -> list[Span]:
            spans = rule_spans(text)
            if model is not None:
                spans += apart(model_spans(text, model), spans)
            return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        return search

    return with_spans(docs, "personal_data", finder)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by rule, a hash of the rules' spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_personal_data(docs, fit_personal_data_model(docs)).select(
        "doc_id", *(count_of("personal_data", k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(by_rule("personal_data")), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
