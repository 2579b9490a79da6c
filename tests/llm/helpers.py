"""Small document tables for the text operators."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """One row for each text; a (doc_id, text) pair sets the id."""
    rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None if (i or 0) % 3 == 0 else "site", None) for i, t in rows], SCHEMA)


def words(chance, n, prefix="w"):
    return " ".join(f"{prefix}{chance.randrange(10_000)}" for _ in range(n))
