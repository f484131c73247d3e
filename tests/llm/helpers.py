"""Small tables that the tests build, with rows that often break text code."""

from __future__ import annotations

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: no text, odd white space, several scripts, repeated rows and a very long word.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two", "é ü x y\tz\x0b.", "日本語 テキスト 🙂🙂", "aaaa aaaa aaaa aaaa aaaa aaaa",
             "x" * 70_000, "same line\nsame line\n\n same line\nsame line", "\x00nul \x1c sep", "CAPS AND MORE CAPS!!"]


def documents(spark, texts, **columns):
    """A documents table with ids from 0 (the last row comes twice) and extra columns."""
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-1:], DOCS_SCHEMA)
    from pyspark.sql import functions as F
    for name, value in columns.items():
        df = df.withColumn(name, F.lit(value))
    return df


def table_texts(spark, folder, column="text", table="documents"):
    return [r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(column).collect()]
