"""Cleaning a document collection for language-model training.

Each stage takes the documents that the one before kept, as written to Parquet,
and returns those that stay.  All but the last return the columns of the documents
table, whatever further columns it has.

A null text counts as empty, and the quality rules drop empty texts.  Of repeated rows
one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm import credentials, decontamination, nearcopies, quality, tokens
from incimart.session import materialize
from incimart.sources.tables import read_table


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if the table has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    ledger = _new_name(docs, "ledger")
    return quality.with_ledger(docs, out=ledger).where(quality.passes(F.col(ledger))).drop(ledger)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = _new_name(docs, "copies")
    return nearcopies.with_near_copies(docs, out=copies).where(F.col(copies)["first"]).drop(copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of the benchmark."""
    leaks = _new_name(docs, "leaks")
    found = decontamination.with_contamination(docs, read_table(spark, sf_dir, "benchmark"), out=leaks)
    return found.where(F.size(F.col(leaks)["word_spans"]) == 0).drop(leaks)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside the texts."""
    text = credentials.redact(F.col("text"), credentials.find_credentials(F.col("text")))
    return (docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = tokens.read_ranks(tokens.default_ranks_path())
    ids = docs.select("doc_id", "source", "lang", tokens.encoder(ranks)(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_credentials),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
