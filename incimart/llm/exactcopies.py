"""Exact copies found with an extendible-hash index.

Texts are equal if they match after every run of white space became one space.  A
text's key is its 64-bit hash.

The index is a table in the shared checkpoint folder with an entry for each different
text.  Its directory maps the leading
bits of a key to a bucket.  A bucket that holds too many entries is split by one more
bit, and the directory doubles with it, until every bucket fits.  So each bucket is a
range of keys, and one task owns it.  Different texts with the same key follow each
other in a chain.  They are told apart by their bytes.

The texts are moved once, whatever the share of copies.  One text may make up a large
part of the table: its copies are counted before they are moved, and their rows look up
the index from many tasks.

A null text counts as empty.  A null id is never the smallest unless all ids of the
copies are null.  If rows share id and text, one of them stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.session import materialize
from incimart.sources.tables import read_table

BUCKET_ENTRIES = 20_000
# Bits that the directory may grow beyond those that evenly spread keys need.
SPARE_BITS = 4
# White space that is not already a single space.
_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def spread(doc_id: Column, ways: int) -> Column:
    """Deals the rows of one key to ``ways`` groups."""
    return F.pmod(F.xxhash64(doc_id), F.lit(ways))


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory (``slot, bucket``) for a table of distinct ``key``s, and its depth.

    A slot is the first ``depth`` bits of a key.  Buckets are numbered like the nodes of
    a binary tree: 1 holds all keys, and bucket b is split into 2b and 2b + 1."""
    depth = max(1, math.ceil(math.log2(keys.count() / capacity + 1)) + SPARE_BITS)
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    above = F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda k: F.call_function("shiftright", F.col("slot") + (1 << depth), k))
    holders = slots.select("slot", "n", F.explode(above).alias("bucket"))
    fitting = holders.groupBy("bucket").agg(F.sum("n").alias("n")).where((F.col("n") <= capacity) | (F.col("bucket") >= 1 << depth))
    return holders.join(fitting.select("bucket"), "bucket").groupBy("slot").agg(F.min("bucket").alias("bucket")), depth


def copies_index(texts: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index ``bucket, key, chain, text_sha256, keep_id, group_size`` for texts given as
    ``doc_id, key, body``."""
    # Grouping by the text itself compares bytes; copies inside a task are counted there.
    entries = (texts.groupBy("key", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = materialize(entries, "exactcopies/entries")
    directory, depth = bucket_directory(entries.select("key").distinct(), capacity)
    chained = Window.partitionBy("bucket", "key").orderBy(F.asc_nulls_last("keep_id"), "text_sha256")
    return materialize(entries.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(directory, "slot").drop("slot")
                       .repartition("bucket").withColumn("chain", F.row_number().over(chained)), "exactcopies/index")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    ways = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalized(F.col(text)).alias("body"))
    texts = texts.select("doc_id", "body", F.xxhash64("body").alias("key"), spread(F.col("doc_id"), ways).alias("part"))
    rows = materialize(texts.select("doc_id", "key", "part", F.sha2("body", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
                       "exactcopies/rows")
    same_text = Window.partitionBy("key", "text_sha256")
    places = (rows.groupBy("key", "text_sha256", "part")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"))
              .withColumn("n", F.sum("n").over(same_text)).where("n > 1")
              .select("key", "text_sha256", "part", F.min("first").over(same_text)["row"].alias("first_row")))
    index = copies_index(texts, capacity)
    found = places.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
    return (rows.join(found, ["key", "text_sha256", "part"], "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays, for every document."""
    return exact_copies(read_table(spark, data_dir, "documents"))
