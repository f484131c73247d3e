"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) can
be applied, compared or changed later without reading the texts again.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words; it fails the rule on length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incimart.llm.textbytes import (SPACE, by_blocks, byte_class, hash_runs, hash_windows, repeated, runs,
                                    sum_by_row, utf8_bytes, window_starts)
from incimart.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
            "n_plain_words", "dup_line_chars")
REPEAT_WINDOW = 3

# Rule name -> condition under which a document fails it.  A rule's bit is its
# place in this table, so new rules go at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 10 * m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "few_plain_words": lambda m: 10 * m["n_plain_words"] < 8 * m["n_words"],
    "capitals": lambda m: 10 * m["n_capitals"] > 3 * m["n_letters"],
    # By the share of the text: one short line that comes twice is nothing odd in a text of few lines.
    "repeated_line_text": lambda m: 10 * m["dup_line_chars"] > 3 * m["word_chars"],
}

# Policy version -> the rules that reject a document under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbols", "short_words", "long_words", "repeated_lines", "few_plain_words", "capitals"),
    "2024-2": ("few_words", "repeated_words", "symbols", "short_words", "long_words", "repeated_line_text", "few_plain_words", "capitals"),
}
DEFAULT_POLICY = "2024-2"

_SYMBOL = byte_class(lambda b: chr(b) in "#*$%&|<>")
_CONTINUED = byte_class(lambda b: 0x80 <= b < 0xC0)
_CAPITAL = byte_class(lambda b: 65 <= b <= 90)
_LETTER = byte_class(lambda b: 65 <= b <= 90 or 97 <= b <= 122 or b >= 0xC0)


def _measure_block(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    count = lambda flags: sum_by_row(flags, offsets)
    in_word = ~SPACE[data]
    words = runs(in_word, offsets)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])

    windows = window_starts(words.first, REPEAT_WINDOW)
    keys = hash_windows(hash_runs(data, words.starts, words.ends), windows, REPEAT_WINDOW)
    rows = words.rows()
    # The row goes into the key: a window repeats only within its own text.
    again = windows[repeated(keys ^ (rows[windows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    in_repeat = np.zeros(len(words.starts), bool)
    for k in range(REPEAT_WINDOW):
        in_repeat[again + k] = True

    lines = runs(data != 10, offsets)
    in_word &= ~_CONTINUED[data]
    line_chars = np.concatenate([[0], np.cumsum(in_word)])
    line_chars = line_chars[lines.ends] - line_chars[lines.starts]
    has_word = line_chars > 0
    line_rows = lines.rows()
    line_keys = hash_runs(data, lines.starts, lines.ends) ^ (line_rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    later = np.ones(len(line_keys), bool)
    later[np.unique(line_keys, return_index=True)[1]] = False

    measured = {
        "n_words": np.diff(words.first),
        "word_chars": count(in_word),
        "n_symbols": count(_SYMBOL[data]),
        "n_lines": sum_by_row(has_word, lines.first),
        "n_dup_lines": sum_by_row(has_word & later, lines.first),
        "n_repeat_words": sum_by_row(in_repeat, words.first),
        "n_letters": count(_LETTER[data]),
        "n_capitals": count(_CAPITAL[data]),
        "n_plain_words": sum_by_row(letters[words.ends] > letters[words.starts], words.first),
        "dup_line_chars": sum_by_row(np.where(later, line_chars, 0), lines.first),
    }
    return pa.StructArray.from_arrays([pa.array(measured[m], pa.int64()) for m in MEASURES], names=list(MEASURES))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    return by_blocks(texts, _measure_block)


def with_ledger(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the ledger as the struct column ``out``: the measurements and
    ``failed``, whose bit i is set if the i-th rule of ``RULES`` fails.  A
    column already called ``out`` is replaced."""
    measured = docs.withColumn(out, _measure.asNondeterministic()(F.col(text)))
    m = F.col(out)
    failed = sum((F.when(fails(m), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn(out, m.withField("failed", failed.cast("bigint")))


def rule_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(ledger: Column, policy: str = DEFAULT_POLICY) -> Column:
    """Whether a document breaks none of the policy's rules."""
    return ledger["failed"].bitwiseAND(F.lit(rule_mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str = DEFAULT_POLICY, ledger: str = "quality") -> DataFrame:
    """Per rule of the policy: documents that fail it (``n_failed``) and those
    that only this rule rejects (``n_only``), which dropping the rule would
    bring back.  Works on the counts of distinct bit patterns."""
    mask = rule_mask(policy)
    patterns = (ledgers.groupBy(F.col(ledger)["failed"].bitwiseAND(F.lit(mask)).alias("failed"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit"))
                                for r in POLICIES[policy]]))
    return (patterns.select("failed", "n", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    q = F.col("quality")
    return (with_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", *[q[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    (~passes(q, "base")).alias("base_failed"), passes(q).alias("kept"), q["failed"].alias("failed_rules")))
