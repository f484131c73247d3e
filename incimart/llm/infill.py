"""Fill-in-the-middle form of texts, kept in seekable compressed frames.

A text is cut at two places into prefix, middle and suffix, which then stand in
another order behind marks, so that a model learns to fill in the middle:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
* ``plain``: the text as it is.  Empty texts and texts that hold a mark stay plain,
  and so does a share of the others.

A framed text is a list of frames.  Each frame holds up to ``FRAME_CHARS`` code points
as a zstandard frame of its own, with the number of code points up to its end.  A part of a
text is found by these numbers.  Only the frames that a cut goes through are
decompressed; all others move to their new place as they are.  Readers
decompress one frame after another, so long texts need little memory.

The cuts and the form follow from the document id alone.  A null text counts as
empty, and a null id as an empty one.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from incimart.session import materialize
from incimart.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT, SPM_PERCENT = 10, 20
FRAME_CHARS = 1 << 16

FRAMES = ArrayType(StructType().add("end", LongType()).add("data", BinaryType()))
Frames = list[dict]


def frames_of(parts: Iterable[str | dict], size: int = FRAME_CHARS) -> Frames:
    """A framed text from strings and finished frames (``chars, data``) in order."""
    compress = zstandard.ZstdCompressor(level=1).compress
    frames, end = [], 0
    for finished, run in itertools.groupby(parts, key=lambda p: isinstance(p, dict)):
        if not finished:
            text = "".join(run)
            run = ({"chars": len(piece := text[a:a + size]), "data": compress(piece.encode())} for a in range(0, len(text), size))
        for piece in run:
            end += piece["chars"]
            frames.append({"end": end, "data": piece["data"]})
    return frames


def read_frame(frame: dict) -> str:
    return zstandard.ZstdDecompressor().decompress(frame["data"]).decode()


def select(frames: Frames, start: int, end: int) -> Iterator[str | dict]:
    """Code points ``start`` to ``end``: whole frames as they are, cut ones as text."""
    at = bisect.bisect_right(frames, start, key=lambda f: f["end"])
    while start < end:
        begin, stop = frames[at - 1]["end"] if at else 0, frames[at]["end"]
        if start == begin and stop <= end:
            yield {"chars": stop - begin, "data": frames[at]["data"]}
        else:
            yield read_frame(frames[at])[start - begin:end - begin]
        start, at = stop, at + 1


def rearrange(frames: Frames, form: str, first: int | None, second: int | None) -> Frames:
    """The framed text in the given form, cut after ``first`` and ``second`` code points."""
    if form == "plain":
        return frames
    prefix, middle = select(frames, 0, first), select(frames, first, second)
    suffix = select(frames, second, frames[-1]["end"])
    heads = [PREFIX, *prefix, SUFFIX, *suffix] if form == "psm" else [SUFFIX, *suffix, PREFIX, *prefix]
    return frames_of([*heads, MIDDLE, *middle])


def restore(frames: Frames, form: str) -> Frames:
    """The original text from its rearranged form.  The marks are searched in the text."""
    if form == "plain":
        return frames
    places, before, at = {}, "", 0
    for frame in frames:
        text = before + read_frame(frame)
        for mark in MARKS:
            if mark not in places and (found := text.find(mark)) >= 0:
                places[mark] = at - len(before) + found
        before, at = text[-2:], frame["end"]
    bounds = sorted(places.values()) + [at]
    part = {mark: select(frames, place + len(mark), bounds[bounds.index(place) + 1]) for mark, place in places.items()}
    return frames_of([*part[PREFIX], *part[MIDDLE], *part[SUFFIX]])


def sha256_of(frames: Frames) -> str:
    """Hash of the whole text, read frame by frame."""
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(zstandard.ZstdDecompressor().decompress(frame["data"]))
    return digest.hexdigest()


_FRAMES_ARROW = pa.list_(pa.struct([("end", pa.int64()), ("data", pa.binary())]))


@F.arrow_udf(FRAMES)
def to_frames(texts: pa.Array) -> pa.Array:
    """Column function: the text as frames; a null text has none."""
    return pa.array([frames_of([t.as_py() or ""]) for t in texts], _FRAMES_ARROW)


@F.arrow_udf(FRAMES)
def to_form(frames: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Column function: ``rearrange`` for every row."""
    return pa.array([rearrange(*(x.as_py() for x in row)) for row in zip(frames, form, first, second)], _FRAMES_ARROW)


@F.arrow_udf(StringType())
def to_text(frames: pa.Array) -> pa.Array:
    """Column function: the text of the frames."""
    return pa.array(["".join(map(read_frame, f.as_py())) for f in frames], pa.string())


@F.arrow_udf(StructType().add("output", StringType()).add("restored", StringType()))
def digests(frames: pa.Array, form: pa.Array) -> pa.Array:
    """Column function: hashes of a rearranged text and of the original rebuilt from it."""
    rows = []
    for row, kind in zip(frames, form):
        row = row.as_py()
        rows.append({"output": sha256_of(row), "restored": sha256_of(restore(row, kind.as_py()))})
    return pa.array(rows, pa.struct([("output", pa.string()), ("restored", pa.string())]))


def _draw(doc_id: Column, k: int) -> Column:
    """The k-th unsigned 32-bit number that belongs to a document."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("bigint")


def with_infill(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "infill") -> DataFrame:
    """Add the struct column ``out``: ``n`` code points, ``form``, the lengths
    ``prefix_chars`` and ``middle_chars`` (null if plain) and the framed ``output``.  A
    column already called ``out`` is replaced."""
    names = [c for c in docs.columns if c != out]
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.char_length(body).cast("bigint")
    cut = [F.pmod(_draw(F.col(doc_id), k), n + 1) for k in (1, 2)]
    plain = (n == 0) | (_draw(F.col(doc_id), 3) % 100 >= 100 - PLAIN_PERCENT)
    for mark in MARKS:
        plain |= F.contains(body, F.lit(mark))
    form = F.when(plain, "plain").when(_draw(F.col(doc_id), 4) % 100 < SPM_PERCENT, "spm").otherwise("psm")
    framed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c != text]).alias("doc") if names != [text] else F.lit(None).alias("doc"),
                         n.alias("n"), form.alias("form"), F.least(*cut).alias("first"), F.greatest(*cut).alias("second"),
                         F.col(text).isNull().alias("missing"), to_frames.asNondeterministic()(F.col(text)).alias("frames"))
    framed = materialize(framed, "infill/frames")
    cuts = [F.when(F.col("form") != "plain", x) for x in (F.col("first"), F.col("second") - F.col("first"))]
    texts = F.when(~F.col("missing"), to_text("frames"))
    return framed.select(*[(texts if c == text else F.col("doc")[c]).alias(c) for c in names],
                         F.struct("n", "form", cuts[0].alias("prefix_chars"), cuts[1].alias("middle_chars"),
                                  to_form("frames", "form", "first", "second").alias("output")).alias(out))


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and hashes of the rearranged and the rebuilt text of every document."""
    made = with_infill(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return (made.withColumn("sha256", digests("output", "form"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256.output").alias("output_sha256"),
                    F.col("sha256.restored").alias("restored_sha256")))
