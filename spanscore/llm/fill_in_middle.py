"""Move the middle of texts to their end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix, and written with a mark before
each part as ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or
``<S>suffix<P>prefix<M>middle`` (form ``spm``).  A batch of texts is handled as
one array of bytes: a scan finds the cuts, a difference array holds how far
each part moves, its running sum gives every byte its place in the output, and
one scatter writes them all.  A gather along the same kind of sums restores
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanscore.llm.common import map_rows, table

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARK = 3
#: The parts of each form in the order of the output.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Texts are handled together up to this many bytes; a longer text is handled alone.
GROUP_BYTES = 1 << 22


def choices(key: Column, seed: int, rate: int, spm_rate: int) -> dict[str, Column]:
    """Four numbers drawn for a row: where to cut, and the form, unless the text rules it out."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    form = F.when(draw[2] % 100 >= rate, "plain").when(draw[3] % 100 < spm_rate, "spm").otherwise("psm")
    return {"first": draw[0], "second": draw[1], "form": form}


def groups(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring texts as (rows, bytes, bounds); NULL is empty."""
    texts = texts.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + GROUP_BYTES, side="right")) - 1)
        yield slice(row, last), content[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def token_ends(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens end: behind each word, and behind white space that ends a text."""
    space = (content == 32) | ((content >= 9) & (content <= 13))
    closing = np.zeros(len(content), bool)
    closing[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(closing | (~space & np.append(space[1:], True))) + 1


def displaced(content: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For every byte, where its part moves: part ``i`` goes from ``starts[i]`` to ``targets[i]``.

    Parts are given in the order of ``starts`` and cover ``content``; empty
    parts may share a start with the next one.
    """
    moves = np.zeros(len(content) + 1, np.int64)
    np.add.at(moves, starts, np.diff(targets - starts, prepend=0))
    return np.arange(len(content)) + np.cumsum(moves[:-1])


def joined(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return whole.cast(pa.large_string()).cast(pa.string())


def rearranged(content: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> dict:
    """Cut and write the texts of one group."""
    starts, ends = bounds[:-1], bounds[1:]
    tokens = token_ends(content, bounds)
    before = np.searchsorted(tokens, bounds, side="right")
    n = np.diff(before)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    behind = np.append(tokens, 0)  # an entry for groups without a token
    cut, end = (np.where(c > 0, behind[before[:-1] + c - 1], starts) for c in cuts)
    moved = form != "plain"
    lengths = ends - starts + len(ORDERS["psm"]) * MARK * moved
    at = np.cumsum(lengths) - lengths
    size = {"prefix": cut - starts, "middle": end - cut, "suffix": ends - end}
    place = {part: at.copy() for part in size}  # a plain text keeps its order
    place["middle"] += size["prefix"]
    place["suffix"] += size["prefix"] + size["middle"]
    output = np.empty(int(lengths.sum()), np.uint8)
    for name, order in ORDERS.items():
        rows, here = form == name, at.copy()
        for part in order:
            output[here[rows, None] + np.arange(MARK)] = np.frombuffer(MARKS[part], np.uint8)
            place[part] = np.where(rows, here + MARK, place[part])
            here += MARK + size[part]
    parts = np.stack([starts, cut, end], axis=1).ravel()
    output[displaced(content, parts, np.stack([place["prefix"], place["middle"], place["suffix"]], axis=1).ravel())] = content
    chars = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
    return {"n_tokens": n, "prefix_chars": pa.array(chars[cut] - chars[starts], mask=~moved),
            "middle_chars": pa.array(chars[end] - chars[cut], mask=~moved), "output": joined(output, lengths)}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
                   spm_rate: int = 80) -> DataFrame:
    """``docs`` with ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A token is a word with the white space before it; white space at the end
    of a text is a token too.  Both cuts lie between tokens.  ``rate`` percent
    of the texts are rearranged, ``spm_rate`` percent of these with the suffix
    first; the others stay ``plain`` and have NULL part lengths.  The draws
    depend on ``seed`` and the row's id alone, so reruns agree and rows that
    repeat an id are cut alike.  NULL and empty texts, and texts that hold one
    of the marks, are plain.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    drawn = choices(F.col(id_col), seed, rate, spm_rate)
    fixed = (text == "") | text.rlike("<[PSM]>")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), drawn["first"].alias("first"), drawn["second"].alias("second"),
                       F.when(fixed, "plain").otherwise(drawn["form"]).alias("form"))

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        first, second = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
        form = np.array(batch.column(4).to_pylist(), dtype="U5")
        for taken, content, bounds in groups(batch.column(1)):
            made = rearranged(content, bounds, first[taken], second[taken], form[taken])
            part = batch.slice(taken.start, taken.stop - taken.start)
            yield {"row": part.column(0), "form": part.column(4), **made}

    schema = StructType([rows.schema["row"], *StructType.fromDDL(
        "n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, output string")])
    return _beside(docs, map_rows(rows, run, schema))


def _beside(docs: DataFrame, made: DataFrame) -> DataFrame:
    new = [c for c in made.columns if c != "row"]
    return made.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new)


def regained(content: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts of one group of outputs, put back in order."""
    starts, ends, moved = bounds[:-1], bounds[1:], form != "plain"
    # A rearranged output holds each mark once, in the order of its form.
    opening = np.flatnonzero((content[:-2] == 60) & np.isin(content[1:-1], [m[1] for m in MARKS.values()]) & (content[2:] == 62))
    rows = np.searchsorted(bounds, opening, side="right") - 1
    opening = opening[moved[rows] & (opening + MARK <= ends[rows])].reshape(-1, len(MARKS)) + MARK
    closing = np.column_stack([opening[:, 1:] - MARK, ends[moved]])
    begin, size = (np.zeros((len(form), 3), np.int64) for _ in range(2))
    begin[:, 0], size[:, 0] = starts, ends - starts
    begin[:, 1:] = ends[:, None]
    rank = np.array([[ORDERS[f].index(p) for p in ("prefix", "middle", "suffix")] for f in form[moved]], np.int64).reshape(-1, 3)
    begin[moved] = np.take_along_axis(opening, rank, axis=1)
    size[moved] = np.take_along_axis(closing - opening, rank, axis=1)
    lengths = size.sum(axis=1)
    text = np.empty(int(lengths.sum()), np.uint8)
    text[:] = content[displaced(text, np.cumsum(size.ravel()) - size.ravel(), begin.ravel())]
    return joined(text, lengths)


def restored(docs: DataFrame, output_col: str = "output", form_col: str = "form", text_col: str = "restored") -> DataFrame:
    """``docs`` with the text that each output was made from, read from output and form alone."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(output_col), F.lit("")).alias("output"), F.col(form_col).alias("form"))

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        form = np.array(batch.column(2).to_pylist(), dtype="U5")
        for taken, content, bounds in groups(batch.column(1)):
            yield {"row": batch.column(0).slice(taken.start, taken.stop - taken.start),
                   text_col: regained(content, bounds, form[taken])}

    return _beside(docs, map_rows(rows, run, StructType([rows.schema["row"], *StructType().add(text_col, "string")])))


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document; digests of the outputs and of the texts restored from them."""
    made = restored(fill_in_middle(table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return made.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
