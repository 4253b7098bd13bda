"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

Every text gets a 64-bit fingerprint; fingerprints at most ``max_distance``
bits apart are linked, and linked documents form groups.  The comparison is
exact.  Cut into ``max_distance + 2`` bands, two linked fingerprints agree on
at least two whole bands, so fingerprints meet in blocks that share a pair of
bands.  Inside a block they are sorted by population count and compared in
numpy tiles with exclusive-or and bit counts; tiles whose population counts
differ by more than the allowed distance are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, saved, table, utf8
from spanscore.llm.components import connected_components

SHINGLES_AT_ONCE = 1 << 16
TILE = 512


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are cut at ASCII white space and A-Z are lower-cased.  A bit is 1 if
    more than half of the shingles' XXH64 values have it.  A text with fewer
    words than a shingle is one shingle; a text without words, or NULL, is 0.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """One row ``(id, fingerprint)`` for every row of ``docs``."""
    def run(batch):
        yield {"id": batch.column(0),
               "fingerprint": [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                    f"id {id_type}, fingerprint bigint")


def linked_fingerprints(prints: DataFrame, max_distance: int = 2, block_rows: int = 1 << 15) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within reach.

    Only enough edges to keep every group connected are returned, never all
    pairs.  A block of more than ``block_rows`` fingerprints is cut into parts
    and every pair of parts is compared in a task of its own.
    """
    bands = max_distance + 2
    width = -(-64 // bands)
    band = [F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1) for i in range(bands)]
    keys = F.array(*[F.struct(F.lit(i * bands + j).alias("pair"), band[i].alias("x"), band[j].alias("y"))
                     for i, j in combinations(range(bands), 2)])
    placed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    large = (placed.groupBy("key").count().filter(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("parts")))
    split = (placed.join(large, "key", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.hash("fingerprint"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = (split.groupBy("key", F.least("part", "other"), F.greatest("part", "other"))
              .agg(F.collect_list("fingerprint").alias("prints")).filter(F.size("prints") > 1).select("prints"))

    def run(batch):
        edges = [e for prints in batch.column(0) for e in tile_links(prints.values.to_numpy(), max_distance)]
        yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}

    return map_rows(blocks, run, "a bigint, b bigint")


def tile_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Edges from each group's first fingerprint to its others, within one block.

    A tile of fingerprints already reached is compared with those still
    unreached whose population counts allow a link, and what it reaches forms
    the next tiles.
    """
    bits = np.asarray(prints).view(np.uint64)
    counts = np.bitwise_count(bits)
    order = np.argsort(counts, kind="stable")
    bits, counts = bits[order], counts[order].astype(np.int64)
    edges = []
    while len(bits) > 1:
        first, reached = bits[0], [(bits[:1], counts[:1])]
        bits, counts = bits[1:], counts[1:]
        while reached and len(bits):
            tile, tile_counts = reached.pop()
            low, high = np.searchsorted(counts, (tile_counts.min() - max_distance, tile_counts.max() + max_distance + 1))
            near = np.zeros(len(bits), dtype=bool)
            for i in range(low, high, 8 * TILE):
                part = slice(i, min(high, i + 8 * TILE))
                near[part] = (np.bitwise_count(bits[part, None] ^ tile[None, :]) <= max_distance).any(axis=1)
            if near.any():
                found, found_counts = bits[near], counts[near]
                edges += [(int(first.view(np.int64)), x) for x in found.view(np.int64).tolist()]
                reached += [(found[i:i + TILE], found_counts[i:i + TILE]) for i in range(0, len(found), TILE)]
                bits, counts = bits[~near], counts[~near]
    return edges


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id of all rows reachable over links, the
    row itself included; NULL ids are ignored unless a group has no other.
    Rows with equal texts, empty and NULL texts among them, are always linked.
    """
    prints = saved(with_fingerprints(docs, id_col, text_col, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(linked_fingerprints(prints, max_distance))
    placed = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    components = placed.join(least, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat one id, one row stays.  Rows without an id can't be
    told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    kept = saved(groups.filter("id = component_id").groupBy("id").count())
    once = docs.join(kept.filter("count = 1").select(F.col("id").alias(id_col)), id_col, "left_semi")
    repeated = docs.join(kept.filter("count > 1").select(F.col("id").alias(id_col)), id_col, "left_semi")
    return (once.unionByName(repeated.dropDuplicates([id_col]))
            .unionByName(docs.filter(F.col(id_col).isNull())).select(docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of 3 words, 2 bits."""
    return near_duplicate_groups(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
