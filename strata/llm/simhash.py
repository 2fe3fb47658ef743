"""SimHash near-duplicate groups.

Each text gets a 64-bit fingerprint of its word shingles; two fingerprints are linked when they
differ in few bits, and linked documents form groups. Work on pairs runs over distinct
fingerprints, so copies cost nothing.

Candidates share a combination of fingerprint blocks: with `max_bits` differing bits, some
combination of the other blocks agrees in full, so no link is missed. Each fingerprint carries a
table of its Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, distances of two linked fingerprints to any pivot differ by `max_bits` at most; pairs
with a larger difference in any coordinate are discarded, and the survivors' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components, thinned
from strata.llm.tables import id_and_text, saved

SEED = 42
PIVOTS = 16
SHINGLES_AT_ONCE = 65_536


def text_fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is set when over half of the shingle hashes have it. ASCII letters are lower-cased;
    words end at ASCII white space; a text of fewer words is one shingle; without words: 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    ends = ends[shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        rows = hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, bits): the 64 bits of each text's fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


def _block_masks(max_bits: int, shared_blocks: int) -> list[int]:
    """Masks of which one at least covers no differing bit: all choices of `shared_blocks` out of
    max_bits + shared_blocks blocks."""
    blocks = [sum(1 << int(bit) for bit in part) for part in np.array_split(np.arange(64), max_bits + shared_blocks)]
    return [int(np.array([sum(chosen)], np.uint64).view(np.int64)[0]) for chosen in combinations(blocks, shared_blocks)]


def _pivot_table(bits: Column) -> list[Column]:
    """Distances to the pivots, one byte each, eight to a long."""
    pivots = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(PIVOTS)], np.uint64).view(np.int64)
    distances = [F.bit_count(bits.bitwiseXOR(F.lit(int(pivot)))).cast("long") for pivot in pivots]
    packed = []
    for at in range(0, PIVOTS, 8):
        word = distances[at]
        for i, distance in enumerate(distances[at + 1 : at + 8], 1):
            word = word.bitwiseOR(F.shiftleft(distance, 8 * i))
        packed.append(word.alias(f"pivots{at // 8}"))
    return packed


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, shared_blocks: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in `max_bits` bits at most; a pair
    comes once for each combination of blocks it shares. `distinct` has the column bits. More shared blocks make more and smaller candidate groups."""
    masks = F.array(*[F.lit(mask) for mask in _block_masks(max_bits, shared_blocks)])
    table = distinct.select("bits", *_pivot_table(F.col("bits")), F.posexplode(masks).alias("choice", "mask"))
    table = table.select("choice", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits", "pivots0", "pivots1")
    a, b = table.alias("a"), table.alias("b")
    near = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared")) & (F.col("a.bits") < F.col("b.bits"))
    for i in range(PIVOTS):
        x, y = (F.shiftright(F.col(f"{side}.pivots{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127)) for side in "ab")
        near = near & (F.abs(x - y) <= max_bits)
    near = near & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
    # Spark takes the table for as small as it was before its rows were repeated for each mask, and would broadcast it.
    return a.hint("merge").join(b, near).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id among the documents reachable over links, the document itself included.

    NULL and empty texts have fingerprint zero and are linked like any other; repeated rows give
    repeated rows; a NULL doc_id is kept and never names a group unless all its copies lack one;
    other columns are ignored; an empty table gives an empty result."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(thinned(fingerprint_links(distinct, max_bits)))
    # Components of fingerprints, then the smallest id in each.
    named = saved(distinct.join(linked, distinct["bits"] == linked["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")), "fingerprint-components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
