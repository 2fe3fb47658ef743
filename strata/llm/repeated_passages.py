"""Removal of passages that an earlier document has, found with enhanced suffix arrays.

A byte goes when a string of `length` bytes around it also starts in a document with a smaller id.
Sorting all suffixes of a corpus would move it many times over, so the work is cut down first:

1. Every string of `length` bytes is assigned to its anchor, the piece of ANCHOR bytes in it whose
   hash is smallest. Equal strings have equal anchors. Only anchors that several documents share
   can belong to a repeat; their strings overlap and form one short snippet.
2. Snippets with the same anchor meet in one task. Among equal snippets all but those of the first
   document are repeats. The different ones are indexed by a suffix array with common-prefix
   lengths. A scan with a stack walks over its interval tree; an interval whose members don't all
   continue alike to the left is a maximal repeat, and is reported with all its occurrences.

An anchor that many documents hold is passed on once for each batch of texts, so a very common
line loads no task with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.monotone import Monotone
from strata.llm.tables import id_and_text, saved

ANCHOR = 24
BATCH_BYTES = 4_000_000
SHARD_BYTES = 32_000_000
BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class Anchors:
    """The anchors of a batch of texts: their hashes, places, and the first and last start of the
    strings assigned to each; all places count from the start of the joined texts."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.firsts = np.cumsum(sizes) - sizes
        self.joined = b"".join(texts)
        raw = np.frombuffer(self.joined, np.uint8)
        n = len(raw)
        starts = np.zeros(0, np.int64)
        if n >= length:
            inside = np.ones(n + 1, bool)
            for end, size in zip(self.firsts + sizes, sizes):
                inside[end - min(size, length - 1) : end] = False
            starts = np.flatnonzero(inside[: n - length + 1])
        if not len(starts):
            self.hashes, self.places, self.lows, self.highs = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
            return
        by_size = {1: BYTE_HASHES[raw]}
        for size in (2, 4, 8, 16):
            half = by_size[size // 2]
            by_size[size] = half[: -(size // 2)] * np.uint64(pow(BASE, size // 2, 1 << 64)) + half[size // 2 :]
        pieces = by_size[16][: -(ANCHOR - 16)] * np.uint64(pow(BASE, 8, 1 << 64)) + by_size[8][16:]
        del by_size
        # Hash above, place below: the minimum is the smallest hash, and the leftmost of equal ones.
        least = (pieces * np.uint64(BASE) >> np.uint64(32) << np.uint64(32)) | np.arange(len(pieces), dtype=np.uint64)
        span, reach = length - ANCHOR + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: reach - span], least[span - reach :])
        owners = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        change = np.flatnonzero(np.diff(owners, prepend=-1))
        self.places, self.lows = owners[change], starts[change]
        self.highs = starts[np.append(change[1:], len(starts)) - 1]
        self.hashes = pieces[self.places]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, places, side="right") - 1


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about BATCH_BYTES."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _planes(values: np.ndarray) -> bytes:
    """Small numbers byte by byte, all lowest bytes first, which Spark's shuffle compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _anchor_packets(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            ids = np.array(batch["doc_id"].to_pylist(), np.int64)
            found = Anchors([t.as_py().encode() for t in batch["text"]], length)
            text = found.text_of(found.places)
            docs, spots = ids[text], found.places - found.firsts[text]
            order = np.lexsort((docs, found.hashes))
            hashes, docs, spots = found.hashes[order], docs[order], spots[order]
            new = np.append(True, hashes[1:] != hashes[:-1]) if len(hashes) else np.zeros(0, bool)
            group = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hashes)) - 1
            several = docs[first] != docs[last]  # shared within the batch: known already
            # The first occurrence asks for all; more occurrences in one document ask as well.
            asks = ~several[group] if len(group) else group.astype(bool)
            asks[first] = True
            shard = (hashes >> np.uint64(20)) % np.uint64(shards)
            shard[~asks] = np.uint64(int(ids[0]) % shards)
            for s in np.unique(shard):
                ask, tell = np.flatnonzero((shard == s) & asks), np.flatnonzero((shard == s) & ~asks)
                own = np.append(ask, tell)
                names, number = np.unique(docs[own], return_inverse=True)
                yield _record(
                    shard=[int(s)], hashes=[Monotone(hashes[ask] >> np.uint64(16), 1 << 48).to_bytes()], names=[names.tobytes()],
                    docs=[_planes(number)], spots=[_planes(spots[own])], known=[np.packbits(several[group[ask]]).tobytes()],
                )

    return run


def _shared_anchors(packets: pd.DataFrame) -> pd.DataFrame:
    """Places of the anchors that several documents have."""
    asked, told = [], []
    for row in packets.itertuples():
        hashes, spots = Monotone.from_bytes(row.hashes).values(), _from_planes(row.spots)
        docs = np.frombuffer(row.names, np.int64)[_from_planes(row.docs)]
        n = len(hashes)
        asked.append((hashes, docs[:n], spots[:n], np.unpackbits(np.frombuffer(row.known, np.uint8), count=n).astype(bool)))
        told.append((docs[n:], spots[n:]))
    hashes, docs, spots, known = map(np.concatenate, zip(*asked))
    order = np.lexsort((docs, hashes))
    hashes, docs, spots, known = (x[order] for x in (hashes, docs, spots, known))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    last = np.append(first[1:], len(hashes)) - 1
    shared = docs[first] != docs[last]
    if len(first):
        shared |= np.maximum.reduceat(known, first)
    keep = known | np.repeat(shared, last - first + 1)
    docs, spots = (np.concatenate([own[keep], *others]) for own, others in zip((docs, spots), zip(*told)))
    return pd.DataFrame({"doc_id": docs, "spot": spots.astype(np.int32)})


def _snippet_packets(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            ids, parts = (np.array(batch[name].to_pylist(), np.int64) for name in ("doc_id", "part"))
            found = Anchors([t.as_py().encode() for t in batch["text"]], length)
            text = found.text_of(found.places)
            wanted = [f + np.array(s.as_py() or [], np.int64) for f, s in zip(found.firsts, batch["spots"])]
            rows = np.flatnonzero(np.isin(found.places, np.concatenate(wanted)))
            owners, places, lows = text[rows], found.places[rows], found.lows[rows]
            docs = ids[owners]
            snippets = [found.joined[low:end] for low, end in zip(lows.tolist(), (found.highs[rows] + length).tolist())]
            first: dict[bytes, int] = {}
            for snippet, doc in zip(snippets, docs.tolist()):
                if doc < first.get(snippet, doc + 1):
                    first[snippet] = doc
            numbers = ((found.hashes[rows] >> np.uint64(20)) % np.uint64(shards), places - lows, docs, owners, lows - found.firsts[owners])
            packets: dict[int, list] = defaultdict(list)
            for snippet, shard, anchor, doc, row, at in zip(snippets, *(x.tolist() for x in numbers)):
                if first[snippet] == doc:
                    packets[shard].append((snippet, anchor, row, at, len(snippet)))
                else:  # an earlier document of this batch has it all
                    packets[doc % shards].append((b"", 0, row, at, len(snippet)))
            for shard, rows_ in packets.items():
                own, anchors, owners, ats, sizes = zip(*sorted(rows_))
                names, number = np.unique(owners, return_inverse=True)
                yield _record(
                    shard=[shard], snippets=[zstandard.compress(b"".join(own), 3)], texts=[sum(map(bool, own))], names=[ids[names].tobytes()], parts=[parts[names].tobytes()],
                    docs=[_planes(number)], ats=[_planes(np.array(ats))], sizes=[_planes(np.array(sizes))], anchors=[_planes(np.array(anchors))],
                )

    return run


def maximal_repeats(snippets: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """All maximal repeats of `length` bytes or more among short strings: their length, and each
    occurrence as (string, place)."""
    sizes = np.array([len(s) for s in snippets])
    width = -(-int(sizes.max(initial=0)) // 8) * 8
    counts = np.maximum(sizes - length + 1, 0)
    if counts.sum() < 2:
        return
    owner = np.repeat(np.arange(len(snippets)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    firsts = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"".join(snippets) + bytes(width + 8), np.uint8)
    at, left = firsts[owner] + place, sizes[owner] - place
    words = np.zeros(len(joined) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | joined[i : len(joined) - 7 + i]

    def word(i: int) -> np.ndarray:
        """Eight bytes of each suffix, zeros after its end: it comes before what continues it."""
        beyond = np.clip(8 - (left - i), 0, 8).astype(np.uint64)
        return np.where(beyond < 8, words[at + i] >> (beyond % np.uint64(8) * np.uint64(8)) << (beyond % np.uint64(8) * np.uint64(8)), np.uint64(0))

    order = np.lexsort([left, *(word(i) for i in range(width - 8, -1, -8))])
    owner, place, at, left = owner[order], place[order], at[order], left[order]
    common = np.zeros(len(at), np.int64)  # with the suffix before
    same = np.ones(len(at) - 1, bool)
    for i in range(width):
        same &= joined[at[1:] + i] == joined[at[:-1] + i]
        common[1:] += same
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(place > 0, joined[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    # Members of an interval all continue alike to the left where this count stays the same.
    turns = np.cumsum(np.append(False, before[1:] != before[:-1])).tolist()
    at_start, owner, place = (before < 0).tolist(), owner.tolist(), place.tolist()
    inside = np.flatnonzero(common >= length)
    ends = np.flatnonzero(np.diff(inside, append=len(common) + 1) > 1)
    heights_inside, first = common[inside].tolist(), 0
    for last, end in zip(ends.tolist(), inside[ends].tolist()):
        heights = heights_inside[first : last + 1] + [0]
        first, begin = last + 1, end - (last - first) - 1
        stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of open intervals
        for i, height in enumerate(heights, begin):
            start = i
            while stack and stack[-1][0] > height:
                size, start = stack.pop()
                if turns[i] != turns[start] or at_start[start]:
                    yield size, list(zip(owner[start : i + 1], place[start : i + 1]))
            if height and (not stack or stack[-1][0] < height):
                stack.append((height, start))


def _repeated_spans(length: int):
    def run(packets: pd.DataFrame) -> pd.DataFrame:
        spans: list[tuple[int, int, int, int]] = []
        places: dict[bytes, list[tuple[int, int, int]]] = defaultdict(list)
        anchor_of: dict[bytes, bytes] = {}
        for row in packets.itertuples():
            joined, end = zstandard.decompress(row.snippets), 0
            owner = _from_planes(row.docs)
            docs, parts = (np.frombuffer(x, np.int64)[owner] for x in (row.names, row.parts))
            whole = len(docs) - row.texts  # these come first and need no text
            numbers = (docs, parts, *(_from_planes(x).astype(np.int64) for x in (row.ats, row.sizes, row.anchors)))
            for i, (doc, part, at, size, anchor) in enumerate(zip(*(x.tolist() for x in numbers))):
                if i >= whole:
                    snippet, end = joined[end : end + size], end + size
                    if snippet not in places:
                        anchor_of[snippet] = snippet[anchor : anchor + ANCHOR]
                    places[snippet].append((doc, part, at))
                else:
                    spans.append((doc, part, at, at + size))
        variants = Counter(anchor_of.values())
        texts, owners = [], []
        for snippet, found in places.items():
            first = min(found)[0]
            spans += [(doc, part, at, at + len(snippet)) for doc, part, at in found if doc != first]
            if variants[anchor_of[snippet]] == 1:
                continue  # no other string has this anchor
            texts.append(snippet)
            owners.append((first, [(part, at) for doc, part, at in found if doc == first]))
        for size, members in maximal_repeats(texts, length):
            earliest = min(owners[i][0] for i, _ in members)
            for i, place in members:
                if owners[i][0] != earliest:
                    spans += [(owners[i][0], part, at + place, at + place + size) for part, at in owners[i][1]]
        return pd.DataFrame(_joined_up(spans), columns=["doc_id", "part", "start", "end"], dtype="int64")

    return run


def _joined_up(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The spans (document, part, start, end) with those that touch or overlap as one."""
    out: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if out and out[-1][:2] == span[:2] and span[2] <= out[-1][3]:
            if span[3] > out[-1][3]:
                out[-1] = (*out[-1][:3], span[3])
        else:
            out.append(span)
    return out


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
            raw, at, kept, runs, removed = text.as_py().encode(), 0, [], 0, 0
            last = -1
            for span in sorted((s >> 32, s & 0xFFFFFFFF) for s in spans.as_py() or []):
                if span[0] > last:
                    kept.append(raw[at : span[0]])
                    runs += 1
                    removed -= span[0]
                elif span[1] > last:
                    removed -= last
                else:
                    continue
                removed += span[1]
                last = at = span[1]
            kept = b"".join([*kept, raw[at:]])
            rows.append((doc, len(raw), removed, runs, kept))
        docs, sizes, removed, runs, kept = map(list, zip(*rows)) if rows else ([], [], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept (the remaining bytes).

    Repeats are judged on the input, not on what is left, and never cross documents. NULL and empty
    texts have nothing to remove. Rows with the same doc_id are parts of one document and aren't
    compared with each other; rows without a doc_id aren't compared and stay whole; other columns
    are ignored. An empty table gives an empty result."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    texts, nameless = (id_and_text(docs).where(f"doc_id is {known}") for known in ("not null", "null"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    # Texts that share an id are told apart by their hash. Other documents have one part, number 0.
    shared = saved(texts.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    part = F.when(F.col("_shared"), F.xxhash64("text")).otherwise(0)
    texts = texts.join(shared, "doc_id", "left").select("doc_id", "text", part.alias("part"))
    spots = (
        texts.mapInArrow(_anchor_packets(length, shards), "shard long, hashes binary, names binary, docs binary, spots binary, known binary")
        .groupBy("shard").applyInPandas(_shared_anchors, "doc_id long, spot int")
        .groupBy("doc_id").agg(F.collect_list("spot").alias("spots"))
    )
    spans = (
        texts.join(spots, "doc_id")
        .mapInArrow(_snippet_packets(length, shards), "shard long, snippets binary, texts long, names binary, parts binary, docs binary, ats binary, sizes binary, anchors binary")
        .groupBy("shard").applyInPandas(_repeated_spans(length), "doc_id long, part long, start long, end long")
        # Lists of numbers are much shorter in the shuffle than lists of structs.
        .groupBy("doc_id").agg(F.collect_list("part").alias("parts"), F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias("places"))
    )
    own = F.filter("places", lambda _, i: F.get("parts", i) == F.col("part"))
    with_spans = texts.join(spans, "doc_id", "left").select("doc_id", "text", own.alias("spans"))
    without = nameless.withColumn("spans", F.lit(None).cast("array<bigint>"))
    # The results are put together, not the texts: so both joins read one exchange of the texts.
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return with_spans.mapInArrow(_without_spans, schema).unionByName(without.mapInArrow(_without_spans, schema))
