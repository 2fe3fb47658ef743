"""Document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of these
vectors, each coordinate modulo 2^32. The order of paragraphs doesn't matter, equal
texts have equal fingerprints, and a paragraph is inserted or deleted by adding or subtracting
its vector, without reading the rest (`combine`).

A vector has four coordinates of 32 bits for the hashes of whole paragraphs, which make accidental
equality unlikely. The others serve `likeness`: paragraphs are cut into pieces of `PIECE_CHARS`, so an
edit inside a long paragraph changes only some of them, and 120 coordinates count one hash bit of the
pieces each. Relative to half the number of pieces, these counts are sums of random signs, so the
cosine of two documents' counts estimates the share of pieces they have in common.

A newline ends a paragraph; the last one needs none, so a text may end with or without it.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 32
PIECES = rf"[^\n]{{1,{PIECE_CHARS}}}"
#: Two bit counts share a long while they are summed. A text has less than 2^31 characters, so
#: neither count can run over.
COUNT_BITS = 32
COUNTED = 30
MODULUS = 1 << COUNT_BITS
PAIR_MASK = 1 | 1 << COUNT_BITS


def _sums(piece: Column, paragraph: list[Column]) -> list[Column]:
    """The coordinates' sums over a group's pieces; a NULL piece or paragraph hash adds nothing."""
    sums = [F.count(piece).alias("pieces")]
    for salt, (name, whole) in enumerate(zip("ab", paragraph)):
        h = F.when(piece.isNotNull(), F.xxhash64(F.lit(salt), piece))
        sums += [F.sum(whole.bitwiseAND(F.lit(MODULUS - 1))).alias(f"{name}_low")]
        sums += [F.sum(F.shiftrightunsigned(whole, 32)).alias(f"{name}_high")]
        sums += [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(PAIR_MASK))).alias(f"{name}{i}") for i in range(COUNTED)]
    return sums


def _vector() -> Column:
    """array<long>: number of pieces, four wide coordinates, then the bit counts."""
    whole = [F.col("pieces")] + [F.coalesce(F.col(f"{n}_{part}"), F.lit(0)) % MODULUS for n in "ab" for part in ("low", "high")]
    counts = [
        F.shiftright(F.coalesce(F.col(f"{n}{i}"), F.lit(0)), COUNT_BITS * k).bitwiseAND(F.lit(MODULUS - 1))
        for n in "ab"
        for i in range(COUNTED)
        for k in range(2)
    ]
    return F.array(*[x.cast("long") for x in whole + counts])


def fingerprint_vectors(texts: DataFrame, text: str, *keys: str) -> DataFrame:
    """The columns `keys` and `vector` for every row of `texts`. Rows stay apart even when their
    keys repeat. NULL and empty texts have the zero vector. Keys may have any name but vector; other
    columns are ignored, and an empty table gives an empty result."""
    body = F.when(F.endswith(F.col(text), F.lit("\n")), F.substring(F.col(text), F.lit(1), F.length(text) - 1)).otherwise(F.col(text))
    rows = texts.select(
        F.struct(*keys).alias("_keys"), F.monotonically_increasing_id().alias("_row"),
        F.when(F.length(text) > 0, F.split(body, "\n", -1)).alias("_paragraphs"),
    ).select("_keys", "_row", F.explode_outer("_paragraphs").alias("_paragraph"))
    hashes = [F.when(F.col("_paragraph").isNotNull(), F.xxhash64(F.lit(salt), "_paragraph")).alias(f"_hash{salt}") for salt in (2, 3)]
    pieces = rows.select("_keys", "_row", *hashes, F.posexplode_outer(F.regexp_extract_all("_paragraph", F.lit(PIECES), F.lit(0))).alias("_at", "_piece"))
    # Each paragraph counts once, with its first piece; an empty one has no piece.
    once = [F.when(F.coalesce("_at", F.lit(0)) == 0, F.col(f"_hash{salt}")) for salt in (2, 3)]
    return pieces.groupBy("_row", "_keys").agg(*_sums(F.col("_piece"), once)).select("_keys.*", _vector().alias("vector"))


def combine(vector: Column, other: Column, sign: int = 1) -> Column:
    """The vector after inserting (sign 1) or deleting (sign -1) the paragraphs of `other`."""
    return F.zip_with(vector, other, lambda x, y: F.pmod(x + sign * y, F.lit(MODULUS)).cast("long"))


def fingerprint(vector: Column) -> Column:
    """The vector as text: 8 hex digits for each coordinate."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common pieces, 0 to 1; 1 for equal vectors, 0 beside an empty text."""

    def signs(v: Column) -> Column:
        return F.transform(F.slice(v, 6, 4 * COUNTED), lambda x: 2.0 * x - v[0])

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    x, y = signs(a), signs(b)
    size = F.sqrt(dot(x, x)) * F.sqrt(dot(y, y))
    cosine = F.when((a[0] > 0) & (b[0] > 0) & (size > 0), dot(x, y) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
