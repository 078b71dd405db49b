"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Each bit is the majority vote of the hashes of the text's
shingles, so texts that share most shingles differ in few bits.

The index has two segments, the upper and the lower 32 bits.  Of two fingerprints at most two
bits apart either the lower halves are equal or the upper ones differ in one bit at most.  So
every fingerprint looks up its own lower half and the small Hamming ball around its upper half,
and the complete distance is checked for all that it finds there.

Thousands of near copies can share a half.  Such a crowded bucket is not listed: fingerprints
that look there meet in whole fingerprints with one bit changed, of which none belongs to more
than 65 fingerprints.  Both ways find every link, and neither lists the pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import bound_batches, staged

BITS = 64
MAX_DISTANCE = 2
# Fingerprints that a bucket of the segment index lists; fuller ones are searched the other way.
BUCKET_ROOM = 32
HASH_SEED = 42
# Shingles whose bits are unpacked at once; bounds memory for very long texts.
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without any word.

    A-Z are lower-cased, words are parted by ASCII white space, and repeated shingles count
    each time.  A text of fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    votes, n = np.zeros(BITS, np.int64), len(columns[-1])
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*columns))
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashes, np.uint64, count=min(_BLOCK, n - start))
        octets = block.astype(">u8").view(np.uint8).reshape(-1, BITS // 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column; null counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


# Values of the two segments as keys of one index.
_UPPER = "shiftrightunsigned(fingerprint, 32)"
_LOWER = "((fingerprint & 4294967295L) | 4294967296L)"
_UPPER_BALL = f"transform(sequence(0, 31), i -> {_UPPER} ^ shiftleft(1L, i))"
_WHOLE_BALL = f"transform(sequence(0, {BITS - 1}), i -> fingerprint ^ shiftleft(1L, i))"


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links `a`, `b` between the `node` ids of fingerprints at most two bits apart.

    `prints` has one row per distinct `fingerprint`.  Fingerprints that are near each other but
    not linked directly are connected through others; links may repeat.

    One fingerprint has tens of keys, so the joins by key are always shuffled: a broadcast,
    which Spark would choose by the size of the few columns read, fills the driver's memory."""
    keyed = lambda keys: prints.select("node", "fingerprint", F.explode(F.expr(keys)).alias("_key"))
    entries = keyed(f"array({_UPPER}, {_LOWER})")
    crowded = entries.groupBy("_key").count().filter(F.col("count") > BUCKET_ROOM).select("_key")
    crowded = staged(crowded, "crowded-buckets")
    listed = entries.join(crowded.hint("merge"), "_key", "left_anti").select("_key", F.struct("node", "fingerprint").alias("_match"))
    index = listed.unionByName(crowded, allowMissingColumns=True)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_match.fingerprint")))
    found = (
        keyed(f"concat(array({_UPPER}, {_LOWER}), {_UPPER_BALL})")
        .join(index.hint("merge"), "_key")
        .filter(F.col("_match").isNull() | distance.between(1, MAX_DISTANCE))
        .select("node", "fingerprint", "_match")
    )
    found = staged(found, "segment-matches")
    near = found.filter("_match is not null").select(F.col("node").alias("a"), F.col("_match.node").alias("b"))
    crowd = found.filter("_match is null").select("node", "fingerprint").distinct()
    return near.unionByName(_links_in_crowd(crowd))


def _links_in_crowd(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that can have very many others near them.

    Two of them at most two bits apart share a variant with at most one bit changed.  All that
    share one are that near, so each is linked to the one with the smallest node only."""
    variants = prints.select("node", F.explode(F.expr(f"concat(array(fingerprint), {_WHOLE_BALL})")).alias("_key"))
    least = F.min("node").over(Window.partitionBy("_key"))
    return variants.select(F.col("node").alias("a"), least.alias("b")).filter("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `id_column`, `fingerprint` (bigint) and `component`, the
    smallest id that can be reached over links of at most two differing bits.

    Null and empty texts have fingerprint 0 and are linked like any other, and so are rows
    without an id; `component` is null where no row of it has one.  Rows repeated in
    `docs` are repeated here; an empty table gives an empty one; other columns are ignored."""
    bound_batches(docs.sparkSession)
    own = staged(
        docs.select(F.col(id_column).alias("node"), simhash(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    # Equal fingerprints are one node, named by the fingerprint: rows without an id link others, too.
    distinct = staged(own.groupBy("fingerprint").agg(F.min("node").alias("least")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint")))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    grouped = staged(grouped, "fingerprint-groups")
    least = staged(grouped.groupBy("group").agg(F.min("least").alias("component")), "group-ids")
    classes = grouped.join(least.hint("merge"), "group").select("fingerprint", "component")
    # Read from files, both sides of the last join are shuffled for it alone, so adaptive
    # execution can split the partition of a fingerprint that very many copies share.
    classes = staged(classes, "fingerprint-classes")
    return own.join(classes.hint("merge"), "fingerprint").select(F.col("node").alias(id_column), "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` without near duplicates: of each component the row with the smallest id stays.

    Columns are those of `docs`.  Of rows that repeat this id, one stays.  Rows without an id
    cannot be told apart, so all of them stay."""
    found = near_duplicates(docs, shingle_words, id_column, text_column)
    keep = found.filter(F.col(id_column) == F.col("component")).select("component").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("component"))
    kept = rows.join(keep.hint("merge"), "component").dropDuplicates(["component"])
    return kept.unionByName(rows.filter("component is null").select("component", "row")).select("row.*")
