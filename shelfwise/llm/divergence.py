"""How far the sources of a language differ in their words.

Every source has a share for every common term of its language, smoothed and rounded to whole
billionths.  Two sources differ by the sum of the distances of their shares over all terms.  A
share depends on a term's count alone, so terms are kept as bitmaps, one for each (source,
count): two bitmaps combined by AND, and their set bits counted, tell how many terms have the one
count here and the other count there, and that number is multiplied by the distance of the two
shares.  Terms that a source lacks are what its bitmaps leave over.

Bitmaps are cut into blocks of terms that are about equally frequent.  Rare terms have few
different counts, so their blocks are long; frequent ones differ in nearly every count and get
short blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import bound_batches, staged

# A term counts if at least so many documents of its language hold it.
MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count before shares are taken.
SMOOTHING = 5
# Words of bitmaps that are combined at once.
_CELLS = 1 << 22

# Terms are runs of ASCII letters and of all characters beyond ASCII, whose UTF-8 bytes are 0x80 and up.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text each stands in; null counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    letters = np.cumsum(inside, dtype=np.int32)
    bounds = np.append(letters[starts] - 1, letters[-1]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[inside]]))
    return terms.dictionary_encode(), np.searchsorted(offsets, starts, side="right") - 1


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        terms, text = terms_of(batch.column(2))
        if not len(terms):
            continue
        n_terms, n_sources = len(terms.dictionary), len(source.dictionary)
        group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
        in_text, times = np.unique(text * n_terms + terms.indices.to_numpy(), return_counts=True)
        keys, place = np.unique(group[in_text // n_terms] * n_terms + in_text % n_terms, return_inverse=True)
        of_group, term = np.divmod(keys, n_terms)
        columns = [
            lang.dictionary.take(pa.array(of_group // n_sources)),
            source.dictionary.take(pa.array(of_group % n_sources)),
            terms.dictionary.take(pa.array(term)),
            pa.array(np.bincount(place, times).astype(np.int64)),
            pa.array(np.bincount(place)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """`n` occurrences and `docs` documents of every (lang, source, term)."""
    bound_batches(docs.sparkSession)
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = named.mapInArrow(_count_batches, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths: 1 + floor(10^9 (count + 5) / (total + 5 terms))."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def in_blocks(terms: DataFrame) -> DataFrame:
    """`lang`, `term` and `total` with the block (`band`, `block`) and the `bit` of every term.

    A band holds the terms whose totals have the same number of binary digits.  It is split by
    hash into blocks of about 4096 rare or 64 frequent terms, each numbered on its own."""
    banded = terms.withColumn("band", F.length(F.bin("total")))
    size = F.expr("shiftleft(1, greatest(6, least(12, 21 - band)))")
    bands = banded.groupBy("lang", "band").agg(F.ceil(F.count("*") / size).alias("_blocks"))
    dealt = banded.join(bands, ["lang", "band"]).withColumn("block", F.pmod(F.xxhash64("term"), "_blocks"))
    order = Window.partitionBy("lang", "band", "block").orderBy("term")
    return dealt.withColumn("bit", F.row_number().over(order) - 1).drop("_blocks")


def _compare_block(rows: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over the terms of one block.

    `rows` has a row for every source with `bit` null and `share` for terms it lacks, and one
    for every term that a source has."""
    source = rows["source"].combine_chunks().dictionary_encode()
    index, bit = source.indices.to_numpy(), rows["bit"].to_numpy()
    shares, held = rows["share"].to_numpy(), ~np.isnan(bit)
    n_sources, n_words = len(source.dictionary), int(np.nanmax(bit)) // 64 + 1
    n_terms = int(np.nanmax(bit)) + 1
    # One bitmap for each source and count; equal counts of a source have equal shares.
    levels, place = np.unique(np.stack([index[held], shares[held]], axis=1), axis=0, return_inverse=True)
    bits = bit[held].astype(np.uint64)
    maps = np.zeros((len(levels), n_words), np.uint64)
    np.bitwise_or.at(maps, (place.ravel(), (bits // 64).astype(np.int64)), np.uint64(1) << bits % np.uint64(64))
    some = np.zeros((n_sources, n_words), np.uint64)
    np.bitwise_or.at(some, levels[:, 0], maps)
    every = np.packbits(np.arange(n_words * 64) < n_terms, bitorder="little").view(np.uint64)
    lacking = np.zeros(n_sources, np.int64)
    lacking[index[~held]] = shares[~held]
    owner = np.concatenate([levels[:, 0], np.arange(n_sources)])
    order = np.argsort(owner, kind="stable")
    owner, maps = owner[order], np.concatenate([maps, every & ~some])[order]
    share = np.concatenate([levels[:, 1], lacking])[order]
    firsts = np.searchsorted(owner, np.arange(n_sources))
    sums = np.zeros((n_sources, n_sources), np.int64)
    step = max(1, _CELLS // maps.size)
    for low in range(0, len(maps), step):
        part = slice(low, low + step)
        cells = np.bitwise_count(maps[part, None] & maps[None]).sum(axis=2, dtype=np.int64)
        np.add.at(sums, owner[part], np.add.reduceat(cells * np.abs(share[part, None] - share), firsts, axis=1))
    a, b = np.nonzero(~np.eye(n_sources, dtype=bool))
    lang = pa.array([rows["lang"][0].as_py()] * len(a), pa.string())
    columns = [lang, source.dictionary.take(pa.array(a)), source.dictionary.take(pa.array(b)), pa.array(sums[a, b])]
    return pa.Table.from_arrays(columns, ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value`, `rank` over `docs` (lang, source, text).

    Part `pair` ranks all other sources of the language by their distance, the farthest first;
    part `term` ranks the terms that the source uses more than its language does, at most
    `top_terms`.  Terms are lower-case in A-Z only and count if at least `min_documents` documents
    of the language hold them.  Null lang, source and text count as empty; a source without terms
    takes part; where no term counts, all distances are 0.  Ties go by item.  Repeated rows count
    each time, other columns are ignored, and an empty table gives an empty one."""
    counts = staged(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
    terms = staged(in_blocks(kept.filter(F.col("docs") >= min_documents).drop("docs")), "common-terms")
    used = staged(counts.drop("docs").join(terms, ["lang", "term"]), "term-uses")

    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    sources = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    sources = sources.join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = staged(sources.fillna(0, ["n_terms", "lang_total", "source_total"]), "source-sizes")

    own = share(F.col("n"), F.col("source_total"), F.col("n_terms"))
    shares = used.join(sources, ["lang", "source"]).withColumn("share", own)
    blocks = terms.select("lang", "band", "block").distinct()
    lacking = blocks.join(sources, "lang").withColumns({"bit": F.lit(None).cast("int"), "share": share(F.lit(0), F.col("source_total"), F.col("n_terms"))})
    columns = ["lang", "band", "block", "source", "bit", "share"]
    compared = (
        shares.select(columns).unionByName(lacking.select(columns)).groupBy("lang", "band", "block")
        .applyInArrow(_compare_block, "lang string, source string, item string, value bigint")
    )
    wordless = sources.filter("n_terms = 0").select("lang", "source")
    alike = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").filter("source <> item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = compared.unionByName(alike).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = share(F.col("total"), F.col("lang_total"), F.col("n_terms"))
    telling = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - usual).alias("value")).filter("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumns({"part": F.lit(part), "rank": F.row_number().over(order)}) for part, rows in (("pair", pairs), ("term", telling))
    ]
    out = ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
    return out.select("lang", "source", "part", "item", "value", "rank")
