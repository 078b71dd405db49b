"""Corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests, odd and deliberately broken ones included."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import components, mixing, piece_codec, quality, queries, rare_features, resharding, simhash, staging, token_counts, token_store, toxicity
from shelfwise.llm.components import connected_components
from shelfwise.llm.digest_index import DigestIndex

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone lamp garden winter music paper silver window harbour letter market candle forest".split()


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(" ".join(r.choices(WORDS, k=6)).capitalize() + "." for _ in range(n // 6))


ODD = ["", None, " ", "a", "two words", "tab\tand\nline", "  spaced   out  ", "é漢字🙂 ▪", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies, prose, a null id, and columns whose names an operator uses."""
    texts = ODD + [prose(i) for i in range(20)] + [prose(1), prose(1).replace(" ", "  "), prose(2, 600), prose(2, 600) + " end"]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("component", "digest", "key", "copies", "row", "size")})


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs):
    given = {r.doc_id: fingerprint(r.text) for r in docs.filter("doc_id is not null").collect()}
    least = {i: i for i in given}
    for _ in given:
        for i in given:
            least[i] = min(least[j] for j in given if (given[i] ^ given[j]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert found == {i: (given[i], least[i]) for i in given}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(least.values()))
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_rows_without_id_link_others(spark, monkeypatch):
    """The texts are the fingerprints; only the one without an id is near both others."""
    monkeypatch.setattr(simhash, "simhash", lambda text, words: text.cast("bigint"))
    rows = spark.createDataFrame([(7, "0"), (None, "3"), (5, "15"), (None, "4080")], "doc_id bigint, text string")
    assert {r.fingerprint: r.component for r in simhash.near_duplicates(rows).collect()} == {0: 5, 3: 5, 15: 5, 4080: None}


def test_links_join_all_fingerprints_two_bits_apart(spark):
    r = random.Random(5)
    base = r.getrandbits(64)
    prints = {base} | {base ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for _ in range(150)} | {r.getrandbits(64) for _ in range(50)}
    nodes = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(nodes, "node bigint, fingerprint bigint"))
    found = {x.node: x.component for x in connected_components(links).collect()}
    by_node = {n: p % 2**64 for n, p in nodes}
    assert all((by_node[a] ^ by_node[b]).bit_count() > 2 or found[a] == found[b] for a in by_node for b in by_node if a != b)


def test_segment_index_lists_only_fingerprints_that_are_near(spark):
    """All share their upper half, few their lower one; the lists of small buckets hold far ones, too."""
    r = random.Random(6)
    crowd = {7 << 32 | r.getrandbits(32) for _ in range(3 * simhash.BUCKET_ROOM)}
    small = {i << 40 | r.getrandbits(3) for i in range(1, 40) for _ in range(4)}
    nodes = [(p, p) for p in sorted(crowd | {p ^ 5 for p in crowd} | small)]
    links = {(x.a, x.b) for x in simhash.fingerprint_links(spark.createDataFrame(nodes, "node bigint, fingerprint bigint")).collect()}
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in links)
    linked = {n for link in links for n in link}
    assert linked == {a for a, _ in nodes if any(0 < (a ^ b).bit_count() <= 2 for b, _ in nodes)}


def test_near_duplicate_search_broadcasts_nothing(spark, docs, monkeypatch):
    """Spark would broadcast all of these small tables; large ones would go the same way."""
    plans = []

    def noted(table, purpose):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return staging.staged(table, purpose)

    monkeypatch.setattr(simhash, "staged", noted)
    monkeypatch.setattr(components, "staged", noted)
    kept = simhash.drop_near_duplicates(docs)
    plans.append(kept._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastExchange" in p for p in plans)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 90)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_digest_index_keeps_the_longest_and_knows_earlier_texts(spark, docs):
    index = DigestIndex(spark, "digests_test", 4)
    found = {r.doc_id: r for r in index.add(docs).collect()}
    assert found[30].group_size == 3
    copies = [i for i, r in found.items() if r.digest == found[31].digest]
    assert sorted(copies) == [11, 30, 31] and [i for i in copies if found[i].kept] == [31]
    assert {i for i, r in found.items() if r.digest == found[0].digest} == {0, 1, 2} and found[2].kept
    assert not index.add(docs).filter("kept").count()
    fresh = DigestIndex(spark, "digests_test_rows", 4)
    repeated = docs.unionByName(docs)
    kept = fresh.new_documents(repeated)
    assert kept.columns == docs.columns and kept.count() == len({r.digest for r in found.values()})
    assert fresh.new_documents(docs).count() == 0 and fresh.add(empty(spark)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, 30), None, ["a", "a", "a", "a", "b", None][i % 6], 0) for i in range(600)] + [(1000, None, None, "a", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(table, [1, 2, 3]).collect()
    by = {s: [r for r in mix if r.source == s] for s in ("a", "b", None)}
    total = sum(r.size for r in mix)
    # b and the nameless source may take 1/3 and 1/2 of all words, thrice their sixth at most.
    assert [by[s][0].target for s in by] == pytest.approx([total / 6, total / 3, total / 2])
    assert all(abs(sum(r.taken for r in own) - own[0].target) <= 60 for own in by.values())
    assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in mix) and len(mix) == 601
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(table, [1, 2, 3]).collect()))
    assert mixing.take_mix(table, [1, 2, 3]).count() == sum(r.copies for r in mix)
    assert mixing.mix_sources(empty(spark), [1, 2, 3]).count() == 0


def test_cheapest_transfers():
    r = np.random.default_rng(1)
    for _ in range(100):
        old, new = r.integers(1, 6, 2)
        supply, room = r.integers(0, 30, old).tolist(), r.integers(0, 30, new).tolist()
        room[0] += max(0, sum(supply) - sum(room))
        flow = resharding.cheapest_transfers(supply, room)
        assert flow.sum(axis=1).tolist() == supply and (flow.sum(axis=0) <= room).all()
        assert flow.sum() - np.trace(flow) == sum(max(0, s - (room[i] if i < new else 0)) for i, s in enumerate(supply))


def test_reshard(spark, docs):
    out = resharding.reshard(docs, F.lit(0), 2, 3).collect()
    assert len(out) == docs.count()
    for shard in range(3):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))
    same = resharding.reshard(docs, F.lit(0), 1, 1)
    assert same.filter("moved").isEmpty() and same.count() == docs.count()
    assert resharding.reshard(empty(spark), F.lit(0), 2, 3).count() == 0


def test_token_store(spark, docs, scratch):
    file = queries.tokenizer_file("byte_bpe_50k.json")
    token_store.write_tokens(docs, f"{scratch}/store", file, end_id=0)
    tokenizer, start = Tokenizer.from_file(file), 0
    want = {r.doc_id: tokenizer.encode(r.text or "").ids + [0] for r in docs.collect() if r.doc_id is not None}
    for r in token_store.read_tokens(spark, f"{scratch}/store").orderBy("key").collect():
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.key]
        start += len(want[r.key])
    assert token_store.fetch_tokens(spark, f"{scratch}/store", [7, 3, 10**9, -5, 17]) == {k: want[k] for k in (3, 7, 17)}
    token_store.write_tokens(empty(spark), f"{scratch}/empty", file, end_id=0)
    assert token_store.read_tokens(spark, f"{scratch}/empty").count() == 0


def test_perfect_hash():
    for n in (1, 2, 3, 50, 5000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False)
        assert sorted(token_store.PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_pieces_equal_the_library():
    model = piece_codec.PieceModel(open(queries.tokenizer_file("piece_bpe_32k.model"), "rb").read())
    r = random.Random(2)
    texts = [t or "" for t in ODD] + ["".join(r.choice("ab the\n .éü漢1") for _ in range(r.randrange(60))) for _ in range(500)]
    for text in texts:
        words = [model.processor.normalize(text).replace(piece_codec.SPACE, " ")]
        ids = [i for own in model.encode_words(words) for i in own]
        assert ids == model.processor.encode(text) and model.decode(pa.array([ids, None], pa.list_(pa.int32()))) == [text, ""]


def test_round_trip_column(spark, docs):
    out = queries.encoded_pieces(docs)
    assert out.filter("not restored").isEmpty() and out.count() == docs.count()


def test_token_counts_follow_random_edits():
    ranks = open(queries.tokenizer_file("byte_bpe_50k.tiktoken")).read()
    count, tokenizer, r = token_counts._counter(ranks), Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), random.Random(4)
    for text in [t or "" for t in ODD] + [prose(i, 900) for i in range(5)]:
        leaves = token_counts.leaf_texts(text)
        tree = token_counts.TokenTree.over(list(zip(map(len, leaves), count(leaves))))
        for _ in range(15):
            start, removed = r.randrange(len(text) + 1), r.choice([0, 1, 5, 700])
            inserted = r.choice(["", " ", "a", " new words", "\n\n", prose(7, 300)])
            want = text[:start] + inserted + text[start + removed :]
            tree, text, _ = tree.edit(text, start, removed, inserted, count)
            assert text == want and (tree.chars[1], tree.tokens[1]) == (len(text), len(tokenizer.encode(text).ids))


def test_special_tokens_count_as_the_tokenizer_has_them():
    """Edits complete and break the name of the token that ends a text."""
    ranks, end = open(queries.tokenizer_file("byte_bpe_50k.tiktoken")).read(), "<|endoftext|>"
    count, tokenizer, r = token_counts._counter(ranks, {end: 50256}), Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), random.Random(8)
    assert count([f"a {end} b"]) == [4]
    text, tree = "", token_counts.TokenTree.over([])
    for _ in range(150):
        start, removed = r.randrange(len(text) + 1), r.choice([0, 0, 1, 20])
        text_after = text[:start] + (inserted := r.choice([end, f" {end} ", "<|endof", "text|>", "  ", prose(3, 120)])) + text[start + removed :]
        tree, text, _ = tree.edit(text, start, removed, inserted, count)
        assert text == text_after and tree.tokens[1] == len(tokenizer.encode(text).ids)


def test_fingerprints(spark, docs):
    rarity = rare_features.learn_rarity(docs)
    rows = docs.select("doc_id", "text", rare_features.fingerprint(F.col("text"), rarity).alias("f")).collect()
    by = {r.doc_id: r.f for r in rows}
    assert by[0] == by[1] == "" and by[11] == by[30]
    pairs = spark.createDataFrame([(by[32], by[33]), (by[11], by[11]), (by[11], by[12]), ("", ""), ("", by[3])], "a string, b string")
    near, same, other, nothing, half = (r[0] for r in pairs.select(rare_features.fingerprint_likeness(F.col("a"), F.col("b"))).collect())
    assert near > 0.8 and same == nothing == 1 and other < 0.6 and half == 0


def test_short_texts_resemble_their_half_edited_copies():
    rarity = np.arange(rare_features.LEVELS)

    def digest(text):
        return rare_features.digest(*next(rare_features.window_levels(pa.array([text]))), rarity)

    for n in (20, 40, 70, 100, 127, 200):
        for seed in range(20):
            text, other = prose(seed)[:n], "0123456789 QXZ#" * 20
            edited = text[: n - n // 2] + other[: n // 2]
            assert rare_features.likeness(digest(text), digest(edited)) > 0.1 > rare_features.likeness(digest(text), digest(other))


def test_window_levels_equal_plain_entropy():
    import pyarrow as pa

    text = prose(3, 120)
    (data, levels), _ = rare_features.window_levels(pa.array([text, "short"]))
    width = rare_features.WINDOW
    for i in (0, 1, 100, len(levels) - 1):
        share = np.bincount(data[i : i + width]) / width
        entropy = -sum(p * np.log2(p) for p in share if p)
        assert abs(levels[i] - entropy / np.log2(width) * 1000) <= 1.01


def test_toxicity_finds_sentences(spark):
    """Trained on document labels alone, the model names the sentence with the insult."""
    r = random.Random(1)
    labels = [i % 5 == 0 for i in range(400)]
    texts = [prose(i) + (f" You {r.choice(['dolt', 'oaf'])} {' '.join(r.choices(WORDS, k=3))}. " if bad else "") + prose(i + 1000) for i, bad in enumerate(labels)]
    given = spark.createDataFrame([(i, texts[i], int(labels[i])) for i in range(300)], "doc_id int, text string, toxic int")
    model = toxicity.train(given, given)
    assert {"dolt", "oaf"} <= set(model.words)
    import pyarrow as pa

    p, owner = model.sentences(model.encoder(), pa.array(texts[300:]))
    worst = np.zeros(100)
    np.maximum.at(worst, owner, p)
    assert ((worst > 0.5) == np.array(labels[300:])).all()


def test_length_alone_is_not_toxic():
    model = toxicity.ToxicityModel({"dolt": 1}, np.array([0, 20.0]), toxicity.fit([], []).bias)
    clean = "The river runs past the mill. " * 50_000
    scores = model.documents(*model.sentences(model.encoder(), pa.array([clean, clean + "You dolt.", ""])), 3)
    assert scores[0] == scores[2] < 0.001 and scores[1] > 0.99


def test_toxicity_learns_from_whole_texts(spark):
    """The only insult of each toxic text comes after 200,000 harmless characters."""
    rows = [(i, (prose(i) + " ") * 500 + f"You dolt {prose(i + 1000, 6)}" if i % 10 == 0 else prose(i), int(i % 10 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    assert "dolt" in toxicity.train(table, table).words


def test_quality_is_as_sure_of_999_documents_as_of_1000():
    """Random letters, in good texts with a mark, and a fifth of the labels wrong."""

    def sureness(n):
        random = np.random.default_rng(3)
        labels = random.integers(0, 2, n)
        chunks = random.integers(97, 123, (n, 2 * quality.HALF + quality.WIDTH - 1)).astype(np.uint8)
        chunks[labels == 1, 50:53] = [65, 66, 67]
        given = np.where(random.random(n) < 0.2, 1 - labels, labels).astype(np.float32)
        p = quality.fit(chunks, np.arange(n), given).probabilities([bytes(c) for c in chunks[:300]])
        return np.abs(np.log(p / (1 - p))).mean()

    assert 0.7 < sureness(999) / sureness(1000) < 1.4


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, least in ((queries.document_quality, "quality", 0.95), (queries.toxic_documents, "toxic", 0.9)):
        rows = query(spark, folder).join(labels, "doc_id").filter("held_out")
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_scores_of_odd_texts(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for scored in (quality.score_quality(docs, quality.train(docs, none)), toxicity.score_toxicity(docs, toxicity.train(docs, none))):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_pipeline_on_odd_rows(spark, docs, data_root):
    folder, rows = os.path.join(data_root, "sf0.001"), docs
    for name, stage in corpus_pipeline.STAGES:
        for given in (rows, rows.limit(0)):
            out = stage(spark, given, folder)
            assert set(docs.columns) <= set(out.columns), name
            out.collect()
        rows = stage(spark, rows, folder)
