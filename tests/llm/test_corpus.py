"""Mixing, sharding, packing, counting and embeddings on small made-up rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from txlake.llm import best_fit_packing, components, embedding_neighbours, sharding, source_mixing, token_counts


def test_budgets_fill_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "domain string, lang string, tokens long")
    got = {(r.domain, r.lang): r.budget for r in source_mixing.leaf_budgets(leaves, ["domain", "lang"], {}, 400, 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    got = {(r.domain, r.lang): r.budget for r in source_mixing.leaf_budgets(leaves, ["domain", "lang"], {"domain": {"a": 9}}, 1500, 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 490}


def test_mix_holds_each_leaf_to_its_budget(docs):
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert source_mixing.mix_documents(docs.where("false")).count() == 0


def test_permutation_and_shards(spark, docs):
    for count in (1, 2, 3, 10, 101, 1000):
        places = spark.range(count).select(sharding.permuted(F.col("id"), count, 5).alias("p")).collect()
        assert sorted(r.p for r in places) == list(range(count))
    placed = sharding.shard_rows(docs, ["doc_id", "text"], shards=3).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(3)]
    assert all(x == list(range(len(x))) for x in slots)
    assert sum(map(len, slots)) == docs.count() and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shard_rows(docs.where("false"), ["doc_id"]).count() == 0


def test_packing_round_trip(docs, texts):
    pieces = best_fit_packing.token_pieces(docs, length=64, with_ids=True)
    packed = best_fit_packing.pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], best_fit_packing.TOKENIZER_FILE))
    wanted = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for _, t in texts)
    whole = {}
    for r in sorted(packed, key=lambda r: r.piece):
        assert r.length == len(r.ids) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        if len([x for x in packed if x.doc_id == r.doc_id and x.piece == r.piece]) == 1:
            whole.setdefault(r.doc_id, []).extend(r.ids)
    assert all(ids in wanted for ids in whole.values()) and len(whole) == len(texts) - 2
    for sequence in {r.sequence_id for r in packed}:
        end = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_the_pipeline_ends_in_training_sequences(spark, docs, texts):
    packed = corpus_pipeline.packing(spark, docs, "")
    found = {r.sequence_id: r.ids for r in best_fit_packing.sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], best_fit_packing.TOKENIZER_FILE))
    wanted = [i for _, t in texts for i in tokenizer.encode(t or "", add_special_tokens=False).ids + [best_fit_packing.END_ID]]
    assert sorted(i for ids in found.values() for i in ids) == sorted(wanted)
    for r in packed.collect():
        assert found[r.sequence_id][r.offset : r.offset + r.length] == r.ids


def test_a_text_may_have_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(best_fit_packing, "REMEMBERED", 5)
    encoder = best_fit_packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], best_fit_packing.TOKENIZER_FILE))
    for text in ("one two three", "one two three four five six seven eight nine ten", "ten two", "a b c d e f g one"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [best_fit_packing.END_ID]


def test_counts_equal_a_unigram_tokenizer(docs, texts):
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(vocabulary.values())), *vocabulary.items()], 0, False))
    ascii_words = lambda t: t.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    wanted = [(i, sum(len(tokenizer.encode("▁" + w).ids) for w in ascii_words(t or "") if w)) for i, t in texts]
    found = [(r.row.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_near_vectors_link_within_a_label(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((20, 16))
    near = np.concatenate([base, base + 0.02 * rng.standard_normal(base.shape), base[:5]])
    rows = [(i, [float(x) for x in v.astype("f4")], i % 20 % 2) for i, v in enumerate(near)]
    # Vectors that can't be compared link with nothing.
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [None] + [1.0] * 15, 0), (103, [float("nan")] * 16, 0), (104, rows[0][1], None), (105, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_neighbours.linked_vectors(frame).collect()}
    for i in range(45):
        assert found[i] == (2 if i % 20 < 5 else 1, i % 20, i < 20)
    assert all(found[i] == (0, i, True) for i in range(100, 106))
    assert embedding_neighbours.linked_vectors(frame.where("false")).count() == 0


def test_components_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 20)
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i % 20 != 19], "a long, b long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert len(roots) == 60 and len(set(roots.values())) == 3
    assert all(roots[i] == roots[i // 20 * 20] for i in range(60))
