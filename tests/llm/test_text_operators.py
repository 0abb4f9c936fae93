"""Operators on texts against brute-force versions, exact round trips and held-out accuracy.

All documents here, toxic ones included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from filinglens.llm import (
    benchmark_leaks,
    byte_shards,
    language_id,
    queries,
    sentencepiece_codec,
    simhash_groups,
    tokeniser_quality,
    toxicity,
    training_samples,
)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "The cat  sat.", "The cat  sat.", "  two  spaces ", "中文 ｆｕｌｌ 🎉 é",
             "word " * 3000, "x" * 20000, "▁ mark", "1 2 3 4 5 6 7 8 9 10 11 12"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null and clashing columns."""
    rows = [(i, text, None, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token_ids string")


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())


def test_encoding_and_decoding_equal_the_library(docs, processor):
    encoded = sentencepiece_codec.encode_documents(docs, queries.piece_model())
    decoded = sentencepiece_codec.decode_documents(encoded, queries.piece_model(), into="decoded").collect()
    assert len(decoded) == len(ODD_TEXTS)
    for row in decoded:
        ids = processor.encode(row.text or "")
        assert row.token_ids == ids and row.decoded == processor.decode(ids)


def test_merge_rounds_on_random_texts(processor):
    with open(queries.piece_model(), "rb") as file:
        model = sentencepiece_codec.PieceModel(file.read())
    rng = random.Random(3)
    parts = ["a", "b", " ", "    ", "\t", "the", "é", "中", "🎉", "▁", "aaa", "ing", "\x00", "==", "ب"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    assert model.encode(pa.array(texts)).to_pylist() == processor.encode(texts)
    runs = [f"a{c * n}b" for c in " =-.#a" for n in range(1, 301)] + [" " * n for n in range(301)]
    assert model.encode(pa.array(runs)).to_pylist() == processor.encode(runs)
    ids = [[rng.randrange(processor.get_piece_size()) for _ in range(5)] for _ in range(500)]
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [processor.decode(i) for i in ids]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_copy_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghij", k=60)) for _ in range(30)]
    texts = ODD_TEXTS + base + [text.replace("a b", "a c", 1) for text in base] + base[:5]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash_groups.group_documents(rows).collect()}
    prints = [slow_fingerprint(text) for text in texts]
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [found[i].component_id for i in range(len(texts))] == root
    kept = simhash_groups.drop_near_copies(rows).select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(root)


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_groups, "PORTION", 8)
    monkeypatch.setattr(simhash_groups, "TILE", 4)
    prints = [(i, (1 << (i % 60)) | (1 << (i * 7 % 60))) for i in range(60)]
    links = simhash_groups.link_prints(spark.createDataFrame(prints, "node long, fingerprint long"), 3).collect()
    near = {(i, j) for i, a in prints for j, b in prints if i < j and (a ^ b).bit_count() <= 3}

    def groups(pairs):
        root = list(range(60))
        for _ in root:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_a_text_under_a_repeated_id_is_not_lost(spark):
    own, copied = "one two three four five", "six seven eight nine ten"
    rows = [(1, copied, "a"), (5, own, "b"), (5, copied, "c"), (None, own, "d"), (7, own, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, checksum string")
    assert sorted(r.checksum for r in simhash_groups.drop_near_copies(docs).collect()) == ["a", "b", "d"]
    dotted = simhash_groups.drop_near_copies(docs.withColumnRenamed("checksum", "check.sum"))
    assert sorted(r["check.sum"] for r in dotted.collect()) == ["a", "b", "d"]


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 50 + 1).alias("size"), F.lit(7).alias("key"), F.lit(0).alias("bytes"))
    found = byte_shards.byte_shards(rows, F.col("size"), F.col("key"), ["id"], 7).toPandas()
    assert len(found) == 2000 and list(found.columns) == ["id", "size", "key", "bytes", "shard", "slot"]
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 100
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert byte_shards.byte_shards(rows.limit(0), F.col("size"), F.col("key"), ["id"], 7).count() == 0


def test_leaks_are_found_with_their_place(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [None, "", f"Before: {item.upper()}! After.", "one two three four five six seven eight nine", "Éa short, item."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (None, "- -")], "item_id long, text string")
    found = [r.leaks for r in benchmark_leaks.find_leaks(rows, items).orderBy("doc_id").collect()]
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [
        (0, 0, []), (0, 0, []), (13, 11, ["1"]), (9, 0, []), (3, 2, ["2"])]
    assert texts[2][found[2].spans[0].start:found[2].spans[0].end] == item.upper()
    assert texts[4][found[4].spans[0].start:found[4].spans[0].end] == "short, item"


def test_words_are_not_cut_inside_characters():
    assert [len(benchmark_leaks.plain_words(text)) for text in ("Он хорошо ходит", "voilà, là-bas", "Åse på Åland")] == [3, 3, 3]
    item = "он хорошо ходит à Åland и там пьёт хороший чай"
    text = f"Хор, voilà Åse: {item}"
    found = benchmark_leaks.leaks_of(text, benchmark_leaks.LeakFinder([("1", item)]))
    assert found == {"n_words": 13, "n_hit": 10, "items": ["1"], "spans": [{"start": text.index(item), "end": len(text)}]}


def test_leaks_equal_a_search_for_every_window(spark):
    rng = random.Random(4)
    words = ["a", "b", "ж"]
    items = [(rng.choice(["x", "y", "z", None]), " ".join(rng.choices(words, k=rng.choice([0, 2, 5, 12, 14])))) for _ in range(12)]
    texts = [" ".join(rng.choices([*words, "new"], [9, 9, 9, 1], k=rng.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks.find_leaks(rows, spark.createDataFrame(items, "item_id string, text string")).collect()
    for row in found:
        own, hit, named = row.text.split(), set(), set()
        for item, text in items:
            whole = text.split()
            size = min(10, len(whole))
            for window in [whole[i:i + size] for i in range(len(whole) - size + 1)] if size else []:
                for i in range(len(own) - size + 1):
                    if own[i:i + size] == window:
                        hit |= set(range(i, i + size))
                        named |= {item} - {None}
        assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == (len(own), len(hit), sorted(named))


def test_toxicity_of_held_out_texts():
    rng = random.Random(1)
    plain = [f"w{i}x" for i in range(300)]

    def text(toxic):
        words = rng.choices(plain, k=80)
        return " ".join(words + rng.choices(["vile", "scumlike", "scumly"], k=3 * toxic))
    model = toxicity.fit_non_negative([text(True) for _ in range(100)], [text(i % 10 == 0) for i in range(600)], 0.1)
    scores = toxicity.score_texts([text(i % 2 == 0) for i in range(200)], model)
    assert np.mean((scores >= 0.5) == (np.arange(200) % 2 == 0)) > 0.97
    assert ((toxicity.score_texts(ODD_TEXTS, model) >= 0) & (toxicity.score_texts(ODD_TEXTS, model) < 0.5)).all()
    assert toxicity.score_texts([None, "x"], toxicity.fit_non_negative([], [], 0.1)) == pytest.approx([0.1, 0.1])


def test_samples_are_bounded_and_hold_no_copies(spark):
    rows = spark.range(12000).selectExpr(
        "case when id < 4000 then concat('text ', id) when id < 6000 then '' when id < 10000 then 'text 7' end as text",
        "if(id = 7, 'de', 'en') as lang")
    drawn = training_samples.sample_texts(rows, "text", 1000)
    assert 850 < len(drawn) < 1150 and len(set(drawn)) == len(drawn) and not {None, ""} & set(drawn)
    labelled = training_samples.sample_labelled_texts(rows, "text", "lang", 5000)
    assert len(labelled) == 4000 and dict(labelled)["text 7"] == "en"


def test_languages_of_unseen_words_and_of_texts_without_letters():
    model = language_id.fit_words([("der hund und die katze", "de"), ("the dog and the cat", "en")] * 3)
    languages, scores = language_id.identify(["the hundkatze und die", "the dogs and cats", None, "", "12 !", "½ ² ① Ⅷ"], model)
    assert languages == ["de", "en", "und", "und", "und", "und"]
    assert (scores[:2] > 0.5).all() and (scores[2:] == 0).all()


def test_quality_counts_and_bands(docs):
    measured = tokeniser_quality.measure_texts_of(docs, queries.piece_model()).checkpoint()
    rows = {r.doc_id: r for r in tokeniser_quality.judge_measured(measured).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].base_failed and not rows[0].kept
    assert (rows[9].measures.n_words, rows[9].measures.n_repeat_words, rows[9].measures.word_chars) == (3000, 3000, 12000)
    assert tokeniser_quality.repeated_lines("a\nb\n\n\na\na") == 2


def test_copies_and_an_emoji_do_not_narrow_the_bands(spark):
    rng = random.Random(2)
    words = "the house of a small river and many people who walk along old streets near water with their friends".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(25, 60))) for _ in range(30)]
    rows = [*texts, *texts[:1] * 60, texts[1] + " 🎉"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(rows)], "doc_id long, text string, lang string")
    measured = tokeniser_quality.measure_texts_of(docs, queries.piece_model()).checkpoint()
    judged = tokeniser_quality.judge_measured(measured).collect()
    assert [r.doc_id for r in judged if not r.base_failed and not r.kept] == []
    assert sum(r.kept for r in judged) > 80


def test_jobs_cover_all_rows_of_tables_with_nulls_and_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    total = queries.read(spark, folder, "documents").count()
    for job in (queries.token_round_trip, queries.document_shards, queries.document_copy_groups,
                queries.document_benchmark_leaks, queries.document_quality, queries.document_languages,
                queries.document_toxicity):
        assert job(spark, folder).select("doc_id").distinct().count() == total, job.__name__
    assert hashlib.sha256(b"").hexdigest() in {
        r[0] for r in queries.document_benchmark_leaks(spark, folder).select("items_sha256").collect()}
