"""Fingerprints, token alignment and the tree of conversations, each against a plain version. All texts are made up."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from filinglens.llm import conversation_tree, token_alignment, weighted_samples

TEXTS = [None, "", "  \n ", "one two two three", "two ONE three two", "one two two four " * 40, "schön, 你好 \U0001f600!",
         "a  b\n  c \t d ", "it's <|endoftext|> here", "under▁score", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2, text, "kept") for i, text in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, `fingerprint.old` string")


def test_fingerprints_agree_as_often_as_words(spark, docs):
    found = weighted_samples.fingerprint_texts(docs, samples=512).collect()
    prints = {row.text: row.fingerprint for row in found}
    assert len(found) == 2 * len(TEXTS) and found[0]["fingerprint.old"] == "kept"
    assert prints["one two two three"] == prints["two ONE three two"]
    assert prints[None] == prints[""] == prints["  \n "] == "0" * 4 * 512
    first, second = "a b b c c c c d", "a a b c c e"
    pair = spark.createDataFrame([(first, second, None)], "a string, b string, c string")
    pair = weighted_samples.fingerprint_texts(pair, "a", 512, "x")
    pair = weighted_samples.fingerprint_texts(pair, "b", 512, "y")
    one, other = Counter(first.split()), Counter(second.split())
    exact = (one & other).total() / (one | other).total()
    near, missing = pair.select(weighted_samples.likeness(F.col("x"), F.col("y"), 512),
                                weighted_samples.likeness(F.col("x"), F.col("c"), 512)).first()
    assert abs(near - exact) < 0.08 and missing is None
    assert weighted_samples.fingerprint_texts(docs.limit(0)).count() == 0


def test_fingerprints_need_no_python_workers(docs):
    found = weighted_samples.fingerprint_texts(docs, samples=50)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {len(row.fingerprint) for row in found.collect()} == {4 * 50}


def test_likeness_of_long_texts_is_their_overlap(spark):
    # Made-up words: one text has each number once or more, the other lacks some and repeats others.
    one = Counter({str(i): 1 + i % 3 for i in range(900)})
    other = Counter({str(i): 1 + i % 4 for i in range(300, 1200)})
    texts = [" ".join(words.elements()) for words in (one, other)]
    prints = spark.createDataFrame([texts], "a string, b string").select(
        *[weighted_samples.fingerprint_column(name, 1024).alias(name) for name in "ab"])
    near = prints.select(weighted_samples.likeness(F.col("a"), F.col("b"), 1024)).first()[0]
    assert abs(near - (one & other).total() / (one | other).total()) < 0.06


def plain_links(text, first, second, names):
    """Pairs of ids whose bytes overlap, by comparing every token with every byte."""
    ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
    spelled = [[names[side][i] for i in ids[side]] for side in (0, 1)]
    if not text or any(b"".join(parts) != (" " + text).encode() for parts in spelled):
        return [[], []], []
    owners = [[k for k, part in enumerate(parts) for _ in part] for parts in spelled]
    return ids, [(ids[0][a], ids[1][b]) for a, b in dict.fromkeys(zip(*owners, strict=True))]


@pytest.mark.parametrize("most_links", [token_alignment.MOST_LINKS, 5])
def test_alignment_equals_comparing_bytes(docs, most_links):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    found = token_alignment.align_documents(docs, *paths, most_links=most_links).collect()
    first, second = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        aligner = token_alignment.WordAligner(a.read(), b.read())
    names = aligner.first_bytes, aligner.second_bytes
    plain = [plain_links(row.text or "", first, second, names) for row in found]
    counts = Counter(link for _, links in plain for link in set(links))
    highest = {}
    for (a, _), count in counts.items():
        highest[a] = max(highest.get(a, 0), count)
    assert len(found) == 2 * len(TEXTS)
    for row, (ids, links) in zip(found, plain, strict=True):
        got = row.alignment
        assert (got.n_first, got.n_second, got.n_links) == (len(ids[0]), len(ids[1]), len(links))
        assert got.count_sum == sum(counts[link] for link in links)
        assert got.n_best == sum(counts[link] == highest[link[0]] for link in links)
        groups = [group.split("|") for group in got.groups.split(";")] if got.groups else []
        assert len(groups) == got.n_groups
        for side in (0, 1):
            assert [int(i) for group in groups for i in group[side].split(",")] == ids[side]
        for a, b in groups:
            assert b"".join(names[0][int(i)] for i in a.split(",")) == b"".join(names[1][int(i)] for i in b.split(","))


def test_words_align_together_as_alone():
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        aligner = token_alignment.WordAligner(a.read(), b.read())

    def alone(word):
        return [row for part in aligner.align_part([word]) for row in part.to_pylist()]

    words = ["it's", "schön", "under▁score", " \n spaced", "你好\U0001f600", "<|endoftext|>", "zzyzx,\nqwrt"]
    together = [row for part in aligner.align_part(words) for row in part.to_pylist()]
    assert together == [row for word in words for row in alone(word)]
    assert [row["groups"] is None for row in together] == [word == "under▁score" for word in words]
    # Remembered and new words, and those that end in white space, come in the order asked for.
    more = ["", *words[:3], "end \n", *words[3:]]
    aligner.align_words(words[::2])
    assert aligner.align_words(more).to_pylist() == [row for word in more for row in alone(word)]


def test_gallop_finds_first_not_smaller():
    items = [1, 4, 5, 9, 12, 13, 20, 33]
    needles = [1, 2, 9, 10, 33]
    assert token_alignment.gallop(needles, items) == [min(i for i, x in enumerate(items) if x >= n) for n in needles]


def plain_tree(talks):
    """{beginning: its row} by listing every beginning of every conversation."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = {}
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [x for x in below if not any(y[:-1] == x for y in members if y)]
        rows[node] = (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                      sum(len(x) == len(node) + 1 for x in below), len(childless),
                      sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x))
    return rows


def test_conversation_tree_equals_listing_beginnings(spark):
    talks = {0: [("u", "hi"), ("a", "ö"), ("u", "")], 1: [("u", "hi"), ("a", "ö")], 2: [("u", "hi"), ("a", "ö"), ("u", "")],
             3: [("", "hi")], 4: [("u", "hi"), ("a", "no"), ("u", "a"), ("a", "b"), ("u", "c")], 5: [("u", "")], 9: [],
             11: [("u", "hi"), ("u", "hi"), ("u", "hi")]}
    rows = [(conv, turn or None, role or None, text or None, "x") for conv, turns in talks.items()
            for turn, (role, text) in enumerate(turns)] + [(None, 1, "u", "left out", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    everyone = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    found = conversation_tree.conversation_tree(turns, everyone)
    got = sorted((tuple(row)[:7] for row in found.collect()), key=str)
    assert got == sorted(plain_tree(talks).values(), key=str)
    ends = found.filter("conv_id = 0 and depth in (2, 3)").orderBy("depth").select("ends_sha256").collect()
    expected = spark.range(1).select(F.sha2(F.lit("1"), 256), F.sha2(F.lit("0,2"), 256)).first()
    assert [row[0] for row in ends] == list(expected)
    assert conversation_tree.conversation_tree(turns.limit(0)).count() == 0


def test_conversation_tree_with_a_crowded_sketch(spark, monkeypatch):
    # So many made-up beginnings that the sketch takes some single ones for shared.
    monkeypatch.setattr(conversation_tree, "MOST_CELL_BITS", 15)
    talks = {conv: [("u", str(conv % 50))] + [("a", f"{conv} {turn}") for turn in range(conv % 12)] for conv in range(2500)}
    rows = [(conv, turn, *said) for conv, turns in talks.items() for turn, said in enumerate(turns)]
    found = conversation_tree.conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {tuple(row)[:4] for row in found.collect()}
    shared = {(first, 1, 0, 50) for first in range(50)} | {(0, 0, None, 2500)}
    own = {(conv, depth, conv if depth > 2 else conv % 50, 1) for conv, turns in talks.items()
           for depth in range(2, len(turns) + 1)}
    assert got == shared | own
