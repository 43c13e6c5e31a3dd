"""Language identification and token tables on small made-up documents."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellframe.llm.languages import CrossParser, known_languages, language, language_samples, suffix_automaton
from cellframe.llm.tokens import BLOCK, pack, piece_encoder, read_tokens, token_at, unpack, write_tokens
from pyspark.sql import functions as F

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["stra", "öch", "ten", "ver"], "cc": ["ly", "thing", "out", "er"]}


def prose(lang, n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_automaton_reads_exactly_the_substrings():
    random.seed(1)
    symbols = [random.randrange(1, 4) for _ in range(60)] + [0] + [random.randrange(1, 4) for _ in range(40)]
    table = suffix_automaton(symbols, 4)
    known = {tuple(symbols[i:j]) for i in range(len(symbols)) for j in range(i, len(symbols) + 1)}
    for _ in range(3000):
        word = [random.randrange(1, 4) for _ in range(random.randrange(1, 9))]
        state = 0
        for symbol in word:
            state = table[state, symbol] if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in known)


def test_phrases_equal_greedy_parsing():
    sample, text = "abcab\0bca cab", "abcabcaxb cabb"
    parser = CrossParser((("xx", sample),))
    phrases, rest = 0, text
    while rest:
        n = max([k for k in range(1, len(rest) + 1) if rest[:k] in sample] or [1])
        phrases, rest = phrases + 1, rest[n:]
    assert parser.entropies([text])[0, 0] == pytest.approx(phrases * np.log2(len(sample)) / len(text))


def test_held_out_languages(spark):
    rows = [(i, prose(lang, 5 + i % 60, i), lang) for i in range(300) for lang in SYLLABLES]
    samples = language_samples(spark.createDataFrame(rows + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    assert [lang for lang, _ in samples] == ["aa", "bb", "cc"]
    test = [(lang, prose(lang, n, 10_000 + n)) for n in (3, 30, 3000) for lang in SYLLABLES] + [("und", None), ("und", ""), ("und", " 12\n%")]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(test)], "doc_id long, text string, score string")
    got = docs.select("*", language(F.col("text"), samples).alias("found")).collect()
    assert [r.found.lang for r in got] == [lang for lang, _ in test]
    assert all(0 <= r.found.score <= 1 for r in got) and got[5].found.score > 0.9
    assert known_languages(docs, samples).columns == docs.columns and known_languages(docs, samples).count() == 9
    assert known_languages(docs, ()).count() == 0 and known_languages(docs.limit(0), samples).count() == 0


def test_texts_in_other_languages_go(spark):
    rows = [(i, prose(lang, 5 + i % 60, i), lang) for i in range(300) for lang in SYLLABLES]
    samples = language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["Все люди рождаются свободными и равными", "すべての人間は、生まれながらにして自由", "katomi", "a", prose("bb", 400, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in known_languages(docs, samples).collect()) == [2, 3, 4]


def test_codes_give_every_id_alone():
    ids = np.concatenate([np.random.default_rng(1).integers(0, 1 << bits, 900 * BLOCK // 8, np.uint32) for bits in (3, 8, 9, 16, 20, 32)])
    np.random.default_rng(2).shuffle(ids)
    levels = pack(ids)
    assert np.array_equal(unpack(levels), ids)
    assert [token_at(levels, i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
    assert pack(ids[:0]) == [] and len(unpack([])) == 0


@pytest.fixture
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("added", [[], ["a word"]])
def test_pieces_encode_like_whole_texts(definition, added):
    whole = Tokenizer.from_str(definition)
    whole.add_tokens(added)
    definition = whole.to_str()
    random.seed(3)
    texts = []
    for _ in range(6000):
        texts.append("".join(random.choices([" ", " ", "\n", "\t", "a", "it's", "é", "12", ",", " ", "\x85", "\x1c", "<|endoftext|>", "word", "日本"], k=random.randrange(9))))
    for text, ids in zip(texts, piece_encoder(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert 50256 in np.frombuffer(piece_encoder(definition).encode(["a <|endoftext|> </s> b"])[0], np.uint32)


def test_token_table_round_trip(spark, tmp_path, definition):
    texts = [None, "", " two  spaces", "line\n break", "plain words here", "é" * 50, "long " * 9000]
    rows = [((i * 37) % 101, texts[i % len(texts)], "x") for i in range(101)] + [(5, "again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_tokens(docs, f"{tmp_path}/t", definition)
    whole = Tokenizer.from_str(definition)
    start = 0
    got = sorted(read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_tokens(docs.limit(0), f"{tmp_path}/empty", definition)
    assert read_tokens(spark, f"{tmp_path}/empty").count() == 0
