"""Token counts, piece ids and token files against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from brokerlake.llm.piece_tokens import decode_pieces, encode_pieces, encoder
from brokerlake.llm.pieces import PieceModel, Recent, parts
from brokerlake.llm.token_counts import MARK, UnigramCounter, token_counts
from brokerlake.llm.token_files import byte_encoder, token_files, token_index
from brokerlake.llm.wavelet import WaveletMatrix

# made up for the tests
TEXTS = [
    None, "", " ", "  ", "\n", "a", "Hello world", " lead", "trail ", "two  spaces", "a \n b", "tab\tand no-break wide", "x\ny z\r\n",
    "don't they'll 'tis it's 12345 3.14", "naïve Ünïcode 東京 🙂 \U0001f9ff", "<|endoftext|> <unk> <s", "a" * 300, "word " * 400, "\x00\x1c \x1c a", "1 2  3   4    5",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, i, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, id int, n_tokens string")


def test_parts_keep_all_but_the_cuts():
    assert all(" ".join(parts(t)) == t for t in TEXTS if t)


def test_byte_pairs_by_parts_equal_whole_texts(folder):
    path = f"{folder}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    for texts in (TEXTS, TEXTS[::-1], ["one two", "two one"], [None], []):
        ids, ends = byte_encoder(path)(pa.array(texts, pa.string()))
        for t, own in zip(texts, np.split(ids, ends[:-1]) if texts else [], strict=True):
            assert own.tolist() == whole.encode(t or "", add_special_tokens=False).ids, t


def test_running_text_equals_words_alone(folder):
    path = f"{folder}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    rng = np.random.default_rng(5)
    ends = ["", ".", "\n", "\nNext", " \t", "  two", "'s", "é", "\u3000"]
    texts = ["x " + " ".join(f"w{rng.integers(900)}{ends[rng.integers(len(ends)) if i % 40 == 0 else 0]}" for i in range(700)) for _ in range(5)]
    ids, at = byte_encoder(path)(pa.array(texts))
    assert [own.tolist() for own in np.split(ids, at[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_only_unused_words_are_forgotten():
    asked = []
    recent = Recent(lambda new: asked.extend(new) or [w.upper().encode() for w in new], 2)
    for words in (["a", "b", "c"], ["a", "d"], ["e", "f"], ["a", "b"], ["b"]):
        assert recent(words) == [w.upper().encode() for w in words]
    assert asked == ["a", "b", "c", "d", "e", "f", "b"]


def test_piece_ids_equal_sentencepiece(spark, docs, folder):
    path = f"{folder}/piece_bpe_32k.model"
    original = SentencePieceProcessor(model_file=path)
    found = encode_pieces(docs, path, decode=True)
    got = {r.doc_id: r for r in found.collect()}
    for i, t in enumerate(TEXTS):
        assert got[i].token_ids == original.encode(t or ""), t
        assert got[i].n_tokens == len(got[i].token_ids) and got[i].text_returns
    assert {r.doc_id: r.text for r in decode_pieces(found, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    long = " ".join(TEXTS[i] for i in range(5, len(TEXTS))) * 30
    ids, counts = encoder(path)([long, ""])
    assert counts[0] > 1 and [i for part in ids for i in part] == original.encode(long)
    assert encoder(path).returns([long, "x"], ids, counts) == [True, False]


def test_counts_equal_a_unigram_tokenizer(docs, folder):
    path = f"{folder}/piece_bpe_32k.model"
    model = PieceModel.read(path)
    low = min(model.visible().values())
    vocabulary = [(p, s if k == 1 else low) for p, s, k in zip(model.pieces, model.scores, model.kinds, strict=True)]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    got = {r.doc_id: r.n_tokens for r in token_counts(docs, path).collect()}
    for i, t in enumerate(TEXTS):
        if t != "<|endoftext|> <unk> <s":
            assert got[i] == (len(unigram.encode(MARK + t.replace(" ", MARK)).ids) if t else 0), t


def test_counts_break_ties_towards_the_earlier_start():
    pieces = ("<unk>", "a", "b", "ab", "c", "bc", "abc", MARK)
    model = PieceModel(pieces, (0.0, -1.0, -1.0, -2.0, -1.0, -2.0, -3.5, -1.0), (2, 1, 1, 1, 1, 1, 1, 1), True, b"", True, False)
    unigram = Tokenizer(models.Unigram([(p, s if p != "<unk>" else -3.5) for p, s in zip(pieces, model.scores, strict=True)], 0, False))
    for text in ("ab", "abc", "abcabc", "bca", "xx", "axxb", "abx c"):
        assert UnigramCounter(model)(text) == len(unigram.encode(MARK + text.replace(" ", MARK)).ids), text


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_wavelet_matrix(n):
    values = np.random.default_rng(n).zipf(1.3, n).clip(0, 70_000 if n > 1000 else 50)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(n)), values)
    for v in {1, 2, 7, 99_999, *values[:5].tolist()}:
        assert np.array_equal(matrix.positions(v), np.flatnonzero(values == v))
        assert matrix.count(v, n // 3, n // 2) == np.count_nonzero(values[n // 3 : n // 2] == v)


def test_token_files_round_trip(spark, docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_index(token_files(docs.repartition(5), path, 2)).collect()}
    start = 0
    for i, t in enumerate(TEXTS):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_index(token_files(none, path, 2)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.start) for r in token_index(token_files(odd, path, 2)).collect()) == [(0, 0), (3, 2), (3, 4)]
