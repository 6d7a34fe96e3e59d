"""SentencePiece models run by the tokenizers library: token ids of texts, and texts of token ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from brokerlake.llm.common import slices, small_batches
from brokerlake.llm.pieces import PieceModel

MARK = "▁"
_CUT = re.compile(r"(?<=\S) (?=\S)")


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """The pairs of pieces that may be joined, the best joined piece first."""
    scores = model.visible()
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            if piece[:cut] in scores and piece[cut:] in scores:
                found.append((-score, len(found), piece[:cut], piece[cut:]))
    return [(a, b) for *_, a, b in sorted(found)]


def rebuild(model: PieceModel) -> Tokenizer:
    """A tokenizer with the model's pieces, scores, byte fallback, normalisation and space marks."""
    unknown = model.kinds.index(2)
    if model.unigram:
        core = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unknown, model.has_bytes)
    else:
        ids = {p: i for i, p in enumerate(model.pieces)}
        core = models.BPE(ids, merges(model), unk_token=model.pieces[unknown], fuse_unk=True, byte_fallback=model.has_bytes)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trims_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    after = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence([*after, decoders.Strip(" ", 1, 0)] if model.dummy_prefix else after)
    return tokenizer


class PieceEncoder:
    """Ids of texts by the rebuilt tokenizer, compared with the original library.

    Texts are encoded in stretches that end at a space between two words, which no piece joins, so a
    text of any length with such spaces needs little memory.
    """

    def __init__(self, path: str):
        model = PieceModel.read(path)
        if not model.dummy_prefix or any(MARK in p.lstrip(MARK) for p in model.visible()):
            raise ValueError("the model doesn't treat words apart")
        self.tokenizer = rebuild(model)
        self.original = SentencePieceProcessor(model_file=path)
        # Text of the pieces that stand for themselves, ASCII bytes included; the others get a character
        # that no text holds.
        visible, ascii_bytes = model.visible(), {f"<0x{b:02X}>": chr(b) for b in range(128)}
        self.plain = [p.replace(MARK, " ") if p in visible else ascii_bytes.get(p, "\uffff") for p in model.pieces]

    def __call__(self, texts: list[str]) -> tuple[list[list[int]], list[int]]:
        """Ids of the stretches of all texts, and the number of stretches of each text."""
        cut = [stretches(t) for t in texts]
        every = [s for found in cut for s in found]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(every, add_special_tokens=False)]
        if ids != self.original.encode(every, num_threads=1):
            raise ValueError("a text is encoded otherwise by the sentencepiece library")
        return ids, [len(found) for found in cut]

    def returns(self, texts: list[str], ids: list[list[int]], counts: list[int]) -> list[bool]:
        """Whether each text comes back when its ids are decoded.

        A text whose pieces simply join to it does; only the others, such as those with characters
        written as bytes, go through the tokenizer's decoder.
        """
        parts, found = iter(ids), []
        for text, n in zip(texts, counts, strict=True):
            own = list(islice(parts, n))
            joined = "".join(map(self.plain.__getitem__, chain.from_iterable(own)))
            found.append(joined[1:] == text or " ".join(self.tokenizer.decode_batch(own, skip_special_tokens=False)) == text)
        return found


def stretches(text: str, size: int = 1 << 14) -> list[str]:
    """Cut a text at the first space between two visible characters after each `size` characters."""
    found, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """(id_col, n_tokens, token_ids) of every row; a null or empty text has no tokens.

    With `decode`, every text is decoded again and `text_returns` says whether it came back. The job
    fails if any text's ids differ from those of the sentencepiece library.
    """
    small_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model_path)
        for batch in slices(batches, "text", 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, counts = encode(texts)
            sizes = np.add.reduceat([len(x) for x in ids], np.cumsum([0, *counts[:-1]]))
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            columns = {"id": batch.column("id"), "n_tokens": pa.array(sizes, pa.int64()), "token_ids": tokens}
            if decode:
                columns["text_returns"] = pa.array(encode.returns(texts, ids, counts))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, token_ids array<int>" + ", text_returns boolean" * decode
    return rows.mapInArrow(compute, schema).withColumnRenamed("id", id_col)


def decode_pieces(tokens: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(id_col, text) of every row of token ids; null or no ids give an empty text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(model_path).tokenizer.decode_batch
        for batch in batches:
            texts = decode([x or [] for x in batch.column("ids").to_pylist()], skip_special_tokens=False)
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, text string").withColumnRenamed("id", id_col)
