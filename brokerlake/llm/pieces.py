"""Text cut into parts that a tokenizer treats independently, and token ids remembered per part.

Running text repeats its words, so each task encodes a distinct part once. Arrow finds the distinct
parts of a batch and numpy lays their ids out, so no Python code runs per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Python's \s has it.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LOOSE = f"^ | $| {_SPACE}|{_SPACE} "
_CUT = re.compile(r"(?<=\S) (?=\S)")


def parts(text: str) -> list[str]:
    """Cut at each single space between two visible characters; the space itself is left out.

    A tokenizer whose pieces hold a space only at their start never joins text over such a cut.
    """
    return _CUT.split(text)


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class Recent:
    """Values by key. Once over `most` keys came in, those not asked for since the last time are forgotten."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]], most: int):
        self.compute, self.most = compute, most
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def __call__(self, keys: list[str]) -> list[bytes]:
        """The values of distinct keys; unknown ones are computed together."""
        if len(self.now) > self.most:
            self.now, self.before = {}, self.now
        found = list(map(self.now.get, keys))
        late = [i for i, value in enumerate(found) if value is None]
        for i in late:
            found[i] = self.before.get(keys[i])
        new = [i for i in late if found[i] is None]
        for i, value in zip(new, self.compute([keys[i] for i in new]), strict=True):
            found[i] = value
        self.now.update((keys[i], found[i]) for i in late)
        return found


class PartEncoder:
    """Token ids of texts, by way of remembered parts.

    first: ids of each of a list of parts that begin a text, as little-endian unsigned 32-bit integers.
    later: the same for parts that follow a space, which is to be encoded with them.
    whole: texts that hold one of these strings are encoded in one part.
    most: parts that come in before unused ones are forgotten.
    """

    def __init__(self, first: Callable[[list[str]], list[bytes]], later: Callable[[list[str]], list[bytes]], whole: list[str], most: int):
        self.first, self.later, self.whole = Recent(first, most // 8), Recent(later, most), [w for w in whole if w]

    def _parts(self, texts: pa.Array) -> pa.ListArray:
        """The parts of each text; most texts are cut by Arrow, those with irregular spaces one by one."""
        loose = pc.match_substring_regex(texts, _LOOSE)
        one = pa.array(np.zeros(len(texts), bool))
        for string in self.whole:
            one = pc.or_(one, pc.match_substring(texts, string))
        alone = pc.or_(loose, one)
        if not pc.any(alone).as_py():
            return pc.split_pattern(texts, " ")
        cut = [[t] if o else parts(t) for t, o in zip(texts.filter(alone).to_pylist(), one.filter(alone).to_pylist(), strict=True)]
        both = pa.concat_arrays([pc.split_pattern(texts.filter(pc.invert(alone)), " "), pa.array(cut, pa.list_(pa.string()))])
        odd = alone.to_numpy(zero_copy_only=False)
        place = np.empty(len(texts), np.int64)
        place[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(texts))
        return both.take(pa.array(place))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids end; a null text has none."""
        parts = self._parts(texts.cast(pa.string()).fill_null(""))
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        words = parts.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        heads = parts.flatten().take(pa.array(offsets[:-1])).dictionary_encode()
        later = np.ones(len(codes), bool)
        later[offsets[:-1]] = False
        # Only words that stand behind a space are encoded with one.
        used = np.zeros(len(words.dictionary), bool)
        used[codes[later]] = True
        ids = self.later(_strings(words.dictionary.filter(pa.array(used))))
        codes = (np.cumsum(used) - 1)[codes]
        codes[offsets[:-1]] = heads.indices.to_numpy() + len(ids)
        ids += self.first(_strings(heads.dictionary))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), "<u4")[at], ends[offsets[1:]]


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says: pieces with scores and kinds, and its normalisation."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]  # 1 normal, 2 unknown, 3 control, 4 user-defined, 5 unused, 6 byte
    unigram: bool
    charsmap: bytes
    dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        return cls(
            tuple(p.piece for p in model.pieces),
            tuple(p.score for p in model.pieces),
            tuple(p.type for p in model.pieces),
            model.trainer_spec.model_type == 1,
            rules.precompiled_charsmap,
            rules.add_dummy_prefix,
            rules.remove_extra_whitespaces,
        )

    def visible(self) -> dict[str, float]:
        """Scores of the pieces that can match text."""
        return {p: s for p, s, k in zip(self.pieces, self.scores, self.kinds, strict=True) if k in (1, 4)}

    @property
    def has_bytes(self) -> bool:
        return self.kinds.count(6) == 256
