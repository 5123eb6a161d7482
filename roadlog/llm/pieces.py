"""SentencePiece encoding and decoding by a weighted transducer.

A model file is compiled once into the arcs of a transducer from normalised
text to piece ids: one arc path per piece, and byte arcs for characters that no
piece holds. Encoding composes it with a text and takes the path of least
weight in the tropical semiring, where weights add along a path:

* In a unigram model an arc weighs the negative score of its piece.
* In a BPE model pieces arise from merges in a fixed order. Two neighbouring
  pieces can stand side by side only if no merge across their border would have
  come first, so an arc weighs nothing after a piece that it is compatible with
  and infinity after any other. Exactly one path has a finite weight, and it is
  the result of the merges.

If no piece mixes letters with other characters or holds a space behind one, as
is usual, texts are composed run by run and the paths of frequent runs are kept.
"""

from __future__ import annotations

import gc
from functools import lru_cache
from math import inf

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Words whose paths are kept, and as many that may not be met again.
KEPT_WORDS = 1 << 18
#: Weight of an unknown character beyond that of the least likely piece.
UNKNOWN_WEIGHT = 10.0
NO_PIECE = -1
#: Texts whose tokens are held in memory together.
ROWS_AT_ONCE = 500

_TYPES = model_format.ModelProto.SentencePiece


class PieceTransducer(dict):
    """The compiled model; maps each word that it has met to its piece ids."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("only models that keep the text as it is can be compiled")
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("only BPE and unigram models can be compiled")
        self.merges = trainer.model_type == trainer.BPE
        self.prefix = " " if norm.add_dummy_prefix else ""
        self.text = [p.piece for p in spec.pieces]
        self.weight = [-p.score for p in spec.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == _TYPES.BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == _TYPES.UNKNOWN)
        self.surface = [
            b"" if p.type == _TYPES.CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == _TYPES.BYTE
            else trainer.unk_surface.encode() if p.type == _TYPES.UNKNOWN else p.piece.replace(SPACE, " ").encode()
            for p in spec.pieces
        ]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (_TYPES.NORMAL, _TYPES.USER_DEFINED)}
        self.unknown_weight = max((self.weight[i] for i in self.ids.values()), default=0.0) + UNKNOWN_WEIGHT
        whole = regex.compile(r" *[\p{L}\p{M}]+| *[^\p{L}\p{M} ]+| +")
        apart = all(whole.fullmatch(p.replace(SPACE, " ")) for p in self.ids)
        self.words = whole.findall if apart else regex.compile(".+", regex.S).findall
        self.aside: dict[str, tuple[int, ...]] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.stands = lru_cache(1 << 17)(self._stands)
        if self.merges:
            self._find_parts()
        #: States of the transducer: each prefix of a piece, with the piece that ends there.
        self.states = {p[:n]: NO_PIECE for p in self.ids for n in range(1, len(p))} | self.ids

    def _find_parts(self) -> None:
        """The last merge behind each piece; pieces that no merges lead to
        leave the transducer."""
        for piece, i in sorted(self.ids.items(), key=lambda x: (self.weight[x[1]], len(x[0]))):
            if len(piece) == 1:
                continue
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is None or right is None or any(len(self.text[x]) > 1 and x not in self.parts for x in (left, right)):
                    continue
                if self._stands(left, right, self.weight[i]):
                    self.parts[i] = left, right
                    break
        self.ids = {p: i for p, i in self.ids.items() if len(p) == 1 or i in self.parts}

    def _stands(self, left: int, right: int, before: float = inf) -> bool:
        """Whether two pieces stay apart under the merges that come before the
        given weight. Goes back in time: undoes the later of the two last
        merges and looks whether one across the border would have preceded it.
        Of equal merges the leftmost comes first."""
        first_if_equal = False
        while True:
            across = self.ids.get(self.text[left] + self.text[right])
            if across is not None and (self.weight[across] < before or first_if_equal and self.weight[across] == before):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if a is None or b is not None and self.weight[right] >= self.weight[left]:
                before, first_if_equal, right = self.weight[right], True, b[0]
            else:
                before, first_if_equal, left = self.weight[left], False, a[1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        """Least path through one word; keeps it. When the store is full it is
        set aside, and only words that are met again come back from there."""
        path = self.aside.pop(word, None)
        if path is None:
            text = word.replace(" ", SPACE)
            path = tuple(self._merged(text) if self.merges else self._lightest(text))
        if len(self) >= KEPT_WORDS:
            self.aside = dict(self)
            self.clear()
        self[word] = path
        return path

    def _merged(self, text: str) -> list[int]:
        """The only path of finite weight through a BPE model. Tries the longest
        piece first. A place that it comes back from is never tried again, since
        only one path of finite weight leads to each place."""
        n, states, stands = len(text), self.states, self.stands
        path, arcs, lost, at, last = [], [], set(), 0, NO_PIECE
        while at < n:
            if len(arcs) == len(path):
                found, end = [], at + 1
                piece = states.get(text[at])
                while piece is not None:
                    if piece != NO_PIECE:
                        found.append((end, piece))
                    end += 1
                    piece = states.get(text[at:end]) if end <= n else None
                arcs.append(found or [(at + 1, NO_PIECE)])
            options = arcs[-1]
            while options:
                end, piece = options.pop()
                if end not in lost and (last == NO_PIECE or piece == NO_PIECE or stands(last, piece)):
                    path.append((at, piece))
                    at, last = end, piece
                    break
            else:
                lost.add(at)
                arcs.pop()
                at, _ = path.pop()
                last = path[-1][1] if path else NO_PIECE
        out: list[int] = []
        for start, piece in path:
            if piece == NO_PIECE:
                out += self._fallback(text[start])
            else:
                out.append(piece)
        return out

    def _lightest(self, text: str) -> list[int]:
        """The path of least weight through a unigram model."""
        n, states = len(text), self.states
        best: list[tuple[float, int, int]] = [(0.0, 0, NO_PIECE)] + [(inf, 0, NO_PIECE)] * n
        for start in range(n):
            cost = best[start][0]
            if text[start] not in self.ids:
                best[start + 1] = min(best[start + 1], (cost + self.unknown_weight, start, NO_PIECE))
            for end in range(start + 1, n + 1):
                piece = states.get(text[start:end])
                if piece is None:
                    break
                if piece != NO_PIECE and cost + self.weight[piece] < best[end][0]:
                    best[end] = cost + self.weight[piece], start, piece
        path, at = [], n
        while at:
            _, start, piece = best[at]
            path.append([piece] if piece != NO_PIECE else self._fallback(text[start:at]))
            at = start
        return [i for ids in reversed(path) for i in ids]

    def _fallback(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a whole text; none for a null or empty one."""
        out: list[int] = []
        if text:
            for word in self.words(self.prefix + text.replace(SPACE, " ")):
                out += self[word]
        return out

    def decode(self, ids) -> str:
        """The text that piece ids stand for."""
        text = b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)


@lru_cache(1)
def _decoder(model: bytes) -> PieceTransducer:
    """One transducer for each worker process. Decoding keeps no words."""
    return PieceTransducer(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, which travel to the executors with the job."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, restored)`` for every row: the piece ids of the whole
    text and whether decoding them gives the text back, which holds unless it
    has the separator character U+2581 itself. Null and empty texts have no
    tokens; repeated rows and null ids are kept."""

    def rows(batches, t: PieceTransducer):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                texts = texts.to_pylist()
                tokens = [t.encode(x) for x in texts]
                restored = [t.decode(i) == (x or "") for i, x in zip(tokens, texts)]
                yield pa.record_batch([ids, pa.array(tokens, pa.list_(pa.int32())), pa.array(restored)], names=["id", "tokens", "restored"])

    def of(batches):
        # Worker processes outlive their tasks. The kept words, about 100 MB in
        # each, would take memory from whatever runs there next.
        try:
            yield from rows(batches, PieceTransducer(model))
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(of, f"id {kind}, tokens array<int>, restored boolean")


def decode(rows: DataFrame, model: bytes, tokens_col: str = "tokens", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that their piece ids stand for; null without ids."""

    @F.pandas_udf("string")
    def of(tokens: pd.Series) -> pd.Series:
        t = _decoder(model)
        return pd.Series([None if i is None else t.decode(i) for i in tokens], dtype=object)

    return rows.withColumn(text_col, of(F.col(tokens_col)))
