"""SentencePiece encoding and decoding of whole texts.

A byte-pair encoding has one last token for each prefix of the text: the piece
ending there that fits behind the last token of what precedes it. An automaton
over all pieces proposes the pieces that end at each character, a seam test says
whether merging could have gone on across two neighbouring tokens, and the
prefixes' last tokens are stored in a table from which the ids are read
backwards. The work grows with the length of the text only.

No piece spans certain borders, such as the end of a word, so texts are cut
there and repeated stretches are looked up instead of encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import KEY, keyed_texts

SPACE = "▁"
#: Stretches, and pairs of pieces, that a worker remembers. Beyond that number it forgets those not met for long.
REMEMBERED = 200_000
#: Longer stretches are encoded anew each time.
LONGEST = 40
#: Ids that are sent on together (one longer text still stays whole).
TOGETHER = 1 << 20


class Encoder:
    """The merge rules of one model, as a table of pieces with the way each was merged."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        own = [i for i in range(self.library.get_piece_size())
               if not (self.library.is_unknown(i) or self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): (i,) for i in own}
        merged = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -self.library.get_score(self.ids[p][0]))
        self.rank = {piece: rank for rank, piece in enumerate(merged)}
        letters = {c for p in merged for c in p}
        # the pieces at a token's left and right edge while it is merged, each with the rank of the merge that ends it
        self.left = {c: [(c, inf)] for c in letters}
        self.right = dict(self.left)
        for piece in merged:
            self._learn(piece)
        self.pieces = list(self.left)
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, (len(piece), number))
        self.automaton.make_automaton()
        self.stretches = self._stretch_pattern(merged, letters)
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.fitting: dict[int, bool] = {}

    @staticmethod
    def _stretch_pattern(merged: list[str], letters: set[str]) -> re.Pattern:
        """Cuts before spaces and behind letters, if no piece spans such a border, and around characters in no merge."""
        word, other = ("".join(re.escape(c) for c in sorted(letters - {SPACE}) if c.isalpha() == kind) for kind in (True, False))
        both = f"[{word}{other}]+"
        for form in (f"{SPACE}*[{other}]*[{word}]+|{SPACE}*[{other}]+|{SPACE}+|.", f"{SPACE}*{both}|{SPACE}+|."):
            pattern = re.compile(form, re.DOTALL) if word and other else None
            if pattern and all(pattern.fullmatch(p) and len(pattern.findall(p)) == 1 for p in merged):
                return pattern
        return re.compile(f"[{SPACE}{word}{other}]+|.", re.DOTALL)

    def _learn(self, piece: str) -> None:
        """Note how ``piece`` is merged: from the only two pieces that stand side by side before its own merge."""
        rank = self.rank[piece]
        for cut in range(1, len(piece)):
            first, second = piece[:cut], piece[cut:]
            if first in self.left and second in self.left and self._seam_holds(first, second, rank):
                self.left[piece] = [*self.left[first][:-1], (first, rank), (piece, inf)]
                self.right[piece] = [*self.right[second][:-1], (second, rank), (piece, inf)]
                return

    def _seam_holds(self, first: str, second: str, before: float = inf) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between two neighbouring tokens.

        Both edges are followed through the merges that made the tokens. A merge across the border happens if its rank
        comes before the one that ends the piece on either side; of equal ranks the merge further left is first.
        """
        ends, begins = self.right[first], self.left[second]
        i = j = 0
        while True:
            (last, until), (start, till) = ends[i], begins[j]
            rank = self.rank.get(last + start, inf)
            if rank < before and rank < until and rank <= till and rank < inf:
                return False
            if until == till == inf:
                return True
            if until <= till:
                i += 1
            else:
                j += 1

    def _token_ids(self, token: str) -> tuple[int, ...]:
        """The id of a piece; a character that is none is written as its bytes, or as unknown if the model has no bytes."""
        ids = self.ids.get(token)
        if ids is None:
            ids = tuple(self.library.piece_to_id(f"<0x{b:02X}>") for b in token.encode())
            if self.library.unk_id() in ids:
                ids = (self.library.unk_id(),)
        return ids

    def _encode_stretch(self, text: str) -> tuple[int, ...]:
        if len(text) == 1:
            return self._token_ids(text)
        fitting, pieces = self.fitting, self.pieces
        if len(fitting) > REMEMBERED:
            fitting.clear()
        last = [-1] * len(text)
        for at, (length, piece) in self.automaton.iter(text):
            if last[at] >= 0:
                continue
            start = at - length
            if start >= 0:
                pair = last[start] << 32 | piece
                fits = fitting.get(pair)
                if fits is None:
                    fits = fitting[pair] = self._seam_holds(pieces[last[start]], pieces[piece])
                if not fits:
                    continue
            last[at] = piece
        found, at = [], len(text) - 1
        while at >= 0:
            found.append(pieces[last[at]])
            at -= len(found[-1])
        return tuple(i for token in reversed(found) for i in self._token_ids(token))

    def encode(self, text: str) -> array:
        """The ids of a whole text, as the library's own ``encode`` gives them."""
        ids = array("i")
        for stretch in self.stretches.findall(self.library.normalize(text)):
            ids.extend(self.known.get(stretch) or self._look_up(stretch))
        return ids

    def _look_up(self, stretch: str) -> tuple[int, ...]:
        found = self.older.get(stretch) or self._encode_stretch(stretch)
        if len(stretch) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[stretch] = found
        return found


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _encode(model: bytes) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model).encode
        for batch in batches:
            ids, ends, first = array("i"), array("i", [0]), 0
            for row, text in enumerate(batch["text"], 1):
                ids.extend(encode(text.as_py()))
                ends.append(len(ids))
                if len(ids) >= TOGETHER or row == len(batch):
                    column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.record_batch([*(batch[k][first:row] for k in KEY), column], names=[*KEY, "ids"])
                    ids, ends, first = array("i"), array("i", [0]), row
    return run


def _decode(model: bytes) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            ids, ends = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_pylist()
            texts = [library.decode(ids[a:b].tolist()) for a, b in pairwise(ends)]
            yield pa.record_batch([*(batch[k] for k in KEY), batch["ids"], pa.array(texts, pa.string())], names=[*KEY, "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of each whole text under the byte-pair model in ``model_file``, read where the job is started.

    Returns a row for each row of ``docs``: ``doc_id, text_hash, ids``, without begin and end ids. Null and empty texts
    have no ids. Characters outside the vocabulary become byte tokens, or the unknown id if the model has none.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    return keyed_texts(docs).mapInArrow(_encode(model), "doc_id long, text_hash long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to rows that :func:`encode_texts` returned."""
    with open(model_file, "rb") as file:
        model = file.read()
    return encoded.select(*KEY, "ids").mapInArrow(_decode(model), "doc_id long, text_hash long, ids array<int>, decoded string")
