"""Pieces of a SentencePiece BPE vocabulary and which of them may stand side by side.

Byte-pair encoding of a text is the only way to cut it into pieces such that
every two neighbours, encoded by themselves, stay apart. Encoding is therefore
a path search: a step from one piece to the next weighs 0 if the two may stand
side by side and minus infinity if merging would have joined across them. Sums
along a path and the maximum over paths (max-plus algebra) then find the
encoding, and stretches of text can be searched apart and combined.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable

import numpy as np

UNKNOWN = -1
"""A character that is in no piece; it is written as the pieces of its UTF-8 bytes."""

START = -2
"""What stands before the first piece."""

CACHED_CHARS = 40
CACHED_SEGMENTS = 250_000
CACHED_NEIGHBOURS = 500_000


class PieceModel:
    """A vocabulary read once on the driver and sent to the executors; its size is that of the model file."""

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], byte_ids: list[int]) -> None:
        self.pieces = [p.replace("\u2581", " ") for p in pieces]
        self.byte_ids = byte_ids
        order = np.argsort(-np.asarray(scores), kind="stable")
        rank = np.empty(len(pieces), np.int64)
        rank[order] = np.arange(len(pieces))
        self.rank = rank.tolist()
        self.ids = {p: i for i, (p, plain) in enumerate(zip(self.pieces, normal)) if plain}
        self.longest = max(map(len, self.ids), default=1)
        self.digest = hashlib.sha256(repr((pieces, self.rank, normal, byte_ids)).encode()).hexdigest()
        self._prepare()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a BPE ``.model`` file with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [not s for s in special], byte_ids)

    def __reduce__(self) -> tuple:
        return _received_model, ({k: self.__dict__[k] for k in ("pieces", "byte_ids", "rank", "ids", "longest", "digest")},)

    def _prepare(self) -> None:
        # Where no piece goes on from one character to the next, the text can be cut beforehand.
        cuttable = not any(re.search(r"[^ ] |\n", piece) for piece in self.ids)
        self.segments = re.compile(r" +[^ \n]*|[^ \n]+|\n" if cuttable else r"(?s).+")
        self._built: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, bool], list[tuple[str, int, float]]] = {}
        self._neighbours: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = {}
        self._byte_of = {piece: bytes([b]) for b, piece in enumerate(self.byte_ids)}
        self._bytes = [self._byte_of.get(i, piece.encode("utf-8")) for i, piece in enumerate(self.pieces)]
        # Pieces by their characters, one nested table a character; a table's entry 0 is the piece that ends there.
        self._tree: dict = {}
        for text, piece in self.ids.items():
            if self.reachable(piece):
                at = self._tree
                for char in text:
                    at = at.setdefault(char, {})
                at[0] = piece

    def _parts(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one; None for a single character or a piece that merging never makes."""
        if piece not in self._built:
            text, found = self.pieces[piece], None
            for k in range(1, len(text)):
                left, right = self.ids.get(text[:k]), self.ids.get(text[k:])
                if left is None or right is None or not (self.reachable(left) and self.reachable(right)):
                    continue
                if not self._joined(left, right, besides=piece):
                    found = (left, right)
                    break
            self._built[piece] = found
        return self._built[piece]

    def reachable(self, piece: int) -> bool:
        """True if the piece's own text is encoded as this piece."""
        return len(self.pieces[piece]) == 1 or self._parts(piece) is not None

    def _edge(self, piece: int, right: bool) -> list[tuple[str, int, float]]:
        """(text, made at, merged at) of the pieces that lie at one edge of ``piece`` while it is built up."""
        key = (piece, right)
        if key not in self._edges:
            made = self.rank[piece] if len(self.pieces[piece]) > 1 else -1
            below = []
            if len(self.pieces[piece]) > 1:
                below = self._edge(self._parts(piece)[right], right)
                below = [*below[:-1], (below[-1][0], below[-1][1], made)]
            self._edges[key] = [*below, (self.pieces[piece], made, float("inf"))]
        return self._edges[key]

    def _joined(self, left: int, right: int, besides: int | None = None) -> bool:
        """True if merging would join some edge piece of ``left`` with one of ``right`` (other than into ``besides``)."""
        for a, made_a, merged_a in self._edge(left, True):
            for b, made_b, merged_b in self._edge(right, False):
                whole = self.ids.get(a + b)
                if whole is None or made_a >= merged_b or made_b >= merged_a:
                    continue
                if whole == besides and merged_a == merged_b == float("inf"):
                    continue
                # Of two equal merges the one further left comes first.
                if self.rank[whole] < merged_a and self.rank[whole] <= merged_b:
                    return True
        return False

    def neighbours(self, left: int, right: int) -> bool:
        """True if an encoding may hold ``right`` directly after ``left``."""
        return left < 0 or right < 0 or not self._joined(left, right)

    def _learn_neighbours(self, pair: int, left: int, right: int) -> bool:
        """``neighbours``, remembered under ``pair``."""
        if len(self._neighbours) >= CACHED_NEIGHBOURS:
            self._neighbours.clear()
        fits = self._neighbours[pair] = self.neighbours(left, right)
        return fits

    def scan(self, text: str, before: int = START) -> tuple[list[int | None], list[int]]:
        """For each end position, the piece that a path from the start may end with there, and its length.

        There is one at most: a path is the encoding of the text it covers.
        """
        n = len(text)
        last: list[int | None] = [None] * (n + 1)
        length = [0] * (n + 1)
        last[0] = before
        known, vocabulary = self._neighbours, len(self.pieces)
        for p in range(n):
            previous = last[p]
            if previous is None:
                continue
            at, q = self._tree, p
            while q < n:
                at = at.get(text[q])
                if at is None:
                    break
                q += 1
                piece = at.get(0)
                if piece is None or last[q] is not None:
                    continue
                pair = previous * vocabulary + piece
                fits = known.get(pair)
                if fits is None:
                    fits = self._learn_neighbours(pair, previous, piece)
                if fits:
                    last[q], length[q] = piece, q - p
            if last[p + 1] is None and text[p] not in self.ids:
                last[p + 1], length[p + 1] = UNKNOWN, 1
        return last, length

    def path(self, text: str, last: list[int | None], length: list[int], end: int) -> list[int]:
        """Ids along the path that ends at ``end``, unknown characters as byte pieces."""
        out: list[int] = []
        while end:
            piece = last[end]
            if piece == UNKNOWN:
                out.extend(reversed(self._spelled(text[end - 1])))
            else:
                out.append(piece)
            end -= length[end]
        return out[::-1]

    def _search(self, text: str) -> list[int]:
        """Ids of a whole text, by trying the longest piece first.

        All weights being 0 or minus infinity, the first path that gets to the
        end is the best one. A position that was reached and led nowhere is on
        no path, whichever piece ends there, so each is visited once.
        """
        n, vocabulary = len(text), len(self.pieces)
        tree, known = self._tree, self._neighbours
        done = bytearray(n + 1)
        path: list[tuple[int, int]] = []
        choices: list[list[tuple[int, int]]] = []
        p, previous = 0, START
        while p < n:
            at, q, found = tree, p, []
            while q < n:
                at = at.get(text[q])
                if at is None:
                    break
                q += 1
                if 0 in at:
                    found.append((at[0], q))
            if not found:
                found.append((UNKNOWN, p + 1))
            choices.append(found)
            while True:
                if not choices[-1]:
                    choices.pop()
                    path.pop()
                    previous = path[-1][0] if path else START
                    continue
                piece, q = choices[-1].pop()
                if done[q]:
                    continue
                pair = previous * vocabulary + piece
                fits = known.get(pair)
                if fits is None:
                    fits = self._learn_neighbours(pair, previous, piece)
                if fits:
                    break
            done[q] = 1
            path.append((piece, q))
            p, previous = q, piece
        if all(piece != UNKNOWN for piece, _ in path):
            return [piece for piece, _ in path]
        return [i for piece, q in path for i in ([piece] if piece != UNKNOWN else self._spelled(text[q - 1]))]

    def _spelled(self, char: str) -> list[int]:
        """Byte pieces of a character that is in no piece."""
        return [self.byte_ids[b] for b in char.encode("utf-8")]

    def encode_segment(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers; short texts are remembered."""
        known = self._encoded.get(text)
        if known is None:
            known = array("i", self._search(text)).tobytes()
            if len(text) <= CACHED_CHARS:
                if len(self._encoded) >= CACHED_SEGMENTS:
                    self._encoded.clear()
                self._encoded[text] = known
        return known

    def encode_stretch(self, text: str) -> bytes:
        """Ids of a stretch that begins and ends where the text can be cut."""
        known, encode = self._encoded.get, self.encode_segment
        return b"".join([known(s) or encode(s) for s in self.segments.findall(text)])

    @property
    def piece_bytes(self) -> list[bytes]:
        """What each id stands for, as UTF-8."""
        return self._bytes


_received: dict[str, PieceModel] = {}
"""The one model that this process got last, by its digest."""


def _received_model(state: dict) -> PieceModel:
    """A model that arrives again, as with each job's broadcast, is the one held already, so its tables exist once."""
    if state["digest"] not in _received:
        model = PieceModel.__new__(PieceModel)
        model.__dict__.update(state)
        model._prepare()
        _received.clear()
        _received[state["digest"]] = model
    return _received[state["digest"]]


def decoded(ids: Iterable[int], piece_bytes: list[bytes]) -> str:
    """The text of the ids; the blank that encoding puts first is taken off."""
    return b"".join([piece_bytes[i] for i in ids]).decode("utf-8", errors="replace")[1:]


def prepared(text: str) -> str:
    """The text as pieces see it: one blank before it, and the blank's visible form as a blank."""
    return (" " + text).replace("\u2581", " ") if text else ""
