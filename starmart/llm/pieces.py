"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them.

A text becomes marked words: runs of the blank mark with what follows them.
No piece crosses the edge of such a word, so words are encoded on their own,
each distinct one once. Sorted, they are the paths of a trie in depth-first
order; the forward pass over a word starts from the states that it shares with
the word before.

The forward pass is a Viterbi search over the pieces that can end at each
position. A step from one piece to the next scores 0 if merging their text
by the vocabulary's priorities leaves the two apart, and minus infinity if
not. Only one path to a position has a finite score, and it is the
vocabulary's own encoding of the text up to there; the state of a position is
therefore the length of its last piece.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
BLOCK_CHARS = 500_000  # texts whose words are sorted together
BLOCK_TEXTS = 1_000  # texts decoded together
KEPT_WORDS = 100_000  # encodings after which a worker forgets those it has not used lately


def _all_characters() -> Iterator[str]:
    """Every character but the blank, in texts of some thousand."""
    for first in range(0, 0x110000, 0x800):
        if not 0xD800 <= first < 0xE000:
            yield "".join(map(chr, range(first or 1, first + 0x800))).replace(" ", "x")


class Pieces:
    """The pieces of a vocabulary, and the words encoded with it so far.

    The vocabulary must be of the BPE kind with byte fallback and without
    symbols of the user's own. Inside, every piece goes by its id, and a
    character that has no piece by a number above all ids.
    """

    def __init__(self, model: bytes):
        p = self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        self.texts = [p.id_to_piece(i) for i in range(size)]
        ordinary = {
            self.texts[i]: i
            for i in range(size)
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))
        }
        self.scores = {piece: p.get_score(i) for piece, i in ordinary.items()}
        # Every ending of a piece with its id, or -1 if it is not a piece itself.
        self.endings = {piece[i:]: ordinary.get(piece[i:], -1) for piece in ordinary for i in range(len(piece))}
        self.sizes = [len(t) for t in self.texts]
        self.codes = [i.to_bytes(4, sys.byteorder) for i in range(size)]
        byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_codes = [self.codes[i] for i in byte_ids]
        decoded = {i: piece.replace(BLANK, " ").encode() for piece, i in ordinary.items()}
        decoded |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.decoded = pa.array([decoded.get(i, b"") for i in range(size)], pa.binary())
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        # A word is a run of blank marks with what follows, up to a line break if no piece has one.
        stops = "" if any("\n" in piece for piece in ordinary) else "\n"
        self.word = re.compile(f"{BLANK}+[^{BLANK}{stops}]*|[^{BLANK}{stops}]+" + f"|{stops}+" * bool(stops))
        if any(BLANK in piece.lstrip(BLANK) for piece in ordinary):
            self.word = re.compile(r".+", re.DOTALL)  # pieces may cross blanks
            stops = ""
        # Texts can be split at single blanks if the vocabulary changes nothing but blanks.
        self.plain = bool(stops) and all(p.normalize(some) == BLANK + some for some in _all_characters())

    def words(self, text: str) -> list[str]:
        """The marked words of a text, in order."""
        if not self.plain or not text or text[0] == " " or "  " in text or BLANK in text or "\0" in text:
            return self.word.findall(self.processor.normalize(text))
        # Every part but one that starts with a line break had a blank before it.
        return (" " + text).replace("\n", "\0\n").replace(" ", "\0" + BLANK).split("\0")[1:]

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored first and the leftmost of equals, as long as any can be."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            scores = [score(a + b, -math.inf) for a, b in pairwise(parts)]
            best = max(scores)
            if best == -math.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the text of two pieces is encoded as just these; ``left`` is -1 at a word's start."""
        if len(self.apart) > 2 * KEPT_WORDS:
            self.apart.clear()
        both = [self.texts[i] for i in (left, right) if i >= 0]
        found = self.apart[left << 32 | right] = self.merge("".join(both)) == both
        return found

    def new_character(self, char: str) -> int:
        """A number for a character without a piece; its code is the ids of its bytes."""
        self.texts.append(char)
        self.sizes.append(1)
        self.codes.append(b"".join(self.byte_codes[b] for b in char.encode("utf-8", "replace")))
        self.endings[char] = len(self.texts) - 1
        return self.endings[char]

    def encode_words(self, words: Iterable[str]) -> None:
        """Add the encodings of words to ``known``, as 32-bit ids."""
        endings, apart, sizes, codes = self.endings, self.apart, self.sizes, self.codes
        before, states = "", [-1]  # states[i]: the last piece of the word's first i characters
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, last = end - 1, -1
                while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                    if piece >= 0:
                        found = apart.get(states[start] << 32 | piece)
                        if self.stay_apart(states[start], piece) if found is None else found:
                            last = piece
                            break
                    start -= 1
                states.append(last if last >= 0 else self.new_character(word[end - 1]))
            before, end, path = word, len(word), []
            while end:
                last = states[end]
                path.append(codes[last])
                end -= sizes[last]
            path.reverse()
            self.known[word] = b"".join(path)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; a NULL counts as empty."""
        found, at = [], 0
        while at < len(texts):
            words, chars = [], 0
            while at < len(texts) and chars < BLOCK_CHARS:
                words.append(self.words(texts[at] or ""))
                chars += len(texts[at] or "")
                at += 1
            found += self._encode_block(words)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        ids = pa.array(np.frombuffer(b"".join(found), np.int32), pa.int32())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    def _encode_block(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as their words."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.known_before = {}, self.known
        known, before = self.known, self.known_before
        new = {word for words in texts for word in words if word not in known}
        for word in [w for w in new if w in before]:
            known[word] = before[word]
            new.remove(word)
        self.encode_words(new)
        return [b"".join(map(known.__getitem__, words)) for words in texts]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the blank that encoding puts first."""
        pieces = self.decoded.take(ids.flatten())
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]
        places = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset :][ends]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), pieces.buffers()[2]])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that are not the encoding of any text
            texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return pc.if_else(ids.is_valid(), texts, None)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_column(model: bytes):
    """A column function: text to its piece ids, and whether they decode to it; a NULL counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        pieces, parts = _pieces(model), []
        for at in range(0, max(1, len(texts)), BLOCK_TEXTS):
            part = pc.fill_null(texts.slice(at, BLOCK_TEXTS), "")
            ids = pieces.encode(part.to_pylist())
            same = pc.equal(pieces.decode(ids), part)
            parts.append(pa.StructArray.from_arrays([ids, same], ["token_ids", "round_trip"]))
        joined = pa.concat_arrays(parts)
        del parts, part, ids, same
        pa.default_memory_pool().release_unused()  # workers live on, and each keeps what it has freed
        return joined

    return F.arrow_udf(of, "token_ids array<int>, round_trip boolean")


def decode_column(model: bytes):
    """A column function: an array of piece ids to text; NULL stays NULL."""

    def of(ids: pa.Array) -> pa.Array:
        parts = [ids.slice(at, BLOCK_TEXTS) for at in range(0, len(ids), BLOCK_TEXTS)]
        return pa.concat_arrays([_pieces(model).decode(part) for part in parts] or [pa.array([], pa.string())])

    return F.arrow_udf(of, "string")


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` of every document.

    ``round_trip`` says whether decoding the ids gives the text again; it
    fails only for texts that contain the blank mark itself. A NULL text
    counts as empty and has no ids.
    """
    encoded = docs.select("doc_id", encode_column(model)("text").alias("found")).select("doc_id", "found.*")
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "round_trip"
    )
