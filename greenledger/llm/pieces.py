"""Encode texts to the pieces of a SentencePiece vocabulary, and decode them without loss.

An Aho-Corasick automaton over all pieces reads a text once. At each position it
follows its output links to every piece that ends there, and each of these
relaxes the best score of a segmentation up to that position (Viterbi). Bytes
of characters outside the vocabulary have pieces of their own, so any text can
be encoded, and decoding gives it back exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Stretches of text that each task remembers with their pieces; the commonest come early.
REMEMBERED = 600_000


def read_vocabulary(model_file: str) -> list[tuple[str, float, str]]:
    """``(piece, log probability, kind)`` by id; kind is ``text``, ``byte`` or ``control``.

    Byte-pair vocabularies carry merge ranks in place of log probabilities.
    Their pieces get the probabilities of Zipf's law at that rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i)
             or model.is_unused(i) else "text" for i in ids]
    scores = [model.get_score(i) for i in ids]
    text = [s for s, kind in zip(scores, kinds) if kind == "text"]
    if all(s == round(s) for s in text):
        spread = math.log(math.log(len(text) + 2) + 1)
        scores = [-math.log(1 - s) - spread if kind == "text" else s for s, kind in zip(scores, kinds)]
    return [(model.id_to_piece(i), s, kind) for i, s, kind in zip(ids, scores, kinds)]


class Segmenter:
    """Encoder and decoder over a vocabulary from ``read_vocabulary``."""

    def __init__(self, vocabulary: list[tuple[str, float, str]]):
        self.automaton = ahocorasick.Automaton()
        self.bytes, text = {}, []
        self.surface = [b""] * len(vocabulary)
        for i, (piece, score, kind) in enumerate(vocabulary):
            if kind == "text":
                self.automaton.add_word(piece, (len(piece), i, score))
                self.surface[i] = piece.replace(SPACE, " ").encode()
                text.append(piece)
            elif kind == "byte":
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
        self.automaton.make_automaton()
        # A character outside the vocabulary costs more than any way around it.
        self.outside = 2 * min(score for _, score, kind in vocabulary if kind == "text") - 10
        # Where no piece has a space sign after another character, and none a line end, texts can be
        # segmented stretch by stretch with the same result, and stretches that recur are looked up.
        apart = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in text)
        self.stretches = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+").findall
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best-scoring segmentation; equal scores go to the longer last piece."""
        n, done = len(text), 0
        best, last = [0.0] * (n + 1), [None] * (n + 1)
        for end, (size, piece, score) in self.automaton.iter(text):
            while done <= end:
                best[done + 1] = best[done] + self.outside
                done += 1
            score += best[end + 1 - size]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, (size, piece)
        ids, at = [], n
        while at:
            if last[at] is None or at > done:
                ids += [self.bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(last[at][1])
                at -= last[at][0]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as int32, without a space put before it."""
        # A space sign that the text itself has is written in bytes, so that decoding can tell it from a space.
        parts = []
        for n, part in enumerate(text.split(SPACE)):
            if n:
                parts.append(array("i", [self.bytes[b] for b in SPACE.encode()]).tobytes())
            for stretch in self.stretches(part.replace(" ", SPACE)):
                ids = self.known.get(stretch)
                if ids is None:
                    ids = array("i", self.segment(stretch)).tobytes()
                    if len(stretch) <= 64 and len(self.known) < REMEMBERED:
                        self.known[stretch] = ids
                parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(
    docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Piece ids of every whole text: ``id_col, pieces array<int>, n_pieces, restored``.

    ``restored`` says that decoding the pieces gave the text back. A null text
    has null pieces, an empty one an empty array; every input row gives one row,
    and other columns are ignored. ``model_file`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; the session's
    own process reads it and sends the vocabulary along with the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )

    def run(batches):
        segmenter = Segmenter(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                found = [None if t is None else segmenter.encode(t) for t in texts]
                restored = [i is None or segmenter.decode(i.tolist()) == t for i, t in zip(found, texts)]
                sizes = [0 if i is None else len(i) for i in found]
                ends = np.cumsum([0, *sizes]).astype(np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *[i for i in found if i is not None]])
                null = pa.array([i is None for i in found], pa.bool_())
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=null)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pieces, pa.array(sizes, pa.int64()), pa.array(restored)],
                    names=[id_col, "pieces", "n_pieces", "restored"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, pieces array<int>, n_pieces long, restored boolean"
    )
