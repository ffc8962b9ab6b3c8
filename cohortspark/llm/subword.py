"""Subword encoding with merge-type SentencePiece models, and decoding.

An encoding is right exactly when every two neighbouring tokens would come
out again if their joined text were merged on its own.  So a segment is
encoded from left to right: take the longest vocabulary match (found by one
Aho-Corasick pass), accept it if it is compatible with the token before it,
else try its next shorter match, and step back when none is left.  A bit
field marks the positions from which no encoding reaches the end, so none is
tried twice.  Compatibility is found by merging the two tokens' text and is
remembered for each pair.

No piece holds a word mark after another character, so texts are encoded
word by word, and frequent words are remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 600_000


class MergeEncoder:
    """Encodes and decodes text with the pieces and scores of one model."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self._plain, self._bytes, self._byte_of = {}, {}, {}
        for i, piece in enumerate(self.pieces):
            if sp.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._byte_of[i] = int(piece[3:5], 16)
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self._plain[piece] = i
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self._plain):
            raise ValueError("a piece of this model spans words; texts can't be encoded word by word")
        self._score = {p: sp.get_score(i) for p, i in self._plain.items()}
        self._automaton = ahocorasick.Automaton()
        for piece in self._plain:
            self._automaton.add_word(piece, len(piece))
        self._automaton.make_automaton()
        self._known = re.compile("[" + re.escape("".join(p for p in self._plain if len(p) == 1)) + "]+")
        self._pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged until none can be."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self._score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        found = self._pairs.get((left, right))
        if found is None:
            if len(self._pairs) > REMEMBERED:
                self._pairs.clear()
            found = self._pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def _known_run(self, text: str) -> list[str]:
        """Encode text whose characters are all in the vocabulary."""
        n = len(text)
        longest = [1] * n
        for end, length in self._automaton.iter(text):
            start = end + 1 - length
            if length > longest[start]:
                longest[start] = length
        tokens: list[str] = []
        at, size, failed = 0, longest[0], bytearray(n // 8 + 1)
        while at < n:
            last = tokens[-1] if tokens else ""
            while size:
                token, end = text[at : at + size], at + size
                if not failed[end >> 3] >> (end & 7) & 1 and token in self._plain and self._compatible(last, token):
                    tokens.append(token)
                    at = end
                    size = longest[at] if at < n else 0
                    break
                size -= 1
            else:
                if not tokens:
                    raise ValueError("the model can't encode this text by merges")
                failed[at >> 3] |= 1 << (at & 7)
                size = len(tokens.pop())
                at -= size
                size -= 1
        return tokens

    def segment(self, text: str) -> list[int]:
        """Ids of one word with its leading word marks."""
        if text in self._plain and self._compatible("", text):
            return [self._plain[text]]
        ids, at = [], 0
        for run in self._known.finditer(text):
            ids += [self._bytes[b] for b in text[at : run.start()].encode()]
            ids += [self._plain[t] for t in self._known_run(run[0])]
            at = run.end()
        return ids + [self._bytes[b] for b in text[at:].encode()]

    def segments(self, text: str) -> Iterator[str]:
        """The parts of a text that are encoded on their own."""
        if text:
            yield from re.findall(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n", MARK + text.replace(" ", MARK))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids."""
        return [i for s in self.segments(text) for i in self.segment(s)]

    def decode_bare(self, ids: list[int]) -> str:
        """Text of some ids, keeping the mark put before a text as a space."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self._byte_of:
                raw.append(self._byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.pieces[i].replace(MARK, " "))
        if raw:
            out.append(raw.decode("utf-8", "replace"))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids of a whole text."""
        return self.decode_bare(ids).removeprefix(" ")


class _Remembered(dict):
    """Segment -> (ids as text, decoded text), made on first use and bounded in number."""

    def __init__(self, encoder: MergeEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: str) -> tuple[str, str]:
        ids = self.encoder.segment(self.lead + word)
        made = ",".join(map(str, ids)), self.encoder.decode_bare(ids)
        if len(word) <= 40:
            self[word] = made
        return made


_ENCODERS: dict[str, tuple[_Remembered, _Remembered]] = {}


def _remembered(model: bytes) -> tuple[_Remembered, _Remembered]:
    """This worker's encoder of a model: words after a space, and other segments."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _ENCODERS:
        encoder = MergeEncoder(model)
        _ENCODERS[key] = _Remembered(encoder, MARK), _Remembered(encoder, "")
    spaced, bare = _ENCODERS[key]
    if len(spaced) + len(bare) > REMEMBERED:
        spaced.clear()
        bare.clear()
    return spaced, bare


def _encoded(text: str, spaced: _Remembered, bare: _Remembered) -> tuple[str, str]:
    """Comma-joined ids of a text, and the text that they decode to."""
    if not text:
        return "", ""
    if MARK in text or "  " in text or " \n" in text or text[0] == " " or text[-1] == " ":
        got = [bare[s] for s in spaced.encoder.segments(text)]
    else:
        got = []
        for n, line in enumerate(text.split("\n")):
            first, *rest = line.split(" ")
            if n:
                got.append(bare["\n"])
            if not n:
                got.append(spaced[first])
            elif first or rest:
                got.append(bare[first] if first else spaced[rest.pop(0)])
            got += map(spaced.__getitem__, rest)
    ids, decoded = zip(*got)
    return ",".join(ids), "".join(decoded).removeprefix(" ")


def load_model(path: str | None = None) -> bytes:
    """Bytes of a SentencePiece model file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, with_texts: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), then decode the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256; ``with_texts`` adds ids (array of int) and
    decoded.  NULL counts as an empty text, which has no ids.  Repeated rows
    give repeated results; other columns are left out.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                spaced, bare = _remembered(model)
                rows = []
                for text in batch.column("text").to_pylist():
                    ids, decoded = _encoded(text or "", spaced, bare)
                    row = (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    rows.append((*row, [int(i) for i in ids.split(",") if i], decoded) if with_texts else row)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: 6 if with_texts else 4],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
