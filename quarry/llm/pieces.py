"""SentencePiece encoding that keeps the way back to the source bytes, and decoding.

A text is normalised by the model's compiled character map: at each place the
longest mapped prefix is replaced, and every normalised byte remembers the
source byte it came from.  The normalised text is cut where no piece can reach
across, each distinct part is encoded once by the sentencepiece library, and
the byte length of every piece leads back through the alignment to the span of
the source text that the piece stands for.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.words import with_columns
from quarry.sources.tables import table_path

MARK = "▁"  # stands for a blank in pieces
_MARK_BYTES = MARK.encode()
# Distinct parts whose encoding a worker remembers at most.
REMEMBERED_PARTS = 500_000
# Texts are encoded in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1 << 20
OUTPUTS = {
    "ids": "array<int>", "span_starts": "array<long>", "span_ends": "array<long>", "decoded": "string",
    "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string", "source_bytes": "long",
}


class CharacterMap:
    """Longest-prefix replacement by a compiled map: a double-array trie, then its replacement strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0]
        self._trie = struct.unpack_from(f"<{size // 4}I", compiled, 4)
        self._strings = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[at:]`` and its replacement."""
        trie, found = self._trie, None
        node = self._jump(trie[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(trie) or trie[node] & 0x800000FF != data[end]:
                break
            leaf = trie[node] >> 8 & 1
            node ^= self._jump(trie[node])
            if leaf:
                found = end + 1 - at, trie[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._strings[found[1]:self._strings.index(b"\0", found[1])]

    @staticmethod
    def _jump(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class PieceEncoder:
    """Encodes and decodes with one model file's content."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark blanks at the start of words are supported")
        if not proto.trainer_spec.byte_fallback or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("only models with byte fallback and without user-defined pieces are supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # The same pieces without a normaliser, for text that is normalised already.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        spec.name = "identity"
        self._library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bos, self.eos = self._library.bos_id(), self._library.eos_id()
        texts = [p.piece for p in proto.pieces]
        inner = any(re.search(f"[^{MARK}]{MARK}", t) for t in texts)
        lines = any("\n" in t for t in texts)
        # Cut before a blank and around a line break, if no piece reaches across.
        self._parts = re.compile(
            "(?s).+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+" if lines else f"\n+|{MARK}*[^{MARK}\n]+|{MARK}+")
        surfaces = []
        for p in proto.pieces:
            surfaces.append(bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else b"" if p.type == p.CONTROL
                            else proto.trainer_spec.unk_surface.encode() if p.type == p.UNKNOWN
                            else p.piece.replace(MARK, " ").encode())
        self._surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surface_length = np.array([len(s) for s in surfaces])
        self._surface_start = np.cumsum(self._surface_length) - self._surface_length
        self._control = np.array([p.type == p.CONTROL for p in proto.pieces])
        self._piece_bytes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self._known: dict[str, bytes] = {}

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it came from."""
        source = text.encode("utf-8", "replace")
        if self.map is None and not self.squeeze:
            data = np.frombuffer(source, np.uint8)
            origin = np.repeat(np.arange(len(data) + 1), np.append(np.where(data == 32, 3, 1), 1))
            normal = source.decode().replace(" ", MARK)
            if self.dummy_prefix and text:
                return MARK + normal, np.concatenate([np.zeros(3, np.int64), origin])
            return normal, origin
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            hit = self.map.longest(source, at) if self.map else None
            if hit is None:
                first = source[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                hit = size, source[at:at + size]
            size, new = hit
            if self.squeeze and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new)
            at += size
        end = len(source)
        while self.squeeze and out.endswith(b" "):
            out.pop()
            end = origin.pop()
        spaced = np.array(np.frombuffer(bytes(out), np.uint8) == 32)
        starts = np.repeat(np.array([*origin, end], np.int64), np.append(np.where(spaced, 3, 1), 1))
        normal = out.decode().replace(" ", MARK)
        if self.dummy_prefix and normal:
            return MARK + normal, np.concatenate([np.repeat(starts[:1], 3), starts])
        return normal, starts

    def _learn(self, parts: set[str]) -> None:
        new = list(parts - self._known.keys())
        if len(self._known) + len(new) > REMEMBERED_PARTS:
            self._known.clear()
            new = list(parts)
        found = self._library.encode(new, num_threads=1)
        ends = list(accumulate(map(len, found), initial=0))
        data = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1]).tobytes()
        for part, start, end in zip(new, ends, ends[1:]):
            self._known[part] = data[4 * start:4 * end]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids with begin and end marks, and each id's span of source bytes, text by text."""
        normal = [self.normalize(t) for t in texts]
        cut = [self._parts.findall(t) for t, _ in normal]
        self._learn({part for parts in cut for part in parts})
        for parts, (_, origin) in zip(cut, normal):
            ids = np.frombuffer(b"".join(map(self._known.__getitem__, parts)), np.uint32)
            ends = np.cumsum(self._piece_bytes[ids])
            edges = origin[np.concatenate([[0], ends])]
            yield (np.concatenate([[self.bos], ids, [self.eos]]).astype(np.uint32),
                   np.concatenate([edges[:1], edges[:-1], edges[-1:]]),
                   np.concatenate([edges[:1], edges[1:], edges[-1:]]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the blank that encoding puts in front."""
        ids = ids[~self._control[ids]]
        lengths = self._surface_length[ids]
        shift = self._surface_start[ids] - (np.cumsum(lengths) - lengths)
        data = self._surface[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()
        if (self.dummy_prefix or self.squeeze) and data[:1] == b" ":
            data = data.lstrip(b" ") if self.squeeze else data[1:]
        return data.decode("utf-8", "replace")


def _row(encoder: PieceEncoder, text: str, ids, starts, ends, outputs: list[str]) -> dict:
    row: dict = {"ids": ids.astype(np.int32), "span_starts": starts, "span_ends": ends, "n_tokens": len(ids)}
    if "ids_sha256" in outputs:
        row["ids_sha256"] = hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
    if "source_bytes" in outputs:
        row["source_bytes"] = int((ends - starts).sum())
    if "decoded" in outputs or "decoded_sha256" in outputs:
        row["decoded"] = encoder.decode(ids)
        row["decoded_sha256"] = hashlib.sha256(row["decoded"].encode()).hexdigest()
    return row


def encode_texts(docs: DataFrame, model_path: str, outputs: list[str], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the chosen ``outputs``.

    ``ids`` with begin and end marks; ``span_starts`` and ``span_ends``, the
    source bytes of each id (empty for the marks); ``decoded``, the text read
    back from the ids; ``n_tokens``; ``ids_sha256`` over the ids as little-endian
    32-bit integers; ``decoded_sha256``; ``source_bytes``, the bytes that the
    spans cover together.  A null text counts as empty and has only the two
    marks.  Repeated rows and null ids stay as they are; other columns are left out.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    schema = with_columns(docs.select(docs[id_col]).schema, ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            keys, column = batch.column(0), batch.column(1)
            texts, rows, size, first = [], [], 0, 0
            for k in range(len(column)):
                text = column[k].as_py() or ""
                texts.append(text)
                size += len(text)
                if size >= GROUP_BYTES or k == len(column) - 1:
                    rows = [_row(encoder, t, *found, outputs) for t, found in zip(texts, encoder.encode(texts))]
                    yield pa.RecordBatch.from_arrays(
                        [keys[first:k + 1], *(pa.array([r[name] for r in rows], kinds[name]) for name in outputs)],
                        names=[id_col, *outputs])
                    texts, size, first = [], 0, k + 1

    kinds = {"ids": pa.list_(pa.int32()), "span_starts": pa.list_(pa.int64()), "span_ends": pa.list_(pa.int64()),
             "decoded": pa.string(), "n_tokens": pa.int64(), "ids_sha256": pa.string(),
             "decoded_sha256": pa.string(), "source_bytes": pa.int64()}
    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema)


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count, digests of ids and decoded text, bytes covered."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_texts(docs, default_model(), ["n_tokens", "ids_sha256", "decoded_sha256", "source_bytes"])
