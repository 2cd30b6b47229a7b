"""Subword encoding of whole texts with a trained BPE piece model, and decoding of the ids.

The encoder keeps, for every prefix of a unit of text, the one piece that ends the prefix's
encoding.  An automaton finds the pieces that end at a position; the right one is the piece that
stays separate from the last piece of the prefix before it (a pair test on two pieces only).  The
ids are then read off the table from the end.  Units are cut where no piece can span, so the units
of a text repeat and are kept in a bounded memo.

Ids are a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cinemetrics.llm.tables import read_documents
from cinemetrics.llm.words import slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Units that each Python worker remembers before it starts anew.
MEMO_UNITS = 200_000
#: Units that are encoded together, and the most characters of one that is remembered.
TOGETHER, LONGEST = 20_000, 64
#: Bytes of text, or of ids, that are taken up together.
PART_BYTES = 1 << 20
#: Stands before a unit; no piece holds it, and as a character of a text it becomes a byte.
MARK = "\x00"
#: Pair tests that each worker keeps, as a power of 2.
PAIR_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a model; small (one entry for each piece), so tasks carry it."""

    path: str
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: bytes  # n: normal, b: byte, c: control or unknown
    begin: int
    end: int


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a SentencePiece BPE model with byte fallback and no text normalisation."""
    from sentencepiece import sentencepiece_model_pb2 as model_pb

    model = model_pb.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = {1: b"n", 2: b"c", 3: b"c", 6: b"b"}
    norm = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path}: not a BPE model with byte fallback")
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError(f"{path}: text normalisation is not supported")
    if len(model.pieces) > 1 << 16:
        raise ValueError(f"{path}: more pieces than pair tests can number")
    if any(p.type not in kinds for p in model.pieces):
        raise ValueError(f"{path}: user-defined and unused pieces are not supported")
    return Vocabulary(
        path,
        tuple(p.piece for p in model.pieces),
        tuple(p.score for p in model.pieces),
        b"".join(kinds[p.type] for p in model.pieces),
        model.trainer_spec.bos_id,
        model.trainer_spec.eos_id,
    )


def automaton(pieces: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States for the beginnings of all pieces: the moves ``state << 21 | character`` in order, the state each
    leads to, and the piece that each state is, or -1."""
    states, ends_in = {}, [-1]
    for piece, i in pieces:
        state = 0
        for character in piece:
            state = states.setdefault(state << 21 | ord(character), len(ends_in))
            if state == len(ends_in):
                ends_in.append(-1)
        ends_in[state] = i
    moves = np.fromiter(states, np.int64, len(states))
    order = np.argsort(moves)
    return moves[order], np.fromiter(states.values(), np.int64, len(states))[order], np.array(ends_in)


class Encoder:
    """Encodes units of text, many at a time, and keeps the ids of those it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        normal = [i for i, kind in enumerate(vocabulary.kinds) if kind == ord("n")]
        self.ids = {vocabulary.pieces[i]: i for i in normal}
        self.score = vocabulary.scores
        byte_ids = [i for i, kind in enumerate(vocabulary.kinds) if kind == ord("b")]
        self.bytes = {int(vocabulary.pieces[i][1:-1], 16): i for i in byte_ids}
        self.said = [
            b"" if kind == ord("c") else bytes([int(piece[1:-1], 16)]) if kind == ord("b") else piece.encode()
            for piece, kind in zip(vocabulary.pieces, vocabulary.kinds, strict=True)
        ]
        self.known: dict[str, bytes] = {}
        #: Pair tests by a hash of the pair: the pair, and in the lowest bit whether it stays apart.
        self.tested = np.full(1 << PAIR_BITS, -1, np.int64)
        made = {piece: steps for piece in self.ids if (steps := self.merged(piece))}
        self.moves, self.next, self.ends_in = automaton([(piece, self.ids[piece]) for piece in made])
        # How merging makes each piece: cost, first part and last part of every step, the first being its characters.
        shape = len(vocabulary.pieces), max(map(len, made.values()), default=0) + 1
        self.cost, self.first, self.last = np.full(shape, np.inf), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        parts: dict[str, int] = {}
        for piece, steps in made.items():
            for k, (cost, first, last) in enumerate(steps):
                number = [parts.setdefault(part, len(parts)) for part in (first, last)]
                self.cost[self.ids[piece], k], self.first[self.ids[piece], k], self.last[self.ids[piece], k] = cost, *number
        joins = {
            parts[piece[:k]] << 32 | parts[piece[k:]]: -self.score[i]
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in parts and piece[k:] in parts
        }
        self.joins = np.array([*sorted(joins), np.iinfo(np.int64).max])
        self.join_cost = np.array([*(joins[pair] for pair in self.joins[:-1].tolist()), np.inf])
        spans_space = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        line = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.units = re.compile(
            "(?s:.+)" if spans_space else f"{line or '(?!)'}|{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+"
        )

    def merged(self, piece: str) -> list[tuple[float, str, str]]:
        """Cost, first and last part of each step that makes a piece of its characters; none if merging does not.

        Neighbours are merged while any result is a piece: the best-scored result first, the leftmost of equals.
        """
        parts, steps = list(piece), [(0.0, piece[0], piece[-1])]
        while True:
            joins = [
                (-self.score[i], k)
                for k in range(len(parts) - 1)
                if (i := self.ids.get(parts[k] + parts[k + 1])) is not None
            ]
            if not joins:
                return steps if parts == [piece] else []
            cost, k = min(joins)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            steps.append((cost, parts[0], parts[-1]))

    def found(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, length and id of every piece in a text; the automaton runs from all characters at once."""
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at, state, length, found = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0, []
        while len(at):
            move = state << 21 | characters[at]
            place = np.searchsorted(self.moves, move)
            place[place == len(self.moves)] = 0
            goes = np.flatnonzero(self.moves[place] == move)
            at, state, length = at[goes] + 1, self.next[place[goes]], length + 1
            piece = self.ends_in[state]
            ends = np.flatnonzero(piece >= 0)
            found.append((at[ends], np.full(len(ends), length), piece[ends]))
            inside = at < len(characters)
            at, state = at[inside], state[inside]
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces ends in just these two.

        Both are made as they would be alone, the cheaper step first, unless what lies at the border
        would be merged before the next step.
        """
        apart, row = np.ones(len(left), bool), np.arange(len(left))
        one, two = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)  # steps taken
        while len(row):
            pair = self.last[left, one] << 32 | self.first[right, two]
            place = np.searchsorted(self.joins, pair)
            across = np.where(self.joins[place] == pair, self.join_cost[place], np.inf)
            next_one, next_two = self.cost[left, one + 1], self.cost[right, two + 1]
            merged = (across < next_one) & (across <= next_two) & (across < np.inf)
            apart[row[merged]] = False
            on = ~merged & (np.minimum(next_one, next_two) < np.inf)
            first = next_one <= next_two
            one, two = (one + first)[on], (two + ~first)[on]
            left, right, row = left[on], right[on], row[on]
        return apart

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """:meth:`stay_apart` for pairs numbered ``left << 16 | right``, with the results of earlier tests."""
        place = pairs * 0x9E3779B1 >> 12 & (1 << PAIR_BITS) - 1
        found = self.tested[place]
        fits, unknown = (found & 1).astype(bool), np.flatnonzero(found >> 1 != pairs)
        if len(unknown):
            new = pairs[unknown]
            fits[unknown] = self.stay_apart(new >> 16, new & 0xFFFF)
            self.tested[place[unknown]] = new << 1 | fits[unknown]
        return fits

    def learn(self, units: list[str]) -> None:
        """Encode units together: the table of all their prefixes is filled place by place."""
        size = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(size + 1) - size  # a mark that no piece holds comes before each unit
        text = MARK + MARK.join(units)
        ends, lengths, pieces = self.found(text)
        depth = ends - np.repeat(first, size + 1)[ends - 1]
        order = np.argsort(depth.astype(np.uint16 if size.max() < 1 << 16 else np.int64), kind="stable")
        ends, lengths, pieces = ends[order], lengths[order], pieces[order]
        steps = np.searchsorted(depth[order], np.arange(1, size.max() + 2))
        last, length = np.full(len(text) + 1, -1), np.ones(len(text) + 1, np.int64)
        for start, end in pairwise(steps.tolist()):
            at, long, piece = ends[start:end], lengths[start:end], pieces[start:end]
            left = last[at - long]
            fits = left < 0  # the start of the unit, or after a character that no piece has
            inside = np.flatnonzero(~fits)
            fits[inside] = self.apart(left[inside] << 16 | piece[inside])
            last[at[fits]], length[at[fits]] = piece[fits], long[fits]
        used, at, begins = np.zeros(len(last), bool), first + size, first
        while len(at):  # read the ids off the table from the end
            used[at] = True
            at = at - length[at]
            at, begins = at[at > begins], begins[at > begins]
        spelled = np.flatnonzero(used & (last < 0))  # characters without a piece become their bytes
        ids, cuts = last[used].astype("<u4"), np.cumsum(used)[np.r_[0, first + size]]
        if len(spelled):
            places = np.cumsum(used)[spelled] - 1
            instead = [[self.bytes[b] for b in text[at - 1].encode()] for at in spelled.tolist()]
            more = np.array([len(x) for x in instead])
            repeat = np.ones(len(ids), np.int64)
            repeat[places] = more
            ids = np.repeat(ids, repeat)
            starts = np.r_[0, np.cumsum(repeat)]
            ids[np.concatenate([np.arange(starts[p], starts[p + 1]) for p in places.tolist()])] = np.concatenate(instead)
            cuts = starts[cuts]
        data = ids.tobytes()
        self.known.update(zip(units, [data[4 * a : 4 * b] for a, b in pairwise(cuts.tolist())], strict=True))

    def encoded(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are cut into units."""
        if len(self.known) > MEMO_UNITS:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            self.learn(new[at : at + TOGETHER])
        found = [b"".join(map(self.known.__getitem__, text)) for text in texts]
        for unit in new:
            if len(unit) > LONGEST:
                del self.known[unit]
        return found


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for each model and Python worker; tasks that follow in the same worker go on with it."""
    if vocabulary.path not in _ENCODERS:
        _ENCODERS[vocabulary.path] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.path]


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[bytes]:
    """Ids of each text with begin and end ids; null is encoded as empty text."""
    encoder = _encoder(vocabulary)
    begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.begin, vocabulary.end))
    units = [encoder.units.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
    return [begin + ids + end for ids in encoder.encoded(units)]


def decode_ids(vocabulary: Vocabulary, encoded: list[bytes | None]) -> list[str]:
    """Text of each run of ids: control pieces say nothing, and the space put before the text goes."""
    said, space = _encoder(vocabulary).said, SPACE.encode()
    return [
        b"".join(map(said.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
        .removeprefix(space)
        .replace(space, b" ")
        .decode("utf-8", "replace")
        for ids in encoded
    ]


def _parts_of(column: pa.Array) -> Iterator[list]:
    """A column in parts of bounded size: a text's units take about twenty times its own memory."""
    for part in slices(pa.record_batch({"value": column}), "value", PART_BYTES):
        yield part.column("value").to_pylist()


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of a text column as binary (little-endian unsigned 32-bit), begin and end ids included.

    Null and empty texts have only the begin and end ids.  Any text can be encoded: characters
    without a piece become bytes.
    """

    @F.arrow_udf("binary")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array([x for part in _parts_of(column) for x in encode_texts(vocabulary, part)], pa.binary())

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of ids as ``encode`` returns them; null ids give empty text."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([x for part in _parts_of(column) for x in decode_ids(vocabulary, part)], pa.string())

    return text(ids)


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Documents with their ids: ``doc_id, n_tokens, ids``."""
    vocabulary = read_vocabulary(model_path or default_model())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):  # each part leaves the worker before the next one
                ids = pa.array(encode_texts(vocabulary, part.column("text").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encoded, schema).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    One row for each row of ``documents``: ``doc_id``, ``n_tokens`` (all ids), ``ids_sha256`` and
    ``decoded_sha256``.  Null text counts as empty; repeated rows are each encoded.
    """
    vocabulary = read_vocabulary(default_model())
    encoded = encoded_documents(read_documents(spark, data_dir), vocabulary.path)
    return encoded.withColumn("decoded", decode(F.col("ids"), vocabulary)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
