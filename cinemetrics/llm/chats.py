"""Format conversations as training text, assembled column by column.

A turn is ``[INST]role[/INST]text</s>``.  Control strings inside roles and texts get a backslash after
their first character, and one more where they have some already, so that unescaping restores every
text.  The loss mask covers the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm import words

OPEN, CLOSE, END = b"[INST]", b"[/INST]", b"</s>"
CONTROL = r"([<\[])(\\*)(s>|/s>|INST\]|/INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(s>|/s>|INST\]|/INST\])")
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
LEARNED = "assistant"


def assembled(parts: list[pa.Array | bytes], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the parts of each row in one buffer: the bytes, and the start of every part of every row.

    A part is a text column, or bytes that all rows have.  Lengths give the places first; then each
    part is copied to its places at once.
    """
    sources = [
        (np.frombuffer(part, np.uint8), np.zeros(rows, np.int64), np.full(rows, len(part)))
        if isinstance(part, bytes)
        else (lambda data, offsets: (data, offsets[:-1], np.diff(offsets)))(*words.text_bytes(part))
        for part in parts
    ]
    lengths = np.stack([x[2] for x in sources], 1)
    edges = np.r_[0, np.cumsum(lengths.ravel())]
    starts, out = edges[:-1].reshape(lengths.shape), np.empty(edges[-1], np.uint8)
    for k, (data, offsets, length) in enumerate(sources):
        within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(starts[:, k], length) + within] = data[np.repeat(offsets, length) + within]
    return out, starts, edges[len(parts) :: len(parts)]


def formatted(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for each conversation of ``conv_id, turn, role, text``.

    ``loss`` lists the start and end byte of each text that is learned.  Turns follow their numbers,
    null first; equal numbers follow role and text, and repeated rows are repeated turns.  Null roles
    and texts are empty.  Turns with a null ``conv_id`` make one conversation.  A conversation may be longer than a batch: its parts are joined as they come.
    """
    schema = "conv_id long, formatted string, loss array<struct<start:long,end:long>>"

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, spans, size = None, [], [], 0

        def told() -> pa.RecordBatch:
            loss = [{"start": a, "end": b} for a, b in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.record_batch({"conv_id": pa.array(held, pa.int64()), "formatted": pa.array([b"".join(texts).decode()]), "loss": pa.array([loss], kind)})

        for batch in batches:
            for part in words.slices(batch, "text"):
                escape = lambda name: pc.replace_substring_regex(part.column(name).fill_null(""), CONTROL, r"\1\\\2\3")
                data, starts, ends = assembled([OPEN, escape("role"), CLOSE, escape("text"), END], len(part))
                ids, learned = part.column("conv_id"), pc.equal(part.column("role"), LEARNED).fill_null(False).to_pylist()
                known, numbers = ids.is_valid().to_numpy(False), ids.fill_null(0).to_numpy()
                edges = np.r_[0, np.flatnonzero((numbers[1:] != numbers[:-1]) | (known[1:] != known[:-1])) + 1, len(ids)]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    this = [ids[a].as_py()]
                    if held is not None and held != this:
                        yield told()
                        texts, spans, size = [], [], 0
                    held, origin = this, starts[a, 0] - size
                    texts.append(data[starts[a, 0] : ends[b - 1]].tobytes())
                    spans += [(int(starts[k, 3] - origin), int(starts[k, 4] - origin)) for k in range(a, b) if learned[k]]
                    size += len(texts[-1])
        if held is not None:
            yield told()

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(joined, schema)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [tuple(ESCAPED.sub(r"\1\2\3", x) for x in turn) for turn in TURN.findall(text)]


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when read back.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline of each turn), ``loss_chars,
    loss_sha256`` (all text under the loss mask) and ``formatted_chars``.
    """

    def read(text: pa.Array, loss: pa.Array) -> pa.Array:
        rows = []
        for said, spans in zip(text, loss, strict=True):
            said, data = said.as_py(), said.as_buffer().to_pybytes()
            turns = read_turns(said)
            learned = "".join(ESCAPED.sub(r"\1\2\3", data[x["start"] : x["end"]].decode()) for x in spans.as_py())
            rows.append({
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{role}\n{words_}\n" for role, words_ in turns).encode()).hexdigest(),
                "loss_chars": len(learned),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
            })
        kinds = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]
        return pa.array(rows, pa.struct(kinds))

    back = F.arrow_udf(read, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")("formatted", "loss")
    return conversations.select("conv_id", back.alias("r"), F.length("formatted").cast("long").alias("formatted_chars")).select("conv_id", "r.*", "formatted_chars")
