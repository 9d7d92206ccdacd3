"""Conversations as training windows of a bounded number of tokens.

A conversation is cut between turns, never inside one. Prefix sums of the turns'
token counts place every turn on the conversation's token line. Each window takes
the leading system turn, up to ``HISTORY_TOKENS`` of the turns just before it, and as
many new turns as fit in ``WINDOW_TOKENS``. Assistant turns are the training targets;
a target repeated as history is masked, so each is learned once. A new turn that does
not fit a window by itself gets one of its own, over the limit, and is never cut. A
system turn over half a window stands in the first window only.

A turn is written as ``### Role:``, a line end, its text, ``</turn>`` and a line end.
Inside roles and texts a backslash is put before every backslash, before a ``#`` that
follows a ``#`` and before a ``/`` that follows a ``<`` (in roles also before a colon), so
no mark can occur there, and
taking the backslashes out gives the text back exactly.

Long conversations are formatted in segments of ``SEGMENT_TOKENS`` by different tasks;
turns near a border are also sent to the next segment, as its history. NULL roles
and texts are empty, a NULL turn comes last, and repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.llm.packing import _encoding, read_vocabulary
from loglens.session import materialize

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
SEGMENT_TOKENS = 64 * WINDOW_TOKENS
BLOCK_TURNS = 256
ASSISTANT = "assistant"

_TURN = re.compile(r"### ((?:[^\\:]|\\.)*):\n(.*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """The text without any occurrence of ``##`` or ``</``."""
    return re.sub(r"\\|(?<=#)#|(?<=<)/", r"\\\g<0>", text)


def unescaped(text: str) -> str:
    """Inverse of ``escaped``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def written_turn(role: str, text: str) -> tuple[str, int, int]:
    """(the marked turn, start and end of its text in it)."""
    head = f"### {escaped(role).replace(':', chr(92) + ':')}:\n"
    body = escaped(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def read_turns(window: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a window."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(window)]


def _token_counts(role: Column, text: Column, ranks: bytes) -> Column:
    """The tokens of each turn as it is written, marks and escapes included."""

    @F.arrow_udf("bigint")
    def count(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_ordinary
        return pa.array([len(encode(written_turn(r.as_py(), t.as_py())[0])) for r, t in zip(roles, texts)], pa.int64())

    return count(role, text)


def placed_turns(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Turns with their number of tokens and the tokens before them. Sums are taken
    per block of turns first, so a long conversation is not summed by one task."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(1 << 60)).alias("block"))
    turns = materialize(turns.withColumn("tokens", _token_counts(F.col("role"), F.col("text"), ranks)), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("in_block")).select(
        "conv_id", "block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("blocks_before"))
    within = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_last("turn"), "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return turns.join(materialize(blocks, "turn-blocks"), ["conv_id", "block"]).select(
        "conv_id", "turn", "role", "text", "tokens",
        (F.col("blocks_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("before"))


def segments(turns: DataFrame, history: int = HISTORY_TOKENS, size: int = SEGMENT_TOKENS) -> DataFrame:
    """``turns`` with their segment and ``part``: 0 for the system turn that leads the
    conversation, 1 for history from the segment before, 2 for the segment's own."""
    segment = F.floor(F.col("before") / size)
    own = turns.select("*", segment.alias("segment"), F.lit(2).alias("part"))
    at_border = F.floor((F.col("before") + F.col("tokens") + history) / size) > segment
    repeated = turns.where(at_border).select("*", (segment + 1).alias("segment"), F.lit(1).alias("part"))
    later = own.where("segment > 0").select("conv_id", "segment").distinct()
    leading = turns.where("before = 0 AND role = 'system'").join(later, "conv_id").select(*turns.columns, "segment", F.lit(0).alias("part"))
    return own.union(repeated).union(leading)


def _leads(turn: dict) -> bool:
    return turn["before"] == 0 and turn["role"] == "system"


def _tokens(*parts: list[dict]) -> int:
    return sum(turn["tokens"] for part in parts for turn in part)


def _repeatable(system: list[dict], window: int) -> list[dict]:
    """The system turn, if it leaves half of each window to other turns."""
    return system if _tokens(system) <= window // 2 else []


def _window(repeated: list[dict], new: list[dict]) -> dict:
    text, loss = "", []
    for k, turn in enumerate([*repeated, *new]):
        marked, start, end = written_turn(turn["role"], turn["text"])
        if turn["role"] == ASSISTANT and k >= len(repeated):
            loss.append({"start": len(text) + start, "end": len(text) + end})
        text += marked
    return {"conv_id": new[0]["conv_id"], "before": new[0]["before"], "text": text, "loss": loss,
            "n_repeated": len(repeated), "n_tokens": _tokens(repeated, new)}


def _recent(turns: list[dict], room: int) -> list[dict]:
    """The longest run of last turns within ``room`` tokens."""
    while turns and _tokens(turns) > room:
        turns = turns[1:]
    return turns


def windows_of(turns: Iterator[dict], window: int = WINDOW_TOKENS, most_history: int = HISTORY_TOKENS) -> Iterator[dict]:
    """The windows of one segment, from its turns in order; holds one window."""
    system: list[dict] = []
    history: list[dict] = []
    new: list[dict] = []
    for turn in turns:
        if turn["part"] == 0:
            system = _repeatable([turn], window)
        elif turn["part"] == 1:
            history = _recent([*history, turn], most_history)
        else:
            if new and _tokens(system, history, new, [turn]) > window:
                yield _window(system + history, new)
                system = system or _repeatable([t for t in new if _leads(t)], window)
                history = _recent(history + [t for t in new if not _leads(t)], most_history)
                new = []
            if not new:
                history = _recent(history, max(0, window - _tokens(system, [turn])))
            new.append(turn)
    if new:
        yield _window(system + history, new)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 500):
            yield from batch.slice(part, 500).to_pylist()


def chat_windows(conversations: DataFrame, ranks: bytes | None = None, window: int = WINDOW_TOKENS,
                 history: int = HISTORY_TOKENS, segment: int = SEGMENT_TOKENS) -> DataFrame:
    """Training windows of all conversations: conv_id, before (tokens of the
    conversation before its first new turn), text, loss (spans of code points to learn
    from), n_repeated (turns repeated at the start) and n_tokens."""
    schema = pa.schema([("conv_id", pa.int64()), ("before", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("n_repeated", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmented = groupby(_rows(batches), lambda turn: (turn["conv_id"], turn["segment"]))
        found = chain.from_iterable(windows_of(turns, window, history) for _, turns in segmented)
        while some := list(islice(found, 500)):
            yield pa.RecordBatch.from_pylist(some, schema)

    key = ["conv_id", "segment"]
    rows = segments(placed_turns(conversations, ranks or read_vocabulary()), history, segment)
    return rows.repartition(*key).sortWithinPartitions(*key, "part", "before").mapInArrow(
        write, "conv_id bigint, before bigint, text string, loss array<struct<start: bigint, end: bigint>>, "
               "n_repeated bigint, n_tokens bigint")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read the windows back: per conversation the number of turns, a digest of all
    roles and texts, length and digest of the text under the loss mask, and the length
    of its windows. A digest must see a conversation in order, so one task streams it,
    holding one window at a time."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for conv_id, own in groupby(_rows(batches), lambda window: window["conv_id"]):
                turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for window in own:
                    for role, text in read_turns(window["text"])[window["n_repeated"]:]:
                        turns.update(f"{role}\n{text}\n".encode())
                        n_turns += 1
                    for span in window["loss"]:
                        target = unescaped(window["text"][span["start"]:span["end"]])
                        loss.update(target.encode())
                        loss_chars += len(target)
                    chars += len(window["text"])
                yield dict(zip(schema.names, (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

        found = digests()
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "before").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
