"""Format conversations for training with any chat template, locating each turn in the output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
FORMATTED = ("conv_id long, position long, role string, start long, segment string, "
             "loss_start int, loss_stop int, rewrites boolean")
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


@dataclass(frozen=True)
class Template:
    """A black box that renders turns to text.

    ``lookback`` is the number of earlier turns that may change how a turn is
    rendered, or None if all may. Changes to earlier output are seen as far back as
    that, so 0 sees none. With a number, conversations are rendered in
    time and memory that grow with their length only; without one, in time that
    grows with its square.
    """

    render: Callable[[list[Turn]], str]
    lookback: int | None = None


#: Stand-ins for the characters that begin or end a control string.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g", "[": "\\o", "]": "\\c"}
_BACK = {v: k for k, v in ESCAPES.items()}


def escape(text: str) -> str:
    """Text that holds no control string of the template, whatever it held before."""
    return text.translate(str.maketrans(ESCAPES))


def unescape(text: str) -> str:
    return re.sub(r"\\[blgoc]", lambda m: _BACK[m[0]], text)


def render_inst(turns: list[Turn]) -> str:
    """Assistants say ``<s>text</s>``, users ``[INST]text[/INST]``, others ``[role]text[/INST]``."""
    return "".join(
        f"<s>{escape(text)}</s>" if role == "assistant" else
        f"[{'INST' if role == 'user' else ':' + escape(role)}]{escape(text)}[/INST]"
        for role, text in turns)


def parse_inst(segment: str) -> Turn:
    """The turn that ``render_inst`` wrote as ``segment``."""
    if segment.startswith("<s>"):
        return "assistant", unescape(segment[3:-4])
    mark, _, text = segment[1:-7].partition("]")
    return "user" if mark == "INST" else unescape(mark[1:]), unescape(text)


INST = Template(render_inst, lookback=1)  # turns stand alone; one is kept to see that earlier output stays


def _shared(a: str, b: str) -> int:
    """Length of the beginning that two texts share."""
    if a == b[:len(a)]:
        return len(a)
    return next(i for i, (x, y) in enumerate(zip(a + "\0", b + "\1")) if x != y)


class Renderer:
    """Renders a conversation turn by turn and tells what each turn adds to the output."""

    def __init__(self, template: Template):
        self.template = template
        self.turns: list[Turn] = []
        self.output = ""

    def add(self, turn: Turn) -> tuple[str, bool]:
        """The turn's segment, and whether the template changed earlier output for it.

        The output with the turn is compared with the output before. If it goes on
        from there, the segment is the rest. If not, the template has rewritten
        history, and the segment is what follows the part that both share.
        """
        output = self.template.render([*self.turns, turn])
        same = _shared(self.output, output)
        segment, rewrites = output[same:], same < len(self.output)
        self.turns.append(turn)
        if self.template.lookback is None:
            self.output = output
        else:
            self.turns = self.turns[-self.template.lookback:] if self.template.lookback else []
            self.output = self.template.render(self.turns)
        return segment, rewrites

    def text_range(self, turn: Turn, segment: str) -> tuple[int, int]:
        """Where the text of the coming ``turn`` will lie in its ``segment``.

        Two outputs that differ only in a one-letter text part where the text
        begins; what follows that letter is as long for every text.
        """
        one, other = (self.template.render([*self.turns, (turn[0], letter)])[len(self.output):] for letter in "xy")
        begin = _shared(one, other)
        return begin, len(segment) - (len(one) - begin - 1)


def format_conversations(conversations: DataFrame, template: Template = INST, learn: str = "assistant") -> DataFrame:
    """One row per turn: its ``segment`` of the formatted conversation and where it starts.

    ``conversations`` holds (conv_id, turn, role, text); other columns are ignored.
    Turns follow each other by ``turn`` (NULL first, ties by role, then text; a
    repeated row is a repeated turn) and are numbered by ``position``. A NULL role
    or text counts as empty; rows with a NULL ``conv_id`` form one conversation.
    The segments of a conversation in order are its formatted text.

    ``loss_start`` and ``loss_stop`` mark the text to learn inside the segments of
    the role ``learn``, and are NULL elsewhere. ``rewrites`` marks turns at which
    the template changed earlier output; spans of such conversations do not hold.

    Rows are sorted by conversation inside each partition and rendered as a
    stream, so no conversation has to fit in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, position, start = object(), None, 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != current:
                    current, renderer, position, start = conv_id, Renderer(template), 0, 0
                turn = (role, text)
                before = Renderer(template)
                before.turns, before.output = renderer.turns[:], renderer.output
                segment, rewrites = renderer.add(turn)
                span = before.text_range(turn, segment) if role == learn and not rewrites else (None, None)
                rows.append((conv_id, position, role, start, segment, *span, rewrites))
                position, start = position + 1, start + len(segment)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [
                        pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(),
                        pa.bool_()])],
                    [f.split()[0] for f in FORMATTED.split(", ")])

    ordered = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame, parse: Callable[[str], Turn] = parse_inst,
              plain: Callable[[str], str] = unescape) -> DataFrame:
    """What the formatted text of each conversation says: turns and learned text, as counts and digests.

    ``formatted`` comes straight from ``format_conversations``, whose partitions
    hold whole conversations in order. ``turns_sha256`` covers role, line feed,
    text, line feed of each turn; ``loss_sha256`` the learned texts, joined without
    separator. Digests grow turn by turn, so no conversation is held in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([current], pa.int64()), "n_turns": [n], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [size]})

        for batch in batches:
            for conv_id, segment, begin, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if conv_id != current:
                    if state:
                        yield row()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(segment)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if begin is not None:
                    learned = plain(segment[begin:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(segment)
        if state:
            yield row()

    return formatted.select("conv_id", "segment", "loss_start", "loss_stop").mapInArrow(run, READ_BACK)
