"""Formatting of conversations as training text, reversible, with a loss mask and references to attachments."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each kind of attachment leaves in the text.
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
#: Strings that only the template may write.
CONTROLS = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]", "[/TURN]", *PLACEHOLDERS.values()]
#: Characters of text after which a conversation continues in another row.
PIECE = 1 << 20

SPELLED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)\[/TURN\]|(?P<assistant>.*?)</s>", re.DOTALL)
ATTACHED = re.compile("|".join(map(re.escape, PLACEHOLDERS.values())))

FORMATTED = (
    "piece long, formatted string, loss array<struct<start: int, end: int>>, "
    "attachments array<struct<kind: string, ref: string, at: int, tokens: long>>"
)


def escape(text: str) -> str:
    """``text`` with a backslash put into every control string, and one more where some are there already."""
    return SPELLED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@dataclass
class Sizes:
    """Tokens that a model puts in a placeholder's place."""

    patch: int = 28  # pixels on each side of the square that makes one token
    audio_second: float = 25.0
    document_page: int = 1024


@dataclass
class Flattener:
    """Visits the parts of one message in order and writes them as text.

    Text parts that follow one another are escaped together, so no control
    string can arise where they meet. A part of unknown kind raises.
    """

    sizes: Sizes
    start: int  # characters before the message
    text: str = ""
    plain: str = ""
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: Mapping) -> None:
        kind = part["kind"]
        if kind not in ("text", *PLACEHOLDERS):
            raise ValueError(f"unknown kind of content part: {kind!r}")
        getattr(self, f"visit_{kind}")(part)

    def visit_text(self, part: Mapping) -> None:
        self.plain += part.get("text") or ""

    def visit_image(self, part: Mapping) -> None:
        across, down = (math.ceil((part.get(side) or 0) / self.sizes.patch) for side in ("width", "height"))
        self.attach(part, max(1, across * down))

    def visit_audio(self, part: Mapping) -> None:
        self.attach(part, max(1, math.ceil((part.get("seconds") or 0) * self.sizes.audio_second)))

    def visit_document(self, part: Mapping) -> None:
        self.attach(part, max(1, (part.get("pages") or 1) * self.sizes.document_page))

    def attach(self, part: Mapping, tokens: int) -> None:
        at = self.start + len(self.finished())
        self.attachments.append({"kind": part["kind"], "ref": part.get("ref"), "at": at, "tokens": tokens})
        self.text += PLACEHOLDERS[part["kind"]]

    def finished(self) -> str:
        self.text, self.plain = self.text + escape(self.plain), ""
        return self.text


def format_chats(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", content_col: str = "text", sizes: Sizes = Sizes()
) -> DataFrame:
    """Conversations as training text: (id, piece, formatted, loss, attachments).

    ``df`` has a row for each turn. Its content is text, or an array of parts:
    structs with a ``kind`` (text, image, audio, document) and, as the kind needs,
    ``text``, ``ref``, ``width``, ``height``, ``seconds`` and ``pages``. An
    attachment leaves a placeholder; its reference, place and token count after
    expansion go to ``attachments``, in order. ``loss`` has the stretches of
    ``formatted`` (characters from ``start`` up to ``end``) that a model learns
    from: the assistants' contents.

    Turns are ordered by number, null first, then by role and content. A null
    role or content counts as empty; turns without an id form one conversation.
    Rows are sorted in ranges, and a conversation that is very long, or lies on
    the border of two ranges, continues in further rows, ordered by ``piece``;
    a turn is never cut.
    """
    names = {"conv": id_col, "turn": turn_col, "role": role_col, "content": content_col}
    rows = df.select(*[F.col(f"`{c}`").alias(name) for name, c in names.items()])
    order = ["conv", "turn", F.coalesce("role", F.lit("")), "content"]
    rows = rows.repartitionByRange("conv", "turn").sortWithinPartitions(*order)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, current, text, size, loss, attached = TaskContext.get().partitionId() << 32, None, [], 0, [], []
        for batch in batches:
            out = []
            for conv, role, content in zip(batch["conv"].astype(object).where(batch["conv"].notna(), None), batch["role"], batch["content"]):
                if text and (conv != current or size > PIECE):
                    out.append((current, number, "".join(text), loss, attached))
                    number, text, size, loss, attached = number + 1, [], 0, [], []
                current, role = conv, role or ""
                before, after = {"user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}.get(role, (f"[ROLE]{escape(role)}[/ROLE]", "[/TURN]"))
                message = Flattener(sizes, size + len(before))
                for part in [{"kind": "text", "text": content}] if content is None or isinstance(content, str) else content:
                    message.visit(part)
                body = message.finished()
                if role == "assistant":
                    loss.append({"start": size, "end": size + len(body)})
                attached += message.attachments
                text.append(before + body + after)
                size += len(text[-1])
            yield pd.DataFrame(out, columns=["conv", "piece", "formatted", "loss", "attachments"])
        if text:
            yield pd.DataFrame([(current, number, "".join(text), loss, attached)], columns=["conv", "piece", "formatted", "loss", "attachments"])

    return rows.mapInPandas(write, f"conv {rows.schema['conv'].dataType.simpleString()}, {FORMATTED}").withColumnRenamed("conv", id_col)


def _text(body: str) -> str:
    """A message's text as it was before formatting, attachments left out."""
    return "".join(map(unescape, ATTACHED.split(body)))


def read_chat(formatted: Column | str, loss: Column | str) -> Column:
    """What :func:`format_chats` wrote, read back from the text: its turns, and the texts under the loss mask.

    A struct of ``turns`` (role, text) and ``learned`` (texts).
    """

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned array<string>")
    def read(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        turns, learned = [], []
        for text, spans in zip(formatted, loss):
            found = []
            for m in TURN.finditer(text):
                role = m.lastgroup if m["role"] is None else unescape(m["role"])
                found.append({"role": role, "text": _text(m[m.lastgroup])})
            turns.append(found)
            learned.append([_text(text[s["start"] : s["end"]]) for s in spans])
        return pd.DataFrame({"turns": turns, "learned": learned})

    return read(formatted, loss)
