"""Chat formatting with round-trip validation.

A conversation is ``(start role "\\n" text end "\\n")*``. Each turn is rendered, parsed by the template's own
parser and compared with its source. Progressively stricter escaping is applied until the two match, so safe
text is left unchanged and no text can inject a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from periodgrid.llm.columns import text_or_empty
from periodgrid.llm.hot_keys import lookup
from periodgrid.llm.workers import map_rows
from periodgrid.storage import stage

FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, formatted string, loss_mask array<struct<start: int, stop: int>>,"
    " n_escaped_turns int"
)
DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text is not a valid sequence of turns in the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """A model's turn delimiters, its other special tokens, and the roles included in the loss mask.

    Characters are escaped as numeric references, so ``<|im_end|>`` inside a text becomes ``&#60;|im_end|>``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(
                map(
                    re.escape,
                    sorted((self.start, self.end, *self.reserved), reverse=True),
                )
            )
        )

    @cached_property
    def _reference(self) -> re.Pattern:
        escapable_chars = sorted(
            {token[0] for token in (self.start, self.end, *self.reserved, "&", "\n")}
        )
        return re.compile(
            f"&#({'|'.join(str(ord(character)) for character in escapable_chars)});"
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse turns in one left-to-right pass. The next special token after a start token must be the end token."""
        turns, pos = [], 0
        while pos < len(formatted):
            content_start = pos + len(self.start)
            token_match = self._control.search(formatted, content_start)
            is_closed = token_match and formatted.startswith(
                f"{self.end}\n", token_match.start()
            )
            if not (formatted.startswith(self.start, pos) and is_closed):
                raise ChatSyntaxError(f"no complete turn at character {pos}")
            role, line_break, text = formatted[
                content_start : token_match.start()
            ].partition("\n")
            if not line_break:
                raise ChatSyntaxError(f"no role line at character {pos}")
            turns.append(Turn(self.unescape(role), self.unescape(text)))
            pos = token_match.start() + len(self.end) + 1
        return turns

    def unescape(self, content: str) -> str:
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def render(self, escaped_turn: Turn) -> str:
        return f"{self.start}{escaped_turn.role}\n{escaped_turn.text}{self.end}\n"

    def settle(self, turn: Turn) -> Turn:
        """Return the least-escaped version of ``turn`` that round-trips through the parser."""
        for candidate in self._spellings(turn):
            try:
                if self.parse(self.render(candidate)) == [turn]:
                    return candidate
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            "the template's markers overlap each other or its escapes, so a turn cannot be written"
        )

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        """Yield the turn unchanged, then with special tokens escaped, then with literal escape sequences escaped too."""
        yield turn
        for pattern in (
            self._control.pattern,
            f"{self._control.pattern}|{self._reference.pattern}",
        ):
            yield Turn(_escape(f"{pattern}|\n", turn.role), _escape(pattern, turn.text))


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render ``turns_df`` (conv_id, turn, role, text) as ``formatted`` text with a ``loss_mask`` of code-point spans.

    A conversation of up to ``part_chars`` characters produces one row, flagged as ``whole``. Longer ones are split
    so that they need not fit in one task or row: turn numbers are bucketed into sections of ``section_turns``, and
    each section is split into parts at the first turn boundary after ``part_chars`` characters. Concatenating
    the rows in (section, part) order, nulls last, reconstructs the conversation.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become duplicate turns. Rows with a null ID form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(
        F.sum(F.length("role") + F.length("text") + 1).alias("size")
    )
    oversized_df = stage(
        sizes_df.filter(col("size") > part_chars).select("conv_id"), "long_chats"
    )

    def format_branch(how: str, section: Column) -> DataFrame:
        selected_df = lookup(
            normalized_df, oversized_df, ["conv_id"], struct("turn", "text"), how
        )
        sections_df = selected_df.select(
            "conv_id", section.cast("long").alias("section"), "turn", "role", "text"
        )
        sort_cols = ["conv_id", "section", col("turn").asc_nulls_last(), "role", "text"]
        sorted_df = sections_df.repartition("conv_id", "section").sortWithinPartitions(
            *sort_cols
        )
        return map_rows(
            sorted_df, partial(_format_sections, template, part_chars), FORMATTED_SCHEMA
        )

    # The flag is a literal in each branch, so a downstream filter on it prunes the other branch of the union.
    whole_df = format_branch("left_anti", lit(0)).withColumn("whole", lit(True))
    split_df = format_branch(
        "left_semi", floor(col("turn") / section_turns)
    ).withColumn("whole", lit(False))
    return whole_df.unionByName(split_df)


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the parsed turns and the unescaped loss-mask text.

    Whole conversations are hashed without a shuffle. Hashing is sequential, so the parts of a split conversation
    are streamed through a single task in order.
    """

    def compute_digests(rows: DataFrame) -> DataFrame:
        return map_rows(
            rows.select("conv_id", "formatted", "loss_mask"),
            partial(_digest, template),
            DIGESTS_SCHEMA,
        )

    sort_cols = ["conv_id", col("section").asc_nulls_last(), "part"]
    split_df = (
        formatted_df.filter(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    return compute_digests(formatted_df.filter("whole")).unionByName(
        compute_digests(split_df)
    )


def _escape(pattern: str, content: str) -> str:
    return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", content)


def _format_sections(
    template: ChatTemplate, part_chars: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
        for part_index, turns in enumerate(
            _split_into_parts((Turn(*row[3:]) for row in section_rows), part_chars)
        ):
            yield *section_key, part_index, *_format_part(template, turns)


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for turn in turns:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part


def _format_part(
    template: ChatTemplate, turns: list[Turn]
) -> tuple[str, list[tuple[int, int]], int]:
    rendered = []
    loss_mask = []
    length = 0
    n_escaped = 0
    for turn in turns:
        escaped_turn = template.settle(turn)
        rendered.append(template.render(escaped_turn))
        length += len(rendered[-1])
        n_escaped += escaped_turn != turn
        if turn.role in template.trained_roles:
            stop = length - len(template.end) - 1
            loss_mask.append((stop - len(escaped_turn.text), stop))
    formatted = "".join(rendered)
    if template.parse(formatted) != turns:
        raise ChatSyntaxError("turns that parse one by one do not parse together")
    return formatted, loss_mask, n_escaped


def _digest(template: ChatTemplate, rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_mask in parts:
            turns = template.parse(formatted)
            loss_text = "".join(
                template.unescape(formatted[span["start"] : span["stop"]])
                for span in loss_mask
            )
            turns_digest.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars
