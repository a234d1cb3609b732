"""A chat template that round-trips losslessly for any message content."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    transform,
)

from skytally.functions.columns import ColumnOrName, as_column, let, make_struct

# Control tokens from other common templates, also escaped to prevent injection through message text.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, role, `text_start`, text and `turn_end`.

    Control tokens inside a role or text are escaped by inserting a backslash after their first character. Tokens
    that are already escaped get an additional backslash. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self):
        forbidden_chars = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or forbidden_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash and no start of another inside it."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: ColumnOrName) -> Column:
        return regexp_replace(text, self._control_start(), r"$0\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return regexp_replace(text, rf"({self._control_start()})\\", "$1")

    def opening(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def turns_of(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(parts: Column) -> Column:
            text = left(parts[1], length(parts[1]) - len(self.turn_end))
            return make_struct(role=self.unescape(parts[0]), text=self.unescape(text))

        bodies = F.filter(
            split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
        )
        return transform(
            bodies,
            lambda body: let(split(body, re.escape(self.text_start), 2), parse_turn),
        )

    def masked_texts(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """Return the unescaped text of each loss mask span."""

        def extract_span(content: Column, span: Column) -> Column:
            return self.unescape(
                substring(content, span["byte_start"] + 1, span["bytes"]).cast("string")
            )

        content = as_column(formatted).cast("binary")
        return let(
            content,
            lambda content: transform(spans, lambda span: extract_span(content, span)),
        )

    def _control_start(self) -> str:
        """A pattern for the first character of a control string, escaped any number of times."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
