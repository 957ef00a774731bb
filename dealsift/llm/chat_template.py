"""Declarative chat templates: turn markup, loss mask settings, and a state machine that validates turn order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
)

ROLE_SLOT = "{role}"
ESCAPE = "\\"


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine over roles. ``transitions[state][role]`` is the next state; the first state is the start.

    A turn without a transition is *out of order*. To avoid cascading errors, the machine recovers by moving to the
    target of the first transition defined for that role, or stays in its current state if the role is unknown.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]

    def __post_init__(self):
        referenced = {
            *self.accepting,
            *(state for edges in self.transitions.values() for state in edges.values()),
        }
        if not self.roles or not referenced <= set(self.transitions):
            raise ValueError(
                "A turn order needs a transition, and an entry for every state that it names."
            )

    @property
    def states(self) -> list[str]:
        return list(self.transitions)

    @property
    def roles(self) -> list[str]:
        return list(
            dict.fromkeys(role for edges in self.transitions.values() for role in edges)
        )

    def move(self, role: Column) -> Column:
        """Return the transition array for ``role``, which maps each state index to the next state index."""

        def get_next_states(name: str) -> list[int]:
            recovery_state = next(
                edges[name] for edges in self.transitions.values() if name in edges
            )
            return [
                self.states.index(edges.get(name, recovery_state))
                for edges in self.transitions.values()
            ]

        return coalesce(
            self._by_role([get_next_states(name) for name in self.roles])[role],
            self.no_move(),
        )

    def no_move(self) -> Column:
        return sequence(lit(0), lit(len(self.states) - 1))

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the state at index ``state`` has a transition for ``role``."""
        allowed = [
            [name in edges for edges in self.transitions.values()]
            for name in self.roles
        ]
        return coalesce(self._by_role(allowed)[role][state], lit(False))

    def _by_role(self, rows: list[list]) -> Column:
        return map_from_arrays(lit(self.roles), lit(rows))


# An optional system prompt, then alternating user and assistant turns. Tool turns only respond to the assistant.
ALTERNATING = TurnStateMachine(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=("answered",),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: ``opening``, then ``header``, text, ``footer`` and ``separator`` for each turn.

    ``controls`` are the control strings reserved for the template; the footer must start with one. The loss mask
    includes the text of ``trained_roles`` and, with ``train_on_footer``, their footers, which teaches the model to
    stop. If ``train_out_of_order`` is false, turns rejected by the state machine are used as context only.
    """

    header: str
    footer: str
    controls: tuple[str, ...]
    opening: str = ""
    separator: str = ""
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_footer: bool = False
    train_out_of_order: bool = True
    order: TurnStateMachine = ALTERNATING

    def __post_init__(self):
        if self.header.count(ROLE_SLOT) != 1 or not re.match(
            r"[^\w.*%+-]", self.header.partition(ROLE_SLOT)[2]
        ):
            raise ValueError(
                f"The header must hold {ROLE_SLOT} once, followed by white space or a bracket."
            )
        if not self.footer.startswith(self.controls):
            raise ValueError("The footer must start with a control string.")
        heads = {control[:1] for control in self.controls}
        tails = "".join(control[1:] for control in self.controls)
        if (
            min(map(len, self.controls)) < 2
            or heads & {*tails, ESCAPE}
            or ESCAPE in tails
        ):
            raise ValueError(
                "Control strings need a first character that is inside none of them, and no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, including already escaped ones.

        All other text, including code that contains backslashes, is unchanged.
        """
        return regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_starts(r"\\", look_behind=True), "")

    def header_of(self, role: Column) -> Column:
        """Render the header for ``role``. Percent-encoding preserves plain names and prevents markup injection."""
        prefix, _, suffix = self.header.partition(ROLE_SLOT)
        return concat(lit(prefix), url_encode(role), lit(suffix))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of ``(role, text)`` turns."""
        prefix, _, suffix = self.header.partition(ROLE_SLOT)
        chunks = split(
            substr(formatted, lit(len(self.opening) + 1)),
            _escape_regex(self.footer + self.separator),
        )

        def parse_turn(chunk: Column) -> Column:
            parts = split(substr(chunk, lit(len(prefix) + 1)), _escape_regex(suffix), 2)
            return struct(
                url_decode(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(array_remove(chunks, ""), parse_turn)

    def _control_starts(self, escape_pattern: str, look_behind: bool = False) -> str:
        def build_pattern(control: str) -> str:
            head = (
                f"(?<={_escape_regex(control[0])})"
                if look_behind
                else _escape_regex(control[0])
            )
            return rf"{head}{escape_pattern}(?=\\*+{_escape_regex(control[1:])})"

        return "|".join(map(build_pattern, self.controls))


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


CHAT_ML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>",
    separator="\n",
    controls=("<|im_start|>", "<|im_end|>"),
)
HEADER_IDS = ChatTemplate(
    opening="<|begin_of_text|>",
    header="<|start_header_id|>{role}<|end_header_id|>\n\n",
    footer="<|eot_id|>",
    controls=(
        "<|begin_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ),
    train_on_footer=True,
)
