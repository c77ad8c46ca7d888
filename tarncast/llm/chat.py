"""Render conversations as training text, applying the minimum-cost repair that makes their role sequence valid.

A finite automaton defines the allowed role transitions. Each turn is kept, relabelled or merged into the previous
message, and empty messages may be inserted. Dynamic programming finds the repairs with the lowest total cost.

Long conversations are split into parts so that no task loads one in full. Each part is reduced to a table of costs
between entry and exit states. The same dynamic program then runs over those tables to assign each part's boundary states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.llm.tasks import map_groups
from tarncast.operators.skew import with_running_totals, split_by_group_size
from tarncast.sources.workspace import materialise_as_parquet

TURNS_PER_PART = 1024
ASSISTANT_ROLE = "assistant"

# Allowed next roles, in order of preference. None is the start state; a conversation must end with an assistant message.
ROLE_TRANSITIONS = {
    None: ("user", "system"),
    "system": ("user",),
    "user": (ASSISTANT_ROLE,),
    ASSISTANT_ROLE: ("user", "tool"),
    "tool": (ASSISTANT_ROLE,),
}
ROLE_ALIASES = {
    "human": "user",
    "gpt": ASSISTANT_ROLE,
    "bot": ASSISTANT_ROLE,
    "model": ASSISTANT_ROLE,
    "function": "tool",
}

# Transition cost table: for each entry state, the reachable (exit state, cost) pairs in order of preference.
Step = Sequence[Sequence[Sequence[int]]]

_RENDERED_SCHEMA = (
    "conversation array<long>, place long, turn long, role string, cost long, "
    "repairs array<struct<action: string, role: string>>, start long, reply_start long, reply_end long, text string"
)
_OFFSET_COLUMNS = ("start", "reply_start", "reply_end")


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `guess` is the cost of assigning a role to a turn whose role is null or unknown."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3
    guess: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. `joiner` separates the turns of a merged message."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def content(self, text: str | None) -> str:
        """Escape a turn's text by inserting a space into each marker, so that it cannot inject a message."""
        text = text or ""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text

    def empty(self, roles: Sequence[str]) -> str:
        """Render an empty message for each role."""
        return "".join(self.opening.format(role=role) + self.closing for role in roles)


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render (conv_id, turn, role, text) rows. Return one row per turn, with its position in `place`.

    Concatenating `text` in `place` order gives the transcript. Each turn's text includes its markers and any empty
    messages inserted next to it. `role`, `repairs` and `cost` describe the repairs applied. `start` is the text's offset
    in the transcript, in code points, and `reply_start` and `reply_end` are the offsets of the assistant's content.

    `part_turns` does not affect the output. It only limits how many turns and their texts a task holds in memory.

    Turns are sorted by `turn` with nulls last, then by role in `ROLE_TRANSITIONS` order, then by text. Roles are trimmed
    and case-insensitive. Duplicate rows are dropped, null text is treated as empty, and rows with a null id form one
    conversation. Cost ties are broken in favour of the repair that leaves earlier turns unchanged.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = _RoleAutomaton(costs, template)
    role = F.lower(F.trim("role"))
    role = F.coalesce(
        F.create_map(*(F.lit(name) for pair in ROLE_ALIASES.items() for name in pair))[
            role
        ],
        role,
    )
    # Wrap the id in an array to get a null-safe join key: arrays match even when they contain null.
    conversation_key = F.array(F.col("conv_id").cast("long")).alias("conversation")
    turns = turns.select(
        conversation_key, F.col("turn").cast("long"), role.alias("role"), "text"
    )

    def render_parts(parts: DataFrame) -> DataFrame:
        group_keys = ["conversation", "first_place", "entry", "exit"]
        parts = parts.withColumn("first_place", F.col("part") * part_turns).select(
            *group_keys, "turn", "role", "text"
        )
        return map_groups(
            parts, group_keys, automaton.render, _RENDERED_SCHEMA, _turn_sort_keys()
        )

    short_chats, long_chats = split_by_group_size(turns, ["conversation"], part_turns)
    rendered = render_parts(
        short_chats.withColumn("part", F.lit(0)).withColumns(_whole())
    )
    if long_chats is not None:
        parts = materialise_as_parquet(
            render_parts(_split_long_conversations(long_chats, automaton, part_turns)),
            "chat-texts",
        )
        rendered = rendered.unionByName(_merge_parts(parts, template, part_turns))
    return rendered.select(
        F.col("conversation")[0].alias("conv_id"), *rendered.columns[1:]
    )


def build_transcripts(turns: DataFrame, chunk_chars: int = 2**20) -> DataFrame:
    """Concatenate the turns from `format_chats` into transcript chunks with `start`, `text` and `reply_spans`.

    Turns are bucketed by start offset into chunks of `chunk_chars` characters, so nearly all conversations yield one row.
    """
    reply_span = F.when(
        F.col("reply_start").isNotNull(), F.struct("reply_start", "reply_end")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
    ).alias("text")
    chunks = turns.groupBy(
        "conv_id", F.expr(f"start DIV {chunk_chars}").alias("stretch")
    )
    reply_spans = F.sort_array(F.collect_list(reply_span)).alias("reply_spans")
    return chunks.agg(F.min("start").alias("start"), text, reply_spans).drop("stretch")


def _merge_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Close each part's last message unless the next part merges into it, and make offsets relative to the transcript."""
    part_keys = ["conversation", "part"]
    position_in_part = F.col("place") % part_turns
    parts = turns.withColumn("part", F.expr(f"place DIV {part_turns}"))
    opening_turns = parts.filter(
        (position_in_part == 0) & ~F.array_contains("repairs.action", "merge")
    )
    closing_markers = opening_turns.select(
        "conversation",
        (F.col("part") - 1).alias("part"),
        F.lit(template.closing).alias("end"),
    )
    closed_text = F.concat_ws(
        "", "text", F.when(position_in_part == part_turns - 1, F.col("end"))
    )
    parts = parts.join(closing_markers, part_keys, "left").withColumn(
        "text", closed_text
    )
    part_lengths = parts.groupBy(*part_keys).agg(
        F.sum(F.length("text")).alias("length")
    )
    with_offsets = parts.join(
        with_running_totals(part_lengths, ["conversation"], "part", "length"), part_keys
    )
    return with_offsets.withColumns(
        {name: F.col(name) + F.col("below") for name in _OFFSET_COLUMNS}
    ).select(*turns.columns)


def _turn_sort_keys() -> list[Column]:
    precedence = F.array_position(
        F.lit([role for role in ROLE_TRANSITIONS if role]), F.col("role")
    )
    return [
        F.isnull("turn").alias("late"),
        F.col("turn"),
        precedence.alias("precedence"),
        F.col("role"),
        F.col("text"),
    ]


def _whole() -> dict[str, Column]:
    """Return the boundary states of a whole conversation: the start state, and a null exit that marks its end."""
    return {"entry": F.lit(0), "exit": F.lit(None).cast("int")}


def _split_long_conversations(
    turns: DataFrame, automaton: _RoleAutomaton, part_turns: int
) -> DataFrame:
    distinct_turns = (
        turns.select("conversation", F.struct(*_turn_sort_keys()).alias("row"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    numbered_turns = with_running_totals(distinct_turns, ["conversation"], "row", "one")
    part = F.expr(f"below DIV {part_turns}").alias("part")
    parts = materialise_as_parquet(
        numbered_turns.select(
            "conversation", part, "below", "row.turn", "row.role", "row.text"
        ),
        "chat-parts",
    )

    def compose_steps(
        conversation: list, part: int, _: Sequence[int], roles: Sequence[str]
    ) -> Iterator[tuple]:
        yield conversation, part, automaton.chain(
            [automaton.step(role) for role in roles]
        )

    steps = _aggregate_steps(
        parts.select("conversation", "part", "below", "role"), compose_steps
    )
    return parts.drop("below").join(
        _resolve_boundary_states(steps, automaton, part_turns), ["conversation", "part"]
    )


def _resolve_boundary_states(
    steps: DataFrame, automaton: _RoleAutomaton, fan_in: int
) -> DataFrame:
    """Return the `entry` and `exit` states on the minimum-cost path for each (conversation, part, step) row."""

    def compose_steps(
        conversation: list, group: int, _: Sequence[int], group_steps: Sequence[Step]
    ) -> Iterator[tuple]:
        yield conversation, group, automaton.chain(group_steps)

    def assign_states(
        conversation: list,
        _: int,
        entry_state: int,
        exit_state: int | None,
        parts: Sequence[int],
        group_steps: Sequence[Step],
    ):
        boundaries = automaton.cheapest_path(group_steps, entry_state, exit_state)[:-1]
        return (
            (conversation, *part_states)
            for part_states in zip(
                parts, [entry_state, *boundaries], [*boundaries, exit_state]
            )
        )

    steps = steps.select(
        "conversation", F.expr(f"part DIV {fan_in}").alias("group"), "part", "step"
    )
    if steps.filter("group > 0").isEmpty():
        steps = steps.withColumns(_whole())
    else:
        group_states = _resolve_boundary_states(
            _aggregate_steps(steps, compose_steps), automaton, fan_in
        )
        steps = steps.join(
            group_states.withColumnRenamed("part", "group"), ["conversation", "group"]
        )
    schema = "conversation array<long>, part long, entry int, exit int"
    return map_groups(
        steps,
        ["conversation", "group", "entry", "exit"],
        assign_states,
        schema,
        ["part"],
    )


def _aggregate_steps(df: DataFrame, compose_steps) -> DataFrame:
    """Group by the first two columns, sort by the third, and reduce each group to a single step."""
    schema = "conversation array<long>, part long, step array<array<array<long>>>"
    return materialise_as_parquet(
        map_groups(df, df.columns[:2], compose_steps, schema, df.columns[2:3]),
        "chat-steps",
    )


class _Transition(NamedTuple):
    cost: int
    inserted: tuple[str, ...]
    merged: bool


class _RoleAutomaton:
    """Automaton whose state is the role of the current message. States are indexed in `ROLE_TRANSITIONS` order."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate) -> None:
        self._costs = costs
        self._template = template
        self._roles = list(ROLE_TRANSITIONS)
        self._moves = [
            {next_role: self._move(state, next_role) for next_role in self._roles[1:]}
            for state in self._roles
        ]
        self._endings = [
            (
                ()
                if state == ASSISTANT_ROLE
                else (*_find_roles_to_insert(state, ASSISTANT_ROLE), ASSISTANT_ROLE)
            )
            for state in self._roles
        ]
        self._steps = {
            role: [self._options(state, role) for state in range(len(self._roles))]
            for role in self._roles
        }

    def step(self, role: str | None) -> Step:
        """Return the transition cost table for a turn with the given role."""
        return self._steps.get(role, self._steps[None])

    def chain(self, steps: Sequence[Step]) -> Step:
        """Compose consecutive steps into a single transition cost table."""
        paths_by_entry = (
            _run_viterbi(steps, entry_state) for entry_state in range(len(self._roles))
        )
        return [
            [[state, cost] for state, (cost, _) in paths.items()]
            for paths in paths_by_entry
        ]

    def cheapest_path(
        self, steps: Sequence[Step], entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the state after each step on the minimum-cost path. An `exit_state` of None ends the conversation."""
        paths = _run_viterbi(steps, entry_state)
        if exit_state is None:
            exit_state = min(
                paths,
                key=lambda state: paths[state][0]
                + self._costs.insert * len(self._endings[state]),
            )
        states, backpointer = [], paths[exit_state][1]
        while backpointer:
            state, backpointer = backpointer
            states.append(state)
        return states[::-1]

    def render(
        self,
        conversation: list,
        first_position: int,
        entry_state: int,
        exit_state: int | None,
        *columns,
    ) -> Iterator[tuple]:
        """Render one part from its sorted (turn, role, text) columns. Only the final part closes its last message."""
        turns = [row for row, _ in groupby(zip(*columns))]
        template = self._template
        start = 0
        path = self.cheapest_path(
            [self.step(role) for _, role, _ in turns], entry_state, exit_state
        )
        transitions = [
            self._moves[state][self._roles[next_state]]
            for state, next_state in pairwise([entry_state, *path])
        ]
        for i, (
            (turn, original_role, text),
            next_state,
            transition,
            next_transition,
        ) in enumerate(zip(turns, path, transitions, [*transitions[1:], None])):
            role, is_last = (
                self._roles[next_state],
                next_transition is None and exit_state is None,
            )
            appended_roles = self._endings[next_state] if is_last else ()
            opening = template.empty(transition.inserted) + template.opening.format(
                role=role
            )
            prefix = template.joiner if transition.merged else opening
            suffix = (
                template.closing + template.empty(appended_roles)
                if is_last or next_transition and not next_transition.merged
                else ""
            )
            actions = ["relabel"] * (original_role != role) + [
                "merge"
            ] * transition.merged
            repairs = [
                *_insertions(transition.inserted),
                *((action, role) for action in actions),
                *_insertions(appended_roles),
            ]
            cost = (
                transition.cost
                + self._labelling(original_role, role)
                + self._costs.insert * len(appended_roles)
            )
            content = template.content(text)
            content_start = start + len(prefix)
            reply_span = (
                (content_start, content_start + len(content))
                if content and role == ASSISTANT_ROLE
                else (None, None)
            )
            yield conversation, first_position + i, turn, role, cost, repairs, start, *reply_span, prefix + content + suffix
            start = content_start + len(content) + len(suffix)

    def _move(self, state: str | None, role: str) -> _Transition | None:
        """Return the minimum-cost transition from `state` to `role`, or None if there is none."""
        transitions = (
            [_Transition(self._costs.merge, (), True)] if state == role else []
        )
        if (inserted_roles := _find_roles_to_insert(state, role)) is not None:
            transitions.append(
                _Transition(
                    self._costs.insert * len(inserted_roles), inserted_roles, False
                )
            )
        return min(transitions, default=None)

    def _labelling(self, original_role: str | None, role: str) -> int:
        return (
            0
            if original_role == role
            else (
                self._costs.relabel
                if original_role in self._roles[1:]
                else self._costs.guess
            )
        )

    def _options(self, state: int, original_role: str | None) -> list[tuple[int, int]]:
        preferred_roles = dict.fromkeys(
            [*ROLE_TRANSITIONS[self._roles[state]], *self._roles[1:]]
        )
        transitions = ((role, self._moves[state][role]) for role in preferred_roles)
        options = [
            (
                self._roles.index(role),
                transition.cost + self._labelling(original_role, role),
            )
            for role, transition in transitions
            if transition
        ]
        return sorted(options, key=lambda option: option[1])


def _insertions(roles: Sequence[str]) -> list[tuple[str, str]]:
    return [("insert", role) for role in roles]


def _find_roles_to_insert(state: str | None, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ROLE_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ROLE_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


def _run_viterbi(
    steps: Sequence[Step], entry_state: int
) -> Mapping[int, tuple[int, tuple | None]]:
    """Run the Viterbi algorithm and return the cost and backpointer chain of the minimum-cost path to each state.

    Paths are kept in order of preference and replaced only by a strictly cheaper one, so tie-breaking does not depend
    on how the steps are grouped.
    """
    paths = {entry_state: (0, None)}
    for step in steps:
        next_paths = {}
        for state, (path_cost, backpointer) in paths.items():
            for next_state, cost in step[state]:
                if (
                    next_state not in next_paths
                    or path_cost + cost < next_paths[next_state][0]
                ):
                    next_paths.pop(next_state, None)
                    next_paths[next_state] = path_cost + cost, (next_state, backpointer)
        paths = next_paths
    return paths
