"""Formats conversations for fine-tuning, with built-in functions only.

The template's state machine reads the roles of a conversation in order. At each turn it checks that the role may come
next, and emits the turn's segments, each a text with a flag that says whether it is under the loss mask.

A long conversation is cut into *parts* that go to different tasks. What a part does to the machine is a function from
states to states, and such functions compose in any grouping. So the state in which each part begins comes from a tree
of small aggregates over the roles alone, and the texts of ordinary conversations are shuffled once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dealsift.llm.chat_template import CHAT_ML, ChatTemplate, TurnStateMachine
from dealsift.scaling.ordering import with_position, with_running_sum
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

PART_TURNS = 256
OK = "ok"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"

_TURN = ("turn", "role", "text")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, part_turns: int = PART_TURNS
) -> DataFrame:
    """Format the rows ``(conv_id, turn, role, text)``, giving a row for every ``part_turns`` turns of a conversation.

    The columns are ``conv_id``, ``part`` (from 0), ``n_parts``, ``segments`` as an array of ``(text, loss)``,
    ``faults`` with the places from 1 of the turns that are out of order, and the machine's ``state`` after the part.

    Turns go by ``turn`` with nulls first, and ties by role and then text. A null role or text is empty. Every row is a
    turn, also a repeated one, and a text of any length is kept whole. Rows without a ``conv_id`` are one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    if part_turns < 2:
        raise ValueError("A part must have room for two turns.")
    texts = [coalesce(col(name), lit("")).alias(name) for name in ("role", "text")]
    # As a struct, a null id still equals itself in a join.
    rows = turns.select(struct("conv_id").alias("conversation"), "turn", *texts)
    lengths = rows.groupBy("conversation").agg(
        ceil(count("*") / part_turns).alias("n_parts")
    )
    long_ones = materialize(lengths.filter(col("n_parts") > 1))
    most_parts = long_ones.agg(F.max("n_parts")).first()[0]
    if most_parts is None:
        return _render_parts(_group_as_single_parts(rows), template)
    marked = skew_join(rows, long_ones, ["conversation"], "left", row_key=_TURN)
    cut = _split_into_parts(
        marked.filter(isnotnull("n_parts")), template.order, part_turns, most_parts
    )
    return _render_parts(
        _group_as_single_parts(marked.filter(isnull("n_parts"))).unionByName(cut),
        template,
    )


def build_training_examples(
    parts: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Join the parts into one row per conversation: ``conv_id``, ``text``, ``segments``, ``faults`` and ``status``.

    The status is out_of_order if there is a fault, unfinished if the last state does not accept, and else ok. A row
    holds its whole conversation, so write the parts themselves where one could outgrow a row. Conversations of a single
    part are not shuffled again.
    """
    held = ["segments", "faults", "state"]
    in_order = sort_array(collect_list(struct("part", *held))).alias("parts")
    gathered = parts.filter(col("n_parts") > 1).groupBy("conv_id").agg(in_order)
    joined = gathered.select(
        "conv_id",
        flatten("parts.segments"),
        flatten("parts.faults"),
        element_at("parts.state", -1),
    )
    whole = parts.filter(col("n_parts") == 1).select("conv_id", *held).union(joined)
    finished = when(col("state").isin(*template.order.accepting), OK).otherwise(
        UNFINISHED
    )
    status = when(size("faults") > 0, OUT_OF_ORDER).otherwise(finished)
    text = array_join("segments.text", "")
    return whole.select(
        "conv_id", text.alias("text"), "segments", "faults", status.alias("status")
    )


def loss_spans(parts: DataFrame) -> DataFrame:
    """The loss mask as rows ``(conv_id, start, end)``, to be laid over the offsets that a tokenizer reports.

    They count the code points of the whole formatted conversation from 0, and ``end`` is the first one outside.
    Neighbouring segments under the mask are one span, and an empty one gives no row. No text is shuffled, and no
    conversation is gathered in a row, however long it is.
    """

    def step(so_far: Column, segment: Column) -> Column:
        chars, edges = so_far["chars"], so_far["edges"]
        switches = segment["loss"] != (size(edges) % 2 == 1)
        edges = when(switches, array_append(edges, chars)).otherwise(edges)
        return struct(
            (chars + length(segment["text"])).alias("chars"), edges.alias("edges")
        )

    nothing = struct(
        lit(0).cast("long").alias("chars"), array().cast("array<long>").alias("edges")
    )
    mask = aggregate("segments", nothing, step).alias("mask")
    masks = materialize(parts.select("conv_id", "part", "n_parts", mask))
    chars = col("mask.chars")
    is_cut = col("n_parts") > 1
    placed = with_running_sum(
        masks.filter(is_cut), ["conv_id"], ["part"], chars, "before"
    )
    placed = placed.unionByName(masks.filter(~is_cut).withColumn("before", lit(0)))
    # A part begins with a header, so a span that is still open ends with its part.
    spans = transform(
        "mask.edges",
        lambda edge, index: struct(
            (col("before") + edge).alias("start"),
            (col("before") + coalesce(get("mask.edges", index + 1), chars)).alias(
                "end"
            ),
        ),
    )
    under_mask = F.filter(
        spans, lambda span, index: (index % 2 == 0) & (span["start"] < span["end"])
    )
    return placed.select("conv_id", inline(under_mask))


def parse_training_examples(
    examples: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse ``training_examples`` again, and give digests by which they can be audited against their source.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn that the formatted text holds.
    ``loss_chars`` and ``loss_sha256`` cover all that is under the loss mask, unescaped.
    """
    trained = transform(
        "segments",
        lambda segment: when(segment["loss"], template.unescape(segment["text"])),
    )
    lines = transform(
        template.parse(col("text")),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    read = examples.withColumns({"lines": lines, "trained": array_join(trained, "")})
    return read.select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "status",
        size("faults").cast("long").alias("n_faults"),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN))).alias("turns")


def _group_as_single_parts(rows: DataFrame) -> DataFrame:
    start = {
        "part": lit(0).cast("long"),
        "n_parts": lit(1).cast("long"),
        "before": lit(0).cast("long"),
    }
    return (
        rows.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumns({**start, "state": lit(0)})
    )


def _split_into_parts(
    rows: DataFrame, order: TurnStateMachine, part_turns: int, most_parts: int
) -> DataFrame:
    """The parts of long conversations, with the number of turns ``before`` each and the ``state`` that it begins in."""
    numbered = with_position(materialize(rows), ["conversation"], _TURN, "place")
    grouped = numbered.groupBy(
        "conversation", expr(f"(place - 1) div {part_turns}").alias("part"), "n_parts"
    )
    parts = materialize(grouped.agg(_collect_sorted_turns()))
    move = _compose_transitions(transform("turns.role", order.move), order).alias(
        "move"
    )
    states = _compute_start_states(
        parts.select("conversation", "part", move), order, part_turns, most_parts
    )
    return parts.join(states, ["conversation", "part"]).withColumn(
        "before", col("part") * part_turns
    )


def _compute_start_states(
    moves: DataFrame, order: TurnStateMachine, fan: int, most_parts: int
) -> DataFrame:
    """``(conversation, part, state)`` from each part's ``move``. Bundles of ``fan`` parts are parts one level up."""
    bundles = moves.groupBy("conversation", expr(f"part div {fan}").alias("part"))
    bundles = bundles.agg(
        sort_array(collect_list(struct("part", "move"))).alias("members")
    )
    if most_parts <= fan:
        bundles = bundles.withColumn("state", lit(0))
    else:
        above = bundles.select(
            "conversation",
            "part",
            _compose_transitions(col("members.move"), order).alias("move"),
        )
        bundles = bundles.join(
            _compute_start_states(above, order, fan, math.ceil(most_parts / fan)),
            ["conversation", "part"],
        )
    walked = bundles.withColumn(
        "states", _scan_states(col("members.move"), col("state"))
    )
    members = walked.select(
        "conversation", "states", posexplode("members.part").alias("index", "part")
    )
    return members.select(
        "conversation", "part", col("states")[col("index")].alias("state")
    )


def _compose_transitions(moves: Column, order: TurnStateMachine) -> Column:
    """The one move that does what all of these do in turn."""
    start = order.no_move().cast("array<int>")
    return aggregate(
        moves, start, lambda so_far, move: transform(so_far, lambda state: move[state])
    )


def _scan_states(moves: Column, start: Column) -> Column:
    """The state before each move, and then the one after the last."""
    first = array(start).cast("array<int>")
    return aggregate(
        moves,
        first,
        lambda states, move: array_append(states, move[element_at(states, -1)]),
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the machine over each part from the state that it begins in."""
    order, states = template.order, col("states")

    def segment(text: Column | str, loss: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    def segments(turn: Column, index: Column) -> Column:
        counts = lit(template.train_out_of_order) | order.allows(
            states[index], turn["role"]
        )
        trained = turn["role"].isin(*template.trained_roles) & counts
        opening = when(col("before") + index == 0, template.opening).otherwise("")
        return array(
            segment(concat(opening, template.header_of(turn["role"]))),
            segment(template.escape(turn["text"]), trained),
            segment(template.footer, trained & lit(template.train_on_footer)),
            *([segment(template.separator)] if template.separator else []),
        )

    def fault(role: Column, index: Column) -> Column:
        return when(~order.allows(states[index], role), col("before") + index + 1)

    walked = parts.withColumn(
        "states", _scan_states(transform("turns.role", order.move), col("state"))
    )
    return walked.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        flatten(transform("turns", segments)).alias("segments"),
        array_compact(transform("turns.role", fault)).alias("faults"),
        lit(order.states)[element_at(states, -1)].alias("state"),
    )
