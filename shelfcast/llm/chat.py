"""Format chat conversations as training windows that fit a token budget.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Long conversations are split at turn boundaries
using prefix sums of token counts. Each window starts with the system turn and a limited amount of history, and
only the first occurrence of an assistant turn contributes to the loss.

Windows are filled greedily, using the same rule for any conversation length. Most conversations are grouped in
one shuffle. Very long ones are range-partitioned to compute prefix sums and then split into sections, so they
never have to fit in a single task. Each section maps every candidate entry turn to the turn that would start the
next section's first window. Pointer jumping over these mappings then resolves each section's actual entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import count_below, doubling_exponents, let, prefix_scan
from shelfcast.operators.scaling import filter_by_keys, choose_partition_count
from shelfcast.sources.workspace import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5
WINDOWS_PER_SECTION = 32


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|`` so that the text cannot contain a special token.

    ``<\\|`` also gets an extra backslash, which makes the escaping reversible. All other text is unchanged.
    """
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as half a token per space or a-z character and one per other UTF-8 byte.

    This overestimates the count from common tokenizers for prose in any script. Only random lowercase letters
    can exceed it; ``octet_length`` is a strict upper bound for byte-level tokenizers.
    """
    return F.ceil(
        (F.octet_length(text) + F.octet_length(F.regexp_replace(text, "[a-z ]+", "")))
        / 2
    )


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role``, ``text`` as windows of at most ``budget`` tokens.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. A leading
    ``system`` turn is prepended to every window. Turns are never split: one that exceeds the budget gets its
    own window, flagged ``over_budget``. Other columns are ignored, and empty input yields empty output.

    Args:
        history: Maximum number of tokens a window repeats from earlier turns, excluding the system turn.
        count_tokens: Function that returns the token count of a text column.

    Returns:
        One row per window: ``conv_id``; ``first_turn``, the zero-based position of its first new turn;
        ``text``; ``loss_spans``, the ``start`` and ``end`` in code points of each new assistant text;
        ``n_repeated``, the number of leading turns repeated from earlier windows; ``n_tokens``; ``over_budget``.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    escaped_turns = _escape_and_count_tokens(turns, count_tokens)
    section_tokens = WINDOWS_PER_SECTION * budget
    conv_lengths = escaped_turns.groupBy("conv").agg(F.sum("tokens").alias("length"))
    long_convs = materialize(
        conv_lengths.where(F.col("length") > section_tokens).select("conv")
    )
    if n_long := long_convs.count():
        positioned_turns = materialize(
            _add_turn_positions(filter_by_keys(escaped_turns, long_convs, n_long))
        )
        sections_without_text = _split_into_sections(
            positioned_turns.withColumn("text", F.lit("")),
            section_tokens,
            budget,
            history,
        )
        entries = _find_section_entries(
            sections_without_text, section_tokens, budget, history
        )
        long_conv_sections = (
            _split_into_sections(positioned_turns, section_tokens, budget, history)
            .join(entries, ["conv", "section"])
            .drop("section")
        )
        sections = _build_single_sections(
            filter_by_keys(escaped_turns, long_convs, n_long, "left_anti")
        ).unionByName(long_conv_sections)
    else:
        sections = _build_single_sections(escaped_turns)
    spans = sections.select("conv", "system", F.inline(_window_spans(budget, history)))

    is_first_window = F.col("first_new") <= F.isnotnull("system").cast("int")
    window_turns = F.when(F.isnull("system"), F.col("turns")).otherwise(
        F.concat(F.array("system"), "turns")
    )
    windows = spans.select(
        "conv.conv_id",
        F.when(is_first_window, 0)
        .otherwise(F.col("first_new"))
        .cast("bigint")
        .alias("first_turn"),
        window_turns.alias("turns"),
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("bigint"), lambda acc, tokens: acc + tokens
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        _loss_spans(F.col("turns"), F.col("first_turn")).alias("loss_spans"),
        F.size(
            F.filter("turns.position", lambda position: position < F.col("first_turn"))
        ).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(F.left(turn, F.length(turn) - len(END)), "\n", 2),
            lambda parts: F.struct(
                F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    return F.transform(
        F.filter(F.split(text, rf"\Q{START}\E"), lambda _, idx: idx > 0), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original text of each of a window's loss spans."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _escape_and_count_tokens(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    escaped_turns = turns.select(
        # Wrap the id in a struct to get a null-safe join key.
        F.struct("conv_id").alias("conv"),
        "turn",
        F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return escaped_turns.withColumn(
        "tokens", count_tokens(F.col("text")).cast("bigint") + TEMPLATE_TOKENS
    )


def _turn_sort_key() -> Column:
    return F.struct(F.isnull("turn"), "turn", "role", "text", "tokens")


def _build_single_sections(escaped_turns: DataFrame) -> DataFrame:
    """Build one section per conversation, in the format of ``_split_into_sections`` with an ``entry`` column."""
    sorted_turns = F.sort_array(F.collect_list(_turn_sort_key())).alias("said")

    def build_turn(end: Column, position: Column) -> Column:
        fields = [
            F.col("said")[position][name].alias(name)
            for name in ("tokens", "role", "text")
        ]
        start = end - F.col("said")[position]["tokens"]
        return F.struct(
            position.cast("bigint").alias("position"),
            start.alias("start"),
            *fields,
            F.lit(True).alias("own"),
        )

    conversations = escaped_turns.repartition("conv").groupBy("conv").agg(sorted_turns)
    turns = F.col("turns")
    has_system_prompt = (F.size(turns) > 1) & (turns[0]["role"] == SYSTEM)
    return conversations.select(
        "conv",
        F.transform(prefix_scan(F.col("said.tokens")), build_turn).alias("turns"),
    ).select(
        "conv",
        F.when(has_system_prompt, turns[0]).alias("system"),
        F.slice(turns, 1 + has_system_prompt.cast("int"), F.size(turns)).alias("turns"),
        has_system_prompt.cast("bigint").alias("entry"),
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its ``start`` token offset and the conversation's ``length`` in tokens."""
    # The row id spreads identical turns across partitions. Range bounds are sampled, so materialize the ranges too.
    numbered_turns = materialize(
        turns.withColumn("number", F.monotonically_increasing_id())
    )
    partitioned_turns = numbered_turns.repartitionByRange(
        choose_partition_count(turns.sparkSession, numbered_turns.count()),
        "conv",
        _turn_sort_key(),
        "number",
    )
    turns_with_range = materialize(
        partitioned_turns.withColumn("range", F.spark_partition_id())
    )
    range_totals = turns_with_range.groupBy("conv", "range").agg(
        F.count("*").alias("turns"), F.sum("tokens").alias("tokens")
    )
    preceding_ranges = _before(Window.partitionBy("conv").orderBy("range"))
    offsets = range_totals.select(
        "conv",
        "range",
        F.coalesce(F.sum("turns").over(preceding_ranges), F.lit(0)).alias("position"),
        F.coalesce(F.sum("tokens").over(preceding_ranges), F.lit(0)).alias("start"),
        F.sum("tokens").over(Window.partitionBy("conv")).alias("length"),
    )
    preceding_turns = _before(
        Window.partitionBy("conv", "range").orderBy(_turn_sort_key())
    )
    return turns_with_range.join(offsets, ["conv", "range"]).withColumns(
        {
            "position": F.col("position") + F.count("*").over(preceding_turns),
            "start": F.col("start")
            + F.coalesce(F.sum("tokens").over(preceding_turns), F.lit(0)),
        }
    )


def _before(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _split_into_sections(
    positioned_turns: DataFrame, section_tokens: int, budget: int, history: int
) -> DataFrame:
    """Return one row per ``section`` in which a turn starts, with the ``system`` turn and ``turns``.

    Turns that start in the section are flagged ``own``. Neighboring turns that its windows may need are included.
    """
    start = F.col("start")
    # A system turn that is the only turn in its conversation is formatted like any other turn.
    is_system_prompt = (
        (F.col("position") == 0)
        & (F.col("role") == SYSTEM)
        & (F.col("tokens") < F.col("length"))
    )
    token_bounds = F.greatest(start - budget, F.lit(0)), F.when(
        is_system_prompt, F.col("length") - 1
    ).otherwise(start + history)
    exploded_turns = positioned_turns.withColumn(
        "section",
        F.explode(
            F.sequence(*[F.floor(offset / section_tokens) for offset in token_bounds])
        ),
    )
    starts_in_section = F.col("section") == F.floor(start / section_tokens)
    turn = F.struct(
        "position", "start", "tokens", "role", "text", starts_in_section.alias("own")
    )
    system_turn = F.get(F.collect_list(F.when(is_system_prompt, turn)), 0).alias(
        "system"
    )
    turns = F.sort_array(F.collect_list(F.when(~is_system_prompt, turn))).alias("turns")
    sections = (
        exploded_turns.repartition("conv", "section")
        .groupBy("conv", "section")
        .agg(system_turn, turns)
    )
    return sections.where(F.array_contains("turns.own", True))


def _find_section_entries(
    sections: DataFrame, section_tokens: int, budget: int, history: int
) -> DataFrame:
    """Find each section's ``entry``: the position of the first new turn in its first window, if it has one.

    A hop maps a candidate window start to the resulting first window start after its section. Each
    pointer-jumping iteration follows the hops from all known entries and then doubles the hop length.
    """
    turns = F.col("turns")
    stops = F.transform(
        turns,
        lambda turn, idx: F.when(
            turn["own"], _reach(idx, budget, history)["stop"]
        ).otherwise(idx),
    )
    exits = F.aggregate(
        doubling_exponents(turns),
        stops,
        lambda hops, _: F.transform(hops, lambda idx: _follow_hop(hops, idx)),
    )
    first_turn_start = F.array_min(
        F.transform(turns, lambda turn: F.when(turn["own"], turn["start"]))
    )
    # A window from an earlier section cannot extend past this token offset.
    max_entry_start = F.greatest(
        first_turn_start, F.col("section") * section_tokens + budget
    )
    turn_exits = sections.select(
        "conv",
        "section",
        max_entry_start.alias("latest"),
        F.isnotnull("system").cast("int").alias("opening"),
        F.inline(
            F.arrays_zip(
                turns,
                F.transform(exits, lambda idx: turns[0]["position"] + idx).alias(
                    "exit"
                ),
            )
        ),
    )
    hops = materialize(
        turn_exits.where("turns.own AND turns.start <= latest").selectExpr(
            "conv",
            "section",
            "turns.position AS entry",
            "exit",
            "turns.position = opening AS known",
        )
    )
    while not hops.where("known AND exit IS NOT NULL").isEmpty():
        next_hops = hops.selectExpr("conv", "entry AS exit", "exit AS further")
        reached_entries = hops.where("known").selectExpr(
            "conv", "exit AS entry", "true AS reached"
        )
        joined_hops = hops.join(next_hops, ["conv", "exit"], "left").join(
            reached_entries, ["conv", "entry"], "left"
        )
        doubled_hops = joined_hops.selectExpr(
            "conv", "section", "entry", "further AS exit", "known OR reached AS known"
        )
        hops = materialize(doubled_hops)
    return hops.where("known").select("conv", "section", "entry")


def _follow_hop(hops: Column, idx: Column) -> Column:
    return F.coalesce(F.get(hops, idx), idx)


def _reach(first_new_idx: Column, budget: int, history: int) -> Column:
    """Return the ``first`` and ``stop`` indices in ``turns`` of the window whose new turns start at ``first_new_idx``.

    The window includes as many whole preceding turns as fit within ``history`` while leaving room for the first
    new turn, then adds subsequent turns as long as they fit the budget.
    """
    turns = F.col("turns")
    available_tokens = budget - F.coalesce("system.tokens", F.lit(0))

    def get_end_offset(turn: Column) -> Column:
        return turn["start"] + turn["tokens"]

    def build_bounds(first_idx: Column) -> Column:
        stop_idx = F.greatest(
            count_below(
                turns, turns[first_idx]["start"] + available_tokens + 1, get_end_offset
            ),
            first_new_idx + 1,
        )
        return F.struct(first_idx.alias("first"), stop_idx.alias("stop"))

    min_start = F.greatest(
        turns[first_new_idx]["start"] - history,
        get_end_offset(turns[first_new_idx]) - available_tokens,
    )
    return let(
        F.least(
            count_below(turns, min_start, lambda turn: turn["start"]), first_new_idx
        ),
        build_bounds,
    )


def _window_spans(budget: int, history: int) -> Column:
    """Build a section's windows starting from its ``entry``, each with its ``turns`` and ``first_new`` position."""
    turns = F.col("turns")

    def append_span(spans: Column, idx: Column) -> Column:
        next_start_idx = F.coalesce(
            F.try_element_at(spans, F.lit(-1))["reach"]["stop"],
            F.col("entry") - turns[0]["position"],
        )
        span = F.struct(
            idx.alias("opener"), _reach(idx, budget, history).alias("reach")
        )
        return F.when(
            (idx == next_start_idx) & turns[idx]["own"], F.array_append(spans, span)
        ).otherwise(spans)

    def build_window(span: Column) -> Column:
        window_turns = F.transform(
            F.sequence(span["reach"]["first"], span["reach"]["stop"] - 1),
            lambda idx: turns[idx],
        )
        return F.struct(
            window_turns.alias("turns"),
            turns[span["opener"]]["position"].alias("first_new"),
        )

    empty_spans = F.array().cast(
        "array<struct<opener: int, reach: struct<first: int, stop: int>>>"
    )
    return F.transform(
        F.aggregate(F.sequence(F.lit(0), F.size(turns) - 1), empty_spans, append_span),
        build_window,
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END))


def _loss_spans(turns: Column, first_new_position: Column) -> Column:
    def build_span(turn: Column, rendered_end: Column) -> Column:
        end = rendered_end - len(END)
        is_target = (turn["role"] == ASSISTANT) & (
            turn["position"] >= first_new_position
        )
        return F.when(
            is_target,
            F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        F.transform(turns, lambda turn: F.length(_render_turn(turn)))
    )
    return F.array_compact(F.zip_with(turns, end_offsets, build_span))
