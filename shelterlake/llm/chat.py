"""Formatting conversations as training windows of a token budget, with built-in functions only.

A turn is written ``<s>role<sep>text</s>``. Where a role or text holds a control string, a
backslash is put after its first character, and one more if it has some there already. So the
escape is reversible and changes no other text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.llm.rows import null_to_empty
from shelterlake.operators.joins import with_group_aggregates

TURN_START = "<s>"
ROLE_END = "<sep>"
TURN_END = "</s>"
SYSTEM, ASSISTANT = "system", "assistant"
# The template's markers, and the instruction markers that many tokenizers also reserve.
_CONTROL_TOKEN_SUFFIX_PATTERN = r"(?:/?s>|sep>|/?INST\])"
_MARKERS_PER_TURN = 3
_SECTION_KEY = ("conv_id", "section")


def escape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"([<\[])(\\*+{_CONTROL_TOKEN_SUFFIX_PATTERN})", r"$1\\$2"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"([<\[])\\(\\*+{_CONTROL_TOKEN_SUFFIX_PATTERN})", "$1$2"
    )


def estimate_tokens(text: Column) -> Column:
    """One token for every four bytes begun, the usual rule of thumb for byte-level vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def format_windows(
    turns: DataFrame,
    budget: int,
    *,
    history_turns: int = 2,
    section_turns: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Cut rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window takes as many new turns as fit ``budget``. Before them it repeats the conversation's
    opening system turn and, as far as they fit, the last ``history_turns`` turns. Every turn is
    new in exactly one window, and an assistant's text is a target only there. Returns:

    - ``conv_id``, ``section``, ``window``: the windows' order
    - ``n_sections``: how many sections the conversation has
    - ``text``, ``n_tokens``, and ``repeated_turns``, the number of turns that are not new
    - ``loss_spans``: the targets, as ``start`` (from 0) and ``length`` in code points
    - ``oversized``: one new turn and the system turn exceed the budget. Nothing is ever cut.

    Every ``section_turns`` turn numbers a new window begins, so a conversation of any length is
    spread over many tasks. Null roles and texts are empty, a null turn counts as -1, and rows
    with a null id are one conversation. Rows of one turn number all stay, ordered by role and
    text. Other columns are ignored.
    """
    if budget < 1 or section_turns < 1 or not 0 <= history_turns <= section_turns:
        raise ValueError(
            "budget and section_turns must be positive, and history fit a section"
        )
    sections = _group_into_sections(
        _render_turns(turns, count_tokens), history_turns, section_turns
    )
    windows = sections.select(
        "conv_id",
        "section",
        "n_sections",
        "system",
        F.posexplode(_select_window_spans(budget, history_turns)).alias(
            "window", "span"
        ),
    )

    # The system turn is new in the first window of its own section, and repeated in all others.
    system_is_new = F.expr("window = 0 AND section = system.section")
    parts = F.concat(F.array_compact(F.array("system.part")), F.col("span.parts"))
    repeated = F.col("span.repeated") + F.when(
        F.isnull("system") | system_is_new, 0
    ).otherwise(1)
    windows = windows.withColumns({"parts": parts, "repeated_turns": repeated})
    tokens = F.aggregate(
        "parts.tokens", F.lit(0).cast("long"), lambda total, each: total + each
    )
    return windows.select(
        "conv_id",
        "section",
        "window",
        "n_sections",
        F.array_join("parts.rendered", "").alias("text"),
        tokens.alias("n_tokens"),
        "repeated_turns",
        _compute_loss_spans().alias("loss_spans"),
    ).withColumn("oversized", F.col("n_tokens") > budget)


def parse_new_turns(windows: DataFrame) -> DataFrame:
    """Read windows back: add their new ``turns`` (role, text) and their ``targets``, unescaped."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(turn, ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def target(span: Column) -> Column:
        return unescape(F.substr("text", span["start"] + 1, span["length"]))

    written = F.split("text", TURN_END)
    new = F.filter(
        written, lambda turn, n: (n >= F.col("repeated_turns")) & (turn != "")
    )
    return windows.withColumns(
        {"turns": F.transform(new, parse), "targets": F.transform("loss_spans", target)}
    )


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each turn as a ``part``, whose ``head`` characters come before its text."""
    escaped = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        escape(null_to_empty("role")).alias("role"),
        escape(null_to_empty("text")).alias("text"),
    )
    role, text = F.col("role"), F.col("text")
    head = F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))
    part = F.struct(
        role,
        F.concat(head, text, F.lit(TURN_END)).alias("rendered"),
        F.length(head).alias("head"),
        (count_tokens(role) + count_tokens(text) + _MARKERS_PER_TURN)
        .cast("long")
        .alias("tokens"),
    )
    return escaped.select("conv_id", "turn", part.alias("part"))


def _group_into_sections(
    turns: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Per section: the ``system`` turn, and the other ``turns`` with the prefix sums ``upto``.

    The first ``carried`` of them are history from the section before.
    """
    turns = turns.withColumn("section", F.floor(F.col("turn") / section_turns))
    # Ties are ordered by the text without its end marker, so that a prefix comes first.
    text = F.expr(f"left(part.rendered, length(part.rendered) - {len(TURN_END)})")
    is_system = F.col("part.role") == SYSTEM
    candidate = F.when(
        is_system, F.struct(text.alias("text"), "turn", "section", "part")
    )
    opening = F.struct("turn", "part.role", candidate.alias("system")).alias("first")
    firsts = (
        turns.select(*_SECTION_KEY, opening)
        .groupBy(*_SECTION_KEY)
        .agg(F.min("first").alias("first"))
    )
    system = F.min("first")["system"].dropFields("text").alias("system")
    shared = with_group_aggregates(
        firsts, ["conv_id"], system, F.count("*").alias("n_sections")
    )
    shared = shared.drop("first").filter("system IS NOT NULL OR n_sections > 1")

    # What sections share joins each as a row of its own, so the texts are shuffled only once.
    is_history = F.pmod("turn", F.lit(section_turns)) >= section_turns - history_turns
    copies = turns.withColumn(
        "carried", F.explode(F.sequence(F.lit(0), is_history.cast("int")))
    )
    order = Window.partitionBy(*_SECTION_KEY).orderBy("turn", "part.role", text)
    upto = F.sum("part.tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    turn = F.when(F.isnull("n_sections"), F.struct("upto", "turn", "carried", "part"))
    sections = (
        copies.withColumn("section", F.col("section") + F.col("carried"))
        .unionByName(shared, allowMissingColumns=True)
        .repartition(*_SECTION_KEY)
        .withColumn("upto", upto)
        .groupBy(*_SECTION_KEY)
        .agg(
            F.sort_array(F.collect_list(turn)).alias("all"),
            F.max("system").alias("system"),
            F.coalesce(F.max("n_sections"), F.lit(1)).alias("n_sections"),
        )
        .filter("exists(all, t -> t.carried = 0)")
    )
    others = "IF(all[0].turn = system.turn, slice(all, 2, size(all)), all)"
    return sections.selectExpr(
        *_SECTION_KEY, "n_sections", "system", f"{others} AS turns"
    ).withColumn("carried", F.expr("size(filter(turns, t -> t.carried = 1))"))


def _select_window_spans(budget: int, history_turns: int) -> Column:
    """Each window's ``parts``, and how many of them are ``repeated``, from the prefix sums."""
    room = f"{budget} - coalesce(system.part.tokens, 0)"

    def fits(first: str) -> str:
        return f"turns[i].upto - turns[{first}].upto + turns[{first}].part.tokens <= {room}"

    history = f"sequence(greatest(i - {history_turns}, 0), i)"
    opened = f"named_struct('since', filter({history}, h -> h = i OR {fits('h')})[0], 'new', i)"
    fits_last = fits("element_at(ws, -1).since")
    span = """named_struct(
        'parts', slice(turns.part, w.since + 1, nvl(get(ws, n + 1).new, size(turns)) - w.since),
        'repeated', w.new - w.since)"""
    return F.expr(f"""
        aggregate(
            sequence(carried, greatest(size(turns) - 1, carried)),
            CAST(array() AS array<struct<since: int, new: int>>),
            (ws, i) -> IF(size(ws) > 0 AND {fits_last}, ws, array_append(ws, {opened})),
            ws -> transform(ws, (w, n) -> {span}))""")


def _compute_loss_spans() -> Column:
    span = f"""named_struct(
        'start', seen.chars + p.head, 'length', length(p.rendered) - p.head - {len(TURN_END)})"""
    return F.expr(f"""
        aggregate(
            parts,
            named_struct(
                'turns', 0, 'chars', 0,
                'spans', CAST(array() AS array<struct<start: int, length: int>>)),
            (seen, p) -> named_struct(
                'turns', seen.turns + 1, 'chars', seen.chars + length(p.rendered),
                'spans', IF(
                    seen.turns >= repeated_turns AND p.role = '{ASSISTANT}',
                    array_append(seen.spans, {span}), seen.spans)),
            seen -> seen.spans)""")
