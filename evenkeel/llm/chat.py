"""Formats conversations as training text with round-trip validation. Uses only native Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.grouping import evaluate_once

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening role separator text closing newline)*``.

    Within a role or text, a backslash escapes the next character and is dropped when parsing. A marker is escaped by
    inserting a backslash after its first character, so it no longer appears verbatim and cannot become a control token.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        if any(
            len(marker) < 2 or _ESCAPE in marker
            for marker in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "a marker needs two or more characters, none of them a backslash"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return F.concat(self.header(role), text, F.lit(self.closing + "\n"))

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of (role, text) structs. Malformed input produces a null turn."""

        def parse_turn(chunk: Column) -> Column:
            body = F.substr(chunk, F.lit(len(self.opening) + 1))
            is_well_formed = (
                chunk.startswith(self.opening)
                & body.contains(self.separator)
                & ~body.contains(self.opening)
                & ~body.contains(self.closing)
            )
            fields = F.split(body, _escape_regex(self.separator), 2)
            return F.when(
                is_well_formed,
                evaluate_once(
                    fields,
                    lambda parts: _turn_struct(unescape(parts[0]), unescape(parts[1])),
                ),
            )

        def parse_turns(chunks: Column) -> Column:
            turns = F.transform(F.slice(chunks, 1, F.size(chunks) - 1), parse_turn)
            return F.when(F.element_at(chunks, -1) == "", turns).otherwise(
                F.concat(turns, F.array(F.lit(None)))
            )

        return evaluate_once(
            F.split(rendered, _escape_regex(self.closing + "\n")), parse_turns
        )

    def escapings(self, role: Column, text: Column) -> list[tuple[Column, Column]]:
        """Return (role, text) at increasing escape levels: none, backslashes, markers, and every character."""

        def escape_backslashes(value: Column) -> Column:
            return F.replace(value, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))

        def escape_markers(value: Column, *markers: str) -> Column:
            pattern = "|".join(
                f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
                for marker in markers
            )
            return F.regexp_replace(escape_backslashes(value), pattern, r"$0\\")

        def escape_all(value: Column) -> Column:
            return F.concat(F.regexp_replace(value, "(?s).", r"\\$0"), F.lit(_ESCAPE))

        return [
            (role, text),
            (escape_backslashes(role), escape_backslashes(text)),
            (
                escape_markers(role, self.opening, self.closing, self.separator),
                escape_markers(text, self.opening, self.closing),
            ),
            (escape_all(role), escape_all(text)),
        ]


def unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)\\(.?)", "$1")


def escape_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Escape each turn at the lowest level that round-trips through the template. Requires no shuffle.

    Returns ``conv_id``, ``turn``, ``role`` and ``text`` (nulls as empty strings), and the struct ``escaped`` with the
    escaped ``role`` and ``text`` and the escape ``level`` applied (0 for none).
    """
    role, text = F.col("role"), F.col("text")
    escaped = F.raise_error(
        F.lit(
            "the template's markers overlap each other, so its output cannot be parsed"
        )
    )
    for level, candidate in reversed(list(enumerate(template.escapings(role, text)))):
        round_trips = template.parse(template.render(*candidate)) == F.array(
            _turn_struct(role, text)
        )
        escaped = F.when(
            round_trips, _turn_struct(*candidate).withField("level", F.lit(level))
        ).otherwise(escaped)
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return turns_df.select("conv_id", "turn", *filled_cols).withColumn(
        "escaped", escaped
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training text per ``conv_id`` from ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept, a null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Each formatted text is parsed
    again, and the job fails if the result differs from the source turns.

    Each text is a single value, so it must fit in one task's memory. Set ``turns_per_part`` to split a conversation at
    each multiple of that turn number and distribute the parts across tasks. Each part is a row with a ``from_turn``
    column, which is null for unnumbered turns. Concatenating the parts in that order gives the full conversation.

    Returns ``conv_id``, ``formatted``, ``n_escaped_turns`` and ``loss_spans``: the offsets of the ``trained_role``
    texts, as ``start`` and ``end`` in code points and ``byte_start`` and ``byte_end`` in UTF-8 bytes, ends exclusive.
    """
    escaped_df = escape_turns(turns_df, template)
    keys = ["conv_id"]
    if turns_per_part is not None:
        if turns_per_part < 1:
            raise ValueError("a part needs at least one turn")
        escaped_df = escaped_df.withColumn(
            "from_turn", F.col("turn") - F.pmod("turn", F.lit(turns_per_part))
        )
        keys.append("from_turn")
    turn_window = Window.partitionBy(*keys).orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role = F.col("escaped.role")
    text = F.col("escaped.text")
    rendered = template.render(role, text)

    def build_span_cols(length_fn, prefix: str) -> list[Column]:
        start = (
            F.sum(length_fn(rendered)).over(running_window)
            - length_fn(rendered)
            + length_fn(template.header(role))
        )
        return [
            start.alias(f"{prefix}start"),
            (start + length_fn(text)).alias(f"{prefix}end"),
        ]

    text_span = F.struct(
        *build_span_cols(F.length, ""), *build_span_cols(F.octet_length, "byte_")
    )
    rendered_df = escaped_df.select(
        *keys,
        "escaped.level",
        F.row_number().over(turn_window).alias("place"),
        rendered.alias("rendered"),
        _turn_struct(F.col("role"), F.col("text")).alias("source"),
        F.when(F.col("role") == trained_role, text_span).alias("loss"),
    )
    conversations_df = rendered_df.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("place", "rendered", "source", "loss"))
        ).alias("turns"),
        F.count_if(F.col("level") > 0).alias("n_escaped_turns"),
    )

    def validate_round_trip(formatted: Column) -> Column:
        error_msg = F.format_string(
            "conversation %s does not parse back into its turns", "conv_id"
        )
        return F.when(
            template.parse(formatted) == F.col("turns.source"), formatted
        ).otherwise(F.raise_error(error_msg))

    return conversations_df.select(
        *keys,
        evaluate_once(F.array_join("turns.rendered", ""), validate_round_trip).alias(
            "formatted"
        ),
        "n_escaped_turns",
        F.array_compact("turns.loss").alias("loss_spans"),
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_spans(encoded: Column) -> Column:
        def extract_text(span: Column) -> Column:
            start = span["byte_start"].cast("int")
            end = span["byte_end"].cast("int")
            return unescape(F.substring(encoded, start + 1, end - start).cast("string"))

        return F.transform(loss_spans, extract_text)

    return evaluate_once(formatted.cast("binary"), extract_spans)


def audit_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their turns and loss-span text."""
    parsed_df = conversations_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": F.array_join(
                loss_texts(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped_turns",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_regex(literal: str) -> str:
    """Return a regex that matches ``literal`` exactly. The input must not contain a backslash."""
    return rf"\Q{literal}\E"
