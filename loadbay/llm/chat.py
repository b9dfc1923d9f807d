"""Rebuild conversations from a chat event log and render them for training, entirely in the JVM.

Each event has a ``conv_id``, a ``turn``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``.
The event kinds are:

- ``message`` starts a message with its initial text;
- ``delta`` appends a streamed chunk;
- ``edit`` replaces the text;
- ``regenerate`` discards the response and starts a new one, which later deltas append to.

Text is shuffled once, by conversation and turn range, and all later steps reuse that partitioning. Very long
conversations are therefore split across tasks and output in parts, which concatenate in order to the full text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import floor_divide
from loadbay.llm.digests import SEGMENT_BYTES, sha256_of_pieces
from loadbay.session import materialize

# Listed in tie-break order for events with the same sequence number.
EVENT_KINDS = ("message", "regenerate", "edit", "delta")

_MESSAGE, _DELTA = (EVENT_KINDS.index(kind) + 1 for kind in ("message", "delta"))
_MAX_INT64 = 2**63 - 1
_DIGESTS = ("turns_sha256", "loss_sha256")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, the role, ``separator``, the text and ``end``.

    These three markers and the ``reserved`` strings are special tokens. Within a role or text, each is escaped with a
    backslash after its first character, and backslashes are doubled. This prevents turn injection and is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self.start, self.separator, self.end
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError("a control string needs two characters and no backslash")
        suffixes = tuple(
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        )
        if any(
            marker.startswith(suffix) or suffix.startswith(marker)
            for marker in markers
            for suffix in suffixes
        ):
            raise ValueError(
                "markers must not overlap, or the end of a text could complete one"
            )

    def escape(self, text: Column) -> Column:
        special_tokens = (self.start, self.separator, self.end, *self.reserved)
        token_pattern = "|".join(
            f"(?<={re.escape(token[0])}){re.escape(token[1:])}"
            for token in special_tokens
        )
        first_chars = re.escape("".join(sorted({token[0] for token in special_tokens})))
        return F.regexp_replace(
            text, rf"[\\{first_chars}](?=(?<=\\)|{token_pattern})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.start) + 1)
            )
            text = F.split_part(turn, F.lit(self.separator), F.lit(2))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def read_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(span_texts, ""))


def _normalize_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Fill nulls, encode ``kind`` as an integer, drop unknown kinds and assign each event a ``part``."""
    kinds = F.array(*map(F.lit, EVENT_KINDS))
    normalized_df = events.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_INT64)).alias("turn"),
        "seq",
        F.array_position(
            kinds, F.coalesce(F.col("kind").cast("string"), F.lit("message"))
        ).alias("kind"),
        F.col("role").cast("string").alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return normalized_df.where("kind > 0").withColumn(
        "part", floor_divide(F.col("turn"), turns_per_part)
    )


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Each event applies to the latest message in its turn; events before the first ``message`` form a separate message.
    A message takes the first non-null role among its events. Null roles and texts become empty strings, null
    ``conv_id`` values form one conversation, a null ``turn`` or ``seq`` sorts last, a null kind defaults to
    ``message``, and unknown kinds are ignored. Ties on ``seq`` are broken by kind, role and text. Identical events are
    treated as redeliveries and deduplicated, unless ``seq`` is null. Other columns are ignored.
    """
    event_log = _normalize_events(events, turns_per_part)
    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy(
        F.asc_nulls_last("seq"), "kind", "role", "text"
    )
    rank_columns = {
        "step": F.row_number().over(turn_window),
        "first_copy": F.rank().over(turn_window),
    }
    event_log = (
        event_log.repartition("conv_id", "part")
        .withColumns(rank_columns)
        .where("step = first_copy OR seq IS NULL")
    )
    message_index = F.count_if(F.col("kind") == _MESSAGE).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Keep a chunk unless the next non-delta event replaces it, so superseded text is never collected.
    next_non_delta_kind = F.expr(
        f"lead(nullif(kind, {_DELTA}), 1, {_MESSAGE}) IGNORE NULLS"
    ).over(turn_window)
    event_log = event_log.withColumns(
        {"message": message_index, "lasts": next_non_delta_kind == _MESSAGE}
    )
    chunks = F.sort_array(
        F.collect_list(F.when(F.col("lasts"), F.struct("step", "text")))
    )
    messages = event_log.groupBy("conv_id", "part", "turn", "message").agg(
        F.coalesce(
            F.min_by("role", F.when(F.isnotnull("role"), F.col("step"))), F.lit("")
        ).alias("role"),
        F.array_join(chunks["text"], "").alias("text"),
    )
    return messages.drop("message")


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Return one row per conversation and ``part``, with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    See ``replay_events`` for event handling, including edge cases. Turns 0 to ``turns_per_part`` - 1 form part 0,
    and so on; nothing is truncated. All messages in a turn are retained, ordered by role and text. A loss span gives
    the zero-based ``start`` and ``length``, in code points, of the escaped text of a turn in one of the template's
    ``loss_roles``. ``is_whole`` marks single-part conversations with a non-null ID. An empty log produces no rows.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.separator)
    )
    turns = replay_events(events, turns_per_part).select(
        "conv_id",
        "part",
        "turn",
        "role",
        header.alias("header"),
        template.escape(F.col("text")).alias("body"),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    turn_length = F.length("header") + F.length("body") + len(template.end)
    turns = turns.withColumn(
        "end",
        F.sum(turn_length).over(part_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    rendered_turn = F.struct(
        "end", F.concat("header", "body", F.lit(template.end)).alias("text")
    )
    body_start = (F.col("end") - len(template.end) - F.length("body")).cast("int")
    span = F.struct(body_start.alias("start"), F.length("body").alias("length"))
    parts = turns.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(rendered_turn))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.loss_roles), span))
        ).alias("loss_spans"),
    )
    part_ranges = (
        _normalize_events(events, turns_per_part)
        .groupBy("conv_id")
        .agg(F.min("part"), F.max("part"))
    )
    first_parts = part_ranges.toDF("conv_id", "part", "last_part")
    is_single_part = F.coalesce(F.col("part") == F.col("last_part"), F.lit(False))
    return (
        parts.join(first_parts, ["conv_id", "part"], "left")
        .withColumn("is_whole", is_single_part)
        .drop("last_part")
    )


def compute_conversation_digests(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Parse formatted conversations and return one row of digests per ``conv_id``, for auditing against the source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` cover the text in the loss spans. Single-part conversations are hashed without a
    shuffle; longer ones are hashed in segments of at most ``segment_bytes``, so they need not fit in one row.
    ``formatted_df`` is evaluated once, eagerly, and the parsed results are materialized in the shared folder.
    """
    parts = formatted_df.withColumn("turns", template.read_turns(F.col("formatted")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = template.read_loss(F.col("formatted"), F.col("loss_spans"))

    def hash_if_single_part(text_column: str) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text_column, 256)).otherwise(
            F.col(text_column)
        )

    parsed_df = parts.withColumns(
        {"lines": F.array_join(lines, ""), "loss": loss_text}
    ).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_single_part("lines").alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        hash_if_single_part("loss").alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    parsed_df = materialize(parsed_df)
    single_part_df = parsed_df.where("is_whole").drop("part", "is_whole")
    multi_part_df = parsed_df.where("NOT is_whole")
    if multi_part_df.isEmpty():
        return single_part_df
    texts = multi_part_df.unpivot(["conv_id", "part"], list(_DIGESTS), "name", "piece")
    keyed_df = texts.select(
        F.struct("conv_id", "name").alias("key"),
        F.col("part").alias("position"),
        "piece",
    )
    digests = sha256_of_pieces(keyed_df, segment_bytes).select("key.*", "sha256")
    totals = (
        multi_part_df.drop(*_DIGESTS)
        .unionByName(digests, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            *(
                F.max(F.when(F.col("name") == name, F.col("sha256"))).alias(name)
                for name in _DIGESTS
            ),
        )
    )
    return single_part_df.unionByName(totals)
