"""Format multimodal conversations for training using only DataFrame operations.

A message has a `conv_id`, a `turn`, a `role` and a list of `parts`, each of type text, image, audio or
document. A visitor renders each part as text or a placeholder. A formatted conversation looks like this:

    <s><|role|>user<|content|>What is this?<|image|></s><|role|>assistant<|content|>A till.</s>

Spans use zero-based, end-exclusive UTF-8 byte offsets, so they can be read without scanning the preceding text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.storage import stored
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals

# Maximum messages per section. Longer conversations are split into multiple sections.
SECTION_MESSAGES = 256

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a `text`, `image`, `audio` or `document` part struct. Omitted PART_FIELDS are null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"A content part has no {sorted(unknown)}")
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def text_messages(turns: DataFrame) -> DataFrame:
    """Convert rows with a plain `text` column to messages with a single text part."""
    return turns.select(
        "conv_id",
        "turn",
        "role",
        F.array(content_part("text", text=F.col("text"))).alias("parts"),
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit turns. These and the `reserved` strings are escaped in texts and roles."""

    begin: str = "<s>"
    role_open: str = "<|role|>"
    content_open: str = "<|content|>"
    turn_close: str = "</s>"
    reserved: tuple[str, ...] = ("<|", "[INST]", "[/INST]")
    loss_role: str = "assistant"

    def __post_init__(self):
        if any(
            control[0].isalnum() or control[0] in "&#;" for control in self._controls
        ):
            raise ValueError(
                "A control string must start with a sign other than '&', '#' and ';'"
            )

    @property
    def _controls(self) -> list[str]:
        return list(
            filter(
                None,
                [
                    self.begin,
                    self.role_open,
                    self.content_open,
                    self.turn_close,
                    *self.reserved,
                ],
            )
        )

    @property
    def _openers(self) -> list[str]:
        return sorted({control[0] for control in self._controls})

    def escape(self, text: Column) -> Column:
        """Replace "&" and the first character of each control string with character references.

        A partial control string at the end of the text is also escaped, since the next part could complete it.
        """
        text = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
        for opener in self._openers:
            tails = [control[1:] for control in self._controls if control[0] == opener]
            partials = sorted(
                {
                    re.escape(tail[:end]) + r"\z"
                    for tail in tails
                    for end in range(len(tail))
                }
            )
            pattern = f"{re.escape(opener)}(?={'|'.join([*map(re.escape, tails), *partials])})"
            text = F.regexp_replace(text, pattern, f"&#{ord(opener)};")
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        for opener in self._openers:
            text = F.replace(text, F.lit(f"&#{ord(opener)};"), F.lit(opener))
        return F.replace(text, F.lit("&amp;"), F.lit("&"))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into (`role`, `text`) turns. Attachments remain as placeholders."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(raw_turn, self.content_open, 1), self.role_open, -1
            )
            text = F.substring_index(raw_turn, self.content_open, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_close)), ""),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by `spans` in a formatted conversation."""

        def extract_spans(content: Column) -> Column:
            texts = F.transform(
                spans,
                lambda span: F.substring(
                    content, span.start + 1, span.end - span.start
                ),
            )
            return F.array_join(texts.cast("array<string>"), "")

        # Wrap in a single-element array so the conversation is cast to binary once, not once per span.
        return self.unescape(
            F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
        )


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts as conversation segments and counts the tokens each placeholder expands to.

    Each `visit_<type>` method handles one part type; subclasses can add more. A missing or invalid
    size defaults to the minimum: one tile, one second or one page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column, template: ChatTemplate) -> Column:
        """Render a part as a segment. Parts with an unknown or null type are treated as text."""
        segment = self.visit_text(part, template)
        for method in dir(self):
            if method.startswith("visit_") and method != "visit_text":
                matches_type = part["type"] == method.removeprefix("visit_")
                segment = F.when(matches_type, getattr(self, method)(part)).otherwise(
                    segment
                )
        return segment

    def visit_text(self, part: Column, template: ChatTemplate) -> Column:
        return _make_piece("text", template.escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _whole(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return placeholder(
            "audio", part, _whole(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return placeholder(
            "document", part, _whole(part["pages"]) * self.tokens_per_page
        )


def placeholder(part_type: str, part: Column, tokens: Column) -> Column:
    """Build a `<|part_type|>` placeholder segment with the part's `uri` and its expanded token count."""
    return _make_piece(part_type, F.lit(f"<|{part_type}|>"), part["uri"], tokens)


def _make_piece(
    segment_type: str,
    text: Column,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    uri = F.lit(uri).cast("string")
    tokens = F.lit(tokens).cast("long")
    return F.struct(
        text.alias("text"),
        F.lit(segment_type).alias("type"),
        uri.alias("uri"),
        tokens.alias("tokens"),
    )


def _whole(amount: Column) -> Column:
    return F.when((amount > 0) & (amount < 2**31), F.ceil(amount)).otherwise(1)


def _message_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("pieces")]


def _with_sections(messages: DataFrame, size: int) -> DataFrame:
    """Add a `section` index that increments every `size` messages, or null if the conversation fits in one section.

    Messages of all long conversations are ranked together over range partitions, so no task holds a whole conversation.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed = messages.withColumns(
        {"conversation": F.struct("conv_id"), "section": F.lit(None).cast("long")}
    )
    long_conversations = stored(
        keyed.groupBy("conversation").count().filter(F.col("count") > size)
    )
    if long_conversations.isEmpty():
        return keyed
    end_ranks, _ = running_totals(
        long_conversations, ["conversation"], {"end": F.col("count")}
    )
    start_ranks = end_ranks.select(
        "conversation", (F.col("end") - F.col("count") + 1).alias("first")
    )

    # Duplicate rows are interchangeable. Using the input partition id as a tiebreaker lets them span ranges.
    long_messages = lookup(keyed, start_ranks, "conversation", "inner").withColumn(
        "origin", F.spark_partition_id()
    )
    ranked, _ = running_totals(
        long_messages, ["conversation", *_message_order(), "origin"], {"rank": F.lit(1)}
    )
    sections = ranked.withColumn(
        "section", F.expr(f"(rank - first) DIV {size}")
    ).select(keyed.columns)
    return lookup(keyed, long_conversations, "conversation", "left_anti").unionByName(
        sections
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartVisitor(),
    section_messages: int = SECTION_MESSAGES,
) -> DataFrame:
    """Apply the chat template to each conversation.

    Returns (`conv_id`, `section`, `formatted`, `loss_spans`, `attachments`, `attachment_tokens`).

    Messages are ordered by turn (nulls last), then by role and content; duplicate rows are kept. A null
    role, text or `parts` is treated as empty, and all rows with a null `conv_id` form one conversation.
    `loss_spans` covers the text of the template's loss role. `attachments` lists the placeholders in order,
    each with its message index, type, uri, token count and start offset.

    A conversation with at most `section_messages` messages yields one row with a null `section`, and its text
    is shuffled once. Longer ones are first sorted and split into sections of that size, regardless of turn
    numbering. Each section is processed as a separate conversation, and `section` is its zero-based index.
    """
    if section_messages < 1:
        raise ValueError(f"section_messages must be at least 1, not {section_messages}")
    header = F.concat(
        F.lit(template.role_open),
        template.escape(F.col("role")),
        F.lit(template.content_open),
    )
    body = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part, template)), F.array()
    )
    markers = [
        F.array(_make_piece("mark", marker))
        for marker in (header, F.lit(template.turn_close))
    ]
    flattened = messages.select(
        "conv_id",
        "turn",
        "role",
        F.concat(markers[0], body, markers[1]).alias("pieces"),
    )
    section_window = Window.partitionBy("conv_id", "section")
    message_index = F.row_number().over(section_window.orderBy(*_message_order())) - 1
    byte_length = F.octet_length("text")
    cumulative_window = section_window.orderBy("message", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    segments = (
        _with_sections(flattened, section_messages)
        .withColumn("message", message_index)
        .select(
            "conv_id",
            "section",
            "role",
            "message",
            F.posexplode("pieces").alias("place", "piece"),
        )
        .select("conv_id", "section", "role", "message", "place", "piece.*")
        .withColumn(
            "end",
            F.sum(byte_length).over(cumulative_window) + len(template.begin.encode()),
        )
        .withColumn("start", F.col("end") - byte_length)
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(condition & (byte_length > 0), F.struct("start", *fields))
            )
        )

    is_loss_text = (F.col("role") == template.loss_role) & (F.col("type") == "text")
    return segments.groupBy("conv_id", "section").agg(
        F.concat(
            F.lit(template.begin),
            F.array_join(collect_sorted(F.lit(True), "text")["text"], ""),
        ).alias("formatted"),
        collect_sorted(is_loss_text, "end").alias("loss_spans"),
        collect_sorted(F.isnotnull("tokens"), "message", "type", "uri", "tokens").alias(
            "attachments"
        ),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and digests of their turns and loss text.

    Compare these with the source messages' values to verify that formatting is lossless. Sections are parsed
    before any shuffle. SHA-256 digests can't be merged, so the sections' plain text is then collected into one
    row, which is limited to 2 GB. For larger conversations, assign each section its own `conv_id` first.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = conversations.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).select(
        "conv_id",
        "section",
        F.array_join(lines, "").alias("lines"),
        template.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )

    def concat_sections(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("section", column)))[column], ""
        ).alias(column)

    size_columns = "formatted_chars", "n_attachments", "attachment_tokens"
    totals = [F.sum(name).alias(name) for name in ("n_turns", *size_columns)]
    unsplit = parsed.filter(F.isnull("section")).drop("section")
    sections = parsed.filter(F.isnotnull("section"))
    return unsplit.unionByName(
        sections.groupBy("conv_id").agg(
            concat_sections("lines"), concat_sections("learned"), *totals
        )
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        *size_columns,
    )
