"""Format conversations for training with any chat template and compute the loss mask.

The template is treated as a black-box function from turns to a string. Successive prefixes of a
conversation are rendered, and the text each one appends is the span of its last turn. If an output
does not start with the previous output, the template rewrites history. To separate a turn's text
from its control tokens, the turn is rendered with two different placeholders. The common prefix
and suffix of the two outputs belong to the template.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm import chat_template
from farehouse.llm.chat_template import ASSISTANT, Turn
from farehouse.llm.columns import null_to_empty
from farehouse.operators.joins import Lookup

Template = Callable[[Sequence[Turn]], str]

_PLACEHOLDERS = ("a", "b")
_EXAMPLE_BATCH_SIZE = 64
_EXAMPLE_SCHEMA = """
    part bigint, piece int, text string, rewrites_history boolean,
    turns array<struct<
        role: string, start: bigint, end: bigint,
        text_start: bigint, text_end: bigint, loss: boolean
    >>
"""


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if first[low:mid] == second[low:mid] else (low, mid - 1)
    return low


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple | None:
    """Return the span of a turn's text in the rendered `output`, or None if it was dropped."""
    before = turns[:index]
    role = turns[index][0]
    after = turns[index + 1 :]
    probes = [
        template([*before, (role, placeholder), *after])
        for placeholder in _PLACEHOLDERS
    ]
    if probes[0] == probes[1]:
        return None
    start = min(_common_prefix_length(probe, output) for probe in probes)
    suffix_len = min(
        _common_prefix_length(probe[start:][::-1], output[start:][::-1])
        for probe in probes
    )
    return start, len(output) - suffix_len


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[tuple], bool]:
    """Return the rendered text, the span of each turn, and whether the template rewrote history.

    Each span is `(start, end, text_start, text_end)`. If the template rewrites history, offsets
    from rendered prefixes do not apply, so texts are located directly in the final output. Each
    turn then extends from the end of the previous text to the end of its own, and a dropped text
    gets an empty span.
    """
    output, spans = "", []
    for index in range(len(turns)):
        prev_output = output
        output = template(turns[: index + 1])
        if not output.startswith(prev_output):
            break
        text_span = _find_text_span(template, turns[: index + 1], index, output)
        spans.append(
            (len(prev_output), len(output), *(text_span or (len(output), len(output))))
        )
    else:
        return output, spans, False

    output, spans, prev_end = template(turns), [], 0
    for index in range(len(turns)):
        start, end = _find_text_span(template, turns, index, output) or (
            prev_end,
            prev_end,
        )
        spans.append((min(prev_end, start), end, start, end))
        prev_end = end
    return output, spans, True


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = (ASSISTANT,),
    max_turns: int = 128,
) -> DataFrame:
    """Build training examples from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, the formatted `text`, `rewrites_history`, and `turns` with the spans
    from `locate_turns` in code points. The loss mask covers the text of the turns marked `loss`.

    A conversation with more than `max_turns` rows is split into independently rendered examples,
    ordered by `part` and `piece`. No turn is dropped and no text is truncated. Parts are ranges of
    turn numbers and are distributed across tasks.

    A null role or text is treated as empty, and null IDs form one conversation. Null turn numbers
    sort last, and ties are broken by role and text. Duplicate rows are all rendered, other columns
    are ignored, and empty input produces empty output.
    """
    conversation_key = F.struct("conv_id").alias("conversation")
    turn = F.col("turn")
    rows = conversations.select(
        conversation_key,
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_range = F.max(turn).cast("double") - F.min(turn) + 1
    long_conversations = (
        rows.groupBy("conversation")
        .agg(
            F.count("*").alias("rows"),
            F.min(turn).alias("first"),
            turn_range.alias("extent"),
        )
        .where(F.col("rows") > max_turns)
    )
    approx_rank = (
        (turn.cast("double") - F.col("first")) * F.col("rows") / F.col("extent")
    )
    part = F.floor(F.coalesce(approx_rank, "rows", F.lit(0)) / max_turns).alias("part")
    rows = Lookup(long_conversations, ["conversation"]).join(rows)
    rows = rows.select(
        F.col("conversation.conv_id").alias("conv_id"), part, "turn", "role", "text"
    )

    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(_EXAMPLE_SCHEMA)])
    to_examples = partial(
        _generate_examples,
        template=template,
        loss_roles=loss_roles,
        max_turns=max_turns,
    )
    return map_rows(
        rows.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", turn.asc_nulls_last(), "role", "text"
        ),
        to_examples,
        schema,
    )


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through `transform` in order, reading and writing Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, _EXAMPLE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _generate_examples(
    rows: Iterator[dict],
    template: Template,
    loss_roles: Collection[str],
    max_turns: int,
) -> Iterator[dict]:
    for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
        turn_iter = map(itemgetter("role", "text"), group)
        chunks = iter(lambda: list(islice(turn_iter, max_turns)), [])
        for chunk_index, turns in enumerate(chunks):
            text, spans, rewrites_history = locate_turns(template, turns)
            turn_spans = [
                (role, *span, role in loss_roles)
                for (role, _), span in zip(turns, spans)
            ]
            yield {
                "conv_id": conv_id,
                "part": part,
                "piece": chunk_index,
                "text": text,
                "rewrites_history": rewrites_history,
                "turns": turn_spans,
            }
