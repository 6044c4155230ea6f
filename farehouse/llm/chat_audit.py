"""Round-trip validation of the texts and loss masks in formatted conversations."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farehouse.llm.chat import map_rows
from farehouse.llm.chat_template import parse, unescape

_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean
"""


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation for examples that use the default template.

    `turns_sha256` covers the role and text of every parsed turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. Hashing is
    sequential, so a single task processes each conversation, one batch of examples at a time.
    """
    schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    sorted_df = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_rows(sorted_df, _compute_digests, schema)


def _compute_digests(examples: Iterator[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(examples, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewrites_history = False
        for example in group:
            formatted = example["text"]
            for role, text in parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for turn in filter(itemgetter("loss"), example["turns"]):
                text = unescape(formatted[turn["text_start"] : turn["text_end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted)
            rewrites_history |= example["rewrites_history"]
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
            "rewrites_history": rewrites_history,
        }
