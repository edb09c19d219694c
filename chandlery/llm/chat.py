"""Chat formatting for logs that store a new snapshot each time a conversation grows.

Each turn gets a rolling hash of the preceding turns. A conversation whose full hash matches a
prefix hash of another is an earlier snapshot and is removed with an anti-join. This step uses only
hashes: the text is shuffled once, to assemble the remaining conversations.

``conv_id`` can be heavily skewed, for example when a client never rotates it. Conversations are
therefore hashed and rendered in parts with a bounded turn count, so a task holds at most one part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from chandlery.llm.corpus import eager_shuffle_cleanup
from chandlery.operators.joins import join_lookup
from chandlery.operators.ordering import add_row_numbers
from chandlery.storage.scratch import materialize, release_materialized

UNKNOWN_ROLE = "unknown"
MAX_TURNS_PER_PART = 10_000

# A prefix hash is stored as two integers of 15 hex digits each.
_HASH_COLUMNS = ["high", "low"]
_HASH_DIGITS = 15
_PREFIX_KEY = [*_HASH_COLUMNS, "n_turns"]
_PART_KEY = ["conv_id", "part"]
_TURN_COLUMNS = ["turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Return ``find_maximal_conversations`` rows with ``part``, ``messages`` and rendered ``text``.

    A conversation of up to ``part_turns`` turns produces one row, part 0. Longer ones continue in
    parts 1, 2 and so on; concatenating their texts in order gives the full conversation. Message
    text is never truncated or escaped, even if it contains the template's delimiters.
    """
    turns = _assign_parts(turns, part_turns)
    part_ids = sequence(lit(0), expr(f"(n_turns - 1) DIV {part_turns}"))
    maximal_parts = _find_maximal(turns, part_turns).withColumn(
        "part", explode(part_ids)
    )
    grouped = turns.join(maximal_parts, _PART_KEY).groupBy(*maximal_parts.columns)
    keyed_messages = transform(
        collect_set(struct(*_TURN_COLUMNS)),
        lambda turn: struct(_place(turn), turn.dropFields("turn").alias("message")),
    )
    conversations = grouped.agg(sort_array(keyed_messages)["message"].alias("messages"))

    def render(message: Column) -> Column:
        header = concat(
            lit(template.before_role), message.role, lit(template.before_text)
        )
        return concat(header, message.text, lit(template.after_text))

    return conversations.withColumn(
        "text", array_join(transform("messages", render), "")
    )


def find_maximal_conversations(
    turns: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other extends.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turn numbers are used only for ordering, with nulls last and ties broken by content digest.
    Duplicate rows count once. A null role becomes ``unknown``, null text becomes empty, and rows
    with a null ``conv_id`` are dropped. Identical conversations are deduplicated to the lowest id
    and counted in ``n_copies``. Empty input returns no rows. ``part_turns`` does not affect the
    result.
    """
    return _find_maximal(_assign_parts(turns, part_turns), part_turns)


def _find_maximal(turns: DataFrame, part_turns: int) -> DataFrame:
    with eager_shuffle_cleanup(turns.sparkSession):
        turn_hashes = materialize(_hash_turns(turns, part_turns), "turn-hashes")
        xor_aggs = [bit_xor(name).alias(name) for name in _HASH_COLUMNS]
        part_hashes = turn_hashes.groupBy(*_PART_KEY).agg(
            *xor_aggs, count("*").alias("n_turns")
        )
        conv_hashes = part_hashes.groupBy("conv_id").agg(
            *xor_aggs, F.sum("n_turns").alias("n_turns")
        )
        # Deduplicate both sides first so that a very common prefix does not skew the join.
        deduped = conv_hashes.groupBy(*_PREFIX_KEY)
        deduped = deduped.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        maximal = join_lookup(
            deduped,
            _compute_prefix_hashes(turn_hashes, part_hashes).distinct(),
            _PREFIX_KEY,
            "anti",
        )
        maximal = materialize(
            maximal.select("conv_id", "n_turns", "n_copies"), "conversations"
        )
    release_materialized(turn_hashes)
    return maximal


def _hash_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Hash each distinct turn's content with ``n_turns``, the number of preceding turns.

    Turn hashes are combined with XOR, so parts can be aggregated in any order.
    """
    sort_keys = turns.select(*_PART_KEY, _place(struct(*_TURN_COLUMNS)).alias("place"))
    index_in_part = (
        row_number().over(Window.partitionBy(*_PART_KEY).orderBy("place")) - 1
    )
    sort_keys = sort_keys.repartition(*_PART_KEY).distinct()
    numbered = sort_keys.withColumn("n_turns", col("part") * part_turns + index_in_part)
    digest = sha2(concat_ws(":", "n_turns", F.hex("place.digest")), 256)
    hash_columns = {
        name: conv(substring(digest, i * _HASH_DIGITS + 1, _HASH_DIGITS), 16, 10).cast(
            "long"
        )
        for i, name in enumerate(_HASH_COLUMNS)
    }
    return numbered.withColumns(hash_columns).drop("place")


def _compute_prefix_hashes(turn_hashes: DataFrame, part_hashes: DataFrame) -> DataFrame:
    """Compute each turn's prefix hash from earlier parts and earlier turns in the same part."""

    def xor_preceding(name: str, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(bit_xor(name).over(preceding), lit(0)).alias(name)

    part_window = Window.partitionBy("conv_id").orderBy("part")
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("n_turns")
    part_prefix = struct(
        *(xor_preceding(name, part_window) for name in _HASH_COLUMNS)
    ).alias("carried")
    rolling_hash = {
        name: xor_preceding(name, turn_window).bitwiseXOR(col("carried")[name])
        for name in _HASH_COLUMNS
    }
    prefixes = turn_hashes.join(
        part_hashes.select(*_PART_KEY, part_prefix), _PART_KEY
    ).withColumns(rolling_hash)
    return prefixes.select(*_PREFIX_KEY)


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a ``part`` to each valid turn. Only multi-part conversations are sorted."""
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    single_part = turns.withColumn("part", lit(0).cast("long"))
    skewed_ids = turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    skewed_ids = materialize(skewed_ids.select("conv_id"), "long-conversations")
    if skewed_ids.isEmpty():
        return single_part
    skewed_turns = join_lookup(turns, skewed_ids, ["conv_id"], "semi").distinct()
    numbered = add_row_numbers(
        skewed_turns, ["conv_id", _place(struct(*_TURN_COLUMNS))], "number"
    )
    conv_offsets = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    part = expr(f"(number - first) DIV {part_turns}").alias("part")
    multi_part = join_lookup(numbered, conv_offsets, ["conv_id"]).select(
        *turns.columns, part
    )
    return join_lookup(single_part, skewed_ids, ["conv_id"], "anti").unionByName(
        multi_part
    )


def _place(turn: Column) -> Column:
    """Build the key used to sort and deduplicate turns within a conversation."""
    digest = unhex(sha2(concat_ws(":", length(turn.role), turn.role, turn.text), 256))
    return struct(isnull(turn.turn), turn.turn, digest.alias("digest"))
