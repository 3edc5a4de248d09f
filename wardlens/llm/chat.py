"""Convert conversations into token ids with a loss mask over the assistant's text.

A turn is ``<turn>`` role ``<say>`` text ``</turn>``. Roles and texts are encoded separately and
the three markers are inserted as special token ids, so no token spans a boundary and no text can
inject a marker. Control strings in a text are also escaped, for consumers of the decoded form.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
)
from tokenizers.decoders import ByteLevel

from wardlens.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    size_bounds,
)
from wardlens.llm.frames import flatten_struct
from wardlens.llm.tokenizing import Encoder, load_tokenizer, shared_encoder

TURN_MARKERS = ("<turn>", "<say>", "</turn>")

_IDS_PER_BATCH = 1 << 19
# A byte-level vocabulary maps bytes with no visible character to code points from U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]


class ChatTemplate:
    """Turn marker ids and escaping rules for a lossless tokenizer, such as a byte-level one."""

    def __init__(self, tokenizer: str):
        self._tokenizer = load_tokenizer(tokenizer)
        self._tokenizer.add_special_tokens(list(TURN_MARKERS))
        self.mark_ids = [self._tokenizer.token_to_id(marker) for marker in TURN_MARKERS]
        self.controls = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def spellings(self) -> pa.Array:
        """Return a lookup table from token id to bytes. Requires a byte-level tokenizer."""
        if not isinstance(self._tokenizer.decoder, ByteLevel):
            raise ValueError("Only the ids of a byte-level tokenizer can be read back")
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        unicode_to_byte = dict(enumerate(_INVISIBLE_BYTES, start=0x100))
        token_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        for token, token_id in vocab.items():
            if token_id not in added_tokens:
                token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        return pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
            pa.large_binary(),
        )


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    loss_role: str = "assistant",
    loss_on_end_mark: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Tokenize conversation turns into rows of ``input_ids`` and ``loss_mask``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Each output row also has
    ``conv_id``, ``n_turns`` and ``part``, which sorts in conversation order. Most conversations
    fit in one part, as flagged by ``is_whole``. Each further ``turns_per_part`` turn numbers form
    another part, handled by another task, and no part exceeds that many turns even if turn
    numbers repeat. The texts are shuffled once.

    Every input row is a turn, including duplicates. A null role or text is treated as empty, null
    turn numbers sort last, and ties are broken by role and then text. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and long texts are not truncated.
    """
    template = ChatTemplate(tokenizer)
    encoder = shared_encoder(turns.sparkSession, tokenizer)
    marker_ids = template.mark_ids
    normalized_df = turns.select(
        "conv_id",
        "turn",
        *(expr(f"coalesce(string({name}), '') AS {name}") for name in ("role", "text")),
        floor(col("turn") / turns_per_part).alias("block"),
    )
    # A struct join key is null-safe: it matches even if the id or the turn number is null.
    block_key = struct("conv_id", "block").alias("stretch")
    turn_counts_df = normalized_df.groupBy("conv_id").agg(
        F.min("block").alias("block"), count("*").alias("total")
    )
    turn_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    keyed_df = normalized_df.select(block_key, "turn", "role", "text")
    ranked_df = keyed_df.withColumn("place", row_number().over(turn_window) - 1)
    turn_struct = struct(
        "place",
        *(
            template.escape(col(name)).cast("binary").alias(name)
            for name in ("role", "text")
        ),
        (col("role") == loss_role).alias("learned"),
    )
    overflow = floor(col("place") / turns_per_part).alias("overflow")
    parts_df = (
        ranked_df.groupBy("stretch", overflow)
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .join(
            turn_counts_df.select(block_key, "total").hint("shuffle_hash"),
            "stretch",
            "left",
        )
    )

    def encode_turns(conversations: pa.Array) -> pa.Array:
        return _encode_batch(conversations, encoder.get(), marker_ids, loss_on_end_mark)

    encode_udf = arrow_udf(
        encode_turns, "input_ids array<int>, loss_mask array<boolean>"
    )
    block = coalesce("stretch.block", lit(2**63 - 1)).alias("block")
    return flatten_struct(parts_df, encode_udf("turns")).select(
        "stretch.conv_id",
        struct(block, "overflow").alias("part"),
        F.size("turns").eqNullSafe(col("total")).alias("is_whole"),
        F.size("turns").cast("long").alias("n_turns"),
        "input_ids",
        "loss_mask",
    )


def decode_conversations(formatted_df: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``turns``, ``loss_text`` and ``rendered``, decoded from the ids and loss mask alone."""
    template = ChatTemplate(tokenizer)
    marker_ids = template.mark_ids
    token_bytes_bc = formatted_df.sparkSession.sparkContext.broadcast(
        template.spellings()
    )

    def decode_turns(input_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        chunks = size_bounds(input_ids.value_lengths().to_numpy(), _IDS_PER_BATCH)
        return pa.concat_arrays(
            [
                _decode_batch(
                    input_ids[a:b], loss_mask[a:b], token_bytes_bc.value, marker_ids
                )
                for a, b in chunks
            ]
        )

    return_type = "turns array<struct<role string, text string>>, loss_text string, rendered string"
    return flatten_struct(
        formatted_df, arrow_udf(decode_turns, return_type)("input_ids", "loss_mask")
    )


def _encode_batch(
    conversations: pa.Array,
    encoder: Encoder,
    marker_ids: list[int],
    loss_on_end_mark: bool,
) -> pa.Array:
    """Encode all turns in a batch at once, using prefix sums of their sizes as token positions."""
    turns = conversations.flatten()
    segments = [encoder.encode(turns.field(name)) for name in ("role", "text")]
    role_sizes, text_sizes = (np.diff(offsets) for _, offsets in segments)
    turn_offsets = sizes_to_offsets(role_sizes + text_sizes + len(TURN_MARKERS))
    marker_positions = [
        turn_offsets[:-1],
        turn_offsets[:-1] + 1 + role_sizes,
        turn_offsets[1:] - 1,
    ]

    ids = np.zeros(turn_offsets[-1], np.int32)
    for positions, marker_id in zip(marker_positions, marker_ids, strict=True):
        ids[positions] = marker_id
    for (segment_ids, _), (open_pos, close_pos) in zip(
        segments, pairwise(marker_positions), strict=True
    ):
        ids[_range_mask(open_pos + 1, close_pos, len(ids))] = segment_ids
    has_loss = turns.field("learned").to_numpy(zero_copy_only=False)
    loss_mask = _range_mask(
        marker_positions[1][has_loss] + 1,
        marker_positions[2][has_loss] + loss_on_end_mark,
        len(ids),
    )

    offsets = turn_offsets[sizes_to_offsets(conversations.value_lengths().to_numpy())]
    fields = [pa.ListArray.from_arrays(offsets, values) for values in (ids, loss_mask)]
    return pa.StructArray.from_arrays(fields, ["input_ids", "loss_mask"])


def _decode_batch(
    input_ids: pa.Array,
    loss_mask: pa.Array,
    token_bytes: pa.Array,
    marker_ids: list[int],
) -> pa.Array:
    """Decode all rows in a batch at once, splitting on turn markers and applying the loss mask."""
    ids = input_ids.flatten().to_numpy()
    row_offsets = sizes_to_offsets(input_ids.value_lengths().to_numpy())

    def detokenize(token_ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        data, offsets = flatten_bytes(token_bytes.take(token_ids))
        return binary_array(data, offsets[bounds]).cast(pa.string())

    def extract_text(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
        escaped = detokenize(ids[mask], sizes_to_offsets(mask)[bounds])
        return pc.replace_substring_regex(escaped, r"(?s)\\(.)", r"\1")

    is_marker = np.isin(ids, marker_ids)
    marker_positions = np.flatnonzero(is_marker)
    segments = extract_text(~is_marker, np.append(marker_positions, len(ids)))
    turn_fields = [segments[start :: len(TURN_MARKERS)] for start in (0, 1)]
    turns = pa.ListArray.from_arrays(
        marker_positions.searchsorted(row_offsets) // len(TURN_MARKERS),
        pa.StructArray.from_arrays(turn_fields, ["role", "text"]),
    )
    loss_text = extract_text(
        loss_mask.flatten().to_numpy(zero_copy_only=False), row_offsets
    )
    fields = [turns, loss_text, detokenize(ids, row_offsets)]
    return pa.StructArray.from_arrays(fields, ["turns", "loss_text", "rendered"])


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask over disjoint ranges from the cumulative sum of a difference array."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0
