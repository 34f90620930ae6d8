"""Pack conversations into prefix trees for training, so shared leading turns are stored once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Range
partitioning on that order avoids skew from common prefixes, and each task converts its partition
into packs of bounded size. A token in a pack may attend to the earlier tokens of its own turn and
to that turn's ancestor intervals. Together with its position id, this gives it the same context as
in the unpacked conversation.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.bpe import Tokenizer
from creditloom.llm.frames import join_lookup
from creditloom.llm.kernels.arrays import slice_by_size
from creditloom.operators.ordering import running_sums, slice_by_range
from creditloom.runtime import checkpoint

PACK_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start: int, end: int, conversations: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, part: long, last_turn: int>>
"""
_RESTORED_SCHEMA = """
    conv_id long, part long, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 16

# Per-turn overhead on top of the role and text, so empty turns also count toward the part size.
_TURN_BYTES = 16

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``role_start role role_end text turn_end``.

    Loss is computed only on the text of ``trained_role`` turns.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of every marker. Content can therefore never be parsed as a marker, and escaping is reversible.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        suffixes = "".join(marker[1:] for marker in self.markers)
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in self.markers
        ):
            raise ValueError(
                "a marker needs two characters, no backslash, and a first one found inside none"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    def escape(self, content: str) -> str:
        content = content.replace("\\", "\\\\")
        for marker in self.markers:
            content = content.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return content

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's header, body and footer, to tokenize separately for an exact loss mask."""
        return (
            self.role_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end,
        )

    def parse(self, formatted: str) -> list[Turn]:
        pattern = "(.*?)".join(map(re.escape, self.markers))
        turns = re.findall(pattern, formatted, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def pack_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 32_768,
    max_conversations: int = 1024,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Pack ``conv_id, turn, role, text`` rows and return one row per pack (see ``PACK_SCHEMA``).

    The ``turns`` column holds each stored turn's token interval, the number of conversations that
    share it (its loss weight) and its ancestors' intervals. The ``conversations`` column holds the
    index of each conversation's last turn.

    A conversation longer than ``max_tokens`` gets an oversized pack. One larger than ``part_bytes``
    is split at turn boundaries into numbered parts, each an independent sequence, so no task has
    to hold the entire conversation in memory.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    """
    sort_cols = ("path", "conv_id", "part")
    conversations_df = (
        _split_into_parts(turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            F.sum("size").alias("size"),
        )
        .withColumn(
            "path", transform("turns", lambda turn: xxhash64(turn.role, turn.text))
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("conv_id", "part", "turns.role", "turns.text", "size")
    )
    schema = to_arrow_schema(StructType.fromDDL(PACK_SCHEMA))

    def generate_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree(template.trained_role)
        for conv_key, conv_turns, tokens in _tokenize_conversations(
            batches, tokenizer, template
        ):
            is_full = len(tree.conversations) >= max_conversations
            if tree.conversations and (
                is_full or tree.size_with(conv_turns, tokens) > max_tokens
            ):
                yield tree.row()
                tree = _PrefixTree(template.trained_role)
            tree.add(conv_key, conv_turns, tokens)
        if tree.conversations:
            yield tree.row()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_packs(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return conversations_df.mapInArrow(pack_batches, PACK_SCHEMA)


def restore_conversations(
    packs_df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Unpack conversations into rows of ``conv_id, part, formatted, turns, loss_text``.

    Each conversation is rebuilt from the attention intervals of its last token, with tokens sorted
    by position id. ``turns`` is parsed from the decoded text, and ``loss_text`` is the unescaped
    text selected by the loss mask.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESTORED_SCHEMA))

    def restore_pack(pack: pa.StructScalar) -> Iterator[dict]:
        tokens, positions, mask = (
            np.asarray(pack[name].values)
            for name in ("token_ids", "position_ids", "loss_mask")
        )
        turns = pack["turns"].as_py()
        for conversation in pack["conversations"].as_py():
            last_turn = turns[conversation["last_turn"]]
            intervals = [*last_turn["ancestors"], last_turn]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in intervals]
            )
            indices = indices[np.argsort(positions[indices], kind="stable")]
            decoded = tokenizer.decode(
                pa.array([tokens[indices], tokens[indices[mask[indices]]]])
            )
            formatted, loss_text = decoded.cast(pa.string()).to_pylist()
            yield {
                "conv_id": conversation["conv_id"],
                "part": conversation["part"],
                "formatted": formatted,
                "turns": template.parse(formatted),
                "loss_text": template.unescape(loss_text),
            }

    def restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_iter = (pack for batch in batches for pack in batch.to_struct_array())
        rows = (row for pack in pack_iter for row in restore_pack(pack))
        for batch_rows in batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(batch_rows), schema)

    return packs_df.select(*StructType.fromDDL(PACK_SCHEMA).names).mapInArrow(
        restore_batches, _RESTORED_SCHEMA
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``conv_id, part, entry, size`` per turn.

    Running sums are computed only for conversations larger than ``part_bytes``.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    entries_df = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        struct(col("turn").isNull(), "turn", role, text).alias("entry"),
        (octet_length(role).cast("long") + octet_length(text) + _TURN_BYTES).alias(
            "size"
        ),
    )
    totals_df = entries_df.groupBy("conv_id").agg(F.sum("size").alias("total"))
    oversized_df = totals_df.where(col("total") > part_bytes)
    default_part = lit(0).cast("long")
    if oversized_df.isEmpty():
        return entries_df.withColumn("part", default_part)
    entries_df = join_lookup(entries_df, oversized_df, ["conv_id"], "entry")
    # Add a unique tiebreaker so duplicate rows can be assigned to different slices.
    split_df = entries_df.where("total IS NOT NULL").withColumn(
        "row_no", monotonically_increasing_id()
    )
    group_cols = ["conv_id"]
    sort_cols = ["entry", "row_no"]
    sliced_df = slice_by_range(checkpoint(split_df), group_cols, sort_cols)
    split_df = running_sums(sliced_df, group_cols, sort_cols, {"end": col("size")})
    split_df = split_df.selectExpr(
        *entries_df.columns, f"(`end` - size) div {part_bytes} AS part"
    )
    return (
        entries_df.where("total IS NULL")
        .withColumn("part", default_part)
        .unionByName(split_df)
    )


def _tokenize_conversations(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, template: ChatTemplate
) -> Iterator[tuple[tuple[int, int], list[Turn], dict[Turn, tuple[np.ndarray, ...]]]]:
    """Yield each ``(conv_id, part)``, its turns, and a lookup of header, body and footer tokens."""
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _BATCH_BYTES):
            ids, parts, roles, texts, _ = batch[row_slice].to_pydict().values()
            conversations = [list(zip(*columns)) for columns in zip(roles, texts)]
            distinct_turns = dict.fromkeys(
                turn for turns in conversations for turn in turns
            )
            rendered = [
                segment for turn in distinct_turns for segment in template.render(*turn)
            ]
            encoded = tokenizer.encode(rendered)
            segments = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            tokens = dict(zip(distinct_turns, batched(segments, 3)))
            yield from (
                (key, turns, tokens)
                for key, turns in zip(zip(ids, parts), conversations)
            )


@dataclass
class _PrefixTree:
    """Builder for one pack. Input is in depth-first order, so only the latest branch is shareable."""

    trained_role: str
    size: int = 0
    branch: list[tuple[Turn, int]] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[tuple[int, int, int]] = field(default_factory=list)
    columns: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    def _shared(self, conv_turns: list[Turn]) -> int:
        matches = (
            turn == branch_turn
            for turn, (branch_turn, _) in zip(conv_turns, self.branch)
        )
        return sum(takewhile(bool, matches))

    def size_with(self, conv_turns: list[Turn], tokens: dict) -> int:
        new_turns = conv_turns[self._shared(conv_turns) :]
        return self.size + sum(
            len(segment) for turn in new_turns for segment in tokens[turn]
        )

    def add(
        self, conv_key: tuple[int, int], conv_turns: list[Turn], tokens: dict
    ) -> None:
        del self.branch[self._shared(conv_turns) :]
        for turn in conv_turns[len(self.branch) :]:
            self._grow(turn, tokens[turn])
        for _, turn_index in self.branch:
            self.turns[turn_index]["conversations"] += 1
        self.conversations.append((*conv_key, self.branch[-1][1]))

    def _grow(self, turn: Turn, segments: tuple[np.ndarray, ...]) -> None:
        ancestors = []
        if self.branch:
            parent = self.turns[self.branch[-1][1]]
            ancestors, start = list(parent["ancestors"]), parent["start"]
            if ancestors and ancestors[-1][1] == start:
                start = ancestors.pop()[0]
            ancestors.append((start, parent["end"]))
        ids = np.concatenate(segments)
        prefix_len = sum(end - start for start, end in ancestors)
        mask = np.repeat(
            [False, turn[0] == self.trained_role, False], [len(s) for s in segments]
        )
        self.columns.append(
            (ids, np.arange(prefix_len, prefix_len + len(ids), dtype=np.int32), mask)
        )
        self.branch.append((turn, len(self.turns)))
        interval = {"start": self.size, "end": self.size + len(ids)}
        self.turns.append(interval | {"conversations": 0, "ancestors": ancestors})
        self.size += len(ids)

    def row(self) -> dict:
        columns = map(np.concatenate, zip(*self.columns))
        row = dict(zip(("token_ids", "position_ids", "loss_mask"), columns))
        return row | {"turns": self.turns, "conversations": self.conversations}
