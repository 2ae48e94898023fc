"""Format conversations as token ids with a loss mask.

Each text is encoded separately, and the control ids that delimit turns are inserted in between.
They lie outside the tokenizer's vocabulary, so no text can produce one, and no token spans a turn
boundary. Control strings within texts are also escaped, which keeps the formatted text unambiguous.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit

from shorecount.errors import SetupError
from shorecount.llm.batches import to_list_array, sizes_to_offsets
from shorecount.llm.columns import null_to_empty
from shorecount.llm.tokenizing import BroadcastTokenizer

Turn = tuple[str, str]

SECTION_TURNS = 1024

_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, n_turns bigint, formatted string, "
    "token_ids array<int>, loss_mask array<boolean>"
)
_CHARACTERS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings and loss mask settings of a chat format.

    ``roles`` gives the opening and closing string of each known role. Any other role is written
    out between the first two strings of ``other``, and the third closes its turn. The loss covers
    the texts of ``learned_role``, and with ``learn_closing`` also the id that ends each of them.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self) -> None:
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            prefix_matches = sum(other.startswith(control) for other in self.controls)
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
                or prefix_matches > 1
            ):
                raise ValueError(
                    f"the control string {control!r} could overlap another or itself"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings, in the order of their reserved ids."""
        return [control for pair in self.roles.values() for control in pair] + list(
            self.other
        )


class ChatCodec:
    """Converts turns to and from token ids using a chat template and a lossless tokenizer."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        template: ChatTemplate = ChatTemplate(),
    ):
        self.template = template
        self._shared = BroadcastTokenizer(spark, tokenizer_file, literal_specials=True)
        self.first_reserved_id = self._shared.tokenizer.get_vocab_size()
        self._controls, self._by_word = template.controls, self._shared.is_byte_level()
        # Match a control string's first character, however many backslashes already follow it.
        control_start = "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls
        )
        self._seam = re.compile(f"({control_start})")
        self._escaped_seam = re.compile(rf"({control_start})\\")

        probe = " Two  Lines,\r\n\té 字 "
        if self.render(self._shared.encode([probe])[0]) != probe:
            raise SetupError(
                f"{tokenizer_file} does not give back the texts that it encodes"
            )

    def escape(self, text: str) -> str:
        """Escape control strings with a backslash; already escaped ones get one more."""
        return self._seam.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._escaped_seam.sub(r"\1", text)

    def encode(self, turns: Sequence[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted text, token ids and loss mask for ``(role, text)`` turns."""
        formatted, ids, mask, _ = self.encode_all([turns])
        return formatted[0], ids, mask

    def encode_all(
        self, chats: Iterable[Sequence[Turn]]
    ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Encode a batch of chats into formatted texts, flat ids, a flat mask and chat offsets."""
        chat_segments = [
            [s for turn in turns for s in self._segments(*turn)] for turns in chats
        ]
        segments = list(chain.from_iterable(chat_segments))
        is_control, in_loss = np.array([flags for _, *flags in segments], bool).T
        encode = (
            self._shared.encode_by_spaced_word if self._by_word else self._shared.encode
        )
        content_ids, content_offsets = encode(
            [s for s, control, _ in segments if not control]
        )

        lengths = np.ones(len(segments), np.int64)
        lengths[~is_control] = np.diff(content_offsets)
        offsets = sizes_to_offsets(lengths)
        ids = np.full(offsets[-1], -1, np.int32)
        ids[offsets[:-1][is_control]] = [
            self._id_of(s) for s, control, _ in segments if control
        ]
        ids[ids < 0] = content_ids

        # The mask is the prefix sum of +1 where a loss segment starts and -1 where it ends.
        deltas = np.zeros(offsets[-1] + 1, np.int64)
        np.add.at(deltas, offsets[:-1][in_loss], 1)
        np.add.at(deltas, offsets[1:][in_loss], -1)
        mask = np.cumsum(deltas[:-1]) > 0

        formatted = ["".join(string for string, _, _ in chat) for chat in chat_segments]
        return (
            formatted,
            ids,
            mask,
            offsets[sizes_to_offsets(np.fromiter(map(len, chat_segments), np.int64))],
        )

    def decode(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids produced by ``encode`` back into turns."""
        role_by_opening = {
            opening: role for role, (opening, _) in self.template.roles.items()
        }
        turns, custom_role = [], ""
        for control, content in self._split(ids):
            if control in role_by_opening:
                turns.append((role_by_opening[control], self.unescape(content)))
            elif control == self.template.other[0]:
                custom_role = self.unescape(content)
            elif control == self.template.other[1]:
                turns.append((custom_role, self.unescape(content)))
        return turns

    def render(self, ids: np.ndarray) -> str:
        """Render token ids as formatted text, with control strings for the reserved ids."""
        return "".join(control + content for control, content in self._split(ids))

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text of all tokens where the loss mask is true."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            self.unescape(self.render(ids[start:stop])) for start, stop in spans
        )

    def _id_of(self, control: str) -> int:
        return self.first_reserved_id + self._controls.index(control)

    def _segments(self, role: str, text: str) -> Iterator[tuple[str, bool, bool]]:
        """Yield ``(string, is_control, in_loss)`` for each segment of a turn."""
        in_loss = role == self.template.learned_role
        if role in self.template.roles:
            opening, closing = self.template.roles[role]
        else:
            role_prefix, opening, closing = self.template.other
            yield role_prefix, True, False
            yield self.escape(role), False, False
        yield opening, True, False
        yield self.escape(text), False, in_loss
        yield closing, True, in_loss and self.template.learn_closing

    def _split(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Split ids into ``(control, following text)`` pairs, led by ``("", leading text)``."""
        positions = np.flatnonzero(ids >= self.first_reserved_id)
        controls = [
            "",
            *(self._controls[i] for i in ids[positions] - self.first_reserved_id),
        ]
        content_runs = [
            ids[a + 1 : b].tolist()
            for a, b in zip([-1, *positions], [*positions, len(ids)])
        ]
        decode = self._shared.tokenizer.decode
        return zip(
            controls, (decode(run, skip_special_tokens=False) for run in content_runs)
        )


def format_chats(
    turns: DataFrame,
    codec: ChatCodec,
    section_turns: int = SECTION_TURNS,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Build ``formatted``, ``token_ids`` and ``loss_mask`` from ``(conv_id, turn, role, text)``.

    A typical conversation produces one row. To bound row and task sizes, every ``section_turns``
    turn numbers form a ``section``, and a new ``part`` of it begins after ``part_chars``
    characters. Concatenating the rows in that order gives the whole conversation. The parts of a
    section are consecutive in one partition, so only the conversations returned by
    ``find_multi_section_chats`` need regrouping.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and a null ``conv_id`` as an
    ordinary id. Other columns are ignored, and empty input produces empty output.
    """
    sectioned = _assign_sections(
        turns, section_turns, *(null_to_empty(c).alias(c) for c in ("role", "text"))
    )
    ordered = sectioned.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_chars = [], 0
        turn_overhead = sum(map(len, codec.template.other))
        for part in _iter_parts(batches, part_chars):
            parts.append(part)
            n_chars += sum(
                turn_overhead + len(role) + len(text) for role, text in part[-1]
            )
            if n_chars >= _CHARACTERS_PER_BATCH:
                yield _to_record_batch(parts, codec)
                parts, n_chars = [], 0
        if parts:
            yield _to_record_batch(parts, codec)

    return ordered.select("conv_id", "section", "role", "text").mapInArrow(
        encode_batches, _SCHEMA
    )


def find_multi_section_chats(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return each ``conv_id`` that ``format_chats`` splits into multiple sections."""
    chats = _assign_sections(turns, section_turns).groupBy("conv_id")
    flagged = chats.agg(expr("min(section) < max(section) AS scattered"))
    return flagged.filter("scattered").select("conv_id")


def decode_chats(formatted: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each row of ``format_chats`` output into its ``turns`` and ``learned_text``."""
    passthrough_cols = ["conv_id", "section", "part", "formatted_chars"]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch["token_ids"]]
            masks = [
                row.values.to_numpy(zero_copy_only=False) for row in batch["loss_mask"]
            ]
            yield (
                batch.select(passthrough_cols)
                .append_column("turns", pa.array(map(codec.decode, ids), turn_type))
                .append_column(
                    "learned_text", pa.array(map(codec.learned_text, ids, masks))
                )
            )

    with_length = formatted.withColumn(
        "formatted_chars", length("formatted").cast("long")
    )
    return with_length.select(*passthrough_cols, "token_ids", "loss_mask").mapInArrow(
        decode_batches,
        ", ".join(f"{name} bigint" for name in passthrough_cols)
        + ", turns array<struct<role: string, text: string>>, learned_text string",
    )


def _assign_sections(
    turns: DataFrame, section_turns: int, *passthrough_cols: Column
) -> DataFrame:
    """Assign each turn a ``section``, treating a null turn number as the highest possible."""
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn")
    numbered = turns.select(col("conv_id").cast("long"), turn_number, *passthrough_cols)
    return numbered.withColumn("section", expr(f"turn DIV {section_turns}"))


def _iter_parts(
    batches: Iterable[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[int | None, int, int, list[Turn]]]:
    """Group sorted turn rows into ``(conv_id, section, part, turns)`` tuples."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (conv_id, section), section_rows in groupby(rows, key=lambda row: row[:2]):
        part, turns, n_chars = 0, [], 0
        for _, _, role, text in section_rows:
            if n_chars >= part_chars:
                yield conv_id, section, part, turns
                part, turns, n_chars = part + 1, [], 0
            turns.append((role, text))
            n_chars += len(role) + len(text) + 1
        yield conv_id, section, part, turns


def _to_record_batch(parts: Sequence[tuple], codec: ChatCodec) -> pa.RecordBatch:
    *key_columns, chats = zip(*parts)
    formatted, ids, mask, offsets = codec.encode_all(chats)
    columns = [
        pa.array(values, pa.int64()) for values in (*key_columns, map(len, chats))
    ]
    columns += [
        pa.array(formatted),
        to_list_array(ids, offsets),
        to_list_array(mask, offsets),
    ]
    return pa.record_batch(
        columns, names=[entry.split()[0] for entry in _SCHEMA.split(", ")]
    )
