"""The passes of the distributed suffix sort, implemented as Arrow table transformations.

Documents are partitioned into shards and anchors into buckets. A message is a row containing all
records from one ``sender`` to one shard or bucket (``to``), packed as bytes.

1. Shards announce their anchors, and buckets respond with those that occur in multiple shards. All
   other windows are resolved after this first radix digit, so their bytes are never shuffled.
2. Shards deduplicate and send their unresolved (open) runs. Buckets sort them by the remaining
   digits and respond with the windows that also occur in an earlier document.
3. Shards remove those windows from their texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.arrays import run_start_mask, lengths_to_offsets, lookup_sorted
from corate.llm.blocks import TextBlock, releasing_memory
from corate.llm.suffixes import MAX_WINDOWS_PER_RUN, WindowRuns, locate_runs

MESSAGE_SCHEMA = "to int, sender int, is_verdict boolean, records binary"
_NO_ID_SENTINEL = np.iinfo(np.int64).max

# Only an anchor's low 32 bits (its tag) are sent; the high bits select its bucket. Collisions are
# harmless: anchors with the same tag and bucket are just sorted together.
_ANNOUNCEMENT_DTYPE = np.dtype([("tag", "<u4"), ("log_runs", "u1")])
_RESPONSE_DTYPE = np.dtype([("tag", "<u4"), ("status", "u1")])
_VERDICT_DTYPE = np.dtype([("number", "<u4"), ("mask", "<u4")])
_UNIQUE, _SHARED, _CROWDED = range(3)


def _encode_messages(
    sender: int, recipients: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Pack records into one message per recipient."""
    order = np.argsort(
        recipients.astype(np.min_scalar_type(recipients.max(initial=0))), kind="stable"
    )
    records = np.empty(len(recipients), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    group_starts = np.flatnonzero(run_start_mask(recipients[order]))
    packed = TextBlock(
        records.view(np.uint8),
        np.append(group_starts, len(recipients)) * dtype.itemsize,
    )
    return pa.table(
        {
            "to": recipients[order[group_starts]].astype(np.int32),
            "sender": np.full(len(group_starts), sender, np.int32),
            "is_verdict": np.full(len(group_starts), dtype == _VERDICT_DTYPE),
            "records": packed.to_arrow().cast("binary"),
        }
    )


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the records of the given dtype and return them with the sender of each."""
    matching = messages.filter(
        pc.equal(messages["is_verdict"], dtype == _VERDICT_DTYPE)
    )
    packed = TextBlock.of(matching["records"])
    senders = np.repeat(matching["sender"].to_numpy(), packed.lengths // dtype.itemsize)
    return packed.data.view(dtype), senders


def _trim_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink byte spans to whole UTF-8 characters, dropping spans that become empty."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts[starts < ends], ends[starts < ends]


class _Shard:
    """A shard's documents and unresolved runs, indexed deterministically so all passes agree."""

    def __init__(self, sort: SuffixSort, docs: pa.Table, messages: pa.Table) -> None:
        self.docs = docs.take(
            pc.sort_indices(docs, [("id", "ascending"), ("text", "ascending")])
        )
        self.texts = TextBlock.of(self.docs["text"])
        self._starts, window_counts, anchors = locate_runs(self.texts, sort.depth)
        ids = self.docs["id"].fill_null(_NO_ID_SENTINEL).to_numpy()
        cells = WindowRuns.cells_of(
            self.texts.data, self._starts, window_counts, sort.depth
        )
        self._runs = WindowRuns(cells, anchors, ids[self._text_at(self._starts)])
        self._distinct, self._kind = self._runs.distinct()

        responses, buckets = _decode_messages(messages, _RESPONSE_DTYPE)
        response_addresses = buckets.astype(np.uint64) << 32 | responses["tag"]
        order = np.argsort(response_addresses)
        local_addresses = sort.addresses(self._distinct.anchors)
        status = lookup_sorted(
            response_addresses[order],
            responses["status"][order],
            local_addresses,
            _UNIQUE,
        )
        is_unresolved = (status != _UNIQUE) | self._distinct.have_company()
        self._pieces, self._parent, self._shift = self._distinct.select(
            is_unresolved, status == _CROWDED
        )
        self.open_runs, self._piece_kind = self._pieces.distinct()

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def repeated_spans(self, verdicts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal spans and return their start and end offsets."""
        masks = np.zeros(len(self.open_runs.owners), np.int64)
        masks[verdicts["number"]] = verdicts["mask"]
        piece_masks = self._pieces.inherit(self.open_runs, self._piece_kind, masks)
        masks = np.zeros(len(self._distinct.owners), np.int64)
        np.add.at(masks, self._parent, piece_masks << self._shift)
        masks = self._runs.inherit(self._distinct, self._kind, masks)

        flagged_runs = np.flatnonzero(masks)
        bits = np.unpackbits(
            masks[flagged_runs].astype("<u4").view(np.uint8), bitorder="little"
        )
        run_indices, window_offsets = np.divmod(
            np.flatnonzero(bits), MAX_WINDOWS_PER_RUN
        )
        window_starts = self._starts[flagged_runs][run_indices] + window_offsets
        depth = self._runs.depth
        is_span_start = run_start_mask(
            self._text_at(self._starts[flagged_runs])[run_indices]
        )
        is_span_start[1:] |= np.diff(window_starts) > depth
        return (
            window_starts[is_span_start],
            window_starts[np.roll(is_span_start, -1)] + depth,
        )


@dataclass(frozen=True)
class SuffixSort:
    """The five steps of the distributed suffix sort, defined in execution order.

    Attributes:
        crowd: Skew threshold. If an anchor has more runs than this, its windows are distributed
            across all buckets by their own hashes, so that a common passage with many
            continuations does not overload one bucket.
    """

    depth: int
    buckets: int
    crowd: int
    whole_characters: bool

    @property
    def _run_layout(self) -> np.dtype:
        cells_field = ("cells", "u1", self.depth + MAX_WINDOWS_PER_RUN)
        return np.dtype(
            [("tag", "<u4"), ("number", "<u4"), cells_field, ("owner", ">i8")]
        )

    def addresses(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's bucket into the high 32 bits and its tag into the low 32 bits."""
        return (anchors >> 32) % self.buckets << 32 | anchors & 0xFFFFFFFF

    def announce_anchors(self, shard: int, docs: pa.Table) -> pa.Table:
        """Send this shard's anchors to their buckets, with approximate run counts."""
        *_, anchors = locate_runs(TextBlock.of(docs["text"]), self.depth)
        addresses, run_counts = np.unique(self.addresses(anchors), return_counts=True)
        return _encode_messages(
            shard,
            addresses >> 32,
            _ANNOUNCEMENT_DTYPE,
            addresses,
            np.ceil(np.log2(run_counts)),
        )

    def answer_anchors(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Report to each shard which of its anchors occur in another shard or are skewed."""
        records, shards = _decode_messages(messages, _ANNOUNCEMENT_DTYPE)
        indices = np.arange(len(records), dtype=np.uint64)
        sorted_keys = np.sort(records["tag"].astype(np.uint64) << 32 | indices)
        tags = sorted_keys >> 32
        order = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
        group_ids = run_start_mask(tags).cumsum()
        run_counts = np.bincount(
            group_ids, np.exp2(records["log_runs"][order], dtype=float)
        )
        status = np.select(
            [run_counts > self.crowd, np.bincount(group_ids) > 1], [_CROWDED, _SHARED]
        )[group_ids]
        should_send = status != _UNIQUE
        return _encode_messages(
            bucket,
            shards[order[should_send]],
            _RESPONSE_DTYPE,
            tags[should_send],
            status[should_send],
        )

    def send_open_runs(
        self, shard: int, docs: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Send each run with a non-unique anchor to that anchor's bucket."""
        runs = _Shard(self, docs, messages).open_runs
        addresses = self.addresses(runs.anchors)
        run_indices = np.arange(len(runs.owners))
        fields = addresses, run_indices, runs.cells, runs.owners
        return _encode_messages(shard, addresses >> 32, self._run_layout, *fields)

    def judge_runs(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Sort a bucket and report to each shard which windows occur in an earlier document."""
        records, shards = _decode_messages(messages, self._run_layout)
        runs = WindowRuns(
            records["cells"], records["tag"].copy(), records["owner"].astype(np.int64)
        )
        masks = runs.repeated_windows()
        should_send = masks != 0
        return _encode_messages(
            bucket,
            shards[should_send],
            _VERDICT_DTYPE,
            records["number"][should_send],
            masks[should_send],
        )

    @releasing_memory
    def cut_texts(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Return each document's passthrough columns, ``kept`` bytes and ``removed`` spans."""
        shard = _Shard(self, docs, messages)
        texts = shard.texts
        starts, ends = shard.repeated_spans(
            _decode_messages(messages, _VERDICT_DTYPE)[0]
        )
        if self.whole_characters:
            starts, ends = _trim_to_utf8_boundaries(texts.data, starts, ends)

        span_offsets = np.searchsorted(starts, texts.offsets)
        text_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        kept_texts = TextBlock(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        return pa.table(
            {
                "others": shard.docs["others"],
                "kept": kept_texts.to_arrow().cast("binary"),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "had_text": shard.docs["text"].is_valid(),
            }
        )
