import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm import repeats
from corate.llm.repeats import find_repeats, remove_repeats
from corate.llm.suffix_exchange import SuffixSort
from corate.llm.suffixes import refine_suffix_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows, get_executed_plan


def brute_force_cuts(rows, window):
    """Return the document ID, remaining bytes and removed spans for each row."""
    docs = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window, result = {}, []
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    for doc_id, rank, data in docs:
        spans = []
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                extends_previous = spans and spans[-1]["end"] >= start
                span_start = spans.pop()["start"] if extends_previous else start
                spans.append({"start": span_start, "end": start + window})
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        result.append(
            (
                doc_id,
                b"".join(data[a:b] for a, b in zip(offsets[::2], offsets[1::2])),
                spans,
            )
        )
    return result


def make_shard_table(rows):
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    return pa.table(
        {"others": ids, "id": ids, "text": pa.array([t for _, t in rows], pa.string())}
    )


def messages_for_shard(messages, destination):
    combined = pa.concat_tables(messages)
    return combined.filter(pc.equal(combined["to"], destination))


def run_passes(sorter, shards):
    """Run the suffix sort passes without Spark and return the output rows and the shuffled runs."""
    buckets = range(sorter.buckets)
    anchors = [sorter.announce_anchors(n, docs) for n, docs in enumerate(shards)]
    responses = [
        sorter.answer_anchors(n, messages_for_shard(anchors, n)) for n in buckets
    ]
    runs = [
        sorter.send_open_runs(n, docs, messages_for_shard(responses, n))
        for n, docs in enumerate(shards)
    ]
    matches = [sorter.judge_runs(n, messages_for_shard(runs, n)) for n in buckets]
    outputs = [
        sorter.cut_texts(docs, messages_for_shard(responses + matches, n))
        for n, docs in enumerate(shards)
    ]
    return [
        tuple(row.values())[:3] for output in outputs for row in output.to_pylist()
    ], runs


def test_radix_sort_returns_duplicate_windows_in_sorted_groups():
    data = np.frombuffer(b"abracadabra abracadabro", np.uint8)
    starts = np.arange(18)
    members, groups = refine_suffix_groups(data, starts, np.zeros(18, np.int64), 6)
    assert members.tolist() == [0, 12, 3, 15, 1, 13, 4, 16, 2, 14]
    assert np.diff(groups).astype(bool).tolist() == [False, True] * 4 + [False]


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-2, 6), st.text("aab", max_size=90)),
        min_size=3,
    ),
    st.sampled_from([1, 2, 7, 12, 17, 70, 100]),
    st.sampled_from([0, 3, 10**6]),
)
def test_suffix_sort_passes_match_brute_force(rows, window, skew_threshold):
    rows += [(7, rows[0][1] + "a" * 120), (8, "a" * 150 + rows[1][1])]
    partitions = [rows[n::3] for n in range(3)]
    actual, _ = run_passes(
        SuffixSort(window, 3, skew_threshold, False),
        [make_shard_table(p) for p in partitions],
    )
    assert sorted(actual, key=repr) == sorted(brute_force_cuts(rows, window), key=repr)


@pytest.mark.parametrize("window", [50, 100, 400])
def test_no_runs_are_shuffled_for_unique_text(window):
    rows = [(n, random.Random(n).randbytes(1000).hex()) for n in range(20)]
    _, runs = run_passes(SuffixSort(window, 4, 100, False), [make_shard_table(rows)])
    assert not any(map(len, runs))


def test_common_prefix_with_distinct_suffixes_does_not_skew_buckets():
    rows = [
        (n, f"{generate_text('banner', 15)} {generate_text(n, 12, 'bb')}")
        for n in range(2000)
    ]
    shards = [make_shard_table(rows[n::2]) for n in range(2)]
    _, runs = run_passes(SuffixSort(50, 32, 100, False), shards)
    bucket_sizes = [messages_for_shard(runs, n)["records"].nbytes for n in range(32)]
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_find_repeats_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(repeats, "CROWDED_RUNS", 20)
    texts = [
        replace_random_words(generate_text(n % 4, 90, "bb"), n % 3, n)
        for n in range(90)
    ]
    texts += [
        f"{generate_text(n, 9)} {generate_text('banner', 14)}" for n in range(40)
    ] + [generate_text("no id", 35)]
    random.Random(0).shuffle(texts)
    rows = (
        list(enumerate(texts))
        + EDGE_CASE_DOCS
        + [(909, generate_text("long", 9000, "cc"))]
    )
    docs_df = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS kept", "2 AS shard", "3 AS `a.b`"
    )
    result = find_repeats(docs_df)
    assert result.columns == ["doc_id", "kept", "shard", "a.b", "removed"]
    assert_rows(result.select("doc_id", "kept", "removed"), brute_force_cuts(rows, 50))


def test_remove_repeats_preserves_valid_utf8_and_shuffles_texts_once(table):
    rows = [(1, "äxyzä"), (2, "Ĥxyzö"), (3, None), (4, "äxyzä"), (5, "")]
    deduplicated_df = remove_repeats(table(DOCS_SCHEMA, rows), window=4)
    assert get_executed_plan(deduplicated_df).count("ReusedExchange") >= 2
    assert dict(deduplicated_df.collect()) == {
        1: "äxyzä",
        2: "Ĥö",
        3: None,
        4: "",
        5: "",
    }
