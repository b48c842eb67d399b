from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import near_duplicates
from corate.llm.blocks import TextBlock
from corate.llm.darts import dart_minhash_signatures
from corate.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from corate.llm.resemblance import NearDuplicateMatcher
from corate.llm.words import WeightedSets
from corate.operators import skew
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import assert_rows, get_executed_plan


def shingles(text):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def is_near_duplicate(left, right):
    return bool(left) and 5 * (left & right).total() >= 4 * (left | right).total()


def brute_force_clusters(rows):
    shingle_counts = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_near_duplicate(shingle_counts[a], shingle_counts[b]) or (
            rows[a][1] or ""
        ) == (rows[b][1] or ""):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [
        [rows[n][0] for n in members if rows[n][0] is not None] for members in clusters
    ]
    return [
        (row[0], min(ids, default=None), len(c))
        for row, ids, c in zip(rows, member_ids, clusters)
    ]


def make_near_duplicate_docs():
    """Build copies above and below the threshold, a chain of edits, and texts with shared boilerplate."""
    texts = [
        replace_random_words(generate_text(n % 3, 120), n % 5, n) for n in range(60)
    ]
    for step in range(12):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 100), 1, 100 + step
            )
        )
    texts += [
        f"{generate_text('banner', 60)} {generate_text(n, 2 + n, 'bb')}"
        for n in range(25)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("first", "second"),
    [([1, 1, 1, 1], [1, 1, 1, 0]), ([900, 5, 2.5, 1], [300, 40, 0.5, 7])],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    weights = np.array([first, second], float)
    elements = np.nonzero(weights)[1].astype(np.uint64)
    sets = WeightedSets((weights > 0).sum(axis=1), elements, weights[weights > 0])
    signatures = dart_minhash_signatures(sets, 4096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert (
        dart_minhash_signatures(sets.take(np.array([1])), 4096) == signatures[1]
    ).all()


def test_exact_similarity_threshold_is_inclusive():
    words = generate_text(0, 30).split()
    left_texts = [" ".join(words[:n]) for n in (12, 11, 3, 3, 0)]
    right_texts = [" ".join(words[:n]).upper() for n in (14, 14, 3, 4, 0)]
    blocks = (TextBlock.of(pa.array(texts)) for texts in (left_texts, right_texts))
    assert NearDuplicateMatcher().are_alike(*blocks).tolist() == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_clusters_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 3000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    rows = make_near_duplicate_docs() + EDGE_CASE_DOCS + [(None, generate_text(0, 120))]
    docs_df = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "2 AS class_id", "3 AS id"
    )
    assert_rows(near_duplicate_classes(docs_df), brute_force_clusters(rows))


def test_keeps_one_row_per_cluster(table):
    large_cluster = [
        (n, replace_random_words(generate_text("hot", 150), n % 2, n))
        for n in range(400)
    ]
    docs_df = table(DOCS_SCHEMA, large_cluster + EDGE_CASE_DOCS).selectExpr(
        "*", "7 AS row"
    )
    dropped_rows = [(902, ""), (None, None)]
    expected = [
        large_cluster[0],
        *(row for row in dict.fromkeys(EDGE_CASE_DOCS) if row not in dropped_rows),
    ]
    assert_rows(drop_near_duplicates(docs_df), [(*row, 7) for row in expected])


def test_shuffles_texts_once_with_broadcast_disabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    path = str(tmp_path / "docs")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unique_rows = [
        (1, generate_text(1, 30)),
        (3, generate_text(3, 30)),
        (None, generate_text(4, 30)),
    ]
    session.createDataFrame(
        [*unique_rows, (2, unique_rows[0][1]), *unique_rows[::2]], DOCS_SCHEMA
    ).write.parquet(path)
    deduplicated_df = drop_near_duplicates(session.read.parquet(path))
    assert (
        get_executed_plan(deduplicated_df).count(
            "ReadSchema: struct<doc_id:bigint,text:string>"
        )
        == 1
    )
    assert_rows(deduplicated_df, unique_rows)
