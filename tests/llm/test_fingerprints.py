import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from corate.llm.blocks import TextBlock
from corate.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    containment,
    fingerprint,
    fingerprint_to_hex,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text


def reference_chunk_lengths(data, chunker):
    """Compute chunk lengths with a byte-wise rolling hash that resets at each chunk boundary."""
    lengths = []
    gear_hash = 0
    size = 0
    base_threshold = 65536 / chunker.normal_bytes
    for byte in data:
        gear_hash = (2 * gear_hash + int(GEAR_TABLE[byte])) % 65536
        size = size + 1
        factor = (
            chunker.normalization
            if size > chunker.normal_bytes
            else 1 / chunker.normalization
        )
        if (
            size == chunker.max_bytes
            or size >= chunker.min_bytes
            and gear_hash < int(base_threshold * factor)
        ):
            lengths.append(size)
            gear_hash = size = 0
    return lengths + [size] * (size > 0)


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(20, 32, 40, 4.0)])
def test_chunk_lengths_match_reference_rolling_hash(chunker):
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + ["a" * 1000]
    actual = chunker.chunks(TextBlock.of(pa.array(texts))).to_pylist()
    for text, chunks in zip(texts, actual, strict=True):
        assert [chunk & 0xFFFF for chunk in chunks] == reference_chunk_lengths(
            text.encode(), chunker
        )


def test_containment_is_shift_resistant_and_length_weighted(table):
    text = generate_text(1, 1500)
    other_text = generate_text(2, 1500)
    cases = [
        (text, f"a new beginning {text}", 0.97, 1.0),
        (text, f"{other_text} {text} {other_text}", 0.95, 1.0),
        (text + other_text, text, 0.45, 0.55),
        (text, other_text, 0.0, 0.01),
        (text, text, 1.0, 1.0),
        (None, "", 1.0, 1.0),
        ("", text, 0.0, 0.0),
        (text, None, 0.0, 0.0),
    ]
    pairs_df = table("a string, b string, low double, high double", cases)
    score = containment(fingerprint(col("a")), fingerprint(col("b")))
    assert all(
        row[0]
        for row in pairs_df.select(score.between(col("low"), col("high"))).collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS + EDGE_CASE_DOCS[::-1], []])
def test_fingerprint_depends_only_on_text(table, rows):
    fingerprints_df = table(DOCS_SCHEMA, rows).select(
        "text", fingerprint_to_hex(fingerprint(col("text")))
    )
    pairs = {(text or "", digest) for text, digest in fingerprints_df.collect()}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_rejects_invalid_chunk_size_bounds():
    with pytest.raises(ValueError):
        Chunker(min_bytes=8)
