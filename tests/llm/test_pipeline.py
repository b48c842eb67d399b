import numpy as np
import pytest

from corate.llm.packing import TOKEN_ID_DTYPE
from corate.llm.queries import PACKING_VOCABULARY
from corate.llm.tables import SCHEMAS
from corpus_pipeline import STAGES, deduplicate_passages, run
from tests.llm.corpus import DOCS_SCHEMA, generate_text, replace_random_words

QUESTION = generate_text("question", 20)
BANNER = generate_text("banner", 60, "bb")


@pytest.fixture
def folder(table, tmp_path):
    table(SCHEMAS["benchmark"], [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, table, folder, tokenizers):
    clean_texts = {
        1: generate_text(1, 200),
        2: f"{generate_text(2, 100)}({BANNER}",
        None: generate_text(3, 50),
    }
    texts = clean_texts | {
        0: generate_text(0, 50, "cc"),
        4: "12 345 !",
        5: None,
        6: replace_random_words(clean_texts[1], 2, 0),
        7: f"{generate_text(7, 100)}[{BANNER}",
        8: f"{generate_text(8, 50)} {QUESTION}",
    }
    rows = [
        (i, text, "aa" if i else None, None, len(text or ""))
        for i, text in texts.items()
    ]
    table(SCHEMAS["documents"], rows + rows[:1]).write.parquet(
        f"{folder}/documents.parquet"
    )

    reference_tokenizer = tokenizers(PACKING_VOCABULARY)[1]
    pieces = run(spark, folder).collect()
    decoded = {
        piece.doc_id: reference_tokenizer.decode(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE)[:-1].tolist()
        )
        for piece in pieces
    }
    assert len(pieces) == 4 and decoded == clean_texts | {
        7: f"{generate_text(7, 100)}["
    }


def test_removes_repeated_51_word_passage_but_keeps_short_phrase(spark, table, folder):
    passage = " ".join(("qwertz" * 9)[:51])
    phrase = generate_text("phrase", 30)[:70]
    docs_df = table(
        DOCS_SCHEMA, [(1, f"({passage})[{phrase}]"), (2, f"<{passage}>{phrase}!")]
    )
    row = deduplicate_passages(spark, docs_df, folder).filter("doc_id = 2").first()
    assert (row.text, row.n_chars) == (f"<>{phrase}!", 73)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_handle_empty_input_with_column_name_collisions(
    spark, table, folder, name, stage
):
    docs_df = table(
        SCHEMAS["documents"] + ", row int, score int, digest int, kept int, ids int", []
    )
    result = stage(spark, docs_df, folder)
    assert result.count() == 0
    assert name == "packing" or result.dtypes == docs_df.dtypes
