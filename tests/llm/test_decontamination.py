from corate.llm import phrase_index
from corate.llm.decontamination import contamination_report, drop_contaminated
from corate.llm.phrase_index import PhraseIndex
from corate.operators import skew
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text, split_words
from tests.support import assert_rows, get_executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 25)
BENCHMARK = [
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:18])),
    (3, "Über_alles, x!"),
    (3, "zork"),
    (4, "la " * 12),
    (5, generate_text("twice", 40)),
    (None, "nameless item"),
    (6, None),
    (7, "?!"),
]
DOCUMENTS = EDGE_CASE_DOCS + [
    (
        1,
        f"{generate_text(1, 30)} {QUESTION.upper().replace(' ', ' -- ')} {generate_text(2, 5)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[15:]) + " zork zorks"),
    (4, "über alles x, Über ALLES X"),
    (5, "la " * 9 + "di " + "la " * 14),
    (None, "a NAMELESS item"),
    (906, "zork"),
]


def brute_force_report(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK:
        terms = split_words(item_text)
        size = min(len(terms), 10)
        ngrams = {
            tuple(terms[i : i + size]) for i in range(len(terms) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids - {None})


def test_report_matches_brute_force(table):
    docs_df = table(DOCS_SCHEMA, DOCUMENTS).selectExpr(
        "*", "1 AS term", "2 AS n_hit", "3 AS position"
    )
    report_df = contamination_report(docs_df, table(ITEMS_SCHEMA, BENCHMARK))
    assert_rows(report_df, [brute_force_report(*row) for row in DOCUMENTS])


def test_drops_contaminated_rows_with_broadcast_disabled(table, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_ROWS", 0)
    docs_df = table(DOCS_SCHEMA, DOCUMENTS).selectExpr("*", "1 AS text_hash")
    clean_rows = [(*row, 1) for row in DOCUMENTS if not brute_force_report(*row)[2]]
    assert_rows(drop_contaminated(docs_df, table(ITEMS_SCHEMA, BENCHMARK)), clean_rows)


def test_empty_benchmark_reports_no_matches(table):
    report_df = contamination_report(
        table(DOCS_SCHEMA, [(1, "a b")]), table(ITEMS_SCHEMA, [])
    )
    assert_rows(report_df, [(1, 2, 0, [])])


def test_persisted_index_matches_phrases_within_slop(spark, table, tmp_path):
    texts = [
        "red big fox",
        "red very big fox",
        "a red fox big",
        "red x y big fox",
        "big fox red",
    ]
    PhraseIndex.build(
        table(DOCS_SCHEMA, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases_df = table(
        "phrase int, terms array<string>", [(1, ["red", "big", "fox"]), (2, [])]
    )
    matches_df = index.search(phrases_df, slop=1).select("doc_id", "start")
    assert_rows(matches_df, [(0, 0), (1, 0), (2, 1)])
    assert not any(
        operator in get_executed_plan(matches_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )
