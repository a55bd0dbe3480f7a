import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import jobs
from outskirts.llm.decontamination import (
    MatchConfig,
    find_best_substring_match,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.brute_force import edit_distances_by_end
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    dirty_data_dir,
    physical_plan,
    rows_of,
    run_sql,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert find_best_substring_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(0.4, block_bytes=150),
        MatchConfig(0),
        MatchConfig(0.15, by_character=True),
    ],
)
def test_finds_all_matches_within_edit_budget(table, matching):
    items = [
        (
            n,
            random_text(
                n, 3 + 2 * n, "abc" if n % 2 else ["ka", "lo", "mi", "nu", "pe"]
            ),
        )
        for n in range(12)
    ]
    docs = [
        (
            n,
            f"{random_text(n, n % 9, 'abc')} {apply_random_edits(items[n % 12][1], min(n // 12, n % 12), n)} {random_text(-n, n % 5, 'abc')}",
        )
        for n in range(84)
    ]
    tokenize = (
        (lambda text: text.replace(" ", "")) if matching.by_character else str.split
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in docs
        for item_id, item in items
        if (distance := min(edit_distances_by_end(tokenize(item), tokenize(text))))
        <= matching.budget(len(tokenize(item)))
    ]
    leaks_df = find_leaks(
        table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA), matching
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "distance"), expected)


def test_handles_edge_case_rows(table, either_method):
    item = "Wie groß ist die Summe von 12 und 30?"
    long_text = random_text(0, 200_000)
    items_df = table(
        [
            (2, item),
            (2, item),
            (5, item),
            (3, None),
            (4, "?!"),
            (None, "one more question to ask"),
        ],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "So: WIE GROSS ist die\nSumme -- von 12 oder 30 denn"),
        (4, f"{long_text} {item}"),
        (5, "Wie groß ist die"),
        (6, "Summe von 12 und 30?"),
        (6, "one more question to ask"),
        (None, item),
        (None, item),
    ]
    docs_df = with_clashing_columns(table(rows, DOCS_SCHEMA).coalesce(1))
    no_match = (False, 0, *[None] * 5)
    assert_rows_equal(
        contamination_report(docs_df, with_clashing_columns(items_df)),
        [
            *((doc_id, *no_match) for doc_id in (1, 2, 5, 6)),
            (3, True, 2, 2, 9, 1, 4, 45),
            (4, True, 2, 2, 9, 0, len(long_text) + 1, len(long_text) + len(item)),
            (6, True, 1, None, 5, 0, 0, 24),
            *[(None, True, 2, 2, 9, 0, 0, len(item) - 1)] * 2,
        ],
    )
    for matching in (MatchConfig(), MatchConfig(block_bytes=100)):
        clean_df = drop_contaminated(docs_df, items_df, matching)
        assert clean_df.columns == docs_df.columns and "Exchange" not in physical_plan(
            clean_df
        )
        assert_rows_equal(
            clean_df.select("doc_id", "text"), [rows[n] for n in (0, 1, 4, 5)]
        )


def test_handles_empty_tables(table):
    assert (
        contamination_report(
            table([], DOCS_SCHEMA), table([(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    for items in ([], [(1, None)]):
        assert_rows_equal(
            contamination_report(
                table([(1, "a b")], DOCS_SCHEMA), table(items, ITEMS_SCHEMA)
            ).select("n_items"),
            [(0,)],
        )


def test_job_flags_documents_containing_benchmark_items(spark):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged_df = (
        jobs.benchmark_contamination(spark, dirty_data_dir())
        .filter("contaminated")
        .select("doc_id")
    )
    assert rows_of(flagged_df) == rows_of(run_sql(expected_sql, dirty_data_dir())) != []
