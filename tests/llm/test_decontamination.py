"""Tests for benchmark decontamination. All questions are synthetic."""

import random

from estate_analytics.llm import canonical, jobs
from estate_analytics.llm.decontamination import (
    ContaminationThresholds,
    _match_windows,
    drop_contaminated,
    find_contamination,
    get_searchable_items,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market every morning and then {1} walks another {5} {7} to the school. "
    "How far does {2} walk in all before {3} can sit down?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Tom", "Tom", "Tom", 3, 5, "km", "km")
RACE_TEMPLATE = (
    "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (2, "Which planet has the most moons?"),
    (3, "Yes or no"),
    (4, "12 + 7 - 3 + 40 - 18 + 2 + 9 - 1 + 6 = ?"),
    (9, BENCHMARK_ITEM),
    (5, None),
    (6, ""),
    (None, generate_text(99, 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detects_verbatim_and_reparameterised_items_without_false_positives(spark):
    cases = {
        "verbatim": (BENCHMARK_ITEM, [1], False),
        "shouted and rewrapped": (
            BENCHMARK_ITEM.upper().replace(" ", "\n"),
            [1],
            False,
        ),
        "other values": (
            QUESTION_TEMPLATE.format(*["Maria"] * 4, "2.5", "twelve", "miles", "miles"),
            [1],
            True,
        ),
        "inconsistent slots": (
            QUESTION_TEMPLATE.format("Al", "Bo", "Cy", "Di", 7, 7, "kg", "hours"),
            [],
            False,
        ),
        "thirteen words of it": (" ".join(BENCHMARK_ITEM.split()[5:18]), [1], False),
        "twelve words of it": (" ".join(BENCHMARK_ITEM.split()[5:17]), [], False),
        "a word put in": (BENCHMARK_ITEM.replace("another", "yet another"), [1], False),
        "short item": ("which planet has the most moons", [2], False),
        "too short an item": ("Yes or no", [], False),
        "all slots, verbatim": (BENCHMARK_ITEMS[3][1], [4], False),
        "any table of numbers": ("1 2 3 4 5 6 7 8 9 10 11 12", [], False),
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id, 30)}")
        for doc_id, (text, *_) in enumerate(cases.values())
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark)).select(
        "doc_id", "item_ids", "reparameterised"
    )
    assert dict(zip(cases, (row[1:] for row in collect_sorted_rows(result_df)))) == {
        name: case[1:] for name, case in cases.items()
    }


def test_matches_slot_values_with_different_word_counts(spark):
    template = "{0} buys {1} apples and gives {2} of them to {3}, so how many apples does {0} keep?"
    items = [
        (1, template.format("Tom", 9, 4, "Anna Maria Berg")),
        (2, "who first met Ada King"),
    ]
    rows = [
        (1, template.format("Mary Jane Smith", "twenty-five", "two dozen", "Bo")),
        (2, template.format("Jean-Luc", "3 million", 7, "Li Wei")),
        (3, items[0][1]),
        (4, items[0][1].lower()),
        (5, f"{items[1][1]} Answer below"),
        (
            6,
            "Mary Jane Smith buys twenty-five pears and sells them to Bo, so how many pears does she keep?",
        ),
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(result_df.select("doc_id", "item_ids", "coverage")) == [
        *((doc_id, [1], 1.0) for doc_id in (1, 2, 3, 4)),
        (5, [2], 1.0),
        (6, [], 0.0),
    ]
    assert collect_sorted_rows(
        result_df.filter("reparameterised AND doc_id < 5").select("doc_id")
    ) == [(1,), (2,)]


def test_detects_reparameterised_slot_heavy_questions(spark):
    def format_numbers(start: int) -> str:
        return ", ".join(map(str, range(start, start + 12)))

    templates = [
        "Find the mean of {}",
        "{}: which one is the largest?",
        "Find among {} the smallest",
        "Add {}",
    ]
    items = list(
        enumerate(
            [
                RACE_TEMPLATE.format("Tom", 3, 20, "Anna", 5, 30),
                *(template.format(format_numbers(1)) for template in templates),
            ]
        )
    )
    cases = {
        "verbatim": (items[0][1], [0], 1.0, False),
        "other values": (
            RACE_TEMPLATE.format("Bob", 4, 25, "Eve", 6, 35),
            [0],
            1.0,
            True,
        ),
        "longer values": (
            RACE_TEMPLATE.format("Mary Jane", 4, "twenty-five", "Li Wei", 6, 35),
            [0],
            1.0,
            True,
        ),
        "inconsistent slots": (
            RACE_TEMPLATE.format("Bob", 4, 4, "Bob", 4, 4),
            [],
            0.0,
            False,
        ),
        "other wording": (
            RACE_TEMPLATE.format("Bob", 4, 25, "Eve", 6, 35).replace("runs", "swims"),
            [],
            0.0,
            False,
        ),
        "slots last": (templates[0].format(format_numbers(50)), [1], 1.0, True),
        "slots first": (templates[1].format(format_numbers(50)), [2], 1.0, True),
        "slots between": (templates[2].format(format_numbers(50)), [3], 1.0, True),
        "hardly any wording": (templates[3].format(format_numbers(50)), [], 0.0, False),
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {text} {generate_text(99, 30)}")
        for doc_id, (text, *_) in enumerate(cases.values())
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    actual = collect_sorted_rows(
        result_df.select("doc_id", "item_ids", "coverage", "reparameterised")
    )
    assert dict(zip(cases, (row[1:] for row in actual))) == {
        name: case[1:] for name, case in cases.items()
    }
    assert (
        drop_contaminated(documents(spark, rows), benchmark(spark, items)).count() == 3
    )


def test_deduplicates_variants_of_slot_heavy_question(spark):
    race_items = [
        (n, RACE_TEMPLATE.format("Tom", n, n + 20, "Anna", n + 10, n + 30))
        for n in (1, 2, 3)
    ]
    variants_df = benchmark(
        spark,
        [*race_items, (4, "1 2 3 4 5 6 7 8 9"), (5, "11 12 13 14 15 16 17 18 19")],
    )
    assert collect_sorted_rows(get_searchable_items(variants_df)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]
    result_df = find_contamination(
        documents(
            spark,
            [
                (1, race_items[2][1]),
                (2, RACE_TEMPLATE.format("Bob", 7, 55, "Eve", 8, 66)),
            ],
        ),
        variants_df,
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "item_ids", "reparameterised")
    ) == [(1, [1], False), (2, [1], True)]


def test_batch_screening_has_no_false_negatives():
    rng = random.Random(1)
    words = "Tom Ann Berg, 3 two ten. km miles and walks".split()
    widths = [2, 4]
    texts = [
        b"".join(canonical.encode_words(rng.choices(words, k=rng.randint(0, 9))))
        for _ in range(3000)
    ]

    def is_target_hash(hashes):
        return hashes % 31 == 0

    def has_matching_window(text: bytes) -> bool:
        tokenizations = [
            (tokens, canonical.slot_types(tokens))
            for tokens, _ in canonical.iter_tokenizations(text)
        ]
        return any(
            is_target_hash(canonical.window_hashes(*tokenization, width)).any()
            for tokenization in tokenizations
            for width in widths
        )

    screened = canonical.screen(texts, widths, is_target_hash)
    matching_indices = [i for i, text in enumerate(texts) if has_matching_window(text)]
    assert [screened[i] for i in matching_indices] == [
        texts[i] for i in matching_indices
    ]
    assert 100 < len(matching_indices) <= sum(map(bool, screened)) < 0.6 * len(texts)
    assert canonical.screen([b""], widths, is_target_hash) == [b""]


def test_job_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = "".join(
            char if char.isalnum() else " " for char in text.casefold()
        ).split()
        return set(zip(*(words[offset:] for offset in range(13))))

    ngrams_by_item = [
        (item_id, extract_ngrams(text))
        for item_id, text in read_sample_rows(sample_dir, "benchmark")
    ]
    ngrams_by_doc = [
        (row[0], extract_ngrams(row[1])) for row in read_sample_rows(sample_dir)
    ]
    expected_matches = [
        (
            doc_id,
            [
                item_id
                for item_id, item_ngrams in ngrams_by_item
                if item_ngrams & doc_ngrams
            ],
        )
        for doc_id, doc_ngrams in ngrams_by_doc
    ]
    actual = collect_sorted_rows(
        jobs.benchmark_leaks(spark, sample_dir).select(
            "doc_id", "contaminated", "item_ids"
        )
    )
    assert_same_rows(
        actual,
        [(doc_id, bool(item_ids), item_ids) for doc_id, item_ids in expected_matches],
    )
    assert any(contaminated for _, contaminated, _ in actual)


def test_question_variants_do_not_duplicate_matches(spark):
    names = [word.title() for word in generate_text(1, 200).split()]
    items = [
        (n, QUESTION_TEMPLATE.format(*[name] * 4, n, n + 1, "km", "km"))
        for n, name in enumerate(names, start=5)
    ]
    docs_df = documents(
        spark, [(1, items[70][1]), (2, items[80][1].lower()), (3, BENCHMARK_ITEM)]
    )
    variants_df = benchmark(spark, items)
    assert _match_windows(
        docs_df, variants_df, ContaminationThresholds()
    ).count() == 3 * (len(BENCHMARK_ITEM.split()) - 7)
    result_df = find_contamination(docs_df, variants_df).select(
        "doc_id", "item_ids", "coverage", "reparameterised"
    )
    assert collect_sorted_rows(result_df) == [
        (1, [5], 1.0, False),
        (2, [5], 1.0, False),
        (3, [5], 1.0, True),
    ]
    assert collect_sorted_rows(get_searchable_items(variants_df)) == [
        (item_id, 5) for item_id, _ in items
    ]


def test_handles_edge_case_rows_and_null_item_id(spark):
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (7, generate_text(99, 20)),
        (7, generate_text(99, 20)),
        (905, BENCHMARK_ITEM),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *contaminated_rows]),
        "contaminated",
        "clean",
        "item_id",
    )
    result_df = find_contamination(docs_df, benchmark(spark))
    assert_conflicting_columns_preserved(result_df)
    actual = collect_sorted_rows(
        result_df.filter("contaminated").select("doc_id", "item_ids", "coverage")
    )
    assert actual == [(None, [1], 1.0), (7, [], 1.0), (7, [], 1.0), (905, [1], 1.0)]
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(clean_df.select("doc_id", "text", "lang", "source")),
        edge_case_rows(),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
