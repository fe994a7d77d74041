"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import random

from tests.helpers import make_df, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from vigilog.llm import decontamination, queries
from vigilog.llm.decontamination import LeakRules, find_benchmark_leaks

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then {} rides a bus for {} minutes to get back home. "
    "How far has {} travelled on foot in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", 3, "miles", "Ada", 20, "Ada")
SHORT_QUESTION = "which planet has the most moons?"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "1 2 3 4 5 6 7 8 9"),
]


def test_templates_match_when_slot_values_are_consistent(spark, either_join):
    expected_leaks = {
        f"{generate_text(1, 30_000)} {ORIGINAL_QUESTION} {generate_text(2, 9)}": (
            7,
            1,
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (7, 1, False),
        QUESTION_TEMPLATE.format("Noor", "12.5", "km", "Noor", "forty", "Noor"): (
            7,
            1,
            True,
        ),
        f"so {SHORT_QUESTION}": (2, 1, False),
        f"{SHORT_QUESTION} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}": (7, 2, False),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Noor", 3, "miles", "Ivo", 20, "Sam"),
        "to the market and then Ada rides a bus",
        "9 8 7 6 5 4 3 2 1",
        "1," * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    results = find_benchmark_leaks(
        documents(spark, [*expected_leaks, *clean_texts]), benchmark_df
    ).collect()

    flagged = [row for row in results if row.contaminated]
    assert {
        row.text: (row.item_id, row.n_items, row.reparameterised) for row in flagged
    } == expected_leaks
    assert {row.coverage for row in flagged} == {1.0}
    unflagged = [tuple(row)[2:] for row in results if not row.contaminated]
    assert unflagged == [(False, 0, None, 0, 0.0, False, 0)] * len(clean_texts)


def test_detects_items_consisting_mostly_of_slots(spark, either_join):
    drive_template = (
        "{0} drives {1} {2} in 2 hours. How many {2} does {0} drive in 5 hours?"
    )
    money_template = "{0} has 3 {2}, {1} has 5 {2}, Bob has 7 {2}, Sue has {3} {2}."
    mean_template = "What is the mean of these: {}?"
    items = [
        drive_template.format("Tom", 60, "miles"),
        money_template.format("Tom", "Ann", "dollars", 9),
        mean_template.format([*range(20)]),
        "2 3 5 7 11 13 17 19 23 29",
        "Is Lima In Peru?",
        "170 * 230 = ?",
    ]
    expected_leaks = {
        f"{generate_text(n, 20)} {item} {generate_text(n, 9)}": (n, False)
        for n, item in enumerate(items)
    }
    expected_leaks |= {
        drive_template.format("Noor", 90, "km"): (0, True),
        money_template.format("Noor", "Ivo", "euros", 12): (1, True),
        mean_template.format([*range(50, 70)]): (2, True),
        "so is Lima in Peru": (4, False),
    }
    clean_texts = [
        str([*range(100, 400)]),
        "Noor has 4 euros, Ivo has 6 euros",
        "Old Town Hall Square",
    ]
    benchmark_df = make_df(spark, "item_id long, text string", [*enumerate(items)])
    results = find_benchmark_leaks(
        documents(spark, [*expected_leaks, *clean_texts]), benchmark_df
    ).collect()

    flagged = [row for row in results if row.contaminated]
    assert {
        row.text: (row.item_id, row.reparameterised) for row in flagged
    } == expected_leaks
    assert {row.coverage for row in flagged} == {1.0}


def test_inconsistent_list_values_do_not_mask_matching_prefix(spark):
    prefix = f"{generate_text(4, 15)} 1 2 3 4"
    benchmark_df = make_df(
        spark, "item_id long, text string", [(0, f"{prefix} {[0] * 12}")]
    )
    docs_df = documents(spark, [f"{prefix} {[*range(5, 17)]}"])
    assert find_benchmark_leaks(docs_df, benchmark_df).first().matched_tokens == 19


def test_detects_partial_and_non_contiguous_matches(spark):
    words = generate_text(3, 60).split()
    word_lists = [words[10:23], words[10:22], [*words[:9], "aside", *words[9:18]]]
    benchmark_df = make_df(
        spark, "item_id long, text string", [(None, " ".join(words))]
    )
    results = collect_by_doc_id(
        find_benchmark_leaks(
            documents(spark, [*map(" ".join, word_lists)]), benchmark_df
        )
    )
    assert [results[n].matched_tokens for n in range(3)] == [13, 0, 18]


def test_common_phrase_is_aligned_once_per_item_across_documents(spark, results_of):
    phrase = "which of the following statements is the most accurate"
    items = [(n, f"{phrase} {generate_text(n, 20, 'qab')}") for n in range(50)]
    texts = [
        f"{generate_text(n, n)} {phrase} {generate_text(n, 5)}" for n in range(100)
    ]
    texts += [f"{generate_text(n, n)} {items[7][1]}" for n in range(20)]
    alignments = results_of(decontamination, "_consistent_alignments")
    benchmark_df = make_df(spark, "item_id long, text string", items)
    results = collect_by_doc_id(
        find_benchmark_leaks(documents(spark, texts), benchmark_df)
    )

    assert [results[n].item_id for n in range(120)] == [None] * 100 + [7] * 20
    assert alignments[0].count() == 2 * len(items)


def test_empty_benchmark_flags_no_documents(spark):
    benchmark_df = make_df(spark, "item_id long, text string", [])
    assert (
        not find_benchmark_leaks(documents(spark, [ORIGINAL_QUESTION]), benchmark_df)
        .first()
        .contaminated
    )


def test_detects_injected_items_without_python_udfs_or_text_shuffle(spark, data_dir):
    result_df = queries.benchmark_leaks(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "hashpartitioning")
    )
    results = collect_by_doc_id(result_df)
    items = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    substrings = [
        item[start : start + 30].lower() for item in items for start in range(0, 60, 10)
    ]
    for row in read_table_rows(data_dir, "documents"):
        if any(item in row["text"] for item in items):
            assert results[row["doc_id"]].contaminated
        elif not any(substring in row["text"].lower() for substring in substrings):
            assert not results[row["doc_id"]].contaminated


def test_detects_leaks_with_multiword_names_case_changes_and_unsegmented_scripts(spark):
    apples_template = "{0} has {1} apples and gives 5 of them to Ann. How many apples does {2} have left?"
    item = apples_template.format("Tom", 12, "Tom")
    chinese_item = "小明有三个苹果，他还剩下几个？"
    tied_items = [generate_text(seed, 15, "qab") for seed in (1, 2)]
    items = [
        (1, item),
        (2, chinese_item),
        (3, "Paris"),
        (5, tied_items[0]),
        (4, tied_items[1]),
    ]
    expected = {
        apples_template.format("Then Mary Jane", 30, "Mary Jane"): (1, 1, 1.0, True, 0),
        apples_template.format("Mr. Smith", "twenty-five", "Mr. Smith"): (
            1,
            1,
            1.0,
            True,
            0,
        ),
        apples_template.format("noor", 30, "noor"): (1, 1, 1.0, True, 0),
        apples_template.format("Noor", "two hundred", "Noor").lower(): (
            1,
            1,
            1.0,
            True,
            0,
        ),
        item.title(): (1, 1, 1.0, False, 0),
        f"老师问{chinese_item}请回答": (1, 2, 1.0, False, 0),
        " ".join(tied_items): (2, 4, 1.0, False, 0),
        apples_template.format("Mary Jane", 30, "Mr. Smith"): (0, None, 0.0, False, 0),
        "We flew to Paris in spring": (0, None, 0.0, False, 1),
    }
    benchmark_df = make_df(spark, "item_id long, text string", items)
    results = find_benchmark_leaks(
        documents(spark, list(expected)), benchmark_df
    ).collect()
    columns = ("n_items", "item_id", "coverage", "reparameterised", "n_mentions")
    assert {
        row.text: tuple(row[name] for name in columns) for row in results
    } == expected
    assert all(row.contaminated == (row.n_items > 0) for row in results)


def test_random_substitutions_match_iff_repeated_slots_are_consistent(spark):
    rng = random.Random(0)
    item_values = [["Tom", "Ann"], ["3", "8"], ["miles", "days"]]
    doc_values = [
        ["Mary Jane", "Dr. Who", "noor"],
        ["41.5", "sixty-one", "2 million"],
        ["kg", "€"],
    ]
    items, expected = [], {}
    for item_id in range(12):
        segments, slot_types = [
            generate_text(9 * item_id + n, 3) for n in range(6)
        ], rng.choices(range(3), k=5)
        original, *substitutions = (
            [rng.choice(values[slot_type]) for slot_type in slot_types]
            for values in [item_values, *[doc_values] * 25]
        )
        template = " {} ".join(segments)
        items.append((item_id, template.format(*original)))
        for substitution in substitutions:
            is_consistent = len(set(zip(original, substitution))) == len(set(original))
            text = (
                f"{generate_text(item_id, 5, 'qac')} {template.format(*substitution)}"
            )
            expected[text] = item_id if is_consistent else None

    docs_df = documents(spark, list(expected))
    benchmark_df = make_df(spark, "item_id long, text string", items)
    result_df = find_benchmark_leaks(docs_df, benchmark_df, LeakRules(min_agreement=1))
    assert {row.text: row.item_id for row in result_df.collect()} == expected
