import random
import re
import string

import pytest

from cupel.llm.decontamination import drop_contaminated, find_contamination
from cupel.operators.shapes import create_literal_df
from tests.llm.support import physical_plan, random_text, create_text_df
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(window, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else ()
        )
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "window, automaton_bytes", [(13, 10**6), (13, 400), (4, 10**6)]
)
def test_hits_match_brute_force(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = [
        (item_id, random_text(rng, rng.choice([3, 12, 13, 14, 20, 41]), 9))
        for item_id in range(12)
    ]
    items += [
        (None, "no id here"),
        (20, None),
        (21, "?!"),
        (2, "second ÄRGER row"),
        items[5],
    ]
    docs = [
        (-1, None),
        (-2, ""),
        (-3, "No id, here."),
        (-4, "second ärger row"),
        (None, "x"),
    ]
    for doc_id in range(150):
        excerpt = (rng.choice(items)[1] or "").split()[rng.randrange(9) :][
            : rng.randrange(30)
        ]
        separator = rng.choice([" ", ", ", "_\n"])
        docs.append(
            (
                doc_id,
                f"{random_text(rng, 30, 9)} {separator.join(excerpt).upper()} {random_text(rng, 9, 9)}",
            )
        )
    docs += [docs[-1], (500, random_text(rng, 30_000) + " " + items[3][1])]

    result = find_contamination(
        create_text_df(spark, docs),
        create_text_df(spark, items, ITEM_SCHEMA),
        window=window,
        automaton_bytes=automaton_bytes,
    )

    actual = collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    expected = [
        (doc_id, *reference_contamination(text, items, window)) for doc_id, text in docs
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row[-1] for row in actual} == {True, False}


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Größe: WHAT is   two-plus-two? Naïve. It is four!"
    items = create_literal_df(
        spark,
        [("q1", "What is two plus two", "it is four")],
        "n string, q string, a string",
    )
    result = find_contamination(
        create_text_df(spark, [(1, text)]), items, item_id="n", item_fields=["q", "a"]
    )
    row = result.first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is   two-plus-two",
        "It is four",
    ]
    assert (row.item_ids, row["_found"], row["a.b"]) == (["q1"], "own", "own")
    assert "Exchange" not in physical_plan(result)


def test_drops_documents_at_five_percent_contamination(spark):
    docs = create_text_df(
        spark, [(1, "leak " + "a " * 19), (2, "leak " + "a " * 20), (3, None)]
    )
    clean_docs = drop_contaminated(
        docs, create_literal_df(spark, [(1, "leak")], ITEM_SCHEMA)
    )
    assert physical_plan(clean_docs).count("ArrowEvalPython") == 1
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "spans") == [
        (2, "own"),
        (3, "own"),
    ]


def test_empty_inputs(spark):
    empty_items = create_literal_df(spark, [], ITEM_SCHEMA)
    result = find_contamination(create_text_df(spark, [(1, "a b")]), empty_items)
    assert collect_sorted_rows(result, "n_words", "n_hit") == [(2, 0)]
    assert (
        find_contamination(
            create_text_df(spark, []), create_literal_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
