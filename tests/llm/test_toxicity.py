"""Tests for toxicity detection. All insults and misspellings are synthetic test data."""

import random
from functools import cache

import pytest

from cupel.llm.abuse_model import AbuseScorer
from cupel.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from cupel.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    build_lexicon_model,
    score_toxicity,
)
from cupel.operators.shapes import create_literal_df
from tests.llm.support import random_text, create_text_df
from tests.support import collect_by_key, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


def score(text):
    scorer = AbuseScorer(build_lexicon_model())
    return scorer.scores(scorer.judge([text])[0])[0]


@pytest.mark.parametrize("fixed", [0, 1])
def test_automaton_matches_brute_force(fixed):
    rng = random.Random(fixed)
    words = ["".join(rng.choices("abç", k=rng.randrange(1, 12))) for _ in range(1500)]
    terms = list(dict.fromkeys(words[:30]))
    lexicon = FuzzyLexicon(terms, fixed)
    seen_distances = set()
    for word in words:
        same_prefix_terms = (
            entry for entry in enumerate(terms) if entry[1][:fixed] == word[:fixed]
        )
        candidates = (
            (distance(word[fixed:], term[fixed:]), index)
            for index, term in same_prefix_terms
        )
        expected = min(
            (
                pair
                for pair in candidates
                if pair[0] <= max_edit_distance(terms[pair[1]])
            ),
            default=None,
        )
        assert lexicon.match(word) == expected
        seen_distances.add(expected and expected[0])
    assert seen_distances == {None, 0, 1, 2}


def test_stems_and_homoglyphs_cost_no_edits():
    lexicon = FuzzyLexicon(["idiot", "grumb*"])
    words = ["1d10t", "id*ot", "grumb", "grumbling", "gru", ""]
    assert [lexicon.match(word) for word in words] == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 1),
        None,
        None,
    ]


def test_adjacent_transposition_costs_one_edit():
    lexicon = FuzzyLexicon(["idiot", "worthless"])
    words = ["idoit", "id01t", "wrothlses", "iodit", "diiot"]
    assert [lexicon.match(word) for word in words] == [
        (1, 0),
        (1, 0),
        (2, 1),
        None,
        (1, 0),
    ]


def test_stems_match_brute_force_over_word_prefixes():
    rng = random.Random(3)
    words = ["".join(rng.choices("abç", k=rng.randrange(1, 13))) for _ in range(1500)]
    stems = ["".join(rng.choices("abç", k=length)) for length in (4, 5, 5, 6, 7, 8, 9)]
    lexicon = FuzzyLexicon([f"{stem}*" for stem in stems])
    seen_distances = set()
    for word in words:
        prefixes = [word[:end] for end in range(len(word) + 1)]
        candidates = (
            (distance(prefix, stem), index)
            for index, stem in enumerate(stems)
            for prefix in prefixes
        )
        expected = min(
            (
                pair
                for pair in candidates
                if pair[0] <= max_edit_distance(stems[pair[1]])
            ),
            default=None,
        )
        assert lexicon.match(word) == expected
        seen_distances.add(expected and expected[0])
    assert seen_distances == {None, 0, 1, 2}


@pytest.mark.parametrize("word", ["grum", "rgumbling", "xrumbles", "grubmling"])
def test_misspelled_stem_costs_one_edit(word):
    assert FuzzyLexicon(["grumb*"]).match(word) == (1, 0)


@pytest.mark.parametrize("word", ["ztupid", "tupid", "diiot", "xmoron"])
def test_detects_abuse_with_misspelled_first_letter(word):
    assert score(f"you {word}") >= 0.7


def test_common_words_similar_to_seed_terms_are_not_flagged():
    assert score("Can you pitch your tent closer to the ditch?") == score("")


@pytest.mark.parametrize(
    "text",
    [
        "You idiot.",
        "you stuupid idi0t",
        "you stuipd mroon",
        "what a patethic, worthles looser",
        '"Hi" you moron',
    ],
)
def test_detects_abuse_across_spelling_variants(text):
    assert score(text) >= 0.7


@pytest.mark.parametrize(
    "text",
    [
        'The note read "you stupid idiot", so we reported it.',
        "Auf dem Zettel stand „you stupid idiot“.",
        "> you stupid idiot\nPlease stay polite.",
        "The witness said you stupid idiot and left.",
        "A Scunthorpe classic, and a closer look.",
    ],
)
def test_quoted_abuse_is_not_flagged(text):
    assert score(text) < 0.5


def test_learns_terms_from_labels_and_detects_them_in_unlabelled_texts(spark):
    rng = random.Random(6)
    insults = ["zorblat", "quenfish", "drabnix", "vulmorg"]

    def generate_text(doc_id):
        # "losers" resembles a seed term but is a benign word in this corpus.
        extra_words = (
            rng.sample(insults, 2) if doc_id % 8 == 0 else ["losers"] * (doc_id % 5)
        )
        return " ".join([random_text(rng, 40, 300), *extra_words])

    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(600)]
    rows += [(600, "zorblatt and quenfsh and drabnix"), (601, None), (602, ""), rows[0]]
    rows += [
        (608, random_text(rng, 50_000, 300) + " ".join(["", *insults * 3])),
        (None, "fine"),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    docs_df = create_text_df(spark, rows)

    model = fit_toxicity(docs_df, create_text_df(spark, labels, LABEL_SCHEMA))

    assert "losers" in model.innocent
    scored_df = score_toxicity(docs_df, model).distinct()
    assert collect_by_key(scored_df, "doc_id", "predicted") == {
        doc_id: int(doc_id in range(0, 609, 8)) for doc_id, _ in rows
    }
    hits = scored_df.filter("doc_id = 600").first().hits
    assert [hit[:4] for hit in hits] == [
        (0, 8, "zorblat", 1),
        (13, 20, "quenfish", 1),
        (25, 32, "drabnix", 0),
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.groupBy("score", "predicted").count()) == [
        ("own", "own", 528)
    ]


def test_falls_back_to_seed_lexicon_without_labels(spark):
    empty_df = create_text_df(spark, [])
    model = fit_toxicity(empty_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert model == build_lexicon_model()
    assert score_toxicity(empty_df, model).collect() == []
