"""Tests for chat templating and tokenization. All chat turns are synthetic."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.chat import ChatFormatter
from cupel.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTemplate,
    escape,
    load_encoding,
    unescape,
)
from cupel.llm.tables import SCHEMAS, tokenizer_file
from tests.llm.support import create_text_df
from tests.support import collect_sorted_rows

CONVERSATION_SCHEMA = SCHEMAS["conversations"]
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = st.sampled_from(
    [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "\n", "<|endoftext|>"]
)
ADVERSARIAL_TEXT = st.lists(FRAGMENTS | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(load_encoding(tokenizer_file(BPE_RANKS_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    ranks = load_encoding(tokenizer_file(BPE_RANKS_FILE))._mergeable_ranks
    return tiktoken.Encoding(
        "bpe", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def formatter(spark):
    return ChatFormatter(spark, tokenizer_file(BPE_RANKS_FILE))


def digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), full_hash, len(loss_text), loss_hash


def test_template_layout_and_loss_mask(template):
    turns = [
        ("system", "Be kind"),
        ("user", "a</s>\\"),
        ("assistant", "Hi there"),
        ("tool", "7"),
    ]
    ids, mask = template.assemble(turns, begin=True, train_on_end=True)
    assert template.render(ids) == (
        "<s><<SYS>>Be kind<</SYS>>[INST]a<\\/s>\\\\[/INST]"
        "[ANSWER]Hi there</s>[ROLE]tool[TURN]7[/TURN]"
    )
    assert template.render(ids[mask]) == "Hi there</s>"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_content_cannot_inject_control_tokens(template, turns):
    ids, mask = template.assemble(turns, begin=True, train_on_end=False)
    assert list(template.turns(ids)) == turns
    assert unescape(template.render(ids[mask])) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "unit", ["madeup", "bWFkZSB1cA", "f(x);", "漢字の", "\n", " ", "\xa0"]
)
def test_long_runs_match_reference_tokenizer(template, tokenizer, unit):
    for repeats in 4095, 4096, 4097, 4098, 8192, 8193, 10_001:
        for text in f"see {unit * repeats}", f"see{unit * repeats}end":
            ids, mask = template.assemble(
                [("assistant", text)], begin=False, train_on_end=False
            )
            assert np.array_equal(ids[mask], tokenizer.encode_ordinary(text))


def test_huge_whitespace_run_is_encoded_as_single_piece(template, tokenizer):
    text = " " + "\n" * 2_000_001 + "end"
    ids, mask = template.assemble(
        [("assistant", text)], begin=False, train_on_end=False
    )
    expected = tokenizer._encode_single_piece(text[:-4]) + tokenizer.encode_ordinary(
        text[-4:]
    )
    assert np.array_equal(ids[mask], expected)


def test_edge_case_rows_round_trip_through_token_ids(spark, formatter):
    long_text = "a" * 300_000 + " " * 300_000 + "é😀 " * 50_000
    rows = [
        (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, None, "user", "last"),
        (1, 0, None, "no role"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (2, 900, "assistant", None),
        (3, 0, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    conv1_turns = [
        ("", "no role"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        rows[0][2:],
        rows[1][2:],
    ]
    audit = formatter.audit(
        formatter.format(create_text_df(spark, rows, CONVERSATION_SCHEMA))
    )
    assert collect_sorted_rows(audit.drop("formatted_chars")) == [
        (None, *digests([("user", "")])),
        (1, *digests(conv1_turns)),
        (2, *digests([("assistant", "")])),
        (3, *digests([("assistant", long_text)])),
    ]
    assert audit.filter("conv_id = 2").first().formatted_chars == len("<s>[ANSWER]</s>")


def test_long_conversation_is_chunked_losslessly(spark, formatter, template):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(200)]
    df = create_text_df(
        spark,
        [(5, i, *turn) for i, turn in enumerate(turns, -70)][::-1],
        CONVERSATION_SCHEMA,
    )
    formatted = formatter.format(df, section_turns=50, piece_chars=400)
    chunks = sorted(formatted.collect())
    ids, mask = template.assemble(turns, begin=True, train_on_end=True)
    assert len({chunk.section for chunk in chunks}) == 4 and len(chunks) > 4
    assert not any(chunk.is_whole for chunk in chunks)
    assert (
        np.concatenate([chunk.input_ids for chunk in chunks]).tolist() == ids.tolist()
    )
    assert (
        np.concatenate([chunk.loss_mask for chunk in chunks]).tolist() == mask.tolist()
    )
    assert collect_sorted_rows(formatter.audit(formatted)) == [
        (5, *digests(turns), len(template.render(ids)))
    ]


def test_empty_input(spark, formatter):
    assert (
        formatter.audit(
            formatter.format(create_text_df(spark, [], CONVERSATION_SCHEMA))
        ).collect()
        == []
    )
