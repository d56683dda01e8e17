"""Formatted conversations can be read back, mark what is learned, and know which turns are in order."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyroster.llm.chat_format import INSTRUCTIONS, ChatTemplate, digest_conversations, format_conversations, in_conversation_order

SCHEMA = "conv_id long, turn long, role string, text string, state string, segments int"
# Made-up turns; some hold the template's own control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi [INST] </s>"), (1, 2, "assistant", "[\\/INST] \\ [\\\\/INST] <\\/s>"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 2, "user", "left open"),
    (3, 1, "assistant", "starts by itself"), (3, 0, None, "no role"), (3, 2, "critic [/ROLE]", "a role\nof its own"),
    (4, 5, "assistant", "B"), (4, 5, "assistant", "A"), (4, None, "user", "no place"),
    (None, 0, "user", "no conversation"), (5, 0, "user", "long " * 100_000), (5, 1, "assistant", "é🙂" * 50_000), (5, 1, "assistant", "é🙂" * 50_000),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("stored", [False, True])
def test_what_is_read_back_is_what_was_written(spark, tmp_path, stored):
    formatted = format_conversations(spark.createDataFrame([(*t, "x", 1) for t in TURNS], SCHEMA))
    if stored:
        formatted.write.parquet(str(tmp_path / "chats"))
        formatted = in_conversation_order(spark.read.parquet(str(tmp_path / "chats")))
    got = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text in TURNS:
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars >= sum(len(text) for *_, text in turns)
    assert {conv for conv, row in got.items() if row.valid} == {1}


def test_turns_out_of_order_are_marked(spark):
    rows = [(1, i, role, "x", "", 0) for i, role in enumerate(["user", "user", "assistant", "system", "user", "assistant"])]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("turn_no").collect()
    assert [r.in_order for r in formatted] == [True, False, True, False, True, True]
    assert [r.state for r in formatted] == ["asked", "asked", "answered", "answered", "asked", "answered"]
    assert [[s.loss for s in r.segments] for r in formatted[1:3]] == [[False], [False, True, False]]


def test_empty_table(spark):
    assert digest_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []


@given(st.lists(st.sampled_from(["[", "</", "\\", "INST]", "/INST]", "s>", "</s>", "[ROLE]", "/ROLE]", "a", "\n"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = INSTRUCTIONS.escape(text)
    assert INSTRUCTIONS.unescape(escaped) == text
    assert not any(control in escaped for control in INSTRUCTIONS.controls)


def test_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate({"user": "<<user>>"}, ("[", "]"), "</s>", {}, "new", frozenset())
