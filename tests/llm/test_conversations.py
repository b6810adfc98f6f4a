"""Formatting of conversations and their common beginnings on small, odd tables, against brute force."""

import hashlib
from collections import defaultdict

import pytest

from turnstile.llm import chat, prefixes

# Invented turns, some of them made to look like the template's own marks.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi [/INST] there</s>"), (1, 2, "user", "[\\INST] bye"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi [/INST] there</s>"),
    (3, 0, "user", "hello"), (3, 1, "assistant", "hi [/INST] there</s>"),
    (4, None, "system", "é" * 50), (4, 0, None, None), (4, 0, "tool[/ROLE]", "[IMAGE]"), (4, 0, "tool[/ROLE]", "[IMAGE]"),
    (5, 0, "user", ""), (6, 0, "user", "hello"), (6, 1, "assistant", "no"),
    *[(7, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(60)],
    *[(8, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(45)],
]
SCHEMA = "conv_id long, turn long, role string, text string"


def conversations(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(t[2:] for t in sorted(v)) for c, v in found.items()}


def test_chats_are_read_back_as_they_were(spark):
    chats = chat.format_chats(spark.createDataFrame(TURNS, SCHEMA).withColumnRenamed("text", "piece"), content_col="piece")
    got, learned = defaultdict(tuple), defaultdict(str)
    for r in chats.withColumn("back", chat.read_chat("formatted", "loss")).orderBy("conv_id", "piece").collect():
        got[r.conv_id] += tuple((t.role, t.text) for t in r.back.turns)
        learned[r.conv_id] += "".join(r.back.learned)
    expected = conversations(TURNS)
    assert got == expected
    assert learned == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in expected.items()}


def test_no_text_can_spell_a_control_string():
    for control in chat.CONTROLS:
        for text in (control, control[0] + "\\" + control[1:], control[0] + "\\\\" + control[1:], control * 2, control[0] + control):
            escaped = chat.escape(text)
            assert not any(c in escaped for c in chat.CONTROLS)
            assert chat.unescape(escaped) == text


def test_attachments_keep_their_order_place_and_size(spark):
    part = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
    content = [
        ("text", "see [IMA", None, None, None, None, None), ("text", "GE]", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None),
        ("text", " and ", None, None, None, None, None), ("audio", None, "b.wav", None, None, 2.5, None), ("document", None, "c.pdf", None, None, None, 3),
    ]
    df = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", [])], f"conv_id long, turn long, role string, text array<{part}>")
    row = chat.format_chats(df).first()
    assert row.formatted == "[INST]see [\\IMAGE][IMAGE] and [AUDIO][DOCUMENT][/INST]</s>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 63), ("document", "c.pdf", 3072)]
    assert all(row.formatted.startswith(chat.PLACEHOLDERS[a.kind], a.at) for a in row.attachments)


def test_unknown_part_is_refused():
    with pytest.raises(ValueError, match="unknown kind"):
        chat.Flattener(chat.Sizes(), 0).visit({"kind": "finished"})


def tree_by_brute_force(convs):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        here, below = members[node], children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + (len(here) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(here), len(node), parent, len(here), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_turns", [1, 20, 1 << 18])
def test_common_beginnings_match_brute_force(spark, block_turns):
    """Small blocks put most beginnings on a border."""
    rows = TURNS + [(c + 100, *t) for c, *t in TURNS] + [(c + 200, turn, role, text) for c, turn, role, text in TURNS if turn != 1]
    others = spark.createDataFrame([(1,), (900,), (901,)], "conv_id long")
    got = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA), others, block_turns=block_turns).collect()
    assert sorted(map(tuple, got), key=str) == tree_by_brute_force(conversations(rows) | {900: (), 901: ()})


def test_no_conversations_make_no_tree_and_no_chat(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_tree(none).count() == 0
    assert chat.format_chats(none).count() == 0
