"""Formatted conversations read back as they were. All turns here are made up for the test."""

import hashlib
from collections import defaultdict

from cinemetrics.llm import chats


def test_round_trip(spark):
    tricky = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<", "[", "s>", "/s>", "é😀\n\t", None, "", "x" * 100000, "<<s>[[/INST]]"]
    rows = [(c, t, ["user", "assistant", None, "sys[INST]\n"][(c + t) % 4], tricky[(3 * c + t) % len(tricky)], "x") for c in range(60) for t in range(c % 12 + 1)]
    rows += [(7, 0, "user", "same turn", "x"), (7, 0, "user", "same turn", "x"), (99, None, "assistant", "no number", "x")]
    rows += [(None, 1, "user", "no id", "x"), (None, 2, "assistant", "none", "x"), (0, 5, "user", "id 0", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    expected = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] is not None, (r[2] or "").encode(), r[3] is not None, (r[3] or "").encode())):
        expected[c].append((role or "", text or ""))
    made = chats.formatted(turns)
    assert {r.conv_id: chats.read_turns(r.formatted) for r in made.collect()} == expected
    for r in chats.digests(made).collect():
        learned = "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(expected[r.conv_id]), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in expected[r.conv_id]).encode()).hexdigest()
    assert chats.formatted(turns.limit(0)).count() == 0
