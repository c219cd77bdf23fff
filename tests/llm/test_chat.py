"""Chat formatting: every conversation reads back as it was.  The turns are made up."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from retailspark.llm import chat as C

PIECES = ["###", "#", "</turn>", "</turn", " </turn>\n", "\\", "\\\\", ": ", "*", "<", "### user: ", "é", "\n", " ", "a", "\r\n"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_round_trip(turns):
    rendered = [C.render(role, text) for role, text in turns]
    assert C.parse("".join(r[0] for r in rendered)) == turns
    for (formatted, start, end), (_, text) in zip(rendered, turns):
        assert text == (C.unescape(formatted[start:end]) if formatted[start - 3] == "*" else formatted[start:end])


def test_plain_text_is_not_escaped():
    assert C.render("user", "a \\ # b")[0] == "### user: a \\ # b </turn>\n"


def test_digests_of_whole_conversations(spark, monkeypatch):
    monkeypatch.setattr(C, "PART_CHARS", 50)
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), "".join(rng.choices(PIECES, k=9))) for c in range(30) for t in range(rng.randint(1, 9))]
    rows += [(5, t, "assistant", f"turn {t}") for t in range(100, 900)] + [(None, 0, "user", None)] + [(40, 1, "assistant", "twice")] * 2
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int")
    found = {r.conv_id: r for r in C.conversation_digests(C.format_conversations(table)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.conversation_digests(C.format_conversations(table)).collect() == []
