"""Recovered speakers on conversations made up for the test."""

import random

from barwise.llm import transcripts

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def chats(rng, count, turns=6):
    rows = []
    for conv in range(count):
        for turn in range(turns):
            asks = turn % 2 == 0
            text = " ".join(f"word{rng.randrange(99)}" for _ in range(6 if asks else 40)) + ("?" if asks else ".")
            rows.append((conv, turn, "user" if asks else "assistant", text, "x"))
    return rows


def test_missing_roles_are_recovered(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "SEGMENT_TURNS", 4)
    rng = random.Random(6)
    rows = chats(rng, 60) + [(900, t, r, x, p) for _, t, r, x, p in chats(rng, 1, 40)]
    hidden = [(c, t, None if (c + t) % 5 == 0 else r, x, p) for c, t, r, x, p in rows]
    out = transcripts.format_turns(spark.createDataFrame(hidden, SCHEMA)).collect()
    assert len(out) == len(rows)
    truth = {(c, t): (r, x) for c, t, r, x, _ in rows}
    right = sum(truth[r.conv_id, r.turn][0] == r.role for r in out)
    assert right >= 0.97 * len(out)
    assert all(truth[r.conv_id, r.turn][1] == r.text for r in out)


def test_markers_split_a_transcript(spark):
    rows = chats(random.Random(7), 20) + [
        (500, 0, None, "User: How are you?\nAssistant: Fine,\nthank you.\nUser: Good.", "x"), (501, None, None, None, "x"),
        (None, 0, "Human", "hi", "x"), (None, 0, "Human", "hi", "x")]
    out = transcripts.format_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    said = sorted((r.part, r.role, r.text) for r in out if r.conv_id == 500)
    assert said == [(0, "user", "How are you?"), (1, "assistant", "Fine,\nthank you."), (2, "user", "Good.")]
    assert [r.rendered for r in out if r.conv_id is None] == ["<|im_start|>user\nhi<|im_end|>\n"] * 2
    assert [r.text for r in out if r.conv_id == 501] == [""]


def test_words_that_look_like_markers_stay(spark):
    recipe = "Here you are.\nInstructions: stir well.\nQ: Is it hot?\nAnswer: yes.\nServe."
    rows = chats(random.Random(8), 20) + [
        (600, 0, "user", "Model: X200, is it good?", "x"), (600, 1, "assistant", recipe, "x"), (600, 2, "user", "User: Thanks", "x")]
    out = transcripts.format_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.turn, r.part, r.role, r.text) for r in out if r.conv_id == 600) == [
        (0, 0, "user", "Model: X200, is it good?"), (1, 0, "assistant", recipe), (2, 0, "user", "Thanks")]


def test_empty_table(spark):
    assert transcripts.format_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_turn_stored_very_often_counts_once(spark):
    from barwise.llm import transcripts
    rows = spark.range(100_000).selectExpr("1L conv_id", "id % 2 turn", "if(id % 2 = 0, 'user', 'assistant') role", "'Hi' text")
    model = transcripts.fit(rows)
    once = transcripts.fit(rows.distinct())
    assert (model.turn == once.turn).all() and (model.first == once.first).all()
