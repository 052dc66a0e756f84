"""Formatted conversations are read back and compared with their rows."""

import hashlib

from tallyspark.llm.chat import example_digests, training_examples

# Turns made up for the test; several hold the format's own marks or escapes.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "[/INST]</s>"), (1, 2, "user", "<\\/s> <\\\\s> [\\INST]"),
    (2, 0, "user", None), (2, None, "system", "first"), (2, 1, "assistant", ""), (2, 2, "assistant", "zé\n\n"),
    (3, 0, "[INST]", "</s"), (3, 0, "[INST]", "</s"), (4, 5, None, "<"), (None, 1, "assistant", "no id\\<s>"),
    (5, 1, "assistant", "x" * 5000 + "<"), (5, 0, "user", "s>$1\\"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in example_digests(frame.repartition(3)).collect()}
    assert set(got) == {t[0] for t in TURNS}
    for conv, row in got.items():
        own = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(loss), digest(loss))
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert row.formatted_chars > sum(len(text) for *_, text in own)


def test_each_reply_has_all_turns_before_it(spark):
    frame = spark.createDataFrame(TURNS[:3] + [(1, 3, "assistant", "bye")],
                                  "conv_id long, turn long, role string, text string")
    first, second = sorted(training_examples(frame).collect(), key=lambda r: r.position)
    assert first.context == "[INST]user[/INST]hi</s>[INST]assistant[/INST]"
    assert first.reply == "[\\/INST]<\\/s>" and not first.closes
    assert second.context.startswith(first.context + first.reply + "</s>[INST]user[/INST]")
    assert second.reply == "bye" and second.closes
    assert training_examples(frame.limit(0)).count() == 0
