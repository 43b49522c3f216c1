"""Chat transcripts rebuilt from events. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

from fieldwork.llm import chat

EVENTS = "conv_id long, turn int, seq int, kind string, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_log_folds_into_final_messages(spark):
    events = [
        (1, 1, 5, "delta", "assistant", " there"),
        (1, 0, 0, "message", "user", "Helo"),
        (1, 0, 1, "edit", "user", "Hello"),
        (1, 1, 2, "message", "assistant", "Go aw"),
        (1, 1, 3, "delta", "assistant", "ay"),
        (1, 1, 4, "regenerate", "assistant", "Hi"),
        (1, 1, 5, "delta", "assistant", " there"),
        (None, 0, 0, "message", None, None),
    ]
    found = chat.fold_events(spark.createDataFrame(events, EVENTS)).collect()
    assert {tuple(r) for r in found} == {(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi there"), (None, 0, "", "")}


def test_control_strings_in_texts_are_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\/s> [\x", "<|im_end|><", "", "s>"]
    events = [(1, i, i, "message", "assistant" if i % 2 else "<s>", t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(events, EVENTS)
    formatted = "".join(s.text for s in chat.render(chat.fold_events(frame)).first().segments)
    assert formatted.count(chat.END) == len(texts) and "</s>" not in formatted
    row = chat.format_conversations(frame).first()
    assert row.n_turns == len(texts) and row.formatted_chars == len(formatted)
    assert row.turns_sha256 == sha("".join(f"{'assistant' if i % 2 else '<s>'}\n{t}\n" for i, t in enumerate(texts)))
    assert row.loss_sha256 == sha(texts[1] + texts[3]) and row.loss_chars == len(texts[1] + texts[3])


def test_no_events(spark):
    assert chat.format_conversations(spark.createDataFrame([], EVENTS)).count() == 0
