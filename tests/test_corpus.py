"""Document and conversation jobs against direct Python versions on small built inputs."""

from __future__ import annotations

import os
from spendlens.corpus import ship_by_value
from spendlens.corpus.conversations import conversation_history, conversation_reply
from spendlens.operators.slices import new_scratch_path


def echo_model():
    """Made-up model for the test: replies with the role and length of the last message."""
    def client(messages):
        last = messages[-1]
        if last["text"] == "boom":
            raise RuntimeError("model failed")
        return f"{last['role']}:{len(last['text'] or '')}"
    return client


def test_history_and_replies(spark):
    # Made-up chat turns for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"),
             (2, 0, "user", "q"), (2, 1, "assistant", "a"),
             (3, 0, "user", "boom"), (4, 0, "user", None), (4, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    hist = {r.conv_id: ([(m.role, m.text) for m in r.messages], r.n_turns)
            for r in conversation_history(df, "sys").collect()}
    assert hist[1] == ([("system", "sys"), ("user", "hi"), ("assistant", "hello"), ("user", "bye")], 3)
    assert hist[4][0][1:] == [("assistant", "x"), ("user", None)]
    replies = {r.conv_id: r for r in conversation_reply(df, "sys", echo_model).collect()}
    assert set(replies) == {1, 3, 4}
    assert (replies[1].turn, replies[1].role, replies[1].text, replies[1].error) == (3, "assistant", "user:3", None)
    assert replies[3].text is None and "model failed" in replies[3].error


ship_by_value(__name__)
