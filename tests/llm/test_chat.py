from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staysight.llm.chat import CONTROL, FOREIGN_CONTROLS, MARKERS, conversation_digests, escape, format_conversations, read_turns

PIECES = [*MARKERS, *FOREIGN_CONTROLS, "\\", "<", "[", "|", "s>", "INST]", "a", "é"]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_is_reversible(text):
    from staysight.llm.chat import unescape

    hidden = escape(text)
    assert unescape(hidden) == text and not any(control in hidden for control in MARKERS + FOREIGN_CONTROLS)
    assert all("\\" in found[0] for found in CONTROL.finditer(hidden))


def test_conversations_read_back(spark):
    # Chat turns made up for the test, with control strings as ordinary text.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|> hi\\ <\\|end|>"), (1, 2, "assistant", None), (1, 3, None, "x"),
            (2, None, "user", "no turn"), (2, 0, "assistant", "漢字 🎉\n"), (None, 0, "user", ""), (3, 0, "assistant", "same"),
            (3, 0, "assistant", "same"), (4, 0, "assistant", "long " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("start", F.lit("x"))
    formatted = format_conversations(turns.repartition(4))
    end = {}
    for r in sorted(formatted.collect(), key=lambda r: (str(r.conv_id), r.start)):
        assert r.start == end.get(r.conv_id, 0) and len(r.ids) == len(r.loss_mask)
        end[r.conv_id] = r.start + len(r.ids)
    found = {r.conv_id: r for r in conversation_digests(read_turns(formatted)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, r in found.items():
        own = sorted((t for t in rows if t[0] == conv_id), key=lambda t: -1 if t[1] is None else t[1])
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        text = "".join(f"<|turn|>{escape(t[2] or '')}<|body|>{escape(t[3] or '')}<|end|>" for t in own)
        assert r.formatted_chars == len(text)
    assert conversation_digests(read_turns(format_conversations(turns.limit(0)))).count() == 0
