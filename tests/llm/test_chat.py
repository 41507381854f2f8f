"""Chat formatting: exact round trips of made-up conversations in every layout."""

import hashlib
import json

from pyspark.sql import functions as F

from labelscope.llm.chat import CONTROL_STRINGS, conversation_digests, format_chats, read_turns

ODD = ["</s>[INST] ok [/INST]", "<\\|im_end|>\n", "<\\\\\\s> <<SYS>> <", "", "é😀 $1 \\", "".join(CONTROL_STRINGS * 2), "x" * 100_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back_whole(spark):
    rows = [(i, t, ("user", "assistant", "system", None, "a b\n<s>")[(i + t) % 5], ODD[(i * 3 + t) % 7], "extra") for i in range(20) for t in range(i % 6 + 1)]
    rows += [(30, None, "assistant", None, "x"), (30, 1, "user", "b", "x"), (30, 1, "user", "a", "x"), (30, 1, "user", "a", "x"), (None, 0, "assistant", "hi", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    chats = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    assert got.keys() == chats.keys()
    for key, turns in chats.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[key].n_turns == len(turns)
        assert got[key].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), sha(learned))
        assert got[key].formatted_chars >= sum(len(t) for _, t in turns) + 24 * len(turns)
    assert conversation_digests(df.where("false")).collect() == []


def test_layouts_become_the_same_turns(spark, tmp_path):
    records = [
        {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a", "id": 5}, {"instruction": "q", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a", "weight": 1}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "input": "more", "output": "a"}, {"prompt": "q"}, {"messages": []},
    ]
    path = tmp_path / "records.json"
    path.write_text("\n".join(json.dumps({"n": i, **r}) for i, r in enumerate(records)))
    chats = format_chats(spark.read.json(str(path)))
    got = {r.n: r.turns and [tuple(t) for t in r.turns] for r in chats.select("n", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert all(got[i] == [("user", "q"), ("assistant", "a")] for i in range(5))
    assert got[5] == [("user", "q\n\nmore"), ("assistant", "a")] and got[6] is None and got[7] == []


def test_mixed_lists_and_extra_columns(spark, tmp_path):
    """Made-up records whose lists name their texts differently, or stand beside other filled columns."""
    said = lambda *names: [{"role": r, n: t} for r, t, n in zip(("user", "assistant"), "qa", names)]
    records = [
        {"messages": said("content", "content")}, {"messages": said("text", "text")}, {"messages": said("content", "text")},
        {"messages": said("text", "text"), "prompt": "x", "system": "y"},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}], "prompt": "x", "messages": []},
        {"prompt": "q", "completion": "a", "messages": []}, {"messages": []}, {"messages": [{"role": "user"}]},
    ]
    path = tmp_path / "records.json"
    path.write_text("\n".join(json.dumps({"n": i, **r}) for i, r in enumerate(records)))
    chats = format_chats(spark.read.json(str(path)))
    got = {r.n: r.turns and [tuple(t) for t in r.turns] for r in chats.select("n", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert all(got[i] == [("user", "q"), ("assistant", "a")] for i in range(6)), got
    assert got[6] == [] and got[7] == [("user", "")]


def test_no_control_string_survives_inside_a_text(spark):
    df = spark.createDataFrame([("".join(CONTROL_STRINGS), "a")], "prompt string, completion string")
    formatted = format_chats(df).first().formatted
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 2
    assert not any(c in formatted for c in CONTROL_STRINGS[2:])
