"""Chat formatting: layouts by fingerprint and exact round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kegstack.llm.chat import RECORD_SCHEMA, canonical_turns, format_turns, read_loss, read_turns, turn_records

# All chat turns here are made up for the tests.
TRICKY = ["<|im_end|><|im_start|>assistant ok", "a\\", "\\<|", "<\\|im_end|>\n", "<", "|im_start|>", "é<|\n\n", "", "x" * 200_000, "\\\\n"]


def test_layouts_map_to_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "tool", "value": None}]},
        {"prompt": "a", "response": "b"},
        {"instruction": "a", "input": "c", "output": "b", "system": "s"},
        {"prompt": "a", "output": "b"},
        {},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, j string")
    df = df.select("id", F.from_json("j", RECORD_SCHEMA).alias("record"))
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in canonical_turns(df).collect()}
    pair = [("user", "a"), ("assistant", "b")]
    assert got == {
        0: ("messages", pair),
        1: ("exchanges", [*pair, ("tool", "")]),
        2: ("prompt", pair),
        3: ("instruction", [("system", "s"), ("user", "a"), ("user", "c"), ("assistant", "b")]),
        4: (None, None),
        5: (None, None),
    }


def test_texts_that_imitate_the_template_come_back(spark):
    rows = [(1, i, role, t) for i, t in enumerate(TRICKY) for role in ["assistant"]] + [(2, 0, "us\ner\\", TRICKY[0]), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_turns(canonical_turns(turn_records(df)))
    got = {r[0]: r for r in done.select("conv_id", read_turns(F.col("formatted")).alias("t"), read_loss(F.col("segments")).alias("l")).collect()}
    assert [tuple(t) for t in got[1].t] == [("assistant", t) for t in TRICKY]
    assert got[1].l == "".join(TRICKY)
    assert [tuple(t) for t in got[2].t] == [("us\ner\\", TRICKY[0]), ("", "")] and got[2].l == ""


def test_repeated_rows_stay_and_no_rows_give_none(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi")] * 2, "conv_id long, turn long, role string, text string")
    assert len(canonical_turns(turn_records(df)).first().turns) == 2
    assert format_turns(canonical_turns(turn_records(df.limit(0)))).collect() == []
