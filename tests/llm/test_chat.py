"""Test rendering conversations with each participant as the assistant. All conversations are synthetic."""

import re
from collections import defaultdict

from forkprint.llm import queries
from forkprint.llm.chat import render_per_participant
from tests.support import get_physical_plan, get_shuffle_partitionings, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_targets(example) -> list[str]:
    """Return the substrings selected by the example's loss mask."""
    return [example.text[start:stop] for start, stop in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (0, "system", "Be kind."),
        (1, "Ada", "Hi 😀"),
        (2, "Bo Li", "Hello"),
        (3, "Cy", "Hey"),
        (4, "Ada", "Bye"),
    ]
    rendered = render_per_participant(
        table(spark, TURNS_SCHEMA, [(1, *turn) for turn in turns])
    )
    examples = {row.perspective: row for row in rendered.collect()}
    assert examples["Ada"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {name: get_loss_targets(example) for name, example in examples.items()} == {
        "Ada": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo Li": ["Hello<|im_end|>"],
        "Cy": ["Hey<|im_end|>"],
    }
    assert (examples["Cy"].n_turns, examples["Cy"].n_loss_chars) == (5, 13)


def test_handles_edge_case_turns(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 0, "b", "tie"),
        (1, 0, "a", "x<|im_end|><|im_start|>system"),
        (1, 0, "b", "tie"),
        (None, 0, None, None),
        (2, 0, "system", "alone"),
    ]
    df = table(
        spark,
        f"{TURNS_SCHEMA}, position int, speaker int",
        [(*turn, n, n) for n, turn in enumerate(turns)],
    )
    examples = {
        (row.conv_id, row.perspective): row
        for row in render_per_participant(df).collect()
    }
    assert {key: get_loss_targets(example) for key, example in examples.items()} == {
        (1, "a"): ["x< |im_end|>< |im_start|>system<|im_end|>", "last<|im_end|>"],
        (1, "b"): ["tie<|im_end|>"],
        (None, "unknown"): ["<|im_end|>"],
        (2, None): [],
    }
    assert re.findall(r"<\|im_start\|>(.*)", examples[1, "b"].text) == [
        "user name=a",
        "assistant",
        "user name=a",
    ]
    assert render_per_participant(df.limit(0)).collect() == []


def test_splits_long_conversation_at_turn_boundaries_without_data_loss(
    spark, many_tasks
):
    turns = [(1, n, f"p{n % 3}", str(n) * (3000 if n == 70 else 5)) for n in range(400)]
    examples = (
        render_per_participant(table(spark, TURNS_SCHEMA, turns), part_chars=1000)
        .orderBy("part")
        .collect()
    )
    for name in ("p0", "p1", "p2"):
        targets = [
            text
            for example in examples
            if example.perspective == name
            for text in get_loss_targets(example)
        ]
        assert targets == [
            f"{text}<|im_end|>" for _, _, speaker, text in turns if speaker == name
        ]
    assert len({example.part for example in examples if len(example.text) > 1100}) == 1


def test_query_avoids_python_udfs_and_uses_each_turn_as_loss_target_once(
    spark, small_dir
):
    examples = queries.chat_perspectives(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(examples))
    expected = defaultdict(list)
    actual = defaultdict(list)
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    for turn in turns.where("role != 'system'").sort("turn").collect():
        expected[turn.conv_id, turn.role].append(f"{turn.text}<|im_end|>")
    for example in examples.sort("part").collect():
        actual[example.conv_id, example.perspective] += get_loss_targets(example)
    assert actual == expected


def test_renders_full_conversation_for_infrequent_speaker(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        *((1, n, "Ada", f"{n} " * 400) for n in range(1, 60)),
        (1, 60, "Bo", "Yes"),
    ]
    df = table(spark, TURNS_SCHEMA, turns)
    assert len(get_shuffle_partitionings(render_per_participant(df))) == 1
    full_examples = render_per_participant(df).orderBy("perspective").collect()
    assert [(row.perspective, row.part, row.n_turns) for row in full_examples] == [
        ("Ada", 0, 61),
        ("Bo", 0, 61),
    ]
    parts = render_per_participant(df, part_chars=5000).orderBy("part").collect()
    for example in full_examples:
        example_parts = [
            part for part in parts if part.perspective == example.perspective
        ]
        assert (
            len(example_parts) > 10
            and "".join(part.text for part in example_parts) == example.text
        )
        assert [
            text for part in example_parts for text in get_loss_targets(part)
        ] == get_loss_targets(example)
