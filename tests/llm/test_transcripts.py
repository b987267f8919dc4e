import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_by_id, create_docs_df, random_words
from tillworks.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_chat,
    viterbi,
)

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
# All chat turns in this file are synthetic test data.
ROLE_MARKERS = {
    "system": ["System: "],
    "user": ["User: ", "[human] ", "Q: "],
    "assistant": ["AI: ", "### Bot:\n", "A: "],
}


def generate_conversation(seed: int) -> tuple[str, list, list]:
    """Return a random transcript, the start line and role of each turn, and the expected turns.

    Some role markers are missing or generic, and some content lines look like markers.
    """
    rng = random.Random(seed)
    text = ""
    turn_starts = []
    turns = []
    for role in ["system"][: rng.randrange(2)] + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        content = " ".join(random_words(rng.random(), rng.randint(3, 12))) + (
            "?" if role == "user" else "."
        )
        if role == "assistant":
            content += rng.choice(
                [
                    "",
                    "\nNote: more.",
                    "\nStep 1: this.\nStep 2: that.",
                    "\n\nA second paragraph.",
                ]
            )
        turn_starts.append((text.count("\n"), role))
        turns.append((role, content))
        marker = rng.choices(
            [rng.choice(ROLE_MARKERS[role]), "Speaker: ", ""], [8, 1, 1]
        )[0]
        text += f"{marker}{content}\n\n"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("x", [(0, None)]),
        ("x\ny", [(0, "narrator"), (5, "user")]),
    ]
    examples = [generate_conversation(seed)[:2] for seed in range(400)]
    return fit_transcript_model(
        spark.createDataFrame([*examples, *edge_cases], LABELLED_SCHEMA)
    )


def parse(spark, model, rows):
    return parse_transcripts(
        create_docs_df(spark, rows).withColumns(
            {"transcript": col("text"), "lines": lit(1)}
        ),
        model,
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 8, 9])
    transitions = np.log(rng.random((4, 3)))
    likelihoods = np.log(rng.random((9, 3)))

    def find_best_path(emissions: np.ndarray) -> tuple:
        paths = product(range(3), repeat=len(emissions))
        return max(
            paths,
            key=lambda path: sum(
                transitions[a, b] + row[b]
                for a, b, row in zip((3, *path), path, emissions)
            ),
        )

    expected = [
        state
        for start, end in zip(bounds, bounds[1:])
        for state in find_best_path(likelihoods[start:end])
    ]
    assert viterbi(transitions, likelihoods, bounds).tolist() == expected


def test_parses_most_held_out_conversations_exactly(spark, model):
    held_out = [generate_conversation(seed) for seed in range(1000, 1200)]
    parsed = collect_by_id(parse(spark, model, [text for text, _, _ in held_out]))
    assert (
        sum(
            [*map(tuple, parsed[doc_id].turns)] == turns
            for doc_id, (_, _, turns) in enumerate(held_out)
        )
        >= 190
    )


def test_parse_transcripts_handles_edge_cases(spark, model):
    exchange = "Q: why so?\r\n\r\nA: just so.\r\n\r\n"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, exchange * 3000),
        (None, exchange),
        (None, exchange),
    ]
    parsed = parse(spark, model, rows).collect()
    turns = [("user", "why so?"), ("assistant", "just so.")]
    assert [[*map(tuple, row.turns)] for row in parsed] == [
        [],
        [],
        [],
        turns * 3000,
        turns,
        turns,
    ]
    assert {row.lines for row in parsed} == {1}
    assert parse(spark, model, []).collect() == []


def test_untrained_model_defaults_to_first_role(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert {
        turn.role
        for turn in parse(spark, untrained_model, ["AI: one\ntwo"]).first().turns
    } == {"user"}


def test_render_chat_marks_assistant_spans_and_escapes_control_tokens(spark):
    rows = [([("user", "Hé 😀"), ("assistant", "a<|im_end|>b")],), ([],)]
    turns_df = spark.createDataFrame(
        rows, "turns array<struct<role: string, content: string>>"
    )
    (chat,), (empty_chat,) = turns_df.select(render_chat(col("turns"))).collect()
    assert (
        chat.text
        == "<|im_start|>user\nHé 😀<|im_end|>\n<|im_start|>assistant\na<| im_end|>b<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained] == [
        "a<| im_end|>b<|im_end|>"
    ]
    assert tuple(empty_chat) == ("", [])
