"""Parses free-form chat transcripts into turns with a hidden Markov model, and renders them in a canonical format.

Each role has two states: the first line of a turn and a continuation line. The observations are each line's speaker
marker, if any, and a few layout features. Viterbi decoding combines these with the role transition probabilities, so
it recovers speakers whose marker is unknown or missing, and isn't misled by a line such as "Note: ...".
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillworks.llm.arrays import sizes_to_offsets, make_list_array
from tillworks.llm.expressions import bind, prefix_sums
from tillworks.llm.tasks import make_text_udf

ROLES = ("user", "assistant", "system", "tool")
_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_ ]{0,23}"
# Matches markers such as "[user]", "<|user|>", "**User:**", "### Human:" and "Q:". Only the name is alphanumeric.
_SPEAKER_MARKER_PATTERN = rf"\A[ \t]*+(?:\[{_SPEAKER_NAME_PATTERN}\]:?|<\|?{_SPEAKER_NAME_PATTERN}\|?>|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|(?:[#>]++ *+)?{_SPEAKER_NAME_PATTERN}:(?!\S)) ?"
_NAME_BUCKETS = 4096
# Cardinality of each feature: speaker name, marker style, preceding blank line, line length, last character.
_FEATURE_CARDINALITIES = (1 + _NAME_BUCKETS, 3, 2, 12, 3)
_SMOOTHING = 0.5


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log probabilities.

    State ``2r`` starts a turn of role ``r`` and ``2r + 1`` continues it. The last row of ``transitions`` is the
    initial state distribution.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: list[np.ndarray]


def _split_lines(transcript: Column) -> Column:
    return when(transcript.rlike(r"\S"), split(transcript, r"\r?\n")).otherwise(array())


def _extract_line_features(lines: Column) -> Column:
    def extract_features(marker: Column, index: Column) -> Column:
        line = lines[index]
        name = lower(regexp_replace(marker, r"[^\p{L}\p{N}]", ""))
        return array(
            when(marker == "", 0).otherwise(1 + pmod(F.hash(name), lit(_NAME_BUCKETS))),
            when(marker == "", 0).when(marker.rlike(r"\A\s*\p{L}"), 1).otherwise(2),
            (coalesce(trim(get(lines, index - 1)), lit("")) == "").cast("int"),
            least(
                log2(length(line) + 1).cast("int"), lit(_FEATURE_CARDINALITIES[3] - 1)
            ),
            when(line.endswith("?"), 0).when(line.endswith("."), 1).otherwise(2),
        )

    return transform(
        transform(lines, lambda line: regexp_extract(line, _SPEAKER_MARKER_PATTERN, 0)),
        extract_features,
    )


def _smoothed_log_probs(
    counts: np.ndarray, possible: np.ndarray | bool = True
) -> np.ndarray:
    smoothed = (counts + _SMOOTHING / counts.shape[1]) * possible
    with np.errstate(divide="ignore"):
        return np.log(
            smoothed
            / np.maximum(smoothed.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        )


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in each ``transcript``, labelled by its ``openings``.

    ``openings`` lists the zero-based start ``line`` and the ``role`` of each turn, in order. Lines with a null or
    unknown role are ignored. Roles absent from the training data are never predicted, and with no training data
    every turn gets the first role.
    """
    num_states = 2 * len(roles)
    role_to_index = create_map(
        *(lit(item) for n, role in enumerate(roles) for item in (role, n))
    )
    lines_df = labelled_df.select(
        _split_lines(col("transcript")).alias("lines"), "openings"
    )
    lines_df = lines_df.select(
        _extract_line_features(col("lines")).alias("features"), "openings"
    )

    def build_turn_steps(turn: Column, index: Column) -> Column:
        prev_turn = get("openings", index - 1)
        next_turn = get("openings", index + 1)
        start_state = 2 * role_to_index[turn.role]
        num_lines = coalesce(next_turn.line, size("features")) - turn.line
        prev_turn_end_state = 2 * role_to_index[prev_turn.role] + (
            turn.line > prev_turn.line + 1
        ).cast("int")
        state_before_turn = when(index == 0, num_states).otherwise(prev_turn_end_state)

        def build_step(features: Column, line_offset: Column) -> Column:
            prev_state = when(line_offset == 0, state_before_turn).otherwise(
                start_state + (line_offset > 1).cast("int")
            )
            state = start_state + (line_offset > 0).cast("int")
            return struct(
                state.alias("state"), array_append(features, prev_state).alias("seen")
            )

        return transform(
            F.slice("features", turn.line + 1, greatest(num_lines, lit(0))), build_step
        )

    steps_df = lines_df.select(
        inline_outer(flatten(transform("openings", build_turn_steps)))
    )
    observations_df = steps_df.select(
        "state", posexplode("seen").alias("table", "value")
    ).dropna()
    count_tables = [
        np.zeros((num_states, cardinality))
        for cardinality in (*_FEATURE_CARDINALITIES, num_states + 1)
    ]
    for state, table_index, value, count in (
        observations_df.groupBy("state", "table", "value").count().collect()
    ):
        count_tables[table_index][state, value] = count

    target = np.arange(num_states)
    source = np.arange(num_states + 1)[:, None]
    is_observed = count_tables[0].sum(axis=1)[target - target % 2] > 0
    transition_mask = ((target % 2 == 0) | (target // 2 == source // 2)) & (
        is_observed if is_observed.any() else target < 2
    )
    return TranscriptModel(
        tuple(roles),
        _smoothed_log_probs(count_tables[-1].T, transition_mask),
        [*map(_smoothed_log_probs, count_tables[:-1])],
    )


def viterbi(
    transitions: np.ndarray, log_likelihoods: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely state sequence of each transcript in a batch. Ties resolve to the lower state."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    starts_by_length = starts[np.argsort(-lengths, kind="stable")]
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    best_scores = log_likelihoods.copy()
    backpointers = np.zeros(log_likelihoods.shape, np.int8)
    best_scores[starts[lengths > 0]] += transitions[-1]
    for step in range(1, len(active_counts)):
        lines = starts_by_length[: active_counts[step]] + step
        path_scores = best_scores[lines - 1, :, None] + transitions[:-1]
        backpointers[lines] = path_scores.argmax(axis=1)
        best_scores[lines] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        lines = starts_by_length[: active_counts[step]] + step
        states[lines - 1] = backpointers[lines, states[lines]]
    return states


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript`` into a ``turns`` column, an array of ``role`` and ``content`` structs.

    Content is stripped of the speaker marker and surrounding newlines. A null or blank transcript has no turns. Rows
    are parsed independently, so ids and duplicates have no effect.
    """

    def decode(_: pa.Array, features: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(features).to_numpy())
        feature_matrix = (
            features.flatten().flatten().to_numpy().reshape(-1, len(model.emissions))
        )
        log_likelihoods = sum(
            table.T[column] for table, column in zip(model.emissions, feature_matrix.T)
        )
        return make_list_array(
            offsets, viterbi(model.transitions, log_likelihoods, offsets)
        )

    decoded_states = make_text_udf(transcripts.sparkSession, decode, "array<int>")(
        "row.transcript", _extract_line_features(col("lines"))
    )
    lines_df = transcripts.drop("turns").select(
        struct("*").alias("row"), _split_lines(col("transcript")).alias("lines")
    )
    turn_starts = array_compact(
        transform("states", lambda state, line: when(state % 2 == 0, line))
    )

    def build_turns(starts: Column) -> Column:
        def build_turn(start: Column, index: Column) -> Column:
            turn_lines = F.slice(
                "lines",
                start + 1,
                coalesce(get(starts, index + 1), size("lines")) - start,
            )
            content = btrim(
                regexp_replace(
                    array_join(turn_lines, "\n"), _SPEAKER_MARKER_PATTERN, ""
                ),
                lit("\n"),
            )
            role = lit(list(model.roles))[shiftright(col("states")[start], 1)]
            return struct(role.alias("role"), content.alias("content"))

        return transform(starts, build_turn)

    return (
        lines_df.withColumn("states", decoded_states)
        .withColumn("turns", bind(turn_starts, build_turns))
        .select("row.*", "turns")
    )


def render_chat(turns: Column) -> Column:
    """Render the turns as ChatML ``text``, with ``trained`` spans marking the assistant's responses.

    Each span has a ``start`` and an exclusive ``end`` in code points. Control tokens in the content are escaped by
    inserting a space.
    """

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn.content, r"<\|(?=im_(?:start|end)\|>)", "<| ")
        header = concat(lit("<|im_start|>"), turn.role, lit("\n"))
        body = concat(content, lit("<|im_end|>\n"))
        return array(header, body)

    def assemble_chat(parts: Column) -> Column:
        def get_assistant_spans(offsets: Column) -> Column:
            def get_body_span(turn: Column, index: Column) -> Column:
                span = struct(
                    offsets[2 * index + 1].alias("start"),
                    (offsets[2 * index + 2] - 1).alias("end"),
                )
                return when(turn.role == "assistant", span)

            return array_compact(transform(turns, get_body_span))

        offsets = prefix_sums(
            array_prepend(transform(parts, lambda part: length(part)), 0)
        )
        return struct(
            array_join(parts, "").alias("text"),
            bind(offsets, get_assistant_spans).alias("trained"),
        )

    return bind(flatten(transform(turns, render_turn)), assemble_chat)
