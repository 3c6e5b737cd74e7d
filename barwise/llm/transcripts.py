"""Chat transcripts: speakers recovered by a hidden Markov model, turns in one format.

Every line of a transcript is an observation: the speaker it is marked with, if any, and
what the line looks like. Speakers are the hidden states. Probabilities are counts over
the marked lines of the whole table, and the likeliest speakers of all lines come from
the Viterbi recursion. A long conversation is cut into segments: each first tells how it
leads from any speaker to any other, a pass over segments fixes the speakers at their
borders, then segments are decoded side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

ROLES = ["system", "user", "assistant"]
SEGMENT_TURNS = 256
ROOM_SEGMENTS = 2000
# A line without a marker changes the speaker within a turn so rarely.
CHANGE_WITHIN = 1e-4
# A marker names the right speaker with this probability.
MARKER_RIGHT = 0.999
# The role a turn is stored with names the speaker of each of its lines so surely that
# neither markers nor the order of speakers outweigh it.
ROLE_RIGHT = 1 - 1e-12
_NAMES = {"system": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
          "assistant": 2, "ai": 2, "bot": 2, "model": 2, "agent": 2, "answer": 2, "a": 2, "gpt": 2}
_MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|(?:im_start\|>)?|\[)?(" + "|".join(sorted(_NAMES, key=len, reverse=True)) +
                     r")(?:\*\*\s*:|:\s*\*\*|\|>|\]\s*:?|\s*:)\s*", re.IGNORECASE)
_LOOKS = 16


def known_role(role: str | None) -> int:
    """The speaker a role stands for, or -1."""
    return _NAMES.get((role or "").strip().lower(), -1)


def read_lines(text: str | None) -> tuple[list[str], list[int], list[int], list[int]]:
    """Lines of a turn; the length of the speaker marker each begins with; the speaker
    it names (-1: none); and a number for what the line looks like without it."""
    lines, cuts, marks, looks = [], [], [], []
    for k, line in enumerate((text or "").split("\n")):
        found = _MARKER.match(line)
        lines.append(line)
        cuts.append(found.end() if found else 0)
        marks.append(_NAMES[found[1].lower()] if found else -1)
        line = line[cuts[-1]:]
        words = len(line.split())
        looks.append((line.rstrip().endswith("?")) + 2 * (k > 0) + 4 * min(3, words // 12))
    return lines, cuts, marks, looks


class Model:
    """Log probabilities: ``first`` speaker, ``turn`` from speaker to speaker between
    turns, and ``look`` of a line by its speaker."""

    def __init__(self, first: np.ndarray, turn: np.ndarray, look: np.ndarray):
        self.first = np.log((first + 1) / (first + 1).sum())
        self.turn = np.log((turn + 0.1) / (turn + 0.1).sum(axis=1, keepdims=True))
        self.look = np.log((look + 1) / (look + 1).sum(axis=1, keepdims=True))
        n = len(ROLES)
        self.within = np.log(np.full((n, n), CHANGE_WITHIN) + np.eye(n) * (1 - n * CHANGE_WITHIN))
        self.marked = np.log(np.full((n, n), (1 - MARKER_RIGHT) / (n - 1)) + np.eye(n) * (MARKER_RIGHT - (1 - MARKER_RIGHT) / (n - 1)))
        self.known = np.log(np.full((n, n), (1 - ROLE_RIGHT) / (n - 1)) + np.eye(n) * (ROLE_RIGHT - (1 - ROLE_RIGHT) / (n - 1)))
        self.free = np.log(np.full((n, n), 1 / n))

    def step(self, new_turn: bool, role: int, mark: int, look: int) -> np.ndarray:
        """Score of going from each speaker (row) to each (column) and saying a line."""
        # Within a turn of unknown role, a marker is what changes the speaker.
        change = self.turn if new_turn else self.free if mark >= 0 and role < 0 else self.within
        score = change + self.look[:, look]
        if mark >= 0:
            score = score + self.marked[:, mark]
        return score + self.known[:, role] if role >= 0 else score


def viterbi(steps: list[np.ndarray], start: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Best score of ending at each state, and for each step the best state before."""
    score, back = start, []
    for step in steps:
        reach = score[:, None] + step
        back.append(reach.argmax(axis=0))
        score = reach.max(axis=0)
    return score, back


def trace(back: list[np.ndarray], last: int) -> list[int]:
    """The state at each step of the best way that ends at ``last``."""
    states = [last]
    for before in reversed(back):
        states.append(int(before[states[-1]]))
    return states[::-1]


def fit(turns: DataFrame) -> Model:
    """Count marked first speakers, speaker changes and line looks over all turns, first
    speakers and changes once for repeated turns.
    What comes to the driver is one small table of fixed size."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks = np.zeros((len(ROLES), _LOOKS), np.int64)
        for part in parts:
            for role, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                known = speaker = known_role(role)
                for mark, look in zip(*read_lines(text)[2:], strict=True):
                    speaker = mark if mark >= 0 and known < 0 else speaker
                    if speaker >= 0:
                        looks[speaker, look] += 1
        yield pa.RecordBatch.from_pydict({"role": np.repeat(np.arange(len(ROLES)), _LOOKS),
                                          "look": np.tile(np.arange(_LOOKS), len(ROLES)), "n": looks.ravel()})

    look = np.zeros((len(ROLES), _LOOKS))
    for r in turns.select("role", "text").mapInArrow(count, "role long, look long, n long").groupBy("role", "look").agg(F.sum("n").alias("n")).collect():
        look[r.role, r.look] = r.n
    names = F.create_map(*[F.lit(x) for pair in _NAMES.items() for x in pair])
    said = turns.select("conv_id", "turn", names[F.lower(F.trim("role"))].alias("speaker")).where("speaker is not null").distinct()
    after = said.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("speaker").alias("next"))
    pairs = said.join(after, ["conv_id", "turn"]).groupBy("speaker", "next").agg(F.count("*").alias("n")).collect()
    turn = np.zeros((len(ROLES), len(ROLES)))
    for r in pairs:
        turn[r.speaker, r.next] = r.n
    first = np.zeros(len(ROLES))
    for r in said.where("turn = 0").groupBy("speaker").count().collect():
        first[r.speaker] = r["count"]
    return Model(first, turn, look)


def format_turns(turns: DataFrame) -> DataFrame:
    """Canonical turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others
    are ignored): ``conv_id``, ``turn``, ``part``, ``role``, ``text`` and ``rendered``.

    A turn in which the speaker changes gives several parts, in order; every other
    turn gives part 0. A known role holds for its whole turn. A marker leaves the text
    where it names the speaker and the speaker changes or the role was unknown; nothing
    else does. A null or unknown role is recovered from the text and the other turns of
    the conversation; a null text is empty. Rows without conv_id are conversations of
    their own, without turn they come first, and repeated turns follow each other.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    model = fit(turns)
    segment = F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(0)).cast("long")
    lone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0)
    cut = turns.withColumns({"lone": lone, "segment": segment})
    rooms = 1 + turns.count() // (ROOM_SEGMENTS * 5)
    room = F.pmod(F.xxhash64("conv_id", "lone", "segment"), F.lit(rooms))
    key = ["conv_id", "lone", "segment"]
    long_ones = cut.where("segment != 0").select("conv_id").distinct().withColumn("long", F.lit(True))
    cut = cut.join(long_ones, "conv_id", "left").withColumn("room", room)

    def segments(table: pa.Table) -> Iterator[tuple[dict, list[dict], list[tuple], list[np.ndarray]]]:
        rows = table.sort_by([(c, "ascending") for c in [*key, "turn", "role", "text"]]).to_pylist()
        first = 0
        while first < len(rows):
            last = first
            while last < len(rows) and all(rows[last][c] == rows[first][c] for c in key):
                last += 1
            own = rows[first:last]
            read = [(known_role(r["role"]), *read_lines(r["text"])) for r in own]
            steps = [model.step(k == 0, role, mark, look) for role, _, _, marks, looks in read
                     for k, (mark, look) in enumerate(zip(marks, looks, strict=True))]
            yield rows[first], own, read, steps
            first = last

    def lead(table: pa.Table) -> pa.Table:
        out = []
        for head, _, _, steps in segments(table):
            ways = [viterbi(steps, np.where(np.arange(len(ROLES)) == k, 0.0, -np.inf))[0] for k in range(len(ROLES))]
            out.append({**{c: head[c] for c in key}, "ways": np.concatenate(ways).tolist()})
        return pa.Table.from_pylist(out, pa.schema([(c, pa.int64()) for c in key] + [("ways", pa.list_(pa.float64()))]))

    def border(table: pa.Table) -> pa.Table:
        """Speakers before and after each segment of one conversation."""
        rows = table.sort_by("segment").to_pylist()
        steps = [np.array(r["ways"]).reshape(len(ROLES), -1) for r in rows]
        score, back = viterbi(steps, start)
        states = trace(back, int(score.argmax()))
        return pa.Table.from_pylist(
            [{**{c: r[c] for c in key}, "before": a, "after": b}
             for r, a, b in zip(rows, states[:-1], states[1:], strict=True)],
            pa.schema([(c, pa.int64()) for c in [*key, "before", "after"]]))

    # The state before the first line is the one that most leads to the first speakers.
    start = np.array([float((model.first * np.exp(row)).sum()) for row in model.turn])
    schema = "conv_id long, lone long, segment long"
    ways = cut.where("long").groupBy("room").applyInArrow(lead, f"{schema}, ways array<double>")
    borders = materialize(ways.groupBy("conv_id").applyInArrow(border, f"{schema}, before long, after long"), "borders")

    def speak(table: pa.Table) -> pa.Table:
        out = []
        for head, own, read, steps in segments(table):
            begin = start if head["before"] is None else np.where(np.arange(len(ROLES)) == head["before"], 0.0, -np.inf)
            score, back = viterbi(steps, begin)
            states = iter(trace(back, int(score.argmax()) if head["after"] is None else head["after"]))
            # Before the first line of a conversation nobody has spoken.
            before = next(states)
            last = before if head["segment"] else -1
            for row, (role, lines, cuts, marks, _) in zip(own, read, strict=True):
                parts: list[tuple[int, list[str]]] = []
                for line, cut_at, mark in zip(lines, cuts, marks, strict=True):
                    speaker = next(states)
                    if mark == speaker and (role < 0 or speaker != last):
                        line = line[cut_at:]
                    last = speaker
                    if not parts or parts[-1][0] != speaker:
                        parts.append((speaker, []))
                    parts[-1][1].append(line)
                out += [{"conv_id": row["conv_id"], "turn": row["turn"], "part": k, "role": ROLES[speaker],
                         "text": "\n".join(said)} for k, (speaker, said) in enumerate(parts)]
        return pa.Table.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()),
                                                    ("role", pa.string()), ("text", pa.string())]))

    spoken = cut.join(borders, key, "left").groupBy("room").applyInArrow(
        speak, "conv_id long, turn long, part int, role string, text string")
    return spoken.withColumn("rendered", F.concat(
        F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")))
