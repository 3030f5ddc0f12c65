"""Transcripts to chat turns: who speaks each line, by a hidden Markov model.

The hidden state of a line is its speaker's role and whether the line opens a turn or goes
on with it.  What is observed is the line's speaker marker, if any, and a few features
of its form.  Viterbi's algorithm finds the likeliest roles of all lines of a transcript
together, so a line without a marker, or with an unknown name, gets its role from the
lines around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROLES = ["system", "user", "assistant"]
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
#: Labelled transcripts used for learning, in the order of a hash of their id.
MAX_LABELLED = 2_000

#: A speaker marker at the start of a line: <|name|>, [name], ### name: or name:.
MARKER = re.compile(r"\s*(?:<\|([\w ]{1,24})\|>|\[([\w ]{1,24})\]|#{1,4} *([\w ]{1,24}):|([\w ]{1,24}):)\s?")
_NAMED = {"system": "system", "instructions": "system", "user": "user", "human": "user", "question": "user", "q": "user",
          "customer": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant"}


def features(line: str, number: int) -> tuple[str, ...]:
    """What the model sees of a line."""
    m = MARKER.match(line)
    name = next(filter(None, m.groups()), "").strip().lower() if m else ""
    body = line[m.end():] if m else line
    return (("marker", _NAMED.get(name, "name") if m else "none"), ("question", str(body.rstrip().endswith("?"))),
            ("length", str(min(5, len(body) // 80))), ("first", str(number == 0)))


@dataclass
class RoleModel:
    start: list[float]
    move: list[list[float]]
    seen: list[dict[tuple[str, str], float]]
    unseen: float

    def roles(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line."""
        best, back = self.start, []
        for k, line in enumerate(lines):
            sees = [sum(s.get(f, self.unseen) for f in features(line, k)) for s in self.seen]
            if k == 0:
                best = [a + b for a, b in zip(self.start, sees, strict=True)]
                continue
            steps = [max((best[i] + self.move[i][j], i) for i in range(len(STATES))) for j in range(len(STATES))]
            back.append([i for _, i in steps])
            best = [score + see for (score, _), see in zip(steps, sees, strict=True)]
        path = [max(range(len(STATES)), key=best.__getitem__)] if lines else []
        for previous in reversed(back):
            path.append(previous[path[-1]])
        return path[::-1]


def fit_roles(labelled: list[tuple[str, list[str], list[bool]]]) -> RoleModel:
    """Smoothed log frequencies from transcripts with each line's role and whether it opens a turn."""
    starts, moves, seen, totals = Counter(), defaultdict(Counter), defaultdict(Counter), Counter()
    for text, roles, opens in labelled:
        states = [STATES.index(x) for x in zip(roles, opens, strict=True)]
        starts[states[0]] += 1
        for a, b in zip(states, states[1:], strict=False):
            moves[a][b] += 1
        for k, (line, state) in enumerate(zip(text.split("\n"), states, strict=True)):
            totals[state] += 1
            seen[state].update(features(line, k))
    n = range(len(STATES))
    odds = lambda count, total: math.log((count + 0.1) / (total + 1))
    start = [odds(starts[i], len(labelled)) if STATES[i][1] else -1e6 for i in n]
    move = [[-1e6 if not STATES[j][1] and STATES[i][0] != STATES[j][0] else odds(moves[i][j], sum(moves[i].values())) for j in n]
            for i in n]
    return RoleModel(start, move, [{f: odds(c, totals[i]) for f, c in seen[i].items()} for i in n], math.log(1e-3))


def learn_roles(labelled: DataFrame) -> RoleModel:
    """A model from `labelled`: transcript_id, text, roles and opens (arrays, one entry for each line)."""
    rows = (labelled.where("text is not null and size(roles) > 0").orderBy(F.xxhash64("transcript_id"), "transcript_id")
            .limit(MAX_LABELLED).select("text", "roles", "opens").coalesce(1).collect())
    return fit_roles([tuple(r) for r in rows])


def turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, content) of each turn; speaker markers are taken off."""
    out: list[tuple[str, list[str]]] = []
    lines = text.split("\n") if text else []
    for line, state in zip(lines, model.roles(lines), strict=True):
        role, opens = STATES[state]
        if opens or not out:
            m = MARKER.match(line)
            out.append((role, [line[m.end():] if m else line]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(body)) for role, body in out]


def render(found: list[tuple[str, str]]) -> str:
    """The canonical form of a chat."""
    return "".join(f"<|{role}|>\n{body}\n<|end|>\n" for role, body in found)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Turns of each transcript.

    `transcripts` has transcript_id and text.  Returns transcript_id, n_turns, roles (of the
    turns) and chat, the canonical rendering.  A null or empty text has no turns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(t.as_py() or "", model) for t in batch["text"]]
            yield pa.record_batch({
                "transcript_id": batch["transcript_id"], "n_turns": pa.array([len(f) for f in found], pa.int64()),
                "roles": pa.array([[r for r, _ in f] for f in found], pa.list_(pa.string())),
                "chat": pa.array([render(f) for f in found], pa.string())})

    return transcripts.select(F.col("transcript_id").cast("string"), "text").mapInArrow(
        run, "transcript_id string, n_turns long, roles array<string>, chat string")
