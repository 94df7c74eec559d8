"""Recovering the turns of plain-text chat transcripts with a hidden Markov model.

The speaker of every line is hidden; what shows is the marker in front of it
("User:", "AI>") and the shape of the line.  Counts over labelled turns give
the model, the Viterbi path gives each line's speaker, and the turns are
rendered in one canonical form.

A transcript may come in pieces of bounded size.  Each piece is first reduced to
the best score between every state before it and every state at its end; these
small tables are combined per transcript, which fixes the states at the borders,
and then each piece is decoded by itself.  The path is that of the whole transcript.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.llm.columns import SPACED_WORD, column, store

ROLES = ("system", "user", "assistant")
#: A hidden state is a role and whether the line opens a turn.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
#: Stands for the state before the first line of a transcript.
START = len(STATES)
#: A short name, then a colon or an angle bracket.
MARKER = r"^\s*[\[<*#]*([A-Za-z]{1,12})[\]*]*\s*[:>]\s*"
QUESTION = r"\?\s*$"
#: Marker names share this many counters, which bounds the model however many names there are; the next one is for no marker.
SLOTS = 1 << 16
#: Pieces of a transcript whose borders are settled in one step.
FAN = 64


def line_feature(line: str) -> tuple[int, str, int]:
    """(slot of the marker's name, shape, characters up to the end of the marker) of a line."""
    found = re.match(MARKER, line, re.ASCII)
    ends = "?" if re.search(QUESTION, line, re.ASCII) else "."
    size = int(math.log2(min(len(line), 4000) // 200 + 1))
    return zlib.crc32(found[1].lower().encode()) % SLOTS if found else SLOTS, f"{ends}{size}", found.end() if found else 0


def joined_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Best scores over two neighbouring pieces from those of each (rows: state before, columns: last state)."""
    return (one[:, :, None] + other[None, :START]).max(axis=1)


def border_states(pieces: list[np.ndarray], before: int, last: int | None) -> list[int]:
    """The state at the end of every piece on the best path from ``before`` to ``last`` (None: any)."""
    score, back = pieces[0][before], []
    for piece in pieces[1:]:
        paths = score[:, None] + piece[:START]
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0)
    ends = [int(score.argmax()) if last is None else last]
    for came_from in reversed(back):
        ends.append(int(came_from[ends[-1]]))
    return ends[::-1]


@dataclass(frozen=True)
class SpeakerModel:
    """Logarithms of the probabilities of state changes (last row: first states) and of line features.

    ``spoken`` tells which marker names stand for a speaker rather than open the text.
    """

    change: np.ndarray
    names: np.ndarray
    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    spoken: np.ndarray

    def line_scores(self, lines: list[str]) -> list[np.ndarray]:
        """Per line, the scores of every state by the state before."""
        features = [line_feature(x) for x in lines]
        return [self.change + self.names[slot] + self.shapes.get(shape, self.unseen) for slot, shape, _ in features]

    def piece_scores(self, lines: list[str]) -> np.ndarray:
        """Best score of the lines for every state before them and every last state."""
        first, *rest = self.line_scores(lines)
        for now in rest:
            first = joined_scores(first, now)
        return first

    def speakers(self, lines: list[str], before: int = START, last: int | None = None) -> list[int]:
        """The most likely state of every line (Viterbi)."""
        return border_states(self.line_scores(lines), before, last)

    def text_start(self, line: str) -> int:
        """Where the text of a turn's first line starts, after its speaker marker."""
        slot, _, end = line_feature(line)
        return end if slot < SLOTS and self.spoken[slot] else 0


def fit_speakers(lines: DataFrame) -> SpeakerModel:
    """Model from labelled lines (role, opens, previous_role, marked, line).

    ``previous_role`` is that of the turn before on a turn's first line, null
    on the first line of a transcript; ``marked`` tells whether a speaker marker
    stands before the line's text.  All lines and all marker names are counted
    on the cluster; SLOTS counters per state reach the session.  Lines of unknown
    roles are left out, and without any lines all paths are equally likely.
    """
    known = lines.where(F.col("role").isin(*ROLES) & F.col("line").isNotNull())
    state = F.array_position(F.array(*[F.lit(r) for r in ROLES]), F.col("role")) * 2 - F.when(F.col("opens"), 2).otherwise(1)
    name = F.lower(F.regexp_extract("line", MARKER, 1))
    size = F.floor(F.log2(F.floor(F.least(F.length("line"), F.lit(4000)) / 200) + 1)).cast("string")
    before = F.when(F.col("previous_role").isNull() | F.col("previous_role").isin(*ROLES), F.col("previous_role")).otherwise("")
    known = known.select(
        state.cast("int").alias("state"), before.alias("before"), F.coalesce("marked", F.lit(False)).alias("marked"),
        F.when(name == "", SLOTS).otherwise(F.crc32(name) % SLOTS).cast("int").alias("slot"),
        F.concat(F.when(F.col("line").rlike(QUESTION), "?").otherwise("."), size).alias("shape"))

    change = np.full((START + 1, START), 0.1)
    totals, shapes = np.ones(START), defaultdict(lambda: np.full(START, 0.1))
    for r in known.groupBy("state", "before", "shape").count().collect():
        now, count = r["state"], r["count"]
        totals[now] += count
        shapes[r["shape"]][now] += count
        if not STATES[now][1]:
            # A continuing line follows the turn's first line or another continuing one.
            change[[now - 1, now], now] += count
        elif r["before"] is None:
            change[START, now] += count
        elif r["before"]:
            change[[STATES.index((r["before"], opens)) for opens in (True, False)], now] += count

    names, spoken = np.zeros((SLOTS + 1, START)), np.zeros(SLOTS + 1, bool)
    counts = [F.count_if(F.col("state") == k).alias(f"n{k}") for k in range(START)]
    for slot, marked, *seen in known.groupBy("slot").agg(F.count_if("marked"), *counts).collect():
        names[slot], spoken[slot] = seen, 2 * marked > sum(seen)
    # A name never seen is as likely in a state as markers are there at all.
    usual = np.vstack([np.broadcast_to(names[:SLOTS].sum(axis=0), (SLOTS, START)), names[SLOTS:]])
    names = (names + (usual + 0.1) / totals) / totals
    return SpeakerModel(np.log(change / change.sum(axis=1, keepdims=True)), np.log(names).astype(np.float32),
                        {s: np.log(n / totals) for s, n in shapes.items()}, np.log(0.1 / totals), spoken)


def piece_borders(pieces: DataFrame) -> DataFrame:
    """(chat, part, key, before, last, final): the states around every piece on the best path of its transcript.

    ``pieces`` is a written table (chat, part, key, scores).  FAN neighbouring
    pieces are combined at a time, level by level, so no task holds a long
    transcript's pieces.
    """
    highest = pieces.agg(F.max("part")).first()[0] or 0
    groups = pieces.groupBy("chat", F.floor(F.col("part") / FAN).alias("above")).agg(
        F.sort_array(F.collect_set(F.struct("part", "key", "scores"))).alias("held"))
    chat = pieces.schema["chat"].dataType.simpleString()

    def tables(held) -> list[np.ndarray]:
        return [np.asarray(h["scores"], float).reshape(START + 1, START) for h in held]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = []
            for held in batch["held"]:
                whole, *rest = tables(held)
                for piece in rest:
                    whole = joined_scores(whole, piece)
                scores.append(whole.ravel())
            yield pd.DataFrame({"chat": batch["chat"], "part": batch["above"], "key": 0, "scores": scores})

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for held, before, last, final in zip(batch["held"], batch["before"], batch["last"], batch["final"], strict=True):
                states = border_states(tables(held), before, None if last < 0 else last)
                ends.append([{"part": h["part"], "key": h["key"], "before": b, "last": s, "final": bool(final) and at == len(held) - 1}
                             for at, (h, b, s) in enumerate(zip(held, [before, *states], states))])
            yield pd.DataFrame({"chat": batch["chat"], "ends": ends})

    if highest < FAN:
        known = groups.select("*", F.lit(START).alias("before"), F.lit(-1).alias("last"), F.lit(True).alias("final"))
    else:
        upper = store(groups.mapInPandas(combine, f"chat {chat}, part long, key long, scores array<double>"), "chat-pieces")
        known = groups.join(piece_borders(upper).select("chat", F.col("part").alias("above"), "before", "last", "final"), ["chat", "above"])
    ends = "array<struct<part: long, key: long, before: int, last: int, final: boolean>>"
    return known.mapInPandas(settle, f"chat {chat}, ends {ends}").select("chat", F.inline("ends"))


def render(text: str, model: SpeakerModel, before: int = START, last: int | None = None, final: bool = True) -> tuple[list[str], str]:
    """(roles of the turns that open in the piece, the piece in canonical form).

    A turn is ``<|role|>``, its text and ``<|end|>`` on lines of their own; the
    renderings of a transcript's pieces follow one another without a gap.
    """
    lines, roles, out = text.split("\n"), [], []
    for at, (line, state) in enumerate(zip(lines, model.speakers(lines, before, last), strict=True)):
        role, opens = STATES[state]
        starts = at == 0 and before == START
        if opens or starts:
            roles.append(role)
            out.append(f"{'' if starts else '\n<|end|>\n'}<|{role}|>\n{line[model.text_start(line):]}")
        else:
            out.append(f"\n{line}")
    return roles, "".join(out) + ("\n<|end|>\n" if final else "")


def format_chats(transcripts: DataFrame, model: SpeakerModel, id_col: str = "id", text_col: str = "text",
                 part_col: str | None = None) -> DataFrame:
    """(id, part, n_turns, roles, rendered) per row of ``transcripts``.

    Without ``part_col`` every row is a transcript.  With it, rows of one id are
    the pieces of a transcript, cut between lines and numbered from 0 (null: 0);
    a turn counts where it opens.  ``roles`` joins the roles by commas.  Null and
    blank texts have no turns and render as the empty text, rows without an id
    are transcripts of their own, and repeated rows are parsed alike.
    """
    part = F.coalesce(column(part_col), F.lit(0)) if part_col else F.lit(0)
    key = F.xxhash64("text")
    own = F.when(F.col("id").isNull(), key) if part_col else key
    rows = (transcripts.select(column(id_col).alias("id"), part.cast("long").alias("part"), column(text_col).alias("text"))
            .select("*", F.struct("id", own.alias("own")).alias("chat"), key.alias("key")))
    chat = rows.schema["chat"].dataType.simpleString()
    spoken = rows.where(F.col("text").rlike(SPACED_WORD))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["chat", "part", "key"]].assign(scores=[model.piece_scores(t.split("\n")).ravel() for t in batch["text"]])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [([], "") if pd.isna(b) else render(t, model, int(b), int(s), bool(f))
                     for t, b, s, f in zip(batch["text"], batch["before"], batch["last"], batch["final"], strict=True)]
            yield batch[["id", "part"]].assign(n_turns=[len(r) for r, _ in turns], roles=[",".join(r) for r, _ in turns],
                                               rendered=[text for _, text in turns])

    scored = spoken.select("chat", "part", "key", "text").mapInPandas(score, f"chat {chat}, part long, key long, scores array<double>")
    borders = piece_borders(store(scored, "chat-pieces"))
    return (rows.join(borders, ["chat", "part", "key"], "left").select("id", "part", "text", "before", "last", "final")
            .mapInPandas(parse, f"id {rows.schema['id'].dataType.simpleString()}, part long, n_turns long, roles string, rendered string"))
