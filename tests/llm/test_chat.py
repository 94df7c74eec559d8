"""Turns recovered from transcripts: the path against all paths, pieces against whole texts.  All chat lines are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from retail_segments.llm import chat

LINE = "role string, opens boolean, previous_role string, marked boolean, line string"


@pytest.fixture(scope="module")
def model(spark):
    """Learned from made-up chats whose speakers have 300 names each."""
    draw, rows = random.Random(5), []
    for k in range(600):
        before = None
        for turn in range(draw.randint(1, 5)):
            role = ("user", "assistant")[turn % 2]
            name = f"{'pu' if role == 'user' else 'qa'}{chr(97 + k % 300 // 26)}{chr(97 + k % 26)}"
            said = "Note: how is it done?" if draw.random() < 0.2 else "It is done."
            marked = draw.random() < 0.8
            rows.append((role, True, before, marked, f"{name}: {said}" if marked else said))
            rows += [(role, False, None, False, "and more of it")] * draw.randint(0, 2)
            before = role
    return chat.fit_speakers(spark.createDataFrame([*rows, (None, True, None, False, "x"), ("user", True, None, None, None)], LINE))


def test_path_is_the_best_of_all_paths(model):
    lines = ["puaa: hello?", "and more of it", "qaab: It is done.", "Note: x", ""]
    scores = model.line_scores(lines)

    def total(path):
        return sum(s[a, b] for s, a, b in zip(scores, (chat.START, *path), path))

    best = max(total(p) for p in itertools.product(range(chat.START), repeat=len(lines)))
    assert total(model.speakers(lines)) == pytest.approx(best)
    assert model.piece_scores(lines)[chat.START].max() == pytest.approx(best)


def test_rare_names_are_markers_and_notes_are_text(model):
    roles, text = chat.render("pujj: Note: how?\nand more of it\nqakk: It is done.\nNote: how is it done?", model)
    assert roles[:2] == ["user", "assistant"]
    assert text.startswith("<|user|>\nNote: how?\nand more of it\n<|end|>\n<|assistant|>\nIt is done.\n")
    assert "pujj" not in text and "qakk" not in text and text.count("Note:") == 2


def test_pieces_give_the_path_of_the_whole(spark, model, monkeypatch):
    monkeypatch.setattr(chat, "FAN", 3)
    draw, rows, whole = random.Random(8), [], {}
    choices = ["puaa: hello?", "qaab: It is done.", "and more of it", "Note: how is it done?", "new: what", "x" * 900]
    for k in range(12):
        lines = [draw.choice(choices) for _ in range(draw.choice([1, 7, 40, 90]))]
        whole[k] = "\n".join(lines)
        rows += [(k, at // 4, "\n".join(lines[at:at + 4])) for at in range(0, len(lines), 4)]
    got: dict = {}
    pieces = spark.createDataFrame(rows + rows[:1], "id long, part int, text string")
    for r in sorted(set(chat.format_chats(pieces, model, part_col="part").collect())):
        roles, text = got.get(r.id, ([], ""))
        got[r.id] = roles + [x for x in r.roles.split(",") if x], text + r.rendered
    assert got == {k: chat.render(text, model) for k, text in whole.items()}


def test_odd_transcripts(spark, model):
    rows = [(1, "puaa: hi"), (1, "puaa: hi"), (1, "qaab: ho"), (2, None), (3, " \n\t"), (None, "puaa: hi"), (None, "qaab: ho"), (4, "")]
    got = chat.format_chats(spark.createDataFrame(rows, "id long, text string"), model).collect()
    # The user opens every chat that the model has seen, so a lone line is theirs.
    one, other = "<|user|>\nhi\n<|end|>\n", "<|user|>\nho\n<|end|>\n"
    want = [(1, one), (1, one), (1, other), (2, ""), (3, ""), (4, ""), (None, one), (None, other)]
    assert sorted(((r.id, r.rendered) for r in got), key=lambda r: (r[0] is None, r)) == want
    assert {r.n_turns for r in got if r.rendered} == {1}
    empty = spark.createDataFrame([], "id long, text string")
    assert chat.format_chats(empty, model).collect() == []
    untaught = chat.fit_speakers(spark.createDataFrame([], LINE))
    assert np.isfinite(untaught.names).all() and chat.render("a: b", untaught)[1].endswith("a: b\n<|end|>\n")
