"""Conversation repair against a plain search, on made-up conversations."""

import heapq
import random
import re

from tickerpulse.llm.conversations import best_edits, plan_repairs, repaired_turns


def plain_edits(initials, faults):
    """Least cost and, among the least, the first letters in ASCII order."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, audit, i, roles = heapq.heappop(waiting)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(initials):
            steps.append((2, "D", i + 1, ""))
            if faults[i] not in "bd":
                late = 5 * (faults[i] == "t")
                steps += [(late, "K", i + 1, initials[i]), (1 + late, "R", i + 1, "u"), (1 + late, "R", i + 1, "a")]
        for price, letter, after, added in steps:
            if re.fullmatch("s?(ua)*u?", roles + added):
                heapq.heappush(waiting, (cost + price, audit + letter, after, roles + added))


def test_best_edits_equal_a_plain_search():
    r = random.Random(5)
    made_up = [("".join(r.choices("uuuaaas?", k=n)), "".join(r.choices("----tttbd", k=n))) for n in range(7) for _ in range(150)]
    for got, conversation in zip(best_edits(made_up), made_up, strict=True):
        assert got == plain_edits(*conversation), conversation


def test_a_very_long_conversation_is_repaired_like_its_halves():
    part = ("uaua" * 500, "-" * 2000)
    long = (part[0] * 100, part[1] * 100)
    assert best_edits([long, part]) == [(0, "K" * 200_000), (0, "K" * 2000)]
    odd = ("uau" * 20_000, "--t" * 20_000)
    cost, audit = best_edits([odd])[0]
    assert (cost, audit) == (2 * 20_000, "KKD" * 20_000)


def test_turns_after_repair(spark):
    # made-up chats: a repeated turn, a missing answer, nulls in every column, a turn cut short
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."),
             (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 2, "assistant", "Because"), (2, 2, "assistant", "So."),
             (3, None, None, None), (None, 0, "user", "A."), (None, None, "user", "B."), (4, 7, "user", "")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, cost string")
    plans = plan_repairs(df)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 1, 1, 2, "KKDK"), 3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"), 4: (0, 1, 0, 0, 0, 2, "D")}
    assert {tuple(r) for r in repaired_turns(df, plans).collect()} == {
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 2, "assistant", "So."),
        (None, 0, "user", "B."), (None, 1, "assistant", "A.")}


def test_inserted_turns(spark):
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(["user", "assistant"] * 3 + ["user"])]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = spark.createDataFrame([(1, "K" * 7 + "I")], "conv_id long, audit string")
    got = sorted(map(tuple, repaired_turns(df, made).collect()))
    assert got[-1] == (1, 7, "assistant", "") and len(got) == 8


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plans = plan_repairs(df)
    assert plans.count() == 0 and repaired_turns(df, plans).count() == 0
