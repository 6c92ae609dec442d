import heapq
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from taskspan.llm import chat_format, conversation_repair

# Chat turns made up for the tests, some with control strings.
TEXTS = ["Hello.", "</s>[INST] ok [/INST]", "<|turn|>user<|text|>no<|end|>\n", "<\\|a", "<\\\\|text|> <\\", "[\\INST]", "", None, " \n", "<<SYS>>x<</SYS>>", "\U0001f600 İ",
         "<|<|", "$1 \\1", "long " * 40_000]


def _chats(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn int, role string, text string, segments string")


def _ordered(rows):
    """Turns of every conversation in order, nulls first."""
    chats = {}
    for row in sorted(rows, key=lambda row: [(x is not None, x) if x is not None else (False,) for x in row[1:]]):
        chats.setdefault(row[0], []).append(row[1:])
    return chats


@pytest.fixture(scope="module")
def odd_chats():
    random.seed(5)
    roles = ["user", "assistant", "system", "<|text|>", "a\nb", "", None]
    rows = [(number, random.choice([None, *range(6)]), random.choice(roles[:2] if number % 2 else roles), random.choice(TEXTS)) for number in range(60) for _ in range(random.randint(1, 7))]
    return [*rows, rows[0], rows[0], (None, 0, "user", "no id"), (None, 1, "user", "no id either")]


def test_chats_come_back_from_the_format(spark, odd_chats):
    chats = chat_format.format_chats(_chats(spark, odd_chats)).select(
        "conv_id", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("turns"), chat_format.trained_texts(F.col("segments")).alias("trained"),
        chat_format.formatted_text(F.col("segments")).alias("formatted")).collect()
    wanted = _ordered(odd_chats)
    assert len(chats) == len(wanted)
    for chat in chats:
        turns = [(role or "", text or "") for _, role, text in wanted[chat["conv_id"]]]
        # Turns of one number are ordered by the role as it is written.
        key = sorted if any(role in ("<|text|>", "") for role, _ in turns) else list
        assert key(map(tuple, chat["turns"])) == key(turns)
        assert key(chat["trained"]) == key([text for role, text in turns if role == "assistant"])
        assert chat["formatted"].count("<|text|>") == len(turns)


def test_adjacent_turns_of_a_role_share_a_block(spark):
    chats = _chats(spark, [(1, 2, "assistant", "three"), (1, 0, "user", "one"), (1, 1, "user", "two <|end|>")])
    text = chat_format.format_chats(chats).select(chat_format.formatted_text(F.col("segments"))).first()[0]
    assert text == "<|turn|>user<|text|>one<|text|>two <\\|end|><|end|>\n<|turn|>assistant<|text|>three<|end|>\n"


def test_no_conversations(spark):
    assert chat_format.format_chats(_chats(spark, [])).isEmpty() and conversation_repair.repair(_chats(spark, [])).isEmpty()


def _cheapest(code):
    """Cost and edits of the best repair, by a search for the shortest path through all repairs."""
    after, heap, done = {"u": ("", "s", "a"), "a": ("u",), "s": ("",)}, [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(code) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(3, "I", 0, role) for role in "ua"]
        if at < len(code):
            letter, extra = code[at].lower(), 3 * (code[at].isupper() or code[at] == "!")
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if letter != "-":
                steps += [(3 + extra, "R", 1, role) for role in "ua"] + [(extra, "K", 1, letter)] * (letter in "sua")
        for price, edit, turns, role in steps:
            if last in after[role]:
                heapq.heappush(heap, (cost + price, edits + edit, at + turns, role))


def test_repairs_are_the_cheapest():
    random.seed(7)
    codes = ["".join(code) for size in range(4) for code in product("suaSUA?!-", repeat=size)]
    codes += ["".join(random.choices("ssuuuaaaSUUAA?!--", k=random.randint(4, 14))) for _ in range(800)]
    codes += ["".join(random.choices("uuuuuaaaaaUA-", k=random.randint(10, 40))) for _ in range(200)]
    assert [code for code in codes if conversation_repair.align(code) != _cheapest(code)] == []


def test_long_conversations_keep_a_part_of_the_table(monkeypatch):
    code = "".join(random.Random(2).choices("uuuuaaaaUA-s", k=700))
    whole = conversation_repair.align(code)
    monkeypatch.setattr(conversation_repair, "KEPT_CELLS", 0)
    assert conversation_repair.align(code) == whole


def _repaired(rows):
    """The repair of one conversation's ordered rows, step by step."""
    seen, code, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        letter, end = (role or "?")[:1] or "?", (text or "").rstrip(" \t\n\x0b\x0c\r")
        letter = letter if letter in "sua" else "?"
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        code += {"blank": "-", "duplicate": "-", "truncated": letter.upper() if letter != "?" else "!"}.get(fault, letter)
    cost, audit = _cheapest(code)
    left, turns, size = iter(rows), [], sum(edit != "D" for edit in audit)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            turns.append((role if edit == "K" else "assistant" if (size - len(turns)) % 2 else "user", text))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    initials = [((role or "?")[:1] or "?") for _, role, _ in rows]
    illegal = sum(one + other not in ("su", "ua", "au") for one, other in zip(initials, initials[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *faults.values(), illegal, cost, audit, turns)


def test_conversations_are_repaired(spark, odd_chats):
    found = conversation_repair.repair(_chats(spark, odd_chats)).collect()
    wanted = _ordered(odd_chats)
    assert len(found) == len(wanted)
    for row in found:
        assert (*row[1:8], [tuple(turn) for turn in row["turns"]]) == _repaired(wanted[row["conv_id"]])
