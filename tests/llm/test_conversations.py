"""Conversation repair against a plain search over all edits.
All turns and faults are made up for the tests."""

import hashlib
import random
import re

import pytest

from recordkit.llm.conversations import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, nth string, conv string"


def plain_edits(roles, faults):
    """(cost, edits) by keeping the best for every state of the grammar, from the last turn on."""
    never = (float("inf"), "")
    best = {"start": (0, ""), "user": never, "assistant": never, "end": (0, "")}

    def insert():
        for _ in range(4):
            for state, then in (("start", "assistant"), ("user", "assistant"), ("end", "assistant"), ("assistant", "end")):
                best[state] = min(best[state], (best[then][0] + 5, "I" + best[then][1]))

    insert()
    for role, fault in zip(reversed(roles), reversed(faults)):
        after, best = best, {}
        for state in after:
            ways = [(after[state][0] + 2, "D" + after[state][1])]
            if fault not in "bd":
                more = 5 * (fault == "t")
                if state == "start" and role == "s":
                    ways.append((after["user"][0] + more, "K" + after["user"][1]))
                wanted, then = ("a", "end") if state == "assistant" else ("u", "assistant")
                ways.append((after[then][0] + more + (role != wanted), ("K" if role == wanted else "R") + after[then][1]))
            best[state] = min(ways)
        insert()
    return best["start"]


@pytest.mark.parametrize("chunk", [1, 2, 5, 32])
def test_cheapest_edits_equal_a_plain_search(chunk):
    rng = random.Random(chunk)
    for n in [*range(12)] * 200 + [60, 300]:
        roles = "".join(rng.choice("suuuaaa-") for _ in range(n))
        faults = "".join(rng.choice("....tbd") for _ in range(n))
        assert cheapest_edits(roles, faults, chunk) == plain_edits(roles, faults), (roles, faults)


def expected(turns):
    """The report and digest of one conversation by the plain rules."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t))
    numbers = [t for t, *_ in turns if t is not None]
    seen, faults = set(), ""
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults += "b" if not visible else "d" if (role, text) in seen else "." if visible[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in turns)
    cost, audit = plain_edits(roles, faults)
    system, place, lines, rest = (len(audit) - audit.count("D")) % 2, 0, [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rest)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else ('user', 'assistant')[(place + system) % 2]}:{text}")
            place += 1
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)


def test_repair_equals_the_plain_rules(spark, monkeypatch):
    # Small blocks, so that conversations are put together from several.
    monkeypatch.setattr("recordkit.llm.conversations.BLOCK", 4)
    rng = random.Random(4)
    said = ["Yes.", "No!", "Why?", "Well", " ", "", None, "Ok.\x0b\n", "é.", "Hm. ", "a\nb."]
    table = {i: [(rng.choice([None, *range(-2, 15)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  rng.choice(said)) for _ in range(rng.randrange(1, 14))] for i in range(80)}
    table[None] = [(0, "user", "Hi."), (2, "assistant", "Hello.")]
    table[99] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(2000) if i % 7]
    rows = [(c, *t, 1, "x", "y") for c, turns in table.items() for t in turns]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(repaired).collect()}
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in report.collect()}
    assert got == {c: expected(turns) for c, turns in table.items()}


def test_no_turns_give_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
