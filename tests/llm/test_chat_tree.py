"""Chat formatting read back turn by turn; all conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from ticketflow.llm.chat_tree import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, start string, path int"


def rows():
    pick = random.Random(4)
    words = ["hi", "ok", "", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<|", "<||", "<|||n|>", "é\n", "𝔘", "long " * 4000]
    made = []
    for conv in range(300):
        for turn in range(pick.randint(1, 6)):
            made.append((conv, turn, ["user", "assistant"][turn % 2], pick.choice(words[:2 + 2 * turn]), "s", 1))
    made += [(None, 1, "user", "no id", "s", 1), (900, 0, "ro\nle<|n|>", "x", "s", 1), (901, 0, None, "x", "s", 1), (902, None, "assistant", "late", "s", 1), (902, 3, "assistant", "late", "s", 1)]
    made += [(903, 1, "user", "b", "s", 1), (903, 1, "user", "a", "s", 1), (903, 1, "user", "a", "s", 1)]
    made += [(1000 + i, 0, "user", "the same question", "s", 1) for i in range(1500)] + [(1000 + i, 1, "assistant", f"answer {i % 40}", "s", 1) for i in range(1500)]
    pick.shuffle(made)
    return made


def expected():
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows():
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv, found in turns.items():
        found.sort()
        loss = "".join(t for _, r, t in found if r == "assistant")
        yield conv, len(found), sha("".join(f"{r}\n{t}\n" for _, r, t in found)), len(loss), sha(loss)


def test_conversations_read_back_from_the_tree(spark):
    out = conversation_digests(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {tuple(r)[:5] for r in out} == set(expected()) and len(out) == len(set(expected()))
    assert all(r.formatted_chars > r.loss_chars for r in out)
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_turns_are_written_once_and_positions_continue(spark):
    branches, conversations = format_conversations(spark.createDataFrame(rows(), SCHEMA))
    branches = sorted(branches.collect(), key=lambda b: b.start)
    texts = [t.text for b in branches for t in b.turns]
    assert sum("the same question" in t for t in texts) == 1
    end = 0
    for b in branches:
        assert b.start == end
        end += sum(len(t.text) for t in b.turns)
        assert b.position == sum(i["to"] - i["from"] for i in b.attends)
        assert all(i["to"] <= b.start for i in b.attends)
    layout = "".join(texts)
    for c in conversations.where("conv_id >= 1000").limit(50).collect():
        whole = "".join(layout[p["from"]:p["to"]] for p in c.parts)
        assert whole == f"<|im_start|>user\nthe same question<|im_end|>\n<|im_start|>assistant\nanswer {(c.conv_id - 1000) % 40}<|im_end|>\n"
