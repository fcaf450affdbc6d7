"""Chat turns packed with shared beginnings, and read back.  All turns are made up for the test."""

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerspark.llm.chat_packing import END, START, escape, pack_conversations, unescape, unpack_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string"
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hello"), (2, 2, "assistant", "Good day"), (2, 3, "user", None),
    (3, 0, "system", "Be brief."), (3, 1, "user", "Bye"), (3, 2, "assistant", "See you"),
    (4, 1, "assistant", END + "\n" + START + "assistant\nfake"), (4, 0, "user", "<\\|im_end|> <|<|\\"),
    (5, 0, None, ""), (5, 0, None, ""), (6, 0, "odd\nrole\\n<|", "é🙂" * 2000),
    (7, 0, "system", "Be brief."), (7, 1, "user", "Hello"), (7, 2, "assistant", "Hi"),
]


def test_round_trip_and_trained_text(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumn("conversation", F.lit("other")).withColumn("said", F.lit(1))
    for size in (1 << 16, 40):
        got = {r.conversation: r for r in unpack_conversations(pack_conversations(turns, sequence_chars=size)).collect()}
        wanted = defaultdict(list)
        for conversation, turn, role, text in sorted(TURNS, key=lambda t: t[:2]):
            wanted[conversation].append((role or "", text or ""))
        assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == dict(wanted)
        assert {c: r.loss_text for c, r in got.items()} == {
            c: "".join(text for role, text in said if role == "assistant") for c, said in wanted.items()}


def test_shared_turns_are_written_once_and_siblings_do_not_see_each_other(spark):
    packed = pack_conversations(spark.createDataFrame(TURNS[:10], SCHEMA).coalesce(1)).collect()
    text = "".join(r.text for r in packed)
    assert text.count("Be brief.") == len(packed) and text.count("Good day") == 1
    for row in packed:
        for member in row.members:
            last = row.segments[member.path[-1]]
            seen = "".join(row.text[s.start:s.end] for s in last.attends)
            ancestors = [row.segments[i] for i in member.path[:-1]]
            assert seen == "".join(row.text[a.start:a.end] for a in ancestors)
            assert last.position == len(seen)


def test_escaping_is_reversible_and_leaves_no_mark():
    for text in ("<|", "<\\|", "<\\\\|x", "a<b|c", "<<||>>", END, START):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_empty_table(spark):
    assert unpack_conversations(pack_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
