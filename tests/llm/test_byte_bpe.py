"""Token ids against tiktoken, and decoding back to the text."""

import base64
import random

import tiktoken

from ledgerspark.llm.byte_bpe import decode, default_ranks, encode

from .rows import ODD_TEXTS, documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_equals_tiktoken_and_decodes_exactly(spark):
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    letters = "abehilnorst éãçß漢字あ🙂👩‍👧 \n\t\x1c 　'-.,;0123"
    texts = [*ODD_TEXTS, "<|endoftext|>", "=" * 1000, "ab" * 900, "\n" * 400 + "x", "it's we'll I'D"]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(300)]
    tokens = decode(encode(documents(spark, [(i, text, "s") for i, text in enumerate(texts)]), default_ranks()), default_ranks())
    got = {r.doc_id: r for r in tokens.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(got[i].decoded).decode() == (text or "")
        assert got[i].label == "other"


def test_empty_table(spark):
    assert decode(encode(documents(spark, []), default_ranks()), default_ranks()).count() == 0
