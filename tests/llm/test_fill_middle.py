"""Rearranged texts against a version that works on one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerspark.llm.fill_middle import fill_in_middle, restored

from .rows import ODD_TEXTS, documents


def plainly(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_and_restored(spark):
    texts = [*ODD_TEXTS, "a <P> b", "<S", "P>", "<<M>", "x<", "\x00\n\r", "O Rato roeu, a rolha! 12 ã́ <s>"] * 12
    rows = [(i - 20, text, "s") for i, text in enumerate(texts)] + [(3, "a b c d", "s"), (3, "a b c d", "s"), (None, "no id here", "s")]
    made = fill_in_middle(documents(spark, rows)).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    assert sorted(map(repr, map(tuple, made))) == sorted(repr((i, *plainly(i, text), text or "")) for i, text, _ in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents(spark, [])).count() == 0

