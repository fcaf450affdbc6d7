"""A folder of real files, all made up, in every encoding and with awkward names."""

import datetime as dt

from ledgerspark.operators import prepare
from ledgerspark.sources import folder


def write(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_lines_of_files_cut_into_many_blocks(spark, tmp_path):
    texts = {f"{'._x'[i % 3]}{i} ç%20+ #{i}.csv": "".join(f"linha {j} çã€Ċ{'x' * (j % 50)}\r\n" for j in range(i * 40)) + "end" for i in range(6)}
    encodings = [("utf-8", b""), ("utf-16-le", b"\xff\xfe"), ("utf-16-be", b"\xfe\xff")]
    wanted = {}
    for i, (name, text) in enumerate(texts.items()):
        encoding, mark = encodings[i % 3]
        write(tmp_path / "deep" / name, mark + text.encode(encoding))
        wanted |= {(f"deep/{name}", n): (mark if n == 1 else b"") + line for n, line in enumerate(text_lines(text, encoding), 1)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    try:
        files, lines = folder.read_folder(spark, str(tmp_path))
        got = {(r.path, r.line_no): bytes(r.raw) for r in lines.join(files, "file_id").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == wanted


def text_lines(text, encoding):
    return [f"{line}\n".encode(encoding) for line in text.split("\n")]
