"""Archives are read back whole, by this library and by a plain reader of the format."""

import base64
import gzip
import hashlib
import random
import re

from streamkeel.llm import archives
from streamkeel.llm.archives import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record string, place string"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def expected(pages, smallest):
    out = []
    for page_id, _, html, *_ in pages:
        html = html or ""
        same = [i for i, _, other, *_ in pages if i is not None and (other or "") == html and len(html.encode()) >= smallest]
        last = max(same, default=page_id)
        visits = page_id is not None and page_id < last
        out.append((page_id, len(html.encode()), sha1(html), "revisit" if visits else "response", last if visits else None))
    return sorted(out, key=str)


def columns(rows):
    return sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows), key=str)


def pages():
    rng = random.Random(2)
    rows = [(i * 7, f"https://example.com/{i}", "é" * rng.randrange(300) + str(rng.random()), "x", "y") for i in range(500)]
    rows += [(10_000 + i, None, "<p>The same page</p>", "x", "y") for i in range(250)]
    rows += [(20_000, "https://example.com/a b\r\nX: y", None, "x", "y"), (20_001, "", "", "x", "y"), (None, None, "<p>No id</p>", "x", "y"),
             (20_002, "u", "<p>Repeated row</p>", "x", "y"), (20_002, "u", "<p>Repeated row</p>", "x", "y"),
             (20_003, "u", "".join(chr(rng.randrange(32, 1000)) for _ in range(1 << 20)) + "a" * (17 << 20), "x", "y")]
    rng.shuffle(rows)
    return rows


def test_pages_come_back_whole(spark, tmp_path):
    rows = pages()
    table = spark.createDataFrame(rows, SCHEMA)
    for smallest in (0, 100):
        write_archives(table, f"{tmp_path}/{smallest}", smallest_revisit=smallest, file_bytes=20_000)
        back = read_archives(spark, f"{tmp_path}/{smallest}").collect()
        assert columns(back) == expected(rows, smallest)
    payloads = {r["page_id"]: bytes(r["payload"]).decode() for r in back if r["payload"] is not None}
    assert payloads == {page_id: html or "" for page_id, _, html, *_ in rows}


def test_same_pages_give_the_same_files(spark, tmp_path):
    rows = pages()
    for name, order, parts in (("a", rows, 3), ("b", rows[::-1], 7)):
        write_archives(spark.createDataFrame(order, SCHEMA).repartition(parts), f"{tmp_path}/{name}", file_bytes=20_000)
    files = [{p.name: p.read_bytes() for p in (tmp_path / name).glob("*.warc.gz")} for name in "ab"]
    assert files[0] == files[1] and len(files[0]) > archives.LEAST_RANGES
    assert not list(tmp_path.glob("*/_staging*"))
    single_records = 0
    for content in files[0].values():
        count = len(re.findall(rb"WARC/1.1\r\n", gzip.decompress(content)))
        single_records += count == 1
        assert len(content) <= 20_000 or count == 1
    assert single_records < len(files[0]) / 2


def test_no_pages(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none").count() == 0
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
