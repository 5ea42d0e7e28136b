"""Document operators against plain versions, on small made-up texts with odd rows among them."""

import random

import numpy as np
import pytest

from streamkeel.llm import near_duplicates, passages
from streamkeel.llm.near_duplicates import find_near_duplicates
from streamkeel.llm.passages import remove_repeated_passages
from streamkeel.llm.quality import judge_documents
from streamkeel.llm.shards import shard_documents, smallest_capacity_cuts
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, n_words string, block string, bucket string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near and exact copies, shared passages, and odd cases."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 9))) for _ in range(900)]
    base = [[pick.choice(words) for _ in range(pick.randint(1, 160))] for _ in range(60)]
    out = [" ".join(b) for b in base]
    for own in base[:12]:
        for _ in range(25 if own is base[0] else 4):
            copy = list(own)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            out.append("\n".join((" ".join(copy[:20]), " ".join(copy[20:]))).title())
    shared = " ".join(pick.choice(words) for _ in range(50))
    out += [f"{a}\t{shared}  {b}" for a, b in zip(out[20:30], out[30:40], strict=True)]
    out += [None, "", " \n\t", "one", "One", "a b c d", "a b c d", "a b c d e", "x\x1cy\u00a0z \u2003",
            "same line\nsame line\nsame line\n\n", "# $ | <a> & %", "ab " * 300, "ab " * 300, "é" * 5000]
    return list(enumerate(out, start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"host{i % 4}", "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(table, *columns):
    return {r[0]: tuple(r[1:]) for r in table.select("doc_id", *columns).collect()}


def test_quality_measures(docs, texts):
    got = by_id(judge_documents(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain.quality(t) for i, t in texts}


def test_texts_without_words_are_measured_alone(spark):
    """Texts are measured in groups of about a megabyte, so a long one leaves the next to a group of their own."""
    for texts in ([None], ["", None], [" \n"], ["\n"], ["word " * 300_000, None, ""]):
        docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
        got = by_id(judge_documents(docs.coalesce(1)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        assert got == {i: plain.quality(t) for i, t in enumerate(texts)}


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 50 == 0 else "short", "bad.example") for i in range(200)]
    rows += [(1000 + i, "short" if i % 50 == 0 else good, f"good{i % 5}.example") for i in range(1000)]
    rows += [(5000, good, "new.example"), (5001, "short", "small.example"), (5002, good, "small.example")]
    kept = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert not any(kept[i][0] for i in range(200))
    assert all(kept[1000 + i][0] == (i % 50 != 0) for i in range(1000))
    assert kept[5000][0] and kept[5002][0] and not kept[5001][0]


def test_near_duplicates_equal_all_pairs(docs, texts):
    assert by_id(find_near_duplicates(docs), "n_shingles", "component_id", "n_links") == plain.groups(texts)


def test_frequent_shingles_stay_out_of_prefixes_in_a_large_corpus():
    """A billion shingles leave about ten in every slot; a shingle of 60 documents must still stand out."""
    pick = np.random.default_rng(5)
    buckets, slots = near_duplicates.SLOT_BUCKETS, near_duplicates.BUCKET_SLOTS
    common = np.arange(20, dtype=np.uint32) * 3001
    rare = pick.integers(0, slots, 1_300_000_000 // buckets)
    found, above = near_duplicates.frequent_slots(np.concatenate((rare, np.repeat(common, 60))).astype(np.uint16))
    assert set(common) <= set(found) and len(found) < 200
    width = np.uint64(65 - (buckets * slots).bit_length())
    own = np.unique(np.concatenate((common.astype(np.uint64) << width, pick.integers(1 << 62, 1 << 63, 100).astype(np.uint64))))
    first, _ = near_duplicates.prefix(own, near_duplicates.Frequent(found, above))
    assert not set(first) & set(common.astype(np.uint64) << width)


def test_crowded_shingles_and_cut_families_lose_no_link(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    assert by_id(find_near_duplicates(docs), "n_shingles", "component_id", "n_links") == plain.groups(texts)


def test_families_of_many_short_texts_are_cut(spark, docs, texts, monkeypatch):
    members = spark.range(20_000).selectExpr("id AS node", "7L AS family", "26L AS n_shingles")
    sizes = near_duplicates.with_blocks(members).groupBy("blocks").count().collect()
    assert [tuple(r) for r in sizes] == [(10, 20_000)]
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    monkeypatch.setattr(near_duplicates, "TABLE_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "SENT_BYTES", 1000)
    assert by_id(find_near_duplicates(docs), "n_shingles", "component_id", "n_links") == plain.groups(texts)


def test_repeated_passages_equal_plain_count(docs, texts):
    got = remove_repeated_passages(docs).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) digest")
    assert by_id(got, "n_words", "n_removed", "digest") == plain.without_passages(texts)


def test_repeated_passages_keep_columns(docs):
    got = remove_repeated_passages(docs, keep=docs.columns)
    assert got.columns == ["doc_id", "text", "source", "block", "bucket", "n_words", "n_removed", "kept_text"]


def test_a_full_phrase_filter_changes_nothing(docs, texts, monkeypatch):
    monkeypatch.setattr(passages, "FILTER_BITS", 64)
    got = remove_repeated_passages(docs).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) digest")
    assert by_id(got, "n_words", "n_removed", "digest") == plain.without_passages(texts)


def test_cuts_have_the_smallest_largest_sum():
    pick = random.Random(1)
    for _ in range(200):
        sizes = [pick.randint(0, 9) for _ in range(pick.randint(0, 9))]
        shards = pick.randint(1, 4)

        def best(rest, left):
            if left == 1 or not rest:
                return sum(rest)
            return min(max(sum(rest[:k]), best(rest[k:], left - 1)) for k in range(len(rest) + 1))

        ends = smallest_capacity_cuts(sizes, shards)
        assert ends[-1] == len(sizes)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends, strict=False)) == best(sizes, shards)


def test_a_large_group_leaves_no_shard_empty():
    def sums(sizes, shards):
        ends = smallest_capacity_cuts(sizes, shards)
        assert len(ends) == shards
        return [sum(sizes[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    own = sums([1] * 220 + [330] + [1] * 450, 8)
    assert max(own) == 330 and sorted(own)[-2] <= 110 and min(own) >= 90
    assert min(sums([0, 500, 0] + [1] * 300 + [400, 0, 0], 8)) == 50
    assert sorted(sums([1] * 9, 8)) == [1] * 7 + [2]


def test_shards_keep_equal_texts_together(docs, texts):
    rows = shard_documents(docs, 3).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, _ in texts]
    home = {}
    for r in rows:
        text = dict(texts)[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1
        assert home.setdefault(text, r["shard"]) == r["shard"]
    for shard in range(3):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (judge_documents(none), find_near_duplicates(none), remove_repeated_passages(none), shard_documents(none, 3)):
        assert result.count() == 0
