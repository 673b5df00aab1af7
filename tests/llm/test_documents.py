"""Document operators against plain Python versions, on small made-up rows with odd cases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import line_rules, near_copies, packing, personal_data, phrase_index, shards

STORY = "the quick brown fox jumps over the lazy dog while seven green birds sing in old trees near a river"
# All texts, numbers and addresses are made up for these tests.
TEXTS = [
    (1, STORY),
    (2, STORY),
    (2, STORY),
    (3, STORY.replace("green", "GREEN") + " today"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "one two three four five six one two three four five six seven"),
    (8, "mail a@b.example_d@e.example or 1.2.3.4.5 and 300.1.1.1, card 4539 1488 0343 6467, call +1 (555) 222-3333..."),
    (9, "same line\nsame line\nother\n\n" + "word " * 3000),
    (None, "a text without an id that still has some ten or more words in it"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "host", "extra") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics(docs):
    want = Counter()
    for i, t in TEXTS:
        w = words(t)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + d for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for d in range(5)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want[(i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated), failed)] += 1
    got = line_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == want


def test_frequent_lines_reject_only_depleted_documents(spark):
    notice = "this notice stands under every article of the whole site and says nothing"
    own = [f"{STORY} article number {chr(97 + i)}{chr(98 + i)} stands here" for i in range(20)]
    rows = [(i, f"{t}\n{notice}", "h") for i, t in enumerate(own)] + [(99, notice, "h")]
    rows += [(200 + i, f"{STORY} copied\nsecond line of the copied text", "h") for i in range(20)]
    found = line_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"), min_documents=5)
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [99]


def test_lines_that_always_stand_together_are_frequent(spark):
    menu = "\n".join(f"menu entry {chr(97 + i)} leads to another part of the site" for i in range(20))
    rows = [(i, f"{menu}\nown words {chr(97 + i)}", "h") for i in range(26)]
    found = line_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    assert found.where("NOT base_failed AND kept").count() == 0 and found.where("removed_chars > 0").count() == 26


def test_frequent_lines_do_not_depend_on_the_size_of_the_host(spark):
    notice = "this notice stands under a few articles of a very large site and says nothing"
    rows = [(i, f"{notice}\n{i:c}", "h") for i in range(97, 112)] + [(1000 + i, f"{STORY} article {i}", "h") for i in range(2000)]
    found = line_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    assert found.where("doc_id < 1000 AND NOT kept").count() == 15


def test_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.find(docs).collect()}
    values = {k: [s.value for s in found[8][k]] for k in personal_data.KINDS}
    assert values == {
        "email": ["a@b.example", "_d@e.example"], "ip": ["1.2.3.4"], "card": ["4539 1488 0343 6467"], "phone": ["+1 (555) 222-3333"],
    }
    clean = personal_data.redact(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and texts[4] is None and texts[1] == STORY
    assert texts[8] == "mail [EMAIL][EMAIL] or [IP].5 and 300.1.1.1, card [CARD], call [PHONE]..."


def test_number_lists_are_no_phone_numbers_and_long_tables_finish(spark):
    """All numbers are made up; the long text holds 300,000 short numbers around one address."""
    rows = [(i, f"please call +1 555 {200 + i} {1000 + 7 * i} or write to a{i}@b.example") for i in range(300)]
    lists = ["in 2019 2020 2021 it grew", "it cost 100 200 300 400 each", "scores 21 19 22 20 18 of the week"]
    table = ",".join(str(10 + i % 90) for i in range(150_000))
    rows += [*((1000 + i, t) for i, t in enumerate(lists)), (2000, f"{table} x@y.example {table}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [texts[1000 + i] for i in range(3)] == lists
    assert texts[2000] == f"{table} [EMAIL] {table}" and texts[5] == "please call [PHONE] or write to [EMAIL]"


def test_every_strict_span_is_an_example(spark):
    """All addresses are made up."""
    text = F.concat(F.lit("write to a"), F.col("id"), F.lit("@b.example"))
    docs = spark.range(4_500).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert personal_data._examples(personal_data.strict_spans(docs)).count() == 4 * 4_500


def test_candidates_behind_a_threshold_reach_it(spark):
    class Constant(personal_data.Selector):
        def __init__(self):
            self.thresholds = {}

        def probability(self, f):
            return F.lit(0.966)

    model = Constant()
    model._calibrate(spark.createDataFrame([(0.0, 1)] * 5, "kind double, label int"))
    assert list(model.thresholds.values()) == [0.96]


def test_benchmark_contamination(spark, docs):
    items = [("a", STORY), ("b", "SEVEN green birds"), ("c", None), ("d", "never seen anywhere"), ("a", STORY)]
    found = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    rows = {(r.doc_id, r.n_hit, r.n_items, r.contaminated) for r in found.collect()}
    n = len(STORY.split())
    assert {(1, n, 2, True), (2, n, 2, True), (3, n, 2, True), (4, 0, 0, False), (8, 0, 0, False)} <= rows
    assert found.count() == len(TEXTS)


def plain_simhash(text):
    w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_plain_version():
    assert all(near_copies.simhash(t) % 2**64 == plain_simhash(t) for _, t in TEXTS)


def test_links_connect_all_values_within_two_bits(spark):
    """Crowded and sparse neighbourhoods, and values three bits apart."""
    values = {0, 7, 1 << 63, (1 << 63) | 6, 0xFFFF << 20, (0xFFFF << 20) ^ 5}
    values |= {(0xABCDEF << 30) ^ (1 << i) ^ (1 << j) for i in range(0, 64, 7) for j in range(0, 64, 9)}
    ids = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = near_copies.links(spark.createDataFrame([(v,) for v in ids], "fingerprint bigint"))
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links.collect())
    root = {v: v for v in ids}
    for r in near_copies.connected(links).collect():
        root[r.node] = r.root
    want = {v: v for v in ids}
    for _ in ids:
        want = {v: min(want[u] for u in ids if ((u ^ v) % 2**64).bit_count() <= 2) for v in ids}
    assert root == want


def test_different_texts_without_ids_all_stay(spark):
    texts = [STORY, STORY, "an entirely different text about ships and harbours", "a third one, on bread and butter"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    assert sorted(r.text for r in near_copies.one_of_each(docs).collect()) == sorted(set(texts))


def test_near_copies_keep_one(docs):
    groups = {(r.doc_id, r.component_id) for r in near_copies.group(docs).collect()}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (6, 4), (7, 7), (None, None)} <= groups
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({c or 0 for _, c in groups})


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    texts = [(i, "x" * (i * 37 % 900)) for i in range(2000)] + [(5000 + i, "a very common text") for i in range(900)]
    rows = shards.assign(spark.createDataFrame(texts, "doc_id bigint, text string"), shards=8).collect()
    sizes, slots, where = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        where.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    assert shards.assign(docs).count() == len(TEXTS)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([("a", STORY)], "item_id string, text string")
    for result in (
        line_rules.judge(none), personal_data.redact(none), phrase_index.contamination(none, items),
        phrase_index.contamination(docs, items.limit(0)).where("contaminated"), near_copies.one_of_each(none), shards.assign(none),
    ):
        assert result.count() == 0


def test_word_by_word_ids_equal_the_ids_of_the_whole_text():
    # Made-up words: composed and separate accents, letters without a composed capital, markers in both cases.
    text = "The DON'T we'll 123 a&&b É E\u0301 H\u0331x J\u030c ΟΔΟΣ İx Straße ẞ \u212a A\u3000B \x1cc <|ENDOFTEXT|> x<|endoftext|>y"
    path = packing.default_tokenizer()
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordTokens(path)([text])[0], "<u4").tolist() == whole
