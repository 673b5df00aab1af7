"""Page, packing and scoring operators on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import archives, packing, toxicity, url_rules

PAGE = """<html><head><title>x</title></head><body><header>Site</header><nav>menu</nav><div class="cookie-notice">We <b>use</b></div>
<main><article><h1>T &amp; U</h1><p>One<br>two &lt;b&gt;
 x<p class="ad">buy<p>Three<script>"</p>"</script><section id="comments"><p>bad</section>tail</article></main><footer>f</footer>"""


def test_archives_round_trip(spark):
    same = "é" * 80
    rows = [(5, "http://x/a b\n", same), (3, None, same), (7, "u", "short"), (8, "u", "short"), (9, "u", None), (None, "u", same), (3, None, same)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    paths = archives.write(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to, r.html) for r in archives.read(paths).collect())
    assert got == [
        (0, 160, "revisit", 3, None), (3, 160, "response", None, same), (3, 160, "response", None, same), (5, 160, "revisit", 3, None),
        (7, 5, "response", None, "short"), (8, 5, "response", None, "short"), (9, 0, "response", None, ""),
    ]


def test_damaged_record_is_refused():
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nab"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha256:{}\r\nWARC-Block-Digest: sha256:{}\r\nContent-Length: {}\r\n\r\n"
    digests = hashlib.sha256(b"ab").hexdigest(), hashlib.sha256(block).hexdigest()
    record = head.format(*digests, len(block)).encode() + block + b"\r\n\r\n"
    assert archives.parse(record)["html"] == "ab"
    for damaged in (record.replace(b"ab\r\n", b"ac\r\n"), record[:-5]):
        with pytest.raises(ValueError):
            archives.parse(damaged)


def test_url_rules(spark):
    urls = [
        (1, "http://Shop.Example.NET/en/1?x"), (2, "https://a.net/"), (3, "http://a.net"), (4, "no url"), (5, None),
        (6, "http://example.com/de/x#y"), (7, "http://u@b.org/fr/"), (8, "http://notexample.com/de/"),
    ]
    urls += [(100 + i, f"http://casino{i}.net/bets/{i}") for i in range(20)] + [(200, "http://lucky.com/bets/1"), (201, "http://lucky.com/news/1")]
    found = {r.page_id: r for r in url_rules.judge(spark.createDataFrame(urls, "page_id bigint, url string")).collect()}
    want = {1: "example.net/en/", 2: "net/", 3: None, 4: None, 5: None, 6: "example.com/de/", 7: None, 8: None}
    want[7] = "org/fr/"
    assert {i: found[i].rule for i in want} == want
    assert (found[1].host, found[1].path) == ("shop.example.net", "/en/1") and (found[5].host, found[5].path) == ("", "")
    assert found[200].verdict == "block" and found[201].verdict == "allow"


def test_tokens_common_under_a_blocked_domain_do_not_block(spark):
    urls = [(i, f"http://{'blog' if i % 2 else 'shop'}.site{i}.net/es/{i}") for i in range(60)]
    urls += [(100, "http://other.com/es/1"), (101, "http://blog.other.com/en/1")]
    found = url_rules.judge(spark.createDataFrame(urls, "page_id bigint, url string"))
    assert {r.page_id for r in found.where("verdict = 'allow'").collect()} == {100, 101}


@pytest.mark.parametrize(("n", "length"), [(0, 16), (3, 16), (40, 16), (75, 16), (120, 32), (500, 64)])
def test_cuts_cost_least(n, length):
    price = np.random.default_rng(n).integers(0, 9, n + 1).astype(float)
    cost = [0.0] + [np.inf] * n
    for p in range(1, n + 1):
        cost[p] = min((cost[j] + length - p + j + price[p] for j in range(max(0, p - length), p - length // 4 + 1)), default=np.inf)
    start = total = 0
    for end in packing.cuts(price, length)[:-1]:
        total, start = total + length - end + start + price[end], end
    assert total <= min(cost[max(0, n - length) :]) and n - start <= length


def test_packing_is_a_round_trip(spark):
    texts = [(1, "Hello there. It's 2024!"), (2, None), (3, "word " * 5000), (4, "É x"), (4, "again")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1), path).collect()
    encode = Tokenizer.from_file(path).encode
    want = [i for _, t in texts for i in [*encode(t or "", add_special_tokens=False).ids, packing.END]]
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    assert [i for p in pieces for i in p.ids] == want
    sizes = {p.sequence_id: p.offset + p.length for p in pieces}
    assert max(sizes.values()) <= packing.LENGTH


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    plain, rude = [f"word{chr(97 + i)}" for i in range(20)], ["nastyone", "nastytwo", "nastythree"]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (rng.choices(rude, k=2) if i % 5 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert all(found[i].predicted == int(i % 5 == 0) for i, _ in rows) and found[1000].predicted == 0
    assert any(r.held_out for r in found.values()) and found[0].nearest
