"""The dataset manifest against a plain Python version that builds every tree whole."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ledgerline.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def plain(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[3], []).append((r[0] is not None, r[0] or 0, leaf(r, r[1]), r))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda x: x[:3])
        trees[name] = tree([x[2] for x in sources[name]])
    top = tree([trees[name][-1][0] for name in names])
    for at, name in enumerate(names):
        for place, (_, _, own, row) in enumerate(sources[name]):
            text = row[1]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node, siblings = leaf(row, text), ""
            for levels, i in ((trees[name], place), (top, at)):
                for nodes in levels[:-1]:
                    first = i - i % 16
                    left, right = "".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])
                    node, siblings, i = digest(left + node + right), siblings + left + right, i // 16
            yield row[0], own, trees[name][-1][0], top[-1][0], digest(siblings), node, node == top[-1][0]


def cases():
    one_source = [(i, f"Text {i % 7}", "en", "big", i) for i in range(4113)]
    many = [(i, "Ä Text", None, f"s{i}", None) for i in range(5000, 5300)]
    odd = [(None, "A", "en", None, 1), (None, "A", "en", None, 1), (7, None, None, None, None), (7, "", "", "", 0), (8, "B " * 300_000, "x", "", 2)]
    return {"every level": one_source + many + odd, "full subtree": one_source[:4096], "one row": odd[:1], "empty": []}


@pytest.mark.parametrize("name", cases())
def test_proofs_equal_whole_trees(spark, tmp_path, name):
    rows = cases()[name]
    # Columns named like the operator's own must not disturb it.
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.dataset_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows), key=repr)
