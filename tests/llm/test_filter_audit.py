import random
import re
from itertools import permutations

import numpy as np
import pytest

from taskspan.llm import filter_audit, queries


def _plain(documents, labels):
    """Apply the filters one by one in every order, as the table of orders describes it."""
    first, marks = {}, {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, quality, toxic in labels:
        good, bad = marks.get(doc_id, (False, False))
        marks[doc_id] = good or quality == 1, bad or toxic == 1
    parts = {}
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and doc_id > first[text]}
        parts.setdefault(source or "", []).append(({name for name in failed if failed[name]}, *marks.get(doc_id, (False, False))))
    rows = {}
    for part, members in parts.items():
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [member for member in left if name in member[0]]
                left = [member for member in left if name not in member[0]]
                failing = sum(name in member[0] for member in members)
                share[name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(member[0] == {name} for member in members),
                                                    sum(member[1] for member in gone), sum(member[2] for member in gone)]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(share[order[step - 1]])
    return rows


def _orders(spark, documents, labels):
    documents = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, source string, part string, failed int")
    labels = spark.createDataFrame(labels, "doc_id long, quality double, toxic double")
    found = filter_audit.filter_orders(filter_audit.survivors(documents, labels)).collect()
    result = {(row["part"], row["filter_order"], row["step"]): list(row)[3:] for row in found}
    assert len(result) == len(found)
    return result


def test_orders_equal_filtering_step_by_step(spark):
    random.seed(3)
    # Texts made up so that every mixture of failures occurs.
    def text():
        words = [random.choice("ab") if random.random() < 0.3 else f"w{random.randrange(10**6)}" for _ in range(random.choice([3, 60, 70]))]
        return " ".join(words) + random.choice(["", " 100%", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
    texts = [text() for _ in range(60)] + [None, "", " \n", " ", "İ A", "a\u0085b", "B" * 30_000, "same words " * 5_000]
    documents = [(number, random.choice(texts), random.choice(["web", "web", "web", "books", None, ""])) for number in range(400)]
    documents += [documents[5], documents[5], (None, texts[0], "web"), (None, None, None), (3, texts[1], "books")]
    labels = [(number, random.choice([0.0, 1.0, None]), random.choice([0.0, 1.0, None])) for number in range(0, 500, 2)] + [(4, 1.0, 1.0), (None, 1.0, 1.0)]
    result = _orders(spark, documents, labels)
    plain = _plain(documents, [row for row in labels if row[0] is not None])
    assert len(result) == 3 * 600 and result == plain


def test_no_documents(spark):
    assert _orders(spark, [], []) == {}


def test_documents_without_labels(spark):
    assert _orders(spark, [(1, "few words", "a")], [])["a", "ABCDE", 1] == [0, 1, 0, 1, 0, 0, 120]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 100, 4097])
def test_bits_are_counted(size):
    words = np.random.default_rng(size).integers(0, 2**32, size, np.uint32)
    assert filter_audit.count_bits(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]


def test_job_covers_all_sources(spark, small):
    result = queries.filter_interactions(spark, small)
    documents = spark.read.parquet(f"{small}/documents.parquet")
    whole = result.where("filter_order = 'ABCDE' and step = 1").selectExpr("sum(kept + removed)").first()[0]
    assert whole == documents.count()
    assert result.count() == 600 * documents.selectExpr("coalesce(source, '')").distinct().count()
