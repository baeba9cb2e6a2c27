"""The jobs over whole tables, on small ones written by the tests. Texts and credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from starling.llm import secret_scan
from starling.session import work_dir

FORMS = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


@pytest.fixture(scope="module")
def write_documents(spark, no_docs):
    def write(texts):
        root = work_dir(spark, "documents-test")
        rows = [(i, t, "en", "ab"[i % 2], i) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, no_docs.schema).repartition(3).write.parquet(f"{root}/documents.parquet")
        return root

    return write


def test_base_secrets_equal_plain_matching(spark, write_documents):
    rng = random.Random(9)
    pieces = ["password", "Secret", "token", "api_key", "APIKEY", "AKIA", '"', "'", " ", "  ", ":", "=", "-", "é", "\n", "zz9/+.", "ABCDEFGH1234", "0123456789abcdef", "aws_", "key"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(600))]
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, write_documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = []
        for order, (name, pattern, group, least) in enumerate(FORMS):
            spans += [(m.start(), order, f"{name}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
        listed = [s for *_, s in sorted(spans)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(o == k for _, o, _ in spans) for k in range(3)]
        assert set(listed) <= set(got[i].spans.split(",")) | {""}


def test_long_repetitive_texts_are_scanned_in_seconds(spark, write_documents):
    units = ["aws", "secret_", "a-", "aB3-", "api-", "aws_key=", "key ", "secret ", "a", "/Ab", "token=", "-"]
    root = write_documents([unit * (1_000_000 // len(unit)) for unit in units])
    start = time.monotonic()
    assert secret_scan.document_secrets(spark, root).count() == len(units)
    assert len(secret_scan.hide_secrets(spark.read.parquet(f"{root}/documents.parquet")).collect()) == len(units)
    assert time.monotonic() - start < 60
