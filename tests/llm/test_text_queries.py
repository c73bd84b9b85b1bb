"""What the text queries return, column by column, against plain Python over a small made-up table."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import tempfile
import zlib
from collections import Counter

import pytest

from snapfold.llm import adaptive_rules, kneser_ney, quality_model, repeated_bytes, repeated_passages, secret_scan, web_archive

WORD = "[^\x20\x09-\x0d]+"


@pytest.fixture
def tables(spark, documents, prose):
    """A folder with documents, labels and pages, and the documents' texts by id."""
    shared = prose(70, 900)
    texts = {i: prose(20 + 7 * i, i) for i in range(40)}
    texts |= {40: f"{prose(30, 41)}\n{shared} {prose(9, 42)}", 41: f"{shared}\n\n{prose(12, 43)}", 42: texts[30], 43: "na " * 900, 44: None, 45: "", 46: "\nfoo #\nfoo #\n bar",
              47: "PassWord = 'abcdefgh1234' or AKIA" + "Z9" * 8 + " or " + "0af3" * 5, 48: "héé 𝒳 " * 30}  # credentials made up for this test
    folder = tempfile.mkdtemp(prefix="snapfold-texts-")
    documents(list(texts.items())).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    html = [(i, f"http://a.example/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(html, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def by_id(df):
    rows = {r[0]: tuple(r) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_passages_removed(spark, tables):
    folder, texts = tables
    words = {i: re.findall(WORD, t or "") for i, t in texts.items()}
    first, want = {}, {}
    for i, w in sorted(words.items()):
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want[i] = (i, len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()))
    assert by_id(repeated_passages.passages_removed(spark, folder)) == want
    assert sum(r[2] > 0 for r in want.values()) == 2


def test_bytes_removed(spark, tables):
    folder, texts = tables
    data = {i: (t or "").encode() for i, t in texts.items()}
    often, want = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399)), {}
    for i, b in data.items():
        gone = [False] * (len(b) + 1)
        for k in range(len(b) - 399):
            if often[b[k : k + 400]] > 1:
                gone[k : k + 400] = [True] * 400
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want[i] = (i, len(b), sum(gone), spans, sha256(bytes(x for x, g in zip(b, gone, strict=False) if not g)))
    assert by_id(repeated_bytes.bytes_removed(spark, folder)) == want


def test_document_scores(spark, tables):
    folder, texts = tables
    tokens = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    count = Counter(t for i in texts if not held[i] for t in tokens[i])
    total, found = sum(count.values()), by_id(kneser_ney.document_scores(spark, folder))
    assert found.keys() == texts.keys()
    for i, own in tokens.items():
        assert found[i][1:5] == (held[i], len(own), sum(t in count for t in own), total)
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)
        assert found[i][5] == pytest.approx(base) and found[i][6] < 0


def test_quality_scores(spark, tables):
    folder, texts = tables
    found = by_id(quality_model.quality_scores(spark, folder))
    assert found.keys() == texts.keys()
    for i, (_, held, score, predicted) in found.items():
        assert held == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.7)


def test_secrets_found(spark, tables):
    folder, texts = tables
    forms = [("assign", r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12), ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]
    found = by_id(secret_scan.secrets_found(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, form, least) in enumerate(forms) for m in re.finditer(form, text or "") if len(m[1]) >= least]
        listed = [s for *_, s in sorted(spans)]
        assert found[i][1:5] == (*(sum(k == s[1] for s in spans) for k in range(3)), sha256(",".join(listed).encode()))
        assert set(listed) <= set(found[i][5].split(","))
    assert found[47][1:4] == (1, 1, 1)


def test_quality_rules(spark, tables):
    folder, texts = tables
    found = by_id(adaptive_rules.quality_rules(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        often = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + d for k in range(len(words) - 2) if often[tuple(words[k : k + 3])] > 1 for d in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[i][1:7] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[i][7])


def test_pages_archived(spark, tables):
    folder, texts = tables
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        payload = (text or "").encode()
        original = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[i] = (i, len(payload), digest, "response" if original == i else "revisit", None if original == i else original)
    assert by_id(web_archive.pages_archived(spark, folder)) == want
