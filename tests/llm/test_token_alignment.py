import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from rivergrid.llm import token_alignment
from rivergrid.llm.token_alignment import Aligner, TextAligner, align_tokens, with_link_support

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SIGNS = " \n\t  abcé漢🎉▁.,'s1 　<>"


@pytest.fixture(scope="module")
def contents():
    return open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()


@pytest.fixture(scope="module")
def brute(contents):
    """Alignment of a whole text by its tokens' bytes alone: counts, digest, pairs of linked ids."""
    aligner = Aligner(*contents)

    def align(text):
        nothing = (0, 0, 0, 0), "", Counter()
        if not text:
            return nothing
        a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
        parts = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return nothing
        spans = []
        for p in parts:
            ends = np.cumsum([len(x) for x in p]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        pairs = Counter()
        j0 = 0
        for i, (s, e) in enumerate(spans[0]):
            while spans[1][j0][1] <= s:
                j0 += 1
            j = j0
            while j < len(b) and spans[1][j][0] < e:
                pairs[a[i] << 32 | b[j]] += 1
                j += 1
        groups, i, j = [], 0, 0
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            left, right = [], []
            while i < len(a) and spans[0][i][1] <= cut:
                left.append(str(a[i])), (i := i + 1)
            while j < len(b) and spans[1][j][1] <= cut:
                right.append(str(b[j])), (j := j + 1)
            groups.append(",".join(left) + "|" + ",".join(right))
        return (len(a), len(b), len(groups), pairs.total()), hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs

    return align


def test_words_align_like_whole_texts(contents, brute, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " ", "a ", "a  b", "a\n\n  b\n", "<|endoftext|> <s> <0x0A>", "漢字 é ▁", "a\x00b c", "it's 12 ...", "long " * 3000]
    texts += ["".join(rng.choices(SIGNS, k=rng.randint(1, 30))) for _ in range(400)]
    # Small memories, so that words are forgotten and learned again.
    monkeypatch.setattr(token_alignment, "REMEMBERED", 600)
    monkeypatch.setattr(token_alignment, "CHUNK", 300)
    for text, (counts, digest, pairs, times) in zip(texts, TextAligner(*contents).texts(texts), strict=True):
        want = brute(text)
        assert (tuple(counts), digest, dict(zip(pairs.tolist(), times.tolist()))) == (want[0], want[1], dict(want[2])), text


@pytest.mark.parametrize("sent_pairs", [0, 1000])
def test_link_support(spark, brute, monkeypatch, sent_pairs):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent_pairs)
    texts = ["the river rises", "the river rises", "a river fell", None, "", "▁", "Überschwemmung 漢"]
    docs = spark.createDataFrame([(1, t, 0) for t in texts], "doc_id long, text string, n_best int")
    found = with_link_support(align_tokens(docs, *FILES)).collect()
    counts = sum((brute(t)[2] for t in texts), Counter())
    most = Counter()
    for pair, n in counts.items():
        most[pair & 0xFFFFFFFF] = max(most[pair & 0xFFFFFFFF], n)
    want = Counter()
    for t in texts:
        (n_a, _, _, n_links), digest, pairs = brute(t)
        best = sum(n for p, n in pairs.items() if counts[p] == most[p & 0xFFFFFFFF])
        want[t, n_a, n_links, digest, best, sum(n * counts[p] for p, n in pairs.items())] += 1
    assert Counter((r.text, r.alignment.n_a, r.alignment.n_links, r.alignment.groups_sha256, r.n_best, r.count_sum) for r in found) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_support(align_tokens(docs, *FILES)).count() == 0
