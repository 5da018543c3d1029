"""Exact duplicates, importance resampling and token alignment against plain versions over few rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examflow.llm import importance, token_alignment
from examflow.llm.exact_duplicates import exact_duplicates
from examflow.llm.importance import importance_sample
from examflow.llm.token_alignment import align_tokens

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id bigint, text string, hash string, score int, row string, n int, rank string"
# Made up for these tests: nulls, blanks, control characters, the marks that the vocabularies use themselves, and long words.
ODD = [None, "", " ", "  two  spaces ", "tab\tand\nline \n end", "ÉÀ Straße ÑANDÚ", "éà straße ñandú", "▁mark ▁▁", "nul\0byte", "<|endoftext|> </s>", "日本語 テキスト 🎉🎉",
       "a b  c", "x" * 5000, "don't stop'll 12345 !!!", "\r\n\r\n", "Same Text", "same text", "SAME TEXT"]


def docs(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "h", 1, "r", 2, "k") for i, t in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "Haus", "running", "niño", "unbelievably", "x1", "data,", "(sic)"]) for _ in range(n))


@pytest.mark.parametrize("fingerprint", [F.md5, lambda text: F.length(text) % 3])
def test_exact_duplicates_match_a_grouping_of_the_texts(spark, fingerprint):
    rng = random.Random(4)
    rows = list(enumerate(ODD + [prose(rng, 2) for _ in range(60)])) + [(None, "same text"), (None, "only without id"), (3, "  two  spaces ")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_duplicates(docs(spark, rows), fingerprint).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert exact_duplicates(docs(spark, []), fingerprint).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_importance_sample_matches_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 64)  # the test's texts are cut into pieces too
    rng = random.Random(5)
    rows = list(enumerate(ODD + [prose(rng, rng.randrange(10, 60)) for _ in range(50)])) + [(20, prose(rng, 30))]
    target = [(1, "running data of the Haus"), (2, None), (3, "running running")]
    s, t = (Counter(b for _, text in side for b in features(text)[1]) for side in (rows, target))
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    expected = []
    for i, text in rows:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets) // max(len(buckets), 1)
        draw = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    long_enough = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0]))
    found = importance_sample(docs(spark, rows), docs(spark, target)).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    drawn = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(long_enough) // 4 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(e[4], e[0]) for e in long_enough[:len(drawn)]]


def test_importance_sample_without_rows(spark):
    assert importance_sample(docs(spark, []), docs(spark, [(1, "a")])).count() == 0
    assert importance_sample(docs(spark, [(None, "a b"), (None, "a b")]), docs(spark, [])).count() == 2


def bytes_of_both(folder):
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_tokens = token_alignment.byte_level_tokens(f"{folder}/byte_bpe_50k.json")

    def b_token(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
    return lambda text: [(i, a_tokens[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], lambda text: [(i, b_token(i)) for i in b.encode(text)]


def spans(tokens):
    end, out = 0, []
    for i, token in tokens:
        out.append((i, end, end := end + len(token)))
    return out


@pytest.mark.parametrize("slice_pairs", [2_000_000, 40])
def test_alignment_matches_overlapping_spans(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slice_pairs)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 400)
    folder = os.environ["TOKENIZER_DIR"]
    encode_a, encode_b = bytes_of_both(folder)
    rng = random.Random(6)
    rows = list(enumerate([t for t in ODD if not t or len(t) < 1000] + [prose(rng, rng.randrange(1, 40)) for _ in range(30)])) + [(3, "don't stop")] * 2
    texts, counts = [], Counter()
    for i, text in rows:
        a, b = (encode(text) if text else [] for encode in (encode_a, encode_b))
        if b"".join(t for _, t in a) != b"".join(t for _, t in b):
            a, b = [], []
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, u, v in b if s < v and u < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(x) for x, s, e in a if start <= s and e <= stop) + "|" + ",".join(str(y) for y, s, e in b if start <= s and e <= stop)
                  for start, stop in zip([0, *cuts], cuts)]
        counts.update(links)
        texts.append((i, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    expected = [(i, a, b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
                 sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)) for i, a, b, groups, links in texts]
    found, pairs = align_tokens(docs(spark, rows), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {(r.a, r.b): (r.n, r.best) for r in pairs.collect()} == {p: (n, n == highest[p[1]]) for p, n in counts.items()}
    assert any(not e[1] and text for e, (_, text) in zip(expected, rows))  # a text that the second tokenizer changes


def test_alignment_without_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    found, pairs = align_tokens(docs(spark, []), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert found.count() == 0 and pairs.count() == 0
