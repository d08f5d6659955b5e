"""Token alignment against a plain walk over the libraries' tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfspark.llm.alignment import _byte_characters, align_texts


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _walked(text, first, second):
    """Groups and links of one text; none where the tokens don't spell it."""
    if not text:
        return [], []
    letters, pieces = _byte_characters(), second.encode(text)
    a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode())
        for k in pieces
    ]
    if any(b"".join(token for _, token in side) != f" {text}".encode() for side in (a, b)):
        return [], []
    groups, links, left, right = [([], [])], [], 0, 0
    i = j = 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = left + len(a[i][1]), right + len(b[j][1])
        if end_a <= end_b:
            groups[-1][0].append(a[i][0])
            i, left = i + 1, end_a
        if end_b <= end_a:
            groups[-1][1].append(b[j][0])
            j, right = j + 1, end_b
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1], links


@pytest.mark.parametrize("kept_pairs", [1 << 20, 40])
def test_alignment_equals_a_plain_walk(spark, paths, kept_pairs):
    draw = random.Random(5)  # invented strings of letters, marks and unusual blanks
    signs = "ab THe'sdl10²½  \u0085\x1c\t\n\r\x0b​　éÉñΣς中文😀.,!?-<|>▁  "
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(600)]
    texts += [texts[1], None, "", " ", "  ", "a ", "ab" * 3000, " " * 200 + "x", "<|endoftext|> it's <s> <0x41>"]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    walked = [_walked(text, first, second) for text in texts]
    counts = Counter(link for _, links in walked for link in links)
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, groups string, at int")
    rows = align_texts(frame, *paths, kept_pairs=kept_pairs).collect()
    assert len(rows) == len(texts) and sum(bool(groups) for groups, _ in walked) > 300
    for row in rows:
        groups, links = walked[row["doc_id"]]
        assert row["groups"] == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(group[k]) for group in groups) for k in (0, 1))
        assert (row["n_groups"], row["n_links"]) == (len(groups), len(links))
        assert row["n_best"] == sum(counts[link] == top[link[1]] for link in links)
        assert row["count_sum"] == sum(counts[link] for link in links)
    assert align_texts(frame.limit(0), *paths).count() == 0


def test_large_rows_are_stored_in_short_files(spark):
    from shelfspark.llm.components import stored

    kept = stored(spark.range(9).coalesce(1), "short_files", 2)
    assert kept.count() == 9 and len(kept.inputFiles()) == 5
