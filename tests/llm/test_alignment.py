"""Token alignment against one that encodes every text whole, on invented texts with odd signs."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from velolake.llm import alignment
from velolake.llm.bpe_stream import byte_signs

PARTS = ["the", "whale", " ", "  ", "\n", "\t ", "é", "漢字", "🙂", "👩‍🚀", "don't", "1234", "<s>", "<|endoftext|>", "<0x41>", " ", "\u0085", "\x1c",
         "x" * 9, "!?", "▁", "\x00", "ﬁ", "é", "　"]


def whole_text(text, a, b):
    """Ids of both tokenizers with the byte range of every token, or None where they do not spell the text."""
    if not text:
        return None
    signs = byte_signs()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    sides = [(a_ids, [bytes(signs[c] for c in a.id_to_token(i)) for i in a_ids]),
             (b_ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids])]
    if any(b"".join(tokens) != (" " + text).encode() for _, tokens in sides):
        return None
    out = []
    for ids, tokens in sides:
        at, spans = 0, []
        for i, token in zip(ids, tokens):
            spans.append((i, at, at + len(token)))
            at += len(token)
        out.append(spans)
    return out


def test_alignment_equals_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    draw = random.Random(5)
    texts = [None, "", " ", "  ", "a ", " a", "▁", "the the the", "the " * 5000]
    texts += ["".join(draw.choice(PARTS) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(1, 30))) for _ in range(400)]
    texts.append(texts[20])
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")

    links, expected = [], {}
    for i, text in enumerate(texts):
        sides = whole_text(text, a, b)
        if not sides:
            expected[i] = (0, 0, 0, "")
            links.append(Counter())
            continue
        left, right = sides
        ends = [0, *sorted({e for *_, e in left} & {e for *_, e in right})]
        groups = ["|".join(",".join(str(t) for t, s, _ in side if low <= s < high) for side in sides) for low, high in zip(ends, ends[1:])] \
            if len(text) < 2000 else None
        pairs = [(x, y) for x, s, e in left for y, s2, e2 in right if s < e2 and s2 < e] if len(text) < 2000 else [
            (x, y) for (x, *p), (y, *q) in zip(left, right) if p == q]
        links.append(Counter(pairs))
        expected[i] = (len(left), len(right), len(ends) - 1, groups and ";".join(groups))
    total = sum(links, Counter())
    most = {}
    for (_, y), n in total.items():
        most[y] = max(most.get(y, 0), n)

    got = alignment.align_tokenizers(docs, *paths, keep_groups=True).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        own, (n_a, n_b, n_groups, groups) = links[r.doc_id], expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, own.total()), texts[r.doc_id]
        assert groups is None or r.groups == groups
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if n_a else "")
        assert r.n_best == sum(n for p, n in own.items() if total[p] == most[p[1]])
        assert r.count_sum == sum(n * total[p] for p, n in own.items())
    assert sum(e[0] > 0 for e in expected.values()) > 200
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
