"""Piece encoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import sentencepiece

from retainer.llm.piece_encoding import PieceCodec, round_trip


def test_equals_the_library(documents, rows, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for r in rows:
        ids = library.encode(r[1] or "")
        want.append((r[0], len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, round_trip(documents).collect()), key=str) == sorted(want, key=str)
    assert round_trip(empty).count() == 0


def test_many_kinds_of_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = PieceCodec(f.read())
    texts = [
        "def main(argv):\n    return [x for x in argv if x != '--help']\n\n\n", "The quick brown fox; it's 1,234.56 o'clock!!!", "naïve café Straße Übergröße",
        "Это пример текста, с пробелами   и знаками", "日本語のテキスト混じり 中文字符", "👩‍👩‍👧 🇩🇪", " lead", "trail  ", "   ", "aaaaaaaaaaaaaaaaaaaaaaaa", "================", "\t\t\tx", "▁x▁▁y", "x" * 300 + ",%%% y.\nZ(a)[b]", "internationalization antidisestablishmentarianism",
    ]
    for text in texts:
        ids = codec.encode(text)
        assert ids == ",".join(map(str, library.encode(text))), text
        assert codec.decode(ids) == library.decode(library.encode(text)), text


def test_a_longest_match_gives_way():
    """Random words, made up for the test, have many places where the longest token may not stand."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = PieceCodec(f.read())
    rng = random.Random(4)
    for letters in ("aeinorst", "etaoinshrdlu,.-_(ß中😀 "):
        for _ in range(2000):
            text = "".join(rng.choice(letters) for _ in range(40))
            assert codec.encode(text) == ",".join(map(str, library.encode(text))), text
    shortened = sum(allowed != pair % codec.size for pair, allowed in codec.pairs.items())
    assert shortened > 1000


def test_long_texts_without_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = PieceCodec(f.read())
    for text in ("😀" * 5000, "中文字符" * 3000, "%,;" * 5000, "internationalization" * 20_000, "ab" * 90 + "…" * 3000):
        assert codec.encode(text) == ",".join(map(str, library.encode(text))), text[:20]
