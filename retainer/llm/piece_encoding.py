"""SentencePiece encoding and decoding by longest matches.

In a merge-type vocabulary a row of tokens is the encoding of its text if each
two neighbours may stand next to each other, that is, if merging their joined
text gives just these two. So the longest token is taken at each place, a
shorter one if it may not follow the token before, and if none may, that token
gives way to a shorter one itself. A place given up once is not tried again.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

BLANK = "▁"  # stands for a space inside pieces
_REMEMBERED = 150_000  # recent words, and as many from before them, about 300 bytes each, in each Python worker
_PAIRS = 250_000  # token pairs, about 100 bytes each
LONGEST_REMEMBERED = 100  # characters
_codecs: dict[int, PieceCodec] = {}


class PieceCodec(dict):
    """Encoder and decoder for a merge-type SentencePiece model with byte fallback and no normalisation.

    As a dictionary it remembers recent words with their encodings. When it is
    full, they become the earlier words and those from before are forgotten; an
    earlier word that is met again is recent again. So frequent words stay.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.earlier: dict[str, str] = {}
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        value = {i: b for b, i in self.bytes.items()}
        self.surface = {str(i): bytes([value[i]]) if i in value else p.replace(BLANK, " ").encode() for i, p in enumerate(self.pieces)}
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids):
            raise ValueError("pieces of this model run across words")
        self.trie = ahocorasick.Automaton()
        tokens: dict[str, int] = {}
        # For each token, what stands at its first and its last character while it is being merged, and since which merge.
        self.starts: dict[str, list[tuple[float, str]]] = {}
        self.ends: dict[str, list[tuple[float, str]]] = {}
        for p in sorted(self.ids, key=len):
            halves = self.merged(p, until=2)
            if len(halves) > 2:
                continue
            self.trie.add_word(p, True)
            tokens[p] = self.ids[p]
            made = (-self.scores[p], p)
            if len(p) == 1:
                self.starts[p] = self.ends[p] = [(-math.inf, p)]
                continue
            self.starts[p], self.ends[p] = self._edge(self.starts, halves[0], made), self._edge(self.ends, halves[1], made)
        self.lengths = [len(p) for p in self.pieces]
        self.widest = max(map(len, tokens))
        # The longest token that each beginning of a token begins with, and the next shorter one of each token.
        self.longest: dict[str, int | None] = {"": None}
        self.shorter: dict[int, int | None] = {}
        for p in tokens:
            for n in range(1, len(p) + 1):
                if p[:n] not in self.longest:
                    self.longest[p[:n]] = tokens.get(p[:n], self.longest[p[: n - 1]])
            self.shorter[tokens[p]] = self.longest[p[:-1]]
        self.pairs: dict[int, int | None] = {}  # by first id times size plus second id

    @staticmethod
    def _edge(edges: dict[str, list[tuple[float, str]]], half: str, made: tuple[float, str]) -> list[tuple[float, str]]:
        before = edges.get(half, [(-math.inf, half)])
        if before[-1][0] > made[0]:
            raise ValueError("pieces of this model are not in the order of their merges")
        return [*before, made]

    def merged(self, text: str, until: int = 1) -> list[str]:
        """A short text's tokens by merging neighbours, best score first and leftmost among equals.

        Merging stops when ``until`` parts are left.
        """
        parts = list(text)
        while len(parts) > until:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, first: int, second: int) -> bool:
        """Whether merging the joined text of two tokens gives just these two.

        Both tokens are built up merge by merge. They stay apart if what meets
        at their border is never merged before one of the two grows on.
        """
        left, right = self.ends[self.pieces[first]], self.starts[self.pieces[second]]
        i = j = 0
        apart = True
        while apart:
            grows_left = left[i + 1][0] if i + 1 < len(left) else math.inf
            grows_right = right[j + 1][0] if j + 1 < len(right) else math.inf
            score = self.scores.get(left[i][1] + right[j][1])
            # Among equal merges the leftmost comes first: the left token's own, then the one across the border.
            apart = score is None or -score >= grows_left or -score > grows_right
            if grows_left == grows_right == math.inf:
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        return apart

    def following(self, last: int | None, token: int | None) -> int | None:
        """The longest token that ``token`` begins with, itself included, and that may stand after ``last``; remembered."""
        if last is None or token is None:
            return token
        if (pair := last * self.size + token) not in self.pairs:
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            while token is not None and not self.compatible(last, token):
                token = self.shorter[token]
            self.pairs[pair] = token
        return self.pairs[pair]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without a blank after another character."""
        known, beginning, longest, lengths = self.pairs.get, self.trie.longest_prefix, self.longest, self.lengths
        vocabulary, widest = self.size, self.widest
        ids: list[int] = []
        settled = 0  # ids up to the last character that the vocabulary lacks
        last, start, size = None, 0, len(word)
        given_up: set[int] = set()  # places where no token may follow
        while start < size:
            ahead = word[start : start + widest]
            best = longest[ahead[: beginning(ahead)]]
            if best is None:
                ids += [self.bytes[b] for b in ahead[0].encode("utf-8")]
                last, start, settled = None, start + 1, len(ids)
                continue
            token = best if last is None else known(last * vocabulary + best) or self.following(last, best)
            while token is None or given_up and start + lengths[token] in given_up:
                if token is None:
                    given_up.add(start)
                    token = ids.pop()
                    start -= lengths[token]
                    last = ids[-1] if len(ids) > settled else None
                token = self.following(last, self.shorter[token])
            ids.append(token)
            last = token
            start += lengths[token]
        return ids

    def __missing__(self, word: str) -> str:
        if len(self) >= _REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        if (out := self.earlier.get(word)) is not None:
            self[word] = out
            return out
        # No merge crosses two characters that stand together in no piece, such as a word and the comma after it.
        neighbours = self.neighbours
        if len(word) > 2 and word[-2:] not in neighbours and word[-3:-1] in neighbours:
            parts = [word[:-1], word[-1]]
        elif word[1:].isalpha() and len(word) <= LONGEST_REMEMBERED:
            parts = []
        else:
            cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in neighbours]
            parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else []
        if parts:
            known = all(map(self.__contains__, parts))
            out = ",".join(map(self.__getitem__, parts))
            if not known:  # seldom met again as a whole
                return out
        else:
            out = ",".join(map(str, self.encode_word(word)))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = out
        return out

    def words(self, text: str) -> list[str]:
        """The text with a blank before it and for each space, cut before each blank that follows another character."""
        text = text.replace(" ", BLANK)
        if not text:
            return []
        first, *rest = text.split(BLANK)
        if all(rest) and first:
            return [BLANK + first, *[BLANK + w for w in rest]]
        return re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text)

    def encode(self, text: str) -> str:
        """The ids of a text in decimal, joined by commas."""
        return ",".join(map(self.__getitem__, self.words(text)))

    def decode(self, ids: str) -> str:
        """The text of ids as ``encode`` writes them: the leading blank goes, bytes that are no UTF-8 become U+FFFD."""
        if not ids:
            return ""
        return b"".join(map(self.surface.__getitem__, ids.split(","))).decode("utf-8", "replace").removeprefix(" ")


def round_trip(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every text to piece ids and decode them again.

    ``model`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder ``TOKENIZER_DIR``. Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8). A null text counts as
    empty and has no ids. Repeated rows get equal results; other columns are
    ignored.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = zlib.crc32(shared.value)
        codec = _codecs.get(key) or _codecs.setdefault(key, PieceCodec(shared.value))
        for f in frames:
            rows = []
            for doc_id, text in zip(f["doc_id"], f["text"]):
                ids = codec.encode(text or "")
                count, decoded = ids.count(",") + bool(ids), codec.decode(ids)
                rows.append((doc_id, count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(coded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
