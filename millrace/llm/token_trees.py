"""Token counts that follow edits of a text without encoding all of it again.

A byte-pair tokenizer first splits a text into pieces and encodes each on its own. Every document keeps a segment tree over
groups of such pieces, with their characters and tokens; each inner node holds the sums below it. An edit is located by
descending the tree. Splitting starts again one group before it, since a piece can depend on what follows, and stops as soon
as a new piece ends where an old group did. Only these groups are encoded again and the sums above them renewed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level vocabularies of 50,000 tokens. Words, the most frequent pieces, are tried
# first; no other piece can start as they do.
PATTERN = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = 32  # pieces of a leaf when a tree is built
CACHED_PIECES = 300_000

TREE = "struct<chars: array<int>, tokens: array<int>>"


class PieceCounts(dict):
    """Tokens of each piece, encoded when first asked for."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in vocabulary.splitlines() if line)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = count = len(self.encoding.encode_ordinary(piece))
        return count


class TokenTree:
    """Segment tree of a text: node k has the children 2k and 2k + 1, the leaves are the last half of the nodes."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, counts: PieceCounts) -> TokenTree:
        pieces = _SPLIT.findall(text)
        groups = [pieces[k:k + GROUP] for k in range(0, len(pieces), GROUP)]
        leaves = 1 << max(len(groups) - 1, 0).bit_length()
        tree = cls([0] * (2 * leaves), [0] * (2 * leaves))
        for k, group in enumerate(groups):
            tree._fill(leaves + k, group, counts)
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def _fill(self, node: int, pieces: list[str], counts: PieceCounts) -> None:
        self.chars[node], self.tokens[node] = sum(map(len, pieces)), sum(map(counts.__getitem__, pieces))

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _locate(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one that could, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, added: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace removed characters from start on by added; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        removed = min(max(removed, 0), len(text) - start)
        first, at = self._locate(max(start - 1, 0))
        while first > self.leaves and start - at <= GROUP:  # context before the edit
            first -= 1
            at -= self.chars[first]
        text = text[:start] + added + text[start + removed:]
        shift = len(added) - removed
        last, end = first, at + self.chars[first]
        pieces, reached = [], at
        for piece in _SPLIT.finditer(text, at):
            pieces.append(piece[0])
            reached = piece.end()
            while last + 1 < 2 * self.leaves and (end < start + removed or end + shift < reached):
                last += 1
                end += self.chars[last]
            if end >= start + removed and reached == end + shift:
                break
        else:
            last = 2 * self.leaves - 1
        share = -(-len(pieces) // (last - first + 1))
        if share > 4 * GROUP:
            self.__dict__.update(self.build(text, counts).__dict__)
            return text, len(text)
        for k, node in enumerate(range(first, last + 1)):
            self._fill(node, pieces[k * share:(k + 1) * share], counts)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2
        return text, reached - at


_SPLIT = regex.compile(PATTERN)


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a rank file; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _map_texts(docs: DataFrame, vocabulary: bytes, inputs: list[str], outputs: dict[str, str], work) -> DataFrame:
    """The documents with the output columns set to what work(counts, *inputs) returns for each row."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.withColumns({name: (F.col(name) if name in inputs else F.lit(None)).cast(kind)
                               for name, kind in outputs.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(sent.value)
        for batch in batches:
            rows = [work(counts, *row) for row in zip(*(batch.column(name).to_pylist() for name in inputs), strict=True)]
            for name, values in zip(outputs, zip(*rows, strict=True)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return source.mapInArrow(run, source.schema)


def with_token_trees(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The documents with all their columns, tree (the segment tree of their text) and n_tokens.

    Only text is read. A null text counts as an empty one, which has no tokens. Columns of the added names are replaced.
    """
    def work(counts: PieceCounts, text: str | None) -> tuple:
        tree = TokenTree.build(text or "", counts)
        return {"chars": tree.chars, "tokens": tree.tokens}, tree.total

    return _map_texts(docs, vocabulary, ["text"], {"tree": TREE, "n_tokens": "long"}, work)


def apply_edits(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Apply the edits of each document and renew its tree.

    docs needs text, tree (from with_token_trees) and edits, an array of structs (start, removed, added): so many characters
    from start on give way to the added text. Edits follow one another, each on the text that the last one left; what lies
    beyond its end is ignored, and so are null edits. Returns the documents with all their columns, with text, tree and
    n_tokens renewed, and n_encoded, the characters that were encoded again.
    """
    def work(counts: PieceCounts, text: str | None, tree: dict, edits: list[dict] | None) -> tuple:
        tree, encoded = TokenTree(tree["chars"], tree["tokens"]), 0
        for edit in edits or []:
            if edit:
                text, more = tree.edit(text or "", edit["start"] or 0, edit["removed"] or 0, edit["added"] or "", counts)
                encoded += more
        return text, {"chars": tree.chars, "tokens": tree.tokens}, tree.total, encoded

    return _map_texts(docs, vocabulary, ["text", "tree", "edits"],
                      {"text": "string", "tree": TREE, "n_tokens": "long", "n_encoded": "long"}, work)


def count_after_edits(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """Tokens of each document before and after its edits: doc_id, n_tokens_before, n_tokens, n_chars, n_encoded."""
    vocabulary = vocabulary or read_vocabulary()
    built = with_token_trees(docs.select("doc_id", "text", "edits"), vocabulary)
    return apply_edits(built.withColumn("n_tokens_before", F.col("n_tokens")), vocabulary).select(
        "doc_id", "n_tokens_before", "n_tokens", F.length("text").cast("long").alias("n_chars"), "n_encoded")
