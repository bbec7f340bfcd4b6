"""Token counts that follow edits.

A document's text is cut where white space follows a word; a byte-level model
never joins characters across such a cut, so counts of the parts add up.  The
parts are grouped into leaves of a sum tree that is kept with the document.
An edit encodes only the leaves it touches, with the characters next to it,
and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.batches import read_table, rows_by_size, text_or_empty
from tarmac.llm.word_cache import MARKS, MAX_WORD_BYTES, MAX_WORDS, byte_letters, tokenizer_file

#: Unicode white space.
WHITE = "\t-\r \x85\xa0  -     　"
PARTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LEAF_PARTS = 64

#: Personal data by kind: mail address, network address, and long numbers such as phone, account and card numbers.
PERSONAL = re.compile(r"(?P<MAIL>(?<![\w.+-])[\w.+-]+@[\w-]+\.[\w.-]*\w)|(?P<ADDRESS>\b\d{1,3}(?:\.\d{1,3}){3}\b)"
                      r"|(?P<NUMBER>\+?\(?\d(?:[ ()-]{0,2}\d){8,18})")

Edit = tuple[int, int, str]


class TokenCounter:
    """Counts tokens of a byte-level BPE model; special tokens in a text count as ordinary text."""

    _shared: ClassVar[dict[str, TokenCounter]] = {}

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.core = self.tokenizer.model
        self.letters = byte_letters()
        self.parts: dict[str, int] = {}

    @classmethod
    def shared(cls, tokenizer: str) -> TokenCounter:
        """The worker process's counter for this tokenizer."""
        if tokenizer not in cls._shared:
            cls._shared[tokenizer] = cls(tokenizer)
        return cls._shared[tokenizer]

    def _count_part(self, part: str) -> int:
        """Tokens of one new part."""
        stem = part.rstrip(MARKS)
        if stem != part and stem[-1:].isalpha():
            return self._known(stem) + self._known(part[len(stem):])
        word = part[1:] if part[0] == " " else part
        if word.isalpha():
            return len(self.core.tokenize(part.encode().decode("latin-1").translate(self.letters)))
        return len(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def _known(self, part: str) -> int:
        count = self.parts.get(part)
        if count is None:
            count = self._count_part(part)
            if len(part) <= MAX_WORD_BYTES:
                self.parts[part] = count
        return count

    def counts(self, parts: list[str]) -> list[int]:
        """Tokens of each part."""
        if len(self.parts) > MAX_WORDS:
            self.parts.clear()
        return list(map(self._known, parts))


class TokenTree:
    """Sums of characters and tokens over the leaves of one document; node 1 is the root, ``2i`` and ``2i+1`` its halves."""

    def __init__(self, leaf_chars: list[int], leaf_tokens: list[int]):
        self.leaves = max(1, len(leaf_chars))
        self.width = 1 << (self.leaves - 1).bit_length()
        self.sums = [[0] * self.width + list(leaf) + [0] * (self.width - len(leaf)) for leaf in (leaf_chars, leaf_tokens)]
        for sums in self.sums:
            for node in range(self.width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> TokenTree:
        """Build the tree of a text."""
        parts = PARTS.findall(text)
        chars = [0, *accumulate(map(len, parts))]
        tokens = [0, *accumulate(counter.counts(parts))]
        ends = [*range(LEAF_PARTS, len(parts), LEAF_PARTS), len(parts)]
        starts = [0, *ends[:-1]]
        return cls([chars[b] - chars[a] for a, b in zip(starts, ends)], [tokens[b] - tokens[a] for a, b in zip(starts, ends)])

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_values(self, which: int) -> list[int]:
        """Characters (0) or tokens (1) of every leaf."""
        return self.sums[which][self.width:self.width + self.leaves]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start, chars = 1, 0, self.sums[0]
        while node < self.width:
            node *= 2
            if position - start >= chars[node]:
                start += chars[node]
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        for sums, value in zip(self.sums, (chars, tokens)):
            node = leaf + self.width
            change = value - sums[node]
            while node and change:
                sums[node] += change
                node //= 2

    def edit(self, text: str, change: Edit, counter: TokenCounter) -> tuple[str, int]:
        """Apply one edit; see :meth:`edit_all`."""
        return self.edit_all(text, [change], counter)

    def edit_all(self, text: str, changes: list[Edit], counter: TokenCounter) -> tuple[str, int]:
        """Apply ordered edits that don't overlap to the text and the tree.

        Returns the new text and how many characters were encoded.  Edits that
        touch the same leaves are applied together, and the text is put
        together once.
        """
        size = self.sums[0][1]
        if not size:
            text = "".join(new for _, _, new in changes)
            self.__dict__.update(TokenTree.of(text, counter).__dict__)
            return text, len(text)
        regions: list[list] = []  # first and last leaf, first and last character, edits
        for change in changes:
            # Cuts depend on the two characters beside them, so one more on either side settles where the region ends.
            first, begin = self._leaf_at(max(0, change[0] - 1))
            last, last_begin = self._leaf_at(min(size - 1, change[1]))
            end = last_begin + self.sums[0][self.width + last]
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = last, end
                regions[-1][4].append(change)
            else:
                regions.append([first, last, begin, end, [change]])
        out, done, encoded = [], 0, 0
        for first, last, begin, end, inside in regions:
            out.append(text[done:begin])
            parts, at = [], begin
            for start, stop, new in inside:
                parts += [text[at:start], new]
                at = stop
            region = "".join([*parts, text[at:end]])
            self._set(first, len(region), sum(counter.counts(PARTS.findall(region))))
            for leaf in range(first + 1, last + 1):
                self._set(leaf, 0, 0)
            out.append(region)
            done, encoded = end, encoded + len(region)
        return "".join([*out, text[done:]]), encoded


def personal_data(text: str) -> list[Edit]:
    """Edits that replace personal data by the name of its kind."""
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL.finditer(text)]


def recount_after_edits(docs: DataFrame, tokenizer: str, edits_of=personal_data) -> DataFrame:
    """Token counts before and after editing each document.

    ``edits_of`` maps a text to ordered edits ``(start, end, new text)`` that
    don't overlap.  Returns ``doc_id, n_tokens, n_edits, n_tokens_after,
    n_chars_encoded`` (characters encoded again for the edits) and the tree
    after the edits as ``leaf_chars`` and ``leaf_tokens``, from which
    :class:`TokenTree` takes further edits.  NULL texts count as empty and have
    no tokens; every row is treated alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.shared(tokenizer)
        for batch in (part for whole in batches for part in rows_by_size(whole, "text")):
            rows = []
            for text in batch.column("text").to_pylist():
                tree = TokenTree.of(text, counter)
                before, edits = tree.tokens, edits_of(text)
                _, encoded = tree.edit_all(text, edits, counter) if edits else (text, 0)
                rows.append((before, len(edits), tree.tokens, encoded, tree.leaf_values(0), tree.leaf_values(1)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded", "leaf_chars", "leaf_tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, n_edits int, n_tokens_after long, n_chars_encoded long, "
             "leaf_chars array<int>, leaf_tokens array<int>")


def redacted_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents before and after personal data is replaced."""
    return recount_after_edits(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
