"""Exact token counts, updated incrementally after edits without re-encoding entire texts."""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.batches import map_text_batches, whole_text
from verdictflow.llm.frames import add_lookup_column, stored, materialize_with_cleanup
from verdictflow.llm.token_tree import Edit, TokenTree, edited
from verdictflow.operators.joins import lookup_join

TOKENS_SCHEMA = """
    n_tokens long, encoded_chars long, n_applied long, n_rejected long,
    char_sums array<int>, token_sums array<int>
"""

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE encoding and the target size of segment tree leaves, in code points."""

    encoding: tiktoken.Encoding
    leaf_chars: int = 256

    @staticmethod
    def load(path: str | None = None, leaf_chars: int = 256) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, by default ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file, because the vocabulary is serialized with the tasks.
        """
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = map(bytes.split, ranks_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            ranks_file.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return Tokenizer(encoding, leaf_chars)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, treating special tokens as ordinary text."""
        return len(self.encoding.encode_ordinary(text))


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, into: str = "tokens"
) -> DataFrame:
    """Add a struct column ``into`` with ``n_tokens`` and the underlying segment tree.

    The tree is stored in ``char_sums`` and ``token_sums``. Save the column alongside the texts so
    :func:`apply_edits` can update it incrementally. Null and empty texts have zero tokens. Each row
    is encoded in full and independently, without a shuffle.
    """
    return docs.withColumn(
        into,
        map_text_batches(
            partial(_count_tokens_batch, tokenizer), TOKENS_SCHEMA, whole_text()
        ),
    )


def apply_edits(
    docs: DataFrame, edits: DataFrame, tokenizer: Tokenizer, column: str = "tokens"
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, updating ``text`` and ``column``.

    An edit (doc_id, start, deleted, inserted) replaces ``deleted`` code points at offset ``start``.
    Offsets are zero-based and refer to the original text, like the hunks of a patch. Only affected
    leaves are re-encoded, and ``encoded_chars`` reports their total length. The count matches a
    full re-encode of the new text, provided ``tokenizer`` is the one that built the tree.

    Null ``deleted`` is treated as 0, and null ``inserted`` or ``text`` as empty. Identical edits
    are deduplicated. ``n_rejected`` counts edits that are out of bounds or overlap an earlier one.
    If edits share a start offset, the first in (``deleted``, ``inserted``) order is applied. Edits
    with an unknown or null ``doc_id`` are ignored, and rows that share an id all receive its edits.
    """
    patches = materialize_with_cleanup(
        docs.sparkSession, lambda: _group_edits_by_doc(docs, edits)
    )
    tree_cols = (F.col(column)["char_sums"], F.col(column)["token_sums"])

    def apply_patch(patch: Column) -> Column:
        schema = f"{TOKENS_SCHEMA}, text string"
        return map_text_batches(
            partial(_apply_edits_batch, tokenizer),
            schema,
            whole_text(),
            *tree_cols,
            patch,
        )

    return add_lookup_column(
        docs, column, F.col("doc_id"), patches, apply_patch
    ).withColumns(
        {
            "text": F.coalesce(F.col(column)["text"], "text"),
            column: F.col(column).dropFields("text"),
        }
    )


def _group_edits_by_doc(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect each document's edits into a sorted patch, keeping at most one per start offset."""
    doc_lengths = stored(
        docs.groupBy("doc_id").agg(F.max(F.length(whole_text())).alias("length"))
    )
    edits = stored(
        edits.select(
            "doc_id",
            F.col("start").cast("long"),
            F.zeroifnull(F.col("deleted").cast("long")).alias("deleted"),
            whole_text("inserted").alias("inserted"),
        ).distinct()
    )
    in_bounds = "start >= 0 AND deleted >= 0 AND try_add(start, deleted) <= length"
    return (
        lookup_join(
            edits,
            doc_lengths,
            "doc_id",
            "inner",
            spread_by=["start", "deleted", "inserted"],
        )
        .selectExpr(
            "doc_id",
            f"if({in_bounds}, struct(start, start + deleted end, inserted), NULL) edit",
        )
        .groupBy("doc_id", "edit.start")
        .agg(F.min("edit").alias("edit"), F.count("*").alias("sent"))
        .groupBy("doc_id")
        .agg(
            F.expr(
                "struct(sort_array(collect_list(edit)) AS edits, sum(sent) AS sent) AS patch"
            )
        )
    )


def _count_tokens_batch(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[tuple]:
    trees = (
        TokenTree.of(text.decode(), tokenizer.count, tokenizer.leaf_chars)
        for text in texts
    )
    return [
        (tree.tokens[1], tree.chars[1], 0, 0, tree.chars, tree.tokens) for tree in trees
    ]


def _apply_edits_batch(
    tokenizer: Tokenizer,
    texts: Sequence[bytes],
    char_sums: pa.Array,
    token_sums: pa.Array,
    patches: pa.Array,
) -> list[tuple]:
    tree_arrays = (
        sums.to_numpy(zero_copy_only=False) for sums in (char_sums, token_sums)
    )
    results = []
    for text_bytes, chars, tokens, patch in zip(
        texts, *tree_arrays, patches.to_pylist()
    ):
        text = text_bytes.decode()
        tree = TokenTree(chars.tolist(), tokens.tolist())
        edits = []
        if tree.chars[1] != len(text):
            raise ValueError("a text has changed since its tokens were counted")
        for edit in (Edit(**edit) for edit in (patch["edits"] if patch else ())):
            if edit.end <= len(text) and (not edits or edits[-1].end <= edit.start):
                edits.append(edit)
        encoded_chars = tree.edit(text, edits, tokenizer.count, tokenizer.leaf_chars)
        n_rejected = patch["sent"] - len(edits) if patch else 0
        new_text = edited(text, edits, 0, len(text)) if edits else None
        results.append(
            (
                tree.tokens[1],
                encoded_chars,
                len(edits),
                n_rejected,
                tree.chars,
                tree.tokens,
                new_text,
            )
        )
    return results
