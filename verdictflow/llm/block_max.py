"""Exact top-k inner product search over sparse vectors, using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from verdictflow.llm.batches import concat_ranges, compute_row_offsets

# Scores are rounded to this many decimals so that summation order cannot affect tie-breaking.
_DECIMALS = 9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index of (vector, weight) postings, split into blocks of consecutive vector IDs.

    A cell holds one term's postings in one block, along with their maximum weight. These maxima
    give an upper bound on scores in the block (Ding and Suel, 2011). Weights must be non-negative.
    """

    first_cell: np.ndarray
    cell_block: np.ndarray
    cell_max: np.ndarray
    first_posting: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ) -> "BlockMaxIndex":
        """Build an index from (vector, term, weight) entries. Similar vectors should be adjacent."""
        order = np.lexsort((vectors, terms))
        vectors = vectors[order]
        terms = terms[order]
        weights = weights[order]
        cell_keys, starts = np.unique(
            terms << 32 | vectors // block_size, return_index=True
        )
        return BlockMaxIndex(
            first_cell=compute_row_offsets(cell_keys >> 32, n_terms),
            cell_block=cell_keys & 0xFFFFFFFF,
            cell_max=np.maximum.reduceat(weights, starts),
            first_posting=np.append(starts, len(weights)),
            vectors=vectors,
            weights=weights,
        )

    def search(
        self, terms: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive inner product, best first.

        Ties go to the lower vector ID. Blocks are scored in descending order of upper bound, in
        batches of increasing size, until no remaining bound reaches the k-th score.
        """
        n_cells = self.first_cell[terms + 1] - self.first_cell[terms]
        cells = concat_ranges(self.first_cell[terms], n_cells)
        query_weights = np.repeat(query, n_cells)
        _, cell_to_block = np.unique(self.cell_block[cells], return_inverse=True)
        upper_bounds = (
            np.bincount(cell_to_block, query_weights * self.cell_max[cells])
            + 10.0**-_DECIMALS
        )
        pending_blocks = np.argsort(-upper_bounds)
        batch_size = 2

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        while len(pending_blocks):
            batch_mask = np.isin(
                cell_to_block, pending_blocks[:batch_size], kind="table"
            )
            vector_ids, scores = self._score(
                cells[batch_mask], query_weights[batch_mask]
            )
            top_ids = np.append(top_ids, vector_ids)
            top_scores = np.append(top_scores, scores)
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.first_posting[cells + 1] - self.first_posting[cells]
        postings = concat_ranges(self.first_posting[cells], lengths)
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        scores = np.bincount(
            inverse, self.weights[postings] * np.repeat(query_weights, lengths)
        )
        return vector_ids, scores.round(_DECIMALS)
