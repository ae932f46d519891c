"""Connected components over edges between numeric text IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdictflow.llm.frames import stored
from verdictflow.operators.graph import connected_components
from verdictflow.runtime.sizing import fits_one_task

_MAX_BUFFERED_EDGES = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Materialize the ``component`` of each ``node`` in the undirected edges (node, other).

    Each task first contracts its edges into star graphs in bounded batches. If all edges fit in a
    single batch, that result is final; otherwise the star graphs are merged with joins.
    """
    edges = stored(edges.select("node", "other"))
    fits_one_batch = fits_one_task(edges) and edges.count() <= _MAX_BUFFERED_EDGES
    star_edges = (edges.coalesce(1) if fits_one_batch else edges).mapInArrow(
        _contract_edges, "node long, other long"
    )
    return stored(
        star_edges.toDF("node", "component")
        if fits_one_batch
        else connected_components(star_edges)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "other": nodes[roots]})
