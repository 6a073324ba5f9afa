"""Connected components of customers linked by shared devices."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators.history import is_identified_customer
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

_ENDPOINT_COLUMNS = ("left", "right")
# Processing more edges together in a task reduces the number of iterations.
_LINKS_PER_TASK = 200_000
_BATCHES_PER_CHUNK = 20


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``mapping``, if it has one."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("root").alias("_target")
    )
    joined = lookup_join(df, targets, [column])
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*_ENDPOINT_COLUMNS).alias("left"), F.greatest(
        *_ENDPOINT_COLUMNS
    ).alias("right")
    return checkpoint_dataframe(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _local_min_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``, the locally connected node with the smallest hash.

    Candidates are its neighbours and any node reachable within one chunk of Arrow batches.
    """

    def find_candidate_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                [*table["left"].chunks, *table["right"].chunks]
            )
            encoded = endpoints.dictionary_encode()
            endpoint_indices = encoded.indices.to_numpy()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[endpoint_indices] = np.concatenate(
                [table["left_hash"], table["right_hash"]]
            )
            hash_order = np.argsort(hashes)
            left, right = np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
            parent = np.arange(len(hash_order))
            while (parent[left] != parent[right]).any():
                lower, higher = np.sort([parent[left], parent[right]], axis=0)
                np.minimum.at(parent, higher, lower)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            nodes = encoded.dictionary.take(hash_order)
            columns = {
                "node": nodes,
                "root": nodes.take(parent),
                "hash": hashes[hash_order][parent],
            }
            yield pa.record_batch(columns)

    node_type = edges.schema["left"].dataType
    hashed = edges.withColumns(
        {f"{name}_hash": F.xxhash64(F.lit(seed), name) for name in _ENDPOINT_COLUMNS}
    )
    candidates = hashed.mapInArrow(
        find_candidate_roots,
        schemas.build_schema(node=node_type, root=node_type, hash=schemas.LONG),
    )
    return candidates.groupBy("node").agg(F.min_by("root", "hash").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``left``, ``right``) to its component's ``root``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the locally connected node with the smallest hash. The graph shrinks by a constant
    factor, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = _deduplicate_links(edges)
    mappings = []
    while edge_count := edges.count():
        edges = edges.coalesce(math.ceil(edge_count / _LINKS_PER_TASK))
        mapping = checkpoint_dataframe(_local_min_roots(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _deduplicate_links(
            _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _relabel_nodes(mapping, "root", roots)
    return roots.select("node", "root")


def shared_device_groups(transactions: DataFrame) -> DataFrame:
    """Return each customer with their group's ID (its minimum customer ID), size and fraud count.

    A device's users are linked only to the one with the smallest ID, so a kiosk with a million
    users produces a million edges rather than one per pair.
    """
    customer_devices = checkpoint_dataframe(
        transactions.filter(is_identified_customer())
        .groupBy("customer_id", "device_id")
        .agg(F.count_if(F.col("label") == 1).alias("frauds"))
    )
    device_users = customer_devices.dropna(subset="device_id")
    hubs = device_users.groupBy("device_id").agg(
        F.min("customer_id").alias("left"), F.count("*").alias("users")
    )
    edges = lookup_join(device_users, hubs.filter("users > 1"), ["device_id"], "inner")
    roots = connected_components(
        edges.select("left", F.col("customer_id").alias("right"))
    )
    customers = customer_devices.groupBy("customer_id").agg(
        F.sum("frauds").alias("frauds")
    )
    members = checkpoint_dataframe(
        _relabel_nodes(
            customers.withColumn("root", F.col("customer_id")), "root", roots
        )
    )
    groups = members.groupBy("root").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("frauds").alias("group_fraud_rows"),
    )
    return lookup_join(members.drop("frauds"), groups, ["root"]).drop("root")
