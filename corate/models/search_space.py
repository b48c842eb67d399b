"""Krylov search space for the truncated SVD: basis vectors and their images, sharded by item.

The image of a vector ``v`` is ``A.T @ A @ v``, where ``A`` is the user-by-item matrix. Ratings
are partitioned into blocks by user, so both products run in one task without shuffling user
vectors. Each iteration persists only the columns it adds. A small transform matrix, applied on
read, maps the stored columns to the current basis.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from corate.models import parcels
from corate.models.blocks import Blocks, Placement, block_numbers, send
from corate.models.vectors import random_vector
from corate.storage.files import TemporaryFolder
from corate.storage.scratch import materialize_bucketed, scratch_path

ITEMS_PER_SHARD = 8192
SHARDS_PER_TASK = 6
# Compact after this many iterations: the current basis replaces all previously stored columns.
MAX_PIECES = 6

Batches = Iterator[pa.RecordBatch]


def _make_gram_multiplier() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that computes one ratings block's contribution to ``A.T @ A @ V``."""

    def multiply(ratings: pa.Table, messages: pa.Table) -> pa.Table:
        items = parcels.unpack(
            *messages["parcel"].filter(pc.invert(messages["is_user"]))
        )
        starts, lengths = parcels.runs(ratings["key"])
        rows = np.repeat(np.arange(len(starts)), lengths)
        values = ratings["weight"].to_numpy()
        columns = parcels.positions(ratings["other"], items["id"]).astype(np.intp)
        item_vectors = parcels.as_matrix(items["vector"])
        user_vectors = parcels.sparse_product(
            rows, columns, values, item_vectors, len(starts)
        )
        for split_users in map(
            parcels.unpack, messages["parcel"].filter(messages["is_user"])
        ):
            indices = parcels.positions(split_users["id"], ratings["key"].take(starts))
            user_vectors[indices] = parcels.as_matrix(split_users["vector"])
        images = parcels.sparse_product(columns, rows, values, user_vectors, len(items))
        partials = pa.table(
            {"slot": items["slot"], "vector": parcels.as_vectors(images)}
        )
        target_shards = parcels.as_arrays(items["shard"].to_numpy()[:, None])
        return pa.table(parcels.addressed(partials, target_shards))

    return multiply


class SearchSpace:
    """Distributed matrix with one row per item: the basis columns, followed by their images.

    The space is initialized with ``width`` random vectors.

    Args:
        ratings: A non-empty, materialized DataFrame with one row per user and item.
        items: Approximate number of distinct items.
    """

    def __init__(self, ratings: DataFrame, items: int, width: int) -> None:
        self._spark = ratings.sparkSession
        block_ids = block_numbers(ratings, 4 * width)
        self._placement = Placement(ratings, "user_id", "item", block_ids)
        self._ratings = Blocks(ratings, self._placement, "rating")
        num_shards = max(math.ceil(items / ITEMS_PER_SHARD), len(block_ids))
        cores = self._spark.sparkContext.defaultParallelism
        self._tasks = max(
            min(num_shards, cores), math.ceil(num_shards / SHARDS_PER_TASK)
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            index, initial = (
                parcels.pack(shard.select(c)) for c in (["id", "route"], ["start"])
            )
            return pa.table(
                {"block": shard["block"][:1], "items": [index], "piece": [initial]}
            )

        shard_id = pmod(xxhash64("id"), lit(num_shards))
        routes = self._placement.routes(ratings).withColumn("block", shard_id)
        routes = routes.repartition(self._tasks, "block")
        grouped = routes.withColumn("start", random_vector("id", width)).groupBy(
            "block"
        )
        stored = self._store(
            grouped.applyInArrow(pack_shard, "block bigint, items binary, piece binary")
        )
        self._item_type = ratings.schema["item"].dataType.simpleString()
        self._items = stored.drop("piece")
        self._pieces = [stored.drop("items")]
        self._folders: list[TemporaryFolder] = []
        self._to_row = np.eye(width)
        self.advance(np.zeros((width, 0)), np.zeros((width, 0)), np.eye(width))

    def _store(self, shards: DataFrame, path: str | None = None) -> DataFrame:
        return materialize_bucketed(
            shards, ["block"], self._tasks, path, is_arranged=True
        )

    def _shards(self) -> tuple[DataFrame, Callable[[pa.Table, int], np.ndarray]]:
        """Return one row per shard, and a function that unpacks a row's stored columns."""
        shards = self._items
        names = [f"piece_{i}" for i in range(len(self._pieces))]
        for name, piece in zip(names, self._pieces):
            aliased = piece.selectExpr("block", f"piece AS {name}")
            shards = shards.join(aliased.hint("merge"), "block")

        def read_columns(rows: pa.Table, row_index: int) -> np.ndarray:
            pieces = (parcels.unpack(rows[name][row_index]) for name in names)
            return np.hstack(
                [parcels.as_matrix(part) for piece in pieces for part in piece]
            )

        return shards, read_columns

    def _images(self, new_coeffs: np.ndarray) -> DataFrame:
        """Return per-shard partial products that sum to the images of the new basis vectors."""
        shards, read_columns = self._shards()

        def route_vectors(batches: Batches) -> Batches:
            for batch in batches:
                for i, items in enumerate(map(parcels.unpack, batch["items"])):
                    vectors = (read_columns(batch, i) @ new_coeffs).astype(np.float32)
                    rows = {
                        "id": items["id"],
                        "shard": pa.repeat(batch["block"][i], len(items)),
                        "slot": np.arange(len(items), dtype=np.int32),
                        "vector": parcels.as_vectors(vectors),
                    }
                    yield parcels.addressed(
                        pa.table(rows), items["route"].combine_chunks()
                    )

        messages = shards.mapInArrow(route_vectors, parcels.ADDRESSED).withColumn(
            "is_user", lit(False)
        )
        if self._placement.has_split_keys:
            split_users = self._ratings.times(
                messages, new_coeffs.shape[1], only_split_keys=True
            )
            user_totals = send(split_users.withColumnRenamed("blocks", "route"))
            messages = messages.union(user_totals.withColumn("is_user", lit(True)))
        return self._ratings.meet(messages, _make_gram_multiplier(), parcels.ADDRESSED)

    def advance(
        self, basis: np.ndarray, image: np.ndarray, new_coeffs: np.ndarray
    ) -> None:
        """Retain ``basis`` and its ``image``, and extend the space by ``new_coeffs``.

        Each argument is a coefficient matrix whose columns are linear combinations of the current
        columns. Search directions need not be exact, so new vectors are rounded to float32. Their
        images are computed from the rounded vectors, in float64.
        """
        basis, image, new_coeffs = (
            self._to_row @ matrix for matrix in (basis, image, new_coeffs)
        )
        num_retained = basis.shape[1]
        width = new_coeffs.shape[1]
        should_compact = num_retained == 0 or len(self._pieces) >= MAX_PIECES
        shards, read_columns = self._shards()

        def extend_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
            existing = read_columns(shard, 0)
            new_basis = (existing @ new_coeffs).astype(np.float32)
            new_image = np.zeros((len(existing), width))
            for partial in map(parcels.unpack, messages["parcel"]):
                new_image[partial["slot"].to_numpy()] += parcels.as_matrix(
                    partial["vector"]
                )
            parts = [existing @ basis, new_basis, existing @ image, new_image]
            rows = np.hstack(parts)
            to_store = parts if should_compact and num_retained else parts[1::2]
            piece = pa.table(
                {str(i): parcels.as_vectors(part) for i, part in enumerate(to_store)}
            )
            gram = parcels.as_arrays((rows.T @ rows).reshape(1, -1))
            return pa.table(
                {"block": shard["block"], "piece": [parcels.pack(piece)], "gram": gram}
            )

        cogrouped = shards.groupBy("block").cogroup(
            self._images(new_coeffs).groupBy("block")
        )
        extended = cogrouped.applyInArrow(
            extend_shard, "block bigint, piece binary, gram array<double>"
        )
        folder = TemporaryFolder(
            self._spark, scratch_path(self._spark, "space"), "piece"
        )
        piece = self._store(extended, folder.path)
        if should_compact:
            for stale_folder in self._folders:
                stale_folder.remove()
            self._pieces, self._folders, self._to_row = (
                [],
                [],
                np.eye(2 * (num_retained + width)),
            )
        else:
            new_basis, new_image = np.hsplit(
                np.eye(len(basis) + 2 * width)[:, len(basis) :], 2
            )
            basis, image = (
                np.pad(old, [(0, 2 * width), (0, 0)]) for old in (basis, image)
            )
            self._to_row = np.hstack([basis, new_basis, image, new_image])
        self._pieces.append(piece)
        self._folders.append(folder)

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the basis and image columns, summed over all shards."""
        partials = self._pieces[-1].select(posexplode("gram").alias("cell", "value"))
        cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        return (
            cells.sort_by("cell")["value"].to_numpy().reshape(self._to_row.shape[1], -1)
        )

    def combined(self, coeffs: np.ndarray) -> DataFrame:
        """Multiply each row by the small matrix ``coeffs``, returning ``item`` and ``vector``."""
        (shards, read_columns), transform = self._shards(), self._to_row @ coeffs

        def project(batches: Batches) -> Batches:
            for batch in batches:
                for i, items in enumerate(map(parcels.unpack, batch["items"])):
                    vectors = parcels.as_arrays(read_columns(batch, i) @ transform)
                    yield from pa.table(
                        {"item": items["id"], "vector": vectors}
                    ).to_batches()

        return shards.mapInArrow(
            project, f"item {self._item_type}, vector array<double>"
        )
