"""Partition small patient groups across tasks, together with the data each task needs about their members.

A *membership* is a (patient, group) pair, and a *bundle* is the set of groups assigned to one task. A patient belongs
to many bundles, so replicated patient rows dominate a search's shuffle. To reduce its size, rows are shuffled in
*pages*: each shuffled row packs many input rows, with every column compressed separately.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema

from wardlab.functions.batches import list_sizes, flatten_lists, rebatch
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.passes import Batches
from wardlab.plans.resident import hash_partition_column
from wardlab.plans.storage import Measured

# Batch sizes for building pages: a row count for memberships, and a size in bytes for member rows.
PAGED_SEATS = 1 << 19
PAGED_BYTES = 16 << 20


def pack_column(column: pa.Array | pa.ChunkedArray) -> bytes:
    """Compress a non-null column of integers, doubles, booleans or integer sets.

    The column is treated as a sparse indicator matrix of rows by distinct values. The distinct values and the nonzero
    positions are delta-encoded, byte-shuffled (grouped by byte significance) and compressed with zstd.
    """
    is_list = pa.types.is_list(column.type)
    values, sizes = (
        (flatten_lists(column), list_sizes(column))
        if is_list
        else (np.asarray(column), 1)
    )
    encoded = pc.dictionary_encode(
        values.view(np.int64) if values.dtype == float else values.astype(np.int64)
    )
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    nonzero = np.sort(
        np.repeat(np.arange(len(column)) * len(distinct), sizes)
        + ranks[encoded.indices],
        stable=True,
    )
    payload = np.concatenate(
        [
            [len(column), len(distinct)],
            np.diff(distinct, prepend=0),
            np.diff(nonzero, prepend=0),
        ]
    )
    planes = payload.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.copy()
    return planes.size.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack_dictionary_encoded(packed: pa.BinaryScalar) -> pa.ListArray:
    """Decode the output of `pack_column` into one ascending list of dictionary-encoded values per row."""
    data = packed.as_buffer()
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    ).reshape(8, -1)
    payload = np.column_stack(planes).view("<i8").ravel()
    n_rows, n_distinct = payload[:2]
    distinct, nonzero = map(np.cumsum, np.split(payload[2:], [n_distinct]))
    offsets = np.searchsorted(nonzero, np.arange(n_rows + 1) * n_distinct).astype(
        np.int32
    )
    ranks = (nonzero % max(n_distinct, 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.DictionaryArray.from_arrays(ranks, distinct)
    )


def unpack_column(packed: pa.BinaryScalar, data_type: pa.DataType) -> pa.Array:
    """Decode the output of `pack_column` as `data_type`. Sets are returned in ascending order."""
    encoded = unpack_dictionary_encoded(packed)
    values = encoded.values.dictionary_decode()
    if pa.types.is_list(data_type):
        return pa.ListArray.from_arrays(encoded.offsets, values)
    return (
        values.view(data_type)
        if pa.types.is_float64(data_type)
        else values.cast(data_type)
    )


def unpack_pages(pages: pa.Table, **types: pa.DataType) -> pa.Table:
    """Decode the columns named in `types` from one or more pages."""
    columns = [
        pa.concat_arrays([unpack_column(page, types[name]) for page in pages[name]])
        for name in types
    ]
    return pa.table(columns, names=list(types))


def unpack_encoded_sets(packed: pa.ChunkedArray) -> pa.ListArray:
    """Decode a set column across pages, returning dictionary indices instead of the original values."""
    sets = pa.concat_arrays([unpack_dictionary_encoded(page) for page in packed])
    return pa.ListArray.from_arrays(sets.offsets, sets.values.indices)


def _build_pages(
    rows: pa.Table | pa.RecordBatch, indices: np.ndarray, parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one page per partition, assigning row `indices[i]` to partition `parts[i]` and preserving that order."""
    order = np.argsort(parts, stable=True)
    partition_ids, starts = np.unique(parts[order], return_index=True)
    for partition_id, page_indices in zip(
        partition_ids.tolist(), np.split(indices[order], starts[1:])
    ):
        columns = {
            name: [pack_column(rows[name].take(page_indices))]
            for name in rows.column_names
        }
        yield pa.record_batch({"part": pa.array([partition_id], pa.int32()), **columns})


def _page_schema(rows: DataFrame) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in rows.columns)])


def _partition_into_pages(
    rows: DataFrame, key: str, n_partitions: int, n_rows: int
) -> GroupedData:
    """Hash-partition rows by `key`, packing them into pages in batches of `n_rows`."""
    sort_keys = [(name, "ascending") for name in dict.fromkeys([key, "patient_id"])]

    def pack_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, n_rows):
            indices = pc.sort_indices(batch, sort_keys).to_numpy()
            yield from _build_pages(
                batch.drop_columns("part"), indices, batch["part"].to_numpy()[indices]
            )

    pages = rows.select("*", hash_partition_column(key, n_partitions)).mapInArrow(
        pack_batches, _page_schema(rows)
    )
    return pages.repartitionById(n_partitions, "part").groupBy("part")


def search_bundles(
    memberships: DataFrame,
    group: str,
    members: Measured,
    n_bundles: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search(membership pages, member pages)` to every non-empty bundle and return the combined rows.

    Each membership has a `group` and a `patient_id` that matches exactly one row of `members`. That row is first
    joined to the patient's bundle IDs, then replicated once to each of those bundles.
    """
    types = {field.name: field.type for field in to_arrow_schema(members.rows.schema)}
    page_schema = pa.schema({"part": pa.int32(), **dict.fromkeys(types, pa.binary())})

    def replicate_members(pages: pa.Table, requests: pa.Table) -> pa.Table:
        if not requests.num_rows:
            return page_schema.empty_table()
        rows = unpack_pages(pages, **types)
        targets = unpack_pages(requests, patient_id=pa.int64(), bundle=pa.int32())
        indices = pc.index_in(targets["patient_id"], rows["patient_id"]).to_numpy()
        replica_keys = np.sort(
            targets["bundle"].to_numpy().astype(np.int64) << 32 | indices
        )
        replica_keys = replica_keys[np.diff(replica_keys, prepend=-1) != 0]
        return pa.Table.from_batches(
            _build_pages(rows, replica_keys & 0xFFFFFFFF, replica_keys >> 32),
            page_schema,
        )

    batch_size = PAGED_BYTES * members.n_rows // max(members.n_bytes, 1) + 1
    n_partitions = choose_task_count(
        memberships.sparkSession, members.n_rows, ceil(batch_size / 16), batch_size
    )
    requests = memberships.select(
        "patient_id", hash_partition_column(group, n_bundles)
    ).toDF("patient_id", "bundle")
    replicated = (
        _partition_into_pages(members.rows, "patient_id", n_partitions, batch_size)
        .cogroup(
            _partition_into_pages(requests, "patient_id", n_partitions, PAGED_SEATS)
        )
        .applyInArrow(replicate_members, _page_schema(members.rows))
    )
    bundles = replicated.repartitionById(n_bundles, "part").groupBy("part")
    return (
        _partition_into_pages(memberships, group, n_bundles, PAGED_SEATS)
        .cogroup(bundles)
        .applyInArrow(search, schema)
    )
