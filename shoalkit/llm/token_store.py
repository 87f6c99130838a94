"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory with this layout:

``payload/*.ids``
    The token ids of consecutive documents in ascending ``doc_id`` order, little-endian, with no framing. Ids are
    16-bit if the vocabulary allows, otherwise 32-bit.
``payload/*.keys``
    The ``doc_id`` and token count of each document in that shard.
``index/*.mph``
    One hash partition of the index: the pilots of its perfect hash, followed by one ``SLOT_DTYPE`` record per key.
``shards/``, ``parts/``, ``store.json``
    Parquet manifests of the payload and index files, and the store settings.

Each task attempt writes to unique file names, and only files from successful attempts are added to the manifests, so
a failed or retried task cannot corrupt a store. Tasks access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from shoalkit.functions.arrays import find_run_starts
from shoalkit.functions.blocks import Block, take, to_block
from shoalkit.llm import perfect_hash
from shoalkit.llm.exchange import Batches, map_batches, map_shards
from shoalkit.llm.tables import prepare_documents, id_fold, broadcast_or_salted_join
from shoalkit.llm.texts import Texts, lengths_to_offsets
from shoalkit.llm.tokens import BroadcastTokenizer
from shoalkit.runtime import task_count
from shoalkit.sources.files import HadoopPath

KEY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
SHARD_TOKENS = 1 << 28
PART_KEYS = 1 << 20
# Reads of adjacent documents are coalesced into a single read of about this many tokens.
READ_TOKENS = 1 << 21


@dataclass(frozen=True)
class _StoreFiles:
    """Provides access to a store's files from within a task."""

    folder: str
    id_type: str

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(self.folder)
        return fs, f"{root}/{name}"

    def create(self, name: str) -> pa.NativeFile:
        fs, path = self._locate(name)
        fs.create_dir(path.rpartition("/")[0])
        return fs.open_output_stream(path)

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._locate(name)
        return fs.open_input_file(path)


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype | str,
    first: int,
    count: int,
    skip_bytes: int = 0,
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, skip_bytes + int(first) * itemsize),
        dtype,
        int(count),
    )


def _pilot_bytes(keys: int) -> int:
    return perfect_hash.bucket_count(keys) * perfect_hash.PILOT_DTYPE.itemsize


def _split_into_shards(
    chunks: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split encoded chunks into shards at document boundaries. Yield the task-local shard index, keys and token ids."""
    tokens_written = 0
    for doc_ids, token_ids, offsets in chunks:
        shard_ids = (tokens_written + offsets[:-1]) // shard_tokens
        keys = np.rec.fromarrays([doc_ids, np.diff(offsets)], dtype=KEY_DTYPE)
        for start, end in itertools.pairwise(
            [*find_run_starts(shard_ids), len(shard_ids)]
        ):
            yield shard_ids[start], keys[start:end], token_ids[
                offsets[start] : offsets[end]
            ]
        tokens_written += len(token_ids)


def _write_payload(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    files: _StoreFiles,
    shard_tokens: int,
) -> DataFrame:
    """Write the payload shards and return their manifest, including each shard's index and global token offset."""

    def write_shards(batches: Batches) -> Iterator[Block]:
        for _, chunks in itertools.groupby(
            _split_into_shards(tokenizer.encode(batches), shard_tokens), itemgetter(0)
        ):
            name = f"payload/{uuid.uuid4().hex}"
            num_docs = 0
            num_tokens = 0
            with files.create(f"{name}.ids") as id_file, files.create(
                f"{name}.keys"
            ) as key_file:
                for _, keys, token_ids in chunks:
                    id_file.write(token_ids.astype(files.id_type).tobytes())
                    key_file.write(keys.tobytes())
                    num_docs, num_tokens = num_docs + len(keys), num_tokens + len(
                        token_ids
                    )
            yield {
                "file": [name],
                "last_id": [keys["doc_id"][-1]],
                "documents": [num_docs],
                "tokens": [num_tokens],
            }

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = map_batches(
        sorted_docs,
        write_shards,
        "file string, last_id bigint, documents bigint, tokens bigint",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    window_spec = Window.orderBy("last_id")
    return shards.withColumns(
        {
            "shard": row_number().over(window_spec) - 1,
            "tokens_before": F.sum("tokens").over(window_spec) - col("tokens"),
        }
    )


def _read_keys(shards: DataFrame, files: _StoreFiles) -> DataFrame:
    """Read every stored ``doc_id`` with its ``payload`` shard, its ``offset`` in that shard and ``n_tokens``."""

    def read_key_files(batches: Batches) -> Iterator[Block]:
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with files.open(f"{shard['file']}.keys") as file:
                keys = _read_array(file, KEY_DTYPE, 0, shard["documents"])
            locations = {
                "payload": np.full(len(keys), shard["shard"]),
                "offset": lengths_to_offsets(keys["n_tokens"])[:-1],
            }
            yield {name: keys[name].copy() for name in KEY_DTYPE.names} | locations

    repartitioned = shards.repartition(
        shards.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        repartitioned,
        read_key_files,
        "doc_id bigint, payload int, offset bigint, n_tokens bigint",
    )


def _index_part(doc_id: int, num_partitions: int) -> int:
    """Return the index partition that ``doc_id`` hashes to."""
    return zlib.crc32(str(doc_id).encode()) % num_partitions


def _with_index_part(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``shard`` column with the index partition of each ``doc_id``, matching ``_index_part``."""
    return keys.withColumn("shard", id_fold(num_partitions).cast("int"))


def _write_index(keys: DataFrame, num_partitions: int, files: _StoreFiles) -> DataFrame:
    """Write the index partitions and return their manifest."""

    def write_partition(partition_id: int, batches: Batches) -> Iterator[Block]:
        rows = to_block(pa.Table.from_batches(batches))
        fingerprints = perfect_hash.fingerprints(rows["doc_id"])
        num_keys = len(fingerprints)
        pilots = perfect_hash.find_pilots(fingerprints)
        slots = np.empty(num_keys, SLOT_DTYPE)
        slots[
            perfect_hash.slot_indices(
                fingerprints,
                pilots[perfect_hash.bucket_indices(fingerprints, num_keys)],
                num_keys,
            )
        ] = np.rec.fromarrays(
            [fingerprints, rows["payload"], rows["offset"], rows["n_tokens"]],
            dtype=SLOT_DTYPE,
        )
        name = f"index/{uuid.uuid4().hex}.mph"
        with files.create(name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        yield {"shard": [partition_id], "file": [name], "keys": [num_keys]}

    return map_shards(
        _with_index_part(keys, num_partitions),
        num_partitions,
        write_partition,
        "shard int, file string, keys bigint",
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenise the documents, append ``end_id`` to each, and write them to a new store in ``folder``.

    A null or empty text is stored as just ``end_id``. Documents are never split across shards, regardless of length.
    Rows with a null id are dropped, rows are deduplicated by id, other columns are not read, and empty input produces
    an empty store.
    """
    if not 0 < shard_tokens < 2**32:
        raise ValueError("a shard holds from 1 to 2**32 - 1 tokens")
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, end_id, tokenizer_file)
    files = _StoreFiles(
        HadoopPath(spark, folder).uri(),
        "<u2" if tokenizer.largest_id < 2**16 else "<u4",
    )
    _write_payload(
        prepare_documents(docs), tokenizer, files, shard_tokens
    ).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    num_docs = shards.agg(F.sum("documents")).first()[0] or 0
    num_partitions = max(task_count(spark, num_docs), math.ceil(num_docs / PART_KEYS))
    _write_index(_read_keys(shards, files), num_partitions, files).write.parquet(
        f"{folder}/parts"
    )
    settings = {
        "id_type": files.id_type,
        "end_id": end_id,
        "index_parts": num_partitions,
    }
    HadoopPath(spark, f"{folder}/store.json").create_text(json.dumps(settings))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, folder: str):
        settings = json.loads(HadoopPath(spark, f"{folder}/store.json").read_text())
        self._files = _StoreFiles(HadoopPath(spark, folder).uri(), settings["id_type"])
        self._part_count = settings["index_parts"]
        self.shards = spark.read.parquet(f"{folder}/shards")
        self.parts = spark.read.parquet(f"{folder}/parts")

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return _read_keys(self.shards, self._files).select("doc_id")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using three reads (pilot, slot, payload), or None if it is not stored."""
        partitions, shards = self._file_lists
        partition = partitions.get(_index_part(doc_id, self._part_count))
        if partition is None:
            return None
        fingerprint = perfect_hash.fingerprints(np.array([doc_id], np.int64))
        num_keys = partition["keys"]
        with self._files.open(partition["file"]) as file:
            pilot = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.bucket_indices(fingerprint, num_keys)[0],
                1,
            )
            (slot,) = _read_array(
                file,
                SLOT_DTYPE,
                perfect_hash.slot_indices(fingerprint, pilot, num_keys)[0],
                1,
                _pilot_bytes(num_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with self._files.open(f"{shards[slot['shard']]['file']}.ids") as file:
            return _read_array(
                file, self._files.id_type, slot["offset"], slot["n_tokens"]
            )

    @functools.cached_property
    def _file_lists(self) -> tuple[dict, dict]:
        return tuple(
            {row.shard: row for row in manifest.collect()}
            for manifest in (self.parts, self.shards)
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up the ``shard``, ``offset`` and ``n_tokens`` of each ``doc_id`` in the index, omitting missing keys."""
        files = self._files

        def probe_index(_: int, batches: Batches) -> Iterator[Block]:
            first_batch = next(batches)
            num_keys = first_batch["keys"][0].as_py()
            with files.open(first_batch["file"][0].as_py()) as file:
                pilots = _read_array(
                    file,
                    perfect_hash.PILOT_DTYPE,
                    0,
                    perfect_hash.bucket_count(num_keys),
                )
                slots = _read_array(
                    file, SLOT_DTYPE, 0, num_keys, _pilot_bytes(num_keys)
                )
            for batch in itertools.chain([first_batch], batches):
                doc_ids = batch["doc_id"].to_numpy()
                fingerprints = perfect_hash.fingerprints(doc_ids)
                candidates = slots[
                    perfect_hash.slot_indices(
                        fingerprints,
                        pilots[perfect_hash.bucket_indices(fingerprints, num_keys)],
                        num_keys,
                    )
                ]
                entries = {name: candidates[name] for name in SLOT_DTYPE.names}
                yield take(
                    entries | {"doc_id": doc_ids},
                    candidates["fingerprint"] == fingerprints,
                )

        lookup_keys = _with_index_part(
            keys.select(col("doc_id").cast("bigint")).dropna(), self._part_count
        )
        lookup_keys = broadcast_or_salted_join(
            lookup_keys, self.parts, ["shard"], rows=self._part_count
        )
        return map_shards(
            lookup_keys,
            self._part_count,
            probe_index,
            "doc_id bigint, shard int, offset bigint, n_tokens bigint",
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the documents whose ``doc_id`` is in ``keys``, using the index.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
        uint32). Null and missing keys are omitted, and duplicate keys produce one row per occurrence.
        """
        files = self._files
        num_shards = self.shards.count()

        def read_shard(_: int, batches: Batches) -> Iterator[Block]:
            for batch in batches:
                rows = to_block(pa.table(batch.drop_columns("file")))
                rows["start"] = rows["tokens_before"] + rows["offset"]
                skipped_tokens = (
                    rows["offset"] - lengths_to_offsets(rows["n_tokens"])[:-1]
                )
                read_ranges = itertools.pairwise(
                    [
                        *find_run_starts(skipped_tokens, rows["offset"] // READ_TOKENS),
                        len(batch),
                    ]
                )
                with files.open(f"{batch['file'][0].as_py()}.ids") as file:
                    for run in (take(rows, slice(*bounds)) for bounds in read_ranges):
                        offsets = lengths_to_offsets(run["n_tokens"])
                        token_ids = _read_array(
                            file, files.id_type, run["offset"][0], offsets[-1]
                        ).astype("<u4")
                        yield run | {
                            "ids": Texts(
                                token_ids.view(np.uint8), token_ids.itemsize * offsets
                            ).to_arrow()
                        }

        shards = self.shards.select("shard", "file", "tokens_before")
        locations = broadcast_or_salted_join(
            self.locate(keys), shards, ["shard"], rows=num_shards
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_shards(
            locations, max(num_shards, 1), read_shard, schema, order=["offset"]
        )
