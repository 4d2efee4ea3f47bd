"""Token ids as flat binary files, for training jobs that map them into memory.

A part holds three files next to each other: ``<part>.ids``, all token ids as
unsigned integers (16 bits when the vocabulary allows, else 32); ``<part>.offsets``,
unsigned 64-bit positions where each document starts, and the end; and
``<part>.docs``, the 64-bit document ids. Documents ascend through a part and from
part to part, so a document's place in the whole corpus is the number of ids in
the parts before it, a prefix sum over the parts, plus its offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.llm.storage import filesystem, merged_by_size, short_text_batches, stored
from duoscore.llm.tokens import encoder

PARTS = "part string, first_doc long, n_docs long, n_ids long, id_bytes int"
#: Documents described at once when reading.
READ_DOCS = 4096


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes every text of ``docs`` under ``folder`` and returns one row per part, with its ``base``.

    ``folder`` is a path or URI that all executors reach. Each text is encoded whole
    and closed by ``end_id``; a NULL text counts as empty. Parts have new names, so
    the files of a repeated task are never mixed with those of the one that counts;
    the returned table lists the valid parts. ``docs`` has ``doc_id`` (unique) and
    ``text``; other columns are ignored. An empty table gives no parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        words = encoder(tokenizer_path)
        kind = "<u2" if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        part = f"{root}/{uuid.uuid4().hex}"
        first_doc, n_docs, n_ids = batch["doc_id"][0].as_py(), 0, 0
        with (
            fs.open_output_stream(f"{part}.ids") as ids,
            fs.open_output_stream(f"{part}.offsets") as offsets,
            fs.open_output_stream(f"{part}.docs") as ids_of_docs,
        ):
            while batch is not None:
                starts = []
                for encoded in words.encode_all(text.as_py() or "" for text in batch["text"]):
                    packed = np.frombuffer(encoded, "<u4").astype(kind)
                    ids.write(packed.tobytes() + end)
                    starts.append(n_ids)
                    n_ids += len(packed) + 1
                offsets.write(np.array(starts, "<u8").tobytes())
                ids_of_docs.write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                n_docs += batch.num_rows
                batch = next(batches, None)
            offsets.write(np.array([n_ids], "<u8").tobytes())
        row = {"part": [part.rpartition("/")[2]], "first_doc": [first_doc], "n_docs": [n_docs], "n_ids": [n_ids]}
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        columns = [*row.values(), [np.dtype(kind).itemsize]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*row, "id_bytes"])

    short_text_batches(docs.sparkSession)
    with merged_by_size(docs.sparkSession):
        ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        parts = stored(ordered.mapInArrow(run, PARTS), "token-parts")
    before = F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    return parts.withColumn("base", F.coalesce(before, F.lit(0)))  # one row per part


def _read(fs: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The numbers in a file, mapped into memory where the file system is a local or mounted one."""
    if not fs.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``parts``.

    ``start`` counts the ids of all documents before it. The checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            read = partial(_read, fs)
            ids = read(f"{root}/{part['part']}.ids", f"<u{part['id_bytes']}")
            offsets = read(f"{root}/{part['part']}.offsets", "<u8").astype(np.int64)
            doc_ids = read(f"{root}/{part['part']}.docs", "<i8")
            for at in range(0, len(doc_ids), READ_DOCS):
                edges = offsets[at : at + READ_DOCS + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                columns = [doc_ids[at : at + READ_DOCS], part["base"] + edges[:-1], np.diff(edges), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(c)) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One task per part or so: a row stands for a whole file.
    spread = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
