"""Fill-in-the-middle forms of texts, put together by a secondary sort.

A text is cut at two random places into prefix, middle and suffix. The suffix
then comes before the middle, with a marker before each part, so that a model
learns to fill gaps. Rows stay apart from their texts on the way:

1. Every text leaves its task as pieces of bounded length, each with the key
   of its row and its place in the output.
2. The pieces are dealt by key and sorted by place inside their partitions, so
   that each task reads whole outputs as a stream, however long a text is.
3. Restoring works on the output alone: markers tell which part a piece
   belongs to, and a second sort inside the same partitions, without another
   shuffle, brings the parts back into their first order.

Digests are taken piece by piece. ``transform`` joins the pieces to whole
texts for those who want them.

Results for odd rows: a null text counts as empty; empty texts and texts that
hold a marker stay as they are (form ``plain``); a null id draws like an empty
one; equal rows get equal results, one for each row. An empty table gives an
empty result. Other columns of the input are not read, and those that clash
with new names do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import code_points, documents

MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDER = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Characters of a piece at most.
PIECE = 1 << 14
PIECES = "row bigint, doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, place int, piece string"
DIGESTS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string"


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends: a word with the space before it, or space at the very end."""
    points = code_points(text)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    return np.r_[ends, len(points)] if len(points) and space[-1] else ends


def cut(doc_id: int | None, text: str, seed: int, fim_percent: int, spm_percent: int) -> tuple[int, str, list[tuple[str, str]]]:
    """Number of units, form, and the parts of the output in order, each with its name."""
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, kind = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in MARKERS.values()) or chosen % 100 >= fim_percent:
        return n, "plain", [("", text)]
    form = "spm" if kind % 100 < spm_percent else "psm"
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    parts = {"prefix": text[:low], "middle": text[low:high], "suffix": text[high:]}
    return n, form, [(name, parts[name]) for name in ORDER[form]]


def output_pieces(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The transformed texts as pieces (``PIECES``), in order of ``place`` within each ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in PIECES.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*(batch[c] for c in ("row", "doc_id", "text"))):
                row, doc_id, text = row.as_py(), doc_id.as_py(), text.as_py() or ""
                n, form, parts = cut(doc_id, text, seed, fim_percent, spm_percent)
                sizes = {name: len(part) for name, part in parts}
                place = 0
                for name, part in parts:
                    marked = MARKERS.get(name, "") + part
                    for start in range(0, max(len(marked), 1), PIECE):
                        piece = marked[start:start + PIECE]
                        rows.append((row, doc_id, n, form, sizes.get("prefix"), sizes.get("middle"), place, piece))
                        place, held = place + 1, held + len(piece)
                        if held > 1 << 22:
                            yield as_batch(rows, names)
                            rows, held = [], 0
            if rows:
                yield as_batch(rows, names)

    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return keyed.mapInArrow(run, PIECES).repartition("row").sortWithinPartitions("row", "place")


def as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    whole = {"place": pa.int32(), "form": pa.string(), "piece": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, whole.get(name, pa.int64())) for name, c in zip(names, zip(*rows))], names)


def digests(pieces: DataFrame) -> DataFrame:
    """One row for each text (``DIGESTS``): hashes of its output and of the text restored from that.

    ``pieces`` come as :func:`output_pieces` leaves them, sorted inside partitions that hold whole rows.
    """

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each output, strip its markers and say which part every piece belongs to."""
        row, part = None, 0
        for batch in batches:
            parts, hashes, stripped = [], [], []
            for r, form, piece in zip(batch["row"].to_pylist(), batch["form"].to_pylist(), batch["piece"].cast(pa.binary()).to_pylist()):
                if r != row:
                    row, part, digest = r, 0, hashlib.sha256()
                digest.update(piece)
                if form != "plain" and piece[:3] in RESTORED:
                    part, piece = RESTORED[piece[:3]], piece[3:]
                parts.append(part)
                hashes.append(digest.hexdigest())  # that of a row's last piece covers the whole output
                stripped.append(piece)
            kept = [batch[c] for c in batch.schema.names if c != "piece"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(parts, pa.int32()), pa.array(hashes), pa.array(stripped, pa.binary())],
                [c for c in batch.schema.names if c != "piece"] + ["part", "so_far", "piece"])

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the pieces in their first order; the piece with the last place carries the output's hash."""
        row, last = None, None
        for batch in batches:
            done = []
            about = [batch[c].to_pylist() for c in ("doc_id", "n", "form", "prefix_chars", "middle_chars", "so_far")]
            for k, (r, at, piece) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "place", "piece")))):
                if r != row:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    row, place, digest = r, -1, hashlib.sha256()
                digest.update(piece)
                if at > place:
                    place, last = at, tuple(column[k] for column in about)
            if done:
                yield digest_batch(done)
        if last:
            yield digest_batch([(*last, digest.hexdigest())])

    marked = pieces.mapInArrow(outputs, PIECES.replace("piece string", "part int, so_far string, piece binary"))
    return marked.sortWithinPartitions("row", "part", "place").mapInArrow(restored, DIGESTS)


#: Where the part behind each marker belongs in the restored text.
RESTORED = {MARKERS[name].encode(): k for k, name in enumerate(("prefix", "middle", "suffix"))}


def digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in DIGESTS.split(", ")]
    kinds = [pa.int64() if "bigint" in column else pa.string() for column in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def transform(docs: DataFrame, **options: int) -> DataFrame:
    """``doc_id``, ``form`` and the transformed ``text`` of every row; a text has to fit in one value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[str] = []
        last = None
        for batch in batches:
            done = []
            for row, doc_id, form, piece in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "form", "piece"))):
                if last and row != last[0]:
                    done.append((*last[1:], "".join(open_)))
                    open_ = []
                last = (row, doc_id, form)
                open_.append(piece)
            if done:
                yield texts(done)
        if last:
            yield texts([(*last[1:], "".join(open_))])

    def texts(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))],
                                          ["doc_id", "form", "text"])

    return output_pieces(docs, **options).mapInArrow(run, "doc_id bigint, form string, text string")


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digests of every document's output and of the text restored from it."""
    return digests(output_pieces(documents(spark, data_dir)))
