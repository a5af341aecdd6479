"""Best-fit packing of tokenised documents into sequences by minimum bin slack.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of lengths, which has at most ``capacity`` entries however many
documents there are. Spark tokenises, counts, ranks and places the pieces.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import saved
from reelrank.llm.words import chunks

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "piece int, start long, length long, ids_crc32 long"


def byte_level_encoding(path: str):
    """The ``tiktoken`` form of a byte-level BPE vocabulary in a ``tokenizers`` JSON file; its ranks are the vocabulary's own ids."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def byte_level_encoder(path: str):
    """A function from text to token ids (uint32) for a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    The merges run in ``tiktoken``, which gives the same ids several times faster.
    """
    encoding = byte_level_encoding(path)
    special = encoding.special_tokens_set

    def encode(text: str) -> np.ndarray:
        held = {x for x in special if x in text}
        return encoding.encode_to_numpy(text, allowed_special=held, disallowed_special=())

    return encode


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Length and checksum of each piece; a document's ids end with ``end_id``.

    Only documents of over ``capacity`` ids are cut. The first piece takes the
    remainder, so all later ones fill a sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_path)
        for batch in chunks(batches):
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows)), "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
            })

    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, {PIECES}")


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    ``available`` holds (length, count). Bit s of a reachable set says that some
    combination sums to s. The sets after each step lead back to the combination.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length, count in available:
        left, part = min(count, room // length), 1
        while left > 0:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= (reach << (length * part)) & mask
            left, part = left - part, part * 2
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + part
            at -= length * part
    return chosen


def minimum_slack_plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences each fills, until no piece is left.

    Each sequence takes the longest piece left and the fullest combination beside
    it. The same combination stays the best until one of its lengths runs out, so
    it is taken as often as it fits at once, and the plan is no longer than a few
    entries per length.
    """
    left, plan = dict(sorted(counts.items(), reverse=True)), []
    while left:
        longest = next(iter(left))
        rest = [(x, n - (x == longest)) for x, n in left.items() if x <= capacity - longest and n > (x == longest)]
        chosen = fullest(rest, capacity - longest) if rest else {}
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        plan.append((chosen, times))
        for x, n in chosen.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
    return plan


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` ids.

    Returns one row per piece: id, piece, start (ids of the document before it),
    length, ids_crc32 (of the little-endian unsigned 32-bit ids), sequence_id and
    offset. A null or empty text is the end id alone. Repeated rows are packed
    each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = saved(tokenised_pieces(documents, tokenizer_path, capacity, end_id, id_column, text_column), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows

    slots = _slots(minimum_slack_plan(counts, capacity))

    # Ranks within a length: ranks within small buckets of it, after the buckets before. No length is sorted whole.
    spread = max(1, sum(counts.values()) // 20_000)
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(spread)))
    sizes = bucketed.groupBy("length", "bucket").count()
    before = sizes.withColumn("skipped", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")) - 1
    ranked = bucketed.withColumn("within", within).join(before, ["length", "bucket"]).withColumn("rank", F.col("within") + F.col("skipped"))


    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("length", "rank"))
            _, low, each, first, before = slots[:, _slot_of(slots, length, rank)]
            sequence, nth = np.divmod(rank - low, each)
            kept = [batch.column(x) for x in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch([*kept, pa.array(first + sequence), pa.array(before + nth * length)], names=names)

    kind = pieces.schema["id"].dataType.simpleString()
    names = [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked.mapInArrow(place, f"`{id_column}` {kind}, {PIECES}, sequence_id long, offset long")


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Columns (length, first rank, pieces a sequence, first sequence, offset), sorted by length and rank.

    Copies of one combination hold consecutive ranks of each of its lengths.
    """
    slots, taken, first = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for length, n in chosen.items():
            slots.append((length, taken.get(length, 0), n, first, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += length * n
        first += times
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T


def _slot_of(slots: np.ndarray, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The last slot of each length that begins at or before the rank."""
    # Lengths take the upper bits of a key; ranks of one length stay below 2**40.
    return np.searchsorted((slots[0] << 40) + slots[1], (length << 40) + rank, "right") - 1
