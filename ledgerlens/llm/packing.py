"""Pack documents into fixed-length training sequences of even attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import in_parts
from ledgerlens.llm.tokens import encoder, ship_tokenizer

_ID_BYTES = 4


def attention_cost(length: int, hidden_size: int) -> float:
    """Relative compute of a piece: linear layers plus attention among its own tokens.

    In a transformer layer the quadratic part equals the linear one at six times the hidden size.
    """
    return length + length * length / (6 * hidden_size)


def assign_pieces(lengths: list[int], max_tokens: int, hidden_size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) so that every sequence is filled.

    Documents go in descending order of cost, each to the cheapest sequence with room for it.
    Whole sequences' worth of a long document fill sequences of their own.  A piece that fits
    nowhere is cut over the cheapest sequences with any room.  Sequences hold ``max_tokens``;
    what remains of the total is split into powers of two, which need no padding.
    """
    whole, rest = divmod(sum(lengths), max_tokens)
    room = [max_tokens] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    sequence = 0
    tails = []
    for document, length in enumerate(lengths):
        for start in range(0, length - max_tokens + 1, max_tokens):
            yield document, start, max_tokens, sequence, 0
            sequence += 1
        if length % max_tokens:
            tails.append((length % max_tokens, document))

    by_room: dict[int, list[tuple[float, int]]] = {}  # cheapest first
    for s in range(sequence, len(room)):
        by_room.setdefault(room[s], []).append((0.0, s))
    cheapest = np.full(max_tokens + 1, np.inf)
    for free in by_room:
        cheapest[free] = 0.0
    for left, document in sorted(tails, key=lambda t: (-t[0], t[1])):
        start = lengths[document] - left
        while left:
            free = left + int(cheapest[left:].argmin())
            if cheapest[free] == np.inf:
                free = 1 + int(cheapest[1:].argmin())
            cost, s = heapq.heappop(by_room[free])
            cheapest[free] = by_room[free][0][0] if by_room[free] else np.inf
            taken = min(left, free)
            yield document, start, taken, s, room[s] - free
            if free > taken:
                cost += attention_cost(taken, hidden_size)
                heapq.heappush(by_room.setdefault(free - taken, []), (cost, s))
                cheapest[free - taken] = by_room[free - taken][0][0]
            start, left = start + taken, left - taken


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 0,
                   hidden_size: int = 4096, block_tokens: int = 2_000_000) -> DataFrame:
    """Cut and pack every document; one row per piece with its token ids.

    A document is its tokens and then ``end_id``.  Columns: doc_id, start (its tokens before
    the piece), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    (place in the sequence).  Every token lies in exactly one piece.

    Each task packs blocks of ``block_tokens``, about two thousand sequences, as it reads them.
    That is plenty for even costs, so no text or token leaves the task that read it, and memory
    does not depend on the input.  Sequence ids are unique over all tasks.

    Null and empty texts are just ``end_id``.  Repeated rows are packed each, a null doc_id is
    kept, an empty table gives no rows, and other columns are not read.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = int(end_id).to_bytes(_ID_BYTES, "little")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(keys: list, tokens: list[bytes], first: int, key_type: pa.DataType):
        lengths = [len(t) // _ID_BYTES for t in tokens]
        pieces = list(assign_pieces(lengths, max_tokens, hidden_size))
        for at in range(0, len(pieces), 8192):
            document, start, length, sequence, offset = zip(*pieces[at:at + 8192])
            ids = [tokens[d][s * _ID_BYTES:(s + n) * _ID_BYTES] for d, s, n in zip(document, start, length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in document], key_type), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([lengths[d] for d in document], pa.int64()),
                 pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())], names=names)
        return first + 1 + max((p[3] for p in pieces), default=-1)

    def pack(batches):
        ids = encoder(*shipped.value).ids
        sequence = TaskContext.get().partitionId() << 40
        keys, tokens, size, key_type = [], [], 0, None
        for batch in in_parts(batches):
            key_type = batch.column("doc_id").type
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                keys.append(key.as_py())
                tokens.append(ids(text.as_py()) + end)
                size += len(tokens[-1]) // _ID_BYTES
                if size >= block_tokens:
                    sequence = yield from packed(keys, tokens, sequence, key_type)
                    keys, tokens, size = [], [], 0
        if keys:
            yield from packed(keys, tokens, sequence, key_type)

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
