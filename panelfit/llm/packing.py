"""Pack documents into training sequences of several context sizes.

A document's full long windows become sequences of their own.  What is left of
it is routed to the smallest tier (2048, 1024, 512, 256 tokens ...) that holds
it.  Tiers are packed from the longest down, and a window's gap is filled from
the shorter tiers: with whole pieces while they fit, then with one cut piece.
The last window of a run is dealt out as windows of smaller powers of two, so
no sequence needs padding.  Windows of each tier are then dealt in turn over
the run's step groups, which so get nearly equal numbers of tokens.

Packing happens in the task that reads the documents: there is no shuffle, and
a task holds one run of texts at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelfit.llm.tasks import map_batches
from panelfit.llm.tokens import encoded_texts

#: Context sizes, longest first; each a power of two.
TIERS = (2048, 1024, 512, 256)
#: Tokens that a step group should hold.
STEP_TOKENS = 1 << 17

#: A stretch of a document: (document's index in the run, first token, number of tokens).
Piece = tuple[int, int, int]


def pack_run(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Windows for documents of these lengths, each a list of pieces whose
    lengths sum to a power of two of at most ``tiers[0]``."""
    longest = tiers[0]
    windows: list[list[Piece]] = []
    waiting: dict[int, deque[Piece]] = {t: deque() for t in tiers}

    def route(doc: int, start: int, n: int) -> None:
        if n:
            waiting[min(t for t in tiers if t >= n)].append((doc, start, n))

    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows += [[(doc, at, longest)] for at in range(0, whole, longest)]
        route(doc, whole, n - whole)
    for tier in tiers:
        while waiting[tier]:
            window, gap = [waiting[tier].popleft()], tier
            gap -= window[0][2]
            for shorter in (t for t in tiers if t < tier):
                while waiting[shorter] and waiting[shorter][0][2] <= gap:
                    window.append(waiting[shorter].popleft())
                    gap -= window[-1][2]
            while gap and (left := [t for t in tiers if waiting[t]]):
                doc, start, n = waiting[left[-1]].popleft()
                taken = min(n, gap)
                window.append((doc, start, taken))
                route(doc, start + taken, n - taken)
                gap -= taken
            windows += [window] if not gap else powers_of_two(window)
    return windows


def powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """A part-filled window as windows of falling powers of two, all full."""
    total, out, pieces = sum(n for _, _, n in window), [], deque(window)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out.append([])
        while room:
            doc, start, n = pieces.popleft()
            taken = min(n, room)
            out[-1].append((doc, start, taken))
            room -= taken
            if n > taken:
                pieces.appendleft((doc, start + taken, n - taken))
    return out


def step_groups(windows: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window: windows are dealt in turn, the longest first."""
    sizes = [sum(n for _, _, n in w) for w in windows]
    steps = max(1, -(-sum(sizes) // step_tokens))
    groups = [0] * len(windows)
    for turn, i in enumerate(sorted(range(len(windows)), key=lambda i: -sizes[i])):
        groups[i] = turn % steps
    return groups


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``document`` (a number for each row of ``docs``, as ids may repeat),
    ``start`` (its document's tokens before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place there), ``sequence_tokens`` and ``step``.

    Every document ends in ``end_id``, so a null or empty text has one token.
    Each token lies in exactly one piece; repeated rows are packed each."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = step = document = TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, ids in encoded_texts(tokenizer_path, batch.column("text").to_pylist(), end_id):
                doc_ids = batch.column("doc_id").slice(a, len(ids)).to_pylist()
                windows = pack_run([len(x) // 4 for x in ids], tiers)
                groups = step_groups(windows, step_tokens)
                rows = []
                for number, (window, group) in enumerate(zip(windows, groups)):
                    offset, size = 0, sum(n for _, _, n in window)
                    for doc, start, n in window:
                        rows.append((doc_ids[doc], document + doc, start, ids[doc][4 * start : 4 * (start + n)], len(ids[doc]) // 4, sequence + number, offset, size, step + group))
                        offset += n
                sequence += len(windows)
                document += len(ids)
                step += max(groups, default=-1) + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("document", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_tokens", pa.int64()), ("step", pa.int64())])
    return map_batches(
        docs.select("doc_id", "text"), pack_batches,
        "doc_id long, document long, start long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long, step long",
    )
