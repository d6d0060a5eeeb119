"""Packing of documents into fixed windows that keep the sources' proportions.

Each part of the token files holds a queue of documents per source. In every
window each source takes a turn as long as its share and what it is still owed;
what a turn takes too much or too little stays on the source's account in the
next windows, and each part starts from the accounts that the parts before it
left, which follow from the parts' token counts.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.storage import map_array
from panelwise.llm.token_files import TokenFiles, write_token_files

#: Rows that one batch of results holds.
BATCH_ROWS = 2000


def window_sizes(n_tokens: int, size: int) -> list[int]:
    """Full windows, then powers of two for the rest, so that none needs padding."""
    full, rest = divmod(n_tokens, size)
    return [size] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def take_turns(lengths: dict[int, list[int]], shares: dict[int, float], ahead: dict[int, float],
               size: int, least: int):
    """Yield (window, offset, source, document, start, length) until all queues are empty.

    ``lengths`` has the token counts of each source's documents in order,
    ``shares`` the sources' target shares, ``ahead`` how many tokens each
    source had beyond its share before this part. In every window the source
    furthest behind has the next turn: what it is owed until the window's end,
    but at most two windows' worth and at least ``least`` tokens.
    """
    queues = {s: deque(enumerate(n)) for s, n in lengths.items() if n}
    # A source's clock shows its tokens for each unit of its share; all clocks should show ``now``.
    clock = [(ahead[s] / shares[s], s) for s in queues]
    heapq.heapify(clock)
    begun, now, waiting = dict.fromkeys(queues, 0), 0.0, sum(shares[s] for s in queues)
    for window, room in enumerate(window_sizes(sum(map(sum, lengths.values())), size)):
        offset, pace = 0, room / max(waiting, 1e-12)
        now += pace
        while offset < room:
            served, source = clock[0]
            owed = round(shares[source] * min(now - served, 2 * pace))
            end = start = offset
            while queues[source] and end < min(room, start + max(least, owed)):
                doc, length = queues[source][0]
                n = min(length - begun[source], room - end, start + max(least, owed) - end)
                yield window, end, source, doc, begun[source], n
                end += n
                begun[source] += n
                if begun[source] == length:
                    queues[source].popleft()
                    begun[source] = 0
            offset = end
            if queues[source]:
                heapq.heapreplace(clock, (served + (end - start) / shares[source], source))
            else:
                heapq.heappop(clock)
                waiting -= shares[source]


def _accounts(files: TokenFiles, weights: dict | None) -> tuple[dict, list[dict]]:
    """Target shares by source, and per part how far each source is ahead before it."""
    totals: dict = {}
    for part in files.parts:
        for name, n in zip(part["labels"], part["label_tokens"], strict=True):
            totals[name] = totals.get(name, 0) + n
    wanted = {s: float((weights or totals).get(s, 0)) or 1e-9 * files.n_tokens for s in totals}
    shares = {s: w / sum(wanted.values()) for s, w in wanted.items()}
    taken, before, accounts = dict.fromkeys(totals, 0), 0, []
    for part in files.parts:
        accounts.append({s: taken[s] - shares[s] * before for s in part["labels"]})
        for name, n in zip(part["labels"], part["label_tokens"], strict=True):
            taken[name] += n
        before += part["n_tokens"]
    return shares, accounts


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, least: int = 64,
         weights: dict | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Documents are dealt to parts by a hash of their id, so that every part has
    all sources. ``weights`` are target shares by source; without them each
    window follows the proportions of the whole while all sources last. No turn
    but a document's last is shorter than ``least`` tokens, so a source whose
    share of a window is below that is not in every window. A null text is the
    end id alone, a null source is a source of its own, repeated rows are packed
    each, an empty table gives no rows.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    dealt = docs.select("doc_id", "text", "source").repartition(F.xxhash64("doc_id"))
    files = write_token_files(dealt, tokenizer_file, end_id, label="source")
    shares, accounts = _accounts(files, weights)
    first, parts = 0, []
    for part, ahead in zip(files.parts, accounts, strict=True):
        parts.append(part | {"first": first, "ahead": [ahead[s] for s in part["labels"]],
                             "shares": [shares[s] for s in part["labels"]]})
        first += len(window_sizes(part["n_tokens"], size))
    known = spark.sparkContext.broadcast(parts)

    def run(batches):
        for batch in batches:
            for k in batch["id"]:
                yield from _pack_part(known.value[k], size, least)

    n = len(parts)
    return spark.range(0, n, 1, max(1, n)).mapInPandas(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _pack_part(part: dict, size: int, least: int):
    ids = np.asarray(map_array(part["name"] + ".ids", part["dtype"]))
    offsets, doc_ids, labels = (np.array(map_array(part["name"] + kind, "<i8")) for kind in (".offsets", ".docs", ".labels"))
    lengths = np.diff(offsets)
    members = {s: np.flatnonzero(labels == s) for s in range(len(part["labels"]))}
    turns = take_turns({s: lengths[m].tolist() for s, m in members.items()},
                       dict(enumerate(part["shares"])), dict(enumerate(part["ahead"])), size, least)
    rows = []
    for window, offset, source, doc, start, n in turns:
        at = members[source][doc]
        begin = offsets[at] + start
        rows.append((doc_ids[at], start, n, lengths[at], part["first"] + window, offset,
                     ids[begin:begin + n].astype("<u4").tobytes()))
        if len(rows) == BATCH_ROWS:
            yield _pieces(rows)
            rows = []
    if rows:
        yield _pieces(rows)


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
