"""Byte strings that repeat anywhere in a collection of texts, from enhanced suffix arrays.

A suffix array of everything would be one sorted list of all positions. Here the
work is first split by content, so that equal strings always meet:

1. In every window of ``length`` bytes, the short gram with the smallest hash is
   the window's anchor. Equal windows have equal anchors at equal places, and
   neighbouring windows mostly share theirs, so a text has few anchors.
2. The text around an anchor, its context, holds all windows that chose it. If
   the same context occurs twice, all its windows repeat, which counting shows.
   Anchors that occur once are dropped.
3. Only anchors with several different contexts are left, mostly at the edges of
   repeats. Their contexts, one copy of each, are brought together by anchor and
   indexed by an enhanced suffix array. One scan with a stack walks its tree of
   common-prefix intervals; those that different bytes precede are the maximal
   repeats, each with all its occurrences.
4. An anchor with very many different contexts, as at the edges of a passage that
   a large part of the texts share, does not fit into one task. Its contexts are
   halved, and the halves grouped by the bytes that their windows share, until the
   groups are small or all alike.

Of equal windows, one is the first: each span is marked as first or later, so a
caller can remove all occurrences or keep one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.texts import map_slices, store

LENGTH = 200
GRAM = 48
# Bytes of text whose positions are hashed at once, and bytes of contexts sorted at once.
HASHED_BYTES = 1_000_000
SORTED_BYTES = 2_000_000
# Bytes of different contexts of an anchor that one task compares; those of a more frequent anchor are split first.
ANCHOR_BYTES = 250_000
# Neighbouring suffixes compared at once.
COMPARED_SUFFIXES = 10_000
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


class RangeHashes:
    """64-bit hashes of any substrings, from prefix sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])
        powers[:] = pow(BASE, -1, 2**64)
        powers[0] = 1
        self.back = np.cumprod(powers, dtype=np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.back[start]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(29)
        return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of texts that follow each other in ``data`` at ``bounds``.

    Per anchor: the text's number, the hashes of its gram and of its context,
    and the first and last window start, counted from the start of the text.
    """
    sizes = np.diff(bounds)
    starts = np.concatenate([np.arange(a, a + max(0, n - length + 1)) for a, n in zip(bounds, sizes)] or [np.zeros(0, np.int64)]).astype(np.int64)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("text", "gram", "context", "first", "last")}
    hashes = RangeHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    order = (hashes.of(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (sliding_min(order, length - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1)) + 1
    first, last = starts[np.append(0, new)], starts[np.append(new - 1, len(starts) - 1)]
    anchor = anchor[np.append(0, new)]
    text = np.searchsorted(bounds, first, "right") - 1
    return {
        "text": text,
        "gram": hashes.of(anchor, anchor + GRAM).view(np.int64),
        "context": hashes.of(first, last + length).view(np.int64),
        "first": first - bounds[text],
        "last": last - bounds[text],
    }


class SuffixArray:
    """Some suffixes of ``data`` in sorted order, with the length of the common prefix of neighbours.

    Suffix ``i`` runs from ``starts[i]`` to ``ends[i]``.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        suffixes = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
        self.order, sizes = starts[order], (ends - starts)[order]
        self.common = np.zeros(len(order), np.int64)  # with the suffix before
        width = int(sizes.max(initial=0)) + 1
        rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)
        for i in range(1, len(order), COMPARED_SUFFIXES):
            part = self.order[i - 1 : i + COMPARED_SUFFIXES]
            differ = rows[part[1:]] != rows[part[:-1]]
            differ[:, -1] = True
            self.common[i : i + COMPARED_SUFFIXES] = differ.argmax(1)
        self.common[1:] = np.minimum(self.common[1:], np.minimum(sizes[1:], sizes[:-1]))


def maximal_repeats(common: list[int], before: list[int], least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of at least ``least`` bytes, as (size, begin, end) in sorted order with all their occurrences.

    One scan with a stack walks the tree of common-prefix intervals bottom-up.
    An interval is the longest common string of its suffixes, so it cannot grow
    to the right; it cannot grow to the left either if different bytes stand
    ``before`` its suffixes. -1 differs from every byte, itself included.
    """
    found, stack = [], []
    for i, shared in enumerate([*common[1:], 0], 1):
        begin, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > shared:
            size, begin, other = stack.pop()
            left = left if left == other else -1
            if left < 0:
                found.append((size, begin, i))
        if shared >= least:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = left if left == stack[-1][2] else -1
            else:
                stack.append([shared, begin, left])
    return found


def stretches(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Begin and end of the stretches of ``size`` places that strings of ``length`` places at distinct ``starts`` cover."""
    steps = np.zeros(size + 1, np.int64)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(steps) > 0, [False]]).astype(np.int8))).reshape(-1, 2)


def extendable(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Which strings, given by hash, occur once or always after the same byte: none of them starts a maximal repeat."""
    order = np.argsort(hashes)
    new = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    left = before[order]
    low = np.minimum.reduceat(left, new)
    sizes = np.diff(np.append(new, len(order)))
    out = np.empty(len(order), bool)
    out[order] = np.repeat((sizes == 1) | ((low >= 0) & (low == np.maximum.reduceat(left, new))), sizes)
    return out


def covered(starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``counts`` places from one of ``starts``."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(starts + counts, minlength=size + 1))[:size] > 0


def context_repeats(contexts: list[bytes], known: list[bool], length: int) -> list[tuple[int, int, int, bool]]:
    """Stretches covered by strings of ``length`` bytes that are found in another place too.

    Each is (context, start, end, first): strings that no earlier context holds
    are first. All of a ``known`` context repeats outside of ``contexts``.
    """
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) + 1
    ends = np.cumsum(sizes)
    data = b"\0".join(contexts) + b"\0"
    values = np.frombuffer(data, np.uint8)
    places = np.arange(len(data))
    stops = np.repeat(ends - 1, sizes)
    before = np.append(-1, values[:-1].astype(np.int64))
    before[ends[:-1]] = -1
    starts = places[places + length <= stops]
    starts = starts[~extendable(RangeHashes(values).of(starts, starts + length), before[starts])]
    array = SuffixArray(data, starts, stops[starts])
    groups = np.array(maximal_repeats(array.common.tolist(), before[array.order].tolist(), length) if len(starts) else [], np.int64).reshape(-1, 3)
    counts = groups[:, 2] - groups[:, 1]
    offsets = np.cumsum(counts) - counts
    found = array.order[np.arange(counts.sum()) + np.repeat(groups[:, 1] - offsets, counts)]
    windows = np.repeat(groups[:, 0] - length + 1, counts)
    again = found != np.repeat(np.minimum.reduceat(found, offsets), counts) if len(found) else np.zeros(0, bool)
    later = covered(found[again], windows[again], len(data))
    repeated = covered(found, windows, len(data)) | (np.repeat(known, sizes) & (places + length <= stops))
    out = []
    for flag, chosen in ((True, repeated & ~later), (False, later)):
        spans = stretches(np.flatnonzero(chosen), length, len(data))
        own = np.searchsorted(ends, spans[:, 0], "right")
        spans -= (ends - sizes)[own][:, None]
        out += [(i, a, b, flag) for i, (a, b) in zip(own.tolist(), spans.tolist())]
    return out


CONTEXTS = pa.schema(
    {"gram": pa.int64(), "place": pa.int64(), "row": pa.int64(), "first": pa.int64(), "last": pa.int64(), "known": pa.bool_(), "slot": pa.int64(), "bytes": pa.binary()}
)
SPANS = "row long, start long, end long, first boolean"


def span_batch(row, start, end, first) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (row, start, end)), pa.array(first, pa.bool_())], names=["row", "start", "end", "first"])


def spans_of(contexts: DataFrame, length: int, first: bool) -> DataFrame:
    """Whole contexts as spans."""
    return contexts.select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"), F.lit(first).alias("first"))


def compare_contexts(found: DataFrame, length: int, *carried: str) -> tuple[DataFrame, DataFrame]:
    """Spans of the contexts that repeat as a whole, and the contexts that have to be compared with others in part.

    Of the latter there is one of each kind, with its ``carried`` columns.
    ``crowded`` tells whether those of its anchor are too many for one task.

    Counts are combined before each shuffle and stored before each join: a join of
    stored tables can split a frequent anchor, so none has to fit into one task.
    """
    occurrence = F.struct("place", "row", "first", "last", "known", *carried)
    distinct = store(found.groupBy("gram", "context").agg(F.count("*").alias("copies"), F.min(occurrence).alias("at")), "contexts")
    size = F.sum(F.col("at.last") - F.col("at.first") + length)
    mixed = distinct.groupBy("gram").agg(F.count("*").alias("n"), size.alias("size")).where("n > 1").select("gram", (F.col("size") > ANCHOR_BYTES).alias("crowded"))
    told = distinct.join(store(mixed, "mixed-anchors"), "gram", "left")
    told = told.select("gram", "crowded", *(f"at.{c}" for c in ("place", "row", "first", "last", *carried)), F.expr("copies > 1 or at.known").alias("known"))
    copied = distinct.where("copies > 1").select("gram", "context", "at.row", "at.first").toDF("gram", "context", "first_row", "first_start")
    later = found.join(copied, ["gram", "context"]).where("row <> first_row or first <> first_start")
    return spans_of(told.where("crowded is null and known"), length, True).union(spans_of(later, length, False)), told.where("crowded is not null")


def split_crowds(contexts: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Spans found, and contexts left to compare, when the contexts of crowded anchors are halved until few share a key.

    ``slot`` is the place of a context's first window relative to the anchor. The
    slots are halved in the same way for all, and the windows in one half share
    all bytes but a few at either end. These shared bytes are the new key, so equal
    windows stay together while contexts without a partner drop out. A half of one
    slot holds one whole window, so no crowd is left then.
    """
    half = 1 << (length - GRAM).bit_length() >> 1
    spans, rest = [], []
    crowd = store(contexts, "crowded-contexts")
    while not crowd.isEmpty():
        border = F.expr(f"slot - slot % {2 * half} + {half}")
        cut = crowd.withColumn("n", F.greatest(F.lit(0), F.least(F.expr("last - first + 1"), border - F.col("slot"))))
        same = ["gram", "place", "row", "known"]
        lower = cut.where("n > 0").selectExpr(*same, "first", "first + n - 1 as last", "slot", f"substring(bytes, 1, cast(n as int) - 1 + {length}) as bytes")
        upper = cut.where("first + n <= last").selectExpr(*same, "first + n as first", "last", "slot + n as slot", "substring(bytes, cast(n as int) + 1) as bytes")
        node = f"slot - slot % {half}"
        shared = f"substring(bytes, cast({half} - slot % {half} as int), {length - half + 1})"
        halves = lower.union(upper).withColumn("gram", F.expr(f"xxhash64(gram, {node}, {shared})")).withColumn("context", F.xxhash64("bytes"))
        settled, left = compare_contexts(store(halves, "halved-contexts"), length, "slot", "bytes")
        spans.append(store(settled, "crowd-spans"))
        left = store(left, "halves-left")
        rest.append(left.where("not crowded"))
        crowd = left.where("crowded")
        half //= 2
    return spans, rest


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Byte spans ``start``, ``end`` of each ``row`` of ``texts`` that repeat anywhere; spans may overlap.

    ``first`` tells whether the strings of a span are the first of their kind,
    by ``place`` (a long), row and start.
    """

    def find():
        def step(part: pa.RecordBatch) -> dict:
            data = [t.encode() for t in part.column("text").to_pylist()]
            found = anchors(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), length)
            text = pa.array(found.pop("text"))
            first = found.pop("first")
            found["range"] = first * length + found.pop("last") - first  # one number, as every anchor is shuffled
            return {"place": part.column("place").take(text), "row": part.column("row").take(text), **{k: pa.array(v) for k, v in found.items()}}

        return step

    long = texts.where(F.octet_length("text") >= length).select("place", "row", "text")
    marked = store(map_slices(long, find, "place long, row long, gram long, context long, range long", HASHED_BYTES), "windows")
    shared = store(marked.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "shared-anchors")
    first = F.expr(f"range div {length}")
    kept = marked.join(shared, "gram").select("place", "row", "gram", "context", first.alias("first"), (first + F.col("range") % length).alias("last"))
    whole, parts = compare_contexts(store(kept, "anchors").withColumn("known", F.lit(False)), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, row, text, found in zip(*(batch.column(c).to_pylist() for c in ("place", "row", "text", "anchors"))):
                data = text.encode()
                hashes = RangeHashes(np.frombuffer(data, np.uint8)) if found[0]["crowded"] else None
                for a in found:
                    a |= {"place": place, "row": row, "bytes": data[a["first"] : a["last"] + length], "slot": 0}
                    if hashes:
                        at = np.arange(a["last"], a["first"] + length - GRAM + 1)  # the anchor lies in all windows
                        lead = np.flatnonzero(hashes.of(at, at + GRAM).view(np.int64) == a["gram"])[0]
                        a["slot"] = a["first"] - int(at[lead]) + length - GRAM
                yield pa.RecordBatch.from_pylist(found, CONTEXTS)

    def with_bytes(chosen: DataFrame) -> DataFrame:
        found = chosen.groupBy("row").agg(F.collect_list(F.struct("gram", "first", "last", "known", "crowded")).alias("anchors"))
        return texts.join(found, "row").mapInArrow(cut, "gram long, place long, row long, first long, last long, known boolean, slot long, bytes binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def spans() -> pa.RecordBatch:
            found = context_repeats([h[4] for h in held], [h[3] for h in held], length) if held else []
            rows = [(held[i][1], held[i][2] + a, held[i][2] + b, first) for i, a, b, first in found]
            return span_batch(*(zip(*rows) if rows else ((),) * 4))

        for batch in batches:
            for item in zip(*(batch.column(c).to_pylist() for c in ("gram", "row", "first", "known", "bytes"))):
                if size > SORTED_BYTES and item[0] != held[-1][0]:  # an anchor's contexts stay together
                    yield spans()
                    held, size = [], 0
                held.append(item)
                size += len(item[4])
        yield spans()

    spans, rest = split_crowds(with_bytes(parts.where("crowded")), length)
    columns = ["gram", "place", "row", "first", "known", "bytes"]
    contexts = reduce(DataFrame.union, [c.select(columns) for c in (with_bytes(parts.where("not crowded")), *rest)])
    edges = contexts.repartition("gram").sortWithinPartitions("gram", "place", "row", "first").mapInArrow(index, SPANS)
    return reduce(DataFrame.union, [whole, *spans, edges])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def after_first(data: bytes, spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Stretches of later strings without what the first string covers where they overlap it, as in a word said over and over."""
    out = []
    for start, end in spans:
        at = data.find(data[start : start + length], max(0, start - length))
        if at < start:
            start = at + length
        if start < end:
            out.append((start, end))
    return out


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of UTF-8 text without the characters that they hold only in part."""
    out = []
    for start, end in spans:
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", first_by: str | None = None) -> DataFrame:
    """Cut out of every text all bytes inside a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings do not cross texts, may overlap, and are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept``, the remaining bytes.
    Null texts count as empty. Repeated rows are copies of each other and
    lose everything if long enough. Other columns of ``docs`` are not read.

    With ``first_by``, an integer column, only later occurrences are cut, not the
    first: that in the row with the smallest value, nulls last. So no such string
    stays in two texts, and all that is cut still stands in an earlier place,
    though a string may be spread over several: its parts can have been there before.
    Rows equal in key and text then count as one text, and each keeps what that text keeps.
    Characters that a string holds only in part stay, so ``kept`` is valid UTF-8.
    """
    place = F.lit(0) if first_by is None else F.coalesce(F.col(first_by), F.lit(2**63 - 1))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), place.cast("long").alias("place"))
    texts = keyed.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts, length)
    if first_by is not None:
        spans = spans.where("not first")
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # Both joins of the texts read all their columns, so that Spark shuffles the texts once for the two.
    key = texts.schema["doc_id"].dataType.simpleString()

    def make():
        def step(part: pa.RecordBatch) -> dict:
            out = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data, kept, at, count = text.encode(), [], 0, 0
                cuts = merged([(s["start"], s["end"]) for s in spans or []])
                for start, end in cuts if first_by is None else whole_characters(data, after_first(data, cuts, length)):
                    kept.append(data[at:start])
                    at = end
                    count += 1
                rest = b"".join(kept) + data[at:]
                out.append((len(data), len(data) - len(rest), count, rest))
            columns = zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*out), (pa.int64(),) * 3 + (pa.binary(),))
            return {"doc_id": part.column("doc_id")} | {name: pa.array(values, kind) for name, values, kind in columns}

        return step

    return map_slices(texts.join(spans, "row", "left"), make, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept binary")
