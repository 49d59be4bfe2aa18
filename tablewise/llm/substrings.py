"""Removal of long byte strings that an earlier document already holds.

The texts are dealt to blocks. Every string of ``LENGTH`` bytes has one anchor, the
20-byte piece in it with the smallest hash, so equal strings share their anchor
whatever surrounds them. Only anchors seen in two documents can lie in a repeated
string. The bytes around those go to shards by anchor; each shard sorts them in a
suffix array (Larsson-Sadakane refinement), takes Kasai's common prefixes, and finds
the smallest document of each string. A shard that gets much text is sorted in parts.
Anchors are not split between parts, so the work grows with the text alone; only an
anchor that fills more than one part has its parts merged by binary search. An anchor
that stands in very many different surroundings is replaced by the strings themselves,
which spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import groups_for, text_or_empty

LENGTH = 50
PIECE = 20
BLOCK_BYTES = 8 << 20
BATCH_BYTES = 1 << 18
PART_BYTES = 3 << 19
SURROUNDINGS = 8
FREQUENT = 12_000  # times SURROUNDINGS, so about 8 MB around one anchor
_LOW = np.uint64((1 << 40) - 1)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.dtype([("row", "<i4"), ("start", "<i4"), ("size", "u1"), ("slot", "u1"), ("id", "<i8")])
_SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("end", "<i4")])


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of each ``size`` bytes, joined from pieces whose sizes are powers of two."""
    with np.errstate(over="ignore"):
        piece, width, power = _BYTES[data], 1, _BASE
        found, done = None, 0
        while True:
            if size & width:
                n = len(data) - size + 1
                part = piece[done:done + n]
                found = part.copy() if found is None else found * power + part
                done += width
            if width * 2 > size:
                break
            piece = piece[:-width] * power + piece[width:]
            width, power = width * 2, power * power
        found *= _SPREAD
        found ^= found >> np.uint64(32)
    return found


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbouring values."""
    n, width = len(values) - size + 1, 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:n], values[size - width:size - width + n])


def _anchored(texts: list[bytes]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with one anchor, for stretches of the joined texts.

    Gives each stretch's start in the joined texts and its bytes, and for each run the
    anchor's hash, its row, where it starts in the stretch, how many strings it has, and
    a hash of the bytes at its ends.
    Stretches overlap by a string less one byte, so long texts are cut without losing any.
    """
    joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    for base in range(0, len(joined) - LENGTH + 1, BATCH_BYTES):
        stretch = joined[base:base + BATCH_BYTES + LENGTH - 1]
        rows = np.repeat(np.arange(len(texts), dtype=np.int32),
                         np.diff(np.clip(ends - base, 0, len(stretch)), prepend=0))
        hashes = _hashes(np.frombuffer(stretch, np.uint8), PIECE)
        marked = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_smallest(marked, LENGTH - PIECE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int32)
        del marked
        row = rows[:len(anchor)]
        whole = row == rows[LENGTH - 1:]
        change = np.ones(len(anchor) + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(change)
        starts, counts = edges[:-1], np.diff(edges)
        kept = whole[starts]
        starts, counts = starts[kept], counts[kept]
        with np.errstate(over="ignore"):
            ends_hash = hashes[starts] * _SPREAD + hashes[starts + counts + LENGTH - 1 - PIECE]
        yield base, stretch, hashes[anchor[starts]], row[starts], starts, counts, ends_hash


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // 5, 8), np.uint8)
    keys[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return keys.view("<u8").ravel()


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(shard[order[a]]), order[a:b]


def _sorted_texts(group: pd.DataFrame) -> tuple[pd.DataFrame, list[bytes]]:
    """Rows of a block in an order that depends only on what they hold."""
    group = group.sort_values(["rank", "text"], kind="stable").reset_index(drop=True)
    return group, [t.encode() for t in group["text"]]


def _anchors_of(shards: int):
    """Sends the anchors of a block to their shards: once, or twice if two documents have one.

    Those are sent once more for every ``SURROUNDINGS`` different surroundings.
    """
    def send(group: pd.DataFrame) -> pd.DataFrame:
        group, texts = _sorted_texts(group)
        ranks, keys, owners, around = group["rank"].to_numpy(), [], [], []
        for _, _, key, row, _, _, ends_hash in _anchored(texts):
            keys.append(key)
            owners.append(ranks[row])
            around.append(ends_hash)
        if not keys:
            return pd.DataFrame({"shard": [], "block": [], "anchors": []})
        key = np.concatenate(keys)
        order = np.argsort(key)
        key, owner, ends_hash = key[order], np.concatenate(owners)[order], np.concatenate(around)[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        times = 1 + (np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts))
        sizes = np.diff(starts, append=len(key))
        for i in np.flatnonzero((times == 2) & (sizes >= SURROUNDINGS)).tolist():
            times[i] += len(np.unique(ends_hash[starts[i]:starts[i] + sizes[i]])) // SURROUNDINGS
        key = np.repeat(key[starts], times)
        rows = [(shard, _packed(key[at])) for shard, at in _by_shard(_shard(key, shards))]
        return pd.DataFrame({"shard": [s for s, _ in rows], "block": group["block"][0], "anchors": [a for _, a in rows]})
    return send


def _repeated(group: pd.DataFrame) -> pd.DataFrame:
    """Tells each block which of its anchors another document has too, and which are frequent."""
    keys = [_unpacked(a) for a in group["anchors"]]
    every = np.concatenate(keys)
    order = np.argsort(every)
    heads = np.flatnonzero(np.diff(every[order], prepend=np.uint64(1 << 63)))
    sizes = np.diff(np.append(heads, len(every)))
    times = np.empty(len(every), np.int64)
    times[order] = np.repeat(sizes, sizes)
    # what a block sent more than once stands in a row; from the third time on it is for different surroundings
    varied = np.concatenate([np.r_[np.zeros(min(2, len(k)), bool), k[2:] == k[:-2]] for k in keys])
    surroundings = np.empty(len(every), np.int64)
    surroundings[order] = np.repeat(np.add.reduceat(varied[order], heads, dtype=np.int64), sizes) if len(every) else 0
    anchors, frequent = [], []
    for end, k in zip(np.cumsum([len(k) for k in keys]), keys, strict=True):
        at = slice(end - len(k), end)
        once = np.append(True, k[1:] != k[:-1])[:len(k)]
        anchors.append(_packed(k[once & (times[at] >= 2)]))
        frequent.append(_packed(k[once & (surroundings[at] >= FREQUENT)]))
    return pd.DataFrame({"block": group["block"], "shard": group["shard"], "anchors": anchors, "frequent": frequent})


def _coded(lists: pd.DataFrame, column: str) -> np.ndarray:
    codes = [_unpacked(a) | (np.uint64(s) << np.uint64(40)) for s, a in zip(lists["shard"], lists[column], strict=True)]
    return np.sort(np.concatenate(codes)) if codes else np.zeros(0, np.uint64)


def _among(codes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(codes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, codes), len(ordered) - 1)] == codes


def _surroundings_of(shards: int):
    """Sends the bytes around repeated anchors to the shards.

    If documents of one block have the same bytes around an anchor, only the smallest
    one's go; in the others all of them are repeated, which is passed along as a span.
    """
    def send(group: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        if group.empty or lists.empty:
            return pd.DataFrame({"shard": [], "block": [], "places": [], "around": [], "spans": []})
        group, texts = _sorted_texts(group)
        ranks = group["rank"].to_numpy()
        starts_of = np.cumsum([0, *map(len, texts)])
        wanted, frequent = _coded(lists, "anchors"), _coded(lists, "frequent")
        smallest: dict[bytes, int] = {}
        places, around, owner_shards, spans, span_shard = [], [], [], [], 0
        for base, stretch, key, row, start, count, _ in _anchored(texts):
            shard = _shard(key, shards)
            code = (key & _LOW) | (shard.astype(np.uint64) << np.uint64(40))
            kept = _among(code, wanted)
            many = _among(code, frequent) & kept
            if many.any():  # each string by itself, dealt by its own hash
                each = np.repeat(start[many], count[many])
                each += np.arange(len(each)) - np.repeat(np.cumsum(count[many]) - count[many], count[many])
                own = _hashes(np.frombuffer(stretch, np.uint8), LENGTH)[each]
                kept &= ~many
                row, start = np.r_[row[kept], np.repeat(row[many], count[many])], np.r_[start[kept], each]
                shard, count = np.r_[shard[kept], _shard(own, shards)], np.r_[count[kept], np.ones(len(each), np.int64)]
                key = np.r_[key[kept], own]
            else:
                row, start, count, shard, key = row[kept], start[kept], count[kept], shard[kept], key[kept]
            place = np.empty(len(row), _PLACE)
            place["row"], place["start"], place["id"] = row, start + base - starts_of[row], ranks[row]
            place["size"] = count + LENGTH - 1
            place["slot"] = key & np.uint64(0xFF)  # equal strings have the same
            pieces = [stretch[s:s + n] for s, n in zip(start.tolist(), place["size"].tolist(), strict=True)]
            # rows come in the order of their ranks
            known = np.fromiter((smallest.setdefault(piece, rank) < rank for piece, rank in
                                 zip(pieces, place["id"].tolist(), strict=True)), bool, len(pieces))
            if known.any():
                span = np.empty(np.count_nonzero(known), _SPAN)
                span["row"], span["start"] = place["row"][known], place["start"][known]
                span["end"] = span["start"] + place["size"][known]
                spans.append(span.tobytes())
                span_shard = int(shard[known][0])
            places.append(place[~known])
            around += [piece for piece, k in zip(pieces, known.tolist(), strict=True) if not k]
            owner_shards.append(shard[~known])
        rows = []
        if around:
            place = np.concatenate(places)
            rows = [(shard, place[at].tobytes(), b"".join([around[i] for i in at]), b"")
                    for shard, at in _by_shard(np.concatenate(owner_shards))]
        if spans:
            rows.append((span_shard, b"", b"", b"".join(spans)))
        return pd.DataFrame({"shard": [r[0] for r in rows], "block": group["block"][0], "places": [r[1] for r in rows],
                             "around": [r[2] for r in rows], "spans": [r[3] for r in rows]})
    return send


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number, with zeros after the end."""
    padded, words = np.r_[data, np.zeros(8, np.uint8)], np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]
    return words


def suffix_array(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``length`` bytes (at least 8).

    Larsson and Sadakane's refinement: ranks by the first h bytes, looked up h further
    on, give ranks by 2h bytes; only suffixes that still share a rank are sorted again.
    """
    n, words = len(data), _words(data)
    order = np.argsort(words)
    new = np.r_[True, words[order[1:]] != words[order[:-1]]]
    rank = np.empty(n + length, np.int64)
    rank[n:] = -1
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.r_[heads, n]))
    del words, heads
    known = 8
    while known < length:
        step = min(known, length - known)
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])  # places in groups of two and more
        if not len(tied):
            break
        at = order[tied]
        group, further = rank[at], rank[at + step]
        again = np.argsort((group << 32) | (further + 1))
        at, group, further = at[again], group[again], further[again]
        order[tied] = at
        new[tied] = np.r_[True, (group[1:] != group[:-1]) | (further[1:] != further[:-1])]
        heads = np.flatnonzero(new)
        rank[at] = heads[np.searchsorted(heads, tied, side="right") - 1]
        known += step
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int = LENGTH, stride: int = 16) -> np.ndarray:
    """Bytes (at most ``length``) that each suffix in ``order`` shares with the one before it.

    Kasai's bound: a text position shares at least one byte less than the position
    before it, so comparing goes on from there. All positions of a stride are extended
    together. As ``order`` ends at ``length`` bytes, the bound doesn't follow from a
    position that shares that many.
    """
    n, words = len(data), _words(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n + stride, np.int64)
    for offset in range(stride):
        at = np.arange(offset, n, stride)
        last = shared[at - 1] if offset else np.zeros(len(at), np.int64)
        h = np.where((last < length) & (before[at] >= 0), np.maximum(last - 1, 0), 0)
        most = np.minimum(length, n - np.maximum(at, before[at]))
        active = np.flatnonzero((before[at] >= 0) & (h < most))
        while len(active):
            differ = words[at[active] + h[active]] ^ words[before[at[active]] + h[active]]
            h[active] += sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8)) + (differ == 0)
            active = active[(differ == 0) & (h[active] < most[active])]
        shared[at] = np.where(before[at] >= 0, np.minimum(h, most), 0)
    return shared[:n][order]


@dataclass
class _Part:
    """The strings in some pieces of text: each different one's start and smallest document, in sorted order."""

    data: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    number: np.ndarray  # of the different string that each string of the pieces is, in text order

    def strings(self) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)[self.starts].view(f"S{LENGTH}").ravel()


def _smallest_owner(around: list[bytes], owner: np.ndarray) -> _Part:
    """For pieces of text and their documents, the smallest document of each string."""
    data = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.array([len(a) for a in around])
    order = suffix_array(data)
    classes = np.cumsum(common_prefixes(data, order) < LENGTH, dtype=np.int32) - 1
    piece = np.repeat(np.arange(len(around), dtype=np.int32), sizes)
    whole = (np.cumsum(sizes)[piece] - np.arange(len(data)) >= LENGTH)[order]
    at, classes = order[whole].astype(np.int32), classes[whole]
    del order, whole
    heads = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])
    least = np.minimum.reduceat(owner[piece[at]], heads)
    number = np.empty(len(data), np.int32)
    number[at] = np.repeat(np.arange(len(heads), dtype=np.int32), np.diff(np.r_[heads, len(at)]))
    occurs = np.zeros(len(data), bool)
    occurs[at] = True
    return _Part(data, at[heads], least, number[occurs])


def _merged(parts: list[_Part]) -> list[np.ndarray]:
    """For each part, the smallest document in any part of each different string."""
    least = [part.least.copy() for part in parts]
    for i, part in enumerate(parts):
        strings = part.strings()
        for j in range(i):
            others = parts[j].strings()
            found = np.searchsorted(others, strings)
            found[found == len(others)] = 0
            mine = np.flatnonzero(others[found] == strings)
            theirs = found[mine]
            both = np.minimum(least[i][mine], least[j][theirs])
            least[i][mine] = least[j][theirs] = both
    return least


def _parts(sizes: np.ndarray, slots: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """Deals pieces of text, ordered by slot, to parts of about ``PART_BYTES``: first and last piece of each.

    Parts that are given together share a slot, so they may have strings in common; others have none.
    """
    ends = np.cumsum(sizes)
    edges = np.flatnonzero(np.diff(slots, append=-1)) + 1  # where slots end
    first = 0
    while first < len(sizes):
        done = ends[first] - sizes[first]
        fitting = edges[np.searchsorted(ends[edges - 1], done + PART_BYTES, side="right") - 1]
        if fitting > first:
            yield [(first, int(fitting))]
            first = int(fitting)
            continue
        last = int(edges[np.searchsorted(edges, first, side="right")])
        cuts = np.searchsorted(ends[first:last], np.arange(done + PART_BYTES, ends[last - 1], PART_BYTES)) + first + 1
        borders = np.unique(np.r_[first, cuts, last]).tolist()
        yield list(zip(borders[:-1], borders[1:], strict=True))
        first = last


def _spans_of(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of each block's rows whose strings a smaller document has."""
    place = np.frombuffer(b"".join(group["places"]), _PLACE)
    blocks = np.repeat(group["block"].to_numpy(np.int64), [len(p) // _PLACE.itemsize for p in group["places"]])
    result = [group.loc[group["spans"].str.len() > 0, ["block", "spans"]]]
    if len(place):
        text = b"".join(group["around"])
        ends = np.cumsum(place["size"], dtype=np.int64)
        order = np.argsort(place["slot"], kind="stable")
        place, blocks, ends = place[order], blocks[order], ends[order]
        same: dict[bytes, int] = {}
        piece = np.fromiter((same.setdefault(text[e - s:e], len(same)) for s, e in
                             zip(place["size"].tolist(), ends.tolist(), strict=True)), np.int64, len(place))
        del text, order, ends
        around = list(same)
        del same
        owner = np.full(len(around), np.iinfo(np.int64).max)
        np.minimum.at(owner, piece, place["id"])
        slots = np.empty(len(around), np.int64)
        slots[piece] = place["slot"]
        found = []
        for together in _parts(np.array([len(a) for a in around]), slots):
            parts = [_smallest_owner(around[first:last], owner[first:last]) for first, last in together]
            found += [m[part.number] for m, part in zip(_merged(parts), parts, strict=True)]
        least = np.concatenate(found)
        del found, parts
        # strings of the different pieces, one after another; then those of every place
        counts = np.array([len(a) - LENGTH + 1 for a in around])
        begins = np.cumsum(counts) - counts
        n = counts[piece]
        owner_of = np.repeat(np.arange(len(place), dtype=np.int32), n)
        within = np.arange(len(owner_of), dtype=np.int32) - np.repeat((np.cumsum(n) - n).astype(np.int32), n)
        hit = np.flatnonzero(least[begins[piece][owner_of] + within] < place["id"][owner_of])
        if len(hit):
            opens = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(owner_of[hit]) > 0)])
            closes = np.r_[opens[1:], len(hit)] - 1
            of = owner_of[hit[opens]]
            span = np.zeros(len(opens), _SPAN)
            span["row"] = place["row"][of]
            span["start"] = place["start"][of] + within[hit[opens]]
            span["end"] = place["start"][of] + within[hit[closes]] + LENGTH
            rows = [(block, span[at].tobytes()) for block, at in _by_shard(blocks[of])]
            result.append(pd.DataFrame(rows, columns=["block", "spans"]))
    return pd.concat(result)


def _cut(columns: list[str]):
    """Removes the spans from the texts of a block."""
    def cut(group: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        group, texts = _sorted_texts(group)
        spans = np.frombuffer(b"".join(found["spans"]), _SPAN)
        spans = spans[np.argsort(spans["row"], kind="stable")]
        edges = np.searchsorted(spans["row"], np.arange(len(texts) + 1))
        removed, runs, digests, kept_texts = [], [], [], []
        for text, a, b in zip(texts, edges[:-1], edges[1:], strict=True):
            if a == b:
                removed.append(0)
                runs.append(0)
                digests.append(hashlib.sha256(text).hexdigest())
                kept_texts.append(text.decode())
                continue
            depth = np.zeros(len(text) + 1, np.int32)
            np.add.at(depth, spans["start"][a:b], 1)
            np.add.at(depth, spans["end"][a:b], -1)
            gone = np.cumsum(depth[:-1]) > 0
            data = np.frombuffer(text, np.uint8)
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])))
            digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
            # characters of which only some bytes are repeated stay whole in the text
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            kept_texts.append(data[~np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.r_[heads, len(data)]))]
                              .tobytes().decode())
        return group[columns].assign(n_bytes=[len(t) for t in texts], n_removed=removed, n_spans=runs,
                                     kept_sha256=digests, kept_text=kept_texts)
    return cut


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            keep: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Removes every byte in a 50-byte string that a document with a smaller id also holds.

    Texts count as UTF-8 bytes, a null text as empty. Strings are judged on the input,
    may overlap, and never cross documents. Returns the id, the columns in ``keep``,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining
    bytes) and kept_text, in which characters that are only partly repeated stay.
    Each input row gives one row. Rows with the same id do not remove from one
    another; a null id counts as larger than all others.
    """
    rows = docs.select(id_col, *keep, text_or_empty(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("rank"))
    blocks = groups_for(rows, F.octet_length("text"), block_bytes)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("rank"), F.lit(blocks))).repartition("block")
    by_block = dealt.groupBy("block")
    lists = (by_block.applyInPandas(_anchors_of(blocks), "shard long, block long, anchors binary")
             .groupBy("shard").applyInPandas(_repeated, "block long, shard long, anchors binary, frequent binary"))
    spans = (by_block.cogroup(lists.groupBy("block"))
             .applyInPandas(_surroundings_of(blocks), "shard long, block long, places binary, around binary, spans binary")
             .groupBy("shard").applyInPandas(_spans_of, "block long, spans binary"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.select(id_col, *keep).schema)
    return by_block.cogroup(spans.groupBy("block")).applyInPandas(
        _cut([id_col, *keep]),
        f"{fields}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
