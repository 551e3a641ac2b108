"""Removal of passages that repeat across documents, by MinHash banding of paragraphs.

Pasted passages start and end anywhere, so line breaks do not find them.  Here a
paragraph is the stretch between two words that the words around them single out:
a passage is then cut at the same places in whatever document it stands.

Exact copies are found by the hashes of all runs of ``least_words`` words: a run
that stands earlier too is a repeat of its first occurrence.  Only runs that hold a
recurring anchor are hashed; the anchor of a run is the place in it whose half as
long run has the least hash, so equal runs have equal anchors.

Copies with small edits are found by paragraphs, which are sets of five-word
shingles.  Each has two bands of one MinHash value, which two paragraphs of
similarity 0.8 share in at least one band 96 times in 100; a passage of fifty words
holds several paragraphs.  All paragraphs of a band value are compared, in blocks of
bounded size, by exact Jaccard similarity, and those that are similar are extended
word by word, across changed, added and dropped words, as far as both places agree.
The words compared beside a paragraph suffice for a whole repeat, so shorter agreements
are dropped at once, and a paragraph yields one stretch however many copies it has.
Only copies whose wide surroundings are equal too are compared once, as their first:
what they share with it are exact runs.  The comparisons grow with the square of the
differing places of one band value, the rows they yield with the number of places.

Every agreement is one with an earlier place, so the words that a repeat is measured
by always stay somewhere.  Agreements unite only while they go on in the same document
at the same distance, and those of at least ``least_words`` words are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import mix, return_memory, utf8
from salesmart.operators.components import linked_components
from salesmart.session import discard, materialize, spark_job

SHINGLE = 5
BANDS = 2
REACH = 5
# Words beside a paragraph that are compared; with its own they are enough for a whole repeat.
CONTEXT = 48
# Most words that a copy may have more or less than its original between a paragraph and the words compared beside it.
DRIFT = SHINGLE - 1
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8
# Words on each side of a paragraph that make it a copy of another: enough for a whole repeat beside any difference.
WIDE = 64
# Most paragraphs in a block; those of one band value are compared block by block.
BLOCK = 2048
PAIRS = 1 << 16
NO_WORD = 0xFFFF
# A paragraph is compared with so many partners first, before it is known whether the others can add words.
TURNS = (4, 32, 256)
ODD = 0x9E3779B97F4A7C15
SPAN = "doc long, start int, stop int, to_doc long, shift int"


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hash of every word; words are runs of non-space bytes, ASCII capitals lower-cased."""
    words = (text or b"").lower().split()
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def paragraph_cuts(h: np.ndarray) -> np.ndarray:
    """Word positions where paragraphs start, and the end: words whose pair hash is the least within ``REACH`` words."""
    if len(h) < 2:
        return np.array([0, len(h)])
    rank = mix(mix(h[:-1], 7), h[1:])
    n = len(rank)
    padded = np.full(n + 2 * REACH, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[REACH:REACH + n] = rank
    least = np.ones(n, dtype=bool)
    for d in range(1, REACH + 1):
        least &= (rank < padded[REACH - d:REACH - d + n]) & (rank <= padded[REACH + d:REACH + d + n])
    inner = np.flatnonzero(least)
    return np.concatenate(([0], inner[inner > 0], [len(h)]))


def band_keys(h: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start of each paragraph that has a shingle, and its MinHash value per band; ``cuts`` are those of ``h``, if known."""
    cuts = paragraph_cuts(h) if cuts is None else cuts
    start, end = cuts[:-1], cuts[1:]
    start, end = start[end - start >= SHINGLE], end[end - start >= SHINGLE]
    if not len(start):
        return start, np.empty((BANDS, 0), dtype=np.uint64)
    shingles = h[:len(h) - SHINGLE + 1]
    for i in range(1, SHINGLE):
        shingles = mix(shingles, h[i:len(h) - SHINGLE + 1 + i])
    spans = np.stack((start, end - SHINGLE + 1), axis=1).ravel()
    top = np.uint64(np.iinfo(np.uint64).max)
    return start, np.stack([np.minimum.reduceat(np.append(mix(shingles, 11 + b), top), spans)[::2] for b in range(BANDS)])


@lru_cache(maxsize=12)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``ODD`` and of its inverse."""
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, x, np.uint64))) for x in (ODD, pow(ODD, -1, 2**64)))


def same_runs(h: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each run of words from ``start`` to ``stop``, wherever it stands."""
    powers, inverse = _powers(1 << len(h).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h, 13) * powers[:len(h)])))
    return (total[stop] - total[start]) * inverse[start]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of paragraphs by band value, whose last bit is the band; ``around`` tells wide surroundings apart."""
    for batch in batches:
        found = []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            h = word_hashes(text)
            cuts = paragraph_cuts(h)
            at, keys = band_keys(h, cuts)
            if len(at):
                start, stop = np.maximum(at - WIDE, 0), np.minimum(cuts[np.searchsorted(cuts, at) + 1] + WIDE, len(h))
                around = mix(mix(same_runs(h, start, stop), 3), ((at - start) << 32 | (stop - start)).astype(np.uint64))
                keys = keys & ~np.uint64(1) | np.arange(BANDS, dtype=np.uint64)[:, None]
                found.append((keys.ravel(), np.tile(around, BANDS), np.full(keys.size, doc), np.tile(at, BANDS)))
        if found:
            key, around, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((at, doc, around, key))
            yield _first_copies(key[order].view(np.int64), around[order].view(np.int64), doc[order].astype(np.int64), at[order].astype(np.int32))


def _first_copies(key: np.ndarray, around: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    new = np.append(True, (np.diff(key) != 0) | (np.diff(around) != 0))
    return pa.RecordBatch.from_pydict({"key": key[new], "around": around[new], "doc": doc[new], "at": at[new]})


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, in batches that end where a group of equal ``keys`` ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, dtype=bool)
        for k in keys:
            last &= batch.column(k).to_numpy() == batch.column(k)[-1].as_py()
        cut = int(last.argmax())
        if cut or (held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places that share their band value with other surroundings, dealt in order to blocks of at most ``BLOCK``."""
    for batch in whole_groups(batches, "key"):
        rows = _first_copies(*(batch.column(c).to_numpy() for c in ("key", "around", "doc", "at"))).sort_by([("key", "ascending"), ("doc", "ascending"), ("at", "ascending")])
        _, first, group, size = np.unique(rows.column("key").to_numpy(), return_index=True, return_inverse=True, return_counts=True)
        rows = rows.select(["key", "doc", "at"]).append_column("block", pa.array(((np.arange(len(group)) - first[group]) // BLOCK).astype(np.int32)))
        yield rows.append_column("blocks", pa.array((-(-size // BLOCK))[group].astype(np.int32))).filter(pa.array(size[group] > 1))


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary values of the given numbers of bytes, which lie end to end in ``data``."""
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """16-bit word hashes of the wanted paragraphs and of the words around them, once for every pair of blocks to compare.

    The words around a paragraph start with the nearest; 0 stands for those beyond the text.
    """
    for batch in batches:
        ends = batch.column(2).offsets.to_numpy()
        wanted = batch.column(2).values
        all_at, all_key, all_block, all_blocks = (wanted.field(c).to_numpy() for c in ("at", "key", "block", "blocks"))
        found = []
        for i, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)):
            h = word_hashes(text)
            cuts = paragraph_cuts(h)
            rows = np.arange(ends[i], ends[i + 1])
            rows = rows[np.isin(all_at[rows], cuts[:-1])]
            blocks = all_blocks[rows]
            other = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            rows = np.repeat(rows, blocks)
            if not len(rows):
                continue
            at, block = all_at[rows], all_block[rows]
            end = cuts[np.searchsorted(cuts, at) + 1]
            n = end - at
            short = np.pad(np.clip(mix(h, 5).astype(np.uint16), 1, NO_WORD - 1), CONTEXT)
            beside = np.lib.stride_tricks.sliding_window_view(short, CONTEXT)
            body = short[np.arange(n.sum()) + np.repeat(at + CONTEXT - np.cumsum(n) + n, n)]
            low, high = np.minimum(block, other), np.maximum(block, other)
            found.append((all_key[rows], low << 32 | high, np.where(low == high, 0, 1 + (block == high)), np.full(len(rows), doc), at,
                          n, beside[at][:, ::-1], body, beside[end + CONTEXT]))
        if found:
            key, blocks, side, doc, at, n, left, body, right = (np.concatenate(x) for x in zip(*found, strict=True))
            wide = np.full(len(key), 2 * CONTEXT)
            yield pa.RecordBatch.from_pydict({
                "key": key, "blocks": blocks.astype(np.int64), "side": side.astype(np.int32), "doc": doc.astype(np.int64), "at": at.astype(np.int32),
                "left": _binary(left, wide), "body": _binary(body, 2 * n), "right": _binary(right, wide)})


def _word_rows(runs: pa.Array) -> np.ndarray:
    """The words beside each paragraph, one row each."""
    start = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset]
    return np.frombuffer(runs.buffers()[2], np.uint16, len(runs) * CONTEXT, start).reshape(-1, CONTEXT)


def _shingle_marks(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each paragraph a bit for every shingle, of 64 that they share, and the number of its shingles."""
    ends = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset:bodies.offset + len(bodies) + 1] // 2
    h = np.frombuffer(bodies.buffers()[2], np.uint16, ends[-1]).astype(np.uint64)
    shingles = h[:len(h) - SHINGLE + 1]
    for i in range(1, SHINGLE):
        shingles = mix(shingles, h[i:len(h) - SHINGLE + 1 + i])
    bits = np.append(np.uint64(1) << (mix(shingles, 17) >> np.uint64(58)), np.uint64(0))
    spans = np.stack((ends[:-1], ends[1:] - SHINGLE + 1), axis=1).ravel()
    return np.bitwise_or.reduceat(bits, spans)[::2], np.diff(ends) - SHINGLE + 1


def _shingles(body: bytes) -> set[bytes]:
    size = 2 * SHINGLE
    return {body[i:i + size] for i in range(0, len(body) - size + 1, 2)}


def _equal(x: np.ndarray, y: np.ndarray, shift: int = 0) -> np.ndarray:
    """Which words of ``x`` equal the word of ``y`` that stands ``shift`` words further from the paragraph."""
    equal = np.zeros(x.shape, dtype=bool)
    lo, hi = max(0, -shift), CONTEXT - max(0, shift)
    np.equal(x[:, lo:hi], y[:, lo + shift:hi + shift], out=equal[:, lo:hi])
    return equal


def _count(equal: np.ndarray) -> np.ndarray:
    """Number of true values in each row, eight at a time."""
    eights = equal.view(np.uint64)
    total = eights[:, 0].copy()
    for i in range(1, eights.shape[1]):
        total += eights[:, i]
    return ((total * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int32)


def _agreed(equal: np.ndarray) -> np.ndarray:
    """How many words beside two paragraphs still agree: at least ``LEAST_SIMILARITY`` of them, the last three without a change."""
    last = np.ones((len(equal), CONTEXT + 2), dtype=bool)  # the paragraph's own words come before
    last[:, 2:] = equal
    good = equal & last[:, 1:-1] & last[:, :-2] & (equal.cumsum(axis=1, dtype=np.int8) >= np.ceil(LEAST_SIMILARITY * np.arange(1, CONTEXT + 1)).astype(np.int8))
    return np.where(good.any(axis=1), CONTEXT - good[:, ::-1].argmax(axis=1), 0).astype(np.int32)


def agreement(x: np.ndarray, y: np.ndarray, agreed: np.ndarray) -> np.ndarray:
    """How many words of ``x`` beside a paragraph agree with those of ``y`` if up to ``DRIFT`` may be added or dropped after the ``agreed`` ones."""
    agreed = agreed.copy()
    going = np.flatnonzero(agreed < CONTEXT)
    while len(going):
        before = agreed[going]
        behind = np.arange(CONTEXT) < before[:, None]
        for shift in range(-DRIFT, DRIFT + 1):
            agreed[going] = np.maximum(agreed[going], _agreed(_equal(x[going], y[going], shift) | behind))
        going = going[(agreed[going] > before) & (agreed[going] < CONTEXT)]
    return agreed


def _pairs(key: np.ndarray, blocks: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each group, or between its two sides, some ``PAIRS`` at a time; those of one first row come together."""
    row = np.arange(len(key))
    start = np.maximum.accumulate(np.where(np.append(True, (np.diff(key) != 0) | (np.diff(blocks) != 0)), row, 0))
    ones = np.append(0, np.cumsum(side == 1))
    partners = np.select([side == 0, side == 2], [row - start, ones[row] - ones[start]], 0)
    total = np.append(0, np.cumsum(partners))
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], PAIRS)), len(key)))
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        yield np.repeat(row[lo:hi], partners[lo:hi]), np.arange(total[lo], total[hi]) - np.repeat((total[:-1] - start)[lo:hi], partners[lo:hi])


def _may_agree(n: np.ndarray, sides: list[tuple[np.ndarray, np.ndarray]], least_words: int) -> np.ndarray:
    """Which pairs have enough equal words around their paragraphs, at any shift, for an agreement of ``least_words``.

    The rows of all pairs are compared as one run: the last words of a row may count through those of the next, which
    lets a few pairs too many through and never one too few.
    """
    equal = n.copy()
    for x, y in sides:
        x, y = x.ravel(), y.ravel()
        found = x == y
        for shift in range(1, DRIFT + 1):
            found[:-shift] |= x[:-shift] == y[shift:]
            found[shift:] |= x[shift:] == y[:-shift]
        equal += _count(found.reshape(-1, CONTEXT))
    return equal >= LEAST_SIMILARITY * least_words


class _Places:
    """Paragraphs of one batch with the words beside them, and how far each agrees with earlier ones."""

    def __init__(self, batch: pa.RecordBatch, least_words: int):
        self.least_words = least_words
        self.key, self.blocks, self.side, self.doc, self.at = (batch.column(c).to_numpy() for c in ("key", "blocks", "side", "doc", "at"))
        coded = batch.column("body").dictionary_encode()
        self.body, self.bodies = coded.indices.to_numpy(), coded.dictionary
        self.marks, sizes = (x[self.body] for x in _shingle_marks(self.bodies))
        self.n = sizes + SHINGLE - 1
        self.may_differ = np.minimum((1 / LEAST_SIMILARITY - 1) * sizes + 1e-9, 64).astype(np.uint8)
        self.sides = [_word_rows(batch.column(c)) for c in ("left", "right")]
        # Words beyond the texts are equal to none.
        self.partners = [np.where(x == 0, np.uint16(NO_WORD), x) for x in self.sides]
        self.low_bytes = [(x.astype(np.uint8), y.astype(np.uint8)) for x, y in zip(self.sides, self.partners, strict=True)]
        self.most = [np.count_nonzero(x, axis=1) for x in self.sides]
        self.reach = [np.zeros(len(self.key), np.int32) for _ in self.sides]
        self.first = np.full(len(self.key), -1)

    def near_pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose paragraphs may be similar."""
        # Each differing mark is a shingle that only one has, and similar paragraphs have few.
        few = np.flatnonzero(np.bitwise_count(self.marks[a] ^ self.marks[b]) <= np.minimum(self.may_differ[a], self.may_differ[b]))
        a, b = a[few], b[few]
        # Equal ones meet in every band.
        other = ((self.body[a] != self.body[b]) | (self.key[a] & 1 == 0)) & ((self.doc[a] != self.doc[b]) | (self.at[a] != self.at[b]))
        return a[other], b[other]

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Note how far the places ``a``, in ascending order, agree with earlier places ``b``."""
        kept = np.flatnonzero(_may_agree(self.n[a], [(x[a], y[b]) for x, y in self.low_bytes], self.least_words))
        codes, which = np.unique(self.body[a[kept]].astype(np.int64) << 32 | self.body[b[kept]], return_inverse=True)
        kept = kept[np.array([_similar(self.bodies[c >> 32].as_py(), self.bodies[c & 0xFFFFFFFF].as_py()) for c in codes.tolist()], dtype=bool)[which]]
        a, b = a[kept], b[kept]
        xs, ys = [x[a] for x in self.sides], [y[b] for y in self.partners]
        agreed = [_agreed(_equal(x, y)) for x, y in zip(xs, ys, strict=True)]
        short = np.flatnonzero(sum(agreed) + self.n[a] < self.least_words)
        for x, y, k in zip(xs, ys, agreed, strict=True):
            k[short] = agreement(x[short], y[short], k[short])
        long = np.flatnonzero(sum(agreed) + self.n[a] >= self.least_words)
        if len(long):
            a, b = a[long], b[long]
            start = np.flatnonzero(np.append(True, np.diff(a) != 0))
            place = a[start]
            self.first[place] = np.where(self.first[place] < 0, b[start], self.first[place])
            for reach, k in zip(self.reach, agreed, strict=True):
                reach[place] = np.maximum(reach[place], np.maximum.reduceat(k[long], start))

    def open(self, a: np.ndarray) -> np.ndarray:
        """Which places do not yet agree with earlier ones as far as they are compared."""
        return (self.first[a] < 0) | (self.reach[0][a] < self.most[0][a]) | (self.reach[1][a] < self.most[1][a])

    def spans(self) -> pa.RecordBatch:
        place = np.flatnonzero(self.first >= 0)
        to, at, doc = self.first[place], self.at, self.doc
        return pa.RecordBatch.from_pydict({
            "doc": doc[place], "start": (at[place] - self.reach[0][place]).astype(np.int32),
            "stop": (at[place] + self.n[place] + self.reach[1][place]).astype(np.int32), "to_doc": doc[to], "shift": at[to] - at[place]})


def _agreements(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """For every paragraph the words around it that agree with earlier places, at least ``least_words`` with each, and the first such document."""
    for batch in whole_groups(batches, "key", "blocks"):
        places = _Places(batch, least_words)
        for a, b in _pairs(places.key, places.blocks, places.side):
            a, b = places.near_pairs(a, b)
            # Rows are in order, so the first partners are in the first documents; later ones count only where those leave words open.
            turn = np.arange(len(a)) - np.searchsorted(a, a)
            done = 0
            for upto in (*TURNS, len(a)):
                now = np.flatnonzero((turn >= done) & (turn < upto) & places.open(a))
                if len(now):
                    places.compare(a[now], b[now])
                done = upto
        yield places.spans()
        del places
        return_memory()


def _similar(x: bytes, y: bytes) -> bool:
    if x == y:
        return True
    a, b = _shingles(x), _shingles(y)
    return len(a & b) >= LEAST_SIMILARITY * len(a | b)


def edited_spans(docs: DataFrame, least_words: int) -> DataFrame:
    """Stretches of ``docs`` (doc, text) around paragraphs that agree with earlier places around near-equal ones."""
    places = (docs.mapInArrow(_places, "key long, around long, doc long, at int")
              .repartition("key").sortWithinPartitions("key", "around", "doc", "at")
              .mapInArrow(_blocks, "key long, doc long, at int, block int, blocks int"))
    wanted = materialize(places.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "key", "block", "blocks"))).alias("wanted")), "places")
    contexts = docs.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(
        _contexts, "key long, blocks long, side int, doc long, at int, left binary, body binary, right binary")
    spans = materialize(contexts.repartition("key", "blocks").sortWithinPartitions("key", "blocks", "side", "doc", "at")
                        .mapInArrow(lambda batches: _agreements(batches, least_words), SPAN), "edited")
    discard(wanted)
    return spans


def run_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, of which there is at least one."""
    size = 1
    while 2 * size <= n:
        h = mix(h[:-size], h[size:])
        size *= 2
    return h if size == n else mix(h[:size - n], h[n - size:])


def run_anchors(h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n // 2`` words, and for every run of ``n`` words the place of the least of them in it."""
    half = run_hashes(h, n // 2)
    return half, np.arange(len(h) - n + 1) + np.lib.stride_tricks.sliding_window_view(half, n - n // 2 + 1).argmin(axis=1)


def exact_spans(docs: DataFrame, n: int) -> DataFrame:
    """Stretches of ``docs`` (doc, text) in which every run of ``n`` words stands earlier too, and where it stands first."""

    def places(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "hash": np.concatenate([np.empty(0, np.uint64), *(f[1] for f in found)]).view(np.int64),
            "doc": np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
            "at": np.concatenate([np.empty(0, np.int32), *(f[2] for f in found)]).astype(np.int32)})

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                h = word_hashes(text)
                if len(h) >= n:
                    half, anchor = run_anchors(h, n)
                    at = np.unique(anchor)
                    found.append((doc, half[at], at))
            yield places(found)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, wanted in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                h = word_hashes(text)
                if len(h) >= n:
                    at = np.flatnonzero(np.isin(run_anchors(h, n)[1], wanted))
                    found.append((doc, run_hashes(h, n)[at], at))
            yield places(found)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, to_doc, shift, at = (batch.column(c).to_numpy() for c in ("doc", "to_doc", "shift", "at"))
            if len(doc):
                new = (np.diff(doc) != 0) | (np.diff(to_doc) != 0) | (np.diff(shift) != 0) | (np.diff(at) > n)
                first, last = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
                yield pa.RecordBatch.from_pydict({"doc": doc[first], "start": at[first], "stop": (at[last] + n).astype(np.int32),
                                                  "to_doc": to_doc[first], "shift": shift[first]})

    place = "hash long, doc long, at int"
    anchored = materialize(docs.mapInArrow(anchors, place), "anchors")
    recurring = materialize(anchored.groupBy("hash").count().where("count > 1").select("hash"), "recurring")
    wanted = anchored.join(recurring, "hash").groupBy("doc").agg(F.collect_set("at").alias("wanted"))
    hashed = materialize(docs.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(runs, place), "runs")
    discard(anchored, recurring)
    first = materialize(hashed.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("hash", F.col("first.doc").alias("to_doc"), F.col("first.at").alias("to_at")), "first")
    # A run that overlaps its own first occurrence does not repeat it.
    again = hashed.join(first, "hash").where((F.col("doc") != F.col("to_doc")) | (F.col("at") >= F.col("to_at") + n))
    spans = materialize(again.select("doc", "to_doc", (F.col("to_at") - F.col("at")).alias("shift"), "at")
                        .repartition("doc").sortWithinPartitions("doc", "to_doc", "shift", "at").mapInArrow(stretches, SPAN), "exact")
    discard(hashed, first)
    return spans


def unite_spans(spans: list[dict], least_words: int) -> list[list[int]]:
    """Disjoint [start, stop, kept_in] of the words that lie in ``least_words`` or more that go on in one document.

    ``spans`` are sorted by start.  Two of one document go on where they meet or
    leave less than a shingle between them, there as here.
    """
    runs: list[list[int]] = []
    going: dict[int, list[list[int]]] = {}
    for s in spans:
        near = [r for r in going.get(s["to_doc"], ()) if s["start"] < r[1] + SHINGLE]
        run = next((r for r in near if abs(s["shift"] - r[3]) < SHINGLE), None)
        if run:
            run[1], run[3] = max(run[1], s["stop"]), s["shift"]
        else:
            run = [s["start"], s["stop"], s["to_doc"], s["shift"]]
            runs.append(run)
            near.append(run)
        going[s["to_doc"]] = near
    out: list[list[int]] = []
    for start, stop, kept_in, _ in runs:
        if stop - start < least_words:
            continue
        if out and start <= out[-1][1]:
            out[-1][1:] = max(out[-1][1], stop), min(out[-1][2], kept_in)
        else:
            out.append([start, stop, kept_in])
    return out


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """(key, first_word, n_words, kept_in): every run of words that repeats earlier passages.

    ``kept_in`` is the document with the smallest key that the run agrees with; the
    passage may also repeat within one document.  Where passages of several documents
    overlap, the run covers them all, and its other words are kept in the others.
    Texts that are NULL or shorter than ``least_words`` have no passages, and neither
    have rows without a key.  Rows that repeat a key and text count as one document.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    spans = (exact_spans(rows, least_words).unionByName(edited_spans(rows, least_words))
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop", "to_doc", "shift"))).alias("spans")))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(doc, a, b - a, kept) for doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                   for a, b, kept in unite_spans(found, least_words)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out) if out else [()] * 4, (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)], ["doc", "first_word", "n_words", "kept_in"])

    found = spans.mapInArrow(unite, "doc long, first_word int, n_words int, kept_in long")
    return found.withColumnRenamed("doc", key)


def with_clusters(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``found`` passages with ``component_id``: the smallest document that repeats lead to from this one, over any others."""
    links = found.where(F.col(key) != F.col("kept_in")).select(F.col(key).alias("a"), F.col("kept_in").alias("b"))
    clusters = linked_components(links).select(F.col("node").alias(key), F.col("component").alias("component_id"))
    return found.join(clusters, key, "left").withColumn("component_id", F.coalesce("component_id", key))


def cut_words(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the given runs (first word, number of words) and the white space after them."""
    raw = text.encode()
    starts, parts, kept_to = word_starts(raw), [], 0
    for first, count in runs:
        begin = starts[first]
        parts.append(raw[kept_to:begin])
        kept_to = starts[first + count] if first + count < len(starts) else len(raw)
    parts.append(raw[kept_to:])
    return b"".join(parts).decode()


def word_starts(raw: bytes) -> np.ndarray:
    """Byte positions where words start."""
    b = np.frombuffer(raw, dtype=np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    return np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(b) else np.empty(0, dtype=np.int64)


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with every repeated passage cut out of all but the first that holds it."""
    cuts = materialize(repeated_passages(docs, text, key).groupBy(F.col(key).alias("doc")).agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("runs")), "cuts")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array((cut_words(t, [tuple(r.values()) for r in c]) for t, c in zip(texts.to_pylist(), runs.to_pylist(), strict=True)), pa.string())

    rows = docs.select(F.struct("*").alias("row"))  # one struct, so that no column can clash
    old = F.col("row")[text]
    changed = F.when(F.col("runs").isNotNull() & old.isNotNull(), cut(F.coalesce(old, F.lit("")), F.coalesce("runs", F.array()))).otherwise(old)
    return (rows.join(cuts, rows["row"][key] == cuts["doc"], "left")
            .select(*((changed if c == text else F.col("row")[c]).alias(c) for c in docs.columns)))


@spark_job
def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of at least fifty words that repeats one of an earlier document, where it is kept, and its cluster of documents."""
    return with_clusters(materialize(repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")), "repeats"))
