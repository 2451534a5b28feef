"""Score texts with a word n-gram model that is learned from the corpus.

Spark counts every word of the training texts. Those that make up a fixed share
of all tokens, of which there can't be many, go to every worker. Then each token
goes, with the two words before it, to the shard of the word before it. A shard
so has all that the model needs to know of its words: it counts their pairs and
triples, builds a trie of those seen at least twice, looks its own tokens up
there and returns what they add to the score of their text. Texts stay where
they are, and nothing but words is ever gathered.

What follows a very common word would be too much for one shard. It is dealt over
several by the word before the common one, and each of them also gets the counts
of all pairs that begin with the common word. A shard's own tokens wait in a file.

Each level of a trie is an Elias-Fano sequence of places in the level above and
words, next to quantised smoothed probabilities. It is mapped into memory, and
searched for the successor of a word within its context. A shard looks up each
triple of words once, whatever number of tokens has it, and all of them together.
"""

from __future__ import annotations

import mmap
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import held_out, mix, read_table, row_key, slices
from weatherline.session import stored

END = np.uint64(10)         # hash of the token after the last word
LONG_WORD = 32              # bytes; longer words are hashed one by one
ONE_IN = 4_000_000          # words with at least this share of the tokens, so at most as many, are on every worker
LEAST_COUNT = 2             # of longer n-grams in the model
DISCOUNT = 0.5              # taken from each count for what was not seen
STEPS = 4096                # quantised steps for a factor of ten in probability
FLUSH = 1 << 20             # distinct words that a task counts before it passes them on
BLOCK_TOKENS = 1_000_000    # that a task sends on at a time
SHARD_TOKENS = 1_000_000    # about as many as a shard gets

RARE = 1 << 22              # codes from here on are hashes of words that are not on every worker
NOTHING = (1 << 32) - 1     # code of what stands before a text


class EliasFano:
    """A sorted sequence of distinct numbers: high parts as unary bits, low parts as whole bytes."""

    def __init__(self, count: int, shift: int, high: np.ndarray, low: np.ndarray):
        self.count, self.shift, self.high, self.low = count, shift, high, low

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        spread = int(values[-1]) // len(values) if len(values) else 0
        width = next(w for w in (8, 16, 32, 56) if spread >> w == 0 or w == 56)
        tops = (values >> np.uint64(width)).astype(np.int64)
        bits = np.zeros(len(values) + (int(tops[-1]) if len(values) else 0) + 1, bool)
        bits[tops + np.arange(len(values))] = True
        kind = {8: np.uint8, 16: np.uint16, 32: np.uint32, 56: np.uint64}[width]
        return cls(len(values), width, np.packbits(bits), (values & np.uint64((1 << width) - 1)).astype(kind))

    def decoded(self) -> np.ndarray:
        tops = np.flatnonzero(np.unpackbits(self.high))[:self.count] - np.arange(self.count)
        return tops.astype(np.uint64) << np.uint64(self.shift) | self.low

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1. Decodes the sequence once for all of them."""
        if not self.count:
            return np.full(len(values), -1)
        members, values = self.decoded(), values.astype(np.uint64)
        place = np.minimum(np.searchsorted(members, values), self.count - 1)
        return np.where(members[place] == values, place, -1)


class Trie:
    """Levels of sorted keys, each with an array of values."""

    def __init__(self, levels: list[EliasFano], values: list[np.ndarray]):
        self.levels, self.values = levels, values

    def pack(self) -> bytes:
        """All levels as one block, after a header of places in it."""
        arrays = [a for level, values in zip(self.levels, self.values) for a in (level.high, level.low, values)]
        header, at = [], 0
        for a in arrays:
            header.append((at, len(a), a.dtype.str))
            at += -(-a.nbytes // 8) * 8
        head = pickle.dumps((header, [(level.count, level.shift) for level in self.levels]))
        return len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8) + b"".join(
            a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)

    @classmethod
    def open(cls, packed: bytes) -> Trie:
        """Map a packed trie into memory, from a file that vanishes with the process."""
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            block = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        size = int.from_bytes(block[:8], "little")
        header, levels = pickle.loads(block[8:8 + size])
        start = 8 + size + -size % 8
        arrays = [np.frombuffer(block, kind, count, start + at) for at, count, kind in header]
        return cls([EliasFano(count, shift, *arrays[3 * i:3 * i + 2]) for i, (count, shift) in enumerate(levels)], arrays[2::3])

    def look_up(self, depth: int, context: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, log10 probability) of words within contexts of the level above; -1 and 0 if they aren't there."""
        there = np.flatnonzero(context >= 0)
        place, chance = np.full(len(words), -1), np.zeros(len(words))
        place[there] = self.levels[depth].find(context[there].astype(np.uint64) << np.uint64(32) | words[there])
        found = np.flatnonzero(place >= 0)
        chance[found] = self.values[depth][place[found]] / -STEPS
        return place, chance


def quantised(chances: np.ndarray) -> np.ndarray:
    """Steps down from certainty, rounded down in probability so that no sum passes one."""
    return np.minimum(np.ceil(-np.log10(np.clip(chances, 1e-15, 1)) * STEPS), 65535).astype(np.uint16)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, A-Z in lower case, and the offset of each text."""
    joined = b" ".join([b"", *texts, bytes(8)]).lower()
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[:-1:2], edges[1::2]  # the last edge begins the zeros
    sizes = ends - starts
    hashes = mix(sizes.astype(np.uint64))
    eights = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    for at in range(0, LONG_WORD, 8):
        more = np.flatnonzero(sizes > at) if at else slice(None)
        unused = np.maximum(8 - (sizes[more] - at), 0).astype(np.uint64) * np.uint64(8)
        hashes[more] = mix(hashes[more] + (eights[starts[more] + at] << unused))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(joined[starts[i]:ends[i]])

    firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    offsets = np.searchsorted(starts, firsts) + np.arange(len(firsts))
    tokens = np.full(offsets[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[offsets[1:] - 1] = False
    tokens[is_word] = hashes
    return tokens, offsets


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


def _counted(keys: np.ndarray, copies: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if copies is None:
        return np.unique(keys, return_counts=True)
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, copies, len(found)).astype(np.int64)


def distinct_triples(before: np.ndarray, context: np.ndarray, word: np.ndarray,
                     copies: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The same tokens with each triple of words once, in order, and its copies added up; and the triple of each token."""
    pairs, pair = np.unique(_pairs(context, before), return_inverse=True)
    triples, place = np.unique(_pairs(pair, word), return_inverse=True)
    of = pairs[(triples >> np.uint64(32)).astype(np.int64)]
    return (of.astype(np.uint32), (of >> np.uint64(32)).astype(np.uint32), triples.astype(np.uint32),
            np.bincount(place, copies, len(triples)).astype(np.int64)), place.astype(np.uint32)


def shard_trie(before: np.ndarray, context: np.ndarray, word: np.ndarray, word_chance: np.ndarray, mass: float,
               least_count: int = LEAST_COUNT, copies: np.ndarray | None = None,
               common: tuple[np.ndarray, np.ndarray] | None = None, followers: np.ndarray | None = None) -> Trie:
    """The trie of a shard, from its training tokens with the two words before each.

    Levels: contexts, with what they leave to unknown followers; their known
    followers; pairs of the context and the word before it, with what they leave;
    the known followers of pairs. ``word_chance`` has the probabilities of words
    by code; of a rare word only the count in its context is known, which gives
    less than its probability, so that sums stay below one. ``copies`` says how
    often each token counts. ``common`` has contexts of which the shard sees a part
    only, with their totals, and ``followers`` the (context, word, count) of all
    their pairs that the model knows.
    """
    contexts = np.unique(context if common is None else np.concatenate([context, common[0]]))
    owner = np.searchsorted(contexts, context)
    totals = np.bincount(owner, copies, len(contexts))
    after, counts = _counted(_pairs(owner, word), copies)
    known = counts >= least_count
    if common is not None:
        place = np.searchsorted(contexts, common[0])
        totals[place] = common[1]
        known &= ~np.isin(after >> np.uint64(32), place)
        after = np.concatenate([after[known], _pairs(np.searchsorted(contexts, followers[0]), followers[1])])
        order = np.argsort(after)
        after, counts = after[order], np.concatenate([counts[known], followers[2]])[order]
    else:
        after, counts = after[known], counts[known]
    at, last = (after >> np.uint64(32)).astype(np.int64), (after & np.uint64(NOTHING)).astype(np.int64)
    chance = (counts - DISCOUNT) / totals[at]
    frequent = last < len(word_chance)
    given = np.where(frequent, word_chance[np.where(frequent, last, 0)] if len(word_chance) else 0, (counts + 1) / mass)

    def left(owners: np.ndarray, taken: np.ndarray, given: np.ndarray, size: int) -> np.ndarray:
        return (1 - np.bincount(owners, taken, size)) / np.maximum(1 - np.bincount(owners, given, size), 1e-9)

    real = before != NOTHING
    copies = None if copies is None else copies[real]
    pairs, pair = np.unique(_pairs(owner[real], before[real]), return_inverse=True)
    pair_totals = np.bincount(pair, copies, len(pairs))
    triples, triple_counts = _counted(_pairs(pair, word[real]), copies)
    known = triple_counts >= least_count
    triples, triple_counts = triples[known], triple_counts[known]
    of, follower = (triples >> np.uint64(32)).astype(np.int64), triples & np.uint64(NOTHING)
    triple_chance = (triple_counts - DISCOUNT) / pair_totals[of]
    shorter = chance[np.searchsorted(after, _pairs(pairs[of] >> np.uint64(32), follower))] if len(triples) else np.zeros(0)
    return Trie([EliasFano.build(keys) for keys in (contexts, after, pairs, triples)],
                [quantised(left(at, chance, given, len(contexts))), quantised(chance),
                 quantised(left(of, triple_chance, shorter, len(pairs))), quantised(triple_chance)])


def token_chances(trie: Trie, before: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability, known) of tokens after the two words before them.

    Tokens that don't follow their context in the model are not known. What they
    get here is to be multiplied by the probability of the word alone.
    """
    place, leave = trie.look_up(0, np.zeros(len(context), np.int64), context)
    after, chance = trie.look_up(1, place, word)
    pair, pair_leave = trie.look_up(2, place, before)
    triple, triple_chance = trie.look_up(3, pair, word)
    return (np.where(triple >= 0, triple_chance, pair_leave + np.where(after >= 0, chance, leave)), after >= 0)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers, byte by byte, so that equal high bytes lie together and compress."""
    return np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(columns, 4, -1).transpose(0, 2, 1)).view("<u4")[:, :, 0]


def _counts(keys_of):
    """(code, count) of the keys of all texts, counted within the task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def gathered() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([keys[:0], *waiting]), return_counts=True)
            both = np.concatenate([keys, new])
            order = np.argsort(both, kind="stable")  # merges the two sorted parts
            both = both[order]
            firsts = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][:len(both)])
            return both[firsts], np.add.reduceat(np.concatenate([counts, times])[order], firsts) if len(both) else counts

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["code", "count"])

        for _, texts in slices(batches):
            waiting.append(keys_of(texts))
            size += len(waiting[-1])
            if size > 4 * FLUSH:
                keys, counts = gathered()
                waiting, size = [], 0
                if len(keys) > FLUSH:
                    yield batch()
                    keys, counts = keys[:0], counts[:0]
        keys, counts = gathered()
        yield batch()

    return count


_trie: dict[int, Trie] = {}


def _opened(sent) -> Trie:
    """The trie of a broadcast; a worker maps it once."""
    value = sent.value
    if id(value) not in _trie:
        _trie.clear()
        _trie[id(value)] = Trie.open(value)
    return _trie[id(value)]


def _codes(words: Trie, hashes: np.ndarray) -> np.ndarray:
    """Places of the words that are on every worker, and hashes from RARE on of the others."""
    place = words.levels[0].find(hashes)
    return np.where(place >= 0, place, RARE + (mix(hashes) % np.uint64(NOTHING - RARE)).astype(np.int64)).astype(np.uint32)


def _shares(words: Trie, context: np.ndarray, limit: int) -> np.ndarray:
    """Over how many shards the tokens after each context are dealt: one, unless it is a common word."""
    counts = words.values[0]
    frequent = context < len(counts)
    return np.where(frequent, 1 + counts[np.where(frequent, context, 0)] // limit, 1) if len(counts) else np.ones(len(context), np.int64)


def _common_pairs(sent, limit: int):
    def keys(texts: list[bytes]) -> np.ndarray:
        """Each common word of the texts with the word after it."""
        hashes, offsets = token_hashes(texts)
        words = _opened(sent)
        after = np.r_[False, np.isin(hashes[:-1], words.levels[0].decoded()[words.values[0] >= limit])]
        after[offsets[:-1]] = False
        at = np.flatnonzero(after)
        return _pairs(_codes(words, hashes[at - 1]), _codes(words, hashes[at]))

    return keys


def _to_shares(sent, shards: int, limit: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counted pairs of common words, in order, as rows for all shards of the word."""
        def rows() -> Iterator[pa.RecordBatch]:
            keys, counts = map(np.concatenate, zip(*waiting))
            context, word = (keys >> 32).astype(np.uint32), (keys & NOTHING).astype(np.uint32)
            contexts, starts = np.unique(context, return_index=True)
            shares = _shares(_opened(sent), contexts, limit)
            for one, start, end, share in zip(contexts, starts, [*starts[1:], len(keys)], shares):
                data = packed(context[start:end], np.diff(word[start:end], prepend=np.uint32(0)), counts[start:end])
                first = int(mix(np.array([one], np.uint64))[0]) % shards
                for i in range(share):
                    yield pa.RecordBatch.from_arrays([pa.array([(first + i) % shards], pa.int32()), pa.nulls(1, pa.int64()),
                                                      pa.array([data], pa.binary()), *[pa.nulls(1, pa.binary())] * 3], _SENT)

        waiting, size = [], 0
        for batch in batches:
            waiting.append((batch.column("code").to_numpy(), batch.column("count").to_numpy()))
            size += batch.num_rows
            if size > FLUSH:
                yield from rows()
                waiting, size = [], 0
        if size:
            yield from rows()

    return send


_SENT = ["shard", "block", "tokens", "rare", "keys", "sums"]
_SENT_TYPES = "shard INT, block BIGINT, tokens BINARY, rare BINARY, keys BINARY, sums BINARY"
_BACK = ["block", "texts", "values", "rare_texts", "rare", "keys"]
_FOUND = "key BIGINT, code BIGINT, copies BIGINT, n_tokens BIGINT, n_known BIGINT, base DOUBLE, score DOUBLE"


def _to_shards(sent, mass: float, shards: int, limit: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of texts as one row for each shard, and one with the keys and sums of its texts by words alone."""
        def block(number: int) -> Iterator[pa.RecordBatch]:
            hashes, sizes, keys, trains = map(np.concatenate, zip(*waiting))
            waiting.clear()
            words = _opened(sent)
            distinct, place = np.unique(hashes, return_inverse=True)
            code = _codes(words, distinct)[place]
            del distinct, place
            frequent = code < RARE
            alone = np.append(word_chance, 0)[np.minimum(code, len(word_chance))]
            firsts, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            sums = np.stack([sizes, np.add.reduceat(frequent.astype(float), firsts), np.add.reduceat(alone, firsts)])
            del alone
            rows = [(number % shards, packed(text[~frequent]), hashes[~frequent].tobytes(), keys.tobytes(), sums.tobytes())]

            first = np.zeros(len(code), bool)
            first[firsts] = True
            at = np.flatnonzero(~first)  # all tokens with a word before them
            before = np.where(first[at - 1], np.uint32(NOTHING), code[at - 2])
            order = np.argsort(_pairs(code[at - 1], before))
            at, before = at[order], before[order]
            context = code[at - 1]
            starts = np.flatnonzero(np.r_[True, context[1:] != context[:-1]][:len(context)])
            shard = np.repeat((mix(context[starts].astype(np.uint64)) % np.uint64(shards)).astype(np.int32), np.diff(starts, append=len(context)))
            shares = _shares(words, context, limit)
            dealt = np.flatnonzero(shares > 1)
            shard[dealt] = (shard[dealt] + (mix(before[dealt].astype(np.uint64)) % shares[dealt].astype(np.uint64)).astype(np.int32)) % shards
            order = np.argsort(shard.astype(np.uint16) if shards <= 1 << 16 else shard, kind="stable")  # short numbers sort faster
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            for place in np.flatnonzero(np.diff(ends)):
                mine = order[ends[place]:ends[place + 1]]
                tokens = at[mine]
                columns = packed(np.diff(context[mine], prepend=np.uint32(0)), np.diff(before[mine], prepend=np.uint32(0)),
                                 code[tokens], text[tokens] * 2 + trains[text[tokens]])
                rows.append((int(place), columns, hashes[tokens[~frequent[tokens]]].tobytes(), None, None))
            some = -(-len(rows) // 16)  # small batches, however many shards there are
            for i in range(0, len(rows), some):
                shard, *data = zip(*rows[i:i + some])
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array([number] * len(shard)),
                                                  *(pa.array(x, pa.binary()) for x in data)], _SENT)

        word_chance = np.log10((_opened(sent).values[0] + 1) / mass)
        waiting, size, number = [], 0, TaskContext.get().partitionId() << 32
        for rows, texts in slices(batches):
            hashes, offsets = token_hashes(texts)
            waiting.append((hashes, np.diff(offsets), rows.column("key").to_numpy(), rows.column("trains").to_numpy(zero_copy_only=False)))
            size += len(hashes)
            if size > BLOCK_TOKENS:
                yield from block(number)
                waiting, size, number = [], 0, number + 1
        if size:
            yield from block(number)

    return send


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))


def _in_shards(sent, mass: float, least_count: int, limit: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block, what the tokens of a shard add to its texts, and the rare words that the model knows there."""
        def back(*rows: tuple) -> pa.RecordBatch:
            block, *data = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), *(pa.array(x, pa.binary()) for x in data)], _BACK)

        def learned(chunk: list[tuple]) -> tuple[tuple[np.ndarray, ...], tuple]:
            """The distinct training tokens of a chunk with their counts, and what scoring the chunk needs."""
            blocks, rare, parts = zip(*chunk)
            context, before, word, text = (np.concatenate(column) for column in zip(*parts))
            triples, place = distinct_triples(before, context, word, text & 1)
            trained = triples[3] > 0
            return tuple(x[trained] for x in triples), (blocks, rare, [len(part[0]) for part in parts], triples[:3], place, text >> 1)

        def scores(trie: Trie, blocks: tuple, rare: tuple, sizes: list[int], triples: tuple[np.ndarray, ...],
                   place: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
            word = triples[2]
            chance, known = token_chances(trie, *triples)
            # The sums by words alone have each word's own probability, which does not count for known tokens.
            own = known & (word < RARE)
            chance[own] -= np.log10(word_chance[word[own]])
            chance, known, other = chance[place], known[place], (word >= RARE)[place]
            rows, ends = [], np.cumsum(sizes)
            for block, hashes, start, end in zip(blocks, rare, ends - sizes, ends):
                texts, at = np.unique(text[start:end], return_inverse=True)
                both = known[start:end][other[start:end]]
                rows.append((block, packed(np.diff(texts, prepend=np.uint32(0))), np.bincount(at, chance[start:end]).astype(np.float32).tobytes(),
                             packed(text[start:end][other[start:end]][both]), np.frombuffer(hashes, np.int64)[both].tobytes(), None))
            return back(*rows)

        def common_words(context: np.ndarray) -> np.ndarray:
            return np.unique(context[_shares(_opened(sent), context, limit) > 1])

        word_chance = (_opened(sent).values[0] + 1) / mass
        for _, sent_rows in groupby(_rows(batches), key=lambda row: row[0]):
            with tempfile.TemporaryFile() as file:
                chunk, size, chunks, triples, contexts = [], 0, 0, None, []
                followers = [np.zeros((3, 0), np.uint32)]
                for _, block, tokens, hashes, keys, sums in sent_rows:
                    if keys is not None:
                        yield back((block, None, sums, tokens, hashes, keys))
                    elif block is None:
                        context, word, count = unpacked(tokens, 3)
                        followers.append(np.stack([context, np.cumsum(word, dtype=np.uint32), count]))
                    else:
                        columns = unpacked(tokens, 4)
                        chunk.append((block, hashes, (*np.cumsum(columns[:2], axis=1, dtype=np.uint32), *columns[2:])))
                        size += columns.shape[1]
                    if size > 2 * limit:  # more than most shards get
                        new, waiting = learned(chunk)
                        contexts.append(common_words(waiting[3][1]))
                        triples = new if triples is None else distinct_triples(*map(np.concatenate, zip(triples, new)))[0]
                        pickle.dump(waiting, file)
                        chunk, size, chunks = [], 0, chunks + 1
                if not chunk and triples is None:
                    continue
                waiting = None
                if chunk:
                    new, waiting = learned(chunk)
                    contexts.append(common_words(waiting[3][1]))
                    triples = new if triples is None else tuple(map(np.concatenate, zip(triples, new)))
                    del chunk, new
                common = np.unique(np.concatenate(contexts))
                split = (common, _opened(sent).values[0][common]) if len(common) else None
                # Pairs of a common word may come without any token after it.
                followers = np.concatenate(followers, axis=1)
                followers = followers[:, np.isin(followers[0], common)]
                trie = Trie.open(shard_trie(*triples[:3], word_chance, mass, least_count, triples[3], split, followers).pack())
                del triples
                if waiting:
                    yield scores(trie, *waiting)
                file.seek(0)
                for _ in range(chunks):
                    yield scores(trie, *pickle.load(file))

    return look_up


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each text; and for rare words, how often their own probability counts in them."""
    def batch(keys, code, copies, sizes, known, base, score) -> pa.RecordBatch:
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(keys), kind) if c is None else pa.array(np.broadcast_to(c, len(keys))).cast(kind)
             for c, kind in zip((keys, code, copies, sizes, known, base, score), kinds)],
            ["key", "code", "copies", "n_tokens", "n_known", "base", "score"])

    for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
        known_texts, known_words = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, texts, values, rare_texts, rare, own in rows:  # the block's own row is the first
            rare_texts, rare = unpacked(rare_texts, 1)[0], np.frombuffer(rare, np.int64)
            if own is not None:
                keys = np.frombuffer(own, np.int64)
                sizes, known, base = np.frombuffer(values).reshape(3, -1)
                score = base.copy()
                yield batch(keys[rare_texts], rare, 0, 0, 1, 1.0, 1.0)
            else:
                score[np.cumsum(unpacked(texts, 1)[0], dtype=np.uint32)] += np.frombuffer(values, np.float32)
                known_texts.append(rare_texts)
                known_words.append(rare)
        yield batch(keys[np.concatenate(known_texts)], np.concatenate(known_words), 0, 0, 0, 0.0, -1.0)
        yield batch(keys, None, 1, sizes.astype(np.int64), known.astype(np.int64), base, score)


def score_texts(documents: DataFrame, trains: Column | bool = True, least_count: int = LEAST_COUNT) -> DataFrame:
    """Log10 probabilities of whole texts, with all columns of ``documents`` but the text.

    ``trains`` says which rows the model learns from. Its pairs and triples of
    words count from ``least_count`` occurrences on. Adds n_tokens, n_known
    (tokens that the training texts have), train_tokens, base_score (by the words
    alone) and score (by the n-gram model). Null texts are empty: their one token
    is the end. Repeated rows are scored, and learned from, each. Earlier columns
    of the added names are replaced. An empty table gives no rows.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    learns = F.coalesce(trains if isinstance(trains, Column) else F.lit(trains), F.lit(False))
    rows = documents.select(row_key().alias("key"), learns.alias("trains"), "text")
    words = stored(rows.where("trains").select("text").mapInArrow(_counts(lambda texts: token_hashes(texts)[0]), "code BIGINT, count BIGINT")
                   .groupBy("code").agg(F.sum("count").alias("count")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    mass = float(tokens + distinct + 1)  # of all words with one added to each, and to an unknown one
    frequent = words.where(F.col("count") * ONE_IN >= tokens).toArrow()  # ONE_IN bounds it
    codes = frequent["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    sent = documents.sparkSession.sparkContext.broadcast(
        Trie([EliasFano.build(codes[order])], [frequent["count"].to_numpy()[order]]).pack())

    shards = 1 + tokens // SHARD_TOKENS
    sent_rows = rows.mapInArrow(_to_shards(sent, mass, shards, SHARD_TOKENS), _SENT_TYPES)
    if len(frequent) and frequent["count"].to_numpy().max() >= SHARD_TOKENS:
        pairs = (rows.where("trains").select("text").mapInArrow(_counts(_common_pairs(sent, SHARD_TOKENS)), "code BIGINT, count BIGINT")
                 .groupBy("code").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count).sortWithinPartitions("code"))
        sent_rows = sent_rows.union(pairs.mapInArrow(_to_shares(sent, shards, SHARD_TOKENS), _SENT_TYPES))
    looked_up = (sent_rows.repartition(shards, "shard").sortWithinPartitions("shard")
                 .mapInArrow(_in_shards(sent, mass, least_count, SHARD_TOKENS),
                             "block BIGINT, texts BINARY, values BINARY, rare_texts BINARY, rare BINARY, keys BINARY"))
    found = stored(looked_up.repartition("block").sortWithinPartitions("block", F.col("keys").isNull())
                   .mapInArrow(_in_blocks, _FOUND), "token-scores")
    # Rare words: none is frequent, so no task gets many rows of one.
    own = F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(mass))
    rare = (found.where("code IS NOT NULL").join(words, "code", "left")
            .select("key", "copies", "n_tokens", F.when(F.col("count").isNotNull(), F.col("n_known")).otherwise(0).alias("n_known"),
                    (F.col("base") * own).alias("base"), (F.col("score") * own).alias("score")))
    sums = (found.where("code IS NULL").drop("code").union(rare).groupBy(F.col("key").alias("__key"))
            .agg(*[F.sum(c).alias(f"__{c}") for c in ("copies", "n_tokens", "n_known", "base", "score")]))
    # Rows that repeat share their key, and all of them are in its sums.
    values = [F.expr("__n_tokens div __copies"), F.expr("__n_known div __copies"), F.lit(tokens).cast("bigint"),
              F.col("__base") / F.col("__copies"), F.col("__score") / F.col("__copies")]
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", *added)]
    return (documents.withColumn("__row", row_key()).join(sums, F.col("__row") == F.col("__key"))
            .select(*kept, *[value.alias(name) for name, value in zip(added, values)]))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of those outside the held-out seventh."""
    documents = read_table(spark, folder, "documents").select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "text")
    return score_texts(documents, ~F.col("held_out"))
