"""Subword encoding with seeded merge dropout, and its lossless decoding.

The pieces of a sentence-piece model of the merge type are built as usual:
the best-scored pair of neighbours merges first.  Each candidate taken from
the agenda is skipped when a hash of the seed, the document and the place in it
says so.  Every occurrence of a word thus has a segmentation of its own, which is
the same in every run.
"""

from __future__ import annotations

import heapq
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
TEXTS_AT_ONCE = 500
SIDE_BY_SIDE = 2500   # texts encoded together, unless they are long
BYTES_SIDE_BY_SIDE = 3_000_000
FEW = 40              # texts that are encoded faster one by one than side by side
SHORT = 64            # characters of a chunk that is merged by looking through its pairs
MOST_KNOWN = 400_000  # remembered chunks, each with the merges skipped in it
NEVER = 1 << 62       # merges until the next skip when there is none
PLACE_BITS = 40       # for the place of a character among all merged at once
PLACE = (1 << PLACE_BITS) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)
# Pieces never join a word to the space after it, nor span a line feed.
CHUNK = re.compile(r" *[^ \n]+| +|\n")


def _merges_before_skip(keys: np.ndarray, numbers: np.ndarray, dropout: float) -> np.ndarray:
    """Merges done before the skips with these numbers, if every one is skipped with chance ``dropout``."""
    if dropout <= 0:
        return np.full(len(numbers), NEVER)
    x = (numbers + 1).astype(np.uint64) * MIX + keys
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    share = ((x ^ x >> np.uint64(31)) >> np.uint64(11)).astype(np.float64) + 0.5
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(share / 2 ** 53) / np.log1p(-dropout), NEVER).astype(np.int64)


def _merges_between_skips(key: int, dropout: float, start: int = 0) -> Iterator[int]:
    """Numbers of merges done before each skip from number ``start`` on."""
    size = 16
    while True:
        yield from _merges_before_skip(np.uint64(key), np.arange(start, start + size), dropout).tolist()
        start += size
        size = min(2 * size, 256)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in runs that begin at ``starts``, one run after the other, and where each run then begins."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - begins, sizes), begins


class Chunks:
    """The different chunks in some texts, one after the other, and which chunks each text has."""

    def __init__(self, texts: list[str], model: PieceModel) -> None:
        self.text_starts = np.cumsum([0, *map(len, texts)])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        space, feed = chars == ord(" "), chars == ord("\n")
        starts = feed | space
        starts[1:] &= feed[1:] | ~space[:-1]
        starts[1:] |= feed[:-1]
        starts[self.text_starts[:-1]] = True
        self.at = np.append(np.flatnonzero(starts), len(chars))
        self.first = np.searchsorted(self.at, self.text_starts)  # chunk of each text, and their end
        spelled = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.at) - 1, [None, pa.py_buffer(4 * self.at), pa.py_buffer(chars)]).dictionary_encode()
        self.which = spelled.indices.to_numpy()
        _, ends, chars = spelled.dictionary.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(spelled.dictionary) + 1] // 4
        self.starts, self.sizes = ends[:-1], np.diff(ends)
        self.chars = np.frombuffer(chars, np.uint32)[:ends[-1]]
        self.symbols = model.char_symbols[self.chars]
        self.keys = model.rank_pairs(self.symbols, np.append(self.symbols[1:], 0))
        self.keys[ends[1:] - 1] = NEVER
        # Long chunks and those with characters to be spelled in bytes are merged one by one.
        self.alone = (np.minimum.reduceat(self.symbols, self.starts) == 0) | (self.sizes >= SHORT)

    def spell(self, chunk: int) -> str:
        start = self.starts[chunk]
        return self.chars[start:start + self.sizes[chunk]].tobytes().decode("utf-32-le", "surrogatepass")


class PieceModel:
    """Vocabulary of a merge-type sentence-piece model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        spelled: list[bytes | None] = [None] * model.get_piece_size()
        by_score = sorted(range(model.get_piece_size()), key=lambda i: (-model.get_score(i), i))
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], spelled[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.ids[piece] = i
                spelled[i] = piece.replace(SPACE, " ").encode()
        self.spelled = pa.array(spelled, pa.binary())
        self.by_rank = [model.id_to_piece(i) for i in by_score]
        self.piece_rank = {piece: at for at, piece in enumerate(self.by_rank) if piece in self.ids}
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Tables to merge many chunks at once: symbols by number (0: none), and the rank of each pair's piece."""
        symbols = ["", *dict.fromkeys(chain(self.ids, *self.ids))]
        number = {symbol: at for at, symbol in enumerate(symbols)}
        self.symbol_ids = np.array([self.ids.get(symbol, -1) for symbol in symbols], np.int32)
        self.rank_symbols = np.array([number.get(piece, 0) for piece in self.by_rank], np.int32)
        self.char_symbols = np.zeros(sys.maxunicode + 1, np.int32)
        for symbol, at in number.items():
            if len(symbol) == 1 and symbol in self.ids:
                self.char_symbols[ord(symbol)] = at
        self.char_symbols[ord(" ")], self.char_symbols[ord(SPACE)] = self.char_symbols[ord(SPACE)], 0
        pairs, ranks = np.array([(number[piece[:cut]] * len(symbols) + number[piece[cut:]], rank)
                                 for piece, rank in self.piece_rank.items() for cut in range(1, len(piece))
                                 if piece[:cut] in number and piece[cut:] in number], np.int64).reshape(-1, 2).T
        # A hash table with much room: a pair is in its slot or, if others were there first, soon after it.
        bits = len(pairs).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.pairs, self.pair_keys = np.full(1 << bits, -1), np.full(1 << bits, NEVER)
        slots = self._slots(pairs)
        while len(pairs):
            free = np.flatnonzero(self.pairs[slots] < 0)
            self.pairs[slots[free]] = pairs[free]
            left = self.pairs[slots] != pairs
            self.pair_keys[slots[~left]] = ranks[~left] << PLACE_BITS
            pairs, ranks, slots = pairs[left], ranks[left], (slots[left] + 1) % len(self.pairs)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * MIX >> self.shift).view(np.int64)

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that pairs of symbols make, in the bits above a place; ``NEVER`` for no piece."""
        pairs = left.astype(np.int64) * len(self.symbol_ids) + right
        slots = self._slots(pairs)
        found = self.pairs[slots]
        keys = self.pair_keys[slots]
        other = np.flatnonzero((found != pairs) & (found >= 0))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.pairs)
            keys[other], found = self.pair_keys[slots[other]], self.pairs[slots[other]]
            other = other[(found != pairs[other]) & (found >= 0)]
        return keys

    def merge_together(self, chunks: Chunks, some: np.ndarray, skip: np.ndarray,
                       later: Callable[[np.ndarray], np.ndarray] | None = None,
                       done: list[tuple[np.ndarray, ...]] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge ``some`` of the chunks side by side.

        ``skip`` has the number of the next merge to skip in each, and
        becomes the first one not reached; ``later`` gives the merges between
        it and the one after it.  Returns the ids, how many each chunk has, and
        the merges tried.  ``done`` takes the chunks of all merges and the two places joined.
        """
        places, starts = _runs(chunks.starts[some], chunks.sizes[some])
        size = len(places)
        symbols = np.append(chunks.symbols[places], 0)  # the last is what lies beside the ends of a chunk
        left, right = np.arange(-1, size), np.arange(1, size + 2)
        left[starts] = right[starts[1:] - 1] = size
        # The best pair of a chunk has the smallest key: by rank, then by place.
        keys = np.append(chunks.keys[places], NEVER) + np.arange(size + 1)
        tried = np.zeros(len(starts), np.int64)
        while True:
            best = np.minimum.reduceat(keys[:-1], starts)
            which = np.flatnonzero(best < NEVER)
            if not len(which):
                break
            best = best[which]
            at = best & PLACE
            skipped = tried[which] == skip[which]
            tried[which] += 1
            if skipped.any():
                keys[at[skipped]] = NEVER
                skip[which[skipped]] += 1 + later(which[skipped])
                which, best, at = which[~skipped], best[~skipped], at[~skipped]
            gone, before = right[at], left[at]
            if done is not None:
                done.append((which, at, gone))
            after = right[gone]
            symbols[at], symbols[gone], keys[gone] = self.rank_symbols[best >> PLACE_BITS], 0, NEVER
            right[at], left[after] = after, at
            changed = np.concatenate([before, at])
            keys[changed] = self.rank_pairs(symbols[changed], symbols[np.concatenate([at, after])]) + changed
        stay = symbols[:-1] != 0
        return self.symbol_ids[symbols[:-1][stay]], np.add.reduceat(stay, starts, dtype=np.int64), tried

    def merge_chunks(self, chunks: Chunks, some: np.ndarray, skip: np.ndarray, later: Callable[[np.ndarray], np.ndarray],
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge ``some`` of the chunks, those that need it one by one.

        Returns the order in which their ids follow, the ids, how many each
        has in that order, and the merges tried; for the others see ``merge_together``.
        """
        alone = chunks.alone[some]
        if not alone.any():
            return np.arange(len(some)), *self.merge_together(chunks, some, skip, later)
        together, alone = np.flatnonzero(~alone), np.flatnonzero(alone)
        tried, all_ids, all_sizes = np.zeros(len(some), np.int64), [], []
        if len(together):
            next_skip = skip[together]
            ids, sizes, tried[together] = self.merge_together(
                chunks, some[together], next_skip, lambda which: later(together[which]))
            skip[together] = next_skip
            all_ids, all_sizes = [ids], [sizes]

        def skips(at: int) -> Iterator[int]:
            while True:
                yield int(skip[at])
                skip[at] += 1 + later(np.array([at]))[0]

        for at in alone.tolist():
            ids, tried[at], _ = self.segment(chunks.spell(some[at]), skips(at))
            all_ids.append(np.array(ids, np.int32))
            all_sizes.append([len(ids)])
        return np.concatenate([together, alone]), np.concatenate(all_ids), np.concatenate(all_sizes), tried

    def segment_all(self, chunks: Iterable[str]) -> Iterator[tuple[str, tuple[bytes, int, bytes]]]:
        """Chunks with their ids, the number of merges and the place of each, when none is skipped.

        Long chunks and those with characters to be spelled in bytes are left out.
        """
        spelled = [*dict.fromkeys(chunks)]
        if not spelled:
            return
        table = Chunks(spelled, self)
        some = np.flatnonzero(~table.alone)
        if not len(some):
            return
        _, starts = _runs(table.starts[some], table.sizes[some])
        done: list[tuple[np.ndarray, ...]] = []
        ids, sizes, merges = self.merge_together(table, some, np.full(len(some), NEVER), done=done)
        # A place is counted in symbols, so those joined to one before are left out; each has its bit.
        joined, places = np.zeros(len(some), np.uint64), []
        for which, at, gone in done:
            at, gone = ((place - starts[which]).astype(np.uint64) for place in (at, gone))
            before = joined[which] & (np.uint64(1) << at) - np.uint64(1)
            places.append(at.astype(np.uint8) - np.bitwise_count(before))
            joined[which] |= np.uint64(1) << gone
        by_chunk = np.argsort(np.concatenate([np.empty(0, int), *(which for which, _, _ in done)]), kind="stable")
        order = np.concatenate([np.empty(0, np.uint8), *places])[by_chunk]
        ends = np.cumsum(merges).tolist()
        for at, part, tried, end in zip(some.tolist(), np.split(ids, np.cumsum(sizes)[:-1]), merges.tolist(), ends):
            yield spelled[at], (part.tobytes(), tried, order[end - tried:end].tobytes())

    def segment(self, chunk: str, skips: Iterator[int], places: bytes = b"") -> tuple[array, int, int]:
        """Ids of a chunk, the number of merges tried, and the first skip not reached.

        ``skips`` has the numbers of the merges to skip, in ascending order;
        ``places``, if known, where merges are done when none is skipped.
        """
        if len(chunk) < SHORT and SPACE not in chunk:
            symbols, tried, skip = self._merge_short(chunk, skips, places)
        else:
            symbols, tried, skip = self._merge_any(chunk, skips)
        ids = self.ids
        try:
            return array("i", [ids[symbol] for symbol in symbols]), tried, skip
        except KeyError:
            out = array("i")
        for symbol in symbols:
            if symbol in ids:
                out.append(ids[symbol])
            else:
                out.extend(self.bytes[b] for b in (symbol or SPACE).encode("utf-8", "surrogatepass"))
        return out, tried, skip

    def _merge_short(self, chunk: str, skips: Iterator[int], places: bytes) -> tuple[list[str], int, int]:
        """Merged symbols of a chunk whose few pairs are looked through for each merge."""
        symbols = list(chunk.replace(" ", SPACE))
        rank, pieces = self.piece_rank.get, self.by_rank
        tried, skip = 0, next(skips, NEVER)
        if skip < len(places):  # up to the first skip, merges are the usual ones
            tried = skip
            for at in places[:skip]:
                symbols[at] += symbols.pop(at + 1)
        ranks = [rank(a + b, NEVER) for a, b in pairwise(symbols)]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            tried += 1
            if tried > skip:
                skip = next(skips, NEVER)
                ranks[at] = NEVER
                continue
            symbols[at] = joined = pieces[best]
            del symbols[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(symbols[at - 1] + joined, NEVER)
            if at < len(ranks):
                ranks[at] = rank(joined + symbols[at + 1], NEVER)
        return symbols, tried, skip

    def _merge_any(self, chunk: str, skips: Iterator[int]) -> tuple[list[str], int, int]:
        """Merged symbols of a chunk of any length; a literal space mark is an empty one."""
        # A literal space mark is spelled in bytes, so it is not read as a space.
        symbols: list[str | None] = [SPACE if c == " " else "" if c == SPACE else c for c in chunk]
        rank, pieces = self.piece_rank, self.by_rank
        left = list(range(-1, len(symbols) - 1))
        right = [*range(1, len(symbols)), -1]
        tried, skip = 0, next(skips, NEVER)
        agenda = [(best, at, at + 1) for at in range(len(symbols) - 1)
                  if symbols[at] and symbols[at + 1]
                  and (best := rank.get(symbols[at] + symbols[at + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            best, a, b = heapq.heappop(agenda)
            if not symbols[a] or not symbols[b] or right[a] != b or symbols[a] + symbols[b] != pieces[best]:
                continue
            tried += 1
            if tried > skip:
                skip = next(skips, NEVER)
                continue
            symbols[a], symbols[b] = pieces[best], None
            after = right[a] = right[b]
            if after >= 0:
                left[after] = a
            for x, y in ((left[a], a), (a, after)):
                if x >= 0 and y >= 0 and symbols[x] and symbols[y]:
                    joined = rank.get(symbols[x] + symbols[y])
                    if joined is not None:
                        heapq.heappush(agenda, (joined, x, y))
        return [s for s in symbols if s is not None], tried, skip

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of sequences of ids, without the space put before each; empty for a null."""
        spelled = self.spelled.take(ids.flatten())
        if spelled.null_count:
            raise ValueError("ids that stand for no text")
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(ends, spelled), b"").cast(pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


@lru_cache(maxsize=1)
def load_model(model_file: str) -> PieceModel:
    """The model of a file, read once in each Python worker."""
    return PieceModel(model_file)


class Encoder:
    """Encodes texts; what a chunk becomes when given merges are skipped is remembered."""

    def __init__(self, model: PieceModel, seed: int, dropout: float) -> None:
        self.model, self.seed, self.dropout = model, seed, dropout
        self.known: dict[str, tuple[bytes, int, bytes]] = {}

    def learn(self, texts: Iterable[str | None]) -> None:
        """Remember the usual ids of all chunks in ``texts``."""
        new = {chunk for text in texts if text for chunk in CHUNK.findall(" " + text)}
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known.clear()
        self.known.update(self.model.segment_all(new.difference(self.known)))

    def _key(self, doc_id: int | None) -> int:
        return xxhash.xxh3_64_intdigest(b"%d %d" % (self.seed, doc_id or 0))

    def encode(self, doc_id: int | None, text: str | None) -> array:
        if not text:
            return array("i")
        between = _merges_between_skips(self._key(doc_id), self.dropout)
        return array("i", self._encode_from(" " + text, next(between), between))

    def _encode_from(self, text: str, skip: int, between: Iterator[int]) -> bytes:
        """Ids of a text, or of its rest from some chunk on; the first skip comes after ``skip`` merges."""
        parts, known = [], self.known
        for chunk in CHUNK.findall(text):
            found = known.get(chunk)
            if not found or skip < found[1]:
                found, skip = self._with_skips(chunk, found, skip, between)
            parts.append(found[0])
            skip -= found[1]
        return b"".join(parts)

    def encode_all(self, doc_ids: list[int | None], texts: list[str | None]) -> pa.ListArray:
        """The ids that ``encode`` gives each text, found for all texts side by side.

        Where a skip falls depends only on the merges before it in the same
        text.  So the next chunk with a skip is found in every text, and these
        are merged together, until the last skip of nearly all texts.
        """
        filled = [at for at, text in enumerate(texts) if text]
        counts = np.zeros(len(texts) + 1, np.int64)
        if not filled:
            return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array([], pa.int32()))
        spaced = [" " + texts[at] for at in filled]
        chunks = Chunks(spaced, self.model)
        keys = np.array([self._key(doc_ids[at]) for at in filled], np.uint64)
        used = np.zeros(len(filled), np.int64)  # skips of each text
        # About as many skips as each text needs are worked out at once, further ones when they are reached.
        ready = (np.diff(chunks.text_starts) * self.dropout).astype(np.int64) + 16
        numbers, ready_starts = _runs(np.zeros(len(filled), np.int64), ready)
        gaps = _merges_before_skip(np.repeat(keys, ready), numbers, self.dropout)

        def later(some: np.ndarray) -> np.ndarray:
            number = used[some]
            used[some] += 1
            if (number < ready[some]).all():
                return gaps[ready_starts[some] + number]
            return _merges_before_skip(keys[some], number, self.dropout)

        different = np.arange(len(chunks.sizes))
        order, ids, sizes, merges = self.model.merge_chunks(chunks, different, np.full(len(different), NEVER), later)
        pool, pool_sizes, filed = [ids], [sizes], len(sizes)
        source = np.argsort(order)[chunks.which]  # whose ids in the pool each chunk of the texts has
        before = np.concatenate([[0], np.cumsum(merges[chunks.which])])
        going, at = np.arange(len(filled)), chunks.first[:-1]
        skip = later(going)
        while True:
            reached = before[at] + skip
            at = np.searchsorted(before, reached, "right") - 1
            left = at < chunks.first[going + 1]
            going, at = going[left], at[left]
            skip = reached[left] - before[at]
            if len(going) <= FEW:
                break
            order, ids, sizes, tried = self.model.merge_chunks(
                chunks, chunks.which[at], skip, lambda some, going=going: later(going[some]))
            source[at[order]] = np.arange(filed, filed + len(sizes))
            pool.append(ids)
            pool_sizes.append(sizes)
            filed += len(sizes)
            at, skip = at + 1, skip - tried
        rests = [spaced[text][chunks.at[chunk] - chunks.text_starts[text]:] for text, chunk in zip(going, at)]
        self.learn(rests)
        for text, chunk, first_skip, rest in zip(going, at, skip.tolist(), rests):
            between = _merges_between_skips(int(keys[text]), self.dropout, int(used[text]))
            ids = np.frombuffer(self._encode_from(rest, first_skip, between), np.int32)
            source[chunk], source[chunk + 1:chunks.first[text + 1]] = filed, filed + 1
            pool.append(ids)
            pool_sizes.append([len(ids), 0])
            filed += 2
        sizes = np.concatenate(pool_sizes)
        places, begins = _runs((np.cumsum(sizes) - sizes)[source], sizes[source])
        counts[np.array(filled) + 1] = np.diff(np.append(begins, len(places))[chunks.first])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(pool)[places]))

    def _with_skips(self, chunk: str, found: tuple[bytes, int, bytes] | None, skip: int,
                    between: Iterator[int]) -> tuple[tuple[bytes, int, bytes], int]:
        """Ids of a chunk and the merges tried in it, then the first skip after these."""
        skipped, key, places = [], chunk, found[2] if found else b""
        while found and skip < found[1]:
            skipped.append(skip)
            key += "\n" + chr(skip)  # no chunk with merges has a line feed
            skip += 1 + next(between)
            found = self.known.get(key)
        if found:
            return found, skip
        later = accumulate(between, lambda at, merges: at + 1 + merges, initial=skip)
        part, tried, unused = self.model.segment(chunk, chain(skipped, later), places)
        found = part.tobytes(), tried, b""
        if unused == skip and len(chunk) < SHORT:
            if len(self.known) > MOST_KNOWN:
                self.known.clear()
            self.known[key] = found
        return found, unused


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows to encode side by side: bounded in number and, but for a longer text, in size.

    Texts of like length have their last skips at about the same time, so they go together.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    new = np.diff(np.cumsum(sizes[order]) // BYTES_SIDE_BY_SIDE, prepend=0) > 0
    new[::SIDE_BY_SIDE] = True
    for rows in np.split(order, np.flatnonzero(new)[1:]):
        yield batch.take(pa.array(rows))


def _encode(model_file: str, seed: int, dropout: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load_model(model_file), seed, dropout)
        for part in chain.from_iterable(map(_parts, batches)):
            ids = encoder.encode_all(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": ids})
    return rows


def encode_texts(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs``.

    The same seed gives the same ids in every run; ``dropout`` 0 gives the
    model's usual segmentation.  Defined results: a null or empty text has no
    ids; characters without a piece are spelled in bytes;
    repeated rows are encoded alike; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(model_file, seed, dropout), "doc_id bigint, ids array<int>")


def _decode(model_file: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "ids": part.column("ids"),
                    "text": model.decode(part.column("ids"))})
    return rows


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the exact text that each row was encoded from."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(model_file), "doc_id bigint, ids array<int>, text string")
