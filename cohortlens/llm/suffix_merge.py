"""Repeated passages of many short strings, by merging Burrows-Wheeler transforms.

Each shard of strings has its suffixes sorted once. The merged order of several shards is described by an
interleave: which shard the next suffix comes from. It starts from the first few characters and is refined block by
block: reading the suffixes in the order of the current interleave and dealing them out by the characters before them
gives the interleave that is right for prefixes longer by one such block. A block is as long as the prefixes that are
in order already, so its characters need not be read: the place among those prefixes stands for them. Suffixes that
differ from all others by then are settled and left out. The order within a shard never changes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = 8  # characters that fit into one number


@dataclass
class Shard:
    """Sorted suffixes of some strings: where each starts, and its first characters as a number.

    Characters are raised by one; 0 ends a string and fills the number up. Equal suffixes keep the order of their strings.
    """

    start: np.ndarray
    head: np.ndarray


def _heads(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The first characters of every suffix as numbers that sort like them, blank after the string's end."""
    padded = np.concatenate([text, np.zeros(WORD, np.uint8)])
    head = np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)
    short = np.flatnonzero(left < WORD)
    blank = np.array([0, *(2**64 - 2**(8 * (WORD - n)) for n in range(1, WORD))], np.uint64)
    head[short] &= blank[left[short]]
    return head


def _boundaries(head: np.ndarray) -> np.ndarray:
    """Where sorted heads differ from the one before. Strings that end within the head differ from all others."""
    new = (head & np.uint64(255)) == 0
    new[0] = True
    new[1:] |= head[1:] != head[:-1]
    return new


def _refine(new: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """One refinement of an order of suffixes: (unsettled slots, slots of the suffixes that follow ``step`` later).

    ``place`` has the start of the suffix in every slot. The second array is in the new order of the first one's
    suffixes, and ``new`` marks where their longer prefixes differ.
    """
    bits = len(new).bit_length()
    slot = np.empty(len(new), np.int64)
    slot[place] = np.arange(len(new))
    group = np.cumsum(new)
    open_slots = np.flatnonzero(~new | ~np.append(new[1:], True))
    dealt = np.sort((group[open_slots] << bits) | slot[place[open_slots] + step]) & ((1 << bits) - 1)
    further = group[dealt]
    new[open_slots[1:]] |= further[1:] != further[:-1]
    return open_slots, dealt


def sort_shard(strings: list[bytes]) -> Shard:
    """Sort all suffixes of the strings completely."""
    length = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)  # the byte 255 never occurs in text
    left = np.repeat(np.cumsum(length), length) - np.arange(len(text)) - 1
    head = _heads(text, left)
    order = np.argsort(head, kind="stable")
    head = head[order]
    new, known = _boundaries(head), WORD
    while not new.all():
        open_slots, dealt = _refine(new, order, known)
        order[open_slots] = order[dealt] - known
        known *= 2
    return Shard(order, head)


def common_prefix_groups(shards: list[Shard], depth: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards: (place, group) of every suffix in merged order, places counted through all shards.

    Suffixes are in one group if their first ``depth`` characters agree. The interleave starts from the first
    ``known`` characters and is refined from there.
    """
    size = [len(s.start) for s in shards]
    start = np.concatenate([s.start for s in shards]) + np.repeat(np.cumsum(size) - size, size)
    head = np.concatenate([s.head for s in shards]) >> np.uint64(8 * (WORD - known))
    order = np.argsort(head, kind="stable")
    source = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), size)[order]  # small numbers sort faster
    new, place = _boundaries(head[order]), np.empty_like(start)
    place[np.argsort(source, kind="stable")] = start
    while known < depth and not new.all():
        step = min(known, depth - known)
        open_slots, dealt = _refine(new, place, step)
        source[open_slots] = source[dealt]
        place[np.argsort(source, kind="stable")] = start
        known += step
    return place, np.cumsum(new)


def repeated_windows(strings: list[bytes], size: int, shard_bytes: int, known: int) -> list[np.ndarray]:
    """Per string, the starts of its windows of ``size`` bytes that occur earlier in the list or in the string.

    Shards are first interleaved by ``known`` characters, or by as many as fit into a number.
    """
    cuts, held = [0], 0
    for number, string in enumerate(strings):
        held += len(string) + 1
        if held > shard_bytes and number + 1 < len(strings):
            cuts.append(number + 1)
            held = 0
    shards = [sort_shard(strings[a:b]) for a, b in zip(cuts, [*cuts[1:], len(strings)])]
    place, group = common_prefix_groups(shards, size, min(known, size, WORD))
    earliest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, place)
    repeated = np.sort(place[place > earliest[group]])
    length = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    first = np.cumsum(length) - length
    return [own - f for own, f in zip(np.split(repeated, np.searchsorted(repeated, first[1:])), first)]
