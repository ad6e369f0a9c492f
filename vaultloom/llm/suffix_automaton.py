"""A word-level suffix automaton over a set of passages (Blumer et al., 1985).

It is stored as a tuple of plain lists indexed by state, so that it can be pickled and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from vaultloom.llm.spans import Span

# Per state: transitions, suffix link, longest sequence length, and first document containing it.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]

_END_OF_PASSAGE = b""


def build(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Build an automaton of every word sequence in `passages`, given as (`doc_id`, text) pairs.

    Passages are inserted in ascending id order, so each sequence is attributed to the smallest
    document id that contains it.
    """
    transitions: list[dict[bytes, int]] = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for doc_id, text in sorted(passages):
        for word in (*text.split(), _END_OF_PASSAGE):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return transitions, suffix_links, lengths, first_doc_ids


def find_repeated_spans(
    automaton: Automaton, doc_id: int, text: bytes, window: int
) -> Iterator[Span]:
    """Yield the maximal spans of `text` covered by `window`-word runs seen before `doc_id`.

    The traversal tracks the matching statistic: the length of the longest suffix of the words read
    so far that the automaton contains. It is capped at `window`, because a longer match may first
    occur in a later document than its last window does.
    """
    transitions, suffix_links, lengths, first_doc_ids = automaton
    state = match_length = start = end = 0
    for position, word in enumerate(text.split(), 1):
        while state and word not in transitions[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = transitions[state].get(word, 0)
        match_length = match_length + 1 if state else 0
        if match_length < window:
            continue
        match_length = window
        if lengths[suffix_links[state]] >= window:
            state = suffix_links[state]
        if first_doc_ids[state] < doc_id:
            if position - window > end:
                if end:
                    yield start, end
                start = position - window
            end = position
    if end:
        yield start, end
